"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chainline.session import work_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps read only the columns they need, and a lost executor costs a
    re-read instead of a recomputation.
    """
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
