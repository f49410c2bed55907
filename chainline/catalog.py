"""Table access by name under one folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainline.session import use_utc

TABLES = (
    "option_quotes", "chain_payloads", "market_sessions", "moment_totals",
    "paper_picks", "model_scores", "score_history", "labeled_anchors", "model_versions",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` (a file or a partitioned folder)."""
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))


def table_files(root: str, name: str) -> str:
    """A pattern for a file stream that matches the table alone, be it one file or a folder of files.

    A stream takes a single file only by a pattern.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"
