"""Category embeddings: look up a vector per code and join them end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainline.functions.features import option_type_code, ticker_code


def embed_categories(rows: DataFrame, ticker_vectors: DataFrame, type_vectors: DataFrame) -> DataFrame:
    """Add ``embedding``: the ticker code's vector followed by the type code's vector.

    A lookup table names each code once; a repeated code is an error, since it
    would repeat rows.  Codes missing from a table give a null embedding.
    """
    for table in (ticker_vectors, type_vectors):
        repeated = table.groupBy("code").count().where("count > 1").first()
        if repeated:
            raise ValueError(f"code {repeated['code']} has more than one vector")
    t = ticker_vectors.select(F.col("code").cast("bigint").alias("_tc"), F.col("vector").alias("_tv"))
    o = type_vectors.select(F.col("code").cast("bigint").alias("_oc"), F.col("vector").alias("_ov"))
    coded = (rows.withColumn("_tc", ticker_code(F.col("underlyingSymbol")))
             .withColumn("_oc", option_type_code(F.col("optionType"))))
    return (coded.join(t, "_tc", "left").join(o, "_oc", "left")
            .withColumn("embedding", F.concat("_tv", "_ov"))
            .drop("_tc", "_oc", "_tv", "_ov"))
