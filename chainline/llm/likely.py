"""A filter of fixed size that tells most rows without a match apart before a join moves them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter.  It has a row for each 64 of them, so at most 2**18 rows are broadcast.
FILTER_BITS = 2**24


def with_likely(rows: DataFrame, key: str, members: DataFrame, name: str) -> DataFrame:
    """Add the boolean ``name``: false only if ``members`` lacks the row's ``key``.

    The more members there are, the more rows without a match are true as well.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bit = F.expr("shiftleft(1L, cast(_place % 64 AS int))")
    words = (members.select(place.alias("_place")).select((F.col("_place") / 64).cast("long").alias("_word"), bit.alias("_bit"))
             .groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    found = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return (rows.withColumn("_place", place).withColumn("_word", (F.col("_place") / 64).cast("long"))
            .join(F.broadcast(words), "_word", "left").withColumn(name, found).drop("_place", "_word", "_bits"))
