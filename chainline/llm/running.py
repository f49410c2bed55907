"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(df: DataFrame, keys: Sequence[str], part: str, order: Sequence[str],
                       value: Column, name: str) -> DataFrame:
    """Add the total of ``value`` over the rows of the same keys that come before each row.

    ``part`` numbers consecutive parts of each group's order, so that no task holds
    a whole group: totals of parts are summed first, then the rows within a part.
    """
    valued = df.withColumn(name, value)
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = (valued.groupBy(*keys, part).agg(F.sum(name).alias("_part_total"))
             .withColumn("_before", F.coalesce(F.sum("_part_total").over(before), F.lit(0)))
             .drop("_part_total"))
    within = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (valued.withColumn(name, F.coalesce(F.sum(name).over(within), F.lit(0)))
            .join(parts, [*keys, part])
            .withColumn(name, F.col(name) + F.col("_before")).drop("_before"))
