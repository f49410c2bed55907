"""Running feature moments, their statistics and point-in-time normalisation.

Moments are (count, sum, sum of squares) per (underlyingSymbol, optionType,
feature).  They are additive, so batches merge by summing and Spark's partial
aggregation combines them map-side.  A quote is scaled by the moments that
existed at its capture: the stored totals plus every open-market quote of its
group captured at or before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainline.constants import (
    FEATURE_COUNT, STAT_FEATURES, VARIANCE_RESIDUE)
from chainline.functions.features import model_feature_values, stat_feature_values
from chainline.operators.quotes import drop_replays, first_copies

GROUP = ["underlyingSymbol", "optionType"]
# Quote columns the statistics features and the open-market test read.
_STAT_INPUTS = ["optionPrice", "underlyingPrice", "strikePrice", "intrinsicValue",
                "extrinsicValue", "volume", "impliedVolatility", "theta", "vega", "gamma",
                "maskWhenTraining"]
# All that a quote's vector is made of.
_VECTOR_INPUTS = [*_STAT_INPUTS, "hoursToExpiration"]
MOMENT_COLUMNS = ["count", "sum", "sum_sq"]


def _valid(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v)


def _open_group_rows(quotes: DataFrame) -> Column:
    return ((~F.col("maskWhenTraining"))
            & F.col("underlyingSymbol").isNotNull() & (F.col("underlyingSymbol") != "")
            & F.col("optionType").isNotNull() & (F.col("optionType") != ""))


def vector_inputs(quotes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct quotes with only the columns that vectors come from.

    Text stays out of the shuffle, which puts the rows where the statistics of their
    capture time are computed and joined, so that no other one follows.
    """
    key = [*GROUP, *by, "captured_at"]
    columns = dict.fromkeys(["quote_id", *key, *_VECTOR_INPUTS])
    return first_copies(quotes.select(*columns).repartition(*key), [*key, "quote_id"])


def feature_moments(quotes: DataFrame, distinct: bool = True, by: tuple[str, ...] = ()) -> DataFrame:
    """Long-form moments of the ten statistics features over open-market quotes.

    ``by`` names further columns that tell groups apart.

    Null and NaN values are skipped.  ``unpivot`` turns each quote into ten
    (feature, value) rows; the group-by is partially aggregated before the
    shuffle, so only a handful of rows per group cross the network.
    """
    rows = drop_replays(quotes) if distinct else quotes
    rows = rows.where(_open_group_rows(rows))
    vals = stat_feature_values()
    wide = rows.select(*GROUP, *by, *[v.alias(n) for n, v in zip(STAT_FEATURES, vals)])
    long = wide.unpivot([*GROUP, *by], STAT_FEATURES, "feature", "value")
    return (long.where(_valid(F.col("value")))
            .groupBy(*GROUP, "feature", *by)
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum("value").alias("sum"),
                 F.sum(F.col("value") * F.col("value")).alias("sum_sq")))


def daily_moments(quotes: DataFrame) -> DataFrame:
    """Moments of distinct quotes for each UTC ``day`` of capture.

    Added up over the days before a lookback, they replace the quotes of these days.
    """
    return feature_moments(quotes.withColumn("day", F.to_date("captured_at")), distinct=False, by=("day",))


def merge_moments(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch's moments to the stored ones; keys new to either side appear."""
    cols = [*GROUP, "feature", *MOMENT_COLUMNS]
    return (stored.select(*cols).unionByName(batch.select(*cols))
            .groupBy(*GROUP, "feature")
            .agg(F.sum("count").cast("bigint").alias("count"),
                 F.sum("sum").alias("sum"), F.sum("sum_sq").alias("sum_sq")))


def stats_from_moments(count: Column, total: Column, total_sq: Column) -> tuple[Column, Column]:
    """Mean and population standard deviation; std is 0 for rounding-level variance."""
    mean = total / count
    var = total_sq / count - mean * mean
    std = F.when(var > F.lit(VARIANCE_RESIDUE) * mean * mean, F.sqrt(var)).otherwise(F.lit(0.0))
    return mean, std


def feature_stats(moments: DataFrame) -> DataFrame:
    """Mean and std per stored (group, feature) with count > 0."""
    rows = moments.where(F.col("count") > 0)
    mean, std = stats_from_moments(F.col("count").cast("double"), F.col("sum"), F.col("sum_sq"))
    return rows.select(*GROUP, "feature", mean.alias("mean"), std.alias("std"))


def _wide_names(i: int) -> tuple[str, str, str]:
    return f"c{i}", f"s{i}", f"q{i}"


def wide_moments(moments: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Stored long-form moments pivoted to one row per group (30 columns)."""
    aggs = []
    for i, name in enumerate(STAT_FEATURES):
        c, s, q = _wide_names(i)
        hit = F.col("feature") == F.lit(name)
        aggs += [F.sum(F.when(hit, F.col("count"))).alias(c),
                 F.sum(F.when(hit, F.col("sum"))).alias(s),
                 F.sum(F.when(hit, F.col("sum_sq"))).alias(q)]
    return moments.groupBy(*GROUP, *by).agg(*aggs)


def snapshot_moments(quotes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Moments added by each snapshot: one row per (group, captured_at).

    Replays are removed inside the same exchange: rows are hash-partitioned on
    (group, captured_at) once, and both the dedup on quote_id and the
    aggregation run within those partitions.  Closed-market snapshots get
    zeros, so every capture time of every quote has a row and the later join is
    an equi-join.  The key includes the capture time, so no key is hot.
    """
    vals = stat_feature_values()
    is_open = _open_group_rows(quotes)
    rows = vector_inputs(quotes, by)
    aggs = []
    for i, v in enumerate(vals):
        c, s, q = _wide_names(i)
        ok = is_open & _valid(v)
        aggs += [F.sum(F.when(ok, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias(c),
                 F.sum(F.when(ok, v).otherwise(F.lit(0.0))).alias(s),
                 F.sum(F.when(ok, v * v).otherwise(F.lit(0.0))).alias(q)]
    return rows.groupBy(*GROUP, *by, "captured_at").agg(*aggs)


def running_moments(snapshots: DataFrame, stored: DataFrame | None,
                    since=None, by: tuple[str, ...] = ()) -> DataFrame:
    """Cumulative moments per (group, captured_at), the snapshot itself included.

    A two-level scan keeps every window partition small: totals per
    (group, UTC day) are prefix-summed over days (one row per day), and the
    running sum inside a day is a window partitioned by (group, day).  Stored
    totals are added from a per-group table.  With ``since``, snapshots of
    earlier days only enter the day totals and get no running row.  ``by`` names
    further columns of the groups, which stored totals must have too.
    """
    group = [*GROUP, *by]
    wide_cols = [n for i in range(len(STAT_FEATURES)) for n in _wide_names(i)]
    snaps = snapshots.withColumn("_day", F.to_date("captured_at"))
    days = snaps.groupBy(*group, "_day").agg(*[F.sum(c).alias(c) for c in wide_cols])
    before = Window.partitionBy(*group).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(*group, "_day",
                          *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"o_{c}")
                            for c in wide_cols])
    within = (Window.partitionBy(*group, "_day").orderBy("captured_at")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    if since is not None:
        snaps = snaps.where(F.col("_day") >= F.to_date(F.lit(since)))
    run = snaps.select(*group, "_day", "captured_at",
                       *[F.sum(c).over(within).alias(f"r_{c}") for c in wide_cols])
    run = run.join(offsets, [*group, "_day"], "left")
    if stored is not None:
        base = wide_moments(stored, by).select(*group, *[F.col(c).alias(f"b_{c}") for c in wide_cols])
        run = run.join(base, group, "left")
    else:
        run = run.select("*", *[F.lit(None).cast("double").alias(f"b_{c}") for c in wide_cols])
    out = [*group, "captured_at"]
    for c in wide_cols:
        out.append((F.coalesce(F.col(f"r_{c}"), F.lit(0)) + F.coalesce(F.col(f"o_{c}"), F.lit(0))
                    + F.coalesce(F.col(f"b_{c}"), F.lit(0))).alias(c))
    return run.select(*out)


def stats_columns(prefix: str = "") -> list[Column]:
    """Mean and std per feature from wide moment columns; null where count is 0."""
    cols = []
    for i in range(len(STAT_FEATURES)):
        c, s, q = _wide_names(i)
        n = F.col(prefix + c).cast("double")
        mean, std = stats_from_moments(n, F.col(prefix + s), F.col(prefix + q))
        cols += [F.when(n > 0, mean).alias(f"m{i}"), F.when(n > 0, std).alias(f"d{i}"),
                 F.col(prefix + c).alias(f"n{i}")]
    return cols


def point_in_time_table(quotes: DataFrame, stored: DataFrame | None, since=None, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (group, captured_at): counts, means and stds each quote there would see.

    ``quotes`` is the history the moments come from (replays are removed
    here; every open row counts, whatever later filter applies).
    """
    run = running_moments(snapshot_moments(quotes, by), stored, since, by)
    return run.select(*GROUP, *by, "captured_at", *stats_columns())


def normalized_vector() -> Column:
    """Z-scored model vector from joined m{i}/d{i}/n{i} columns.

    Features 1-10: (x - mean) / std, 0 when std is 0, the raw value when the
    feature has no statistics.  Feature 11 is never scaled.  A quote whose
    group has no statistics at all gets null.
    """
    raw = model_feature_values()
    parts = []
    for i in range(len(STAT_FEATURES)):
        x = raw[i]
        has = F.coalesce(F.col(f"n{i}"), F.lit(0)) > 0
        z = F.when(F.col(f"d{i}") == 0, F.lit(0.0)).otherwise(
            F.try_divide(x - F.col(f"m{i}"), F.col(f"d{i}")))
        parts.append(F.when(has, z).otherwise(x))
    parts.append(raw[FEATURE_COUNT - 1])
    any_stats = F.greatest(*[F.coalesce(F.col(f"n{i}"), F.lit(0)) for i in range(len(STAT_FEATURES))]) > 0
    return F.when(any_stats, F.array(*parts))


def with_point_in_time_vectors(quotes: DataFrame, history: DataFrame,
                               stored: DataFrame | None, since=None, by: tuple[str, ...] = ()) -> DataFrame:
    """Attach ``normalizedData`` computed from point-in-time statistics.

    ``history`` supplies the moments; ``quotes`` are the rows to stamp (and
    none captured before ``since``, when given).  The join is on (group,
    captured_at), which has no hot key.
    """
    pit = point_in_time_table(history, stored, since, by)
    stat_cols = [f"{k}{i}" for i in range(len(STAT_FEATURES)) for k in ("m", "d", "n")]
    joined = quotes.join(pit, [*GROUP, *by, "captured_at"], "left")
    return joined.withColumn("normalizedData", normalized_vector()).drop(*stat_cols)


def point_in_time_long(pit: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row per (quote_id, feature) with count > 0: the statistics it saw."""
    joined = quotes.select("quote_id", *GROUP, "captured_at").join(pit, [*GROUP, "captured_at"])
    feats = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(f"n{i}").alias("count"),
                               F.col(f"m{i}").alias("mean"), F.col(f"d{i}").alias("std"))
                      for i, name in enumerate(STAT_FEATURES)])
    return (joined.select("quote_id", F.explode(feats).alias("f"))
            .select("quote_id", "f.feature", F.col("f.count").cast("bigint").alias("count"),
                    "f.mean", "f.std")
            .where(F.col("count") > 0))


def attach_stats(quotes: DataFrame, moments: DataFrame) -> DataFrame:
    """Each distinct quote with the latest stored mean and std of every feature."""
    stats = feature_stats(moments)
    ids = quotes.select("quote_id", *GROUP).distinct()
    return ids.join(stats, GROUP).select("quote_id", "feature", "mean", "std")


def latest_vectors(quotes: DataFrame, moments: DataFrame) -> DataFrame:
    """Vectors scaled by the stored statistics alone (no point-in-time history)."""
    wide = wide_moments(moments).select(*GROUP, *stats_columns())
    stat_cols = [f"{k}{i}" for i in range(len(STAT_FEATURES)) for k in ("m", "d", "n")]
    return (quotes.join(wide, GROUP, "left")
            .withColumn("normalizedData", normalized_vector()).drop(*stat_cols))


def feature_drift(quotes: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Per UTC day, group and feature: how the scaled values of open-market quotes are spread.

    Without drift their mean is near 0 and their deviation near 1.  Values that had no
    statistics to scale them by, nulls and NaN are left out.
    """
    rows = drop_replays(quotes)
    scaled = (rows.where(~F.col("maskWhenTraining"))
              .join(point_in_time_table(quotes, stored), [*GROUP, "captured_at"])
              .withColumn("_vector", normalized_vector()))
    wide = scaled.select(F.to_date("captured_at").alias("day"), *GROUP, *(
        F.when(F.col(f"n{i}") > 0, F.get("_vector", F.lit(i))).alias(name) for i, name in enumerate(STAT_FEATURES)))
    return (wide.unpivot(["day", *GROUP], STAT_FEATURES, "feature", "value").where(_valid(F.col("value")))
            .groupBy("day", *GROUP, "feature")
            .agg(F.count("*").alias("n"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
                 F.min("value").alias("lowest"), F.max("value").alias("highest")))


def with_epoch(rows: DataFrame, resets: Sequence[dt.datetime]) -> DataFrame:
    """Add ``epoch``: how many resets came at or before the capture."""
    return rows.withColumn("epoch", sum((F.when(F.col("captured_at") >= F.lit(reset), 1).otherwise(0) for reset in resets), F.lit(0)).cast("bigint"))


def epoch_vectors(quotes: DataFrame, stored: DataFrame, resets: Sequence[dt.datetime]) -> DataFrame:
    """Distinct quotes with ``epoch`` and the vector scaled by the statistics of that epoch alone.

    Every reset empties the statistics; only epoch 0 starts with the stored moments.
    A quote whose group has no moments in its epoch yet has no vector.
    """
    rows = vector_inputs(with_epoch(quotes, resets), by=("epoch",))
    return with_point_in_time_vectors(rows, rows, stored.withColumn("epoch", F.lit(0).cast("bigint")), by=("epoch",))


def epoch_moments(quotes: DataFrame, stored: DataFrame, resets: Sequence[dt.datetime]) -> DataFrame:
    """The moments of each epoch at its end, under its number."""
    added = feature_moments(vector_inputs(with_epoch(quotes, resets), by=("epoch",)), distinct=False, by=("epoch",))
    first = stored.select(*GROUP, "feature", F.lit(0).cast("bigint").alias("epoch"), *MOMENT_COLUMNS)
    return (added.unionByName(first).groupBy("epoch", *GROUP, "feature")
            .agg(*(F.sum(name).alias(name) for name in MOMENT_COLUMNS)))
