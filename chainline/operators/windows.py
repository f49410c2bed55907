"""Per-contract row windows: feature history, forward extremes, inference spans.

Every window here is partitioned by the contract key and ordered by
(intervalTimestamp, captured_at, quote_id).  A contract's series is bounded
(one row per poll while it is listed), so no partition grows with the table,
and all windows of one plan share a single exchange and sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainline.constants import (
    CONTRACT_KEY, INFERENCE_LOOKBACK_HOURS, LABEL_HORIZON, SERIES_ORDER, WINDOW_STEPS)
from chainline.functions.labels import clean_price


def series() -> Window:
    return Window.partitionBy(*CONTRACT_KEY).orderBy(*SERIES_ORDER)


def without_replays(rows: DataFrame) -> DataFrame:
    """Drop exact replays inside the series window.

    Copies of one quote share its whole sort key, so they are adjacent in the
    series order; keeping a row only when the previous row has another id
    removes them.  The check runs in the contract partitioning and order that
    the feature and label windows use, so dedup and both windows share one
    exchange and one sort.
    """
    rows = rows.withColumn("_prev_id", F.lag("quote_id").over(series()))
    return (rows.where(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("quote_id")))
            .drop("_prev_id"))


def with_feature_window(rows: DataFrame, steps: int = WINDOW_STEPS) -> DataFrame:
    """Add ``rn`` (1-based), ``vectors`` and ``masks`` of the row and the steps-1 before it.

    The frame counts rows, not time, and includes off-hours rows.  Vector and
    mask travel as one struct because ``collect_list`` drops bare nulls, and a
    null vector must keep its place.
    """
    w = series()
    frame = w.rowsBetween(-(steps - 1), Window.currentRow)
    steps_col = F.collect_list(F.struct(F.col("normalizedData").alias("v"),
                                        F.col("maskWhenTraining").alias("m"))).over(frame)
    return (rows.withColumn("rn", F.row_number().over(w))
            .withColumn("_steps", steps_col)
            .withColumn("vectors", F.transform("_steps", lambda s: s["v"]))
            .withColumn("masks", F.transform("_steps", lambda s: s["m"]))
            .drop("_steps"))


def with_forward_extrema(in_market_rows: DataFrame, horizon: int = LABEL_HORIZON) -> DataFrame:
    """Add ``hi``, ``lo`` and ``n_future`` over the next ``horizon`` rows.

    Call it on in-market rows only: the frame then spans the next in-market
    rows, crossing nights and weekends.  NaN and null prices count as rows but
    move neither extreme.
    """
    frame = series().rowsBetween(1, horizon)
    price = clean_price(F.col("optionPrice"))
    return (in_market_rows
            .withColumn("hi", F.max(price).over(frame))
            .withColumn("lo", F.min(price).over(frame))
            .withColumn("n_future", F.count(F.lit(1)).over(frame)))


def with_window_start(rows: DataFrame, steps: int = WINDOW_STEPS) -> DataFrame:
    """Add ``first_ts``: intervalTimestamp of the row steps-1 places earlier (or null)."""
    return rows.withColumn("first_ts", F.lag("intervalTimestamp", steps - 1).over(series()))


def fits_span(hours: float = INFERENCE_LOOKBACK_HOURS):
    """Predicate: the window's first row lies within ``hours`` of its last."""
    return (F.col("first_ts").isNotNull()
            & (F.col("first_ts") >= F.col("intervalTimestamp") - F.expr(
                f"INTERVAL {int(hours * 60)} MINUTES")))


def fresh_filter(as_of: dt.datetime, minutes: int = 5):
    start = as_of - dt.timedelta(minutes=minutes)
    return (F.col("captured_at") > F.lit(start)) & (F.col("captured_at") <= F.lit(as_of))
