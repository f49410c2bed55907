"""Edge cases of the column functions, checked on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from chainline.functions import labels, timefns

UTC = dt.timezone.utc


def _ts(*a):
    return dt.datetime(*a)


def test_snap_interval_rounds_up_from_minute_three(spark):
    df = spark.createDataFrame([(_ts(2026, 10, 20, 14, 32, 59),), (_ts(2026, 10, 20, 14, 33, 0),),
                                (_ts(2026, 10, 20, 23, 58, 0),), (_ts(2026, 10, 20, 14, 30, 0),)],
                               "t timestamp")
    got = [r[0] for r in df.select(timefns.snap_interval(F.col("t"))).collect()]
    assert got == [_ts(2026, 10, 20, 14, 30), _ts(2026, 10, 20, 14, 35),
                   _ts(2026, 10, 21, 0, 0), _ts(2026, 10, 20, 14, 30)]


def test_snap_interval_every_second_of_a_day(spark):
    df = spark.range(0, 86400).select(
        F.timestamp_seconds(F.lit(1_792_800_000) + F.col("id")).alias("t"))
    rows = df.select(F.unix_seconds("t").alias("s"),
                     F.unix_seconds(timefns.snap_interval(F.col("t"))).alias("snapped")).collect()
    for s, snapped in rows:
        minute = (s // 60) % 5
        base = s - s % 300
        assert snapped == (base if minute < 3 else base + 300)


def test_market_hours_follow_daylight_saving(spark):
    rows = [
        (_ts(2026, 10, 30, 13, 30),),  # Friday 08:30 CDT: open
        (_ts(2026, 10, 30, 13, 25),),  # Friday 08:25 CDT: before the open
        (_ts(2026, 11, 2, 13, 30),),   # Monday 07:30 CST: before the open
        (_ts(2026, 11, 2, 14, 30),),   # Monday 08:30 CST: open
        (_ts(2026, 11, 2, 20, 55),),   # Monday 14:55 CST: open
        (_ts(2026, 11, 2, 21, 0),),    # Monday 15:00 CST: closed
        (_ts(2026, 10, 31, 15, 0),),   # Saturday
        (None,),
    ]
    df = spark.createDataFrame(rows, "t timestamp")
    got = [r[0] for r in df.select(timefns.market_hours(F.col("t"))).collect()]
    assert got == [True, False, False, True, True, False, False, False]


def test_hours_to_expiry_rounds_half_to_even(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 15), _ts(2024, 3, 8, 15, 30)),
                                (dt.date(2026, 11, 6), _ts(2026, 11, 6, 20, 30)),
                                (dt.date(2026, 11, 6), _ts(2026, 11, 6, 22, 0))],
                               "e date, t timestamp")
    got = [r[0] for r in df.select(timefns.hours_to_expiry(F.col("e"), F.col("t"))).collect()]
    # 15:00 CST = 21:00 UTC on 2026-11-06: 0.5 h rounds to 0, -1 h stays -1.
    assert got == [172, 0, -1]


def test_parse_expiry_accepts_unpadded_and_rejects_impossible_dates(spark):
    df = spark.createDataFrame([("2026-10-23:4",), ("2026-1-5:3",), ("bad",), ("2026-02-30:1",)],
                               "k string")
    got = [r[0] for r in df.select(timefns.parse_expiry(F.col("k"))).collect()]
    assert got == [dt.date(2026, 10, 23), dt.date(2026, 1, 5), None, None]


def test_to_utc_reads_offsets_and_treats_plain_times_as_utc(spark):
    df = spark.createDataFrame([("2026-10-19T08:30:00-05:00",), ("2026-10-19T13:30:00Z",),
                                ("2026-10-19T13:30:00",), ("N/A",)], "s string")
    got = [r[0] for r in df.select(timefns.to_utc(F.col("s"))).collect()]
    assert got == [_ts(2026, 10, 19, 13, 30)] * 3 + [None]


def test_excursion_labels_worked_example_and_degenerate_prices(spark):
    df = spark.createDataFrame([(200.0, 260.0, 150.0), (200.0, None, None), (0.0, 5.0, 1.0),
                                (None, 5.0, 1.0), (100.0, 90.0, 80.0)],
                               "p double, hi double, lo double")
    profit, loss = labels.excursion_labels(F.col("p"), F.col("hi"), F.col("lo"))
    got = [tuple(r) for r in df.select(profit, loss).collect()]
    assert got == [(30.0, -25.0), (0.0, 0.0), (0.0, 0.0), (0.0, 0.0), (0.0, -20.0)]


def test_relevance_and_gain(spark):
    df = spark.createDataFrame([(30.0, -25.0), (5.0, 0.0), (0.0, -3.0)], "p double, l double")
    rows = df.select(labels.relevance(F.col("p"), F.col("l")),
                     labels.gain(F.col("p"), F.col("l"))).collect()
    assert math.isclose(rows[0][0], 1.2, rel_tol=1e-6)
    assert math.isclose(rows[1][0], 5_000_000.0, rel_tol=1e-9)
    assert math.isclose(rows[1][1], math.log1p(5_000_000.0), rel_tol=1e-9)
    assert rows[2][1] == 0.0


def test_apply_mask_zeroes_masked_steps_only(spark):
    steps = [[float(i)] * 11 for i in range(3)]
    df = spark.createDataFrame([(steps, [False, True, None])],
                               "s array<array<double>>, m array<boolean>")
    got = df.select(labels.apply_mask(F.col("s"), F.col("m"))).first()[0]
    assert got == [steps[0], [0.0] * 11, steps[2]]
