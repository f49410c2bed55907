"""Feature moments, their statistics and point-in-time normalisation."""

from __future__ import annotations

import datetime as dt
import math
import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from chainline.constants import STAT_FEATURES
from chainline.operators import moments as mops
from chainline.schemas import MOMENTS


def _moments(spark, rows):
    return spark.createDataFrame(rows, MOMENTS)


def test_feature_stats_population_std(spark):
    vals = [1.0, 2.0, 3.0]
    m = _moments(spark, [("NVDA", "CALL", "theta", 3, sum(vals), sum(v * v for v in vals)),
                         ("NVDA", "PUT", "vega", 4, 8.0, 16.0),      # constant 2.0: std 0
                         ("NVDA", "PUT", "gamma", 0, 0.0, 0.0)])     # no count: no row
    rows = {r["feature"]: r for r in mops.feature_stats(m).collect()}
    assert set(rows) == {"theta", "vega"}
    assert math.isclose(rows["theta"]["mean"], 2.0)
    assert math.isclose(rows["theta"]["std"], 0.816497, rel_tol=1e-6)
    assert rows["vega"]["std"] == 0.0


def test_feature_stats_treats_rounding_residue_as_zero_variance(spark):
    v, n = 0.1, 1000
    m = _moments(spark, [("A", "CALL", "vega", n, v * n, v * v * n)])
    assert mops.feature_stats(m).first()["std"] == 0.0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(["x", "y"]),
                          st.integers(0, 50), st.floats(-100, 100)), min_size=1, max_size=12),
       st.integers(1, 4))
def test_merge_moments_does_not_depend_on_batch_split(spark, rows, parts):
    full = [(g, "CALL", f, c, s, s * s) for g, f, c, s in rows]
    random.Random(len(rows)).shuffle(full)
    merged = _moments(spark, [])
    for k in range(parts):
        merged = mops.merge_moments(merged, _moments(spark, full[k::parts]))
    got = {(r[0], r[2]): (r[3], r[4]) for r in merged.collect()}
    want = {}
    for g, _, f, c, s, _ in full:
        a = want.setdefault((g, f), [0, 0.0])
        a[0] += c
        a[1] += s
    assert set(got) == set(want)
    for k, (c, s) in want.items():
        assert got[k][0] == c and math.isclose(got[k][1], s, abs_tol=1e-6)


def _quote(qid, t, mask, price, symbol="NVDA", kind="CALL"):
    return (qid, symbol, dt.date(2026, 11, 13), 100.0, kind, t, t, price, 10, 0.5, 0.01,
            -0.2, 0.1, 1.0, 2.0, 30.0, 500.0, 20, mask)


_QUOTE_SCHEMA = ("quote_id string, underlyingSymbol string, expirationDate date, "
                 "strikePrice double, optionType string, intervalTimestamp timestamp, "
                 "captured_at timestamp, optionPrice double, volume bigint, delta double, "
                 "gamma double, theta double, vega double, intrinsicValue double, "
                 "extrinsicValue double, impliedVolatility double, underlyingPrice double, "
                 "hoursToExpiration bigint, maskWhenTraining boolean")


def test_point_in_time_stats_equal_a_snapshot_replay(spark):
    base = dt.datetime(2026, 11, 2, 15, 0)
    rows, price = [], 10.0
    for k in range(30):
        t = base + dt.timedelta(minutes=5 * (k // 2), seconds=k % 2)
        price += (k * 7 % 5) - 2
        rows.append(_quote(f"q{k:02d}", t, k % 4 == 0, price))
    rows.append(rows[3])  # an exact replay counts once
    quotes = spark.createDataFrame(rows, _QUOTE_SCHEMA)
    stored = _moments(spark, [("NVDA", "CALL", "optionPriceRatioToUnderlying", 5, 0.1, 0.01)])
    pit = {(r["quote_id"]): r for r in
           mops.point_in_time_long(mops.point_in_time_table(quotes, stored), quotes.dropDuplicates(["quote_id"]))
           .where(F.col("feature") == "optionPriceRatioToUnderlying").collect()}
    distinct = {r[0]: r for r in rows}.values()
    for q in distinct:
        seen = [r for r in distinct if not r[18] and r[6] <= q[6]]
        vals = [r[7] / r[16] for r in seen]
        n = 5 + len(vals)
        s = 0.1 + sum(vals)
        ss = 0.01 + sum(v * v for v in vals)
        mean = s / n
        var = ss / n - mean * mean
        got = pit[q[0]]
        assert got["count"] == n
        assert math.isclose(got["mean"], mean, rel_tol=1e-9)
        assert math.isclose(got["std"], math.sqrt(var) if var > 1e-12 * mean * mean else 0.0,
                            rel_tol=1e-6, abs_tol=1e-12)


def test_later_quotes_never_change_earlier_vectors(spark):
    base = dt.datetime(2026, 11, 2, 15, 0)
    rows = [_quote(f"q{k}", base + dt.timedelta(minutes=5 * k), False, 10.0 + k) for k in range(8)]
    early = spark.createDataFrame(rows[:4], _QUOTE_SCHEMA)
    full = spark.createDataFrame(rows, _QUOTE_SCHEMA)
    a = {r[0]: r[1] for r in mops.with_point_in_time_vectors(early, early, None)
         .select("quote_id", "normalizedData").collect()}
    b = {r[0]: r[1] for r in mops.with_point_in_time_vectors(full, full, None)
         .select("quote_id", "normalizedData").collect()}
    for qid, vec in a.items():
        assert vec == b[qid]
    assert len(STAT_FEATURES) + 1 == len(next(iter(b.values())))
