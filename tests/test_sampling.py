"""Seeded random jobs: exact split sizes, permutations and repeatable samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from chainline.operators.quotes import sample_quotes


def _examples(spark, sizes):
    rows = [(f"q{d}-{k}", dt.date(2026, 11, d)) for d, n in sizes.items() for k in range(n)]
    return spark.createDataFrame(rows, "quote_id string, run_date date")


def test_sample_takes_distinct_ids_of_the_newest_cycle(spark):
    newest = dt.datetime(2026, 11, 6, 20, 0)
    rows = [(f"n{k:03d}", newest - dt.timedelta(seconds=k)) for k in range(150)]
    rows += [(f"o{k:03d}", newest - dt.timedelta(minutes=30)) for k in range(20)]
    rows += rows[:10]  # replays count once
    quotes = spark.createDataFrame(rows, "quote_id string, captured_at timestamp")
    a = [r[0] for r in sample_quotes(quotes, n=100, seed=5).collect()]
    b = [r[0] for r in sample_quotes(quotes, n=100, seed=5).collect()]
    assert len(a) == len(set(a)) == 100 and all(x.startswith("n") for x in a)
    assert sorted(a) == sorted(b)
    small = [r[0] for r in sample_quotes(quotes.where(F.col("quote_id") < "n005"), n=100).collect()]
    assert sorted(small) == [f"n{k:03d}" for k in range(5)]
