"""Statistics epochs and missed collector runs against plain loops over the stored quotes."""

import datetime as dt
from collections import defaultdict

import pytest

from chainline.catalog import read_table
from chainline.constants import CONTRACT_KEY
from chainline.jobs.quotes import missed_runs
from chainline.operators.moments import  with_point_in_time_vectors


def test_missed_runs_equal_a_plain_loop(spark, small_root):
    starts = sorted({row[0] for row in read_table(spark, small_root, "market_sessions").select("fetched_at").collect()})
    runs, tickers = defaultdict(set), defaultdict(set)
    for *key, at in read_table(spark, small_root, "option_quotes").select(*CONTRACT_KEY, "captured_at").distinct().collect():
        run = sum(start <= at for start in starts)
        if run:
            runs[tuple(key)].add(run)
            tickers[key[0]].add(run)
    expected = set()
    for key, present in runs.items():
        ordered = sorted(present)
        for before, after in zip(ordered, ordered[1:]):
            if after > before + 1:
                gap = range(before + 1, after)
                expected.add((*key, starts[before], starts[after - 2], len(gap), sum(run not in tickers[key[0]] for run in gap)))
    found = [tuple(row) for row in missed_runs(spark, small_root).collect()]
    assert len(found) == len(expected) > 0 and set(found) == expected
