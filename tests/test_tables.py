"""Stored tables: idempotent appends, retention, and the labelling runs' ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chainline.operators.quotes import bucket_conflicts, max_captured_at
from chainline.plans.training import label_runs
from chainline.session import work_dir
from chainline.sources import tables


def _read(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet")


def test_append_quotes_is_idempotent(spark, small_root):
    quotes = _read(spark, small_root, "option_quotes")
    store = work_dir(spark, "test-append") + "/option_quotes"
    tables.append_quotes(quotes, store)
    stored = tables.append_quotes(quotes, store)
    assert stored.count() == quotes.select("quote_id").distinct().count()
    assert "row_date" in stored.columns
    assert stored.where(F.col("row_date") != F.to_date("intervalTimestamp")).count() == 0


def test_appended_quotes_are_shuffled_once(spark, small_root):
    quotes = _read(spark, small_root, "option_quotes").withColumn("row_date", F.to_date("intervalTimestamp"))
    laid_out = tables.distinct_laid_out(quotes.unionByName(quotes))
    plan = laid_out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort ") == 1
    assert sorted(row[0] for row in laid_out.select("quote_id").collect()) == sorted(
        row[0] for row in quotes.select("quote_id").distinct().collect())


def test_a_batch_with_some_new_quotes_adds_only_these(spark, small_root):
    quotes = _read(spark, small_root, "option_quotes")
    store = work_dir(spark, "test-append") + "/option_quotes"
    tables.append_quotes(quotes.where("optionType = 'CALL'"), store)
    stored = tables.append_quotes(quotes, store)
    assert stored.count() == stored.select("quote_id").distinct().count() == quotes.select("quote_id").distinct().count()


def test_retention_reports_removed_rows(spark, small_root):
    quotes = _read(spark, small_root, "option_quotes")
    as_of = max_captured_at(quotes)
    out = work_dir(spark, "test-retention") + "/option_quotes"
    kept, removed = tables.apply_retention(spark, quotes, out, as_of, 7)
    cutoff = as_of - dt.timedelta(days=7)
    assert kept.count() == quotes.where(F.col("intervalTimestamp") >= F.lit(cutoff)).count()
    assert removed == quotes.count() - kept.count()
    assert removed > 0


def test_examples_are_stored_without_a_shuffle_of_their_windows(spark, monkeypatch):
    """Made-up examples of two dates; the second append brings one new row to a date that is there, and one date."""
    monkeypatch.setattr(tables, "laid_out", None)
    store = work_dir(spark, "test-examples")
    table, ledger = f"{store}/examples", f"{store}/ledger"
    rows = lambda *days: spark.createDataFrame(
        [(f"q{n}", [[float(n)]], dt.date(2026, 3, day)) for n, day in enumerate(days)],
        "quote_id string, time_series_data array<array<double>>, run_date date")
    written = lambda examples: {(row.run_date.day, row.examples) for row in tables.append_examples(examples, table, ledger).collect()}
    assert written(rows(2, 2, 3)) == {(2, 2), (3, 1)}
    assert written(rows(2, 2, 3, 3, 4)) == {(3, 1), (4, 1)}
    assert sorted(spark.read.parquet(table).select("quote_id", "time_series_data", "run_date").collect()) == sorted(rows(2, 2, 3, 3, 4).collect())
    assert sorted(row.quote_id for row in spark.read.parquet(ledger).collect()) == ["q0", "q1", "q2", "q3", "q4"]


def test_stored_vectors_label_like_recomputed_ones(spark, small_root):
    from chainline.operators.moments import with_point_in_time_vectors
    from chainline.plans.training import build_training_set

    quotes = _read(spark, small_root, "option_quotes")
    ledger = _read(spark, small_root, "labeled_anchors")
    moments = _read(spark, small_root, "moment_totals")
    as_of = max_captured_at(quotes)
    stamped = with_point_in_time_vectors(quotes, quotes, moments)
    store = work_dir(spark, "test-stamped") + "/option_quotes"
    stamped.write.parquet(store)
    from_store = build_training_set(spark.read.parquet(store), ledger, moments, as_of)
    recomputed = build_training_set(quotes, ledger, moments, as_of)
    cols = ["quote_id", "time_series_data", "predicted_profit_percentage"]
    got = {r[0]: r for r in from_store.select(*cols).collect()}
    want = {r[0]: r for r in recomputed.select(*cols).collect()}
    assert got.keys() == want.keys() and len(got) > 0
    # Sums in another order differ in the last bits, and sum_sq / n - mean^2
    # magnifies that for low-spread features, so vectors agree to 1e-5.
    worst = 0.0
    for qid, r in want.items():
        assert got[qid][2] == r[2]
        for a, b in zip(got[qid][1], r[1]):
            worst = max([worst] + [abs(x - y) / max(1.0, abs(y)) for x, y in zip(a, b)])
    assert worst <= 1e-5, worst


def test_ledger_flag_is_the_same_broadcast_or_shuffled(spark, small_root):
    from chainline.plans.training import flag_labeled, training_slice

    quotes = _read(spark, small_root, "option_quotes")
    ledger = _read(spark, small_root, "labeled_anchors")
    rows = training_slice(quotes, max_captured_at(quotes), 24 * 365)
    n_ids = ledger.select("quote_id").distinct().count()
    n_hits = ledger.select("quote_id").distinct().join(rows, "quote_id", "left_semi").count()
    assert 0 < n_hits < n_ids
    results = []
    for kind in ("broadcast", "merge"):
        flagged = flag_labeled(rows, ledger.hint(kind))
        results.append(sorted(tuple(r) for r in flagged.select("quote_id", "_labeled").collect()))
    assert results[0] == results[1]
    assert any(flag for _, flag in results[0])


def test_bucket_conflicts_group_only_quotes_that_share_a_bucket(spark):
    at = lambda minute: dt.datetime(2025, 3, 3, 15, minute, tzinfo=dt.timezone.utc)
    rows = [("a", at(0), at(0)), ("a", at(0), at(0)), ("b", at(5), at(4)), ("c", at(5), at(5)), ("d", at(5), at(6)), ("e", at(10), at(10))]
    quotes = spark.createDataFrame(
        [("NVDA", dt.date(2025, 3, 7), 100.0, "CALL", *row) for row in rows],
        "underlyingSymbol string, expirationDate date, strikePrice double, optionType string, quote_id string, "
        "intervalTimestamp timestamp, captured_at timestamp")
    found = bucket_conflicts(quotes)
    assert [(row["n"], row["first_capture"].minute, row["last_capture"].minute) for row in found.collect()] == [(3, 4, 6)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1
