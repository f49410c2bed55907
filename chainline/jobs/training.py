"""Jobs that label quotes and build, store and reshape training examples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainline.catalog import read_table
from chainline.constants import CONTRACT_KEY, LOOKBACK_HOURS, WINDOW_STEPS
from chainline.functions.labels import (
    all_steps_valid, count_unmasked, excursion_labels as excursion_exprs, relevance as relevance_of)
from chainline.operators import examples as ex
from chainline.operators.ordering import global_positions
from chainline.operators.quotes import capture_span, max_captured_at
from chainline.plans import training as plan
from chainline.plans.retrain import labelling_run, weekday_runs
from chainline.session import work_dir
from chainline.sources import tables


def _inputs(spark: SparkSession, root: str):
    q = read_table(spark, root, "option_quotes")
    return q, read_table(spark, root, "labeled_anchors"), read_table(spark, root, "moment_totals")


def _as_of(q: DataFrame, as_of):
    return as_of or max_captured_at(q)


def label_excursions(spark: SparkSession, root: str, as_of=None,
                     hours: float = LOOKBACK_HOURS) -> DataFrame:
    """Best and worst move over the next 39 in-market quotes, per in-market anchor."""
    q = read_table(spark, root, "option_quotes")
    return plan.label_excursions(q, _as_of(q, as_of), hours)


def forward_extrema(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Highest and lowest price over the next 39 in-market quotes."""
    q = read_table(spark, root, "option_quotes")
    return plan.forward_extrema(q, _as_of(q, as_of))


def excursion_labels(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Percent moves from each anchor's price to its forward extremes."""
    q = read_table(spark, root, "option_quotes")
    ext = plan.forward_extrema(q, _as_of(q, as_of))
    prices = q.select("quote_id", "optionPrice").distinct()
    rows = ext.join(prices, "quote_id")
    profit, loss = excursion_exprs(F.col("optionPrice"), F.col("hi"), F.col("lo"))
    return rows.select("quote_id", profit.alias("profit_pct"), loss.alias("loss_pct"))


def relevance(spark: SparkSession, root: str) -> DataFrame:
    """Graded relevance of each labelled anchor."""
    rows = label_excursions(spark, root)
    return rows.select("quote_id", relevance_of(F.col("profit_pct"), F.col("loss_pct"))
                       .alias("relevance"))


def feature_windows(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each slice quote with 39 quotes before it: its 40 vectors and masks."""
    q, _, m = _inputs(spark, root)
    rows = plan.windowed_slice(q, m, _as_of(q, as_of))
    return rows.where(F.col("rn") >= WINDOW_STEPS).select("quote_id", "vectors", "masks")


def _valid_windows(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    q, _, m = _inputs(spark, root)
    rows = plan.windowed_slice(q, m, _as_of(q, as_of))
    return rows.where((F.col("rn") >= WINDOW_STEPS) & all_steps_valid(F.col("vectors")))


def valid_windows(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Windows whose 40 steps all hold 11-value vectors."""
    return _valid_windows(spark, root, as_of).select(
        "quote_id", F.size("vectors").cast("int").alias("n_steps"))


def eligible_examples(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Valid windows anchored in market hours, with a price and an unmasked step."""
    rows = _valid_windows(spark, root, as_of)
    rows = rows.where(F.col("in_market") & F.col("optionPrice").isNotNull())
    rows = rows.withColumn("n_unmasked", count_unmasked(F.col("masks")).cast("int"))
    return rows.where(F.col("n_unmasked") >= 1).select("quote_id", "n_unmasked")


def unlabeled_anchors(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Eligible, labelled anchors that the ledger does not list yet."""
    q, led, m = _inputs(spark, root)
    rows = plan.labelled_windows(q, m, _as_of(q, as_of), ledger=led)
    rows = rows.where((F.col("rn") >= WINDOW_STEPS) & (F.col("n_future") == 39)
                      & F.col("optionPrice").isNotNull() & ~F.col("_labeled")
                      & all_steps_valid(F.col("vectors"))
                      & (count_unmasked(F.col("masks")) >= 1))
    return rows.select("quote_id")


def examples(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The run's examples without storing them (the input of derived jobs)."""
    q, led, m = _inputs(spark, root)
    return plan.build_training_set(q, led, m, _as_of(q, as_of))


def build_training_set(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Label the run at as_of, append it to a training table and extend the ledger.

    Returns the stored examples (read back from the table).
    """
    q, led, m = _inputs(spark, root)
    store = work_dir(spark, "training")
    table, ledger_table = f"{store}/training_examples", f"{store}/labeled_anchors"
    labelling_run(spark, q, led, m, _as_of(q, as_of), table, ledger_table)
    if not tables._exists(spark, table):
        return plan.build_training_set(q, led, m, _as_of(q, as_of)).limit(0)
    return spark.read.parquet(table).select(*plan.EXAMPLE_COLUMNS)


def clean_examples(spark: SparkSession, root: str) -> DataFrame:
    """Examples with no masked step."""
    return ex.clean_examples(examples(spark, root)).select(
        "quote_id", "predicted_profit_percentage", "predicted_loss_percentage")


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Total and fully unmasked example counts."""
    return ex.dataset_profile(examples(spark, root))


def apply_mask(spark: SparkSession, root: str) -> DataFrame:
    """Each example's window with masked steps zeroed."""
    return ex.with_masked_series(examples(spark, root)).select("quote_id", "masked_series")


def pack_tensors(spark: SparkSession, root: str) -> DataFrame:
    """Single-precision tensors and integer codes of each example."""
    return ex.pack_tensors(examples(spark, root))


def export_clean_sample(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """Write the first fully unmasked example as its own one-row file."""
    clean = ex.clean_examples(examples(spark, root))
    path = work_dir(spark, "sample") + "/clean_sample"
    out = tables.export_clean_sample(clean, path, n)
    return out.select("quote_id", "time_series_data", "masking_array",
                      "predicted_profit_percentage", "predicted_loss_percentage")


def write_training_set(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Append the run's examples under its date; one row per date written."""
    q, led, m = _inputs(spark, root)
    store = work_dir(spark, "training")
    return labelling_run(spark, q, led, m, _as_of(q, as_of),
                         f"{store}/training_examples", f"{store}/labeled_anchors")


def training_table(spark: SparkSession, root: str, hour: int = 21) -> DataFrame:
    """The training table of one labelling run per weekday of the data, stored.

    All runs are labelled in one pass (see ``label_runs``) and written
    partitioned by run date, then read back.
    """
    q, led, m = _inputs(spark, root)
    runs = weekday_runs(*capture_span(q), hour)
    store = work_dir(spark, "training")
    table, ledger_table = f"{store}/training_examples", f"{store}/labeled_anchors"
    tables.append_examples(plan.label_runs(q, led, m, runs), table, ledger_table)
    return tables.read_training_sets(spark, table)


def label_runs(spark: SparkSession, root: str) -> DataFrame:
    """The examples of one labelling run per weekday, each run skipping the anchors of those before."""
    return training_table(spark, root).select(*plan.EXAMPLE_COLUMNS)


def read_training_sets(spark: SparkSession, root: str) -> DataFrame:
    """Every stored example once, in (run_date, quote_id) order with ``pos``."""
    rows = training_table(spark, root)
    return global_positions(rows.select("run_date", "quote_id"),
                            [F.col("run_date"), F.col("quote_id")]).select("pos", "run_date", "quote_id")


def shuffle_examples(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """A seeded permutation of the examples."""
    return ex.shuffle_examples(examples(spark, root).select("quote_id"), seed).select("quote_id", "pos")


def train_val_split(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """A seeded split with exactly a fifth (rounded down) per run date for validation."""
    rows = examples(spark, root).select("quote_id", "run_date")
    return ex.train_val_split(rows, seed).select("quote_id", "run_date", "split")


def time_split_examples(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per contract, a time split whose validation windows never overlap training ones."""
    q, led, m = _inputs(spark, root)
    rows = plan.build_training_set(q, led, m, _as_of(q, as_of), keep_slice_pos=True)
    return ex.time_split(rows.select("quote_id", *CONTRACT_KEY, "intervalTimestamp", "slice_pos")) \
        .select("quote_id", "split")
