"""Labelled training examples from stored quotes.

For each contract and in-market anchor, the example is the anchor's vector and
the 39 vectors before it (any hours), labelled with the best and worst percent
move over the next 39 in-market quotes.

Plan shape: the lookback slice is narrowed to the columns a run reads, and
the ledger flag and the point-in-time statistics are joined to it (each
broadcast when a count proves it small).  Then one exchange and one sort on
the contract key serve everything per contract: replay removal, the backward
feature window over all rows, and, after an in-market filter that keeps the
sort order, the forward extremes.  Every anchor filter comes after both
windows, so none of them shifts a frame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainline.constants import (
    CONTRACT_KEY, LABEL_HORIZON, LOOKBACK_HOURS, SERIES_ORDER, WINDOW_STEPS)
from chainline.functions.features import option_type_code, ticker_code
from chainline.functions.labels import (
    all_steps_valid, count_unmasked, excursion_labels)
from chainline.functions.timefns import market_hours
from chainline.operators.moments import with_point_in_time_vectors
from chainline.operators.quotes import known_tickers, lookback
from chainline.operators.windows import (
    series, with_feature_window, with_forward_extrema, without_replays)

EXAMPLE_COLUMNS = [
    "quote_id", *CONTRACT_KEY, "intervalTimestamp", "ticker_embedding",
    "option_type_embedding", "time_series_data", "masking_array",
    "predicted_profit_percentage", "predicted_loss_percentage", "run_date",
]
# Snapshots whose capture precedes the slice start by this much still matter:
# a capture snaps to an interval at most a few minutes later.
_CAPTURE_SLACK = dt.timedelta(hours=1)
# The quote columns a labelling run reads: key, order, mask, price and the
# inputs of the model features.  Narrowing before the dedup keeps wide text
# columns out of the shuffle.
SLICE_COLUMNS = [
    "quote_id", *CONTRACT_KEY, "intervalTimestamp", "captured_at", "maskWhenTraining",
    "optionPrice", "underlyingPrice", "intrinsicValue", "extrinsicValue", "volume",
    "impliedVolatility", "theta", "vega", "gamma", "hoursToExpiration",
]


def stores_vectors(quotes: DataFrame) -> bool:
    """Whether the quotes carry the vectors stamped at ingest.

    Ingest (batch or stream) stamps each quote with the vector its capture
    allowed and never changes it, so such a table needs no recomputation from
    the history; a table without the column gets point-in-time vectors here.
    """
    return "normalizedData" in quotes.columns


def training_slice(quotes: DataFrame, as_of: dt.datetime,
                   hours: float = LOOKBACK_HOURS) -> DataFrame:
    """Known-ticker quotes in the lookback (the columns a run reads), replays still present."""
    extra = ["normalizedData"] if stores_vectors(quotes) else []
    return known_tickers(lookback(quotes, as_of, hours)).select(*SLICE_COLUMNS, *extra)


def with_vectors(rows: DataFrame, quotes: DataFrame, moments: DataFrame | None,
                 until: dt.datetime, since: dt.datetime | None = None) -> DataFrame:
    """``rows`` with ``normalizedData``: as stored, or from point-in-time statistics.

    The statistics come from every known-ticker quote captured up to ``until``
    (plus the stored moments); only rows captured from ``since`` are stamped.
    """
    if stores_vectors(rows):
        return rows
    history = known_tickers(quotes).where(F.col("captured_at") <= F.lit(until + _CAPTURE_SLACK))
    return with_point_in_time_vectors(rows, history, moments,
                                      since=None if since is None else since - _CAPTURE_SLACK)


def flag_labeled(rows: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Flag ids found in the ledger (exact match); replays are flagged alike.

    Replays are removed later, inside the windows.
    """
    if ledger is None:
        return rows.withColumn("_labeled", F.lit(False))
    ids = ledger.select("quote_id").distinct().withColumn("_hit", F.lit(True))
    return (rows.join(ids, "quote_id", "left")
            .withColumn("_labeled", F.coalesce("_hit", F.lit(False))).drop("_hit"))


def vectorized_slice(quotes: DataFrame, moments: DataFrame | None, as_of: dt.datetime,
                     hours: float = LOOKBACK_HOURS, ledger: DataFrame | None = None) -> DataFrame:
    """The replay-free slice with ``normalizedData`` and the ledger flag."""
    start = as_of - dt.timedelta(hours=hours)
    rows = flag_labeled(training_slice(quotes, as_of, hours), ledger)
    return with_vectors(rows, quotes, moments, as_of, since=start)


def windowed_slice(quotes: DataFrame, moments: DataFrame | None, as_of: dt.datetime,
                   hours: float = LOOKBACK_HOURS, ledger: DataFrame | None = None,
                   steps: int = WINDOW_STEPS) -> DataFrame:
    """Every slice row with its backward window (``rn``, ``vectors``, ``masks``)."""
    rows = without_replays(vectorized_slice(quotes, moments, as_of, hours, ledger))
    rows = rows.withColumn("in_market", market_hours(F.col("intervalTimestamp")))
    return with_feature_window(rows, steps)


def labelled_windows(quotes: DataFrame, moments: DataFrame | None, as_of: dt.datetime,
                     hours: float = LOOKBACK_HOURS, ledger: DataFrame | None = None,
                     steps: int = WINDOW_STEPS, horizon: int = LABEL_HORIZON) -> DataFrame:
    """In-market slice rows with their window and forward extremes (no anchor filter)."""
    rows = windowed_slice(quotes, moments, as_of, hours, ledger, steps)
    return with_forward_extrema(rows.where(F.col("in_market")), horizon)


def build_training_set(quotes: DataFrame, ledger: DataFrame | None, moments: DataFrame | None,
                       as_of: dt.datetime, hours: float = LOOKBACK_HOURS,
                       steps: int = WINDOW_STEPS, horizon: int = LABEL_HORIZON,
                       keep_slice_pos: bool = False) -> DataFrame:
    """One labelled example per eligible anchor of the run at ``as_of``.

    An anchor is in market hours, has a price, is not in the ledger, has
    ``horizon`` in-market rows after it and ``steps - 1`` rows before it in
    the slice; every step has an 11-value vector and at least one is unmasked.
    With ``keep_slice_pos`` the anchor's 1-based slice position is kept too.
    """
    rows = labelled_windows(quotes, moments, as_of, hours, ledger, steps, horizon)
    anchors = rows.where(
        (F.col("rn") >= steps)
        & (F.col("n_future") == horizon)
        & F.col("optionPrice").isNotNull()
        & ~F.col("_labeled"))
    anchors = anchors.where(all_steps_valid(F.col("vectors"))
                            & (count_unmasked(F.col("masks")) >= 1))
    profit, loss = excursion_labels(F.col("optionPrice"), F.col("hi"), F.col("lo"))
    return anchors.select(
        "quote_id", *CONTRACT_KEY, "intervalTimestamp",
        ticker_code(F.col("underlyingSymbol")).alias("ticker_embedding"),
        option_type_code(F.col("optionType")).alias("option_type_embedding"),
        F.col("vectors").alias("time_series_data"),
        F.col("masks").alias("masking_array"),
        profit.alias("predicted_profit_percentage"),
        loss.alias("predicted_loss_percentage"),
        F.to_date(F.lit(as_of)).alias("run_date"),
        *([F.col("rn").cast("bigint").alias("slice_pos")] if keep_slice_pos else []))


def label_runs(quotes: DataFrame, ledger: DataFrame | None, moments: DataFrame | None,
               runs: list[dt.datetime], hours: float = LOOKBACK_HOURS,
               steps: int = WINDOW_STEPS, horizon: int = LABEL_HORIZON) -> DataFrame:
    """The examples of a whole sequence of labelling runs, in one pass.

    Running ``build_training_set`` at each time in ``runs`` (ascending), with
    each run's anchors added to the ledger before the next, gives exactly
    these rows.  An anchor's window, labels and vector do not depend on the
    run: only eligibility does.  It is eligible in run r when the row
    ``steps - 1`` places back is inside r's lookback and its ``horizon``-th
    later in-market row is at or before r's as_of.  The ledger then keeps it
    out of later runs, so it belongs to the first eligible run: the earliest
    run at or after its last future row, provided that run's lookback still
    reaches back to the start of its window.  One windowed pass over the
    history replaces one pass per run.
    """
    runs = sorted(runs)
    if not runs:
        raise ValueError("no labelling runs")
    last = runs[-1]
    extra = ["normalizedData"] if stores_vectors(quotes) else []
    rows = flag_labeled(known_tickers(quotes).where(F.col("intervalTimestamp") <= F.lit(last))
                        .select(*SLICE_COLUMNS, *extra), ledger)
    rows = without_replays(with_vectors(rows, quotes, moments, last))
    rows = rows.withColumn("in_market", market_hours(F.col("intervalTimestamp")))
    rows = with_feature_window(rows, steps)
    rows = rows.withColumn("_first_ts", F.lag("intervalTimestamp", steps - 1).over(series()))
    rows = with_forward_extrema(rows.where(F.col("in_market")), horizon)
    rows = rows.withColumn("_last_ts", F.lead("intervalTimestamp", horizon).over(series()))
    run_times = F.array(*[F.lit(r) for r in runs])
    first_run = F.element_at(F.filter(run_times, lambda r: r >= F.col("_last_ts")), 1)
    span = F.expr(f"INTERVAL {int(hours * 60)} MINUTES")
    rows = rows.withColumn("_run", F.when(F.col("_last_ts").isNotNull(), first_run))
    anchors = rows.where(
        F.col("_run").isNotNull()
        & F.col("_first_ts").isNotNull()
        & (F.col("_first_ts") >= F.col("_run") - span)
        & (F.col("n_future") == horizon)
        & F.col("optionPrice").isNotNull()
        & ~F.col("_labeled"))
    anchors = anchors.where(all_steps_valid(F.col("vectors"))
                            & (count_unmasked(F.col("masks")) >= 1))
    profit, loss = excursion_labels(F.col("optionPrice"), F.col("hi"), F.col("lo"))
    return anchors.select(
        "quote_id", *CONTRACT_KEY, "intervalTimestamp",
        ticker_code(F.col("underlyingSymbol")).alias("ticker_embedding"),
        option_type_code(F.col("optionType")).alias("option_type_embedding"),
        F.col("vectors").alias("time_series_data"),
        F.col("masks").alias("masking_array"),
        profit.alias("predicted_profit_percentage"),
        loss.alias("predicted_loss_percentage"),
        F.to_date("_run").alias("run_date"))


def label_excursions(quotes: DataFrame, as_of: dt.datetime, hours: float = LOOKBACK_HOURS,
                     min_rows: int = WINDOW_STEPS, horizon: int = LABEL_HORIZON,
                     known_only: bool = True) -> DataFrame:
    """Best and worst percent move over the next ``horizon`` in-market quotes.

    The labelling slice without vectors or ledger: contracts need ``min_rows``
    slice rows, and anchors ``horizon`` in-market rows after them.
    """
    rows = lookback(quotes, as_of, hours)
    if known_only:
        rows = known_tickers(rows)
    rows = without_replays(rows.select("quote_id", *CONTRACT_KEY, "intervalTimestamp",
                                       "captured_at", "optionPrice"))
    whole = series().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("_n", F.count(F.lit(1)).over(whole))
    rows = rows.where(market_hours(F.col("intervalTimestamp")))
    rows = with_forward_extrema(rows, horizon)
    rows = rows.where((F.col("_n") >= min_rows) & (F.col("n_future") == horizon))
    profit, loss = excursion_labels(F.col("optionPrice"), F.col("hi"), F.col("lo"))
    return rows.select("quote_id", *CONTRACT_KEY, "intervalTimestamp",
                       profit.alias("profit_pct"), loss.alias("loss_pct"))


def forward_extrema(quotes: DataFrame, as_of: dt.datetime, hours: float = LOOKBACK_HOURS,
                    horizon: int = LABEL_HORIZON) -> DataFrame:
    """hi and lo over the next ``horizon`` in-market quotes of each slice row."""
    rows = without_replays(training_slice(quotes, as_of, hours)
                           .select("quote_id", *CONTRACT_KEY, *SERIES_ORDER[:2], "optionPrice"))
    rows = with_forward_extrema(rows.where(market_hours(F.col("intervalTimestamp"))), horizon)
    return rows.where(F.col("n_future") == horizon).select("quote_id", "hi", "lo")
