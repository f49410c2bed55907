"""Jobs over the stored quotes table: selection, lookups, codes and features."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainline.catalog import read_table
from chainline.constants import CONTRACT_KEY, LOOKBACK_HOURS, STAT_FEATURES
from chainline.functions.features import (
    model_feature_values, option_type_code, stat_feature_values, ticker_code)
from chainline.functions.timefns import market_hours as in_market_hours
from chainline.operators import quotes as ops
from chainline.session import work_dir
from chainline.sources import tables

logger = logging.getLogger(__name__)


def _quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "option_quotes")


def drop_replays(spark: SparkSession, root: str) -> DataFrame:
    """One row per quote_id with how many stored copies it had."""
    return ops.replay_counts(_quotes(spark, root))


def lookback(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
             hours: float = LOOKBACK_HOURS) -> DataFrame:
    """Quotes in the 96 hours up to as_of (default: newest capture)."""
    q = _quotes(spark, root)
    as_of = as_of or ops.max_captured_at(q)
    return ops.lookback(q, as_of, hours).select("quote_id", "intervalTimestamp")


def market_hours(spark: SparkSession, root: str) -> DataFrame:
    """Whether each quote's interval lies in the weekday trading clock."""
    q = _quotes(spark, root).select("quote_id", "intervalTimestamp").distinct()
    return q.select("quote_id", in_market_hours(F.col("intervalTimestamp")).alias("in_market"))


def known_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Quotes of vocabulary tickers with their code (replays kept)."""
    q = ops.known_tickers(_quotes(spark, root))
    return q.select("quote_id", ticker_code(F.col("underlyingSymbol")).alias("ticker_code"))


def contract_series(spark: SparkSession, root: str, contract: tuple | None = None,
                    start=None, end=None, only_unlabeled: bool = False,
                    descending: bool = False, limit: int = 0) -> DataFrame:
    """One contract's quotes in series order; default: the busiest NVDA contract."""
    q = _quotes(spark, root)
    contract = contract or ops.busiest_contract(q, "NVDA")
    if contract is None:
        return q.limit(0).select(F.lit(0).cast("bigint").alias("pos"), "quote_id",
                                 "intervalTimestamp", "optionPrice")
    ledger = read_table(spark, root, "labeled_anchors")
    rows = ops.contract_series(q, *contract, start=start, end=end,
                               only_unlabeled=only_unlabeled, labeled_ids=ledger,
                               descending=descending, limit=limit)
    return rows.select("pos", "quote_id", "intervalTimestamp", "optionPrice")


def scan_quotes(spark: SparkSession, root: str, sort_key: str = "intervalTimestamp",
                descending: bool = False, limit: int = 0) -> DataFrame:
    """Full scan with optional sort column, direction and limit."""
    rows = ops.scan_quotes(_quotes(spark, root), sort_key, descending, limit)
    return rows.select("pos", "quote_id", "intervalTimestamp")


def distinct_contracts(spark: SparkSession, root: str, start=None) -> DataFrame:
    """Contracts quoted at or after start (default: as_of - 96 h)."""
    q = _quotes(spark, root)
    if start is None:
        start = ops.max_captured_at(q) - dt.timedelta(hours=LOOKBACK_HOURS)
    return ops.distinct_contracts(q, start)


def contracts_with_history(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Contracts with at least 40 distinct quotes in the lookback."""
    q = _quotes(spark, root)
    return ops.contracts_with_history(q, as_of or ops.max_captured_at(q))


def bucket_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Contracts polled more than once in one 5-minute bucket."""
    return ops.bucket_conflicts(_quotes(spark, root))


def quotes_by_ids(spark: SparkSession, root: str) -> DataFrame:
    """Stored quotes whose ids the model service scored."""
    ids = read_table(spark, root, "model_scores").select("quote_id")
    return ops.quotes_by_ids(_quotes(spark, root), ids).select("quote_id", "captured_at", "optionPrice")


def latest_quote(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Newest quote of each picked contract at or before as_of."""
    q = _quotes(spark, root)
    picks = read_table(spark, root, "paper_picks")
    rows = ops.latest_quote(q, picks, as_of or ops.max_captured_at(q))
    return rows.select(*CONTRACT_KEY, "quote_id", "optionPrice")


def sample_quotes(spark: SparkSession, root: str, n: int = 100, seed: int = 17) -> DataFrame:
    """Up to n distinct ids of the newest poll cycle, seeded."""
    return ops.sample_quotes(_quotes(spark, root), n, seed)


def scope_chain(spark: SparkSession, root: str) -> DataFrame:
    """Rows among the ten strikes nearest the underlying, per snapshot and expiry."""
    return ops.scope_chain(_quotes(spark, root)).select("quote_id", "strike_rank")


def mark_labeled(spark: SparkSession, root: str) -> DataFrame:
    """Flag each distinct quote that the ledger lists."""
    return ops.mark_labeled(_quotes(spark, root), read_table(spark, root, "labeled_anchors"))


def encode_categories(spark: SparkSession, root: str) -> DataFrame:
    """Codes of each distinct (ticker, option type) pair."""
    pairs = _quotes(spark, root).select("underlyingSymbol", "optionType").distinct()
    return pairs.select("underlyingSymbol", "optionType",
                        ticker_code(F.col("underlyingSymbol")).alias("ticker_code"),
                        option_type_code(F.col("optionType")).alias("type_code"))


def stat_features(spark: SparkSession, root: str) -> DataFrame:
    """The ten statistics values of each distinct quote."""
    q = ops.drop_replays(_quotes(spark, root))
    return q.select("quote_id", F.array(*stat_feature_values()).alias("values"))


def model_features(spark: SparkSession, root: str) -> DataFrame:
    """The eleven model values (before scaling) of each distinct quote."""
    q = ops.drop_replays(_quotes(spark, root))
    return q.select("quote_id", F.array(*model_feature_values()).alias("values"))


def append_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Append the quotes to a fresh store twice; the store keeps one row per id."""
    store = work_dir(spark, "quotes") + "/option_quotes"
    batch = _quotes(spark, root)
    tables.append_quotes(batch, store)
    stored = tables.append_quotes(batch, store)
    return stored.select("quote_id", *CONTRACT_KEY, "intervalTimestamp", "captured_at", "row_date")


def apply_retention(spark: SparkSession, root: str, as_of=None, keep_days: int = 7) -> DataFrame:
    """Quotes kept by the 7-day retention, rewritten into a fresh table.

    The number removed is logged and stored beside the table, in ``retention_runs``.
    """
    q = _quotes(spark, root)
    as_of = as_of or ops.max_captured_at(q)
    store = work_dir(spark, "retention")
    kept, removed = tables.apply_retention(spark, q, f"{store}/option_quotes", as_of, keep_days)
    logger.info("retention of %d days before %s removed %d quotes", keep_days, as_of, removed)
    (spark.createDataFrame([(as_of, keep_days, removed)], "as_of timestamp, keep_days int, removed bigint")
     .write.parquet(f"{store}/retention_runs"))
    return kept.select("quote_id", "intervalTimestamp", "captured_at", "optionPrice")


def missed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Where each contract's history lacks runs of the collector, and how often its whole ticker did."""
    return ops.missed_runs(_quotes(spark, root), read_table(spark, root, "market_sessions"))


STAT_FEATURE_NAMES = STAT_FEATURES
