"""Row selection, lookups and ordering over the stored quotes table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainline.constants import CONTRACT_KEY, LOOKBACK_HOURS, SERIES_ORDER, TICKERS
from chainline.functions.features import ticker_code
from chainline.operators.ordering import global_positions
from chainline.operators.windows import without_replays


def drop_replays(quotes: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per quote_id.  Replays are exact copies, so any copy will do.

    Equal ids mean equal rows, so a hash ``distinct`` keeps the same rows as a
    dedup on the id, without the sort that a first-value aggregate over text
    columns would need.  Rows are hash-partitioned on ``by`` first (default
    quote_id; any key that an id determines works, such as the contract key),
    and the distinct runs inside that partitioning, so a caller can choose the
    partitioning its next step needs and save that exchange.  Two polls of one
    contract in one bucket carry different ids and both stay.
    """
    return quotes.repartition(*(by or ["quote_id"])).distinct()


def first_copies(rows: DataFrame, order: list[str]) -> DataFrame:
    """One row per quote_id of rows that are needed in ``order``, which ends in the id.

    Where a later step sorts anyway, this takes no memory besides that sort.  Rows must be
    partitioned by columns of ``order``, or they are shuffled once more.
    """
    copy = F.row_number().over(Window.partitionBy(*order).orderBy(order[-1]))
    return rows.withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def replay_counts(quotes: DataFrame) -> DataFrame:
    """One row per quote_id with the number of stored copies."""
    return (quotes.groupBy("quote_id")
            .agg(F.first("captured_at").alias("captured_at"),
                 F.count(F.lit(1)).alias("n_copies")))


def max_captured_at(quotes: DataFrame) -> dt.datetime:
    """The default ``as_of``: the newest capture time in the table (one scalar), in UTC.

    It is read as a number, since a collected timestamp would follow the
    time zone of the machine that runs the driver.
    """
    return capture_span(quotes)[1]


def capture_span(quotes: DataFrame) -> tuple[dt.datetime | None, dt.datetime | None]:
    """The first and last capture time in UTC; nulls for an empty table."""
    start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    ends = quotes.agg(F.unix_micros(F.min("captured_at")), F.unix_micros(F.max("captured_at"))).first()
    return tuple(None if end is None else start + dt.timedelta(microseconds=end) for end in ends)


#: A capture snaps to an interval at most a few minutes away.
CAPTURE_SLACK = dt.timedelta(hours=1)


def on_dates(quotes: DataFrame, start: dt.datetime, end: dt.datetime | None = None) -> DataFrame:
    """Only the date partitions with quotes captured from ``start`` to ``end`` (UTC).

    A range of times can't choose partitions by itself.  A table without the column
    ``row_date`` stays as it is, and so does the caller's own filter on times.
    """
    if "row_date" not in quotes.columns:
        return quotes
    rows = quotes.where(F.col("row_date") >= F.lit((start - CAPTURE_SLACK).date()))
    return rows if end is None else rows.where(F.col("row_date") <= F.lit((end + CAPTURE_SLACK).date()))


def lookback(quotes: DataFrame, as_of, hours: float = LOOKBACK_HOURS) -> DataFrame:
    """Rows with as_of - hours <= intervalTimestamp <= as_of (both inclusive).

    Both bounds are literals, so the predicate reaches the Parquet scan.
    """
    start = as_of - dt.timedelta(hours=hours)
    return on_dates(quotes, start, as_of).where(F.col("intervalTimestamp").between(F.lit(start), F.lit(as_of)))


def known_tickers(quotes: DataFrame) -> DataFrame:
    """Rows whose underlying is in the fixed vocabulary (exact, case-sensitive)."""
    return quotes.where(F.col("underlyingSymbol").isin(TICKERS))


def series_window(descending: bool = False) -> Window:
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in SERIES_ORDER]
    return Window.partitionBy(*CONTRACT_KEY).orderBy(*order)


def contract_filter(symbol: str, expiration, strike: float, option_type: str) -> Column:
    return ((F.col("underlyingSymbol") == F.lit(symbol))
            & (F.col("expirationDate") == F.lit(expiration))
            & (F.col("strikePrice") == F.lit(float(strike)))
            & (F.col("optionType") == F.lit(option_type)))


def contract_series(quotes: DataFrame, symbol: str, expiration, strike: float,
                    option_type: str, start=None, end=None, only_unlabeled: bool = False,
                    labeled_ids: DataFrame | None = None, descending: bool = False,
                    limit: int = 0) -> DataFrame:
    """One contract's rows in series order with a 0-based ``pos``.

    The key predicate and the optional bounds are pushed to the scan.  The
    series of one contract is bounded (one row per poll while it is listed),
    so a global ordering over it is cheap.
    """
    rows = quotes.where(contract_filter(symbol, expiration, strike, option_type))
    if start is not None:
        rows = rows.where(F.col("intervalTimestamp") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("intervalTimestamp") <= F.lit(end))
    if only_unlabeled and labeled_ids is not None:
        rows = rows.join(labeled_ids.select("quote_id").distinct(), "quote_id", "left_anti")
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in SERIES_ORDER]
    rows = rows.withColumn("pos", F.row_number().over(Window.orderBy(*order)) - 1)
    if limit and limit > 0:
        rows = rows.where(F.col("pos") < limit)
    return rows.withColumn("pos", F.col("pos").cast("bigint"))


def busiest_contract(quotes: DataFrame, symbol: str):
    """The contract of ``symbol`` with the most rows; ties by smallest key."""
    row = (quotes.where(F.col("underlyingSymbol") == symbol)
           .groupBy(*CONTRACT_KEY).count()
           .orderBy(F.desc("count"), "expirationDate", "strikePrice", "optionType")
           .first())
    return None if row is None else (row[0], row[1], row[2], row[3])


def scan_quotes(quotes: DataFrame, sort_key: str = "intervalTimestamp",
                descending: bool = False, limit: int = 0) -> DataFrame:
    """Full scan in (sort_key, quote_id, captured_at) order with a 0-based ``pos``.

    Nulls sort first ascending and, the order being reversed as a whole, last
    descending.  With a limit Spark plans a top-k (TakeOrderedAndProject);
    without one, positions come from a range-partitioned sort so no single
    task sees the whole table.
    """
    keys = [sort_key, "quote_id", "captured_at"]
    if descending:
        order = [F.col(k).desc_nulls_last() for k in keys]
    else:
        order = [F.col(k).asc_nulls_first() for k in keys]
    if limit and limit > 0:
        top = quotes.orderBy(*order).limit(limit)
        return top.withColumn("pos", (F.row_number().over(Window.orderBy(*order)) - 1)
                              .cast("bigint"))
    return global_positions(quotes, order)


def distinct_contracts(quotes: DataFrame, start) -> DataFrame:
    """Distinct contract keys quoted at or after ``start`` (partial aggregation)."""
    return (quotes.where(F.col("intervalTimestamp") >= F.lit(start))
            .select(*CONTRACT_KEY).distinct())


def contracts_with_history(quotes: DataFrame, as_of, min_rows: int = 40,
                           hours: float = LOOKBACK_HOURS) -> DataFrame:
    """Contracts with at least ``min_rows`` distinct quotes in the lookback."""
    rows = drop_replays(lookback(quotes, as_of, hours).select("quote_id", *CONTRACT_KEY),
                        by=CONTRACT_KEY)
    return (rows.groupBy(*CONTRACT_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") >= min_rows))


def bucket_conflicts(quotes: DataFrame) -> DataFrame:
    """Contracts polled more than once within one 5-minute bucket."""
    rows = without_replays(quotes.select("quote_id", *CONTRACT_KEY, "intervalTimestamp", "captured_at"))
    # quotes of one bucket are neighbours in their series, so only those with such a neighbour are counted
    shared = [F.coalesce(beside("intervalTimestamp").over(series_window()) == F.col("intervalTimestamp"), F.lit(False))
              for beside in (F.lag, F.lead)]
    return (rows.withColumn("_shared", shared[0] | shared[1]).where("_shared")
            .groupBy(*CONTRACT_KEY, "intervalTimestamp")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min("captured_at").alias("first_capture"),
                 F.max("captured_at").alias("last_capture"))
            .where(F.col("n") > 1))


def quotes_by_ids(quotes: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored quotes whose id appears in ``ids`` (a left-semi join; replays once)."""
    return drop_replays(quotes.join(ids.select("quote_id"), "quote_id", "left_semi"))


def latest_quote(quotes: DataFrame, contracts: DataFrame, as_of) -> DataFrame:
    """Newest quote of each listed contract with intervalTimestamp <= as_of.

    The contracts are semi-joined first so only their rows reach the
    aggregation; ``max_by`` keeps one row per contract in a partial aggregate.
    """
    keys = contracts.select(*CONTRACT_KEY).distinct()
    rows = (quotes.where(F.col("intervalTimestamp") <= F.lit(as_of))
            .join(keys, CONTRACT_KEY, "left_semi"))
    best = F.max_by(F.struct("quote_id", "optionPrice", "intervalTimestamp", "captured_at"),
                    F.struct(*SERIES_ORDER))
    return (rows.groupBy(*CONTRACT_KEY).agg(best.alias("q"))
            .select(*CONTRACT_KEY, "q.quote_id", "q.optionPrice",
                    F.col("q.intervalTimestamp").alias("latest_ts")))


def seeded_hash(col: Column, seed: int) -> Column:
    """A reproducible pseudo-random 64-bit key for shuffling and sampling."""
    return F.xxhash64(F.lit(int(seed)), col)


def sample_quotes(quotes: DataFrame, n: int = 100, seed: int = 17,
                  cycle_minutes: int = 5) -> DataFrame:
    """Up to ``n`` distinct ids from the newest poll cycle, without replacement.

    Ids are ordered by a seeded hash of the id, so every id is equally likely
    and the same seed gives the same ids.  ``limit`` here is the sampling
    feature itself; Spark keeps only a per-partition top-n before merging.
    """
    newest = quotes.agg(F.max("captured_at")).first()[0]
    if newest is None:
        return quotes.select("quote_id").limit(0)
    import datetime as _dt
    start = newest - _dt.timedelta(minutes=cycle_minutes)
    fresh = (quotes.where((F.col("captured_at") > F.lit(start))
                          & (F.col("captured_at") <= F.lit(newest)))
             .select("quote_id").distinct())
    return (fresh.orderBy(seeded_hash(F.col("quote_id"), seed), "quote_id")
            .limit(n))


def scope_chain(quotes: DataFrame, max_days: int = 14, strikes: int = 10) -> DataFrame:
    """Per snapshot and expiry, keep the ``strikes`` strikes nearest the underlying.

    A snapshot is (underlyingSymbol, captured_at).  Strikes are ranked by
    (|strike - underlying|, strike) with ``dense_rank`` so both option types of
    one strike share a rank.  The partition is one snapshot's expiry: a few
    dozen rows, whatever the size of the table.
    """
    days = F.datediff(F.col("expirationDate"), F.to_date("captured_at"))
    rows = quotes.where((days >= 0) & (days <= max_days))
    w = (Window.partitionBy("underlyingSymbol", "captured_at", "expirationDate")
         .orderBy(F.abs(F.col("strikePrice") - F.col("underlyingPrice")), F.col("strikePrice")))
    return (rows.withColumn("strike_rank", F.dense_rank().over(w).cast("int"))
            .where(F.col("strike_rank") <= strikes))


def mark_labeled(quotes: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per distinct quote id; hasBeenLabeled when the ledger lists it."""
    ids = ledger.select("quote_id").distinct().withColumn("_hit", F.lit(True))
    return (quotes.select("quote_id").distinct()
            .join(ids, "quote_id", "left")
            .select("quote_id", F.coalesce("_hit", F.lit(False)).alias("hasBeenLabeled")))


def with_ticker_code(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn("ticker_code", ticker_code(F.col("underlyingSymbol")))


def missed_runs(quotes: DataFrame, starts: DataFrame) -> DataFrame:
    """Unbroken stretches of collector runs that a contract's history lacks.

    ``starts`` has the ``fetched_at`` of each run, which lasts until the next one.  Runs
    are numbered, so a gap is a jump in the numbers under which a contract has quotes.
    ``ticker_missed`` counts the runs of a gap without any quote of its ticker.
    """
    starts = starts.select("fetched_at").distinct()
    # A capture's run is the number of starts up to it: those of earlier days, and those of its own day.
    times = quotes.select(F.col("captured_at").alias("at")).distinct().withColumn("starts", F.lit(0))
    line = starts.select(F.col("fetched_at").alias("at"), F.lit(1).alias("starts")).unionByName(times).withColumn("day", F.to_date("at"))
    days = line.groupBy("day").agg(F.sum("starts").alias("earlier")).select(
        "day", (F.sum("earlier").over(Window.orderBy("day")) - F.col("earlier")).alias("earlier"))
    numbered = (line.withColumn("run", F.sum("starts").over(Window.partitionBy("day").orderBy("at"))).join(days, "day")
                .select("at", "starts", (F.col("run") + F.col("earlier")).alias("run")))
    runs = numbered.where("starts = 1").select("run", F.col("at").alias("fetched_at"))
    placed = numbered.where("starts = 0 AND run > 0").select("run", F.col("at").alias("captured_at"))
    present = quotes.select(*CONTRACT_KEY, "captured_at").join(placed, "captured_at").drop("captured_at").distinct()

    def with_jumps(rows: DataFrame, key: list[str]) -> DataFrame:
        before = F.lag("run").over(Window.partitionBy(*key).orderBy("run"))
        return rows.withColumn("before", before).where(F.col("run") > F.col("before") + 1)

    gaps = with_jumps(present, CONTRACT_KEY)
    seen = present.groupBy("underlyingSymbol").agg(F.sort_array(F.collect_set("run")).alias("seen"))
    absent = (F.col("run") - F.col("before") - 1 - F.size(F.filter("seen", lambda run: (run > F.col("before")) & (run < F.col("run")))))
    first, last = (runs.select(F.col("run").alias(at), F.col("fetched_at").alias(name)) for at, name in (("_first", "first_missed"), ("_last", "last_missed")))
    return (gaps.join(seen, "underlyingSymbol").withColumn("_first", F.col("before") + 1).withColumn("_last", F.col("run") - 1)
            .select(*CONTRACT_KEY, "_first", "_last", (F.col("_last") - F.col("_first") + 1).cast("bigint").alias("runs"),
                    absent.cast("bigint").alias("ticker_missed"))
            .join(first, "_first").join(last, "_last")
            .select(*CONTRACT_KEY, "first_missed", "last_missed", "runs", "ticker_missed"))
