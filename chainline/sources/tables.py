"""Stored tables: quotes, moments, training examples, the ledger and picks.

All tables are Parquet folders.  Quotes are partitioned by UTC date and
sorted by contract and time inside each file, so a contract or time predicate
skips row groups.  Writes are idempotent: rows already stored (by id) are not
written again, so a replayed batch changes nothing.  Rewrites go to a new
folder and the table pointer is never a path this code did not create.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainline.constants import CONTRACT_KEY, RETENTION_DAYS, SERIES_ORDER
from chainline.operators.quotes import first_copies
from chainline.schemas import MOMENTS
from chainline.session import cut_lineage


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this code created in the same run (never an input path)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if fs.exists(p):
        fs.delete(p, True)


def laid_out(rows: DataFrame, date_col: str, order: list[str]) -> DataFrame:
    """Range-partition on (date, order...) and sort within partitions before a write.

    Each task then holds a contiguous, sorted slice of one or a few dates, so
    a busy date is spread over many tasks and files instead of landing in one,
    and every file's row groups are ordered by contract and time.
    """
    return (rows.repartitionByRange(date_col, *order)
            .sortWithinPartitions(date_col, *order))


def read_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    if _exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], like.schema)


# ---------------------------------------------------------------- quotes

def distinct_laid_out(quotes: DataFrame) -> DataFrame:
    """One row per quote_id, laid out by ``row_date``, contract and time, in a single shuffle.

    Copies of a quote share all of that order, so they meet where they are sorted.
    """
    # A window doesn't keep a partitioning by a floating-point column; ids tell strikes apart by six decimals.
    order = ["row_date", *("_strike" if name == "strikePrice" else name for name in CONTRACT_KEY), *SERIES_ORDER]
    rows = quotes.withColumn("_strike", F.col("strikePrice").try_cast("decimal(20,6)")).repartitionByRange(*order)
    return first_copies(rows, order).sortWithinPartitions(*order).drop("_strike")


def append_quotes(batch: DataFrame, table: str) -> DataFrame:
    """Append a batch to the quotes table, one row per quote_id.

    Only ids that aren't stored yet are appended, so replays add nothing, and a
    batch without any is told by its ids alone.  Files are partitioned by ``row_date``
    (UTC date of intervalTimestamp) and sorted by contract and time.
    """
    spark = batch.sparkSession
    rows = batch.withColumn("row_date", F.to_date("intervalTimestamp"))
    schema = rows.schema  # declared on every read, since a table without rows has no files to tell it
    if _exists(spark, table):
        stored = spark.read.schema(schema).parquet(table).select("row_date", "quote_id")
        new = cut_lineage(rows.select("row_date", "quote_id").join(stored, ["row_date", "quote_id"], "left_anti")
                          .select(F.col("quote_id").alias("_new")).distinct())
        if new.isEmpty():
            return spark.read.schema(schema).parquet(table)
        rows = rows.join(new, F.col("quote_id").eqNullSafe(F.col("_new")), "left_semi")
    distinct_laid_out(rows).write.mode("append").partitionBy("row_date").parquet(table)
    return spark.read.schema(schema).parquet(table)


def apply_retention(spark: SparkSession, quotes: DataFrame, out_table: str, as_of: dt.datetime,
                    keep_days: int = RETENTION_DAYS) -> tuple[DataFrame, int]:
    """Write the quotes kept by retention (intervalTimestamp >= cutoff) to ``out_table``.

    Rows exactly at the cutoff stay.  Partitions that end up empty are simply
    not written, and only the boundary day is rewritten row by row.  Returns
    the kept table and the number of rows removed.
    """
    cutoff = as_of - dt.timedelta(days=keep_days)
    kept = quotes.where(F.col("intervalTimestamp") >= F.lit(cutoff))
    (laid_out(kept.withColumn("row_date", F.to_date("intervalTimestamp")), "row_date",
              [*CONTRACT_KEY, *SERIES_ORDER])
     .write.mode("overwrite").partitionBy("row_date").parquet(out_table))
    stored = spark.read.schema(kept.schema).parquet(out_table)
    totals = quotes.agg(F.count(F.lit(1))).first()[0]
    kept_n = stored.agg(F.count(F.lit(1))).first()[0]
    return stored, int(totals - kept_n)


def upsert_features(table: str, updates: DataFrame) -> DataFrame:
    """Set ``normalizedData`` by quote_id in the stored table; others keep their vector.

    Only date partitions holding an updated id are rewritten: the merged
    partitions are staged in a new folder, then swapped in with dynamic
    partition overwrite, which leaves every other partition untouched.  Update
    ids that are not stored are ignored; no row is added or lost.
    """
    spark = updates.sparkSession
    stored = spark.read.parquet(table)
    upd = (updates.select("quote_id", F.col("normalizedData").alias("_new"))
           .dropDuplicates(["quote_id"]))
    touched_dates = (stored.join(upd.select("quote_id"), "quote_id", "left_semi")
                     .select("row_date").distinct())
    touched = stored.join(touched_dates, "row_date", "left_semi")
    merged = (touched.join(upd, "quote_id", "left")
              .withColumn("normalizedData", F.coalesce(F.col("_new"), F.col("normalizedData")))
              .drop("_new"))
    staged = f"{table}__upsert_{uuid.uuid4().hex[:8]}"
    (laid_out(merged, "row_date", [*CONTRACT_KEY, *SERIES_ORDER])
     .write.mode("overwrite").partitionBy("row_date").parquet(staged))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (spark.read.schema(merged.schema).parquet(staged).write.mode("overwrite")
         .partitionBy("row_date").parquet(table))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    _delete_own(spark, staged)
    return spark.read.parquet(table)


# ---------------------------------------------------------------- moments

def replace_moments(moments: DataFrame, table: str) -> DataFrame:
    """Write a new moments table (a full replacement; it is small)."""
    moments.select([f.name for f in MOMENTS.fields]).coalesce(1).write.mode("overwrite").parquet(table)
    return moments.sparkSession.read.parquet(table)


def add_epochs(moments: DataFrame, table: str) -> DataFrame:
    """Store the moments of each ``epoch`` in its own partition; epochs that are stored stay as they are."""
    spark = moments.sparkSession
    if _exists(spark, table):
        closed = spark.read.schema(moments.schema).parquet(table).select("epoch").distinct()
        moments = moments.join(closed, "epoch", "left_anti").select(*moments.columns)
    moments.repartition("epoch").write.mode("append").partitionBy("epoch").parquet(table)
    return spark.read.schema(moments.schema).parquet(table)


def empty_moments(spark: SparkSession, table: str) -> DataFrame:
    """Reset: the moments table becomes empty, with its schema."""
    spark.createDataFrame([], MOMENTS).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


# ------------------------------------------------------ examples & ledger

def _moved_in(spark: SparkSession, staged: str, table: str) -> list[str]:
    """Move the files of every partition that this code staged into ``table``; their new paths.

    A date that the table lacks comes in as a whole folder.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(staged).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    moved = []
    for folder in fs.globStatus(path(f"{staged}/*=*")):
        new = path(table, folder.getPath().getName())
        pairs = [(folder.getPath(), new)]
        if fs.exists(new):
            pairs = [(file.getPath(), path(new, file.getPath().getName())) for file in fs.listStatus(folder.getPath())]
        fs.mkdirs(path(table))
        for source, target in pairs:
            if not fs.rename(source, target):
                raise OSError(f"cannot move {source} to {target}")
            moved.append(target.toString())
    return moved


def append_examples(examples: DataFrame, table: str, ledger_table: str) -> DataFrame:
    """Append one run's examples under their run_date, then record the anchors used.

    Anchors already in the training table are not written again, so a rerun
    adds nothing; an empty run writes no partition.  The ledger is appended
    only after the examples are stored.  Returns the rows written per date.

    Examples are by far the widest rows, so they are written once, where their windows
    were made, and never shuffled.  That leaves each file in contract and time order.
    """
    spark = examples.sparkSession
    rows = examples
    if _exists(spark, table):
        rows = rows.join(spark.read.parquet(table).select("quote_id"), "quote_id", "left_anti")
    staged = f"{table}__staged_{uuid.uuid4().hex[:8]}"
    rows.write.option("compression", "zstd").partitionBy("run_date").parquet(staged)
    moved = _moved_in(spark, staged, table)
    _delete_own(spark, staged)
    counts = []
    if moved:
        fresh = spark.read.schema(rows.schema).option("basePath", table).parquet(*moved)
        counts = fresh.groupBy("run_date").agg(F.count(F.lit(1)).alias("examples")).collect()
        (fresh.select("quote_id", F.current_timestamp().alias("labeled_at"), "run_date")
         .write.mode("append").parquet(ledger_table))
    return spark.createDataFrame([(r["run_date"], r["examples"]) for r in counts],
                                 "run_date date, examples bigint")


def read_training_sets(spark: SparkSession, table: str) -> DataFrame:
    """Every stored example; an error when there are none."""
    if not _exists(spark, table):
        raise FileNotFoundError(f"no training examples under {table}")
    rows = spark.read.parquet(table)
    if rows.limit(1).count() == 0:
        raise FileNotFoundError(f"no training examples under {table}")
    return rows


def export_clean_sample(clean: DataFrame, path: str, n: int = 1,
                        order: list[str] | None = None) -> DataFrame:
    """Write the first ``n`` fully unmasked examples as their own file; none if none.

    The top-n is a TakeOrderedAndProject; it is checkpointed so the emptiness
    check and the write read the same rows.
    """
    order = order or [*CONTRACT_KEY, "intervalTimestamp", "quote_id"]
    sample = cut_lineage(clean.orderBy(*order).limit(n))
    if sample.limit(1).count() == 0:
        return sample
    sample.coalesce(1).write.mode("overwrite").parquet(path)
    return clean.sparkSession.read.parquet(path)


# ------------------------------------------------------------------ picks

def append_picks(picks: DataFrame, table: str) -> DataFrame:
    """Append new picks (one per cycle); a replayed cycle adds nothing."""
    spark = picks.sparkSession
    rows = picks
    if _exists(spark, table):
        rows = rows.join(spark.read.parquet(table).select("cycle_id"), "cycle_id", "left_anti")
    rows.write.mode("append").parquet(table)
    return spark.read.parquet(table)


def write_picks(picks: DataFrame, table: str) -> DataFrame:
    picks.write.mode("overwrite").parquet(table)
    return picks.sparkSession.read.parquet(table)
