"""Streaming ingest and normalisation of landed chain payloads.

Payload files are read with the file stream source; each micro-batch runs the
batch operators inside ``foreachBatch``.  Exactly-once results come from keying
every write by the batch id: quotes and moment partials land in a
``batch_id=N`` partition written with dynamic partition overwrite, so a
replayed batch rewrites its own partition instead of appending again.  A batch
only counts quotes new to the store (ids not written by earlier batches), and
its vectors use the stored totals plus the moments of earlier batches, never
its own stored partial.  The checkpoint records progress, so a restart
resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainline.operators.moments import feature_moments, merge_moments, with_point_in_time_vectors
from chainline.plans.ingest import quotes_from_payloads
from chainline.schemas import MOMENTS
from chainline.sources.chains import checked_chains, quarantine
from chainline.sources.tables import _exists


def _overwrite_partition(df: DataFrame, path: str, *parts: str) -> None:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*parts).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


class StreamStore:
    """Folders of one streaming pipeline: quotes, moment partials, quarantine, checkpoint.

    Quotes are partitioned by (row_date, batch_id): a replayed batch rewrites
    only its own partitions, and the duplicate check reads only the dates a
    batch touches.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.quotes = f"{self.root}/option_quotes"
        self.partials = f"{self.root}/moment_partials"
        self.quarantine = f"{self.root}/chain_quarantine"
        self.checkpoint = f"{self.root}/_checkpoint"

    def stored_quotes(self, spark: SparkSession, before_batch: int | None = None,
                      schema: str | StructType | None = None) -> DataFrame | None:
        """What is stored; a ``schema`` makes that safe while no batch has stored a row."""
        if not _exists(spark, self.quotes):
            return None
        rows = spark.read.schema(schema).parquet(self.quotes) if schema else spark.read.parquet(self.quotes)
        if before_batch is not None:
            rows = rows.where(F.col("batch_id") < before_batch)
        return rows

    def moments(self, spark: SparkSession, base: DataFrame | None,
                before_batch: int | None = None) -> DataFrame:
        """Base totals plus the partials of batches before ``before_batch``."""
        total = base if base is not None else spark.createDataFrame([], MOMENTS)
        if _exists(spark, self.partials):
            parts = spark.read.schema(StructType([*MOMENTS.fields]).add("batch_id", "bigint")).parquet(self.partials)
            if before_batch is not None:
                parts = parts.where(F.col("batch_id") < before_batch)
            total = merge_moments(total, parts.drop("batch_id"))
        return total


def ingest_batch(batch: DataFrame, batch_id: int, store: StreamStore, sessions: DataFrame,
                 base_moments: DataFrame | None, normalize: bool) -> None:
    """Validate, flatten, mask and append one micro-batch; optionally stamp vectors.

    The batch is read several times (quarantine, dates, quotes, moments), so
    it is persisted for the duration instead of re-reading its files.
    """
    batch = batch.persist()
    try:
        _ingest_persisted(batch, batch_id, store, sessions, base_moments, normalize)
    finally:
        batch.unpersist()


def _ingest_persisted(batch: DataFrame, batch_id: int, store: StreamStore, sessions: DataFrame,
                      base_moments: DataFrame | None, normalize: bool) -> None:
    spark = batch.sparkSession
    checked = checked_chains(batch)
    _overwrite_partition(quarantine(checked).withColumn("batch_id", F.lit(batch_id)),
                         store.quarantine, "batch_id")
    rows = quotes_from_payloads(batch, sessions).withColumn("row_date", F.to_date("intervalTimestamp"))
    earlier = store.stored_quotes(spark, batch_id, "quote_id string, row_date date, batch_id bigint")
    if earlier is not None:
        # A quote id fixes its capture time, so a copy stored by an earlier
        # batch sits under the same row_date: only those partitions are read.
        # A micro-batch spans a handful of dates, so the list is small.
        dates = [r[0] for r in rows.select("row_date").distinct().collect()]
        earlier = earlier.where(F.col("row_date").isin(dates)).select("quote_id")
        rows = rows.join(earlier, "quote_id", "left_anti")
    if normalize:
        moments = store.moments(spark, base_moments, before_batch=batch_id)
        # Earlier batches enter through the stored moments; the batch's own
        # open rows are added snapshot by snapshot.
        rows = with_point_in_time_vectors(rows, rows, moments)
        rows = rows.withColumn("hasBeenLabeled", F.lit(False))
    rows = rows.withColumn("batch_id", F.lit(batch_id))
    _overwrite_partition(rows, store.quotes, "row_date", "batch_id")
    if normalize:
        fresh = spark.read.schema(rows.schema).parquet(store.quotes).where(F.col("batch_id") == batch_id)
        partial = feature_moments(fresh).withColumn("batch_id", F.lit(batch_id))
        _overwrite_partition(partial, store.partials, "batch_id")


def run_ingest_stream(spark: SparkSession, landing_dir: str, file_glob: str, payload_schema,
                      sessions: DataFrame, store: StreamStore,
                      base_moments: DataFrame | None = None, normalize: bool = False,
                      max_files_per_trigger: int | None = None):
    """Process every landed payload file available now, then stop (restartable).

    ``landing_dir`` is watched for Parquet files matching ``file_glob``.
    """
    reader = spark.readStream.schema(payload_schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    payloads = reader.parquet(landing_dir)
    query = (payloads.writeStream
             .foreachBatch(lambda df, bid: ingest_batch(df, bid, store, sessions,
                                                        base_moments, normalize))
             .option("checkpointLocation", store.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query
