"""Mix document sources to target weights by a low-discrepancy schedule.

The mix is a row of slots, each for a block of equally many words.  Multiples of
the golden ratio, taken modulo 1, fall on the sources' cumulative weights and so
deal the slots out: every stretch of the mix, short or long, holds each source
close to its weight.  A source's slots are numbered, and its n-th slot takes the
n-th block of that source's shuffled documents, starting over after the last.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainline.llm.running import with_running_total
from chainline.llm.storage import store
from chainline.llm.words import word_count

GOLDEN = (math.sqrt(5) - 1) / 2

#: Cells of [0, 1) in which slots look for their source.
CELLS = 1024


def row_key(columns: Sequence[str] = ("doc_id", "source", "text")) -> Column:
    """Identifies a document row by its content; exact repeats of a row share a key."""
    return F.xxhash64(*columns)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """The words each source gives to the mix: ``source, source_size, target``.

    ``weights`` go to the sources in code-point order, null last, and repeat.  The mix
    has ``share`` times all words.  No source gives more than ``max_repeats`` times
    its size; what it can't give goes to the others by weight.
    """
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
                           % len(weights) + 1).cast("int"))
    # Filling up in the order in which sources reach their limit, the level of the others
    # rises with each source that is full, and falls once one is counted full that isn't.
    filling = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(0, Window.unboundedFollowing)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("_weight", weight)
            .withColumn("_limit", F.col("source_size") * float(max_repeats))
            .withColumn("_full_at", F.col("_limit") / F.col("_weight"))
            .withColumn("_level", (F.sum("source_size").over(everything) * float(share)
                                   - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0)))
                        / F.sum("_weight").over(later))
            .withColumn("target", F.least(F.col("_limit"), F.col("_weight") * F.max("_level").over(everything)))
            .select("source", "source_size", "target"))


def schedule(targets: DataFrame, total: float, block_words: int) -> DataFrame:
    """The mix's slots: ``slot, source, source_size, first_word, end_word``.

    The word positions run through the source's shuffled documents; a position past
    their end stands for the same documents once more.
    """
    spark = targets.sparkSession
    slots = math.ceil(total / block_words)
    by_place = Window.orderBy(F.col("source").asc_nulls_last())
    # 2**20 slots at a time, so that large slot numbers keep their digits
    high, low = F.floor(F.col("slot") / 2**20), F.col("slot") % 2**20
    points = (spark.range(slots).withColumnRenamed("id", "slot")
              .withColumn("_point", (high * (2**20 * GOLDEN % 1) + low * GOLDEN) % 1.0)
              .withColumn("_cell", F.floor(F.col("_point") * CELLS)))
    places = (targets.where("target > 0")
              .withColumn("_needed", F.ceil(F.round("target") / block_words))
              .withColumn("_from", F.coalesce(F.sum("target").over(
                  by_place.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)) / float(total or 1))
              .withColumn("_to", F.lead("_from", 1, 1.0).over(by_place)))
    cells = places.withColumn("_cell", F.explode(F.sequence(
        F.floor(F.col("_from") * CELLS), F.least(F.floor(F.col("_to") * CELLS), F.lit(CELLS - 1)))))
    dealt = (points.join(cells, "_cell")
             .where("_point >= _from AND _point < _to")
             .withColumn("_part", F.floor(F.col("slot") / max(1, math.isqrt(slots)))))
    # a struct is never null, so slots without a source are numbered like all others
    ranked = with_running_total(dealt.withColumn("_source", F.struct("source")), ["_source", "source_size", "target", "_needed"], "_part", ["slot"],
                                F.lit(1), "_rank")
    # The points leave a source a few slots above or below its target; the end of the mix settles that.
    counts = ranked.groupBy("source").agg(F.count("*").alias("_dealt"))
    short = (places.join(counts, places["source"].eqNullSafe(counts["source"]), "left").drop(counts["source"])
             .withColumn("_dealt", F.coalesce("_dealt", F.lit(0))).where("_dealt < _needed")
             .withColumn("_rank", F.explode(F.sequence("_dealt", F.col("_needed") - 1)))
             .withColumn("slot", F.lit(slots) + F.col("_rank")))
    columns = ["slot", "source", "source_size", "target", "_rank"]
    first = F.col("_rank") * block_words
    return (ranked.where("_rank < _needed").select(*columns).unionByName(short.select(*columns))
            .select("slot", "source", "source_size", first.alias("first_word"),
                    F.least(first + block_words, F.round("target").cast("long")).alias("end_word")))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                max_repeats: float = 2.0, block_words: int = 256, seed: int = 17) -> DataFrame:
    """What a weighted mix takes of each document.

    Returns a row for each document: ``row_key, doc_id, size, source, source_size,
    target, taken, first_slot``.  ``taken`` counts words with repeats, ``first_slot``
    is the document's first place in the mix (null if it has none).  A null text has
    no words and is never taken; a null source is a source of its own; exact repeats
    of a row share evenly what is taken of them.  Runs with the same ``seed`` agree.
    ``max_repeats`` may be at most 2.
    """
    if not 0 < max_repeats <= 2:
        raise ValueError("max_repeats must lie above 0 and at most at 2")
    sizes = store(documents.select(row_key().alias("row_key"), "doc_id", "source", word_count(F.col("text")).alias("size")),
                  "mix-sizes")
    targets = store(source_targets(sizes, weights, share, max_repeats), "mix-targets")
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    parts = max(1, math.isqrt(sizes.count()))

    shuffled = (sizes.where("size > 0")
                .withColumn("_order", F.pmod(F.xxhash64("row_key", F.lit(seed)), F.lit(2**40)))
                .withColumn("_part", F.floor(F.col("_order") * parts / 2**40))
                .withColumn("_source", F.struct("source")))
    placed = with_running_total(shuffled, ["_source"], "_part", ["_order", "row_key"], F.col("size"), "_start")
    pieces = (placed.withColumn("_end", F.col("_start") + F.col("size"))
              .withColumn("_block", F.explode(F.sequence(F.floor(F.col("_start") / block_words),
                                                         F.floor((F.col("_end") - 1) / block_words))))
              .select("row_key", "_source", "_block", F.greatest("_start", F.col("_block") * block_words).alias("_start"),
                      F.least("_end", (F.col("_block") + 1) * block_words).alias("_end")))

    passes = F.array(*(F.struct(
        (F.greatest("first_word", F.col("source_size") * p) - F.col("source_size") * p).alias("lo"),
        (F.least("end_word", F.col("source_size") * (p + 1)) - F.col("source_size") * p).alias("hi")) for p in (0, 1)))
    taken_blocks = (schedule(targets, total, block_words)
                    .select("slot", F.struct("source").alias("_source"), F.inline(passes)).where("lo < hi")
                    .withColumn("_block", F.explode(F.sequence(F.floor(F.col("lo") / block_words),
                                                               F.floor((F.col("hi") - 1) / block_words)))))
    taken = (pieces.join(taken_blocks, ["_source", "_block"])
             .withColumn("_words", F.least("_end", "hi") - F.greatest("_start", "lo")).where("_words > 0")
             .groupBy("row_key").agg(F.sum("_words").alias("_words"), F.min("slot").alias("first_slot")))
    repeats = sizes.groupBy("row_key").agg(F.count("*").alias("_repeats"))
    known = targets.withColumnRenamed("source", "_of")
    return (sizes.join(taken.join(repeats, "row_key"), "row_key", "left")
            .join(known, F.col("source").eqNullSafe(F.col("_of")))
            .select("row_key", "doc_id", "size", "source", "source_size", "target",
                    F.coalesce(F.floor(F.col("_words") / F.col("_repeats")), F.lit(0)).alias("taken"), "first_slot"))
