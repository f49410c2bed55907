"""Remove lines that repeat, exactly or nearly, anywhere in a corpus.

Each distinct line gets a MinHash signature of its character shingles.  Lines that
agree in a band of it share a bucket.  A first pass links lines with one line of each
of their buckets, which settles large families cheaply; a second one compares all
lines of a bucket that are still apart, in blocks and by a finer signature, since large
families of lines that are just too different share buckets too.  What looks similar is
confirmed on the full shingle sets, and linked lines form components, of which one line stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainline.llm.components import connected_components
from chainline.llm.likely import with_likely
from chainline.llm.line_shingles import BAND_VALUES, BANDS, KEPT_BITS, SIGNATURE_TYPE, fine_bits, shared_part, signatures
from chainline.llm.near_dedup import proposed_links
from chainline.llm.storage import store
from chainline.llm.words import WORD, document_key
from chainline.llm.workers import vectorised

#: Similar lines hardly ever agree in this many signature values fewer than expected.
MARGIN = 6
#: An estimate from the finer signature is hardly ever this much too low.
FINE_MARGIN = 0.08


def document_lines(documents: DataFrame) -> DataFrame:
    """Every line that isn't blank: ``doc_id, document, at, line_id, line``."""
    return (documents.select("doc_id", document_key().alias("document"),
                             F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .where(F.col("line").rlike(WORD)).withColumn("line_id", F.xxhash64("line")))


def signed_lines(lines: DataFrame) -> DataFrame:
    """Each distinct line's signature: ``line_id, times, bits, bands``, with low bits of its values and a key for each band."""
    return (lines.select("line_id", vectorised(signatures, SIGNATURE_TYPE)("line").alias("_of")).select("line_id", "_of.*")
            .groupBy("line_id").agg(F.count("*").alias("times"), F.min("bits").alias("bits"),
                                    *(F.min(f"band_{band}").alias(f"band_{band}") for band in range(BANDS)))
            .select("line_id", "times", "bits", F.array(*(f"band_{band}" for band in range(BANDS))).alias("bands")))


def looks_similar(one: Column, other: Column, similarity: float) -> Column:
    """Whether two lines' low bits agree about as often as those of similar lines do."""
    values = BANDS * BAND_VALUES
    differ = one.bitwiseXOR(other)
    differ = reduce(Column.bitwiseOR, (F.shiftrightunsigned(differ, bit) for bit in range(1, KEPT_BITS)), differ)
    differ = differ.bitwiseAND(F.lit(sum(1 << KEPT_BITS * k for k in range(values))))
    expected = values * (similarity + (1 - similarity) / 2**KEPT_BITS)
    return values - F.bit_count(differ) >= expected - MARGIN


def shared_buckets(signed: DataFrame) -> DataFrame:
    """The lines of all buckets that hold several: ``band, line_id, bits``, and ``one``, a line of the bucket.

    Most lines are alone in their buckets, and no later step sees those.  The line chosen
    differs from bucket to bucket.
    """
    buckets = signed.select("line_id", "bits", F.explode("bands").alias("band"))
    several = store(buckets.groupBy("band").count().where("count > 1").select("band"), "line-buckets")
    likely = with_likely(buckets, "band", several, "_likely").where("_likely").drop("_likely")
    shared = store(likely.join(several, "band"), "bucket-lines")
    mixed = F.col("line_id").bitwiseXOR(F.col("band"))
    ones = shared.groupBy("band").agg(F.min(mixed).alias("_least")).select("band", F.col("_least").bitwiseXOR(F.col("band")).alias("one"))
    return store(shared.join(ones, "band"), "shared-buckets")


def pairs_with_one(shared: DataFrame, similarity: float) -> DataFrame:
    """Likely links ``a, b`` of each line with one line of each of its buckets."""
    ones = shared.where("line_id = one").select("band", F.col("bits").alias("_bits"))
    return (shared.where("line_id != one").join(ones, "band").where(looks_similar(F.col("bits"), F.col("_bits"), similarity))
            .select(F.greatest("line_id", "one").alias("a"), F.least("line_id", "one").alias("b")).distinct())


def pairs_apart(apart: DataFrame, signed: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Likely links ``a, b`` between all lines that share a bucket but not a ``part``."""
    several = (apart.groupBy("band").agg(F.min("part").alias("_one"), F.max("part").alias("_other"))
               .where("_one < _other").select("band"))
    members = store(apart.join(several, "band", "left_semi").select("line_id", "part").distinct(), "lines-apart")
    likely = with_likely(signed.select("line_id", "bands"), "line_id", members, "_likely").where("_likely").drop("_likely")
    fine = texts.join(members, "line_id").select("line_id", "part", vectorised(fine_bits, "binary")("line").alias("bits"))
    sets = store(fine.join(likely, "line_id").withColumnRenamed("line_id", "set_id"), "fine-lines")
    return proposed_links(sets, similarity - FINE_MARGIN, all_links=True).select(F.col("b").alias("a"), F.col("a").alias("b"))


def confirmed_pairs(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    side = lambda name: texts.select(F.col("line_id").alias(name), F.col("line").alias(f"_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(vectorised(shared_part, "double")("_a", "_b") >= similarity).select("a", "b"))


def similar_lines(lines: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` that join all lines which share a bucket and are similar enough."""
    shared = shared_buckets(signed)
    named = store(shared.select("line_id").distinct(), "named-lines")
    likely = with_likely(lines.select("line_id", "line"), "line_id", named, "_likely").where("_likely").drop("_likely")
    texts = store(likely.join(named, "line_id", "left_semi").dropDuplicates(["line_id"]), "line-texts")
    first = store(confirmed_pairs(texts, pairs_with_one(shared, similarity), similarity), "line-links")
    joined = connected_components(first).withColumnRenamed("node", "line_id")
    apart = shared.join(joined, "line_id", "left").withColumn("part", F.coalesce("component", "line_id"))
    return first.unionByName(confirmed_pairs(texts, pairs_apart(apart, signed, texts, similarity), similarity))


def drop_repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``documents`` with each repeated line kept only where it comes first, by ``doc_id`` and line.

    All columns are kept; ``text`` loses lines and a column ``lines_dropped`` counts
    them, in place of any that has this name.  Blank lines stay; lines under ten characters
    are compared as a whole.  A null text stays null, and a text whose lines all go
    becomes empty.  Exact repeats of a row lose the same lines.
    """
    lines = document_lines(documents)
    signed = store(signed_lines(lines), "signed-lines")
    merged = connected_components(similar_lines(lines, signed, similarity)).withColumnRenamed("node", "line_id")
    # lines that occur once and are like no other have no part in what follows
    repeated = store(signed.where("times > 1").select("line_id", F.col("line_id").alias("component"))
                     .unionByName(merged).unionByName(merged.select(F.col("component").alias("line_id"), "component"))
                     .groupBy("line_id").agg(F.min("component").alias("component")), "repeated-lines")
    likely = with_likely(lines.drop("line"), "line_id", repeated, "_likely").where("_likely")
    placed = store(likely.join(repeated, "line_id").select("doc_id", "document", "at", "component"), "line-places")
    place = F.struct(F.col("doc_id"), F.col("document"), F.col("at"))
    firsts = (placed.groupBy("component").agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
              .where("_first < _last").drop("_last"))
    dropped = store(placed.join(firsts, "component").where(place > F.col("_first"))
                    .groupBy("document").agg(F.collect_set("at").alias("_dropped")), "dropped-lines")
    others = [name for name in documents.columns if name not in ("text", "lines_dropped")]
    result = [*(name for name in documents.columns if name != "lines_dropped"), "lines_dropped"]
    # only documents that lose lines need to meet the list of these
    flagged = with_likely(documents.withColumn("_document", document_key()), "_document", dropped.select(F.col("document").alias("_document")), "_likely")
    whole = flagged.where("NOT _likely").select(*others, "text", F.lit(0).cast("long").alias("lines_dropped"))
    kept_at = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept_at, lambda at: F.get("_lines", at)), "\n"))
    shortened = (flagged.where("_likely").join(dropped.withColumnRenamed("document", "_document"), "_document", "left")
                 .withColumn("_lines", F.when(F.col("_dropped").isNotNull(), F.split("text", "\n")))
                 .select(*others, text.alias("text"), F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("lines_dropped")))
    return whole.select(*result).unionByName(shortened.select(*result))
