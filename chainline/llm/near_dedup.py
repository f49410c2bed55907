"""Find near-duplicate documents by b-bit MinHash.

A document is the set of its five-word shingles.  128 minima of that set under
random orders make its signature: a few at a time they give the keys of bands,
and four low bits of each are kept, packed into 64 bytes.  Documents that share a
band are compared by counting equal bits, corrected for those that agree by chance,
and what looks similar is confirmed on the full sets.

Documents with equal sets count as one from the start.  A large bucket is dealt out
in blocks, each of which first proposes only links that join something new.  A second
pass proposes every likely link between what is still apart; there the low bits of
1024 minima tell similar sets from those that are just too different.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainline.llm.components import connected_components
from chainline.llm.storage import store
from chainline.llm.words import document_key
from chainline.llm.workers import find_package, vectorised

SHINGLE_WORDS = 5
MINIMA, LOW_BITS = 128, 4
FINE_MINIMA, FINE_LOW_BITS = 1024, 1
#: Most minima in a band, and the part of just similar enough pairs that must share one.
BAND_VALUES, FOUND = 7, 0.998

#: Documents of a bucket that are compared in one place.
BLOCK_ROWS = 1000
#: An estimate from either signature is hardly ever this much too low.
MARGIN, FINE_MARGIN = 0.11, 0.055

SIGNATURE_TYPE = "n_shingles long, set_id long, bits binary, bands array<long>"

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(1, 2**31, FINE_MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _rng.integers(0, 2**32, FINE_MINIMA, dtype=np.uint32)
_BAND_FACTORS = _rng.integers(1, 2**62, BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_FACTORS = _rng.integers(1, 2**62, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES = np.arange(256, dtype=np.uint64)
_BYTES[ord("A"):ord("Z") + 1] += 32
_BYTES += 1
_BYTES[[9, 10, 11, 12, 13, 32]] = 0  # white space
_BASE = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _powers(count: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.full(count, _BASE, dtype=np.uint64))


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted hashes of a text's five-word shingles, A-Z lower-cased.

    A text of fewer words is one shingle; one without words has none.
    """
    values = _BYTES[np.frombuffer((text or "").encode(), dtype=np.uint8)]
    at = np.flatnonzero(values)
    if not len(at):
        return np.zeros(0, dtype=np.uint64)
    starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    lengths = np.diff(np.append(starts, len(at)))
    place = np.arange(len(at)) - np.repeat(starts, lengths)
    words = mixed(np.add.reduceat(values[at] * _powers(int(lengths.max()))[place], starts))
    span = min(SHINGLE_WORDS, len(words))
    shingles = np.full(len(words) - span + 1, span, dtype=np.uint64)
    for k in range(span):
        shingles += words[k:len(words) - span + 1 + k] * _WORD_FACTORS[k]
    return np.unique(mixed(shingles))


def minima(shingles: np.ndarray, count: int = MINIMA) -> np.ndarray:
    """The least value of the set under each of ``count`` random orders."""
    least = np.full(count, 2**32 - 1, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        ordered = short[at:at + 1024, None] * _FACTORS[:count]
        ordered += _OFFSETS[:count]
        ordered ^= ordered >> np.uint32(15)
        np.minimum(least, ordered.min(axis=0), out=least)
    return least


def _full_sets(texts: pd.Series) -> pd.DataFrame:
    sets = [shingle_set(text) for text in texts]
    fine = [np.packbits((minima(s, FINE_MINIMA) & np.uint32(1)).astype(np.uint8)).tobytes() for s in sets]
    return pd.DataFrame({"shingles": [s.view(np.int64) for s in sets], "bits": fine})


def band_shape(percent: int) -> tuple[int, int]:
    """How many bands, and minima in each, find nearly all pairs of that similarity."""
    for values in range(BAND_VALUES, 1, -1):
        bands = MINIMA // values
        if 1 - (1 - (percent / 100)**values)**bands >= FOUND:
            return bands, values
    return MINIMA, 1


def _signatures(texts: pd.Series, bands: int, values: int) -> pd.DataFrame:
    rows = []
    for text in texts:
        shingles = shingle_set(text)
        if not len(shingles):
            rows.append((0, None, None, None))
            continue
        least = minima(shingles)
        low = (least & np.uint32(15)).astype(np.uint8)
        keys = least[:bands * values].reshape(bands, values) * _BAND_FACTORS[:values]
        keys = mixed(keys.sum(axis=1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
        identity = hashlib.blake2b(shingles.tobytes(), digest_size=8).digest()
        rows.append((len(shingles), int.from_bytes(identity, "little", signed=True), (low[::2] << 4 | low[1::2]).tobytes(),
                     keys.view(np.int64)))
    return pd.DataFrame(rows, columns=["n_shingles", "set_id", "bits", "bands"])


def estimate(left: np.ndarray, right: np.ndarray, low_bits: int = LOW_BITS) -> np.ndarray:
    """Similarity by packed low bits (rows of 64-bit words), one or four of each value, less the agreement due to chance."""
    differ = left ^ right
    if low_bits > 1:  # four bits stand for one value
        differ |= differ >> np.uint64(2)
        differ |= differ >> np.uint64(1)
        differ &= np.uint64(0x1111111111111111)
    unequal = np.bitwise_count(differ).sum(axis=1, dtype=np.int64)
    chance = 2.0**-low_bits
    return (1 - unequal * low_bits / (64 * differ.shape[1]) - chance) / (1 - chance)


def likely_links(bucket: np.ndarray, side: np.ndarray, bits: np.ndarray, part: np.ndarray,
                 least: float, low_bits: int = LOW_BITS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows of the same bucket and different parts whose estimate is ``least`` or more.

    Rows come sorted by bucket.  Where a bucket has rows of two sides, only pairs across count.
    """
    crossed = np.zeros(len(bucket), dtype=bool)
    if len(bucket):
        starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        sizes = np.diff(np.append(starts, len(bucket)))
        crossed = np.repeat(np.maximum.reduceat(side, starts) != np.minimum.reduceat(side, starts), sizes)
    left = np.arange(len(bucket))
    for step in range(1, len(bucket)):
        left = left[left + step < len(bucket)]
        left = left[bucket[left] == bucket[left + step]]
        if not len(left):
            break
        right = left + step
        wanted = (part[left] != part[right]) & (~crossed[left] | (side[left] != side[right]))
        a, b = left[wanted], right[wanted]
        similar = estimate(bits[a], bits[b], low_bits)
        near = similar >= least
        yield a[near], b[near], similar[near]


def _spanning(a: np.ndarray, b: np.ndarray, similar: np.ndarray) -> np.ndarray:
    """Of likely links, most similar first, those that join what wasn't joined yet."""
    root: dict[int, int] = {}

    def find(node: int) -> int:
        while (above := root.get(node, node)) != node:
            root[node] = root.get(above, above)
            node = above
        return node

    chosen = []
    for i in np.argsort(-similar, kind="stable"):
        one, other = find(int(a[i])), find(int(b[i]))
        if one != other:
            root[one] = other
            chosen.append(i)
    return np.array(chosen, dtype=np.int64)


def _compare(least: float, all_links: bool, low_bits: int):
    """Propose links among rows that arrive sorted by bucket; a bucket may span batches."""
    def whole_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = int(np.searchsorted(batch["_new"].cumsum(), batch["_new"].sum())) if len(batch) else 0
            rest = batch.iloc[last:]
            if last:
                yield batch.iloc[:last]
        if rest is not None and len(rest):
            yield rest

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def marked() -> Iterator[pd.DataFrame]:
            before = None
            for batch in batches:
                keys = list(zip(batch["band"], batch["low"], batch["high"]))
                batch["_new"] = [int(now != then) for now, then in zip(keys, [before, *keys])]
                before = keys[-1] if keys else before
                yield batch

        for rows in whole_buckets(marked()):
            node = rows["set_id"].to_numpy()
            bits = np.frombuffer(b"".join(rows["bits"]), dtype=np.uint64).reshape(len(rows), -1)
            found = list(likely_links(rows["_new"].cumsum().to_numpy(), rows["side"].to_numpy(), bits,
                                      rows["part"].to_numpy(), least, low_bits))
            if not found:
                continue
            a, b, similar = map(np.concatenate, zip(*found))
            if all_links:  # a pair counts in the first band that it shares
                bands = np.stack(rows["bands"].to_list())
                shared = (bands[a] == bands[b]).argmax(axis=1)
                chosen = bands[a, shared] == rows["band"].to_numpy()[a]
                a, b = node[a], node[b]
            else:
                a, b = node[a], node[b]
                chosen = _spanning(a, b, similar)
            yield pd.DataFrame({"a": np.minimum(a, b)[chosen], "b": np.maximum(a, b)[chosen]}).drop_duplicates()

    return compare


def proposed_links(sets: DataFrame, least: float, all_links: bool, low_bits: int = LOW_BITS) -> DataFrame:
    """Pairs ``a < b`` of sets that share a band and look similar; sets of one ``part`` aren't paired."""
    find_package()
    members = sets.select("set_id", "part", F.explode("bands").alias("band"))
    shared = (members.groupBy("band").agg(F.count("*").alias("_rows"), F.min("part").alias("_one"), F.max("part").alias("_other"))
              .where("_one < _other").select("band", F.ceil(F.col("_rows") / BLOCK_ROWS).alias("_blocks")))
    own = F.pmod(F.xxhash64("set_id"), F.col("_blocks"))
    more = ["bands"] if all_links else []
    cells = (sets.select("set_id", "part", "bits", *more, F.explode("bands").alias("band")).join(shared, "band")
             .withColumn("side", own)
             .withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .select("band", F.least("side", "_with").alias("low"), F.greatest("side", "_with").alias("high"),
                     "side", "set_id", "part", "bits", *more))
    return (cells.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
            .mapInPandas(_compare(least, all_links, low_bits), "a long, b long").distinct())


def confirmed_links(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    side = lambda name: shingles.select(F.col("set_id").alias(name), F.col("shingles").alias(f"_{name}"))
    shared = F.size(F.array_intersect("_a", "_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", shared.alias("_shared"), (F.size("_a") + F.size("_b")).alias("_sizes"))
            .where(100 * F.col("_shared") >= percent * (F.col("_sizes") - F.col("_shared"))).select("a", "b"))


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Returns ``doc_id, document, n_shingles, component_id, kept``.  Documents are linked
    if their shingle sets share ``percent`` or more of their union; ``component_id`` is
    the least ``doc_id`` that links lead to, and ``kept`` marks the document that has it.
    A null text, or one without words, has no shingles and stands alone.  ``document``
    is the same for rows with equal id and text.
    """
    bands, values = band_shape(percent)
    signed = store(documents.select("doc_id", "text", document_key().alias("document"))
                   .withColumn("_of", vectorised(lambda texts: _signatures(texts, bands, values), SIGNATURE_TYPE)("text"))
                   .select("doc_id", "document", "_of.*"), "signatures")
    sets = store(signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("document").alias("document"), F.first("bits").alias("bits"),
        F.first("bands").alias("bands")), "shingle-sets")

    likely = store(proposed_links(sets.withColumn("part", F.col("set_id")), percent / 100 - MARGIN, all_links=False),
                   "likely-links")
    named = likely.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = sets.join(named, "set_id", "left_semi").select("set_id", "document")
    shingles = store(documents.select("text", document_key().alias("document")).join(wanted, "document")
                     .select("set_id", vectorised(_full_sets, "shingles array<long>, bits binary")("text").alias("_of"))
                     .select("set_id", "_of.*"), "shingles")
    first = store(confirmed_links(likely, shingles, percent), "links")
    joined = connected_components(first)
    apart = (sets.select("set_id", "bands").join(shingles.select("set_id", "bits"), "set_id")
             .join(joined, F.col("set_id") == F.col("node"), "left")
             .withColumn("part", F.coalesce("component", "set_id")))
    left = store(proposed_links(apart, percent / 100 - FINE_MARGIN, all_links=True, low_bits=FINE_LOW_BITS), "likely-links")
    second = confirmed_links(left, shingles, percent)
    joined = connected_components(first.unionByName(second))

    grouped = (sets.select("set_id", "doc_id").join(joined, F.col("set_id") == F.col("node"), "left")
               .select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component")))
    least_id = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (signed.join(grouped.join(least_id, "component").select("set_id", "component_id"), "set_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "document", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))
