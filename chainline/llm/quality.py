"""Quality rules: fixed limits, and outliers among the documents of one language and source.

Each document becomes a short vector of text statistics.  For every language and
source the minimum-covariance-determinant method estimates centre and spread from
the three quarters of the documents that lie closest together, so the junk it is
to find doesn't count.  Documents far from the centre, by Mahalanobis distance,
are rejected.  All of it is column expressions and sums by group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainline.llm.storage import store
from chainline.llm.words import document_key

SPACE = r"[\x20\x09-\x0D]+"
GROUP = ("lang", "source")

#: The statistics compared, and the least spread each is taken to have, so that a group in
#: which nearly all documents agree doesn't reject those that differ by a trifle.
LEAST_SPREAD = {"length": 0.5, "word_length": 0.06, "symbols": 0.04, "capitals": 0.05, "dup_lines": 0.2, "repeats": 0.2}

#: Share of a group's documents that its estimates rest on, and what their covariance is
#: multiplied by to stand for all of them if the six statistics are normal.
CORE_SHARE, CORE_FACTOR = 0.75, 1.36


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words stand in three-word windows that the array has twice or more."""
    def windows(w: Column) -> Column:
        return F.sort_array(F.transform(F.slice(w, F.lit(1), F.size(w) - 2), lambda word, at: F.struct(
            F.xxhash64(word, F.get(w, at + 1), F.get(w, at + 2)).alias("key"), at.alias("at"))))

    def covered(sorted_windows: Column) -> Column:
        key = lambda at: F.get(sorted_windows, at)["key"]
        repeated = F.filter(sorted_windows, lambda window, at: (window["key"] == key(at + 1)) | (window["key"] == key(at - 1)))
        return let(F.sort_array(F.transform(repeated, lambda window: window["at"])), lambda places: F.aggregate(
            F.transform(places, lambda place, i: F.coalesce(F.least(F.get(places, i + 1) - place, F.lit(3)), F.lit(3))),
            F.lit(0), lambda total, n: total + n))

    return F.when(F.size(words) > 3, let(windows(words), covered)).otherwise(0)


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add counts over each whole text; all are 0 for a null one."""
    text = F.col("_text")
    without = lambda characters: F.length(F.regexp_replace(text, characters, ""))
    has_word = lambda line: F.length(F.translate(line, " \t\n\x0b\x0c\r", "")) > 0
    return (documents.withColumn("_text", F.coalesce("text", F.lit("")))
            .withColumns({"_words": F.array_remove(F.split(text, SPACE), ""),
                          "_lines": F.filter(F.split(text, "\n"), has_word)})
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": without(SPACE).cast("long"),
                "n_symbols": (F.length(text) - without(r"[#*$%&|<>]+")).cast("long"),
                "n_capitals": (F.length(text) - without("[A-Z]+")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeated_words(F.col("_words")).cast("long")})
            .drop("_text", "_words", "_lines"))


def statistic_vector() -> dict[str, Column]:
    """The compared statistics, transformed so that ordinary texts spread evenly."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {"length": F.log(words), "word_length": F.log(chars / words),
            "symbols": F.sqrt(F.col("n_symbols") / chars), "capitals": F.sqrt(F.col("n_capitals") / chars),
            "dup_lines": F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
            "repeats": F.sqrt(F.col("n_repeat_words") / words)}


NAMES = tuple(LEAST_SPREAD)
PAIRS = tuple((a, b) for i, a in enumerate(NAMES) for b in NAMES[:i + 1])


def in_group(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on language and source; a null is a value like any other."""
    renamed = right.withColumnsRenamed({name: f"_of_{name}" for name in GROUP})
    same = [F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in GROUP]
    return left.join(renamed, same, how).drop(*(f"_of_{name}" for name in GROUP))


def distance(centre: str = "m_", factor: str = "l_") -> Column:
    """Squared Mahalanobis distance of a row from its group's centre, given the covariance's Cholesky factor."""
    def solved(i: int, so_far: Column | None) -> Column:
        name = NAMES[i]
        rest = F.col(name) - F.col(centre + name)
        for j in range(i):
            rest -= F.col(f"{factor}{name}_{NAMES[j]}") * F.get(so_far, F.lit(j))
        return rest / F.col(f"{factor}{name}_{name}")

    def step(i: int, so_far: Column) -> Column:
        if i == len(NAMES):
            return F.aggregate(so_far, F.lit(0.0), lambda total, y: total + y * y)
        return let(F.concat(so_far, F.array(solved(i, so_far))), lambda longer: step(i + 1, longer))

    return let(F.array(solved(0, None)), lambda first: step(1, first))


def factored(moments: DataFrame, prior_rows: float, scale: float) -> DataFrame:
    """Centre and Cholesky factor of each group from its sums.

    Small groups lean on their language and small languages on all documents: each
    estimate counts ``prior_rows`` further rows that are like the wider group's.
    """
    sums = ["_n", *(f"_s_{a}" for a in NAMES), *(f"_s_{a}_{b}" for a, b in PAIRS)]
    everything, language = Window.partitionBy(), Window.partitionBy("lang")
    share = lambda total, of, prior: (total + prior_rows * prior) / (of + prior_rows)
    wide = moments.select(*GROUP, *sums, *(F.sum(s).over(everything).alias(f"_all{s}") for s in sums),
                          *(F.sum(s).over(language).alias(f"_lang{s}") for s in sums))
    means = wide.select(*GROUP, *(
        share(F.col(s), F.col("_n"), share(F.col(f"_lang{s}"), F.col("_lang_n"), F.col(f"_all{s}") / F.col("_all_n"))).alias(s)
        for s in sums[1:]))
    found = means.select(*GROUP, *(F.col(f"_s_{a}").alias(f"m_{a}") for a in NAMES), *(
        ((F.col(f"_s_{a}_{b}") - F.col(f"_s_{a}") * F.col(f"_s_{b}")) * scale
         + (LEAST_SPREAD[a] ** 2 if a == b else 0.0)).alias(f"_c_{a}_{b}") for a, b in PAIRS))
    for i, a in enumerate(NAMES):
        for j, b in enumerate(NAMES[:i + 1]):
            rest = F.col(f"_c_{a}_{b}")
            for k in NAMES[:j]:
                rest -= F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}")
            found = found.withColumn(f"l_{a}_{b}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if a == b else rest / F.col(f"l_{b}_{b}"))
    return found.drop(*(f"_c_{a}_{b}" for a, b in PAIRS))


def first_estimate(vectors: DataFrame) -> DataFrame:
    """A start that junk can't move: medians, with a spread from the quartiles and no correlation."""
    quartiles = vectors.groupBy(*GROUP).agg(*(F.percentile_approx(a, [0.25, 0.5, 0.75], 1000).alias(a) for a in NAMES))
    spread = lambda a: F.sqrt(F.pow((F.get(a, F.lit(2)) - F.get(a, F.lit(0))) / 1.35, F.lit(2.0)) + LEAST_SPREAD[a] ** 2)
    return quartiles.select(*GROUP, *(F.get(a, F.lit(1)).alias(f"m_{a}") for a in NAMES),
                            *((spread(a) if a == b else F.lit(0.0)).alias(f"l_{a}_{b}") for a, b in PAIRS))


def core_estimates(vectors: DataFrame, steps: int, prior_rows: float) -> DataFrame:
    """Minimum-covariance-determinant estimates: refit to the closest documents, ``steps`` times."""
    estimates = store(first_estimate(vectors), "quality-estimates")
    for _ in range(steps):
        placed = in_group(vectors, estimates).select(*GROUP, *NAMES, distance().alias("_d"))
        reach = placed.groupBy(*GROUP).agg(F.percentile_approx("_d", CORE_SHARE, 1000).alias("_reach"))
        core = in_group(placed, reach).where("_d <= _reach")
        moments = core.groupBy(*GROUP).agg(
            F.count("*").cast("double").alias("_n"), *(F.sum(a).alias(f"_s_{a}") for a in NAMES),
            *(F.sum(F.col(a) * F.col(b)).alias(f"_s_{a}_{b}") for a, b in PAIRS))
        estimates = store(factored(moments, prior_rows, CORE_FACTOR), "quality-estimates")
    return estimates


def judge_quality(documents: DataFrame, least_words: int = 50, most_repeats: int = 50, cutoff: float = 30.0,
                  steps: int = 3, prior_rows: float = 50.0) -> DataFrame:
    """Text statistics of each document and whether it is kept.

    Returns ``doc_id, document, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, distance, kept``.  ``base_failed`` marks texts with
    fewer than ``least_words`` words or more than ``most_repeats`` percent of them in
    repeated three-word windows; a null text has no words and fails.  ``distance`` is
    the squared Mahalanobis distance, and above ``cutoff`` a document is an outlier.
    ``document`` is the same for rows with equal id and text.
    """
    counted = store(with_text_statistics(documents.select("doc_id", "text", "lang", "source", document_key().alias("document")))
                    .drop("text"), "quality-statistics")
    vectors = counted.withColumns(statistic_vector())
    estimates = core_estimates(vectors.where("n_words > 0"), steps, prior_rows)
    base_failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    return (in_group(vectors, estimates, "left")
            .withColumn("distance", distance()).withColumn("base_failed", base_failed)
            .select("doc_id", "document", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "distance",
                    (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept")))
