"""Turn raw documents into training tokens, one stage after the other.

Every stage takes the session, the documents that the stage before left, and the
folder of the source tables.  All but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainline.catalog import read_table
from chainline.llm.line_dedup import drop_repeated_lines
from chainline.llm.mixing import mix_sources, row_key
from chainline.llm.near_dedup import near_duplicates
from chainline.llm.quality import judge_quality
from chainline.llm.sentencepieces import encoded_texts, read_model
from chainline.llm.storage import store
from chainline.llm.words import document_key


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _only(docs, judge_quality(docs))


def keep_lines_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; one that loses all its text goes."""
    others = [name for name in docs.columns if name not in ("text", "n_chars")]
    rest = F.struct(*others).alias("_rest")  # a column of the documents may be named as one of the results
    lines = drop_repeated_lines(docs.select("doc_id", "text", rest)).where("lines_dropped = 0 OR text != ''").select("text", "_rest.*")
    if "n_chars" in docs.columns:
        lines = lines.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return lines.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its shingles or more; of exactly repeated rows one stays."""
    return _only(docs, near_duplicates(docs, percent=80)).distinct()


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents as often as the mix takes them, in its order.

    Where a source's share ends within a document, the document counts if half of it is taken.
    """
    plan = (mix_sources(docs).where("taken > 0")
            .select(F.col("row_key").alias("_row"), "first_slot", F.round(F.col("taken") / F.col("size")).cast("int").alias("_times"))
            .where("_times > 0").dropDuplicates(["_row"])
            .select("_row", F.col("first_slot").alias("_slot"), F.explode(F.sequence(F.lit(1), "_times")).alias("_time")))
    return (docs.withColumn("_row", row_key()).join(plan, "_row")
            .orderBy("_time", "_slot", "_row").select(*docs.columns))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its text again; a null text counts as empty."""
    return (encoded_texts(docs.select("doc_id", "lang", "source", "text"), read_model())
            .select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), "decodes_back"))


def _only(docs: DataFrame, judged: DataFrame) -> DataFrame:
    kept = judged.where("kept").select(F.col("document").alias("_document"))
    return docs.withColumn("_document", document_key()).join(kept, "_document", "left_semi").select(*docs.columns)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", keep_lines_once),
    ("near dedup", keep_one_of_each_group),
    ("source mix", mix_by_weight),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each but the last is stored before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
