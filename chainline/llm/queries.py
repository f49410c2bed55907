"""The corpus operators applied to whole tables: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainline.catalog import read_table
from chainline.llm import chunk_tokens
from chainline.llm.centroids import cluster_vectors
from chainline.llm.languages import fit_field, language, training_sample
from chainline.llm.line_dedup import drop_repeated_lines
from chainline.llm.main_text import main_text
from chainline.llm.mixing import mix_sources
from chainline.llm.near_dedup import near_duplicates
from chainline.llm.pii import personal_data
from chainline.llm.quality import judge_quality
from chainline.llm.sentencepieces import read_model, round_trip_digest
from chainline.llm.vector_dedup import vector_links
from chainline.llm.url_rules import judge, url_parts


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans and a digest of the base kinds."""
    documents = read_table(spark, root, "documents")
    return documents.select("doc_id", personal_data(F.col("text")).alias("found")).select("doc_id", "found.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of 3 : 1 : 2 by source, half as large again as the corpus, takes of each document."""
    return mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Number of SentencePiece ids of every document, with digests of the ids and of the text they decode to."""
    documents = read_table(spark, root, "documents")
    return (documents.select("doc_id", round_trip_digest(F.col("text"), read_model()).alias("tokens"))
            .select("doc_id", "tokens.*"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding site rule and verdict of every page's URL."""
    host, path = url_parts(F.col("url"))
    pages = read_table(spark, root, "pages").select("page_id", host.alias("host"), path.alias("path"))
    return (pages.withColumn("said", judge(F.concat("host", "path")))
            .select("page_id", "host", "path", "said.rule", "said.verdict"))


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document by a field fitted to three quarters of them.

    Documents whose id's checksum leaves 2 when divided by 4 are held out of the fit.
    """
    documents = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    field = fit_field(*training_sample(documents.where(~held_out)))
    return (documents.select("doc_id", held_out.alias("held_out"), language(F.col("text"), field).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read_table(spark, root, "pages"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, the fixed rules' verdict and the final one."""
    return judge_quality(read_table(spark, root, "documents")).drop("document")


def lines_once(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that repeat earlier ones of the corpus, exactly or nearly."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document, and the one document of each that is kept."""
    return near_duplicates(read_table(spark, root, "documents")).drop("document")


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links of cosine 0.9 or more between all embeddings, and the group of each."""
    return vector_links(read_table(spark, root, "embeddings"))


def chunk_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Number of word-piece ids of every document, with digests of the ids and of the text they decode to."""
    documents = read_table(spark, root, "documents")
    return (documents.select("doc_id", chunk_tokens.round_trip_digest(F.col("text"), chunk_tokens.read_model()).alias("tokens"))
            .select("doc_id", "tokens.*"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, its squared distance from the centroid, and the sums of these distances."""
    assigned, clusters = cluster_vectors(read_table(spark, root, "embeddings"))
    # one row for each of the 40 clusters
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
