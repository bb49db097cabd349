"""The corpus operators applied to the tables of an input folder.

Each function takes ``(spark, data_dir)``, runs one operator over its whole
table and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlot.llm.decontamination import find_contained
from taxlot.llm.lexical_search import rank_documents
from taxlot.llm.line_dedup import drop_common_lines
from taxlot.llm.mixing import mix_sources
from taxlot.llm.personal_data import find_personal_data
from taxlot.llm.quality_model import score_quality
from taxlot.llm.quality_rules import apply_quality_rules
from taxlot.llm.secret_formats import find_secrets
from taxlot.llm.sentence_dedup import drop_repeated_passages
from taxlot.llm.similarity_join import group_similar
from taxlot.llm.substring_dedup import drop_repeated_bytes
from taxlot.llm.tables import read, written
from taxlot.llm.warc import read_archives, resolved_payloads, write_archives
from taxlot.llm.whitening import whiten


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return apply_quality_rules(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten documents share."""
    kept = drop_common_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select(
        "doc_id",
        F.col("_lines").alias("n_lines"),
        F.col("_dropped").alias("n_dropped"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes of every document."""
    mixed = mix_sources(read(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        F.col("_taken").alias("taken"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share it holds."""
    found = find_contained(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "shared", "containment")


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that repeat an earlier one."""
    kept = drop_repeated_passages(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select(
        "doc_id",
        F.col("_sentences").alias("n_sentences"),
        F.col("_repeated").alias("n_repeated"),
        F.col("_removed").alias("n_removed"),
        F.col("_cut_words").alias("n_cut_words"),
        "text",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set size and component of every document under a Jaccard similarity of 0.75."""
    return group_similar(read(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere."""
    kept = drop_repeated_bytes(read(spark, data_dir, "documents"))
    return kept.select(
        "doc_id",
        (F.octet_length("_kept") + F.col("_removed")).cast("long").alias("n_bytes"),
        F.col("_removed").alias("n_removed"),
        F.col("_spans").alias("n_spans"),
        F.sha2("_kept", 256).alias("kept_sha256"),
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload size, digest and record type of every page, as read back from its archive."""
    archives = write_archives(read(spark, data_dir, "pages"))
    ends = written(read_archives(archives, content=False).where("last"), "archive-records")
    return resolved_payloads(ends).select(
        F.col("record").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to"
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, for a third of all ids."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    labels = read(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_quality(read(spark, data_dir, "documents"), labels).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    return find_personal_data(read(spark, data_dir, "documents")).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans", "n_found"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of credentials in every document."""
    return find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        F.sha2("base", 256).alias("base_sha256"),
        "spans",
        "n_format",
        (F.col("n_assign") + F.col("n_access") + F.col("n_hex") + F.col("n_format")).alias("n_secrets"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight strongest components, scaled to unit variance."""
    found = whiten(read(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
