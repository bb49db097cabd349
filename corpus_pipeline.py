"""Turn raw documents into a training mix, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents that go
on, in the columns of ``docs``; the last one returns the mix. ``run`` applies
them in order and writes each stage's result before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlot.llm.decontamination import drop_contaminated
from taxlot.llm.line_dedup import drop_common_lines
from taxlot.llm.mixing import mix_sources
from taxlot.llm.quality_model import drop_low_quality
from taxlot.llm.similarity_join import drop_near_duplicates
from taxlot.llm.tables import put_back, read, set_apart, written
from taxlot.llm.text import first_words


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return drop_low_quality(docs, read(spark, data_dir, "labels"))


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where they have it, counted anew."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; emptied ones go."""
    rows, doc_id, text = set_apart(docs, "doc_id", "text")
    kept = drop_common_lines(rows, doc_id, text).where((F.col("_dropped") == 0) | (F.btrim(text) != ""))
    return with_length(put_back(kept.select(*rows.columns), docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar ones, that with the smallest id."""
    return drop_near_duplicates(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix itself: a row for every time that it takes a document, numbered by ``epoch``.

    ``words_taken`` counts the row's words, ``n_words`` those of the document.
    The last row of a document on its source's budget has only its first words.
    Input columns with these names give way to them.
    """
    rows, doc_id, text, source = set_apart(docs, "doc_id", "text", "source")
    mixed = mix_sources(rows, doc_id, text, source).where(F.col("_taken") > 0)
    epochs = F.sequence(F.lit(1).cast("long"), F.ceil(F.col("_taken") / F.col("_size")))
    taken = mixed.withColumn("_epoch", F.explode(epochs)).withColumn(
        "_words", F.least("_size", F.col("_taken") - (F.col("_epoch") - 1) * F.col("_size"))
    )
    cut = F.when(F.col("_words") < F.col("_size"), first_words(text, F.col("_words"))).otherwise(F.col(text))
    mix = taken.withColumn(text, cut).select(
        *rows.columns, F.col("_epoch").cast("int").alias("epoch"), F.col("_size").alias("n_words"), F.col("_words").alias("words_taken")
    )
    return with_length(put_back(mix, docs))


STAGES = [
    ("quality classifier", quality),
    ("line dedup", common_lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("source mixing", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of an input folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
