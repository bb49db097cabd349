"""Find benchmark items inside long documents by size-partitioned MinHash.

A short item is a tiny part of a long document, so their Jaccard similarity is
low and a signature of fixed length would miss it. Documents are therefore
partitioned by the size of their shingle set, and the signature grows with the
partition: the hash range is cut into ``BINS_PER_SHINGLE`` bins for every
shingle, and the smallest hash of every bin is kept. With that many bins, all
but a few percent of an item's shingles are the minimum of their bin, in the
item as in a document that holds it, so an item of a few shingles or more
always shares minima with its document. Each hit is then verified by counting
the item's shingles in the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlot.llm.shingles import shingle_sets, slices
from taxlot.llm.tables import attach, without, written
from taxlot.llm.text import row_keys

BINS_PER_SHINGLE = 16
LARGEST_CLASS = 40


def _minima(values: np.ndarray, owner: np.ndarray, size_class: np.ndarray) -> np.ndarray:
    """Which of the ascending hashes of each set are the smallest of their bin."""
    bits = size_class.astype(np.uint64) + np.uint64(int(np.log2(BINS_PER_SHINGLE)))
    bins = values >> (np.uint64(64) - bits)
    first = np.ones(len(values), bool)
    first[1:] = (bins[1:] != bins[:-1]) | (owner[1:] != owner[:-1])
    return first


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for first, data, offsets in slices(batch.column("_text")):
            values, at = shingle_sets(data, offsets, size)
            counts = np.diff(at)
            owner = np.repeat(np.arange(len(counts)), counts)
            yield batch.slice(first, len(counts)), values, counts, owner


def _rows(batch: pa.RecordBatch, owner: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    keys = {n: batch.column(n).take(pa.array(owner)) for n in batch.schema.names if n != "_text"}
    return pa.RecordBatch.from_pydict(keys | {n: pa.array(v) for n, v in more.items()})


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values, counts, owner in _sets(batches, size):
            classes = np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int32)[owner]
            keep = _minima(values, owner, classes)
            yield _rows(batch, owner[keep], _class=classes[keep], _min=values[keep].view(np.int64))

    return run


def _item_signatures(size: int):
    """An item's minima under the bins of every size class that can hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values, _, owner in _sets(batches, size):
            for size_class in range(LARGEST_CLASS):
                classes = np.full(len(values), size_class, np.int32)
                keep = _minima(values, owner, classes)
                yield _rows(batch, owner[keep], _class=classes[keep], _min=values[keep].view(np.int64))

    return run


def _all_shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values, counts, owner in _sets(batches, size):
            yield _rows(batch, owner, _size=counts[owner].astype(np.int64), _shingle=values.view(np.int64))

    return run


def find_contained(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    min_containment: float = 0.75,
) -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``min_containment``.

    Containment is the share of the item's distinct shingles that the document
    has. Returns the document's id and its row keys ``_k1`` and ``_k2`` (see
    ``row_keys``), the item's id, ``shared`` and ``containment``. An item with
    fewer than ``shingle_words`` words is one shingle, found only where the
    whole text equals it. NULL and blank texts hold nothing. Rows equal in id
    and text give one result, and so do repeated items.
    """
    texts = docs.select(*row_keys(id_col, text_col), F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    item_type = items.schema[item_col].dataType.simpleString()
    wanted = items.select(F.col(item_col).alias("_item"), F.col(item_text_col).alias("_text")).distinct()
    wanted = wanted.withColumn("_item_key", F.xxhash64("_item", "_text"))
    keys = "_k1 long, _k2 long"
    probes = written(
        wanted.select("_item_key", "_text").mapInArrow(_item_signatures(shingle_words), "_item_key long, _class int, _min long"),
        "item-signatures",
    )
    signatures = texts.select("_k1", "_k2", "_text").mapInArrow(_signatures(shingle_words), f"{keys}, _class int, _min long")
    hits = written(
        attach(signatures, probes, ["_class", "_min"], "inner").select("_k1", "_k2", "_item_key").distinct(), "item-hits"
    )
    candidates = attach(texts, hits.select("_k1", "_k2").distinct(), ["_k1", "_k2"], "left_semi").select(
        "_k1", "_k2", "_id", "_text"
    )
    held = candidates.mapInArrow(_all_shingles(shingle_words), f"{keys}, _id {id_type}, _size long, _shingle long").drop("_size")
    asked = wanted.select("_item_key", "_item", "_text").mapInArrow(
        _all_shingles(shingle_words), f"_item_key long, _item {item_type}, _size long, _shingle long"
    )
    shared = (
        attach(held.distinct(), asked, ["_shingle"], "inner")
        .groupBy("_k1", "_k2", "_id", "_item_key", "_item", "_size")
        .agg(F.count("*").alias("shared"))
        .where(F.col("shared") >= F.lit(min_containment) * F.col("_size"))
        .join(hits, ["_k1", "_k2", "_item_key"], "left_semi")
    )
    return shared.select(
        F.col("_id").alias(id_col),
        F.col("_item").alias(item_col),
        "shared",
        (F.col("shared") / F.col("_size")).alias("containment"),
        "_k1",
        "_k2",
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents that hold none of the items, with all their columns."""
    return without(docs, find_contained(docs, items, id_col, text_col, **options), "contaminated", id_col, text_col)
