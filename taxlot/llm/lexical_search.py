"""Find the documents that match given items best, by a ranking of their shared terms.

The search runs in reverse: the items are few, so their terms form an inverted
index that every task holds, and the documents stream past it. A first pass writes
each document's counts of the items' terms, which also give all statistics of the
collection. The second pass scores these counts against the index and keeps a
bounded heap per item and task; Spark merges the heaps.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlot.llm.tables import written
from taxlot.operators.relational import top_k_per_group

# ASCII letters and digits, and all characters beyond ASCII.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
PIECE = 1_000_000
INDEX_TERMS = 1_000_000
ROWS = 256


def count_terms(text: str | None) -> Counter:
    """How often each term occurs in a whole text; only A-Z are lower-cased.

    Long texts are read in pieces that end between terms.
    """
    data, counts, start = (text or "").encode().lower(), Counter(), 0
    while start < len(data):
        gap = GAP.search(data, start + PIECE)
        end = gap.start() if gap else len(data)
        counts.update(TERM.findall(data, start, end))
        start = end
    return counts


def _document_counts(vocabulary: Broadcast):
    """Each document's number of terms, and its counts of the terms in ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = vocabulary.value
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                n, known = [], []
                for text in rows.column("_text"):
                    counts = count_terms(text.as_py())
                    n.append(sum(counts.values()))
                    known.append([{"t": places[t], "tf": counts[t]} for t in counts.keys() & places.keys()])
                kind = pa.list_(pa.struct([("t", pa.int64()), ("tf", pa.int64())]))
                yield pa.RecordBatch.from_arrays([rows.column("_id"), pa.array(n, pa.int64()), pa.array(known, kind)], ["_id", "_n", "_terms"])

    return run


def _best_matches(index: Broadcast, size: int, documents: int, terms: int, k: int):
    """The task's ``k`` best documents of every item; ``index`` has each term's items and weights."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin, items, weights = index.value
        heaps: list[list] = [[] for _ in range(size)]
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                lists = rows.column("_terms")
                pairs = lists.flatten()
                t, tf = (pairs.field(c).to_numpy(zero_copy_only=False) for c in ("t", "tf"))
                doc = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy(zero_copy_only=False))
                m = np.array([25 + 75 * n.as_py() * documents // terms for n in rows.column("_n")], np.int64)
                share = 1_000_000_000 * tf // (1000 * tf + 8 * m[doc])
                # One entry for each document, term and item that has the term.
                found = begin[t + 1] - begin[t]
                entry = np.arange(found.sum()) + np.repeat(begin[t] - (np.cumsum(found) - found), found)
                gain = np.repeat(share, found) * weights[entry]
                cell = np.repeat(doc, found) * size + items[entry]
                # Sums of doubles are exact below 2**53, so the gains are added in halves.
                add = lambda part: np.bincount(cell, part, len(rows) * size).astype(np.int64)
                scores = ((add(gain >> 26) << 26) + add(gain & (1 << 26) - 1)).reshape(len(rows), size)
                least = np.array([h[0][0] if len(h) == k else 1 for h in heaps], np.int64)
                ids = rows.column("_id").to_pylist()
                for d, item in zip(*np.nonzero(scores >= least)):
                    # Of equal scores the smallest id is best, and no id is worst.
                    place = (int(scores[d, item]), -math.inf if ids[d] is None else -ids[d])
                    (heapq.heappush if len(heaps[item]) < k else heapq.heappushpop)(heaps[item], place)
        best = [(item, None if i == -math.inf else -i, score) for item, heap in enumerate(heaps) for score, i in heap]
        columns = list(zip(*best)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["_item", "_id", "_score"])

    return run


def _search(texts: DataFrame, items: list, k: int) -> DataFrame:
    """The best ``k`` texts (``_id``, ``_text``) for each of ``items`` (``place`` and ``counts``)."""
    spark = texts.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, counts in items for t in counts}))}
    shared = spark.sparkContext.broadcast(vocabulary)
    id_type = texts.schema["_id"].dataType.simpleString()
    counts = written(texts.mapInArrow(_document_counts(shared), f"_id {id_type}, _n long, _terms array<struct<t: long, tf: long>>"), "term-counts")
    total = counts.agg(F.count(F.when(F.col("_n") > 0, 1)).alias("n"), F.coalesce(F.sum("_n"), F.lit(0)).alias("l")).first()
    df = dict(counts.select(F.explode("_terms.t").alias("t")).groupBy("t").count().collect())
    weight = lambda t: math.floor(1000 * math.log((2 * total["n"] + 2) / (2 * df.get(t, 0) + 1)))
    postings = sorted((vocabulary[t], p, repeats) for p, (_, c) in enumerate(items) for t, repeats in c.items())
    t, place, repeats = np.array(postings, np.int64).reshape(-1, 3).T
    index = (np.searchsorted(t, np.arange(len(vocabulary) + 1)), place, repeats * np.array([weight(v) for v in t.tolist()], np.int64))
    found = counts.where(F.size("_terms") > 0).select("_id", "_n", "_terms").mapInArrow(
        _best_matches(spark.sparkContext.broadcast(index), len(items), total["n"], max(total["l"], 1), k), "_item long, _id long, _score long"
    )
    best = top_k_per_group(
        written(found, "task-heaps"), ["_item"], [F.desc("_score"), F.asc_nulls_last("_id")], k, rank_col="_rank", salt=F.struct("_id", "_score")
    )
    names = spark.createDataFrame([(p, key) for p, (key, _) in enumerate(items)] or [], "_item long, _key long")
    return best.join(F.broadcast(names), "_item").select("_key", "_rank", "_id", "_score")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    k: int = 10,
    index_terms: int = INDEX_TERMS,
) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_col``, ``rank``, ``id_col`` and ``score``.

    A term of an item counts for more the fewer documents hold it and the more
    often a document does, long documents needing more; repeated terms of the item
    count each time. Only scores above 0 are listed, equal ones by ascending id.
    Ids are integers.

    Items are searched in blocks of about ``index_terms`` distinct terms, so the
    index fits every task. Rows equal in id and text are one item; an id with
    several texts gets a ranking for each. Repeated documents each take a rank, and
    those without an id come last among equals. NULL, empty and term-less texts
    match nothing, and texts of any length are read whole. Empty tables give no rows.
    Other columns are not carried, whatever their names.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    wanted = items.select(F.col(item_col).cast("long").alias("_key"), F.col(item_text_col).alias("_text")).where(F.length("_text") > 0).distinct()
    wanted = written(wanted, "search-items")
    size = wanted.agg(F.sum(F.least(F.size(F.split("_text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.length("_text")))).first()[0] or 0
    blocks = -(-size // index_terms) or 1
    found = None
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("_key", "_text"), F.lit(blocks)) == block).collect()
        part = _search(texts, [(r["_key"], count_terms(r["_text"])) for r in rows], k)
        found = part if found is None else found.unionByName(part)
    return found.select(
        F.col("_key").alias(item_col), F.col("_rank").cast("int").alias("rank"), F.col("_id").alias(id_col), F.col("_score").alias("score")
    )
