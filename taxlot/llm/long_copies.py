"""Find long runs of words that occur more than once, wherever sentences end.

Runs of ``SAMPLE`` words are hashed, and of ``WINDOW`` neighbouring ones only that
with the smallest hash is kept. The choice depends on the words alone, so two
copies of a passage of ``PASSAGE`` words share a kept run. Only texts with such a
run are then compared at every word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from taxlot.llm.tables import attach, written
from taxlot.llm.text import row_keys

PASSAGE, WINDOW = 51, 16
SAMPLE = PASSAGE - WINDOW + 1
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
WORD_IN_TEXT = re.compile(r"[^\x20\x09-\x0D]+")
FACTORS = np.random.default_rng(0).integers(1, 2**63, (2, PASSAGE), np.uint64) | np.uint64(1)


def chosen_runs(text: bytes, length: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and two hashes of each kept run; A-Z count as lower case."""
    found = WORD.findall(text.lower())
    n = len(found) - length + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    word = np.fromiter(map(crc32, found), np.uint64, len(found))
    word = (word ^ (word >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    word ^= word >> np.uint64(32)
    h1, h2 = (sum(word[j : j + n] * f[j] for j in range(length)) for f in FACTORS)
    order = h1 ^ (h1 >> np.uint64(31))
    windows = np.lib.stride_tricks.sliding_window_view(order, min(window, n))
    at = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
    return at, h1[at].view(np.int64), h2[at].view(np.int64)


def _runs(texts: DataFrame, length: int, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                rows = batch.slice(first, 200)
                parts = [chosen_runs((t.as_py() or "").encode(), length, window) for t in rows.column("_text")]
                owner = pa.array(np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts]))
                keys = [rows.column(c).take(owner) for c in ("_k1", "_k2", "_id")]
                found = [pa.array(np.concatenate(c)) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays([*keys, *found], ["_k1", "_k2", "_id", "_word", "_h1", "_h2"])

    id_type = texts.schema["_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"_k1 long, _k2 long, _id {id_type}, _word long, _h1 long, _h2 long")


def _repeated(runs: DataFrame) -> DataFrame:
    """Runs found at several places, with the first of them."""
    here = F.struct("_id", "_k1", "_k2", "_word")
    found = runs.groupBy("_h1", "_h2").agg(F.min(here).alias("_first"), F.max(here).alias("_last"))
    return written(found.where(F.col("_first") != F.col("_last")).drop("_last"), "repeated-word-runs")


def later_copies(texts: DataFrame) -> DataFrame:
    """Where each text repeats ``PASSAGE`` words that stand elsewhere before.

    Takes ``_k1``, ``_k2``, ``_id`` and ``_text``; returns the keys and ``_copied``,
    the places of the first words of such runs. The first copy by id and place
    is not listed.
    """
    sampled = written(_runs(texts, SAMPLE, WINDOW), "sampled-word-runs")
    holders = written(attach(sampled, _repeated(sampled), ["_h1", "_h2"], "left_semi").select("_k1", "_k2").distinct(), "passage-holders")
    runs = written(_runs(attach(texts, holders, ["_k1", "_k2"], "left_semi").select(*texts.columns), PASSAGE, 1), "word-runs")
    later = attach(runs, _repeated(runs), ["_h1", "_h2"], "inner").where(
        # Copies that overlap the first one would take words from it.
        (F.col("_k1") != F.col("_first._k1")) | (F.col("_k2") != F.col("_first._k2")) | (F.col("_word") >= F.col("_first._word") + PASSAGE)
    )
    return later.groupBy("_k1", "_k2").agg(F.collect_set("_word").alias("_copied"))


def _without(text: str, copied: list[int]) -> tuple[str, int]:
    """The text without the runs that start at the given words, and the number of words cut."""
    starts = [m.start() for m in WORD_IN_TEXT.finditer(text)]
    kept, place, done, n = [], 0, 0, 0
    for first in sorted(copied):
        begin = max(first, done)
        kept.append(text[place : starts[begin]])
        done = first + PASSAGE
        n += done - begin
        place = starts[done] if done < len(starts) else len(text)
    return "".join(kept) + text[place:], n


@F.pandas_udf(StructType().add("text", StringType()).add("words", LongType()))
def _cut(texts: pd.Series, copied: pd.Series) -> pd.DataFrame:
    rows = [(None, 0) if c is None else _without(t, c) for t, c in zip(texts, copied)]
    return pd.DataFrame(rows, columns=["text", "words"])


def drop_long_copies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Remove the words of later copies of passages; adds ``_cut_words``, their number."""
    keyed = docs.select("*", *row_keys(id_col, text_col))
    copies = later_copies(keyed.select("_k1", "_k2", F.col(id_col).alias("_id"), F.col(text_col).alias("_text")))
    joined = attach(keyed, written(copies, "copied-words"), ["_k1", "_k2"])
    # Texts without copies stay in the JVM.
    cut = joined.withColumn("_left", _cut(F.when(F.col("_copied").isNotNull(), F.col(text_col)), F.col("_copied")))
    text = F.when(F.col("_copied").isNull(), F.col(text_col)).otherwise(F.col("_left.text"))
    return cut.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns], F.col("_left.words").alias("_cut_words"))
