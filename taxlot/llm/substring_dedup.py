"""Remove long byte strings that occur more than once, in any document.

Positions are sorted into buckets as for a suffix array. The first buckets are
q-grams; a bucket of strings of length 2L is named after the buckets of length
L at a position and L further on, so every refinement reuses the names of the
one before. Names are hashes of content: equal strings get the same name on
every executor, without a global ranking.

Most positions need no refinement. A long string contains the smallest q-gram
name of its own window, so only windows whose smallest name occurs elsewhere
can repeat. Their bytes are sent to the bucket of that name and refined there
to the full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlot.llm.shingles import mix, slices
from taxlot.llm.tables import attach, written
from taxlot.llm.text import or_empty, row_keys
from taxlot.operators.relational import hot_keys, join_hot_keys

BLOCK = 4_000_000
HELD_BYTES = 1_500_000
NAMED_BYTES = 500_000
HOT_BUCKET = 20_000
_BYTE = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_LATER = np.uint64(0xD6E8FEB86659FD93)


def gram_names(data: np.ndarray, q: int) -> np.ndarray:
    """A name for the q bytes from each position on, equal for equal bytes."""
    n = len(data) - q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.full(len(data), np.uint64(_BASE)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers, out=sums[1:])
    return mix((sums[q:] - sums[:-q]) * np.cumprod(np.full(n, np.uint64(_INVERSE))))


def refine(names: np.ndarray, length: int) -> np.ndarray:
    """Names for twice the length, from the names here and ``length`` further on."""
    return mix(names[:-length] * _LATER + names[length:]) if len(names) > length else names[:0]


def _sliding(x: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """``pick`` over each run of ``width`` values."""
    n = len(x) - width + 1
    rows = np.concatenate([x, np.full(-len(x) % width, fill, np.uint64)]).reshape(-1, width)
    ahead = pick.accumulate(rows, axis=1).ravel()
    back = pick.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(back[:n], ahead[width - 1 : width - 1 + n])


def _blocks(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, and of each start of a string of ``length``: whether it fits its text, the row, the place there.

    Texts beyond ``BLOCK`` come in overlapping blocks, each start in one of them.
    """
    for first, data, offsets in slices(texts):
        for begin in range(0, max(len(data) - length + 1, 0), BLOCK):
            part = data[begin : begin + BLOCK + length - 1]
            starts = np.arange(begin, begin + len(part) - length + 1)
            row = np.searchsorted(offsets, starts, side="right") - 1
            yield part, starts + length <= offsets[row + 1], first + row, starts - offsets[row]


def _smallest(part: np.ndarray, fits: np.ndarray, length: int, q: int) -> tuple[np.ndarray, np.ndarray]:
    """q-gram names, and each window's smallest one (0 where the window does not fit)."""
    names = np.maximum(gram_names(part, q), np.uint64(1))
    return names, np.where(fits, _sliding(names, length - q + 1, np.minimum, 2**64 - 1), np.uint64(0))


def _anchors(length: int, q: int):
    """The q-grams that are the smallest of a window, by document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, fits, row, _ in _blocks(batch.column("_text"), length):
                names, smallest = _smallest(part, fits, length, q)
                width = length - q + 1
                edge = np.zeros(width - 1, np.uint64)
                chosen = np.flatnonzero(_sliding(np.concatenate([edge, smallest, edge]), width, np.maximum, 0) >= names)
                owner = pa.array(row[np.minimum(chosen, len(row) - 1)])
                # A gram near the end belongs to the row of the last window that covers it.
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_k1").take(owner), batch.column("_k2").take(owner), pa.array(names[chosen].view(np.int64))],
                    ["_k1", "_k2", "_gram"],
                )

    return run


def _pieces(length: int, q: int):
    """Runs of windows with the same repeated smallest q-gram, with their bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch.column("_grams")
            for part, fits, row, place in _blocks(batch.column("_text"), length):
                _, smallest = _smallest(part, fits, length, q)
                wanted = np.unique(grams.slice(int(row[0]), int(row[-1] - row[0]) + 1).flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
                if not len(wanted):
                    continue
                heads = np.flatnonzero(np.r_[True, (smallest[1:] != smallest[:-1]) | (row[1:] != row[:-1])])
                tails = np.r_[heads[1:], len(smallest)]
                found = wanted[np.minimum(np.searchsorted(wanted, smallest[heads]), len(wanted) - 1)] == smallest[heads]
                heads, tails = heads[found], tails[found]
                owner = pa.array(row[heads])
                text = part.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("_k1").take(owner),
                        batch.column("_k2").take(owner),
                        pa.array(smallest[heads].view(np.int64)),
                        pa.array(place[heads]),
                        pa.array([text[a : b + length - 1] for a, b in zip(heads, tails)], pa.binary()),
                    ],
                    ["_k1", "_k2", "_gram", "_start", "_bytes"],
                )

    return run


def _full_names(pieces: pa.Array, length: int, q: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of all strings of full length in the pieces, with piece and place.

    Pieces are named a few at a time, as naming takes many times their bytes.
    """
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32))]
    for first, data, offsets in slices(pieces, NAMED_BYTES):
        names, size = gram_names(data, q), q
        while size < length:
            names, size = refine(names, size), size * 2
        counts = np.diff(offsets) - length + 1
        piece = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        place = (np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.int32)
        parts.append((names[offsets[piece] + place], piece + np.int32(first), place))
    return tuple(np.concatenate(p) for p in zip(*parts))


def _spans(table: pa.Table, repeated: np.ndarray, piece: np.ndarray, place: np.ndarray, length: int) -> pa.RecordBatch:
    """Byte ranges that the repeated strings cover, one per run of them."""
    at, owner = place[repeated], piece[repeated]
    head = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (at[1:] != at[:-1] + 1)][: len(at)])
    tail = np.r_[head[1:], len(at)][: len(head)] - 1
    rows = table.take(pa.array(owner[head]))
    start = rows["_start"].to_numpy() + at[head]
    return pa.RecordBatch.from_arrays(
        [rows["_k1"].combine_chunks(), rows["_k2"].combine_chunks(), pa.array(start), pa.array(start + at[tail] - at[head] + length)],
        ["_k1", "_k2", "_from", "_to"],
    )


def _refine_buckets(length: int, q: int):
    """Refine rows sorted by bucket; whole buckets are held up to ``HELD_BYTES``."""

    def solve(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        names, piece, place = _full_names(table["_bytes"].combine_chunks(), length, q)
        ordered = np.sort(names)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(twice):
            return _spans(table, np.zeros(0, np.int64), piece, place, length)
        hit = twice[np.minimum(np.searchsorted(twice, names), len(twice) - 1)] == names
        return _spans(table, np.flatnonzero(hit), piece, place, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in (whole.slice(first, 2000) for whole in batches for first in range(0, whole.num_rows, 2000)):
            gram = batch.column("_gram").to_numpy()
            if held and size > HELD_BYTES:
                # Everything up to the last bucket that this batch does not continue is complete.
                cut = int(np.searchsorted(gram, held[-1].column("_gram")[-1].as_py(), side="right"))
                held.append(batch.slice(0, cut))
                if cut < batch.num_rows:
                    yield solve(held)
                    held, size = [], 0
                batch = batch.slice(cut)
            if batch.num_rows:
                held.append(batch)
                size += batch.column("_bytes").nbytes
        if held:
            yield solve(held)

    return run


def _windows(length: int, q: int):
    """One row per string of full length, for buckets too large for one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                rows = batch.slice(first, 2000)
                names, piece, place = _full_names(rows.column("_bytes"), length, q)
                owner = pa.array(piece)
                start = rows.column("_start").to_numpy()[piece] + place
                yield pa.RecordBatch.from_arrays(
                    [rows.column("_k1").take(owner), rows.column("_k2").take(owner), pa.array(start), pa.array(names.view(np.int64))],
                    ["_k1", "_k2", "_from", "_name"],
                )

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's bytes without its spans, overlapping ones merged."""
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            rows = batch.slice(first, 500)
            kept, removed, runs = [], [], []
            for text, spans in zip(rows.column("_text"), rows.column("_gone")):
                data = (text.as_py() or "").encode()
                out, end, count = [], 0, 0
                for span in sorted((s["_from"], s["_to"]) for s in spans.as_py() or ()):
                    if span[0] > end or not count:
                        out.append(data[end : span[0]])
                        count += 1
                    end = max(end, span[1])
                out.append(data[end:])
                kept.append(b"".join(out))
                removed.append(len(data) - len(kept[-1]))
                runs.append(count)
            columns = [rows.column(n) for n in rows.schema.names if n not in ("_text", "_gone")]
            names = [n for n in rows.schema.names if n not in ("_text", "_gone")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                [*names, "_kept", "_removed", "_spans"],
            )


def drop_repeated_bytes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 400,
    hot_bucket: int = HOT_BUCKET,
) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that starts elsewhere too.

    ``length`` is eight times the q-gram length, so divisible by 8. Strings may
    overlap, lie in the same text, and are judged on the input; they never
    cross documents. Returns ``id_col``, ``_kept`` (the remaining bytes, which
    may cut a character), ``_removed`` (bytes) and ``_spans`` (maximal removed
    runs). NULL is empty. Repeated rows are copies of each other, so long ones
    lose all their bytes. Buckets with more than ``hot_bucket`` runs are
    refined as single rows across all tasks.
    """
    q = length // 8
    keys = "_k1 long, _k2 long"
    texts = docs.select(F.col(id_col).alias("_id"), or_empty(text_col).alias("_text"), *row_keys(id_col, text_col))
    anchors = written(texts.select("_k1", "_k2", "_text").mapInArrow(_anchors(length, q), f"{keys}, _gram long"), "grams")
    repeated = written(anchors.groupBy("_gram").agg(F.count("*").alias("_n")).where(F.col("_n") > 1), "repeated-grams")
    suspects = written(
        attach(anchors, repeated, ["_gram"], "inner").groupBy("_k1", "_k2").agg(F.collect_set("_gram").alias("_grams")), "suspects"
    )
    pieces = attach(texts, suspects, ["_k1", "_k2"], "inner").select("_k1", "_k2", "_text", "_grams")
    piece_type = f"{keys}, _gram long, _start long, _bytes binary"
    pieces = pieces.mapInArrow(_pieces(length, q), piece_type)
    hot = written(repeated.where(F.col("_n") > hot_bucket).select("_gram"), "hot-grams")
    span_type = f"{keys}, _from long, _to long"
    cold = attach(pieces, hot, ["_gram"], "left_anti").repartition("_gram").sortWithinPartitions("_gram")
    spans = cold.mapInArrow(_refine_buckets(length, q), span_type)
    if not hot.isEmpty():
        single = written(attach(pieces, hot, ["_gram"], "left_semi").mapInArrow(_windows(length, q), f"{keys}, _from long, _name long"), "hot-strings")
        twice = single.groupBy("_name").agg(F.count("*").alias("_n")).where("_n > 1").select("_name")
        # A string with very many copies is split over the tasks.
        copies = join_hot_keys(single, twice, "_name", "left_semi", hot_keys(single, "_name"))
        spans = spans.unionByName(copies.select("_k1", "_k2", "_from", (F.col("_from") + length).alias("_to")))
    gone = written(spans.groupBy("_k1", "_k2").agg(F.collect_set(F.struct("_from", "_to")).alias("_gone")), "repeated-spans")
    marked = attach(texts, gone, ["_k1", "_k2"]).select("_id", "_text", "_gone")
    id_type = docs.schema[id_col].dataType.simpleString()
    return marked.mapInArrow(_cut, f"_id {id_type}, _kept binary, _removed long, _spans long").withColumnRenamed("_id", id_col)
