"""Word shingles of whole Arrow batches, computed with array operations.

Texts are read as one byte array per slice of a batch, so the cost per word is
a few array passes and memory stays near thirty times the slice. Words and
shingles follow ``taxlot.llm.text``; hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash (an invertible finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text or binary column into (first row, bytes, offsets) of at most ``size`` bytes.

    A longer text gets a slice of its own. NULL reads as empty.
    """
    column = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the offsets of each text's words among them."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    # A text's first byte starts a word even when the text before ended in one.
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] |= inside[1:-1][edges]
    ends[edges - 1] |= inside[1:-1][edges - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    if not len(begin):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = end - begin
    chars = np.flatnonzero(inside[1:-1])
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(chars)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()) + 1, _BASE, np.uint64))
    hashes = np.add.reduceat(_BYTE[_LOWER[data[chars]]] * powers[place], first)
    return mix(hashes), np.searchsorted(begin, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, ascending, and their offsets.

    A text with fewer than ``size`` words has one shingle, its whole sequence;
    a text without words has none.
    """
    words, at = word_hashes(data, offsets)
    counts = np.diff(at)
    room = np.concatenate([words, np.zeros(size, np.uint64)])
    weights = mix(np.arange(1, size + 1, dtype=np.uint64) * _BASE) | np.uint64(1)
    runs = np.zeros(len(words), np.uint64)
    for k in range(size):
        runs += room[k : k + len(words)] * weights[k]
    runs = mix(runs)
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        w = words[at[row] : at[row + 1]]
        runs[at[row]] = mix(np.sum(w * weights[: len(w)], dtype=np.uint64, keepdims=True) + np.uint64(len(w)))[0]
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.cumsum(kept)
    begins = ends - kept
    out = runs[np.arange(int(ends[-1]) if len(ends) else 0) - np.repeat(begins - at[:-1], kept)]
    fresh = np.ones(len(out), bool)
    for b, e in zip(begins[kept > 1], ends[kept > 1]):
        part = out[b:e]
        part.sort()
        np.not_equal(part[1:], part[:-1], out=fresh[b + 1 : e])
    sums = np.concatenate([[0], np.cumsum(fresh)])
    return out[fresh], np.concatenate([[0], sums[ends]]).astype(np.int64)
