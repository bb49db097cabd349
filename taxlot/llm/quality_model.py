"""Classify text quality from trusted good examples and unlabelled text.

Good examples are labelled, everything else is unlabelled web text. The share
of good text in it (the class prior) is estimated from these two alone. A
logistic model minimises the non-negative risk of positive-unlabelled
learning: the unlabelled risk of being called bad, less the part that good
text causes, must not fall below zero, which keeps the model from learning the
trusted examples by heart.

Only measures of the text enter a score. They are computed for all documents
in one pass; the model is fitted on a bounded sample of their few numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlot.llm.shingles import slices, word_hashes
from taxlot.llm.tables import without, written
from taxlot.llm.text import row_keys

MEASURES = ("log_words", "word_length", "upper", "symbols", "exclaims", "pipes", "digits", "distinct", "repeats", "top_word", "lines")
_CLASSES = np.zeros((5, 256))
for _k, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#*$%&<>", b"!", b"|", b"0123456789")):
    _CLASSES[_k, list(_chars)] = 1
BINS = 12


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in slices(batch.column("_text")):
            rows = len(offsets) - 1
            words, at = word_hashes(data, offsets)
            n = np.diff(at)
            size = np.maximum(np.diff(offsets), 1)
            per_word = np.maximum(n, 1)
            sums = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
            upper, symbols, exclaims, pipes, digits = (sums(c[data]) for c in _CLASSES)
            owner = np.repeat(np.arange(rows), n)
            same = np.zeros(len(words))
            same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
            distinct, top = np.zeros(rows), np.zeros(rows)
            for row in np.flatnonzero(n):
                counts = np.unique(words[at[row] : at[row + 1]], return_counts=True)[1]
                distinct[row], top[row] = len(counts), counts.max()
            values = (
                np.log1p(n), size / per_word, upper / size, symbols / per_word, exclaims / per_word, pipes / per_word,
                digits / size, distinct / per_word**0.8, np.bincount(owner, same, rows) / per_word, top / per_word,
                sums(data == 10) / per_word,
            )
            part = batch.slice(first, rows)
            keys = [part.column(c) for c in ("_k1", "_k2", "_id")]
            yield pa.RecordBatch.from_arrays(
                [*keys, *[pa.array(v, pa.float64()) for v in values]], ["_k1", "_k2", "_id", *MEASURES]
            )


@dataclass
class QualityModel:
    """A logistic model over binned measures; bins let the effect of a measure bend."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float

    def features(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([(x[:, [k]] > e[None, :]).astype(np.float32) for k, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(x) @ self.weights + self.bias, -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 600, rate: float = 0.05, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative risk by gradient steps (Adam).

    While the estimated risk of bad text is negative, the steps undo the
    overfit instead of going on. Without a ``prior`` the model merely tells the
    two samples apart.
    """
    x = np.concatenate([good, unlabelled])
    quantiles = np.concatenate([np.linspace(0.05, 0.95, BINS), [0.98, 0.995]])
    model = QualityModel(np.quantile(x, quantiles, axis=0).T, np.zeros(x.shape[1] * len(quantiles)), 0.0)
    p, u = model.features(good), model.features(unlabelled)
    w, b = model.weights, np.zeros(1)
    moments = [np.zeros(len(w) + 1), np.zeros(len(w) + 1)]
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for t in range(1, steps + 1):
        narrow = w.astype(np.float32)
        zp, zu = p @ narrow + b, u @ narrow + b
        share = prior or 0.0
        bad_risk = np.logaddexp(0, zu).mean() - share * np.logaddexp(0, zp).mean()
        bad_p, bad_u = -share * sigmoid(zp) / len(p), sigmoid(zu) / len(u)
        if bad_risk >= 0:
            gp, gu = bad_p - (prior or 1.0) * sigmoid(-zp) / len(p), bad_u
        else:
            gp, gu = -bad_p, -bad_u
        g = np.concatenate([gp.astype(np.float32) @ p + gu.astype(np.float32) @ u + decay * w, [gp.sum() + gu.sum()]])
        moments[0] = 0.9 * moments[0] + 0.1 * g
        moments[1] = 0.999 * moments[1] + 0.001 * g * g
        step = rate * (moments[0] / (1 - 0.9**t)) / (np.sqrt(moments[1] / (1 - 0.999**t)) + 1e-8)
        w, b = w - step[:-1], b - step[-1:]
    return QualityModel(model.edges, w, float(b[0]))


def class_prior(good: np.ndarray, unlabelled: np.ndarray, error: float = 0.1) -> float:
    """The share of good text among the unlabelled, estimated from both samples.

    Above any score, the unlabelled share is at least the prior times the good
    share. A model learns the scores on one half of the samples; on the other,
    the cutoff with the least upper bound on the ratio gives the estimate.
    """
    model = fit(good[::2], unlabelled[::2], None)
    p, u = np.sort(model.score(good[1::2])), np.sort(model.score(unlabelled[1::2]))
    if not len(p) or not len(u):
        return 0.5
    cutoffs = np.unique(p)
    above = lambda scores: 1 - np.searchsorted(scores, cutoffs) / len(scores)
    margin = sum(np.sqrt(np.log(4 / error) / (2 * len(s))) for s in (p, u))
    best = np.argmin((above(u) + margin) / above(p))
    return float(min(above(u)[best] / above(p)[best], 0.99))


def _score(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch.column(m).to_numpy() for m in MEASURES], axis=1)
            keys = [batch.column(c) for c in ("_k1", "_k2", "_id")]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(model.score(x))], ["_k1", "_k2", "_id", "score"])

    return run


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample: int = 20_000,
) -> DataFrame:
    """Score every text from 0 to 1, higher where good text is likelier.

    ``labels`` holds the rows to learn from; 1 in ``label_col`` marks trusted
    good texts. The model is fitted on at most ``sample`` of them and as many
    unlabelled texts, drawn by hash. Returns ``id_col``, the row keys ``_k1``
    and ``_k2`` (see ``row_keys``) and ``score``. NULL and empty texts are
    scored as texts without words. Repeated rows get equal scores. Without any
    good label every score is 1, as there is nothing to judge by.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(*row_keys(id_col, text_col), F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    columns = ", ".join(f"{m} double" for m in MEASURES)
    measures = written(texts.mapInArrow(_measures, f"_k1 long, _k2 long, _id {id_type}, {columns}"), "text-measures")
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
    good = measures.join(known.where("_label = 1").select("_id").distinct(), "_id", "left_semi")

    def drawn(df: DataFrame) -> np.ndarray:
        table = df.orderBy(F.xxhash64("_k1", F.lit("sample")), "_k2").limit(sample).select(*MEASURES).toArrow()
        return np.stack([c.to_numpy() for c in table.columns], axis=1)

    trusted = drawn(good)
    if not len(trusted):
        return measures.select(F.col("_id").alias(id_col), "_k1", "_k2", F.lit(1.0).alias("score"))
    unlabelled = drawn(measures)
    model = fit(trusted, unlabelled, class_prior(trusted, unlabelled))
    scores = measures.mapInArrow(_score(model), f"_k1 long, _k2 long, _id {id_type}, score double")
    return scores.withColumnRenamed("_id", id_col)


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents that score at least 0.5, with all their columns."""
    return without(docs, score_quality(docs, labels, id_col, text_col, **options).where("score < 0.5"), "low-quality", id_col, text_col)
