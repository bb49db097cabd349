"""Find personal data by fixed formats, and further identifiers by their context.

Fixed formats find e-mail addresses, IP addresses, payment cards and phone
numbers. Together with two well-known secret formats they are the seeds of a
bootstrap: the words before an identifier and its shape are patterns, and
patterns and identifiers score each other in turns over a graph built from all
documents. Identifiers whose preceding words score high are reported too, even
where no format knows them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlot.llm.tables import attach, written
from taxlot.llm.text import row_keys

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# An address starts where its first run of digits does, so only those starts are tried.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Seeds besides the base kinds. Access key ids and values assigned to a password
# are always reported; a 40-digit hexadecimal string may be a token or a mere
# checksum, so it counts only behind a trusted pattern.
SECRET = re.compile(r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])|(?<=password=)[^\x20\x09-\x0D]+")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])[0-9a-f]{40}(?![A-Za-z0-9_-])")
# Further identifiers: whole values behind an opening quote or another announcing
# mark, whatever they look like, and long runs of letters and digits anywhere.
ANNOUNCED = re.compile(
    r"""(?<![A-Za-z0-9])(?:"(?P<double>[^\x20\x09-\x0D"]+)"?|'(?P<single>[^\x20\x09-\x0D']+)'?)"""
    r"""|[=:#][\x20\x09-\x0D]*(?P<bare>[^\x20\x09-\x0D"'=:#][^\x20\x09-\x0D"']*)"""
)
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{12,}+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
CONTEXT_CHARS = 40
SHORT = 12


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the fixed formats as (kind, start, end), by kind, then start.

    Per kind the leftmost matches that do not overlap count; those that fail
    their check are dropped without another try.
    """
    found = []
    end = 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            start = m.start()
            while start > end and text[start - 1] in LOCAL:
                start -= 1
            if start < m.start():
                found.append(("email", start, m.end()))
                end = m.end()
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 3 or len(p) == 3 and p <= "255" for p in parts):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def _shape(value: str) -> str:
    kinds = ("A" if re.search("[A-Z]", value) else "") + ("a" if re.search("[a-z]", value) else "")
    marks = re.sub("[A-Za-z0-9]+", "", value)
    return kinds + ("9" if re.search("[0-9]", value) else "") + marks + (" short" if len(value) < SHORT else "")


def _announced(text: str) -> list[tuple[int, int]]:
    """Where values stand that a mark announces, without the punctuation after unquoted ones."""
    found = []
    for m in ANNOUNCED.finditer(text):
        start, end = m.span(m.lastgroup)
        if m.lastgroup == "bare":
            end = start + len(m["bare"].rstrip(".,;:!?)]}>"))
        if end > start:
            found.append((start, end))
    return found


def free_of(spans: set[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A test whether a range overlaps none of the spans, by binary search."""
    ordered = sorted(spans)
    starts = [start for start, _ in ordered]
    # The furthest end of all spans up to each one, as spans may overlap.
    ends = list(accumulate((end for _, end in ordered), max))

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or ends[before - 1] <= start

    return free


def patterns(text: str, start: int, end: int, words: list[tuple[int, int]]) -> list[str]:
    """The patterns of an identifier: its last one to three preceding words, and its shape.

    ``words`` are the places of all words of the text. Preceding words count
    where they announce a value, that is, where the last one ends in a mark such
    as = or :. Plain words come before anything. A long word counts by its last
    ``CONTEXT_CHARS`` characters, wherever it stands.
    """
    shape = f"shape:{_shape(text[start:end])}"
    last = bisect_left(words, (start,))
    before = [text[max(a, min(b, start) - CONTEXT_CHARS) : min(b, start)] for a, b in words[max(0, last - 3) : last]]
    if not before or before[-1][-1] not in "=:#\"'":
        return [shape]
    touching = "" if words[last - 1][1] < start else "|"
    return [f"before:{' '.join(before[-k:])}{touching}" for k in range(1, len(before) + 1)] + [shape]


def _join(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def _entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Base spans of each text, and its identifiers with their patterns."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("value", pa.string()), ("seed", pa.bool_()), ("sure", pa.bool_()), ("patterns", pa.list_(pa.string()))]))
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            rows = batch.slice(first, 1000)
            base, counts, others = [], [], []
            for scalar in rows.column("_text"):
                text = scalar.as_py() or ""
                spans = base_spans(text)
                base.append(_join(spans))
                counts.append([sum(s[0] == k for s in spans) for k in KINDS])
                sure = {m.span() for m in SECRET.finditer(text)}
                seeds = {s[1:] for s in spans} | sure | {m.span() for m in TOKEN.finditer(text)}
                free = free_of(seeds)
                values = [s for s in _announced(text) if free(*s)]
                free = free_of(seeds.union(values))
                new = values + [m.span() for m in IDENTIFIER.finditer(text) if free(*m.span())]
                words = [m.span() for m in WORD.finditer(text)] if seeds or new else []
                others.append(
                    [
                        {"start": a, "stop": b, "value": text[a:b], "seed": seed, "sure": (a, b) in sure, "patterns": patterns(text, a, b, words)}
                        for seed, group in ((True, sorted(seeds)), (False, new))
                        for a, b in group
                    ]
                )
            yield pa.RecordBatch.from_arrays(
                [
                    *[rows.column(c) for c in ("_k1", "_k2", "_id")],
                    pa.array(base, pa.string()),
                    *[pa.array(c, pa.int64()) for c in zip(*counts)],
                    pa.array(others, kind),
                ],
                ["_k1", "_k2", "_id", "base", *[f"n_{k}" for k in KINDS], "_entities"],
            )


def score_patterns(edges: DataFrame, rounds: int, min_instances: int) -> DataFrame:
    """Confidence of each pattern, from ``pattern``, ``value`` and ``seed``.

    A pattern's confidence is the mean score of its distinct values, counting
    one unknown value more. A value that is no seed scores as likely as any of
    its patterns holds. Patterns with fewer than ``min_instances`` values are left out.
    """
    graph = edges.groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    common = graph.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= min_instances)
    graph = written(graph.join(common.select("pattern"), "pattern"), "pattern-graph")
    scores = graph.groupBy("value").agg(F.max("seed").cast("double").alias("score"))
    for k in range(rounds):
        confidence = written(
            graph.join(scores, "value").groupBy("pattern").agg((F.sum("score") / (F.count("*") + 1)).alias("confidence")), "pattern-scores"
        )
        if k < rounds - 1:
            doubt = F.sum(F.log1p(-F.least(F.col("confidence"), F.lit(0.999999))))
            scores = (
                graph.join(confidence, "pattern")
                .groupBy("value")
                .agg(F.when(F.max("seed"), 1.0).otherwise(1 - F.exp(doubt)).alias("score"))
            )
    return confidence


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rounds: int = 5,
    min_instances: int = 5,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Personal data of every text, as spans in code points with exclusive ends.

    Returns ``id_col``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base``, ``spans`` and ``n_found``, the number of ``spans``. Spans are written ``kind:start:end`` and joined by
    commas. ``base`` has the fixed formats; ``spans`` adds ``secret`` for
    secret formats and for identifiers found by their context. NULL and empty texts have none.
    Repeated rows get equal results. The time for a very long text grows with its length.
    An empty table gives an empty one.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(*row_keys(id_col, text_col), F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    entity = "array<struct<start: long, stop: long, value: string, seed: boolean, sure: boolean, patterns: array<string>>>"
    found = written(texts.mapInArrow(_entities, f"_k1 long, _k2 long, _id {id_type}, base string, {counts}, _entities {entity}"), "entities")
    each = found.select("_k1", "_k2", F.explode("_entities").alias("e"))
    edges = each.select(F.explode("e.patterns").alias("pattern"), F.sha2("e.value", 256).alias("value"), F.col("e.seed").alias("seed"))
    trusted = score_patterns(edges, rounds, min_instances).where(
        (F.col("confidence") >= min_confidence) & F.col("pattern").startswith("before:")
    )
    by_context = attach(
        each.select("_k1", "_k2", "e.start", "e.stop", F.explode("e.patterns").alias("pattern")), trusted.select("pattern"), ["pattern"], "inner"
    ).select("_k1", "_k2", "start", "stop")
    sure = each.where("e.sure").select("_k1", "_k2", "e.start", "e.stop")
    extra = written(
        by_context.unionByName(sure).groupBy("_k1", "_k2").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("_extra")), "context-spans"
    )
    listed = F.transform(
        F.filter("_extra", lambda s: ~F.contains(F.concat(F.lit(","), "base", F.lit(",")), F.concat(F.lit(":"), s["start"], F.lit(":"), s["stop"], F.lit(",")))),
        lambda s: F.concat(F.lit("secret:"), s["start"], F.lit(":"), s["stop"]),
    )
    new = F.coalesce(F.array_join(listed, ","), F.lit(""))
    n_found = sum(F.col(f"n_{k}") for k in KINDS) + F.coalesce(F.size(listed), F.lit(0))
    return attach(found.drop("_entities"), extra, ["_k1", "_k2"]).select(
        F.col("_id").alias(id_col),
        *[f"n_{k}" for k in KINDS],
        "base",
        F.concat("base", F.when((F.col("base") != "") & (new != ""), ",").otherwise(""), new).alias("spans"),
        n_found.cast("long").alias("n_found"),
    )
