"""Find credentials by fixed formats, and further ones by a learned grammar of their format.

Values that a fixed format finds are labelled examples. Each kind's examples form a
prefix tree, whose states are merged where they go on alike, as far as their counts
can tell. The result is a probabilistic automaton that knows the format: which
characters stand where, and for how long. Every other value in the texts is then scored
by all automata against the plain character pairs of all such values.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlot.llm.tables import written

KINDS = ("assign", "access", "hex")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
VALUE = re.compile(r"[A-Za-z0-9+/_.=-]+")
SYMBOLS = 67  # the characters that values are made of
MIN_LENGTH = 12
END = ""
Automaton = list[dict[str, tuple[int, float]]]


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Matches of the fixed formats as (start, place of the kind, end, value), in order.

    Per kind the leftmost matches that do not overlap count; those too short are
    dropped without another try.
    """
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def other_values(text: str, spans: list[tuple[int, int, int, str]]) -> list[tuple[int, str]]:
    """Start and text of every value of ``MIN_LENGTH`` characters that touches no span."""
    found, edges = [], iter(sorted((s, e) for s, _, e, _ in spans))
    start, end = next(edges, (len(text), len(text)))
    for m in VALUE.finditer(text):
        if m.end() - m.start() < MIN_LENGTH:
            continue
        while end <= m.start() < len(text) and start < len(text):
            start, end = next(edges, (len(text), len(text)))
        value = m[0].rstrip(".")
        if start >= m.end() and len(value) >= MIN_LENGTH:
            found.append((m.start(), value))
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("s", pa.int32()), ("k", pa.int32()), ("e", pa.int32()), ("v", pa.string())]))
    value = pa.list_(pa.struct([("s", pa.int32()), ("v", pa.string())]))
    for batch in batches:
        for first in range(0, batch.num_rows, 200):
            rows = batch.slice(first, 200)
            base, others = [], []
            for scalar in rows.column("_text"):
                text = scalar.as_py() or ""
                spans = base_spans(text)
                base.append([dict(zip("skev", s)) for s in spans])
                others.append([{"s": s, "v": v} for s, v in other_values(text, spans)])
            yield pa.RecordBatch.from_arrays([rows.column("_id"), pa.array(base, span), pa.array(others, value)], ["_id", "_base", "_values"])


def _prefix_tree(examples: list[str]) -> tuple[list[dict[str, int]], list[Counter]]:
    """Next state and number of passages by character, for each state; ``END`` counts the endings."""
    after, passed = [{}], [Counter()]
    for value in examples:
        state = 0
        for c in value:
            passed[state][c] += 1
            if c not in after[state]:
                after[state][c] = len(after)
                after.append({})
                passed.append(Counter())
            state = after[state][c]
        passed[state][END] += 1
    return after, passed


def infer_automaton(examples: list[str], risk: float = 0.05) -> Automaton:
    """Merge each state of the examples' prefix tree into the one most like it.

    Two states differ, and stay apart, where a character's shares are further apart than chance
    explains (Hoeffding's bound at ``risk``), here or at any state that both lead
    to. Returns next state and log probability by character for every state.
    """
    after, passed = _prefix_tree(examples)
    reach = math.sqrt(0.5 * math.log(2 / risk))

    def gap(a: int, b: int) -> float:
        """The largest difference between two states, in parts of what chance explains."""
        worst, todo = 0.0, [(a, b)]
        while todo and worst <= 1:
            a, b = todo.pop()
            n, m = passed[a].total(), passed[b].total()
            apart = max(abs(passed[a][c] / n - passed[b][c] / m) for c in passed[a].keys() | passed[b].keys())
            worst = max(worst, apart / (reach * (1 / math.sqrt(n) + 1 / math.sqrt(m))))
            todo += [(after[a][c], after[b][c]) for c in after[a].keys() & after[b].keys()]
        return worst

    def fold(a: int, b: int) -> None:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            passed[a].update(passed[b])
            for c, target in after[b].items():
                if c in after[a]:
                    todo.append((after[a][c], target))
                else:
                    after[a][c] = target

    kept, seen = [0], {0}
    while True:
        open_edges = [(passed[a][c], -a, c) for a in kept for c, b in after[a].items() if b not in seen]
        if not open_edges:
            break
        _, a, c = max(open_edges)
        b = after[-a][c]
        apart, match = min((gap(k, b), k) for k in kept)
        if apart > 1:
            kept.append(b)
            seen.add(b)
        else:
            after[-a][c] = match
            fold(match, b)
    place = {state: i for i, state in enumerate(kept)}
    return [
        {c: (place[after[s][c]] if c else 0, math.log((n + 1 / SYMBOLS) / (passed[s].total() + 1))) for c, n in passed[s].items()}
        | {None: (i, math.log(1 / SYMBOLS / (passed[s].total() + 1)))}
        for i, s in enumerate(kept)
    ]


def log_likelihood(automaton: Automaton, value: str) -> float:
    """Log probability that the automaton writes ``value`` and ends; unknown characters leave it where it is."""
    state, total = 0, 0.0
    for c in value:
        state, p = automaton[state].get(c) or automaton[state][None]
        total += p
    return total + (automaton[state].get(END) or automaton[state][None])[1]


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's values each character follows another; blanks stand for both ends."""
    seen = Counter()
    for batch in batches:
        for v in batch.column("v").to_pylist():
            seen.update(set(map("".join, zip(" " + v, v + " "))))
    yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["pair", "n"])


def _common_pairs(values: DataFrame) -> dict[str, float]:
    """Log probability of each character after another, over all ``values`` (column ``v``)."""
    pairs = dict(values.mapInArrow(_pairs, "pair string, n long").groupBy("pair").agg(F.sum("n")).collect())
    total = Counter()
    for pair, n in pairs.items():
        total[pair[0]] += n
    chars = {c for p in pairs for c in p}
    return {a + b: math.log((pairs.get(a + b, 0) + 1 / SYMBOLS) / (total[a] + 1)) for a in chars for b in chars}


def _fitting(model: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans of all values that read more like a credential than like any other value."""
    automata, common, bar = model.value
    rare = -math.log(SYMBOLS)

    def fits(value: str) -> bool:
        usual = sum(common.get(p, rare) for p in map("".join, zip(" " + value, value + " ")))
        return any(log_likelihood(a, value) + weight - usual > bar for a, weight in automata)

    span = pa.list_(pa.struct([("s", pa.int32()), ("k", pa.int32()), ("e", pa.int32())]))
    for batch in batches:
        new = [[{"s": v["s"], "k": len(KINDS), "e": v["s"] + len(v["v"])} for v in values if fits(v["v"])] for values in batch.column("_values").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_spans"), pa.array(new, span)], ["_id", "_spans", "_new"])


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    examples: int = 1000,
    min_examples: int = 20,
    max_length: int = 200,
    certainty: float = 0.99,
) -> DataFrame:
    """Credentials of every text, as spans in code points with exclusive ends.

    Returns ``id_col``, ``n_assign``, ``n_access``, ``n_hex``, ``n_format``, ``base``
    and ``spans``. Spans are written ``kind:start:end`` by start and joined by commas.
    ``base`` has the fixed formats; ``spans`` adds ``format`` for values that an
    automaton knows with ``certainty``, given how rare credentials are among all values.

    An automaton is learned from up to ``examples`` distinct values of its kind, a
    random choice that reruns repeat, of at most ``max_length`` characters each. Kinds
    with fewer than ``min_examples`` get none. All values of all texts are scored,
    from 12 characters on. NULL and empty texts have no spans, and neither rows nor
    the length of texts are limited. Repeated rows get equal results. An empty table
    gives an empty one. Other columns are not carried, whatever their names.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    found = written(
        texts.mapInArrow(
            _scan, f"_id {id_type}, _base array<struct<s: int, k: int, e: int, v: string>>, _values array<struct<s: int, v: string>>"
        ),
        "secret-values",
    )
    labelled = found.select(F.explode("_base").alias("b")).select("b.k", "b.v").where(F.length("v") <= max_length)
    sample = labelled.distinct().orderBy(F.xxhash64("k", "v"), "v")
    automata, known = [], labelled.groupBy("k").count().collect()
    for k, n in sorted(map(tuple, known)):
        values = [r["v"] for r in sample.where(F.col("k") == k).limit(examples).collect()]
        if len(values) >= min_examples:
            automata.append((infer_automaton(values), math.log(n / sum(r["count"] for r in known))))
    others = found.select(F.explode("_values.v").alias("v"))
    common = _common_pairs(others) if automata else {}
    odds = (others.count() + 1) / sum(r["count"] for r in known) if automata else 1
    model = spark.sparkContext.broadcast((automata, common, math.log(odds * certainty / (1 - certainty))))
    plain = F.transform("_base", lambda b: F.struct(b["s"], b["k"], b["e"]))
    scored = found.select("_id", plain.alias("_spans"), "_values").mapInArrow(
        partial(_fitting, model), f"_id {id_type}, _spans array<struct<s: int, k: int, e: int>>, _new array<struct<s: int, k: int, e: int>>"
    )
    names = F.array(*[F.lit(k) for k in (*KINDS, "format")])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["k"]), s["s"], s["e"])), ",")
    count = lambda k: F.size(F.filter("_spans", lambda s: s["k"] == k)).cast("long")
    return scored.select(
        F.col("_id").alias(id_col),
        *[count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.size("_new").cast("long").alias("n_format"),
        listed(F.col("_spans")).alias("base"),
        listed(F.array_sort(F.concat("_spans", "_new"))).alias("spans"),
    )
