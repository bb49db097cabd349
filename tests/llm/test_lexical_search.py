"""The reversed search against a plain ranking of all documents, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from taxlot.llm.lexical_search import PIECE, count_terms, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t, *_ in docs]
    n_docs, length = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in set(items):
        found = []
        for i, c in counts:
            m = 25 + 75 * c.total() * n_docs // max(length, 1)
            gains = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t]]
            if sum(gains) > 0:
                found.append((-sum(gains), math.inf if i is None else i))
        out += [(item, r + 1, None if i == math.inf else i, -s) for r, (s, i) in enumerate(sorted(found)[:k])]
    return out


def test_ranks_like_a_plain_search(spark):
    rng = random.Random(5)
    words = [rng.choice(["Straße", "É", "x9", "ab", "the", "Zoë", "K2"]) + str(i % 40) for i in range(60)] + ["the"] * 30
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "-", "\n", ", "]) for _ in range(n))
    docs = [(i, text(rng.randint(1, 80)), "made up", i) for i in range(300)]
    docs += [(301, docs[3][1], "copy", 1), (302, None, None, 2), (303, "", "", 3), (304, " -- ", "", 4), (None, docs[3][1], "", 5)]
    docs += [(305, "the " * 5000, "long", 6)]
    items = [(1, text(12)), (2, text(5)), (2, "the the THE"), (3, None), (4, ""), (5, "nowhere"), (None, text(3)), (1, docs[3][1]), (6, docs[3][1]), (6, docs[3][1])]
    d = spark.createDataFrame(docs, "doc_id long, text string, _n string, score long").repartition(5)
    b = spark.createDataFrame(items, "item_id long, text string")
    expected = Counter(plain_ranking(docs, items, 10))
    for size in (1_000_000, 7):
        found = rank_documents(d, b, index_terms=size)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert Counter(map(tuple, found.collect())) == expected


def test_empty_tables_match_nothing(spark):
    some, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    for docs, items in ((none, some), (some, none)):
        assert rank_documents(docs, items.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_long_texts_are_counted_in_pieces():
    text = "Ab " * PIECE + "é" * PIECE + " ab"
    assert count_terms(text) == {b"ab": PIECE + 1, ("é" * PIECE).encode(): 1}
