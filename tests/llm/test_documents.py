"""Corpus operators against brute-force versions, on small texts made up for the tests.

The rows hold copies, edited copies, shared passages and lines, NULLs, empty
and repeated rows, and columns named like the operators' own results.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from taxlot.llm import similarity_join
from taxlot.llm.decontamination import drop_contaminated, find_contained
from taxlot.llm.line_dedup import drop_common_lines
from taxlot.llm.mixing import mix_sources
from taxlot.llm.personal_data import base_spans, find_personal_data, free_of, patterns
from taxlot.llm.quality_model import class_prior, drop_low_quality, score_quality
from taxlot.llm.quality_rules import apply_quality_rules
from taxlot.llm.sentence_dedup import drop_repeated_passages
from taxlot.llm.similarity_join import drop_near_duplicates, group_similar
from taxlot.llm.substring_dedup import drop_repeated_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, path string, count long"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdefgéñABC") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ". "]) for _ in range(n))
    out: dict[int, str | None] = {i: prose(rng.randint(60, 160)) for i in range(40)}
    passage, line = prose(70), "Menu  Home About "
    for i in range(40, 60):
        words = out[i % 4].split(" ")
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        out[i] = " ".join(words)
    for i in range(60, 75):
        out[i] = prose(30) + "\n" + line.upper() + "\n" + passage + " " + prose(30)
    return out | {75: None, 76: "", 77: " \n ", 78: "one two", 79: "One two", 80: "x" * 3000, 81: out[0]}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b", ""][i % 4], None if i % 9 == 0 else "en", "p", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark):
    """A row without an id, twice, and an id with two texts."""
    text = "word " * 200
    return spark.createDataFrame([(None, text, None, None, None, None)] * 2 + [(1, text, "a", "en", "p", 1), (1, None, None, None, None, 2)], SCHEMA)


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def shingles(text: str | None) -> set:
    w = WORD.findall(lower(text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_lines_of_many_documents_go(docs, texts):
    key = lambda x: lower(x.strip(" \t\n\x0b\f\r"))
    seen = Counter(k for t in texts.values() for k in {key(x) for x in (t or "").split("\n")} if k)
    for r in drop_common_lines(docs).collect():
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [x for x in lines if seen[key(x)] < 10]
        assert (r.text, r._lines, r._dropped, r.path) == ("\n".join(kept), len(lines), len(lines) - len(kept), "p")


def test_near_copies_cost_one_row_for_each_list(spark, monkeypatch):
    """Sixty long near copies are looked up by single hashes, not by the many pairs of them."""
    rng, kept = random.Random(4), {}
    base = [f"w{rng.randrange(10**6)}" for _ in range(800)]
    rows = [(i, " ".join(base[:k] + [f"new{i}"] + base[k:])) for i, k in enumerate(rng.sample(range(800), 60))]

    def keep(df, name, write=similarity_join.written):
        kept[name] = write(df, name)
        return kept[name]

    monkeypatch.setattr(similarity_join, "written", keep)
    found = group_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}
    assert kept["set-signatures"].count() == kept["rare-hashes"].agg(F.sum("_single")).first()[0]


def test_similar_documents_share_a_component(docs, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar(docs).collect()}
    assert got == {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("hot_bucket", [20_000, 2])
def test_repeated_bytes_go(docs, texts, hot_bucket):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[k : k + 400] for b in data.values() for k in range(len(b) - 399))
    for r in drop_repeated_bytes(docs, hot_bucket=hot_bucket).collect():
        b = data[r.doc_id]
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 399):
            gone[k : k + 400] |= seen[b[k : k + 400]] > 1
        assert bytes(r._kept) == bytes(np.frombuffer(b, np.uint8)[~gone[:-1]])
        assert (r._removed, r._spans) == (gone.sum(), (gone[:-1] & ~np.r_[False, gone[:-2]]).sum() if b else 0)


def test_repeated_passages_keep_their_first_copy(docs, texts):
    kept = {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    assert kept[60]._removed == 0 and kept[60]._repeated > 5
    assert all(kept[i]._removed > 5 and len(kept[i].text) < len(texts[i]) for i in range(61, 75))
    assert all(kept[i].text == texts[i] for i in range(4, 40)) and kept[75].text == ""


def test_passage_counts_are_exact(spark):
    own = lambda d, n: [f"Sentence {i} of text {d} stands alone. " for i in range(n)]
    shared = [f"This shared line {i} is in many texts. " for i in range(4)]
    rows = [(1, "".join(own(1, 3) + shared)), (2, "".join(own(2, 9) + shared + own(3, 2))), (3, "".join(shared)), (4, "".join(own(4, 5))), (5, None)]
    found = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r._repeated, r._removed) for r in found} == {1: (4, 0), 2: (4, 4), 3: (4, 4), 4: (0, 0), 5: (0, 0)}
    assert {r.doc_id: r.text for r in found}[2] == "".join(own(2, 9) + own(3, 2))


def test_long_passages_go_wherever_sentences_end(spark):
    new = lambda name, n: "".join(f"{name}{i} " for i in range(n))
    shared, short = new("Shared", 51), new("short", 50)
    rows = [(1, new("a", 30) + shared + new("b", 9)), (2, "  " + new("c", 70) + shared.upper() + new("d", 80)), (3, new("e", 9) + short), (4, short + new("f", 9))]
    found = {r.doc_id: (r.text, r._cut_words) for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: (t, 0) for i, t in rows} | {2: ("  " + new("c", 70) + new("d", 80), 51)}


def test_items_are_found_inside_documents(spark, docs, texts):
    words = texts[5].split()
    edited = [*words[10:24], "changed", *words[25:40]]
    items = {1: " ".join(words[10:40]), 2: " ".join(edited), 3: texts[6][:40] + " other words that no document has at all", 4: None, 5: "ONE two"}
    table = spark.createDataFrame([*items.items(), (1, items[1])], "item_id long, text string")
    expected = {(d, i) for i, t in items.items() for d in texts if shingles(t) and len(shingles(t) & shingles(texts[d])) >= 0.75 * len(shingles(t))}
    assert {(r.doc_id, r.item_id) for r in find_contained(docs, table).collect()} == expected and (5, 2) in expected
    left = drop_contaminated(docs, table)
    assert left.columns == docs.columns and left.count() == len(texts) - len({d for d, _ in expected})


def test_the_mix_meets_its_targets(docs, texts):
    rows = mix_sources(docs).collect()
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        assert r._size == len(WORD.findall(texts[r.doc_id] or "")) and 0 <= r._taken <= 2 * r._size
        taken[r.source] += r._taken
        size[r.source] += r._size
        target[r.source] = r._target
    assert all(target[s] - 1 <= taken[s] <= target[s] + 1e-6 and target[s] <= 2 * size[s] for s in size)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert sorted(map(str, mix_sources(docs.repartition(7)).collect())) == sorted(map(str, rows))


def test_rules_reject_symbols_but_few_good_documents(spark):
    rng = random.Random(5)
    good = " ".join
    words = lambda mark: good("".join(rng.choice("abcdefgh") for _ in range(6)) + mark for _ in range(60))
    rows = [(i, words(" ###" if i % 10 == 0 else ""), "en") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(3000)], "doc_id long, quality int")
    judged = apply_quality_rules(docs, labels)
    assert judged.where("kept").count() == 3600 and judged.where("kept and doc_id % 10 = 0").count() == 0
    few = apply_quality_rules(docs, labels.limit(20))
    assert few.where("kept").count() == 4000


def test_rules_hold_in_strata_with_few_hundred_labels(spark):
    """Two plain strata, one where good texts are full of symbols, and one with too few labels."""
    rng = random.Random(8)
    text = lambda mark: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) + mark for _ in range(60))
    rows = [(1000 * k + i, text("#" if k == 2 else "" if i % 10 else "!"), k, i % 10 > 0) for k in range(4) for i in range(340 if k < 3 else 100)]
    rows += [(2900 + i, text("#") + " again and again" * 12, 2, False) for i in range(20)]
    docs = spark.createDataFrame([(i, t, f"s{k}") for i, t, k, _ in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(good)) for i, _, _, good in rows], "doc_id long, quality int")
    kept = {r.doc_id for r in apply_quality_rules(docs, labels).where("kept").collect()}
    assert kept == {i for i, _, k, good in rows if good or k == 3 or k == 2 and i < 2900}


def test_the_model_learns_from_good_examples_alone(spark):
    rng = random.Random(6)
    words = lambda mark: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 9))) + mark for _ in range(80))
    docs = spark.createDataFrame([(i, words("!!" if i % 5 == 0 else "")) for i in range(3000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(1000)], "doc_id long, quality int")
    held_out = score_quality(docs, labels).where("doc_id >= 1000").withColumn("right", (F.col("score") >= 0.5) == (F.col("doc_id") % 5 > 0))
    assert held_out.agg(F.avg(F.col("right").cast("int"))).first()[0] > 0.95
    assert score_quality(docs, labels.where("quality = 0")).where("score < 1").count() == 0


def test_base_formats_match_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice("12905.@+- ()ab") for _ in range(rng.randrange(1, 40)))
        spans = base_spans(text)
        assert [s[1:] for s in spans if s[0] == "email"] == [m.span() for m in email.finditer(text)]
        valid = [m.span() for m in address.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s[1:] for s in spans if s[0] == "ip"] == valid
    assert base_spans("card 4111 1111 1111 1111, call +1 (212) 555-0100") == [("card", 5, 24), ("phone", 31, 48)]


def test_context_finds_unknown_identifiers(spark):
    """The tokens are made up for the test."""
    rng = random.Random(2)
    value = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    rows = [(i, f'text token = "{value(40)}" end') for i in range(30)] + [(99, f'see token = "7{value(29)}" end'), (100, f"see 7{value(29)}"), (101, None)]
    got = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[99] == "secret:13:43" and got[100] == "" and got[101] == ""


def test_announced_values_of_any_form_are_found_whole(spark):
    """All tokens and numbers are made up for the test."""
    rng = random.Random(4)
    rows = [(i, f'text token = "{rng.getrandbits(160):040x}" end, price: {i}.5 and host: 10.0.0.{i}') for i in range(60)]
    values = ["sk-live-9f8a7b6c", "123e4567-e89b-12d3-a456-426614174000", "078-05-1120", "40718", f"key_{7:040x}"]
    rows += [(100 + i, f'my token = "{v}" end') for i, v in enumerate(values)]
    got = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[100 + i] for i in range(len(values))] == [f"secret:12:{12 + len(v)}" for v in values]
    assert all(got[i].count("secret") == 1 for i in range(60))


def test_the_written_mix_has_the_words_it_takes(spark, docs, texts):
    taken = {(r.doc_id, r.source): r._taken for r in mix_sources(docs).where("_taken > 0").collect()}
    rows = corpus_pipeline.source_mix(spark, docs, "").collect()
    written = Counter()
    for r in rows:
        words = WORD.findall(r.text)
        assert words == WORD.findall(texts[r.doc_id])[: r.words_taken] and len(words) == r.words_taken > 0
        assert r.text == texts[r.doc_id] if r.words_taken == r.n_words else texts[r.doc_id].startswith(r.text)
        written[r.doc_id, r.source] += r.words_taken
    assert written == taken and len({(r.doc_id, r.epoch) for r in rows}) == len(rows) > len(taken)


def test_the_class_prior_needs_no_bad_labels():
    rng = np.random.default_rng(7)
    for share in (0.3, 0.6, 0.9):
        good, bad = rng.normal(0, 1, (4000, 3)), rng.normal(3, 1, (4000, 3))
        mixed = np.where(rng.random((4000, 1)) < share, rng.normal(0, 1, (4000, 3)), bad)
        assert class_prior(good, mixed) == pytest.approx(share, abs=0.05)


def test_taken_places_are_found_among_overlapping_spans():
    rng = random.Random(9)
    for _ in range(300):
        spans = {(a, a + rng.randint(1, 9)) for a in rng.sample(range(60), rng.randint(0, 6))}
        free = free_of(spans)
        for a in range(60):
            b = a + rng.randint(1, 5)
            assert free(a, b) == all(end <= a or start >= b for start, end in spans)


def test_context_is_whole_words():
    """The value is made up for the test."""
    for before in ("", "x", "some more words "):
        text = f'{before} internationalisation configuration token = "abc'
        places = [m.span() for m in WORD.finditer(text)]
        assert patterns(text, len(text) - 3, len(text), places)[:3] == ['before:"|', 'before:= "|', 'before:token = "|']


def test_near_duplicates_leave_one_row(spark):
    words = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(1, words("a")), (1, words("a")), (2, words("a") + " end"), (None, words("b")), (None, words("b")), (3, words("c")), (4, ""), (5, None)]
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, [(1, words("a")), (None, words("b")), (3, words("c")), (4, ""), (5, None)]))


def test_columns_may_have_the_names_of_results(spark, docs, texts):
    names = ["_k1", "_k2", "_t1", "_lines", "_gone", "_dropped", "_size", "_key", "_taken", "_removed", "_copied", "epoch", "n_words", "words_taken", "in0"]
    table = docs.select("doc_id", *[F.lit("mine").alias(n) for n in names], "text", "source")
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    items = spark.createDataFrame([(1, texts[5])], "item_id long, text string")

    def check(result, added=()):
        assert set(result.columns) == {*table.columns, *added}
        rest = [n for n in names if n not in added]
        assert result.select(*rest).distinct().collect() == [("mine",) * len(rest)]

    check(drop_common_lines(table), ("_lines", "_dropped"))
    check(mix_sources(table), ("_size", "_source_size", "_target", "_taken"))
    check(drop_repeated_passages(table), ("_sentences", "_repeated", "_removed", "_cut_words"))
    check(drop_low_quality(table, labels))
    check(drop_contaminated(table, items))
    check(drop_near_duplicates(table))
    check(corpus_pipeline.common_lines(spark, table, ""))
    check(corpus_pipeline.source_mix(spark, table, ""), ("epoch", "n_words", "words_taken"))


def test_odd_and_empty_tables(spark, odd):
    labels = spark.createDataFrame([(1, 1), (None, 1), (1, None)], "doc_id long, quality int")
    items = spark.createDataFrame([(None, "word word word word word word"), (1, None)], "item_id long, text string")
    for table, rows in ((odd, 4), (odd.limit(0), 0)):
        assert drop_common_lines(table).count() == rows
        assert group_similar(table).count() == rows
        assert drop_repeated_bytes(table).count() == rows
        assert drop_repeated_passages(table).count() == rows
        assert mix_sources(table).count() == rows
        assert apply_quality_rules(table, labels).count() == rows
        assert score_quality(table, labels).count() == rows
        assert find_personal_data(table).count() == rows
        assert drop_contaminated(table, items).count() == (1 if rows else 0)
        assert drop_low_quality(table, labels).columns == table.columns
