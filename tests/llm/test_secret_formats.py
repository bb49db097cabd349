"""Credentials by fixed and learned formats. All credentials here are made up for the tests."""

from __future__ import annotations

import math
import random
import re

import pytest

from taxlot.llm.secret_formats import base_spans, find_secrets, infer_automaton, log_likelihood

SCHEMA = "doc_id long, text string, spans string, _id string"


def spans(row):
    return [(k, int(s), int(e)) for k, s, e in (x.split(":") for x in row.spans.split(",") if x)]


def test_fixed_formats_follow_their_rules():
    hexes = "0123456789abcdef" * 2
    text = f'é Token = "{hexes}" API-key=x api_key:short passwd: abc, apikey=\'AKIA{"Z9" * 8}\' AKIASHORT {hexes[:23]} paſsword=longenough'
    found = [(text[s:e], ("assign", "access", "hex")[k]) for s, k, e, _ in base_spans(text)]
    assert found == [
        (f'Token = "{hexes}', "assign"), (hexes, "hex"), ("apikey='AKIA" + "Z9" * 8, "assign"), ("AKIA" + "Z9" * 8, "access"),
    ]


def test_automaton_learns_a_format():
    rng = random.Random(1)
    make = lambda: "KEY-" + "".join(rng.choice("0123456789") for _ in range(16))
    automaton = infer_automaton([make() for _ in range(500)])
    # The letters stand in a chain of their own; the digits share a state.
    assert 5 <= len(automaton) <= 12
    fresh = make()
    assert log_likelihood(automaton, fresh) > log_likelihood(automaton, fresh.lower()) + 10
    assert log_likelihood(automaton, fresh) > log_likelihood(automaton, fresh[4:] + "KEY-") + 10
    for state in automaton:
        assert sum(math.exp(p) for c, (_, p) in state.items() if c is not None) == pytest.approx(1, abs=0.25)


@pytest.fixture(scope="module")
def planted():
    """Texts with announced keys, one format of which also stands unannounced in a few of them."""
    rng = random.Random(2)
    make = lambda: "zk_live_" + "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789") for _ in range(24))
    word = lambda: "".join(rng.choice(["ta", "re", "mi", "so", "lu", "ne", "Ka"]) for _ in range(rng.randint(1, 9)))
    prose = lambda: " ".join(rng.choice([word(), word(), word(), str(rng.randint(0, 10**15)), f"www.{word()}.example"]) for _ in range(40)) + ". "
    rows, hidden = [], {}
    for i in range(400):
        text = prose()
        if i % 4 == 0:
            text += f'token = "{make()}" '
        if i % 40 == 1:
            key = make()
            hidden[i] = (len(text), len(text) + len(key))
            text += key + ". "
        rows.append((i, text + prose(), "x", "y"))
    return rows, hidden


def test_unannounced_credentials_are_found_by_their_format(spark, planted):
    rows, hidden = planted
    odd = [(900, None, None, None), (901, "", "", ""), (None, rows[1][1], "", ""), (1, rows[1][1], "", ""), (902, "x" * 300_000, "", "")]
    found = find_secrets(spark.createDataFrame(rows + odd, SCHEMA).repartition(4)).collect()
    assert len(found) == len(rows) + len(odd)
    for r in found:
        new = [(s, e) for k, s, e in spans(r) if k == "format"]
        assert new == ([hidden[1]] if r.doc_id is None else [hidden[r.doc_id]] if r.doc_id in hidden else []), r.doc_id
        assert r.n_format == len(new) and r.n_assign == (r.doc_id is not None and r.doc_id < 400 and r.doc_id % 4 == 0)


def test_base_spans_stay_among_all_spans_in_order(spark, planted):
    for r in find_secrets(spark.createDataFrame(planted[0], SCHEMA)).where("base != ''").collect():
        assert set(r.base.split(",")) <= set(r.spans.split(","))
        starts = [int(s) for s in re.findall(r":(\d+):", r.spans)]
        assert starts == sorted(starts)


def test_tables_without_examples_have_no_learned_format(spark):
    assert find_secrets(spark.createDataFrame([], SCHEMA)).count() == 0
    row = find_secrets(spark.createDataFrame([(1, "password=hunter2hunter2 and qwertyuiop1234", "", "")], SCHEMA)).first()
    assert (row.n_assign, row.n_format, row.base, row.spans) == (1, 0, "assign:0:23", "assign:0:23")
