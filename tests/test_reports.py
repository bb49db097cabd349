"""Approximate, random and learned results against their stated bounds, and bounded top-k."""

from __future__ import annotations

import math
import tempfile
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import taxlot.jobs as jobs
from taxlot.operators.relational import top_k_per_group
from taxlot.plans.impute import held_out_error


def test_approx_distinct_owners_within_five_percent(spark, sf001):
    est = {r["situs_zip"]: r["owners_estimate"] for r in jobs.approx_distinct_owners_by_zip(spark, sf001).collect()}
    clean = jobs.pipeline(spark, sf001).clean_roll()
    exact = clean.groupBy("situs_zip").agg(
        F.count_distinct(F.regexp_replace(F.trim(F.upper("owners_name")), " {2,}", " ")).alias("n")
    ).collect()
    assert len(est) == len(exact)
    for r in exact:
        assert abs(est[r["situs_zip"]] - r["n"]) <= 0.05 * r["n"]


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    final = jobs.pipeline(spark, sf001).final()
    got = {r["major_category"]: r for r in jobs.approx_tax_per_acre_quantiles(spark, sf001).collect()}
    combos = (final.where(F.col("major_category").isNotNull() & F.col("tax_per_acre").isNotNull())
              .select("parcel_no", "major_category", "tax_per_acre").distinct().collect())
    by_cat = defaultdict(list)
    for r in combos:
        by_cat[r["major_category"]].append(r["tax_per_acre"])
    assert set(got) == set(by_cat)
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        assert got[cat]["parcels"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            rank = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[cat][col]]
            assert any(abs(k - rank) <= tol for k in ranks), (cat, col)


def test_audit_sample_counts_are_exact_and_draws_vary(spark, sf001):
    verified = jobs.pipeline(spark, sf001).verified()
    disputed = verified.where(F.col("treasurer_verified") == "N").select("situs_zip", "parcel_no").distinct()
    n = Counter(r["situs_zip"] for r in disputed.collect())
    members = {(r["situs_zip"], r["parcel_no"]) for r in disputed.collect()}
    draws = [jobs.audit_sample_by_zip(spark, sf001).collect() for _ in range(3)]
    for draw in draws:
        per_zip = Counter(r["situs_zip"] for r in draw)
        assert per_zip == Counter({z: min(20, c) for z, c in n.items()})
        assert {(r["situs_zip"], r["parcel_no"]) for r in draw} <= members
    big = [z for z, c in n.items() if c > 20]
    if big:
        assert len({frozenset(r["parcel_no"] for r in d if r["situs_zip"] == big[0]) for d in draws}) > 1


def test_bounded_top_k_equals_plain_ranking(spark):
    rows = [("hot" if i % 3 else f"g{i % 7}", f"p{i:05d}", float((i * 7919) % 101)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, p string, v double")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("p").asc()], 10, salt=F.col("p"), salt_buckets=8)
    expected = defaultdict(list)
    for g, p, v in sorted(rows, key=lambda r: (r[0], -r[2], r[1])):
        if len(expected[g]) < 10:
            expected[g].append((len(expected[g]) + 1, p))
    assert sorted((r["g"], r["rank"], r["p"]) for r in got.collect()) == sorted(
        (g, k, p) for g, lst in expected.items() for k, p in lst
    )


def test_imputation_meets_its_quality_bar(spark, sf001):
    imputed = jobs.impute_missing_tax(spark, sf001)
    roll_parcels = jobs.pipeline(spark, sf001).clean_roll().select("parcel_no").distinct().count()
    assert imputed.count() == roll_parcels
    assert imputed.where(F.col("predicted_tax").isNull() | (F.col("predicted_tax") < 0)).count() == 0
    err = held_out_error(imputed).collect()[0]
    assert err["parcels"] > 0 and err["median_relative_error"] <= 0.15


def _union_find_clusters(rows):
    import re

    def norm(x):
        return None if x is None else re.sub(" {2,}", " ", x.upper().strip(" "))

    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    groups = defaultdict(list)
    for r in rows:
        parent.setdefault(r["parcel_no"], r["parcel_no"])
        if norm(r["owners_name"]) is not None:
            groups["o" + norm(r["owners_name"])].append(r["parcel_no"])
        if r["owners_address_1st_line"] is not None and r["owners_zip_code"] is not None:
            groups["a" + norm(r["owners_address_1st_line"]) + "|" + r["owners_zip_code"].strip(" ")].append(r["parcel_no"])
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {p: find(p) for p in parent}
    size = Counter(comp.values())
    return {(p, c, size[c]) for p, c in comp.items()}


def test_owner_clusters_equal_union_find(spark, odd):
    clean = jobs.pipeline(spark, odd).clean_roll().where(F.col("parcel_no").isNotNull())
    expected = _union_find_clusters(clean.collect())
    got = {(r["parcel_no"], r["cluster_id"], r["cluster_size"]) for r in jobs.owner_clusters(spark, odd).collect()}
    assert got == expected


def test_settling_rounds_persist_each_round(spark, data_root):
    from taxlot.plans import fetch_log
    import os

    run = jobs.pipeline(spark, f"{data_root}/sf0.001")
    folder = tempfile.mkdtemp(prefix="taxlot-rounds-", dir="/tmp")
    out = fetch_log.settle_by_rounds(run.clean_roll().select("parcel_no"), run.page_outcomes(), folder).collect()
    rounds = sorted(d for d in os.listdir(f"{folder}/consumed") if d.startswith("round="))
    assert len(rounds) >= max(r["rounds"] for r in out) + 1
    assert all(r["settled"] == (r["amount"] is not None) for r in out)


def test_components_of_a_long_chain(spark):
    from taxlot.operators.graph import connected_components

    # A chain n0 - k0 - n1 - k1 - ... plus a separate pair and a lone node.
    n = 200
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(n)] + [("x1",), ("x2",), ("z",)], "node string")
    edges = [(f"n{i:04d}", f"k{i}") for i in range(n - 1)] + [(f"n{i + 1:04d}", f"k{i}") for i in range(n - 1)]
    edges += [("x1", "kx"), ("x2", "kx")]
    folder = tempfile.mkdtemp(prefix="taxlot-cc-", dir="/tmp")
    got = {r["node"]: r["component"] for r in connected_components(
        nodes, spark.createDataFrame(edges, "node string, key string"), folder).collect()}
    assert all(got[f"n{i:04d}"] == "n0000" for i in range(n))
    assert got["x1"] == got["x2"] == "x1" and got["z"] == "z"
    import os

    assert len([d for d in os.listdir(folder) if d.startswith("round=")]) < 40


def test_every_retry_round_is_written(spark):
    import os

    from taxlot.plans import fetch_log

    parcels = spark.createDataFrame([("hot",), ("none",), ("once",)], "parcel_no string")
    log = [("hot", i, i, "5.00" if i == 39 else None) for i in range(45)] + [("once", 0, 99, "1.00")]
    outcomes = spark.createDataFrame(log, "parcel_no string, fetched_at long, fetch_id long, amount string")
    folder = tempfile.mkdtemp(prefix="taxlot-rounds-", dir="/tmp")
    got = {r["parcel_no"]: (r["amount"], r["rounds"], r["settled"]) for r in fetch_log.settle_by_rounds(parcels, outcomes, folder).collect()}
    assert got == {"hot": ("5.00", 40, True), "none": (None, 0, False), "once": ("1.00", 1, True)}
    assert {f"round={k}" for k in range(1, 41)} <= set(os.listdir(f"{folder}/consumed"))
