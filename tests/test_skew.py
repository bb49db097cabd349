"""Operators stay exact when one key holds a third of all rows (rows built here)."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from compare import rows_of_spark
from pyspark.sql import functions as F

from taxlot.operators.graph import connected_components
from taxlot.operators.relational import hot_keys, join_hot_keys, latest_per_key, top_k_per_group

N = 3000


def test_latest_per_key_with_a_hot_key(spark):
    rows = [("hot" if i % 3 == 0 else f"p{i % 97}", i // 7, i) for i in range(N)]
    df = spark.createDataFrame(rows, "parcel_no string, fetched_at long, fetch_id long")
    df = df.withColumn("amount", F.col("fetch_id") * 2)
    got = {r["parcel_no"]: r["amount"] for r in
           latest_per_key(df, ["parcel_no"], ["fetched_at", "fetch_id"], ["amount"]).collect()}
    expected = {}
    for p, t, i in sorted(rows, key=lambda r: (r[1], r[2])):
        expected[p] = i * 2
    assert got == expected


def test_components_with_a_hot_owner(spark):
    # A third of the parcels share one owner; the others pair up by address.
    nodes = [f"p{i:05d}" for i in range(N)]
    edges = [(n, "owner:big") for i, n in enumerate(nodes) if i % 3 == 0]
    edges += [(n, f"addr:{i // 2}") for i, n in enumerate(nodes) if i % 3 != 0]
    edges += [("p00001", "owner:big")]
    df_nodes = spark.createDataFrame([(n,) for n in nodes], "node string")
    df_edges = spark.createDataFrame(edges, "node string, key string")
    got = {r["node"]: r["component"] for r in connected_components(
        df_nodes, df_edges, tempfile.mkdtemp(prefix="taxlot-skew-cc-", dir="/tmp")).collect()}
    # Brute force: union-find over the same links.
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    assert got == {n: find(n) for n in nodes}


def test_components_broadcast_no_labels(spark, monkeypatch):
    from taxlot.operators import graph

    plans, write = [], graph.materialize

    def watched(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, path)

    monkeypatch.setattr(graph, "materialize", watched)
    edges = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", "z")], "node string, key string")
    found = connected_components(edges.select("node").distinct(), edges, tempfile.mkdtemp(prefix="taxlot-cc-", dir="/tmp"))
    assert {tuple(r) for r in found.collect()} == {("a", "a"), ("b", "a"), ("c", "a"), ("d", "d")}
    assert not [p for p in plans if "Broadcast" in p]


def test_audit_style_sample_with_a_hot_zip(spark):
    rows = [("85001" if i % 3 == 0 else f"85{i % 40:03d}", f"p{i:05d}") for i in range(N)]
    df = spark.createDataFrame(rows, "situs_zip string, parcel_no string").withColumn(
        "_key", F.xxhash64("parcel_no", F.lit(11)))
    got = top_k_per_group(df, ["situs_zip"], [F.col("_key").asc(), F.col("parcel_no").asc()], 20,
                          salt=F.col("parcel_no")).collect()
    per_zip = Counter(r["situs_zip"] for r in got)
    sizes = Counter(z for z, _ in rows)
    assert per_zip == Counter({z: min(20, c) for z, c in sizes.items()})


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_keys_are_split_and_join_like_others(spark, how):
    """A key and NULL hold a third of the rows each; no task gets more than a few times the median."""
    keys = ["hot"] * 4000 + [None] * 4000 + [f"k{i % 1500}" for i in range(4000)]
    left = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, i int").repartition(8)
    right = spark.createDataFrame([(k, n) for n in range(2) for k in ["hot", None, "other", *[f"k{i}" for i in range(0, 1500, 2)]]], "k string, n int")
    hot = hot_keys(left, "k")
    assert set(hot) == {"hot", None}
    found = join_hot_keys(left, right, "k", how, hot)
    assert found.columns == left.join(right, "k", how).columns
    assert rows_of_spark(found) == rows_of_spark(left.join(right, "k", how))
    if how == "left":
        settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
        before = {k: spark.conf.get(k) for k in settings}
        for k, v in settings.items():
            spark.conf.set(k, v)
        try:
            joined = join_hot_keys(left, right, "k", how, hot).groupBy(F.spark_partition_id()).count().collect()
        finally:
            for k, v in before.items():
                spark.conf.set(k, v)
        sizes = sorted(r["count"] for r in joined)
        assert sizes[-1] <= 3 * sizes[len(sizes) // 2]
