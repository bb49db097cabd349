"""Changed inputs, interrupted writes and restarted runs."""

from __future__ import annotations

import os
import tempfile

from taxlot import jobs
from taxlot.plans import roll
from taxlot.sources.upsert import compact, read_newest, upsert_by_key
from taxlot.workspace import finish_run, fingerprint, unfinished_run


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_an_interrupted_upsert_loses_nothing(spark):
    table = tempfile.mkdtemp(prefix="taxlot-upsert-", dir="/tmp") + "/t"
    rows = lambda *r: spark.createDataFrame(r, "k long, v string") if r else spark.createDataFrame([], "k long, v string")
    assert _rows(upsert_by_key(spark, rows(), table, "k", version=0)) == []
    upsert_by_key(spark, rows((1, "a"), (2, "b")), table, "k", version=1)
    # A write that stopped before its commit leaves files without the marker.
    rows((1, "half")).write.parquet(f"{table}/version=2")
    os.rename(f"{table}/version=2/_SUCCESS", f"{table}/version=2/_other")
    assert _rows(read_newest(spark, table, "k")) == [(1, "a"), (2, "b")]
    after = [(1, None), (2, "b"), (3, "d")]
    for _ in range(2):
        assert _rows(upsert_by_key(spark, rows((1, None), (3, "d")), table, "k", version=2)) == after
    compact(spark, table, "k")
    assert _rows(read_newest(spark, table, "k")) == after
    assert _rows(upsert_by_key(spark, rows((4, "e")), table, "k")) == [*after, (4, "e")]


def test_changed_inputs_give_new_results(spark):
    data = tempfile.mkdtemp(prefix="taxlot-inputs-", dir="/tmp")
    line = lambda n: spark.createDataFrame([(" " * 11 + "2M" + " " * 537,)] * n, "value string").coalesce(1)
    line(3).write.parquet(f"{data}/ledger_lines.parquet")
    before = fingerprint(spark, data)
    assert jobs.decode_ledger_2m(spark, data).count() == 3
    assert fingerprint(spark, data) == before
    line(1).write.mode("overwrite").parquet(f"{data}/ledger_lines.parquet")
    assert jobs.decode_ledger_2m(spark, data).count() == 1


def test_a_stopped_run_is_found_again(spark):
    data = tempfile.mkdtemp(prefix="taxlot-runs-", dir="/tmp")
    first = unfinished_run(spark, "job", data)
    assert unfinished_run(spark, "job", data) == first
    finish_run(spark, first)
    assert unfinished_run(spark, "job", data) != first


def test_raw_shards_with_junk_lines(spark):
    folder = tempfile.mkdtemp(prefix="taxlot-shards-", dir="/tmp")
    good = {"RECORD_TYPE": "100", "BOOK": "7", "MAP": "3", "ITEM": "5", "PROPERTY_USE_CODE": "110"}
    row = lambda **more: ",".join({**good, **more}.get(c, "") for c in roll.ROLL_COLUMNS)
    with open(f"{folder}/a.csv", "w") as f:
        f.write("\n".join([",".join(roll.ROLL_COLUMNS), row(ACRES="43560000"), "total,17", row(ACRES="NaN") + ",extra,extra", row(ACRES="12D"), ""]))
    clean = roll.clean_roll(roll.read_roll_shards(spark, [f"{folder}/a.csv"]))
    assert [(r["parcel_no"], r["acres_clean"]) for r in clean.orderBy("acres_clean").collect()] == [("00703005", None)] * 2 + [("00703005", 1.0)]


def test_few_owners_are_counted_exactly(spark):
    owners = [(f"{z:05d}", f"OWNER {z} {k}") for z in range(300) for k in range(19)]
    got = roll.approx_distinct_owners(spark.createDataFrame(owners, "situs_zip string, owners_name string"))
    assert all(abs(r["owners_estimate"] - 19) < 0.95 for r in got.collect())
