"""Pipeline stages: resume after a stop, per-ZIP collection, lookups and the CSV export."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from compare import rows_of_spark
from pyspark.sql import functions as F

from taxlot.plans import amounts, roll
from taxlot.plans.pipeline import ParcelTaxRun
from taxlot.sources.files import scan_csv, scan_partitioned, sink_csv


def _folder(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def test_rerun_resumes_at_first_missing_stage(spark, data_root):
    data = f"{data_root}/sf0.001"
    out = _folder("taxlot-resume-")
    first = ParcelTaxRun(spark, data, out)
    first.backfilled()
    assert not os.path.exists(f"{out}/reconciled")
    stamp = os.path.getmtime(f"{out}/backfilled/_SUCCESS")
    resumed = ParcelTaxRun(spark, data, out).run_all()
    assert os.path.getmtime(f"{out}/backfilled/_SUCCESS") == stamp
    fresh = ParcelTaxRun(spark, data, _folder("taxlot-fresh-")).run_all()
    assert rows_of_spark(resumed) == rows_of_spark(fresh)


def test_collection_restarted_after_a_stop_writes_the_same_folders(spark, data_root):
    data = f"{data_root}/sf0.001"
    whole = ParcelTaxRun(spark, data, _folder("taxlot-whole-"))
    expected = rows_of_spark(whole.collect())

    out = _folder("taxlot-stopped-")
    stopped = ParcelTaxRun(spark, data, out)
    zips = stopped.clean_roll().select("situs_zip").distinct()
    half = zips.where(F.xxhash64("situs_zip") % 2 == 0)
    # First run: only part of the ZIPs get collected before the "stop".
    stopped.collect(already_finished=half)
    done_first = {r[0] for r in stopped.finished_zips().collect()}
    assert done_first and done_first.isdisjoint({r[0] for r in half.collect()})
    restarted = ParcelTaxRun(spark, data, out).collect()
    assert rows_of_spark(restarted) == expected
    folders = sorted(os.listdir(f"{out}/collected"))
    assert folders == sorted(os.listdir(f"{whole.out}/collected"))


def test_finished_zip_names(spark):
    df = spark.createDataFrame([(n,) for n in ["results=85001", "results=N", "results=None", "old_copy"]], "dir_name string")
    assert sorted(r[0] or "<null>" for r in roll.finished_zip_values(df).collect()) == ["85001", "<null>", "N/A"]


def test_each_distinct_parcel_is_looked_up_once(spark):
    calls = []

    def lookup(keys):
        calls.append(keys.count())
        return keys.select("parcel_no", F.lit(None).cast("decimal(18,2)").alias("amount"),
                           F.lit("no amount").alias("failure"))

    rows = spark.createDataFrame(
        [("A", "1", None, None, None, 1.0), ("A", "1", None, None, None, 1.0), ("B", "2", None, None, None, 0.0)],
        "parcel_no string, situs_zip string, owners_name string, property_use_code_major string, "
        "property_use_code string, acres_clean double",
    )
    out = amounts.collect(rows, lookup, _folder("taxlot-lookups-") + "/l")
    assert out.count() == 3
    assert calls == [2]


def test_backfill_keeps_valid_rows_and_drops_superseded_ones(spark):
    schema = ("parcel_no string, situs_zip string, owners_name string, property_use_code_major string, "
              "property_use_code string, acres_clean double, tax_2023 decimal(18,2), fetch_error string, "
              "tax_per_acre double")
    rows = spark.createDataFrame(
        [("A", "1", None, None, None, 1.0, Decimal(10), None, 10.0), ("A", "1", None, None, None, 1.0, None, "x", None),
         ("B", "1", None, None, None, 2.0, None, "timeout", None), ("C", "1", None, None, None, 2.0, None, "x", None)],
        schema,
    )

    def lookup(keys):
        return keys.where(F.col("parcel_no") == "B").select(
            "parcel_no", F.lit(7).cast("decimal(18,2)").alias("amount"), F.lit(None).cast("string").alias("failure"))

    got = {(r["parcel_no"], r["tax_2023"], r["fetch_error"], r["tax_per_acre"])
           for r in amounts.backfill(rows, lookup, _folder("taxlot-bf-") + "/l").collect()}
    assert got == {("A", 10, None, 10.0), ("B", 7, None, 3.5), ("C", None, "x", None)}


def test_csv_export_round_trips_text(spark):
    out = _folder("taxlot-csv-") + "/final_csv"
    # Made-up values for the test: blanks, quotes, commas, accents, empty and NULL.
    df = spark.createDataFrame(
        [("00703005", "Office ", 'a "quoted", name', "", None, 1.0 / 3.0, "0.10"),
         ("007035A", " lead", "Ñandú", "x", "y", 12345678.9, "12.00")],
        "parcel_no string, label string, owner string, e string, n string, d double, m string",
    ).withColumn("m", F.col("m").cast("decimal(18,2)"))
    sink_csv(df, out)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    with open(f"{out}/{files[0]}", encoding="utf-8") as fh:
        assert fh.readline().strip() == "parcel_no,label,owner,e,n,d,m"
    back = scan_csv(spark, out).collect()
    assert [tuple(r) for r in back] == [
        ("00703005", "Office ", 'a "quoted", name', "", None, str(1.0 / 3.0), "0.10"),
        ("007035A", " lead", "Ñandú", "x", "y", "1.23456789E7", "12.00"),
    ]
    assert float(back[0]["d"]) == 1.0 / 3.0


def test_one_csv_file_reads_back_in_parallel(spark):
    out, size = _folder("taxlot-csv-"), spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Made-up values for the test; only the second table has line breaks inside values.
    rows = [(f"{i:05d}", None if i % 7 == 0 else f' "{i}", Ñ ', "" if i % 5 else "x") for i in range(3000)]
    broken = [*rows, ("a", "two\nlines", "b"), ("c", "d\re", "f")]
    for name, values in (("whole", rows), ("broken", broken)):
        sink_csv(spark.createDataFrame(values, "parcel_no string, owner string, e string"), f"{out}/{name}")
    sink_csv(spark.createDataFrame([("a",), ("  ",)], "label string"), f"{out}/blanks")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    try:
        back = scan_csv(spark, f"{out}/whole")
        assert back.rdd.getNumPartitions() > 3
        assert sorted((tuple(r) for r in back.collect()), key=lambda r: r[0]) == rows
        assert sorted((tuple(r) for r in scan_csv(spark, f"{out}/broken").collect()), key=lambda r: r[0]) == sorted(broken, key=lambda r: r[0])
        assert [r.label for r in scan_csv(spark, f"{out}/blanks").collect()] == ["a", "  "]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_collected_folders_read_back_with_declared_types(spark):
    root = _folder("taxlot-parts-") + "/collected"
    from taxlot.sources.files import sink_partitions

    rows = spark.createDataFrame(
        [("a", "00123", None, None, None, 1.0, None, "x"), ("b", "N/A", None, None, None, 1.0, None, "x"),
         ("c", None, None, None, None, 1.0, None, "x")],
        amounts.COLLECTED_SCHEMA,
    )
    sink_partitions(rows, root, "situs_zip")
    back = scan_partitioned(spark, root, amounts.COLLECTED_SCHEMA)
    assert sorted((r["parcel_no"], r["situs_zip"]) for r in back.collect()) == [("a", "00123"), ("b", "N/A"), ("c", None)]


def test_exported_final_table_reads_back_as_its_text(spark, odd):
    import taxlot.jobs as jobs

    final = jobs.pipeline(spark, odd).final()
    exported = jobs.export_final_csv(spark, odd)
    assert exported.columns == final.columns
    as_text = final.select(*[F.col(c).cast("string").alias(c) for c in final.columns])
    assert rows_of_spark(exported) == rows_of_spark(as_text)
    assert exported.where(F.col("minor_category") == "Office ").count() == final.where(
        F.col("minor_category") == "Office ").count()


def test_concurrent_jobs_build_each_stage_once(spark, data_root):
    import threading

    from taxlot.plans.pipeline import ParcelTaxRun

    out = _folder("taxlot-concurrent-")
    data = f"{data_root}/sf0.001"
    results, errors = {}, []

    def run(i):
        try:
            results[i] = rows_of_spark(ParcelTaxRun(spark, data, out).final())
        except Exception as exc:
            errors.append(repr(exc))

    threads = [threading.Thread(target=run, args=(i,)) for i in range(4)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert not errors
    assert len({tuple(sorted(r.items(), key=repr)) for r in results.values()}) == 1
