"""The dBASE attribute reader and the live-lookup operator, on inputs the tests build."""

from __future__ import annotations

import os
import struct
import tempfile
from decimal import Decimal
from taxlot.sources.dbf import read_dbf


def _write_dbf(path, fields, rows, deleted=()):
    """A minimal dBASE III file: header, field descriptors, fixed-length records."""
    record_len = 1 + sum(w for _, _, w in fields)
    header_len = 32 + 32 * len(fields) + 1
    with open(path, "wb") as fh:
        fh.write(struct.pack("<B3BIHH20x", 3, 124, 1, 1, len(rows), header_len, record_len))
        for name, kind, width in fields:
            fh.write(struct.pack("<11sc4xB15x", name.encode("ascii"), kind.encode("ascii"), width))
        fh.write(b"\x0d")
        for i, row in enumerate(rows):
            fh.write(b"*" if i in deleted else b" ")
            for (name, kind, width), value in zip(fields, row):
                text = "" if value is None else str(value)
                cell = text.rjust(width) if kind == "N" else text.ljust(width)
                fh.write(cell.encode("latin-1")[:width])
        fh.write(b"\x1a")


def test_dbf_reads_in_parallel_and_skips_deleted_records(spark):
    path = tempfile.mkdtemp(prefix="taxlot-dbf-", dir="/tmp") + "/parcels.dbf"
    fields = [("OBJECTID", "N", 9), ("APN", "C", 12), ("PUC", "C", 4), ("City", "C", 20), ("ZipCode", "C", 5)]
    # Made-up parcel-map attributes for the test.
    rows = [(i, f"{i:08d}", None if i % 5 == 0 else str(i % 9000), "Sunvale" if i % 2 else "Dunmora", "85001")
            for i in range(1, 1001)]
    rows[10] = (11, "007-03-005", "131", "Ñorte", None)
    _write_dbf(path, fields, rows, deleted={3, 500})
    df = read_dbf(spark, f"file://{path}", ["APN", "PUC", "City", "ZipCode"], records_per_partition=128)
    assert df.count() == read_dbf(spark, path).count()
    assert df.rdd.getNumPartitions() == 8
    got = df.collect()
    assert len(got) == 998
    kept = [r for i, r in enumerate(rows) if i not in {3, 500}]
    assert [tuple(r) for r in got] == [(a, None if p is None else p, c, z) for _, a, p, c, z in kept]


def test_roll_read_from_csv_shards_equals_the_appended_table(spark, data_root):
    from compare import rows_of_spark

    from taxlot.plans import roll
    from taxlot.sources.files import sink_csv
    from taxlot.sources.tables import read_table

    rows = read_table(spark, f"{data_root}/odd", "roll_rows")
    folder = tempfile.mkdtemp(prefix="taxlot-shards-", dir="/tmp")
    paths = []
    for shard in (1, 2, 3):
        part = rows.where(f"shard = {shard}").drop("shard")
        cols = list(reversed(part.columns)) if shard == 2 else part.columns
        sink_csv(part.select(*cols), f"{folder}/shard{shard}")
        paths.append(f"{folder}/shard{shard}")
    from_csv = roll.clean_roll(roll.read_roll_shards(spark, paths))
    assert rows_of_spark(from_csv) == rows_of_spark(roll.clean_roll(rows))


def test_ledger_read_from_a_text_file_equals_the_line_table(spark, data_root):
    from compare import rows_of_spark

    from taxlot.plans import ledger
    from taxlot.sources.tables import read_table

    lines = read_table(spark, f"{data_root}/sf0.001", "ledger_lines")
    path = tempfile.mkdtemp(prefix="taxlot-extract-", dir="/tmp") + "/extract.dat"
    with open(path, "w", encoding="utf-8") as fh:
        for r in lines.collect():
            fh.write(r["value"] + "\n")
    from_text = ledger.cut_records(ledger.read_extract(spark, path))
    assert rows_of_spark(from_text) == rows_of_spark(ledger.cut_records(lines))


def test_pipeline_from_raw_files_equals_the_table_run(spark, data_root):
    from compare import rows_of_spark

    from taxlot.plans.pipeline import ParcelTaxRun
    from taxlot.sources.files import sink_csv
    from taxlot.sources.tables import read_table

    data = f"{data_root}/sf0.001"
    folder = tempfile.mkdtemp(prefix="taxlot-raw-", dir="/tmp")
    roll_rows = read_table(spark, data, "roll_rows")
    shards = []
    for shard in (1, 2, 3):
        sink_csv(roll_rows.where(f"shard = {shard}").drop("shard"), f"{folder}/roll{shard}")
        shards.append(f"{folder}/roll{shard}")
    with open(f"{folder}/extract.dat", "w", encoding="utf-8") as fh:
        for r in read_table(spark, data, "ledger_lines").collect():
            fh.write(r["value"] + "\n")
    shapes = read_table(spark, data, "parcel_shapes").collect()
    fields = [("OBJECTID", "N", 10), ("APN", "C", 12), ("PUC", "C", 6), ("City", "C", 40), ("ZipCode", "C", 10)]
    _write_dbf(f"{folder}/parcels.dbf", fields,
               [(r["OBJECTID"], r["APN"], r["PUC"], r["City"], r["ZipCode"]) for r in shapes])
    from_files = ParcelTaxRun(spark, data, f"{folder}/out", roll_shards=shards,
                              ledger_extract=f"{folder}/extract.dat", parcel_dbf=f"{folder}/parcels.dbf").run_all()
    from_tables = ParcelTaxRun(spark, data, tempfile.mkdtemp(prefix="taxlot-tables-", dir="/tmp")).run_all()
    assert rows_of_spark(from_files) == rows_of_spark(from_tables)


def test_one_csv_file_is_encoded_by_several_tasks(spark):
    from pyspark import TaskContext
    from pyspark.sql import functions as F

    from taxlot.sources.files import scan_csv, sink_csv

    task = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    path = tempfile.mkdtemp(prefix="taxlot-csv-", dir="/tmp") + "/out"
    rows = spark.range(0, 40, 1, 4).select("id", F.lit('a "b",\n c ').alias("odd, name"), F.lit(None).cast("string").alias("none"), F.lit("").alias("empty"))
    sink_csv(rows.withColumn("task", task("id")), path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    back = scan_csv(spark, path).collect()
    assert len(files) == 1 and len({r["task"] for r in back}) == 4
    assert sorted(int(r["id"]) for r in back) == list(range(40))
    assert {(r["odd, name"], r["none"], r["empty"]) for r in back} == {('a "b",\n c ', None, "")}
