"""Streams: batches in any split, restart from saved progress, final result equals the batch job."""

from __future__ import annotations

import datetime
import glob
import shutil
import tempfile

from compare import rows_of_spark
from pyspark.sql import Window
from pyspark.sql import functions as F

from taxlot.plans import fetch_log, ledger
from taxlot.sources.tables import read_table
from taxlot.sources.upsert import read_newest
from taxlot.streaming import jobs as streams


def _arrivals(table, n_files):
    """Write ``table`` as ``n_files`` files in stored order, for a stream to pick up one by one."""
    folder = tempfile.mkdtemp(prefix="taxlot-arrivals-", dir="/tmp")
    indexed = table.withColumn("_pos", F.monotonically_increasing_id())
    total = indexed.count()
    step = -(-total // n_files)
    ranked = indexed.withColumn("_r", F.row_number().over(Window.orderBy("_pos")) - 1)
    for i in range(n_files):
        part = ranked.where((F.col("_r") >= i * step) & (F.col("_r") < (i + 1) * step)).drop("_pos", "_r")
        part.coalesce(1).write.parquet(f"{folder}/part={i:03d}_tmp")
    return folder


def _run_in_two_halves(spark, folder, schema, start, key=None):
    out = tempfile.mkdtemp(prefix="taxlot-stream-", dir="/tmp")
    table, checkpoint = f"{out}/table", f"{out}/checkpoint"
    first = streams.read_stream(spark, folder, schema, files_per_batch=1)
    q = start(first, table, checkpoint, available_now=False)
    q.processAllAvailable()
    q.stop()
    # Restart from the saved progress; everything already committed is skipped.
    again = streams.read_stream(spark, folder, schema, files_per_batch=1)
    streams.run_to_end(start(again, table, checkpoint))
    return read_newest(spark, table, key) if key else spark.read.parquet(table)


def _flatten(folder, name):
    """Move the written parts into one folder of plain Parquet files."""
    flat = tempfile.mkdtemp(prefix=f"taxlot-{name}-", dir="/tmp")
    for i, f in enumerate(sorted(glob.glob(f"{folder}/*_tmp/*.parquet"))):
        shutil.copy(f, f"{flat}/{i:04d}.parquet")
    return flat


def test_ledger_stream_equals_batch_decode(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.001", "ledger_lines")
    flat = _flatten(_arrivals(lines, 4), "ledger")
    got = _run_in_two_halves(spark, flat, lines.schema, streams.start_ledger_2m_ingest)
    expected = ledger.decode(ledger.cut_records(lines), "2M")
    assert rows_of_spark(got.select(*expected.columns)) == rows_of_spark(expected)


def test_current_amount_stream_equals_batch(spark, data_root):
    pages = read_table(spark, f"{data_root}/sf0.001", "fetched_pages")
    flat = _flatten(_arrivals(pages, 5), "pages")
    got = _run_in_two_halves(spark, flat, pages.schema, streams.start_current_amounts, "parcel_no")
    expected = fetch_log.current_amounts(fetch_log.page_outcomes(pages))
    assert rows_of_spark(got.select(*expected.columns)) == rows_of_spark(expected)


def test_dedup_stream_emits_each_response_once(spark, data_root):
    pages = read_table(spark, f"{data_root}/sf0.001", "fetched_pages")
    flat = _flatten(_arrivals(pages, 3), "dedup")
    got = _run_in_two_halves(spark, flat, pages.schema, streams.start_dedup_log)
    assert got.count() == pages.select("fetch_id").distinct().count()
    assert rows_of_spark(got.select(*pages.columns)) == rows_of_spark(pages.distinct())


def test_hourly_stream_counts_late_rows_in_their_own_window(spark, data_root):
    pages = read_table(spark, f"{data_root}/sf0.001", "fetched_pages")
    flat = _flatten(_arrivals(pages, 4), "hourly")
    got = _run_in_two_halves(spark, flat, pages.schema, streams.start_hourly_outcomes, ["run", "window_start"])
    expected = streams.hourly_outcomes(fetch_log.page_outcomes(pages))
    assert rows_of_spark(got.select(*expected.columns)) == rows_of_spark(expected)


def test_a_row_far_too_late_reaches_the_finished_windows(spark):
    """The responses are made up for the test."""
    schema = (
        "fetch_id long, run string, zip_batch string, parcel_no string, fetched_at timestamp, "
        "http_status int, body string, error string"
    )
    at = lambda day: datetime.datetime(2024, 1, 1, 10) + datetime.timedelta(days=day)
    row = lambda i, day: (i, "collect", "1", f"p{i}", at(day), 200, "$1.00", None)
    folder = tempfile.mkdtemp(prefix="taxlot-late-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="taxlot-finished-", dir="/tmp")

    def arrive(*rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        stream = streams.read_stream(spark, folder, spark.read.parquet(folder).schema)
        streams.run_to_end(streams.start_hourly_outcomes(stream, f"{out}/table", f"{out}/checkpoint"))
        return [r["responses"] for r in streams.finished_windows(spark, f"{out}/table").collect()]

    assert arrive(row(1, 0), row(2, 60)) == [1]
    assert arrive(row(3, 0)) == [2]


def test_many_upserts_keep_the_read_small(spark):
    """Sixty versions end up in a few folders and one scan, and only changed rows are written again."""
    from taxlot.sources.upsert import COMPACT_EVERY, _versions, changed_rows, read_newest, upsert_by_key

    table = tempfile.mkdtemp(prefix="taxlot-upserts-", dir="/tmp") + "/t"
    expected = {}
    for k in range(3 * COMPACT_EVERY):
        rows = [(f"p{(k * 7 + i) % 50}", None if i == 0 else k) for i in range(5)]
        expected |= dict(rows)
        upsert_by_key(spark, spark.createDataFrame(rows, "parcel_no string, amount int").coalesce(1), table, "parcel_no", version=k)
    newest = read_newest(spark, table, "parcel_no")
    assert dict(map(tuple, newest.collect())) == expected
    assert len(_versions(spark, table)) <= COMPACT_EVERY
    assert newest._jdf.queryExecution().optimizedPlan().toString().count("Relation ") == 1
    same = spark.createDataFrame(list(expected.items()) + [("new", 1)], "parcel_no string, amount int")
    assert [tuple(r) for r in changed_rows(spark, same, table, "parcel_no").collect()] == [("new", 1)]
