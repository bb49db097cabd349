"""Structured Streaming versions of the ledger ingest and the lookup-log jobs.

Each stream keeps its progress in a checkpoint folder, so a restarted
query resumes after the last committed micro-batch: file sinks record the
batches they committed, and upserts replace rows by key with absolute
values, so a replayed batch changes nothing.

Rows of the lookup log may arrive weeks after later-stamped rows and may
arrive twice. Nothing is dropped for lateness: duplicates are removed with
exact streaming deduplication on ``fetch_id`` and aggregates are kept in
state and upserted as they change. On a cluster, run these with the
RocksDB state store provider so the state lives off-heap and spills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from taxlot.plans import fetch_log, ledger
from taxlot.sources.upsert import read_newest, upsert_by_key
from taxlot.workspace import is_folder


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 200) -> DataFrame:
    """A stream of the Parquet table at ``path``, a folder of part files or a single file.

    ``files_per_batch`` bounds each micro-batch, so a backlog is worked off in
    steps that fit the cluster.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, path):
        return reader.parquet(path)
    # Spark streams folders only: watch the parent for this one name.
    parent, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent)


def ledger_2m_stream(lines: DataFrame) -> DataFrame:
    """Decoded main-bill records of a stream of ledger lines (stateless, line by line)."""
    return ledger.decode(ledger.cut_records(lines), "2M")


def start_ledger_2m_ingest(lines: DataFrame, table: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Append decoded 2M records to the typed table at ``table``, exactly once per line."""
    writer = (
        ledger_2m_stream(lines)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_dedup_log(pages: DataFrame, table: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Append the first copy of each response (by ``fetch_id``) to a deduplicated log table."""
    writer = (
        pages.dropDuplicates(["fetch_id"])
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _upserting(table: str, keys: list[str]):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch.sparkSession, batch, table, keys, version=batch_id)

    return upsert


def start_current_amounts(pages: DataFrame, table: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Keep each parcel's current amount up to date in ``table`` as responses arrive.

    The aggregate per parcel lives in state; each micro-batch emits the
    parcels it changed with their full current values, which are upserted
    by ``parcel_no``.
    """
    current = fetch_log.current_amounts(fetch_log.page_outcomes(pages))
    writer = (
        current.writeStream.outputMode("update")
        .foreachBatch(_upserting(table, ["parcel_no"]))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_outcomes(outcomes: DataFrame) -> DataFrame:
    """Responses and failures per run and hour of fetch time."""
    w = F.window("fetched_at", "1 hour")
    agg = outcomes.groupBy("run", w.alias("w")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("failures"),
    )
    return agg.select(
        "run",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "responses",
        "failures",
    )


def finished_windows(spark: SparkSession, table: str, allowance: str = "30 days") -> DataFrame:
    """The windows that end more than ``allowance`` before the newest one, with their newest counts.

    A row that arrives even later appends a new version of its window, so it is
    counted here too.
    """
    counts = read_newest(spark, table, ["run", "window_start"])
    newest = counts.agg((F.max("window_end") - F.expr(f"INTERVAL {allowance}")).alias("_until"))
    return counts.join(F.broadcast(newest), F.col("window_end") <= F.col("_until")).drop("_until")


def start_hourly_outcomes(pages: DataFrame, table: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Keep per-run hourly response and failure counts in ``table`` as responses arrive.

    A late response updates the count of its own hour, however late it is:
    each batch appends a new version of the windows it changed.
    """
    writer = (
        hourly_outcomes(fetch_log.page_outcomes(pages))
        .writeStream.outputMode("update")
        .foreachBatch(_upserting(table, ["run", "window_start"]))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
