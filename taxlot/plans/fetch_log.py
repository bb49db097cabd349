"""The log of tax-page lookups: amounts per response, current amount per parcel, run summaries.

Responses are ordered by ``(fetched_at, fetch_id)``. A response logged twice
carries the same ``fetch_id`` and identical content, so it counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxlot.functions.money import page_amount, page_failure
from taxlot.operators.relational import collapse_runs, latest_per_key
from taxlot.sources.files import materialize

OUTCOME_COLUMNS = (
    "fetch_id", "run", "zip_batch", "parcel_no", "fetched_at", "http_status", "amount", "failure", "error",
)


def page_outcomes(pages: DataFrame) -> DataFrame:
    """One row per distinct response with its amount and failure; the page body is dropped.

    The amount is extracted before the rows are deduplicated, so the shuffle
    carries a few small columns per response instead of whole pages.
    """
    amount = page_amount("body", "error")
    rows = pages.select(
        "fetch_id", "run", "zip_batch", "parcel_no", "fetched_at", "http_status", "error", amount.alias("amount")
    ).withColumn("failure", page_failure("amount", "error"))
    return rows.dropDuplicates(["fetch_id"]).select(*OUTCOME_COLUMNS)


def page_amounts(pages: DataFrame) -> DataFrame:
    """The billed amount of every logged response, or why there is none."""
    return page_outcomes(pages).select(
        "fetch_id", "run", "parcel_no", "fetched_at", "http_status", "amount", "failure"
    )


def current_amounts(outcomes: DataFrame) -> DataFrame:
    """Per parcel: the newest response with an amount, the response count and the last failure.

    One aggregation with map-side partial results; a parcel with many
    responses is combined in pieces before the shuffle.
    """
    with_amount = F.when(
        F.col("amount").isNotNull(),
        F.struct("fetched_at", "fetch_id", "amount", "run"),
    )
    latest = F.struct("fetched_at", "fetch_id", "failure")
    agg = outcomes.groupBy("parcel_no").agg(
        F.max(with_amount).alias("_a"),
        F.max(latest).alias("_l"),
        F.count(F.lit(1)).alias("responses"),
    )
    return agg.select(
        "parcel_no",
        F.col("_a.amount").alias("amount"),
        F.col("_a.run").alias("amount_run"),
        F.col("_a.fetched_at").alias("amount_fetched_at"),
        "responses",
        F.col("_l.failure").alias("last_failure"),
    )


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def run_summary(outcomes: DataFrame) -> DataFrame:
    """Daily outcome counts of each lookup run."""
    day = utc_day(F.col("fetched_at"))
    return (
        outcomes.withColumn("day", day)
        .groupBy("run", "day")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count_distinct("parcel_no").alias("parcels"),
            F.count(F.col("amount")).alias("with_amount"),
            F.count(F.col("error")).alias("with_error"),
            F.count(F.when(F.col("amount").isNull() & F.col("error").isNull(), 1)).alias("without_amount"),
        )
    )


def amount_history(outcomes: DataFrame) -> DataFrame:
    """How each parcel's billed amount changed: one row per amount and the time it held.

    Responses without an amount neither end nor start a version. An amount that
    returns after another one is a new version.
    """
    known = outcomes.where(F.col("amount").isNotNull())
    day = F.floor(F.unix_micros("fetched_at") / 86_400_000_000)
    versions = collapse_runs(known, "parcel_no", ["fetched_at", "fetch_id"], "amount", day)
    next_start = F.lead("fetched_at").over(Window.partitionBy("parcel_no").orderBy("run"))
    return versions.select(
        "parcel_no",
        F.col("run").alias("version"),
        "amount",
        F.col("fetched_at").alias("valid_from"),
        next_start.alias("valid_to"),
        F.col("rows").alias("responses"),
    )


def latest_responses(outcomes: DataFrame, run: str) -> DataFrame:
    """Per parcel, the amount and failure of its latest response in ``run`` (ties: larger fetch_id)."""
    of_run = outcomes.where(F.col("run") == run)
    return latest_per_key(of_run, ["parcel_no"], ["fetched_at", "fetch_id"], ["amount", "failure"])


class ResponseLog:
    """Lookups answered from the logged responses of one run.

    ``lookup(keys)`` takes distinct parcel keys and returns one row per key
    that has a response: ``parcel_no``, ``amount`` and ``failure`` (the error
    text or 'no amount', NULL when there is an amount). Keys without a
    response are absent.
    """

    def __init__(self, outcomes: DataFrame, run: str):
        self.outcomes = outcomes
        self.run = run

    def lookup(self, keys: DataFrame) -> DataFrame:
        latest = latest_responses(self.outcomes, self.run)
        return keys.join(latest, "parcel_no")


def settle_by_rounds(parcels: DataFrame, outcomes: DataFrame, folder: str) -> DataFrame:
    """Retry parcels round after round until each has an amount or no responses remain.

    Round k consumes the next response, in (fetched_at, fetch_id) order, of
    every parcel still without an amount, and writes what it consumed before
    the next round starts. Only open parcels are carried on; a parcel's result
    is the last response that it consumed.
    """
    keys = parcels.select("parcel_no").distinct()
    columns = ("parcel_no", "fetched_at", "fetch_id", "amount")
    pending = materialize(outcomes.select(*columns).join(keys, "parcel_no", "left_semi"), f"{folder}/pending/0")
    k = 0
    while True:
        k += 1
        place = F.struct("fetched_at", "fetch_id", "amount")
        taken = pending.groupBy("parcel_no").agg(F.min(place).alias("_n")).select("parcel_no", "_n.*")
        consumed = materialize(taken, f"{folder}/consumed/round={k}")
        if consumed.isEmpty():
            break
        after = consumed.where(F.col("amount").isNull()).select(
            "parcel_no", F.struct("fetched_at", "fetch_id").alias("_last")
        )
        rest = pending.join(after, "parcel_no").where(F.struct("fetched_at", "fetch_id") > F.col("_last"))
        pending = materialize(rest.select(*columns), f"{folder}/pending/{k}")
    rounds = keys.sparkSession.read.parquet(f"{folder}/consumed")
    last = rounds.groupBy("parcel_no").agg(F.max(F.struct("round", "amount")).alias("_l"))
    return keys.join(last, "parcel_no", "left").select(
        "parcel_no",
        F.col("_l.amount").alias("amount"),
        F.coalesce(F.col("_l.round"), F.lit(0)).cast("int").alias("rounds"),
        F.col("_l.amount").isNotNull().alias("settled"),
    )
