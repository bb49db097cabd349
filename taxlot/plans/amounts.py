"""Collected tax amounts: collection per ZIP, consolidation and backfill.

A *lookup* is any callable that takes a DataFrame of distinct ``parcel_no``
keys and returns, for keys that got a response, ``parcel_no``, ``amount``
(decimal(18,2), NULL when the page has none) and ``failure`` (the error
text or 'no amount'). ``ResponseLog.lookup`` answers from the logged
responses; ``operators.lookup.fetch_pages`` asks a live site.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StringType, StructField, StructType

from taxlot.functions.money import is_amount_text, safe_ratio
from taxlot.operators.relational import hot_keys, join_hot_keys
from taxlot.sources.files import materialize

Lookup = Callable[[DataFrame], DataFrame]

log = logging.getLogger(__name__)

COLLECTED_COLUMNS = (
    "parcel_no", "situs_zip", "owners_name", "property_use_code_major", "property_use_code", "acres_clean",
    "tax_2023", "fetch_error",
)
AMOUNT_COLUMNS = (*COLLECTED_COLUMNS, "tax_per_acre")

COLLECTED_SCHEMA = StructType(
    [
        StructField("parcel_no", StringType()),
        StructField("situs_zip", StringType()),
        StructField("owners_name", StringType()),
        StructField("property_use_code_major", StringType()),
        StructField("property_use_code", StringType()),
        StructField("acres_clean", DoubleType()),
        StructField("tax_2023", DecimalType(18, 2)),
        StructField("fetch_error", StringType()),
    ]
)

NO_RESPONSE = "no response"


def look_up_once(rows: DataFrame, lookup: Lookup, path: str) -> DataFrame:
    """Look up each distinct ``parcel_no`` of ``rows`` once and persist the results at ``path``.

    Results are written before anything joins them back, so a retried task
    or a later stage never repeats a lookup.
    """
    keys = rows.select("parcel_no").where(F.col("parcel_no").isNotNull()).distinct()
    found = lookup(keys).select(
        "parcel_no", "amount", "failure", F.lit(True).alias("responded")
    )
    return materialize(found, path)


def awaiting_lookup(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows that await a lookup at ``path`` and report how many there are.

    They are counted while they are written, so nothing is scanned twice.
    """
    waiting = Observation()
    kept = materialize(rows.observe(waiting, F.count(F.lit(1)).alias("rows")), path)
    log.info("%d rows await a lookup", waiting.get["rows"])
    return kept


def with_tax_per_acre(df: DataFrame) -> DataFrame:
    """Add (or recompute) ``tax_per_acre`` = tax_2023 / acres_clean as a double."""
    return df.withColumn("tax_per_acre", safe_ratio("tax_2023", "acres_clean"))


def collect(rows: DataFrame, lookup: Lookup, lookups_path: str) -> DataFrame:
    """Collected amounts for clean-roll rows: the looked-up amount, or why there is none.

    One row per input row (a parcel listed n times gives n rows), with the
    eight collected columns.
    """
    base = rows.select(
        "parcel_no", "situs_zip", "owners_name", "property_use_code_major", "property_use_code", "acres_clean"
    )
    found = look_up_once(base, lookup, lookups_path)
    joined = join_hot_keys(base, found, "parcel_no", "left", hot_keys(base, "parcel_no"))
    return joined.select(
        *COLLECTED_COLUMNS[:6],
        F.col("amount").alias("tax_2023"),
        F.when(F.col("amount").isNull(), F.coalesce("failure", F.lit(NO_RESPONSE))).alias("fetch_error"),
    )


def consolidate(collected: DataFrame) -> DataFrame:
    """All collected rows as one table, repeats kept, with tax per acre."""
    return with_tax_per_acre(collected.select(*COLLECTED_COLUMNS))


def backfill(consolidated: DataFrame, lookup: Lookup, lookups_path: str) -> DataFrame:
    """Look up once more the parcels without any usable amount and merge the repaired rows.

    Rows with an amount never change. A parcel needs backfill when none of
    its rows has an amount; rows without an amount whose parcel has another
    row with one are dropped. A repaired row takes the new amount, or the
    new failure; without a new response the row stays as it was.
    """
    valid = consolidated.where(F.col("tax_2023").isNotNull())
    has_amount = valid.select("parcel_no").distinct()
    needing = awaiting_lookup(consolidated.join(has_amount, "parcel_no", "left_anti"), f"{lookups_path}_awaited")
    found = look_up_once(needing, lookup, lookups_path)
    joined = needing.join(found, "parcel_no", "left")
    responded = F.col("responded").isNotNull()
    repaired = joined.select(
        *COLLECTED_COLUMNS[:6],
        F.when(responded, F.col("amount")).otherwise(F.col("tax_2023")).alias("tax_2023"),
        F.when(responded, F.col("failure")).otherwise(F.col("fetch_error")).alias("fetch_error"),
    )
    return with_tax_per_acre(valid.select(*COLLECTED_COLUMNS).unionByName(repaired))


def backfill_saved(saved: DataFrame, lookup: Lookup, lookups_path: str) -> DataFrame:
    """Backfill a saved table, all columns text, whose ``tax_2023`` holds an amount or an error text.

    Parcels none of whose rows has an amount are looked up, each once. Their rows take
    the new amount or the lookup's failure. Rows with an amount never change; other
    rows without one are dropped, except those without a parcel number, which nobody
    can look up.
    """
    usable = is_amount_text("tax_2023")
    rows = saved.select(
        *COLLECTED_COLUMNS[:5],
        F.col("acres_clean").try_cast("double").alias("acres_clean"),
        F.when(usable, F.col("tax_2023").try_cast(DecimalType(18, 2))).alias("tax_2023"),
        F.when(~usable, F.col("tax_2023")).alias("fetch_error"),
        usable.alias("_usable"),
    )
    valid = rows.where("_usable")
    unknown = rows.where(~F.col("_usable") & F.col("parcel_no").isNull())
    has_amount = valid.select("parcel_no").distinct()
    needing = rows.where(~F.col("_usable") & F.col("parcel_no").isNotNull()).join(has_amount, "parcel_no", "left_anti")
    needing = awaiting_lookup(needing.select(*COLLECTED_COLUMNS[:6]), f"{lookups_path}_awaited")
    found = look_up_once(needing, lookup, lookups_path)
    repaired = needing.join(found, "parcel_no", "left").select(
        *COLLECTED_COLUMNS[:6],
        F.col("amount").alias("tax_2023"),
        F.when(F.col("amount").isNull(), F.coalesce("failure", F.lit(NO_RESPONSE))).alias("fetch_error"),
    )
    kept = valid.unionByName(unknown).select(*COLLECTED_COLUMNS)
    return with_tax_per_acre(kept.unionByName(repaired))
