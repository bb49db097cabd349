"""Where parcels are known, and where the pipeline loses them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlot.functions.text import code_prefix, ledger_parcel_key
from taxlot.operators.relational import broadcast_if_small
from taxlot.plans.roll import MAX_BROADCAST_ZIPS, is_parcel_record, parcel_number

SOURCES = ("in_roll", "in_ledger", "in_map", "in_crosswalk")


def source_coverage(clean: DataFrame, m2: DataFrame, shapes: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One row per distinct key of any source with a flag per source.

    The four key lists are tagged, appended and grouped once: a single
    shuffle of (key, source) pairs with partial aggregation, instead of
    three full outer joins.
    """
    keyed = [
        clean.select(F.col("parcel_no").alias("parcel_no")).where(F.col("parcel_no").isNotNull()),
        m2.select(ledger_parcel_key("tax_ext_parcel_book_map_item", "item_split").alias("parcel_no")),
        shapes.select(F.col("APN").alias("parcel_no")),
        crosswalk.select(F.col("apn").alias("parcel_no")),
    ]
    tagged = None
    for i, k in enumerate(keyed):
        t = k.select("parcel_no", F.lit(i).alias("_src"))
        tagged = t if tagged is None else tagged.unionByName(t)
    tagged = tagged.where(F.col("parcel_no").isNotNull())
    return tagged.groupBy("parcel_no").agg(
        *[F.max(F.col("_src") == i).alias(name) for i, name in enumerate(SOURCES)]
    )


def account_for_parcels(rows: DataFrame, zips: DataFrame, final: DataFrame) -> DataFrame:
    """What became of every parcel of the raw roll: ``final``, or the stage that lost it.

    One pass over the raw rows tells how far each parcel could get; the rows
    are counted before they meet the final table, so a parcel that is listed
    very often costs one row there.
    """
    known = zips.select(F.trim("zip").alias("_zip")).where(F.col("_zip").isNotNull()).distinct().withColumn("_known", F.lit(True))
    clean = is_parcel_record() & F.col("PROPERTY_USE_CODE").isNotNull()
    listed = rows.select(
        parcel_number().alias("parcel_no"),
        is_parcel_record().alias("_parcel"),
        clean.alias("_clean"),
        F.when(clean, F.trim(code_prefix("SITUS_ZIP", 5))).alias("_zip"),
    ).where(F.col("parcel_no").isNotNull())
    reached = listed.join(broadcast_if_small(known, MAX_BROADCAST_ZIPS), "_zip", "left").groupBy("parcel_no").agg(
        F.count(F.lit(1)).alias("raw_rows"), *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("_parcel", "_clean", "_known")]
    )
    ended = final.where(F.col("parcel_no").isNotNull()).groupBy("parcel_no").agg(F.count(F.lit(1)).alias("_final"))
    outcome = (
        F.when(F.col("_final") > 0, "final")
        .when(F.col("_known"), "land use")
        .when(F.col("_clean"), "unknown zip")
        .when(F.col("_parcel"), "no use code")
        .otherwise("record type")
    )
    return reached.join(ended, "parcel_no", "left").select(
        "parcel_no", outcome.alias("outcome"), "raw_rows", F.coalesce("_final", F.lit(0)).cast("long").alias("final_rows")
    )
