"""Categorisation of verified parcels and census-tract assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlot.functions.landuse import is_productive, recode_category, with_categories
from taxlot.functions.text import composite_key, trimmed
from taxlot.operators.relational import broadcast_if_small, hot_keys, join_hot_keys
from taxlot.plans.reconcile import REVERIFIED_COLUMNS
from taxlot.plans.roll import MAX_BROADCAST_ZIPS, known_zip_list

CATEGORIZED_COLUMNS = (*REVERIFIED_COLUMNS, "legal_class", "city", "minor_category", "major_category")
FINAL_COLUMNS = (*CATEGORIZED_COLUMNS, "TRACTCE")


def parcel_attributes(shapes: DataFrame) -> DataFrame:
    """The parcel map's attributes per feature: parcel_no (= APN), PUC, City, ZipCode, as stored."""
    return shapes.select(F.col("APN").alias("parcel_no"), "PUC", "City", "ZipCode")


def categorize(verified: DataFrame, clean: DataFrame, attrs: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Validate ZIPs, refresh use code and city, add legal class and categories, drop excluded ones.

    Each verified row pairs with every clean-roll row of its parcel (rows
    without one drop) and every parcel-map row of its parcel (none: map
    fields NULL). The ZIP check is a semi join, so a repeated list ZIP never
    multiplies rows.
    """
    zips = broadcast_if_small(known_zip_list(zip_codes), MAX_BROADCAST_ZIPS)
    valid = verified.join(zips, trimmed(verified["situs_zip"]) == zips["zip"], "left_semi")
    roll = clean.select(
        "parcel_no",
        composite_key("land_1st", "land_ratio_1st", sep=".").alias("legal_class"),
        F.col("situs_city").alias("_r_city"),
    )
    attrs_ = attrs.select("parcel_no", F.col("PUC").alias("_puc"), F.col("City").alias("_a_city"))
    hot = hot_keys(verified, "parcel_no")
    paired = join_hot_keys(join_hot_keys(valid, roll, "parcel_no", "inner", hot), attrs_, "parcel_no", "left", hot)
    code = F.when(
        F.col("_puc").isNotNull() & (F.col("_puc") != F.col("property_use_code")), F.col("_puc")
    ).otherwise(F.col("property_use_code"))
    refreshed = with_categories(
        paired.withColumn("property_use_code", code).select(
            *REVERIFIED_COLUMNS, "legal_class", F.coalesce("_a_city", "_r_city").alias("city")
        ),
        "property_use_code",
        minor="minor_category",
    )
    kept = refreshed.where(is_productive("major_category"))
    return kept.withColumn("major_category", recode_category("major_category")).select(*CATEGORIZED_COLUMNS)


def crosswalk_counts(crosswalk: DataFrame) -> DataFrame:
    """Per apn: its crosswalk row count and number of distinct tracts."""
    return crosswalk.groupBy("apn").agg(
        F.count(F.lit(1)).alias("crosswalk_rows"), F.count_distinct("TRACTCE").alias("distinct_tracts")
    )


def ambiguous_parcels(crosswalk: DataFrame) -> DataFrame:
    """Parcels the crosswalk maps more than once, identical rows included."""
    return crosswalk_counts(crosswalk).where(F.col("crosswalk_rows") > 1)


def clean_crosswalk(crosswalk: DataFrame, *, distinct_tracts: bool = False) -> DataFrame:
    """One row per parcel with one unambiguous tract: ``parcel_no``, ``TRACTCE``.

    By default a parcel is ambiguous when it has more than one crosswalk
    row, even identical ones. With ``distinct_tracts`` only parcels naming
    two or more different tracts are ambiguous.
    """
    rows = crosswalk.select("apn", "TRACTCE")
    if distinct_tracts:
        rows = rows.distinct()
    single = rows.groupBy("apn").agg(
        F.count(F.lit(1)).alias("_n"), F.first("TRACTCE").alias("TRACTCE")
    ).where(F.col("_n") == 1)
    return single.select(F.col("apn").alias("parcel_no"), "TRACTCE")


def assign_tracts(categorized: DataFrame, crosswalk: DataFrame, *, distinct_tracts: bool = False) -> DataFrame:
    """Attach the parcel's tract where the crosswalk names exactly one; no row dropped or repeated."""
    tracts = clean_crosswalk(crosswalk, distinct_tracts=distinct_tracts).select(
        F.col("parcel_no").alias("_t_parcel"), "TRACTCE"
    )
    joined = categorized.join(tracts, categorized["parcel_no"] == tracts["_t_parcel"], "left")
    return joined.select(*FINAL_COLUMNS)
