"""The assessor roll: ingest, rejected rows, and reports over the clean roll."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from taxlot.functions.landuse import classify_major, classify_minor, use_code_value, with_categories
from taxlot.functions.text import (
    code_prefix,
    composite_key,
    normalize_name,
    pad_if_numeric,
    trimmed,
    zero_pad,
)
from taxlot.operators.relational import broadcast_if_small

# The 79 roll columns of each assessor shard, in the county's order and spelling.
ROLL_COLUMNS: tuple[str, ...] = (
    "RECORD_TYPE", "BOOK", "MAP", "ITEM", "PROPERTY_STATUS", "PROPERTY_USE_CODE", "TAX_AREA_CODE",
    "EXEMPTION_CODE", "EXEMPTION_INDICATOR", "SECTION", "TOWNSHIP", "RANGE", "SECTION_QUARTER", "LOT",
    "BLOCK", "TRACT", "SITUS_STREET_NUMBER", "SITUS_STREET_DIRECTION", "SITUS_STREET_NAME",
    "SITUS_STREET_TYPE", "SITUS_STREET_SUFFIX", "SITUS_STREET_POSTDIR", "SITUS_SUITE", "SITUS_CITY",
    "SITUS_ZIP", "OWNERS_NAME", "OWNERS_DEED_NUMBER", "OWNERS_DEED_DATE", "CONTOS_NAME",
    "CONTOS_DEED_NUMBER", "CONTOS_DEED_DATE", "OWNERS_ADDRESS_1ST_LINE", "OWNERS_ADDRESS_2ND_LINE",
    "OWNERS_CITY", "OWNERS_STATE", "OWNERS_ZIP_CODE", "LPV_PERCENT", "LPV_AMOUNT", "LPV_ASSESSED_VALUE",
    "LAND_ASSESSMENT_PERCENT", "LAND_FULL_CASH_VALUE", "LAND_ASSESSED_VALUE", "IMP_ASSESSMENT_PERCENT",
    "IMP_FULL_CASH_VALUE", "IMP_ASSESSED_VALUE", "WVD_VET_INDICATOR",
    "WID_VET_LPV_EXEMPTION_ASSESSED_VALUE", "WID_VET_FPV_EXEMPTION_ASSESSED_VALUE", "ACRES",
    "CANCEL_OR_CREATATION_DATE", "CURRENT_YEAR_PROPERTY_STATUS", "LAND_SOURCE", "LAND_OVERRIDE_CODE",
    "IMPROVEMENT_SOURCE", "IMPROVEMENT_OVERRIDE_CODE", "LAND_1ST", "LAND_RATIO_1ST", "LAND_2ND",
    "LAND_RATIO_2ND", "LAND_3RD", "LAND_RATIO_3RD", "LAND_4TH", "LAND_RATIO_4TH", "IMPROVEMENT_1ST",
    "IMPROVEMENT_RATIO_1ST", "IMPROVEMENT_2ND", "IMPROVEMENT_RATIO_2ND", "IMPROVEMENT_3RD",
    "IMPROVEMENT_RATIO_3RD", "IMPROVEMENT_4TH", "IMPROVEMENT_RATIO_4TH", "LAND_AREA_TYPE",
    "NEIGHBORHOOD_CODE", "MARKET_AREA_CODE", "MCR_NUMBER", "SUBDIVISION_NAME", "MAILING_DATE",
    "ECONOMIC_UNIT", "NUMBER_OF_UNITS",
)

# The clean-roll columns that the ingest job returns (the written table keeps all 82).
CLEAN_ROLL_VIEW: tuple[str, ...] = (
    "record_type", "book", "map", "item", "property_status", "property_use_code", "tax_area_code",
    "exemption_code", "situs_street_number", "situs_street_direction", "situs_street_name",
    "situs_street_type", "situs_city", "situs_zip", "owners_name", "owners_deed_date",
    "owners_address_1st_line", "owners_city", "owners_state", "owners_zip_code", "lpv_assessed_value",
    "land_full_cash_value", "land_assessed_value", "imp_full_cash_value", "imp_assessed_value", "acres",
    "land_1st", "land_ratio_1st", "neighborhood_code", "subdivision_name", "property_use_code_major",
    "parcel_no", "acres_clean",
)

PARCEL_RECORD_TYPE = 100

# ZIP lists (the postal list, finished collection folders) are bounded by the
# number of postal codes, tens of thousands; they are broadcast only after a
# check against this limit and shuffled beyond it.
MAX_BROADCAST_ZIPS = 100_000
SQFT_PER_ACRE = 43560
ACRES_SCALE = 1000
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def read_roll_shards(spark, paths: list[str]) -> DataFrame:
    """Read the assessor's headered CSV shards, every column as text, and append them.

    Shards are aligned on the 79 roll columns by name, so shards whose
    columns come in another order, or carry extra columns, append correctly;
    ``shard`` numbers them 1, 2, ... in the order given.
    """
    from taxlot.sources.files import scan_raw_csv

    return union_shards([scan_raw_csv(spark, p).withColumn("shard", F.lit(i + 1)) for i, p in enumerate(paths)])


def union_shards(shards: list[DataFrame]) -> DataFrame:
    """Align shards on the 79 roll columns (and ``shard``) by name and append them, duplicates kept."""
    aligned = [s.select(*ROLL_COLUMNS, *(["shard"] if "shard" in s.columns else [])) for s in shards]
    out = aligned[0]
    for s in aligned[1:]:
        out = out.unionByName(s)
    return out


def row_digest(columns) -> Column:
    """SHA-256 of a row's values, in which NULL equals NULL and nothing else."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def is_parcel_record(record_type: str = "RECORD_TYPE") -> Column:
    """RECORD_TYPE read as a decimal number equals 100 ('100', '0100'); NULL and text are not."""
    return F.coalesce(
        F.col(record_type).try_cast(DecimalType(38, 10)) == F.lit(PARCEL_RECORD_TYPE), F.lit(False)
    )


def parcel_number() -> Column:
    """A raw roll row's parcel number from its book, map and item; NULL when one is missing."""
    return composite_key(zero_pad("BOOK", 3), zero_pad("MAP", 2), pad_if_numeric("ITEM", 3))


def clean_roll(rows: DataFrame) -> DataFrame:
    """Keep parcel records with a use code, normalise keys and codes, and convert acres.

    Returns the 79 roll columns in lower case plus ``property_use_code_major``,
    ``parcel_no`` and ``acres_clean``; repeated rows stay. All of it is
    row-local, so the plan is one scan, one filter and one projection.
    """
    kept = rows.where(is_parcel_record()).where(F.col("PROPERTY_USE_CODE").isNotNull())
    book = zero_pad("BOOK", 3)
    map_ = zero_pad("MAP", 2)
    item = pad_if_numeric("ITEM", 3)
    code = zero_pad("PROPERTY_USE_CODE", 4)
    changed = {
        "BOOK": book,
        "MAP": map_,
        "ITEM": item,
        "PROPERTY_USE_CODE": code,
        "SITUS_ZIP": code_prefix("SITUS_ZIP", 5),
    }
    cols = [changed.get(c, F.col(c)).alias(c.lower()) for c in ROLL_COLUMNS]
    # Spark also reads 12D, NaN and Infinity as doubles; those are no acreage.
    acres = F.when(F.col("ACRES").rlike(NUMBER), F.col("ACRES").try_cast("double")) / F.lit(float(SQFT_PER_ACRE)) / F.lit(float(ACRES_SCALE))
    return kept.select(
        *cols,
        code_prefix(code, 2).alias("property_use_code_major"),
        parcel_number().alias("parcel_no"),
        acres.alias("acres_clean"),
    )


def clean_roll_view(clean: DataFrame) -> DataFrame:
    """The clean-roll columns reported by the ingest job."""
    return clean.select(*CLEAN_ROLL_VIEW)


def quarantine(rows: DataFrame) -> DataFrame:
    """Roll rows that the ingest rejects, with the reason; repeats kept."""
    reason = F.when(~is_parcel_record(), F.lit("record_type")).when(
        F.col("PROPERTY_USE_CODE").isNull(), F.lit("missing_use_code")
    )
    return (
        rows.select(
            reason.alias("reason"),
            "shard", "RECORD_TYPE", "BOOK", "MAP", "ITEM", "PROPERTY_USE_CODE", "OWNERS_NAME",
        )
        .where(F.col("reason").isNotNull())
    )


def duplicate_records(rows: DataFrame) -> DataFrame:
    """Roll records delivered more than once (all 79 columns equal, shard ignored).

    Rows are grouped by a digest of all columns, in which NULL equals NULL, so
    only the digest and the reported columns are shuffled.
    """
    shown = ("BOOK", "MAP", "ITEM", "RECORD_TYPE")
    g = rows.select(row_digest(ROLL_COLUMNS).alias("_row"), *shown, "shard").groupBy("_row", *shown).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("shard").alias("shards")
    )
    return g.where(F.col("copies") > 1).select("BOOK", "MAP", "ITEM", "RECORD_TYPE", "copies", "shards")


def conflicting_records(clean: DataFrame) -> DataFrame:
    """Parcels listed with at least two distinct rows, with row and owner counts."""
    cols = list(CLEAN_ROLL_VIEW)
    keyed = clean.where(F.col("parcel_no").isNotNull()).select(row_digest(cols).alias("_row"), "parcel_no", "owners_name")
    per_version = keyed.groupBy("_row", "parcel_no", "owners_name").agg(F.count(F.lit(1)).alias("n"))
    per_parcel = per_version.groupBy("parcel_no").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("n").alias("row_count"),
        F.count_distinct("owners_name").alias("owners"),
    )
    return per_parcel.where(F.col("versions") >= 2).select(
        "parcel_no", "versions", F.col("row_count").cast("bigint").alias("row_count"), "owners"
    )


def owner_holdings(clean: DataFrame) -> DataFrame:
    """Parcels and acreage per owner; case and spacing never split an owner."""
    owner = normalize_name("owners_name").alias("owner")
    owned = clean.select(row_digest(CLEAN_ROLL_VIEW).alias("_row"), owner, "parcel_no", "acres_clean").where(
        F.col("owner").isNotNull()
    ).distinct()
    return owned.groupBy("owner").agg(
        F.count_distinct("parcel_no").alias("parcels"), F.sum("acres_clean").alias("total_acres")
    )


def top_owners(holdings: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` owners with the most parcels, ties by owner name."""
    top = holdings.orderBy(F.col("parcels").desc(), F.col("owner").asc()).limit(n)
    # Ranks only the n rows the limit keeps (a per-partition top-n, then a merge).
    w = Window.orderBy(F.col("parcels").desc(), F.col("owner").asc())
    return top.select(
        F.row_number().over(w).alias("rank"), "owner", "parcels", "total_acres"
    )


def approx_distinct_owners(clean: DataFrame, log2_size: int = 14) -> DataFrame:
    """Estimated distinct owners per situs ZIP.

    The sketch counts exactly while an area has few owners and stays within
    about 1% beyond.
    """
    owner = normalize_name("owners_name")
    return clean.groupBy("situs_zip").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(owner, log2_size)), F.lit(0)).cast("double").alias("owners_estimate")
    )


def known_zip_list(zip_codes: DataFrame) -> DataFrame:
    """Distinct ZIPs of the postal list, without surrounding blanks, as ``zip``."""
    return zip_codes.select(trimmed("zip").alias("zip")).distinct()


def invalid_zips(clean: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Situs ZIPs that the postal list does not know, with the rows each loses."""
    known = broadcast_if_small(known_zip_list(zip_codes), MAX_BROADCAST_ZIPS)
    keyed = clean.select("situs_zip", trimmed("situs_zip").alias("_z"))
    unknown = keyed.join(known, keyed["_z"] == known["zip"], "left_anti")
    return unknown.groupBy("situs_zip").agg(F.count(F.lit(1)).alias("rows"))


def zip_city_mismatch(clean: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Roll situs cities that the postal list does not give for the same ZIP."""
    listed = zip_codes.select(trimmed("zip").alias("zip"), normalize_name("city").alias("list_city"))
    roll = clean.where(F.col("situs_city").isNotNull()).select(
        trimmed("situs_zip").alias("zip"), normalize_name("situs_city").alias("roll_city")
    )
    in_list = roll.join(broadcast_if_small(listed.select("zip").distinct(), MAX_BROADCAST_ZIPS), "zip", "left_semi")
    matched = in_list.join(
        broadcast_if_small(listed.distinct(), MAX_BROADCAST_ZIPS),
        (in_list["zip"] == listed["zip"]) & (in_list["roll_city"] == listed["list_city"]),
        "left_anti",
    )
    return matched.groupBy("zip", "roll_city").agg(F.count(F.lit(1)).alias("rows"))


def finished_zip_values(finished: DataFrame) -> DataFrame:
    """ZIP values that finished folders name: 'results=V' is V, 'None' is NULL, 'N' is 'N/A'.

    Returns ``situs_zip`` (nullable); names of other folders mean nothing.
    """
    name = F.col("dir_name")
    value = F.substring(name, len("results=") + 1, 1 << 20)
    zip_value = F.when(value == "None", F.lit(None).cast("string")).when(value == "N", F.lit("N/A")).otherwise(value)
    return finished.where(name.startswith("results=")).select(zip_value.alias("situs_zip")).distinct()


def zip_work_plan(clean: DataFrame, finished: DataFrame) -> DataFrame:
    """Parcel rows per ZIP, largest first, and whether the ZIP is already finished."""
    counts = clean.groupBy("situs_zip").agg(F.count(F.lit(1)).alias("parcel_rows"))
    done = finished_zip_values(finished).select(F.col("situs_zip").alias("_done"), F.lit(True).alias("finished"))
    done = broadcast_if_small(done, MAX_BROADCAST_ZIPS)
    flagged = counts.join(done, counts["situs_zip"].eqNullSafe(done["_done"]), "left").select(
        "situs_zip", "parcel_rows", F.coalesce("finished", F.lit(False)).alias("finished")
    )
    # One row per ZIP (bounded by the number of postal codes) reaches this ranking.
    w = Window.orderBy(F.col("parcel_rows").desc(), F.col("situs_zip").asc_nulls_last())
    return flagged.select("situs_zip", "parcel_rows", "finished", F.row_number().over(w).alias("position"))


def classify_use_codes(clean: DataFrame) -> DataFrame:
    """Each distinct property use code with its integer value and major category."""
    codes = clean.select("property_use_code").distinct()
    valued = codes.select("property_use_code", use_code_value("property_use_code").alias("use_code_value"))
    return valued.withColumn("major_category", classify_major("use_code_value"))


def classify_minor_codes(clean: DataFrame) -> DataFrame:
    """Each distinct property use code with its integer value and detailed label."""
    codes = clean.select("property_use_code").distinct()
    valued = codes.select("property_use_code", use_code_value("property_use_code").alias("use_code_value"))
    return valued.withColumn("minor_category", classify_minor("use_code_value"))


def use_code_refresh(clean: DataFrame, attrs: DataFrame) -> DataFrame:
    """Parcels whose use code the parcel map changes, with old and new major categories."""
    roll = clean.select("parcel_no", F.col("property_use_code").alias("old_code")).distinct()
    new = attrs.where(F.col("PUC").isNotNull()).select("parcel_no", F.col("PUC").alias("new_code")).distinct()
    pairs = roll.join(new, "parcel_no").where(F.col("old_code") != F.col("new_code"))
    with_old = with_categories(pairs, "old_code", major="old_major")
    return with_categories(with_old, "new_code", major="new_major").select(
        "parcel_no", "old_code", "new_code", "old_major", "new_major"
    )

