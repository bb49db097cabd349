"""Imputation of tax amounts from roll attributes.

A parcel's tax is its assessed value times its tax area's levy rate, so the
model learns one ratio of tax to limited-property assessed value per tax
area code (the median over training parcels, robust to wrong amounts) and a
county-wide median ratio for areas without training parcels. Parcels
without a usable assessed value get their area's median tax. Fitting is a
grouped approximate-median aggregation; prediction is a join against one
row per tax area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxlot.functions.text import ascii_int

MEDIAN_ACCURACY = 10_000


def held_out(parcel_no: Column) -> Column:
    """Parcels kept out of training to measure accuracy: keys ending in '7'."""
    return parcel_no.endswith("7")


def parcel_features(clean: DataFrame) -> DataFrame:
    """One row per distinct parcel_no: its assessed value and tax area code."""
    return clean.groupBy("parcel_no").agg(
        F.max(ascii_int("lpv_assessed_value")).alias("value"),
        F.max("tax_area_code").alias("tax_area_code"),
    )


def known_taxes(backfilled: DataFrame) -> DataFrame:
    """A parcel's known amount from the backfilled table (its rows agree)."""
    return backfilled.where(F.col("tax_2023").isNotNull()).groupBy("parcel_no").agg(
        F.max("tax_2023").alias("known_tax")
    )


def fit(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-area and county-wide medians of tax/value and of tax, from training rows.

    The county-wide medians are one row, read once by the caller.
    """
    ratio = F.col("known_tax").cast("double") / F.col("value").cast("double")
    usable = train.where((F.col("known_tax") > 0) & (F.col("value") > 0))
    per_area = usable.groupBy("tax_area_code").agg(
        F.percentile_approx(ratio, 0.5, MEDIAN_ACCURACY).alias("area_ratio"),
        F.percentile_approx(F.col("known_tax").cast("double"), 0.5, MEDIAN_ACCURACY).alias("area_tax"),
    )
    overall = usable.agg(
        F.percentile_approx(ratio, 0.5, MEDIAN_ACCURACY).alias("all_ratio"),
        F.percentile_approx(F.col("known_tax").cast("double"), 0.5, MEDIAN_ACCURACY).alias("all_tax"),
    )
    return per_area, overall


def impute(clean: DataFrame, backfilled: DataFrame) -> DataFrame:
    """Every roll parcel with its known tax and a predicted, non-negative tax."""
    features = parcel_features(clean).join(known_taxes(backfilled), "parcel_no", "left")
    train = features.where(~held_out(F.col("parcel_no")) & F.col("known_tax").isNotNull())
    per_area, overall = fit(train)
    county = overall.first()
    all_ratio = F.lit(county["all_ratio"] if county["all_ratio"] is not None else 0.0)
    all_tax = F.lit(county["all_tax"] if county["all_tax"] is not None else 0.0)
    scored = features.join(per_area, "tax_area_code", "left")
    ratio = F.coalesce(F.col("area_ratio"), all_ratio)
    by_value = F.when(F.col("value").isNotNull(), F.col("value").cast("double") * ratio)
    predicted = F.coalesce(by_value, F.col("area_tax"), all_tax)
    return scored.select(
        "parcel_no",
        "known_tax",
        F.greatest(predicted.cast("double"), F.lit(0.0)).alias("predicted_tax"),
    )


def held_out_error(imputed: DataFrame) -> DataFrame:
    """Median relative error over held-out parcels with a positive known tax."""
    err = F.abs(F.col("predicted_tax") - F.col("known_tax").cast("double")) / F.col("known_tax").cast("double")
    rows = imputed.where(held_out(F.col("parcel_no")) & (F.col("known_tax") > 0))
    return rows.agg(F.median(err).alias("median_relative_error"), F.count(F.lit(1)).alias("parcels"))
