"""Reconciliation of collected amounts against the treasurer's ledger, and re-verification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from taxlot.functions.money import safe_ratio, verified_flag
from taxlot.functions.text import ledger_parcel_key
from taxlot.plans.amounts import AMOUNT_COLUMNS, NO_RESPONSE, Lookup, look_up_once
from taxlot.plans.ledger import AID_2M, LEVIES_2M

LEVY_TOTALS = (*[f"{x}_tax" for x in LEVIES_2M], "spec_dist_tax")
AID_TOTALS = (*AID_2M, "spec_dist_state_aid")
TOTAL_COLUMNS = (*LEVY_TOTALS, *AID_TOTALS)
VERIFIED_COLUMNS = (
    *AMOUNT_COLUMNS, *TOTAL_COLUMNS, "tax_additions", "tax_subtractions", "treasurer_tax", "treasurer_verified",
)
REVERIFIED_COLUMNS = (*VERIFIED_COLUMNS, "treasurer_verified_first")

TOLERANCE_PCT = 10


def main_key(split: bool = False) -> Column:
    """The ledger key: the 8-character book-map-item, plus the split letter when ``split``."""
    if split:
        return ledger_parcel_key("tax_ext_parcel_book_map_item", "item_split")
    return F.col("tax_ext_parcel_book_map_item")


def ledger_totals(m2: DataFrame, s2: DataFrame, *, split: bool = False) -> DataFrame:
    """Per ledger key: record counts and the sums of every levy and aid column.

    Both record types are totalled per key first (partial aggregation), so
    the join with the amounts sees one row per key. Sums skip NULLs and are
    NULL when every value is NULL or the key has no records of that type.
    """
    m = m2.groupBy(main_key(split).alias("ledger_key")).agg(
        F.count(F.lit(1)).alias("records_2m"),
        *[F.sum(f"{x}_tax").cast(DecimalType(28, 2)).alias(f"{x}_tax") for x in LEVIES_2M],
        *[F.sum(a).cast(DecimalType(28, 4)).alias(a) for a in AID_2M],
    )
    s = s2.groupBy(main_key(split).alias("ledger_key")).agg(
        F.count(F.lit(1)).alias("records_2s"),
        F.sum("spec_dist_tax").cast(DecimalType(28, 2)).alias("spec_dist_tax"),
        F.sum("spec_dist_state_aid").cast(DecimalType(28, 4)).alias("spec_dist_state_aid"),
    )
    return m.join(s, "ledger_key", "full")


def _add(cols: list[Column], dtype: DecimalType) -> Column:
    total = cols[0].cast(dtype)
    for c in cols[1:]:
        total = (total + c).cast(dtype)
    return total


def net_tax_columns(missing_as_zero: bool = False) -> list[Column]:
    """tax_additions, tax_subtractions and treasurer_tax from the 20 totals.

    By default any NULL total makes its sum NULL. With ``missing_as_zero`` a
    NULL total counts as 0 and only a key without main-bill records has NULL
    sums.
    """
    add_t, sub_t = DecimalType(38, 2), DecimalType(38, 4)
    if missing_as_zero:
        z2, z4 = F.lit(0).cast(add_t), F.lit(0).cast(sub_t)
        levies = [F.coalesce(F.col(c), z2) for c in LEVY_TOTALS]
        aids = [F.coalesce(F.col(c), z4) for c in AID_TOTALS]
        known = F.col("records_2m").isNotNull()
        additions = F.when(known, _add(levies, add_t))
        subtractions = F.when(known, _add(aids, sub_t))
    else:
        additions = _add([F.col(c) for c in LEVY_TOTALS], add_t)
        subtractions = _add([F.col(c) for c in AID_TOTALS], sub_t)
    return [
        additions.alias("tax_additions"),
        subtractions.alias("tax_subtractions"),
        (additions - subtractions).cast(DecimalType(38, 4)).alias("treasurer_tax"),
    ]


def net_tax_by_key(m2: DataFrame, s2: DataFrame) -> DataFrame:
    """Net treasurer tax per main-bill ledger key."""
    totals = ledger_totals(m2, s2).where(F.col("records_2m").isNotNull())
    return totals.select(
        F.col("ledger_key").alias("tax_ext_parcel_book_map_item"),
        "records_2m",
        F.coalesce("records_2s", F.lit(0).cast("bigint")).alias("records_2s"),
        *net_tax_columns(),
    )


def reconcile(
    amounts: DataFrame,
    m2: DataFrame,
    s2: DataFrame,
    *,
    split: bool = False,
    missing_as_zero: bool = False,
    pct: int = TOLERANCE_PCT,
) -> DataFrame:
    """Attach the ledger totals to each amount row and flag amounts off by more than ``pct``%.

    One row per input row; the totals of the key equal to ``parcel_no``
    (missing totals are NULL).
    """
    totals = ledger_totals(m2, s2, split=split)
    joined = amounts.join(totals, amounts["parcel_no"] == totals["ledger_key"], "left")
    with_net = joined.select(*AMOUNT_COLUMNS, *TOTAL_COLUMNS, *net_tax_columns(missing_as_zero))
    return with_net.withColumn("treasurer_verified", verified_flag("treasurer_tax", "tax_2023", pct))


def reverify(
    verified: DataFrame, lookup: Lookup, lookups_path: str, pct: int = TOLERANCE_PCT
) -> tuple[DataFrame, DataFrame]:
    """Look up again the disputed amounts, overlay new amounts and flag every row again.

    Returns ``(rows, disputed)``: all rows with ``treasurer_verified_first``,
    and the disputed rows with their new lookup result. A disputed row
    whose new lookup yields no amount keeps its amount and 'N' and records
    why in ``fetch_error``.
    """
    disputed_rows = verified.where(F.col("treasurer_verified") == "N")
    found = look_up_once(disputed_rows, lookup, lookups_path)
    disputed = disputed_rows.join(found, "parcel_no", "left")
    joined = verified.join(
        found.select(
            "parcel_no",
            F.col("amount").alias("_new"),
            F.col("failure").alias("_failure"),
        ),
        "parcel_no",
        "left",
    )
    is_n = F.col("treasurer_verified") == "N"
    replaced = is_n & F.col("_new").isNotNull()
    tax = F.when(replaced, F.col("_new")).otherwise(F.col("tax_2023"))
    out = joined.select(
        *[c for c in AMOUNT_COLUMNS if c not in ("tax_2023", "fetch_error", "tax_per_acre")],
        tax.alias("tax_2023"),
        F.when(replaced, F.lit(None).cast("string"))
        .when(is_n, F.coalesce("_failure", F.lit(NO_RESPONSE)))
        .otherwise(F.col("fetch_error"))
        .alias("fetch_error"),
        F.when(replaced, safe_ratio(F.col("_new"), F.col("acres_clean"))).otherwise(F.col("tax_per_acre")).alias("tax_per_acre"),
        *TOTAL_COLUMNS,
        "tax_additions",
        "tax_subtractions",
        "treasurer_tax",
        F.when(replaced, verified_flag("treasurer_tax", F.col("_new"), pct))
        .otherwise(F.col("treasurer_verified"))
        .alias("treasurer_verified"),
        F.col("treasurer_verified").alias("treasurer_verified_first"),
    )
    return out.select(*REVERIFIED_COLUMNS), disputed


def split_key_changes(amounts: DataFrame, m2: DataFrame, s2: DataFrame, pct: int = TOLERANCE_PCT) -> DataFrame:
    """Parcels whose net ledger tax or flag changes when ledger keys include the split letter.

    Keyed by the 8-character book-map-item, a split parcel's bills are summed
    into its base parcel and the split itself finds none; keyed with the
    split letter, each finds its own. One row per distinct (parcel_no,
    tax_2023) where the two net taxes differ (NULL-safe).
    """
    rows = amounts.select("parcel_no", "tax_2023").distinct()

    def net(split: bool, suffix: str) -> DataFrame:
        t = ledger_totals(m2, s2, split=split)
        return t.select(
            F.col("ledger_key").alias(f"_k{suffix}"),
            net_tax_columns()[2].alias(f"treasurer_tax_{suffix}"),
        )

    base, full = net(False, "base_key"), net(True, "full_key")
    joined = rows.join(base, rows["parcel_no"] == base["_kbase_key"], "left").join(
        full, rows["parcel_no"] == full["_kfull_key"], "left"
    )
    changed = joined.where(~F.col("treasurer_tax_base_key").eqNullSafe(F.col("treasurer_tax_full_key")))
    return changed.select(
        "parcel_no",
        "tax_2023",
        "treasurer_tax_base_key",
        "treasurer_tax_full_key",
        verified_flag("treasurer_tax_base_key", "tax_2023", pct).alias("verified_base_key"),
        verified_flag("treasurer_tax_full_key", "tax_2023", pct).alias("verified_full_key"),
    )
