"""The treasurer's fixed-width extract: cutting, routing, decoding and ledger reports.

Each text line holds one or more 550-character records back to back.
Characters 12-13 of a record name its layout: '2M' main bill, '2S' special
district, '2P' personal property. Layouts are data: ordered
``(name, width, kind)`` fields, where kind is 'text' or an implied-decimal
scale ('dec2', 'dec4').
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from taxlot.functions.money import implied_decimal
from taxlot.functions.text import ascii_int, ledger_parcel_key

RECORD_WIDTH = 550
TAG_START, TAG_LENGTH = 12, 2
RECORD_TYPES = ("2M", "2S", "2P")

# Main-bill (2M) layout: 76 fields, 544 characters.
LAYOUT_2M: tuple[tuple[str, int, str], ...] = (
    ("tax_ext_parcel_book_map_item", 8, "text"), ("item_split", 1, "text"),
    ("tax_ext_rec_seq_num", 2, "text"), ("tax_ext_rec_type", 2, "text"), ("area_code", 6, "text"),
    ("assr_exempt_code", 1, "text"), ("bt_cp_code", 1, "text"), ("mtg_code", 4, "text"),
    ("loan_num_1_8", 8, "text"), ("primary_land_assessed_value", 12, "text"),
    ("primary_improve_assessed_value", 12, "text"), ("res_phase_num", 4, "text"), ("filler_1", 4, "text"),
    ("wid_vet_exempt_amt", 12, "text"), ("primary_net_assessed_value", 12, "text"),
    ("state_tax", 10, "dec2"), ("county_tax", 10, "dec2"), ("jr_college_tax", 10, "dec2"),
    ("school_tax", 10, "dec2"), ("city_tax", 10, "dec2"), ("tot_primary_half_tax", 10, "dec2"),
    ("flood_tax", 10, "dec2"), ("cawcd_tax", 10, "dec2"), ("bond_tax", 10, "dec2"), ("other_tax", 10, "dec2"),
    ("fire_dist_tax", 10, "dec2"), ("library_tax", 10, "dec2"), ("health_tax", 10, "dec2"),
    ("elem_sec_tax", 10, "dec2"), ("hs_sec_tax", 10, "dec2"), ("tot_sec_half_tax", 10, "dec2"),
    ("loan_num_9_12", 4, "text"), ("primary_land_assessed_class", 2, "text"),
    ("primary_land_assessed_ratio", 3, "text"), ("primary_land_full_cash_value", 12, "text"),
    ("primary_improve_assessed_class", 2, "text"), ("primary_improve_assessed_ratio", 3, "text"),
    ("primary_improve_full_cash_value", 12, "text"), ("state_rate", 6, "dec4"), ("county_rate", 6, "dec4"),
    ("school_rate", 6, "dec4"), ("jr_college_rate", 6, "dec4"), ("city_rate", 6, "dec4"),
    ("area_code_tax_rate", 7, "dec4"), ("flood_rate", 6, "dec4"), ("cawcd_rate", 6, "dec4"),
    ("bond_rate", 6, "dec4"), ("other_rate", 6, "dec4"), ("fire_dist_rate", 6, "dec4"),
    ("library_rate", 6, "dec4"), ("health_rate", 6, "dec4"), ("elem_sec_rate", 6, "dec4"),
    ("hs_sec_rate", 6, "dec4"), ("sec_land_assessed_value", 12, "text"),
    ("sec_improve_assessed_value", 12, "text"), ("sec_wid_vet_exempt_amt", 12, "text"),
    ("sec_net_assessed_value", 12, "text"), ("sec_land_full_cash_value", 12, "text"),
    ("sec_improve_full_cash_value", 12, "text"), ("sec_land_ratio", 3, "text"),
    ("sec_improve_ratio", 3, "text"), ("residen_pct", 4, "text"), ("elem_state_aid_amt", 10, "dec4"),
    ("hs_state_aid_amt", 9, "dec4"), ("addnl_elem_state_aid_amt", 9, "dec4"),
    ("addnl_hs_state_aid_amt", 9, "dec4"), ("res_num", 5, "text"), ("res_reason", 2, "text"),
    ("res_disapproval", 2, "text"), ("res_phase_num_old", 2, "text"), ("res_split", 3, "text"),
    ("bill_print_blank", 1, "text"), ("bank_key", 4, "text"), ("elem_eaf", 9, "dec2"), ("hs_eaf", 9, "dec2"),
    ("filler_2", 10, "text"),
)

# Personal-property (2P) layout: 65 fields, 542 characters.
LAYOUT_2P: tuple[tuple[str, int, str], ...] = (
    ("tax_ext_parcel_book_map_item", 8, "text"), ("item_split", 1, "text"),
    ("tax_ext_rec_seq_num", 2, "text"), ("tax_ext_rec_type", 2, "text"), ("area_code", 6, "text"),
    ("assr_exempt_code", 1, "text"), ("filler_0", 33, "text"), ("primary_assessed_value", 12, "text"),
    ("primary_wid_vet_exempt_amt", 12, "text"), ("primary_net_assessed_value", 12, "text"),
    ("state_tax", 10, "dec2"), ("county_tax", 10, "dec2"), ("jr_college_tax", 10, "dec2"),
    ("school_tax", 10, "dec2"), ("city_tax", 10, "dec2"), ("tot_primary_half_tax_amt", 10, "text"),
    ("filler_1", 10, "text"), ("cawcd_tax", 10, "dec2"), ("bond_tax", 10, "dec2"), ("other_tax", 10, "dec2"),
    ("fire_dist_tax", 10, "dec2"), ("library_tax", 10, "dec2"), ("health_tax", 10, "dec2"),
    ("elem_sec_tax", 10, "dec2"), ("hs_sec_tax", 10, "dec2"), ("tot_secondary_half_tax_amt", 10, "text"),
    ("filler_2", 21, "text"), ("primary_assessed_class", 2, "text"), ("primary_assessed_ratio", 3, "text"),
    ("primary_full_cash_value", 12, "text"), ("state_rate", 6, "dec4"), ("county_rate", 6, "dec4"),
    ("school_rate", 6, "dec4"), ("jr_college_rate", 6, "dec4"), ("city_rate", 6, "dec4"),
    ("area_code_tax_rate", 7, "dec4"), ("filler_3", 6, "text"), ("cawcd_rate", 6, "dec4"),
    ("bond_rate", 6, "dec4"), ("other_rate", 6, "dec4"), ("fire_dist_rate", 6, "dec4"),
    ("library_rate", 6, "dec4"), ("health_rate", 6, "dec4"), ("elem_sec_rate", 6, "dec4"),
    ("hs_sec_rate", 6, "dec4"), ("filler_4", 12, "text"), ("assessed_value", 12, "text"),
    ("wid_vet_exempt_amt", 12, "text"), ("net_assessed_value", 12, "text"), ("filler_5", 12, "text"),
    ("assessed_full_cash_value", 12, "text"), ("elem_state_aid_amt", 10, "dec4"),
    ("addnl_elem_state_aid_amt", 10, "dec4"), ("hs_state_aid_amt", 10, "dec4"),
    ("addnl_hs_state_aid_amt", 10, "dec4"), ("filler_6", 5, "text"), ("res_num", 5, "text"),
    ("res_reason", 2, "text"), ("res_disapproval", 2, "text"), ("res_phase_num_old", 2, "text"),
    ("res_phase_num", 4, "text"), ("filler_7", 4, "text"), ("elem_eaf", 9, "dec2"), ("hs_eaf", 9, "dec2"),
    ("filler_8", 10, "text"),
)

# Special-district (2S) layout: 26 fields, 542 characters.
LAYOUT_2S: tuple[tuple[str, int, str], ...] = (
    ("tax_ext_parcel_book_map_item", 8, "text"), ("item_split", 1, "text"),
    ("tax_ext_rec_seq_num", 2, "text"), ("tax_ext_rec_type", 2, "text"), ("area_code", 6, "text"),
    ("assr_exempt_code", 1, "text"), ("filler_1", 13, "text"), ("assessed_value", 12, "text"),
    ("assr_value_type", 1, "text"), ("filler_2", 23, "text"), ("net_assessed_value", 12, "text"),
    ("filler_3", 40, "text"), ("spec_dist_tax", 10, "dec2"), ("spec_dist_half_tax", 10, "dec2"),
    ("spec_dist_state_aid", 10, "dec2"), ("fund_x_eaf", 9, "dec2"), ("filler_4", 111, "text"),
    ("spec_dist_tax_rate", 8, "dec4"), ("filler_5", 184, "text"), ("res_num", 5, "text"),
    ("res_reason", 2, "text"), ("res_disapproval", 2, "text"), ("res_phase_num_old", 2, "text"),
    ("res_phase_num", 4, "text"), ("filler_6", 4, "text"), ("filler_7", 60, "text"),
)

# The 14 main-bill levies (column L_tax, rate L_rate) and the main-bill state aid.
LEVIES_2M: tuple[str, ...] = (
    "state", "county", "jr_college", "school", "city", "flood", "cawcd", "bond", "other",
    "fire_dist", "library", "health", "elem_sec", "hs_sec",
)
AID_2M: tuple[str, ...] = (
    "elem_state_aid_amt", "hs_state_aid_amt", "addnl_elem_state_aid_amt", "addnl_hs_state_aid_amt",
)
LEVIES_2P: tuple[str, ...] = tuple(x for x in LEVIES_2M if x != "flood")
AID_2P: tuple[str, ...] = (
    "elem_state_aid_amt", "addnl_elem_state_aid_amt", "hs_state_aid_amt", "addnl_hs_state_aid_amt",
)

_KEY_FIELDS = (
    "tax_ext_parcel_book_map_item", "item_split", "tax_ext_rec_seq_num", "tax_ext_rec_type", "area_code",
)

# The fields each typed table reports, in layout order; the layout's other
# fields stay inside ``record``.
def _reported(layout: Sequence[tuple[str, int, str]], wanted: Sequence[str]) -> tuple[str, ...]:
    names = [name for name, _, _ in layout]
    missing = set(wanted) - set(names)
    if missing:
        raise ValueError(f"fields not in layout: {sorted(missing)}")
    return tuple(n for n in names if n in set(wanted))


FIELDS_2M: tuple[str, ...] = _reported(
    LAYOUT_2M,
    [*_KEY_FIELDS, "primary_net_assessed_value", *[f"{x}_tax" for x in LEVIES_2M],
     *[f"{x}_rate" for x in LEVIES_2M], *AID_2M],
)
FIELDS_2P: tuple[str, ...] = _reported(
    LAYOUT_2P,
    [*_KEY_FIELDS, "primary_net_assessed_value", *[f"{x}_tax" for x in LEVIES_2P],
     *[f"{x}_rate" for x in LEVIES_2P], *AID_2P],
)
FIELDS_2S: tuple[str, ...] = tuple(name for name, _, _ in LAYOUT_2S)

LAYOUTS = {"2M": (LAYOUT_2M, FIELDS_2M), "2S": (LAYOUT_2S, FIELDS_2S), "2P": (LAYOUT_2P, FIELDS_2P)}

_SCALES = {"dec2": 2, "dec4": 4}

# Fields are sliced from blocks of about this many characters.
BLOCK_WIDTH = 64


def layout_positions(layout: Sequence[tuple[str, int, str]]) -> dict[str, tuple[int, int, str]]:
    """Field name -> (1-based start, width, kind), from cumulative widths."""
    out, pos = {}, 1
    for name, width, kind in layout:
        out[name] = (pos, width, kind)
        pos += width
    return out


def read_extract(spark, path: str) -> DataFrame:
    """Read the treasurer's extract file(s) as text, one ``value`` row per line."""
    from taxlot.sources.files import scan_text

    return scan_text(spark, path)


def cut_records(lines: DataFrame, col: str = "value", width: int = RECORD_WIDTH) -> DataFrame:
    """Cut each line into consecutive ``width``-character pieces, one row each.

    Line breaks inside a value are removed first; the last piece holds the
    remainder; an empty value gives no piece; blanks are kept. Returns
    ``record``, ``rec_type`` (characters 12-13) and ``record_length``.
    Everything is a built-in expression, so it runs inside codegen.
    """
    no_cr = F.replace(F.col(col), F.lit("\r"), F.lit(""))
    cleaned = lines.select(F.replace(no_cr, F.lit("\n"), F.lit("")).alias("_v"))
    v = F.col("_v")
    n = F.ceil(F.length(v) / F.lit(width)).cast("int")
    starts = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    pieces = F.transform(starts, lambda i: F.substring(v, i * width + 1, width))
    exploded = cleaned.select(F.explode(pieces).alias("record"))
    return exploded.select(
        "record",
        F.substring("record", TAG_START, TAG_LENGTH).alias("rec_type"),
        F.length("record").alias("record_length"),
    )


def with_layout(records: DataFrame) -> DataFrame:
    """Records with the folder they are kept in: ``layout`` is their type, or 'other' for types nobody decodes."""
    return records.withColumn("layout", F.when(F.col("rec_type").isin(*RECORD_TYPES), F.col("rec_type")).otherwise("other"))


def route(records: DataFrame, tag: str) -> DataFrame:
    """Records whose characters 12-13 equal ``tag`` (case-sensitive)."""
    return records.where(F.substring("record", TAG_START, TAG_LENGTH) == F.lit(tag))


def field_expr(record: Column, start: int, width: int, kind: str) -> Column:
    """One fixed-width field: untrimmed text, or an implied-decimal amount."""
    return read_field(F.substring(record, start, width), kind)


def read_field(raw: Column, kind: str) -> Column:
    """A sliced field as its kind: the text itself, or an implied-decimal amount."""
    return raw if kind == "text" else implied_decimal(raw, _SCALES[kind])


def amount_reader(kind: str) -> Callable[[Column], Column]:
    """Reads one sliced field as an amount of this kind."""
    return lambda raw: read_field(raw, kind)


def parse_fixed_width(
    records: DataFrame, layout: Sequence[tuple[str, int, str]], fields: Sequence[str], col: str = "record"
) -> DataFrame:
    """``record`` plus the named fields: each is sliced at its layout position once, then read as its kind.

    Finding a character walks the text from its start, so the record is first cut into
    short blocks and the fields are sliced from those. Amounts of one kind are read as
    an array, which keeps the generated code small enough for the JVM to compile.
    """
    pos = layout_positions(layout)
    rec = F.col(col)
    blocks = field_blocks([pos[name][:2] for name in fields])
    cut = records.select(rec.alias("record"), *[F.substring(rec, a, end - a).alias(f"_from_{a}") for a, end in blocks])

    def raw(name: str) -> Column:
        start, width, _ = pos[name]
        if (start, start + width) in blocks:
            return F.col(f"_from_{start}")
        block = max(a for a, _ in blocks if a <= start)
        return F.substring(f"_from_{block}", start - block + 1, width)

    amounts = {kind: [name for name in fields if pos[name][2] == kind] for kind in _SCALES}
    read = cut.select(
        "record",
        *[raw(name).alias(name) for name in fields if pos[name][2] == "text"],
        *[
            F.transform(F.array(*[raw(name) for name in names]), amount_reader(kind)).alias(f"_{kind}")
            for kind, names in amounts.items()
            if names
        ],
    )
    place = {name: F.col(f"_{kind}")[i] for kind, names in amounts.items() for i, name in enumerate(names)}
    return read.select("record", *[place.get(name, F.col(name)).alias(name) for name in fields])


def field_blocks(slices: Sequence[tuple[int, int]], width: int = BLOCK_WIDTH) -> list[tuple[int, int]]:
    """(start, end) of blocks that each hold whole fields, given as (start, width); only a wider field makes a wider block."""
    blocks: list[tuple[int, int]] = []
    for start, size in sorted(slices):
        if blocks and start + size <= blocks[-1][0] + width:
            blocks[-1] = (blocks[-1][0], start + size)
        else:
            blocks.append((start, start + size))
    return blocks


def decode(records: DataFrame, tag: str) -> DataFrame:
    """Typed table of one record type from cut records (only records of that type)."""
    layout, fields = LAYOUTS[tag]
    return parse_fixed_width(route(records, tag), layout, fields)


def decimal_fields(tag: str) -> list[str]:
    """The reported decimal fields of a record type."""
    layout, fields = LAYOUTS[tag]
    pos = layout_positions(layout)
    return [f for f in fields if pos[f][2] != "text"]


def routed_records(records: DataFrame) -> DataFrame:
    """2M, 2S and 2P records with their key fields as untrimmed text."""
    kept = records.where(F.substring("record", TAG_START, TAG_LENGTH).isin(*RECORD_TYPES))
    r = F.col("record")
    return kept.select(
        r.alias("record"),
        F.substring(r, 12, 2).alias("tax_ext_rec_type"),
        F.substring(r, 1, 8).alias("tax_ext_parcel_book_map_item"),
        F.substring(r, 9, 1).alias("item_split"),
        F.substring(r, 10, 2).alias("tax_ext_rec_seq_num"),
        F.substring(r, 14, 6).alias("area_code"),
    )


def quality_report(records: DataFrame) -> DataFrame:
    """Pieces per type tag, blank pieces, and typed records with an unreadable amount."""
    r = F.col("record")
    bad = F.lit(False)
    for tag in RECORD_TYPES:
        layout, _ = LAYOUTS[tag]
        pos = layout_positions(layout)
        nulls = [field_expr(r, *pos[f]).isNull() for f in decimal_fields(tag)]
        any_null = nulls[0]
        for c in nulls[1:]:
            any_null = any_null | c
        bad = F.when(F.col("rec_type") == tag, any_null).otherwise(bad)
    flagged = records.select(
        "rec_type",
        r.rlike("^ +$").alias("_blank"),
        bad.alias("_bad"),
    )
    return flagged.groupBy("rec_type").agg(
        F.count(F.lit(1)).alias("pieces"),
        F.count(F.when(F.col("_blank"), 1)).alias("blank_pieces"),
        F.count(F.when(F.col("_bad"), 1)).alias("bad_amount_pieces"),
    )


def _row_sum(cols: Sequence[str], dtype: DecimalType) -> tuple[Column, Column]:
    """(sum of the non-NULL values of a row, whether any value is non-NULL)."""
    total = None
    for c in cols:
        term = F.coalesce(F.col(c).cast(dtype), F.lit(0).cast(dtype))
        total = term if total is None else (total + term).cast(dtype)
    has = F.lit(False)
    for c in cols:
        has = has | F.col(c).isNotNull()
    return total, has


def levy_totals_by_area(m2: DataFrame) -> DataFrame:
    """Records, parcels, levies and state aid billed per tax area (NULLs skipped)."""
    levy, has_levy = _row_sum([f"{x}_tax" for x in LEVIES_2M], DecimalType(38, 2))
    aid, has_aid = _row_sum(list(AID_2M), DecimalType(38, 4))
    rows = m2.select(
        "area_code",
        "tax_ext_parcel_book_map_item",
        F.when(has_levy, levy).alias("_levy"),
        F.when(has_aid, aid).alias("_aid"),
    )
    return rows.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("tax_ext_parcel_book_map_item").alias("parcels"),
        F.sum("_levy").cast(DecimalType(38, 2)).alias("levy_total"),
        F.sum("_aid").cast(DecimalType(38, 4)).alias("aid_total"),
    )


def _digits_value(col: str) -> Column:
    """A field as an integer when it is only ASCII digits (untrimmed); else NULL."""
    c = F.col(col)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast(DecimalType(38, 0)))


def effective_rate_by_area(m2: DataFrame) -> DataFrame:
    """Levy per 100 of net assessed value in each tax area, over fully billed records."""
    value = _digits_value("primary_net_assessed_value")
    levy_cols = [f"{x}_tax" for x in LEVIES_2M]
    complete = value.isNotNull() & (value > 0)
    for c in levy_cols:
        complete = complete & F.col(c).isNotNull()
    levy, _ = _row_sum(levy_cols, DecimalType(38, 2))
    rows = m2.where(complete).select("area_code", value.alias("_value"), levy.alias("_levy"))
    agg = rows.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("_value").cast(DecimalType(38, 0)).alias("assessed_total"),
        F.sum("_levy").cast(DecimalType(38, 2)).alias("levy_total"),
    )
    return agg.select(
        "area_code",
        "records",
        "assessed_total",
        "levy_total",
        (F.col("levy_total").cast("double") * 100.0 / F.col("assessed_total").cast("double")).alias("rate_per_100"),
    )


def levy_rate_check(m2: DataFrame, tolerance: str = "1.00") -> DataFrame:
    """Main-bill levies that differ by more than ``tolerance`` from value x rate / 100 (cut to cents)."""
    value = _digits_value("primary_net_assessed_value")
    levies = F.array(
        *[
            F.struct(
                F.lit(x).alias("levy"),
                F.col(f"{x}_tax").alias("stated"),
                F.col(f"{x}_rate").alias("rate"),
            )
            for x in LEVIES_2M
        ]
    )
    exploded = m2.select(
        "tax_ext_parcel_book_map_item",
        "item_split",
        "tax_ext_rec_seq_num",
        "area_code",
        value.cast(DecimalType(20, 0)).alias("value"),
        F.inline(levies),
    )
    product = (F.col("value") * F.col("rate")).cast(DecimalType(38, 4))
    expected = (F.floor(product) / F.lit(100)).cast(DecimalType(38, 2))
    checked = exploded.where(
        F.col("stated").isNotNull() & F.col("rate").isNotNull() & F.col("value").isNotNull()
    ).withColumn("expected", expected)
    diff = (F.col("stated") - F.col("expected")).cast(DecimalType(38, 2))
    return checked.where(F.abs(diff) > F.lit(tolerance).cast(DecimalType(38, 2))).select(
        "tax_ext_parcel_book_map_item",
        "item_split",
        "tax_ext_rec_seq_num",
        "area_code",
        "levy",
        "stated",
        "expected",
        diff.alias("difference"),
    )


def assessed_value_mismatch(clean: DataFrame, m2: DataFrame) -> DataFrame:
    """Parcels whose roll assessed value differs from the main bill's net assessed value."""
    ledger = m2.select(
        ledger_parcel_key("tax_ext_parcel_book_map_item", "item_split").alias("parcel_no"),
        ascii_int("primary_net_assessed_value").alias("ledger_value"),
    ).where(F.col("ledger_value").isNotNull()).distinct()
    roll = clean.select("parcel_no", ascii_int("lpv_assessed_value").alias("roll_value")).where(
        F.col("roll_value").isNotNull() & F.col("parcel_no").isNotNull()
    ).distinct()
    pairs = roll.join(ledger, "parcel_no").where(F.col("roll_value") != F.col("ledger_value"))
    return pairs.select(
        "parcel_no", "roll_value", "ledger_value", (F.col("ledger_value") - F.col("roll_value")).alias("difference")
    )
