"""The county's land-use range tables and their classification as Column expressions.

A property use code is a number 0-9999. Each table is an ordered list of
inclusive ranges; the first range that holds a code gives its label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxlot.functions.text import ascii_int

# Major land-use categories, (low, high, label), inclusive, first match wins.
# 800-899 appears twice; the earlier 'SFR' range wins. 3800-3999 is unmapped.
MAJOR_RULES: tuple[tuple[int, int, str], ...] = (
    (0, 99, "Vacant"),
    (100, 199, "SFR"),
    (200, 299, "Government"),
    (300, 349, "SFR"),
    (800, 899, "SFR"),
    (350, 399, "Multi-Family"),
    (700, 899, "Multi-Family"),
    (400, 699, "Hotel/Motel/Resort"),
    (900, 999, "Industrial"),
    (1000, 1899, "Commercial"),
    (1900, 1999, "Other"),
    (2000, 2099, "Commercial"),
    (2100, 2199, "Medical"),
    (2200, 2599, "Other"),
    (2700, 2999, "Other"),
    (2600, 2699, "Parking"),
    (3000, 3799, "Industrial"),
    (4000, 4999, "Agricultural"),
    (5000, 6999, "Government"),
    (7000, 8499, "Other"),
    (8500, 8599, "Multi-Family"),
    (8600, 8799, "SFR"),
    (8800, 8899, "Other"),
    (8900, 8999, "TBD"),
    (9000, 9299, "Other"),
    (9300, 9999, "Government"),
)

# Detailed land-use labels, (low, high, label), inclusive, default 'N/A'.
# Labels are the county's own, including 'Office ' with its trailing blank
# and 'Multile SF Dwellings'. 3100-3699 and 3800-3999 are unmapped.
MINOR_RULES: tuple[tuple[int, int, str], ...] = (
    (0, 99, "Vacant"),
    (100, 199, "SFR"),
    (200, 299, "Rec Centers"),
    (300, 349, "2-4Plex"),
    (350, 359, "Small Apartments (<25)"),
    (360, 379, "Large Apartments (25+)"),
    (380, 399, "Condos"),
    (400, 499, "Hotels"),
    (500, 599, "Motels"),
    (600, 699, "Resorts"),
    (700, 799, "Condos"),
    (800, 899, "Mobile Home"),
    (900, 999, "Salvage"),
    (1000, 1099, "Commercial (Misc)"),
    (1100, 1199, "Retail"),
    (1200, 1299, "Retail/Office Combo"),
    (1300, 1399, "Retail (Dept Stores)"),
    (1400, 1499, "Retail (Shopping Centers)"),
    (1500, 1599, "Office "),
    (1600, 1699, "Office (Banks)"),
    (1700, 1799, "Gas Station"),
    (1800, 1899, "Car Dealers"),
    (1900, 1999, "Nursing Homes"),
    (2000, 2099, "Retail (Restaurants/Bars)"),
    (2100, 2199, "Medical"),
    (2200, 2299, "Race Tracks"),
    (2300, 2399, "Cemeteries"),
    (2400, 2499, "Golf Courses"),
    (2500, 2599, "Amusement/Recreation"),
    (2600, 2699, "Parking Facilities"),
    (2700, 2799, "Clubs/Lodges"),
    (2800, 2899, "Partial Complete"),
    (2900, 2999, "Private Schools"),
    (3000, 3099, "Industrial Park"),
    (3700, 3799, "Warehouses"),
    (4000, 4099, "Nurseries"),
    (4100, 4199, "Field Crops"),
    (4200, 4299, "Vineyards"),
    (4300, 4399, "Mature Crop Trees"),
    (4400, 4499, "Mature Citrus Trees"),
    (4500, 4599, "High Density Agriculture"),
    (4600, 4699, "Jojoba"),
    (4700, 4799, "Ranch"),
    (4800, 4899, "Pasture"),
    (4900, 4999, "Fallow Land"),
    (5000, 6099, "Utilities"),
    (6100, 6999, "Natural Resources"),
    (7000, 8499, "Personal Property"),
    (8500, 8599, "Townhomes"),
    (8600, 8699, "Multile SF Dwellings"),
    (8700, 8799, "Residence >= 5 acres"),
    (8800, 8899, "Limited Use (?)"),
    (8900, 8999, "Converted Use Property"),
    (9000, 9099, "Tax-Exempt; Private Property"),
    (9100, 9199, "Tax-Exempt; Private Owner"),
    (9200, 9299, "Religious"),
    (9300, 9399, "Exempt"),
    (9400, 9499, "Federal-Owned"),
    (9500, 9599, "State-Owned"),
    (9600, 9699, "County-Owned"),
    (9700, 9799, "Municipally-Owned"),
    (9800, 9899, "Tribal Lands"),
    (9900, 9999, "Special Districts Exempt"),
)

# Categories that the final parcel table leaves out, and the recoding applied after.
EXCLUDED_CATEGORIES = ("Government", "Agricultural")
RECODED_CATEGORIES = {"TBD": "Other"}


def use_code_value(col: Column | str) -> Column:
    """A use code as an integer when, trimmed of blanks, it is only ASCII digits; else NULL."""
    return ascii_int(col).try_cast("int")


MAX_CODE = 9999
_SEP = "\u001f"


def label_table(rules: Sequence[tuple[int, int, str]], default: str | None, size: int = MAX_CODE + 1) -> list:
    """The label of every code 0..size-1 under first-match-wins ``rules``."""
    out = []
    for code in range(size):
        out.append(next((label for lo, hi, label in rules if lo <= code <= hi), default))
    return out


def classify_ranges(
    value: Column, rules: Sequence[tuple[int, int, str]], default: str | None = None
) -> Column:
    """The label of the first inclusive range holding ``value``, else ``default``.

    The rules are expanded once into a label per code 0..9999, which Spark
    folds into one constant array, so classifying a row is a single indexed
    lookup instead of a chain of range tests (and keeps generated code small).
    """
    table = label_table(rules, default)
    # One delimited literal split into the array; '' stands for a NULL label.
    labels = F.split(F.lit(_SEP.join("" if x is None else x for x in table)), _SEP)
    in_range = value.between(0, len(table) - 1)
    label = F.nullif(F.element_at(labels, (value + 1).cast("int")), F.lit(""))
    return F.when(in_range, label).otherwise(F.lit(default).cast("string"))


def classify_major(value: Column | str) -> Column:
    """Major land-use category of an integer use-code value; NULL when NULL or unmapped.

    Takes the parsed value (``use_code_value``), computed once per row in a
    column of its own, so the range chain compares a plain integer.
    """
    v = F.col(value) if isinstance(value, str) else value
    return classify_ranges(v, MAJOR_RULES, None)


def classify_minor(value: Column | str) -> Column:
    """Detailed land-use label of an integer use-code value; 'N/A' when NULL or unmapped."""
    v = F.col(value) if isinstance(value, str) else value
    return classify_ranges(v, MINOR_RULES, "N/A")


def with_categories(df: DataFrame, code: str, *, major: str | None = "major_category",
                    minor: str | None = None) -> DataFrame:
    """Add the major (and minor) category of the use-code text column ``code``.

    The code is parsed once into a helper column that is dropped afterwards.
    """
    out = df.withColumn("_use_code_value", use_code_value(code))
    if minor:
        out = out.withColumn(minor, classify_minor("_use_code_value"))
    if major:
        out = out.withColumn(major, classify_major("_use_code_value"))
    return out.drop("_use_code_value")


def recode_category(category: Column | str) -> Column:
    """Fold categories that the report merges ('TBD' becomes 'Other')."""
    c = F.col(category) if isinstance(category, str) else category
    expr = None
    for src, dst in RECODED_CATEGORIES.items():
        expr = F.when(c == src, F.lit(dst)) if expr is None else expr.when(c == src, F.lit(dst))
    return expr.otherwise(c)


def is_productive(category: Column | str) -> Column:
    """True for a known category that is neither government nor agricultural."""
    c = F.col(category) if isinstance(category, str) else category
    return c.isNotNull() & ~c.isin(*EXCLUDED_CATEGORIES)
