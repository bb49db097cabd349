"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from taxlot.functions import landuse, money, text
from taxlot.plans import roll


def _one(spark, expr, values, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parcel_key_padding(spark):
    df = spark.createDataFrame(
        [("7", "3", "5"), ("7", "3", "5A"), ("7", "3", "005A"), ("7", "3", None), ("007", "03", "05")],
        "b string, m string, i string",
    )
    key = text.composite_key(text.zero_pad("b", 3), text.zero_pad("m", 2), text.pad_if_numeric("i", 3))
    assert [r[0] for r in df.select(key).collect()] == ["00703005", "007035A", "00703005A", None, "00703005"]


def test_zip_prefix_and_use_code_padding(spark):
    assert _one(spark, text.code_prefix("x", 5), ["85003-1234", "85458   ", "N/A", None]) == ["85003", "85458", "N/A", None]
    assert _one(spark, text.zero_pad("x", 4), ["131", "12345", "0131"]) == ["0131", "1234", "0131"]


def test_record_type_filter(spark):
    df = spark.createDataFrame([(v,) for v in ["100", "0100", "17784", "total", None, "", "100.9", " 100"]], "RECORD_TYPE string")
    kept = [r[0] for r in df.where(roll.is_parcel_record()).collect()]
    assert kept == ["100", "0100", " 100"]


def test_acres_and_ratio(spark):
    df = spark.createDataFrame([("21780000", Decimal("1000.00")), ("0", Decimal("5.00")), ("abc", Decimal("1.00"))],
                               "ACRES string, tax decimal(18,2)")
    acres = F.col("ACRES").try_cast("double") / 43560.0 / 1000.0
    rows = df.select(acres.alias("a"), money.safe_ratio(F.col("tax"), acres).alias("r")).collect()
    assert rows[0]["a"] == 0.5 and rows[0]["r"] == 2000.0
    assert rows[1]["a"] == 0.0 and rows[1]["r"] is None
    assert rows[2]["a"] is None and rows[2]["r"] is None


def test_implied_decimal(spark):
    got2 = _one(spark, money.implied_decimal("x", 2), ["0000012345", "          ", "12 34", " 0000000001", "", "-0000100"])
    assert got2 == [Decimal("123.45"), None, None, Decimal("0.01"), None, None]
    got4 = _one(spark, money.implied_decimal("x", 4), ["0000012345"])
    assert got4 == [Decimal("1.2345")]
    long = ["9" * 18, "0" * 10 + "9" * 18, "1" + "0" * 18, "9" * 30, "+12", "1.5"]
    assert _one(spark, money.implied_decimal("x", 2), long) == [Decimal("9" * 16 + ".99")] * 2 + [None] * 4
    assert _one(spark, money.implied_decimal("x", 2, 32), ["9" * 30]) == [Decimal("9" * 28 + ".99")]


def test_page_amount(spark):
    bodies = ["<td>$1,234.50</td> or $9.99", "$12 then nothing", "-$5.00", "fee $12 then $3.10", None, "$1,2,3.4"]
    got = _one(spark, money.page_amount("x"), bodies)
    assert got == [Decimal("1234.50"), None, Decimal("5.00"), Decimal("3.10"), None, Decimal("123.40")]


def test_page_amount_ignores_failed_responses(spark):
    df = spark.createDataFrame([("$5.00", "timeout"), ("$5.00", None), ("no money", None)], "b string, e string")
    rows = df.select(money.page_amount("b", "e").alias("a")).select(
        "a", money.page_failure("a", F.lit(None).cast("string")).alias("f")
    ).collect()
    assert [r["a"] for r in rows] == [None, Decimal("5.00"), None]
    assert [r["f"] for r in rows] == ["no amount", None, "no amount"]


def test_verified_flag_boundaries(spark):
    df = spark.createDataFrame(
        [(Decimal("110"), Decimal("100")), (Decimal("110.01"), Decimal("100")), (None, Decimal("100")),
         (Decimal("50"), Decimal("0")), (Decimal("89.99"), Decimal("100")), (Decimal("90"), Decimal("100"))],
        "e decimal(38,4), o decimal(18,2)",
    )
    got = [r[0] for r in df.select(money.verified_flag("e", "o")).collect()]
    assert got == ["Y", "N", "Y", "Y", "N", "Y"]


def _plain_loop(rules, code, default):
    for lo, hi, label in rules:
        if lo <= code <= hi:
            return label
    return default


def test_classification_agrees_with_a_plain_loop(spark):
    codes = spark.range(0, 10_050).select(F.col("id").cast("string").alias("code"))
    got = landuse.with_categories(codes, "code", minor="minor").collect()
    for r in got:
        c = int(r["code"])
        assert r["major_category"] == _plain_loop(landuse.MAJOR_RULES, c, None)
        assert r["minor"] == _plain_loop(landuse.MINOR_RULES, c, "N/A")


def test_classification_examples(spark):
    df = spark.createDataFrame([(c,) for c in ["0750", "0850", "3200", "3900", "8950", "12a", None, " 0131 "]], "code string")
    rows = landuse.with_categories(df, "code", minor="minor").collect()
    assert [r["minor"] for r in rows] == ["Condos", "Mobile Home", "N/A", "N/A", "Converted Use Property", "N/A", "N/A", "SFR"]
    assert [r["major_category"] for r in rows] == ["Multi-Family", "SFR", "Industrial", None, "TBD", None, None, "SFR"]


def test_exclude_and_recode(spark):
    df = spark.createDataFrame([(c,) for c in ["Government", None, "TBD", "SFR", "Agricultural"]], "c string")
    kept = df.where(landuse.is_productive("c")).select(landuse.recode_category("c")).collect()
    assert [r[0] for r in kept] == ["Other", "SFR"]


def test_normalize_name(spark):
    got = _one(spark, text.normalize_name("x"), ["  acme  holdings llc ", "Ñandú  Co", None, "A B"])
    assert got == ["ACME HOLDINGS LLC", "ÑANDÚ CO", None, "A B"]


def test_amount_text_validity(spark):
    values = ["12", "12.50", "-1", "1,200.00", ".5", "5.", "1e3", None, " 12"]
    assert _one(spark, money.is_amount_text("x"), values) == [True, True, False, False, False, False, False, False, False]
