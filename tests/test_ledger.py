"""Cutting and decoding fixed-width ledger records."""

from __future__ import annotations

import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from taxlot.plans import ledger


def _cut(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    return ledger.cut_records(df).collect()


def test_record_counts_per_line_length(spark):
    rows = _cut(spark, ["x" * 544, "y" * 1100, "z" * 1101, "", "   ", "a\r\nb"])
    lengths = [r["record_length"] for r in rows]
    assert lengths == [544, 550, 550, 550, 550, 1, 3, 2]
    assert rows[-2]["record"] == "   " and rows[-1]["record"] == "ab"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="AB 2MSP0123456789", max_size=1700), min_size=1, max_size=5))
def test_pieces_concatenate_back_to_the_line(spark, lines):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    for i, line in enumerate(lines):
        got = [r["record"] for r in ledger.cut_records(df.where(F.col("i") == i)).collect()]
        assert "".join(got) == line
        assert got == [line[k:k + 550] for k in range(0, len(line), 550)]


def _encode(layout, values):
    """Build a record from field values (digits for decimals), padding each field to its width."""
    out = []
    for name, width, kind in layout:
        v = values.get(name, "")
        out.append(v.rjust(width, "0") if kind != "text" and v else v.ljust(width))
    return "".join(out)


def test_encode_then_decode_is_identity(spark):
    rng = random.Random(7)
    for tag in ledger.RECORD_TYPES:
        layout, fields = ledger.LAYOUTS[tag]
        kinds = {n: k for n, _, k in layout}
        widths = {n: w for n, w, _ in layout}
        values = {}
        for n in fields:
            if kinds[n] == "text":
                values[n] = "".join(rng.choice("AB12 ") for _ in range(widths[n]))
            else:
                values[n] = str(rng.randrange(10 ** (widths[n] - 1)))
        values["tax_ext_rec_type"] = tag
        record = _encode(layout, values)
        df = spark.createDataFrame([(record,)], "value string")
        got = ledger.decode(ledger.cut_records(df), tag).collect()[0].asDict()
        assert got["record"] == record
        for n in fields:
            if kinds[n] == "text":
                assert got[n] == values[n].ljust(widths[n]), n
            else:
                scale = 2 if kinds[n] == "dec2" else 4
                assert got[n] == Decimal(int(values[n])).scaleb(-scale), n


def test_short_record_keeps_available_prefix(spark):
    record = "00703005 01" + "2M" + "123"
    df = spark.createDataFrame([(record,)], "value string")
    got = ledger.decode(ledger.cut_records(df), "2M").collect()[0]
    assert got["area_code"] == "123"
    assert got["primary_net_assessed_value"] == ""
    assert got["state_tax"] is None


def test_routing_drops_other_tags(spark):
    recs = ["00703005 01" + t + " " * 537 for t in ["2M", "2S", "2P", "1H", "9T", "2X", "2m"]]
    df = spark.createDataFrame([("".join(recs),)], "value string")
    routed = ledger.routed_records(ledger.cut_records(df)).collect()
    assert sorted(r["tax_ext_rec_type"] for r in routed) == ["2M", "2P", "2S"]


def test_every_amount_is_sliced_once(spark):
    records = spark.createDataFrame([("0" * 550,)], "record string")
    decoded = ledger.parse_fixed_width(records, ledger.LAYOUT_2M, ["state_tax", "state_rate"])
    assert decoded._jdf.queryExecution().optimizedPlan().toString().count("substring(") == 2


def test_fields_are_sliced_from_short_blocks_of_the_record(spark):
    for layout, fields in ledger.LAYOUTS.values():
        pos = ledger.layout_positions(layout)
        blocks = ledger.field_blocks([pos[f][:2] for f in fields])
        assert all(end - start <= ledger.BLOCK_WIDTH or (start, end - start) in [pos[f][:2] for f in fields] for start, end in blocks)
        assert all(any(a <= pos[f][0] and pos[f][0] + pos[f][1] <= end for a, end in blocks) for f in fields)
    # Made up for the test: letters of several bytes before, between and after the amounts, and a record that ends early.
    records = ["\u00e9\u4e16" * 6 + "2M" + "\u00fc" * 95 + "0000012345" * 43, "1" * 11 + "2M" + "7" * 200]
    text = [name for name, _, kind in ledger.LAYOUT_2M if kind == "text"]
    pos = ledger.layout_positions(ledger.LAYOUT_2M)
    rows = ledger.parse_fixed_width(spark.createDataFrame([(r,) for r in records], "record string"), ledger.LAYOUT_2M, text).collect()
    for row in rows:
        assert [row[f] for f in text] == [row["record"][pos[f][0] - 1:pos[f][0] - 1 + pos[f][1]] for f in text]
