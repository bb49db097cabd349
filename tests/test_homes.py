"""Reports on homes and on lost parcels against plain Python, over small rows made up for the tests."""

from __future__ import annotations

import random
from decimal import Decimal

from taxlot.plans.coverage import account_for_parcels

ROLL = "parcel_no string, property_use_code string, tax_area_code string, acres string, land_full_cash_value string, imp_full_cash_value string"


def test_every_listed_parcel_is_accounted_for(spark):
    raw = "RECORD_TYPE string, BOOK string, MAP string, ITEM string, PROPERTY_USE_CODE string, SITUS_ZIP string"
    row = lambda item, kind="100", code="131", zip_code="85001-2": (kind, "1", "2", item, code, zip_code)
    rows = [row("1"), row("1"), row("1", "200"), row("2"), row("3", zip_code="99999"), row("3", zip_code=None), row("4", code=None)]
    rows += [row("5", "200"), row("6", None), row("7A", zip_code=" 8501"), row(None), row("2", "200", zip_code="99999"), row("8", "200"), row("8", code=None)]
    final = spark.createDataFrame([("00102001",)] * 3 + [(None,)], "parcel_no string")
    zips = spark.createDataFrame([("85001 ",), ("85001",), ("8501",)], "zip string")
    found = {r.parcel_no: tuple(r)[1:] for r in account_for_parcels(spark.createDataFrame(rows, raw), zips, final).collect()}
    assert found == {
        "00102001": ("final", 3, 3),
        "00102002": ("land use", 2, 0),
        "00102003": ("unknown zip", 2, 0),
        "00102004": ("no use code", 1, 0),
        "00102005": ("record type", 1, 0),
        "00102006": ("record type", 1, 0),
        "001027A": ("land use", 1, 0),
        "00102008": ("no use code", 2, 0),
    }
