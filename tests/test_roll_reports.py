"""Reports on the clean roll over small rows made up for the tests."""

from __future__ import annotations

from taxlot.plans.roll import classify_minor_codes, zip_city_mismatch


def test_cities_unknown_to_their_zip_are_counted(spark):
    roll = [("85001", "Phoenix"), ("85001", " PHOENIX "), ("85001", "Mesa"), ("85001 ", "mesa"), ("85001", None), ("99999", "Mesa"), (None, "Mesa")]
    roll += [("85002", "Sun   City"), ("85002", "Phoenix")]
    listed = [("85001", "Phoenix"), ("85001", "Phoenix"), ("85002", "Sun City"), ("85002", "Tempe")]
    found = zip_city_mismatch(spark.createDataFrame(roll, "situs_zip string, situs_city string"), spark.createDataFrame(listed, "zip string, city string"))
    assert sorted(map(tuple, found.collect())) == [("85001", "MESA", 2), ("85002", "PHOENIX", 1)]


def test_every_code_gets_its_detailed_label(spark):
    labels = {
        "0099": (99, "Vacant"), "0100": (100, "SFR"), "0349": (349, "2-4Plex"), "0359": (359, "Small Apartments (<25)"),
        "0360": (360, "Large Apartments (25+)"), "1500": (1500, "Office "), "3100": (3100, "N/A"), "3700": (3700, "Warehouses"),
        "3800": (3800, "N/A"), "6099": (6099, "Utilities"), "6100": (6100, "Natural Resources"), "01A0": (None, "N/A"), "": (None, "N/A"),
    }
    codes = spark.createDataFrame([(c,) for c in labels] * 2 + [(None,)], "property_use_code string")
    found = {r[0]: tuple(r)[1:] for r in classify_minor_codes(codes).collect()}
    assert found == labels | {None: (None, "N/A")}
