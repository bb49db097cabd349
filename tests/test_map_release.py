"""The parcel map's release files against a plain reader of the same bytes."""

from __future__ import annotations

import struct
from collections import Counter

import pytest

from taxlot.plans.map_release import broken_files, release_attributes, release_changes
from taxlot.sources.tables import read_table

WANTED = ("APN", "PUC", "City", "ZipCode")


def dbf(fields, rows, deleted=(), kind=3):
    """The bytes of a dBASE table with text fields."""
    width = 1 + sum(w for _, w in fields)
    out = struct.pack("<B3BIHH20x", kind, 124, 1, 1, len(rows), 32 + 32 * len(fields) + 1, width)
    out += b"".join(struct.pack("<11sc4xB15x", n.encode(), b"C", w) for n, w in fields) + b"\r"
    for i, row in enumerate(rows):
        out += (b"*" if i in deleted else b" ") + b"".join((v or "").encode("latin-1").ljust(w)[:w] for v, (_, w) in zip(row, fields))
    return out + b"\x1a"


def plain_reader(content):
    """Rows of one file, or None when it is broken."""
    count, start, width = struct.unpack("<IHH", content[4:12])
    if len(content) < start + count * width:
        return None
    places, at = {}, 1
    for i in range(32, start - 1, 32):
        places[content[i : i + 11].split(b"\0")[0].decode()] = (at, content[i + 16])
        at += content[i + 16]
    rows = []
    for k in range(count):
        record = content[start + k * width : start + (k + 1) * width]
        if record[:1] != b"*":
            rows.append(tuple(record[places[n][0] : sum(places[n])].decode("latin-1").strip(" ") or None for n in WANTED))
    return rows


@pytest.mark.parametrize("records_per_run", [10_000, 7])
def test_files_read_like_a_plain_reader(spark, sf001, records_per_run):
    files = read_table(spark, sf001, "map_release_files")
    expected, broken = Counter(), set()
    for r in files.collect():
        rows = plain_reader(bytes(r["content"]))
        broken |= {r["file_name"]} if rows is None else set()
        expected.update(rows or [])
    assert broken and {r["file_name"] for r in broken_files(files).collect()} == broken
    assert Counter(map(tuple, release_attributes(files, records_per_run).collect())) == expected


def test_odd_files(spark):
    fields = [("ID", 4), ("City", 20), ("ZipCode", 5), ("PUC", 4), ("APN", 12), ("NOTE", 200)]
    rows = [("1", " Ñorte ", "85001", "0131", "007-03-005", "x"), ("2", None, None, None, None, None), ("3", "gone", "1", "2", "3", "")]
    good = dbf(fields, rows + rows[:1], deleted={2})
    files = {
        "good": good, "empty": dbf(fields, []), "none": None, "nothing": b"", "text": b"APN,PUC\n" * 90,
        "memo": dbf(fields, rows, kind=0x83), "short": good[:-230], "no field": dbf(fields[:4], [r[:4] for r in rows]),
        "head only": good[:40], "long count": good[:4] + b"\xff\xff\xff\xff" + good[8:],
    }
    df = spark.createDataFrame(list(files.items()), "file_name string, content binary")
    faults = {r["file_name"]: r["fault"] for r in broken_files(df).collect()}
    assert set(faults) == set(files) - {"good", "empty"}
    assert faults["no field"] == "a field is missing" and faults["short"] == faults["long count"] == "cut short"
    found = Counter(map(tuple, release_attributes(df).collect()))
    assert found == {("007-03-005", "0131", "Ñorte", "85001"): 2, (None, None, None, None): 1}


def test_changes_compare_sets_of_features(spark):
    schema = "parcel_no string, PUC string, City string, ZipCode string"
    old = [("a", "1", "X", "9"), ("a", "1", "X", "9"), ("b", "1", None, "9"), ("c", " 2 ", "X", None), ("d", "3", "X", "9"), ("d", "1", "X", "9"), (None, "1", "", "")]
    new = [("a", "1", "X", "9"), ("b", "1", "", "9"), ("d", "4", "X", "9"), ("d", "3", "X", "9"), ("e", None, "X", "9"), ("f", "5", "x", "9")]
    found = release_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema))
    assert sorted(map(tuple, found.collect())) == [
        ("c", "removed", ["2"], []), ("d", "changed", ["1", "3"], ["3", "4"]), ("e", "added", [], []), ("f", "added", [], ["5"]),
    ]
    assert release_changes(spark.createDataFrame(old, schema), spark.createDataFrame(old[1:], schema)).count() == 0
