"""Published tables: values apart, stopped writes, and readers that keep their state."""

from __future__ import annotations

import tempfile

import pytest

from taxlot.plans.amounts import COLLECTED_SCHEMA
from taxlot.sources import published as module
from taxlot.sources.files import scan_partitioned, sink_partitions
from taxlot.sources.published import manifest, publish, published


def _root():
    return tempfile.mkdtemp(prefix="taxlot-published-", dir="/tmp") + "/table"


def _rows(spark, *pairs):
    return spark.createDataFrame([(p, z, None, None, None, 1.0, None, "x") for p, z in pairs], COLLECTED_SCHEMA)


def _read(spark, root):
    return sorted(((r["parcel_no"], r["situs_zip"]) for r in scan_partitioned(spark, root, COLLECTED_SCHEMA).collect()), key=repr)


def test_no_value_replaces_another(spark):
    """NULL, '' and values that look like their folder names are written one after the other."""
    root, values = _root(), [None, "", "_", "__", "N/A", "None", "00123", "a=b*[1]{x},?\\", " ", "85001"]
    for i, z in enumerate(values):
        sink_partitions(_rows(spark, (str(i), z)), root, "situs_zip")
    assert _read(spark, root) == sorted(((str(i), z) for i, z in enumerate(values)), key=repr)
    sink_partitions(_rows(spark, ("new", ""), ("new", "85001")), root, "situs_zip")
    kept = [(str(i), z) for i, z in enumerate(values) if z not in ("", "85001")]
    assert _read(spark, root) == sorted(kept + [("new", ""), ("new", "85001")], key=repr)
    assert len(manifest(spark, root)) == len(values)


def test_a_stopped_write_leaves_the_old_table_readable(spark, monkeypatch):
    root = _root()
    sink_partitions(_rows(spark, ("old", "85001"), ("old", None)), root, "situs_zip")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(module, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            sink_partitions(_rows(spark, ("half", "85001"), ("half", "85002")), root, "situs_zip")
    assert _read(spark, root) == [("old", "85001"), ("old", None)]
    sink_partitions(_rows(spark, ("new", "85001")), root, "situs_zip")
    assert _read(spark, root) == [("new", "85001"), ("old", None)]


def test_readers_keep_the_state_they_opened(spark):
    root = _root()
    assert published(spark, root) is None and _read(spark, root) == []
    publish(spark.range(3), root)
    before = published(spark, root)
    publish(before.selectExpr("id + 10 AS id"), root)
    assert sorted(r[0] for r in before.collect()) == [0, 1, 2]
    assert sorted(r[0] for r in published(spark, root).collect()) == [10, 11, 12]
