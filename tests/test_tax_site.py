"""Lookups on the tax site: requests in flight, retries, restarts, refreshes and saved tables."""

from __future__ import annotations

import tempfile
import threading
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F


def _folder():
    return tempfile.mkdtemp(prefix="taxlot-site-", dir="/tmp")


def test_history_keeps_returning_amounts_apart(spark):
    from taxlot.plans.fetch_log import amount_history

    log = [(1, "a", "01 09:00", 5), (2, "a", "01 10:00", None), (3, "a", "03 10:00", 5), (5, "a", "03 11:00", 6), (4, "a", "03 11:00", 5), (6, "a", "09 00:00", 5), (7, "b", "02 00:00", None), (8, "c", "02 00:00", 1)]
    rows = spark.createDataFrame([(i, p, f"2024-03-{t}:00", a) for i, p, t, a in log], "fetch_id long, parcel_no string, t string, amount int")
    found = amount_history(rows.select("fetch_id", "parcel_no", F.to_timestamp("t").alias("fetched_at"), F.col("amount").cast("decimal(18,2)")))
    short = lambda t: t and f"{t:%d %H:%M}"
    assert sorted((r.parcel_no, r.version, int(r.amount), short(r.valid_from), short(r.valid_to), r.responses) for r in found.collect()) == [
        ("a", 1, 5, "01 09:00", "03 11:00", 3), ("a", 2, 6, "03 11:00", "09 00:00", 1), ("a", 3, 5, "09 00:00", None, 1), ("c", 1, 1, "02 00:00", None, 1),
    ]
