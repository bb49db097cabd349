"""Keyed upserts into a Parquet table that only ever grows.

Every upsert writes its rows as a version of their own
(``version=<number>`` folders); readers take each key's newest version. An
upsert therefore costs as much as its changes, and a crash can only leave an
uncommitted version behind, which readers ignore and a replay replaces.
After ``COMPACT_EVERY`` versions all newest rows are written as one base version,
which later readers start from, so a read stays cheap however long a stream runs;
older folders stay until their owner removes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlot.workspace import child_names, committed

VERSION = "_version"
COMPACT_EVERY = 20


def _versions(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """Committed versions to read, oldest first: the newest base and what came after it."""
    found = []
    for name in child_names(spark, table):
        kind, _, number = name.partition("=")
        if kind in ("base", "version") and committed(spark, f"{table}/{name}"):
            found.append((int(number), kind, f"{table}/{name}"))
    base = max((n for n, kind, _ in found if kind == "base"), default=None)
    return sorted((n, path) for n, kind, path in found if base is None or (n, kind) == (base, "base") or n > base)


def read_newest(spark: SparkSession, table: str, key: str | Sequence[str]) -> DataFrame | None:
    """The newest row of every key, or None before the first committed upsert."""
    keys = [key] if isinstance(key, str) else list(key)
    paths = [path for _, path in _versions(spark, table)]
    if not paths:
        return None
    # One scan reads all versions; the folder tells which one a row belongs to.
    number = F.regexp_extract("_metadata.file_path", r"=([0-9]+)/[^/]*$", 1).cast("long")
    rows = spark.read.parquet(*paths).withColumn(VERSION, number)
    values = [c for c in rows.columns if c not in (*keys, VERSION)]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), VERSION).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*[c for c in rows.columns if c != VERSION])


def changed_rows(spark: SparkSession, rows: DataFrame, table: str, key: str | Sequence[str]) -> DataFrame:
    """The rows that ``table`` does not hold just so already."""
    stored = read_newest(spark, table, key)
    if stored is None:
        return rows
    known = stored.select(F.struct(*rows.columns).alias("_stored"))
    return rows.join(known, F.struct(*rows.columns).eqNullSafe(F.col("_stored")), "left_anti")


def upsert_by_key(
    spark: SparkSession,
    changes: DataFrame,
    table: str,
    key: str | Sequence[str],
    version: int | None = None,
) -> DataFrame:
    """Insert or replace the rows of ``changes`` by ``key`` in ``table``; return the newest rows.

    ``changes`` holds at most one row per key. A stream passes its batch number
    as ``version``, so a replayed batch replaces only what it wrote before.
    """
    if version is None:
        version = max((n for n, _ in _versions(spark, table)), default=-1) + 1
    changes.write.mode("overwrite").parquet(f"{table}/version={version}")
    if len(_versions(spark, table)) > COMPACT_EVERY:
        compact(spark, table, key)
    return read_newest(spark, table, key)


def compact(spark: SparkSession, table: str, key: str | Sequence[str]) -> None:
    """Write the newest rows as a base version that replaces all earlier ones for readers."""
    versions = _versions(spark, table)
    if len(versions) > 1:
        read_newest(spark, table, key).write.mode("overwrite").parquet(f"{table}/base={versions[-1][0]}")
