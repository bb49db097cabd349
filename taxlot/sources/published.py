"""Tables whose readers always see one complete state, while a new one is being written.

A write never touches earlier files. It puts its rows into folders of its own and then
publishes a manifest, which names the folders that make up the table. Readers follow
the newest manifest, so a stopped write changes nothing for them, and the next one
simply starts over. Folders that no manifest names any more stay until the table's
owner removes them. One table has one writer at a time.

With ``by`` a table has one folder per value, and a write replaces only the values it
brings::

    results=85001/write=3a.../part-*.parquet
    _manifests/00000007.json      {"results=85001": "write=3a...", ...}
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxlot.workspace import child_names, file_system

MANIFESTS = "_manifests"
WHOLE = "."


def folder_value(value: Column) -> Column:
    """The value as it names a folder: NULL and '' would share one, so '' becomes '_'.

    Values made of underscores only get one more, which keeps them apart.
    """
    return F.when(value.rlike(r"\A_*\z"), F.concat(value, F.lit("_"))).otherwise(value)


def manifest(spark: SparkSession, root: str) -> dict[str, str]:
    """The folders that make up the table now: its part of the table, and the write that holds it."""
    names = [n for n in child_names(spark, f"{root}/{MANIFESTS}") if n.endswith(".json")]
    if not names:
        return {}
    return json.loads("".join(r["value"] for r in spark.read.text(f"{root}/{MANIFESTS}/{names[-1]}", wholetext=True).collect()))


def _commit(spark: SparkSession, root: str, folders: dict[str, str]) -> None:
    """Publish a manifest in one step: it appears under its number only when it is complete."""
    names = [n for n in child_names(spark, f"{root}/{MANIFESTS}") if n.endswith(".json")]
    number = int(names[-1].partition(".")[0]) + 1 if names else 1
    fs, draft = file_system(spark, f"{root}/{MANIFESTS}/_{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(json.dumps(folders, sort_keys=True).encode())
    out.close()
    _, final = file_system(spark, f"{root}/{MANIFESTS}/{number:08d}.json")
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another writer has published {root}")


def publish(df: DataFrame, root: str, by: str | None = None, folder_col: str = "results") -> None:
    """Write ``df`` as the table's new state; with ``by``, only for the values that ``df`` holds.

    The files keep ``by`` itself exactly (leading zeros, blanks, NULL). Rows are
    rebalanced by folder before writing: adaptive execution keeps a folder's rows in
    few files but splits a value holding a large share of rows over several writer
    tasks and merges small ones.
    """
    spark, write = df.sparkSession, f"write={uuid.uuid4().hex[:12]}"
    if by is None:
        df.write.parquet(f"{root}/{write}")
        _commit(spark, root, {WHOLE: write})
        return
    rows = df.withColumn(folder_col, folder_value(F.col(by).cast("string"))).hint("rebalance", folder_col)
    rows.withColumn("write", F.lit(write.partition("=")[2])).write.mode("append").partitionBy(folder_col, "write").parquet(root)
    fs, pattern = file_system(spark, f"{root}/{folder_col}=*/{write}")
    written = {s.getPath().getParent().getName(): write for s in fs.globStatus(pattern) or []}
    _commit(spark, root, manifest(spark, root) | written)


def published(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """The table's current rows, or None before the first complete write.

    With ``schema`` the columns are declared, so no file is opened to infer them.
    """
    folders = manifest(spark, root)
    if not folders:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    # Folder names are patterns to Spark's reader unless their special characters are escaped.
    literal = lambda name: "".join(f"\\{c}" if c in "[]{}*?,\\" else c for c in name)
    return reader.parquet(*[f"{root}/{write}" if part == WHOLE else f"{root}/{literal(part)}/{write}" for part, write in sorted(folders.items())])
