"""Readers and writers: Parquet between stages, text for the ledger, CSV for export.

Text read from CSV keeps every value as delivered: no type inference, no
trimming, and an empty string stays distinct from NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from taxlot.sources.published import publish, published
from taxlot.workspace import child_names, file_system

# Unquoted empty CSV fields mean NULL; quoted empty fields ("") mean ''. The
# reader maps unquoted empties to this marker and then to NULL.
_CSV_NULL_MARK = "\u0000"

_CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}

_CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _CSV_NULL_MARK,
    "emptyValue": "",
    "mode": "FAILFAST",
}


def scan_csv(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read headered CSV with every column as text, exactly as stored.

    With ``columns`` the file's header must name them in order; otherwise
    the header decides the names. A file is read in parallel pieces if every
    line is a whole record; one with line breaks inside values is read by one task.
    """
    reader = spark.read.options(**_CSV_READ_OPTIONS)
    if not _has_line_breaks_in_values(spark, path):
        reader = reader.options(multiLine="false", lineSep="\n")
    if columns is not None:
        reader = reader.schema(StructType([StructField(c, StringType()) for c in columns]))
    return reader.csv(path)


def _has_line_breaks_in_values(spark: SparkSession, path: str) -> bool:
    """Whether some line of CSV files may be no whole record: a quoted value is open at its end, or it holds '\\r' or only blanks."""
    line = F.col("value")
    open_quote = (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1
    return not spark.read.text(path, lineSep="\n").where(open_quote | line.rlike(r"\r|\A[\x00-\x20]+\z")).isEmpty()


def scan_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV as delivered, every column as text, tolerating odd lines.

    Short lines are filled up with NULL and long ones cut, so totals and junk
    lines reach the filters that drop them. A record is one line, so large
    files are read in parallel.
    """
    return spark.read.options(**_CSV_READ_OPTIONS | {"mode": "PERMISSIVE", "multiLine": "false"}).csv(path)


def sink_csv(df: DataFrame, path: str, *, single_file: bool = True) -> None:
    """Write headered CSV that reads back without loss, replacing ``path``.

    Values are first cast to text by Spark (decimals in plain notation with
    their scale, doubles in a form that parses back to the same double).
    ``single_file`` writes one data file. Its rows are encoded in parallel, so
    the one task that writes it only puts finished lines in a row.
    """
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    if not single_file:
        text.write.mode("overwrite").options(**_CSV_WRITE_OPTIONS).csv(path)
    elif df.isEmpty():
        text.coalesce(1).write.mode("overwrite").options(**_CSV_WRITE_OPTIONS).csv(path)
    else:
        header = F.to_csv(F.struct(*[F.lit(c).alias(c) for c in df.columns]), _CSV_WRITE_OPTIONS)
        lines = text.select(F.to_csv(F.struct(*text.columns), _CSV_WRITE_OPTIONS).alias("line")).repartition(1)
        first = F.monotonically_increasing_id() == 0
        whole = lines.select(F.when(first, F.concat(header, F.lit("\n"), "line")).otherwise(F.col("line")).alias("value"))
        whole.write.mode("overwrite").text(path)
        fs, folder = file_system(df.sparkSession, path)
        for name in child_names(df.sparkSession, path):
            if name.startswith("part-"):
                fs.rename(folder.suffix(f"/{name}"), folder.suffix(f"/{name.replace('.txt', '.csv')}"))


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table."""
    return spark.read.parquet(path)


def sink_parquet(df: DataFrame, path: str) -> None:
    """Write a Parquet table in parallel, replacing ``path``."""
    df.write.mode("overwrite").parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back.

    Cuts the lineage: later jobs read the written files instead of
    recomputing (or re-fetching) the plan, also after an executor is lost.
    """
    sink_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def sink_partitions(df: DataFrame, root: str, by: str) -> None:
    """Write one folder per value of ``by`` under ``root``, replacing only those values.

    NULL and '' have folders of their own. Readers see the old rows until all new ones are written.
    """
    publish(df, root, by)


def scan_partitioned(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read the current folders under ``root`` as one table with the declared columns."""
    rows = published(spark, root, schema)
    return spark.createDataFrame([], schema) if rows is None else rows


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as one ``value`` row per line."""
    return spark.read.text(path)
