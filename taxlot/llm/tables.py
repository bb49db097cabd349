"""Written intermediate tables, size-checked joins and safe column names for the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlot.llm.text import row_keys
from taxlot.sources.files import materialize
from taxlot.workspace import file_system, fresh_folder

BROADCAST_BYTES = 32_000_000


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint folder and read back."""
    return materialize(df, fresh_folder(df.sparkSession, name))


def stored_bytes(df: DataFrame) -> int:
    """Size of all files in the folders that ``df`` reads, without running a job."""
    spark = df.sparkSession
    # Spark lists the files as encoded URIs.
    folders = {spark._jvm.java.net.URI(f.rsplit("/", 1)[0]) for f in df.inputFiles()}
    paths = {spark._jvm.org.apache.hadoop.fs.Path(uri).toString() for uri in folders}
    return sum(fs.getContentSummary(path).getLength() for fs, path in (file_system(spark, p) for p in paths))


def attach(docs: DataFrame, notes: DataFrame, on: list[str], how: str = "left", limit: int = BROADCAST_BYTES) -> DataFrame:
    """Join notes about few documents to the documents.

    ``notes`` is a written table or a part of one. Up to ``limit`` stored bytes
    it is broadcast, so texts stay where they are; beyond that both sides are
    shuffled on the keys.
    """
    return docs.join(F.broadcast(notes) if stored_bytes(notes) <= limit else notes, on, how)


def set_apart(docs: DataFrame, *used: str) -> tuple:
    """``docs`` with column names that no operator uses, and the new names of the ``used`` columns."""
    names = [f"in{i}" for i in range(len(docs.columns))]
    return docs.toDF(*names), *[names[docs.columns.index(c)] for c in used]


def put_back(result: DataFrame, docs: DataFrame) -> DataFrame:
    """``result`` with the column names of ``docs`` again, followed by the columns that were added.

    An added column takes the place of one that had its name before.
    """
    given = {f"in{i}": c for i, c in enumerate(docs.columns)}
    added = [c for c in result.columns if c not in given]
    hidden = {c.lower() for c in added}
    return result.select(*[F.col(k).alias(c) for k, c in given.items() if c.lower() not in hidden], *added)


def without(docs: DataFrame, found: DataFrame, name: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents whose row keys are not in ``found``, with all their columns."""
    rows, id_name, text_name = set_apart(docs, id_col, text_col)
    gone = written(found.select("_k1", "_k2").distinct(), name)
    left = attach(rows.select("*", *row_keys(id_name, text_name)), gone, ["_k1", "_k2"], "left_anti")
    return put_back(left.select(*rows.columns), docs)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of an input folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
