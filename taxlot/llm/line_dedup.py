"""Remove lines that many documents share, such as menus and footers.

Lines are normalised and hashed, the distinct documents of each hash are
counted, and the remaining lines of each document are put together again by
position. Only hashes and positions are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxlot.llm.tables import attach, put_back, set_apart, written
from taxlot.llm.text import SPACES, lower_ascii, or_empty, row_keys


def line_key(line: Column) -> Column:
    """A line without outer white space and with A-Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(SPACES)))


def drop_common_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_documents: int = 10,
    min_chars: int = 1,
) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_documents`` documents.

    Keys shorter than ``min_chars`` are never dropped. All columns are kept;
    ``text_col`` holds the remaining lines joined by newlines, and ``_lines``
    and ``_dropped`` count the lines before and the lines dropped. A NULL or
    empty text is one empty line and becomes an empty text. Rows equal in id
    and text count as one document. An empty table gives an empty table. Input
    columns named ``_lines`` or ``_dropped`` give way to the counts.
    """
    given = docs
    docs, id_col, text_col = set_apart(docs, id_col, text_col)
    keyed = docs.select("*", *row_keys(id_col, text_col))
    split = F.split(or_empty(text_col), "\n", -1)
    lines = keyed.select("_k1", "_k2", F.posexplode(split).alias("_pos", "_line")).select(
        "_k1", "_k2", "_pos", line_key(F.col("_line")).alias("_key")
    )
    hashed = lines.where(F.char_length("_key") >= min_chars).select(
        "_k1", "_k2", "_pos", F.xxhash64("_key").alias("_h1"), F.xxhash64(F.lit("line"), "_key").alias("_h2")
    )
    common = (
        hashed.groupBy("_h1", "_h2")
        .agg(F.count_distinct("_k1", "_k2").alias("_n"))
        .where(F.col("_n") >= min_documents)
        .select("_h1", "_h2")
    )
    common = written(common, "common-lines")
    dropped = attach(hashed, common, ["_h1", "_h2"], "inner").groupBy("_k1", "_k2").agg(
        F.collect_set("_pos").alias("_gone")
    )
    dropped = written(dropped, "dropped-lines")
    joined = attach(keyed, dropped, ["_k1", "_k2"])
    # array_except is hash-based and keeps the order of the positions.
    rest = F.transform(
        F.array(split),
        lambda all_lines: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("_gone")),
            lambda i: F.get(all_lines, i),
        ),
    )[0]
    kept = joined.select(
        *[c for c in docs.columns if c != text_col],
        F.when(F.col("_gone").isNull(), or_empty(text_col)).otherwise(F.array_join(rest, "\n")).alias(text_col),
        F.size(split).cast("long").alias("_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("_dropped"),
    )
    return put_back(kept, given)
