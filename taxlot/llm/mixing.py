"""Mix sources to target weights by exact word budgets.

Every document gets a random key from a hash. Within its source, documents
are sorted by key; running sums of their sizes, computed by key range so that
no task holds a whole source, tell which documents fit the source's budget.
A budget larger than its source repeats whole epochs and then cuts the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxlot.llm.tables import put_back, set_apart
from taxlot.llm.text import words

KEY_RANGES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, max_epochs: float) -> DataFrame:
    """The word target of each source, from ``_source`` and ``_source_size``.

    Sources in code-point order (``_source`` sorts the NULL source last) take
    the weights in turn. Together they get ``share`` times all words. No
    source gets more than ``max_epochs`` times its own words; what it cannot
    take goes to the others by weight. Sorted by how early they fill up, the
    full sources come first, so one pass over running sums finds the common
    level that the others reach.
    """
    everything = Window.orderBy("_source")
    ranked = sizes.withColumn(
        "_weight", F.array(*[F.lit(float(w)) for w in weights])[F.pmod(F.row_number().over(everything) - 1, F.lit(len(weights)))]
    ).withColumn("_cap", F.col("_source_size") * F.lit(float(max_epochs)))
    by_fill = Window.orderBy(F.col("_cap") / F.col("_weight"), "_source")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("_source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / (
        F.sum("_weight").over(Window.partitionBy()) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    )
    # The level never falls while sources fill up, and stays put afterwards.
    levelled = ranked.withColumn("_level", level)
    filled = levelled.withColumn("_full", F.col("_cap") <= F.col("_level") * F.col("_weight"))
    final = F.min(F.when(~F.col("_full"), F.struct(F.col("_cap") / F.col("_weight"), "_source", "_level"))).over(
        Window.partitionBy()
    )
    return filled.select(
        "_source",
        "_source_size",
        F.when(final.isNull() | F.col("_full"), F.col("_cap"))
        .otherwise(final["_level"] * F.col("_weight"))
        .alias("_target"),
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[int] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Tell how many words the mix takes of each document.

    Adds ``_size`` (the text's words), ``_source_size``, ``_target`` (the
    source's word target) and ``_taken`` to all columns. The words taken of a
    source add up to its target, rounded down: the document on the cut gives
    only its first words. No document gives more than ``max_epochs`` times
    its size, rounded up. NULL sources are one source, NULL and blank texts have size 0
    and give nothing. Repeated rows are separate documents; equal ids and
    sizes tie, and either order gives the same rows. Reruns agree. Input columns
    with the names of added ones give way to them. An empty table gives an empty one.
    """
    given = docs
    docs, id_col, text_col, source_col = set_apart(docs, id_col, text_col, source_col)
    # The marks keep the NULL source apart from every text, and last.
    source = F.when(F.col(source_col).isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col(source_col)))
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(id_col).isNull())
    span = 2**64 // KEY_RANGES
    sized = docs.select(
        "*",
        F.size(words(text_col)).cast("long").alias("_size"),
        source.alias("_source"),
        key.alias("_key"),
        F.floor(key / F.lit(float(span))).cast("int").alias("_range"),
    )
    ranges = sized.groupBy("_source", "_range").agg(F.sum("_size").alias("_range_size"))
    before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("_before", F.coalesce(F.sum("_range_size").over(before), F.lit(0)))
    targets = source_targets(
        ranges.groupBy("_source").agg(F.sum("_range_size").alias("_source_size")), weights, share, max_epochs
    )
    within = Window.partitionBy("_source", "_range").orderBy("_key", id_col, "_size").rowsBetween(
        Window.unboundedPreceding, -1
    )
    placed = (
        sized.withColumn("_inside", F.coalesce(F.sum("_size").over(within), F.lit(0)))
        .join(starts.select("_source", "_range", "_before"), ["_source", "_range"])
        .join(targets, "_source")
    )
    budget = F.floor("_target")
    epochs = F.when(F.col("_source_size") > 0, F.floor(budget / F.col("_source_size"))).otherwise(F.lit(0))
    rest = budget - epochs * F.col("_source_size")
    cut = F.greatest(F.lit(0), F.least(F.col("_size"), rest - F.col("_before") - F.col("_inside")))
    taken = placed.select(
        *docs.columns,
        "_size",
        "_source_size",
        F.col("_target").cast("double").alias("_target"),
        (epochs * F.col("_size") + cut).cast("long").alias("_taken"),
    )
    return put_back(taken, given)
