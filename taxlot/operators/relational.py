"""Generic DataFrame operators built from Spark's own aggregates, joins and windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    *,
    earliest: bool = False,
    prefix: str = "",
) -> DataFrame:
    """One row per key with the values of its row that is last (or first) by ``order``.

    Written as ``max(struct(order..., values...))`` so Spark aggregates it
    partially on the map side: a key with millions of rows never gathers in
    one task, and only one small struct per key and partition is shuffled.
    """
    names = list(order) + [v for v in values if v not in order]
    picked = F.struct(*[F.col(n).alias(n) for n in names])
    agg = (F.min if earliest else F.max)(picked).alias("_picked")
    out = df.groupBy(*keys).agg(agg)
    return out.select(*keys, *[F.col(f"_picked.{v}").alias(prefix + v) for v in values])


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    *,
    rank_col: str = "rank",
    salt: Column | None = None,
    salt_buckets: int = 32,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their 1-based rank.

    A group may hold a large share of all rows, so the rows are first ranked
    within (group, salt) buckets and only the best ``k`` of each bucket go on
    to the final ranking. The best ``k`` of a group are always among the best
    ``k`` of its buckets, so the result is exact while no task ever sorts more
    than one bucket. ``order`` must be a total order (end with a unique column)
    for ranks to be deterministic.
    """
    if salt is None:
        salt = F.lit(0)
    bucketed = df.withColumn("_salt", F.pmod(F.xxhash64(salt), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*groups, "_salt").orderBy(*order)
    firsts = bucketed.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*groups).orderBy(*order)
    ranked = firsts.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
    return ranked.drop("_salt", "_r")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast of ``df`` only after checking it has at most ``max_rows`` rows.

    The check is one count action on an already small side (a lookup list).
    Beyond the limit the plan is left to Spark, which shuffles both sides.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def null_safe_anti_join(df: DataFrame, other: DataFrame, col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` (NULL included) does not occur in ``other[col]``."""
    o = other.select(F.col(col).alias("_other")).distinct()
    return df.join(o, df[col].eqNullSafe(o["_other"]), "left_anti")


def collapse_runs(df: DataFrame, key: str, order: Sequence[str], value: str, chunk: Column) -> DataFrame:
    """Each key's rows in order, with neighbours of equal ``value`` joined into one run.

    Returns ``key``, ``run`` (from 1), ``value``, the ``order`` columns of the run's
    first row, and ``rows``. ``chunk`` must never fall along the order, such as a day
    number. Runs are collapsed within chunks before chunks meet, so a key with a
    large share of all rows is sorted in pieces and only its changes come together.
    """
    first = F.struct(*order)

    def joined(rows: DataFrame, by: list[str]) -> DataFrame:
        in_order = Window.partitionBy(*by).orderBy("_first")
        starts = (F.row_number().over(in_order) == 1) | ~F.lag(value).over(in_order).eqNullSafe(F.col(value))
        numbered = rows.withColumn("_starts", starts.cast("int")).withColumn("run", F.sum("_starts").over(in_order).cast("int"))
        return numbered.groupBy(*by, "run").agg(F.min("_first").alias("_first"), F.min(value).alias(value), F.sum("rows").alias("rows"))

    rows = df.select(key, value, first.alias("_first"), chunk.alias("_chunk"), F.lit(1).cast("long").alias("rows"))
    return joined(joined(rows, [key, "_chunk"]), [key]).select(key, "run", value, "_first.*", "rows")


def hot_keys(rows: DataFrame, on: str, share: float = 0.01) -> list:
    """The keys, NULL included, that hold more than ``share`` of all rows; at most ``1 / share`` of them."""
    limit = max(1, rows.count() * share)
    return [r[on] for r in rows.groupBy(on).count().where(F.col("count") > limit).select(on).collect()]


def join_hot_keys(left: DataFrame, right: DataFrame, on: str, how: str, hot: list, pieces: int = 64) -> DataFrame:
    """An equi-join that splits the ``hot`` keys of the left side and treats all others as usual.

    A hot key's left rows are dealt over ``pieces`` tasks and its right rows copied to
    each. ``how`` is inner, left, left_semi or left_anti.
    """
    if not hot:
        return left.join(right, on, how)
    known = [k for k in hot if k is not None]
    is_hot = F.coalesce(F.col(on).isin(known), F.lit(True)) if known else F.col(on).isNull()
    # Rows are dealt by their place in the task, which a repeated task gives them again.
    piece = F.when(is_hot, F.monotonically_increasing_id() % pieces).otherwise(0).cast("int")
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(pieces - 1))).otherwise(F.array(F.lit(0)))
    joined = left.withColumn("_piece", piece).join(right.withColumn("_piece", F.explode(copies)), [on, "_piece"], how)
    return joined.drop("_piece")
