"""Group documents whose word shingles overlap by a Jaccard similarity threshold.

The join is exact and never forms all pairs of a group of copies:

1. Equal texts are one set from the start.
2. Two sets that are similar enough share many of their smallest hashes. Sets
   whose smallest hashes hardly occur elsewhere have no partner and drop out.
   The rest must also share, over all their hashes, as much as a partner needs.
3. What remains is ordered by rarity and joined by size. Small sets enumerate
   two-element subsets of their rarest hashes, and two of them meet if they
   share a subset. Large sets scan the inverted lists of their rarest hashes,
   which also hold the smaller sets in reach. The size that divides small from
   large is the one with the least estimated cost.
4. Each subset or list first compares its members with a few pivots. Only
   members of components that are still separate are then compared in pairs,
   and only where their places in the order leave enough hashes to share.

Every link is verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxlot.llm.shingles import shingle_sets, slices
from taxlot.llm.tables import attach, put_back, set_apart, written
from taxlot.llm.text import SPACES, or_empty
from taxlot.operators.graph import connected_components
from taxlot.workspace import fresh_folder

PIVOTS = 4
SLICE_BYTES = 250_000


def _needed(n: np.ndarray, percent: int) -> np.ndarray:
    """Hashes that a set of size n shares with any partner, at least."""
    return -(-n * percent // 100)


def _sketch(size: int, percent: int, whole: bool):
    """Each text's set size with all its hashes, or with its smallest ones.

    A partner shares at least ``needed`` hashes, hence at least ``1 + n // 8``
    of the first ``n - needed + 1 + n // 8`` in any common order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column("_text"), SLICE_BYTES):
                values, at = shingle_sets(data, offsets, size)
                n = np.diff(at)
                keep = n if whole else np.minimum(n, n - _needed(n, percent) + 1 + n // 8)
                ends = np.cumsum(keep)
                pick = np.arange(int(ends[-1])) + np.repeat(at[:-1] - (ends - keep), keep)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(values[pick].view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_node").slice(first, len(n)), pa.array(n.astype(np.int64)), lists], ["_node", "_n", "_hashes"]
                )

    return run


def _counts(sets: DataFrame) -> DataFrame:
    """The hashes ``_h`` found in more than one set, and in how many (``_df``)."""
    hashes = sets.select(F.explode("_hashes").alias("_h"))
    return hashes.groupBy("_h").agg(F.count("*").alias("_df")).where(F.col("_df") > 1)


def _shared(sets: DataFrame, counts: DataFrame) -> DataFrame:
    """How many of each set's hashes are in ``counts`` (``_found``), and which, rarest first (``_rare``)."""
    rare = F.array_sort(F.collect_list(F.struct(F.col("_df").alias("df"), F.col("_h").alias("h"))))
    entries = sets.select("_node", "_n", F.explode("_hashes").alias("_h"))
    return entries.join(counts, "_h").groupBy("_node", "_n").agg(F.count("*").alias("_found"), rare.alias("_rare"))


def needed(n: Column, percent: int) -> Column:
    """Hashes that a set of size n shares with any partner, at least."""
    return F.ceil(n * percent / 100).cast("long")


def size_boundary(sets: DataFrame) -> int:
    """The size from which sets count as large, a power of two.

    A set costs a row for each of its subsets or lists, and a comparison with every
    pivot it can meet there; a list's pivots are no more than its members. The costs
    are summed by binary size class, so only a few rows reach the driver.
    """
    q = F.col("_single")
    meets = F.transform(F.slice("_rare.df", 1, q.cast("int")), lambda df: 1 + F.least(df, F.lit(PIVOTS).cast("long")))
    costs = (
        sets.groupBy(F.floor(F.log2(F.col("_n").cast("double"))).cast("int").alias("c"))
        .agg(F.sum(q * (q + 1)).alias("subsets"), F.sum(F.aggregate(meets, F.lit(0).cast("long"), lambda a, x: a + x)).alias("scans"))
        .collect()
    )
    if not costs:
        return 2
    options = range(1, max(r["c"] for r in costs) + 3)
    return 2 ** min(options, key=lambda b: sum(r["subsets"] if r["c"] < b else r["scans"] for r in costs))


def _signatures(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """The subsets of small sets and the list entries of large sets and those in reach.

    ``_room`` is the most that the set can share with one whose first common
    hashes with it are these.
    """
    rare = F.transform("_rare", lambda x: x["h"])
    single = F.slice(rare, 1, F.col("_single").cast("int"))
    more = F.slice(rare, 1, (F.col("_single") + 1).cast("int"))
    entry = lambda sig, before: F.struct(sig.alias("s"), (F.col("_found") - before).alias("r"))
    pairs = F.flatten(
        F.transform(more, lambda a, i: F.transform(F.slice(more, i + 2, F.size(more)), lambda b, j: entry(F.xxhash64(a, b), i + j)))
    )
    nothing = F.array().cast("array<struct<s: bigint, r: bigint>>")
    lists = F.when((F.col("_n") * 100 >= boundary * percent) | (F.col("_n") == 1), F.transform(single, entry)).otherwise(nothing)
    subsets = F.when((F.col("_n") < boundary) & (F.col("_n") > 1), pairs).otherwise(nothing)
    found = sets.select("_node", "_n", F.explode(F.concat(lists, subsets)).alias("_e"))
    return found.select("_node", "_n", F.col("_e.s").alias("_sig"), F.col("_e.r").alias("_room"))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``_a``, ``_b`` whose full sets are similar enough."""
    side = lambda name: sets.select(F.col("_node").alias(f"_{name}"), F.col("_hashes").alias(f"_h{name}"))
    shared = F.size(F.array_intersect("_ha", "_hb"))
    return (
        pairs.distinct()
        .join(side("b"), "_b")
        .join(side("a"), "_a")
        .where(100 * shared >= percent * (F.size("_ha") + F.size("_hb") - shared))
        .select("_a", "_b")
    )


def _components(links: DataFrame) -> DataFrame:
    """``_node`` and the smallest node ``_comp`` reachable from it, for linked nodes."""
    ends = links.select(F.explode(F.array("_a", "_b")).alias("node"), F.col("_a").alias("key"))
    folder = fresh_folder(links.sparkSession, "similarity-components")
    return connected_components(ends.select("node"), ends, folder).select(
        F.col("node").alias("_node"), F.col("component").alias("_comp")
    )


def _in_reach(a: Column, b: Column, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def text_keys(text_col: str) -> list[Column]:
    """Two 64-bit hashes that stand for a text; NULL is empty."""
    return [F.xxhash64(or_empty(text_col)).alias("_t1"), F.xxhash64(F.lit("text"), or_empty(text_col)).alias("_t2")]


def group_similar(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 75,
) -> DataFrame:
    """Each document's set size and the smallest id reachable over similar documents.

    Two documents are linked when their shingles' intersection is at least
    ``percent`` of the union. Returns ``id_col``, ``n_shingles`` and
    ``component_id``. Texts without words have no shingles and are linked with
    nothing, equal ones included. ``id_col`` is an integer; rows with the same
    id are one document, and rows with a NULL id are linked with nothing and
    get a NULL component.
    """
    keys = text_keys(text_col)
    ids = written(docs.select(F.col(id_col).cast("long").alias("_id"), *keys), "text-keys")
    first = ids.where(F.col("_id").isNotNull()).groupBy("_t1", "_t2").agg(F.min("_id").alias("_node"), F.count("*").alias("_copies"))
    extra = ids.join(first.where(F.col("_copies") > 1), ["_t1", "_t2"]).where(F.col("_id") != F.col("_node"))
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("_node"), *keys, F.col(text_col).alias("_text"))
    extra = written(extra.select("_t1", "_t2", F.col("_id").alias("_node")).distinct(), "equal-texts")
    texts = attach(texts, extra, ["_t1", "_t2", "_node"], "left_anti")
    texts = texts.select("_node", "_text")
    schema = "_node long, _n long, _hashes array<long>"

    # Sets with enough of their smallest hashes in other sets.
    sketches = written(texts.mapInArrow(_sketch(shingle_words, percent, whole=False), schema), "set-sketches")
    shared = written(_counts(sketches), "shared-hashes")
    alive = written(
        _shared(sketches, shared).where(F.col("_found") >= 1 + F.floor(needed(F.col("_n"), percent) / 8)).select("_node"),
        "sets-in-question",
    )

    # Sets that share enough over all their hashes, rarest first.
    sets = written(attach(texts, alive, ["_node"], "left_semi").mapInArrow(_sketch(shingle_words, percent, whole=True), schema), "full-sets")
    need = needed(F.col("_n"), percent)
    ranked = written(
        _shared(sets, written(_counts(sets), "hash-counts"))
        .where(F.col("_found") >= need)
        # Hashes of no other set come first in the order and find nobody.
        .withColumn("_single", F.size("_rare") - need + 1)
        .withColumn("_rare", F.slice("_rare", 1, (F.col("_single") + 1).cast("int"))),
        "rare-hashes",
    )
    signatures = written(_signatures(ranked, size_boundary(ranked), percent), "set-signatures")

    # Members against pivots, then across the components that are left.
    # Every other pivot comes from the members with the fewest hashes of their own. In a
    # group of edited copies these are nearest to the text that all others derive from.
    own = F.floor(20 * (F.col("_n") - F.col("_room")) / F.col("_n"))
    order = lambda k: F.struct(
        (own if k % 2 else F.lit(0).cast("long")).alias("c"), F.xxhash64(F.lit(k), "_node").alias("o"), F.col("_node").alias("p"), F.col("_n").alias("n")
    )
    pivots = signatures.groupBy("_sig").agg(*[F.min(order(k)).alias(f"_p{k}") for k in range(PIVOTS)], F.count("*").alias("_m")).where("_m > 1")
    near = (
        signatures.join(pivots.select("_sig", F.array_distinct(F.array(*[F.struct(f"_p{k}.p", f"_p{k}.n") for k in range(PIVOTS)])).alias("_ps")), "_sig")
        .select("_node", "_n", F.explode("_ps").alias("_p"))
        .where((F.col("_p.p") != F.col("_node")) & _in_reach(F.col("_n"), F.col("_p.n"), percent))
        .select(F.least("_node", "_p.p").alias("_a"), F.greatest("_node", "_p.p").alias("_b"))
    )
    links = written(_links(near, sets, percent), "pivot-links")
    comp = _components(links)
    placed = signatures.join(comp, "_node", "left").withColumn("_comp", F.coalesce("_comp", "_node"))
    split = placed.groupBy("_sig").agg(F.min("_comp").alias("_lo"), F.max("_comp").alias("_hi")).where("_lo < _hi").select("_sig")
    left = written(placed.join(split, "_sig"), "open-signatures")
    other = left.select("_sig", *[F.col(c).alias(f"{c}2") for c in ("_node", "_n", "_comp", "_room")])
    enough = (100 + percent) * F.least("_room", "_room2") >= percent * (F.col("_n") + F.col("_n2"))
    across = left.join(other, "_sig").where((F.col("_comp") < F.col("_comp2")) & enough)
    across = across.select(F.least("_node", "_node2").alias("_a"), F.greatest("_node", "_node2").alias("_b"))
    joined = written(_links(across, sets, percent), "cross-links")
    comp = _components(links.unionByName(joined))

    # Every row gets its text's size and component.
    sizes = sketches.select("_node", "_n").groupBy("_node").agg(F.max("_n").alias("_n"))
    by_text = first.join(sizes, "_node").join(comp, "_node", "left")
    out = ids.join(by_text, ["_t1", "_t2"], "left")
    return out.select(
        F.col("_id").alias(id_col),
        F.coalesce("_n", F.lit(0)).alias("n_shingles"),
        F.when(F.col("_n") > 0, F.coalesce("_comp", "_node")).otherwise(F.col("_id")).alias("component_id"),
    ).withColumn("component_id", F.when(F.col(id_col).isNotNull(), F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each group of similar ones, that with the smallest id, with all its columns.

    Of repeated rows, and of equal texts without an id, one stays too. Rows
    with the same id and different texts are one document, which goes if any
    of its texts is a later copy. Texts without words are no copies and stay.
    """
    rows, id_name, text_name = set_apart(docs, id_col, text_col)
    later = group_similar(rows, id_name, text_name, **options).where(F.col(id_name) != F.col("component_id"))
    left = attach(rows, written(later.select(id_name).distinct(), "near-duplicates"), [id_name], "left_anti")
    keyed = left.select(*rows.columns, *text_keys(text_name))
    worded = keyed.where(F.btrim(text_name, F.lit(SPACES)) != "")
    repeated = written(worded.groupBy("_t1", "_t2").count().where("count > 1").select("_t1", "_t2"), "repeated-texts")
    if not repeated.isEmpty():
        one = attach(keyed, repeated, ["_t1", "_t2"], "left_semi").dropDuplicates(["_t1", "_t2"])
        keyed = attach(keyed, repeated, ["_t1", "_t2"], "left_anti").unionByName(one)
    return put_back(keyed.select(*rows.columns), docs)
