"""Connected components of a bipartite graph of nodes and link keys, on Spark.

Two nodes are linked when they share a key (an owner name, an address).
Instead of emitting every pair of nodes that share a key, which grows with
the square of a key's size, the graph keeps one edge per (node, key) and
propagates the smallest node id through keys until no label changes, with
pointer jumping (a node takes its label's label). Each round is a few
partially aggregated group-bys and joins, and its labels are written out
before the next round, so lineage stays one round long. The joins are sort-merge
joins: broadcasts of the labels would pass through Spark's driver in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlot.sources.files import materialize


def connected_components(nodes: DataFrame, edges: DataFrame, folder: str) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a ``node`` column (distinct ids); ``edges`` has ``node``
    and ``key``. Returns ``node`` and ``component``. Nodes without edges
    are their own component. Keys of a single node link nothing and are left out.
    """
    pairs = edges.select("node", "key").distinct()
    linking = pairs.groupBy("key").count().where(F.col("count") > 1).select("key")
    e = materialize(pairs.join(linking.hint("merge"), "key").select("node", "key"), f"{folder}/edges")
    labels = materialize(nodes.select("node", F.col("node").alias("component")).distinct(), f"{folder}/round=0")
    k = 0
    while True:
        k += 1
        key_min = e.join(labels.hint("merge"), "node").groupBy("key").agg(F.min("component").alias("key_component"))
        offered = e.join(key_min.hint("merge"), "key").groupBy("node").agg(F.min("key_component").alias("offer"))
        joined = labels.join(offered.hint("merge"), "node", "left")
        proposed = F.least(F.col("component"), F.coalesce(F.col("offer"), F.col("component")))
        moved = joined.select("node", F.col("component").alias("_before"), proposed.alias("component"))
        # Pointer jumping: a node's label is itself a node of the same
        # component, whose own label may already be smaller; take it, so long
        # chains converge in about log(length) rounds instead of length.
        hop = labels.select(F.col("node").alias("component"), F.col("component").alias("_hop"))
        jumped = moved.join(hop.hint("merge"), "component", "left").select(
            "node",
            F.least(F.col("component"), F.coalesce(F.col("_hop"), F.col("component"))).alias("component"),
            "_before",
        )
        updated = jumped.select("node", "component", (F.col("component") < F.col("_before")).alias("_changed"))
        step = materialize(updated, f"{folder}/round={k}")
        labels = step.select("node", "component")
        if step.where(F.col("_changed")).limit(1).count() == 0:
            break
    return labels
