"""Ownership clusters: parcels linked by shared owner names or mailing addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlot.functions.text import normalize_name, trimmed
from taxlot.operators.graph import connected_components


def ownership_links(clean: DataFrame) -> DataFrame:
    """(node = parcel_no, key) links: one per normalised owner and one per owner address."""
    rows = clean.where(F.col("parcel_no").isNotNull())
    owner = normalize_name("owners_name")
    address = F.concat(normalize_name("owners_address_1st_line"), F.lit("|"), trimmed("owners_zip_code"))
    by_owner = rows.select(F.col("parcel_no").alias("node"), F.concat(F.lit("owner:"), owner).alias("key"))
    by_address = rows.select(F.col("parcel_no").alias("node"), F.concat(F.lit("address:"), address).alias("key"))
    return by_owner.unionByName(by_address).where(F.col("key").isNotNull())


def owner_clusters(clean: DataFrame, folder: str) -> DataFrame:
    """Per parcel: its cluster (smallest parcel_no in it, code-point order) and the cluster's size."""
    nodes = clean.where(F.col("parcel_no").isNotNull()).select(F.col("parcel_no").alias("node")).distinct()
    labels = connected_components(nodes, ownership_links(clean), folder)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes.hint("merge"), "component").select(
        F.col("node").alias("parcel_no"), F.col("component").alias("cluster_id"), "cluster_size"
    )
