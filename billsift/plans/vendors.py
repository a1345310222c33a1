"""Vendor entity resolution by name similarity or shared purchase orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    struct,
)

from billsift.functions.money import Money, turnover_contribution
from billsift.functions.text import fold
from billsift.operators.components import connected_components, label_components
from billsift.operators.fields import typed
from billsift.operators.similarity import one_edit_edges, similar_pairs
from billsift.operators.skew import Lookup, tiled_join
from billsift.operators.staging import stage
from billsift.schema import PO_NUMBER, STATUS, TOTAL, VENDOR
from billsift.sources.tables import read_invoices


def cluster_vendor_names(invoices: DataFrame, min_length: int = 10) -> DataFrame:
    """Return each vendor name with its cluster's most frequent spelling and summary statistics.

    Names are linked if their normalized alphanumeric forms are equal, or if both forms have at
    least ``min_length`` characters and an edit distance of one. Clusters are connected components.
    """
    money = Money.of(invoices, TOTAL)
    names = stage(
        typed(invoices, VENDOR, STATUS, TOTAL)
        .where(col(VENDOR).isNotNull())
        .groupBy(VENDOR)
        .agg(
            count("*").alias("rows"),
            money.total(turnover_contribution()).alias("turnover"),
        )
        .withColumns({"text": fold(VENDOR), "name_id": monotonically_increasing_id()})
    )
    normalized_names = Lookup(_distinct_normalized_names(names), ["text"])
    components = connected_components(
        one_edit_edges(normalized_names.table.where(length("text") >= min_length))
    )
    nodes = normalized_names.join(names, "left").withColumn(
        "id", coalesce("id", "name_id")
    )
    members = label_components(nodes, "id", components, "cluster")
    cluster_stats = members.groupBy("cluster").agg(
        most_frequent_name().alias("canonical_name"),
        count("*").alias("cluster_names"),
        money.reported(money.sum("turnover")).alias("cluster_turnover"),
    )
    stats_lookup = Lookup(cluster_stats, ["cluster"], group_sizes="cluster_names")
    return stats_lookup.join(members.select(VENDOR, "cluster")).drop("cluster")


def most_frequent_name() -> Column:
    """Aggregate to the vendor name with the most ``rows``, breaking ties lexicographically."""
    return F.min(struct(-col("rows"), VENDOR))[VENDOR]


def find_similar_names(invoices: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find vendor name pairs whose trigram similarity after normalization meets ``threshold``."""
    names = stage(
        invoices.select(VENDOR)
        .distinct()
        .withColumns({"text": fold(VENDOR), "name_id": monotonically_increasing_id()})
        .where(length("text") >= 3)
    )
    normalized_names = stage(_distinct_normalized_names(names))
    pairs = similar_pairs(normalized_names, threshold).union(
        normalized_names.select("text", "text", lit(1.0))
    )
    for side in ("a", "b"):
        name_variants = names.select("text", VENDOR).toDF(f"text_{side}", side)
        pairs = tiled_join(stage(pairs), name_variants, f"text_{side}")
    is_unique_pair = (col("text_a") != col("text_b")) | (col("a") < col("b"))
    return pairs.where(is_unique_pair).select(
        least("a", "b").alias("name_a"),
        greatest("a", "b").alias("name_b"),
        "similarity",
    )


def find_po_networks(invoices: DataFrame) -> DataFrame:
    """Group vendors into connected components linked by shared purchase orders.

    Each vendor on an order links only to the lexicographically first one, so a blanket order adds
    one edge per vendor rather than one per pair.
    """
    vendor_orders = stage(
        invoices.select(VENDOR, PO_NUMBER).where(col(VENDOR).isNotNull()).distinct()
    )
    orders = stage(
        vendor_orders.dropna()
        .groupBy(PO_NUMBER)
        .agg(F.min(VENDOR).alias("first"), count("*").alias("vendors"))
    )
    shared_orders = Lookup(
        orders.where(col("vendors") > 1),
        [PO_NUMBER],
        stored=True,
        group_sizes="vendors",
    )
    components = connected_components(
        shared_orders.join(vendor_orders.dropna()).select(VENDOR, "first")
    )

    # Attribute each order to its first vendor to avoid double-counting.
    vendors = stage(
        vendor_orders.select(VENDOR, lit(0).alias("orders"))
        .union(orders.select("first", lit(1)))
        .groupBy(VENDOR)
        .agg(F.sum("orders").alias("orders"))
    )
    members = label_components(vendors, VENDOR, components, "network_name")
    network_stats = members.groupBy("network_name").agg(
        count("*").alias("network_vendors"), F.sum("orders").alias("network_orders")
    )
    stats_lookup = Lookup(
        network_stats, ["network_name"], group_sizes="network_vendors"
    )
    return stats_lookup.join(members.drop("orders"))


def _distinct_normalized_names(names: DataFrame) -> DataFrame:
    return (
        names.where(col("text") != "").groupBy("text").agg(F.min("name_id").alias("id"))
    )


def vendor_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendor name variants, using the most frequent spelling as the canonical name.

    All other analyses match names exactly, so case, punctuation and typos split a vendor. Returns
    one row per variant, with its cluster's canonical name, size and combined turnover.
    """
    return cluster_vendor_names(read_invoices(spark, data_dir))


def similar_vendor_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Fuzzy-match vendor names to find possible duplicates for manual review.

    Matching is looser than in ``vendor_name_clusters``, and no names are merged. Every pair meets
    the trigram similarity ``threshold``, but a few borderline pairs may be missed.
    """
    return find_similar_names(read_invoices(spark, data_dir), threshold)


def vendor_po_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify affiliated vendors and aliases through shared purchase orders.

    Returns one row per vendor, with its network's first vendor name, vendor count and order count.
    """
    return find_po_networks(read_invoices(spark, data_dir))
