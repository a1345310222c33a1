"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from billsift.operators.skew import Lookup
from billsift.operators.staging import stage_and_measure

# Maximum number of edges a task buffers in memory during contraction.
MERGE_LINKS = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted; see ``label_components``.

    Edges are directed from the larger node to the smaller. Two steps alternate until each node has
    a single edge to its root: tasks contract their local edges into stars, then each edge is
    redirected to its target's smallest parent. These are the small-star and large-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
    grows, and long paths shrink geometrically.
    """
    src, dst = edges_df.columns
    edges_df = edges_df.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    ).where(col("node") != col("root"))
    while True:
        # Also contract before the shuffle, so a node with many parents has only one per task.
        stars_df, metrics = stage_and_measure(
            _contract_partitions(_contract_partitions(edges_df).repartition("node"))
        )
        min_parents_df = (
            stars_df.groupBy("node").agg(F.min("root")).toDF("root", "beyond")
        )
        parent_lookup = Lookup(min_parents_df, ["root"])
        joined_df = parent_lookup.join(stars_df, "left")
        all_single_parent = parent_lookup.row_count == metrics["rows"]
        if all_single_parent and not joined_df.where(col("beyond").isNotNull()).count():
            return stars_df
        edges_df = joined_df.select("node", coalesce("beyond", "root").alias("root"))


def label_components(
    rows: DataFrame, node_col: str, roots_df: DataFrame, label: str
) -> DataFrame:
    """Label each row with its node's root, using the output of ``connected_components``."""
    labelled_df = Lookup(roots_df.toDF(node_col, label), [node_col], stored=True).join(
        rows, "left"
    )
    return labelled_df.withColumn(label, coalesce(label, node_col))


def _contract_partitions(edges_df: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars, in chunks of ``MERGE_LINKS`` sorted by node.

    Sorting keeps a node's edges together; otherwise its parents would never be merged. It also
    makes the output deterministic across task retries.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= MERGE_LINKS:
                chunk = pa.Table.from_batches(buffer)
                last_node_start = pc.index(chunk["node"], chunk["node"][-1]).as_py()
                split_at = last_node_start or buffered_rows
                yield _build_star_edges(chunk.slice(0, split_at))
                buffer = chunk.slice(split_at).to_batches()
                buffered_rows = buffered_rows - split_at
        if buffered_rows:
            yield _build_star_edges(pa.Table.from_batches(buffer))

    return edges_df.sortWithinPartitions("node", "root").mapInArrow(
        contract, edges_df.schema
    )


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Connect each node directly to the smallest node of its component within ``edges``."""
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
    ).sort()
    src, dst = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    parent = np.arange(len(nodes))
    while ((src_root := parent[src]) != (dst_root := parent[dst])).any():
        np.minimum.at(
            parent, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    leaves = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(leaves), nodes.take(parent[leaves])], schema=edges.schema
    )
