"""Generate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts all MinHash signatures, rotated by a different offset. Documents that share a prefix
are adjacent in that order and form a region. Region depth adapts to density: it is the length of the
shortest prefix that keeps the region within the size limit.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    explode,
    lit,
    pmod,
    substring,
    xxhash64,
)

from billsift.llm.blocks import to_raw_bytes
from billsift.llm.shingles import VALUE_BYTES
from billsift.operators.skew import Lookup
from billsift.operators.staging import stage

# Accepted false negative rate: the probability that similar sets have too few matching hashes.
_MISS_PROBABILITY = 1e-6


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest parameters. The defaults miss about 1 in 200,000 pairs at similarity 0.75."""

    trees: int = 32
    min_depth: int = 4
    """Length of the shortest prefix, which keys a root bucket. Trees use disjoint hashes for it."""
    region_size: int = 6
    """Maximum number of documents compared pairwise. Larger root buckets count as oversized."""
    slice_size: int = 256
    """Larger root buckets are salted into slices for sorting, with a different salt per tree."""

    @property
    def hashes(self) -> int:
        """Number of hashes in a signature."""
        return self.trees * self.min_depth


def find_shared_roots(signatures: DataFrame, config: ForestConfig) -> DataFrame:
    """Return ``node``, ``tree``, ``root`` and bucket ``size`` for root buckets with multiple nodes."""
    prefix_bytes = config.min_depth * VALUE_BYTES
    prefix = substring("signature", col("tree") * prefix_bytes + 1, prefix_bytes)
    entries = signatures.withColumn(
        "tree", explode(lit(list(range(config.trees))))
    ).select("node", "tree", xxhash64("tree", prefix).alias("root"))
    bucket_sizes = (
        entries.groupBy("root").agg(count("*").alias("size")).where(col("size") > 1)
    )
    return stage(Lookup(bucket_sizes, ["root"], group_sizes="size").join(entries))


def find_candidate_pairs(
    bucket_members: DataFrame,
    signatures: DataFrame,
    config: ForestConfig,
    threshold: float,
) -> DataFrame:
    """Return node pairs (``left`` < ``right``) that may meet the similarity threshold.

    ``agreement`` counts matching signature hashes, and ``crowded`` marks pairs found only in
    oversized buckets. Each node gets at most ``region_size + 1`` candidates per tree.
    """
    min_agreement = _min_agreement(config.hashes, threshold)

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _rebatch_by_slice(batches):
            yield from _pair_neighbours(entries, config, min_agreement)

    start = col("tree") * config.min_depth * VALUE_BYTES + 1
    salt = pmod(xxhash64("node", "tree"), ceil(col("size") / config.slice_size))
    rotated_signature = substring(
        concat("signature", "signature"), start, config.hashes * VALUE_BYTES
    )
    return (
        bucket_members.join(signatures, "node")
        .select(
            xxhash64("root", salt).alias("slice"),
            rotated_signature.alias("label"),
            "node",
            (col("size") > config.region_size).alias("crowded"),
        )
        .repartition("slice")
        .sortWithinPartitions("slice", "label", "node")
        .mapInArrow(
            generate_pairs, "left long, right long, agreement long, crowded boolean"
        )
        .groupBy("left", "right")
        .agg(F.max("agreement").alias("agreement"), F.min("crowded").alias("crowded"))
    )


def assign_adaptive_regions(
    prefix_lengths: np.ndarray, min_depth: int, region_size: int
) -> np.ndarray:
    """Assign region ids to sorted labels, given the common prefix length of each adjacent pair.

    Oversized regions are repeatedly split where their labels first differ, until all fit the limit.
    """
    splits = prefix_lengths < min_depth
    max_depth = prefix_lengths.max(initial=0)
    while True:
        regions = np.concatenate([[0], np.cumsum(splits)])
        can_split = ~splits & (np.bincount(regions)[regions[1:]] > region_size)
        depth = prefix_lengths.min(initial=max_depth + 1, where=can_split)
        if depth > max_depth:
            return regions
        splits |= can_split & (prefix_lengths == depth)


def _pair_neighbours(
    entries: pa.RecordBatch, config: ForestConfig, min_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Pair each entry with the rest of its region, and with the next entry of its slice."""
    labels = np.frombuffer(to_raw_bytes(entries["label"])[0], f"u{VALUE_BYTES}")
    labels = labels.reshape(-1, config.hashes)
    nodes = entries["node"].to_numpy()
    same_slice = np.diff(entries["slice"].to_numpy()) == 0
    prefix_lengths = np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(
        axis=1
    )
    regions = assign_adaptive_regions(
        prefix_lengths * same_slice, config.min_depth, config.region_size
    )
    for distance in range(1, max(config.region_size, 2)):
        is_candidate = (
            same_slice if distance == 1 else regions[distance:] == regions[:-distance]
        )
        rows = np.flatnonzero(is_candidate)
        agreement = (labels[rows] == labels[rows + distance]).sum(axis=1)
        pairs = {
            "left": np.minimum(nodes[rows], nodes[rows + distance]),
            "right": np.maximum(nodes[rows], nodes[rows + distance]),
            "agreement": agreement,
            "crowded": entries["crowded"].take(rows),
        }
        yield pa.record_batch(pairs).filter(agreement >= min_agreement)


def _min_agreement(num_hashes: int, threshold: float) -> int:
    cdf = 0.0
    for num_matches in range(num_hashes):
        combinations = math.comb(num_hashes, num_matches)
        cdf += (
            combinations
            * threshold**num_matches
            * (1 - threshold) ** (num_hashes - num_matches)
        )
        if cdf > _MISS_PROBABILITY:
            return num_matches
    return num_hashes


def _rebatch_by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no slice is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        slices = batch["slice"].to_numpy()
        last_start = np.searchsorted(slices, slices[-1])
        if last_start:
            yield batch.slice(0, last_start)
        pending = [batch.slice(last_start)]
    yield from pending
