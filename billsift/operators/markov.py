"""Absorption probabilities for one small Markov chain per key."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, inline_outer, struct


def absorption_probabilities(
    transitions_df: DataFrame,
    keys: Sequence[str],
    source: str,
    target: str,
    outcomes: Mapping[str, str],
) -> DataFrame:
    """Return the outgoing transition ``count`` and absorption probabilities per key and source.

    ``transitions_df`` has one ``count`` per key, source state and target state. ``outcomes`` maps
    output column names to absorbing states. The data collected per key is bounded by the number of
    states, not by the number of observed transitions.
    """
    absorbing_states = list(outcomes.values())

    @arrow_udf("array<struct<state: string, count: long, chances: array<double>>>")
    def solve(chains: pa.Array) -> pa.Array:
        return _solve_chains(chains, absorbing_states)

    transition = struct(
        F.col(source).alias("source"), F.col(target).alias("target"), "count"
    )
    return (
        transitions_df.where(~F.col(source).isin(absorbing_states))
        .groupBy(*keys)
        .agg(collect_list(transition).alias("chain"))
        .select(*keys, inline_outer(solve("chain")))
        .select(
            *keys,
            F.col("state").alias(source),
            "count",
            *(
                F.col("chances")[index].alias(name)
                for index, name in enumerate(outcomes)
            ),
        )
    )


def _solve_chains(chains: pa.Array, absorbing_states: list[str]) -> pa.Array:
    """Index each chain's source states and solve chains of equal size as one batch."""
    sources, targets, counts = chains.flatten().flatten()
    chain_ids = pc.list_parent_indices(chains).to_numpy()
    names = sources.unique()

    def encode(states: pa.Array, vocabulary: pa.Array) -> np.ndarray:
        return pc.index_in(states, vocabulary).fill_null(len(vocabulary)).to_numpy()

    source_keys, target_keys = (
        chain_ids << 32 | encode(arr, names) for arr in (sources, targets)
    )
    state_keys, source_idx = np.unique(source_keys, return_inverse=True)
    chain_offsets = np.searchsorted(state_keys, np.arange(len(chains) + 1) << 32)
    sizes = np.diff(chain_offsets)
    # Matrix columns are the source states, then the absorbing states, then a catch-all sink.
    row = source_idx - chain_offsets[chain_ids]
    col = np.where(
        np.isin(target_keys, state_keys),
        np.searchsorted(state_keys, target_keys) - chain_offsets[chain_ids],
        sizes[chain_ids] + encode(targets, pa.array(absorbing_states)),
    )
    counts = counts.to_numpy()
    probs = np.zeros((len(state_keys), len(absorbing_states)))
    for size in np.unique(sizes):
        batch = np.flatnonzero(sizes == size)
        mask = sizes[chain_ids] == size
        matrices = np.zeros((len(batch), size, size + len(absorbing_states) + 1))
        np.add.at(
            matrices,
            (np.searchsorted(batch, chain_ids[mask]), row[mask], col[mask]),
            counts[mask],
        )
        probs[chain_offsets[batch, None] + np.arange(size)] = _solve_absorption(
            matrices
        )

    prob_offsets = np.arange(len(state_keys) + 1) * len(absorbing_states)
    fields = [
        names.take(state_keys & 0xFFFFFFFF),
        np.bincount(source_idx, counts).astype(np.int64),
        pa.ListArray.from_arrays(prob_offsets, probs.ravel()),
    ]
    results = pa.StructArray.from_arrays(fields, ["state", "count", "chances"])
    return pa.ListArray.from_arrays(chain_offsets, results)


def _solve_absorption(transition_counts: np.ndarray) -> np.ndarray:
    """Solve ``probs = transient @ probs + absorbing`` for a batch of transition count matrices."""
    size = transition_counts.shape[1]
    transition_probs = transition_counts / transition_counts.sum(axis=2, keepdims=True)
    transient = transition_probs[..., :size]
    absorbing = transition_probs[..., size:-1]

    reachable = absorbing > 0
    for _ in range(size - 1):
        reachable |= (transient > 0) @ reachable
    # Drop transitions from states that cannot reach an absorbing state, so the solution is unique.
    transient = transient * reachable.any(axis=2, keepdims=True)
    probs = np.where(
        reachable, np.linalg.solve(np.eye(size) - transient, absorbing), 0.0
    )
    return probs / np.maximum(probs.sum(axis=2, keepdims=True), 1.0)
