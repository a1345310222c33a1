"""One shard of a trigram model, stored as a trie of Elias-Fano sequences.

A trigram (first, middle, last) is stored under the path middle, last, first, so one traversal visits
the unigram, bigram and trigram needed to predict ``last``. The layout of the levels follows Pibiri
and Venturini, "Handling Massive N-Gram Datasets Efficiently" (2019).
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from billsift.llm.blocks import lengths_to_offsets
from billsift.llm.elias_fano import EliasFano, LogQuantisedArray

# Word id that marks the start and end of a text.
BOUNDARY_ID = 0
# Ids at or above this value are hashes of rare words; smaller ids are ranks of frequent words.
HASHED_ID_FLAG = 1 << 62

_NOT_FOUND = -1


class LocalIds:
    """Maps word ids to shard-local 32-bit ids, numbering hashed ids after the frequency ranks."""

    def __init__(self, ranks: int, hashes: np.ndarray):
        self.ranks, self.hashes = ranks, hashes

    @classmethod
    def of(cls, ids: np.ndarray) -> "LocalIds":
        """Build a mapping that covers all the given ids."""
        is_hash = ids >= HASHED_ID_FLAG
        hashes = np.sort(ids[is_hash])
        return cls(
            int(np.where(is_hash, 0, ids).max(initial=0)) + 1,
            hashes[run_start_mask(hashes)],
        )

    def shorten(self, ids: np.ndarray) -> np.ndarray:
        """Convert word ids to local ids. Ids missing from the shard map to an unused local id."""
        unranked_idx = np.flatnonzero(ids >= self.ranks)
        positions = np.searchsorted(self.hashes, ids[unranked_idx])
        is_known = np.append(self.hashes, _NOT_FOUND)[positions] == ids[unranked_idx]
        local_ids = ids.astype(np.int32)
        local_ids[unranked_idx] = self.ranks + np.where(
            is_known, positions, len(self.hashes)
        )
        return local_ids


def argsort_triples(x: np.ndarray, y: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Return the indices that sort triples of local ids by ``x``, ``y`` and then ``z``."""
    order, is_run_start = _argsort_pairs(x, y)
    ties = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
    source_idx = order.take(ties)
    tie_order, _ = _argsort_pairs(
        np.cumsum(is_run_start.take(ties)), z.take(source_idx)
    )
    order[ties] = source_idx.take(tie_order)
    return order


def _argsort_pairs(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort pairs of local ids, and the sorted pairs' run-start mask."""
    keys = x.astype(np.int64) * (int(y.max(initial=0)) + 1) + y
    index_bits = len(x).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        order = np.argsort(keys)
        return order, run_start_mask(keys.take(order))
    # Sorting keys with their indices packed into the low bits is much faster than an argsort.
    keys <<= index_bits
    keys |= np.arange(len(keys))
    keys.view(np.uint64).sort()
    return keys & ((1 << index_bits) - 1), run_start_mask(keys >> index_bits)


def run_start_mask(*rows: np.ndarray) -> np.ndarray:
    """Return a mask marking the first column in each run of equal columns."""
    is_run_start = np.zeros(len(rows[0]), bool)
    is_run_start[:1] = True
    for row in rows:
        is_run_start[1:] |= row[1:] != row[:-1]
    return is_run_start


def representative_indices(ranks: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each rank."""
    indices = np.empty(ranks.max(initial=-1) + 1, np.int64)
    indices[ranks] = np.arange(len(ranks))
    return indices


class TrieLevel:
    """One level of the trie, holding the children of all nodes in the level above.

    ``pointers`` gives each parent's range of children. A child's key is its word id offset by the
    last key before that range, so the keys of the whole level form one increasing sequence.
    """

    def __init__(self, arrays: Mapping[str, np.ndarray], name: str):
        self.pointers, self._keys = (
            EliasFano(arrays[f"{name}.{p}"]) for p in ("pointers", "keys")
        )

    @staticmethod
    def encode(
        name: str, parents: np.ndarray, words: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Encode nodes sorted by parent and word. Every parent must have at least one child."""
        pointers = lengths_to_offsets(np.bincount(parents))
        deltas = np.diff(words, prepend=0)
        deltas[pointers[:-1]] = words[pointers[:-1]] + 1
        return {
            f"{name}.pointers": EliasFano.encode(pointers),
            f"{name}.keys": EliasFano.encode(lengths_to_offsets(deltas)),
        }

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word) pair; negative if either is missing."""
        valid_idx = np.flatnonzero(parents >= 0)
        is_run_start = run_start_mask(parents[valid_idx])
        run_parents = parents[valid_idx[is_run_start]]
        run_ids = np.cumsum(is_run_start) - 1
        starts = self.pointers[run_parents]
        ends = self.pointers[run_parents + 1]
        keys = self._keys[starts][run_ids] + words[valid_idx] + 1
        positions = np.minimum(self._keys.successor(keys), ends[run_ids])
        nodes = np.full(len(parents), _NOT_FOUND)
        nodes[valid_idx] = np.where(
            self._keys[positions] == keys, positions - 1, _NOT_FOUND
        )
        return nodes


class TrigramStats(NamedTuple):
    """A shard's statistics for a batch of trigrams. Missing entries are 0."""

    count: np.ndarray
    """The number of occurrences of the middle word."""
    mass: np.ndarray
    """The summed continuation counts of the bigrams that start with the middle word."""
    successors: np.ndarray
    """The number of distinct bigrams that start with the middle word."""
    bigram: np.ndarray
    """The discounted probability of the last word given the middle one, normalised by ``mass``."""
    trigram: np.ndarray
    """The discounted trigram probability, divided by the back-off weight of its context."""
    next_backoff: np.ndarray
    """The back-off weight of (middle, last) as the context of the next word."""


class Trie:
    """Kneser-Ney statistics for the bigrams of one shard and the trigrams that end in them."""

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self._ids = LocalIds(int(arrays["ranks"][0]), arrays["hashes"])
        self._levels = [
            TrieLevel(arrays, name) for name in ("unigrams", "bigrams", "trigrams")
        ]
        self._counts = EliasFano(arrays["counts"])
        self._masses = EliasFano(arrays["masses"])
        self._values = [
            LogQuantisedArray(arrays[name]) for name in ("bigram", "trigram", "backoff")
        ]

    @staticmethod
    def encode(records: np.ndarray, discount: float) -> dict[str, np.ndarray]:
        """Encode a trie from the five rows of ``records``: middle, last, first, count and fan-out.

        A trigram's fan-out is the number of distinct words that follow its first two. A record with
        a count of 0 instead holds the fan-out of the bigram (middle, last), and is only needed when
        that fan-out is below the bigram's count.
        """
        local_ids = LocalIds.of(records[:3])
        path = [local_ids.shorten(row) for row in records[:3]]
        order = argsort_triples(*path)
        middle, last, first, counts, fan_outs = (
            row.take(order) for row in (*path, *records[3:])
        )
        bigrams, (middle, last) = _runs(middle, last)
        unigrams, (words,) = _runs(middle)
        trigrams = np.flatnonzero(counts)

        bigram_counts = np.bincount(bigrams, counts)
        bigram_fan_outs = bigram_counts.copy()
        bigram_fan_outs[bigrams[counts == 0]] = fan_outs[counts == 0]
        # Bigrams at the start of a text have no preceding word, so they use raw counts.
        continuations = np.where(
            middle == BOUNDARY_ID, bigram_counts, np.bincount(bigrams[trigrams])
        )
        masses = np.bincount(unigrams, continuations)
        return {
            "ranks": np.array([local_ids.ranks]),
            "hashes": local_ids.hashes,
            **TrieLevel.encode("unigrams", np.zeros_like(words), words),
            **TrieLevel.encode("bigrams", unigrams, last),
            **TrieLevel.encode("trigrams", bigrams[trigrams], first[trigrams]),
            "counts": EliasFano.encode(
                lengths_to_offsets(np.bincount(unigrams, bigram_counts))
            ),
            "masses": EliasFano.encode(lengths_to_offsets(masses)),
            "bigram": LogQuantisedArray.encode(
                (continuations - discount) / masses[unigrams]
            ),
            "trigram": LogQuantisedArray.encode(
                (counts[trigrams] / discount - 1) / fan_outs[trigrams]
            ),
            "backoff": LogQuantisedArray.encode(
                discount * bigram_fan_outs / bigram_counts
            ),
        }

    def totals(self, words: np.ndarray) -> list[np.ndarray]:
        """Return ``count``, ``mass`` and ``successors`` per word, searching only the top level."""
        words = self._ids.shorten(words)
        return self._totals_at(self._levels[0].find(np.zeros_like(words), words))

    def look_up(
        self, first: np.ndarray, middle: np.ndarray, last: np.ndarray
    ) -> TrigramStats:
        """Look up each trigram down to its deepest match, searching each distinct bigram once."""
        first, middle, last = map(self._ids.shorten, (first, middle, last))
        order, is_run_start = _argsort_pairs(middle, last)
        distinct_idx = order.compress(is_run_start)
        pair_idx = np.cumsum(is_run_start) - 1
        word_idx, (middle,) = _runs(middle.take(distinct_idx))
        unigrams = self._levels[0].find(np.zeros_like(middle), middle)
        bigrams = self._levels[1].find(unigrams.take(word_idx), last.take(distinct_idx))
        trigrams = self._levels[2].find(bigrams.take(pair_idx), first.take(order))

        inverse_order = representative_indices(order)
        pair_idx = pair_idx.take(inverse_order)
        word_idx = word_idx.take(pair_idx)
        lookups = ((bigrams, pair_idx), (trigrams, inverse_order), (bigrams, pair_idx))
        return TrigramStats(
            *(totals.take(word_idx) for totals in self._totals_at(unigrams)),
            *(
                np.where(nodes >= 0, values[nodes], 0).take(indices)
                for values, (nodes, indices) in zip(self._values, lookups)
            ),
        )

    def _totals_at(self, unigrams: np.ndarray) -> list[np.ndarray]:
        prefix_sums = (self._counts, self._masses, self._levels[1].pointers)
        return [
            sums[unigrams + 1] - sums[np.maximum(unigrams, 0)] for sums in prefix_sums
        ]


def _runs(*rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each column's run id, and the rows with consecutive duplicate columns removed."""
    is_run_start = run_start_mask(*rows)
    return np.cumsum(is_run_start) - 1, [row.compress(is_run_start) for row in rows]
