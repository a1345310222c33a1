"""Distributed training and scoring of a trigram model with interpolated Kneser-Ney smoothing.

No n-grams are pruned. The model is a directory of trie shards, hash-partitioned on the last two
words of each trigram, and the shard count grows with the corpus. Scoring routes each trigram to its
shard, which holds everything its probability needs except the back-off weight of its first two
words. That weight is in the preceding trigram's shard and is added there, since a text's score is
a sum of log probabilities. If the last word is not in the lexicon, its count is stored in that
word's own shard, so the probability is finalised there after one more shuffle.
"""

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnull, lit, when, xxhash64

from billsift import storage
from billsift.llm.blocks import lengths_to_offsets, iter_text_blocks
from billsift.llm.corpus import with_document_key
from billsift.llm.files import load_arrays, write_arrays
from billsift.llm.lexicon import Lexicon, build_lexicon
from billsift.llm.ngram_trie import (
    BOUNDARY_ID,
    HASHED_ID_FLAG,
    TrigramStats,
    LocalIds,
    Trie,
    argsort_triples,
    run_start_mask,
)
from billsift.llm.parcels import PARCEL_SCHEMA, ShardRouter, merge_chunks, scatter
from billsift.operators.skew import Lookup, lookup_join

# Log probabilities are summed in these fixed-point units, so summation order cannot affect results.
# The model's unit is far below the quantisation error of its probabilities.
_BASE_UNIT, _MODEL_UNIT = 2.0**-32, 2.0**-10
_DOCUMENTS_PER_SUM = 10_000


@dataclass(frozen=True)
class Training:
    """Smoothing and sharding settings for a model."""

    discount: float = 0.75
    shard_tokens: int = 750_000
    """Training tokens per trie shard. A task needs about 200 bytes of memory per token."""
    ranked_words: int = 1 << 21
    """Maximum size of the lexicon that every task loads. Rarer words are identified by hash:
    their counts are just as exact, but require an extra trie lookup."""


def train_language_model(
    docs: DataFrame, model_dir: str, config: Training = Training()
) -> None:
    """Train on all rows, including duplicates, and write the model to a new shared directory.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. A null text
    has only the end token. A model trained on no rows gives every text a probability of 1.
    """
    texts, model_dir = with_document_key(docs).select("text"), storage.qualify_path(
        docs.sparkSession, model_dir
    )
    lexicon_path = posixpath.join(model_dir, "lexicon")
    lexicon = build_lexicon(
        texts, lexicon_path, config.ranked_words, config.shard_tokens
    )
    router = ShardRouter(lexicon.shards)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, reuse_memory=True):
            trigrams, _ = lexicon.trigrams(block["text"])
            records = _sum_trigram_counts(
                np.vstack([trigrams, np.ones_like(trigrams[0])])
            )
            yield router.address(lexicon.shard(records[0], records[1]), records)

    def compute_fan_outs(
        _: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        for records in _with_fan_outs(merge_chunks(chunks, _sum_trigram_counts)):
            yield router.address(lexicon.shard(records[0], records[1]), records)

    def build_trie(
        shard: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        records = np.concatenate(list(chunks), axis=1)
        arrays = Trie.encode(records, config.discount)
        write_arrays(posixpath.join(model_dir, f"trie-{shard}"), arrays)
        words = np.union1d([BOUNDARY_ID], records[0][records[0] < lexicon.spread_words])
        _, mass, successors = Trie(arrays).totals(words)
        partial_totals = {"word": words, "mass": mass, "successors": successors}
        yield pa.record_batch({**partial_totals, "shard": np.full_like(words, shard)})

    by_context = router.deliver(
        texts.mapInArrow(count_trigrams, PARCEL_SCHEMA), compute_fan_outs, PARCEL_SCHEMA
    )
    # Bigrams of the most frequent words span many shards, so their totals are stored separately.
    totals = _collect_and_clean_up(
        router.deliver(
            by_context, build_trie, "word long, mass long, successors long, shard long"
        )
        .groupBy("word")
        .agg(
            F.sum("mass").alias("mass"),
            F.sum("successors").alias("successors"),
            collect_list(when(col("word") == BOUNDARY_ID, col("shard"))).alias(
                "shards"
            ),
        )
    ).sort_by("word")
    write_arrays(
        posixpath.join(model_dir, "totals"),
        {
            "mass": totals["mass"].to_numpy(),
            "successors": totals["successors"].to_numpy(),
            "shards": totals["shards"].combine_chunks().flatten().to_numpy(),
            "discount": np.array([config.discount]),
        },
    )


def score_documents(docs: DataFrame, model_dir: str) -> DataFrame:
    """Score each row's text with the model stored in ``model_dir``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under add-one unigrams), ``score`` (log10 probability under
    the model) and ``perplexity``. Null texts score as empty, and duplicate rows get equal scores.
    """
    model_dir = storage.qualify_path(docs.sparkSession, model_dir)
    lexicon = Lexicon(posixpath.join(model_dir, "lexicon"))
    sum_shards = docs.count() // _DOCUMENTS_PER_SUM + 1
    trie_router = ShardRouter(lexicon.shards + sum_shards)
    sum_router = ShardRouter(sum_shards)

    def route_partial_sums(sums: np.ndarray) -> pa.RecordBatch:
        return trie_router.address(lexicon.shards + scatter(sums[0], sum_shards), sums)

    def emit_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, reuse_memory=True):
            trigrams, counts = lexicon.trigrams(block["text"])
            keys = np.repeat(block["key"].to_numpy(), counts)
            middle = trigrams[1]
            yield trie_router.address(
                lexicon.shard(middle, trigrams[2]), np.vstack([trigrams, keys])
            )
            # Sums computed from the lexicon alone need no trie, so they go to pass-through shards.
            known_counts = _lookup_or_default(lexicon.counts, middle, 0)
            is_known, base_units = _unigram_score_components(
                lexicon, known_counts, middle < HASHED_ID_FLAG
            )
            per_token = np.stack(
                [np.ones_like(keys), is_known, base_units, np.zeros_like(keys)]
            )
            per_text = np.add.reduceat(
                per_token, lengths_to_offsets(counts)[:-1], axis=1
            )
            yield route_partial_sums(np.vstack([block["key"], per_text]))

    def score_trigrams(
        shard: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        if shard >= lexicon.shards:
            yield from map(route_partial_sums, chunks)
            return
        for sums, pending in map(_ShardScorer(lexicon, model_dir, shard).score, chunks):
            yield route_partial_sums(sums)
            yield trie_router.address(lexicon.shard(pending[0], pending[0]), pending)

    def score_pending(
        shard: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        if shard < lexicon.shards:
            chunks = map(_ShardScorer(lexicon, model_dir, shard).complete, chunks)
        for sums in chunks:
            yield sum_router.address(scatter(sums[0], sum_shards), sums)

    def aggregate_scores(
        _: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(list(merge_chunks(chunks, _sum_by_key)), names=columns)

    columns = ["key", "n_tokens", "n_known", "base_units", "model_units"]
    doc_keys, keyed_texts = _with_short_keys(docs)
    partial_scores = trie_router.deliver(
        keyed_texts.mapInArrow(emit_lookups, PARCEL_SCHEMA),
        score_trigrams,
        PARCEL_SCHEMA,
        whole=False,
    )
    resolved_scores = trie_router.deliver(
        partial_scores, score_pending, PARCEL_SCHEMA, whole=False
    )
    sums = sum_router.deliver(
        resolved_scores,
        aggregate_scores,
        ", ".join(f"{column} long" for column in columns),
    )
    score = col("model_units") * -_MODEL_UNIT
    return lookup_join(doc_keys, sums, ["key"]).select(
        "doc_id",
        "n_tokens",
        "n_known",
        lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (col("base_units") * -_BASE_UNIT).alias("base_score"),
        score.alias("score"),
        F.pow(lit(10), -score / col("n_tokens")).alias("perplexity"),
    )


class _ShardScorer:
    """Scores the trigrams routed to one trie shard."""

    def __init__(self, lexicon: Lexicon, model_dir: str, shard: int):
        self._lexicon = lexicon
        self._totals = load_arrays(posixpath.join(model_dir, "totals"))
        has_trie = shard in self._totals["shards"]
        self._trie = (
            Trie(load_arrays(posixpath.join(model_dir, f"trie-{shard}")))
            if has_trie
            else None
        )

    def score(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-key partial sums of tokens, known tokens, base score and model score.

        The model score is deferred for trigrams ending in an unranked word. They are returned
        second, as pending records for ``complete`` in the shard that holds that word's count.
        """
        lexicon, (first, middle, last, keys) = self._lexicon, records
        stats = self._look_up(first, middle, last)
        mass = _lookup_or_default(self._totals["mass"], middle, stats.mass)
        successors = _lookup_or_default(
            self._totals["successors"], middle, stats.successors
        )

        has_continuation = (stats.next_backoff > 0) & (last != BOUNDARY_ID)
        next_backoff = np.where(has_continuation, stats.next_backoff, 1)
        bigram = stats.bigram * stats.mass / np.maximum(mass, 1)
        backoff = np.where(
            mass > 0, self._totals["discount"] * successors / np.maximum(mass, 1), 1
        )
        fixed_term = (
            bigram + np.where(middle == BOUNDARY_ID, 0, stats.trigram)
        ) * next_backoff
        factors = np.stack([fixed_term, backoff * next_backoff], dtype=np.float64)

        unranked = last >= HASHED_ID_FLAG
        model_units = np.where(
            unranked,
            0,
            self._units(factors, _lookup_or_default(lexicon.counts, last, 0)),
        )
        is_known, base_units = _unigram_score_components(
            lexicon, stats.count, middle >= HASHED_ID_FLAG
        )
        pending = np.vstack(
            [last[unranked], keys[unranked], factors.view(np.int64)[:, unranked]]
        )
        return (
            _sum_by_key(
                np.stack([keys, np.zeros_like(keys), is_known, base_units, model_units])
            ),
            pending,
        )

    def complete(self, pending: np.ndarray) -> np.ndarray:
        """Return partial sums, as in ``score``, for trigrams ending in this shard's unranked words."""
        (words, keys), factors = pending[:2], pending[2:].view(np.float64)
        counts = self._trie.totals(words)[0] if self._trie else np.zeros_like(words)
        model_units = self._units(factors, counts)
        return _sum_by_key(
            np.vstack([keys, np.zeros((3, len(keys)), np.int64), model_units])
        )

    def _units(self, factors: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the quantised -log10 of ``fixed_term + weight * P_unigram(last word)``."""
        fixed_term, weight = factors
        return _quantise_log_probs(
            fixed_term + weight * self._lexicon.unigram_probability(counts), _MODEL_UNIT
        )

    def _look_up(
        self, first: np.ndarray, middle: np.ndarray, last: np.ndarray
    ) -> TrigramStats:
        if self._trie:
            return self._trie.look_up(first, middle, last)
        return TrigramStats(
            *np.zeros((len(TrigramStats._fields), len(middle)), np.int64)
        )


def _collect_and_clean_up(df: DataFrame) -> pa.Table:
    """Collect a small result and delete its large upstream shuffle files."""
    table = df.toArrow()
    df.rdd.cleanShuffleDependencies(blocking=True)
    return table


def _with_short_keys(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``doc_id`` and ``key`` of every row, and the ``text`` of every distinct key.

    The key is shuffled with every token, so it is the id, which compresses well. Rows with a null
    or duplicate id use a hash of their text instead.
    """
    texts = with_document_key(docs).select("doc_id", "text")
    id_counts = texts.groupBy("doc_id").count()
    ambiguous_ids = Lookup(
        id_counts.where((col("count") > 1) | isnull("doc_id")), ["doc_id"]
    )
    if not ambiguous_ids.row_count:
        id_keyed = texts.withColumn("key", col("doc_id"))
        return id_keyed.drop("text"), id_keyed.drop("doc_id")
    id_keyed = ambiguous_ids.join(texts, "left_anti").withColumn("key", col("doc_id"))
    hash_keyed = ambiguous_ids.join(texts, "left_semi").withColumn(
        "key", xxhash64("text")
    )
    keyed_texts = id_keyed.drop("doc_id").union(hash_keyed.drop("doc_id").distinct())
    return id_keyed.union(hash_keyed).drop("text"), keyed_texts


def _sum_trigram_counts(records: np.ndarray) -> np.ndarray:
    """Sum counts by trigram, returning one column per distinct trigram in sorted order."""
    ids = LocalIds.of(records[:3])
    records = records.take(argsort_triples(*map(ids.shorten, records[:3])), axis=1)
    return _sum_sorted_runs(records, 3)


def _with_fan_outs(trigram_counts: np.ndarray) -> Iterator[np.ndarray]:
    """Yield records for ``Trie.encode`` from sorted trigram counts covering complete contexts."""
    first, middle, last, counts = trigram_counts
    starts = np.flatnonzero(run_start_mask(first, middle))
    fan_outs = np.diff(starts, append=len(counts))
    yield np.stack([middle, last, first, counts, np.repeat(fan_outs, fan_outs)])
    zeros = np.zeros_like(starts)
    contexts = np.stack([first[starts], middle[starts], zeros, zeros, fan_outs])
    # The first word of a text is conditioned only on the start token.
    needs_fan_out = (fan_outs < np.add.reduceat(counts, starts)) & (
        middle[starts] != BOUNDARY_ID
    )
    yield contexts.compress(needs_fan_out, axis=1)


def _sum_by_key(records: np.ndarray) -> np.ndarray:
    """Group columns by the key in the first row and sum the remaining rows."""
    # A text's tokens arrive contiguously, so pre-aggregating them leaves less to sort.
    records = _sum_sorted_runs(records, 1)
    return _sum_sorted_runs(
        records.take(np.argsort(records[0], kind="stable"), axis=1), 1
    )


def _sum_sorted_runs(records: np.ndarray, n_keys: int) -> np.ndarray:
    """Merge consecutive columns that match in the first ``n_keys`` rows, summing the other rows."""
    starts = np.flatnonzero(run_start_mask(*records[:n_keys]))
    sums = records.take(starts, axis=1)
    sums[n_keys:] = np.add.reduceat(records[n_keys:], starts, axis=1)
    return sums


def _unigram_score_components(
    lexicon: Lexicon, counts: np.ndarray, mask: np.ndarray
) -> list[np.ndarray]:
    """Return known-word flags and base scores for these word counts; 0 where ``mask`` is false."""
    base_units = np.zeros(len(counts), np.int64)
    base_units[mask] = _quantise_log_probs(
        lexicon.unigram_probability(counts[mask]), _BASE_UNIT
    )
    return [mask & (counts > 0), base_units]


def _lookup_or_default(
    values: np.ndarray, ids: np.ndarray, default: np.ndarray | float
) -> np.ndarray:
    if not len(values):
        return default
    return np.where(ids < len(values), values.take(ids, mode="clip"), default)


def _quantise_log_probs(probabilities: np.ndarray, unit: float) -> np.ndarray:
    return np.rint(np.log10(probabilities) / -unit).astype(np.int64)
