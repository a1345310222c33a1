"""Tests for the trie language model, against a dict-based reference, and its compact encodings."""

import math
import sys
import zlib
from collections import Counter
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from billsift.llm import parcels
from billsift.llm.blocks import WHITESPACE, Words
from billsift.llm.elias_fano import EliasFano
from billsift.llm.language_model import Training, score_documents, train_language_model
from billsift.llm.lexicon import hash_words
from billsift.llm.ngram_trie import HASHED_ID_FLAG, Trie, argsort_triples
from billsift.llm.queries import language_model_scores
from tests.llm.support import (
    documents,
    lowercase_tokens,
    edge_case_rows,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows

EDGE, DISCOUNT = " ", 0.75


def trigrams(text):
    tokens = [EDGE, EDGE, *lowercase_tokens(text), EDGE]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    """Interpolated Kneser-Ney model with add-one smoothed unigrams.

    The first word of a document is conditioned on a single start token.
    """

    def __init__(self, texts):
        counts = Counter(trigram for text in texts for trigram in trigrams(text))
        self.unigrams = Counter(last for *_, last in counts.elements())
        self.grams = counts.copy()
        self.totals = Counter()
        self.types = Counter()
        for (_, middle, last), count in counts.items():
            self.grams[middle, last] += count if middle == EDGE else 1
        for ngram, count in self.grams.items():
            self.totals[ngram[:-1]] += count
            self.types[ngram[:-1]] += 1
        self.tokens = self.unigrams.total()
        self.outcomes = self.tokens + len(self.unigrams) + 1

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.unigrams[ngram[0]] + 1) / self.outcomes
        if ngram[:2] == (EDGE, EDGE) and len(ngram) == 3:
            return self.probability(ngram[1:])
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        smoothed_count = (
            max(self.grams[ngram] - DISCOUNT, 0)
            + DISCOUNT * self.types[context] * lower_order_prob
        )
        return (
            smoothed_count / self.totals[context]
            if self.totals[context]
            else lower_order_prob
        )

    def describe(self, doc_id, text):
        ngrams = trigrams(text)
        unigram_score = sum(
            math.log10((self.unigrams[last] + 1) / self.outcomes) for *_, last in ngrams
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        num_in_vocab = sum(last in self.unigrams for *_, last in ngrams)
        return doc_id, len(ngrams), num_in_vocab, self.tokens, unigram_score, score


def assert_scores(result, rows, model, tolerance_per_token):
    expected = collect_sorted_rows([model.describe(*row) for row in rows])
    actual = collect_sorted_rows(result.drop("held_out", "perplexity"))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    for (_, num_tokens, _, _, unigram_score, score), (
        *_,
        expected_unigram_score,
        expected_score,
    ) in zip(actual, expected):
        assert unigram_score == pytest.approx(expected_unigram_score, rel=1e-9)
        assert (
            abs(score - expected_score)
            <= tolerance_per_token * num_tokens + 0.02 * num_tokens**0.5
        )


def test_held_out_scores_match_reference_model(spark, small_dir):
    rows = read_sample_rows(small_dir)
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    model = ReferenceModel(text for doc_id, text in rows if doc_id not in held_out_ids)
    result = language_model_scores(spark, small_dir)
    assert {row.doc_id for row in result.where("held_out").collect()} == held_out_ids
    assert_scores(result, rows, model, 0.002)


@pytest.mark.usefixtures("as_if_large")
def test_sharding_and_word_hashing_preserve_scores(spark, small_dir, tmp_path):
    skewed_rows = [(5000 + i, f"of the w{i} " * 40) for i in range(100)]
    rows = read_sample_rows(small_dir)
    train_rows = [*rows[:150], *skewed_rows, *edge_case_rows()]
    held_out_rows = rows[150:]
    model = ReferenceModel(text for _, text in train_rows)
    num_ranked = sum(count > 2 for count in model.unigrams.values())
    config = Training(shard_tokens=4000, ranked_words=num_ranked)
    train_language_model(documents(spark, train_rows), str(tmp_path), config)
    assert len(list(tmp_path.glob("trie-*"))) > 20
    result = score_documents(
        documents(spark, train_rows + held_out_rows), str(tmp_path)
    )
    assert_scores(result, train_rows + held_out_rows, model, 0.002)


@pytest.mark.parametrize("ranked_words", [0, 1])
def test_unranked_words_are_scored_by_their_own_counts(spark, tmp_path, ranked_words):
    train_rows = [(1, "a " * 20 + "often " * 9 + "once a")]
    config = Training(shard_tokens=8, ranked_words=ranked_words)
    train_language_model(documents(spark, train_rows), str(tmp_path), config)
    rows = [(1, "often"), (2, "once"), (3, "never"), (4, "never never often once a")]
    result = score_documents(documents(spark, rows), str(tmp_path))
    assert_scores(result, rows, ReferenceModel(text for _, text in train_rows), 0)


def test_multi_hop_shard_routing_preserves_scores(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    rows = read_sample_rows(small_dir)
    train_language_model(
        documents(spark, rows[:150]), str(tmp_path), Training(shard_tokens=3000)
    )
    assert len(list(tmp_path.glob("trie-*"))) > parcels.FAN_OUT**2
    result = score_documents(documents(spark, rows), str(tmp_path))
    assert_scores(result, rows, ReferenceModel(text for _, text in rows[:150]), 0.002)


@pytest.mark.parametrize("learned", [[], [(1, None)], [(1, "a b a b c")]])
def test_scoring_handles_empty_or_tiny_training_set(spark, tmp_path, learned):
    train_language_model(
        documents(spark, learned), str(tmp_path), Training(shard_tokens=1)
    )
    rows = [(1, "a b c d"), (2, ""), (3, "c")]
    model = ReferenceModel(text for _, text in learned)
    assert_scores(
        score_documents(documents(spark, rows), str(tmp_path)), rows, model, 0
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel(["a b a b c", "b c", ""])
    for context in ((EDGE, EDGE), ("a", "b"), ("c", "a"), ("x", "y")):
        total = sum(
            model.probability((*context, word)) for word in [*model.unigrams, "unknown"]
        )
        assert total == pytest.approx(1)


# Synthetic text fragments that concatenate into words of around eight bytes.
TEXT_FRAGMENTS = st.sampled_from(
    [*"aZ!\x00\x1c\x85\xa0É😀 \t\n\v\f\r", "Seventh", "eighteen"]
)


@given(st.lists(st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), max_size=6))
def test_hash_words_matches_vocabulary_hashes_for_short_and_long_words(texts):
    texts = pa.array(["skipped", *texts]).slice(1)
    words = Words.split(texts, WHITESPACE)
    expected = [
        word_hash >> 2 | HASHED_ID_FLAG
        for word_hash in words.vocabulary_hashes()[words.codes].tolist()
    ]
    hashes, codes, counts = hash_words(texts)
    assert hashes[codes].tolist() == expected
    assert sorted(hashes) == sorted(set(expected))
    assert counts.tolist() == words.counts.tolist()


@contextmanager
def watched_sorts():
    """Record the size of every array that NumPy sorts inside the ``with`` block."""
    sizes, previous_profiler = [], sys.getprofile()

    def record_sort(_, event, function):
        if event == "c_call" and function.__qualname__ in (
            "ndarray.sort",
            "ndarray.argsort",
        ):
            sizes.append(function.__self__.size)

    sys.setprofile(record_sort)
    try:
        yield sizes
    finally:
        sys.setprofile(previous_profiler)


def test_trie_build_and_lookup_avoid_per_level_sorts():
    rng = np.random.default_rng(0)
    paths = rng.permutation(
        np.unique(rng.zipf(1.3, (3, 20_000)) % 5000, axis=1), axis=1
    )
    middle, last, first = paths
    with watched_sorts() as build_sort_sizes:
        trie = Trie(Trie.encode(np.vstack([paths, np.ones_like(paths[:2])]), DISCOUNT))
    with watched_sorts() as lookup_sort_sizes:
        result = trie.look_up(first, middle, last)
    assert result.count.tolist() == np.bincount(middle)[middle].tolist()
    assert result.trigram == pytest.approx(1 / DISCOUNT - 1)
    assert 0 < sum(build_sort_sizes) <= 2 * len(first)
    assert 0 < sum(lookup_sort_sizes) <= len(first)


@pytest.mark.parametrize("largest", [3, 2**21, 2**27 - 1, 2**27, 2**31 - 1])
@pytest.mark.parametrize("size", [0, 1, 1000])
def test_argsort_triples_with_and_without_spare_bits_for_index(largest, size):
    triples = np.random.default_rng(0).choice(
        [*range(20), largest - 1, largest], (3, size)
    )
    assert triples.T[argsort_triples(*triples)].tolist() == sorted(triples.T.tolist())


NUMBERS = st.lists(st.integers(0, 40) | st.integers(0, 2**62), max_size=60)


@given(NUMBERS, NUMBERS)
def test_elias_fano_round_trips_and_finds_successors(numbers, extra_targets):
    values = np.array(sorted(numbers), np.int64)
    targets = np.array(numbers + extra_targets, np.int64)
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    assert (
        sequence.successor(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


@pytest.mark.parametrize("gap", [1 << 13, 1 << 21, 1 << 37, 1 << 50])
def test_elias_fano_finds_successors_in_dense_buckets_of_varying_size(gap):
    values = np.concatenate(
        [size * gap - np.arange(size)[::-1] * 2 for size in range(1, 70)]
    )
    targets = np.concatenate([values - 1, values, values + 1])
    actual = EliasFano(EliasFano.encode(values)).successor(targets)
    assert actual.tolist() == np.searchsorted(values, targets).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(EliasFano.encode(values)) / len(values) < 12.1


@pytest.mark.parametrize("fan_out", [2, 8])
def test_shard_router_routes_every_record_to_its_shard(spark, monkeypatch, fan_out):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    values = np.array([0, 1, 2**24 - 2, 2**24 - 1, 2**24, -1, -(2**63), 2**63 - 1])
    shards = np.arange(len(values)) % 7
    router = parcels.ShardRouter(7)
    packed_batch = router.address(shards, np.stack([values, values[::-1]]))
    assert len(packed_batch) <= fan_out

    def unpack(shard, chunks):
        for first_col, second_col in chunks:
            yield pa.record_batch(
                {
                    "shard": [shard] * len(first_col),
                    "one": first_col,
                    "other": second_col,
                }
            )

    output_schema = "shard long, one long, other long"
    routed_df = router.deliver(
        spark.createDataFrame(pa.table(packed_batch)), unpack, output_schema
    )
    assert_same_rows(routed_df, np.stack([shards, values, values[::-1]]).T.tolist())
