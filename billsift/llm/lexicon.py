"""Language model vocabulary: word ids, word counts and bigram shard assignment."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from billsift.llm.blocks import (
    WHITESPACE,
    from_raw_bytes,
    lengths_to_offsets,
    iter_text_blocks,
)
from billsift.llm.files import load_arrays, write_arrays
from billsift.llm.ngram_trie import BOUNDARY_ID, HASHED_ID_FLAG, representative_indices
from billsift.llm.parcels import scatter
from billsift.operators.staging import stage_and_measure

_NORMALIZATION_TABLE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE)).lower()
_SPACES = np.frombuffer(b" " * 8, np.uint64)[0]
_PREFIX_MASKS = np.array([256**length - 1 for length in range(9)], np.uint64)


class Lexicon:
    """Ids and counts of the most frequent words, plus corpus and model size statistics."""

    def __init__(self, path: str):
        self._file, arrays = path, load_arrays(path)
        self._hashes = arrays["hashes"]
        self._ranks = arrays["ranks"]
        self.counts = arrays["counts"]
        self.tokens, self._types, self.shards, self.spread_words = arrays[
            "sizes"
        ].tolist()

    def __reduce__(self):
        """Pickle only the path, so each task loads the arrays from the file."""
        return type(self), (self._file,)

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a (3, n_tokens) array of trigram word ids and the token count of each text."""
        hashes, codes, word_counts = hash_words(texts)
        order = np.argsort(hashes)
        indices = np.searchsorted(self._hashes, hashes[order])[
            representative_indices(order)
        ]
        ids = np.where(self._hashes[indices] == hashes, self._ranks[indices], hashes)
        last = np.insert(
            ids.take(codes), lengths_to_offsets(word_counts)[1:], BOUNDARY_ID
        )
        middle = np.roll(last, 1)
        first = np.where(middle == BOUNDARY_ID, BOUNDARY_ID, np.roll(middle, 1))
        return np.stack([first, middle, last]), word_counts + 1

    def unigram_probability(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities, with one extra type for all unknown words."""
        return (counts + 1) / (self.tokens + self._types + 1)

    def shard(self, word_ids: np.ndarray, next_word_ids: np.ndarray) -> np.ndarray:
        """Shard bigrams by their first word, salting very frequent words with the next word."""
        salt = np.where(word_ids < self.spread_words, next_word_ids << 24, 0)
        return scatter(word_ids ^ salt, self.shards)


def build_lexicon(
    texts: DataFrame, path: str, max_ranked_words: int, tokens_per_shard: int
) -> Lexicon:
    """Count all words and write a lexicon that ranks the most frequent ones, starting at 1."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, reuse_memory=True):
            hashes, codes, _ = hash_words(block["text"])
            yield pa.record_batch({"word": hashes, "n": np.bincount(codes)})

    word_counts, metrics = stage_and_measure(
        texts.mapInArrow(count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n")),
        tokens=coalesce(F.sum("n"), lit(0)),
    )
    top_words = (
        _select_top_words(word_counts, max_ranked_words).toArrow().sort_by("word")
    )
    order = np.argsort(-top_words["n"].to_numpy(), kind="stable")
    num_end_tokens = texts.count()
    counts = np.append(num_end_tokens, top_words["n"].to_numpy()[order])
    num_tokens = metrics["tokens"] + num_end_tokens
    num_types = metrics["rows"] + (num_end_tokens > 0)
    num_shards = num_tokens // tokens_per_shard + 1
    num_salted_words = 1 + np.count_nonzero(counts[1:] > tokens_per_shard // 16)
    arrays = {
        # Append the maximum id as a sentinel so that searchsorted always returns a valid index.
        "hashes": np.append(top_words["word"].to_numpy(), np.iinfo(np.int64).max),
        "ranks": np.append(representative_indices(order) + 1, BOUNDARY_ID).astype(
            np.int32
        ),
        "counts": counts,
        "sizes": np.array([num_tokens, num_types, num_shards, num_salted_words]),
    }
    write_arrays(path, arrays)
    return Lexicon(path)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed ids of distinct words, each token's index into them, and per-text word counts."""
    raw_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    data = b" ".join([b"", *raw_texts, _SPACES.tobytes()]).translate(
        _NORMALIZATION_TABLE
    )
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    boundaries = np.flatnonzero(np.diff(is_space, prepend=True, append=False))
    vocabulary, codes = _dictionary_encode_words(data, boundaries)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, vocabulary)), ">u8")
    boundary_offsets = boundaries.searchsorted(
        lengths_to_offsets([len(text) + 1 for text in raw_texts]), "right"
    )
    return (
        (hashes >> np.uint64(2)).astype(np.int64) | HASHED_ID_FLAG,
        codes,
        np.diff(boundary_offsets) // 2,
    )


def _dictionary_encode_words(
    data: bytes, boundaries: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Return the distinct words and each token's index into them.

    ``boundaries`` alternates between word start and end offsets. Most words fit in a 64-bit
    integer, and integers are much faster to factorize than strings.
    """
    starts = boundaries[:-1:2]
    lengths = boundaries[1::2] - boundaries[:-1:2]
    short_indices = np.flatnonzero(lengths <= 8)
    long_indices = np.flatnonzero(lengths > 8)
    packed = np.ndarray(len(data) - 7, "<u8", data, strides=1)[starts[short_indices]]
    # Words can contain NUL bytes but not spaces, so swap the two to keep zero padding unambiguous.
    packed ^= _SPACES
    packed &= _PREFIX_MASKS.take(lengths.take(short_indices))
    codes = np.empty(len(starts), np.int32)
    codes[short_indices], uniques = pd.factorize(
        packed, size_hint=len(short_indices) // 4
    )
    space_padded = np.full((len(uniques), 2), _SPACES, "<u8")
    space_padded[:, 0] ^= uniques

    long_words = (
        from_raw_bytes(data, boundaries).take(2 * long_indices).dictionary_encode()
    )
    codes[long_indices] = long_words.indices.to_numpy() + len(uniques)
    return [
        *space_padded.tobytes().split(),
        *long_words.dictionary.to_numpy(zero_copy_only=False),
    ], codes


def _select_top_words(word_counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` most frequent words, dropping all words in a tie that spans the limit."""
    histogram = (
        word_counts.groupBy("n").count().orderBy(desc("n")).limit(limit + 1).toArrow()
    )
    exceeds_limit = np.cumsum(histogram["count"].to_numpy()) > limit
    return word_counts.where(
        col("n") > int(histogram["n"].to_numpy()[exceeds_limit].max(initial=0))
    )
