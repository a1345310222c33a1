"""Word shingle sets and their MinHash signatures."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from billsift.llm.blocks import (
    HASH_MULTIPLIER,
    WHITESPACE,
    Words,
    lengths_to_offsets,
    iter_text_blocks,
)
from billsift.llm.corpus import KEY_COLUMNS

# Each MinHash value in a signature is truncated to this many bytes.
VALUE_BYTES = 2

_SHINGLE_BATCH_SIZE = 512


def compute_signatures(
    texts: DataFrame, shingle_size: int, num_hashes: int
) -> DataFrame:
    """Return each row's key, ``n_shingles``, set ``fingerprint`` and MinHash ``signature``."""
    seeds = (xxhash.xxh32_intdigest(str(i)) | 1 for i in range(num_hashes))
    multipliers = np.fromiter(seeds, np.uint32)

    def compute_minhash(shingles: np.ndarray) -> bytes:
        high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
        minima = np.full(num_hashes, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(high_bits), _SHINGLE_BATCH_SIZE):
            permuted = (
                high_bits[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
            )
            np.minimum(minima, permuted.min(axis=0), out=minima)
        return minima.astype(f"<u{VALUE_BYTES}").tobytes()

    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingle_sets = _hash_shingle_sets(block["text"], shingle_size)
            yield pa.record_batch(
                {
                    **{column: block[column] for column in KEY_COLUMNS},
                    "n_shingles": list(map(len, shingle_sets)),
                    "fingerprint": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                    "signature": list(map(compute_minhash, shingle_sets)),
                }
            )

    schema = "doc_id long, text_hash long, n_shingles long, fingerprint binary, signature binary"
    return texts.select(*KEY_COLUMNS, "text").mapInArrow(minhash_batches, schema)


def compute_shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return each ``node`` with the distinct ``shingles`` of its ``text`` as 64-bit hashes."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingle_sets = _hash_shingle_sets(block["text"], shingle_size)
            offsets = lengths_to_offsets(list(map(len, shingle_sets)))
            values = np.concatenate(shingle_sets).view(np.int64)
            shingles = pa.ListArray.from_arrays(offsets, values)
            yield pa.record_batch({"node": block["node"], "shingles": shingles})

    return texts.select("node", "text").mapInArrow(
        shingle_batches, "node long, shingles array<long>"
    )


def _hash_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = Words.split(texts, WHITESPACE)
    # Zero-pad each text to fill short shingles and prevent shingles from crossing text boundaries.
    offsets = lengths_to_offsets(words.counts + shingle_size)
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    positions = np.arange(len(words.codes)) + shingle_size * words.rows
    padded[positions] = words.vocabulary_hashes()[words.codes]
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_size):
        hashes = hashes * HASH_MULTIPLIER + padded[shift : shift + len(hashes)]
    counts = np.maximum(words.counts - shingle_size + 1, np.minimum(words.counts, 1))
    return [
        _sorted_unique(hashes[start : start + count])
        for start, count in zip(offsets, counts)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
