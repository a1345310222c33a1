"""Task-side helpers to rebatch texts into blocks of a few megabytes and tokenise them."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 4 << 20
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# 2**64 divided by the golden ratio: an odd multiplier that mixes bits evenly.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
_ROW_BYTES = 64


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
    block_bytes: int = BLOCK_BYTES,
    reuse_memory: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks, closing each once its ``text`` size reaches ``block_bytes``.

    Unused memory is released to the OS after each block or, with ``reuse_memory``, after the last.
    """
    buffered, remaining_bytes = [], block_bytes
    _release_memory()
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            end = min(
                np.searchsorted(offsets, offsets[start] + remaining_bytes), len(batch)
            )
            buffered.append(batch.slice(start, end - start))
            remaining_bytes -= offsets[end] - offsets[start]
            start = end
            if remaining_bytes <= 0:
                yield _concat_batches(buffered)
                buffered, remaining_bytes = [], block_bytes
                if not reuse_memory:
                    _release_memory()
    if buffered:
        yield _concat_batches(buffered)
    _release_memory()


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate batches, avoiding a copy if there is only one."""
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def _release_memory() -> None:
    """Release unused memory to the OS. A worker would otherwise retain it for later tasks."""
    # PyArrow releases the default pool, whichever pool is called. NumPy uses the system allocator.
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
        pa.set_memory_pool(pool)
        pool.release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_raw_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def from_raw_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``to_raw_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a block of texts, in their original order."""

    vocabulary: pa.Array
    """Distinct words, as bytes."""
    codes: np.ndarray
    """Vocabulary index of each word."""
    rows: np.ndarray
    """Row index of the text containing each word."""
    counts: np.ndarray
    """Word count of each text."""

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes, keep_case: bool = False
    ) -> "Words":
        """Split on any of the ASCII ``separators``, lowercasing A-Z unless ``keep_case`` is set."""
        uppercase = b"" if keep_case else string.ascii_uppercase.encode()
        table = bytes.maketrans(
            separators + uppercase, b" " * len(separators) + uppercase.lower()
        )
        data, offsets = to_raw_bytes(texts)
        tokens = pc.split_pattern(from_raw_bytes(data.translate(table), offsets), b" ")
        is_word = pc.greater(pc.binary_length(tokens.values), 0)
        encoded = tokens.values.filter(is_word).dictionary_encode()
        rows = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        counts = np.bincount(rows, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), rows, counts)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each vocabulary word."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def places(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.codes)) - lengths_to_offsets(self.counts)[self.rows]
