"""Pack documents into training sequences of several context lengths.

Each document is assigned to the shortest tier that fits it. Tiers are packed longest first, and the
remaining space in each window is filled with shorter pending documents. Each task packs one pool of
documents at a time, right after tokenising it. All sequences are then sorted by attention cost and
assigned to training steps, so that the load within a step is balanced across ranks.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    crc32,
    create_map,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    substring,
)

from billsift.llm.blocks import from_raw_bytes, lengths_to_offsets, iter_text_blocks
from billsift.llm.corpus import with_document_key
from billsift.llm.tokenising import Encoder
from billsift.operators.ordering import position, with_global_windows
from billsift.operators.skew import lookup_join
from billsift.operators.staging import stage_and_measure

_ENCODE_BATCH_BYTES = 2 << 20
_SEQUENCE_SCHEMA = (
    "context int, cost long, ids binary, "
    "pieces array<struct<doc_id:long, start:long, length:long, doc_tokens:long, offset:long>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Size settings for packed sequences and training steps."""

    tiers: Sequence[int] = (256, 512, 1024, 2048)
    """The context lengths."""
    end_id: int = 1
    """The EOS token id appended to every document."""
    ranks: int = 8
    """The number of data-parallel devices."""
    rank_tokens: int = 16384
    """The token budget per device per step, regardless of tier."""
    pool_bytes: int = 8 << 20
    """The bytes of text packed together as one pool. At most one sequence per pool needs padding."""

    def __post_init__(self):
        if not self.tiers or any(
            tier < 1 or self.rank_tokens % tier for tier in self.tiers
        ):
            raise ValueError(f"every tier must divide rank_tokens: {self}")


class Piece(NamedTuple):
    """A contiguous span of tokens from one document in a pool."""

    row: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenise and pack documents into sequences, placing each token in exactly one sequence.

    Returns one row per sequence: ``sequence_id`` (from 0), ``step``, ``rank``, ``context``, ``cost``
    (the sum of squared piece lengths), ``ids`` (little-endian 32-bit, unpadded) and ``pieces``, each
    with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``offset``. Each step uses one tier,
    and only a tier's last step may be partial. Null or empty text yields only the EOS token.
    Duplicate rows are retained. Which documents share a sequence depends on the input's
    partitioning and row order.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        for pool in iter_text_blocks(batches, config.pool_bytes):
            yield _pack_pool(pool, encoder, config)

    sequences, tier_counts = stage_and_measure(
        with_document_key(docs)
        .select("doc_id", "text")
        .mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
        .withColumn("key", monotonically_increasing_id()),
        **{str(tier): count_if(col("context") == tier) for tier in config.tiers},
    )
    return lookup_join(
        sequences, _assign_steps_and_ranks(sequences, tier_counts, config), ["key"]
    ).select("sequence_id", "step", "rank", "context", "cost", "ids", "pieces")


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its slice of ``ids`` and their CRC-32."""
    byte_offset, byte_length = (
        (4 * col(name)).cast("int") for name in ("offset", "length")
    )
    ids = substring("ids", byte_offset + 1, byte_length)
    return sequences.select("*", inline("pieces")).select(
        *("doc_id", "start", "length", crc32(ids).alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "context", "step", "rank", ids.alias("ids")),
    )


def pack_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield the context length and pieces of each window. Only the last window may be partial.

    A document is split only if it exceeds the longest tier or no whole pieces fill a gap.
    """
    max_length = max(tiers)
    pending = _PendingPieces(max_length)
    for row, length in enumerate(lengths):
        for start in range(0, length, max_length):
            pending.add(Piece(row, start, min(max_length, length - start)))
    while pending:
        pieces = [pending.take_longest()]
        context_length = min(tier for tier in tiers if tier >= pieces[0].length)
        gap = context_length - pieces[0].length
        while gap and pending:
            pieces.append(pending.take_for(gap))
            gap -= pieces[-1].length
        yield context_length, pieces


class _PendingPieces:
    """Pieces not yet assigned to a window, bucketed by length."""

    def __init__(self, max_length: int):
        self._shelves: list[list[Piece]] = [[] for _ in range(max_length + 1)]
        self._counts = np.zeros(max_length + 1, np.int64)

    def __bool__(self) -> bool:
        return bool(self._counts.any())

    def add(self, piece: Piece) -> None:
        self._shelves[piece.length].append(piece)
        self._counts[piece.length] += 1

    def take_longest(self) -> Piece:
        return self._take(np.flatnonzero(self._counts > 0)[-1])

    def take_for(self, gap: int) -> Piece:
        """Pop a piece that fills the gap exactly, either alone or paired with another.

        Otherwise split a longer piece and return its prefix or, if none is longer, pop the longest.
        """
        if self._counts[gap]:
            return self._take(gap)
        lengths = np.flatnonzero(self._counts > 0)
        shorter = lengths[lengths < gap]
        longer = lengths[lengths > gap]
        pairable_lengths = shorter[self._counts[gap - shorter] > (2 * shorter == gap)]
        if len(pairable_lengths):
            return self._take(pairable_lengths[-1])
        if not len(longer):
            return self._take(shorter[-1])
        row, start, length = self._take(longer[0])
        self.add(Piece(row, start + gap, length - gap))
        return Piece(row, start, gap)

    def _take(self, length: int) -> Piece:
        self._counts[length] -= 1
        return self._shelves[length].pop()


def _tokenise(
    pool: pa.RecordBatch, encoder: Encoder, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a pool's token ids and document lengths in batches to limit encoder memory use."""
    for block in iter_text_blocks([pool], _ENCODE_BATCH_BYTES):
        ids, offsets = encoder.encode(block["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        yield ids.astype("<u4", copy=False), np.diff(offsets) + 1


def _pack_pool(
    pool: pa.RecordBatch, encoder: Encoder, config: PackingConfig
) -> pa.RecordBatch:
    ids, doc_tokens = map(np.concatenate, zip(*_tokenise(pool, encoder, config.end_id)))
    context_lengths, windows = zip(*pack_windows(doc_tokens.tolist(), config.tiers))

    rows, starts, lengths = np.array(
        [piece for window in windows for piece in window]
    ).T
    source_offsets = lengths_to_offsets(doc_tokens)[rows] + starts
    packed_ids = np.concatenate(
        [ids[start : start + n] for start, n in zip(source_offsets, lengths)]
    )
    list_offsets = lengths_to_offsets(list(map(len, windows)))
    piece_bounds = lengths_to_offsets(lengths)
    window_bounds = piece_bounds[list_offsets]
    piece_offsets = piece_bounds[:-1] - np.repeat(
        window_bounds[:-1], np.diff(list_offsets)
    )
    pieces = pa.StructArray.from_arrays(
        [pool["doc_id"].take(rows), starts, lengths, doc_tokens[rows], piece_offsets],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    return pa.record_batch(
        {
            "context": pa.array(context_lengths, pa.int32()),
            "cost": np.add.reduceat(lengths**2, list_offsets[:-1]),
            "ids": from_raw_bytes(packed_ids.data, 4 * window_bounds).cast(pa.binary()),
            "pieces": pa.ListArray.from_arrays(list_offsets, pieces),
        }
    )


def _assign_steps_and_ranks(
    sequences: DataFrame, tier_counts: Mapping[str, int], config: PackingConfig
) -> DataFrame:
    """Group sequences of similar cost into steps and assign ranks in serpentine order."""
    id_offsets = []
    step_offsets = []
    next_id = 0
    next_step = 0
    for tier in sorted(set(config.tiers)):
        id_offsets += [lit(tier), lit(next_id)]
        step_offsets += [lit(tier), lit(next_step)]
        next_id += tier_counts[str(tier)]
        next_step += -(
            -tier_counts[str(tier)] * tier // (config.ranks * config.rank_tokens)
        )

    sort_cols = ["context", "cost", "key"]
    sequence_id = col("position") - 1
    index_in_tier = sequence_id - create_map(id_offsets)[col("context")]
    step_in_tier = floor(
        index_in_tier * col("context") / (config.ranks * config.rank_tokens)
    )
    cycle_index = index_in_tier % (2 * config.ranks)
    return with_global_windows(
        sequences.select(sort_cols), sort_cols, position=position()
    ).select(
        "key",
        sequence_id.alias("sequence_id"),
        (create_map(step_offsets)[col("context")] + step_in_tier).alias("step"),
        least(cycle_index, 2 * config.ranks - 1 - cycle_index)
        .cast("int")
        .alias("rank"),
    )
