"""Shuffle integer records in compressed batches called parcels.

As a Spark row, a record of a few small integers takes about forty bytes. A task that shuffles
millions of them instead serialises each shard's records into one parcel, at about six bytes each.
"""

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from billsift.llm.blocks import HASH_MULTIPLIER

PARCEL_SCHEMA = "shard long, parcel binary"

# Maximum number of parcels that one set of records is split into, which keeps parcels large.
FAN_OUT = 512

_CHUNK_RECORDS = 1 << 18
# Values are stored in three bytes. This sentinel marks one stored separately at full width.
_WIDE_VALUE_THRESHOLD = (1 << 24) - 1
_BYTE_PLANES = 3

ShardHandler = Callable[[int, Iterator[np.ndarray]], Iterator[pa.RecordBatch]]


class ShardRouter:
    """Routes records to shards through one or more shuffles.

    With more than ``FAN_OUT`` shards, records are first partitioned by shard range and then
    repartitioned within each range, over as many stages as needed.
    """

    def __init__(self, shards: int):
        self._ranges = [1]
        while self._ranges[0] * FAN_OUT < shards:
            self._ranges.insert(0, self._ranges[0] * FAN_OUT)

    def address(self, shards: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
        """Partition ``records`` (one row per field, one column per record) into parcels."""
        return _partition_into_parcels(shards, records, self._ranges[0])

    def deliver(
        self, parcels: DataFrame, handler: ShardHandler, schema: str, whole: bool = True
    ) -> DataFrame:
        """Shuffle parcels and call ``handler`` with each shard and its records, in bounded chunks.

        If ``whole`` is false, Spark may split a skewed shard across several calls.
        """
        for range_size in self._ranges[1:]:
            parcels = _shuffle_and_process(
                parcels,
                partial(_forward_records, range_size),
                PARCEL_SCHEMA,
                whole=False,
            )
        return _shuffle_and_process(parcels, handler, schema, whole)


def scatter(keys: np.ndarray, shards: int) -> np.ndarray:
    """Assign each key to a shard using multiplicative hashing."""
    return (keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(32)).astype(
        np.int64
    ) * shards >> 32


def merge_chunks(
    chunks: Iterable[np.ndarray], combine: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Combine records incrementally, buffering at most twice the result size plus a few chunks."""
    buffer, limit = [], 5 * _CHUNK_RECORDS
    for chunk in chunks:
        if sum(records.shape[1] for records in buffer) > limit:
            buffer = [combine(_drain(buffer))]
            limit = max(limit, 2 * buffer[0].shape[1])
        buffer.append(chunk)
    return combine(_drain(buffer))


def _forward_records(
    range_size: int, _: int, chunks: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for records in chunks:
        yield _partition_into_parcels(records[0], records[1:], range_size)


def _partition_into_parcels(
    shards: np.ndarray, records: np.ndarray, range_size: int
) -> pa.RecordBatch:
    if range_size > 1:
        shards, records = shards // range_size, np.vstack([shards, records])
    # NumPy sorts integers of up to 16 bits in linear time.
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(shards[order], prepend=-1))
    columns = [
        shards[order[starts]],
        pa.array(_serialize_parcels(records, order, starts), pa.binary()),
    ]
    return pa.record_batch(columns, names=["shard", "parcel"])


def _shuffle_and_process(
    parcels: DataFrame, handler: ShardHandler, schema: str, whole: bool
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row for b in batches for row in zip(b["shard"].to_pylist(), b["parcel"])
        )
        for shard, shard_rows in itertools.groupby(rows, itemgetter(0)):
            yield from handler(
                shard,
                _iter_record_chunks(parcel.as_buffer() for _, parcel in shard_rows),
            )

    shuffled = (
        parcels.repartition("shard") if whole else parcels.hint("rebalance", "shard")
    )
    return shuffled.sortWithinPartitions("shard").mapInArrow(process_partition, schema)


def _drain(buffer: list[np.ndarray]) -> np.ndarray:
    records = np.concatenate(buffer, axis=1)
    buffer.clear()
    return records


def _iter_record_chunks(parcels: Iterable[pa.Buffer]) -> Iterator[np.ndarray]:
    """Yield record chunks grouped by field count, which may differ between shards in a range."""
    decompressor = zstandard.ZstdDecompressor()
    buffers = defaultdict(list)
    num_buffered = 0
    for parcel in parcels:
        records = _deserialize_parcel(decompressor.decompressobj().decompress(parcel))
        buffers[len(records)].append(records)
        num_buffered += records.shape[1]
        if num_buffered >= _CHUNK_RECORDS:
            yield from (_drain(buffer) for buffer in buffers.values() if buffer)
            num_buffered = 0
    yield from (_drain(buffer) for buffer in buffers.values() if buffer)


def _serialize_parcels(
    records: np.ndarray, order: np.ndarray, starts: np.ndarray
) -> list[bytes]:
    """Serialise records in the given ``order``, beginning a parcel at each offset in ``starts``.

    Each byte plane of each field is a separate block, so that it gets its own entropy code.
    """
    planes = np.empty((len(records), _BYTE_PLANES, len(order)), np.uint8)
    bounds = np.append(starts, len(order))
    wide_fields = []
    for field, field_planes in zip(records, planes):
        clamped = (
            np.minimum(field.view(np.uint64), _WIDE_VALUE_THRESHOLD)
            .astype(np.uint32)
            .take(order)
        )
        for byte in range(_BYTE_PLANES):
            field_planes[byte] = clamped >> 8 * byte
        if len(wide_idx := np.flatnonzero(clamped == _WIDE_VALUE_THRESHOLD)):
            wide_fields.append(
                (
                    field[order[wide_idx]].astype("<i8"),
                    wide_idx.searchsorted(bounds).tolist(),
                )
            )

    compressor = zstandard.ZstdCompressor(level=1)
    parcels = []
    plane_views = [
        memoryview(plane) for field_planes in planes for plane in field_planes
    ]
    for i, (start, end) in enumerate(itertools.pairwise(bounds.tolist())):
        header = np.array([len(records), end - start], "<u4").tobytes()
        wide_bytes = b"".join(
            values[offsets[i] : offsets[i + 1]] for values, offsets in wide_fields
        )
        parcels.append(
            _compress(
                [header, *(plane[start:end] for plane in plane_views), wide_bytes],
                compressor,
            )
        )
    return parcels


def _compress(
    blocks: list[bytes | memoryview], compressor: zstandard.ZstdCompressor
) -> bytes:
    stream, compressed = compressor.compressobj(), []
    for block in blocks:
        compressed += [
            stream.compress(block),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*compressed, stream.flush()])


def _deserialize_parcel(payload: bytes) -> np.ndarray:
    num_fields, num_records = np.frombuffer(payload, "<u4", 2).tolist()
    planes = np.frombuffer(
        payload, np.uint8, num_fields * _BYTE_PLANES * num_records, 8
    )
    padded_bytes = np.zeros((num_fields, num_records, 8), np.uint8)
    for byte in range(_BYTE_PLANES):
        padded_bytes[:, :, byte] = planes.reshape(
            num_fields, _BYTE_PLANES, num_records
        )[:, byte]
    records = padded_bytes.view("<i8")[:, :, 0]
    if len(wide_values := np.frombuffer(payload, "<i8", offset=8 + len(planes))):
        records[records == _WIDE_VALUE_THRESHOLD] = wide_values
    return records
