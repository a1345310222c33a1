"""Compressed numeric sequences with vectorised random access and search."""

from functools import cached_property

import numpy as np

_HEADER_BYTES = 16


class EliasFano:
    """A non-decreasing sequence of ``n`` integers below ``u``, in about 2 + log2(u / n) bits each.

    The low bits of the values are bit-packed. The high bits are unary-coded in a bit vector, with a
    one per value and a zero after each bucket of equal high bits. On first use, the low bits are
    byte-aligned and the select indexes for the ones and zeros are built.
    """

    def __init__(self, stored: np.ndarray):
        self._size, self._width = stored[:_HEADER_BYTES].view("<i8").tolist()
        low_bytes = -(-self._size * self._width // 8)
        # View a 64-bit word at every byte offset, so one load reads all low bits of any value.
        self._words = np.ndarray(low_bytes + 1, "<i8", stored, _HEADER_BYTES, strides=1)
        self._high = stored[_HEADER_BYTES + low_bytes + 8 :]

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode a non-decreasing sequence of non-negative integers as bytes."""
        values = np.ascontiguousarray(values, "<i8")
        size = len(values)
        max_value = int(values.max(initial=0))
        width = min(max((max_value // max(size, 1)).bit_length() - 1, 0), 56)
        low = np.unpackbits(values.view(np.uint8).reshape(size, 8), 1, width, "little")
        high = np.zeros(size + (max_value >> width) + 1, bool)
        high[(values >> width) + np.arange(size)] = True
        header = np.array([size, width], "<i8").view(np.uint8)
        low, high = (np.packbits(bits, bitorder="little") for bits in (low, high))
        return np.concatenate([header, low, np.zeros(8, np.uint8), high])

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._ones.take(positions) - positions) << self._width | self._low.take(
            positions
        )

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or ``len(self)`` if there is none."""
        starts = self._bucket_starts
        buckets = np.minimum(targets >> self._width, len(starts) - 2)
        positions = starts.take(buckets)
        sizes = starts.take(buckets + 1) - positions
        # Batch buckets by binary search depth, so that no step needs a termination check.
        depths = np.frexp(sizes)[1]
        for depth in range(1, depths.max(initial=0) + 1):
            indices = np.flatnonzero(depths == depth)
            left = positions.take(indices)
            size = sizes.take(indices)
            target_low = (targets.take(indices) & ((1 << self._width) - 1)).astype(
                self._low.dtype
            )
            for _ in range(depth):
                half = size >> 1
                left += (self._low.take(left + half) < target_low) * (size - half)
                size = half
            positions[indices] = left
        return positions

    @cached_property
    def _low(self) -> np.ndarray:
        bits = np.arange(self._size) * self._width
        mask = (1 << self._width) - 1
        return (self._words[bits >> 3] >> (bits & 7) & mask).astype(
            np.min_scalar_type(~mask)
        )

    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self._high, bitorder="little").view(bool))

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        zeros = np.flatnonzero(np.unpackbits(~self._high, bitorder="little").view(bool))
        return np.concatenate([[0], zeros - np.arange(len(zeros)), [self._size]])


class LogQuantisedArray:
    """Positive values quantised to one byte each on a logarithmic scale."""

    _BINS = 256

    def __init__(self, stored: np.ndarray):
        self._centres, self._bins = (
            stored[: 8 * self._BINS].view("<f8"),
            stored[8 * self._BINS :],
        )

    @classmethod
    def encode(cls, values: np.ndarray) -> np.ndarray:
        """Quantise into equal-width log bins, each decoding to the geometric mean of its values."""
        logs = np.log(values)
        low = logs.min(initial=0)
        high = logs.max(initial=0)
        bins = np.rint((logs - low) * ((cls._BINS - 1) / ((high - low) or 1))).astype(
            np.uint8
        )
        bin_counts = np.maximum(np.bincount(bins, minlength=cls._BINS), 1)
        centres = np.exp(np.bincount(bins, logs, cls._BINS) / bin_counts)
        return np.concatenate([centres.astype("<f8").view(np.uint8), bins])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._centres.take(self._bins.take(positions))
