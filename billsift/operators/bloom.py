"""A blocked Bloom filter for 64-bit hashes, implemented with DataFrame operations only.

Each hash sets one bit per lane of a single 64-bit word, so a membership test needs one lookup.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    shiftrightunsigned,
)

from billsift import settings
from billsift.operators.staging import stage

# This number of hashes per word gives a false positive rate of about 1%.
_LANES, _LANE_BITS, _HASHES_PER_WORD = 3, 21, 4
_BROADCAST_BYTES_PER_WORD = 24


class BloomFilter:
    """A Bloom filter that rules out most non-members without shuffling the probed rows.

    The filter is sized for the number of hashes, then folded to fit the broadcast size limit.
    Folding raises the false positive rate but never causes false negatives.
    """

    def __init__(self, words_df: DataFrame, word_count: int):
        max_words = (
            settings.broadcast_bytes(words_df.sparkSession) // _BROADCAST_BYTES_PER_WORD
        )
        self._word_count = word_count
        self._slots = max(max_words, 1)
        slot = (col("word") % self._slots).alias("_slot")
        self._folded = stage(words_df.groupBy(slot).agg(bit_or("bits").alias("_bits")))

    @classmethod
    def of(cls, df: DataFrame, hash_col: Column, row_count: int) -> "BloomFilter":
        """Build a filter of all hashes in ``df``, sized for at most ``row_count`` rows."""
        word_count = row_count // _HASHES_PER_WORD + 1
        words_df = df.select(
            _word_index(hash_col, word_count), _bit_mask(hash_col)
        ).toDF("word", "bits")
        return cls(words_df, word_count)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, hash_col: Column, row_count: int
    ) -> "BloomFilter":
        """Build a filter of duplicate hashes by keeping only the bits set more than once."""
        word_count = row_count // _HASHES_PER_WORD + 1
        bits_df = df.select(
            _word_index(hash_col, word_count), explode(array(_bits(hash_col)))
        )
        repeated_df = (
            bits_df.toDF("word", "bit")
            .groupBy("word", "bit")
            .count()
            .where("count > 1")
        )
        words_df = repeated_df.groupBy("word").agg(bit_or("bit").alias("bits"))
        return cls(words_df.where(bit_count("bits") >= _LANES), word_count)

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into definite non-members and possible members."""
        slot = _word_index(hash_col, self._word_count) % self._slots
        mask = _bit_mask(hash_col)
        probed_df = df.join(broadcast(self._folded), slot == col("_slot"), "left")
        is_hit = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return probed_df.where(~is_hit).select(df.columns), probed_df.where(
            is_hit
        ).select(df.columns)


def _word_index(hash_col: Column, word_count: int) -> Column:
    return pmod(hash_col, lit(word_count))


def _bits(hash_col: Column) -> list[Column]:
    positions = (
        shiftrightunsigned(hash_col, 40 + 8 * lane) % _LANE_BITS + lane * _LANE_BITS
        for lane in range(_LANES)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), p.cast("int"))
        for p in positions
    ]


def _bit_mask(hash_col: Column) -> Column:
    return functools.reduce(lambda left, right: left.bitwiseOR(right), _bits(hash_col))
