"""Skew detection and skew-aware joins to per-key aggregates."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from billsift import settings
from billsift.operators.staging import stage_and_measure

# Caps the size of the broadcast hot key table, which stores a hash and a salt count per key.
MAX_HOT_KEYS = 100_000

_KEY_HASH = "_key_hash"
_NUM_SALTS = "_slices"
_SALT = "_slice"


@dataclass(frozen=True)
class Groups:
    """A table's grouping columns and its hot keys, whose groups are too large for one task."""

    keys: tuple[str, ...]
    hot: DataFrame | None
    unlisted_slices: int = 1
    """Salt count for keys not in ``hot``. Above 1 if that table was capped, making all keys hot."""

    @classmethod
    def bounded(cls, keys: Sequence[str]) -> "Groups":
        """Skip skew detection for groups known to fit in one task, e.g. with one row per day."""
        return cls(tuple(keys), None)

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "Groups":
        """Detect hot keys by counting rows per key. The result is valid for any subset of rows."""
        return cls._from_sizes(
            rows.groupBy(xxhash64(*keys).alias(_KEY_HASH)).count(), keys
        )

    @classmethod
    def counted(
        cls, group_stats: DataFrame, keys: Sequence[str], size: str
    ) -> "Groups":
        """Detect hot keys from precomputed counts: one row per group, with a ``size`` column."""
        sizes = group_stats.select(
            xxhash64(*keys).alias(_KEY_HASH), col(size).alias("count")
        )
        return cls._from_sizes(sizes, keys)

    @classmethod
    def _from_sizes(cls, sizes: DataFrame, keys: Sequence[str]) -> "Groups":
        spark = sizes.sparkSession
        rows_per_task = settings.max_group_rows(spark)
        large_groups, metrics = stage_and_measure(
            sizes.where(col("count") > rows_per_task), total=F.sum("count")
        )
        if not metrics["rows"]:
            return cls.bounded(keys)
        max_salts = lit(4 * settings.shuffle_partitions(spark))
        min_group_size = max(metrics["total"] / MAX_HOT_KEYS, rows_per_task)
        hot_keys = large_groups.where(col("count") >= min_group_size).select(
            _KEY_HASH,
            least(ceil(col("count") / rows_per_task), max_salts).alias(_NUM_SALTS),
        )
        return cls(tuple(keys), hot_keys, math.ceil(min_group_size / rows_per_task))

    @property
    def skewed(self) -> bool:
        """Whether there are any hot keys."""
        return self.hot is not None

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate rows. Without skew, partition them by key to avoid a later shuffle."""
        return (rows if self.skewed else rows.repartition(*self.keys)).distinct()

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those with regular keys and those with hot keys. Requires ``skewed``."""
        with_salt_counts = self._sized(rows)
        is_hot = col(_NUM_SALTS) > 1
        return with_salt_counts.where(~is_hot).drop(_NUM_SALTS), with_salt_counts.where(
            is_hot
        ).drop(_NUM_SALTS)

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign a salt to each row. Requires ``skewed``.

        The salt is derived from the input partition ID, so identical rows are also distributed and
        a retried task assigns the same salts.
        """
        salt = pmod(spark_partition_id(), _NUM_SALTS)
        return self._sized(rows).withColumn(_SALT, salt).drop(_NUM_SALTS)

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key. Requires ``skewed``."""
        all_salts = explode(sequence(lit(0), col(_NUM_SALTS) - 1))
        return self._sized(rows).withColumn(_SALT, all_salts).drop(_NUM_SALTS)

    def _sized(self, rows: DataFrame) -> DataFrame:
        join_condition = xxhash64(*self.keys) == col(_KEY_HASH)
        return rows.join(broadcast(self.hot), join_condition, "left").select(
            *rows.columns,
            coalesce(_NUM_SALTS, lit(self.unlisted_slices)).alias(_NUM_SALTS),
        )


class Lookup:
    """A materialized lookup table with at most one row per key.

    The table is broadcast if its estimated size allows. Otherwise a shuffle join is used, with hot
    keys salted across several tasks. Joins are null-safe.

    Set ``stored`` if the table is already materialized, to measure it without staging it. If the
    table aggregates the rows that will be joined to it, pass its row count column as
    ``group_sizes`` to avoid recounting them for skew detection.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        stored: bool = False,
        group_sizes: str | None = None,
    ):
        self.keys = tuple(keys)
        self._group_sizes = group_sizes
        total_bytes = coalesce(F.sum(_estimate_row_bytes(table.schema)), lit(0))
        if stored:
            metrics = table.agg(
                count("*").alias("rows"), total_bytes.alias("bytes")
            ).first()
        else:
            table, metrics = stage_and_measure(table, bytes=total_bytes)
        self.table = table
        self.row_count = metrics["rows"]
        broadcast_threshold = settings.broadcast_bytes(table.sparkSession)
        self.is_small = metrics["bytes"] <= broadcast_threshold
        self._fits_tasks = metrics[
            "bytes"
        ] <= broadcast_threshold * settings.shuffle_partitions(table.sparkSession)

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the table; ``how`` is inner, left, left_semi or left_anti."""
        return null_safe_join(*self.sides(rows), how).drop(_SALT)

    def sides(self, rows: DataFrame) -> tuple[DataFrame, DataFrame, tuple[str, ...]]:
        """Return the rows, lookup table and join keys, for callers that write the join in SQL.

        If the join is salted, a salt column is added to both sides and to the join keys.
        """
        if self.is_small:
            return rows, broadcast(self.table), self.keys
        table = self.table
        keys = self.keys
        groups = self._groups(rows)
        if groups.skewed:
            rows = groups.scatter(rows)
            table = groups.replicate(table)
            keys = (*keys, _SALT)
        if self._fits_tasks:
            # Each partition of the table fits in memory, so use a hash join to avoid sorting.
            table = table.hint("shuffle_hash")
        return rows, table, keys

    def _groups(self, rows: DataFrame) -> Groups:
        if self._group_sizes:
            return Groups.counted(self.table, self.keys, self._group_sizes)
        return Groups.of(rows, self.keys)


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a table that has at most one row per key; see ``Lookup``."""
    return Lookup(table, keys).join(rows, how)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = 256
) -> DataFrame:
    """Perform a many-to-many inner join of two materialized tables.

    The cross product of a hot key is split into tiles of about ``tile_rows`` rows per side, and the
    tiles are distributed across all tasks.
    """
    sides = {"_left": left, "_right": right}
    spark = left.sparkSession
    left_keys, right_keys = (
        df.select(key, lit(side).alias("side")) for side, df in sides.items()
    )
    bucket_counts = (
        ceil(count_if(col("side") == side) / tile_rows).alias(side) for side in sides
    )
    tiles = (
        left_keys.union(right_keys)
        .groupBy(key)
        .agg(*bucket_counts)
        .where(col("_left") * col("_right") > 1)
    )
    tile_lookup = Lookup(tiles, [key])

    def partition_by_tile(this_side: str, other_side: str) -> DataFrame:
        num_buckets, num_other_buckets = (
            coalesce(side, lit(1)) for side in (this_side, other_side)
        )
        tiled = (
            tile_lookup.join(sides[this_side], "left")
            .withColumn(
                this_side, pmod(xxhash64(*sides[this_side].columns), num_buckets)
            )
            .withColumn(other_side, explode(sequence(lit(0), num_other_buckets - 1)))
        )
        return tiled.repartition(_max_tasks(spark), key, *sides)

    return (
        partition_by_tile("_left", "_right")
        .join(partition_by_tile("_right", "_left"), [key, *sides])
        .drop(*sides)
    )


def repartition_by_row_count(
    stored: DataFrame, key: str, rows_per_task: int
) -> DataFrame:
    """Repartition a materialized table by row count, ahead of a step that multiplies its rows.

    Spark sizes scan partitions by bytes, so a compact table would run on a few overloaded tasks.
    """
    num_partitions = min(
        stored.count() // rows_per_task + 1, _max_tasks(stored.sparkSession)
    )
    return stored.repartition(num_partitions, key)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of the left side."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def _max_tasks(spark: SparkSession) -> int:
    return max(
        settings.shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size: eight bytes per field plus variable-length data."""
    size = lit(8 * (len(schema) + 1)).cast("long")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size += 4 * coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return size
