"""Parquet directory writes that never expose partially written files to readers.

Data is staged under ``_incoming`` and then renamed into place. Replaced data is archived under
``_previous``; cleanup is left to the storage system's retention policy.
"""

import posixpath
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from billsift import storage

# Directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_SWAPPING, _AUTHOR = "_swapping", "_written_by"


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` if the block succeeds."""
    staging_path = _unique_sibling_path(path, "_incoming")
    yield staging_path
    archive_folder(spark, path)
    storage.move(spark, staging_path, path)


def archive_folder(spark: SparkSession, path: str) -> None:
    """Move a directory to ``_previous`` if it exists."""
    if storage.exists(spark, path):
        storage.move(spark, path, _unique_sibling_path(path, "_previous"))


def replace_folder(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    author: str | None = None,
) -> DataFrame:
    """Overwrite a directory with ``rows`` and return a DataFrame over the written files.

    ``rows`` may be read from the same directory. If given, ``author`` is recorded with the data.
    """
    with replacing(rows.sparkSession, path) as staging_path:
        _write(rows, staging_path, partition_by)
        if author:
            storage.make_folder(
                rows.sparkSession, storage.join(staging_path, _AUTHOR, author)
            )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_folder_author(spark: SparkSession, path: str) -> str | None:
    """Return the author recorded for a directory's current data, if any."""
    return next(iter(storage.list_folder(spark, storage.join(path, _AUTHOR))), None)


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_col: str,
    partition_values: Iterable[str | None],
) -> None:
    """Overwrite the given partitions with ``rows``, leaving all other partitions untouched.

    A listed partition that receives no rows is emptied. All new partitions are fully written before
    the first is swapped in; ``finish_partition_swaps`` resumes an interrupted swap.
    """
    spark = rows.sparkSession
    staging_path = _unique_sibling_path(path, "_incoming")
    _write(rows, staging_path, partition_col)
    for value in partition_values:
        partition = f"{partition_col}={NULL_PARTITION if value is None else value}"
        storage.make_folder(spark, storage.join(staging_path, partition))
    storage.move(spark, staging_path, storage.join(path, _SWAPPING))
    finish_partition_swaps(spark, path)


def finish_partition_swaps(spark: SparkSession, path: str) -> None:
    """Swap in any pending partitions staged by ``overwrite_partitions``."""
    pending_dir = storage.join(path, _SWAPPING)
    archive_dir = _unique_sibling_path(path, "_previous")
    if not storage.exists(spark, pending_dir):
        return
    existing_names = set(storage.list_folder(spark, path))
    for name in storage.list_folder(spark, pending_dir):
        if name in existing_names:
            storage.move(
                spark, storage.join(path, name), storage.join(archive_dir, name)
            )
        storage.move(spark, storage.join(pending_dir, name), storage.join(path, name))
    storage.move(spark, pending_dir, storage.join(archive_dir, _SWAPPING))


def write_if_absent(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to ``path`` unless it already exists, making retries idempotent."""
    if not storage.exists(rows.sparkSession, path):
        staging_path = _unique_sibling_path(path, "_incoming")
        _write(rows, staging_path)
        storage.move(rows.sparkSession, staging_path, path)


def read_folder(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist."""
    if not storage.exists(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


class AppendLog:
    """An append-only Parquet table in which each batch ID is written at most once."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, rows: DataFrame, batch: int | str) -> None:
        """Append ``rows`` unless this batch has already been written."""
        write_if_absent(
            rows.select(*self.schema.names), storage.join(self.path, f"batch={batch}")
        )

    def batches(self) -> list[str]:
        """Return the IDs of all written batches."""
        names = storage.list_folder(self.spark, self.path)
        return [
            name.removeprefix("batch=") for name in names if name.startswith("batch=")
        ]

    def read(self, batch: int | str | None = None) -> DataFrame:
        """Read the whole table, or only the given batch."""
        path = self.path if batch is None else storage.join(self.path, f"batch={batch}")
        return read_folder(self.spark, path, self.schema).select(*self.schema.names)


def _write(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    if partition_by:
        # Rebalance to avoid small files while still splitting large partitions.
        rows.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(
            path
        )
    else:
        rows.write.parquet(path)


def _unique_sibling_path(path: str, sibling_dir: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return storage.join(parent, sibling_dir, storage.unique_name(name))
