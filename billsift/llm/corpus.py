"""Corpus loading, document keys and column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    coalesce,
    col,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)

from billsift import storage

# Composite key that identifies documents even when ids are null or duplicated.
KEY_COLUMNS = ("doc_id", "text_hash")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a data directory."""
    return spark.read.parquet(storage.join(data_dir, f"{table}.parquet"))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return ``KEY_COLUMNS``, a non-null ``text`` and the input ``row`` as a struct."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
        struct("*").alias("row"),
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of a numeric array, such as a running sum or maximum.

    The stride doubles at every step, so ``n`` elements take ``n log n`` operations.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: coalesce(combine(x, get(acc, i - stride)), x)
        )

    steps = index_range(ceil(log2(size(values) + 1)).cast("int"))
    return aggregate(steps, values, scan_step)


def index_range(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``. ``count`` must be non-negative."""
    return F.slice(sequence(lit(0), count), 1, count)


def alphanumeric_words(text: Column) -> Column:
    """Tokenise into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(r"[0-9a-z\x{80}-\x{10FFFF}]+"), 0)
