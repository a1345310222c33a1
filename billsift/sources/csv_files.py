"""Read CSV exports as invoices when all files share a header, or as raw lines otherwise."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    rtrim,
)
from pyspark.sql.streaming import DataStreamReader

from billsift.operators.fields import conform_to_schema
from billsift.operators.skew import lookup_join


def read_invoice_csv(
    spark: SparkSession, path: str, keep_extra: bool = False, **options: str | bool
) -> DataFrame:
    """Read typed invoices from a CSV file with a header, or a directory of files sharing one.

    Raises ``SchemaError`` if a field is missing. A file whose header differs from the first fails
    the read rather than loading into the wrong columns. ``options`` go to Spark's CSV reader.
    """
    raw_df = spark.read.options(
        **{"header": True, "enforceSchema": False, **options}
    ).csv(path)
    return conform_to_schema(raw_df, keep_extra)


def scan_lines(reader: DataFrameReader | DataStreamReader, input_dir: str) -> DataFrame:
    """Read all lines under a directory recursively, with their file path and split offset."""
    return reader.text(input_dir, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        rtrim("value", lit("\r")).alias("line_text"),
    )


def number_lines(scan_df: DataFrame, id_pattern: str | None = None) -> DataFrame:
    """Convert the output of ``scan_lines`` to ``file_id``, ``line_no`` and ``line_text``.

    The file ID is the path, or the number extracted from it by the first group of ``id_pattern``.
    Files with the same ID are treated as parts of one export, ordered by path.

    A large file is read by multiple tasks. Each numbers its own split, using an offset from a first
    pass that counts lines per split, so the lines themselves are not copied or sorted.
    """
    split_keys = ["path", "split_start"]
    lines = _pin_scan_partitions(scan_df).withColumn(
        "read_order", monotonically_increasing_id()
    )
    file_id = col("path")
    if id_pattern:
        no_id_error = raise_error(concat(lit("no file id in "), "path"))
        file_id = coalesce(
            regexp_extract("path", id_pattern, 1).try_cast("long"), no_id_error
        )
    running_count = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy(*split_keys)
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("read_order").alias("last_read"))
        .withColumn("file_id", file_id)
        .select(
            *split_keys, "file_id", (running_count - col("last_read")).alias("offset")
        )
    )
    return lookup_join(lines, offsets, split_keys).select(
        "file_id", (col("read_order") + col("offset")).alias("line_no"), "line_text"
    )


def read_lines(
    spark: SparkSession, input_dir: str, id_pattern: str | None = None
) -> DataFrame:
    """Read and number the lines of all files under a directory; see ``number_lines``."""
    return number_lines(scan_lines(spark.read, input_dir), id_pattern)


def _pin_scan_partitions(scan_df: DataFrame) -> DataFrame:
    """Pin the scan's partitioning so every execution assigns the same file splits to each task.

    Otherwise, Spark replans the splits for each job based on the cores available at the time.
    """
    spark, jdf = scan_df.sparkSession, scan_df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )
