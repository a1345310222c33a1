"""Join and window tuning thresholds, read from the session config. They do not affect results."""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.billsift.broadcastBytes"
GROUP_ROWS = "spark.billsift.groupRows"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables, in measured, uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key sent to a single task; larger groups are split."""
    return int(spark.conf.get(GROUP_ROWS, "200000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
