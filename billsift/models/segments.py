"""Segment vendors by invoice volume, average amount and failure rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, count_if, lit, log, stddev_pop

from billsift.functions.money import Money
from billsift.operators.fields import typed
from billsift.operators.staging import stage_and_measure
from billsift.schema import FAILED_STATUSES, STATUS, TOTAL, VENDOR
from billsift.sources.tables import read_invoices

FEATURES = ("log_rows", "log_mean_total", "failed_share")

# Maximum k-means attempts. A run that produces an empty cluster is retried with a new seed.
_MAX_STARTS = 20


def build_vendor_features(invoices: DataFrame, min_rows: int = 5) -> DataFrame:
    """Compute volume, mean amount and failure rate for vendors with enough positive totals."""
    row_count = count("*")
    money = Money.of(invoices, TOTAL)
    return (
        typed(invoices, VENDOR, STATUS, TOTAL)
        .where(col(VENDOR).isNotNull() & (col(TOTAL) > 0))
        .groupBy(VENDOR)
        .agg(
            row_count.alias("rows"),
            log(row_count).alias("log_rows"),
            log(money.mean(money.total(TOTAL), row_count)).alias("log_mean_total"),
            (count_if(col(STATUS).isin(*FAILED_STATUSES)) / row_count).alias(
                "failed_share"
            ),
        )
        .where(col("rows") >= min_rows)
        .drop("rows")
    )


def segment_vendors(
    invoices: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each vendor's features and ``segment``, using k-means on standardised features."""
    vendors, global_stats = stage_and_measure(
        build_vendor_features(invoices),
        **{f"mean_{name}": avg(name) for name in FEATURES},
        **{f"spread_{name}": stddev_pop(name) for name in FEATURES},
    )
    if not global_stats["rows"]:
        return vendors.withColumn("segment", lit(0))
    standardised = (
        (col(name) - global_stats[f"mean_{name}"])
        / (global_stats[f"spread_{name}"] or 1.0)
        for name in FEATURES
    )
    vendor_vectors = vendors.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    expected_clusters = (
        vendor_vectors.select("features").distinct().limit(num_segments).count()
    )
    for attempt in range(_MAX_STARTS):
        k_means = KMeans(
            k=num_segments,
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=200,
            tol=5e-3,
        ).setPredictionCol("segment")
        model = k_means.fit(vendor_vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) >= expected_clusters:
            return model.transform(vendor_vectors).drop("features")
    raise RuntimeError(
        f"{_MAX_STARTS} starts each left a segment empty; try another seed"
    )


def vendor_segments(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster recurring vendors into five segments for vendor management.

    Vendors with at least five positive totals are clustered by invoice count, average amount and
    failure rate. Returns those features with the assigned segment.
    """
    return segment_vendors(read_invoices(spark, data_dir), seed=seed)
