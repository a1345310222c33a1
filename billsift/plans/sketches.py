"""Approximate aggregations that use fixed-size sketches to avoid shuffling every value."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    year,
)

from billsift import storage
from billsift.operators.fields import typed
from billsift.schema import (
    INVOICE_NUMBER,
    PO_NUMBER,
    PAYER,
    RECEIVED_DATE,
    TOTAL,
    VENDOR,
)
from billsift.sinks.folders import replace_folder
from billsift.sources.tables import read_invoices

COUNTED_FIELDS = {"vendor": VENDOR, "order": PO_NUMBER, "number": INVOICE_NUMBER}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2 ** 14 registers give a standard error of 0.8%, in at most 8 KB.
HLL_BITS = 14

# Maximum number of partial sketches in the final stage of a global merge.
MERGE_WIDTH = 512


def distinct_sketches(invoices: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of vendors, POs and invoice numbers by payer and year received."""
    # HLL sketches ignore empty strings, so prefix every value with a character.
    sketches = (
        hll_sketch_agg(concat(lit("="), field), HLL_BITS).alias(f"{name}_sketch")
        for name, field in COUNTED_FIELDS.items()
    )
    return (
        typed(invoices, PAYER, RECEIVED_DATE, *COUNTED_FIELDS.values())
        .dropna(subset=[PAYER, RECEIVED_DATE])
        .groupBy(PAYER, year(RECEIVED_DATE).alias("received_year"))
        .agg(count("*").alias("row_count"), *sketches)
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per payer and year, per payer, and overall.

    Sketches from multiple exports can be unioned without double-counting shared values.
    """

    def estimate_distinct(name: str) -> Column:
        # Union the sketch with itself, since an unmerged sketch's estimate depends on row order.
        merged = hll_union_agg(f"{name}_sketch")
        return hll_sketch_estimate(hll_union(merged, merged)).alias(f"{name}_estimate")

    rolled_up = sketches.rollup(PAYER, "received_year")
    return rolled_up.agg(
        F.sum("row_count").alias("row_count"), *map(estimate_distinct, COUNTED_FIELDS)
    )


def amount_quantiles(invoices: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate quantiles per vendor. Each is an observed total within relative ``rank_error``."""
    estimates = percentile_approx(
        TOTAL, list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        typed(invoices, VENDOR, TOTAL)
        .dropna()
        .groupBy(VENDOR)
        .agg(
            count("*").alias("priced_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def frequent_vendors(
    invoices: DataFrame, min_support: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find vendors that account for at least a ``min_support`` fraction of the rows.

    Counts are accurate to within ``error`` times the total row count, and no vendor below
    ``min_support - 2 * error`` is reported. Tasks keep a fixed number of counters, and their
    sketches are merged in two stages so that no single task receives all of them.
    """
    # The sketch's error is at most 3.5 divided by its number of counters.
    num_counters = lit(math.ceil(4 / error))
    top_k = lit(math.ceil(1 / (min_support - 2 * error)))
    partial_sketch = call_function("approx_top_k_accumulate", col(VENDOR), num_counters)
    merged_sketch = call_function("approx_top_k_combine", col("summary"), num_counters)
    top_vendors = call_function("approx_top_k_estimate", col("summary"), top_k)
    return (
        invoices.where(col(VENDOR).isNotNull())
        .select(VENDOR, pmod(spark_partition_id(), lit(MERGE_WIDTH)).alias("branch"))
        .groupBy("branch")
        .agg(partial_sketch.alias("summary"), count("*").alias("rows"))
        # Without a grouping key, Spark 4.1 fails to combine a partition that contains no sketch.
        .groupBy(lit("all").alias("scope"))
        .agg(merged_sketch.alias("summary"), F.sum("rows").alias("total_rows"))
        .select(inline(top_vendors), "total_rows")
        .toDF(VENDOR, "row_estimate", "total_rows")
        .where(col("row_estimate") >= (min_support - error) * col("total_rows"))
    )


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count distinct vendors, purchase orders and invoice numbers to within about 2%.

    Sketches are stored per payer and year and can be merged with those from other exports. Returns
    estimates for those groups, a subtotal per payer and the grand total.
    """
    path = storage.join(
        out_dir or storage.new_work_path(spark, "sketches"), "distinct_sketches"
    )
    sketches = replace_folder(distinct_sketches(read_invoices(spark, data_dir)), path)
    return distinct_estimates(sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's median, 90th and 99th percentile total in one pass.

    Amounts are long-tailed, so percentiles make better review thresholds than the mean.
    """
    return amount_quantiles(read_invoices(spark, data_dir))


def approx_frequent_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendors that account for at least 0.5% of all invoices, using fixed memory.

    These vendors are the best candidates for electronic invoicing. Their row counts are
    estimates; ``total_rows`` is exact.
    """
    return frequent_vendors(read_invoices(spark, data_dir))
