"""Analyse the lag between invoice date and receipt date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    months_between,
    trunc,
    when,
)

from billsift.functions.dates import is_late
from billsift.functions.money import Money
from billsift.operators.fields import typed
from billsift.operators.quantiles import percentiles
from billsift.operators.skew import Groups
from billsift.schema import (
    INVOICE_DATE,
    INVOICE_NUMBER,
    PAYER,
    RECEIVED_DATE,
    TOTAL,
    VENDOR,
)
from billsift.sources.tables import read_invoices

LAG_PERCENTILES = {"p50_days": 50, "p90_days": 90, "p99_days": 99, "max_days": 100}


def receipt_lag_months(invoices: DataFrame) -> DataFrame:
    """Compute each invoice's signed receipt lag in months. Fractions assume a 31-day month."""
    return typed(invoices, INVOICE_NUMBER, INVOICE_DATE, RECEIVED_DATE).select(
        INVOICE_NUMBER,
        col(INVOICE_DATE).alias("invoice_date"),
        col(RECEIVED_DATE).alias("received_date"),
        months_between(RECEIVED_DATE, INVOICE_DATE).alias("gap_months"),
        is_late().alias("over_one_year"),
    )


def count_late(invoices: DataFrame) -> DataFrame:
    """Return one row counting the invoices that are late, on time or missing a parseable date."""
    late_flag = col("late")
    return (
        typed(invoices, INVOICE_DATE, RECEIVED_DATE)
        .select(is_late().alias("late"))
        .agg(
            count_if(late_flag).alias("late_rows"),
            count_if(~late_flag).alias("timely_rows"),
            count_if(late_flag.isNull()).alias("undated_rows"),
        )
    )


def late_trend(invoices: DataFrame) -> DataFrame:
    """Aggregate the count, share and total amount of late invoices by payer and receipt month."""
    late_flag = col("late")
    money = Money.of(invoices, TOTAL)
    return (
        typed(invoices, PAYER, INVOICE_DATE, RECEIVED_DATE, TOTAL)
        .dropna(subset=[INVOICE_DATE, RECEIVED_DATE])
        .withColumn("late", is_late())
        .groupBy(PAYER, trunc(RECEIVED_DATE, "month").alias("received_month"))
        .agg(
            count("*").alias("dated_rows"),
            count_if(late_flag).alias("late_rows"),
            (count_if(late_flag) / count("*")).alias("late_share"),
            money.reported(money.total(when(late_flag, col(TOTAL)))).alias(
                "late_total"
            ),
        )
    )


def lag_percentiles(invoices: DataFrame) -> DataFrame:
    """Compute exact percentiles of the receipt lag in days for each vendor."""
    lag_counts = (
        typed(invoices, VENDOR, INVOICE_DATE, RECEIVED_DATE)
        .dropna()
        .groupBy(VENDOR, datediff(RECEIVED_DATE, INVOICE_DATE).alias("lag"))
        .count()
    )
    # Lag cardinality is bounded by the date range, regardless of a vendor's invoice volume.
    stats = percentiles(lag_counts, Groups.bounded([VENDOR]), "lag", LAG_PERCENTILES)
    return stats.withColumnRenamed("size", "dated_rows")


def receipt_gap_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the months between invoice date and receipt for every invoice.

    An invoice is flagged as late when this lag exceeds 12. The lag is negative if receipt precedes
    the invoice date, and null if either date is unparseable.
    """
    return receipt_lag_months(read_invoices(spark, data_dir))


def received_over_one_year_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, on-time and undated invoices in a single row.

    The counts sum to the export's row count, so the undated count shows what the late check misses.
    """
    return count_late(read_invoices(spark, data_dir))


def late_receipt_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly trend in late invoices for each payer.

    Returns one row per payer and receipt month, with the count, share and total amount of invoices
    received more than a year after their invoice date.
    """
    return late_trend(read_invoices(spark, data_dir))


def receipt_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how promptly each vendor sends its invoices.

    Returns one row per vendor, with the exact p50, p90, p99 and maximum number of days from
    invoice date to receipt.
    """
    return lag_percentiles(read_invoices(spark, data_dir))
