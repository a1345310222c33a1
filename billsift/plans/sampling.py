"""Reproducible invoice samples for manual audit."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    least,
    lit,
    rint,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from billsift.functions.money import Money
from billsift.operators.fields import typed
from billsift.operators.ordering import running_sum, with_global_windows
from billsift.operators.skew import lookup_join
from billsift.operators.staging import stage
from billsift.schema import INVOICE_NUMBER, PAYER, TOTAL, VENDOR
from billsift.sources.tables import read_invoices

# Number of leading hash bits used as the bucket ID.
_BUCKET_BITS = 16


def stratified_sample(
    invoices: DataFrame, fraction: float = 0.02, min_sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Return an exact-size sample of invoice numbers per payer, with sampling weights.

    Selects the invoice numbers with the lowest seeded hashes. Row counts per hash bucket identify
    the buckets that contain the sample, so only those are sorted, each in its own window partition.
    """
    stratum_size = col("stratum_size")
    sample_size = col("wanted")
    offset = col("before")
    key_hash = xxhash64(lit(seed), PAYER, INVOICE_NUMBER)
    invoice_keys = stage(
        invoices.select(PAYER, INVOICE_NUMBER)
        .where(col(INVOICE_NUMBER).isNotNull())
        .distinct()
    )
    bucketed_keys = invoice_keys.withColumn(
        "bucket", shiftright(key_hash, 64 - _BUCKET_BITS)
    )

    stratum_window = Window.partitionBy(PAYER)
    proportional_size = ceil(stratum_size * lit(Decimal(str(fraction)))).cast("long")
    selected_buckets = (
        bucketed_keys.groupBy(PAYER, "bucket")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn(
            "before",
            F.sum("count").over(stratum_window.orderBy("bucket")) - col("count"),
        )
        .withColumn(
            "wanted",
            least(greatest(proportional_size, lit(min_sample_size)), stratum_size),
        )
        .where(offset < sample_size)
    )
    bucket_window = Window.partitionBy(PAYER, "bucket").orderBy(
        key_hash, INVOICE_NUMBER
    )
    return (
        lookup_join(bucketed_keys, selected_buckets, [PAYER, "bucket"])
        .withColumn("place", offset + row_number().over(bucket_window))
        .where(col("place") <= sample_size)
        .select(
            PAYER,
            INVOICE_NUMBER,
            stratum_size,
            (stratum_size / sample_size).alias("weight"),
        )
    )


def monetary_unit_sample(
    invoices: DataFrame, start: float = 25_000.0, interval: float = 50_000.0
) -> DataFrame:
    """Return the invoices at which the global running total crosses a selection point.

    Selection points fall at ``start`` and every ``interval`` after it, so larger invoices are more
    likely to be selected. Both arguments are rounded to cents. Invoices are deduplicated by vendor
    and invoice number, keeping the largest total. ``hits`` is capped at the maximum long value.
    """
    money = Money.of(invoices, TOTAL)
    running_total = col("running_total")
    first_point, step = (round(Decimal(str(value)), 2) for value in (start, interval))

    def covered_span(total: Column) -> Column:
        """Return the interval multiplied by the number of selection points up to ``total``."""
        shifted_total = money.subtract(total, money.constant(first_point - step))
        floored_total = money.subtract(
            shifted_total, money.remainder(shifted_total, step)
        )
        return money.or_zero(when(money.is_positive(shifted_total), floored_total))

    span_delta = money.subtract(
        *map(covered_span, (running_total, money.subtract(running_total, "amount")))
    )
    hits = least(rint(money.to_double(span_delta) / float(step)), lit(2.0**63)).cast(
        "long"
    )
    invoice_amounts = (
        typed(invoices, VENDOR, INVOICE_NUMBER, TOTAL)
        .dropna()
        .groupBy(VENDOR, INVOICE_NUMBER)
        .agg(money.to_cents(money.exact(F.max(TOTAL))).alias("amount"))
        .where(money.is_positive("amount"))
    )
    return (
        with_global_windows(
            invoice_amounts,
            [VENDOR, INVOICE_NUMBER],
            running_total=running_sum("amount", money),
        )
        .withColumn("hits", hits)
        .where(col("hits") > 0)
        .withColumns(
            {name: money.to_double(name) for name in ("amount", "running_total")}
        )
    )


def audit_sample_stratified(
    spark: SparkSession, data_dir: str, share: float = 0.02, seed: int = 0
) -> DataFrame:
    """Draw a random audit sample of invoice numbers, stratified so that every payer is covered.

    Samples ``share`` of each payer's invoice numbers, with a minimum of five where available. The
    same ``seed`` gives the same sample, and ``weight`` extrapolates a finding to the whole payer.
    """
    return stratified_sample(read_invoices(spark, data_dir), share, seed=seed)


def audit_sample_monetary_unit(
    spark: SparkSession,
    data_dir: str,
    start: float = 25_000.0,
    interval: float = 50_000.0,
) -> DataFrame:
    """Draw an audit sample in which every monetary unit has the same selection probability.

    Totals are accumulated in vendor and invoice number order, and an invoice is selected at
    ``start`` and every ``interval`` after it. Invoices as large as the interval are always selected.
    """
    return monetary_unit_sample(read_invoices(spark, data_dir), start, interval)
