"""Audit screens that detect anomalous amounts and billing patterns."""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping_id,
    lag,
    left,
    lit,
    when,
)

from billsift.functions.amounts import format_shortest_double
from billsift.functions.money import Money
from billsift.operators.clipping import clipped_means
from billsift.operators.fields import typed
from billsift.operators.quantiles import middle_values
from billsift.operators.skew import Groups, Lookup, lookup_join
from billsift.operators.staging import stage, stage_and_measure
from billsift.schema import (
    DEPARTMENT,
    FAILED_STATUSES,
    INVOICE_DATE,
    MATCH_STATUS,
    INVOICE_NUMBER,
    PAYER,
    PROFILE,
    RECEIVED_DATE,
    STATUS,
    TOTAL,
    TURNOVER_STATUSES,
    VENDOR,
)
from billsift.sources.tables import read_invoices

# Grouping columns for failure patterns, in addition to the vendor.
PATTERN_FIELDS = (PAYER, DEPARTMENT, PROFILE, MATCH_STATUS)

# Expected probability of each leading digit under Benford's law.
BENFORD_PROBABILITIES = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}


def find_amount_outliers(
    invoices: DataFrame, mad_multiplier: int = 5, min_rows: int = 10
) -> DataFrame:
    """Return invoices over ``mad_multiplier`` median absolute deviations from the vendor median."""
    counts = _amount_counts(invoices)
    vendor_groups = Groups.of(counts, [VENDOR])
    money = Money.of(counts, "amount")
    # Medians are stored as the sum of the two middle values, so each median step doubles the scale.
    middle_sum = money.add("lower", "upper")

    def doubled_deviation(amount_col: str) -> Column:
        return money.distance(money.times(money.exact(amount_col), 2), "twice_median")

    amounts = counts.withColumn("amount", money.sortable(money.exact("amount")))
    medians = Lookup(
        middle_values(amounts, vendor_groups, "amount")
        .where(col("size") >= min_rows)
        .select(VENDOR, middle_sum.alias("twice_median")),
        [VENDOR],
    )
    deviations = medians.join(counts).withColumn(
        "distance", doubled_deviation("amount")
    )
    median_deviations = middle_values(deviations, vendor_groups, "distance").select(
        VENDOR, middle_sum.alias("four_deviations")
    )
    totals = typed(invoices, INVOICE_NUMBER, VENDOR, TOTAL)
    threshold = money.times("four_deviations", mad_multiplier)
    return (
        lookup_join(totals, medians.table.join(median_deviations, VENDOR), [VENDOR])
        .where(money.exceeds(money.times(doubled_deviation(TOTAL), 2), threshold))
        .select(
            *totals.columns,
            money.mean("twice_median", lit(2)).alias("vendor_median"),
            money.mean("four_deviations", lit(4)).alias("median_deviation"),
        )
    )


def clipped_averages(invoices: DataFrame, sigmas: int = 3) -> DataFrame:
    """Compute each vendor's mean total after sigma clipping to convergence."""
    counts = _amount_counts(invoices)
    return clipped_means(counts, Groups.of(counts, [VENDOR]), sigmas).select(
        VENDOR,
        col("kept").alias("kept_rows"),
        (col("size") - col("kept")).alias("removed_rows"),
        col("passes").cast("int").alias("rounds"),
        col("mean").alias("clipped_mean"),
    )


def find_double_billing(invoices: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Find runs of closely dated invoices with the same vendor and total but different numbers.

    Sessionization runs on daily counts rather than invoices, so frequent flat fees stay cheap.
    """
    charge_keys = [VENDOR, TOTAL]
    charges = stage(
        typed(invoices, *charge_keys, INVOICE_DATE, INVOICE_NUMBER)
        .dropna()
        .where(col(TOTAL) > 0)
    )
    daily_counts = charges.groupBy(*charge_keys, INVOICE_DATE).count()
    date_window = Window.partitionBy(*charge_keys).orderBy(INVOICE_DATE)
    is_within_gap = (
        datediff(INVOICE_DATE, lag(INVOICE_DATE).over(date_window)) <= max_gap_days
    )
    sessionized_days = (
        daily_counts.withColumn(
            "start", when(is_within_gap, None).otherwise(col(INVOICE_DATE))
        )
        .withColumn("first_date", F.max("start").over(date_window))
        .withColumn(
            "rows", F.sum("count").over(Window.partitionBy(*charge_keys, "first_date"))
        )
        .where(col("rows") > 1)
        .select(*charge_keys, INVOICE_DATE, "first_date")
    )
    duplicate_count = col("invoice_count") - 1
    money = Money.of(charges, TOTAL)
    return (
        lookup_join(charges, sessionized_days, [*charge_keys, INVOICE_DATE])
        .groupBy(*charge_keys, "first_date")
        .agg(
            F.max(INVOICE_DATE).alias("last_date"),
            count_distinct(INVOICE_NUMBER).alias("invoice_count"),
            F.min(INVOICE_NUMBER).alias("first_invoiceno"),
        )
        .where(duplicate_count > 0)
        .withColumn(
            "amount_at_risk",
            money.to_double(money.times(money.exact(TOTAL), duplicate_count)),
        )
    )


def find_split_invoices(invoices: DataFrame, limit: float = 5000.0) -> DataFrame:
    """Find invoices below ``limit`` whose sum per vendor, department and day reaches it."""
    purchase_keys = [VENDOR, DEPARTMENT, INVOICE_DATE]
    money = Money.of(invoices, TOTAL)
    return (
        typed(invoices, *purchase_keys, INVOICE_NUMBER, TOTAL)
        .dropna()
        .where((col(TOTAL) > 0) & (col(TOTAL) < limit))
        .groupBy(*purchase_keys, INVOICE_NUMBER)
        .agg(F.max(TOTAL).alias(TOTAL))
        .groupBy(*purchase_keys)
        .agg(
            count("*").alias("invoice_count"),
            money.reported(money.total(TOTAL)).alias("combined_total"),
        )
        .where(col("combined_total") >= limit)
        .withColumnRenamed(INVOICE_DATE, "invoice_date")
    )


def find_vendor_reactivations(
    invoices: DataFrame, inactive_days: int = 365
) -> DataFrame:
    """Find the dates on which vendors resumed billing after a gap of over ``inactive_days``.

    The window runs over one row per vendor and day, so the date range bounds its partition size.
    """
    money = Money.of(invoices, TOTAL)
    date_window = Window.partitionBy(VENDOR).orderBy("received_date")
    return (
        typed(invoices, VENDOR, RECEIVED_DATE, TOTAL)
        .dropna(subset=[VENDOR, RECEIVED_DATE])
        .groupBy(VENDOR, col(RECEIVED_DATE).alias("received_date"))
        .agg(
            count("*").alias("row_count"),
            money.reported(money.total(TOTAL)).alias("billed"),
        )
        .select(
            "*",
            datediff("received_date", lag("received_date").over(date_window)).alias(
                "silent_days"
            ),
            (F.sum("row_count").over(date_window) - col("row_count")).alias(
                "earlier_rows"
            ),
        )
        .where(col("silent_days") > inactive_days)
    )


def benford_fit(invoices: DataFrame, min_rows: int = 50) -> DataFrame:
    """Compute each vendor's chi-square fit to Benford's law and most overrepresented digit."""
    leading_digit = left(format_shortest_double(col(TOTAL)), lit(1)).cast("int")
    tested_rows = col("tested_rows")
    expected = {
        digit: prob * tested_rows for digit, prob in BENFORD_PROBABILITIES.items()
    }
    residuals = {digit: col(f"digit_{digit}") - expected[digit] for digit in expected}
    residual_array = array(*residuals.values())
    return (
        typed(invoices, VENDOR, TOTAL)
        .where(col(VENDOR).isNotNull() & (col(TOTAL) >= 1))
        .withColumn("leading", leading_digit)
        .groupBy(VENDOR)
        .agg(
            count("*").alias("tested_rows"),
            *(
                count_if(col("leading") == digit).alias(f"digit_{digit}")
                for digit in expected
            ),
        )
        .where(tested_rows >= min_rows)
        .select(
            VENDOR,
            tested_rows,
            sum(residuals[digit] ** 2 / expected[digit] for digit in expected).alias(
                "chi_square"
            ),
            array_position(residual_array, array_max(residual_array))
            .cast("int")
            .alias("excess_digit"),
        )
    )


def find_failure_patterns(
    invoices: DataFrame, min_rows: int = 20, min_lift: int = 2, max_fields: int = 3
) -> DataFrame:
    """Find field value combinations with at least ``min_lift`` times the overall failure rate.

    Decided invoices are pre-aggregated by all fields, so the grouping sets expand only the counts.
    Vendor has by far the highest cardinality, so patterns that include it use only vendors with
    enough rows. All other patterns use counts aggregated across vendors.
    """
    decided_rows = col("decided_rows")
    failed_rows = col("failed_rows")
    sum_exprs = [F.sum(name).alias(name) for name in ("decided_rows", "failed_rows")]
    base_counts, totals = stage_and_measure(
        invoices.where(col(STATUS).isin(*TURNOVER_STATUSES))
        .groupBy(VENDOR, *PATTERN_FIELDS)
        .agg(
            count("*").alias("decided_rows"),
            count_if(col(STATUS).isin(*FAILED_STATUSES)).alias("failed_rows"),
        ),
        decided=F.sum(decided_rows),
        failed=F.sum(failed_rows),
    )

    def aggregate_patterns(counts: DataFrame, *required_cols: str) -> DataFrame:
        columns = [*required_cols, *PATTERN_FIELDS]
        sizes = range(max_fields + 1 - len(required_cols))
        grouping_sets = [
            [*required_cols, *cols]
            for size in sizes
            for cols in combinations(PATTERN_FIELDS, size)
        ]
        null_count = sum(col(name).isNull().cast("int") for name in columns)
        return (
            counts.groupingSets([cols for cols in grouping_sets if cols], *columns)
            .agg(*sum_exprs, bit_count(grouping_id()).alias("wildcards"))
            .where((null_count == col("wildcards")) & (decided_rows >= min_rows))
            .drop("wildcards")
        )

    eligible_vendors = (
        base_counts.groupBy(VENDOR)
        .agg(*sum_exprs)
        .where(decided_rows >= min_rows)
        .select(VENDOR)
    )
    vendor_patterns = aggregate_patterns(
        lookup_join(base_counts, eligible_vendors, [VENDOR], "left_semi"), VENDOR
    )
    cross_vendor_patterns = aggregate_patterns(
        base_counts.groupBy(*PATTERN_FIELDS).agg(*sum_exprs)
    )
    observed = failed_rows.cast("decimal(19,0)") * lit(totals["decided"] or 0)
    expected = decided_rows.cast("decimal(19,0)") * lit(totals["failed"] or 0)
    return (
        vendor_patterns.unionByName(cross_vendor_patterns, allowMissingColumns=True)
        .where((failed_rows > 0) & (observed >= min_lift * expected))
        .withColumn("lift", observed.cast("double") / expected.cast("double"))
    )


def _amount_counts(invoices: DataFrame) -> DataFrame:
    """Count invoices per vendor and ``amount``."""
    counts = typed(invoices, VENDOR, TOTAL).dropna().groupBy(VENDOR, TOTAL).count()
    return stage(counts.withColumnRenamed(TOTAL, "amount"))


def vendor_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag totals more than five median absolute deviations from their vendor's median.

    Medians are robust to an extreme invoice that would inflate the mean and mask other outliers.
    Vendors with fewer than ten totals are skipped.
    """
    return find_amount_outliers(read_invoices(spark, data_dir))


def vendor_clipped_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sigma-clipped mean of each vendor's totals.

    Totals beyond three standard deviations are removed iteratively until convergence. Returns one
    row per vendor, with the kept and removed row counts and the mean of the kept rows.
    """
    return clipped_averages(read_invoices(spark, data_dir))


def suspected_double_billing(
    spark: SparkSession, data_dir: str, max_gap_days: int = 7
) -> DataFrame:
    """Detect likely duplicate invoices resubmitted under a new invoice number.

    Returns one row per run of equal totals with consecutive dates at most ``max_gap_days`` apart,
    including the potential overpayment if all of them were paid.
    """
    return find_double_billing(read_invoices(spark, data_dir), max_gap_days)


def split_purchases(
    spark: SparkSession, data_dir: str, limit: float = 5000.0
) -> DataFrame:
    """Detect purchases split across several invoices to stay below the approval ``limit``.

    Returns one row per vendor, department and day where their combined total reaches the limit.
    """
    return find_split_invoices(read_invoices(spark, data_dir), limit)


def dormant_vendor_returns(
    spark: SparkSession, data_dir: str, silent_days: int = 365
) -> DataFrame:
    """Detect vendors that resume billing after more than ``silent_days`` of inactivity.

    Dormant vendor accounts are a known invoice fraud risk. Returns one row per vendor and
    reactivation date, with the amount billed that day and the number of earlier invoices.
    """
    return find_vendor_reactivations(read_invoices(spark, data_dir), silent_days)


def first_digit_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each vendor's totals against Benford's law, which fabricated amounts tend to violate.

    Returns one row per vendor with at least 50 totals of 1 or more, with the chi-square statistic
    and the most overrepresented leading digit.
    """
    return benford_fit(read_invoices(spark, data_dir))


def exception_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice patterns with at least twice the overall failure rate.

    A pattern groups by up to three of vendor, payer, department, distribution profile and match
    status, and requires at least 20 decided invoices. Its other grouping columns are null.
    """
    return find_failure_patterns(read_invoices(spark, data_dir))
