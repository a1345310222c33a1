"""Estimate accruals for invoices that have been issued but not yet received.

Uses the chain-ladder method from insurance reserving: month-to-month development factors fitted on
older invoice months are used to project the remaining invoice counts of recent months.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    months_between,
    posexplode,
    trunc,
    try_divide,
    when,
)

from billsift.functions.money import Money
from billsift.models.features import DEFAULT_CUTOFF
from billsift.operators.fields import typed
from billsift.operators.staging import stage_and_measure
from billsift.schema import INVOICE_DATE, PAYER, RECEIVED_DATE, TOTAL
from billsift.sources.tables import read_invoices

# An invoice month whose share of same-month receipts is below this fraction of the overall share is
# assumed to predate record keeping or be a placeholder, and is down-weighted proportionally.
_COMPLETENESS_THRESHOLD = 0.25


def estimate_unreceived(
    invoices: DataFrame, cutoff: str = DEFAULT_CUTOFF, months_ahead: float = math.inf
) -> DataFrame:
    """Return received and expected invoice counts and totals per payer and invoice month.

    The estimate uses only invoices received before the month of ``cutoff``; later ones are counted
    in ``actual_rows`` for backtesting. Receipt delays are pooled across all payers.
    ``months_ahead`` limits the forecast horizon.
    """
    closing_month = add_months(trunc(lit(cutoff).cast("date"), "month"), -1)
    month = col("invoice_month")
    age = col("age")
    delay = col("delay")
    is_received = delay <= age
    money = Money.of(invoices, TOTAL)
    cells, metrics = stage_and_measure(
        typed(invoices, PAYER, INVOICE_DATE, RECEIVED_DATE, TOTAL)
        .dropna(subset=[PAYER, INVOICE_DATE, RECEIVED_DATE])
        .withColumn("invoice_month", trunc(INVOICE_DATE, "month"))
        .withColumn("age", _months_between(month, closing_month))
        .withColumn(
            "delay",
            greatest(_months_between(month, trunc(RECEIVED_DATE, "month")), lit(0)),
        )
        .where(age >= 0)
        .groupBy(PAYER, month, age, delay)
        .agg(F.count("*").alias("rows"), money.total(TOTAL).alias("billed")),
        prompt_share=try_divide(
            _count_rows_where(delay == 0), _count_rows_where(is_received)
        ),
    )
    factors = _estimate_development_factors(
        cells.where(is_received), metrics["prompt_share"]
    )
    cum_factors = np.concatenate([[1], np.cumprod(factors)])
    horizon = np.minimum(np.arange(len(factors)) + months_ahead, len(factors)).astype(
        int
    )
    unreceived_ratio = coalesce(
        get(lit(cum_factors[horizon] / cum_factors[:-1] - 1), age), lit(0)
    )

    received_total = money.reported(money.sum(when(is_received, col("billed"))))
    return (
        cells.groupBy(PAYER, month, age)
        .agg(
            _count_rows_where(is_received).alias("received_rows"),
            received_total.alias("received_total"),
            (_count_rows_where(is_received) * unreceived_ratio).alias("expected_rows"),
            F.round(received_total * unreceived_ratio, 2).alias("expected_total"),
            _count_rows_where(~is_received & (delay <= age + months_ahead)).alias(
                "actual_rows"
            ),
        )
        .drop("age")
    )


def _months_between(start: Column, end: Column) -> Column:
    return months_between(end, start).cast("int")


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("rows")).otherwise(0))


def _estimate_development_factors(
    receipts: DataFrame, prompt_share: float | None
) -> np.ndarray:
    """Estimate the monthly age-to-age development factors for invoice counts.

    The first development month is the largest and is seasonal, so its factor is fitted on the same
    calendar month of earlier years where available. Data is sparse beyond 12 months, so each later
    development year is pooled into a single monthly rate.
    """
    age = col("age")
    delay = col("delay")
    rows = col("rows")
    month_window = Window.partitionBy(age)
    month_prompt_share = _count_rows_where(delay == 0).over(month_window) / F.sum(
        rows
    ).over(month_window)
    weight = least(
        try_divide(month_prompt_share / _COMPLETENESS_THRESHOLD, lit(prompt_share)),
        lit(1),
    )
    triangle = receipts.groupBy(age, delay).agg(F.sum(rows).alias("rows"))
    weighted_triangle = triangle.withColumn("rows", rows * weight)
    seasonal_delay = when((age > 0) & (age % 12 == 0), delay)
    bin_counts = (
        weighted_triangle.select(posexplode(array(age, delay, seasonal_delay)), rows)
        .dropna()
        .groupBy("pos", "col")
        .agg(F.sum(rows))
        .collect()
    )
    ages = np.arange(max((months for _, months, _ in bin_counts), default=0) + 2)
    by_age, by_delay, by_seasonal_delay = histograms = np.zeros((3, len(ages)))
    for histogram_idx, months, count in bin_counts:
        histograms[histogram_idx, months] = count

    # Cumulative receipts at each age, counting only invoice months older than that age.
    cumulative = np.round(by_delay.cumsum() - by_age.cumsum(), 6)
    incremental = np.append(by_delay[1:], 0)
    if by_seasonal_delay[0]:
        cumulative[0], incremental[0] = by_seasonal_delay[:2]
    age_buckets = np.where(ages < 12, ages, ages // 12 * 12)
    log_growth = np.log1p(
        np.divide(
            incremental, cumulative, out=np.zeros(len(ages)), where=cumulative > 0
        )
    )
    rate = np.bincount(age_buckets, cumulative * log_growth) / np.maximum(
        np.bincount(age_buckets, cumulative), 1
    )
    return np.exp(np.where(cumulative > 0, rate[age_buckets], 0))


def unreceived_invoice_estimate(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    months_ahead: float = math.inf,
) -> DataFrame:
    """Estimate the accrual at ``cutoff`` for invoices issued but not yet received.

    Returns one row per payer and invoice month, with the count and amount received, the count and
    amount expected within ``months_ahead``, and the count actually received in that period.
    """
    return estimate_unreceived(read_invoices(spark, data_dir), cutoff, months_ahead)
