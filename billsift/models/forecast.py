"""Forecast monthly invoice volume."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    lit,
    map_from_arrays,
    months_between,
    posexplode,
    trunc,
    when,
)

from billsift.models.features import DEFAULT_CUTOFF
from billsift.operators.fields import typed
from billsift.operators.staging import stage
from billsift.schema import PAYER, RECEIVED_DATE
from billsift.sources.tables import read_invoices

# A month or year below this fraction of a later period's count may mark the start of data
# collection or contain only outlier dates. The larger the shortfall, the lower its weight.
_COMPLETENESS_THRESHOLD = 0.25
_TOLERANCE = 1e-12


def forecast_intake(invoices: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Return forecast and actual invoice counts per payer for the 12 months from ``cutoff``.

    A single payer's monthly counts are too noisy to estimate trend or seasonality, so both are
    fitted on the pooled counts and the forecast is allocated by each payer's historical share. All
    months before the cutoff are used, weighted by their estimated completeness.
    """
    start_month = trunc(lit(cutoff).cast("date"), "month")
    month = col("month")
    counts = stage(
        typed(invoices, PAYER, RECEIVED_DATE)
        .dropna()
        .groupBy(PAYER, trunc(RECEIVED_DATE, "month").alias("month"))
        .count()
        .withColumn("month", months_between(month, start_month).cast("int"))
    )
    monthly_totals = dict(counts.where(month < 0).groupBy(month).sum("count").collect())
    first_month = min(monthly_totals, default=-1) // 12 * 12
    history = np.array(
        [monthly_totals.get(m, 0) for m in range(first_month, 0)]
    ).reshape(-1, 12)
    weights = _completeness_weights(history) * _completeness_weights(
        history.sum(axis=1, keepdims=True)
    )
    forecast_factors = _forecast_next_year(history, weights) / max(
        (weights * history).sum(), 1
    )

    weight_map = map_from_arrays(
        lit(np.array(list(monthly_totals), np.int32)),
        lit(weights.ravel()[list(monthly_totals)]),
    )
    weighted_count = F.sum(weight_map[month] * col("count"))
    actual_counts = (
        F.sum(when(month == offset, col("count")).otherwise(0)) for offset in range(12)
    )
    return (
        counts.groupBy(PAYER)
        .agg(weighted_count.alias("past_rows"), array(*actual_counts).alias("actual"))
        .dropna()
        .select("*", posexplode(lit(forecast_factors)).alias("ahead", "factor"))
        .select(
            PAYER,
            add_months(start_month, col("ahead")).alias("forecast_month"),
            (col("past_rows") * col("factor")).alias("forecast_rows"),
            col("actual")[col("ahead")].alias("actual_rows"),
        )
    )


def _completeness_weights(counts: np.ndarray) -> np.ndarray:
    """Weight each count, up to 1, relative to its column's maximum from that row onwards."""
    reverse_cummax = np.maximum.accumulate(counts[::-1])[::-1]
    return (
        np.minimum((counts + 1) / (_COMPLETENESS_THRESHOLD * reverse_cummax + 1), 1)
        ** 8
    )


def _forecast_next_year(history: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Alternately fit a linear annual trend and monthly seasonality, then extrapolate one year."""
    years = np.arange(-len(history), 0)
    seasonality = np.full(12, 1 / 12)
    while True:
        exposure = weights @ seasonality
        yearly_totals = (weights * history).sum(axis=1)
        mean_year = years @ exposure / exposure.sum()
        mean_total = yearly_totals.sum() / exposure.sum()
        # Damp the slope until there are about two complete years of history.
        slope = (
            (years - mean_year)
            @ yearly_totals
            / max((years - mean_year) ** 2 @ exposure, 0.4)
        )
        trend = np.maximum(mean_total + slope * (years - mean_year), 0)
        shares = (weights * history).sum(axis=0) / np.maximum(
            trend @ weights, _TOLERANCE
        )
        prev_seasonality = seasonality
        seasonality = shares / shares.sum() if shares.any() else seasonality
        if np.abs(seasonality - prev_seasonality).max() < _TOLERANCE:
            return max(mean_total - slope * mean_year, 0) * seasonality
        seasonality = (seasonality + prev_seasonality) / 2


def monthly_intake_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each payer's invoice volume for the 12 months from ``cutoff``.

    Returns one row per payer and month, with the forecast count and the actual count from the
    export for backtesting.
    """
    return forecast_intake(read_invoices(spark, data_dir), cutoff)
