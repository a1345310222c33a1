"""Forecast the week in which unpaid invoices will be settled.

Builds a life table by landmarking, using snapshots of the feed at the cutoff and at weekly
intervals before it. For each earlier snapshot, it counts how many pending invoices were settled in
each following week, up to the cutoff. Invoices still unpaid at the cutoff are right-censored and
contribute only the weeks in which they were observed.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    unix_micros,
    when,
)

from billsift import storage
from billsift.functions.dates import MICROS_PER_HOUR
from billsift.functions.money import Money
from billsift.operators.fields import typed
from billsift.operators.ordering import (
    lead_value,
    preceding_max,
    lag_value,
    with_group_windows,
)
from billsift.operators.skew import Groups
from billsift.operators.staging import stage
from billsift.plans.payables import amount_owed
from billsift.schema import (
    INVOICE_NUMBER,
    PAID_AMOUNT,
    PAID_IN_FULL,
    PAYER,
    PENDING_STATUSES,
    STATUS,
    TOTAL,
    VERSION_FIELDS,
)
from billsift.sinks.folders import replace_folder
from billsift.sources.tables import read_updates

_MICROS_PER_DAY = 24 * MICROS_PER_HOUR
_MICROS_PER_WEEK = 7 * _MICROS_PER_DAY
# Age bucket boundaries, in days since the invoice entered its current status.
_AGE_BUCKET_BOUNDS = (2, 4, 7, 10, 14, 21, 28, 35, 42, 49, 56, 70, 90)
# Sample size at which a group's own rate has the same weight as its parent group's rate.
_SHRINKAGE = 10


def forecast_outflow(updates: DataFrame, cutoff: str, weeks: int = 8) -> DataFrame:
    """Return weekly settlement probabilities for each invoice pending at ``cutoff`` (a UTC date).

    The probability depends on the invoice's status and its time in that status. Updates on or after
    the cutoff are used only for ``settled``, the actual outcome.
    """
    versions = stage(_get_pending_versions(updates, cutoff))
    pending = versions.where(col("nearest_view") == 0)
    money = Money.of(pending, TOTAL, PAID_AMOUNT)
    probabilities = _estimate_settlement_probabilities(versions, weeks)
    flat_index = (
        col("status_no") * probabilities.shape[1] + _age_bucket(lit(0))
    ) * weeks + col("week_no")
    return (
        pending.withColumn("week_no", explode(sequence(lit(1), lit(weeks))))
        .select(
            INVOICE_NUMBER,
            "week_no",
            PAYER,
            money.to_double(amount_owed(money)).alias("owed"),
            _settlement_week(lit(0)).eqNullSafe(col("week_no")).alias("settled"),
            element_at(lit(probabilities.ravel()), flat_index.cast("int")).alias(
                "probability"
            ),
        )
        .withColumn("expected_outflow", col("owed") * col("probability"))
    )


def _get_pending_versions(updates: DataFrame, cutoff: str) -> DataFrame:
    """Return the invoice versions that are pending in at least one snapshot.

    Times are relative to the cutoff. Snapshots (``*_view``) are indexed in weeks before it.
    """
    time = col("time")
    versions = typed(
        updates.dropna(subset=[INVOICE_NUMBER]),
        INVOICE_NUMBER,
        *VERSION_FIELDS,
        PAYER,
        STATUS,
        TOTAL,
        PAID_AMOUNT,
    )
    invoice_groups = Groups.of(
        updates.dropna(subset=[INVOICE_NUMBER]), [INVOICE_NUMBER]
    )
    cutoff_micros = unix_date(lit(cutoff).cast("date")) * _MICROS_PER_DAY
    history = with_group_windows(
        invoice_groups.distinct(versions).withColumn(
            "time", unix_micros("changed_at") - cutoff_micros
        ),
        invoice_groups,
        VERSION_FIELDS,
        until=lead_value("time"),
        status_before=lag_value(STATUS),
    ).withColumns(
        {
            "entered": when(~col(STATUS).eqNullSafe(col("status_before")), time),
            "earliness": when(col(STATUS) == PAID_IN_FULL, -time),
        }
    )
    history = with_group_windows(
        history, invoice_groups, VERSION_FIELDS, entered_before=preceding_max("entered")
    )
    descending_order = [desc(column) for column in VERSION_FIELDS]
    return (
        with_group_windows(
            history,
            invoice_groups,
            descending_order,
            soonest=preceding_max("earliness"),
        )
        .where(col(STATUS).isin(*PENDING_STATUSES))
        .where(coalesce(TOTAL, lit(0)) > coalesce(PAID_AMOUNT, lit(0)))
        .select(
            *(INVOICE_NUMBER, PAYER, TOTAL, PAID_AMOUNT),
            (array_position(lit(list(PENDING_STATUSES)), col(STATUS)) - 1).alias(
                "status_no"
            ),
            coalesce("entered", "entered_before").alias("since"),
            (-col("soonest")).alias("settled_at"),
            greatest(-floor(col("until") / _MICROS_PER_WEEK), lit(0)).alias(
                "nearest_view"
            ),
            (-floor(time / _MICROS_PER_WEEK) - 1).alias("furthest_view"),
        )
        .where(col("nearest_view") <= col("furthest_view"))
    )


def _age_bucket(snapshot: Column) -> Column:
    age = -snapshot * _MICROS_PER_WEEK - col("since")
    return sum(
        (age >= days * _MICROS_PER_DAY).cast("int") for days in _AGE_BUCKET_BOUNDS
    )


def _settlement_week(snapshot: Column) -> Column:
    return floor(col("settled_at") / _MICROS_PER_WEEK) + snapshot + 1


def _estimate_settlement_probabilities(versions: DataFrame, weeks: int) -> np.ndarray:
    """Return non-cumulative settlement probabilities indexed by status, age bucket and week."""
    snapshot = col("view")
    last_observed_week = least(snapshot, _settlement_week(snapshot), lit(weeks))
    cohort_counts = (
        versions.withColumn("view", explode(sequence("nearest_view", "furthest_view")))
        .where(snapshot > 0)
        .groupBy("status_no", _age_bucket(snapshot), last_observed_week)
        .agg(count("*"), count_if(_settlement_week(snapshot) == last_observed_week))
    )
    at_risk, settled = np.zeros(
        (2, len(PENDING_STATUSES), len(_AGE_BUCKET_BOUNDS) + 1, weeks)
    )
    for status, age_bucket, week, row_count, settled_count in cohort_counts.collect():
        at_risk[status, age_bucket, :week] += row_count
        settled[status, age_bucket, week - 1] += settled_count

    hazard = 0.0
    for pooled_axes in ((0, 1, 2), (1, 2), (2,), ()):
        events, exposure = (
            counts.sum(pooled_axes, keepdims=True) for counts in (settled, at_risk)
        )
        hazard = (events + _SHRINKAGE * hazard) / (exposure + _SHRINKAGE)
    return -np.diff(np.cumprod(1 - hazard, axis=2), prepend=1) + 0.0


def cash_outflow_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2025-05-01",
) -> DataFrame:
    """Forecast each payer's cash outflow for the eight weeks from ``cutoff``.

    Weekly totals are saved as ``weekly_outflow``. Returns one row per unpaid invoice and week, with
    the settlement probability and the actual outcome for backtesting.
    """
    forecast = forecast_outflow(read_updates(spark, data_dir), cutoff)
    weekly_totals = forecast.groupBy(PAYER, "week_no").agg(
        F.sum("probability").alias("expected_invoices"),
        F.round(F.sum("expected_outflow"), 2).alias("expected_outflow"),
    )
    out_dir = out_dir or storage.new_work_path(spark, "outflow")
    replace_folder(weekly_totals, storage.join(out_dir, "weekly_outflow"))
    return forecast
