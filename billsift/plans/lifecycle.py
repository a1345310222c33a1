"""Reconstruct invoice status history and transitions from the change feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    lead,
    lit,
    nullif,
    struct,
    when,
)

from billsift import storage
from billsift.functions.amounts import parse_accounting_amount, parse_amount
from billsift.functions.dates import MICROS_PER_HOUR, micros_between, utc_month
from billsift.functions.money import Money, turnover_contribution
from billsift.functions.text import fold, is_fuzzy_match
from billsift.operators.fields import typed
from billsift.operators.latest import latest_per_key
from billsift.operators.markov import absorption_probabilities
from billsift.operators.ordering import (
    lead_value,
    preceding_max,
    group_size,
    group_sum,
    position,
    lag_value,
    with_group_windows,
)
from billsift.operators.quantiles import medians
from billsift.operators.skew import Groups
from billsift.operators.staging import stage
from billsift.schema import (
    ACCOUNT,
    APPROVED_STATUSES,
    CANCELLED,
    INVOICE_NUMBER,
    PAID_IN_FULL,
    PAYER,
    REJECTED,
    STATUS,
    TOTAL,
    VENDOR,
    VERSION_FIELDS,
)
from billsift.sinks.folders import replace_folder
from billsift.sources.tables import read_store, read_updates

TERMINAL_STATUSES = {
    "p_paid": PAID_IN_FULL,
    "p_rejected": REJECTED,
    "p_cancelled": CANCELLED,
}

# Fields covered by an approval: who is paid how much, by whom and from which account.
APPROVED_FIELDS = (VENDOR, TOTAL, PAYER, ACCOUNT)

# This many simultaneous vendor and total changes indicate a placeholder number, such as "N/A".
_SHARED_NUMBER_SWITCHES = 3


def status_periods(
    updates: DataFrame, keys: Sequence[str] = (INVOICE_NUMBER,)
) -> DataFrame:
    """Collapse consecutive versions with the same status into one row, with its ``next_status``.

    Null is treated as a distinct status, and duplicate versions are counted once.
    """
    versions = updates.dropna(subset=list(keys)).select(*keys, *VERSION_FIELDS, STATUS)
    invoice_groups = Groups.of(versions, keys)
    history = with_group_windows(
        invoice_groups.distinct(versions),
        invoice_groups,
        VERSION_FIELDS,
        step=position(),
        steps=group_size(),
        status_before=lag_value(STATUS),
    )
    version_no = col("step")
    periods = with_group_windows(
        history.where(
            (version_no == 1) | ~col(STATUS).eqNullSafe(col("status_before"))
        ),
        invoice_groups,
        VERSION_FIELDS,
        period_no=position(),
        valid_to=lead_value("changed_at"),
        next_step=lead_value("step"),
        next_status=lead_value(STATUS),
    )
    return periods.select(
        *keys,
        col("period_no").cast("int"),
        STATUS,
        col("changed_at").alias("valid_from"),
        "valid_to",
        (coalesce("next_step", col("steps") + 1) - version_no).alias("updates"),
        "next_status",
    )


def status_transitions(
    updates: DataFrame, keys: Sequence[str] = (INVOICE_NUMBER,)
) -> DataFrame:
    """Return one row per transition between non-null statuses, with its duration in ``micros``."""
    periods = status_periods(updates.where(col(STATUS).isNotNull()), keys)
    return periods.where(col("next_status").isNotNull()).select(
        *keys,
        col(STATUS).alias("from_status"),
        col("next_status").alias("to_status"),
        micros_between("valid_from", "valid_to").alias("micros"),
    )


def transition_times(updates: DataFrame) -> DataFrame:
    """Compute the count, mean duration and exact median duration of each transition type."""
    keys = ["from_status", "to_status"]
    transitions = stage(status_transitions(updates))
    total_hours = (
        F.sum(col("micros").cast("decimal(20,0)")).cast("double") / MICROS_PER_HOUR
    )
    stats = transitions.groupBy(*keys).agg(
        count("*").alias("transitions"),
        count_distinct(INVOICE_NUMBER).alias("invoice_count"),
        (total_hours / count("*")).alias("mean_hours"),
    )
    median_micros = medians(
        transitions.groupBy(*keys, "micros").count(),
        Groups.of(transitions, keys),
        "micros",
    )
    median_hours = (col("median").cast("double") / MICROS_PER_HOUR).alias(
        "median_hours"
    )
    return stats.join(median_micros.select(*keys, median_hours), keys)


def outcome_probabilities(updates: DataFrame) -> DataFrame:
    """Estimate outcome probabilities per vendor and non-terminal status from past transitions."""
    transitions = status_transitions(updates, (VENDOR, INVOICE_NUMBER))
    counts = transitions.groupBy(VENDOR, "from_status", "to_status").count()
    probabilities = absorption_probabilities(
        counts, [VENDOR], "from_status", "to_status", TERMINAL_STATUSES
    )
    return probabilities.withColumnsRenamed({"from_status": STATUS, "count": "moves"})


def find_post_approval_edits(updates: DataFrame) -> DataFrame:
    """Return one row per change to any of the ``APPROVED_FIELDS`` of an approved invoice.

    Earlier statuses and values are forward-filled for the comparison, so a missing value cannot
    mask an edit. Amounts are compared numerically (including accounting format), and other text by
    its alphanumeric characters. ``kind`` is "respelling" for a fuzzy vendor name match,
    "shared_number" if several invoices appear to use the same number, and "edit" otherwise.
    """
    fields = (STATUS, *APPROVED_FIELDS)
    versions = updates.where(col(INVOICE_NUMBER).isNotNull()).select(
        INVOICE_NUMBER, *VERSION_FIELDS, *fields
    )
    invoice_groups = Groups.of(versions, [INVOICE_NUMBER])
    known_values = {
        f"known_{field}": when(
            _normalize_field(field, col(field)).isNotNull(),
            struct(*VERSION_FIELDS, field),
        )
        for field in fields
    }
    history = with_group_windows(
        invoice_groups.distinct(versions).withColumns(known_values),
        invoice_groups,
        VERSION_FIELDS,
        **{f"before_{field}": preceding_max(f"known_{field}") for field in fields},
    )
    previous = {field: col(f"before_{field}")[field] for field in fields}
    changed = {
        f: _normalize_field(f, previous[f]) != _normalize_field(f, col(f))
        for f in APPROVED_FIELDS
    }
    is_similar_vendor = is_fuzzy_match(previous[VENDOR], col(VENDOR))
    is_different_invoice = changed[VENDOR] & ~is_similar_vendor & changed[TOTAL]
    history = with_group_windows(
        history.withColumn("switch", is_different_invoice.cast("long")),
        invoice_groups,
        VERSION_FIELDS,
        switches=group_sum("switch"),
    )
    edits = (
        struct(
            lit(field).alias("field_name"),
            previous[field].alias("old_value"),
            col(field).alias("new_value"),
            when(lit(field == VENDOR) & is_similar_vendor, "respelling")
            .when(col("switches") >= _SHARED_NUMBER_SWITCHES, "shared_number")
            .otherwise("edit")
            .alias("kind"),
            changed[field].alias("changed"),
        )
        for field in APPROVED_FIELDS
    )
    return (
        history.where(previous[STATUS].isin(*APPROVED_STATUSES))
        .select(
            INVOICE_NUMBER,
            *VERSION_FIELDS,
            previous[STATUS].alias("status_before"),
            inline(array(*edits)),
        )
        .where("changed")
        .drop("changed")
    )


def _normalize_field(field: str, text: Column) -> Column:
    """Normalize a raw field value for comparison, returning null if it is empty or unparseable."""
    if field == TOTAL:
        return coalesce(parse_amount(text), parse_accounting_amount(text))
    return nullif(fold(text), lit(""))


def closing_turnover(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute each payer's invoice count and turnover as of every month end.

    Each version is posted in the month it takes effect and reversed in the month it is superseded.
    Cumulative sums of these deltas cover all months without expanding invoices to a row per month.
    """
    month = col("month")
    baseline_month = lit("0001-01-01").cast("date")
    fields = (INVOICE_NUMBER, PAYER, STATUS, TOTAL)
    changes = typed(updates, *fields, *VERSION_FIELDS).withColumn(
        "month", utc_month("changed_at")
    )
    monthly_latest = latest_per_key(
        changes.dropna(subset=[INVOICE_NUMBER]),
        [INVOICE_NUMBER, "month"],
        VERSION_FIELDS,
    )
    versions = monthly_latest.select(*fields, month).union(
        store.select(*fields, baseline_month)
    )

    valid_to = lead(month).over(Window.partitionBy(INVOICE_NUMBER).orderBy(month))
    contribution = col("effect")
    totals = changes.select(TOTAL).union(store.select(TOTAL))
    money = Money.of(totals, TOTAL)
    posting = struct(month, lit(1).alias("invoices"), contribution)
    reversal = struct(
        col("until").alias("month"),
        lit(-1).alias("invoices"),
        money.times(contribution, -1).alias("effect"),
    )
    monthly_deltas = (
        versions.withColumns(
            {"until": valid_to, "effect": money.exact(turnover_contribution())}
        )
        .select(PAYER, inline(array(posting, reversal)))
        .where(month.isNotNull())
        .groupBy(PAYER, month)
        .agg(
            F.sum("invoices").alias("invoices"), money.sum(contribution).alias("effect")
        )
    )

    payer_window = Window.partitionBy(PAYER).orderBy(month)
    balances = monthly_deltas.select(
        PAYER,
        month,
        lead(month).over(payer_window).alias("until"),
        F.sum("invoices").over(payer_window).alias("invoice_count"),
        money.reported(money.sum(contribution, payer_window)).alias("turnover"),
    ).where(col("invoice_count") > 0)
    closing_months = changes.agg(collect_set(month)).scalar()
    covered_months = F.filter(
        "closing_months", lambda m: (m >= month) & coalesce(m < col("until"), lit(True))
    )
    return balances.withColumn("closing_months", closing_months).select(
        explode(covered_months).alias("closing_month"),
        PAYER,
        "invoice_count",
        "turnover",
    )


def invoice_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each invoice's status history as validity periods (SCD Type 2).

    The keyed table holds only current state. Consecutive versions with the same status form one
    period, ordered by event time rather than arrival. The current period has a null ``valid_to``.
    """
    out_dir = out_dir or storage.new_work_path(spark, "history")
    history = status_periods(read_updates(spark, data_dir)).drop("next_status")
    return replace_folder(history, storage.join(out_dir, "status_history"))


def status_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure status transition times to find bottlenecks in the approval process.

    Returns one row per pair of consecutive statuses, with transition and invoice counts and the
    mean and exact median duration in hours.
    """
    return transition_times(read_updates(spark, data_dir))


def status_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that an in-progress invoice ends up paid, rejected or cancelled.

    Each vendor's observed transitions form a Markov chain, which is solved exactly. Returns one row
    per vendor and status. Any remaining probability is that of never reaching a terminal status.
    """
    return outcome_probabilities(read_updates(spark, data_dir))


def edits_after_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes to an invoice's vendor, total, payer or account after approval.

    Such edits can lead to unauthorised payments. Returns one row per version and changed field,
    with the old and new values. ``kind`` flags spelling variants and shared invoice numbers.
    """
    return find_post_approval_edits(read_updates(spark, data_dir))


def month_end_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed to reconstruct each payer's turnover at every month end.

    Uses each invoice's latest version as of that month, falling back to its stored row. Returns
    one row per month and payer, with the invoice count and turnover.
    """
    return closing_turnover(read_store(spark, data_dir), read_updates(spark, data_dir))
