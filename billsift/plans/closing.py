"""Monthly close: roll each payer's accounts payable forward from opening to closing balance."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count_if,
    explode,
    inline,
    isnotnull,
    lead,
    struct,
    when,
)

from billsift import storage
from billsift.functions.dates import utc_month
from billsift.functions.money import Money
from billsift.operators.fields import union_by_name, typed
from billsift.operators.latest import latest_per_key
from billsift.operators.ordering import lag_value, with_group_windows
from billsift.operators.skew import Groups
from billsift.operators.staging import stage, stage_and_measure
from billsift.schema import (
    INVOICE_NUMBER,
    PAID_AMOUNT,
    PAYER,
    REFUSED_STATUSES,
    STATUS,
    TOTAL,
    VERSION_FIELDS,
)
from billsift.sinks.folders import replace_folder
from billsift.sources.tables import read_store, read_updates

MONTH = "closing_month"
MOVEMENTS = ("billed", "paid", "transferred", "adjusted")


class UnbalancedJournalError(RuntimeError):
    """Raised when the journal does not reconcile an opening balance with its closing balance."""


def roll_forward(store: DataFrame, updates: DataFrame, out_dir: str) -> DataFrame:
    """Return ``opening``, the ``MOVEMENTS`` and ``closing`` for each month and payer.

    Movements are aggregated from a journal, which is written to ``out_dir``. Balances are computed
    independently from the month-end invoice versions and must reconcile with the journal.
    """
    fields = (INVOICE_NUMBER, PAYER, STATUS, TOTAL, PAID_AMOUNT)
    changes = typed(
        updates.dropna(subset=[INVOICE_NUMBER]), *fields, *VERSION_FIELDS
    ).distinct()
    rows = stage(changes.unionByName(store.select(*fields), allowMissingColumns=True))
    money = Money.of(rows, TOTAL, PAID_AMOUNT)
    versions = _with_balances(rows, money)
    journal = stage(_journal(versions, money))

    months = updates.agg(collect_set(utc_month("changed_at"))).scalar()
    payers = versions.select(PAYER).distinct().withColumn("months", months)
    payer_months = payers.withColumn(MONTH, explode("months"))
    entries = (journal, _balance_changes(versions, money), payer_months)
    # Rows from the store have a null month, so they sort before the first month.
    ledger = (
        union_by_name(entries)
        .groupBy(MONTH, PAYER)
        .agg(*(money.sum(name).alias(name) for name in ("change", *MOVEMENTS)))
        .withColumn(
            "closing", money.sum("change", Window.partitionBy(PAYER).orderBy(MONTH))
        )
        .withColumn("opening", money.subtract("closing", "change"))
        .dropna(subset=[MONTH])
    )
    net_movement = money.subtract(
        reduce(money.add, ("billed", "transferred", "adjusted")), "paid"
    )
    mismatch_count = count_if(money.sortable(net_movement) != money.sortable("change"))
    ledger, metrics = stage_and_measure(ledger, unexplained=mismatch_count)
    if metrics["unexplained"]:
        raise UnbalancedJournalError(
            f"the journal does not explain {metrics['unexplained']} balances"
        )

    def cast_to_double(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.withColumns({name: money.to_double(name) for name in columns})

    replace_folder(
        cast_to_double(journal, *MOVEMENTS), storage.join(out_dir, "journal")
    )
    amount_columns = ("opening", *MOVEMENTS, "closing")
    return cast_to_double(ledger, *amount_columns).select(MONTH, PAYER, *amount_columns)


def _with_balances(rows: DataFrame, money: Money) -> DataFrame:
    """Add the month and the ``total``, ``settled`` and ``owed`` amounts in whole cents."""
    total, settled = (
        money.to_cents(money.or_zero(money.exact(name)))
        for name in (TOTAL, PAID_AMOUNT)
    )
    is_refused = col(STATUS).isin(*REFUSED_STATUSES)
    owed = when(is_refused, money.constant(0)).otherwise(
        money.subtract("total", "settled")
    )
    derived_columns = {
        MONTH: utc_month("changed_at"),
        "total": total,
        "settled": settled,
    }
    return rows.withColumns(derived_columns).withColumn("owed", owed)


def _journal(versions: DataFrame, money: Money) -> DataFrame:
    """Build one journal entry per update, plus an offsetting entry if the payer changes."""

    def build_entry(payer: Column, **amounts: Column) -> Column:
        values = (
            amounts.get(name, money.constant(0)).alias(name) for name in MOVEMENTS
        )
        return struct(payer.alias(PAYER), *values)

    previous = col("before")
    payer_changed = previous.isNotNull() & ~previous[PAYER].eqNullSafe(col(PAYER))
    billed = money.or_zero(when(previous.isNull(), col("total")))
    paid = money.subtract("settled", money.or_zero(previous["settled"]))
    expected_owed = money.subtract(
        money.add(money.or_zero(previous["owed"]), billed), paid
    )
    entry = build_entry(
        col(PAYER),
        billed=billed,
        paid=paid,
        transferred=money.or_zero(when(payer_changed, previous["owed"])),
        adjusted=money.subtract("owed", expected_owed),
    )
    offset_entry = when(
        payer_changed,
        build_entry(previous[PAYER], transferred=money.times(previous["owed"], -1)),
    )
    states = versions.withColumn("state", struct(PAYER, "settled", "owed"))
    return (
        with_group_windows(
            states,
            Groups.of(versions, [INVOICE_NUMBER]),
            VERSION_FIELDS,
            before=lag_value("state"),
        )
        .dropna(subset=["update_id"])
        .select(
            "update_id",
            INVOICE_NUMBER,
            MONTH,
            inline(array_compact(array(entry, offset_entry))),
        )
    )


def _balance_changes(versions: DataFrame, money: Money) -> DataFrame:
    """Emit each invoice's month-end balance as a ``change``, reversing it when superseded."""
    balances = versions.select(INVOICE_NUMBER, MONTH, *VERSION_FIELDS, PAYER, "owed")
    month_end = latest_per_key(balances, [INVOICE_NUMBER, MONTH], VERSION_FIELDS)
    next_version_month = lead(MONTH).over(
        Window.partitionBy(INVOICE_NUMBER).orderBy(MONTH)
    )
    entry = struct(MONTH, col("owed").alias("change"))
    reversal = struct(
        col("until").alias(MONTH), money.times("owed", -1).alias("change")
    )
    entries = array_compact(array(entry, when(isnotnull("until"), reversal)))
    return month_end.withColumn("until", next_version_month).select(
        PAYER, inline(entries)
    )


def payables_roll_forward(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each payer's accounts payable roll-forward for every month in the update feed.

    The closing balance is opening + billed + transferred + adjusted - paid. Each entry is written
    to ``journal`` with the ID of the update that produced it.
    """
    out_dir = out_dir or storage.new_work_path(spark, "monthly-close")
    return roll_forward(
        read_store(spark, data_dir), read_updates(spark, data_dir), out_dir
    )
