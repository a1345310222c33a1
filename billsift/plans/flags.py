"""Flags for invoices that exceed their vendor's average or were received over a year late."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    unix_date,
    when,
)

from billsift.functions.dates import is_late
from billsift.functions.money import Money, turnover_contribution
from billsift.operators.fields import (
    amount_column,
    date_column,
    evaluate_once,
    typed,
    cast_amounts,
)
from billsift.operators.skew import Groups, Lookup, lookup_join
from billsift.operators.staging import stage
from billsift.plans.versions import latest_versions
from billsift.schema import (
    INVOICE_DATE,
    INVOICE_NUMBER,
    RECEIVED_DATE,
    STATUS,
    TOTAL,
    TURNOVER_STATUSES,
    VENDOR,
)
from billsift.sources.tables import (
    INVOICE_VIEW,
    read_invoices,
    read_updates,
    register_invoices,
)

ABOVE_AVERAGE = "above_average"
LATE = "late"
FINDINGS = (ABOVE_AVERAGE, LATE)


def vendor_means(invoices: DataFrame) -> DataFrame:
    """Return row counts, mean total and the exact ``billed`` sum (a string) per non-null vendor."""
    money = Money.of(invoices, TOTAL)
    metrics = {
        "mean_total": money.mean("billed", "priced_rows"),
        "billed": money.text("billed"),
    }
    return _aggregate_by_vendor(invoices.dropna(subset=[VENDOR]), money).withColumns(
        metrics
    )


def _aggregate_by_vendor(invoices: DataFrame, money: Money) -> DataFrame:
    return (
        typed(invoices, VENDOR, TOTAL)
        .groupBy(VENDOR)
        .agg(
            count("*").alias("row_count"),
            count(TOTAL).alias("priced_rows"),
            money.total(TOTAL).alias("billed"),
        )
    )


def flag_above_average(invoices: DataFrame, money: Money | None = None) -> DataFrame:
    """Add ``above_average``: whether the total strictly exceeds the exact mean of its vendor."""
    money = money or Money.of(invoices, TOTAL)
    # Rows with a null vendor are never flagged, but are counted because null may be a hot key.
    vendor_lookup = Lookup(
        _aggregate_by_vendor(invoices, money), [VENDOR], group_sizes="row_count"
    )
    joined = vendor_lookup.join(cast_amounts(invoices), "left")
    exceeds_mean = money.exceeds_mean(money.exact(TOTAL), "billed", "priced_rows")
    is_above_average = col(VENDOR).isNotNull() & _null_to_false(exceeds_mean)
    return joined.select(*invoices.columns, is_above_average.alias(ABOVE_AVERAGE))


def flag_late(invoices: DataFrame) -> DataFrame:
    """Add ``late``: whether both dates are valid and receipt took more than a year."""
    with_dates = evaluate_once(
        invoices,
        _invoiced=date_column(invoices, INVOICE_DATE),
        _received=date_column(invoices, RECEIVED_DATE),
    )
    return with_dates.select(
        *invoices.columns, _null_to_false(is_late("_invoiced", "_received")).alias(LATE)
    )


def flag_findings(invoices: DataFrame) -> DataFrame:
    """Add both ``above_average`` and ``late``, with amounts as doubles."""
    return flag_late(flag_above_average(invoices))


def above_average(invoices: DataFrame) -> DataFrame:
    """Return invoices whose total is above their vendor's average, with amounts as doubles."""
    with_vendor = invoices.dropna(subset=[VENDOR, TOTAL])
    money = Money.of(invoices, TOTAL)
    vendor_lookup = Lookup(
        _aggregate_by_vendor(with_vendor, money), [VENDOR], group_sizes="row_count"
    )
    exceeds_mean = money.exceeds_mean(money.exact(TOTAL), "billed", "priced_rows")
    valid_invoices = evaluate_once(
        with_vendor, **{TOTAL: amount_column(with_vendor, TOTAL)}
    ).dropna(subset=[TOTAL])
    return cast_amounts(
        vendor_lookup.join(valid_invoices).where(exceeds_mean).select(*invoices.columns)
    )


def received_late(invoices: DataFrame) -> DataFrame:
    """Return invoices received more than a year after their date, with amounts as doubles."""
    return cast_amounts(flag_late(invoices).where(LATE).drop(LATE))


def explode_findings(invoices: DataFrame) -> DataFrame:
    """Return one row per invoice and applicable ``finding``."""
    finding = explode(array(*(when(col(name), name) for name in FINDINGS)))
    exploded = flag_findings(invoices).select(
        *invoices.columns, finding.alias("finding")
    )
    return exploded.where(col("finding").isNotNull())


def above_average_in_view(spark: SparkSession, view: str = INVOICE_VIEW) -> DataFrame:
    """Compute ``above_average`` with a correlated SQL subquery on a view of typed invoices.

    The subquery reads a ``Lookup``, so a hot vendor's invoices are never shuffled to a single task.
    """
    invoices = spark.table(view)
    with_vendor = invoices.dropna(subset=[VENDOR])
    money = Money.of(invoices, TOTAL)
    vendor_lookup = Lookup(
        _aggregate_by_vendor(with_vendor, money), [VENDOR], group_sizes="row_count"
    )
    invoice_rows, vendor_stats, join_keys = vendor_lookup.sides(with_vendor)
    join_condition = " AND ".join(f"vendor.{key} = invoice.{key}" for key in join_keys)
    joined = spark.sql(
        f"""
        SELECT invoice.*, (
            SELECT any_value(struct(billed, priced_rows))
            FROM {{vendors}} AS vendor
            WHERE {join_condition}
        ) AS peers
        FROM {{invoices}} AS invoice
        """,
        invoices=invoice_rows,
        vendors=vendor_stats,
    )
    exceeds_mean = money.exceeds_mean(
        money.exact(TOTAL), "peers.billed", "peers.priced_rows"
    )
    salt_columns = (key for key in join_keys if key != VENDOR)
    return (
        evaluate_once(joined, peers=col("peers"))
        .where(exceeds_mean)
        .drop("peers", *salt_columns)
    )


def above_trailing_mean(invoices: DataFrame, days: int = 365) -> DataFrame:
    """Return invoices above their vendor's mean over the ``days`` before the invoice date.

    Regular vendors use a single window. Hot vendors are pre-aggregated by day to bound the window
    partition size, and the trailing sums are then joined back to their invoices.
    """
    money = Money.of(invoices, TOTAL)

    def prepare_invoices(df: DataFrame) -> DataFrame:
        return (
            typed(df, INVOICE_NUMBER, VENDOR, INVOICE_DATE, TOTAL)
            .dropna(subset=[VENDOR, INVOICE_DATE, TOTAL])
            .withColumns({"rows": lit(1).cast("long"), "billed": money.exact(TOTAL)})
        )

    vendor_groups = Groups.of(invoices, [VENDOR])
    regular_rows, hot_rows = (
        vendor_groups.split(invoices) if vendor_groups.skewed else (invoices, None)
    )
    with_history = _with_trailing_sums(prepare_invoices(regular_rows), days, money)
    if hot_rows is not None:
        aggregates = count("*").alias("rows"), money.sum("billed").alias("billed")
        daily_totals = (
            prepare_invoices(hot_rows).groupBy(VENDOR, INVOICE_DATE).agg(*aggregates)
        )
        history = _with_trailing_sums(daily_totals, days, money).drop("rows", "billed")
        with_history = with_history.unionByName(
            lookup_join(prepare_invoices(hot_rows), history, [VENDOR, INVOICE_DATE])
        )
    return with_history.where(
        money.exceeds_mean("billed", "prior_billed", "prior_rows")
    ).select(
        INVOICE_NUMBER,
        VENDOR,
        col(INVOICE_DATE).alias("invoice_date"),
        TOTAL,
        "prior_rows",
        money.mean("prior_billed", "prior_rows").alias("prior_mean"),
    )


def _with_trailing_sums(df: DataFrame, days: int, money: Money) -> DataFrame:
    """Add per-vendor sums of ``rows`` and ``billed`` over the ``days`` before each row's date."""
    vendor_window = Window.partitionBy(VENDOR).orderBy("_day")
    # Subtract two cumulative sums: Spark updates them incrementally but recomputes a sliding frame per row.
    frames = [
        vendor_window.rangeBetween(Window.unboundedPreceding, -offset)
        for offset in (1, days + 1)
    ]
    cumulative_count, expired_count = (
        coalesce(F.sum("rows").over(frame), lit(0)) for frame in frames
    )
    trailing_sums = {
        "prior_rows": cumulative_count - expired_count,
        "prior_billed": money.subtract(
            *(money.sum("billed", frame) for frame in frames)
        ),
    }
    return (
        df.withColumn("_day", unix_date(INVOICE_DATE))
        .withColumns(trailing_sums)
        .drop("_day")
    )


def flag_changes(invoices: DataFrame, updates: DataFrame) -> DataFrame:
    """The invoice numbers whose above-average flag is raised or cleared by the updates.

    Both states are judged in one pass, over rows marked with the states that they belong to.
    """

    def aggregate_state(state: str) -> Column:
        total = when(col(state), col(TOTAL))
        aggregates = money.total(total).alias("billed"), count(total).alias("rows")
        return struct(*aggregates).alias(f"sums_{state}")

    def is_flagged(state: str) -> Column:
        sums = col(f"sums_{state}")
        return col(state) & money.exceeds_mean(
            money.exact(TOTAL), sums["billed"], sums["rows"]
        )

    states = ("before", "after")
    tagged_rows = stage(
        _mark_before_and_after(invoices, updates).dropna(subset=[VENDOR, TOTAL])
    )
    money = Money.of(tagged_rows, TOTAL)
    vendor_stats = tagged_rows.groupBy(VENDOR).agg(
        count("*").alias("rows"), *map(aggregate_state, states)
    )
    change_type = when(col("after"), "raised").otherwise("cleared")
    return (
        Lookup(vendor_stats, [VENDOR], group_sizes="rows")
        .join(tagged_rows.where(col(INVOICE_NUMBER).isNotNull()))
        .where(is_flagged("before") | is_flagged("after"))
        .groupBy(INVOICE_NUMBER, "updated")
        .agg(*(bool_or(is_flagged(state)).alias(state) for state in states))
        .where(col("before") != col("after"))
        .select(INVOICE_NUMBER, change_type.alias("flag_change"), "updated")
    )


def _mark_before_and_after(invoices: DataFrame, updates: DataFrame) -> DataFrame:
    """Union export rows and latest versions, tagged as current ``before`` or ``after`` updates."""
    columns = (INVOICE_NUMBER, VENDOR, TOTAL)
    true_lit = lit(True)
    false_lit = lit(False)
    latest = stage(
        latest_versions(updates, VENDOR, TOTAL).select(
            *columns, true_lit.alias("updated")
        )
    )
    update_lookup = Lookup(
        latest.select(INVOICE_NUMBER, "updated"), [INVOICE_NUMBER], stored=True
    )
    is_updated = _null_to_false(col("updated"))
    return (
        update_lookup.join(typed(invoices, *columns), "left")
        .withColumns({"updated": is_updated, "before": true_lit, "after": ~is_updated})
        .unionByName(latest.withColumns({"before": false_lit, "after": true_lit}))
    )


def build_scorecard(invoices: DataFrame) -> DataFrame:
    """Return the mean total, finding counts and turnover for each vendor."""
    with_vendor = invoices.select(
        VENDOR, TOTAL, STATUS, INVOICE_DATE, RECEIVED_DATE
    ).dropna(subset=[VENDOR])
    money = Money.of(invoices, TOTAL)
    flagged = flag_late(flag_above_average(with_vendor, money))
    has_turnover = bool_or(col(STATUS).isin(*TURNOVER_STATUSES))
    return flagged.groupBy(VENDOR).agg(
        count("*").alias("row_count"),
        money.mean(money.total(TOTAL), count(TOTAL)).alias("mean_total"),
        count_if(ABOVE_AVERAGE).alias("above_rows"),
        count_if(LATE).alias("late_rows"),
        count_if(col(ABOVE_AVERAGE) & col(LATE)).alias("both_rows"),
        when(has_turnover, money.reported(money.total(turnover_contribution()))).alias(
            "turnover"
        ),
    )


def _null_to_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def vendor_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's threshold for the above-average flag.

    Returns one row per vendor name with its row count, count of valid totals and mean total.
    """
    return vendor_means(read_invoices(spark, data_dir)).drop("billed")


def above_vendor_average_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the above-average invoices with a correlated query on the SQL view ``Inv``.

    For those who work in SQL. It returns the rows of ``above_vendor_average`` and writes nothing.
    """
    register_invoices(cast_amounts(read_invoices(spark, data_dir)))
    return above_average_in_view(spark)


def above_trailing_average(
    spark: SparkSession, data_dir: str, days: int = 365
) -> DataFrame:
    """Compare each invoice with its vendor's trailing average over the preceding ``days``.

    Unlike the overall mean, this threshold tracks price changes and ignores later invoices.
    Returns the invoices above it, with the row count and mean of their trailing window.
    """
    return above_trailing_mean(read_invoices(spark, data_dir), days)


def above_average_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work out which invoice numbers the feed moves into or out of the above-average finding.

    A new version shifts its vendor's mean, so the flag can also flip on an invoice that was not
    ``updated`` itself. Consumers need to hear of these numbers only.
    """
    return flag_changes(read_invoices(spark, data_dir), read_updates(spark, data_dir))


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each vendor in one row: mean total, counts of both finding types and turnover.

    Intended as input to supplier negotiations. Turnover is null for a vendor with no paid or
    failed invoices.
    """
    return build_scorecard(read_invoices(spark, data_dir))
