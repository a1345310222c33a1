"""Keyed invoice table maintenance: upserts, pruning, reconciliation and monthly partitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_get,
    bit_or,
    bool_or,
    col,
    count,
    lit,
    trunc,
    when,
    xxhash64,
)

from billsift import storage
from billsift.functions.money import Money
from billsift.operators.bloom import BloomFilter
from billsift.operators.fields import date_column, cast_amounts
from billsift.operators.skew import Lookup
from billsift.operators.staging import stage
from billsift.plans.batch_run import KEYED_TABLE
from billsift.plans.flags import ABOVE_AVERAGE, FINDINGS, LATE, flag_findings
from billsift.plans.versions import VERSION_COLUMNS, latest_versions
from billsift.schema import (
    FIELDS,
    INVOICE_DDL,
    INVOICE_DATE,
    INVOICE_NUMBER,
    RECEIVED_DATE,
    TOTAL,
    VENDOR,
    VERSION_FIELDS,
)
from billsift.sinks.folders import (
    finish_partition_swaps,
    replace_folder,
    overwrite_partitions,
)
from billsift.sinks.keyed_table import KeyedTable, upsert_invoices
from billsift.sources.tables import read_invoices, read_store, read_updates

MONTH = "received_month"


def versioned_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return a keyed invoice table in which an older version never overwrites a newer one."""
    schema_ddl = f"{INVOICE_DDL}, {VERSION_COLUMNS}"
    return KeyedTable(
        spark, storage.join(out_dir, KEYED_TABLE), schema_ddl, newest_by=VERSION_FIELDS
    )


def apply_updates(store: DataFrame, updates: DataFrame, out_dir: str) -> DataFrame:
    """Upsert updates into a table seeded from ``store`` and return each row with its outcome."""
    table = versioned_table(store.sparkSession, out_dir).seed(store)
    upsert_invoices(
        table, cast_amounts(updates), out_dir, storage.unique_name("updates")
    )
    stored_keys = store.select(INVOICE_NUMBER, lit(True).alias("known"))
    outcome = (
        when(col("update_id").isNull(), "kept")
        .when(col("known"), "replaced")
        .otherwise("inserted")
    )
    return (
        table.read()
        .join(stored_keys, INVOICE_NUMBER, "left")
        .select(*FIELDS, outcome.alias("outcome"))
    )


def apply_findings(store: DataFrame, invoices: DataFrame, out_dir: str) -> DataFrame:
    """Upsert the above-average and then the late invoices into a table started from ``store``."""
    path = storage.join(out_dir, KEYED_TABLE)
    schema_ddl = f"{INVOICE_DDL}, origin string"
    table = KeyedTable(store.sparkSession, path, schema_ddl)
    table.seed(store.withColumn("origin", lit("kept")))
    flagged = stage(flag_findings(invoices).where(_is_flagged()))
    for finding in FINDINGS:
        updates = flagged.where(finding).select(*FIELDS, lit(finding).alias("origin"))
        upsert_invoices(table, updates, out_dir, storage.unique_name(finding))
    return table.read()


def prune_unflagged(table: KeyedTable, invoices: DataFrame) -> DataFrame:
    """Delete stored invoices that appear unflagged in the export and return every row's outcome."""
    with_flags = flag_findings(
        invoices.select(INVOICE_NUMBER, VENDOR, TOTAL, INVOICE_DATE, RECEIVED_DATE)
    )
    export_flags = with_flags.groupBy(INVOICE_NUMBER).agg(
        bool_or(_is_flagged()).alias("flagged")
    )
    is_flagged = col("flagged")
    outcome = (
        when(is_flagged, "flagged").when(~is_flagged, "deleted").otherwise("absent")
    )
    stored_keys = table.read().select(INVOICE_NUMBER)
    outcomes = stage(
        stored_keys.join(export_flags, INVOICE_NUMBER, "left").select(
            INVOICE_NUMBER, outcome.alias("outcome")
        )
    )
    table.delete(outcomes.where(col("outcome") == "deleted"))
    return outcomes


def compare_with_export(store: DataFrame, invoices: DataFrame) -> DataFrame:
    """Report per invoice number whether the stored row matches an export row, and what differs.

    Each export row is reduced to a bitmask of the fields that match the stored row. If the table is
    too large to broadcast, a Bloom filter ensures that only export rows with a possible key match
    are shuffled with all their fields. The rest are only counted.
    """
    prefixed_cols = (col(name).alias(f"stored_{name}") for name in FIELDS)
    store_lookup = Lookup(
        store.select(INVOICE_NUMBER, *prefixed_cols), [INVOICE_NUMBER], stored=True
    )
    match_mask = sum(
        col(name).eqNullSafe(col(f"stored_{name}")).cast("int") * (1 << bit)
        for bit, name in enumerate(FIELDS)
    )
    candidates = cast_amounts(invoices).where(col(INVOICE_NUMBER).isNotNull())
    key_markers = store.select(INVOICE_NUMBER, lit(None), lit(True))
    if not store_lookup.is_small:
        key_hash = xxhash64(INVOICE_NUMBER)
        unmatched, candidates = BloomFilter.of(
            store, key_hash, store_lookup.row_count
        ).split(candidates, key_hash)
        key_markers = key_markers.union(
            unmatched.select(INVOICE_NUMBER, lit(0), lit(False))
        )
    comparisons = store_lookup.join(candidates, "left").select(
        INVOICE_NUMBER, match_mask.alias("agreeing"), lit(False).alias("in_store")
    )
    state = (
        when(count("agreeing") == 0, "store_only")
        .when(~bool_or("in_store"), "export_only")
        .when(F.max("agreeing") == (1 << len(FIELDS)) - 1, "same")
        .otherwise("changed")
    )
    mismatched_fields = F.filter(
        lit(list(FIELDS)), lambda _, bit: bit_get("seen", bit) == 0
    )
    changed_fields = when(col("state") == "changed", array_join(mismatched_fields, ","))
    return (
        comparisons.union(key_markers)
        .groupBy(INVOICE_NUMBER)
        .agg(
            count("agreeing").alias("export_rows"),
            state.alias("state"),
            bit_or("agreeing").alias("seen"),
        )
        .select(
            INVOICE_NUMBER,
            "export_rows",
            "state",
            changed_fields.alias("changed_fields"),
        )
    )


class MonthlyTable:
    """A Parquet table with one row per invoice number, partitioned by month of receipt."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def seed(self, invoices: DataFrame) -> "MonthlyTable":
        """Create the table from typed invoices if it does not exist."""
        if not storage.exists(self.spark, self.path):
            replace_folder(_with_month(invoices), self.path, partition_by=MONTH)
        return self

    def read(self) -> DataFrame:
        """Read the stored invoices, including the month partition column."""
        return self.spark.read.schema(f"{INVOICE_DDL}, {MONTH} date").parquet(self.path)

    def refresh(self, updates: DataFrame) -> DataFrame:
        """Upsert each invoice's latest version, rewriting only its old and new month partitions.

        Returns ``rows_before`` and ``touched`` per month. Rerun an interrupted refresh to
        complete it.
        """
        finish_partition_swaps(self.spark, self.path)
        stored = self.read()
        latest = stage(_with_month(latest_versions(updates)))
        incoming_keys = latest.select(INVOICE_NUMBER, MONTH, lit(True).alias("touched"))
        partition_stats = stage(
            stored.select(INVOICE_NUMBER, MONTH, lit(True).alias("stored"))
            .join(incoming_keys.drop(MONTH), INVOICE_NUMBER, "left")
            .unionByName(incoming_keys, allowMissingColumns=True)
            .groupBy(MONTH)
            .agg(
                count("stored").alias("rows_before"),
                (count("touched") > 0).alias("touched"),
            )
        )
        # Collect just one value per month; filtering on literals enables partition pruning.
        month_rows = (
            partition_stats.where("touched").select(col(MONTH).cast("string")).collect()
        )
        affected_months = [month for (month,) in month_rows]
        partition_filter = col(MONTH).cast("string").isin(affected_months)
        if None in affected_months:
            partition_filter |= col(MONTH).isNull()
        unchanged = stored.where(partition_filter).join(
            latest, INVOICE_NUMBER, "left_anti"
        )
        overwrite_partitions(
            unchanged.unionByName(latest), self.path, MONTH, affected_months
        )
        return partition_stats


def refresh_months(table: MonthlyTable, updates: DataFrame) -> DataFrame:
    """Refresh the table, then read it back to report monthly row counts before and after."""
    before = table.refresh(updates)
    after = table.read().select(MONTH, TOTAL, lit(True).alias("stored"))
    money = Money.of(after, TOTAL)
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy(MONTH)
        .agg(
            F.max("rows_before").alias("rows_before"),
            count("stored").alias("rows_after"),
            money.reported(money.total(TOTAL)).alias("total_after"),
            F.max("touched").alias("touched"),
        )
    )


def _with_month(invoices: DataFrame) -> DataFrame:
    return invoices.select(
        *FIELDS, trunc(date_column(invoices, RECEIVED_DATE), "month").alias(MONTH)
    )


def _is_flagged() -> Column:
    return col(ABOVE_AVERAGE) | col(LATE)


def keyed_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each invoice in the update feed into the keyed table.

    An update replaces the whole stored row; updates without an invoice number are quarantined.
    Returns the table with each row's outcome: inserted, replaced or kept.
    """
    out_dir = out_dir or storage.new_work_path(spark, "upsert")
    return apply_updates(
        read_store(spark, data_dir), read_updates(spark, data_dir), out_dir
    )


def flagged_invoices_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the above-average and then the late invoices into the existing keyed table.

    Flagged rows without a number are set aside. Returns the table, in which ``origin`` names the
    finding that wrote each row last.
    """
    out_dir = out_dir or storage.new_work_path(spark, "upsert-findings")
    return apply_findings(
        read_store(spark, data_dir), read_invoices(spark, data_dir), out_dir
    )


def store_prune_unflagged(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete stored invoices that are no longer flagged.

    Upserts alone never remove a row. Invoices missing from the export cannot be evaluated and
    are retained. Returns each stored invoice number with its outcome.
    """
    path = storage.join(out_dir or storage.new_work_path(spark, "prune"), KEYED_TABLE)
    table = KeyedTable(spark, path).seed(read_store(spark, data_dir))
    return prune_unflagged(table, read_invoices(spark, data_dir))


def store_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the keyed table against the current export.

    Returns one row per invoice number in either source. A stored row that matches none of its
    export rows is marked ``changed``, with a list of the fields that match none of them.
    """
    return compare_with_export(
        read_store(spark, data_dir), read_invoices(spark, data_dir)
    )


def monthly_partition_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally merge the update feed into a table partitioned by month of receipt.

    Only affected partitions are rewritten. Returns one row per month, with its row counts before
    and after, its new total and whether it was rewritten.
    """
    path = storage.join(
        out_dir or storage.new_work_path(spark, "monthly"), "invoices_by_month"
    )
    table = MonthlyTable(spark, path).seed(read_store(spark, data_dir))
    return refresh_months(table, read_updates(spark, data_dir))
