"""Tests for the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    spark_partition_id,
    translate,
    when,
)

from billsift import settings
from billsift.catalog import jobs
from billsift.plans import flags, lifecycle, vendors
from billsift.sources.csv_files import read_lines
from billsift.sources.tables import read_invoices, read_updates
from tests.support import session_settings

JOBS = jobs()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("receipt_gap_months", 3, 0),
        ("unreadable_amount_recovery", 3, 0),
        ("received_over_one_year_count", 2, 1),
        ("vendor_average", 2, 1),
        ("late_receipt_trend", 4, 1),
        ("first_digit_screen", 2, 1),
        ("approx_amount_quantiles", 2, 1),
    ],
)
def test_job_uses_single_scan_with_column_pruning(
    spark, small_dir, plan_of, name, columns, shuffles
):
    plan = plan_of(JOBS[name](spark, small_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) == columns
    assert count_operators(plan, "Exchange") == shuffles
    assert "Python" not in plan


def test_received_late_avoids_shuffle_and_parses_each_date_once(
    spark, small_dir, plan_of
):
    plan = plan_of(flags.received_late(read_invoices(spark, small_dir)))
    assert count_operators(plan, "Exchange") == 0
    assert plan.count("regexp_replace") == 2


def test_above_average_broadcasts_small_vendor_averages_table(
    spark, small_dir, plan_of
):
    plan = plan_of(flags.above_average(read_invoices(spark, small_dir)))
    assert count_operators(plan, "BroadcastHashJoin") == 1
    assert count_operators(plan, "Exchange") == 0


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_vendor", ["Big Supplies", None])
def test_skewed_vendor_is_spread_across_partitions_without_sorting(
    spark, plan_of, hot_vendor
):
    vendor = when(col("id") % 2 == 0, lit(hot_vendor)).otherwise(F.hex(col("id") % 400))
    invoices = spark.range(0, 6400, 1, 32).select(
        vendor.alias("invoicevendorname"),
        col("id").cast("double").alias("invoicetotal"),
    )
    with session_settings(spark, {settings.BROADCAST_BYTES: "2000"}):
        result = flags.flag_above_average(invoices)
    plan = plan_of(result)
    assert (
        count_operators(plan, "ShuffledHashJoin") == 1
        and count_operators(plan, "Sort") == 0
    )
    per_partition = result.groupBy(spark_partition_id()).agg(
        F.count("*"), count_if("above_average")
    )
    _, row_counts, flagged_counts = zip(*per_partition.collect())
    assert sum(row_counts) == 6400 and max(row_counts) < 1600
    assert sum(flagged_counts) == (3200 if hot_vendor else 1600)


def test_status_periods_uses_single_shuffle(spark, small_dir, plan_of):
    plan = plan_of(lifecycle.status_periods(read_updates(spark, small_dir)))
    assert count_operators(plan, "Exchange") == 1


def test_above_average_sql_scans_twice_and_joins_once(spark, small_dir, plan_of):
    plan = plan_of(flags.above_vendor_average_sql(spark, small_dir))
    assert (
        count_operators(plan, "Scan parquet"),
        count_operators(plan, r"\w+Join"),
    ) == (2, 1)


def test_pairs_for_name_with_many_variants_are_spread_across_partitions(spark):
    name = concat(lit("Acme"), translate(F.bin("id"), "01", ".-")).alias(
        "invoicevendorname"
    )
    pairs = vendors.find_similar_names(spark.range(3000).select(name))
    row_counts = [
        count for _, count in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == 4_498_500 and max(row_counts) < sum(row_counts) / 4


def test_line_numbering_does_not_materialize_line_text(spark, tmp_path, plan_of):
    (tmp_path / "export.csv").write_text("first\nsecond\n")
    (read_schema,) = re.findall(
        r"ReadSchema: (.*)", plan_of(read_lines(spark, str(tmp_path)))
    )
    assert "line_text" not in read_schema


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broadcast_bytes", ["2000", "1000000"])
def test_above_average_sql_spreads_skewed_vendor_across_partitions(
    spark, broadcast_bytes
):
    vendor = when(col("id") % 2 == 0, "Big Supplies").otherwise(F.hex(col("id") % 400))
    invoices = spark.range(0, 6400, 1, 32).select(
        vendor.alias("invoicevendorname"),
        col("id").cast("double").alias("invoicetotal"),
    )
    invoices.createOrReplaceTempView("skewed")
    with session_settings(spark, {settings.BROADCAST_BYTES: broadcast_bytes}):
        result = flags.above_average_in_view(spark, "skewed")
    row_counts = [
        count for _, count in result.groupBy(spark_partition_id()).count().collect()
    ]
    assert result.columns == invoices.columns
    assert sum(row_counts) == 3200 and max(row_counts) < 1000
