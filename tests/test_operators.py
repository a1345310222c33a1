"""Tests for the generic operators against native joins, windows and brute-force results."""

import random
import statistics
from datetime import date
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    lag,
    lead,
    least,
    lit,
    row_number,
    spark_partition_id,
)

from billsift import schema, storage
from billsift.operators import components, ordering, skew
from billsift.operators.fields import SchemaError, conform_to_schema, typed
from billsift.operators.latest import latest_per_key
from billsift.operators.quantiles import medians, percentiles
from billsift.operators.skew import Groups, Lookup, null_safe_join
from billsift.operators.staging import short_lived_stages, stage
from billsift.sinks.fan_out import fan_out
from tests.support import (
    assert_same_rows,
    connected_components,
    invoice,
    session_settings,
    table,
)


@pytest.fixture
def skewed(spark):
    rng = random.Random(3)
    keys = (
        ["hot"] * 200 + [None] * 100 + [f"key{rng.randrange(40)}" for _ in range(200)]
    )
    rng.shuffle(keys)
    rows = [
        (k, n, rng.randrange(9), rng.choice(["a", "b", None]))
        for n, k in enumerate(keys)
    ]
    return table(spark, rows, "key string, step long, value long, tag string")


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_null_safe_join(spark, skewed, how):
    lookup_df = table(
        spark, [("hot", 1), ("key1", 2), ("unused", 3)], "key string, figure int"
    )
    expected_df = null_safe_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(Lookup(lookup_df, ["key"]).join(skewed, how), expected_df)


@pytest.mark.parametrize("stored", [False, True])
def test_lookup_is_broadcast_only_below_size_threshold(spark, stored):
    long_text_df = table(spark, [("hot", "x" * 5000)], "key string, text string")
    with session_settings(spark, {"spark.billsift.broadcastBytes": "4000"}):
        assert not Lookup(long_text_df, ["key"], stored).is_small
        assert Lookup(long_text_df.select("key"), ["key"], stored).is_small


@pytest.mark.usefixtures("as_if_large")
def test_join_spreads_duplicate_hot_key_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 1200, 1, 12).select(lit("hot").alias("key"))
    lookup_df = table(spark, [("hot", 1)], "key string, figure int")
    joined_df = Lookup(lookup_df, ["key"]).join(stage(duplicates_df))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1200 and len(partition_sizes) > 1


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_count_is_bounded(skewed, monkeypatch):
    assert Groups.of(skewed, ["key"]).hot.count() == 2
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    assert Groups.of(skewed, ["key"]).hot.count() == 1


@pytest.mark.usefixtures("as_if_large")
def test_skewed_groups_beyond_hot_key_limit_are_still_split(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    df = spark.range(0, 2000, 1, 4).select(least(col("id") % 20, lit(5)).alias("key"))
    groups = Groups.of(df, ["key"])
    assert groups.hot.count() == 1
    assert groups.scatter(df).distinct().count() == 6 * 4


def build_scan_measures():
    return {
        "place": ordering.position(),
        "size": ordering.group_size(),
        "reached": ordering.running_sum("value"),
        "whole": ordering.group_sum("value"),
        "before": ordering.lag_value("tag"),
        "after": ordering.lead_value("tag"),
    }


def compute_with_native_window(df, *keys):
    partition_window = Window.partitionBy(*keys)
    ordered_window = partition_window.orderBy(desc("step"))
    return df.select(
        "*",
        row_number().over(ordered_window),
        count("*").over(partition_window),
        F.sum("value").over(ordered_window),
        F.sum("value").over(partition_window),
        lag("tag").over(ordered_window),
        lead("tag").over(ordered_window),
    )


@pytest.mark.usefixtures("at_any_size")
def test_group_windows_match_native_window(skewed):
    groups = Groups.of(skewed, ["key"])
    actual_df = ordering.with_group_windows(
        skewed, groups, [desc("step")], **build_scan_measures()
    )
    assert_same_rows(actual_df, compute_with_native_window(skewed, "key"))


@pytest.mark.usefixtures("at_any_size")
def test_global_windows_match_native_window(skewed):
    actual_df = ordering.with_global_windows(
        skewed, [desc("step")], **build_scan_measures()
    )
    assert_same_rows(actual_df, compute_with_native_window(skewed))


@pytest.mark.usefixtures("at_any_size")
def test_order_statistics_are_exact(skewed):
    values_by_key = {}
    for row in skewed.orderBy("step").collect():
        values_by_key.setdefault(row.key, []).append(row.step // 3)
    counts_df = skewed.groupBy("key", floor(col("step") / 3).alias("value")).count()
    groups = Groups.of(skewed, ["key"])
    assert_same_rows(
        medians(counts_df, groups, "value"),
        [(key, len(v), statistics.median(v)) for key, v in values_by_key.items()],
    )
    assert_same_rows(
        percentiles(counts_df, groups, "value", {"p90": 90}),
        [
            (key, len(v), v[-(-9 * len(v) // 10) - 1])
            for key, v in values_by_key.items()
        ],
    )


def test_latest_per_key_returns_whole_row_regardless_of_input_order(spark):
    rows = [("a", 1, "old", "x"), ("a", 2, None, "y"), ("a", 2, None, "z")]
    rows += [("b", None, "only", None)]
    for input_rows in (rows, rows[::-1]):
        versions_df = table(
            spark, input_rows, "key string, version int, first string, second string"
        )
        latest_df = latest_per_key(versions_df, ["key"], ["version"], rows=count("*"))
        assert_same_rows(
            latest_df, [("a", 2, None, "z", 3), ("b", None, "only", None, 1)]
        )


def build_graph_edges():
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(1000, 1400), 400)
    chain_edges = [(n, n + 1) for n in range(400)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    hub_edges = [(2999, n) for n in range(2000, 2300)]
    sparse_edges = [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(220)
    ]
    return chain_edges + hub_edges + sparse_edges + [(5000, 5000), (1, 0), (0, 1)]


@pytest.mark.usefixtures("at_any_size")
def test_connected_components_on_chains_hubs_and_sparse_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "MERGE_LINKS", 100)
    edges = build_graph_edges()
    component_by_node = connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual_df = components.connected_components(
            table(spark, edges, "a long, b long")
        )
    assert_same_rows(actual_df, expected)


def test_conform_to_schema_ignores_column_case_and_order(spark):
    row = invoice("I1", total="bad", paidamt=" 3 ")
    uppercase_df = table(spark, [row]).select(
        lit("x").alias("Clerk. `Note`"),
        *(col(f).alias(f.upper()) for f in schema.FIELDS[::-1]),
    )
    assert conform_to_schema(uppercase_df).schema == schema.INVOICE_SCHEMA
    expected = row | {"invoicetotal": None, "paidamt": 3.0, "Clerk. `Note`": "x"}
    assert conform_to_schema(uppercase_df, keep_extra=True).first().asDict() == expected


def test_conform_to_schema_reports_missing_and_duplicate_columns(spark):
    invalid_df = table(spark, []).drop("pono").select("*", col("org").alias("ORG"))
    with pytest.raises(SchemaError, match="pono, org"):
        conform_to_schema(invalid_df)


def test_type_casting_is_idempotent(spark):
    fields = ("invoicetotal", "invoicedate")
    typed_df = typed(
        table(spark, [invoice(total="1.5", invoicedate="1/2/2020")]), *fields
    )
    assert tuple(typed(typed_df, *fields).first()) == (1.5, date(2020, 1, 2))


def test_stage_writes_to_shared_folder(spark):
    shared_dir = (
        spark.conf.get(storage.SHARED_FOLDER, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = stage(spark.range(3)).inputFiles()
    assert files and all(
        urlparse(file).path.startswith(urlparse(shared_dir).path) for file in files
    )


def test_new_work_path_raises_on_cluster_without_shared_folder():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER):
        storage.new_work_path(
            SimpleNamespace(conf={}, sparkContext=stub_context), "any"
        )


def test_only_files_staged_inside_context_are_deleted_on_exit(spark):
    def create_staged_file():
        return stage(spark.range(3)).inputFiles()[0]

    files = [create_staged_file()]
    with short_lived_stages(spark):
        files += [
            create_staged_file(),
            *fan_out(spark, {"in another thread": create_staged_file}).values(),
        ]
        assert all(storage.exists(spark, file) for file in files)
    assert [storage.exists(spark, file) for file in files] == [True, False, False]
