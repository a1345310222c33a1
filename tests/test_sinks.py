"""Tests for folder, keyed table and topic sinks, focusing on write failures and idempotency."""

import random
import threading
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error

from billsift.schema import INVOICE_SCHEMA
from billsift.sinks.fan_out import SinkError, fan_out
from billsift.sinks.folders import AppendLog, replace_folder
from billsift.sinks.keyed_table import CassandraTable, KeyedTable, upsert_invoices
from billsift.sinks.preflight import MissingSinkError
from billsift.sinks.topics import FolderTopic, KafkaTopic, to_messages
from tests.support import assert_same_rows, invoice, table

COLUMNS = "key string, version int, value long"


def inject_write_failure(df):
    """Return a DataFrame that raises an error while it is being written."""
    return df.repartition(2).withColumn("value", raise_error(lit("lost")).cast("long"))


def test_replace_folder_can_overwrite_its_source(spark, tmp_path):
    path = str(tmp_path / "out")
    stored = replace_folder(spark.range(3), path)
    assert_same_rows(replace_folder(stored.where("id > 0"), path), [(1,), (2,)])


def test_replace_folder_preserves_existing_data_on_failure(spark, tmp_path):
    path = str(tmp_path / "out")
    df = table(spark, [("a", 1, 1)], COLUMNS)
    replace_folder(df, path)
    with pytest.raises(Exception, match="lost"):
        replace_folder(inject_write_failure(df), path)
    assert_same_rows(spark.read.parquet(path), df)


def test_append_log_is_idempotent_and_ignores_failed_writes(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), COLUMNS)
    df = table(spark, [("a", 1, 1)], COLUMNS)
    with pytest.raises(Exception, match="lost"):
        log.append(inject_write_failure(df), 1)
    assert log.read().isEmpty()
    for batch_id in (1, 1, 2):
        log.append(df, batch_id)
    assert (log.read().count(), log.read(2).count()) == (2, 1)


@pytest.mark.parametrize("size", [3, 50_000])
@pytest.mark.parametrize("newest_by", [(), ("version",)])
def test_small_upserts_are_consistent_across_table_sizes(
    spark, tmp_path, newest_by, size
):
    keyed_table = KeyedTable(spark, str(tmp_path), COLUMNS, ["key"], newest_by)
    keyed_table.seed(
        spark.range(0, size, 1, 1).selectExpr("id AS key", "5 AS version", "0 AS value")
    )
    keyed_table.upsert(table(spark, [("0", 9, 1), ("1", 2, 1), ("new", 1, 1)], COLUMNS))
    resolved_value = 0 if newest_by else 1
    changes = keyed_table.effect_of(1).select(
        "key", "before.value", col("after.value").alias("after")
    )
    assert_same_rows(changes, [("0", 0, 1), ("1", 0, resolved_value), ("new", None, 1)])

    keyed_table.upsert(table(spark, [("new", 1, 7)], COLUMNS))
    for df, total in (
        (keyed_table.read(before=2), 2 + resolved_value),
        (keyed_table.read(), 8 + resolved_value),
    ):
        assert_same_rows(df.agg(count("*"), F.sum("value")), [(size + 1, total)])


@pytest.mark.parametrize("newest_by", [(), ("version",)])
def test_keyed_table_upserts_and_deletes_match_reference_dict(
    spark, tmp_path, newest_by
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), COLUMNS, ["key"], newest_by, max_changes=2
    )
    rng, expected, states = random.Random(2), {}, []
    for step in range(6):
        batch = [
            (key, rng.randrange(4), step) for key in rng.sample([*"abcde", None], 3)
        ]
        if step == 4:
            keyed_table.delete(table(spark, batch, COLUMNS))
            expected = {
                k: row for k, row in expected.items() if k not in [r[0] for r in batch]
            }
        else:
            keyed_table.upsert(table(spark, batch, COLUMNS))
            for row in batch:
                if not newest_by or row[1] >= expected.get(row[0], row)[1]:
                    expected[row[0]] = row
        states.append(list(expected.values()))
        assert_same_rows(keyed_table.read(), states[-1])
    assert (tmp_path / "00000003.snapshot").exists()
    assert_same_rows(keyed_table.read(before=3), states[1])
    lookup_keys = table(spark, [("a",), ("a",), (None,)], "key string")
    assert_same_rows(
        keyed_table.find(lookup_keys),
        [row for row in states[-1] if row[0] in ("a", None)],
    )


def test_old_commits_are_archived_and_remain_readable(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), COLUMNS, ["key"], max_changes=2)
    for step in range(9):
        keyed_table.upsert(table(spark, [("a", 0, step)], COLUMNS))
    assert len(list(tmp_path.glob("0*"))) <= 5
    assert_same_rows(keyed_table.read(), [("a", 0, 8)])
    assert_same_rows(keyed_table.read(before=3), [("a", 0, 1)])
    assert keyed_table.changes().count() == 9


def test_failed_upsert_leaves_previous_version_readable(spark, tmp_path):
    df = table(spark, [("a", 1, 1)], COLUMNS)
    keyed_table = KeyedTable(spark, str(tmp_path), COLUMNS, ["key"]).seed(df)
    with pytest.raises(Exception, match="lost"):
        keyed_table.upsert(inject_write_failure(df))
    assert_same_rows(keyed_table.read(), df)


def test_seed_does_not_overwrite_existing_table(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), COLUMNS, ["key"])
    keyed_table.upsert(table(spark, [("a", 2, 2)], COLUMNS))
    assert_same_rows(
        keyed_table.seed(table(spark, [("b", 1, 1)], COLUMNS)).read(), [("a", 2, 2)]
    )


def test_increment_is_idempotent_per_commit(spark, tmp_path):
    schema = "key string, value long"
    sums = KeyedTable(spark, str(tmp_path), schema, ["key"])
    sums.seed(table(spark, [("a", 10), ("b", 5)], schema))
    for commit in (1, 1, 2, 1):
        sums.increment(table(spark, [("a", 1), ("a", 2), (None, None)], schema), commit)
    assert_same_rows(sums.read(), [("a", 16), ("b", 5), (None, 0)])


def test_upsert_quarantines_rows_with_null_invoice_number(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path / "table"))
    df = table(spark, [invoice("I1", "A")] + [invoice(None, "B")] * 2, INVOICE_SCHEMA)
    upsert_invoices(keyed_table, df, str(tmp_path), "first")
    assert [row.invoiceno for row in keyed_table.read().collect()] == ["I1"]
    assert spark.read.parquet(str(tmp_path / "unnumbered")).count() == 2


def test_publishing_to_missing_topic_fails(spark, tmp_path):
    messages = to_messages(table(spark, [invoice("I1")], INVOICE_SCHEMA), lit("late"))
    with pytest.raises(MissingSinkError, match="absent"):
        FolderTopic(spark, str(tmp_path), "absent").publish(messages, 1)


def mock_kafka_topic(output_dir, existing):
    """Return a Parquet-backed KafkaTopic with a dummy broker address, and its mock admin client."""
    session = Mock()
    client = getattr(session._jvm, "org.apache.kafka.clients.admin.AdminClient")
    client.create.return_value.listTopics().names().get().toArray.return_value = (
        existing
    )
    options = {"path": str(output_dir), "kafka.security.protocol": "SSL"}
    return (
        KafkaTopic(session, "broker.invalid:9092", options=options, source="parquet"),
        client,
    )


def test_missing_kafka_topic_fails_before_sending(spark, tmp_path):
    topic, client = mock_kafka_topic(tmp_path, existing=["other"])
    with pytest.raises(MissingSinkError, match="invoices"):
        topic.publish(
            to_messages(table(spark, [invoice("I1")], INVOICE_SCHEMA), lit("late")), 1
        )
    assert not list(tmp_path.iterdir())
    expected_config = {
        "bootstrap.servers": "broker.invalid:9092",
        "security.protocol": "SSL",
    }
    client.create.assert_called_once_with(expected_config)
    client.create.return_value.close.assert_called_once()


def test_cassandra_upsert_deduplicates_invoices_and_drops_extra_columns(
    spark, tmp_path
):
    # Use Parquet in place of the Cassandra connector.
    target = CassandraTable(
        spark, "payables", options={"path": str(tmp_path)}, source="parquet"
    )
    assert not target.exists()
    df = table(spark, [invoice("I1", "A"), invoice("I1", "B")], INVOICE_SCHEMA)
    target.upsert(df.withColumn("extra", lit(1)))
    assert target.exists()
    assert_same_rows(spark.read.parquet(str(tmp_path)), [invoice("I1", "B").values()])


def test_fan_out_runs_sinks_concurrently_and_waits_before_raising(spark):
    barrier = threading.Barrier(2, timeout=30)
    results = []

    def failing_sink():
        barrier.wait()
        raise OSError("disk full")

    def successful_sink():
        barrier.wait()
        results.append(spark.range(5).count())

    with pytest.raises(SinkError, match="sink 'table' failed: disk full") as exc_info:
        fan_out(spark, {"table": failing_sink, "topic": successful_sink})
    assert results == [5] and list(exc_info.value.failures) == ["table"]


def test_sinks_inherit_local_properties_without_sharing_them(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def add_suffix(suffix):
        sc.setLocalProperty("label", sc.getLocalProperty("label") + suffix)
        barrier.wait()
        return sc.getLocalProperty("label")

    sc.setLocalProperty("label", "run")
    labels = fan_out(
        spark,
        {"table": lambda: add_suffix(".table"), "topic": lambda: add_suffix(".topic")},
    )
    sc.setLocalProperty("label", None)
    assert labels == {"table": "run.table", "topic": "run.topic"}
