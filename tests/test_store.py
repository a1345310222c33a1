"""Tests for the data persisted by table maintenance jobs, including on reruns."""

import random
from datetime import date

import pytest

from billsift import settings, storage
from billsift.definitions import load_sql_definitions
from billsift.plans import messages, store
from billsift.schema import (
    INVOICE_SCHEMA,
    MESSAGE_LOG_SCHEMA,
    INVOICE_NUMBER,
    TOTAL,
    UPDATE_SCHEMA,
)
from billsift.sinks.keyed_table import KeyedTable
from billsift.sources.tables import read_store
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at_hour,
    invoice,
    payload_of,
    rows_read,
    session_settings,
    sum_stage_metric,
    table,
    update,
    write_tables,
)


@pytest.mark.parametrize("job", [store.keyed_upsert, store.flagged_invoices_upsert])
def test_upsert_is_idempotent(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    rerun_result = job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rerun_result, load_sql_definitions()[job.__name__], awkward_dir)


def test_pruning_leaves_remaining_rows_unchanged(spark, awkward_dir, tmp_path):
    outcomes = store.store_prune_unflagged(spark, awkward_dir, str(tmp_path))
    deleted = outcomes.where("outcome = 'deleted'")
    expected = read_store(spark, awkward_dir).join(deleted, INVOICE_NUMBER, "left_anti")
    assert not deleted.isEmpty()
    assert_same_rows(KeyedTable(spark, str(tmp_path / "keyed_table")).read(), expected)


def test_refresh_moves_invoices_and_rewrites_only_affected_partitions(spark, tmp_path):
    received_dates = {"I1": "1/5/2024", "I2": "2/5/2024", "I3": "TBD"}
    rows = [
        invoice(number, total=1.0, invoicerecvddate=day)
        for number, day in received_dates.items()
    ]
    monthly_table = store.MonthlyTable(spark, str(tmp_path / "t"))
    monthly_table.seed(table(spark, rows, INVOICE_SCHEMA))
    february_dir = tmp_path / "t" / "received_month=2024-02-01"
    mtimes_before = {
        file.name: file.stat().st_mtime_ns for file in february_dir.iterdir()
    }

    updates = [
        update(n, 0, 0, f"I{n}", total="2", invoicerecvddate="3/5/2024") for n in (1, 3)
    ]
    assert_same_rows(
        store.refresh_months(monthly_table, table(spark, updates, UPDATE_SCHEMA)),
        [
            (None, 1, 0, 0.0, True),
            (date(2024, 1, 1), 1, 0, 0.0, True),
            (date(2024, 2, 1), 1, 1, 1.0, False),
            (date(2024, 3, 1), 0, 2, 4.0, True),
        ],
    )
    assert {
        file.name: file.stat().st_mtime_ns for file in february_dir.iterdir()
    } == mtimes_before


def test_refresh_recovers_from_failure_between_renames(spark, tmp_path, monkeypatch):
    rows = [
        invoice(f"I{n}", total=1.0, invoicerecvddate=f"{n // 2}/5/2024")
        for n in range(2, 6)
    ]
    monthly_table = store.MonthlyTable(spark, str(tmp_path / "t"))
    monthly_table.seed(table(spark, rows, INVOICE_SCHEMA))
    updates = [update(1, 0, 0, "I2", total="7", invoicerecvddate="2/5/2024")]
    original_move = storage.move
    february_dir = tmp_path / "t" / "received_month=2024-02-01"

    def fail_february_move(session, source, target):
        if target == str(february_dir):
            raise ConnectionError("stopped")
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "move", fail_february_move)
        monthly_table.refresh(table(spark, updates, UPDATE_SCHEMA))
    assert not february_dir.exists()

    monthly_table.refresh(table(spark, updates, UPDATE_SCHEMA))
    stored = monthly_table.read().selectExpr(
        INVOICE_NUMBER, TOTAL, "month(received_month)"
    )
    assert_same_rows(
        stored, [("I2", 7.0, 2), ("I3", 1.0, 1), ("I4", 1.0, 2), ("I5", 1.0, 2)]
    )


def test_topic_repair_reconciles_all_stored_invoices(spark, tmp_path):
    stored = [
        invoice(number, "A, B=(c)", 5.0)
        for number in ("same", "stale", "lost", "cut", "")
    ]
    published = [stored[0], stored[1], stored[1] | {TOTAL: 4.0}, invoice("unknown")]
    payloads = [*map(payload_of, published), payload_of(stored[3])[:-9], None]
    log = [
        (n, 0, timestamp_at_hour(n), None, payload)
        for n, payload in enumerate(payloads)
    ]
    data_dir = write_tables(tmp_path, invoice_store=stored, invoice_messages=log)

    repairs = messages.topic_repair(spark, data_dir).collect()
    assert sorted(repair.finding for repair in repairs) == [
        "differ",
        *["store_only"] * 3,
    ]
    assert_same_rows(messages.topic_repair(spark, data_dir), repairs)

    log += [
        (n, 1, timestamp_at_hour(9), repair.message_key, repair.payload)
        for n, repair in enumerate(repairs)
    ]
    repaired = table(spark, log, MESSAGE_LOG_SCHEMA)
    states = messages.reconcile_topic(repaired, read_store(spark, data_dir)).select(
        INVOICE_NUMBER, "state"
    )
    expected = [(row[INVOICE_NUMBER], "agree") for row in stored] + [
        ("unknown", "topic_only")
    ]
    assert_same_rows(states, expected)


def test_finds_edge_case_keys_in_large_table_across_lookup_sizes(spark, tmp_path):
    # The 0xFF byte is a synthetic key that is deliberately invalid UTF-8.
    key = "CASE id WHEN 0 THEN NULL WHEN 1 THEN '' WHEN 2 THEN 'é' WHEN 3 THEN string(X'FF')"
    df = spark.range(0, 50_000, 1, 1).selectExpr(
        f"{key} ELSE md5(string(id)) END AS key", "id"
    )
    keyed_table = KeyedTable(spark, str(tmp_path), "key string, id long", ["key"]).seed(
        df
    )
    for key_count in (0, 1, 5, 100, 1000):
        actual = keyed_table.find(df.where(f"id < {key_count}")).select("id")
        assert_same_rows(actual, spark.range(key_count))


@pytest.mark.usefixtures("as_if_large")
def test_export_only_invoice_fields_are_not_shuffled(spark):
    # Use random descriptions so that compression cannot hide their shuffle size.
    rng, actual = random.Random(0), []
    rows = [
        invoice(f"I{n}", "A", projectdesc=rng.randbytes(500).hex()) for n in range(2000)
    ]
    stored = [*rows[:49], rows[49] | {"pono": "PO"}, invoice("Gone")]
    tables = table(spark, stored, INVOICE_SCHEMA), table(spark, [*rows, rows[-1]])

    def compare():
        actual.extend(store.compare_with_export(*tables).collect())

    with session_settings(spark, {settings.BROADCAST_BYTES: "2000"}):
        assert sum_stage_metric(spark, compare, "shuffleWriteBytes") < 500_000
    expected = [(f"I{n}", 1, "same", None) for n in range(49)]
    expected += [("I49", 1, "changed", "pono"), ("Gone", 0, "store_only", None)]
    expected += [
        (f"I{n}", 1 + (n == 1999), "export_only", None) for n in range(50, 2000)
    ]
    assert_same_rows(actual, expected)
