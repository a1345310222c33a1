"""Tests that streaming results are unaffected by micro-batch boundaries or mid-run crashes."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from billsift.schema import INVOICE_SCHEMA, MESSAGE_LOG_SCHEMA, UPDATE_SCHEMA
from billsift.sources.csv_files import scan_lines
from billsift.sources.tables import read_invoices, read_store
from billsift.streaming import alerts, ingest
from tests.support import (
    HEADER,
    assert_same_rows,
    csv_line,
    invoice,
    rows_read,
    table,
    update,
)

INITIAL_TABLE_READERS = {
    alerts.AboveAverageAlerts: read_invoices,
    ingest.KeyedUpsert: read_store,
}


def crash_before_batch_commit(job, stream):
    """Run the job and crash it after writing a batch, before Spark commits it to the checkpoint."""
    original_write_batch = job.write_batch

    def write_and_crash(batch_df, commit):
        original_write_batch(batch_df, commit)
        raise ConnectionError("crashed")

    job.write_batch = write_and_crash
    with pytest.raises(StreamingQueryException, match="crashed"):
        job.catch_up(stream)


def test_csv_ingest_appends_exactly_once_and_reports_invalid_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    out_dir = str(tmp_path / "job")
    input_dir.mkdir()
    stream = scan_lines(spark.readStream, str(input_dir))
    (input_dir / "a.csv").write_text(
        f"{HEADER}\n{csv_line(invoice('I1', total='2.5'))}\n\nEND\n"
    )
    crash_before_batch_commit(ingest.CsvIngest(spark, out_dir), stream)
    (input_dir / "b.csv").write_text(
        f"{HEADER.upper()}\n{csv_line(invoice('I2', total='4'))}\n"
    )
    (input_dir / "c.csv").write_text("InvoiceNo;InvoiceTotal\nI3;9\n")
    job = ingest.CsvIngest(spark, out_dir)
    job.catch_up(stream)

    loaded = [
        (row.file_id[-5:], row.rows_loaded, row.total) for row in job.result().collect()
    ]
    assert_same_rows(loaded, [("a.csv", 2, 2.5), ("b.csv", 1, 4.0)])
    assert [row.file_id[-5:] for row in job.refused.read().collect()] == ["c.csv"]


def test_second_replay_processes_newly_archived_updates(spark, tmp_path):
    updates = [
        update(1, 1, 5, "I1", "A"),
        update(2, 2, 1, "I1", "B"),
        update(3, 3, 9, "I2", "C"),
    ]
    for size, expected in ((1, [("I1", "A")]), (3, [("I1", "B"), ("I2", "C")])):
        job = ingest.KeyedUpsert(table(spark, [], INVOICE_SCHEMA), str(tmp_path))
        result = job.replay(table(spark, updates[:size], UPDATE_SCHEMA), "arrived_at")
        assert_same_rows(result.select("invoiceno", "invoicevendorname"), expected)
