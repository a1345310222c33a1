"""Tests for ledger consolidation and the monthly close, using synthetic invoices."""

from datetime import date

import pytest

from billsift.plans import closing, ledger
from billsift.plans.batch_run import BatchRun
from tests.support import (
    HEADER,
    assert_same_rows,
    csv_line,
    invoice,
    update,
    write_tables,
)

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def test_ledger_deduplicates_by_source_priority_and_reconciles_counts(spark, tmp_path):
    paid_invoices = [
        invoice(invoice_no, "A", "3", "Paid-in-Full") for invoice_no in ("I2", "I3")
    ]
    branch_lines = [HEADER, *map(csv_line, paid_invoices), "END"]
    files = {1: branch_lines, 2: branch_lines, 3: ["InvoiceNo;Total", "I4;9"]}
    data_dir = write_tables(
        tmp_path / "tables",
        invoice_updates=[
            update(2, 1, 1, "I1", "A", "9"),
            *[update(1, 5, 5, "I1", "A", "1")] * 2,
        ],
        invoices=[
            invoice("I1", "A", "8"),
            invoice("I2", "A", "7", "Open"),
            invoice("I2", "A", "2"),
            invoice(None, "A"),
        ],
        export_lines=[
            (file_id, *line)
            for file_id in files
            for line in enumerate(files[file_id], 1)
        ],
    )
    ledger_df = ledger.ledger_consolidation(spark, data_dir, str(tmp_path))

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    expected_rows = [("I1", 1.0, "feed"), ("I2", 2.0, "export"), ("I3", 3.0, "branch")]
    assert_same_rows(
        ledger_df.select("invoiceno", "invoicetotal", "source"), expected_rows
    )
    expected_counts = [
        ("feed", 3, 1, 2, 0),
        ("export", 4, 1, 2, 1),
        ("branch", 7, 1, 1, 5),
    ]
    assert_same_rows(read_output("source_counts"), expected_counts)
    expected_reasons = [
        ("no_number", 1),
        ("too_few_values", 1),
        ("resent_file", 3),
        ("bad_header", 1),
    ]
    assert_same_rows(
        read_output("set_aside").groupBy("reason").count(), expected_reasons
    )
    assert_same_rows(
        read_output("skipped_files"), [(2, 3, "resent_file"), (3, 1, "bad_header")]
    )
    assert_same_rows(
        BatchRun(spark, str(tmp_path)).report_top_vendors(), [(1, "A", 3.0)]
    )


@pytest.fixture
def books(tmp_path):
    updates = [
        update(
            1, 1, 1, "old", None, "100", "Partially Paid", paidamt="30", payingorg="P"
        ),
        *[update(2, 2, 2, "new", None, "50.005", "Open", payingorg="P")] * 2,
        update(
            3,
            800,
            800,
            "old",
            None,
            "110",
            "Partially Paid",
            paidamt="30",
            payingorg="Q",
        ),
        update(4, 801, 801, "new", None, "50.005", "Rejected", payingorg="P"),
    ]
    stored_invoices = [invoice("old", None, 100.0, "Approved", payingorg="P")]
    return write_tables(
        tmp_path / "tables", invoice_store=stored_invoices, invoice_updates=updates
    )


def test_close_posts_invoices_payments_transfers_and_adjustments(
    spark, books, tmp_path
):
    assert_same_rows(
        closing.payables_roll_forward(spark, books, str(tmp_path)),
        [
            (JANUARY, "P", 100.0, 50.01, 30.0, 0.0, 0.0, 120.01),
            (JANUARY, "Q", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
            (FEBRUARY, "P", 120.01, 0.0, 0.0, -70.0, -50.01, 0.0),
            (FEBRUARY, "Q", 0.0, 0.0, 0.0, 70.0, 10.0, 80.0),
        ],
    )
    adjustments_df = spark.read.parquet(str(tmp_path / "journal")).where(
        "adjusted != 0"
    )
    assert_same_rows(
        adjustments_df.select("update_id", "adjusted"), [(3, 10.0), (4, -50.01)]
    )


def test_close_fails_on_missing_journal_entry(spark, books, tmp_path, monkeypatch):
    build_journal = closing._journal
    monkeypatch.setattr(
        closing, "_journal", lambda *args: build_journal(*args).where("update_id != 1")
    )
    with pytest.raises(closing.UnbalancedJournalError):
        closing.payables_roll_forward(spark, books, str(tmp_path))
    assert not (tmp_path / "journal").exists()
