"""Boundary tests for the audit rules, using synthetic invoices."""

from datetime import date

import pytest

from billsift.plans import flags, lifecycle, screens
from billsift.schema import UPDATE_SCHEMA
from tests.support import assert_same_rows, timestamp_at_hour, invoice, table, update

pytestmark = pytest.mark.usefixtures("at_any_size")


def test_vendor_reactivation_requires_over_a_year_of_inactivity(spark):
    days = ["1/1/2021", "1/1/2022", "TBD", "1/2/2023", "01-02-2023"]
    rows = [
        invoice("I", name, "5", invoicerecvddate=day)
        for day in days
        for name in ("A", None)
    ]
    actual = screens.find_vendor_reactivations(table(spark, rows))
    assert_same_rows(actual, [("A", date(2023, 1, 2), 2, 10.0, 366, 2)])


def test_reports_only_material_post_approval_edits(spark):
    versions = [
        ("Acme Ltd", "90", "Open"),
        ("Acme Ltd", "100", "Approved"),
        ("ACME, LTD.", "1.0e2", "Approved"),
        ("Other Ltd", "900", "Paid-in-Full"),
        (None, "N/A", "Rejected"),
        ("Third Ltd", "1", "Open"),
    ]
    rows = [
        update(n, n, 9 - n, "I1", *version) for n, version in enumerate(versions)
    ] * 10
    assert_same_rows(
        lifecycle.find_post_approval_edits(table(spark, rows, UPDATE_SCHEMA)),
        [
            (
                "I1",
                timestamp_at_hour(3),
                3,
                "Approved",
                "invoicevendorname",
                "ACME, LTD.",
                "Other Ltd",
                "edit",
            ),
            (
                "I1",
                timestamp_at_hour(3),
                3,
                "Approved",
                "invoicetotal",
                "1.0e2",
                "900",
                "edit",
            ),
        ],
    )


def test_detects_edits_across_nulls_and_labels_benign_edits(spark):
    histories = {
        "gap in total": [("A", total, "Approved") for total in ("100", None, "900")],
        "gap in status": [("A", "1", "Approved"), ("A", "1", None), ("A", "2", None)],
        "accounting": [
            ("A", "100", "Approved"),
            ("A", "$100.00", None),
            ("A", "9,000.00", None),
        ],
        "typo": [("Harbour Paper Ltd", "1", "Approved"), ("Harbor Paper", "1", None)],
        "N/A": [
            ("A", "1", "Open"),
            ("B", "2", "Open"),
            ("C", "3", "Approved"),
            ("D", "4", "Open"),
        ],
    }
    versions = [
        (number, *version)
        for number, history in histories.items()
        for version in history
    ]
    rows = [update(n, n, n, *version) for n, version in enumerate(versions)] * 15
    edits = lifecycle.find_post_approval_edits(table(spark, rows, UPDATE_SCHEMA))
    assert_same_rows(
        edits.select("invoiceno", "old_value", "new_value", "kind"),
        [
            ("gap in total", "100", "900", "edit"),
            ("gap in status", "1", "2", "edit"),
            ("accounting", "$100.00", "9,000.00", "edit"),
            ("typo", "Harbour Paper Ltd", "Harbor Paper", "respelling"),
            ("N/A", "C", "D", "shared_number"),
            ("N/A", "3", "4", "shared_number"),
        ],
    )


def test_double_billing_group_ends_at_eight_day_gap(spark):
    billed = [("I2", 1), ("I1", 8), ("I1", 15), ("I3", 23), ("I3", 24)]
    rows = [
        invoice(number, "A", "9.5", invoicedate=f"3/{day}/2024")
        for number, day in billed
    ]
    actual = screens.find_double_billing(table(spark, rows))
    assert_same_rows(
        actual, [("A", 9.5, date(2024, 3, 1), date(2024, 3, 15), 2, "I1", 9.5)]
    )


def test_trailing_year_window_excludes_current_day_and_day_366(spark):
    history = [("1000", "12/31/2021"), ("10", "1/1/2022"), ("30", "12/31/2022")] * 20
    candidates = [("20", "1/1/2023"), ("20.01", "1/1/2023")]
    rows = [
        invoice("I", "A", total, invoicedate=day) for total, day in history + candidates
    ]
    actual = flags.above_trailing_mean(table(spark, rows))
    assert_same_rows(actual, [("I", "A", date(2023, 1, 1), 20.01, 40, 20.0)])
