"""End-to-end batch tests from CSV to every sink, using nine invoices with hand-computed results."""

import uuid

import pytest

from billsift import schema
from billsift.operators.fields import SchemaError
from billsift.plans import flags
from billsift.plans.batch_run import (
    BatchRun,
    ResumeError,
    delivery_counts,
    flagged_invoices_publish,
    output_summary,
)
from billsift.plans.messages import parse_messages
from billsift.sinks.fan_out import SinkError
from billsift.sinks.keyed_table import KeyedTable
from billsift.sinks.preflight import MissingSinkError
from billsift.sinks.topics import FolderTopic, to_messages
from tests.support import assert_same_rows, csv_line, invoice, payload_of, table

COLUMNS = [name.title() for name in schema.FIELDS] + ["Extra"]
INVOICES = [
    invoice(
        number,
        vendor,
        total,
        status,
        invoicedate=issued,
        invoicerecvddate=received,
        extra="x",
    )
    for number, vendor, issued, received, status, total in [
        ("I1", "A", "01/15/2019", "01/15/2020", "Paid-in-Full", "100"),
        ("I2", "A", "1/15/2019", "1/16/2020", "Rejected", "300.5"),
        ("I3", "A", "01-15-2019", "02-15-2021", "Exception", "bad"),
        ("I4", "B", "01/15/2019", None, "Paid-in-Full", "50"),
        (None, None, "01/15/2019", "03/01/2021", "Paid-in-Full", "900"),
        ("I6", None, "01/15/2019", "2021-03-01", "Open", "1"),
        ("I7", "C", "06/30/2021", "01/01/2019", "Open", "10"),
        ("I8", "B", "02/29/2020", "02/28/2021", None, "70"),
        ("I2", "A", "1/15/2019", "1/16/2020", "Paid-in-Full", "300.5"),
    ]
]
EXPECTED_SUMMARY = [
    ("invoices", 9, 1732.0),
    ("above_average", 3, 671.0),
    ("late", 4, 1501.0),
    ("topic", 7, None),
    ("keyed_table", 3, None),
    ("top_vendors", 2, 150.0),
]
EXPECTED_DELIVERIES = [("I2", 2, 2, 4, 1), ("I3", 0, 1, 1, 1), ("I8", 1, 0, 1, 1)]


def write_export(export_dir, rows=INVOICES, columns=COLUMNS):
    lines = [",".join(columns), *(csv_line(row, columns) for row in rows)]
    (export_dir / "invoices.csv").write_text("\n".join(lines))
    return str(export_dir)


class FailingSink:
    """Sink wrapper that raises on the nth write, either before or after delegating it."""

    def __init__(self, sink, fail_on_call, after_writing):
        self.sink = sink
        self.calls_left = fail_on_call
        self.after_writing = after_writing

    def __getattr__(self, method):
        if method not in ("publish", "upsert"):
            return getattr(self.sink, method)

        def wrapper(*args):
            self.calls_left -= 1
            if self.calls_left or self.after_writing:
                getattr(self.sink, method)(*args)
            if not self.calls_left:
                raise ConnectionError("interrupted")

        return wrapper


def test_run_writes_all_outputs_and_prints_top_vendors(spark, tmp_path, capsys):
    run = BatchRun(spark, write_export(tmp_path))
    run.run()
    assert_same_rows(output_summary(run), EXPECTED_SUMMARY)
    assert_same_rows(delivery_counts(run), EXPECTED_DELIVERIES)
    assert spark.sql("SELECT count(InvoiceTotal) FROM INV").first()[0] == 8
    assert spark.read.parquet(str(tmp_path / "unnumbered")).count() == 1
    assert spark.read.parquet(str(tmp_path / "date_diff_gt_by_1.parquet")).count() == 4
    stdout = capsys.readouterr().out.replace(" ", "")
    assert stdout.index("|1|A|100.00|") < stdout.index("|2|B|50.00|")


@pytest.mark.parametrize(
    ("sink", "call", "after_writing", "step"),
    [
        ("table", 1, False, "above_average.keyed_table"),
        ("topic", 1, True, "above_average.topic"),
        ("table", 2, True, "late.keyed_table"),
    ],
)
def test_resumed_run_delivers_exactly_once(
    spark, tmp_path, sink, call, after_writing, step
):
    failed_run = BatchRun(spark, write_export(tmp_path))
    setattr(
        failed_run, sink, FailingSink(getattr(failed_run, sink), call, after_writing)
    )
    with pytest.raises(SinkError, match=f"sink '{step}' failed"):
        failed_run.run()

    write_export(tmp_path, rows=[])
    resumed_run = BatchRun(spark, str(tmp_path), run_id=failed_run.run_id)
    resumed_run.run()
    assert_same_rows(output_summary(resumed_run), EXPECTED_SUMMARY)
    assert_same_rows(delivery_counts(resumed_run), EXPECTED_DELIVERIES)


def test_new_run_overwrites_file_outputs_and_adds_to_topic_and_table(spark, tmp_path):
    BatchRun(spark, write_export(tmp_path)).run()
    next_export = [invoice("J1", "Z", "1"), invoice("J2", "Z", "3")]
    next_run = BatchRun(spark, write_export(tmp_path, next_export))
    next_run.run()
    counts = {
        row.output_name: row.row_count for row in output_summary(next_run).collect()
    }
    assert list(counts.values()) == [2, 1, 0, 8, 4, 0]


def test_analysis_requires_loaded_invoices(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="invoices.parquet"):
        BatchRun(spark, str(tmp_path)).deliver(flags.LATE)


@pytest.mark.parametrize(("keep_extra", "extra"), [(False, []), (True, ["Extra"])])
def test_extra_columns_are_stored_only_with_keep_extra(
    spark, tmp_path, keep_extra, extra
):
    BatchRun(spark, write_export(tmp_path)).load(keep_extra=keep_extra)
    stored_df = spark.read.parquet(str(tmp_path / "invoices.parquet"))
    assert stored_df.columns == [*schema.FIELDS, *extra]


def test_load_fails_on_missing_column(spark, tmp_path):
    with pytest.raises(SchemaError, match="invoiceno"):
        BatchRun(spark, write_export(tmp_path, columns=COLUMNS[1:])).run()
    assert not (tmp_path / "invoices.parquet").exists()


def test_run_reports_missing_sinks_before_writing(spark, tmp_path):
    absent, audit = (
        FolderTopic(spark, str(tmp_path), name) for name in ("absent", "audit")
    )
    keyed_table = KeyedTable(spark, str(tmp_path / "table"))
    run = BatchRun(
        spark, write_export(tmp_path), absent, keyed_table, required_topics=[audit]
    )
    with pytest.raises(MissingSinkError, match="absent, audit, keyed_table"):
        run.run()
    assert [path.name for path in tmp_path.iterdir()] == ["invoices.csv"]


@pytest.mark.parametrize("fails_at_load", [False, True])
def test_superseded_run_cannot_be_resumed(spark, tmp_path, fails_at_load):
    failed_run = BatchRun(
        spark, write_export(tmp_path, columns=COLUMNS[fails_at_load:])
    )
    failed_run.table = FailingSink(failed_run.table, 1, after_writing=False)
    with pytest.raises((SchemaError, SinkError)):
        failed_run.run()
    next_run = BatchRun(spark, write_export(tmp_path, INVOICES[:3]))
    next_run.run()
    message_count = next_run.topic.read().count()

    with pytest.raises(ResumeError, match=failed_run.run_id):
        BatchRun(spark, str(tmp_path), run_id=failed_run.run_id).run()
    assert next_run.topic.read().count() == message_count


def test_unknown_run_id_raises(spark, tmp_path):
    with pytest.raises(ResumeError, match="mistyped"):
        BatchRun(spark, write_export(tmp_path), run_id="mistyped")


def test_only_first_publish_to_a_directory_creates_a_topic(
    spark, awkward_dir, tmp_path
):
    flagged_invoices_publish(spark, awkward_dir, str(tmp_path), topic="flagged")
    with pytest.raises(MissingSinkError, match="flaged"):
        flagged_invoices_publish(spark, awkward_dir, str(tmp_path), topic="flaged")


def test_identical_totals_are_not_flagged_above_average(spark):
    # Floating-point rounding makes each of these sums slightly lower than its exact value.
    fees = [
        invoice("F", fee, fee) for fee in ("0.1", "19.99", "1234.56") for _ in range(10)
    ]
    df = table(
        spark, fees + [invoice("T", "V", total) for total in ("0.1", "0.4", "0.7")]
    )
    assert [row.invoicetotal for row in flags.above_average(df).collect()] == [0.7]


def test_amounts_use_shortest_double_format_and_round_trip(spark):
    formatted = {
        100.0: "100.0",
        9999999.99: "9999999.99",
        1.25e7: "1.25E7",
        -0.0005: "-5.0E-4",
    }
    formatted[2e23] = "2.0E23"
    invoices = [invoice("I", "a, b=(c)\n", total) for total in formatted]
    df = table(spark, invoices, schema.INVOICE_SCHEMA)
    messages = to_messages(df, df.invoiceno)
    expected = [
        (payload_of(row | {schema.TOTAL: formatted[row[schema.TOTAL]]}),)
        for row in invoices
    ]
    assert_same_rows(messages.select("payload"), expected)
    assert_same_rows(parse_messages(messages).select(*schema.FIELDS), df)
