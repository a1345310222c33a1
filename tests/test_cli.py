"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from billsift.catalog import jobs
from billsift.cli import main
from billsift.plans import screens
from billsift.schema import INVOICE_SCHEMA, MESSAGE_LOG_SCHEMA, UPDATE_SCHEMA
from billsift.sinks.keyed_table import CassandraTable
from billsift.sinks.preflight import MissingSinkError
from tests.support import (
    HEADER,
    assert_same_rows,
    csv_line,
    timestamp_at_hour,
    invoice,
    payload_of,
    update,
    write_rows,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def export_dir(tmp_path):
    rows = [
        invoice("I1", "Acme", "10", "Paid-in-Full"),
        invoice("I2", "Acme", "30", "Open"),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "may.csv").write_text("\n".join([HEADER, *map(csv_line, rows)]))
    return tmp_path / "in"


def test_full_run_then_single_analysis(spark, export_dir, capsys):
    main(["run", str(export_dir), "--file-name", "may.csv", "--topic", "flagged"])
    assert "|above_average|1|30.00|" in capsys.readouterr().out.replace(" ", "")
    assert spark.read.parquet(str(export_dir / "topics" / "flagged")).count() == 1

    main(["run", str(export_dir), "--only", "top-vendors"])
    assert "|1|Acme|10.00|" in capsys.readouterr().out.replace(" ", "")


def test_connection_options_are_passed_to_cassandra_writer(export_dir, monkeypatch):
    # The connector is mocked and the addresses are placeholders.
    captured = []
    monkeypatch.setattr(CassandraTable, "exists", lambda table: True)
    monkeypatch.setattr(
        CassandraTable, "insert", lambda _, rows, options: captured.append(options)
    )
    cli_args = (
        "--cassandra=ledger --contact-points=a.invalid --port=9142 --data-centre=east"
    )
    main(["run", str(export_dir), "--file-name=may.csv", *cli_args.split()])
    assert captured[0] == {
        "spark.cassandra.connection.host": "a.invalid",
        "spark.cassandra.connection.port": "9142",
        "spark.cassandra.connection.localDC": "east",
        "keyspace": "ledger",
        "table": "invoices",
    }


def test_run_with_required_topics_does_not_create_sinks(export_dir):
    with pytest.raises(MissingSinkError, match="invoices, audit, keyed_table"):
        main(["run", str(export_dir), "--file-name=may.csv", "--require-topic=audit"])
    assert [path.name for path in export_dir.iterdir()] == ["may.csv"]


def test_reads_options_from_file(spark, export_dir, tmp_path):
    (tmp_path / "options").write_text("--file-name=may.csv\n--only=load\n")
    main(["run", str(export_dir), f"@{tmp_path / 'options'}"])
    assert spark.read.parquet(str(export_dir / "invoices.parquet")).count() == 2
    assert not (export_dir / "top_vendors.parquet").exists()


@pytest.mark.parametrize("options", [[], ["--new-files"]])
def test_ingest_is_idempotent(export_dir, tmp_path, capsys, options):
    for _ in range(2):
        main(["ingest", str(export_dir), str(tmp_path / "out"), *options])
        assert capsys.readouterr().out == "invoices stored: 2\n"


def test_job_accepts_parameters_as_cli_options(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "job",
            "split_purchases",
            awkward_dir,
            "--limit",
            "150.5",
            "--save",
            output_path,
        ]
    )
    expected = screens.split_purchases(spark, awkward_dir, limit=150.5)
    assert not expected.isEmpty()
    assert_same_rows(spark.read.parquet(output_path), expected)


@pytest.mark.parametrize(
    ("name", "printed"),
    [
        ("top-vendors", "|1|Acme|50.0|"),
        ("above-average", "|1|I9|Acme|50.0|20.0|"),
        ("keyed-table", "|I1|NULL|Acme|"),
    ],
)
def test_watch_processes_update_feed(tmp_path, capsys, name, printed):
    version = update(1, 0, 0, "I9", "Acme", "50", "Paid-in-Full")
    write_rows(tmp_path / "feed" / "1.parquet", [version], UPDATE_SCHEMA)
    write_rows(
        tmp_path / "stored" / "1.parquet", [invoice("I1", "Acme", 20.0)], INVOICE_SCHEMA
    )
    feed_dir, out_dir, store_dir = (
        str(tmp_path / subdir) for subdir in ("feed", "out", "stored")
    )
    main(["watch", name, feed_dir, out_dir, "--invoices", store_dir])
    assert printed in capsys.readouterr().out.replace(" ", "")


def test_consume_deduplicates_retried_messages(tmp_path, capsys):
    messages = [
        (n, 0, timestamp_at_hour(0), "key", payload_of(invoice("I1", "Acme")))
        for n in range(2)
    ]
    write_rows(tmp_path / "log" / "1.parquet", messages, MESSAGE_LOG_SCHEMA)
    main(["consume", str(tmp_path / "log"), str(tmp_path / "out")])
    assert "|I1|1|2025-01-01" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    ("job", "model", "expected"),
    [
        ("rejection_risk_model", "rejection_risk", pytest.approx(1, abs=0.1)),
        ("approval_days_model", "approval_days", pytest.approx(7, abs=0.5)),
        ("distribution_profile_model", "categories", "Fleet"),
    ],
)
def test_saved_model_scores_new_export(spark, tmp_path, job, model, expected):
    base_invoice = invoice("I1", "Acme", "10", invoicerecvddate="3/1/2023")
    outcome = {"invoicestatusdesc": "Rejected", "approveddate": "3/8/2023"}
    train_rows = [base_invoice | outcome | {"distributionprofile": "Fleet"}] * 40
    model_dir, csv_path, output_path = (
        tmp_path / name for name in ("models", "new.csv", "scored")
    )
    csv_path.write_text(f"{HEADER}\n{csv_line(base_invoice)}")

    main(
        [
            "job",
            job,
            write_tables(tmp_path / "tables", invoices=train_rows),
            "--out-dir",
            str(model_dir),
        ]
    )
    main(["score", model, str(model_dir), str(csv_path), "--save", str(output_path)])
    (scored_row,) = spark.read.parquet(str(output_path)).collect()
    assert scored_row[-1] == expected


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in jobs())


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [name for name in jobs() if f"`{name}`" not in guide] == []
