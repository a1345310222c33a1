"""Tests for CSV folder ingestion and data quality job outputs, using synthetic bad records."""

import pytest
from pyspark.sql import functions as F

from billsift import schema
from billsift.definitions import with_shared_views
from billsift.operators.fields import cast_amounts
from billsift.plans import intake, messages, quality
from billsift.sources.csv_files import read_invoice_csv, read_lines
from billsift.sources.tables import read_invoices, read_messages
from tests.awkward_tables import make_edge_case_tables
from tests.support import HEADER, assert_matches_sql, assert_same_rows, session_settings

ID_PATTERN = r"export-(\d+)\.csv$"


def test_read_lines_preserves_line_numbers_across_splits(spark, tmp_path):
    lines = [f"line {n}" * (n % 4) for n in range(1, 3001)]
    (tmp_path / "export-1.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "export-2.csv").write_bytes(b"first\r\n\r\nthird")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines_df = read_lines(spark, str(tmp_path), ID_PATTERN)
    expected = [(1, n, line) for n, line in enumerate(lines, 1)]
    assert_same_rows(
        lines_df, [*expected, (2, 1, "first"), (2, 2, ""), (2, 3, "third")]
    )


@pytest.mark.usefixtures("at_any_size")
def test_csv_folder_ingestion_matches_archived_lines(spark, awkward_dir, tmp_path):
    lines_by_file, input_dir = {}, tmp_path / "inbox"
    for line in make_edge_case_tables()["export_lines"]:
        lines_by_file.setdefault(line["file_id"], {})[line["line_no"]] = line[
            "line_text"
        ]
    input_dir.mkdir()
    for file_id, lines in lines_by_file.items():
        text = "".join(lines.get(n + 1, "") + "\n" for n in range(max(lines)))
        (input_dir / f"export-{file_id}.csv").write_text(text, encoding="utf-8")

    loaded_df = intake.ingest_csv_folder(
        spark, str(input_dir), str(tmp_path), ID_PATTERN
    )
    assert_matches_sql(
        loaded_df, with_shared_views("SELECT * FROM loaded_rows"), awkward_dir
    )
    assert spark.table("Inv").count() == loaded_df.count()
    rejected_files_df = spark.read.parquet(str(tmp_path / "refused_files"))
    assert_same_rows(rejected_files_df.select("file_id"), [(7,), (8,), (9,), (11,)])


def test_invoices_round_trip_through_csv_with_header(spark, awkward_dir, tmp_path):
    export_df = read_invoices(spark, awkward_dir)
    path = str(tmp_path / "invoices.csv")
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    export_df.write.csv(path, header=True, **no_trim_options)
    assert_same_rows(
        read_invoice_csv(spark, path), cast_amounts(export_df.replace("", None))
    )


def test_read_invoice_csv_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\nI1\n")
    (tmp_path / "b.csv").write_text(",".join(reversed(schema.FIELDS)) + "\n07-1-20-0\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_invoice_csv(spark, str(tmp_path)).collect()


def test_every_data_line_is_either_loaded_or_quarantined(spark, awkward_dir, tmp_path):
    quarantined_df = intake.csv_line_quarantine(spark, awkward_dir, str(tmp_path))
    loaded_df = spark.read.parquet(str(tmp_path / "invoices.parquet"))
    line_keys_df = loaded_df.select(*intake.LINE_KEY).union(
        quarantined_df.select(*intake.LINE_KEY)
    )
    (line_count,) = (
        intake.csv_header_check(spark, awkward_dir).agg(F.sum("data_lines")).first()
    )
    assert line_keys_df.count() == line_keys_df.distinct().count() == line_count
    assert quarantined_df.select("reason").distinct().count() == 5


def test_union_of_valid_and_quarantined_rows_matches_export(
    spark, awkward_dir, tmp_path
):
    quality.invoice_validation(spark, awkward_dir, str(tmp_path))
    valid_df = spark.read.parquet(str(tmp_path / "valid"))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).drop("reasons")
    export_df = read_invoices(spark, awkward_dir)
    assert valid_df.schema == schema.INVOICE_SCHEMA
    assert quarantined_df.exceptAll(export_df).isEmpty()
    assert_same_rows(
        valid_df.union(cast_amounts(quarantined_df)), cast_amounts(export_df)
    )


def test_malformed_messages_are_dead_lettered_unchanged(spark, awkward_dir, tmp_path):
    invalid_df = messages.message_parse(spark, awkward_dir, str(tmp_path)).where(
        "NOT valid"
    )
    join_keys = ["log_offset", "partition_id"]
    expected_df = read_messages(spark, awkward_dir).join(invalid_df, join_keys, "semi")
    assert not expected_df.isEmpty()
    assert_same_rows(spark.read.parquet(str(tmp_path / "dead_letters")), expected_df)
