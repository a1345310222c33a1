"""Ingest CSV exports whose headers vary between files.

The input has ``file_id``, ``line_no`` and ``line_text`` columns, so a large file can be split
across many tasks. Each line is joined to a small lookup table of per-file header metadata.
"""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    get,
    greatest,
    inline,
    lit,
    lower,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from billsift import storage
from billsift.functions.csv_text import (
    cell_value,
    has_unclosed_quote,
    split_cells,
    strip_byte_order_mark,
)
from billsift.functions.hashing import fingerprint
from billsift.functions.text import is_blank
from billsift.operators.fields import evaluate_once, cast_amounts
from billsift.operators.ordering import position, with_group_windows
from billsift.operators.skew import Groups, Lookup, lookup_join
from billsift.operators.staging import stage
from billsift.plans.batch_run import INVOICES_FOLDER
from billsift.schema import FIELDS
from billsift.sinks.fan_out import replace_folders
from billsift.sinks.folders import replace_folder
from billsift.sources.csv_files import read_lines
from billsift.sources.tables import read_export_lines, register_invoices

LINE_KEY = ("file_id", "line_no")
REJECTED_FILES = "refused_files"

log = logging.getLogger(__name__)


class ExportFiles:
    """A set of CSV export files whose headers are parsed once, at construction.

    A file is accepted if its header names each invoice field exactly once, in any case and order.
    """

    def __init__(self, lines: DataFrame):
        self._lines = lines
        self._headers = _read_headers(lines)

    def header_report(self) -> DataFrame:
        """Return the header validation results for each file."""
        issue_cols = ("missing_fields", "repeated_fields", "extra_columns")
        return self._headers.table.select(
            "file_id", *issue_cols, "data_lines", "accepted"
        )

    def refused_files(self) -> DataFrame:
        """Return the ``header_report`` rows for rejected files."""
        return self.header_report().where(~col("accepted"))

    def invoices(self, strict: bool = False, keep_extra: bool = False) -> DataFrame:
        """Parse the data lines of accepted files into typed invoices.

        ``strict`` excludes the lines returned by ``faulty_lines``. ``keep_extra`` adds an
        ``extras`` array with the position, name and value of each non-null extra column.
        """
        lines = self._data_lines().where(
            _rejection_reason().isNull() if strict else col("accepted")
        )
        extras = [_extra_values().alias("extras")] if keep_extra else []
        return cast_amounts(lines.select(*LINE_KEY, *_raw_field_columns(), *extras))

    def judged_lines(self) -> DataFrame:
        """Return every data line with its raw fields and first rejection ``reason``, if any."""
        reason = _rejection_reason().alias("reason")
        return self._data_lines().select(
            *LINE_KEY, reason, "line_text", *_raw_field_columns()
        )

    def faulty_lines(self) -> DataFrame:
        """Return the data lines that fail validation, each with its first rejection reason."""
        return self.judged_lines().where(col("reason").isNotNull()).drop(*FIELDS)

    def _data_lines(self) -> DataFrame:
        lines = self._headers.join(self._lines.where(~is_blank("line_text")))
        data_lines = lines.where(col("line_no") > col("header_line_no"))
        return evaluate_once(data_lines, cells=split_cells(col("line_text")))


def _read_headers(lines: DataFrame) -> Lookup:
    """Build a lookup of header metadata from the first non-blank line of each file.

    The header is almost always line 1, so that line is captured in the same pass that counts the
    lines. A second scan is needed only if some file's header is on a later line.
    """
    non_blank = ~is_blank("line_text")
    first_line = when(col("line_no") == 1, col("line_text"))
    header_line_no = col("header_line_no")
    observation = Observation()
    files = (
        lines.groupBy("file_id", first_line.alias("line_text"))
        .agg(
            F.min(when(non_blank, col("line_no"))).alias("first"),
            count_if(non_blank).alias("n"),
        )
        .groupBy("file_id")
        .agg(
            F.min("first").alias("header_line_no"),
            F.max(when(col("n") > 0, col("line_text"))).alias("line_text"),
            greatest(F.sum("n") - 1, lit(0)).alias("data_lines"),
        )
        .observe(observation, count_if(header_line_no != 1).alias("files"))
    )
    headers = Lookup(_describe_headers(files), ["file_id"])
    if not headers.row_count or not observation.get["files"]:
        return headers
    unresolved = headers.table.where(header_line_no != 1)[
        "file_id", "header_line_no", "data_lines"
    ]
    header_lines = lookup_join(
        lines, unresolved.withColumn("line_no", header_line_no), LINE_KEY
    )
    resolved = headers.table.where(coalesce(header_line_no, lit(1)) == 1)
    return Lookup(resolved.union(_describe_headers(header_lines)), ["file_id"])


def _describe_headers(files: DataFrame) -> DataFrame:
    header_text = strip_byte_order_mark(col("line_text"))
    fields = lit(list(FIELDS))
    names = coalesce(transform(split_cells(header_text), cell_value), array())
    known_fields = col("known")

    def count_occurrences(field: Column) -> Column:
        return size(known_fields) - size(array_remove(known_fields, field))

    missing = array_except(fields, known_fields)
    duplicates = F.filter(fields, lambda field: count_occurrences(field) > 1)
    return (
        files.withColumn("names", names)
        .withColumn("lowered", transform("names", lambda name: lower(name)))
        .withColumn("known", F.filter("lowered", lambda name: name.isin(*FIELDS)))
        .select(
            "file_id",
            array_join(missing, ",").alias("missing_fields"),
            array_join(duplicates, ",").alias("repeated_fields"),
            (size("names") - size(known_fields)).alias("extra_columns"),
            "data_lines",
            (size(missing) + size(duplicates) == 0).alias("accepted"),
            "header_line_no",
            header_text.alias("header_text"),
            "names",
            transform(
                fields, lambda field: array_position("lowered", field).cast("int")
            ).alias("positions"),
        )
    )


def _raw_field_columns() -> list[Column]:
    cells = (get("cells", col("positions")[index] - 1) for index in range(len(FIELDS)))
    return [cell_value(cell).alias(name) for cell, name in zip(cells, FIELDS)]


def _rejection_reason() -> Column:
    line = col("line_text")
    cell_count_diff = size("cells") - size("names")
    return (
        when(~col("accepted"), "bad_header")
        .when(line == col("header_text"), "repeated_header")
        .when(has_unclosed_quote(line), "unclosed_quote")
        .when(cell_count_diff < 0, "too_few_values")
        .when(cell_count_diff > 0, "too_many_values")
    )


def _extra_values() -> Column:
    def build_entry(column_no: Column) -> Column:
        return struct(
            column_no.alias("column_no"),
            element_at("names", column_no).alias("column_name"),
            cell_value(try_element_at("cells", column_no)).alias("column_value"),
        )

    extra_positions = array_except(sequence(lit(1), size("names")), "positions")
    extras = F.filter(
        transform(extra_positions, build_entry), lambda x: x.column_value.isNotNull()
    )
    return when(col("extra_columns") > 0, extras).otherwise(array())


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Map each file to the first file with the same lines in the same order.

    Each line is hashed with its position, and the hashes are XORed per file. This gives an
    order-sensitive checksum without moving a whole file into one partition.
    """
    hashed = lines.select(*LINE_KEY, fingerprint("line_text").alias("line"))
    numbered = with_group_windows(
        hashed, Groups.of(lines, ["file_id"]), ["line_no"], place=position()
    )
    checksum_cols = ["line_count", "high", "low"]
    checksums = stage(
        numbered.select("file_id", fingerprint("place", "line").alias("entry"))
        .groupBy("file_id")
        .agg(
            count("*").alias("line_count"),
            bit_xor("entry.high").alias("high"),
            bit_xor("entry.low").alias("low"),
        )
    )
    first_files = checksums.groupBy(*checksum_cols).agg(
        F.min("file_id").alias("first_file_id")
    )
    is_duplicate = (col("first_file_id") != col("file_id")).alias("resent")
    matched = lookup_join(checksums, first_files, checksum_cols)
    return matched.select("file_id", "line_count", "first_file_id", is_duplicate)


def ingest_csv_folder(
    spark: SparkSession, csv_dir: str, out_dir: str, id_pattern: str | None = None
) -> DataFrame:
    """Load a folder of exports into ``invoices.parquet`` and the SQL view ``Inv``.

    Files with a bad header are listed in ``refused_files``. See ``number_lines`` for file ids.
    """
    exports = ExportFiles(read_lines(spark, csv_dir, id_pattern))
    outputs = {
        INVOICES_FOLDER: exports.invoices(),
        REJECTED_FILES: exports.refused_files(),
    }
    written = replace_folders(out_dir, outputs)
    if rejected_count := written[REJECTED_FILES].count():
        log.warning(
            "%d files were refused; see %s",
            rejected_count,
            storage.join(out_dir, REJECTED_FILES),
        )
    return register_invoices(written[INVOICES_FOLDER])


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which export files would be rejected and why, without loading them.

    Returns one row per file, with its missing and duplicate header fields, extra column count and
    data line count.
    """
    return ExportFiles(read_export_lines(spark, data_dir)).header_report()


def csv_extra_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the exports, preserving any extra columns added by branch offices.

    Extra values are stored in each invoice's ``extras`` array. Returns one row per extra value,
    with its source line, column position and column name.
    """
    out_dir = out_dir or storage.new_work_path(spark, "extra-columns")
    invoices = ExportFiles(read_export_lines(spark, data_dir)).invoices(keep_extra=True)
    written = replace_folder(invoices, storage.join(out_dir, INVOICES_FOLDER))
    return written.select(*LINE_KEY, inline("extras"))


def csv_line_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load well-formed CSV lines and write the rest to ``quarantine``.

    A permissive load would shift values into the wrong columns, or parse headers and trailers as
    invoices. Returns the quarantined lines, each with its first rejection reason.
    """
    out_dir = out_dir or storage.new_work_path(spark, "strict-load")
    exports = ExportFiles(read_export_lines(spark, data_dir))
    outputs = {
        INVOICES_FOLDER: exports.invoices(strict=True),
        "quarantine": exports.faulty_lines(),
    }
    return replace_folders(out_dir, outputs)["quarantine"]


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect files that are line-for-line duplicates of an earlier file.

    Loading such a file would duplicate its invoices. Returns one row per file, with the ID of the
    first file that has the same content.
    """
    return find_duplicate_files(read_export_lines(spark, data_dir))
