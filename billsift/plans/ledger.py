"""Consolidate the three invoice sources into a single current ledger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from billsift import storage
from billsift.operators.fields import union_by_name, cast_amounts
from billsift.operators.latest import latest_per_key
from billsift.operators.skew import lookup_join
from billsift.operators.staging import stage
from billsift.plans.batch_run import INVOICES_FOLDER
from billsift.plans.intake import LINE_KEY, ExportFiles, find_duplicate_files
from billsift.schema import FIELDS, INVOICE_NUMBER, OPEN, STATUS, VENDOR
from billsift.sinks.fan_out import replace_folders
from billsift.sinks.folders import replace_folder
from billsift.sources.tables import read_export_lines, read_invoices, read_updates

# In order of precedence: the entire row comes from the first source that has the invoice.
SOURCES = ("feed", "export", "branch")
OUTCOMES = ("kept", "superseded", "set_aside")

_PRECEDENCE = ("authority", "major", "minor")


def consolidate(
    invoices: DataFrame, export_lines: DataFrame, updates: DataFrame, out_dir: str
) -> DataFrame:
    """Overwrite and return the ledger in ``out_dir``, deduplicated by vendor and invoice number.

    Also writes ``set_aside`` (rejected rows and lines, with reasons), ``skipped_files`` and
    ``source_counts``. Raises ``RuntimeError`` if the row counts do not reconcile.
    """
    exports = ExportFiles(export_lines)
    files = stage(_validate_files(exports, export_lines))
    not_open = ~col(STATUS).eqNullSafe(OPEN)
    candidates = (
        _with_precedence(updates, "feed", unix_micros("changed_at"), col("update_id")),
        _with_precedence(invoices, "export", not_open.cast("long"), lit(0)),
        _with_precedence(
            stage(_branch_rows(exports, files)), "branch", *map(col, LINE_KEY)
        ),
    )
    null_key_reason = when(isnull(VENDOR), "no_vendor").when(
        isnull(INVOICE_NUMBER), "no_number"
    )
    combined = union_by_name(candidates).withColumn(
        "reason", coalesce("reason", null_key_reason)
    )

    valid = combined.where(isnull("reason")).select(*FIELDS, "source", *_PRECEDENCE)
    version_counts = {source: count_if(col("source") == source) for source in SOURCES}
    deduped = stage(
        latest_per_key(valid, [VENDOR, INVOICE_NUMBER], _PRECEDENCE, **version_counts)
    )
    audit_cols = ("source", "reason", "update_id", *LINE_KEY, "line_text")
    rejected = stage(combined.where(isnotnull("reason")).select(*audit_cols, *FIELDS))

    input_counts = {
        "feed": updates.agg(count("*")),
        "export": invoices.agg(count("*")),
        "branch": files.agg(F.sum("data_lines")),
    }
    counts = _source_counts(input_counts, deduped, rejected)
    for row in replace_folder(counts, storage.join(out_dir, "source_counts")).collect():
        if row.rows_read != sum(row[outcome] for outcome in OUTCOMES):
            raise RuntimeError(f"rows were lost or doubled: {row}")
    outputs = {
        INVOICES_FOLDER: cast_amounts(deduped.select(*FIELDS, "source")),
        "set_aside": rejected,
        "skipped_files": files.where(isnotnull("reason")),
    }
    return replace_folders(out_dir, outputs)[INVOICES_FOLDER]


def _validate_files(exports: ExportFiles, export_lines: DataFrame) -> DataFrame:
    """Return each file's ``data_lines`` count and, if the file is skipped, the ``reason``."""
    reason = when(~col("accepted"), "bad_header").when(col("resent"), "resent_file")
    file_metadata = exports.header_report().join(
        find_duplicate_files(export_lines), "file_id"
    )
    return file_metadata.select("file_id", "data_lines", reason.alias("reason"))


def _branch_rows(exports: ExportFiles, files: DataFrame) -> DataFrame:
    skipped = files.select("file_id", col("reason").alias("file_reason")).dropna()
    reason = coalesce("file_reason", "reason")
    return lookup_join(
        exports.judged_lines(), skipped, ["file_id"], "left"
    ).withColumns(
        {"reason": reason, "line_text": when(reason.isNotNull(), col("line_text"))}
    )


def _with_precedence(df: DataFrame, source: str, *order_by: Column) -> DataFrame:
    """Add the source and precedence columns. Ties resolve to the greatest field values."""
    sort_keys = (lit(-SOURCES.index(source)), *order_by)
    return df.withColumns({"source": lit(source), **dict(zip(_PRECEDENCE, sort_keys))})


def _source_counts(
    input_counts: dict[str, DataFrame], deduped: DataFrame, rejected: DataFrame
) -> DataFrame:
    def count_outcomes(source: str) -> Column:
        kept = (col("source") == source).cast("long")
        superseded = col(source) - kept
        return struct(
            lit(source).alias("source"),
            kept.alias("kept"),
            superseded.alias("superseded"),
        )

    partial_counts = [
        *(
            df.toDF("rows_read").withColumn("source", lit(name))
            for name, df in input_counts.items()
        ),
        deduped.select(inline(array(*map(count_outcomes, SOURCES)))),
        rejected.select("source", lit(1).alias("set_aside")),
    ]
    sums = (
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("rows_read", *OUTCOMES)
    )
    return union_by_name(partial_counts).groupBy("source").agg(*sums)


def ledger_consolidation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed, main export and branch files into a deduplicated ledger.

    Precedence is the latest feed version, then the export row (non-open status first), then the
    latest branch line. Returns the ledger; analyse it with ``billsift run OUT_DIR --only ...``.
    """
    tables = (
        read(spark, data_dir)
        for read in (read_invoices, read_export_lines, read_updates)
    )
    return consolidate(*tables, out_dir or storage.new_work_path(spark, "ledger"))
