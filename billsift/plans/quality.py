"""Data profiling and row-level validation for invoice exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    length,
    lit,
    struct,
    when,
    year,
)

from billsift import storage
from billsift.functions.amounts import parse_accounting_amount, parse_amount
from billsift.functions.dates import parse_date
from billsift.functions.hashing import fingerprint
from billsift.functions.text import is_blank
from billsift.operators.fields import evaluate_once, typed, cast_amounts
from billsift.operators.skew import Lookup
from billsift.schema import (
    AMOUNT_FIELDS,
    DATE_FIELDS,
    FIELDS,
    INVOICE_DATE,
    INVOICE_NUMBER,
    RECEIVED_DATE,
    STATUS,
    TOTAL,
    VENDOR,
)
from billsift.sinks.fan_out import replace_folders
from billsift.sinks.folders import replace_folder
from billsift.sources.tables import read_invoices


def profile_dates(export: DataFrame) -> DataFrame:
    """Return each distinct string in the four date fields, with its parsed date and row count."""
    return (
        _unpivot_fields(export, DATE_FIELDS, "date_text")
        .dropna()
        .groupBy("field_name", "date_text")
        .agg(
            parse_date(col("date_text")).alias("parsed_date"),
            count("*").alias("row_count"),
        )
    )


def find_unparseable_amounts(export: DataFrame) -> DataFrame:
    """Return amount strings that parse to null, recovering values in accounting format."""
    amount_text = col("amount_text")
    return (
        _unpivot_fields(export, AMOUNT_FIELDS, "amount_text", INVOICE_NUMBER)
        .where(amount_text.isNotNull() & parse_amount(amount_text).isNull())
        .withColumn("recovered", parse_accounting_amount(amount_text))
    )


def validate(export: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of failed rules that is empty for valid rows."""
    with_dates = evaluate_once(
        export,
        _invoiced=parse_date(col(INVOICE_DATE)),
        _received=parse_date(col(RECEIVED_DATE)),
    )
    rules = {
        "no_number": _is_missing(INVOICE_NUMBER),
        "no_vendor": _is_missing(VENDOR),
        "no_status": _is_missing(STATUS),
        "bad_total": parse_amount(col(TOTAL)).isNull(),
        "bad_invoice_date": col("_invoiced").isNull(),
        "bad_received_date": col("_received").isNull(),
        "received_early": col("_received") < col("_invoiced"),
    }
    reasons = concat_ws(",", *(when(failed, name) for name, failed in rules.items()))
    return with_dates.select(*export.columns, reasons.alias("reasons"))


def profile_columns(export: DataFrame) -> DataFrame:
    """Compute each field's null, blank and distinct counts, maximum length and mode."""
    value, row_count = col("value"), col("count")
    value_counts = (
        _unpivot_fields(export, FIELDS, "value").groupBy("field_name", "value").count()
    )
    # Add a zero count per field so that every field is profiled even if the export is empty.
    zero_counts = export.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(FIELDS))), lit(None), lit(0)
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-row_count).alias("minus_rows"), value))
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("field_name")
        .agg(
            F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_rows"),
            F.sum(when(is_blank(value), row_count).otherwise(0)).alias("blank_rows"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["minus_rows"]).alias("top_rows"),
        )
    )


def find_number_conflicts(export: DataFrame) -> DataFrame:
    """Classify duplicate invoice numbers as exact copies, revisions or shared across vendors."""
    conflict_type = (
        when(col("versions") == 1, "copies")
        .when(col("vendor_count") > 1, "shared_number")
        .otherwise("revisions")
    )
    invoices = export.where(col(INVOICE_NUMBER).isNotNull())
    duplicate_numbers = invoices.groupBy(INVOICE_NUMBER).count().where(col("count") > 1)
    return (
        Lookup(duplicate_numbers, [INVOICE_NUMBER], group_sizes="count")
        .join(
            invoices.select(
                INVOICE_NUMBER, VENDOR, fingerprint(*FIELDS).alias("version")
            )
        )
        .groupBy(INVOICE_NUMBER, VENDOR)
        .agg(
            count("*").alias("rows"),
            count_distinct("version.high", "version.low").alias("versions"),
        )
        .groupBy(INVOICE_NUMBER)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("versions").alias("versions"),
            count(VENDOR).alias("vendor_count"),
        )
        .withColumn("kind", conflict_type)
    )


def write_partitioned_by_year(export: DataFrame, path: str) -> DataFrame:
    """Parse dates and amounts, and overwrite the table, partitioned by ``invoice_year``."""
    invoices = typed(export, *FIELDS).withColumn("invoice_year", year(INVOICE_DATE))
    return replace_folder(invoices, path, partition_by="invoice_year")


def _unpivot_fields(
    export: DataFrame, fields: tuple[str, ...], value_col: str, *id_cols: str
) -> DataFrame:
    return export.unpivot(list(id_cols), list(fields), "field_name", value_col)


def _is_missing(field: str) -> Column:
    return col(field).isNull() | is_blank(field)


def date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct date string in the export with its parsed date.

    Rows whose date parses to null are excluded from all date-based analyses, so the counts show
    which formats are worth fixing at the source.
    """
    return profile_dates(read_invoices(spark, data_dir))


def unreadable_amount_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the amounts that fail to parse on load, with a recovered value where possible.

    Handles dollar signs, thousands separators and parentheses for negatives. Ambiguous values,
    such as ``12,50``, stay null.
    """
    return find_unparseable_amounts(read_invoices(spark, data_dir))


def invoice_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the export into ``valid`` invoices and a ``quarantine`` of rows that fail validation.

    A valid row has an invoice number, vendor and status, a parseable total, and parseable dates in
    chronological order. Returns the quarantined rows, each with all the rules it failed.
    """
    validated = validate(read_invoices(spark, data_dir))
    is_valid = col("reasons") == ""
    outputs = {
        "valid": cast_amounts(validated.where(is_valid).drop("reasons")),
        "quarantine": validated.where(~is_valid),
    }
    written = replace_folders(
        out_dir or storage.new_work_path(spark, "validation"), outputs
    )
    return written["quarantine"].select(INVOICE_NUMBER, VENDOR, "reasons")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field as a data quality check on a new export.

    Returns one row per field, with exact null, blank and distinct counts, the maximum length and
    the most frequent value.
    """
    return profile_columns(read_invoices(spark, data_dir))


def invoice_number_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every invoice number that occurs on more than one row.

    A keyed table keeps one row per number. That is harmless for ``copies``, loses history for
    ``revisions``, and loses another vendor's invoice for a ``shared_number``.
    """
    return find_number_conflicts(read_invoices(spark, data_dir))


def typed_invoice_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse all dates and amounts once and write a table partitioned by invoice year.

    Analyses can read this table in place of the export, which avoids reparsing and enables
    predicate pushdown on dates. Returns the written table.
    """
    out_dir = out_dir or storage.new_work_path(spark, "typed")
    return write_partitioned_by_year(
        read_invoices(spark, data_dir), storage.join(out_dir, "typed_invoices")
    )
