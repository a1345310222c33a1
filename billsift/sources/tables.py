"""Readers for the Parquet tables in a data directory, each with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from billsift import schema, storage

INVOICE_VIEW = "Inv"


def read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest full export, with all 17 invoice fields as strings."""
    return _read(spark, data_dir, "invoices", schema.EXPORT_SCHEMA)


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files, one row per physical line."""
    return _read(spark, data_dir, "export_lines", schema.EXPORT_LINE_SCHEMA)


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read full-row invoice updates since the export, including duplicates and late arrivals."""
    return _read(spark, data_dir, "invoice_updates", schema.UPDATE_SCHEMA)


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the keyed table written by previous runs, with one typed row per invoice number."""
    return _read(spark, data_dir, "invoice_store", schema.INVOICE_SCHEMA)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice topic's message log."""
    return _read(spark, data_dir, "invoice_messages", schema.MESSAGE_LOG_SCHEMA)


def read_typed_invoices(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet invoices with amounts as doubles, as written by this package's jobs."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"no invoices are stored at {path}")
    return spark.read.schema(schema.INVOICE_SCHEMA).parquet(path)


def register_invoices(invoices: DataFrame, view_name: str = INVOICE_VIEW) -> DataFrame:
    """Register the invoices as a temporary view and return them."""
    invoices.createOrReplaceTempView(view_name)
    return invoices


def _read(
    spark: SparkSession, data_dir: str, table: str, table_schema: StructType
) -> DataFrame:
    return spark.read.schema(table_schema).parquet(
        storage.join(data_dir, f"{table}.parquet")
    )
