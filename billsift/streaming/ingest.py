"""Streaming ingestion of files, updates and messages into invoice tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, struct

from billsift.functions.money import Money
from billsift.operators.fields import cast_amounts
from billsift.operators.keyed_state import first_occurrences
from billsift.plans.intake import REJECTED_FILES, ExportFiles
from billsift.plans.messages import SEND_ORDER, parse_messages, find_malformed_messages
from billsift.plans.store import versioned_table
from billsift.schema import (
    INVOICE_DDL,
    MESSAGE_LOG_SCHEMA,
    INVOICE_NUMBER,
    PAID_AMOUNT,
    STATUS,
    TOTAL,
    VENDOR,
)
from billsift.sinks.fan_out import fan_out
from billsift.sinks.folders import AppendLog
from billsift.sinks.keyed_table import KeyedTable, upsert_invoices
from billsift.sources.csv_files import number_lines
from billsift.sources.tables import read_messages, read_store, read_updates
from billsift.streaming.job import StreamJob


class CsvIngest(StreamJob):
    """Appends each incoming export to the typed invoice table and records rejected files.

    Expects ``scan_lines(spark.readStream, input_dir)`` as input. Files must be delivered by an
    atomic rename. See ``number_lines`` for ``id_pattern``.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        id_pattern: str | None = None,
    ):
        super().__init__(spark, out_dir)
        self.id_pattern = id_pattern
        file_id_ddl = f"file_id {'long' if id_pattern else 'string'}"
        self.invoices = AppendLog(
            spark, self.path("invoices"), f"{file_id_ddl}, line_no long, {INVOICE_DDL}"
        )
        self.refused = AppendLog(
            spark,
            self.path(REJECTED_FILES),
            f"{file_id_ddl}, missing_fields string, repeated_fields string, data_lines long",
        )

    def write_batch(self, batch_df: DataFrame, commit: int) -> None:
        exports = ExportFiles(number_lines(batch_df, self.id_pattern))
        writes = {
            "invoices": lambda: self.invoices.append(exports.invoices(), commit),
            REJECTED_FILES: lambda: self.refused.append(
                exports.refused_files(), commit
            ),
        }
        fan_out(self.spark, writes)

    def result(self) -> DataFrame:
        """Return the loaded row count and the sum of invoice totals for each file."""
        invoices = self.invoices.read()
        money = Money.of(invoices, TOTAL)
        total = money.reported(money.total(TOTAL)).alias("total")
        return invoices.groupBy("file_id").agg(count("*").alias("rows_loaded"), total)


class KeyedUpsert(StreamJob):
    """Upserts invoice versions into the keyed table. Late arrivals never overwrite newer data."""

    def __init__(self, store_df: DataFrame, out_dir: str | None = None):
        super().__init__(store_df.sparkSession, out_dir)
        self.table = versioned_table(self.spark, self.out_dir).seed(store_df)

    def write_batch(self, batch_df: DataFrame, commit: int) -> None:
        upsert_invoices(
            self.table, cast_amounts(batch_df), self.out_dir, commit, commit
        )

    def result(self) -> DataFrame:
        return self.table.read()


class TopicConsumer(StreamJob):
    """Maintains each invoice's state from its latest message, along with a send count.

    Retries reuse the original message key and are not counted again. Seen keys and latest messages
    are held in Spark's state store, so micro-batches do not need to read a stored table.
    """

    output_mode = "update"
    stateful = True

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self.dead_letters = AppendLog(
            spark, self.path("dead_letters"), MESSAGE_LOG_SCHEMA
        )
        self.invoices = KeyedTable(
            spark,
            self.path("current_invoices"),
            f"{INVOICE_NUMBER} string, sends long, sent_at timestamp, {VENDOR} string, {STATUS} string, "
            f"{TOTAL} double, {PAID_AMOUNT} double, partition_id long, log_offset long",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        messages = parse_messages(stream).dropna(subset=[INVOICE_NUMBER])
        new_keys = first_occurrences(
            messages.select(INVOICE_NUMBER, "message_key").dropna()
        )
        content = struct(*SEND_ORDER, VENDOR, STATUS, TOTAL, PAID_AMOUNT).alias(
            "content"
        )
        updates_df = (
            messages.select(
                INVOICE_NUMBER,
                isnull("message_key").cast("long").alias("sends"),
                content,
            )
            .unionByName(
                new_keys.select(INVOICE_NUMBER, lit(1).alias("sends")),
                allowMissingColumns=True,
            )
            .groupBy(INVOICE_NUMBER)
            .agg(F.sum("sends").alias("sends"), F.max("content").alias("content"))
        )
        malformed_df = find_malformed_messages(stream).select(
            struct("*").alias("unreadable")
        )
        return updates_df.unionByName(malformed_df, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, commit: int) -> None:
        malformed_df = batch_df.where(isnull(INVOICE_NUMBER)).select("unreadable.*")
        updates_df = batch_df.dropna(subset=[INVOICE_NUMBER]).select(
            INVOICE_NUMBER, "sends", "content.*"
        )
        writes = {
            "dead_letters": lambda: self.dead_letters.append(malformed_df, commit),
            "current_invoices": lambda: self.invoices.upsert(updates_df, commit),
        }
        fan_out(self.spark, writes)

    def result(self) -> DataFrame:
        return self.invoices.read().drop("partition_id", "log_offset")


def stream_keyed_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into the keyed table in arrival order and return the table.

    Each row stores its version timestamp and ID, so a late-arriving update cannot overwrite a newer
    version.
    """
    job = KeyedUpsert(read_store(spark, data_dir), out_dir)
    return job.replay(read_updates(spark, data_dir), "arrived_at")


def stream_topic_consumer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the current state of every invoice by consuming the topic's message log.

    Malformed messages go to ``dead_letters``. Returns one row per invoice number, taken from its
    latest message, with a send count that excludes retries.
    """
    return TopicConsumer(spark, out_dir).replay(
        read_messages(spark, data_dir), "sent_at"
    )
