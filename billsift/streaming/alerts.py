"""Streaming jobs that raise per-invoice alerts as updates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, min_by

from billsift.functions.amounts import format_shortest_double
from billsift.functions.dates import is_late
from billsift.functions.hashing import name_based_uuid
from billsift.functions.money import Money
from billsift.functions.payloads import serialize_payload
from billsift.operators.fields import typed
from billsift.operators.ordering import position, running_sum, with_group_windows
from billsift.operators.skew import Groups, Lookup, lookup_join
from billsift.operators.staging import stage
from billsift.plans.flags import ABOVE_AVERAGE, LATE, vendor_means
from billsift.schema import INVOICE_DATE, INVOICE_NUMBER, RECEIVED_DATE, TOTAL, VENDOR
from billsift.sinks.fan_out import fan_out
from billsift.sinks.folders import AppendLog
from billsift.sinks.keyed_table import KeyedTable
from billsift.sinks.topics import FolderTopic, Topic, to_messages
from billsift.sources.tables import read_invoices, read_updates
from billsift.streaming.job import StreamJob
from billsift.streaming.repeats import (
    DELIVERY_FIELDS,
    DeduplicatedUpdateJob,
    deduplicate_stream,
)

ALERT_TOPIC = "invoice-alerts"

_VERSION_COLUMNS = (
    f"update_id long, {INVOICE_NUMBER} string, {VENDOR} string, {TOTAL} double"
)


class LateReceiptAlerts(StreamJob):
    """Alerts on invoices received over a year after issue, once per number and pair of dates."""

    reads = (INVOICE_NUMBER, INVOICE_DATE, RECEIVED_DATE)
    output_mode = "update"
    stateful = True

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        topic: Topic | None = None,
    ):
        super().__init__(spark, out_dir)
        self.topic = topic or FolderTopic(spark, self.out_dir, ALERT_TOPIC).create()
        schema = f"{INVOICE_NUMBER} string, invoice_date date, received_date date, lag_days int"
        self.alerts = AppendLog(spark, self.path("alerts"), schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        late_df = typed(stream, *self.reads).dropna().where(is_late())
        return deduplicate_stream(late_df, late_df.columns).select(
            INVOICE_NUMBER,
            col(INVOICE_DATE).alias("invoice_date"),
            col(RECEIVED_DATE).alias("received_date"),
            datediff(RECEIVED_DATE, INVOICE_DATE).alias("lag_days"),
        )

    def write_batch(self, batch_df: DataFrame, commit: int) -> None:
        self.alerts.append(batch_df, commit)
        self.topic.publish(
            _alert_messages(self.alerts.read(commit), LATE, "LateReceipt"), commit
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class AboveAverageAlerts(DeduplicatedUpdateJob):
    """Emits one alert per invoice version whose total exceeds the vendor mean in a full export."""

    reads = (*DELIVERY_FIELDS, INVOICE_NUMBER, VENDOR, TOTAL)

    def __init__(
        self,
        export: DataFrame,
        out_dir: str | None = None,
        topic: Topic | None = None,
        watermark_delay: str | None = None,
    ):
        super().__init__(export.sparkSession, out_dir, watermark_delay)
        self.topic = (
            topic or FolderTopic(self.spark, self.out_dir, ALERT_TOPIC).create()
        )
        schema = f"{_VERSION_COLUMNS}, vendor_mean double"
        self.alerts = AppendLog(self.spark, self.path("alerts"), schema)
        means_df = vendor_means(export).select(
            VENDOR, "mean_total", "priced_rows", "billed"
        )
        self.means = Lookup(
            means_df.withColumnRenamed("mean_total", "vendor_mean"), [VENDOR]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return self.each_once(stream, INVOICE_NUMBER, VENDOR, TOTAL)

    def write_batch(self, batch_df: DataFrame, commit: int) -> None:
        enriched_df = self.means.join(typed(batch_df, *batch_df.columns))
        money = Money.of(enriched_df, TOTAL, "billed")
        is_above_mean = money.exceeds_mean(
            money.exact(TOTAL), money.parse("billed"), "priced_rows"
        )
        self.alerts.append(enriched_df.where(is_above_mean), commit)
        messages = _alert_messages(
            self.alerts.read(commit), ABOVE_AVERAGE, "AboveAverage"
        )
        self.topic.publish(messages, commit)

    def result(self) -> DataFrame:
        return self.alerts.read()


class RunningAverageAlerts(StreamJob):
    """Emits one alert per new invoice whose total exceeds the mean of its vendor's prior invoices.

    Batches must arrive in ``update_id`` order. Within a batch, running sums use a distributed
    prefix scan; across batches, the mean is tracked with only a count and a sum per vendor.
    """

    reads = ("update_id", INVOICE_NUMBER, VENDOR, TOTAL)
    output_mode = "update"
    stateful = True

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        alert_schema = f"{_VERSION_COLUMNS}, prior_invoices long, prior_mean double"
        self.alerts = AppendLog(spark, self.path("alerts"), alert_schema)
        stats_schema = f"{VENDOR} string, invoices long, billed string"
        self.vendors = KeyedTable(
            spark, self.path("vendor_figures"), stats_schema, [VENDOR]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            typed(stream, *self.reads).dropna(),
            [VENDOR, INVOICE_NUMBER],
            F.min("update_id").alias("update_id"),
            min_by(TOTAL, "update_id").alias(TOTAL),
        )

    def write_batch(self, batch_df: DataFrame, commit: int) -> None:
        deltas = batch_df.withColumns(
            {"invoices": lit(1), "billed": format_shortest_double(col(TOTAL))}
        )
        writes = {
            "alerts": lambda: self.alerts.append(
                self._above_running_mean(batch_df, commit), commit
            ),
            "vendor_figures": lambda: self.vendors.increment(deltas, commit),
        }
        fan_out(self.spark, writes)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _above_running_mean(self, df: DataFrame, commit: int) -> DataFrame:
        df = stage(
            lookup_join(df, self.vendors.find(df, before=commit), [VENDOR], "left")
        )
        money = Money.of(df, TOTAL, "billed")
        windowed_df = with_group_windows(
            df.withColumn("amount", money.exact(TOTAL)),
            Groups.of(df, [VENDOR]),
            ["update_id"],
            place=position(),
            reached=running_sum("amount", money),
        )
        prior_count = coalesce("invoices", lit(0)) + col("place") - 1
        prior_sum = money.add(
            money.or_zero(money.parse("billed")), money.subtract("reached", "amount")
        )
        return windowed_df.where(
            money.exceeds_mean("amount", prior_sum, prior_count)
        ).withColumns(
            {
                "prior_invoices": prior_count,
                "prior_mean": money.mean(prior_sum, prior_count),
            }
        )


def _alert_messages(alerts: DataFrame, finding: str, record_name: str) -> DataFrame:
    payload = serialize_payload(alerts.columns, record_name)
    return to_messages(alerts, lit(finding), name_based_uuid(payload), payload)


def stream_late_receipt_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the update feed and publish alerts for invoices received over a year after issue.

    Alerts are deduplicated across versions by invoice number, invoice date and received date.
    """
    return LateReceiptAlerts(spark, out_dir).replay(
        read_updates(spark, data_dir), "arrived_at"
    )


def stream_above_average_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the update feed and publish alerts for versions whose total exceeds the vendor mean.

    The threshold is static and computed from the full export. Duplicate deliveries of a version
    produce a single alert.
    """
    job = AboveAverageAlerts(read_invoices(spark, data_dir), out_dir)
    return job.replay(read_updates(spark, data_dir), "arrived_at")


def stream_running_average_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the update feed and flag new invoices above the mean of their vendor's prior invoices.

    No baseline export is required. Only the first version per vendor and invoice number is
    evaluated and included in the mean.
    """
    return RunningAverageAlerts(spark, out_dir).replay(
        read_updates(spark, data_dir), "update_id"
    )
