"""Parse messages from the invoice topic and reconcile them with the keyed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, nullif, struct, when

from billsift import storage
from billsift.functions.hashing import name_based_uuid
from billsift.functions.payloads import (
    NULL_TEXT,
    has_all_fields,
    is_invoice_payload,
    payload_value,
    serialize_payload,
    split_payload,
)
from billsift.operators.fields import evaluate_once, cast_amounts
from billsift.operators.latest import latest_per_key
from billsift.schema import AMOUNT_FIELDS, FIELDS, INVOICE_NUMBER
from billsift.sinks.folders import replace_folder
from billsift.sinks.topics import DEFAULT_TOPIC, FolderTopic, to_messages
from billsift.sources.tables import read_messages, read_store

# Sort key for an invoice's messages; the latest message has the greatest value.
SEND_ORDER = ("sent_at", "partition_id", "log_offset")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``valid`` and the 17 typed invoice fields, which are null for a malformed payload."""
    entries = col("_entries")
    with_entries = evaluate_once(messages, _entries=split_payload(col("payload")))
    field_cols = (payload_value(entries, name).alias(name) for name in FIELDS)
    is_valid = has_all_fields(entries).alias("valid")
    return cast_amounts(with_entries.select(*messages.columns, is_valid, *field_cols))


def find_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return the raw messages whose payload cannot be parsed as an invoice."""
    return messages.where(~is_invoice_payload(col("payload")))


def reconcile_topic(messages: DataFrame, store: DataFrame) -> DataFrame:
    """Compare the latest message with the stored row for each invoice number."""
    parsed = parse_messages(messages).where(col(INVOICE_NUMBER).isNotNull())
    latest_messages = latest_per_key(
        parsed.select(*SEND_ORDER, *FIELDS),
        [INVOICE_NUMBER],
        SEND_ORDER,
        messages=count("*"),
    ).select(INVOICE_NUMBER, "messages", "sent_at", struct(*FIELDS).alias("sent"))
    # Payloads serialize the string "null" and a null value identically, so compare them as equal.
    normalized_cols = (
        col(name) if name in AMOUNT_FIELDS else nullif(name, lit(NULL_TEXT)).alias(name)
        for name in FIELDS
    )
    stored = store.select(INVOICE_NUMBER, struct(*normalized_cols).alias("stored"))
    state = (
        when(col("stored").isNull(), "topic_only")
        .when(col("sent").isNull(), "store_only")
        .when(col("sent") == col("stored"), "agree")
        .otherwise("differ")
    )
    return latest_messages.join(stored, INVOICE_NUMBER, "full").select(
        INVOICE_NUMBER,
        coalesce("messages", lit(0)).alias("messages"),
        col("sent_at").alias("last_sent_at"),
        state.alias("state"),
    )


def repair_messages(messages: DataFrame, store: DataFrame) -> DataFrame:
    """Build a message for each stored invoice that is missing from the topic or out of sync.

    The key is derived deterministically from the payload and the invoice's message count, so
    consumers treat a duplicate repair as a retry.
    """
    out_of_sync = reconcile_topic(messages, store).where(
        col("state").isin("store_only", "differ")
    )
    key = name_based_uuid(serialize_payload(), "messages")
    return to_messages(out_of_sync.join(store, INVOICE_NUMBER), col("state"), key)


def message_parse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the topic log into typed invoices, copying malformed messages to ``dead_letters``.

    Returns one row per message, including retries. Invoice fields are null if ``valid`` is false.
    """
    out_dir = out_dir or storage.new_work_path(spark, "messages")
    messages = read_messages(spark, data_dir)
    replace_folder(
        find_malformed_messages(messages), storage.join(out_dir, "dead_letters")
    )
    return parse_messages(messages).select(
        "partition_id", "log_offset", "valid", *FIELDS
    )


def topic_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the keyed table, since a failure can leave either one stale.

    Returns one row per invoice number, indicating whether it exists on only one side or, if on
    both, whether its latest message matches its stored row in every field.
    """
    return reconcile_topic(read_messages(spark, data_dir), read_store(spark, data_dir))


def topic_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Sync the topic with the keyed table by publishing missing or mismatched invoices.

    Acts on the results of ``topic_store_reconciliation``, with the table as the source of truth.
    Returns the published messages, each with the reconciliation state that triggered it.
    """
    target = FolderTopic.open(
        spark, out_dir or storage.new_work_path(spark, "repair"), topic
    )
    repairs = repair_messages(
        read_messages(spark, data_dir), read_store(spark, data_dir)
    )
    target.publish(repairs, storage.unique_name("repair"))
    return target.read()
