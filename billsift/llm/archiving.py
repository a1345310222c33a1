"""WARC archiving of web pages, with deduplication of large payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    format_string,
    length,
    lit,
    sha2,
    when,
)

from billsift import storage
from billsift.functions.hashing import name_based_uuid
from billsift.llm.warc_source import register_warc
from billsift.operators.skew import lookup_join
from billsift.operators.staging import stage

RESPONSE, REVISIT = "response", "revisit"
# The standard WARC profile for revisit records with an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
) -> None:
    """Append one WARC record per (``page_id``, ``url``, ``html``) row to ``archive_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id``
    (nulls last) becomes the response record and the rest become revisit records. A null ``html``
    is written as an empty payload and a null ``url`` as ``about:blank``. Duplicate rows produce
    duplicate records, and other columns are ignored.
    """
    payload = coalesce(col("html"), lit("")).cast("binary")
    captures = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    originals = (
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    original_id = col("original")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(col("page_id"))
    captured_at_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)
    records = lookup_join(captures, originals, ["digest"], "left").select(
        when(is_revisit, REVISIT).otherwise(RESPONSE).alias("warc_type"),
        _record_id(col("page_id")).alias("warc_record_id"),
        lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}").alias("warc_date"),
        coalesce("url", lit("about:blank")).alias("warc_target_uri"),
        concat(lit("sha256:"), "digest").alias("warc_payload_digest"),
        when(is_revisit, _record_id(original_id)).alias("warc_refers_to"),
        when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("warc_profile"),
        "page_id",
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit(_HTTP_HEADER_PREFIX), length("payload").cast("string")).alias(
            "http_head"
        ),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    register_warc(pages.sparkSession)
    records.write.format("warc").mode("append").save(
        storage.qualify_path(pages.sparkSession, archive_dir)
    )


def list_archived_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List archived pages with the size and digest computed from each stored payload.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and
    ``url``. A revisit record gets its size, digest and ``refers_to`` id from the response it
    references, or nulls if that response is missing.
    """

    def read_records(record_type: str, extra_columns_ddl: str) -> DataFrame:
        schema = f"page_id long, warc_type string, warc_target_uri string, {extra_columns_ddl}"
        reader = spark.read.format("warc").schema(schema).option("pushDown", True)
        records = reader.load(storage.qualify_path(spark, archive_dir))
        return records.where(col("warc_type") == record_type)

    register_warc(spark)
    payload_metadata = {
        "payload_bytes": length("payload").cast("long"),
        "digest": sha2("payload", 256),
    }
    responses = stage(
        read_records(RESPONSE, "warc_record_id string, payload binary")
        .withColumns(payload_metadata)
        .drop("payload")
    )
    response_lookup = responses.select(
        col("warc_record_id").alias("warc_refers_to"),
        col("page_id").alias("refers_to"),
        *payload_metadata,
    ).distinct()
    revisits = read_records(REVISIT, "warc_refers_to string")
    resolved_revisits = lookup_join(
        revisits, response_lookup, ["warc_refers_to"], "left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        col("digest").alias("payload_digest"),
        col("warc_type").alias("record_type"),
        "refers_to",
        col("warc_target_uri").alias("url"),
    )


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID from the page id and payload digest, stable across task retries."""
    return format_string(
        "<urn:uuid:%s>", name_based_uuid(page_id.cast("string"), "digest")
    )
