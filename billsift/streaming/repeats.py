"""Stateful deduplication for streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, isnotnull, isnull

from billsift.sinks.folders import AppendLog
from billsift.streaming.job import StreamJob

# Columns that identify an update. Duplicate deliveries match on these and all other columns.
DELIVERY_FIELDS = ("update_id", "arrived_at")

_IS_NEW = "_is_new"


class DeduplicatedUpdateJob(StreamJob):
    """Base class for streaming jobs that must ignore duplicate deliveries of invoice updates.

    By default every ``update_id`` is kept in state, which is exact for any delivery order. If
    first deliveries are known to be out of ``arrived_at`` order by at most ``max_disorder`` (such
    as ``"2 days"``), setting it adds a watermark so Spark can evict old ids and bound the state.
    Deliveries that arrive too late to be deduplicated are then written to ``too_late``.
    """

    output_mode = "update"
    stateful = True

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        max_disorder: str | None = None,
    ):
        super().__init__(spark, out_dir)
        self.max_disorder = max_disorder

    def each_once(self, updates: DataFrame, *columns: str) -> DataFrame:
        """Deduplicate updates, selecting ``update_id``, ``arrived_at`` and the given columns."""
        selected_df = updates.select(*DELIVERY_FIELDS, *columns)
        if not self.max_disorder:
            return deduplicate_stream(selected_df, selected_df.columns)
        flagged_df = _mark_new(
            selected_df.withWatermark("arrived_at", self.max_disorder),
            selected_df.columns,
        )
        # Also emit the raw deliveries, because the watermark silently drops late rows.
        return flagged_df.unionByName(selected_df, allowMissingColumns=True)

    def accept(self, batch_df: DataFrame, commit: int) -> DataFrame:
        if not self.max_disorder:
            return batch_df
        deliveries_df = batch_df.where(isnull(_IS_NEW)).drop(_IS_NEW).distinct()
        late_df = deliveries_df.join(
            batch_df.where(isnotnull(_IS_NEW)), "update_id", "left_anti"
        )
        AppendLog(self.spark, self.path("too_late"), late_df.schema).append(
            late_df, commit
        )
        return batch_df.where(_IS_NEW).drop(_IS_NEW)


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key, aggregated over its first micro-batch. Requires update mode.

    Unlike ``dropDuplicates``, this partially aggregates hot keys before the shuffle. In a stream,
    ``current_timestamp`` is the batch timestamp, so a key is new if it has only one such timestamp.
    """
    return _mark_new(stream, keys, *aggregates).where(_IS_NEW).drop(_IS_NEW)


def _mark_new(stream: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    is_new = F.min("_batch_time") == F.max("_batch_time")
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(is_new.alias(_IS_NEW), *aggregates)
