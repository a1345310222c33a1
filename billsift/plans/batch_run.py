"""Batch pipeline: load an export, detect and deliver both finding types, and rank the vendors."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, format_number, lit

from billsift import storage
from billsift.functions.hashing import name_based_uuid
from billsift.functions.money import Money
from billsift.operators.fields import conform_to_schema
from billsift.plans.flags import (
    ABOVE_AVERAGE,
    LATE,
    above_average,
    explode_findings,
    received_late,
)
from billsift.plans.messages import parse_messages
from billsift.plans.turnover import RANKING_COLUMNS, top_vendors
from billsift.schema import INVOICE_NUMBER, TOTAL
from billsift.sinks.fan_out import fan_out
from billsift.sinks.folders import read_folder_author, replace_folder
from billsift.sinks.keyed_table import KeyedTable, UpsertTarget, upsert_invoices
from billsift.sinks.preflight import require_sinks
from billsift.sinks.topics import DEFAULT_TOPIC, FolderTopic, Topic, to_messages
from billsift.sources.csv_files import read_invoice_csv
from billsift.sources.tables import (
    read_invoices,
    read_typed_invoices,
    register_invoices,
)

# Paths relative to the base folder. Upstream producers and downstream consumers depend on them.
EXPORT_FILE = "invoices.csv"
INVOICES_FOLDER = "invoices.parquet"
RESULT_FOLDERS = {
    ABOVE_AVERAGE: "invoices_with_amnt_gt_invtotal.parquet",
    LATE: "date_diff_gt_by_1.parquet",
}
RANKING_FOLDER = "top_vendors.parquet"
KEYED_TABLE = "keyed_table"

_ANALYSES = {ABOVE_AVERAGE: above_average, LATE: received_late}
# Marker recording which run had written the invoice snapshot when the current run started.
_FOUND = "found"

Steps = Mapping[str, Callable[[], object]]

log = logging.getLogger(__name__)


class ResumeError(RuntimeError):
    """Raised when a run ID is unknown or a later run has overwritten the folders it depends on."""


class BatchRun:
    """A resumable run over one export, with all outputs in ``base_dir``.

    Each completed write is checkpointed under ``run_id``. Restarting with the same ID skips those
    writes and completes the rest, so no data is lost or duplicated. A run cannot be resumed once
    another run has overwritten its folders.

    A run that delivers findings writes nothing unless the topic, ``required_topics`` and keyed
    table all exist. Omitted sinks default to folders in ``base_dir``, created by the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        topic: Topic | None = None,
        table: UpsertTarget | None = None,
        run_id: str | None = None,
        required_topics: Sequence[Topic] = (),
    ):
        self.spark, self.base_dir = spark, base_dir
        self.run_id = run_id or storage.unique_name("run")
        self.required_topics = required_topics
        if run_id and not storage.exists(spark, self._record(_FOUND)):
            raise ResumeError(f"no run with the id {run_id} was started in {base_dir}")
        self.topic = topic or FolderTopic.open(spark, base_dir)
        self.table = table or KeyedTable(spark, self._path(KEYED_TABLE)).create()

    def run(self, file_name: str = EXPORT_FILE, **options: str | bool) -> None:
        """Run or resume the full pipeline. ``options`` are passed to ``load``."""
        self._require_sinks()
        self.load(file_name, **options)
        self.analyse()

    def run_on(self, invoices: DataFrame) -> None:
        """Run or resume the full pipeline on a DataFrame instead of a CSV file."""
        self._require_sinks()
        self.store(invoices)
        self.analyse()

    def load(
        self,
        file_name: str = EXPORT_FILE,
        keep_extra: bool = False,
        **csv_options: str | bool,
    ) -> None:
        """Overwrite the invoice snapshot from a CSV file (with header) in the base folder.

        With ``keep_extra``, columns outside the invoice schema are retained.
        """
        self._begin()
        if not self._is_done("load"):
            export = read_invoice_csv(
                self.spark, self._path(file_name), keep_extra, **csv_options
            )
            self.store(export, keep_extra)

    def store(self, invoices: DataFrame, keep_extra: bool = False) -> None:
        """Overwrite the invoice snapshot with ``invoices``."""
        conformed = conform_to_schema(invoices, keep_extra)
        self._do({"load": lambda: self._replace(INVOICES_FOLDER, conformed)})

    def invoices(self) -> DataFrame:
        """Read the snapshot and register it as the SQL view ``Inv``. Fails if none was loaded."""
        return register_invoices(
            read_typed_invoices(self.spark, self._path(INVOICES_FOLDER))
        )

    def analyse(self) -> None:
        """Run all three analyses concurrently on the snapshot, then deliver the findings."""
        self._require_sinks()
        invoices = self.invoices()
        self._do(
            {
                **self._folder_step(ABOVE_AVERAGE, invoices),
                **self._folder_step(LATE, invoices),
                **self._ranking_step(invoices),
            }
        )
        for finding in _ANALYSES:
            self._do(self._delivery_steps(finding))
        self._print_ranking()

    def deliver(self, finding: str, invoices: DataFrame | None = None) -> DataFrame:
        """Write one finding to its folder, the topic and the keyed table, and return its rows.

        ``finding`` is "above_average" or "late". ``invoices`` defaults to the snapshot.
        """
        self._require_sinks()
        self._do(
            self._folder_step(
                finding, self.invoices() if invoices is None else invoices
            )
        )
        self._do(self._delivery_steps(finding))
        return self.result(finding)

    def report_top_vendors(self) -> DataFrame:
        """Write and print the snapshot's top five vendors by turnover."""
        self._do(self._ranking_step(self.invoices()))
        return self._print_ranking()

    def result(self, finding: str) -> DataFrame:
        """Read the flagged invoices from a finding's result folder."""
        self._require_own(f"{finding}.folder", RESULT_FOLDERS[finding])
        return read_typed_invoices(self.spark, self._path(RESULT_FOLDERS[finding]))

    def ranking(self) -> DataFrame:
        """Read the stored vendor ranking."""
        return self.spark.read.schema(RANKING_COLUMNS).parquet(
            self._path(RANKING_FOLDER)
        )

    def _folder_step(self, finding: str, invoices: DataFrame) -> Steps:
        folder = RESULT_FOLDERS[finding]
        analyse = _ANALYSES[finding]
        return {f"{finding}.folder": lambda: self._replace(folder, analyse(invoices))}

    def _ranking_step(self, invoices: DataFrame) -> Steps:
        return {"ranking": lambda: self._replace(RANKING_FOLDER, top_vendors(invoices))}

    def _replace(self, folder: str, df: DataFrame) -> None:
        replace_folder(df, self._path(folder), author=self.run_id)

    def _delivery_steps(self, finding: str) -> Steps:
        """Build the publish and upsert steps, reading the result folder to avoid recomputation.

        Message keys are derived from each row's file name and row index, so they are unique even
        for identical rows and stable across task retries and run restarts.
        """
        flagged = self.result(finding)
        batch_id = f"{self.run_id}-{finding}"
        message_key = name_based_uuid("_metadata.file_name", "_metadata.row_index")
        publish = partial(
            self.topic.publish,
            to_messages(flagged, lit(finding), message_key),
            batch_id,
        )
        upsert = partial(upsert_invoices, self.table, flagged, self.base_dir, batch_id)
        return {f"{finding}.topic": publish, f"{finding}.keyed_table": upsert}

    def _print_ranking(self) -> DataFrame:
        ranking = self.ranking().orderBy("vendor_rank")
        ranking.withColumn("turnover", format_number("turnover", 2)).show(
            truncate=False
        )
        return ranking

    def _do(self, steps: Steps) -> None:
        """Run the steps concurrently, skipping those this run has already completed."""

        def run_and_checkpoint(step: str) -> None:
            steps[step]()
            storage.make_folder(self.spark, self._record(step))
            log.info("%s finished %s", self.run_id, step)

        self._begin()
        pending = [step for step in steps if not self._is_done(step)]
        fan_out(
            self.spark, {step: partial(run_and_checkpoint, step) for step in pending}
        )

    def _require_sinks(self) -> None:
        topics = {topic.name: topic for topic in (self.topic, *self.required_topics)}
        require_sinks({**topics, KEYED_TABLE: self.table})

    def _begin(self) -> None:
        """Verify that no other run has loaded an export since this one started."""
        self._require_own("load", INVOICES_FOLDER)
        author = read_folder_author(self.spark, self._path(INVOICES_FOLDER)) or "nobody"
        if not self._is_done(_FOUND):
            storage.make_folder(self.spark, storage.join(self._record(_FOUND), author))
        if author not in (
            self.run_id,
            *storage.list_folder(self.spark, self._record(_FOUND)),
        ):
            raise ResumeError(
                f"{author} has loaded another export since {self.run_id} began"
            )

    def _require_own(self, step: str, folder: str) -> None:
        if (
            self._is_done(step)
            and read_folder_author(self.spark, self._path(folder)) != self.run_id
        ):
            raise ResumeError(
                f"{folder} has been replaced since {self.run_id} wrote it"
            )

    def _is_done(self, step: str) -> bool:
        return storage.exists(self.spark, self._record(step))

    def _record(self, step: str) -> str:
        return self._path("_runs", self.run_id, step)

    def _path(self, *parts: str) -> str:
        return storage.join(self.base_dir, *parts)


def output_summary(run: BatchRun) -> DataFrame:
    """Return the row count and amount per output of a completed run with folder-backed sinks."""
    null_amount = lit(None).cast("double")
    outputs = {
        "invoices": run.invoices().select(TOTAL),
        **{finding: run.result(finding).select(TOTAL) for finding in RESULT_FOLDERS},
        "topic": run.topic.read().select(),
        "keyed_table": run.table.read().select(),
        "top_vendors": run.ranking().select(col("turnover").alias(TOTAL)),
    }
    money = Money.of(outputs["invoices"].union(outputs["top_vendors"]), TOTAL)
    summaries = (
        df.agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            (money.reported(money.total(TOTAL)) if df.columns else null_amount).alias(
                "amount"
            ),
        )
        for name, df in outputs.items()
    )
    return reduce(DataFrame.union, summaries)


def delivery_counts(run: BatchRun) -> DataFrame:
    """Count rows per invoice number in each sink of a completed run with folder-backed sinks."""
    messages = (
        parse_messages(run.topic.read())
        .select(INVOICE_NUMBER, "message_key")
        .distinct()
    )
    sinks = {
        "above_rows": run.result(ABOVE_AVERAGE),
        "late_rows": run.result(LATE),
        "messages": messages,
        "stored_rows": run.table.read(),
    }

    def count_sink_rows(sink: str) -> Column:
        return count_if(col("sink") == sink).alias(sink)

    tagged_dfs = (
        df.select(INVOICE_NUMBER, lit(sink).alias("sink")) for sink, df in sinks.items()
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .dropna()
        .groupBy(INVOICE_NUMBER)
        .agg(*map(count_sink_rows, sinks))
    )


def above_vendor_average(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag invoices above their vendor's average and write them to all three sinks.

    A total must strictly exceed the exact mean of all totals with the same vendor name, so flat-fee
    and single-invoice vendors are never flagged. Returns the rows of the result folder.
    """
    run = BatchRun(spark, out_dir or storage.new_work_path(spark, "above-average"))
    return run.deliver(
        ABOVE_AVERAGE,
        register_invoices(conform_to_schema(read_invoices(spark, data_dir))),
    )


def received_over_one_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag invoices received over a year after their date and write them to all three sinks.

    These invoices affect closed accounting periods. Exactly twelve months is on time, and rows with
    an unparseable date are never flagged. Returns the rows of the result folder.
    """
    run = BatchRun(spark, out_dir or storage.new_work_path(spark, "late"))
    run.store(read_invoices(spark, data_dir))
    return run.deliver(LATE)


def top_five_vendors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the typed export, then print and return its top five vendors by turnover.

    Turnover is the amount paid in full minus the amount rejected or in exception. Ties are broken
    by vendor name in ascending order.
    """
    run = BatchRun(spark, out_dir or storage.new_work_path(spark, "top-vendors"))
    run.store(read_invoices(spark, data_dir))
    return run.report_top_vendors()


def flagged_invoices_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Publish one text message per finding to the topic for downstream consumers.

    An invoice that is both above average and late is sent twice, each time with a new random key.
    Returns all messages in the topic.
    """
    target = FolderTopic.open(
        spark, out_dir or storage.new_work_path(spark, "publish"), topic
    )
    messages = to_messages(
        explode_findings(read_invoices(spark, data_dir)), col("finding")
    )
    target.publish(messages, storage.unique_name("run"))
    return target.read()
