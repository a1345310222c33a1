"""Accounts-payable analytics on Apache Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_number

from billsift import catalog, storage
from billsift.models.scoring import SCORERS, score_with_stored_model
from billsift.operators.latest import latest_per_key
from billsift.plans.batch_run import EXPORT_FILE, KEYED_TABLE, BatchRun, output_summary
from billsift.plans.flags import ABOVE_AVERAGE, LATE
from billsift.plans.intake import ingest_csv_folder
from billsift.schema import (
    INVOICE_SCHEMA,
    MESSAGE_LOG_SCHEMA,
    INVOICE_NUMBER,
    UPDATE_SCHEMA,
)
from billsift.session import build_session
from billsift.sinks.folders import empty_dataframe, replace_folder
from billsift.sinks.keyed_table import CassandraTable, KeyedTable
from billsift.sinks.topics import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic
from billsift.sources.csv_files import read_invoice_csv, scan_lines
from billsift.sources.feeds import watch_folder, watch_topic
from billsift.sources.tables import read_typed_invoices
from billsift.streaming import alerts, ingest, monitors
from billsift.streaming.job import StreamJob

FINDING_TYPES = {"above-average": ABOVE_AVERAGE, "late": LATE}

# Streaming jobs that consume the invoice update feed and need no initial dataset.
STREAMING_JOBS = {
    "late-receipts": alerts.LateReceiptAlerts,
    "running-average": alerts.RunningAverageAlerts,
    "top-vendors": monitors.TopVendors,
    "daily-activity": monitors.DailyActivity,
    "failure-spikes": monitors.FailureSpikes,
    "overdue": monitors.OverdueDecisions,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate, so a failure exits with a non-zero code."""
    arguments = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("billsift").setLevel(logging.INFO)
    arguments.command(build_session(arguments.master), arguments)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command line. The result's ``command`` attribute is the handler to call."""
    parser = argparse.ArgumentParser(
        prog="billsift",
        description=__doc__,
        epilog="@FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True)
    for add_command in (
        _add_run_parser,
        _add_ingest_parser,
        _add_watch_parser,
        _add_consume_parser,
        _add_score_parser,
        _add_job_parsers,
    ):
        add_command(subparsers.add_parser)
    return parser.parse_args(argv)


def _add_run_parser(add_parser: Callable[..., argparse.ArgumentParser]) -> None:
    parser = add_parser(
        "run", help="load an export, run all three analyses and deliver them"
    )
    parser.set_defaults(command=_run_command)
    parser.add_argument(
        "base_dir", nargs="?", default=".", help="holds the export and all outputs"
    )
    parser.add_argument(
        "--file-name", default=EXPORT_FILE, help="the header CSV to load"
    )
    parser.add_argument(
        "--multi-line", action="store_true", help="quoted values may span lines"
    )
    parser.add_argument(
        "--keep-extra", action="store_true", help="store unknown columns as well"
    )
    parser.add_argument(
        "--topic", default=DEFAULT_TOPIC, help="the topic for flagged invoices"
    )
    parser.add_argument(
        "--require-topic",
        metavar="NAME",
        action="append",
        default=[],
        help="a topic that must exist too; with this option, not even a first run creates a sink",
    )
    _add_kafka_options(parser, "publish to Kafka instead of a folder")
    parser.add_argument(
        "--cassandra", metavar="KEYSPACE[.TABLE]", help="upsert there instead"
    )
    parser.add_argument(
        "--contact-points", metavar="HOSTS", help="of Cassandra, separated by commas"
    )
    parser.add_argument("--port", type=int, help="of Cassandra")
    parser.add_argument(
        "--data-centre", metavar="NAME", help="the local one of Cassandra"
    )
    _add_connector_option(
        parser, "cassandra", "spark.cassandra.connection.ssl.enabled=true"
    )
    parser.add_argument("--run-id", help="the id of an interrupted run, to finish it")
    parser.add_argument(
        "--only",
        choices=["load", *FINDING_TYPES, "top-vendors"],
        help="do just this step",
    )


def configure_run(
    spark: SparkSession,
    arguments: argparse.Namespace,
    kafka_factory: Callable[..., KafkaTopic] = KafkaTopic,
    cassandra_factory: Callable[..., CassandraTable] = CassandraTable,
) -> BatchRun:
    """Build a ``BatchRun`` from the arguments of the ``run`` command."""
    base_dir = arguments.base_dir
    auto_create = not arguments.require_topic

    def build_topic(name: str) -> Topic:
        if arguments.kafka:
            return kafka_factory(
                spark, arguments.kafka, name, dict(arguments.kafka_option)
            )
        return (FolderTopic.open if auto_create else FolderTopic)(spark, base_dir, name)

    if arguments.cassandra:
        table = cassandra_factory(
            spark,
            *arguments.cassandra.split(".", 1),
            contact_points=arguments.contact_points,
            port=arguments.port,
            data_centre=arguments.data_centre,
            options=dict(arguments.cassandra_option),
        )
    else:
        table = (
            None
            if auto_create
            else KeyedTable(spark, storage.join(base_dir, KEYED_TABLE))
        )
    required_topics = [build_topic(name) for name in arguments.require_topic]
    return BatchRun(
        spark,
        base_dir,
        build_topic(arguments.topic),
        table,
        arguments.run_id,
        required_topics,
    )


def _run_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    run = configure_run(spark, arguments)
    print(f"run id: {run.run_id}")
    load_options = {
        "keep_extra": arguments.keep_extra,
        "multiLine": arguments.multi_line,
    }
    if arguments.only in FINDING_TYPES:
        run.deliver(FINDING_TYPES[arguments.only])
    elif arguments.only == "top-vendors":
        run.report_top_vendors()
    elif arguments.only == "load":
        run.load(arguments.file_name, **load_options)
    else:
        run.run(arguments.file_name, **load_options)
        if not (arguments.kafka or arguments.cassandra):
            output_summary(run).withColumn("amount", format_number("amount", 2)).show(
                truncate=40
            )


def _add_ingest_parser(add_parser: Callable[..., argparse.ArgumentParser]) -> None:
    parser = add_parser(
        "ingest", help="load a folder of exports with differing headers"
    )
    parser.set_defaults(command=_ingest_command)
    parser.add_argument("csv_dir", help="holds the delivered files")
    parser.add_argument(
        "out_dir", help="receives the invoices and the list of refused files"
    )
    parser.add_argument(
        "--new-files", action="store_true", help="append files not yet loaded"
    )
    _add_follow_option(parser)


def _ingest_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if arguments.new_files or arguments.follow:
        job = ingest.CsvIngest(spark, arguments.out_dir)
        _run_stream(
            job, scan_lines(spark.readStream, arguments.csv_dir), arguments.follow
        )
        invoices = job.invoices.read()
    else:
        invoices = ingest_csv_folder(spark, arguments.csv_dir, arguments.out_dir)
    print(f"invoices stored: {invoices.count()}")


def _add_watch_parser(add_parser: Callable[..., argparse.ArgumentParser]) -> None:
    parser = add_parser(
        "watch", help="run a streaming job on arriving invoice versions"
    )
    parser.set_defaults(command=_watch_command)
    parser.add_argument(
        "name", choices=["above-average", "keyed-table", *STREAMING_JOBS]
    )
    parser.add_argument("feed_dir", help="receives Parquet files of invoice versions")
    parser.add_argument("out_dir", help="holds the job's checkpoint and outputs")
    parser.add_argument(
        "--invoices",
        metavar="PATH",
        help="typed invoices from which above-average takes its means and keyed-table starts",
    )
    _add_follow_option(parser)


def _watch_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = _create_streaming_job(
        spark, arguments.name, arguments.out_dir, arguments.invoices
    )
    _run_stream(
        job, watch_folder(spark, arguments.feed_dir, UPDATE_SCHEMA), arguments.follow
    )
    job.result().show(truncate=40)


def _create_streaming_job(
    spark: SparkSession, name: str, out_dir: str, invoices_path: str | None
) -> StreamJob:
    if name in STREAMING_JOBS:
        return STREAMING_JOBS[name](spark, out_dir)
    invoices = (
        read_typed_invoices(spark, invoices_path)
        if invoices_path
        else empty_dataframe(spark, INVOICE_SCHEMA)
    )
    if name == "keyed-table":
        return ingest.KeyedUpsert(
            latest_per_key(invoices.dropna(subset=INVOICE_NUMBER), [INVOICE_NUMBER]),
            out_dir,
        )
    if not invoices_path:
        raise SystemExit(f"{name} needs --invoices")
    return alerts.AboveAverageAlerts(invoices, out_dir)


def _add_consume_parser(add_parser: Callable[..., argparse.ArgumentParser]) -> None:
    parser = add_parser(
        "consume", help="keep a table of current invoices from the topic"
    )
    parser.set_defaults(command=_consume_command)
    parser.add_argument(
        "log", help="a folder that receives the message log, or a Kafka topic"
    )
    parser.add_argument("out_dir", help="holds the job's checkpoint and outputs")
    _add_kafka_options(parser, "read the topic from Kafka")
    _add_follow_option(parser)


def _consume_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if arguments.kafka:
        options = dict(arguments.kafka_option)
        messages = watch_topic(spark, arguments.kafka, arguments.log, **options)
    else:
        messages = watch_folder(spark, arguments.log, MESSAGE_LOG_SCHEMA)
    job = ingest.TopicConsumer(spark, arguments.out_dir)
    _run_stream(job, messages, arguments.follow)
    job.result().show(truncate=40)


def _add_kafka_options(parser: argparse.ArgumentParser, help_text: str) -> None:
    parser.add_argument("--kafka", metavar="SERVERS", help=help_text)
    _add_connector_option(parser, "kafka", "kafka.security.protocol=SSL")


def _add_connector_option(
    parser: argparse.ArgumentParser, connector: str, example: str
) -> None:
    parser.add_argument(
        f"--{connector}-option",
        metavar="NAME=VALUE",
        type=lambda text: text.split("=", 1),
        action="append",
        default=[],
        help=f"an option of the {connector.title()} connector, such as {example}",
    )


def _add_follow_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--follow",
        metavar="INTERVAL",
        help="keep running with a batch every, say, '1 minute'; by default stop once caught up",
    )


def _run_stream(
    job: StreamJob, stream: DataFrame, trigger_interval: str | None
) -> None:
    if trigger_interval:
        job.writer(stream).trigger(
            processingTime=trigger_interval
        ).start().awaitTermination()
    else:
        job.catch_up(stream)


def _add_score_parser(add_parser: Callable[..., argparse.ArgumentParser]) -> None:
    parser = add_parser("score", help="apply a stored model to a new export")
    parser.set_defaults(command=_score)
    parser.add_argument("model", choices=SCORERS)
    parser.add_argument(
        "models_dir", help="the --out-dir of the job that trained the model"
    )
    parser.add_argument("csv", help="the header CSV to score")
    _add_result_options(parser)


def _score(spark: SparkSession, arguments: argparse.Namespace) -> None:
    invoices = read_invoice_csv(spark, arguments.csv)
    _output_result(
        score_with_stored_model(invoices, arguments.models_dir, arguments.model),
        arguments,
    )


def _add_job_parsers(add_parser: Callable[..., argparse.ArgumentParser]) -> None:
    """Register each job as a subcommand and expose its extra parameters as options."""
    job_parser = add_parser(
        "job", help="run one analysis on a folder of Parquet tables"
    )
    subparsers = job_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in sorted(catalog.jobs().items()):
        description = inspect.getdoc(function).replace("``", "'")
        parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        parser.set_defaults(command=_job_command, job=function)
        parser.add_argument(
            "data_dir", help="holds invoices.parquet and the other tables"
        )
        _add_result_options(parser)
        for param in list(inspect.signature(function).parameters.values())[2:]:
            parser.add_argument(
                "--" + param.name.replace("_", "-"),
                type=str if param.default is None else type(param.default),
                default=param.default,
                help="default: %(default)s",
            )


def _job_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    param_names = list(inspect.signature(arguments.job).parameters)[1:]
    _output_result(
        arguments.job(
            spark, **{name: getattr(arguments, name) for name in param_names}
        ),
        arguments,
    )


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save", metavar="PATH", help="store the whole result as Parquet"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        result = replace_folder(result, arguments.save)
    result.show(arguments.show, truncate=40)
