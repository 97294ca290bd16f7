"""The command line: ``python -m orderflow COMMAND``. Each function's docstring is its help."""

from __future__ import annotations

import logging
import signal
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderflow.config import Settings, SettingsError
from orderflow.functions.times import utc
from orderflow.jobs import compaction, conversion, repairs
from orderflow.jobs.capture import CaptureJob
from orderflow.jobs.daily_totals import DailyTotals
from orderflow.jobs.lake_reader import report_lake, take_inventory
from orderflow.jobs.loading import load_inserts
from orderflow.jobs.replica import OrderReplica
from orderflow.jobs.upkeep import run_maintenance
from orderflow.operators.messages import preview_messages
from orderflow.operators.quality import build_quality_report
from orderflow.operators.reconciliation import summarize_stages
from orderflow.plans.catalog import discover_queries, parse_parameters
from orderflow.schema import LANDED_AT
from orderflow.session import get_or_create_session
from orderflow.sources.cursor import CursorStore
from orderflow.sources.files import StorageError
from orderflow.sources.lake import (
    FORMAT_OPTIONS,
    Lake,
    LakeError,
    format_partition_name,
)
from orderflow.sources.orders import FileSource
from orderflow.sources.scratch import discard_scratch, materialize
from orderflow.sources.tables import stream_files, write_table
from orderflow.streaming.deduplication import DeduplicatingConsumer
from orderflow.streaming.ingest import Consumer
from orderflow.streaming.latest import LatestOrders
from orderflow.streaming.order_states import OverdueOrders, StatusBoard
from orderflow.streaming.progress import BatchLogger
from orderflow.streaming.routing import QuarantiningConsumer, SourceChecker
from orderflow.streaming.runner import MicroBatchJob, computed_once
from orderflow.streaming.sessions import CustomerSessions
from orderflow.streaming.windows import HourlyRevenue, TopicAlerts

CHECKS_FAILED, REFUSED, INTERRUPTED = 1, 2, 130

_REFUSALS = (
    SettingsError,
    LakeError,
    StorageError,
    FileNotFoundError,
    AnalysisException,
)
_TOPIC_JOBS = {
    "deduplicated-lake": DeduplicatingConsumer,
    "quarantined-lake": QuarantiningConsumer,
    "latest-orders": LatestOrders,
    "hourly-revenue": HourlyRevenue,
    "alerts": TopicAlerts,
    "sessions": CustomerSessions,
}
_CHANGE_LOG_JOBS = {"status-board": StatusBoard, "overdue-orders": OverdueOrders}


def capture(spark: SparkSession, args: Namespace) -> None:
    """Poll the source table and publish its new orders to the topic."""
    job = CaptureJob.from_settings(spark, args.settings)
    if args.once:
        job.run_cycle()
        return
    for _ in job.poll(args.settings.interval):
        pass


def consume(spark: SparkSession, args: Namespace) -> None:
    """Parse and clean the topic's messages and append them to the lake, logging each batch."""
    consumer = Consumer.from_settings(spark, args.settings)
    BatchLogger(
        consumer.start(None if args.once else args.settings.interval)
    ).until_stopped()


def run(spark: SparkSession, args: Namespace) -> None:
    """Capture and consume side by side. If either fails, both stop."""
    if args.once:
        capture(spark, args)
        consume(spark, args)
        return
    job = CaptureJob.from_settings(spark, args.settings)
    stream = Consumer.from_settings(spark, args.settings).start(args.settings.interval)
    batches = BatchLogger(stream)
    try:
        for _ in job.poll(args.settings.interval):
            batches.catch_up()
            if not stream.isActive:
                break
    finally:
        stream.stop()
    stream.awaitTermination()


def maintain(spark: SparkSession, args: Namespace) -> None:
    """Keep another table current from the topic."""
    if args.table == "source-check":
        job = SourceChecker(spark, args.path, args.settings.source(spark))
    else:
        job = _TOPIC_JOBS[args.table](spark, args.path)
    _run_streaming_job(job, args.settings.topic(spark).subscribe(), args)


def follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the source's change log."""
    changes = stream_files(
        spark, args.settings.get("change_log", "path"), "order_changes"
    )
    _run_streaming_job(_CHANGE_LOG_JOBS[args.table](spark, args.path), changes, args)


def replicate(spark: SparkSession, args: Namespace) -> None:
    """Apply the change log's new files to a copy of the source table, which the first run takes."""
    replica = OrderReplica(spark, args.path)
    changes = stream_files(
        spark, args.settings.get("change_log", "path"), "order_changes"
    )
    if not replica.has_started():
        replica.start_from(args.settings.source(spark).read())
    replica.follow(changes).awaitTermination()


def totals(spark: SparkSession, args: Namespace) -> None:
    """Bring a table of daily totals per restaurant up to date with new rows and repairs."""
    lake = args.settings.lake(spark)
    _open_daily_totals(lake, args.path).follow(lake, args.before)


def load(spark: SparkSession, args: Namespace) -> None:
    """Append insert statements to a source of files, and print the rules that others broke."""
    table = args.settings.source(spark)
    if not isinstance(table, FileSource):
        raise SettingsError(
            "only source_files can be loaded; a database checks its own inserts"
        )
    rejections = load_inserts(
        table, spark.read.parquet(args.inserts), args.name, args.rejections
    )
    _print_report(rejections.groupBy("rule").count().orderBy("rule"))


def report(spark: SparkSession, args: Namespace) -> None:
    """Print a preview of a lake, its total and its rows per date."""
    _print_report(report_lake(_open_lake(spark, args)).orderBy("section", "date"))


def inventory(spark: SparkSession, args: Namespace) -> None:
    """Print the rows, files and bytes in each folder of a lake."""
    _print_report(take_inventory(_open_lake(spark, args)).orderBy("date"))


def check(spark: SparkSession, args: Namespace) -> int | None:
    """Run the acceptance rules on a lake. Prints those that fail, and then exits with 1."""
    failures = materialize(
        build_quality_report(_open_lake(spark, args).read()).where("NOT passed")
    )
    if failures.isEmpty():
        print("every folder passes every rule")
        return None
    _print_report(failures.orderBy("date", "rule"))
    return CHECKS_FAILED


def validate(spark: SparkSession, args: Namespace) -> None:
    """Print counts and newest order times of source, topic and lake beside the cursor."""
    settings = args.settings
    source = settings.source(spark)
    topic = settings.topic(spark)
    lake = settings.lake(spark)
    cursor = CursorStore(spark, settings.cursor_location).load()
    _print_report(summarize_stages(source.read(), topic.replay(), lake.read(), cursor))


def messages(spark: SparkSession, args: Namespace) -> None:
    """Print the first messages of the topic, without moving any consumer."""
    preview_messages(args.settings.topic(spark).replay(), args.first).show(
        args.first, truncate=False
    )


def release(spark: SparkSession, args: Namespace) -> None:
    """Open the consumer's lake to the repairs below. Needed once; stop the consumer first."""
    Consumer.from_settings(spark, args.settings).release_lake()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the lake's small files into few large ones."""
    folders = args.date and [format_partition_name(day) for day in args.date]
    compaction.compact(args.settings.lake(spark), folders, args.rows_per_file)


def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Keep each order in the lake only as it first landed."""
    repairs.deduplicate(args.settings.lake(spark))


def refile(spark: SparkSession, args: Namespace) -> None:
    """Move rows that lie in the wrong folder to that of their UTC date."""
    _print_report(
        repairs.refile(args.settings.lake(spark)).where("moved").orderBy("from_date")
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Add the source's paid orders that the lake lacks."""
    repairs.backfill(
        args.settings.lake(spark), args.settings.source(spark).read(), args.before
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Add the topic's orders that the lake lacks."""
    repairs.replay_topic(args.settings.lake(spark), args.settings.topic(spark))


def synchronize(spark: SparkSession, args: Namespace) -> None:
    """Insert, update and delete until the lake matches the source."""
    changes = repairs.synchronize(
        args.settings.lake(spark), args.settings.source(spark).read()
    )
    _print_report(changes.groupBy("action").count())


def upkeep(spark: SparkSession, args: Namespace) -> None:
    """Compact, deduplicate, refile and synchronize the lake, and correct its daily totals."""
    lake = args.settings.lake(spark)
    daily_totals = _open_daily_totals(lake, args.totals) if args.totals else None
    run_maintenance(lake, args.settings.source(spark).read(), daily_totals)


def convert(spark: SparkSession, args: Namespace) -> None:
    """Copy the lake into another file format, and check that no value has changed."""
    lake = args.settings.lake(spark)
    conversion.convert_lake(lake, Lake(spark, args.path, args.format, lake.schema))


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase customers' names from the lake and keep their orders."""
    lake = args.settings.lake(spark)
    folders = repairs.erase_customers(lake, args.name)
    print(
        f"rewrote {len(folders)} folders; to complete the erasure, delete {lake.retired}"
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Copy source, topic and lake into a folder that the ready-made queries can read."""
    settings = args.settings
    lake = settings.lake(spark).read_with_landing_time()
    write_table(settings.source(spark).read(), args.data_dir, "food_orders")
    write_table(settings.topic(spark).replay(), args.data_dir, "order_messages")
    write_table(
        lake.withColumnRenamed("date", "folder_date"), args.data_dir, "lake_orders"
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of exported tables."""
    chosen = discover_queries()[args.name]
    result = chosen(spark, args.data_dir, **parse_parameters(chosen, args.set))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _run_streaming_job(job: MicroBatchJob, stream: DataFrame, args: Namespace) -> None:
    if args.once:
        job.drain(stream).show(truncate=False)
    else:
        job.start(stream, args.settings.interval).awaitTermination()


def _open_daily_totals(lake: Lake, path: str) -> DailyTotals:
    if LANDED_AT not in lake.schema.names:
        raise SettingsError(
            "daily totals need the setting datalake.record_landing_time"
        )
    return DailyTotals(lake.spark, path)


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    lake = Lake(spark, args.path, args.format)
    if not lake.root.exists():
        raise LakeError(f"there is no lake at {args.path}")
    return lake


def _print_report(rows: DataFrame) -> None:
    """Print a whole report. Reports have a few rows for each date folder."""
    with computed_once(rows):
        rows.show(rows.count(), truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="orderflow", description="Move food orders into a lake."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, configured: bool = True) -> ArgumentParser:
        text = command.__doc__
        options = commands.add_parser(command.__name__, help=text, description=text)
        options.set_defaults(command=command, config=None)
        if configured:
            options.add_argument(
                "--config", required=True, help="a YAML or JSON settings file"
            )
        return options

    streams = {
        command: add(command) for command in (capture, consume, run, maintain, follow)
    }
    for options in streams.values():
        options.add_argument(
            "--once", action="store_true", help="take what is there, then stop"
        )
    streams[maintain].add_argument("table", choices=[*_TOPIC_JOBS, "source-check"])
    streams[follow].add_argument("table", choices=_CHANGE_LOG_JOBS)
    refresh = add(totals)
    refresh.add_argument("--before", type=utc, help="only rows that landed before this")
    for options in (streams[maintain], streams[follow], add(replicate), refresh):
        options.add_argument("path", help="the folder for the table and its progress")

    options = add(load)
    options.add_argument("inserts", help="Parquet files in the shape of order_inserts")
    options.add_argument(
        "--name", required=True, help="a load of one name is applied once"
    )
    options.add_argument(
        "--rejections", required=True, help="the folder for rejected statements"
    )

    for command in (report, inventory, check):
        options = add(command, configured=False)
        options.add_argument("path", help="the folder of the lake")
        options.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
    add(validate)
    add(messages).add_argument("--first", type=int, default=5, help="how many")

    add(release)
    options = add(compact)
    options.add_argument(
        "--date", type=date.fromisoformat, nargs="+", help="only these folders"
    )
    options.add_argument("--rows-per-file", type=int, default=compaction.ROWS_PER_FILE)
    for command in (deduplicate, refile, replay, synchronize):
        add(command)
    add(backfill).add_argument(
        "--before", type=utc, required=True, help="only orders before this"
    )
    add(upkeep).add_argument("--totals", help="the folder of the lake's daily totals")
    options = add(convert)
    options.add_argument("path", help="the folder for the new lake")
    options.add_argument("--format", choices=FORMAT_OPTIONS, required=True)
    add(erase).add_argument("name", nargs="+")

    add(export).add_argument("data_dir", help="a new folder")
    options = add(query, configured=False)
    options.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of %(choices)s"
    )
    options.add_argument("data_dir", help="the folder that holds the exported tables")
    options.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    options.add_argument(
        "--output", help="write the result to this new folder as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("orderflow").setLevel(logging.INFO)
    try:
        args.settings = Settings.load(args.config) if args.config else None
        spark = get_or_create_session(args.command.__name__)
        # PySpark's own handler turns Ctrl-C during a Spark call into a connection error.
        signal.signal(signal.SIGINT, signal.default_int_handler)
        return args.command(spark, args) or 0
    except _REFUSALS as refusal:
        print(f"orderflow: {refusal}", file=sys.stderr)
        return REFUSED
    except KeyboardInterrupt:
        return INTERRUPTED
    finally:
        discard_scratch()
