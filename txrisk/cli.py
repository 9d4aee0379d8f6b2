"""Payment-risk jobs on Spark: detect fraud, land the results and reconcile them."""

import argparse
import inspect
import os
import sys
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.clock import HOUR, REPORT_PERIOD, SECOND
from txrisk.jobs.chain import run_pipeline
from txrisk.jobs.compaction import compact_lake
from txrisk.jobs.reconciliation import WAIT_SECONDS, reconcile_all, reconcile_window
from txrisk.jobs.repair import TableRepair
from txrisk.operators.messages import decode_payments, decode_raw_text
from txrisk.plans.catalog import QUERIES
from txrisk.policy import DEFAULT_POLICY, Policy
from txrisk.schemas import HISTORY_SCHEMA, RECORD_SCHEMA
from txrisk.session import build_session
from txrisk.sinks.console import print_rows
from txrisk.sinks.database import Database, DatabaseTable
from txrisk.sinks.lake import Lake
from txrisk.sinks.landed import (
    ALERTS,
    VALID,
    LandedTable,
    ParquetTable,
    Route,
    TableNotReady,
)
from txrisk.sinks.reports import render_reports
from txrisk.sources.replay import replay
from txrisk.sources.tables import read_table
from txrisk.sources.topics import START_POSITIONS, open_topic
from txrisk.streaming import monitors
from txrisk.streaming.detector import start_detector
from txrisk.streaming.ending import StreamFinishedError, run_with_end_marker
from txrisk.streaming.health import DetectorMetricsLog, compute_consumer_lag
from txrisk.streaming.landing import reject_table, start_landing
from txrisk.streaming.message_files import MessageFileLoader
from txrisk.streaming.run import StreamRun, await_jobs

# Read the password from the environment because CLI arguments are visible in process lists and Spark logs.
PASSWORD_ENV_VAR = "TXRISK_DB_PASSWORD"

_ROUTES = {"alerts": ALERTS, "valid": VALID}
_RULE_MONITORS = {
    "travel-windows": monitors.travel_windows,
    "bursts": monitors.bursts,
    "pair-alerts": monitors.pair_alerts,
    "strict-release": monitors.strict_release,
}
_MONITORS = {
    **_RULE_MONITORS,
    "retry-filter": monitors.retry_filter,
    "last-seen": monitors.last_seen,
    "heavy-users": monitors.heavy_users,
}


def _parse_epoch_micros(text: str) -> int:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    since_epoch = timestamp.replace(
        tzinfo=timestamp.tzinfo or UTC
    ) - datetime.fromtimestamp(0, UTC)
    return since_epoch // timedelta(microseconds=1)


def _build_policy(args: Namespace) -> Policy:
    return Policy(args.amount_limit, args.travel_minutes, args.late_minutes)


def _build_ordered_run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.every, args.disorder_seconds * SECOND)


def _subscribe(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_topic(spark, args.source).subscribe(args.start, args.checkpoint)


def _table(spark: SparkSession, args: Namespace, route: Route) -> LandedTable:
    if not args.warehouse.startswith("jdbc:"):
        return ParquetTable(
            spark, f"{args.warehouse}/{route.table_name}", route.columns
        )
    credentials = {"user": args.db_user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {name: value for name, value in credentials.items() if value}
    return DatabaseTable(
        spark,
        Database(args.warehouse, properties, args.db_connections, args.db_wait),
        route,
    )


def _detect(spark: SparkSession, args: Namespace) -> None:
    """Apply both fraud rules to the payment topic; publish alerts and valid transactions."""
    output_topics = [
        open_topic(spark, getattr(args, route), f"{args.checkpoint}/published-{route}")
        for route in _ROUTES
    ]
    on_alerts = DetectorMetricsLog(spark, args.log).record if args.log else None

    def run_detector(records_df: DataFrame) -> None:
        await_jobs(
            start_detector(
                records_df,
                *output_topics,
                _build_ordered_run(args),
                _build_policy(args),
                args.console,
                on_alerts,
            )
        )

    run_with_end_marker(
        run_detector, _subscribe(spark, args), args.checkpoint, args.finish
    )


def _health(spark: SparkSession, args: Namespace) -> None:
    """Show consumer lag from a job's checkpoint and, optionally, the detector's alert latency."""
    print_rows(
        compute_consumer_lag(
            open_topic(spark, args.source).progress(args.checkpoint)
        ).orderBy("topic_partition")
    )
    if args.log:
        print_rows(DetectorMetricsLog(spark, args.log).batches().orderBy("batch"))


def _run_monitor(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming monitor on the payment topic to supplement the detector's rules."""
    deliveries_df = decode_payments(_subscribe(spark, args)).select(
        *HISTORY_SCHEMA.names
    )
    is_rule_monitor = args.monitor in _RULE_MONITORS

    def run_query(stream_df: DataFrame) -> DataFrame:
        policy_kwargs = {"policy": _build_policy(args)} if is_rule_monitor else {}
        return _MONITORS[args.monitor](
            stream_df, args.output, _build_ordered_run(args), **policy_kwargs
        ).result()

    result_df = (
        run_with_end_marker(run_query, deliveries_df, args.checkpoint, args.finish)
        if is_rule_monitor
        else run_query(deliveries_df)
    )
    print_rows(result_df, args.show)


def _tail(spark: SparkSession, args: Namespace) -> None:
    """Show a topic's messages as raw text."""
    config = StreamRun(args.checkpoint, args.every)
    text_df = decode_raw_text(_subscribe(spark, args))
    await_jobs(
        config.to_parquet(text_df, args.output)
        if args.output
        else config.to_console(text_df)
    )


def _init_tables(spark: SparkSession, args: Namespace) -> None:
    """Create both landed tables if they do not exist, and optionally seed them from a data directory."""
    for route in _ROUTES.values():
        table = _table(spark, args, route)
        table.create()
        if args.data:
            table.insert_new(read_table(spark, args.data, route.table_name))


def _land(spark: SparkSession, args: Namespace) -> None:
    """Load an output topic into its landed table, deduplicating by transaction."""
    route = _ROUTES[args.route]
    target = _table(spark, args, route)
    if args.check_only:
        target.check()
        print(f"{route.table_name} is ready")
        return
    config = StreamRun(args.checkpoint, args.every)
    await_jobs(
        start_landing(
            _subscribe(spark, args),
            route,
            target,
            reject_table(spark, args.rejects),
            config,
        )
    )


def _get_validated_tables(spark: SparkSession, args: Namespace) -> list[LandedTable]:
    tables = [_table(spark, args, route) for route in (VALID, ALERTS)]
    for table in tables:
        table.check()
    return tables


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Extract one window's valid transactions to the lake, then write and print its report."""
    tables = _get_validated_tables(spark, args)
    totals_df = reconcile_window(
        spark,
        *tables,
        args.window_end,
        args.output,
        args.hours * HOUR,
        args.landing_wait,
    )
    print(render_reports(totals_df).first().report)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the extract and report for every tumbling window in the landed tables."""
    valid_df, fraud_df = (table.read() for table in _get_validated_tables(spark, args))
    print_rows(
        reconcile_all(valid_df, fraud_df, args.output, args.hours * HOUR).orderBy(
            "window_start"
        )
    )


def _run_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Replay an archived payment topic through detection, landing, lake extraction and reporting."""
    records_df = replay(
        spark, args.source, RECORD_SCHEMA, f"{args.output}/replay", end_mark=True
    )
    print_rows(
        run_pipeline(records_df, args.output, _build_policy(args)).orderBy(
            "window_start"
        )
    )


def _load_files(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load JSON Lines dumps, skipping files processed by earlier runs."""
    loader = MessageFileLoader(spark, args.dumps, args.output)
    await_jobs(loader.start(StreamRun(f"{args.output}/checkpoint")))
    print_rows(loader.daily_counts().orderBy("arrival_date"))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the lake's overlapping extracts into one table partitioned by event date."""
    print_rows(compact_lake(Lake(spark, args.lake), args.output).orderBy("event_date"))


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the valid table with missing transactions added and those stored as fraud removed."""
    repair = TableRepair(spark, args.output)
    history_df = spark.read.schema(HISTORY_SCHEMA).parquet(args.history)
    repair.merge(
        history_df,
        *(table.read() for table in _get_validated_tables(spark, args)),
        _build_policy(args),
    )
    print_rows(repair.changes().groupBy("action").count())


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on the standard tables in a data directory."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        print_rows(result_df, args.show)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_stream_options(
    command: argparse.ArgumentParser, required: bool = True
) -> None:
    add_option = command.add_argument_group("stream").add_argument
    add_option(
        "--source",
        required=required,
        metavar="TOPIC",
        help="a folder, or kafka://host:port/name[?option=value]",
    )
    add_option(
        "--checkpoint",
        required=required,
        metavar="DIR",
        help="a durable folder; pass it again to resume",
    )
    add_option(
        "--start",
        choices=START_POSITIONS,
        default="latest",
        help="where a new checkpoint starts (%(default)s)",
    )
    add_option(
        "--every",
        metavar="INTERVAL",
        help='keep running, e.g. every "5 seconds"; else read what is there and end',
    )


def _add_order_options(command: argparse.ArgumentParser) -> None:
    help_text = (
        "by how much one partition of the topic may lag behind the others (%(default)s)"
    )
    command.add_argument("--disorder-seconds", type=int, default=60, help=help_text)
    command.add_argument(
        "--finish",
        action="store_true",
        help="the topic has ended for good: decide all that waits",
    )


def _add_show_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--show", type=int, metavar="ROWS", help="print only so many rows of the result"
    )


def _add_choice_argument(
    command: argparse.ArgumentParser, name: str, choices: Mapping[str, Callable]
) -> None:
    command.add_argument(name, choices=choices, metavar=name.upper())
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{choice:30}{_get_doc_summary(function)}"
        for choice, function in choices.items()
    )


def _add_policy_options(command: argparse.ArgumentParser) -> None:
    add_option = command.add_argument_group("rules").add_argument
    add_option(
        "--amount-limit",
        type=float,
        default=DEFAULT_POLICY.amount_limit,
        help="high-value above it (%(default)s)",
    )
    add_option(
        "--travel-minutes",
        type=int,
        default=DEFAULT_POLICY.travel_minutes,
        help="travel window (%(default)s)",
    )
    add_option(
        "--late-minutes",
        type=int,
        default=DEFAULT_POLICY.late_minutes,
        help="wait for late data (%(default)s)",
    )


def _add_warehouse_options(command: argparse.ArgumentParser) -> None:
    add_option = command.add_argument_group("landed tables").add_argument
    add_option(
        "--warehouse",
        required=True,
        help="the folder that holds both tables, or a JDBC URL",
    )
    add_option("--db-user", help=f"the password is read from ${PASSWORD_ENV_VAR}")
    add_option(
        "--db-connections",
        type=int,
        default=Database.connections,
        help="at a time (%(default)s)",
    )
    add_option(
        "--db-wait",
        type=int,
        default=60,
        metavar="SECONDS",
        help="for a database that is down (%(default)s)",
    )


def _add_report_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output", required=True, metavar="DIR", help="holds the lake and the reports"
    )
    command.add_argument(
        "--hours",
        type=int,
        default=REPORT_PERIOD // HOUR,
        help="window length (%(default)s)",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="txrisk", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        job: Callable[[SparkSession, Namespace], None],
        *option_groups: Callable,
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=_get_doc_summary(job)
        )
        command.set_defaults(job=job)
        for add_options in option_groups:
            add_options(command)
        return command

    add_option = add_command(
        "detect", _detect, _add_stream_options, _add_order_options, _add_policy_options
    ).add_argument
    add_option("--alerts", required=True, metavar="TOPIC")
    add_option("--valid", required=True, metavar="TOPIC")
    add_option("--console", action="store_true", help="also print the alerts")
    add_option("--log", metavar="DIR", help="store each batch's size and time to alert")

    add_option = add_command("health", _health).add_argument
    add_option("--source", required=True, metavar="TOPIC")
    add_option(
        "--checkpoint",
        required=True,
        metavar="DIR",
        help="that of the job which reads the topic; it is only read",
    )
    add_option("--log", metavar="DIR", help="as given to detect")

    watch_parser = add_command(
        "watch",
        _run_monitor,
        _add_stream_options,
        _add_order_options,
        _add_policy_options,
        _add_show_option,
    )
    _add_choice_argument(watch_parser, "monitor", _MONITORS)
    watch_parser.add_argument("--output", required=True, metavar="DIR")

    add_command("tail", _tail, _add_stream_options).add_argument(
        "--output", metavar="DIR", help="append to Parquet instead"
    )
    add_command("init", _init_tables, _add_warehouse_options).add_argument(
        "--data", metavar="DIR", help="insert this folder's rows"
    )

    land_parser = add_command("land", _land, _add_warehouse_options)
    _add_stream_options(land_parser, required=False)
    land_parser.add_argument("route", choices=_ROUTES)
    land_parser.add_argument(
        "--rejects", metavar="DIR", help="the table of refused messages"
    )
    land_parser.add_argument(
        "--check-only", action="store_true", help="test the target and land nothing"
    )

    add_option = add_command(
        "reconcile", _reconcile, _add_warehouse_options, _add_report_options
    ).add_argument
    add_option(
        "--window-end",
        type=_parse_epoch_micros,
        default="now",
        help="ISO 8601, UTC unless it has an offset (now)",
    )
    add_option(
        "--landing-wait",
        type=int,
        default=WAIT_SECONDS,
        metavar="SECONDS",
        help="for open batches (%(default)s)",
    )
    add_command("backfill", _backfill, _add_warehouse_options, _add_report_options)

    add_option = add_command("chain", _run_pipeline, _add_policy_options).add_argument
    add_option(
        "--source",
        required=True,
        metavar="PARQUET",
        help="the records of the payment topic",
    )
    add_option(
        "--output",
        required=True,
        metavar="DIR",
        help="holds every stage's output; pass it again to resume",
    )

    add_option = add_command("load-files", _load_files).add_argument
    add_option(
        "--dumps",
        required=True,
        metavar="DIR",
        help="holds folders named arrival_date=YYYY-MM-DD",
    )
    add_option("--output", required=True, metavar="DIR")

    add_option = add_command("compact", _compact).add_argument
    add_option(
        "--lake", required=True, metavar="DIR", help="the output folder of reconcile"
    )
    add_option("--output", required=True, metavar="DIR")

    add_option = add_command(
        "repair", _repair, _add_warehouse_options, _add_policy_options
    ).add_argument
    add_option(
        "--history", required=True, metavar="PARQUET", help="the archive of deliveries"
    )
    add_option("--output", required=True, metavar="DIR", help="a new folder")

    query_parser = add_command("query", _query, _add_show_option)
    _add_choice_argument(query_parser, "name", QUERIES)
    query_parser.add_argument(
        "--data", required=True, metavar="DIR", help="holds each table as NAME.parquet"
    )
    query_parser.add_argument(
        "--output",
        metavar="DIR",
        help="write the rows to a new folder instead of printing them",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.command == "land"
        and not args.check_only
        and not (args.source and args.checkpoint and args.rejects)
    ):
        parser.error(
            "land needs --source, --checkpoint and --rejects, unless it is run with --check-only"
        )
    if getattr(args, "finish", False) and args.every:
        parser.error("--finish ends a job, so it cannot be combined with --every")
    try:
        args.job(build_session(f"txrisk {args.command}"), args)
    except (TableNotReady, StreamFinishedError) as error:
        print(f"txrisk: {error}", file=sys.stderr)
        return 1
    return 0
