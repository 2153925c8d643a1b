"""Run jobs and built-in queries from the command line.

A topic is a folder, ``folder?partitions=n``, or ``kafka://host:port/name``. Cluster settings, memory and the
shared directory (``spark.checkpoint.dir``) come from the Spark configuration, as with ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import math
import signal
import sys
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timezone
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from hitmill.functions.agents import COMMON_RULES, AgentRules
from hitmill.jobs.archive import archive_table, compact_archive
from hitmill.jobs.capture import RequestLog
from hitmill.jobs.changelog import compact_changelog, rekey_changelog, repair_windows
from hitmill.jobs.metric_store import backfill, metric_table
from hitmill.jobs.partitions import merge_topic, merged_topic
from hitmill.jobs.retention import RetainedArchive
from hitmill.operators.changelog import decode_metrics, restore_totals
from hitmill.operators.dashboard import DEFAULT_VIEW, VIEW_HORIZONS, dashboard
from hitmill.operators.groups import top_n_per_group
from hitmill.operators.metrics import create_zero_averages
from hitmill.operators.partitions import with_partition_id
from hitmill.operators.records import decode_requests
from hitmill.plans.catalog import QUERIES
from hitmill.session import build_session
from hitmill.sources.dataset import RAW_REQUEST_SCHEMA, REQUEST_LOG_SCHEMA
from hitmill.sources.spool import Spool
from hitmill.sources.tables import Table
from hitmill.sources.topics import open_topic
from hitmill.streaming.metrics import start_metrics_job
from hitmill.streaming.relay import SpoolRelay
from hitmill.streaming.runtime import StreamSettings
from hitmill.streaming.serving import dashboard_table, follow_dashboard

_CHART_WIDTH = 40


def _settings(args: argparse.Namespace) -> StreamSettings:
    return StreamSettings(args.checkpoint, follow=args.follow, interval=args.interval)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _rules(spark: SparkSession, args: argparse.Namespace) -> AgentRules:
    return (
        AgentRules.from_table(spark.read.parquet(args.rules))
        if args.rules
        else COMMON_RULES
    )


def _read_archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the archive from plain Parquet files or a compacted table, which may contain superseded partitions."""
    compacted_table = archive_table(spark, args.archive)
    if compacted_table.current_commits():
        return compacted_table.read()
    return spark.read.schema(REQUEST_LOG_SCHEMA).parquet(args.archive)


@contextmanager
def _graceful_shutdown() -> Iterator[Callable[[], bool]]:
    """Yield a callable that returns False after SIGINT or SIGTERM, so a job can shut down gracefully."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield lambda: not stop_event.is_set()
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _capture(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record raw requests in a JSON log and publish the new ones to the request topic."""
    log = RequestLog(spark, args.log)
    log.record(spark.read.schema(RAW_REQUEST_SCHEMA).parquet(args.raw_requests))
    log.forward(open_topic(spark, args.requests), args.checkpoint)


def _relay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish each file in a spool directory to the request topic."""
    on_stored = (
        Table(spark, args.released, "file_name string", file_format="text").append
        if args.released
        else None
    )
    relay = SpoolRelay(
        Spool(spark, args.spool),
        open_topic(spark, args.requests),
        _settings(args),
        on_stored,
    )
    if args.follow:
        with _graceful_shutdown() as should_continue:
            relay.run(should_continue)
    else:
        relay.send_backlog()


def _metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the 20 metrics from the request topic and publish them to the changelog."""
    rules = _rules(spark, args)
    settings = replace(
        _settings(args), lateness=args.lateness, state_partitions=args.state_partitions
    )
    requests = open_topic(spark, args.requests)
    changelog = open_topic(spark, args.changelog)
    initial_state = create_zero_averages(spark) if args.start_from == "zero" else None
    if args.start_from == "changelog":
        initial_state = restore_totals(changelog.read())
    with _graceful_shutdown() as should_continue:
        resend = not args.changes_only
        start_metrics_job(
            requests,
            changelog,
            settings,
            rules,
            resend_running=resend,
            opening=initial_state,
        ).wait(should_continue)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay the changelog and print the largest bars of each panel."""
    changelog = open_topic(spark, args.changelog, must_exist=True)
    bars = dashboard(decode_metrics(changelog.read()), args.horizon, args.per_window)
    top_bars = top_n_per_group(
        bars, ["title"], [desc("metric_value"), "metric_key", "label"], args.bars
    )
    for title, panel in groupby(
        top_bars.orderBy("title", "rank").collect(), lambda bar: bar.title
    ):
        print(
            _format_bar_chart(title, [(bar.label, bar.metric_value) for bar in panel])
        )


def _follow_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream changelog updates into a dashboard table."""
    messages = open_topic(spark, args.changelog).read_stream()
    table = dashboard_table(spark, args.table)
    with _graceful_shutdown() as should_continue:
        follow_dashboard(
            messages, table, _settings(args), args.horizon, args.per_window
        ).wait(should_continue)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a metric table with the 20 metrics computed from an archive."""
    backfill(
        _read_archive(spark, args), _rules(spark, args), metric_table(spark, args.table)
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish corrections for windows that dropped late-arriving requests."""
    requests = decode_requests(open_topic(spark, args.requests, must_exist=True).read())
    changelog = open_topic(spark, args.changelog, must_exist=True)
    corrections = repair_windows(
        requests, _rules(spark, args), changelog, since=args.since, until=args.until
    )
    print(f"corrected {corrections.count():,} totals")


def _compact_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate an archive and write it to a table partitioned by day."""
    report = compact_archive(
        _read_archive(spark, args), archive_table(spark, args.table)
    )
    for row in report.orderBy("request_day").collect():
        print(f"{row.request_day}: kept {row.rows_kept:,} of {row.rows_read:,} rows")


def _compact_changelog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the latest message for each series to another topic."""
    messages = open_topic(spark, args.changelog, must_exist=True).read()
    print(
        f"kept {compact_changelog(messages, open_topic(spark, args.compacted)).count():,} messages"
    )


def _rekey_changelog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resolve conflicts in an unkeyed changelog and copy one message per series to a keyed topic."""
    messages = with_partition_id(
        open_topic(spark, args.changelog, must_exist=True).read()
    )
    resolved_df = rekey_changelog(messages, open_topic(spark, args.keyed), args.name)
    print(
        f"{resolved_df.filter('order_dependent').count():,} of {resolved_df.count():,} series depend on the order of reading"
    )


def _merge_topic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the partitions of the request topic into a file-based topic in arrival order."""
    messages = with_partition_id(
        open_topic(spark, args.requests, must_exist=True).read()
    )
    if not merge_topic(messages, merged_topic(spark, args.merged), args.name):
        print(f"{args.name} was merged before")


def _apply_retention(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy requests within the retention period to a new archive, keeping only aggregates for older days."""
    RetainedArchive(spark, args.retained, _rules(spark, args)).retain(
        _read_archive(spark, args), args.days
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query against a directory of input tables."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _format_bar_chart(title: str, bars: Sequence[tuple[str, float]]) -> str:
    scale = _CHART_WIDTH / (max(value for _, value in bars) or 1)
    lines = [title]
    for label, value in bars:
        # Keys are untrusted client input, so sanitize them to prevent terminal escape injection.
        safe_label = "".join(char if char.isprintable() else "?" for char in label)
        lines.append(
            f"  {safe_label:22}{'#' * math.ceil(value * scale)} {value:,.2f}".removesuffix(
                ".00"
            )
        )
    return "\n".join(lines)


def _list_queries() -> None:
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hitmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    checkpoint_options = argparse.ArgumentParser(add_help=False)
    checkpoint_options.add_argument(
        "--checkpoint", required=True, help="shared folder from which the job resumes"
    )
    stream_options = argparse.ArgumentParser(
        add_help=False, parents=[checkpoint_options]
    )
    stream_options.add_argument(
        "--follow",
        action="store_true",
        help="keep running instead of stopping when caught up",
    )
    stream_options.add_argument(
        "--interval",
        default="1 second",
        help="least time between batches when following",
    )
    view_options = argparse.ArgumentParser(add_help=False)
    view_options.add_argument(
        "--horizon",
        choices=VIEW_HORIZONS,
        default=DEFAULT_VIEW,
        help="window shown beside running",
    )
    view_options.add_argument(
        "--per-window",
        action="store_true",
        help="do not let late updates hide the latest window",
    )
    rule_options = argparse.ArgumentParser(add_help=False)
    rule_options.add_argument(
        "--rules", help="Parquet table of browser rules, instead of the built-in ones"
    )

    def add_command(
        name: str, handler, positionals: Sequence[str], *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=list(parents),
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command(
        "capture", _capture, ["raw_requests", "log", "requests"], checkpoint_options
    )
    add_command(
        "follow-dashboard",
        _follow_dashboard,
        ["changelog", "table"],
        stream_options,
        view_options,
    )
    add_command("backfill", _backfill, ["archive", "table"], rule_options)
    add_command("compact-archive", _compact_archive, ["archive", "table"])
    add_command("compact-changelog", _compact_changelog, ["changelog", "compacted"])
    add_command("rekey-changelog", _rekey_changelog, ["changelog", "keyed", "name"])
    add_command("merge-topic", _merge_topic, ["requests", "merged", "name"])

    relay_parser = add_command("relay", _relay, ["spool", "requests"], stream_options)
    relay_parser.add_argument(
        "--released",
        help="folder in which to list, as text, the files that may now be deleted",
    )

    repair_parser = add_command(
        "repair", _repair, ["requests", "changelog"], rule_options
    )
    repair_parser.add_argument(
        "--since",
        type=_parse_timestamp,
        help="first instant that the request topic still has whole; UTC",
    )
    repair_parser.add_argument(
        "--until",
        type=_parse_timestamp,
        help="leave windows that end later, such as those still open; UTC",
    )

    retain_parser = add_command(
        "retain", _apply_retention, ["archive", "retained"], rule_options
    )
    retain_parser.add_argument(
        "--days", type=int, default=14, help="calendar days of requests to keep"
    )

    metrics_parser = add_command(
        "metrics", _metrics, ["requests", "changelog"], stream_options, rule_options
    )
    metrics_parser.add_argument(
        "--lateness",
        default=StreamSettings.lateness,
        help="how long a finished window stays open",
    )
    metrics_parser.add_argument(
        "--state-partitions",
        type=int,
        help="fixed by the first run; default as for shuffles",
    )
    metrics_parser.add_argument(
        "--changes-only",
        action="store_true",
        help="do not resend unchanged running totals",
    )
    metrics_parser.add_argument(
        "--start-from",
        choices=("zero", "changelog"),
        help="what a new checkpoint publishes first: an average of 0, or the changelog's running totals",
    )

    dashboard_parser = add_command("dashboard", _dashboard, ["changelog"], view_options)
    dashboard_parser.add_argument(
        "--bars", type=int, default=10, help="bars to print per panel"
    )

    query_parser = add_command("query", _query, [])
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    query_parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows to print when there is no output folder",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except FileNotFoundError as exc:
        sys.exit(f"hitmill: {exc}")
