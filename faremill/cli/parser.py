"""Which arguments each command takes."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable
from dataclasses import asdict
from datetime import date

from faremill.cli import commands
from faremill.functions.rules import DEFAULT_LIMITS
from faremill.plans.compaction import DEFAULT_FILE_BYTES
from faremill.queries.catalog import get_named_queries
from faremill.sources.topics import open_topic
from faremill.streaming.workspace import DEFAULT_TRIGGER_SECONDS


def build_parser() -> ArgumentParser:
    """The parser. The ``job`` of its result takes a session and that result."""
    arguments = {
        commands.ingest: (_files, _topic),
        commands.ingest_ordered: (_files, _folder_topic, _progress),
        commands.resume: (_files, _topic),
        commands.quarantine: (_files, _target),
        commands.republish: (_source, _topic),
        commands.recover: (_topic, _second_topic, _target),
        commands.partition_topic: (_topic, _target, _partitions),
        commands.watch: (_inbox, _stream),
        commands.sort: (_stream, _zones, _limits, _by_date),
        commands.catch_up: (_folder_topic, _base, _zones, _batch_limits),
        commands.keep_dead_letters: (_stream,),
        commands.keep_unusual: (_source, _stream),
        commands.drop_resends: (_stream,),
        commands.match_refunds: (_stream,),
        commands.track_revenue: (_stream, _zones),
        commands.track_hourly_trips: (_stream, _zones),
        commands.track_anomaly_rates: (_stream,),
        commands.track_feed_sessions: (_stream,),
        commands.report_trips: (_source, _target),
        commands.report_revenue: (_source, _target),
        commands.report_anomalies: (_source, _target),
        commands.report_anomalies_by_borough: (_source, _target, _zones),
        commands.run_all: (_files, _topic, _zones, _base),
        commands.open_ledger: (_source, _ledger),
        commands.update_revenue: (_ledger, _topic, _zones, _target),
        commands.backfill: (_topic, _zones, _target, _dates),
        commands.compact: (_source, _target, _file_size),
        commands.dedupe: (_source, _target),
        commands.upsert: (_source, _target, _topic, _zones),
        commands.refresh_zones: (_source, _target, _zones),
        commands.reclassify: (_source, _anomalies, _target, _zones, _limits),
        commands.version_history: (_source, _anomalies, _topic, _target),
        commands.query: (_query,),
    }
    parser = ArgumentParser(prog="faremill", description="Jobs on cab trip records.")
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for job, additions in arguments.items():
        name = job.__name__.replace("_", "-")
        summary = _docstring_summary(job)
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(job=job)
        for add in additions:
            add(command)
    return parser


def _docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _files(command: ArgumentParser) -> None:
    command.add_argument(
        "files", nargs="+", help="tab-separated trip files, folders or globs"
    )


def _inbox(command: ArgumentParser) -> None:
    command.add_argument(
        "inbox", help="the folder that whole trip files are moved into"
    )


def _source(command: ArgumentParser) -> None:
    command.add_argument("source", help="a stored Parquet table")


def _anomalies(command: ArgumentParser) -> None:
    command.add_argument("anomalies", help="the stored anomalies that belong to it")


def _target(command: ArgumentParser) -> None:
    command.add_argument(
        "--to", dest="target", required=True, help="the folder to write"
    )


def _ledger(command: ArgumentParser) -> None:
    command.add_argument(
        "--ledger", required=True, help="the folder of saved revenue totals"
    )


def _zones(command: ArgumentParser) -> None:
    command.add_argument("--zones", required=True, help="the zone CSV file")


def _topic(command: ArgumentParser) -> None:
    command.add_argument(
        "--topic",
        required=True,
        type=open_topic,
        help="kafka://host:port/name, or a folder",
    )


def _folder_topic(command: ArgumentParser) -> None:
    command.add_argument("--topic", required=True, help="the folder of the topic")


def _second_topic(command: ArgumentParser) -> None:
    command.add_argument(
        "--publish-to", required=True, type=open_topic, help="another topic"
    )


def _progress(command: ArgumentParser) -> None:
    command.add_argument(
        "--progress", required=True, help="the folder of all runs' counts"
    )


def _partitions(command: ArgumentParser) -> None:
    command.add_argument(
        "--partitions", type=int, default=8, help="default: %(default)s"
    )


def _batch_limits(command: ArgumentParser) -> None:
    command.add_argument(
        "--offsets", type=int, required=True, help="the offsets per batch"
    )
    command.add_argument("--batches", type=int, help="stop after this many batches")


def _base(command: ArgumentParser) -> None:
    command.add_argument(
        "--base", required=True, help="the folder for outputs and checkpoints"
    )


def _stream(command: ArgumentParser) -> None:
    _topic(command)
    _base(command)
    pace = command.add_mutually_exclusive_group()
    pace.add_argument(
        "--once", action="store_true", help="catch up with the input, then stop"
    )
    pace.add_argument(
        "--trigger-seconds",
        type=float,
        default=DEFAULT_TRIGGER_SECONDS,
        help="the time between batches (default: %(default)s)",
    )


def _by_date(command: ArgumentParser) -> None:
    command.add_argument(
        "--by-date", action="store_true", help="partition by arrival date"
    )


def _limits(command: ArgumentParser) -> None:
    for name, default in asdict(DEFAULT_LIMITS).items():
        option = "--" + name.replace("_", "-")
        command.add_argument(
            option, type=float, default=default, help="default: %(default)s"
        )


def _dates(command: ArgumentParser) -> None:
    command.add_argument(
        "--dates",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="redo only these pickup dates",
    )


def _file_size(command: ArgumentParser) -> None:
    command.add_argument(
        "--file-mib",
        type=int,
        default=DEFAULT_FILE_BYTES // 2**20,
        help="default: %(default)s",
    )


def _query(command: ArgumentParser) -> None:
    queries = get_named_queries()
    command.add_argument(
        "name", choices=queries, metavar="NAME", help="one of those below"
    )
    command.add_argument("data_dir", help="the folder that holds the five tables")
    command.add_argument("--save", help="write the result to this new Parquet folder")
    command.formatter_class = RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name:34}{_docstring_summary(query)}" for name, query in queries.items()
    )
