"""End-to-end tests of the CLI commands, chained as a user would run them. All trips are synthetic."""

from __future__ import annotations

import shlex
from pathlib import Path

import pytest

from faremill.cli import main
from faremill.queries.catalog import get_named_queries
from tests.tables import HEADER, make_line, write_text


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Return a directory with trip files, the zone lookup and the output of one full pipeline run."""
    root = tmp_path_factory.mktemp("site")
    refund = make_line(fare_amount=-10.0, total_amount=-15.75)
    write_text(
        root / "files/a.tsv",
        [HEADER, make_line(), make_line(), make_line(fare_amount=300), refund, "bad"],
    )
    write_text(
        root / "zones.csv",
        ["LocationID,Borough,Zone,service_zone", "1,North,Mill,Inner"],
    )
    run_cli(root, "run-all @/files --topic @/topic --zones @/zones.csv --base @")
    return root


def run_cli(root, command):
    """Run a CLI command, replacing each ``@`` with the ``root`` directory."""
    main([arg.replace("@", str(root)) for arg in shlex.split(command)])


def read_report_lines(report_dir):
    return Path(report_dir, "report.csv").read_text().splitlines()[1:]


def test_run_all_writes_three_reports(site):
    assert read_report_lines(site / "reports/trips_per_borough") == ["North,3"]
    assert read_report_lines(site / "reports/revenue_per_borough") == [
        "North,47.25,320.0,6.0,3,15.75"
    ]
    assert read_report_lines(site / "reports/anomaly_counts") == [
        "Unknown,fare_zero_or_negative,1",
        "Unknown,negative_total,1",
    ]


@pytest.mark.parametrize(
    ("command", "first_line"),
    [
        ("report-trips @/joined", "North,3"),
        ("report-revenue @/clean", "Unknown,47.25,320.0,6.0,3,15.75"),
        ("report-anomalies @/anomalies", "Unknown,fare_zero_or_negative,1"),
        (
            "report-anomalies-by-borough @/anomalies --zones @/zones.csv",
            "North,fare_zero_or_negative,1,1",
        ),
    ],
)
def test_report_commands(site, target, capsys, command, first_line):
    run_cli(site, f"{command} --to {target}")
    assert read_report_lines(target)[0] == first_line
    assert first_line.split(",")[0] in capsys.readouterr().out


def test_ledger_commands(site, target):
    run_cli(site, "open-ledger @/clean --ledger @/ledger")
    input_args = "--ledger @/ledger --topic @/topic --zones @/zones.csv"
    run_cli(site, f"update-revenue {input_args} --to {target}")
    assert [line.split(",")[0] for line in read_report_lines(target)] == [
        "North",
        "Unknown",
    ]


@pytest.mark.parametrize(
    ("command", "output", "rows"),
    [
        ("ingest @/files --topic {out}", "*", 4),
        ("resume @/files --topic @/topic", "{site}/topic/*", 4),
        (
            "ingest-ordered @/files --topic {out}/topic --progress {out}/counts",
            "topic/*",
            4,
        ),
        ("recover --topic @/topic --publish-to {out}/topic --to {out}/left", "left", 0),
        ("partition-topic --topic @/topic --to {out} --partitions 2", "", 4),
        (
            "catch-up --topic @/topic --base {out} {zones} --offsets 3 --batches 1",
            "clean",
            3,
        ),
        ("version-history @/joined @/anomalies --topic @/topic --to {out}", "", 6),
        ("quarantine @/files --to {out}", "", 1),
        ("republish @/anomalies --topic {out}", "*", 1),
        ("watch @/files --topic {out}/topic --base {out} --once", "topic/*", 4),
        ("sort {stream} {zones} --max-fare 250 --by-date", "anomalies", 2),
        ("keep-dead-letters {stream}", "dead_letters", 0),
        ("keep-unusual @/joined {stream}", "unusual_trips", 0),
        ("drop-resends {stream}", "distinct_trips", 3),
        ("match-refunds {stream}", "refund_matches", 2),
        ("track-revenue {stream} {zones}", "running_revenue/*", 1),
        ("track-hourly-trips {stream} {zones}", "hourly_trips/*", 1),
        ("track-anomaly-rates {stream}", "anomaly_rates/*", 6),
        ("track-feed-sessions {stream}", "feed_sessions/*", 1),
        (
            "backfill --topic @/topic {zones} --to {out} --dates 2023-02-13 2023-02-14",
            "",
            3,
        ),
        ("compact @/joined --to {out}", "", 3),
        ("dedupe @/joined --to {out}", "", 2),
        ("upsert @/joined --topic @/topic {zones} --to {out}", "", 1),
        ("refresh-zones @/clean {zones} --to {out}", "", 3),
        (
            "reclassify @/joined @/anomalies {zones} --to {out} --max-fare 250",
            "joined",
            2,
        ),
        ("query unmatched_location_ids @ --save {out}", "", 1),
        ("query resume_ingest_without_resending @ --save {out}", "", 0),
    ],
)
def test_commands_write_expected_row_counts(spark, site, target, command, output, rows):
    stream_args = f"--topic @/topic --base {target} --once"
    run_cli(
        site,
        command.format(out=target, stream=stream_args, zones="--zones @/zones.csv"),
    )
    assert (
        spark.read.parquet(str(Path(target, output.format(site=site)))).count() == rows
    )


def test_help_lists_all_named_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert get_named_queries().keys() <= set(capsys.readouterr().out.split())
