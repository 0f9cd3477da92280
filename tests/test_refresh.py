"""Test the daily refresh and its CLI on small synthetic extracts."""

import subprocess
import sys
from dataclasses import replace

import pytest

from cardsieve import cli
from cardsieve.relations import FACTS, FEATURE_TABLE, RAW, REPORT
from tests.support import HEADER, csv_line

VALID_LINES = [csv_line(second, 600) for second in range(30)]
TABLES = (RAW, FEATURE_TABLE, FACTS, REPORT)


@pytest.fixture
def extract(tmp_path):
    def write_extract(lines):
        path = tmp_path / f"extract-{len(list(tmp_path.iterdir()))}.csv"
        path.write_text("\n".join([HEADER, *lines]))
        return str(path)

    return write_extract


def get_current_snapshots(warehouse):
    return [warehouse.current_snapshot(table) for table in TABLES]


def test_cli_runs_queries_and_streams(warehouse, awkward_dir, capsys):
    assert cli.main(["list"]) == 0
    assert cli.main(["run", "risk_distribution", "--tables", awkward_dir]) == 0
    stdout = capsys.readouterr().out
    assert "fraud_rings" in stdout and "MEDIUM" in stdout

    cli_args = [
        "--warehouse",
        warehouse.root,
        "--prefix",
        warehouse.prefix,
        "--tables",
        awkward_dir,
    ]
    for job in ("report", "ingest-lines", "verdicts"):
        assert cli.main(["stream", job, *cli_args]) == 0
    tables = ("gold.live_reporting_mart", "raw.landed_totals", "gold.review_matches")
    assert not any(warehouse.read(table).isEmpty() for table in tables)
