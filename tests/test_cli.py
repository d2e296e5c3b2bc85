"""End-to-end CLI tests covering the lifecycle of a small deployment."""

import json

import pytest

from barmill.cli import API_KEY_ENV_VAR, main
from barmill.sources.bar_table import BarTable
from barmill.sources.versioned import VersionedTable
from tests.builders import (
    make_arrow_table,
    day,
    list_relative_files,
    write_test_file,
    make_response,
    make_api_bar,
)

DAYS = ["2025-09-08", "2025-09-09", "2025-09-10"]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns (exit code, output)."""
    response = make_response(
        1,
        "A",
        "2025-09-01 2025-09-12",
        [make_api_bar(trade_date) for trade_date in DAYS],
    )
    write_test_file(
        tmp_path, "responses.parquet", make_arrow_table("api_responses", [response])
    )
    write_test_file(
        tmp_path,
        "companies.parquet",
        make_arrow_table("companies", [{"ticker_symbol": "A"}]),
    )

    def run_command(command):
        exit_code = main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return exit_code, json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_command


def test_ingest_verify_load_and_maintenance_commands(spark, run, tmp_path):
    path_args = "--stage @stage --reports @reports"
    ingest_command = f"ingest --table @table {path_args} --responses @responses.parquet --run-date 2025-09-13"
    assert run(f"verify {path_args}")[0] == 1
    assert run(f"{ingest_command} --tickers A UNKNOWN --then verify")[0] == 0
    exit_code, load_result = run("load --table @table --stage @stage")
    assert (exit_code, load_result["rows_loaded"]) == (0, 3)
    exit_code, summary = run(
        f"{ingest_command} --universe @companies.parquet --then load"
    )
    assert (exit_code, summary["status"]) == (2, "none")
    assert (
        run(f"purgeable --table @table {path_args} --output @list")[1][
            "purgeable_files"
        ]
        == 1
    )
    assert run(f"compare-modes {path_args}")[0] == 0
    assert (
        len(run("snapshot --stage @stage --table @table --output @data")[1]["tables"])
        == 5
    )
    expected_row_counts = {
        "load_report": 3,
        "unloaded_files": 0,
        "preview_rows": 3,
        "table_stats": 1,
    }
    for query_name, row_count in expected_row_counts.items():
        assert (
            run(f"query {query_name} @data --output @{query_name}")[1]["rows"]
            == row_count
        )
    assert (
        run(f"{ingest_command.replace('ingest', 'scheduled')} --tickers UNKNOWN")[0]
        == 0
    )
    assert run("query run_summary @reports/records --output @runs")[1]["rows"] == 3
    assert run("compact --table @table")[0] == 0
    write_test_file(
        tmp_path,
        "days.parquet",
        make_arrow_table("trading_days", [{"trade_date": day(DAYS[1])}]),
    )
    source_args = "--calendar @days.parquet --responses @responses.parquet"
    assert (
        run(f"repair-gaps --table @table {source_args} --reports @reports")[1]["gaps"]
        == 0
    )
    assert run("export --table @table --output @plain")[0] == 0
    assert run("clone --table @copy --bars @plain")[0] == 0
    assert BarTable(spark, tmp_path / "copy").bars().count() == 3
    assert run("load --table @table --stage @nothing --mode refresh")[0] == 1
    write_test_file(tmp_path, "stage/B_2025.parquet", b"")
    assert run(f"verify {path_args}")[0] == 2
    assert run(f"verify {path_args} --inventory @data/stage_objects.parquet")[0] == 0
    assert run("upgrade --stage @stage --output @upgraded")[1]["unreadable"] == 1


def test_backfill_commands(run, tmp_path):
    common_args = (
        "--stage @stage --reports @reports --responses @responses.parquet --tickers A"
    )
    monthly_command = (
        f"backfill-months {common_args} --start 2025-09-01 --end 2025-09-12"
    )
    assert run(f"backfill-years {common_args} --run-date 2025-09-13")[0] == 0
    assert run(f"{monthly_command} --layout per-ticker")[0] == 0
    assert run(f"{monthly_command} --resume")[0] == 0
    expected_files = ["A/A_2025_09.parquet", "A_2025.parquet", "A_2025_2025.parquet"]
    assert list_relative_files(tmp_path / "stage") == expected_files


@pytest.mark.parametrize(
    "job", ["new-days", "latest-bars", "service-health", "run-progress"]
)
def test_streaming_jobs(spark, run, awkward_dir, tmp_path, job):
    assert run(f"stream {job} --source {awkward_dir} --table @table --compact")[0] == 0
    assert VersionedTable(spark, tmp_path / "table").current().number == 2


def test_log_files_can_be_queried(run, tmp_path):
    write_test_file(
        tmp_path,
        "logs/run_1.log",
        b"2025-09-13 06:00:00,000 - INFO - begins\n  at step\n",
    )
    assert run("snapshot --logs @logs --output @data")[1]["tables"] == ["run_logs"]
    assert run("query run_log_scan @data --output @records")[1]["rows"] == 2


def test_live_service_requires_api_key(run, monkeypatch):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    service_args = "--service-url https://bars.example.invalid/{ticker}"
    result = run(
        f"backfill-years --stage @stage --reports @reports --tickers A {service_args}"
    )
    assert result == (2, {"verdict": "FAILED", "error": "ValueError"})
