"""Tests for the CLI. The credential and API responses are fake."""

from datetime import datetime
from decimal import Decimal

import pytest

from meterloom import cli
from meterloom.storage import unique_name
from tests.awkward import write_table, write_tables
from tests.compare import assert_same_rows

NOON = datetime(2024, 1, 25, 12)
BODY = '{"results":[{"id":5,"new":{"field":"x"}}]}'


@pytest.fixture
def run(spark, folder, monkeypatch):
    write_tables(
        folder,
        scheduled_runs=[(1, "a", NOON, None)],
        api_replies=[(1, "a", NOON, 200, BODY, None)],
        usage_facts=[(1, "a", "workflow", 5, None, NOON, NOON, Decimal(2))],
    )
    monkeypatch.setenv(cli.CREDENTIAL_ENV_VAR, "made-up-credential")
    return lambda command: cli.main(command.replace("@", f"{folder}/").split())


def test_ingest_infers_schema_and_prints_run_summary(spark, run, capsys):
    table = unique_name("usage")
    source_args = "--runs @scheduled_runs.parquet --recorded @api_replies.parquet"
    assert (
        run(f"ingest {source_args} --schema infer --table {table} --location @table")
        == 0
    )
    assert capsys.readouterr().out == "ok: 1 run(s), 1 row(s)\n"
    assert_same_rows(spark.table(table).select("id", "new_field"), [(5, "x")])


def test_report_exits_with_code_one_on_failed_run(run, capsys):
    assert run("report --space unanswered --recorded @api_replies.parquet") == 1
    assert "transport_error: nothing came back" in capsys.readouterr().out


def test_query_prints_all_rows_unless_limited(run, folder, capsys):
    runs = [(run_id, "some-space", NOON, None) for run_id in range(1200)]
    write_table(folder / "many" / "scheduled_runs.parquet", "scheduled_runs", runs)
    for option, expected_count in (("", 1200), ("--rows 3", 3)):
        assert run(f"query run_service_periods @many {option}") == 0
        assert (
            capsys.readouterr().out.count("2024-01-22 → 2024-02-22") == expected_count
        )


def test_missing_credential_error_names_env_var(run, monkeypatch, capsys):
    monkeypatch.delenv(cli.CREDENTIAL_ENV_VAR)
    assert run("ingest --space a --url https://usage.invalid") == 1
    assert cli.CREDENTIAL_ENV_VAR in capsys.readouterr().err


def test_top_appends_a_snapshot(spark, run):
    table = unique_name("top")
    assert (
        run(f"top --facts @usage_facts.parquet --table {table} --run-time 2024-02-01")
        == 0
    )
    assert_same_rows(spark.table(table).select("entity_id", "usage_total"), [(5, 2.0)])


def test_stream_processes_available_files_and_stops(spark, run, folder):
    write_table(
        folder / "landing" / "0.parquet", "responses", [(1, NOON, "a", 1, 2, BODY)]
    )
    assert (
        run(
            "stream --landing @landing --output @rows --quarantine @bad --checkpoint @at"
        )
        == 0
    )
    assert_same_rows(spark.read.parquet(f"{folder}/rows").select("id"), [(5,)])
