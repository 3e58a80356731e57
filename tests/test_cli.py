"""Tests for the command-line interface."""

from __future__ import annotations

import json
import os
import shutil
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    day,
    run_sql,
    collect_tuples,
    utc,
    write_tables,
)
from vitalframe.catalog import load_reference_sql
from vitalframe.cli import main
from vitalframe.schemas import HEART, SLEEP, USERS
from vitalframe.sources.tables import read_table
from vitalframe.sources.transport import Transport
from vitalframe.streaming.tracker import WEEKLY_STEPS

pytestmark = pytest.mark.usefixtures("spark")


def sleepy_transport() -> Transport:
    class StubSleepTransport(Transport):
        def send(self, request):
            # Synthetic response body for testing.
            return 200, '{"summary": {"totalMinutesAsleep": 400}}'

    return StubSleepTransport()


def read_json_output(capsys) -> list[dict]:
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


def test_fetch_then_ingest_in_same_directory(spark, tmp_path, capsys):
    users = make_arrow_table(USERS, [("ann", None, day("2024-01-01"), None)])
    data_dir = str(tmp_path)
    pq.write_table(users, tmp_path / "app_users.parquet")
    args = ["--data", data_dir, "--feed", "sleep"]
    assert main(["fetch", *args, "--transport", f"{__name__}:sleepy_transport"]) == 0
    assert read_json_output(capsys) == [
        {"feed": "sleep", "http_status": 200, "count": 31}
    ]
    assert main(["ingest", *args, "--strict"]) == 0
    assert read_json_output(capsys)[0]["table_rows"] == 31
    assert read_table(spark, data_dir, SLEEP.stored).count() == 31


@pytest.mark.parametrize(
    ("plan", "as_of"), [("backfill", "2024-10-07"), ("retries", "2024-10-15")]
)
def test_fetch_sends_requests_for_selected_plan(
    awkward_dir, tmp_path, capsys, plan, as_of
):
    for table in Path(awkward_dir).iterdir():
        (tmp_path / table.name).mkdir()
        shutil.copy(table, tmp_path / table.name)
    transport = f"{__name__}:sleepy_transport"
    args = ["--data", str(tmp_path), "--transport", transport, "--as-of", as_of]
    assert main(["fetch", "--plan", plan, *args]) == 0
    expected_count = len(run_sql(awkward_dir, load_reference_sql(f"plan_{plan}")))
    assert sum(line["count"] for line in read_json_output(capsys)) == expected_count > 0


def test_strict_ingest_fails_on_rejected_responses(awkward_dir, tmp_path):
    args = [
        "--data",
        awkward_dir,
        "--store",
        str(tmp_path),
        "--feed",
        "steps",
        "--strict",
    ]
    assert main(["ingest", *args]) == 1
    assert not list(tmp_path.iterdir())


def test_backlog_upsert_is_idempotent(spark, awkward_dir, tmp_path, capsys):
    args = ["--data", awkward_dir, "--store", str(tmp_path), "--feed", "heart"]
    for weeks in (["2024-09-30", "2024-10-07"], []):
        assert main(["upsert", *args, "--backlog", "october"]) == 0
        assert read_json_output(capsys) == [{"feed": "heart", "weeks_applied": weeks}]
    table = read_table(spark, str(tmp_path), HEART.stored)
    assert_matches_sql(table, "resume_upserts", awkward_dir)


def test_adopt_imports_single_user_table_with_given_user_id(spark, tmp_path, capsys):
    rows = [("ann", day("2024-01-01"), 58, utc("2024-01-02"))] * 2
    source_path = str(tmp_path / "mine.parquet")
    store_dir = str(tmp_path / "store")
    pq.write_table(
        make_arrow_table(HEART.stored, rows).drop_columns("user_id"), source_path
    )
    for _ in range(2):
        assert (
            main(["adopt", "heart", source_path, "--user", "ann", "--data", store_dir])
            == 0
        )
        assert read_json_output(capsys) == [{"rows_upserted": 2, "table_rows": 2}]
    assert_same_rows(read_table(spark, store_dir, HEART.stored), rows)


def test_erase_output_can_replace_source_directory(awkward_dir, tmp_path, capsys):
    erased_counts = []
    first_output = tmp_path / "once"
    second_output = tmp_path / "twice"
    for source, target in [(awkward_dir, first_output), (first_output, second_output)]:
        path_args = ["--data", str(source), "--target", str(target)]
        assert main(["erase", *path_args, "--as-of", "2024-10-07"]) == 0
        erased_counts.append(
            sum(line["rows_erased"] for line in read_json_output(capsys))
        )
    assert erased_counts[0] > 0 and erased_counts[1] == 0


def test_erase_removes_withdrawn_users_from_all_stream_store_files(
    spark, awkward_dir, tmp_path
):
    live_store, erased_store, erased_data = (
        str(tmp_path / name) for name in ("live", "cleaned", "data")
    )
    for stream in ("ingest", "weekly-steps", "heart-alerts"):
        assert (
            main(["stream", stream, "--data", awkward_dir, "--store", live_store]) == 0
        )
    erase_args = ["erase", "--data", awkward_dir, "--as-of", "2024-10-07", "--target"]
    assert (
        main([*erase_args, erased_store, "--store", live_store])
        == main([*erase_args, erased_data])
        == 0
    )
    assert main([*erase_args, erased_store, "--store", live_store]) == 1

    def collect_user_ids(store: str) -> set[str]:
        user_ids = set()
        for path in Path(store).rglob("part-*.parquet"):
            assert "/month=" in str(path)
            user_ids.update(pq.ParquetFile(path).read()["user_id"].to_pylist())
        for path in Path(store).glob("*/_commits/*.json"):
            user_ids.update(
                key
                for file in json.loads(path.read_text())["files"]
                for key in file[1:3]
            )
        return user_ids

    withdrawn_users = run_sql(
        awkward_dir, "FROM app_users WHERE withdrawn_on <= '2024-10-07'"
    )
    withdrawn_ids = set(withdrawn_users["user_id"].to_pylist())
    assert (
        collect_user_ids(erased_store)
        == collect_user_ids(live_store) - withdrawn_ids
        != collect_user_ids(live_store)
    )
    assert {*os.listdir(live_store)} - {*os.listdir(erased_store)} == {"_checkpoints"}

    rows_before = collect_tuples(read_table(spark, erased_store, SLEEP.stored))
    assert (
        main(["stream", "ingest", "--data", erased_data, "--store", erased_store]) == 0
    )
    assert_same_rows(read_table(spark, erased_store, SLEEP.stored), rows_before)


def test_nightly_publish_and_export_end_to_end(spark, tmp_path, capsys):
    users = make_arrow_table(USERS, [("ann", None, day("2024-01-01"), None)])
    data_dir = str(tmp_path)
    pq.write_table(users, tmp_path / "app_users.parquet")
    nightly_args = [
        "nightly",
        "--data",
        data_dir,
        "--transport",
        f"{__name__}:sleepy_transport",
    ]
    assert main([*nightly_args, "--strict"]) == 1
    assert sorted(os.listdir(tmp_path)) == [
        "api_responses.parquet",
        "app_users.parquet",
    ]
    assert main(nightly_args) == 0
    assert [line["rows_upserted"] for line in read_json_output(capsys)] == [0, 0, 31, 0]

    assert main(["publish", "--data", data_dir]) == 0
    assert [len(pq.read_table(line["path"])) for line in read_json_output(capsys)] == [
        0,
        0,
        31,
        0,
        0,
    ]
    assert main(["files", "--data", data_dir]) == 0
    files = [
        line["path"]
        for line in read_json_output(capsys)
        if line["table"] == "sleep_daily"
    ]
    assert sum(pq.read_metadata(path).num_rows for path in files) == 31
    assert (
        main(["export", "--data", data_dir, "--target", str(tmp_path / "export")]) == 0
    )
    assert (
        sum(len(row.sleep) for row in spark.read.json(f"{data_dir}/export").collect())
        == 31
    )


def test_stream_processes_all_available_data(spark, awkward_dir, tmp_path):
    assert (
        main(
            ["stream", "weekly-steps", "--data", awkward_dir, "--store", str(tmp_path)]
        )
        == 0
    )
    weekly_steps = read_table(spark, str(tmp_path), WEEKLY_STEPS)
    assert_matches_sql(weekly_steps, "stream_weekly_steps", awkward_dir)


def test_stream_fails_if_output_would_shadow_input_tables(tmp_path):
    assert main(["stream", "daily-health", "--data", write_tables(tmp_path, {})]) == 1
    assert all(path.suffix == ".parquet" for path in tmp_path.iterdir())


def test_query_accepts_parameters_and_writes_output(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "plan")
    param_args = ["--set", "as_of=2024-06-15", "--set", "lookback_days=0"]
    path_args = ["--data", awkward_dir, "--output", output]
    assert main(["query", "plan_requests", *path_args, *param_args]) == 0
    dates = {row.start_date for row in spark.read.parquet(output).collect()}
    assert dates == {day("2024-06-15"), None}


def test_sql_resolves_store_tables_by_name(spark, awkward_dir, tmp_path):
    store_dir = str(tmp_path / "store")
    output = str(tmp_path / "result")
    assert (
        main(["upsert", "--data", awkward_dir, "--store", store_dir, "--feed", "sleep"])
        == 0
    )
    assert (
        main(
            [
                "sql",
                "SELECT * FROM sleep_daily",
                "--data",
                store_dir,
                "--output",
                output,
            ]
        )
        == 0
    )
    assert_matches_sql(spark.read.parquet(output), "upsert_by_date", awkward_dir)


def test_process_exits_non_zero_on_failure(tmp_path):
    command = [
        sys.executable,
        "-m",
        "vitalframe",
        "query",
        "nothing",
        "--data",
        str(tmp_path),
    ]
    result = subprocess.run(command, cwd=Path(__file__).parents[1], capture_output=True)
    assert result.returncode == 1
