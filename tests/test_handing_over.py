"""Test that published tables and exported documents are readable without this library."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import duckdb
import pytest

from tests.support import (
    assert_files_sorted_and_disjoint,
    assert_same_rows,
    day,
    frame,
    collect_tuples,
    utc,
)
from vitalframe.defaults import HOME_ZONE
from vitalframe.jobs.export import export_user_history
from vitalframe.jobs.publishing import publish, list_stale_snapshots
from vitalframe.jobs.upserts import RunInterruptedError
from vitalframe.schemas import FEEDS, STEPS
from vitalframe.sources.store import StoredTable
from vitalframe.sources.tables import read_table

PARSERS_BY_TYPE = {
    "date": date.fromisoformat,
    "timestamp": datetime.fromisoformat,
    "double": float,
}


def stop(*_) -> None:
    raise RunInterruptedError


@pytest.mark.usefixtures("many_small_files")
def test_external_readers_see_only_current_rows(spark, tmp_path):
    def make_rows(users: range, steps: int) -> list[tuple]:
        dates = [day("2024-01-31"), day("2024-02-01")]
        return [
            (f"u{user:02d}", d, steps, utc("2024-03-01"))
            for user in users
            for d in dates
        ]

    store_dir, spec = str(tmp_path), STEPS.stored
    for batch in (make_rows(range(20), 1), make_rows(range(10, 30), 2)):
        table = StoredTable(spark, store_dir, spec)
        table.upsert(frame(spark, spec, batch))
        (path,) = publish(spark, store_dir, [spec])
    with pytest.raises(RunInterruptedError):
        failing_table = StoredTable(spark, store_dir, spec, before_commit=stop)
        failing_table.upsert(frame(spark, spec, make_rows(range(40), 3)))
    with pytest.raises(RunInterruptedError):
        publish(spark, store_dir, [spec], before_swap=stop)

    expected = make_rows(range(10), 1) + make_rows(range(10, 30), 2)
    assert spark.read.parquet(path).dtypes == list(spec.types.items())
    assert_same_rows(spark.read.parquet(path), expected)
    for files in (f"{path}/**/*.parquet", StoredTable(spark, store_dir, spec).paths()):
        actual = duckdb.sql(f"FROM read_parquet({files!r}, hive_partitioning = false)")
        assert_same_rows(collect_tuples(actual.to_arrow_table()), expected)
    assert_files_sorted_and_disjoint(Path(path).glob("*.parquet"))
    assert len(list_stale_snapshots(spark, store_dir)) == 2


def test_json_export_round_trips_all_feed_tables(spark, awkward_dir):
    rows_by_feed, user_months = defaultdict(list), []
    for user, month, row_count, json_text in collect_tuples(
        export_user_history(spark, awkward_dir)
    ):
        document = json.loads(json_text, parse_constant=stop)
        assert (document["user_id"], document["month"]) == (user, month.isoformat())
        assert row_count == sum(len(document[feed.name]) for feed in FEEDS)
        user_months.append((user, month))
        for feed in FEEDS:
            parsers = [
                PARSERS_BY_TYPE.get(dtype, int)
                for dtype in list(feed.stored.types.values())[1:]
            ]
            assert all(
                list(entry) == feed.stored.columns[1:] for entry in document[feed.name]
            )
            entries = [
                [
                    None if v is None else parse(v)
                    for parse, v in zip(parsers, entry.values())
                ]
                for entry in document[feed.name]
            ]
            times = [entry[0] for entry in entries]
            local_times = (
                times
                if feed.is_daily
                else [ts.astimezone(ZoneInfo(HOME_ZONE)) for ts in times]
            )
            assert times == sorted(times) and all(
                f"{ts:%Y-%m}" == f"{month:%Y-%m}" for ts in local_times
            )
            rows_by_feed[feed] += [(user, *entry) for entry in entries]
    assert len(user_months) == len(set(user_months))
    for feed in FEEDS:
        assert_same_rows(
            rows_by_feed[feed],
            collect_tuples(read_table(spark, awkward_dir, feed.stored)),
        )


@pytest.mark.parametrize("meanwhile", ["nothing", "upsert", "lost_file"])
def test_restart_reuses_snapshot_only_if_complete_and_current(
    spark, tmp_path, meanwhile
):
    store_dir, spec = str(tmp_path), STEPS.stored
    rows = [("ann", day("2024-01-31"), 1, utc("2024-03-01"))]
    table = StoredTable(spark, store_dir, spec)
    table.upsert(frame(spark, spec, rows))
    with pytest.raises(RunInterruptedError):
        publish(spark, store_dir, [spec], before_swap=stop)
    (staged_file,) = Path(*list_stale_snapshots(spark, store_dir)).glob("*.parquet")
    if meanwhile == "upsert":
        rows = [("ann", day("2024-01-31"), 2, utc("2024-03-02"))]
        table.upsert(frame(spark, spec, rows))
    elif meanwhile == "lost_file":
        staged_file.unlink()

    (path,) = publish(spark, store_dir, [spec])
    assert_same_rows(spark.read.parquet(path), rows)
    assert Path(path, staged_file.name).exists() == (meanwhile == "nothing")
