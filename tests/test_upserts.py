"""Tests for upsert semantics and backlog processing."""

from __future__ import annotations

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_same_rows,
    day,
    frame,
    session_settings,
    shuffled_rows,
    collect_tuples,
    utc,
)
from vitalframe.jobs.upserts import (
    RunInterruptedError,
    UpsertReport,
    upsert_batches,
    process_backlog,
)
from vitalframe.operators.merge import merge_batches
from vitalframe.schemas import STEPS
from vitalframe.sources.store import StoredTable

EARLY = utc("2024-01-05")
LATE = utc("2024-01-12")
FAST_CLOCK = utc("2030-01-01")

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["ann", "Ann", ""]),
        st.dates(day("2023-12-30"), day("2024-01-02")),
        st.sampled_from([None, 0, 1]),
        st.sampled_from([EARLY, LATE, FAST_CLOCK]),
    ),
    max_size=25,
)


def reference_sequential_upsert(
    stored: list[tuple], incoming: list[tuple]
) -> list[tuple]:
    versions = defaultdict(list)
    for row in stored:
        versions[0, None, row[:2]].append(row)
    for row in sorted(incoming, key=lambda row: row[3]):
        versions[1, row[3], row[:2]].append(row)
    latest_by_key = {key: rows for (_, _, key), rows in versions.items()}
    return [row for rows in latest_by_key.values() for row in rows]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(stored=rows_strategy, incoming=rows_strategy)
def test_merge_matches_sequential_upserts_and_is_idempotent(spark, stored, incoming):
    batches = frame(spark, STEPS.incoming, incoming)
    merged = merge_batches(frame(spark, STEPS.stored, stored), batches, STEPS.key)
    expected = reference_sequential_upsert(stored, incoming)
    assert_same_rows(merged, expected)
    assert_same_rows(merge_batches(merged, batches, STEPS.key), expected)


def test_upsert_reports_batch_size_and_table_total(spark, tmp_path):
    untouched = [
        ("ann", day("2023-12-31"), 100, EARLY),
        ("bob", day("2024-01-01"), 1, EARLY),
    ]
    replaced = [
        ("ann", day("2024-01-01"), 200, FAST_CLOCK),
        ("ann", day("2024-01-02"), 300, EARLY),
    ]
    batch = [
        ("ann", day(f"2024-01-0{day_of_month}"), steps, LATE)
        for day_of_month, steps in [(1, None), (2, 300), (3, 400), (4, 510), (4, 520)]
    ]
    table = StoredTable(spark, str(tmp_path), STEPS.stored)
    table.overwrite(frame(spark, STEPS.stored, untouched + replaced))
    assert upsert_batches(table, frame(spark, STEPS.incoming, batch)) == UpsertReport(
        5, 7
    )
    assert_same_rows(table.read(), untouched + batch)

    files_before = set(tmp_path.rglob("*"))
    assert upsert_batches(table, frame(spark, STEPS.incoming, [])) == UpsertReport(0, 7)
    assert set(tmp_path.rglob("*")) == files_before


def test_empty_first_batch_creates_readable_table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "new"), STEPS.stored)
    assert upsert_batches(table, frame(spark, STEPS.incoming, [])) == UpsertReport(0, 0)
    assert StoredTable(spark, str(tmp_path / "new"), STEPS.stored).exists()


def test_restarted_backlog_skips_committed_weeks(spark, tmp_path):
    sunday = utc("2024-01-07 23:59:59.999999")
    monday = utc("2024-01-08")
    first = ("ann", day("2024-01-01"), 1, sunday)
    second = ("ann", day("2024-01-01"), 2, monday)
    batches = frame(spark, STEPS.incoming, [second, first])

    def interrupt_second_week(run):
        if run.number == 2:
            raise RunInterruptedError

    failing_table = StoredTable(
        spark, str(tmp_path), STEPS.stored, before_commit=interrupt_second_week
    )
    with pytest.raises(RunInterruptedError):
        process_backlog(failing_table, batches)
    table = StoredTable(spark, str(tmp_path), STEPS.stored)
    assert_same_rows(table.read(), [first])
    assert len(table.superseded_paths()) == 1

    assert process_backlog(table, batches) == [monday.date()]
    assert process_backlog(table, batches) == []
    assert_same_rows(table.read(), [second])


def test_restart_applies_late_batches_without_overwriting_newer_rows(spark, tmp_path):
    def make_row(day_of_month, steps, fetch_day):
        return (
            "ann",
            day(f"2024-01-0{day_of_month}"),
            steps,
            utc(f"2024-01-{fetch_day}"),
        )

    def run_backlog(rows):
        table = StoredTable(spark, str(tmp_path), STEPS.stored)
        return process_backlog(table, frame(spark, STEPS.incoming, rows)), table.read()

    on_time = [make_row(1, 10, 16), make_row(2, 20, 16), make_row(1, 11, 23)]
    assert run_backlog(on_time)[0] == [day("2024-01-15"), day("2024-01-22")]
    new_week = [make_row(1, 1, 10), make_row(3, 3, 10)]
    committed_week = [make_row(1, 2, 17), make_row(2, 21, 17)]
    weeks, result_df = run_backlog(on_time + new_week + committed_week)
    assert weeks == [day("2024-01-08"), day("2024-01-15")]
    assert_same_rows(
        result_df, [make_row(1, 11, 23), make_row(2, 21, 17), make_row(3, 3, 10)]
    )
    assert run_backlog(committed_week + new_week + on_time)[0] == []


def test_upsert_shuffles_stored_rows_once(spark, tmp_path):
    stored = [(f"u{i}", day("2024-01-01"), 1, FAST_CLOCK) for i in range(20)] * 100
    table = StoredTable(spark, str(tmp_path), STEPS.stored)
    table.overwrite(frame(spark, STEPS.stored, stored))
    batch = frame(spark, STEPS.incoming, [("u0", day("2024-01-01"), 2, LATE)])
    no_broadcast = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcast, shuffled_rows(spark) as shuffle_row_counts:
        assert upsert_batches(table, batch) == UpsertReport(1, 1_901)
    assert 2_000 <= sum(shuffle_row_counts) < 2_100


def test_upsert_matches_plain_merge_for_nulls_and_duplicates(spark, tmp_path):
    keys = [
        (user, date) for user in ("ann", None) for date in (day("2024-01-01"), None)
    ]
    null_timestamp_row = ("bob", day("2024-02-01"), 3, None)
    stored = frame(
        spark,
        STEPS.stored,
        [(*key, 1, FAST_CLOCK) for key in [*keys, null_timestamp_row[:2]]],
    )
    rows = [
        (*key, 2, fetched_at)
        for key in keys
        for fetched_at in (EARLY, LATE, LATE, None)
    ]
    batches = frame(spark, STEPS.incoming, [*rows, null_timestamp_row])
    table = StoredTable(spark, str(tmp_path), STEPS.stored, initial=stored)
    upsert_batches(table, batches)
    assert_same_rows(
        table.read(), collect_tuples(merge_batches(stored, batches, STEPS.key))
    )
