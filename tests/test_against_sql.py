"""Tests that compare query results with their reference SQL, where available."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta

import pytest

from tests.support import assert_matches_sql, day, utc, write_tables
from vitalframe.catalog import all_queries, has_reference_sql
from vitalframe.operators import ordered

QUERIES = all_queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if has_reference_sql(name)]


@pytest.fixture(scope="module")
def started(request, spark, awkward_dir) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons in a thread pool, since jobs on tiny tables are mostly idle."""

    def compare(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)

    tests = [test for test in request.session.items if "started" in test.fixturenames]
    names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compare, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    [
        "compact_response_log",
        "pull_failure_streaks",
        "revision_lag_profile",
        "steps_revision_history",
        "weigh_in_outliers",
        "weight_goal_progress",
    ],
)
def test_matches_sql_when_skewed_user_is_split_into_blocks(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 40)
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


def test_rolling_averages_recover_after_max_int64_values(spark, tmp_path):
    counts = [2**63 - 1] * 2 + list(range(40))
    rows = [
        ("ann", day("2024-01-01") + timedelta(days=offset), steps, utc("2025-01-01"))
        for offset, steps in enumerate(counts)
    ]
    data_dir = write_tables(tmp_path, {"steps_daily": rows})
    assert_matches_sql(
        QUERIES["rolling_averages"](spark, data_dir), "rolling_averages", data_dir
    )
