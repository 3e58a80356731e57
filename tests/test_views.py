"""Tests for the daily health view."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    frame,
    get_physical_plan,
    session_settings,
    shuffled_rows,
    collect_tuples,
    utc,
    write_tables,
)
from vitalframe.jobs.refresh import daily_health_refresh, upsert_and_refresh
from vitalframe.schemas import WEIGHT
from vitalframe.sources.store import StoredTable
from vitalframe.sources.tables import read_batches, read_feeds, read_table
from vitalframe.views.daily_health import (
    DAILY_HEALTH,
    daily_health,
    daily_health_home_zone,
    build_daily_view,
)
from vitalframe.views.day_ranks import rank_weigh_ins

TIMESTAMP = utc("2024-02-01")


def make_weigh_in(measured_at: str, weight_kg: float) -> tuple:
    return ("ann", utc(measured_at), weight_kg, None, 0, 1, TIMESTAMP)


@pytest.fixture
def new_year_dir(tmp_path) -> str:
    """Write test tables with two weigh-ins on either side of midnight in Auckland."""
    tables = {
        "weigh_ins": [
            make_weigh_in("2024-01-01 10:59:59", 72.5),
            make_weigh_in("2024-01-01 11:00:00", 71.5),
            make_weigh_in("2024-01-01 19:00:00", 70.0),
            make_weigh_in("2024-01-04 20:00:00", 71.25),
        ],
        "steps_daily": [
            ("ann", day("2024-01-01"), 80, TIMESTAMP),
            ("ann", day("2024-01-02"), 0, TIMESTAMP),
            ("ann", day("2024-01-03"), 5, TIMESTAMP),
        ],
        "heart_daily": [
            ("ann", day("2024-01-01"), 58, TIMESTAMP),
            ("bob", day("2024-01-02"), 90, TIMESTAMP),
        ],
        "sleep_daily": [
            ("ann", day("2024-01-01"), 420, 460, 91, 80, 240, 100, 40, TIMESTAMP)
        ],
    }
    return write_tables(tmp_path, tables)


def test_daily_health_sorts_by_date_descending_and_registers_view(spark, new_year_dir):
    expected = [
        ("ann", day("2024-01-05"), 71.25, *[None] * 7),
        ("ann", day("2024-01-02"), 70.0, 0, *[None] * 6),
        ("ann", day("2024-01-01"), 72.5, 80, 58, 420, 80, 100, 240, 91),
    ]
    assert collect_tuples(daily_health(spark, new_year_dir)) == expected
    assert collect_tuples(spark.table("daily_health")) == expected


def test_time_zone_is_configurable(spark, new_year_dir):
    daily_weights = [
        row[1:3]
        for row in collect_tuples(daily_health(spark, new_year_dir, zone="UTC"))
    ]
    assert daily_weights == [(day("2024-01-04"), 71.25), (day("2024-01-01"), 70.0)]


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        daily_health(spark, str(tmp_path))


def test_large_tables_are_pruned_and_shuffled_once_each(spark, small_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(build_daily_view(read_feeds(spark, small_dir)))
    assert plan.count("Exchange") == 4
    assert "ingested_at" not in plan and "minutes_wake" not in plan


@pytest.mark.parametrize("rows_per_task", [1, 12])
def test_ranking_of_skewed_days_matches_reference_sql(
    spark, awkward_dir, rows_per_task
):
    weigh_ins = read_table(spark, awkward_dir, WEIGHT.stored)
    ranked = rank_weigh_ins(weigh_ins, rows_per_task=rows_per_task)
    assert_matches_sql(ranked, "rank_in_local_day", awkward_dir)


def test_refresh_includes_weigh_ins_from_previous_utc_month(spark, tmp_path):
    tables = {
        "weigh_ins": [make_weigh_in("2024-01-31 20:00:00", 70.0)],
        "incoming_steps": [("ann", day("2024-02-01"), 500, TIMESTAMP)],
    }
    view = daily_health_refresh(spark, write_tables(tmp_path, tables))
    assert [row[:4] for row in collect_tuples(view)] == [
        ("ann", day("2024-02-01"), 70.0, 500)
    ]


def test_refresh_recomputes_only_affected_days(spark, tmp_path):
    user_days = [(user, f"2024-01-0{n}") for user in ("ann", "bob") for n in (1, 2)]
    tables = {
        "weigh_ins": [
            (user, utc(date_str), 70.0, 1, 0, 1, TIMESTAMP)
            for user, date_str in user_days
        ],
        "incoming_steps": [("ann", day("2024-01-02"), 500, TIMESTAMP)],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    store_dir = str(tmp_path / "store")
    # Seed the stored view with a sentinel weight that recomputation would never produce.
    view_rows = [
        (user, day(date_str), -1.0, *[None] * 7) for user, date_str in user_days
    ]
    StoredTable(spark, store_dir, DAILY_HEALTH).overwrite(
        frame(spark, DAILY_HEALTH, view_rows)
    )
    upsert_and_refresh(
        spark, store_dir, read_batches(spark, data_dir), start_from=data_dir
    )
    view_rows[1] = ("ann", day("2024-01-02"), 70.0, 500, *[None] * 6)
    assert_same_rows(read_table(spark, store_dir, DAILY_HEALTH), view_rows)


def test_home_zone_accepts_time_zone_alias_unknown_to_jvm(spark, tmp_path):
    tables = {
        "app_users": [("ann", "ROC", day("2024-01-01"), None)],
        "weigh_ins": [("ann", utc("2024-01-01 15:59"), 70.0, 1, 0, 1, TIMESTAMP)],
    }
    view = daily_health_home_zone(spark, write_tables(tmp_path, tables))
    assert collect_tuples(view.select("date", "zone")) == [(day("2024-01-01"), "ROC")]


def test_refresh_shuffles_view_once_and_drops_days_without_weigh_in(spark, tmp_path):
    tables = {"incoming_steps": [("u0", day("2024-01-01"), 500, TIMESTAMP)]}
    data_dir = write_tables(tmp_path / "data", tables)
    store_dir = str(tmp_path / "store")
    stored_rows = [
        (f"u{i}", day("2024-01-01"), 70.0, *[None] * 7) for i in range(20)
    ] * 100
    StoredTable(spark, store_dir, DAILY_HEALTH).overwrite(
        frame(spark, DAILY_HEALTH, stored_rows)
    )
    no_broadcast = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcast, shuffled_rows(spark) as shuffle_row_counts:
        upsert_and_refresh(
            spark, store_dir, read_batches(spark, data_dir), start_from=data_dir
        )
    assert 2_000 <= sum(shuffle_row_counts) < 2_100
    expected = [row for row in stored_rows if row[0] != "u0"]
    assert_same_rows(read_table(spark, store_dir, DAILY_HEALTH), expected)
