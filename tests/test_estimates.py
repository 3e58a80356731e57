"""Tests that sketch estimates stay within their error bounds of the exact results."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.support import run_sql, collect_tuples
from vitalframe.analytics.estimates import (
    approx_active_users,
    approx_signal_quantiles,
    estimate_active_users,
    sketch_active_users,
)
from vitalframe.schemas import WEIGHT
from vitalframe.sources.parquet import create_empty_table

WEIGH_IN_DATE_SQL = "timezone('Pacific/Auckland', measured_at)::DATE"


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_user_estimates_within_error_bounds(spark, data_dir):
    statement = f"""
        SELECT date, user_id FROM steps_daily WHERE steps > 0
        UNION SELECT {WEIGH_IN_DATE_SQL}, user_id FROM weigh_ins
    """
    users_by_date = defaultdict(set)
    for date, user in collect_tuples(run_sql(data_dir, statement)):
        users_by_date[date].add(user)
    rows = collect_tuples(approx_active_users(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(users_by_date)
    for date, *estimates in rows:
        for window_days, estimate in zip((1, 7, 28), estimates, strict=True):
            exact = len(
                set().union(
                    *(
                        users_by_date[date - timedelta(days=n)]
                        for n in range(window_days)
                    )
                )
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_active_user_estimates_at_high_cardinality(spark):
    steps = spark.range(200_000).selectExpr(
        "CAST(id % 150000 AS STRING) AS user_id",
        "date_add(DATE '2024-01-01', CAST(id / 100000 AS INT)) AS date",
        "1 AS steps",
    )
    sketches = sketch_active_users(steps, create_empty_table(spark, WEIGHT.stored))
    _, *estimates = max(collect_tuples(estimate_active_users(sketches)))
    assert estimates == pytest.approx([100_000, 150_000, 150_000], rel=0.05)


def test_signal_quantiles_within_rank_error_bounds(spark, data_dir):
    statement = f"""
        SELECT metric, date_trunc('month', date)::DATE, list(value) FROM (
            SELECT 'steps' AS metric, date, steps::DOUBLE AS value FROM steps_daily
            UNION ALL SELECT 'resting_hr', date, resting_hr FROM heart_daily
            UNION ALL SELECT 'minutes_asleep', date, minutes_asleep FROM sleep_daily
            UNION ALL SELECT 'weight_kg', {WEIGH_IN_DATE_SQL}, weight_kg FROM weigh_ins
        ) WHERE isfinite(value) GROUP BY ALL
    """
    monthly_values = {
        row[:2]: np.array(row[2])
        for row in collect_tuples(run_sql(data_dir, statement))
    }
    rows = collect_tuples(approx_signal_quantiles(spark, data_dir))
    expected_keys = [
        (*key, percentile)
        for key in monthly_values
        for percentile in (5, 25, 50, 75, 95)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected_keys)
    for metric, month, percentile, count, estimate in rows:
        values = monthly_values[metric, month]
        assert count == len(values) and values.min() <= estimate <= values.max()
        assert (values < estimate).sum() <= count * (percentile + 1) / 100 + 1
        assert (values <= estimate).sum() >= count * (percentile - 1) / 100 - 1
