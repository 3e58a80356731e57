"""Test trained models for holdout accuracy, data leakage and completeness on edge-case data."""

from __future__ import annotations

import random
from datetime import timedelta
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, daily_values, run_sql, collect_tuples
from vitalframe.defaults import TRAINING_CUTOFF as CUTOFF
from vitalframe.models.dropout import dropout_risk, score_dropout
from vitalframe.models.forecast import (
    forecast_steps,
    steps_forecast,
    steps_forecast_errors,
)
from vitalframe.models.heart_rate import expected_resting_hr, predict_heart_rates
from vitalframe.models.segments import assign_segments, lifestyle_segments
from vitalframe.models.sleep_stages import estimate_stages, impute_sleep_stages
from vitalframe.operators.daily import SIGNAL_COLUMNS, build_daily_signals
from vitalframe.schemas import DAILY_FEEDS, SLEEP, STEPS
from vitalframe.session import create_local_dataframe
from vitalframe.sources.tables import read_feeds, read_table

NIGHTS_SQL = """
    SELECT user_id, date, minutes_asleep, [minutes_deep, minutes_light, minutes_rem] AS stages,
           coalesce(list_min(stages) >= 0
                    AND minutes_deep::BIGINT + minutes_light + minutes_rem = minutes_asleep, false)
    FROM sleep_daily
    WHERE minutes_asleep > 0
    QUALIFY row_number() OVER (
        PARTITION BY user_id, date
        ORDER BY minutes_asleep DESC, minutes_deep DESC NULLS LAST,
                 minutes_light DESC NULLS LAST, minutes_rem DESC NULLS LAST
    ) = 1
"""


def between(values_by_date: dict, date, start: int, end: int) -> list[int]:
    """Return the values from ``start`` to ``end`` days after ``date``, inclusive."""
    return [
        values_by_date[d]
        for n in range(start, end + 1)
        if (d := date + timedelta(days=n)) in values_by_date
    ]


def error(pairs) -> float:
    return mean(abs(predicted - actual) for predicted, actual in pairs)


def read_daily_signals(spark, data_dir, feeds=DAILY_FEEDS):
    return build_daily_signals(read_feeds(spark, data_dir, feeds), positive=True)


def test_expected_heart_rate_beats_baseline(spark, medium_dir):
    rows = collect_tuples(expected_resting_hr(spark, medium_dir))
    assert len(rows) >= 500
    assert error((r[4], r[2]) for r in rows) <= 0.9 * error((r[3], r[2]) for r in rows)


def test_expected_heart_rate_covers_every_day_with_a_baseline(spark, awkward_dir):
    expected = [
        (user, date, value, float(mean(recent)))
        for user, days in daily_values(awkward_dir, "resting_hr").items()
        for date, value in days.items()
        if date > CUTOFF and len(recent := between(days, date, -28, -1)) >= 7
    ]
    rows = collect_tuples(expected_resting_hr(spark, awkward_dir))
    assert_same_rows([row[:4] for row in rows], expected)
    assert np.isfinite([row[4] for row in rows]).all()


def test_expected_heart_rate_has_no_target_or_future_leakage(spark, small_dir):
    signals_df = read_daily_signals(spark, small_dir)
    date_col = F.col("date")
    target_date = F.lit(CUTOFF + timedelta(days=5))
    perturbed_df = signals_df.filter(date_col <= target_date).withColumn(
        "resting_hr",
        F.col("resting_hr") + F.when(date_col == target_date, 30).otherwise(0),
    )
    expected, actual = (
        collect_tuples(
            predict_heart_rates(df, CUTOFF)
            .filter(date_col == target_date)
            .drop("resting_hr")
        )
        for df in (signals_df, perturbed_df)
    )
    assert expected
    assert_same_rows(actual, expected)


def test_steps_forecast_beats_baseline_and_reports_both_errors(spark, medium_dir):
    rows = [
        row
        for row in collect_tuples(steps_forecast(spark, medium_dir))
        if row[3] is not None
    ]
    assert len(rows) >= 500
    assert error((r[4], r[3]) for r in rows) <= 0.97 * error((r[2], r[3]) for r in rows)
    rows_by_date = [
        [r for r in rows if r[1] == CUTOFF + timedelta(days=n)] for n in range(1, 15)
    ]
    expected = [
        (
            day_rows[0][1],
            len(day_rows),
            error((r[4], r[3]) for r in day_rows),
            error((r[2], r[3]) for r in day_rows),
        )
        for day_rows in rows_by_date
    ]
    assert_same_rows(steps_forecast_errors(spark, medium_dir), expected)


def test_steps_forecast_is_complete_and_ignores_rows_after_cutoff(spark, awkward_dir):
    expected = [
        (user, date, float(mean(recent)), days.get(date))
        for user, days in daily_values(awkward_dir, "steps").items()
        if len(recent := between(days, CUTOFF, -27, 0)) >= 14
        for date in (CUTOFF + timedelta(days=n) for n in range(1, 15))
    ]
    rows = collect_tuples(steps_forecast(spark, awkward_dir))
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row[4] < np.inf for row in rows)
    train_df = read_daily_signals(spark, awkward_dir, [STEPS]).filter(
        F.col("date") <= F.lit(CUTOFF)
    )
    forecast_df = forecast_steps(train_df, CUTOFF).drop("actual_steps")
    assert_same_rows(forecast_df, [(*row[:3], row[4]) for row in rows])


def test_dropout_risk_ranks_churned_users_above_retained_users(spark, large_dir):
    rows = collect_tuples(dropout_risk(spark, large_dir))
    churned, retained = (
        np.array([r[4] for r in rows if r[3] is outcome]) for outcome in (True, False)
    )
    assert min(len(churned), len(retained)) >= 20
    assert (np.sign(churned[:, None] - retained).mean() + 1) / 2 >= 0.8


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_dropout_risk_is_complete_and_ignores_rows_after_cutoff(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = [
        (
            user,
            len(recent),
            (CUTOFF - max(date for date in days if date <= CUTOFF)).days,
            not between(days, CUTOFF, 1, 28),
        )
        for user, days in daily_values(data_dir, "steps").items()
        if (recent := between(days, CUTOFF, -27, 0))
    ]
    rows = collect_tuples(dropout_risk(spark, data_dir))
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row[4] <= 1 for row in rows)
    train_df = read_daily_signals(spark, data_dir, [STEPS]).filter(
        F.col("date") <= F.lit(CUTOFF)
    )
    risk_by_user = dict(
        collect_tuples(score_dropout(train_df, CUTOFF).select("user_id", "risk"))
    )
    assert risk_by_user == pytest.approx({row[0]: row[4] for row in rows})


def test_stage_estimates_beat_global_proportion_baseline(spark, medium_dir):
    stages_by_night = {
        n[:2]: n[3] for n in collect_tuples(run_sql(medium_dir, NIGHTS_SQL)) if n[4]
    }
    totals = np.sum(
        [stages for (_, date), stages in stages_by_night.items() if date <= CUTOFF],
        axis=0,
    )
    held_out = [
        row for row in collect_tuples(impute_sleep_stages(spark, medium_dir)) if row[3]
    ]
    assert len(held_out) >= 500
    ground_truth = np.array([stages_by_night[row[:2]] for row in held_out])
    baseline = np.outer([row[2] for row in held_out], totals / totals.sum())
    estimates = np.array([row[4:] for row in held_out])
    assert (
        np.abs(estimates - ground_truth).mean()
        <= 0.9 * np.abs(baseline - ground_truth).mean()
    )


def test_stage_estimates_sum_to_total_and_ignore_held_out_stages(spark, awkward_dir):
    nights = collect_tuples(run_sql(awkward_dir, NIGHTS_SQL))
    rows = collect_tuples(impute_sleep_stages(spark, awkward_dir))
    expected = [(*n[:3], n[4]) for n in nights if not n[4] or n[1] > CUTOFF]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(
        min(row[4:]) >= 0 and sum(row[4:]) == pytest.approx(row[2]) for row in rows
    )
    masked_df = read_table(spark, awkward_dir, SLEEP.stored).withColumn(
        "minutes_rem", F.when(F.col("date") <= F.lit(CUTOFF), F.col("minutes_rem"))
    )
    estimates_df = estimate_stages(masked_df, CUTOFF).drop("held_out")
    assert_same_rows(estimates_df, [(*row[:3], *row[4:]) for row in rows])


def assert_good_segments(rows: list[tuple]) -> None:
    means = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    points = means / np.where(means.std(axis=0) > 0, means.std(axis=0), np.inf)

    def squared_distances(clusters: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    quartiles = means[:, 0].argsort().argsort() * 4 // len(rows)
    row_indices = np.arange(len(rows))
    assert set(labels) == {0, 1, 2, 3}
    assert (squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.95
    model_sse, baseline_sse = (
        squared_distances(clusters)[row_indices, clusters].sum()
        for clusters in (labels, quartiles)
    )
    assert model_sse <= baseline_sse


def test_segment_clustering_converges(spark, medium_dir):
    assert_good_segments(collect_tuples(lifestyle_segments(spark, medium_dir)))


def test_all_segments_are_used_when_steps_have_zero_variance(spark):
    rng = random.Random(4)
    feature_cols = [f"mean_{name}" for name in SIGNAL_COLUMNS]
    rows = [
        {
            "user_id": str(n),
            **dict(zip(feature_cols, (8e3, rng.gauss(65, 8), 420.0), strict=True)),
        }
        for n in range(60)
    ]
    schema = ", ".join(["user_id string", *(f"{name} double" for name in feature_cols)])
    assert_good_segments(
        collect_tuples(assign_segments(create_local_dataframe(spark, rows, schema)))
    )


def test_segments_cover_every_user_with_enough_days(spark, awkward_dir):
    signals = [daily_values(awkward_dir, name) for name in SIGNAL_COLUMNS]
    expected = [
        (user, *(float(mean(signal[user].values())) for signal in signals))
        for user in signals[0]
        if all(len(signal.get(user, {})) >= 14 for signal in signals)
    ]
    assert_same_rows(lifestyle_segments(spark, awkward_dir).drop("segment"), expected)
