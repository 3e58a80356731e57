"""Test deterministic models against brute-force reference implementations on small tables."""

from __future__ import annotations

import random
from datetime import timedelta
from fractions import Fraction
from statistics import mean, pvariance

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    daily_values,
    day,
    collect_tuples,
    utc,
    write_tables,
)
from vitalframe.models.activity_index import compute_adjusted_daily_steps
from vitalframe.models.anomalies import unusual_days
from vitalframe.models.change_points import step_change_points
from vitalframe.models.heart_rate import clipped_hr_baseline
from vitalframe.models.peers import similar_users
from vitalframe.operators import neighbours
from vitalframe.operators.daily import SIGNAL_COLUMNS, build_daily_signals
from vitalframe.operators.neighbours import find_nearest_neighbours
from vitalframe.schemas import STEPS
from vitalframe.session import create_local_dataframe
from vitalframe.sources.tables import read_feeds


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def make_series_rows(series: dict[str, list[int]]) -> list[tuple]:
    return [
        (user, day("2024-01-01") + timedelta(days=offset), value, utc("2025-01-01"))
        for user, values in series.items()
        for offset, value in enumerate(values)
    ]


def brute_force_clipping(data_dir: str) -> list[tuple]:
    expected = []
    for user, days in daily_values(data_dir, "resting_hr", positive=False).items():
        history = [[Fraction(value) for value in days.values()]]
        while len(history) < 2 or history[-1] != history[-2]:
            centre, variance = mean(history[-1]), pvariance(history[-1])
            history.append(
                [v for v in history[-1] if 4 * (v - centre) ** 2 <= 25 * variance]
            )
        inliers = history[-1]
        summary = (
            len(inliers),
            len(history) - 2,
            float(mean(inliers)),
            int(min(inliers)),
            int(max(inliers)),
        )
        if len(days) >= 14:
            expected.append((user, len(days), *summary))
    return expected


def brute_force_change_points(data_dir: str) -> list[tuple]:
    def compute_sse(values: list[int]) -> Fraction:
        return sum(v * v for v in values) - Fraction(sum(values) ** 2, len(values))

    def find_splits(user: str, dates: list, values: list[int], depth: int):
        candidates = range(14, len(values) - 13)
        split_idx = min(
            candidates,
            key=lambda n: compute_sse(values[:n]) + compute_sse(values[n:]),
            default=None,
        )
        if split_idx is None:
            return
        mean_before, mean_after = (
            mean(map(Fraction, segment))
            for segment in (values[:split_idx], values[split_idx:])
        )
        if abs(mean_before - mean_after) >= 1_500:
            yield user, dates[split_idx], depth, float(mean_before), float(mean_after)
            yield from find_splits(
                user, dates[:split_idx], values[:split_idx], depth + 1
            )
            yield from find_splits(
                user, dates[split_idx:], values[split_idx:], depth + 1
            )

    series = daily_values(data_dir, "steps").items()
    return [
        split
        for user, days in series
        for split in find_splits(user, list(days), list(days.values()), 1)
    ]


def brute_force_nearest_neighbours(
    points: dict[str, list[float]], k: int
) -> list[tuple]:
    point_ids = list(points)
    positions = np.array(list(points.values()))
    expected = []
    for point_id, position in points.items():
        distances = np.sqrt(((positions - position) ** 2).sum(axis=1)).tolist()
        nearest = sorted(
            pair
            for pair in zip(distances, point_ids, strict=True)
            if pair[1] != point_id
        )
        expected += [
            (point_id, rank, peer, distance)
            for rank, (distance, peer) in enumerate(nearest[:k], 1)
        ]
    return expected


def test_clipped_baselines_match_brute_force(spark, data_dir):
    assert_same_rows(
        clipped_hr_baseline(spark, data_dir), brute_force_clipping(data_dir)
    )


def test_clipping_is_exact_at_threshold_and_for_extreme_values(spark, tmp_path):
    series = {
        "exactly 2.5 deviations": [60] * 25 + [89] * 4,
        "constant": [60] * 14,
        "too few": [60] * 13,
        "one at a time": [60] * 14 + [10**power for power in range(2, 10)] + [-(2**31)],
    }
    data_dir = write_tables(tmp_path, {"heart_daily": make_series_rows(series)})
    assert_same_rows(
        clipped_hr_baseline(spark, data_dir), brute_force_clipping(data_dir)
    )


def test_change_points_match_brute_force(spark, data_dir):
    assert_same_rows(
        step_change_points(spark, data_dir), brute_force_change_points(data_dir)
    )


def test_change_points_are_exact_for_ties_thresholds_and_extreme_values(
    spark, tmp_path
):
    series = {
        "tie": [1_000] * 14 + [9_000] * 14 + [1_000] * 14,
        "just enough": [1_000] * 14 + [2_500] * 14,
        "not enough": [1_000] * 14 + [2_500] * 13 + [2_499],
        "too short": [1_000] * 14 + [9_000] * 13,
        "huge": [2**62] * 20 + [2**62 + 1_500] * 20,
    }
    data_dir = write_tables(tmp_path, {"steps_daily": make_series_rows(series)})
    expected = brute_force_change_points(data_dir)
    assert {row[0] for row in expected} == {"tie", "just enough", "huge"}
    assert_same_rows(step_change_points(spark, data_dir), expected)


def test_anomaly_scores_match_squared_mahalanobis_distance(spark, data_dir):
    signals = [daily_values(data_dir, name) for name in SIGNAL_COLUMNS]
    expected = []
    for user in signals[0]:
        dates = [
            d for d in signals[0][user] if all(d in s.get(user, {}) for s in signals)
        ]
        values = np.array(
            [[signal[user][date] for signal in signals] for date in dates]
        )
        if len(dates) >= 30 and values.std(axis=0).all():
            z = (values - values.mean(axis=0)) / values.std(axis=0)
            scores = (
                z @ np.linalg.inv(np.corrcoef(values.T) + 0.01 * np.eye(3)) * z
            ).sum(axis=1)
            rows = zip(dates, values.tolist(), scores.tolist(), strict=True)
            expected += [(user, date, *row, score) for date, row, score in rows]
    assert expected
    assert_same_rows(unusual_days(spark, data_dir), expected)


def test_activity_index_matches_least_squares_fit(spark, awkward_dir):
    series = daily_values(awkward_dir, "steps")
    dates = sorted({date for days in series.values() for date in days})
    one_hot = dict(
        zip([*dates, *series], np.eye(len(dates) + len(series)), strict=True)
    )
    design_matrix = [
        one_hot[date] + one_hot[user] for user, days in series.items() for date in days
    ]
    design_matrix += [one_hot[user] * 10**0.5 for user in series]
    steps = [value for days in series.values() for value in days.values()] + [0] * len(
        series
    )
    date_effects = np.linalg.lstsq(np.array(design_matrix), np.array(steps, float))[0][
        : len(dates)
    ].tolist()
    observed = [
        [days[date] for days in series.values() if date in days] for date in dates
    ]
    expected = [
        (d, len(v), float(mean(v)), x)
        for d, v, x in zip(dates, observed, date_effects, strict=True)
    ]

    daily_steps_df = build_daily_signals(
        read_feeds(spark, awkward_dir, [STEPS]), positive=True
    )
    assert_same_rows(compute_adjusted_daily_steps(daily_steps_df), expected)


def test_similar_users_match_brute_force(spark, data_dir):
    profiles = {}
    for user, days in daily_values(data_dir, "steps").items():
        steps_by_weekday = [
            [v for date, v in days.items() if date.weekday() == n] for n in range(7)
        ]
        if all(steps_by_weekday):
            profiles[user] = [float(mean(values)) for values in steps_by_weekday]
    assert_same_rows(
        similar_users(spark, data_dir), brute_force_nearest_neighbours(profiles, 5)
    )


@pytest.mark.parametrize(
    ("size", "shared_depth"), [(1, 16), (3, 16), (900, 16), (900, 1)]
)
def test_neighbours_are_exact_with_ties_duplicates_and_outliers(
    spark, monkeypatch, size, shared_depth
):
    original_distances = neighbours._distances

    def distances_with_size_check(points, others):
        assert len(others) < 100
        return original_distances(points, others)

    monkeypatch.setattr(neighbours, "SHARED_DEPTH", shared_depth)
    monkeypatch.setattr(neighbours, "_distances", distances_with_size_check)
    rng = random.Random(size)
    point_generators = [
        lambda: [5.0, 5.0, 5.0],
        lambda: [float(rng.randrange(6)) for _ in range(3)],
        lambda: [rng.paretovariate(0.5) for _ in range(3)],
    ]
    points = {f"p{i}": point_generators[i % 3]() for i in range(size)}
    rows = [
        {"id": point_id, "position": position} for point_id, position in points.items()
    ]
    points_df = create_local_dataframe(spark, rows, "id string, position array<double>")
    actual = collect_tuples(find_nearest_neighbours(points_df, 5, points_per_cell=12))
    assert_same_rows(actual, brute_force_nearest_neighbours(points, 5))
