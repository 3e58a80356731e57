"""One example per report, small enough to verify by hand. All data is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_same_rows, day, make_response_row, utc, write_tables
from vitalframe.catalog import all_queries
from vitalframe.monitoring.schema_drift import outline

TIMESTAMP = utc("2024-06-01")
JANUARY = day("2024-01-01")
FEBRUARY = day("2024-02-01")


def on(day_number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return JANUARY + timedelta(day_number - 1)


def at(day_number: int, minutes: int = 0) -> datetime:
    """Return UTC midnight of the given day (afternoon in Auckland), offset by ``minutes``."""
    return utc("2024-01-01") + timedelta(day_number - 1, minutes=minutes)


def make_daily_rows(
    values: dict, user: str = "ann", stamp: datetime = TIMESTAMP
) -> list[tuple]:
    return [
        (user, on(day_number), value, stamp) for day_number, value in values.items()
    ]


def nights(minutes_by_day: dict, stages: tuple = (None,) * 4) -> list[tuple]:
    return [
        ("ann", on(n), minutes, None, None, *stages, TIMESTAMP)
        for n, minutes in minutes_by_day.items()
    ]


def make_weigh_in_rows(
    values: dict, user: str = "ann", category: int = 1, grpid: int | None = None
) -> list:
    return [
        (user, at(n), kg, grpid or n, 0, category, TIMESTAMP)
        for n, kg in values.items()
    ]


def calls(statuses: dict, user: str = "ann") -> list[tuple]:
    """Build steps API response rows from status codes keyed by minutes since the start of day 1."""
    return [
        (n, user, "steps", None, None, at(1, n), code, None)
        for n, code in statuses.items()
    ]


ANN_USER_ROW = ("ann", None, JANUARY, None)
EXAMPLES = {
    "activity_between_weigh_ins": (
        {
            "weigh_ins": make_weigh_in_rows({1: 80.0, 3: 79.5}),
            "steps_daily": make_daily_rows({1: 10, 2: 20, 3: 99}),
        },
        [("ann", on(1), on(3), -0.5, 2, 30, None, None)],
    ),
    "approx_active_users": (
        {
            "steps_daily": make_daily_rows({1: 5, 2: 0, 8: 5}),
            "weigh_ins": make_weigh_in_rows({1: 80.0}, "bob"),
        },
        [(on(1), 2, 2, 2), (on(8), 1, 1, 2)],
    ),
    "approx_signal_quantiles": (
        {"heart_daily": make_daily_rows({1: 60, 2: 60, 3: None})},
        [("resting_hr", JANUARY, percent, 2, 60.0) for percent in (5, 25, 50, 75, 95)],
    ),
    "cohort_retention": (
        {
            "app_users": [
                (user, None, day("2024-08-20"), None) for user in ("ann", "bob")
            ],
            "steps_daily": [
                ("ann", day(d), 5, TIMESTAMP) for d in ("2024-08-19", "2024-09-01")
            ],
        },
        [(day("2024-08-01"), 0, 2, 0, 0.0), (day("2024-08-01"), 1, 2, 1, 0.5)],
    ),
    "linked_accounts": (
        {
            "weigh_ins": make_weigh_in_rows({1: 1.0})
            + make_weigh_in_rows({1: 2.0, 2: 2.0}, "bob")
            + make_weigh_in_rows({2: 3.0}, "cy")
            + make_weigh_in_rows({3: 4.0}, "di", grpid=1)
        },
        [
            ("ann", "ann", 3, 1),
            ("bob", "ann", 3, 2),
            ("cy", "ann", 3, 1),
            ("di", "di", 1, 0),
        ],
    ),
    "peer_percentiles": (
        {
            "steps_daily": make_daily_rows({n: n for n in range(1, 8)})
            + make_daily_rows(dict.fromkeys(range(1, 8), 9), "bob")
            + make_daily_rows(dict.fromkeys(range(1, 7), 1), "cy")
        },
        [
            ("ann", JANUARY, "steps", 4.0, 2, 0.0),
            ("bob", JANUARY, "steps", 9.0, 2, 50.0),
        ],
    ),
    "population_rollup": (
        {
            "app_users": [ANN_USER_ROW],
            "steps_daily": make_daily_rows({1: 10, 2: 20})
            + make_daily_rows({1: 60}, "bob"),
        },
        [
            (cohort, month, *metrics, None, None)
            for cohort, *metrics in [("2024-01", 1, 2, 15.0), ("unknown", 1, 1, 60.0)]
            + [("all", 2, 3, 30.0)]
            for month in ("2024-01", "all")
        ],
    ),
    "resting_hr_alerts": (
        {
            "heart_daily": make_daily_rows(
                dict.fromkeys(range(1, 15), 60) | {15: 67, 16: 67}
            )
        },
        [("ann", on(15), 67, 60.0, 14, None, None)],
    ),
    "rolling_averages": (
        {"steps_daily": make_daily_rows({1: 30, 7: 0, 8: 60})},
        [
            ("ann", "steps", on(1), 30, 1, 30.0, 1, 30.0),
            ("ann", "steps", on(7), 0, 2, 15.0, 2, 15.0),
            ("ann", "steps", on(8), 60, 2, 30.0, 3, 30.0),
        ],
    ),
    "signal_correlations": (
        {
            "steps_daily": make_daily_rows({n: 1 + n % 2 for n in range(1, 15)}),
            "heart_daily": make_daily_rows({n: 60 + n % 2 for n in range(1, 16)}),
        },
        [
            ("ann", "steps", "resting_hr", 0, 14, 1.0),
            ("ann", "steps", "resting_hr", 1, 14, -1.0),
        ],
    ),
    "sleep_debt": (
        {"sleep_daily": nights({1: 500, 2: 400, 3: 0, 4: 410, 5: 460})},
        [
            ("ann", on(1), 500, 0, 0),
            ("ann", on(2), 400, 20, 1),
            ("ann", on(4), 410, 30, 2),
            ("ann", on(5), 460, 0, 0),
        ],
    ),
    "sleep_stage_mix": (
        {"sleep_daily": nights({1: 60}, (10, 20, 30, 40)) + nights({2: 400, 32: 400})},
        [
            ("ann", JANUARY, 2, 1, 0.1, 0.2, 0.3, 0.4),
            ("ann", FEBRUARY, 1, 0, *[None] * 4),
        ],
    ),
    "smoothed_weight": (
        {"weigh_ins": make_weigh_in_rows({1: 100.0, 3: 90.0})},
        [("ann", on(1), 100.0, 100.0), ("ann", on(3), 90.0, 98.1)],
    ),
    "step_goal_streaks": (
        {
            "steps_daily": make_daily_rows(
                dict.fromkeys([1, 2, 3, 5, 6, 7, 9, 10], 10_000) | {8: 9_999}
            )
        },
        [
            ("ann", on(1), on(3), 3, 30_000, True),
            ("ann", on(5), on(7), 3, 30_000, False),
        ],
    ),
    "step_leaderboard": (
        {
            "steps_daily": make_daily_rows({1: 4, 7: 6, 8: 1}, "bob")
            + make_daily_rows({2: 10})
        },
        [(on(1), 1, "ann", 10, 1), (on(1), 2, "bob", 10, 2), (on(8), 1, "bob", 1, 1)],
    ),
    "weekday_profile": (
        {"steps_daily": make_daily_rows({1: 0, 8: 10, 15: 50, 7: 3})},
        [
            ("ann", "steps", 1, 3, 5.0, 10.0, 30.0),
            ("ann", "steps", 7, 1, 3.0, 3.0, 3.0),
        ],
    ),
    "weekly_summary": (
        {
            "steps_daily": make_daily_rows({1: 1, 7: 2, 8: 4, 22: 8}),
            "weigh_ins": make_weigh_in_rows({1: 70.0, 2: 71.0}),
        },
        [
            ("ann", on(1), 2, 3, None, None, None, 2, 70.5),
            ("ann", on(8), 1, 4, 3, None, None, 0, None),
            ("ann", on(22), 1, 8, None, None, None, 0, None),
        ],
    ),
    "weight_carried_forward": (
        {
            "steps_daily": make_daily_rows({1: 5, 4: None}),
            "weigh_ins": make_weigh_in_rows({2: 70.0, 5: 99.0}),
        },
        [("ann", on(1), 5, None, None, None), ("ann", on(4), None, 70.0, on(2), 2)],
    ),
    "weight_goal_progress": (
        {
            "weigh_ins": make_weigh_in_rows({1: 80, 3: 76, 4: 75})
            + make_weigh_in_rows({2: 75, 5: 78}, category=2)
        },
        [
            ("ann", at(2), 75.0, 80.0, at(5), at(4)),
            ("ann", at(5), 78.0, 75.0, None, None),
        ],
    ),
    "weight_interpolated": (
        {"weigh_ins": make_weigh_in_rows({1: 70.0, 3: 71.0, 34: 90.0})},
        [
            ("ann", on(n), kg, n == 2)
            for n, kg in {1: 70.0, 2: 70.5, 3: 71.0, 34: 90.0}.items()
        ],
    ),
    "weight_trend": (
        {
            "weigh_ins": make_weigh_in_rows(
                {1: 80.0, 2: 79.5, 3: 170.0, 4: 78.5, 5: 78.0}
            )
        },
        [("ann", JANUARY, 5, -3.5)],
    ),
    "approx_heavy_pollers": (
        {
            "api_responses": calls(dict.fromkeys(range(199), 200))
            + calls({500: 200}, "bob")
        },
        [(on(1), "ann", 199, 200)],
    ),
    "duplicate_key_audit": (
        {
            "steps_daily": make_daily_rows({1: 5, 2: 5, 3: 5})
            + make_daily_rows({1: 5, 2: None}, stamp=at(9))
        },
        [
            ("steps", "ann", at(1), 2, 1, TIMESTAMP),
            ("steps", "ann", at(2), 2, 2, TIMESTAMP),
        ],
    ),
    "feed_freshness": (
        {
            "app_users": [ANN_USER_ROW],
            "steps_daily": [("ann", day("2024-10-12"), None, TIMESTAMP)],
            "api_responses": calls({1: 200, 2: None}),
        },
        [("ann", "steps", day("2024-10-12"), 3, at(1, 2), at(1, 1))]
        + [("ann", feed, *[None] * 4) for feed in ("heart", "sleep", "weight")],
    ),
    "feed_gaps": (
        {"heart_daily": make_daily_rows({1: 60, 2: None, 250: 60, 252: 60})},
        [
            ("ann", "heart", on(3), on(249), 247, True),
            ("ann", "heart", on(251), on(251), 1, False),
        ],
    ),
    "feed_overlap": (
        {
            "steps_daily": make_daily_rows({1: 0, 2: 0, 3: None}),
            "weigh_ins": make_weigh_in_rows({1: None}),
        },
        [
            (JANUARY, True, False, False, True, 1, 1),
            (JANUARY, True, False, False, False, 2, 1),
        ],
    ),
    "payload_schema_drift": (
        {
            "api_responses": [
                make_response_row(1, "steps", {"a": [1, "1", {"B": None}, 2]})
            ]
            * 2
        },
        [
            (
                "steps",
                path,
                json_type,
                1 + (json_type == "number"),
                1,
                utc("2024-10-01"),
                utc("2024-10-01"),
            )
            for path, json_type in [("a", "array"), ("a[].B", "null")]
            + [("a[]", json_type) for json_type in ("number", "string", "object")]
        ],
    ),
    "pull_failure_streaks": (
        {"api_responses": calls({1: 401, 2: None, 3: 204, 4: 500})},
        [("ann", "steps", at(1, 1), at(1, 2), 2, 1, at(1, 3))],
    ),
    "request_rate_peaks": (
        {"api_responses": calls({0: 200, 30: 200, 60: 429, 89: 200, 200: 200})},
        [("ann", "tracker", 5, 1, 3, at(1, 89))],
    ),
    "revision_lag_profile": (
        {
            "incoming_steps": [
                ("ann", on(1), v, at(n)) for n, v in {1: 5, 2: 8, 3: 8, 5: 9}.items()
            ]
        },
        [("steps", 1, 1, 1, 0.5), ("steps", 2, 1, 0, 0.5), ("steps", 4, 1, 1, 1.0)],
    ),
    "steps_revision_history": (
        {
            "steps_daily": make_daily_rows({1: 5}, stamp=at(1)),
            "incoming_steps": [
                ("ann", on(1), v, at(n)) for n, v in {2: 5, 3: 8, 4: 5}.items()
            ],
        },
        [
            ("ann", on(1), 1, 5, at(1), at(3), 2),
            ("ann", on(1), 2, 8, at(3), at(4), 1),
            ("ann", on(1), 3, 5, at(4), None, 1),
        ],
    ),
    "stored_value_audit": (
        {
            "heart_daily": make_daily_rows({1: 24, 2: 25, 3: None}),
            "sleep_daily": nights({2: 7}, (1, 2, 3, 0)),
        },
        [
            ("ann", "heart_range", 2, on(1), on(3)),
            ("ann", "stage_sum", 1, on(2), on(2)),
        ],
    ),
    "vanished_weigh_ins": (
        {
            "weigh_ins": make_weigh_in_rows({1: 1, 2: 2, 3: 3}),
            "incoming_weight": make_weigh_in_rows({2: 2, 4: 4}),
        },
        [("ann", at(3), 1, 3.0, TIMESTAMP)],
    ),
    "moved_weigh_ins": (
        {
            "weigh_ins": make_weigh_in_rows({1: 70.0, 2: 71.0}),
            "incoming_weight": make_weigh_in_rows({5: 70.0}, grpid=1),
        },
        [("ann", 1, at(1), 70.0, at(5), TIMESTAMP)],
    ),
    "weigh_in_outliers": (
        {
            "weigh_ins": make_weigh_in_rows(
                {1: 8.0, 2: 60.0, 3: 80.0, 4: 90.0, 5: 100.0, 6: 176.0, 32: 1.0}
            )
        },
        [("ann", at(1), 1, 8.0, 80.0, "low"), ("ann", at(6), 6, 176.0, 80.0, "high")],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(spark, tmp_path, name):
    tables, expected = EXAMPLES[name]
    assert_same_rows(
        all_queries()[name](spark, write_tables(tmp_path, tables)), expected
    )


def test_outline_handles_deeply_nested_json():
    depth = 12_000
    entries = json.loads(outline('{"a":' + "[" * depth + "1" + "]" * depth + "}"))
    assert len(entries) == depth + 1 and entries[-1] == [
        "a" + "[]" * depth,
        "number",
        1,
    ]
    assert outline('{"a":' + "[" * depth) is None
