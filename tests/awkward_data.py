"""Small edge-case tables with many ties, nulls, duplicates, extreme values and boundary timestamps.

All data, including the malformed JSON, is synthetic and generated from a fixed seed.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from tests.support import day, utc

NAN = float("nan")
INFINITY = float("inf")
MAX_INT = 2**31 - 1

# User IDs are case- and whitespace-sensitive. The last two sort differently in UTF-8 and UTF-16.
USERS = ["kiosk", "ann", "Ann", "ann ", "", "a/b%s", "unlisted", "～", "\U0001f642"]

_ZONES = [
    "America/Los_Angeles",
    "pacific/auckland",
    None,
    "+05:00",
    "Asia/Kolkata",
    "EST",
    "PST",
]
_LOOSELY_TYPED_NUMBERS = [
    0,
    -3.9,
    12.7,
    "12.7",
    " 42 ",
    "+5",
    "",
    "n/a",
    True,
    False,
    None,
    [1],
    {"n": 1},
]
_LOOSELY_TYPED_NUMBERS += [2**31, 2**63, "-0", "1_000", "٣", 6e1]
_EMPTY_DATES = [None, "", 0, 0.0]
_INVALID_DATES = [
    "2024",
    "2024-02-30",
    "2024-9-8",
    "0",
    " 2024-09-08",
    "2024-09-08\n",
    20240908,
]
_MALFORMED_BODIES = [
    None,
    "",
    " ",
    "[]",
    "null",
    "[{}]",
    "<html></html>",
    '{"a":',
    "{} x",
    "{}{}",
]
_MALFORMED_BODIES += ["{'a':1}", "{}", '{"status":0}', '{"status":"0","body":{}}']
_MALFORMED_BODIES += [
    '{"status":0,"body":[]}',
    '{"status":0,"body":{"measuregrps":[3]}}',
]
_MALFORMED_BODIES += [
    '{"activities-steps":{},"activities-heart":[""],"summary":[1],"":{"a.b":[[]]}}'
]
_WEIGHTS = [70.0, 70.0, 70.5, 71.25, 69.0, 68.0, 87.5, 52.5, 155.0, 7.0, 0.0, -1.0]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {
        "app_users": _make_user_rows(),
        "api_responses": _responses(rng),
        "weigh_ins": [
            (*_random_weigh_in(rng, nulls=True), _random_row_timestamp(rng))
            for _ in range(900)
        ],
        "incoming_weight": [
            (*_random_weigh_in(rng, nulls=False), _random_fetch_time(rng))
            for _ in range(600)
        ],
        "legacy_sleep": _make_legacy_sleep_rows(),
    }
    for feed, make_values in (
        ("steps", _random_steps_values),
        ("heart", _random_heart_rate_values),
        ("sleep", _random_sleep_values),
    ):
        tables[f"{feed}_daily"] = [
            (
                _random_skewed_user(rng),
                _random_date(rng, "2024-07-10", 80),
                *make_values(rng),
                _random_row_timestamp(rng),
            )
            for _ in range(1_500)
        ]
        batch_rows = [
            (
                _random_skewed_user(rng),
                _random_date(rng, "2024-09-24", 10),
                *make_values(rng),
                _random_fetch_time(rng),
            )
            for _ in range(700)
        ]
        tables[f"incoming_{feed}"] = [
            r for r in batch_rows if feed == "sleep" or r[2] is not None
        ]
    for name, rows in tables.items():
        if name != "app_users":
            rows += rng.sample(rows, len(rows) // 10)
            rng.shuffle(rows)
    return tables


def _random_skewed_user(rng: random.Random) -> str:
    """Return a random user ID, skewed so that one user has about a third of the rows."""
    return USERS[0] if rng.random() < 1 / 3 else rng.choice(USERS[1:])


def _random_date(rng: random.Random, start_date: str, num_days: int) -> date:
    return day(start_date) + timedelta(days=rng.randrange(num_days))


def _random_row_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp before the fetches, equal to a fetch time, or after them (clock skew)."""
    return utc(rng.choice(["2024-09-01T00:00", "2024-10-01T00:00", "2024-10-20T00:00"]))


def _random_fetch_time(rng: random.Random) -> datetime:
    """Return a fetch time on or near a one-hour, 72-hour or one-week boundary."""
    base_time = utc("2024-10-01T00:00") + timedelta(
        hours=rng.choice([0, 1, 72, 144, 145, 300])
    )
    return base_time + rng.choice(
        [timedelta(0), timedelta(microseconds=-1), timedelta(minutes=20)]
    )


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.15
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_steps_values(rng: random.Random) -> tuple:
    steps = rng.choice([3_000, 9_999, 10_000, rng.randrange(20_000)])
    return (_maybe_edge_case(rng, steps, [None, 0, -1, 3_000_000_000], 0.08),)


def _random_heart_rate_values(rng: random.Random) -> tuple:
    return (
        _maybe_edge_case(
            rng, rng.choice([60, 60, 61, 67, 74]), [None, 0, 255, 24, 25, 220], 0.05
        ),
    )


def _random_sleep_values(rng: random.Random) -> tuple:
    deep = rng.choice([0, 60, 80])
    light = rng.choice([200, 260, 300])
    rem = 100
    wake = 30
    metrics = (
        deep + light + rem,
        deep + light + rem + wake,
        90,
        deep,
        light,
        rem,
        wake,
    )
    return tuple(
        _maybe_edge_case(rng, value, [None, None, 0, -1, 1500, MAX_INT], 0.1)
        for value in metrics
    )


def _random_measurement_time(rng: random.Random) -> datetime:
    """Return a timestamp near Auckland midnight, covering the DST change and session boundaries."""
    midnight = utc("2024-09-22T12:00") + timedelta(
        days=rng.randrange(12), hours=-rng.randrange(2)
    )
    outliers = [
        "1970-01-01T00:10",
        "2018-03-01T11:00",
        "2024-08-23T12:00",
        "2024-04-06T11:00",
    ]
    base_time = _maybe_edge_case(rng, midnight, [utc(text) for text in outliers], 0.1)
    return base_time + timedelta(seconds=rng.choice([-1, 0, 599, 1_199, 1_200]))


def _random_weigh_in(rng: random.Random, nulls: bool) -> tuple:
    user = _random_skewed_user(rng)
    weight = _maybe_edge_case(
        rng, rng.choice(_WEIGHTS), [NAN, INFINITY, -INFINITY] + [None] * nulls
    )
    user_grpid = USERS.index(user) * 10 + rng.randrange(2)
    grpid = _maybe_edge_case(
        rng, user_grpid, [None, None, 1_000 + USERS.index(user) // 3]
    )
    category = _maybe_edge_case(rng, 1, [2, 2, None, 3])
    return (
        user,
        _random_measurement_time(rng),
        weight,
        grpid,
        rng.choice([0, 1, None]),
        category,
    )


def _make_user_rows() -> list[tuple]:
    enrollment_dates = [
        "2024-06-15",
        "2024-08-31",
        "2024-10-07",
        "2024-10-08",
        "2023-12-31",
    ]
    withdrawal_dates = [
        None,
        None,
        "2024-10-08",
        None,
        "2024-10-07",
        None,
        "2024-01-01",
    ]
    registered_users = [user for user in USERS if user != "unlisted"]
    return [
        (
            user,
            _ZONES[i % 7],
            day(enrollment_dates[i % 5]),
            withdrawal_dates[i % 7] and day(withdrawal_dates[i % 7]),
        )
        for i, user in enumerate(registered_users)
    ]


def _responses(rng: random.Random) -> list[tuple]:
    rows = []
    for response_id in range(520):
        feed = _maybe_edge_case(
            rng, rng.choice(["steps", "heart", "sleep", "weight"]), ["Steps"], 0.03
        )
        sleep_date = _maybe_edge_case(
            rng, _random_date(rng, "2024-09-26", 7), [None], 0.03
        )
        date_range = {"weight": (None, None), "sleep": (sleep_date, sleep_date)}.get(
            feed, (day("2024-09-07"), day("2024-10-07"))
        )
        status = _maybe_edge_case(rng, 200, [None, 204, 401, 401, 429, 500, 600])
        make_payload = {
            "sleep": _random_sleep_payload,
            "weight": _random_weight_payload,
        }.get(feed, _random_series_payload)
        body = _maybe_edge_case(
            rng, json.dumps(make_payload(rng, feed)), _MALFORMED_BODIES
        )
        rows.append(
            (
                response_id,
                _random_skewed_user(rng),
                feed,
                *date_range,
                _random_fetch_time(rng),
                status,
                body,
            )
        )
    refetched = rng.sample(rows, 80)
    return rows + [
        (1_000 + r[0], *r[1:5], r[5] + timedelta(seconds=1), *r[6:]) for r in refetched
    ]


def _random_series_payload(rng: random.Random, feed: str) -> dict:
    def make_entry() -> dict | None:
        entry_date = _maybe_edge_case(
            rng, str(_random_date(rng, "2024-09-24", 10)), _EMPTY_DATES
        )
        value = _maybe_edge_case(
            rng, str(rng.randrange(99)), _LOOSELY_TYPED_NUMBERS, 0.5
        )
        if feed == "heart":
            value = _maybe_edge_case(
                rng, {"restingHeartRate": value}, [None, 5, {}, "text"]
            )
        entry = {
            "dateTime": _maybe_edge_case(rng, entry_date, _INVALID_DATES, 0.03),
            "value": value,
        }
        return _maybe_edge_case(
            rng, entry, [None, {"DateTime": entry_date, "Value": value}], 0.05
        )

    return {f"activities-{feed}": [make_entry() for _ in range(rng.randrange(7))]}


def _random_sleep_payload(rng: random.Random, feed: str) -> dict:
    def make_fields(*names: str) -> dict:
        included_names = [name for name in names if rng.random() < 0.7]
        return {
            name: _maybe_edge_case(rng, rng.randrange(500), _LOOSELY_TYPED_NUMBERS, 0.5)
            for name in included_names
        }

    stages = _maybe_edge_case(
        rng, make_fields("deep", "light", "rem", "wake"), [None, [], "pending"]
    )
    totals = make_fields("totalMinutesAsleep", "totalTimeInBed", "efficiency")
    return {
        feed: [],
        "summary": _maybe_edge_case(
            rng, {**totals, "stages": stages}, [None, "pending"]
        ),
    }


def _random_weight_payload(rng: random.Random, feed: str) -> dict:
    def make_measure() -> dict | None:
        measure = {
            "type": _maybe_edge_case(rng, 1, [1.0, "1", 6, None, 1.5], 0.4),
            "value": _maybe_edge_case(
                rng, rng.randrange(50_000, 99_999), [0, "705", "70.5", 70.5, None]
            ),
            "unit": _maybe_edge_case(rng, -3, [-5, "-1", 0]),
        }
        unscaled = {"type": 1, "value": 70}
        malformed = [
            measure | {"unit": None},
            measure | {"value": "err"},
            measure | {"unit": 400},
        ]
        return _maybe_edge_case(
            rng, _maybe_edge_case(rng, measure, [None, unscaled]), malformed, 0.02
        )

    def make_group() -> dict | None:
        epoch_seconds = int(_random_measurement_time(rng).timestamp())
        measured_at = _maybe_edge_case(
            rng,
            epoch_seconds,
            [*_EMPTY_DATES, "0", str(epoch_seconds), epoch_seconds + 0.9],
            0.3,
        )
        group = {
            "grpid": rng.choice([1, 2, None]),
            "category": 1,
            "date": _maybe_edge_case(rng, measured_at, ["today", 10**18], 0.02),
            "measures": _maybe_edge_case(
                rng, [make_measure() for _ in range(rng.randrange(3))], [None]
            ),
        }
        return _maybe_edge_case(rng, group, [None], 0.05)

    groups = [make_group() for _ in range(rng.randrange(6))]
    return {
        "status": _maybe_edge_case(rng, 0, [0.0, 401, None]),
        "body": {"measuregrps": groups},
    }


def _make_legacy_sleep_rows() -> list[tuple]:
    valid = [
        "2024-07-22",
        400,
        MAX_INT,
        None,
        " 60 ",
        "+240",
        "-1",
        None,
        "2024-08-21T06:21:24Z",
    ]
    padded = [" 2024-02-29 ", *valid[1:8], " 2024-08-21T06:21:24+13:00 "]
    rows = [
        (user, *values, "note")
        for user in USERS
        for values in (valid, padded, [None] * 9)
    ]
    invalid_fields = [
        (0, "2024-04-31"),
        (0, "2024-7-22"),
        (1, MAX_INT + 1),
        (4, ""),
        (5, "1.0"),
    ]
    invalid_fields += [
        (6, "\t5"),
        (7, "99999999999"),
        (8, "2024-08-21T06:21:24"),
        (8, "unknown"),
    ]
    invalid_fields += [(8, "2024-08-21T24:00:00Z"), (8, "2024-08-21 06:21:24Z")]
    for i, (column_index, value) in enumerate(invalid_fields):
        invalid = [*valid[:column_index], value, *valid[column_index + 1 :]]
        rows += [(f"faulty-{i}", *values, None) for values in (valid, invalid)]
    return rows
