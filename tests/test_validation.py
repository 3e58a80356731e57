"""Tests for response validation and row extraction. All response bodies are synthetic."""

from __future__ import annotations

import json
import random

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    day,
    frame,
    get_physical_plan,
    make_response_row,
    collect_tuples,
    utc,
)
from vitalframe.operators.validation import (
    extract_accepted_batches,
    validate_responses,
    rows_column,
)
from vitalframe.schemas import HEART, RESPONSES, SLEEP, STEPS, WEIGHT
from vitalframe.sources.tables import read_table


def extract(spark, feed, rows: list[tuple]) -> list[tuple]:
    batches = extract_accepted_batches(
        validate_responses(frame(spark, RESPONSES, rows), [feed]), feed
    )
    return sorted(
        collect_tuples(batches.drop("user_id", "fetched_at")), key=lambda row: row[0]
    )


def make_weight_body(*groups: dict) -> dict:
    return {"status": 0, "body": {"measuregrps": list(groups)}}


def test_steps_keep_zero_and_skip_unparseable_items(spark):
    values = ["8000", "0", 12.7, "12.7", None, " 42 ", [1]]
    items = [
        {"dateTime": f"2024-01-0{n}", "value": value}
        for n, value in enumerate(values, 1)
    ]
    items += [
        {"dateTime": "", "value": "5"},
        {"value": "5"},
        None,
        {"dateTime": "soon"},
    ]
    assert extract(
        spark, STEPS, [make_response_row(1, "steps", {"activities-steps": items})]
    ) == [
        (day("2024-01-01"), 8000),
        (day("2024-01-02"), 0),
        (day("2024-01-03"), 12),
        (day("2024-01-06"), 42),
    ]


def test_heart_rate_is_extracted_from_nested_value(spark):
    values = [
        {"restingHeartRate": 58, "zones": []},
        {},
        {"restingHeartRate": "61"},
        None,
        70,
    ]
    items = [
        {"dateTime": f"2024-01-0{n}", "value": value}
        for n, value in enumerate(values, 1)
    ]
    assert extract(
        spark, HEART, [make_response_row(1, "heart", {"activities-heart": items})]
    ) == [
        (day("2024-01-01"), 58),
        (day("2024-01-03"), 61),
    ]


def test_sleep_row_requires_summary_metric_even_if_unparseable(spark):
    stages = {"deep": 80, "light": 240, "rem": 100, "wake": 40}
    summaries = [
        {
            "totalMinutesAsleep": 420,
            "totalTimeInBed": 460,
            "efficiency": 91,
            "stages": stages,
        },
        {"totalMinutesAsleep": 0, "totalTimeInBed": 0, "stages": []},
        {"stages": stages},
        {"efficiency": "n/a"},
        {"totalMinutesAsleep": None},
        None,
    ]
    rows = [
        make_response_row(n, "sleep", {"summary": summary}, night=f"2024-01-0{n}")
        for n, summary in enumerate(summaries, 1)
    ]
    assert extract(spark, SLEEP, rows) == [
        (day("2024-01-01"), 420, 460, 91, 80, 240, 100, 40),
        (day("2024-01-02"), 0, 0, *[None] * 5),
        (day("2024-01-04"), *[None] * 7),
    ]


def test_body_weights_are_scaled_and_other_measures_skipped(spark):
    weight = {"type": 1, "value": 72_350, "unit": -3}
    fat = {"type": 6, "value": 21, "unit": None}
    body = make_weight_body(
        {
            "grpid": 1,
            "attrib": 0,
            "category": 1,
            "date": 1_704_106_799,
            "measures": [weight, fat],
        },
        {
            "grpid": 2,
            "date": 1_704_135_600.9,
            "measures": [{"type": 1.0, "value": "70"}],
        },
        {"grpid": 3, "date": "0", "measures": [{"type": 1, "value": 0}]},
        {"grpid": 4, "date": 0, "measures": [weight]},
        {"grpid": 5, "date": 1, "measures": [{"type": "1", "value": 69}, {"type": 1}]},
        {"grpid": 6, "date": "today"},
    )
    assert extract(
        spark, WEIGHT, [make_response_row(1, "weight", body, status=206)]
    ) == [
        (utc("1970-01-01 00:00:00"), 0.0, 3, None, None),
        (utc("2024-01-01 10:59:59"), 72.35000000000001, 1, 0, 1),
        (utc("2024-01-01 19:00:00"), 70.0, 2, None, None),
    ]


def test_invalid_response_gets_first_matching_rejection_reason(spark):
    invalid_date = {"activities-steps": [{"dateTime": "2024-02-30", "value": 1}]}
    null_unit = make_weight_body(
        {"date": 5, "measures": [{"type": 1, "value": 70, "unit": None}]}
    )
    cases = [
        ("Steps", "{bad", 429, "feed"),
        ("steps", "{bad", 204, "http_status"),
        ("weight", make_weight_body(), None, "http_status"),
        ("sleep", "", 200, "not_json"),
        ("heart", json.dumps({"activities-heart": "none"})[:-1], 200, "not_json"),
        ("weight", "[]", 200, "not_json"),
        ("weight", {"status": 401, "body": {"measuregrps": "none"}}, 200, "envelope"),
        ("weight", {"body": {}}, 200, "envelope"),
        ("weight", {"status": 0, "body": "{}"}, 200, "envelope"),
        ("weight", {"status": 0, "body": {"measuregrps": "none"}}, 200, "content"),
        ("weight", null_unit, 200, "content"),
        ("heart", {"activities-heart": [7]}, 200, "content"),
        ("steps", invalid_date, 200, "content"),
        ("sleep", {}, 200, "content"),
        ("steps", {"activities-steps": None}, 200, None),
        ("weight", {"status": 0, "body": {}}, 200, None),
    ]
    rows = [
        make_response_row(n, feed, body, status=code)
        for n, (feed, body, code, _) in enumerate(cases)
    ]
    validated_df = validate_responses(frame(spark, RESPONSES, rows + rows))
    assert_same_rows(
        validated_df.select("response_id", "reason"), enumerate(c[3] for c in cases)
    )


def test_edge_case_bodies_in_caller_provided_session(spark):
    def steps_body(value: str) -> str:
        return f'{{"activities-steps":[{{"dateTime":"2024-09-03","value":{value}}}]}}'

    def weight_body(date: object, unit: object = -3, value: object = 70_000) -> dict:
        return make_weight_body(
            {"date": date, "measures": [{"type": 1, "value": value, "unit": unit}]}
        )

    valid_group = {"date": 9, "measures": [None, {"type": 1, "value": "70.5"}]}
    skipped = [{"date": date, "measures": [7]} for date in (None, False, "", 0, [], {})]
    duplicate_key_body = (
        '{"activities-heart":[{"dateTime":"2024-09-03","value":{"X":50,"X":60}}]}'
    )
    cases = [
        (STEPS, steps_body('"5"') + '],"x":[1', "not_json"),
        (STEPS, steps_body('"5"') + '],"closed":true}<html>', "not_json"),
        (STEPS, steps_body('"5"') + ",{}]}", "not_json"),
        (SLEEP, '{"summary":{"totalMinutesAsleep":400,"note":1,"note":2}}', [400]),
        (HEART, duplicate_key_body.replace("X", "restingHeartRate"), [60]),
        (STEPS, steps_body('{"a":1,"a":2}'), []),
        (STEPS, steps_body("9.223372036854775808e18"), []),
        (STEPS, steps_body("9223372036854775807"), [2**63 - 1]),
        (STEPS, steps_body(r'"\u000112"'), []),
        (STEPS, steps_body(r'"\t-12\n"'), [-12]),
        (STEPS, steps_body('5,"long":' + "9" * 5_000), [5]),
        (STEPS, steps_body('5,"deep":' + "[" * 900 + "]" * 900), [5]),
        (STEPS, steps_body('5,"deep":' + "[" * 20_000 + "]" * 20_000), [5]),
        (STEPS, steps_body("[" * 20_000 + "]" * 20_000), "too_deep"),
        (WEIGHT, weight_body("1727645325.9"), "content"),
        (WEIGHT, weight_body(1727645325, unit="-3.0"), "content"),
        (WEIGHT, weight_body(1727645325.9, unit=-3.9), [70.0]),
        (WEIGHT, weight_body(True, unit=True, value=True), [10.0]),
        (WEIGHT, make_weight_body(*skipped, {"measures": "none"}, valid_group), [70.5]),
        (WEIGHT, make_weight_body(*skipped, {"date": 9, "measures": "[]"}), "content"),
        (
            WEIGHT,
            make_weight_body(
                *skipped, *weight_body(9, unit=None)["body"]["measuregrps"]
            ),
            "content",
        ),
    ]
    new_session = spark.newSession()
    rows = [
        make_response_row(n, case[0].name, case[1], night="2024-09-03")
        for n, case in enumerate(cases)
    ]
    validated_rows = (
        validate_responses(frame(new_session, RESPONSES, rows))
        .orderBy("response_id")
        .collect()
    )
    outcomes = [
        row.reason or [item[feed.headline] for item in row[rows_column(feed)]]
        for row, (feed, _, _) in zip(validated_rows, cases, strict=True)
    ]
    assert outcomes == [expected for _, _, expected in cases]
    assert new_session.conf.get("spark.sql.variant.allowDuplicateKeys", None) is None


def test_json_validation_matches_python_parser_on_fuzzed_bodies(spark):
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng = random.Random(1)
    fragments = [*'"{}[],:\\\n -', "", "e999", "null", '"a":1,', "9" * 60]
    seed_rows = [
        row
        for row in generate_edge_case_tables()["api_responses"]
        if row[7] and row[2].islower()
    ]
    fuzzed_rows = []
    for response_id, (_, _, feed, *_, body) in enumerate(
        rng.choices(seed_rows, k=3_000)
    ):
        offset = rng.randrange(len(body) + 1)
        text = (
            body[:offset]
            + rng.choice(fragments)
            + body[offset + rng.choice([0, 1, 999]) :]
        )
        fuzzed_rows.append(make_response_row(response_id, feed, text))
    validated_df = validate_responses(frame(spark, RESPONSES, fuzzed_rows))
    not_json_df = validated_df.filter("reason = 'not_json'").select("response_id")
    assert_same_rows(
        not_json_df, [row[:1] for row in fuzzed_rows if not is_json_object(row[7])]
    )


def test_failed_response_rejects_only_its_own_pull(spark):
    sleep_body = {"summary": {"efficiency": 90}}
    rows = [
        make_response_row(1, "sleep", sleep_body, night="2024-01-01"),
        make_response_row(2, "sleep", None, night="2024-01-02", status=429),
        make_response_row(3, "sleep", sleep_body, night="2024-01-03", user="bob"),
        make_response_row(4, "sleep", sleep_body, night="2024-01-04", at="2024-10-02"),
    ]
    assert [row[0] for row in extract(spark, SLEEP, rows)] == [
        day("2024-01-03"),
        day("2024-01-04"),
    ]


def test_all_feeds_are_validated_in_one_scan_without_python_udfs(spark, small_dir):
    plan = get_physical_plan(
        validate_responses(read_table(spark, small_dir, RESPONSES))
    )
    assert plan.count("FileScan") == 1
    assert "Python" not in plan
