"""Test the ingest job against a table store. All response bodies are synthetic."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_same_rows,
    day,
    frame,
    make_response_row,
    session_settings,
    shuffled_rows,
    utc,
)
from vitalframe.jobs.ingest import FeedReport, RejectedPullsError, ingest
from vitalframe.jobs.quarantine import QUARANTINE
from vitalframe.schemas import HEART, RESPONSES, STEPS
from vitalframe.sources.tables import read_table

VALID_RESPONSE = make_response_row(
    1, "steps", {"activities-steps": [{"dateTime": "2024-01-01", "value": "8000"}]}
)
THROTTLED_RESPONSE = make_response_row(
    2, "steps", "<html>slow down</html>", status=429, user="bob"
)


def test_strict_mode_writes_nothing_if_any_response_is_rejected(spark, tmp_path):
    rows = [
        VALID_RESPONSE,
        THROTTLED_RESPONSE,
        THROTTLED_RESPONSE,
        make_response_row(3, "steps", "", status=429, user="cy"),
    ]
    rows.append(make_response_row(4, "heart", "{"))
    with pytest.raises(RejectedPullsError, match="steps.*http_status.*429") as exc_info:
        ingest(frame(spark, RESPONSES, rows), str(tmp_path), strict=True)
    failures = [tuple(failure.values()) for failure in exc_info.value.failures]
    assert failures == [
        ("heart", "not_json", 200, 1, 4),
        ("steps", "http_status", 429, 2, 2),
    ]
    assert not list(tmp_path.iterdir())


def test_ingest_is_idempotent_for_table_and_quarantine(spark, tmp_path):
    store_dir = str(tmp_path / "not" / "there" / "yet")
    for _ in range(2):
        reports = ingest(
            frame(
                spark, RESPONSES, [VALID_RESPONSE, VALID_RESPONSE, THROTTLED_RESPONSE]
            ),
            store_dir,
            [STEPS],
        )
        assert reports == [FeedReport("steps", 2, 2, 1, 1, None, 1)]
        expected = [("ann", day("2024-01-01"), 8000, utc("2024-10-01"))]
        assert_same_rows(read_table(spark, store_dir, STEPS.stored), expected)
        assert_same_rows(
            read_table(spark, store_dir, QUARANTINE),
            [(*THROTTLED_RESPONSE, "http_status")],
        )


def test_duplicate_detection_is_computed_once_and_reused(spark, tmp_path):
    empty_responses = [
        make_response_row(response_id, "steps", {}) for response_id in range(2, 2_001)
    ]
    responses_df = frame(spark, RESPONSES, [VALID_RESPONSE, *empty_responses])
    ingest(responses_df, str(tmp_path), [STEPS, HEART])
    always_broadcast = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}
    )
    with always_broadcast, shuffled_rows(spark) as shuffle_row_counts:
        reports = ingest(responses_df, str(tmp_path), [STEPS, HEART])
    assert reports[0] == FeedReport("steps", 2_000, 1, 0, 1, None, 1)
    # At most one shuffle each to repartition for parsing, count responses and find duplicates.
    assert 2 <= shuffle_row_counts.count(2_000) <= 3
