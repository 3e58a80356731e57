"""Test request planning and sending. Hosts and tokens are fake, and no connection is opened."""

from __future__ import annotations

import io
import itertools
import urllib.error
import urllib.request
import urllib.response
import uuid
from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, day, frame, get_physical_plan, utc
from vitalframe.jobs import fetch
from vitalframe.jobs.fetch import fetch_and_land_responses
from vitalframe.plans.requests import plan_run
from vitalframe.schemas import RESPONSES, USERS
from vitalframe.sources.transport import HttpTransport, Transport

AS_OF = day("2024-03-01")
WEIGHT_REQUEST = {
    "user_id": "ann",
    "feed": "weight",
    "method": "POST",
    "path": "/measure",
    "form": "action=getmeas&meastype=1",
}


def users(spark, count: int):
    return frame(spark, USERS, [(f"u{i}", None, AS_OF, None) for i in range(count)])


@pytest.fixture
def http() -> HttpTransport:
    hosts = {"tracker": "https://tracker.invalid", "scale": "https://scale.invalid/"}
    return HttpTransport(hosts, lambda service, user_id: f"made-up-{service}-{user_id}")


def test_plan_run_applies_lookback_without_shuffle(spark):
    requests_df = plan_run(users(spark, 1), AS_OF, lookback_days=1)
    expected_paths = [
        "/1/user/u0/activities/steps/date/2024-02-29/2024-03-01.json",
        "/1/user/u0/activities/heart/date/2024-02-29/2024-03-01.json",
        "/1.2/user/u0/sleep/date/2024-02-29.json",
        "/1.2/user/u0/sleep/date/2024-03-01.json",
        "/measure",
    ]
    assert_same_rows(requests_df.select("path"), [(path,) for path in expected_paths])
    assert "Exchange" not in get_physical_plan(requests_df)


def test_requests_are_sent_once_with_bounded_parallelism(spark, tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    class CountingTransport(Transport):
        def send(self, request):
            (
                calls_dir / f"{TaskContext.get().partitionId()}-{uuid.uuid4().hex}"
            ).touch()
            return 200, request["path"]

    requests_df = plan_run(users(spark, 12), AS_OF, lookback_days=1)
    landed_df = fetch_and_land_responses(
        requests_df, CountingTransport(), str(tmp_path), utc("2024-03-01"), 3
    )
    assert landed_df.columns == RESPONSES.columns
    assert landed_df.count() == landed_df.select("response_id").distinct().count() == 60
    partition_ids = [path.name.split("-")[0] for path in calls_dir.iterdir()]
    assert len(partition_ids) == 60 and len(set(partition_ids)) <= 3

    next_run_df = fetch_and_land_responses(
        requests_df, CountingTransport(), str(tmp_path), utc("2024-03-02"), 3
    )
    assert next_run_df.count() == 60
    assert spark.read.parquet(str(tmp_path / "api_responses.parquet")).count() == 120


def test_task_retry_does_not_write_duplicates(spark, tmp_path):
    class FlakyTransport(Transport):
        sent = 0

        def send(self, request):
            self.sent += 1
            if self.sent == 600 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost by the test")
            return 200, str(TaskContext.get().attemptNumber())

    requests_df = plan_run(users(spark, 20), AS_OF)
    landed_df = fetch_and_land_responses(
        requests_df, FlakyTransport(), str(tmp_path), utc("2024-03-01"), 1
    )
    assert_same_rows(landed_df.groupBy("body").count(), [("1", 20 * 34)])


def test_restart_sends_only_pending_requests(spark, tmp_path):
    class TaggingTransport(Transport):
        def __init__(self, stamp, stop_if_landed=False):
            self.stamp = stamp
            self.stop_if_landed = stop_if_landed

        def send(self, request):
            if self.stop_if_landed and any(
                tmp_path.glob("api_responses.parquet/*.parquet")
            ):
                raise RuntimeError("stopped by the test")
            return TaskContext.get().partitionId(), self.stamp

    def run_fetch(transport):
        return fetch_and_land_responses(
            requests_df, transport, str(tmp_path), utc("2024-03-01"), 2, 25
        )

    requests_df = plan_run(users(spark, 40), AS_OF, lookback_days=1)
    with pytest.raises(PySparkException, match="stopped"):
        run_fetch(TaggingTransport("first", stop_if_landed=True))
    first_run_count = spark.read.parquet(
        str(tmp_path / "api_responses.parquet")
    ).count()
    landed_df = run_fetch(TaggingTransport("second"))
    assert 0 < first_run_count < 100
    assert_same_rows(
        landed_df.groupBy("body").count(),
        [("first", first_run_count), ("second", 200 - first_run_count)],
    )
    assert_same_rows(landed_df.select("http_status").distinct(), [(0,), (1,)])
    assert len(landed_df.inputFiles()) > 4


def test_run_timestamp_must_be_timezone_aware(spark, http, tmp_path):
    with pytest.raises(ValueError, match="time zone"):
        fetch_and_land_responses(
            users(spark, 0), http, str(tmp_path), datetime(2024, 3, 1), 1
        )


def test_token_is_sent_only_in_authorization_header(http, monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(
            (
                request.full_url,
                request.method,
                request.data,
                request.get_header("Authorization"),
            )
        )
        return urllib.response.addinfourl(
            io.BytesIO('{"é": 1}'.encode()), {}, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http.send(WEIGHT_REQUEST) == (200, '{"é": 1}')
    form = b"action=getmeas&meastype=1"
    auth_header = "Bearer made-up-scale-ann"
    assert sent_requests == [
        ("https://scale.invalid/measure", "POST", form, auth_header)
    ]


def test_missing_token_is_recorded_as_unauthorized(spark, tmp_path):
    tokenless_transport = HttpTransport({}, lambda service, user_id: None)
    requests_df = plan_run(users(spark, 1), AS_OF)
    landed_df = fetch_and_land_responses(
        requests_df, tokenless_transport, str(tmp_path), utc("2024-03-01"), 1
    )
    assert_same_rows(
        landed_df.groupBy("http_status", "body").count(), [(401, None, 34)]
    )


@pytest.mark.parametrize(
    ("failure", "expected"),
    [
        (urllib.error.HTTPError("", 429, "", {}, io.BytesIO(b"later")), (429, "later")),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_failures_are_returned_as_responses(http, monkeypatch, failure, expected):
    def failing_urlopen(request, timeout):
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert http.send(WEIGHT_REQUEST) == expected


@pytest.mark.parametrize(("seconds_per_wave", "waves"), [(1, 3), (600, 7)])
def test_batch_size_grows_only_for_fast_transport(
    spark, tmp_path, monkeypatch, seconds_per_wave, waves
):
    clock = itertools.count(0, seconds_per_wave)
    monkeypatch.setattr(fetch, "monotonic", clock.__next__, raising=False)
    tokenless_transport = HttpTransport({}, lambda service, user_id: None)
    requests_df = plan_run(users(spark, 70), AS_OF, lookback_days=1)
    landed_df = fetch_and_land_responses(
        requests_df, tokenless_transport, str(tmp_path), utc("2024-03-01"), 1, 50
    )
    assert (
        landed_df.count() == landed_df.select("response_id").distinct().count() == 350
    )
    assert len(landed_df.inputFiles()) == waves
