"""Streaming results match batch results regardless of input order, batching and restarts."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    day,
    make_response_row,
    session_settings,
    shuffled_rows,
    collect_tuples,
    utc,
    write_tables,
)
from vitalframe.jobs.quarantine import QUARANTINE
from vitalframe.schemas import FEEDS, HEART, RESPONSES, SLEEP, STEPS, WEIGHT
from vitalframe.sources.store import list_stored_tables
from vitalframe.sources.tables import read_feeds, read_table
from vitalframe.streaming import (
    collectors,
    daily_health,
    ingest,
    runner,
    scale,
    tracker,
)
from vitalframe.views.daily_health import DAILY_HEALTH

USERS = [f"u{number:02d}" for number in range(40)]


class StreamHarness:
    """A landing directory and a store for stream tests. ``base_dir`` holds the static tables."""

    def __init__(self, spark, root_dir: Path, base_dir: str) -> None:
        self.spark, self.base_dir = spark, base_dir
        self.landing = root_dir / "landing"
        self.store = str(root_dir / "store")

    def land(self, spec, rows) -> None:
        table_dir = self.landing / f"{spec.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(spec, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )

    def source(self, spec):
        return runner.read_stream(
            self.spark, str(self.landing), spec, files_per_batch=1
        )

    def table(self, spec):
        return read_table(self.spark, self.store, spec)


# Stream name -> (input table specs, writer factory, result reader).
STREAMS = {
    "stream_ingest": (
        [RESPONSES],
        lambda harness: ingest.build_ingest_writer(
            harness.source(RESPONSES), harness.store, harness.base_dir
        ),
        lambda harness: ingest.union_headline_measures(
            read_feeds(harness.spark, harness.store)
        ),
    ),
    "stream_daily_health": (
        [feed.incoming for feed in FEEDS],
        lambda harness: daily_health.build_daily_view_writer(
            {feed: harness.source(feed.incoming) for feed in FEEDS}, harness.store
        ),
        lambda harness: harness.table(DAILY_HEALTH),
    ),
    "stream_latest_weight": (
        [WEIGHT.incoming],
        lambda harness: scale.build_recent_weights_writer(
            harness.source(WEIGHT.incoming), harness.store
        ),
        lambda harness: scale.pivot_recent_weights(harness.table(scale.RECENT_WEIGHTS)),
    ),
    "stream_weigh_in_sessions": (
        [WEIGHT.stored],
        lambda harness: scale.build_sessions_writer(
            harness.source(WEIGHT.stored), harness.store
        ),
        lambda harness: harness.table(scale.SCALE_SESSIONS),
    ),
    "stream_weekly_steps": (
        [STEPS.incoming],
        lambda harness: tracker.build_weekly_steps_writer(
            harness.source(STEPS.incoming), harness.store
        ),
        lambda harness: harness.table(tracker.WEEKLY_STEPS),
    ),
    "stream_heart_alerts": (
        [HEART.incoming],
        lambda harness: tracker.build_heart_alerts_writer(
            harness.source(HEART.incoming),
            read_table(harness.spark, harness.base_dir, HEART.stored),
            harness.store,
        ),
        lambda harness: harness.table(tracker.HEART_ALERTS),
    ),
    "stream_error_rates": (
        [RESPONSES],
        lambda harness: collectors.build_error_rates_writer(
            harness.source(RESPONSES), harness.store
        ),
        lambda harness: harness.table(collectors.ERROR_RATES),
    ),
    "stream_silent_feeds": (
        [RESPONSES],
        lambda harness: collectors.build_inactivity_writer(
            harness.source(RESPONSES), harness.store
        ),
        lambda harness: harness.table(collectors.INACTIVITY_PERIODS),
    ),
}


def crash_before_checkpoint_commit(build_writer, harness, monkeypatch) -> None:
    """Fail the stream after the next micro-batch writes its tables but before Spark commits it."""
    original_foreach_batch = runner.DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        return original_foreach_batch(writer, process_then_fail)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(runner.DataStreamWriter, "foreachBatch", failing_foreach_batch)
        runner.run_stream(build_writer(harness))


def test_late_failed_response_rolls_back_its_pull(spark, tmp_path):
    # The response bodies are synthetic.
    def make_sleep_response(response_id, date, minutes, fetched_at):
        body = {"summary": {"totalMinutesAsleep": minutes}}
        return make_response_row(response_id, "sleep", body, night=date, at=fetched_at)

    def ingest_and_read_minutes(*responses):
        harness.land(RESPONSES, responses)
        runner.run_stream(STREAMS["stream_ingest"][1](harness))
        return harness.table(SLEEP.stored).selectExpr("day(date)", "minutes_asleep")

    stored = [("ann", day("2024-09-01"), 100, *[None] * 6, utc("2030-01-01"))]
    harness = StreamHarness(
        spark, tmp_path, write_tables(tmp_path / "base", {"sleep_daily": stored})
    )
    earlier_pull = make_sleep_response(9, "2024-09-02", 200, "2024-10-01")
    failing_pull = [
        make_sleep_response(n, f"2024-09-0{n}", 300, "2024-10-02") for n in (1, 2)
    ]
    failing_pull.append(make_sleep_response(3, "2024-08-03", 300, "2024-10-02"))
    assert_same_rows(
        ingest_and_read_minutes(*failing_pull, earlier_pull),
        [(1, 300), (2, 300), (3, 300)],
    )

    failure = make_response_row(
        4, "sleep", None, night="2024-09-04", at="2024-10-02", status=500
    )
    assert_same_rows(ingest_and_read_minutes(failure), [(1, 100), (2, 200)])
    assert_same_rows(harness.table(QUARANTINE), [(*failure, "http_status")])


def test_late_reading_merges_sessions_across_months(spark, tmp_path):
    def stream_and_get_session_sizes(*timestamps):
        harness.land(
            WEIGHT.stored,
            [("ann", utc(at), 70.0, 1, 0, 1, utc(at)) for at in timestamps],
        )
        runner.run_stream(STREAMS["stream_weigh_in_sessions"][1](harness))
        return sorted(
            row[3] for row in collect_tuples(harness.table(scale.SCALE_SESSIONS))
        )

    harness = StreamHarness(spark, tmp_path, str(tmp_path))
    assert stream_and_get_session_sizes(
        "2024-01-31 23:50", "2024-01-31 23:55", "2024-02-01 00:05"
    ) == [1, 2]
    assert stream_and_get_session_sizes("2024-02-01 00:01") == [4]
    assert stream_and_get_session_sizes("2024-02-01 00:14:59", "2023-01-01 00:00") == [
        1,
        5,
    ]


def stream_and_get_replaced_files(harness, stream_name, spec, rows) -> dict[str, list]:
    """Stream the rows and return the files that were replaced, keyed by table name."""
    before = {
        table.spec.name: table.files
        for table in list_stored_tables(harness.spark, harness.store)
    }
    harness.land(spec, rows)
    runner.run_stream(STREAMS[stream_name][1](harness))
    after = {
        table.spec.name: table.files
        for table in list_stored_tables(harness.spark, harness.store)
    }
    replaced = {
        table: sorted(set(files) - set(after[table])) for table, files in before.items()
    }
    return {table: files for table, files in replaced.items() if files}


def assert_only_user_files_replaced(
    user: str, replaced: dict[str, list], *specs
) -> None:
    assert set(replaced) == {spec.name for spec in specs}
    for file in (file for files in replaced.values() for file in files):
        assert USERS[0] < file.first <= user <= file.last < USERS[-1]


@pytest.mark.usefixtures("many_small_files")
def test_new_weight_does_not_rewrite_other_users_files(spark, tmp_path):
    def stream_readings(users, at):
        rows = [(user, utc(at), 70.0, 1, 0, 1, utc(at)) for user in users]
        return stream_and_get_replaced_files(
            harness, "stream_latest_weight", WEIGHT.incoming, rows
        )

    harness = StreamHarness(spark, tmp_path, str(tmp_path))
    stream_readings(USERS, "2024-01-01")
    assert_only_user_files_replaced(
        "u20", stream_readings(["u20"], "2024-01-02"), scale.RECENT_WEIGHTS
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.usefixtures("many_small_files")
def test_reading_from_reset_clock_does_not_rewrite_later_sessions(spark, tmp_path):
    def stream_readings(users, *timestamps):
        rows = [
            (user, utc(at), 70.0, 1, 0, 1, utc(at))
            for user in users
            for at in timestamps
        ]
        return stream_and_get_replaced_files(
            harness, "stream_weigh_in_sessions", WEIGHT.stored, rows
        )

    harness = StreamHarness(spark, tmp_path, str(tmp_path))
    stream_readings(USERS, "2024-01-05", "2024-02-05")
    replaced = stream_readings(["u20"], "1970-01-01 00:01", "2024-02-05 00:05")
    assert_only_user_files_replaced(
        "u20", replaced, scale.SCALE_READINGS, scale.SCALE_SESSIONS
    )
    assert {file.month for files in replaced.values() for file in files} == {
        "2024-02-01"
    }
    user_sessions = (
        harness.table(scale.SCALE_SESSIONS).filter("user_id = 'u20'").select("readings")
    )
    assert_same_rows(user_sessions, [(1,), (1,), (2,)])


@pytest.mark.usefixtures("many_small_files")
def test_inactivity_periods_change_only_when_collector_resumes_or_times_out(
    spark, tmp_path
):
    def stream_heartbeats(*heartbeats):
        rows = [
            make_response_row(0, "steps", None, user=user, at=f"2024-10-{at}")
            for user, at in heartbeats
        ]
        return stream_and_get_replaced_files(
            harness, "stream_silent_feeds", RESPONSES, rows
        )

    def count_open_periods():
        return (
            harness.table(collectors.INACTIVITY_PERIODS)
            .filter("resumed_at IS NULL")
            .count()
        )

    harness = StreamHarness(spark, tmp_path, str(tmp_path))
    stream_heartbeats(*((user, "05") for user in USERS), ("u00", "10"))
    assert count_open_periods() == len(USERS) - 1
    replaced = stream_heartbeats(("u20", "11"))
    assert_only_user_files_replaced(
        "u20", replaced, collectors.HEARTBEATS, collectors.INACTIVITY_PERIODS
    )
    stream_heartbeats(("u20", "13"))
    assert count_open_periods() == len(USERS) - 2
    stream_heartbeats(("u20", "13 00:00:01"))
    assert count_open_periods() == len(USERS) - 1


@pytest.mark.usefixtures("many_small_files")
def test_pull_rollback_does_not_rewrite_other_feeds_or_users(spark, tmp_path):
    # The response bodies are synthetic.
    bodies = {
        "sleep": {"summary": {"totalMinutesAsleep": 400}},
        "steps": {"activities-steps": [{"dateTime": "2024-09-01", "value": 5}]},
    }
    harness = StreamHarness(spark, tmp_path, str(tmp_path))
    valid_rows = [
        make_response_row(1, f, bodies[f], user=u, night="2024-09-01")
        for u in USERS
        for f in bodies
    ]
    stream_and_get_replaced_files(harness, "stream_ingest", RESPONSES, valid_rows)
    failure = make_response_row(
        2, "sleep", None, user="u20", night="2024-09-02", status=500
    )
    replaced = stream_and_get_replaced_files(
        harness, "stream_ingest", RESPONSES, [failure]
    )
    assert_only_user_files_replaced("u20", replaced, SLEEP.stored)
    assert harness.table(SLEEP.stored).count() == len(USERS) - 1
    for path in Path(harness.store, SLEEP.stored.name).rglob("*.parquet"):
        assert pq.read_schema(path).names == SLEEP.stored.columns


def test_first_batch_shuffles_stored_rows_once(spark, tmp_path):
    # The response body is synthetic.
    body = {"activities-steps": [{"dateTime": "2024-09-01", "value": 5}]}
    stored = [(user, day("2024-09-01"), 1, utc("2030-01-01")) for user in USERS] * 50
    harness = StreamHarness(
        spark, tmp_path, write_tables(tmp_path / "base", {"steps_daily": stored})
    )
    pulls = [make_response_row(i, "steps", body, user=USERS[i]) for i in (0, 1)]
    harness.land(
        RESPONSES,
        [*pulls, make_response_row(2, "steps", None, user=USERS[1], status=500)],
    )
    no_broadcast = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcast, shuffled_rows(spark) as shuffle_row_counts:
        runner.run_stream(STREAMS["stream_ingest"][1](harness))
    assert 2_000 <= sum(shuffle_row_counts) < 2_200
    assert_same_rows(
        harness.table(STEPS.stored).groupBy("steps").count(), [(5, 1), (1, 1_950)]
    )
