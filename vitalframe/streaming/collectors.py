"""Streaming monitors for collector error rates and feed inactivity."""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitalframe.catalog import query
from vitalframe.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    seconds_between,
    time_bucket,
)
from vitalframe.functions.statuses import OK, THROTTLED, has_status, request_failed
from vitalframe.operators.merge import union_by_name, semi_join
from vitalframe.operators.validation import deduplicate_responses
from vitalframe.schemas import COLLECTOR_KEY, PULL_KEY, RESPONSES, TableSpec
from vitalframe.sources.scratch import cached, new_scratch_path
from vitalframe.sources.store import UNBOUNDED_PERIOD, WriterRun, StoredTable
from vitalframe.streaming.runner import (
    for_each_batch,
    read_stream,
    run_stream,
    build_upsert_writer,
)

INACTIVITY_THRESHOLD_HOURS = 72

ERROR_RATES = TableSpec(
    "error_rates",
    {
        "feed": "string",
        "window_start": "timestamp",
        "responses": "bigint",
        "failed": "bigint",
        "throttled": "bigint",
        "failure_rate": "double",
    },
    key=("feed", "window_start"),
    dated_by="window_start",
)
# First and last heartbeat (successful response) per collector and time bucket.
HEARTBEATS = TableSpec(
    "signs_of_life",
    {
        "user_id": "string",
        "feed": "string",
        "slot_start": "timestamp",
        "first_sign_at": "timestamp",
        "last_sign_at": "timestamp",
    },
    key=("user_id", "feed", "slot_start"),
    dated_by="slot_start",
)
INACTIVITY_PERIODS = TableSpec(
    "silences",
    {
        "user_id": "string",
        "feed": "string",
        "last_seen_at": "timestamp",
        "resumed_at": "timestamp",
    },
    key=("user_id", "feed", "last_seen_at"),
    dated_by="last_seen_at",
)


def build_error_rates_writer(responses: DataFrame, store_dir: str) -> DataStreamWriter:
    """Build a writer counting distinct, failed and throttled responses by feed and sliding hour."""
    sliding_window = F.window("fetched_at", "1 hour", "15 minutes")
    updates_df = (
        deduplicate_responses(responses.select(*RESPONSES.key, "http_status"))
        .groupBy("feed", sliding_window)
        .agg(
            F.count("*").alias("responses"),
            F.count_if(request_failed()).alias("failed"),
            F.count_if(has_status(THROTTLED)).alias("throttled"),
        )
        .withColumn("window_start", F.col("window.start"))
        .withColumn("failure_rate", F.col("failed") / F.col("responses"))
    )
    return build_upsert_writer(updates_df, store_dir, ERROR_RATES)


def build_inactivity_writer(
    responses: DataFrame, store_dir: str, hours: int = INACTIVITY_THRESHOLD_HOURS
) -> DataStreamWriter:
    """Build a writer tracking open and closed gaps of over ``hours`` between successful responses.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last heartbeat
    of each bucket are stored. The current time is the latest event time seen. Each micro-batch
    recomputes only collectors with a new heartbeat or with one that has just expired.
    """
    spark = responses.sparkSession
    threshold_seconds = hours * SECONDS_PER_HOUR

    def aggregate_heartbeats(df: DataFrame) -> DataFrame:
        return df.groupBy(*HEARTBEATS.key).agg(
            F.min("first_sign_at").alias("first_sign_at"),
            F.max("last_sign_at").alias("last_sign_at"),
        )

    def process_batch(batch_df: DataFrame, run: WriterRun) -> None:
        heartbeats_table = StoredTable(spark, store_dir, HEARTBEATS)
        inactivity_table = StoredTable(spark, store_dir, INACTIVITY_PERIODS)
        heartbeats_df = batch_df.filter(has_status(OK)).select(
            *COLLECTOR_KEY,
            F.timestamp_seconds(
                time_bucket("fetched_at", threshold_seconds) * threshold_seconds
            ).alias("slot_start"),
            F.col("fetched_at").alias("first_sign_at"),
            F.col("fetched_at").alias("last_sign_at"),
        )
        heartbeats_table.fold(heartbeats_df, aggregate_heartbeats, run)

        # A last heartbeat before the cutoff opens a gap. Each run saves its cutoff for the next.
        last_run = inactivity_table.last_run(run.writer)
        previous_cutoff = F.lit(json.loads(last_run.note) if last_run else None).cast(
            "bigint"
        )
        batch_cutoff = (
            F.max(F.unix_micros("fetched_at")) - threshold_seconds * MICROS_PER_SECOND
        )
        cutoff_micros = batch_df.select(
            F.greatest(previous_cutoff, batch_cutoff)
        ).first()[0]
        cutoff = F.timestamp_micros(F.lit(cutoff_micros).cast("bigint"))
        last_heartbeat = F.col("last_sign_at")
        was_active = previous_cutoff.isNull() | (
            last_heartbeat >= F.timestamp_micros(previous_cutoff)
        )
        is_newly_expired = was_active & (last_heartbeat < cutoff)
        affected_keys_df = (
            union_by_name(
                [heartbeats_df, heartbeats_table.read().filter(is_newly_expired)]
            )
            .select(COLLECTOR_KEY)
            .distinct()
        )

        def read_affected_rows(table: StoredTable) -> DataFrame:
            return semi_join(
                table.read(table.files_for(affected_keys_df, UNBOUNDED_PERIOD)),
                affected_keys_df,
                COLLECTOR_KEY,
            )

        with cached(affected_keys_df), cached(
            _find_inactivity_periods(
                read_affected_rows(heartbeats_table), threshold_seconds, cutoff
            )
        ) as detected_df:
            existing_df = read_affected_rows(inactivity_table)
            run_with_cutoff = replace(run, note=json.dumps(cutoff_micros))
            inactivity_table.replace(
                existing_df.subtract(detected_df),
                detected_df.subtract(existing_df),
                run_with_cutoff,
            )

    statuses_df = responses.select(*PULL_KEY, "http_status")
    return for_each_batch(
        statuses_df, store_dir, INACTIVITY_PERIODS.name, process_batch
    )


def _find_inactivity_periods(
    heartbeats_df: DataFrame, threshold_seconds: int, cutoff: Column
) -> DataFrame:
    collector_window = Window.partitionBy(*COLLECTOR_KEY).orderBy("slot_start")
    exceeds_threshold = (
        seconds_between("last_seen_at", "resumed_at") > threshold_seconds
    )
    return heartbeats_df.select(
        *COLLECTOR_KEY,
        F.col("last_sign_at").alias("last_seen_at"),
        F.lead("first_sign_at").over(collector_window).alias("resumed_at"),
    ).filter(F.coalesce(exceeds_threshold, F.col("last_seen_at") < cutoff))


@query
def stream_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor request failures per feed in one-hour windows to detect outages and throttling.

    Windows slide every 15 minutes. Each response is counted once, however late a duplicate arrives.
    """
    store_dir = new_scratch_path(spark, "store")
    run_stream(
        build_error_rates_writer(read_stream(spark, data_dir, RESPONSES), store_dir)
    )
    return StoredTable(spark, store_dir, ERROR_RATES).read()


@query
def stream_silent_feeds(
    spark: SparkSession, data_dir: str, hours: int = INACTIVITY_THRESHOLD_HOURS
) -> DataFrame:
    """Detect inactive collectors well before the gap exceeds the lookback window.

    Returns one row per inactivity period longer than ``hours``; ``resumed_at`` is null if ongoing.
    """
    store_dir = new_scratch_path(spark, "store")
    run_stream(
        build_inactivity_writer(
            read_stream(spark, data_dir, RESPONSES), store_dir, hours
        )
    )
    return StoredTable(spark, store_dir, INACTIVITY_PERIODS).read()
