"""Upsert typed batches into stored tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.functions.dates import utc_date, utc_midnight, week_start
from vitalframe.operators.merge import (
    merge_batches,
    get_latest_rows,
    union_by_name,
    semi_join,
)
from vitalframe.schemas import HEART, SLEEP, STEPS, USER_DAY_KEY, WEIGHT, Feed
from vitalframe.session import map_concurrently
from vitalframe.sources.store import WriterRun, StoredTable, month_column
from vitalframe.sources.tables import open_table, read_table, copy_to_scratch_store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UpsertReport:
    """Row counts for an upsert. ``rows_upserted`` counts input rows, not changed rows."""

    rows_upserted: int
    table_rows: int


class RunInterruptedError(RuntimeError):
    """Raised to deliberately interrupt a run before its write is committed."""


def apply_batches(
    table: StoredTable, batches: DataFrame, run: WriterRun | None = None
) -> None:
    """Merge batches into a table, rewriting only the files that their keys map to."""
    key = table.spec.key
    month = month_column(table.spec)
    table.rewrite(
        batches, lambda existing: merge_batches(existing, batches, key, month), run
    )


def apply_all_batches(
    spark: SparkSession,
    store_dir: str,
    batches: Mapping[Feed, DataFrame],
    start_from: str | None = None,
    run: WriterRun | None = None,
) -> list[StoredTable]:
    """Apply each feed's batches to its table concurrently and return the tables."""

    def upsert_feed(feed: Feed) -> StoredTable:
        table = open_table(spark, store_dir, feed.stored, start_from)
        apply_batches(table, batches[feed], run)
        return table

    return map_concurrently(spark, upsert_feed, batches)


def upsert_batches(table: StoredTable, batches: DataFrame) -> UpsertReport:
    """Apply batches and report row counts. Empty or replayed batches leave the rows unchanged."""
    apply_batches(table, batches)
    report = UpsertReport(batches.count(), table.row_count())
    log.info("%s: %s", table.spec.name, report)
    return report


def summarize_backlog_weeks(batches: DataFrame) -> dict[str, str]:
    """Map the Monday of each UTC week with batches to its row count and checksum, oldest first."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = F.xxhash64(*batches.columns, *map(F.isnull, batches.columns))
    weekly_digests = batches.groupBy(week_start(utc_date("fetched_at"))).agg(
        F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(38,0)")))
    )
    return {
        week.isoformat(): digest for week, digest in sorted(weekly_digests.collect())
    }


def process_backlog(
    table: StoredTable, batches: DataFrame, writer_name: str = "backlog"
) -> list[date]:
    """Apply a backlog in one run per week, oldest first, and return the weeks applied.

    Each run commits its checkpoint atomically with its rows. A restart with the same
    ``writer_name`` skips a week only if its batches match the checkpoint. A week with late-arriving
    batches is reprocessed without overwriting newer rows for its keys from later backlog weeks.
    """
    last_run = table.last_run(writer_name) or WriterRun(writer_name, 0, "{}")
    checkpoint = json.loads(last_run.note)
    applied_weeks = []
    for week, digest in summarize_backlog_weeks(batches).items():
        if checkpoint.get(week) == digest:
            log.info("%s: week of %s is already applied", table.spec.name, week)
            continue
        monday = date.fromisoformat(week)
        updates = batches.filter(_fetched_between_weeks(monday, monday))
        if (latest_week := max(checkpoint, default=week)) > week:
            replay_rows = batches.filter(
                _fetched_between_weeks(monday, date.fromisoformat(latest_week))
            )
            updates = semi_join(replay_rows, updates, table.spec.key)
        checkpoint[week] = digest
        applied_weeks.append(monday)
        apply_batches(
            table,
            updates,
            WriterRun(
                writer_name,
                last_run.number + len(applied_weeks),
                json.dumps(checkpoint),
            ),
        )
        log.info("%s: week of %s is applied", table.spec.name, week)
    return applied_weeks


def _fetched_between_weeks(first_week: date, last_week: date) -> Column:
    """Build a range predicate on the raw ``fetched_at`` column to allow Parquet filter pushdown."""
    start = utc_midnight(F.lit(first_week))
    end = utc_midnight(F.date_add(F.lit(last_week), 7))
    return (F.col("fetched_at") >= start) & (F.col("fetched_at") < end)


def preview_step_changes(existing: DataFrame, batches: DataFrame) -> DataFrame:
    """Classify each user-day in the batches as an insert, an update or unchanged (timestamp only)."""
    min_batch_date = batches.select(F.min("date")).scalar()
    combined = union_by_name(
        [
            existing.filter(F.col("date") >= min_batch_date).withColumn(
                "is_new", F.lit(False)
            ),
            get_latest_rows(batches, USER_DAY_KEY, "fetched_at").withColumn(
                "is_new", F.lit(True)
            ),
        ]
    )
    value_counts = combined.groupBy(*USER_DAY_KEY, "steps").agg(
        F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
    )
    old_count = F.col("old")
    new_count = F.col("new")
    steps = F.col("steps")
    change_type = (
        F.when(F.sum(old_count) == 0, "insert")
        .when(F.every(old_count == new_count), "unchanged")
        .otherwise("update")
    )
    daily_changes = value_counts.groupBy(*USER_DAY_KEY).agg(
        change_type.alias("change"),
        F.sum(old_count).alias("old_rows"),
        F.sum(new_count).alias("new_rows"),
        F.max(F.when(old_count > 0, steps)).alias("old_steps"),
        F.max(F.when(new_count > 0, steps)).alias("new_steps"),
    )
    return daily_changes.filter(F.col("new_rows") > 0)


def _upsert_into_copy(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    table = open_table(
        spark, copy_to_scratch_store(spark, data_dir, feed.stored), feed.stored
    )
    upsert_batches(table, read_table(spark, data_dir, feed.incoming))
    return table.read()


@query
def upsert_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending sleep batches by user and date into a copy of the sleep table."""
    return _upsert_into_copy(spark, data_dir, SLEEP)


@query
def upsert_by_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending weigh-ins by user and timestamp into a copy of the weight table."""
    return _upsert_into_copy(spark, data_dir, WEIGHT)


@query
def resume_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: process the heart backlog, abort its last commit, and restart.

    Returns the stored table, which matches the result of an uninterrupted run.
    """
    batches = read_table(spark, data_dir, HEART.incoming)
    store_dir = copy_to_scratch_store(spark, data_dir, HEART.stored)
    num_weeks = len(summarize_backlog_weeks(batches))

    def interrupt_last_run(run: WriterRun) -> None:
        if run.number == num_weeks:
            raise RunInterruptedError("stopped the run for the last week")

    with suppress(RunInterruptedError):
        initial_df = read_table(spark, store_dir, HEART.stored)
        failing_table = StoredTable(
            spark,
            store_dir,
            HEART.stored,
            initial=initial_df,
            before_commit=interrupt_last_run,
        )
        process_backlog(failing_table, batches)
    reopened_table = open_table(spark, store_dir, HEART.stored)
    process_backlog(reopened_table, batches)
    return reopened_table.read()


@query
def upsert_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the steps upsert, showing which days would be inserted, updated or unchanged.

    A day is 'unchanged' if its old and new rows have the same values with the same counts, in
    which case the upsert would only update its timestamp.
    """
    existing = read_table(spark, data_dir, STEPS.stored)
    return preview_step_changes(existing, read_table(spark, data_dir, STEPS.incoming))
