"""Validate landed responses, flatten them and upsert them into the stored tables.

``ingest`` and ``ingest_and_rebuild_view`` modify a store. The queries below run the same jobs in a
scratch store and leave the data directory unchanged.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import HOME_ZONE
from vitalframe.jobs.quarantine import quarantine
from vitalframe.jobs.upserts import apply_all_batches
from vitalframe.operators.daily import local_date_column
from vitalframe.operators.merge import union_by_name
from vitalframe.operators.validation import (
    get_accepted_responses,
    extract_batches,
    validate_raw_responses,
    count_pulls,
    with_copy_ids,
    deduplicate_responses,
    filter_by_feeds,
    get_invalid_responses,
    find_rejected_and_duplicate_copies,
)
from vitalframe.schemas import FEEDS, HEART, RESPONSES, SLEEP, STEPS, WEIGHT, Feed
from vitalframe.session import map_concurrently, create_local_dataframe
from vitalframe.sources.scratch import new_scratch_path, staged
from vitalframe.sources.tables import read_feeds, read_table, copy_to_scratch_store
from vitalframe.views.daily_health import DAILY_HEALTH, publish_daily_view

log = logging.getLogger(__name__)

_REPORT_SCHEMA = """
    feed string, responses bigint, pulls bigint, rejected_pulls bigint,
    rows_upserted bigint, groups_fetched bigint, table_rows bigint
"""


@dataclass(frozen=True)
class FeedReport:
    """Ingestion metrics for one feed. ``groups_fetched`` is set only for the weight feed."""

    feed: str
    responses: int = 0
    pulls: int = 0
    rejected_pulls: int = 0
    rows_upserted: int = 0
    groups_fetched: int | None = None
    table_rows: int = 0


class RejectedPullsError(RuntimeError):
    """Raised when a strict run finds rejected pulls, before it writes to the store.

    ``failures`` counts the invalid responses per feed, reason and status, with an example of each.
    """

    def __init__(self, failures: list[dict]) -> None:
        super().__init__(
            "\n".join(["pulls were rejected:", *map(json.dumps, failures)])
        )
        self.failures = failures


@contextmanager
def screened(
    responses: DataFrame, feeds: Sequence[Feed], strict: bool
) -> Iterator[tuple[DataFrame, DataFrame, list[FeedReport]]]:
    """Parse the responses once and yield the accepted rows, invalid rows and per-feed reports.

    With ``strict``, any invalid response raises ``RejectedPullsError``.
    """
    validated = validate_raw_responses(filter_by_feeds(responses, feeds), feeds)
    with staged(with_copy_ids(validated, feeds)) as staged_df:
        reports = _build_feed_reports(staged_df, feeds)
        invalid = deduplicate_responses(get_invalid_responses(staged_df))
        if strict and any(report.rejected_pulls for report in reports):
            raise RejectedPullsError(_summarize_failures(invalid))
        with staged(find_rejected_and_duplicate_copies(staged_df)) as excluded:
            yield get_accepted_responses(staged_df, excluded), invalid, reports


def upsert_accepted(
    spark: SparkSession,
    store_dir: str,
    batches: Mapping[Feed, DataFrame],
    reports: Sequence[FeedReport],
    start_from: str | None,
) -> list[FeedReport]:
    """Upsert each feed's batches and add the resulting table row count to its report."""
    tables = apply_all_batches(spark, store_dir, batches, start_from)
    reports = [
        replace(r, table_rows=t.row_count())
        for r, t in zip(reports, tables, strict=True)
    ]
    for report in reports:
        log.info("%s", report)
    return reports


def ingest(
    responses: DataFrame,
    store_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    strict: bool = False,
    start_from: str | None = None,
) -> list[FeedReport]:
    """Upsert the accepted pulls of ``feeds`` into a store and quarantine invalid responses.

    All responses are validated before the store is modified. With ``strict``, any rejected pull
    fails the run instead. Each table is updated in a single commit and the job is idempotent, so
    an interrupted run can simply be restarted. A table missing from the store is initialized from
    the ``start_from`` directory, or starts empty.
    """
    spark = responses.sparkSession
    with screened(responses, feeds, strict) as (accepted, invalid, reports):
        batches = {feed: extract_batches(accepted, feed) for feed in feeds}
        write_tasks = [
            partial(upsert_accepted, spark, store_dir, batches, reports, start_from),
            partial(quarantine, invalid, store_dir),
        ]
        return map_concurrently(spark, call, write_tasks)[0]


def ingest_and_rebuild_view(
    responses: DataFrame,
    store_dir: str,
    zone: str = HOME_ZONE,
    strict: bool = False,
    start_from: str | None = None,
) -> list[FeedReport]:
    """Ingest all four feeds, then publish the daily view from the written tables."""
    reports = ingest(responses, store_dir, strict=strict, start_from=start_from)
    publish_daily_view(responses.sparkSession, store_dir, zone)
    return reports


def summarize_tables(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute counts, date range and checksum per user and feed, for reconciling a rebuild."""
    return union_by_name(
        df.groupBy("user_id", F.lit(feed.name).alias("feed")).agg(
            F.count("*").alias("row_count"),
            F.count_distinct(feed.time_column).alias("key_count"),
            F.min(local_date_column(feed, "UTC")).alias("first_date"),
            F.max(local_date_column(feed, "UTC")).alias("last_date"),
            F.sum(F.col(feed.headline).cast("double")).alias("value_sum"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        for feed, df in tables.items()
    )


def union_headline_measures(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the four feed tables, with each feed's headline measure as ``value``."""
    combined = union_by_name(
        df.withColumns(
            {"feed": F.lit(feed.name), "value": F.col(feed.headline).cast("double")}
        )
        for feed, df in tables.items()
    )
    return combined.select(
        "feed", "user_id", "date", "measured_at", "value", "ingested_at"
    )


def _build_feed_reports(
    validated: DataFrame, feeds: Sequence[Feed]
) -> list[FeedReport]:
    reports_by_feed = {
        row.feed: FeedReport(**row.asDict()) for row in count_pulls(validated).collect()
    }
    reports = [
        reports_by_feed.get(feed.name, FeedReport(feed.name, groups_fetched=0))
        for feed in feeds
    ]
    return [
        r if r.feed == WEIGHT.name else replace(r, groups_fetched=None) for r in reports
    ]


def _summarize_failures(invalid: DataFrame) -> list[dict]:
    group_columns = ["feed", "reason", "http_status"]
    failure_counts = invalid.groupBy(*group_columns).agg(
        F.count("*").alias("responses"),
        F.min("response_id").alias("example_response_id"),
    )
    return [row.asDict() for row in failure_counts.orderBy(*group_columns).collect()]


def _ingest_into_copy(
    spark: SparkSession, data_dir: str, feed: Feed, strict: bool
) -> DataFrame:
    store_dir = copy_to_scratch_store(spark, data_dir, feed.stored)
    ingest(read_table(spark, data_dir, RESPONSES), store_dir, [feed], strict)
    return read_table(spark, store_dir, feed.stored)


@query
def ingest_steps(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Ingest the landed steps responses and return the updated steps table."""
    return _ingest_into_copy(spark, data_dir, STEPS, strict)


@query
def ingest_heart(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Ingest the landed daily resting heart rates and return the updated heart table."""
    return _ingest_into_copy(spark, data_dir, HEART, strict)


@query
def ingest_sleep(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Ingest the landed pulls of per-night responses and return the updated sleep table."""
    return _ingest_into_copy(spark, data_dir, SLEEP, strict)


@query
def ingest_weight(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Ingest the landed measure groups, scaled to kilograms, and return the weight table."""
    return _ingest_into_copy(spark, data_dir, WEIGHT, strict)


@query
def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all feeds and report what was fetched, rejected and upserted.

    Returns one row per feed. ``rows_upserted`` counts the rows of all accepted pulls, including
    no-op updates and rows superseded by a later pull.
    """
    responses = read_table(spark, data_dir, RESPONSES)
    reports = ingest(responses, new_scratch_path(spark, "store"), start_from=data_dir)
    return create_local_dataframe(
        spark, [asdict(report) for report in reports], _REPORT_SCHEMA
    )


@query
def ingest_all_to_daily_health(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Run the full nightly pipeline: ingest all feeds, then publish the daily view."""
    store_dir = new_scratch_path(spark, "store")
    responses = read_table(spark, data_dir, RESPONSES)
    ingest_and_rebuild_view(responses, store_dir, zone, start_from=data_dir)
    return read_table(spark, store_dir, DAILY_HEALTH)


@query
def rebuild_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tables from the landed responses alone, for an initial load or disaster recovery.

    Returns a summary of the new tables, one row per user and feed.
    """
    store_dir = new_scratch_path(spark, "store")
    ingest(read_table(spark, data_dir, RESPONSES), store_dir)
    return summarize_tables(read_feeds(spark, store_dir))
