"""Incrementally refresh the stored daily view by recomputing only the days affected by batches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import HOME_ZONE
from vitalframe.jobs.upserts import apply_all_batches
from vitalframe.operators.daily import local_date_column
from vitalframe.operators.merge import get_latest_rows_sorted, union_by_name
from vitalframe.schemas import FEEDS, USER_DAY_KEY, Feed
from vitalframe.session import map_concurrently
from vitalframe.sources.scratch import cached, new_scratch_path, staged
from vitalframe.sources.store import StoredTable, month_column
from vitalframe.sources.tables import read_batches, read_feeds
from vitalframe.views.daily_health import (
    DAILY_HEALTH,
    build_daily_view,
    publish_daily_view,
)


def get_affected_days(
    batches: Mapping[Feed, DataFrame], zone: str = HOME_ZONE
) -> DataFrame:
    """Return the distinct user-days present in the batches."""
    return union_by_name(
        df.select("user_id", local_date_column(feed, zone).alias("date"))
        for feed, df in batches.items()
    ).distinct()


def replace_days(view: DataFrame, days: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Replace the view's rows for ``days`` with ``recomputed``, in storage order after one shuffle.

    Each day gets a tombstone marker, so its old rows are deleted even if it has no new rows.
    """
    tombstones = days.select(USER_DAY_KEY).dropna().withColumn("is_marker", F.lit(True))
    combined = union_by_name(
        [
            view,
            union_by_name([recomputed, tombstones]).withColumn("is_new", F.lit(True)),
        ]
    )
    latest = get_latest_rows_sorted(
        combined, USER_DAY_KEY, "is_new", month_column(DAILY_HEALTH)
    )
    return latest.filter(F.isnull("is_marker")).drop("is_marker", "is_new")


def refresh_days(
    spark: SparkSession, store_dir: str, days: DataFrame, zone: str
) -> None:
    """Recompute the view for the given distinct user-days from the store's tables. Idempotent.

    Only the files for the affected users and months are read and rewritten.
    """

    def read_affected_rows(feed: Feed) -> DataFrame:
        table = StoredTable(spark, store_dir, feed.stored)
        # Weigh-ins are partitioned by UTC month, and a local day can overlap either adjacent UTC day.
        date_range = (
            None if feed.is_daily else (F.date_sub("date", 1), F.date_add("date", 1))
        )
        df = table.read(table.files_for(days, date_range))
        return df.withColumn("date", local_date_column(feed, zone)).join(
            days, USER_DAY_KEY, "semi"
        )

    view = StoredTable(spark, store_dir, DAILY_HEALTH)
    with cached(days):
        inputs = dict(
            zip(FEEDS, map_concurrently(spark, read_affected_rows, FEEDS), strict=True)
        )
        with staged(build_daily_view(inputs, zone)) as recomputed:
            view.rewrite(
                days, lambda existing: replace_days(existing, days, recomputed)
            )


def update_view(
    spark: SparkSession,
    store_dir: str,
    batches: Mapping[Feed, DataFrame],
    zone: str = HOME_ZONE,
) -> None:
    """Refresh the view for batches that were just applied, or build it in full if it is missing."""
    if StoredTable(spark, store_dir, DAILY_HEALTH).exists():
        refresh_days(spark, store_dir, get_affected_days(batches, zone), zone)
    else:
        publish_daily_view(spark, store_dir, zone)


def upsert_and_refresh(
    spark: SparkSession,
    store_dir: str,
    batches: Mapping[Feed, DataFrame],
    zone: str = HOME_ZONE,
    start_from: str | None = None,
) -> None:
    """Upsert all four feeds' batches, then refresh the view. Safe to rerun after an interruption."""
    apply_all_batches(spark, store_dir, batches, start_from)
    update_view(spark, store_dir, batches, zone)


@query
def daily_health_refresh(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Store the daily view, upsert the pending batches, and recompute only the affected days."""
    store_dir = new_scratch_path(spark, "store")
    initial_view = build_daily_view(read_feeds(spark, data_dir), zone)
    StoredTable(spark, store_dir, DAILY_HEALTH).overwrite(initial_view)
    upsert_and_refresh(
        spark, store_dir, read_batches(spark, data_dir), zone, start_from=data_dir
    )
    return StoredTable(spark, store_dir, DAILY_HEALTH).read()
