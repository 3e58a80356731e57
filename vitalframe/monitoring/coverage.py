"""Date coverage reports for the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import HOME_ZONE, LOOKBACK_DAYS, RUN_DATE
from vitalframe.functions.dates import month_start
from vitalframe.operators.coverage import collect_covered_dates, find_date_gaps
from vitalframe.operators.daily import local_date_column, aggregate_daily_max
from vitalframe.operators.merge import union_by_name
from vitalframe.schemas import DAILY_FEEDS, Feed
from vitalframe.sources.tables import read_feeds


def find_gaps(
    tables: Mapping[Feed, DataFrame], as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Find each range of missing dates between two covered dates, per user and daily feed."""
    gaps = collect_covered_dates(tables).select(
        "user_id", "feed", F.inline(find_date_gaps(F.col("dates")))
    )
    return gaps.select(
        "user_id",
        "feed",
        F.col("start_date").alias("gap_start"),
        F.col("end_date").alias("gap_end"),
        (F.datediff("end_date", "start_date") + 1).alias("gap_days"),
        (F.col("start_date") < F.date_sub(F.lit(as_of), lookback_days)).alias(
            "needs_backfill"
        ),
    )


def compute_monthly_feed_overlap(
    tables: Mapping[Feed, DataFrame], zone: str = HOME_ZONE
) -> DataFrame:
    """Count user-days and distinct users per month and combination of feeds present."""
    flags = [f"has_{feed.name}" for feed in tables]
    feed_presence = union_by_name(
        table.select(
            "user_id",
            local_date_column(feed, zone).alias("date"),
            F.lit(True).alias(flag),
        )
        for flag, (feed, table) in zip(flags, tables.items(), strict=True)
    )
    return (
        aggregate_daily_max(feed_presence, flags)
        .fillna(False, flags)
        .groupBy(month_start("date").alias("month"), *flags)
        .agg(
            F.count("*").alias("user_days"), F.count_distinct("user_id").alias("users")
        )
    )


@query
def feed_gaps(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Report gaps in each user's daily series, flagging those the lookback can no longer fill.

    Any row covers its date, even if its values are null. Dates before a user's first row or after
    the last do not count as gaps.
    """
    return find_gaps(read_feeds(spark, data_dir, DAILY_FEEDS), as_of, lookback_days)


@query
def feed_overlap(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Report days covered by each combination of feeds, to show what a weigh-in-based view omits."""
    return compute_monthly_feed_overlap(read_feeds(spark, data_dir), zone)
