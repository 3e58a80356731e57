"""Stage-by-stage queries that build the daily view from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import HOME_ZONE
from vitalframe.operators.daily import local_date_column, get_last_daily_weigh_ins
from vitalframe.operators.merge import union_by_name
from vitalframe.schemas import DAILY_FEEDS, USER_DAY_KEY, WEIGHT
from vitalframe.sources.tables import read_feeds, read_table
from vitalframe.views.daily_health import (
    VIEW_MEASURES,
    join_daily_feeds,
    sort_by_user_and_date_desc,
)


@query
def local_date(spark: SparkSession, data_dir: str, zone: str = HOME_ZONE) -> DataFrame:
    """Return every weigh-in with its local date in the given time zone."""
    return read_table(spark, data_dir, WEIGHT.stored).select(
        *WEIGHT.key, local_date_column(WEIGHT, zone).alias("local_date"), "weight_kg"
    )


@query
def latest_per_day(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Return the latest weight for each user and local date."""
    return get_last_daily_weigh_ins(read_table(spark, data_dir, WEIGHT.stored), zone)


@query
def project_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the daily feeds, selecting only the columns used by the daily view."""
    return union_by_name(
        df.select(F.lit(feed.name).alias("feed"), *USER_DAY_KEY, *VIEW_MEASURES[feed])
        for feed, df in read_feeds(spark, data_dir, DAILY_FEEDS).items()
    )


@query
def join_left_daily(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Left join the daily weigh-ins to the three daily feeds. The result is unordered."""
    weigh_ins_df = latest_per_day(spark, data_dir, zone)
    return join_daily_feeds(weigh_ins_df, read_feeds(spark, data_dir, DAILY_FEEDS))


@query
def sort_newest_first(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Sort the daily weigh-ins in the view's order: by user, then by date descending."""
    return sort_by_user_and_date_desc(latest_per_day(spark, data_dir, zone))
