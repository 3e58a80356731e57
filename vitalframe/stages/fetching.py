"""Stage-by-stage queries that plan requests for users and land the responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import RUN_DATE
from vitalframe.jobs.fetch import simulate_fetch_run
from vitalframe.operators.validation import filter_by_feeds
from vitalframe.plans.requests import (
    build_lookback_ranges,
    split_ranges,
    with_endpoints,
)
from vitalframe.schemas import (
    FEEDS,
    HEART,
    REQUEST_KEY,
    RESPONSES,
    SLEEP,
    STEPS,
    USERS,
    WEIGHT,
)
from vitalframe.sources.tables import read_table


@query
def lookback_window(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the date range that a run refetches for each active user."""
    return build_lookback_ranges(read_table(spark, data_dir, USERS), as_of)


@query
def day_fanout(spark: SparkSession, data_dir: str, as_of: date = RUN_DATE) -> DataFrame:
    """Explode the lookback into one row per active user and date, as the sleep feed requires."""
    days_df = split_ranges(lookback_window(spark, data_dir, as_of), 1)
    return days_df.select("user_id", F.col("start_date").alias("date"))


@query
def format_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the HTTP call for each distinct request in the response log, for manual replay."""
    responses_df = filter_by_feeds(read_table(spark, data_dir, RESPONSES), FEEDS)
    has_date_range = F.isnotnull("start_date") & F.isnotnull("end_date")
    complete_df = responses_df.filter(has_date_range | (F.col("feed") == WEIGHT.name))
    return with_endpoints(complete_df.select(*REQUEST_KEY).distinct())


@query
def source_steps(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Fetch and land only the steps feed, one date range per user, from the recording."""
    return simulate_fetch_run(spark, data_dir, as_of, [STEPS])


@query
def source_heart(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Fetch and land only the heart feed, one date range per user, from the recording."""
    return simulate_fetch_run(spark, data_dir, as_of, [HEART])


@query
def source_sleep(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Fetch and land only the sleep feed, one request per user and night, from the recording."""
    return simulate_fetch_run(spark, data_dir, as_of, [SLEEP])


@query
def source_weight(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Fetch and land only the weight feed, one undated request per user, from the recording."""
    return simulate_fetch_run(spark, data_dir, as_of, [WEIGHT])
