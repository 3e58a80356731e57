"""Collector health reports, computed from the raw response log without parsing any bodies."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import HOME_ZONE, STATUS_DATE
from vitalframe.functions.dates import MICROS_PER_SECOND, SECONDS_PER_HOUR, utc_date
from vitalframe.functions.statuses import (
    OK,
    THROTTLED,
    UNAUTHORIZED,
    has_status,
    request_failed,
)
from vitalframe.operators.daily import local_date_column
from vitalframe.operators.merge import union_by_name
from vitalframe.operators.ordered import (
    bucket_skewed_users,
    with_run_numbers,
    with_total_before,
)
from vitalframe.schemas import (
    COLLECTOR_KEY,
    PULL_KEY,
    RESPONSES,
    STEPS,
    USERS,
    WEIGHT,
    Feed,
)
from vitalframe.sources.tables import read_feeds, read_table

MIN_STREAK_PULLS = 2
HEAVY_PERCENT = 2


def build_freshness_report(
    users: DataFrame,
    responses: DataFrame,
    tables: Mapping[Feed, DataFrame],
    as_of: date,
    zone: str = HOME_ZONE,
) -> DataFrame:
    """Return the latest stored date, last pull and last successful pull per user and feed."""
    latest_dates = union_by_name(
        df.groupBy("user_id")
        .agg(F.max(feed.time_column).alias(feed.time_column))
        .select(
            "user_id",
            F.lit(feed.name).alias("feed"),
            local_date_column(feed, zone).alias("last_date"),
        )
        for feed, df in tables.items()
    )
    latest_pulls = (
        responses.groupBy(*PULL_KEY)
        .agg(F.every(has_status(OK)).alias("ok"))
        .groupBy(*COLLECTOR_KEY)
        .agg(
            F.max("fetched_at").alias("last_pull_at"),
            F.max(F.when(F.col("ok"), F.col("fetched_at"))).alias("last_ok_at"),
        )
    )
    feed_names = F.lit([feed.name for feed in tables])
    return (
        users.select("user_id", F.explode(feed_names).alias("feed"))
        .join(latest_dates, COLLECTOR_KEY, "left")
        .join(latest_pulls, COLLECTOR_KEY, "left")
        .select(
            *COLLECTOR_KEY,
            F.col("last_date").alias("last_data_date"),
            F.datediff(F.lit(as_of), "last_date").alias("days_behind"),
            "last_pull_at",
            "last_ok_at",
        )
    )


def find_failure_streaks(
    responses: DataFrame, min_pulls: int = MIN_STREAK_PULLS
) -> DataFrame:
    """Find each collector's runs of consecutive failed pulls and when it recovered from them."""
    pulls = responses.groupBy(*PULL_KEY).agg(
        F.some(request_failed()).alias("failed"),
        F.some(has_status(UNAUTHORIZED)).alias("unauthorized"),
    )
    bucket = bucket_skewed_users(responses, "fetched_at")
    return (
        with_run_numbers(pulls, COLLECTOR_KEY, ["fetched_at"], bucket, "failed")
        .filter("failed")
        .groupBy(*COLLECTOR_KEY, "run")
        .agg(
            F.min("fetched_at").alias("first_failed_at"),
            F.max("fetched_at").alias("last_failed_at"),
            F.count("*").alias("failed_pulls"),
            F.count_if("unauthorized").alias("unauthorized_pulls"),
            F.max_by("next_at", "fetched_at").alias("recovered_at"),
        )
        .filter(F.col("failed_pulls") >= min_pulls)
        .drop("run")
    )


def compute_peak_hourly_requests(responses: DataFrame) -> DataFrame:
    """Compute the peak request count in any one-hour sliding window, per user and service.

    Each request emits +1 at its timestamp and -1 an hour later, so the load is a running sum. To
    avoid skew, a runaway collector is split into buckets by row count, however short its burst.
    """
    service = F.when(F.col("feed") == WEIGHT.name, WEIGHT.service).otherwise(
        STEPS.service
    )
    is_arrival = F.col("change") > 0
    offset_micros = F.when(is_arrival, 0).otherwise(
        SECONDS_PER_HOUR * MICROS_PER_SECOND
    )

    def to_load_events(requests: DataFrame) -> DataFrame:
        events = requests.withColumn("change", F.explode(F.lit([1, -1])))
        return events.withColumn("at", F.unix_micros("fetched_at") + offset_micros)

    load_deltas = (
        to_load_events(responses.select(*RESPONSES.key, "http_status").distinct())
        .groupBy("user_id", service.alias("service"), "at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(is_arrival).alias("requests"),
            F.count_if(is_arrival & has_status(THROTTLED)).alias("throttled"),
        )
    )
    bucket = bucket_skewed_users(to_load_events(responses), "at")
    return (
        with_total_before(load_deltas, ["user_id", "service"], ["at"], bucket, "change")
        .withColumn("load", F.col("total_before") + F.col("change"))
        .filter(F.col("requests") > 0)
        .groupBy("user_id", "service")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("throttled").alias("throttled"),
            F.max("load").alias("peak_requests"),
            F.timestamp_micros(F.min_by("at", F.struct(-F.col("load"), "at"))).alias(
                "peak_at"
            ),
        )
    )


def find_heavy_pollers(responses: DataFrame, percent: int = HEAVY_PERCENT) -> DataFrame:
    """Find users who account for at least ``percent`` percent of a UTC day's raw responses.

    Map-side aggregation makes exact counts as cheap as a sketch. At most ``100 // percent`` users
    can reach the threshold, so each task only emits that many top users per day.
    """
    counts = responses.groupBy(utc_date("fetched_at").alias("day"), "user_id").agg(
        F.count("*").alias("estimated_rows")
    )
    rank_window = Window.partitionBy("day").orderBy(F.desc("estimated_rows"))
    candidates = counts.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= 100 // percent
    )
    totals = counts.groupBy("day").agg(F.sum("estimated_rows").alias("day_rows"))
    return (
        candidates.drop("place")
        .join(totals, "day")
        .filter(F.col("estimated_rows") * 100 >= F.col("day_rows") * percent)
    )


@query
def feed_freshness(
    spark: SparkSession, data_dir: str, as_of: date = STATUS_DATE
) -> DataFrame:
    """Report data freshness and the collector's last run, per user and feed.

    Every user in the users table gets four rows. A pull is successful if all its responses have
    status 200.
    """
    users = read_table(spark, data_dir, USERS)
    responses = read_table(spark, data_dir, RESPONSES)
    return build_freshness_report(users, responses, read_feeds(spark, data_dir), as_of)


@query
def pull_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report collectors that fail repeatedly, e.g. after a revoked grant, and when they recovered.

    Returns one row per run of at least two failed pulls. A pull failed if any request timed out or
    got an error status; ``recovered_at`` is null while the run is ongoing.
    """
    return find_failure_streaks(read_table(spark, data_dir, RESPONSES))


@query
def request_rate_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's peak hourly requests per service, to keep collectors within rate limits.

    ``peak_at`` is the end of the earliest one-hour sliding window with ``peak_requests`` requests.
    """
    return compute_peak_hourly_requests(read_table(spark, data_dir, RESPONSES))


@query
def approx_heavy_pollers(
    spark: SparkSession, data_dir: str, percent: int = HEAVY_PERCENT
) -> DataFrame:
    """Report the accounts that generate a disproportionate share of each day's raw responses."""
    return find_heavy_pollers(read_table(spark, data_dir, RESPONSES), percent)
