"""Plan the API requests for a regular run.

Devices sync late and the services revise historical data, so every run refetches the full lookback
window and relies on the upsert to replace changed rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import LOOKBACK_DAYS, RUN_DATE
from vitalframe.functions.dates import dates_between
from vitalframe.schemas import FEEDS, REQUEST_KEY, SLEEP, USERS, WEIGHT, Feed
from vitalframe.sources.tables import read_table

# API endpoints.
RANGE_PATH = "/1/user/%s/activities/%s/date/%s/%s.json"
NIGHT_PATH = "/1.2/user/%s/sleep/date/%s.json"
WEIGHT_PATH = "/measure"
WEIGHT_FORM = "action=getmeas&meastype=1"


def has_withdrawn(as_of: date) -> Column:
    """Return whether a user withdrew consent on or before ``as_of``. Never null."""
    return F.col("withdrawn_on").isNotNull() & (F.col("withdrawn_on") <= F.lit(as_of))


def build_lookback_ranges(
    users: DataFrame, as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the lookback window (``user_id, start_date, end_date``) of users active on ``as_of``."""
    run_date = F.lit(as_of)
    return users.filter(
        (F.col("enrolled_on") <= run_date) & ~has_withdrawn(as_of)
    ).select(
        "user_id",
        F.date_sub(run_date, lookback_days).alias("start_date"),
        run_date.alias("end_date"),
    )


def split_ranges(ranges: DataFrame, max_days: Column | int) -> DataFrame:
    """Split each date range into chunks of at most ``max_days`` dates, aligned to its start.

    A range that ends before it starts produces no rows.
    """
    start_dates = dates_between(F.col("start_date"), F.col("end_date"), max_days)
    return ranges.withColumn("start_date", F.explode(start_dates)).withColumn(
        "end_date", F.least("end_date", F.date_add("start_date", F.lit(max_days) - 1))
    )


def build_daily_requests(ranges: DataFrame, max_days: int) -> DataFrame:
    """Split daily feed date ranges into requests. The sleep API allows one night per request."""
    return split_ranges(
        ranges, F.when(F.col("feed") == SLEEP.name, 1).otherwise(max_days)
    )


def with_endpoints(requests: DataFrame) -> DataFrame:
    """Add the HTTP ``method``, ``path`` and ``form`` of each request."""
    is_weight = F.col("feed") == WEIGHT.name
    path = (
        F.when(is_weight, WEIGHT_PATH)
        .when(
            F.col("feed") == SLEEP.name,
            _format_template(NIGHT_PATH, "user_id", "start_date"),
        )
        .otherwise(
            _format_template(RANGE_PATH, "user_id", "feed", "start_date", "end_date")
        )
    )
    return requests.select(
        *REQUEST_KEY,
        F.when(is_weight, "POST").otherwise("GET").alias("method"),
        path.alias("path"),
        F.when(is_weight, WEIGHT_FORM).alias("form"),
    )


def plan_run(
    users: DataFrame,
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Build all requests for a run on ``as_of``. Requires no shuffle."""
    if lookback_days < 0:
        raise ValueError("lookback_days must not be negative")
    ranges = build_lookback_ranges(users, as_of, lookback_days).withColumn(
        "feed", F.explode(F.lit([feed.name for feed in feeds]))
    )
    is_weight = F.col("feed") == WEIGHT.name
    null_date = F.lit(None).cast("date")
    weight_requests = ranges.filter(is_weight).withColumns(
        {"start_date": null_date, "end_date": null_date}
    )
    daily_requests = build_daily_requests(ranges.filter(~is_weight), lookback_days + 1)
    return with_endpoints(daily_requests.unionByName(weight_requests))


def _format_template(template: str, *columns: str) -> Column:
    return F.format_string(template, *(F.col(name).cast("string") for name in columns))


@query
def plan_requests(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the requests covering the lookback window for all active users and all four feeds.

    Steps and heart each need one request for the whole range, sleep needs one per night, and
    weight needs a single request with no date range.
    """
    return plan_run(read_table(spark, data_dir, USERS), as_of, lookback_days)
