"""Plan backfill requests for missing dates older than the lookback window."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import LOOKBACK_DAYS, RUN_DATE
from vitalframe.operators.coverage import collect_covered_dates, find_date_gaps
from vitalframe.plans.requests import (
    build_daily_requests,
    has_withdrawn,
    with_endpoints,
)
from vitalframe.schemas import DAILY_FEEDS, REQUEST_KEY, USERS, Feed
from vitalframe.sources.tables import read_feeds, read_table


def plan_backfill_requests(
    users: DataFrame,
    tables: Mapping[Feed, DataFrame],
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build requests for missing dates from a user's first lookback window up to the current one.

    Feeds with no stored rows for a user are skipped, assuming the user does not own the device. No
    request spans more dates than a regular request.
    """
    consenting_users = users.filter(~has_withdrawn(as_of)).select(
        "user_id", "enrolled_on"
    )
    # Treat the exclusive bounds as covered dates, so gaps at either end of the range are detected.
    lower_bound = F.date_sub("enrolled_on", lookback_days + 1)
    upper_bound = F.date_sub(F.lit(as_of), lookback_days)
    dates_in_range = F.filter(
        "dates", lambda day: (day > lower_bound) & (day < upper_bound)
    )
    gaps = find_date_gaps(
        F.concat(F.array(lower_bound), dates_in_range, F.array(upper_bound))
    )
    coverage_df = collect_covered_dates(tables).join(consenting_users, "user_id")
    return with_endpoints(
        build_daily_requests(
            coverage_df.select("user_id", "feed", F.inline(gaps)), lookback_days + 1
        )
    )


@query
def plan_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the requests that backfill missing dates older than the regular lookback window."""
    users = read_table(spark, data_dir, USERS)
    tables = read_feeds(spark, data_dir, DAILY_FEEDS)
    return plan_backfill_requests(users, tables, as_of, lookback_days).select(
        *REQUEST_KEY, "path"
    )
