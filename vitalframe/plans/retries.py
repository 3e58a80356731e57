"""Plan retry requests for rejected pulls. Runs do not retry automatically."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import LOOKBACK_DAYS, STATUS_DATE
from vitalframe.functions.statuses import UNAUTHORIZED, has_status
from vitalframe.operators.validation import validate_raw_responses
from vitalframe.plans.requests import plan_run
from vitalframe.schemas import COLLECTOR_KEY, PULL_KEY, RESPONSES, USERS
from vitalframe.sources.tables import read_table


def plan_retry_requests(
    users: DataFrame,
    validated_df: DataFrame,
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Plan a full new pull for each active user and feed whose latest pull was rejected.

    Unauthorized pulls are not retried, because they require the user to renew consent.
    """
    latest_pulls = (
        validated_df.groupBy(*PULL_KEY)
        .agg(
            ((F.count("reason") > 0) & ~F.some(has_status(UNAUTHORIZED))).alias(
                "worth_retry"
            )
        )
        .groupBy(*COLLECTOR_KEY)
        .agg(F.max_by("worth_retry", "fetched_at").alias("worth_retry"))
    )
    requests = plan_run(users, as_of, lookback_days)
    return requests.join(latest_pulls.filter("worth_retry"), COLLECTOR_KEY, "left_semi")


@query
def plan_retries(
    spark: SparkSession, data_dir: str, as_of: date = STATUS_DATE
) -> DataFrame:
    """Return retry requests for collectors whose latest pull was rejected."""
    validated_df = validate_raw_responses(read_table(spark, data_dir, RESPONSES))
    return plan_retry_requests(read_table(spark, data_dir, USERS), validated_df, as_of)
