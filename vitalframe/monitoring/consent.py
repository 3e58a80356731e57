"""Detect collectors that fetch without consent. Erasing their data is futile until they stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.functions.dates import utc_date
from vitalframe.functions.statuses import OK, has_status
from vitalframe.schemas import COLLECTOR_KEY, PULL_KEY, RESPONSES, USERS
from vitalframe.sources.tables import read_table


def find_unconsented_pulls(users: DataFrame, responses: DataFrame) -> DataFrame:
    """Summarize pulls made without consent, per collector and ``breach`` type.

    Returns the number of pulls, how many returned data, and the first and last pull time. Consent
    is checked against each pull's UTC date. Pulls are pre-aggregated by day before joining to the
    users table, so a runaway collector does not skew the join.
    """
    daily_pulls = (
        responses.groupBy(*PULL_KEY)
        .agg(F.some(has_status(OK)).alias("answered"))
        .groupBy(*COLLECTOR_KEY, utc_date("fetched_at").alias("day"))
        .agg(
            F.count("*").alias("pulls"),
            F.count_if("answered").alias("answered_pulls"),
            F.min("fetched_at").alias("first_pull_at"),
            F.max("fetched_at").alias("last_pull_at"),
        )
    )
    breach_type = (
        F.when(F.isnull("enrolled_on"), "unlisted")
        .when(F.col("day") >= F.col("withdrawn_on"), "withdrawn")
        .when(F.col("day") < F.col("enrolled_on"), "not_enrolled")
    )
    return (
        daily_pulls.join(users, "user_id", "left")
        .withColumn("breach", breach_type)
        .filter(F.isnotnull("breach"))
        .groupBy(*COLLECTOR_KEY, "breach")
        .agg(
            F.sum("pulls").alias("pulls"),
            F.sum("answered_pulls").alias("answered_pulls"),
            F.min("first_pull_at").alias("first_pull_at"),
            F.max("last_pull_at").alias("last_pull_at"),
        )
    )


@query
def consent_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report collectors that fetch for users who withdrew, have not enrolled or are not listed."""
    users = read_table(spark, data_dir, USERS)
    responses = read_table(spark, data_dir, RESPONSES)
    return find_unconsented_pulls(users, responses)
