"""Report the items that ingestion skips in otherwise valid responses.

Skipping is silent by design. If a service began to send '8,000' for every step count, no pull
would be rejected and the table would simply stop growing; this report surfaces such cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.functions.dates import utc_date
from vitalframe.operators.payloads import PARSERS_BY_FEED
from vitalframe.operators.validation import (
    deduplicate_responses,
    payload_column,
    with_validation_results,
)
from vitalframe.schemas import FEEDS, RESPONSES, Feed
from vitalframe.sources.tables import read_table


def count_item_outcomes(responses: DataFrame) -> DataFrame:
    """Count items and distinct users in valid responses, per feed, UTC pull date and outcome.

    An item is a daily series entry, a night of sleep, or a measure group.
    """

    def classify_items(feed: Feed) -> Column:
        outcomes = PARSERS_BY_FEED[feed].outcomes(F.col(payload_column(feed)))
        return F.when((F.col("feed") == feed.name) & F.isnull("reason"), outcomes)

    outcomes = F.coalesce(*map(classify_items, FEEDS)).alias("outcomes")
    return (
        deduplicate_responses(
            with_validation_results(responses).select(*RESPONSES.key, outcomes)
        )
        .withColumn("outcome", F.explode("outcomes"))
        .groupBy("feed", utc_date("fetched_at").alias("day"), "outcome")
        .agg(F.count("*").alias("items"), F.count_distinct("user_id").alias("users"))
    )


@query
def skipped_item_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of items that ingestion keeps, or skips without rejecting the pull.

    The outcomes are 'kept', 'undated', 'no_value' and 'unreadable'.
    """
    return count_item_outcomes(read_table(spark, data_dir, RESPONSES))
