"""Data quality audits of the stored tables. Ingestion only validates types; these check the rest."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import HOME_ZONE
from vitalframe.functions.dates import utc_midnight
from vitalframe.functions.numeric import sum_columns
from vitalframe.functions.plausibility import (
    HEART_RATE_RANGE,
    MINUTES_RANGE,
    PERCENT_RANGE,
    WEIGHT_RANGE,
    clock_was_reset,
)
from vitalframe.operators.daily import local_date_column
from vitalframe.operators.merge import union_by_name
from vitalframe.schemas import ASLEEP_STAGES, HEART, SLEEP, STEPS, WEIGHT, Feed
from vitalframe.sources.tables import read_feeds


def find_duplicate_keys(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find keys with more than one row. ``variants`` above 1 means that the rows conflict."""

    def find_feed_duplicates(feed: Feed) -> DataFrame:
        key_at = utc_midnight("date") if feed.is_daily else F.col(feed.time_column)
        return (
            tables[feed]
            .groupBy(*feed.key, *feed.measures)
            .agg(
                F.count("*").alias("copies"), F.max("ingested_at").alias("ingested_at")
            )
            .groupBy(F.lit(feed.name).alias("feed"), "user_id", key_at.alias("key_at"))
            .agg(
                F.sum("copies").alias("copies"),
                F.count("*").alias("variants"),
                F.max("ingested_at").alias("last_ingested_at"),
            )
            .filter(F.col("copies") > 1)
        )

    return union_by_name(map(find_feed_duplicates, tables))


def build_validation_rules() -> dict[Feed, dict[str, Column]]:
    """Return, per feed and rule name, a condition that is true for rows violating the rule."""

    def is_out_of_range(name: str, bounds: tuple[int, int]) -> Column:
        return ~F.col(name).between(*bounds)

    sleep_out_of_range = [
        is_out_of_range(name, PERCENT_RANGE if name == "efficiency" else MINUTES_RANGE)
        for name in SLEEP.measures
    ]
    minutes_asleep = F.col("minutes_asleep")
    return {
        STEPS: {"steps_range": F.isnull("steps") | (F.col("steps") < 0)},
        HEART: {
            "heart_range": F.isnull("resting_hr")
            | is_out_of_range("resting_hr", HEART_RATE_RANGE)
        },
        SLEEP: {
            "sleep_range": F.greatest(*sleep_out_of_range),
            "asleep_over_in_bed": minutes_asleep > F.col("minutes_in_bed"),
            "stage_sum": sum_columns(
                F.col(name).cast("bigint") for name in ASLEEP_STAGES
            )
            != minutes_asleep,
        },
        WEIGHT: {
            "weight_range": F.isnull("weight_kg")
            | is_out_of_range("weight_kg", WEIGHT_RANGE),
            "clock_reset": clock_was_reset(),
        },
    }


def summarize_rule_violations(
    tables: Mapping[Feed, DataFrame], zone: str = HOME_ZONE
) -> DataFrame:
    """Count violating rows per user and rule, with the first and last date of violation."""
    rules = build_validation_rules()

    def find_feed_violations(feed: Feed) -> DataFrame:
        failed_rules = F.array(
            *(F.when(condition, name) for name, condition in rules[feed].items())
        )
        violations = (
            tables[feed]
            .withColumn("rule", F.explode(failed_rules))
            .filter(F.col("rule").isNotNull())
        )
        return violations.select(
            "user_id", "rule", local_date_column(feed, zone).alias("date")
        )

    return (
        union_by_name(map(find_feed_violations, tables))
        .groupBy("user_id", "rule")
        .agg(
            F.count("*").alias("bad_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


@query
def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the stored tables, which cause row fan-out in the daily view."""
    return find_duplicate_keys(read_feeds(spark, data_dir))


@query
def stored_value_audit(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Report impossible or inconsistent values that ingestion accepts, per user and rule."""
    return summarize_rule_violations(read_feeds(spark, data_dir), zone)
