"""Track revisions to daily values across successive fetches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import HOME_ZONE
from vitalframe.functions.dates import local_date
from vitalframe.operators.merge import union_by_name
from vitalframe.operators.ordered import (
    bucket_skewed_users,
    with_previous_non_null,
    with_run_numbers,
)
from vitalframe.schemas import DAILY_FEEDS, STEPS, USER_DAY_KEY, Feed, TableSpec
from vitalframe.sources.scratch import new_scratch_path
from vitalframe.sources.store import StoredTable
from vitalframe.sources.tables import read_batches, read_table

STEPS_HISTORY = TableSpec(
    "steps_history",
    {
        "user_id": "string",
        "date": "date",
        "version": "int",
        "steps": "bigint",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "observations": "bigint",
    },
    key=("user_id", "date", "version"),
    dated_by="date",
)


def build_steps_history(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of daily step counts, with each version's validity period."""
    combined = stored.withColumnRenamed("ingested_at", "fetched_at").unionByName(
        batches
    )
    observations = (
        combined.filter(F.col("steps").isNotNull())
        .groupBy(*USER_DAY_KEY, "fetched_at")
        .agg(F.max("steps").alias("steps"))
    )
    bucket = bucket_skewed_users(combined, "fetched_at")
    return (
        with_run_numbers(observations, USER_DAY_KEY, ["fetched_at"], bucket, "steps")
        .groupBy(*USER_DAY_KEY, F.col("run").cast("int").alias("version"), "steps")
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.max_by("next_at", "fetched_at").alias("valid_to"),
            F.count("*").alias("observations"),
        )
    )


def compute_revision_lags(
    batches: Mapping[Feed, DataFrame], zone: str = HOME_ZONE
) -> DataFrame:
    """Count refetches and revisions per feed and age in days, with the cumulative revision share."""
    key = [*USER_DAY_KEY, "feed"]
    combined = union_by_name(
        table.withColumns({"feed": F.lit(feed.name), "value": F.col(feed.headline)})
        for feed, table in batches.items()
    )
    readings = combined.groupBy(*key, "fetched_at").agg(F.max("value").alias("value"))
    bucket = bucket_skewed_users(combined, "fetched_at")
    # Wrap the value in a struct to distinguish a previous null from no previous reading.
    with_previous = with_previous_non_null(
        readings, key, "fetched_at", bucket, {"earlier": F.struct("value")}
    )
    counts_by_age = (
        with_previous.filter(F.col("earlier").isNotNull())
        .groupBy(
            "feed", F.datediff(local_date("fetched_at", zone), "date").alias("age_days")
        )
        .agg(
            F.count("*").alias("refetches"),
            F.count_if(~F.col("value").eqNullSafe(F.col("earlier.value"))).alias(
                "revisions"
            ),
        )
    )
    feed_window = Window.partitionBy("feed")
    running_total = F.sum("revisions").over(feed_window.orderBy("age_days"))
    return counts_by_age.withColumn(
        "caught_share",
        F.try_divide(running_total, F.sum("revisions").over(feed_window)),
    )


@query
def steps_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each day's step count, preserving the values that upserts overwrite.

    A version is valid from ``valid_from`` until the value next changes, and ``valid_to`` is null
    for the current version. Reverting to an earlier value creates a new version.
    """
    stored = read_table(spark, data_dir, STEPS.stored)
    history = StoredTable(spark, new_scratch_path(spark, "store"), STEPS_HISTORY)
    history.overwrite(
        build_steps_history(stored, read_table(spark, data_dir, STEPS.incoming))
    )
    return history.read()


@query
def revision_lag_profile(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Report how late revisions to daily values arrive, to help size the lookback window.

    Returns one row per feed and age in days. ``caught_share`` is the fraction of the feed's
    revisions that a lookback of that length would have captured.
    """
    return compute_revision_lags(read_batches(spark, data_dir, DAILY_FEEDS), zone)
