"""Data quality checks for stored weigh-ins that are likely wrong or deleted at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import HOME_ZONE
from vitalframe.functions.dates import local_date, month_start
from vitalframe.functions.numeric import is_finite
from vitalframe.functions.plausibility import clock_was_reset
from vitalframe.operators.daily import WEIGH_IN_ORDER
from vitalframe.operators.merge import (
    merge_batches,
    get_latest_rows,
    union_by_name,
    anti_join,
)
from vitalframe.operators.ordered import bucket_skewed_users, with_total_before
from vitalframe.operators.skew import salted_join, adaptive_skew_join
from vitalframe.schemas import WEIGHT
from vitalframe.sources.tables import read_table

OUTLIER_MARGIN = 0.25
MIN_MONTH_ROWS = 5


def find_missing_at_source(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Return stored weigh-ins missing from the user's latest batch but within its time range.

    Timestamps from a reset clock are excluded, because a single one would extend the range over
    the user's entire history.
    """
    stored = stored.filter(~clock_was_reset())
    batches = batches.filter(~clock_was_reset())
    latest_batch_ranges = (
        batches.groupBy("user_id", F.col("fetched_at").alias("checked_at"))
        .agg(
            F.min("measured_at").alias("first_at"),
            F.max("measured_at").alias("last_at"),
        )
        .groupBy("user_id")
        .agg(F.max(F.struct("checked_at", "first_at", "last_at")).alias("latest"))
        .select("user_id", "latest.*")
    )
    combined = union_by_name(
        [
            stored.select(*WEIGHT.key, "weight_kg"),
            batches.select(*WEIGHT.key, "fetched_at"),
        ]
    )
    return (
        salted_join(
            combined, latest_batch_ranges, ["user_id"], ["measured_at", "fetched_at"]
        )
        .filter(F.col("measured_at").between(F.col("first_at"), F.col("last_at")))
        .groupBy(*WEIGHT.key, "checked_at")
        .agg(
            F.count_if(F.isnull("fetched_at")).alias("stored_rows"),
            F.max(F.when(is_finite("weight_kg"), F.col("weight_kg"))).alias(
                "weight_kg"
            ),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .filter(
            (F.col("stored_rows") > 0) & ~F.equal_null("last_fetched_at", "checked_at")
        )
        .select(*WEIGHT.key, "stored_rows", "weight_kg", "checked_at")
    )


def find_orphaned_by_edits(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Return stale rows left after an upsert, with the measurement's new time as ``moved_to``.

    An edit at the source keeps the ``grpid`` but can change the timestamp. Upserts match on the
    timestamp, so the table ends up with a duplicate of the weigh-in.
    """
    group_key = ["user_id", "grpid"]
    latest = get_latest_rows(
        batches.filter(F.isnotnull("grpid")), group_key, "fetched_at"
    )
    latest_times = latest.groupBy(*group_key).agg(
        F.max("measured_at").alias("moved_to"), F.max("fetched_at").alias("checked_at")
    )
    refetched = adaptive_skew_join(
        merge_batches(stored, batches, WEIGHT.key), latest_times, group_key
    )
    return anti_join(refetched, latest, [*group_key, "measured_at"]).select(
        *group_key, "measured_at", "weight_kg", "moved_to", "checked_at"
    )


def find_weight_outliers(
    weigh_ins: DataFrame, zone: str = HOME_ZONE, margin: float = OUTLIER_MARGIN
) -> DataFrame:
    """Return weigh-ins that deviate by more than ``margin`` from the user's monthly lower median.

    The median is exact. It is computed from a cumulative count over the distinct weights, which
    are range-bucketed for skewed users.
    """
    group_key = ["user_id", "month"]
    weights = weigh_ins.filter(is_finite("weight_kg")).select(
        "user_id",
        month_start(local_date("measured_at", zone)).alias("month"),
        *WEIGH_IN_ORDER,
    )
    counts = weights.groupBy(*group_key, "weight_kg").count()
    bucket = bucket_skewed_users(weights, "weight_kg")
    cumulative_count = F.col("total_before") + F.col("count")
    medians = (
        with_total_before(counts, group_key, ["weight_kg"], bucket, "count")
        .filter(
            (F.col("total") >= MIN_MONTH_ROWS)
            & (cumulative_count * 2 >= F.col("total"))
        )
        .groupBy(*group_key)
        .agg(F.min("weight_kg").alias("median_kg"))
    )
    weight = F.col("weight_kg")
    median = F.col("median_kg")
    direction = F.when(weight > median * (1 + margin), "high").when(
        weight < median * (1 - margin), "low"
    )
    return (
        salted_join(weights, medians, group_key, WEIGH_IN_ORDER)
        .select("user_id", *WEIGH_IN_ORDER, "median_kg", direction.alias("direction"))
        .filter(F.col("direction").isNotNull())
    )


@query
def vanished_weigh_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored weigh-ins that the API no longer returns; upserts never delete them.

    A user's latest batch has a limited lookback, so only timestamps within its range are checked.
    """
    stored = read_table(spark, data_dir, WEIGHT.stored)
    return find_missing_at_source(stored, read_table(spark, data_dir, WEIGHT.incoming))


@query
def moved_weigh_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stale duplicates of weigh-ins whose timestamp was edited at the source."""
    stored = read_table(spark, data_dir, WEIGHT.stored)
    return find_orphaned_by_edits(stored, read_table(spark, data_dir, WEIGHT.incoming))


@query
def weigh_in_outliers(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """List outlier weigh-ins, such as values in pounds, typos or a guest using the scale.

    The baseline is the user's median for the calendar month; months with fewer than five weights
    are skipped.
    """
    return find_weight_outliers(read_table(spark, data_dir, WEIGHT.stored), zone)
