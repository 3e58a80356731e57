"""Approximate population metrics, using sketches whose size is independent of the user count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import HOME_ZONE
from vitalframe.functions.dates import month_start
from vitalframe.functions.numeric import is_finite
from vitalframe.operators.daily import local_date_column
from vitalframe.operators.merge import union_by_name
from vitalframe.operators.skew import ensure_parallelism
from vitalframe.schemas import STEPS, USER_DAY_KEY, WEIGHT, Feed, TableSpec
from vitalframe.sources.scratch import new_scratch_path
from vitalframe.sources.store import StoredTable
from vitalframe.sources.tables import read_feeds, read_table

ACTIVE_USER_WINDOW_DAYS = (1, 7, 28)
PERCENTILES = (5, 25, 50, 75, 95)

# 2^14 HyperLogLog registers give a standard error of 0.8% at about 8 KB per day.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

ACTIVE_USER_SKETCHES = TableSpec(
    "active_user_sketches", {"date": "date", "users": "binary"}, key=("date",)
)


def sketch_active_users(
    steps: DataFrame, weigh_ins: DataFrame, zone: str = HOME_ZONE
) -> DataFrame:
    """Build one HyperLogLog sketch per date of the users with positive steps or a weigh-in."""
    active_user_days = union_by_name(
        [
            steps.filter(F.col("steps") > 0).select(*USER_DAY_KEY),
            weigh_ins.select("user_id", local_date_column(WEIGHT, zone).alias("date")),
        ]
    )
    # Hash the IDs first, because the sketch ignores empty strings.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_LG_CONFIG_K)
    return active_user_days.groupBy("date").agg(user_sketch.alias("users"))


def estimate_active_users(
    sketches: DataFrame, window_sizes: Sequence[int] = ACTIVE_USER_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct users over each trailing window, for every date that has a sketch."""
    age_days = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age_days < window_days, F.col("users")))
        ).alias(f"users_{window_days}")
        for window_days in window_sizes
    ]
    return (
        ensure_parallelism(sketches)
        .withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_sizes) - 1)))
        )
        .groupBy(F.date_add("date", age_days).alias("date"))
        .agg(F.some(age_days == 0).alias("sketched"), *estimates)
        .filter("sketched")
        .drop("sketched")
    )


def estimate_quantiles(
    tables: Mapping[Feed, DataFrame],
    percentiles: Sequence[int] = PERCENTILES,
    zone: str = HOME_ZONE,
) -> DataFrame:
    """Estimate monthly percentiles of each feed's primary metric over all stored rows."""
    metric_values = union_by_name(
        df.select(
            F.lit(feed.headline).alias("metric"),
            month_start(local_date_column(feed, zone)).alias("month"),
            F.col(feed.headline).cast("double").alias("value"),
        )
        for feed, df in tables.items()
    )
    estimates = F.percentile_approx(
        "value", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        metric_values.filter(is_finite("value"))
        .groupBy("metric", "month")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimate"))
        .withColumn("percent", F.lit(list(percentiles)))
        .select(
            "metric",
            "month",
            "value_count",
            F.inline(F.arrays_zip("percent", "estimate")),
        )
        .select("metric", "month", "percent", "value_count", "estimate")
    )


@query
def approx_active_users(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Estimate 1-day, 7-day and 28-day active users from stored daily sketches.

    A user is active on a day with positive steps or a weigh-in. The standard error is under one
    percent.
    """
    steps = read_table(spark, data_dir, STEPS.stored)
    weigh_ins = read_table(spark, data_dir, WEIGHT.stored)
    sketch_table = StoredTable(
        spark, new_scratch_path(spark, "store"), ACTIVE_USER_SKETCHES
    )
    sketch_table.overwrite(sketch_active_users(steps, weigh_ins, zone))
    return estimate_active_users(sketch_table.read())


@query
def approx_signal_quantiles(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Estimate monthly population percentiles of steps, resting heart rate, sleep and weight.

    ``value_count`` is exact. The rank error of each estimate is at most 0.1% of that count.
    """
    return estimate_quantiles(read_feeds(spark, data_dir), zone=zone)
