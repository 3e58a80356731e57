"""Weight time series: resampling, smoothing and activity between weigh-ins.

The transformations take ``weights_df`` from ``get_daily_weights`` and ``signals_df`` from
``build_daily_signals``, both of which have one row per user and day.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import HOME_ZONE
from vitalframe.functions.numeric import snap_to_zero, sorted_quantile
from vitalframe.operators.daily import (
    build_daily_signals,
    get_daily_weights,
    collect_sorted_by_date,
    user_days,
)
from vitalframe.operators.merge import union_by_name
from vitalframe.schemas import DAILY_FEEDS, STEPS, USER_DAY_KEY, WEIGHT
from vitalframe.sources.tables import read_feeds, read_table

MAX_INTERPOLATED_GAP = 30
DAILY_DECAY_FACTOR = 0.9
MIN_TREND_DAYS = 5


def forward_fill_weights(weights_df: DataFrame, steps_df: DataFrame) -> DataFrame:
    """Attach the latest weight on or before each day in the stored steps table.

    The as-of join is a single pass over both inputs in date order, with weights first on ties.
    """
    daily_steps_df = steps_df.groupBy(*USER_DAY_KEY).agg(F.max("steps").alias("steps"))
    weigh_in = F.struct("weight_kg", F.col("date").alias("weighed_on")).alias("weighed")
    timeline_df = union_by_name(
        [daily_steps_df, weights_df.select(*USER_DAY_KEY, weigh_in)]
    )
    as_of_window = Window.partitionBy("user_id").orderBy("date", F.isnull("weighed"))
    return (
        timeline_df.withColumn(
            "known", F.last("weighed", ignorenulls=True).over(as_of_window)
        )
        .filter(F.isnull("weighed"))
        .select(*USER_DAY_KEY, "steps", "known.*")
        .withColumn("weight_age_days", F.datediff("date", "weighed_on"))
    )


def interpolate_weights(
    weights_df: DataFrame, max_gap_days: int = MAX_INTERPOLATED_GAP
) -> DataFrame:
    """Linearly interpolate the missing dates between weights at most ``max_gap_days`` apart."""
    segments_df = weights_df.withColumns(
        {
            "gap": F.datediff(F.lead("date").over(user_days()), "date"),
            "next_kg": F.lead("weight_kg").over(user_days()),
        }
    )
    gap = F.col("gap")
    day_offset = F.col("step")
    weight = F.col("weight_kg")
    day_offsets = F.sequence(
        F.lit(0), F.when(gap <= max_gap_days, gap - 1).otherwise(0)
    )
    interpolated_weight = weight + (F.col("next_kg") - weight) * day_offset / gap
    return segments_df.withColumn("step", F.explode(day_offsets)).select(
        "user_id",
        F.date_add("date", day_offset).alias("date"),
        F.when(day_offset == 0, weight)
        .otherwise(interpolated_weight)
        .alias("weight_kg"),
        (day_offset > 0).alias("interpolated"),
    )


def smooth_weights(
    weights_df: DataFrame, retention: float = DAILY_DECAY_FACTOR
) -> DataFrame:
    """Add ``trend_kg``, an exponential moving average with a daily decay factor of ``retention``.

    Unrolling the recurrence gives the sum of each earlier day's contribution, decayed by its age.
    Decaying all contributions to a common reference date turns this into a cumulative sum. A single
    reference date would underflow, so the series is split into eras of a few years, each with its
    own reference date, and the decayed totals of completed eras are added to the result.
    """
    if not 0 < retention < 1:
        raise ValueError("retention must lie between 0 and 1")
    era_days = math.ceil(-50 / math.log10(retention))
    epoch_day = F.unix_date("date")
    era_end = F.col("era_end")
    user_window = user_days()

    def decay(days: Column) -> Column:
        return F.pow(F.lit(retention), days)

    alpha = 1 - F.coalesce(
        decay(epoch_day - F.lag(epoch_day).over(user_window)), F.lit(0.0)
    )
    era_window = Window.partitionBy("user_id", "era_end").orderBy("date")
    era_total = F.when(
        F.lead(era_end).over(user_window) != era_end, F.struct("era_end", "era_sum")
    )
    era_sums_df = (
        weights_df.withColumn("era_end", (F.floor(epoch_day / era_days) + 1) * era_days)
        .withColumn(
            "contribution", alpha * F.col("weight_kg") * decay(era_end - epoch_day)
        )
        .withColumn("era_sum", F.sum("contribution").over(era_window))
        .withColumn("closing", era_total)
        .withColumn(
            "finished_eras",
            F.collect_list("closing").over(
                user_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    trend = F.aggregate(
        "finished_eras",
        F.col("era_sum") / decay(era_end - epoch_day),
        lambda acc, era: acc + era["era_sum"] * decay(epoch_day - era["era_end"]),
    )
    return era_sums_df.select(*USER_DAY_KEY, "weight_kg", trend.alias("trend_kg"))


def compute_quarterly_slopes(
    weights_df: DataFrame, min_days: int = MIN_TREND_DAYS
) -> DataFrame:
    """Compute the Theil-Sen slope per user and calendar quarter, in kilograms per week.

    A quarter has at most 92 daily weights, so the pairwise slopes are computed and sorted in an
    array column instead of being exploded into rows.
    """
    days = F.col("days")

    def pairwise_slopes(later: Column, index: Column) -> Column:
        return F.transform(
            F.slice(days, 1, index),
            lambda earlier: (later["weight_kg"] - earlier["weight_kg"])
            / F.datediff(later["date"], earlier["date"]),
        )

    return (
        weights_df.groupBy("user_id", F.trunc("date", "quarter").alias("quarter_start"))
        .agg(collect_sorted_by_date("weight_kg").alias("days"))
        .filter(F.size(days) >= min_days)
        .withColumn(
            "slopes", F.sort_array(F.flatten(F.transform(days, pairwise_slopes)))
        )
        .select(
            "user_id",
            "quarter_start",
            F.size(days).alias("weigh_days"),
            snap_to_zero(7 * sorted_quantile(F.col("slopes"), 0.5)).alias(
                "kg_per_week"
            ),
        )
    )


def aggregate_activity_by_interval(
    weights_df: DataFrame, signals_df: DataFrame
) -> DataFrame:
    """Aggregate signals over each interval between consecutive daily weights (end exclusive).

    Each day is assigned to its interval in a single window pass, which avoids a range join.
    """
    weigh_in_date = F.when(F.col("weight_kg").isNotNull(), F.col("date"))
    intervals_df = (
        union_by_name([weights_df, signals_df])
        .withColumn("from_date", F.max(weigh_in_date).over(user_days()))
        .filter(F.col("from_date").isNotNull())
        .groupBy("user_id", "from_date")
        .agg(
            F.max("weight_kg").alias("weight_kg"),
            F.count("steps").cast("int").alias("step_days"),
            F.sum("steps").alias("total_steps"),
            F.avg("resting_hr").alias("mean_resting_hr"),
            F.avg("minutes_asleep").alias("mean_minutes_asleep"),
        )
    )
    interval_window = Window.partitionBy("user_id").orderBy("from_date")
    return intervals_df.select(
        "user_id",
        "from_date",
        F.lead("from_date").over(interval_window).alias("to_date"),
        (F.lead("weight_kg").over(interval_window) - F.col("weight_kg")).alias(
            "change_kg"
        ),
        "step_days",
        "total_steps",
        "mean_resting_hr",
        "mean_minutes_asleep",
    ).filter(F.col("to_date").isNotNull())


def read_daily_weights(spark: SparkSession, data_dir: str, zone: str) -> DataFrame:
    return get_daily_weights(read_table(spark, data_dir, WEIGHT.stored), zone)


@query
def weight_carried_forward(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Return each day of step data with the most recent weight as of that day.

    The weight may be arbitrarily old (see ``weight_age_days``) but is never from a later day.
    """
    steps_df = read_table(spark, data_dir, STEPS.stored)
    return forward_fill_weights(read_daily_weights(spark, data_dir, zone), steps_df)


@query
def weight_interpolated(
    spark: SparkSession,
    data_dir: str,
    zone: str = HOME_ZONE,
    max_gap_days: int = MAX_INTERPOLATED_GAP,
) -> DataFrame:
    """Resample irregular weigh-ins to a daily series, linearly interpolating short gaps."""
    return interpolate_weights(read_daily_weights(spark, data_dir, zone), max_gap_days)


@query
def smoothed_weight(
    spark: SparkSession,
    data_dir: str,
    zone: str = HOME_ZONE,
    retention: float = DAILY_DECAY_FACTOR,
) -> DataFrame:
    """Return daily weights with an exponential moving average that accounts for irregular gaps."""
    return smooth_weights(read_daily_weights(spark, data_dir, zone), retention)


@query
def weight_trend(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Return an outlier-robust rate of weight change per user and quarter.

    ``kg_per_week`` is the median pairwise slope of the quarter's daily weights. Quarters with
    fewer than five daily weights are excluded.
    """
    return compute_quarterly_slopes(read_daily_weights(spark, data_dir, zone))


@query
def activity_between_weigh_ins(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Return each weight change with steps, heart rate and sleep since the previous weigh-in."""
    signals_df = build_daily_signals(read_feeds(spark, data_dir, DAILY_FEEDS))
    return aggregate_activity_by_interval(
        read_daily_weights(spark, data_dir, zone), signals_df
    )
