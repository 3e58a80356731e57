"""Progress toward goals: target weights and the daily step goal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import STEP_GOAL
from vitalframe.functions.numeric import is_finite
from vitalframe.operators.daily import build_daily_signals, user_days
from vitalframe.operators.ordered import bucket_skewed_users, with_previous_non_null
from vitalframe.schemas import GOAL_CATEGORY, READING_CATEGORY, STEPS, WEIGHT
from vitalframe.sources.tables import read_feeds, read_table

MIN_STREAK_DAYS = 3


def compute_target_progress(weigh_ins: DataFrame) -> DataFrame:
    """Return each target weight with its starting weight and when it was reached or replaced."""
    measured_at = F.col("measured_at")
    goal_kg = F.col("goal_kg")
    reading_kg = F.col("reading_kg")

    def get_max_weight(category: int) -> Column:
        return F.max(F.when(F.col("category") == category, F.col("weight_kg")))

    events = (
        weigh_ins.filter(is_finite("weight_kg"))
        .filter(F.col("category").isin(READING_CATEGORY, GOAL_CATEGORY))
        .groupBy(*WEIGHT.key)
        .agg(
            get_max_weight(READING_CATEGORY).alias("reading_kg"),
            get_max_weight(GOAL_CATEGORY).alias("goal_kg"),
        )
    )
    new_target = F.when(
        goal_kg.isNotNull(), F.struct(measured_at.alias("set_at"), goal_kg)
    )
    timeline = with_previous_non_null(
        events,
        ["user_id"],
        "measured_at",
        bucket_skewed_users(weigh_ins, "measured_at"),
        {"earlier_kg": reading_kg, "earlier_target": new_target},
    )

    # Each event applies to both the previously active target and the target it sets, if any.
    target_events = timeline.withColumn(
        "target", F.explode(F.array("earlier_target", new_target))
    ).filter(F.col("target").isNotNull())
    is_target_start = measured_at == F.col("target.set_at")
    target_kg = F.col("target.goal_kg")
    targets = target_events.groupBy("user_id", "target").agg(
        F.max(F.when(is_target_start, F.coalesce(reading_kg, "earlier_kg"))).alias(
            "start_kg"
        ),
        F.min(F.when(goal_kg.isNotNull() & ~is_target_start, measured_at)).alias(
            "replaced_at"
        ),
        F.min(F.when(goal_kg.isNull() & (reading_kg <= target_kg), measured_at)).alias(
            "first_below"
        ),
        F.min(F.when(goal_kg.isNull() & (reading_kg >= target_kg), measured_at)).alias(
            "first_above"
        ),
    )
    is_loss_goal = target_kg <= F.col("start_kg")
    reached_at = F.when(is_loss_goal, F.col("first_below")).when(
        ~is_loss_goal, F.col("first_above")
    )
    return targets.select(
        "user_id", "target.*", "start_kg", "replaced_at", reached_at.alias("reached_at")
    )


def find_goal_streaks(
    signals: DataFrame, goal: int = STEP_GOAL, min_days: int = MIN_STREAK_DAYS
) -> DataFrame:
    """Find streaks of days with at least ``goal`` steps; ``is_best`` flags each user's longest."""
    # Gaps and islands: date minus row number is constant across consecutive dates.
    streak_key = F.date_sub("date", F.row_number().over(user_days()))
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("days"), "start_date")
    return (
        signals.filter(F.col("steps") >= goal)
        .withColumn("streak", streak_key)
        .groupBy("user_id", "streak")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            F.sum("steps").alias("total_steps"),
        )
        .filter(F.col("days") >= min_days)
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
        .drop("streak")
    )


@query
def weight_goal_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target weight with its starting weight and when it was first reached.

    A target at or below the starting weight is reached by a reading at or below the target; a
    higher target, by a reading at or above it. Readings count only until the next target is set.
    """
    return compute_target_progress(read_table(spark, data_dir, WEIGHT.stored))


@query
def step_goal_streaks(
    spark: SparkSession, data_dir: str, goal: int = STEP_GOAL
) -> DataFrame:
    """Return each user's streaks of consecutive days at or above the daily step goal.

    A streak requires at least three days, and a day without data ends it.
    """
    return find_goal_streaks(
        build_daily_signals(read_feeds(spark, data_dir, [STEPS])), goal
    )
