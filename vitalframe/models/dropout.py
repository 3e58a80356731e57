"""Dropout (churn) prediction: the risk that a user stops wearing their tracker."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import TRAINING_CUTOFF
from vitalframe.models.linear import fit_logistic
from vitalframe.operators.daily import (
    build_daily_signals,
    trailing_count,
    trailing_mean,
    user_days,
)
from vitalframe.schemas import STEPS
from vitalframe.sources.scratch import materialize
from vitalframe.sources.tables import read_feeds

WINDOW_DAYS = 28

_SNAPSHOT_INTERVAL_DAYS = 7
_FEATURES = [
    "log_idle_days",
    "was_idle",
    "wear_last_week",
    "wear_last_month",
    "step_decline",
]


def build_wear_snapshots(step_days: DataFrame, cutoff: date) -> DataFrame:
    """Build weekly point-in-time snapshots of recently active users, ending on ``cutoff``.

    Each snapshot is based on the last active day on or before ``seen_on``, and its features use no
    later activity. Only the ``dropped_out`` label uses future data.
    """

    def wear_rate(days: int) -> Column:
        tenure_days = F.datediff("date", F.min("date").over(user_days())) + 1
        return trailing_count(F.col("steps"), days - 1) / F.least(
            tenure_days, F.lit(days)
        )

    # Users walk less in the two weeks before dropping out than in the preceding eight weeks.
    step_decline = trailing_mean(F.log("steps"), 69, 14) - trailing_mean(
        F.log("steps"), 13
    )
    active_days = step_days.withColumns(
        {
            "next_active": F.lead("date").over(user_days()),
            "recent_dates": F.collect_list("date").over(
                user_days().rangeBetween(1 - WINDOW_DAYS, 0)
            ),
            "wear_last_week": wear_rate(7),
            "wear_last_month": wear_rate(WINDOW_DAYS),
            "step_decline": step_decline,
        }
    )
    idle_days = F.col("idle_days")
    seen_on = F.col("seen_on")
    days_to_next_snapshot = F.pmod(
        F.datediff(F.lit(cutoff), "date"), _SNAPSHOT_INTERVAL_DAYS
    )
    snapshot_offsets = F.sequence(
        days_to_next_snapshot, F.lit(WINDOW_DAYS - 1), F.lit(_SNAPSHOT_INTERVAL_DAYS)
    )
    days_to_return = F.coalesce(
        F.datediff("next_active", seen_on), F.lit(WINDOW_DAYS + 1)
    )
    dates_in_window = F.filter(
        "recent_dates", lambda day: F.datediff(seen_on, day) < WINDOW_DAYS
    )
    return (
        active_days.withColumn("idle_days", F.explode(snapshot_offsets))
        .withColumn("seen_on", F.date_add("date", idle_days))
        .filter((seen_on <= F.lit(cutoff)) & (days_to_return > 0))
        .withColumns({"log_idle_days": F.log1p(idle_days), "was_idle": idle_days > 0})
        .select(
            "user_id",
            seen_on,
            F.size(dates_in_window).alias("active_days"),
            idle_days,
            (days_to_return > WINDOW_DAYS).alias("dropped_out"),
            *_FEATURES,
        )
    )


def score_dropout(step_days: DataFrame, cutoff: date) -> DataFrame:
    """Score each recently active user's risk of no activity in the four weeks after ``cutoff``.

    To avoid label leakage, training uses only snapshots whose outcome was known by the cutoff.
    """
    snapshots = materialize(build_wear_snapshots(step_days, cutoff))
    train_df = snapshots.filter(
        F.col("seen_on") <= F.date_sub(F.lit(cutoff), WINDOW_DAYS)
    )
    risk = fit_logistic(train_df, _FEATURES, F.col("dropped_out"))
    return snapshots.filter(F.col("seen_on") == F.lit(cutoff)).select(
        "user_id", "active_days", "idle_days", "dropped_out", risk.alias("risk")
    )


@query
def dropout_risk(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each user is about to stop wearing their tracker.

    Returns one row per user with steps in the four weeks up to ``cutoff``. ``dropped_out`` is the
    observed outcome and is not used to compute the risk.
    """
    return score_dropout(
        build_daily_signals(read_feeds(spark, data_dir, [STEPS]), positive=True), cutoff
    )
