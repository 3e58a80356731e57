"""Sleep debt and sleep stage distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.functions.dates import month_start
from vitalframe.functions.numeric import sum_columns
from vitalframe.operators.daily import build_daily_signals, user_days
from vitalframe.schemas import SLEEP, USER_DAY_KEY
from vitalframe.sources.tables import read_feeds, read_table

REQUIRED_SLEEP_MINUTES = 420
_STAGES = ("deep", "light", "rem", "wake")


def add_running_sleep_debt(
    nights_df: DataFrame, needed_minutes: int = REQUIRED_SLEEP_MINUTES
) -> DataFrame:
    """Add ``debt_minutes`` and ``nights_in_debt`` for each night. Debt is floored at zero.

    A cumulative sum floored at zero equals the unbounded cumulative sum minus its running minimum,
    so the recurrence can be computed with window functions alone.
    """
    user_window = user_days()
    balance = F.col("balance")
    night_number = F.col("night")
    last_debt_free_night = F.max(
        F.when(F.col("debt_minutes") == 0, night_number).otherwise(0)
    ).over(user_window)
    shortfall = needed_minutes - F.col("minutes_asleep")
    return (
        nights_df.withColumns(
            {
                "balance": F.sum(shortfall).over(user_window),
                "night": F.row_number().over(user_window),
            }
        )
        .withColumn(
            "debt_minutes",
            balance - F.least(F.min(balance).over(user_window), F.lit(0)),
        )
        .withColumn("nights_in_debt", night_number - last_debt_free_night)
        .drop("balance", "night")
    )


def compute_stage_shares(sleep_df: DataFrame) -> DataFrame:
    """Return total nights, nights with valid stages and each stage's share per user and month."""
    stage_minutes = [F.col(f"minutes_{stage}").cast("bigint") for stage in _STAGES]
    has_valid_stages = (F.least(*stage_minutes) >= 0) & (sum_columns(stage_minutes) > 0)
    stages = F.struct(
        *(m.alias(stage) for m, stage in zip(stage_minutes, _STAGES, strict=True))
    )
    nights_df = sleep_df.groupBy(*USER_DAY_KEY).agg(
        F.max(F.when(has_valid_stages, stages)).alias("stages")
    )
    stage_totals = {stage: F.sum(f"stages.{stage}") for stage in _STAGES}
    total_minutes = sum_columns(stage_totals.values())
    return nights_df.groupBy("user_id", month_start("date").alias("month")).agg(
        F.count("*").cast("int").alias("nights"),
        F.count("stages").cast("int").alias("staged_nights"),
        *(
            (total / total_minutes).alias(f"{stage}_share")
            for stage, total in stage_totals.items()
        ),
    )


@query
def sleep_debt(
    spark: SparkSession, data_dir: str, needed_minutes: int = REQUIRED_SLEEP_MINUTES
) -> DataFrame:
    """Return each user's running sleep debt, which short nights increase and long nights reduce.

    Nights without a positive sleep duration are skipped and leave the debt unchanged.
    """
    nights_df = build_daily_signals(read_feeds(spark, data_dir, [SLEEP]), positive=True)
    return add_running_sleep_debt(nights_df, needed_minutes)


@query
def sleep_stage_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly deep, light, REM and wake shares, and the count of nights with stage data."""
    return compute_stage_shares(read_table(spark, data_dir, SLEEP.stored))
