"""Impute sleep stages for nights that were recorded without them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import TRAINING_CUTOFF
from vitalframe.functions.numeric import sum_columns, clamp
from vitalframe.schemas import ASLEEP_STAGES, SLEEP, USER_DAY_KEY
from vitalframe.sources.scratch import materialize
from vitalframe.sources.tables import read_table

# Shrink each user's offset towards zero, as if they had this many additional average nights.
_PRIOR_NIGHTS = 2
# Sleep duration is clamped to this range so that the regression does not extrapolate beyond it.
_TYPICAL_SLEEP_MINUTES_RANGE = (120, 720)


def estimate_stages(sleep: DataFrame, cutoff: date) -> DataFrame:
    """Estimate minutes per stage for unstaged nights and held-out staged nights after ``cutoff``.

    A stage's share is a linear regression on sleep duration, fitted over all users, plus the
    user's shrunken mean residual. Only staged nights up to the cutoff are used for training.
    """
    minutes_asleep = F.col("minutes_asleep")
    stages = [F.col(name).cast("bigint") for name in ASLEEP_STAGES]
    is_staged = F.coalesce(
        (F.least(*stages) >= 0) & (sum_columns(stages) == minutes_asleep), F.lit(False)
    )
    nights = materialize(
        sleep.filter(minutes_asleep > 0)
        .groupBy(*USER_DAY_KEY)
        .agg(F.max(F.struct(minutes_asleep, *ASLEEP_STAGES)).alias("night"))
        .select(*USER_DAY_KEY, "night.*")
    )
    is_training = is_staged & (F.col("date") <= F.lit(cutoff))

    user_window = Window.partitionBy("user_id")
    shares = {}
    for name, population_share in _fit_population_shares(
        nights.filter(is_training)
    ).items():
        residual = F.when(is_training, F.col(name) / minutes_asleep - population_share)
        user_offset = F.sum(residual).over(user_window) / (
            F.count(residual).over(user_window) + _PRIOR_NIGHTS
        )
        share = F.greatest(
            population_share + F.coalesce(user_offset, F.lit(0.0)), F.lit(0.0)
        )
        shares[name.replace("minutes_", "est_")] = share
    total_share = sum_columns(map(F.col, shares))
    return (
        nights.withColumns(shares)
        .filter(~is_training)
        .select(
            *USER_DAY_KEY,
            minutes_asleep,
            is_staged.alias("held_out"),
            *(
                (minutes_asleep * F.col(name) / total_share).alias(name)
                for name in shares
            ),
        )
    )


def _fit_population_shares(training: DataFrame) -> dict[str, Column]:
    """Regress each stage's share on sleep duration and return the predictions, which sum to 1."""
    duration = clamp(F.col("minutes_asleep"), *_TYPICAL_SLEEP_MINUTES_RANGE)

    def fit_stage(name: str) -> Column:
        share = F.col(name) / F.col("minutes_asleep")
        fallback_share = F.coalesce(F.avg(share), F.lit(1 / len(ASLEEP_STAGES)))
        return F.array(
            F.coalesce(F.regr_intercept(share, duration), fallback_share),
            F.coalesce(F.regr_slope(share, duration), F.lit(0.0)),
        ).alias(name)

    coefficients = training.select(*map(fit_stage, ASLEEP_STAGES)).first().asDict()
    return {
        name: intercept + slope * duration
        for name, (intercept, slope) in coefficients.items()
    }


@query
def impute_sleep_stages(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate deep, light and REM minutes for nights that were recorded without stages.

    Staged nights after ``cutoff`` are estimated too and marked ``held_out``, so that the error can
    be measured.
    """
    return estimate_stages(read_table(spark, data_dir, SLEEP.stored), cutoff)
