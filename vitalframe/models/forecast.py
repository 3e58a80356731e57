"""A two-week forecast of daily steps from each user's level and weekly seasonality."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import TRAINING_CUTOFF
from vitalframe.functions.numeric import clamp
from vitalframe.operators.daily import build_daily_signals
from vitalframe.schemas import STEPS, USER_DAY_KEY
from vitalframe.sources.scratch import materialize
from vitalframe.sources.tables import read_feeds

log = logging.getLogger(__name__)

HORIZON_DAYS = 14
BASELINE_WINDOW_DAYS = 28
MIN_BASELINE_DAYS = 14

# Habits change over time, so the level is exponentially weighted with a two-week half-life.
_HALF_LIFE_DAYS = 14
# Number of zero-effect pseudo-observations used to shrink each weekday effect.
_PRIOR_DAYS = 2
# Deviations from the user's mean log steps are clipped to this magnitude.
_LOG_LIMIT = 1.2


def forecast_steps(
    step_days: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily steps after ``cutoff``, alongside a trailing-mean baseline and the actuals.

    Log steps are modelled as the user's current level plus their weekday effect. Working in log
    space targets the median of the skewed counts, which minimises absolute error.
    """
    age_days = F.datediff(F.lit(cutoff), "date")
    centred = F.col("centred")
    weekday_window = Window.partitionBy("user_id", "weekday")
    effect = F.sum(centred).over(weekday_window) / (
        F.count("*").over(weekday_window) + _PRIOR_DAYS
    )
    history = (
        step_days.filter(F.col("date") <= F.lit(cutoff))
        .withColumn("weekday", F.weekday("date"))
        .withColumn(
            "mean_log", F.avg(F.log("steps")).over(Window.partitionBy("user_id"))
        )
        .withColumn(
            "centred",
            clamp(F.log("steps") - F.col("mean_log"), -_LOG_LIMIT, _LOG_LIMIT),
        )
        .withColumn("effect", effect)
    )
    weight = F.pow(F.lit(0.5), age_days / _HALF_LIFE_DAYS)
    deseasonalized = F.col("mean_log") + centred - F.col("effect")
    recent_steps = F.when(age_days < BASELINE_WINDOW_DAYS, F.col("steps"))
    weekday_effects = [
        F.max(F.when(F.col("weekday") == day, F.col("effect"))) for day in range(7)
    ]
    user_models = (
        history.groupBy("user_id")
        .agg(
            F.count(recent_steps).alias("recent_days"),
            F.avg(recent_steps).alias("baseline_steps"),
            F.try_divide(F.sum(weight * deseasonalized), F.sum(weight)).alias("level"),
            F.array(*weekday_effects).alias("effects"),
        )
        .filter(F.col("recent_days") >= MIN_BASELINE_DAYS)
    )
    start_date = F.date_add(F.lit(cutoff), 1)
    end_date = F.date_add(F.lit(cutoff), horizon_days)
    day_effect = F.coalesce(F.get("effects", F.weekday("date")), F.lit(0.0))
    return (
        user_models.withColumn("date", F.explode(F.sequence(start_date, end_date)))
        .join(
            step_days.filter(F.col("date").between(start_date, end_date)),
            USER_DAY_KEY,
            "left",
        )
        .select(
            *USER_DAY_KEY,
            "baseline_steps",
            F.col("steps").alias("actual_steps"),
            F.exp(F.col("level") + day_effect).alias("forecast_steps"),
        )
    )


def compute_forecast_errors(forecasts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the mean absolute error of the forecast and baseline over days with actual steps."""
    actual = F.col("actual_steps")
    return forecasts.groupBy(*group_cols).agg(
        F.count(actual).alias("user_days"),
        F.avg(F.abs(F.col("forecast_steps") - actual)).alias("forecast_error"),
        F.avg(F.abs(F.col("baseline_steps") - actual)).alias("baseline_error"),
    )


def _read_step_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_daily_signals(read_feeds(spark, data_dir, [STEPS]), positive=True)


@query
def steps_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast two weeks of daily steps for each active user and log the overall errors."""
    forecasts = materialize(forecast_steps(_read_step_days(spark, data_dir), cutoff))
    log.info(
        "steps forecast from %s: %s",
        cutoff,
        compute_forecast_errors(forecasts).first().asDict(),
    )
    return forecasts


@query
def steps_forecast_errors(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Compute the steps forecast and baseline errors for each date in the forecast horizon."""
    return compute_forecast_errors(
        forecast_steps(_read_step_days(spark, data_dir), cutoff), "date"
    )
