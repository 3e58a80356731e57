"""Per-user time series reports on daily signals.

The transformations take ``signals`` from ``build_daily_signals``, with one row per user and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import HIGH_HR_MARGIN, HOME_ZONE, MIN_BASELINE_DAYS
from vitalframe.functions.dates import week_start
from vitalframe.functions.numeric import exceeds_mean, snap_to_zero, sorted_quantile
from vitalframe.operators.daily import (
    SIGNAL_COLUMNS,
    build_daily_signals,
    get_daily_weights,
    trailing_count,
    trailing_sum,
    user_days,
)
from vitalframe.operators.merge import union_by_name
from vitalframe.schemas import DAILY_FEEDS, USER_DAY_KEY, WEIGHT
from vitalframe.sources.tables import read_feeds, read_table

ROLLING_WINDOW_DAYS = (7, 28)
BASELINE_WINDOW_DAYS = 28

CORRELATED_PAIRS = (
    ("steps", "resting_hr"),
    ("steps", "minutes_asleep"),
    ("minutes_asleep", "resting_hr"),
)
MAX_LAG_DAYS = 3
MIN_MATCHED_DAYS = 14

QUARTILES = {"lower_quartile": 0.25, "median_value": 0.5, "upper_quartile": 0.75}


def summarize_weeks(signals: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute totals and means per user and week, plus the previous calendar week's step total."""
    weekly_stats = (
        union_by_name([signals, weights])
        .groupBy("user_id", week_start("date").alias("week_start"))
        .agg(
            F.count("steps").cast("int").alias("step_days"),
            F.sum("steps").alias("total_steps"),
            F.avg("resting_hr").alias("mean_resting_hr"),
            F.avg("minutes_asleep").alias("mean_minutes_asleep"),
            F.count("weight_kg").cast("int").alias("weigh_days"),
            F.avg("weight_kg").alias("mean_weight_kg"),
        )
    )
    week_window = Window.partitionBy("user_id").orderBy(F.unix_date("week_start"))
    return weekly_stats.select(
        "user_id",
        "week_start",
        "step_days",
        "total_steps",
        F.max("total_steps")
        .over(week_window.rangeBetween(-7, -7))
        .alias("previous_total_steps"),
        "mean_resting_hr",
        "mean_minutes_asleep",
        "weigh_days",
        "mean_weight_kg",
    )


def compute_moving_averages(signals: DataFrame) -> DataFrame:
    """Compute rolling calendar-day counts and means per user, metric and day with a value."""
    # Sum steps as decimal: a running sum could overflow bigint even when every mean is in range.
    sum_inputs = {name: F.col(name) for name in SIGNAL_COLUMNS}
    sum_inputs["steps"] = F.col("steps").cast("decimal(19,0)")
    rolling_stats = {
        f"{metric}_{window_days}": F.struct(
            trailing_count(F.col(metric), window_days - 1).alias("days"),
            trailing_sum(sum_inputs[metric], window_days - 1)
            .cast("double")
            .alias("total"),
        )
        for metric in SIGNAL_COLUMNS
        for window_days in ROLLING_WINDOW_DAYS
    }

    def build_averages_struct(metric: str) -> Column:
        fields = [
            F.lit(metric).alias("metric"),
            "date",
            F.col(metric).cast("long").alias("value"),
        ]
        for window_days in ROLLING_WINDOW_DAYS:
            days = F.col(f"{metric}_{window_days}.days")
            total = F.col(f"{metric}_{window_days}.total")
            fields += [
                days.alias(f"days_{window_days}"),
                F.try_divide(total, days).alias(f"mean_{window_days}"),
            ]
        return F.struct(*fields)

    return (
        signals.withColumns(rolling_stats)
        .select(
            "user_id", F.inline(F.array(*map(build_averages_struct, SIGNAL_COLUMNS)))
        )
        .filter(F.col("value").isNotNull())
    )


def find_high_heart_rate_days(
    signals: DataFrame, margin: int = HIGH_HR_MARGIN
) -> DataFrame:
    """Find days with a resting heart rate at least ``margin`` above the prior 28-day mean."""
    total = F.col("baseline_total")
    days = F.col("baseline_days")
    return (
        signals.withColumns(
            {
                "baseline_total": trailing_sum(
                    F.col("resting_hr"), BASELINE_WINDOW_DAYS, 1
                ),
                "baseline_days": trailing_count(
                    F.col("resting_hr"), BASELINE_WINDOW_DAYS, 1
                ),
            }
        )
        .filter(
            (days >= MIN_BASELINE_DAYS)
            & exceeds_mean(F.col("resting_hr"), margin, total, days)
        )
        .select(
            *USER_DAY_KEY,
            "resting_hr",
            (total / days).alias("baseline_hr"),
            days,
            "steps",
            "minutes_asleep",
        )
    )


def compute_lagged_correlations(
    signals: DataFrame, max_lag_days: int = MAX_LAG_DAYS
) -> DataFrame:
    """Correlate ``x`` with ``y`` measured ``lag_days`` later, per user, signal pair and lag.

    Window functions supply the lead values, so all pairs and lags share one pass with no self-join.
    """
    lagged_pairs = [
        (x, y, lag) for x, y in CORRELATED_PAIRS for lag in range(max_lag_days + 1)
    ]
    lead_columns = {
        f"{y}_{lag}": (
            F.max(y).over(user_days().rangeBetween(lag, lag)) if lag else F.col(y)
        )
        for _, y, lag in lagged_pairs
    }
    observations = F.array(
        *(
            F.struct(
                F.lit(x).alias("x_metric"),
                F.lit(y).alias("y_metric"),
                F.lit(lag).alias("lag_days"),
                F.col(x).cast("double").alias("x"),
                F.col(f"{y}_{lag}").cast("double").alias("y"),
            )
            for x, y, lag in lagged_pairs
        )
    )
    # Avoid Spark's corr, which raises when either input has zero variance.
    correlation = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    return (
        signals.withColumns(lead_columns)
        .select("user_id", F.inline(observations))
        .dropna(subset=["x", "y"])
        .groupBy("user_id", "x_metric", "y_metric", "lag_days")
        .agg(
            F.count("*").cast("int").alias("days"),
            snap_to_zero(correlation).alias("correlation"),
        )
        .filter(F.col("days") >= MIN_MATCHED_DAYS)
    )


def compute_weekday_quartiles(signals: DataFrame) -> DataFrame:
    """Compute exact quartiles per user, metric and weekday.

    The collected lists stay small, growing by about 52 values per year.
    """
    values_by_metric = F.array(
        *(
            F.struct(
                F.lit(metric).alias("metric"),
                F.sort_array(F.collect_list(F.col(metric).cast("bigint"))).alias(
                    "values"
                ),
            )
            for metric in SIGNAL_COLUMNS
        )
    )
    values = F.col("values")
    return (
        signals.groupBy("user_id", (F.weekday("date") + 1).alias("weekday"))
        .agg(values_by_metric.alias("by_metric"))
        .select("user_id", "weekday", F.inline("by_metric"))
        .filter(F.size(values) > 0)
        .select(
            "user_id",
            "metric",
            "weekday",
            F.size(values).alias("days"),
            *(
                sorted_quantile(values, quantile).alias(name)
                for name, quantile in QUARTILES.items()
            ),
        )
    )


def _read_signals(
    spark: SparkSession, data_dir: str, positive: bool = False
) -> DataFrame:
    return build_daily_signals(read_feeds(spark, data_dir, DAILY_FEEDS), positive)


@query
def weekly_summary(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Summarize all four signals per user and week, with the previous week's steps.

    Weeks start on Monday. Zeros count as valid values; totals and means are null without data.
    """
    weights = get_daily_weights(read_table(spark, data_dir, WEIGHT.stored), zone)
    return summarize_weeks(_read_signals(spark, data_dir), weights)


@query
def rolling_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day and 28-day moving averages of steps, resting heart rate and sleep.

    Windows are in calendar days. Missing days are not treated as zero; ``days_7`` and ``days_28``
    give the number of values in each mean.
    """
    return compute_moving_averages(_read_signals(spark, data_dir))


@query
def resting_hr_alerts(
    spark: SparkSession, data_dir: str, margin: int = HIGH_HR_MARGIN
) -> DataFrame:
    """Find days when resting heart rate is well above the user's recent baseline.

    The baseline is the mean of the previous 28 days and requires at least 14 days of data. The
    day's steps and sleep are included as possible causes.
    """
    return find_high_heart_rate_days(_read_signals(spark, data_dir), margin)


@query
def signal_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each user's steps, sleep and heart rate at lags of up to three days.

    Returns one row per user, pair and lag with at least 14 matched days. Zeros are excluded because
    they mean the tracker was not worn.
    """
    return compute_lagged_correlations(_read_signals(spark, data_dir, positive=True))


@query
def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and the lower and upper quartiles of each signal per user and weekday."""
    return compute_weekday_quartiles(_read_signals(spark, data_dir))
