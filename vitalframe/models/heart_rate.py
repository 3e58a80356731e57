"""Per-user resting heart rate baselines and daily predictions."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import TRAINING_CUTOFF
from vitalframe.functions.numeric import clamp
from vitalframe.functions.plausibility import HEART_RATE_RANGE, null_if_implausible
from vitalframe.models.linear import fit_linear
from vitalframe.operators.daily import (
    build_daily_signals,
    trailing_count,
    trailing_mean,
    user_days,
)
from vitalframe.schemas import DAILY_FEEDS, HEART, USER_DAY_KEY
from vitalframe.sources.scratch import materialize
from vitalframe.sources.tables import read_feeds

CLIP_DEVIATIONS = Fraction(5, 2)
MIN_CLIPPED_DAYS = 14

BASELINE_WINDOW_DAYS = 28
MIN_RECENT_DAYS = 7

_EXACT_INTEGER_TYPE = "decimal(38,0)"
# Log steps this far below the trailing mean suggest illness rather than a low-activity day.
_ACTIVITY_DROP_THRESHOLD = -0.4
# Lags, in days, used as features for each signal.
_LAGS = {"heart": (1, 2), "log_steps": (0, 1, 2), "sleep_hours": (0, 1)}


def compute_clipped_baselines(
    heart_days: DataFrame, num_stddevs: Fraction = CLIP_DEVIATIONS
) -> DataFrame:
    """Sigma-clip each user's daily heart rates until convergence.

    The loop runs within one row per user, over a histogram of distinct heart rates. Each iteration
    before convergence removes at least one bin, so the bin count bounds the number of iterations.
    """
    histograms = (
        heart_days.groupBy("user_id", "resting_hr")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").cast("int").alias("days"),
            F.collect_list(F.struct("resting_hr", "count")).alias("bins"),
        )
        .filter(F.col("days") >= MIN_CLIPPED_DAYS)
    )

    def clip_once(state: Column, iteration: Column) -> Column:
        inlier_bins = _sigma_clip_bins(state["bins"], num_stddevs)
        removed_any = (F.size(inlier_bins) < F.size(state["bins"])).cast("int")
        next_state = F.struct(
            inlier_bins.alias("bins"), (state["rounds"] + removed_any).alias("rounds")
        )
        return F.when(state["rounds"] == iteration, next_state).otherwise(state)

    initial_state = F.struct("bins", F.lit(0).alias("rounds"))
    final_state = F.aggregate(
        F.sequence(F.lit(0), F.size("bins")), initial_state, clip_once
    )
    return (
        histograms.select("user_id", "days", F.inline(F.array(final_state)))
        .withColumn("kept", _histogram_moments(F.col("bins")))
        .select(
            "user_id",
            "days",
            F.col("kept.n").cast("int").alias("kept_days"),
            "rounds",
            (F.col("kept.total").cast("double") / F.col("kept.n")).alias("baseline_hr"),
            F.array_min("bins.resting_hr").alias("low_hr"),
            F.array_max("bins.resting_hr").alias("high_hr"),
        )
    )


def _histogram_moments(
    bins: Column, finish: Callable[[Column], Column] | None = None
) -> Column:
    """Compute a histogram's count ``n``, ``total`` and sum of ``squares`` as exact integers."""

    def add_bin(acc: Column, bin_: Column) -> Column:
        value = bin_["resting_hr"].cast(_EXACT_INTEGER_TYPE)
        count = bin_["count"]
        return F.struct(
            (acc["n"] + count).alias("n"),
            (acc["total"] + value * count).alias("total"),
            (acc["squares"] + value * value * count).alias("squares"),
        )

    zeros = F.struct(
        *(
            F.lit(0).cast(_EXACT_INTEGER_TYPE).alias(name)
            for name in ("n", "total", "squares")
        )
    )
    return F.aggregate(bins, zeros, add_bin, finish)


def _sigma_clip_bins(bins: Column, num_stddevs: Fraction) -> Column:
    """Keep bins within ``num_stddevs`` standard deviations of the mean, using integer arithmetic."""
    max_z_squared = num_stddevs**2

    def filter_bins(moments: Column) -> Column:
        scaled_variance = (
            moments["n"] * moments["squares"] - moments["total"] * moments["total"]
        )

        def is_inlier(bin_: Column) -> Column:
            scaled_deviation = moments["n"] * bin_["resting_hr"] - moments["total"]
            return (
                scaled_deviation * scaled_deviation * max_z_squared.denominator
                <= scaled_variance * max_z_squared.numerator
            )

        return F.filter(bins, is_inlier)

    return _histogram_moments(bins, filter_bins)


def predict_heart_rates(signals: DataFrame, cutoff: date) -> DataFrame:
    """Predict heart rates after ``cutoff`` with one regression fitted on all users up to that date.

    The target is a day's deviation from the user's trailing mean. The features are lagged heart
    rate deviations and the deviations of steps and sleep from their own trailing means. Implausible
    readings (device faults) are excluded from all of these, and missing features are imputed as
    zero deviation.
    """
    cleaned_signals = {
        "heart": null_if_implausible("resting_hr"),
        "log_steps": F.log(null_if_implausible("steps")),
        "sleep_hours": null_if_implausible("minutes_asleep") / 60,
    }

    def mean_before(name: str, days: int) -> Column:
        return trailing_mean(F.col(name), days, 1)

    def lagged_deviation(name: str, lag: int) -> Column:
        value = (
            F.max(name).over(user_days().rangeBetween(-lag, -lag))
            if lag
            else F.col(name)
        )
        return value - F.col(f"usual_{name}")

    deviation_features = {
        **{
            f"{name}_{lag}": lagged_deviation(name, lag)
            for name, lags in _LAGS.items()
            for lag in lags
        },
        "heart_week": mean_before("heart", 7) - F.col("usual_heart"),
        "heart_year": mean_before("heart", 365) - F.col("usual_heart"),
    }
    features_df = materialize(
        signals.withColumns(cleaned_signals)
        .withColumns(
            {
                "recent_days": trailing_count(
                    F.col("resting_hr"), BASELINE_WINDOW_DAYS, 1
                ),
                "baseline_hr": mean_before("resting_hr", BASELINE_WINDOW_DAYS),
                **{
                    f"usual_{name}": mean_before(name, BASELINE_WINDOW_DAYS)
                    for name in cleaned_signals
                },
            }
        )
        .withColumns(deviation_features)
        .filter(
            F.col("resting_hr").isNotNull() & (F.col("recent_days") >= MIN_RECENT_DAYS)
        )
        .withColumn(
            "slump",
            F.least(F.col("log_steps_0") - _ACTIVITY_DROP_THRESHOLD, F.lit(0.0)),
        )
        .select(
            *USER_DAY_KEY,
            "resting_hr",
            "baseline_hr",
            "usual_heart",
            "slump",
            *deviation_features,
        )
    )
    is_training = F.col("date") <= F.lit(cutoff)
    target = cleaned_signals["heart"] - F.col("usual_heart")
    predicted_deviation = fit_linear(
        features_df.filter(is_training), [*deviation_features, "slump"], target
    )
    expected_hr = clamp(
        F.coalesce("usual_heart", "baseline_hr") + predicted_deviation,
        *HEART_RATE_RANGE,
    )
    return features_df.filter(~is_training).select(
        *USER_DAY_KEY, "resting_hr", "baseline_hr", expected_hr.alias("expected_hr")
    )


@query
def clipped_hr_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's baseline resting heart rate, excluding sick days and sensor faults.

    Days more than 2.5 standard deviations from the mean are removed iteratively until no outliers
    remain.
    """
    return compute_clipped_baselines(
        build_daily_signals(read_feeds(spark, data_dir, [HEART]))
    )


@query
def expected_resting_hr(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict resting heart rate from recent heart rate, activity and sleep.

    Returns one row per user-day after ``cutoff`` that has a heart rate reading and at least seven
    more in the preceding four weeks. ``baseline_hr`` is the simple mean of those earlier readings.
    """
    signals = build_daily_signals(
        read_feeds(spark, data_dir, DAILY_FEEDS), positive=True
    )
    return predict_heart_rates(signals, cutoff)
