"""Lifestyle segmentation: k-means over users' mean steps, heart rate and sleep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.functions.numeric import sum_columns
from vitalframe.operators.daily import SIGNAL_COLUMNS, build_daily_signals
from vitalframe.schemas import DAILY_FEEDS
from vitalframe.sources.scratch import materialize
from vitalframe.sources.tables import read_feeds

NUM_SEGMENTS = 4
MIN_DAYS = 14

_MEAN_COLUMNS = [f"mean_{name}" for name in SIGNAL_COLUMNS]
# The fit has converged when an iteration reassigns at most this fraction of the users.
_CONVERGENCE_TOLERANCE = 0.01

Centroids = list[list[float]]


def build_user_profiles(signals: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Return the mean of each signal, for users with at least ``min_days`` days of every signal."""
    return (
        signals.groupBy("user_id")
        .agg(
            F.least(*map(F.count, SIGNAL_COLUMNS)).alias("days"),
            *(F.avg(name).alias(f"mean_{name}") for name in SIGNAL_COLUMNS),
        )
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


def assign_segments(profiles: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add ``segment`` using Lloyd's algorithm on standardized means; 0 has the fewest steps.

    Clusters are initialized from step-count quantiles instead of random centroids, which MLlib's
    k-means does not support. This makes the result reproducible, and never worse than plain
    quantile bucketing.
    """
    profiles = materialize(profiles)
    quantiles = [i / segments for i in range(1, segments)]
    num_users, thresholds, *stddevs = profiles.select(
        F.count("*"),
        F.percentile_approx("mean_steps", quantiles),
        *map(F.stddev_pop, _MEAN_COLUMNS),
    ).first()
    if not num_users:
        return profiles.withColumn("segment", F.lit(0))
    scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]

    previous = F.lit(-1)
    current = sum_columns(
        (F.col("mean_steps") > threshold).cast("int") for threshold in thresholds
    )
    # Each iteration lowers the sum of squared distances, so the loop terminates.
    while True:
        clusters = (
            profiles.select(
                *_MEAN_COLUMNS, current.alias("segment"), previous.alias("previous")
            )
            .groupBy("segment")
            .agg(
                F.array(*map(F.avg, _MEAN_COLUMNS)).alias("centre"),
                F.count_if(F.col("segment") != F.col("previous")).alias("moved"),
            )
            .collect()
        )
        centroids = [cluster.centre for cluster in sorted(clusters)]
        if len(centroids) < segments and (
            new_centroid := _find_farthest_profile(profiles, centroids, scales)
        ):
            centroids.append(new_centroid)
        elif (
            sum(cluster.moved for cluster in clusters)
            <= num_users * _CONVERGENCE_TOLERANCE
        ):
            break
        previous = current
        current = _nearest_centroid(centroids, scales)["segment"]
    return profiles.withColumn(
        "segment", _nearest_centroid(sorted(centroids), scales)["segment"]
    )


def _nearest_centroid(centroids: Centroids, scales: list[float]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``segment``)."""

    def distance_to(centroid: Column, index: Column) -> Column:
        offsets = [
            (F.col(name) - centroid[axis]) * scales[axis]
            for axis, name in enumerate(_MEAN_COLUMNS)
        ]
        distance = sum_columns(offset * offset for offset in offsets)
        return F.struct(distance.alias("distance"), index.alias("segment"))

    return F.array_min(F.transform(F.lit(centroids), distance_to))


def _find_farthest_profile(
    profiles: DataFrame, centroids: Centroids, scales: list[float]
) -> list[float]:
    """Return the profile farthest from its nearest centroid, to reseed an empty cluster.

    The result is empty if every profile coincides with a centroid.
    """
    farthest = F.max(
        F.struct(_nearest_centroid(centroids, scales)["distance"], *_MEAN_COLUMNS)
    )
    distance, *profile = profiles.select(farthest).first()[0]
    return profile if distance > 1e-18 else []


@query
def lifestyle_segments(
    spark: SparkSession, data_dir: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster users into segments by their mean steps, resting heart rate and sleep."""
    signals = build_daily_signals(
        read_feeds(spark, data_dir, DAILY_FEEDS), positive=True
    )
    return assign_segments(build_user_profiles(signals), segments)
