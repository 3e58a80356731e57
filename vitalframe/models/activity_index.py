"""A daily population step index, adjusted for which users wore a tracker.

Steps are modelled as a per-date level plus a per-user offset, with a ridge penalty on the offsets.
Given the levels, a user's optimal offset is their residual sum divided by (days + ridge).
Substituting this back gives a linear system in the levels alone::

    (diag(users) - overlap) @ levels = target

``overlap[d, e]`` is the sum of 1 / (days + ridge) over the users active on both dates. The matrix
is never materialized: the conjugate gradient method only needs matrix-vector products, each of
which is one distributed sum.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.operators.daily import build_daily_signals
from vitalframe.operators.summation import sum_statistics
from vitalframe.schemas import STEPS
from vitalframe.sources.scratch import cached
from vitalframe.sources.tables import read_feeds

OFFSET_RIDGE = 10.0

_TOLERANCE = 1e-13


def compute_adjusted_daily_steps(
    step_days: DataFrame, ridge: float = OFFSET_RIDGE
) -> DataFrame:
    """Return ``users``, ``mean_steps`` and the fitted level ``adjusted_steps`` for each date."""
    user_histories = step_days.groupBy("user_id").agg(
        F.collect_list(F.struct("date", "steps")).alias("days"),
        (F.sum(F.col("steps").cast("double")) / (F.count("*") + ridge)).alias(
            "shrunk_mean"
        ),
    )
    with cached(user_histories):
        daily_stats = (
            user_histories.select(F.inline("days"), "shrunk_mean")
            .groupBy("date")
            .agg(
                F.count("*").alias("users"),
                F.avg("steps").alias("mean_steps"),
                F.sum(F.col("steps") - F.col("shrunk_mean")).alias("target"),
            )
            .toArrow()
            .sort_by("date")
        )
        sorted_dates, user_counts, target = (
            daily_stats[name].to_numpy() for name in ("date", "users", "target")
        )
        wear_dates = user_histories.select(F.col("days.date").alias("dates"))
        levels = _conjugate_gradient(
            lambda x: user_counts * x
            - _multiply_by_overlap_matrix(x, wear_dates, sorted_dates, ridge),
            target,
            user_counts,
        )
    index_table = daily_stats.drop_columns("target").append_column(
        "adjusted_steps", pa.array(levels)
    )
    return step_days.sparkSession.createDataFrame(index_table)


def _entries(
    batch: pa.RecordBatch, sorted_dates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the user index and date index of each user-day in the batch."""
    dates = batch["dates"]
    user_idx = np.repeat(np.arange(len(dates)), dates.value_lengths().to_numpy())
    return user_idx, np.searchsorted(
        sorted_dates, dates.flatten().to_numpy(zero_copy_only=False)
    )


def _multiply_by_overlap_matrix(
    x: np.ndarray, wear_dates: DataFrame, sorted_dates: np.ndarray, ridge: float
) -> np.ndarray:
    def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
        user_idx, date_idx = _entries(batch, sorted_dates)
        shrunk_means = np.bincount(user_idx, x[date_idx]) / (
            np.bincount(user_idx) + ridge
        )
        return np.bincount(
            date_idx, shrunk_means[user_idx], minlength=len(sorted_dates)
        )

    return sum_statistics(wear_dates, multiply_batch, len(sorted_dates))


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Solve a positive definite system from matrix-vector products and a diagonal preconditioner."""
    solution, residual = np.zeros_like(target), target
    direction = residual / preconditioner
    error = initial_error = residual @ direction
    while error > initial_error * _TOLERANCE**2:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, previous_error = residual @ (residual / preconditioner), error
        direction = residual / preconditioner + error / previous_error * direction
    return solution


@query
def population_activity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily population step index, adjusted for which users wore a tracker that day.

    A simple mean is biased upward on days when only highly active users wear their trackers.
    ``adjusted_steps`` corrects for this selection bias.
    """
    return compute_adjusted_daily_steps(
        build_daily_signals(read_feeds(spark, data_dir, [STEPS]), positive=True)
    )
