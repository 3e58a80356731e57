"""Change point detection for each user's daily steps, using binary segmentation."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.operators.daily import build_daily_signals, collect_sorted_by_date
from vitalframe.schemas import STEPS
from vitalframe.sources.tables import read_feeds

MIN_SEGMENT_DAYS = 14
MIN_SHIFT_STEPS = 1_500

_CHANGE_POINTS_SCHEMA = (
    "ARRAY<STRUCT<position: INT, depth: INT, mean_before: DOUBLE, mean_after: DOUBLE>>"
)


def detect_level_shifts(
    step_days: DataFrame,
    min_days: int = MIN_SEGMENT_DAYS,
    min_shift: int = MIN_SHIFT_STEPS,
) -> DataFrame:
    """Return each user's change points, with the split depth and the means before and after.

    Each series has one value per date and is collected into a single array, so the recursion needs
    no shuffle.
    """

    @F.pandas_udf(_CHANGE_POINTS_SCHEMA)
    def find_change_points(series: pd.Series) -> pd.Series:
        return series.map(
            lambda steps: list(_run_binary_segmentation(steps, min_days, min_shift))
        )

    return (
        step_days.groupBy("user_id")
        .agg(collect_sorted_by_date("steps").alias("days"))
        .select(
            "user_id",
            F.col("days.date").alias("dates"),
            F.inline(find_change_points("days.steps")),
        )
        .select(
            "user_id",
            F.get("dates", "position").alias("change_date"),
            "depth",
            "mean_before",
            "mean_after",
        )
    )


def _run_binary_segmentation(
    steps: np.ndarray, min_days: int, min_shift: int
) -> Iterator[dict]:
    """Yield the splits that minimise squared error while the means differ by ``min_shift`` or more."""
    fits_int64 = int(steps.max()) * len(steps) ** 2 < 2**63
    prefix_sums = (
        np.concatenate([[0], steps]).astype(np.int64 if fits_int64 else object).cumsum()
    )
    stack = [(0, len(steps), 1)]
    while stack:
        start, end, depth = stack.pop()
        positions = np.arange(start + min_days, end - min_days + 1)
        if not positions.size:
            continue
        left_sums = prefix_sums[positions] - prefix_sums[start]
        right_sums = prefix_sums[end] - prefix_sums[positions]
        # The means differ by contrast / pair_counts, and the reduction in squared error is
        # proportional to contrast**2 / pair_counts.
        pair_counts = (positions - start) * (end - positions)
        contrast = abs(left_sums * (end - positions) - right_sums * (positions - start))
        gain = contrast.astype(float) ** 2 / pair_counts
        candidates = np.flatnonzero(gain >= gain.max() * (1 - 1e-12))
        best_idx = max(
            candidates,
            key=lambda i: Fraction(int(contrast[i]) ** 2, int(pair_counts[i])),
        )
        if contrast[best_idx] >= min_shift * pair_counts[best_idx]:
            position = int(positions[best_idx])
            yield {
                "position": position,
                "depth": depth,
                "mean_before": int(left_sums[best_idx]) / (position - start),
                "mean_after": int(right_sums[best_idx]) / (end - position),
            }
            stack += [(start, position, depth + 1), (position, end, depth + 1)]


@query
def step_change_points(
    spark: SparkSession, data_dir: str, min_shift: int = MIN_SHIFT_STEPS
) -> DataFrame:
    """Find the dates on which a user's daily steps shifted to a new level.

    A change point requires 14 active days on each side, with means at least ``min_shift`` apart.
    ``depth`` 1 is the top-level split of the whole series.
    """
    step_days = build_daily_signals(read_feeds(spark, data_dir, [STEPS]), positive=True)
    return detect_level_shifts(step_days, min_shift=min_shift)
