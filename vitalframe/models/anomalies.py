"""Per-user anomaly scores for daily signals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.operators.daily import SIGNAL_COLUMNS, build_daily_signals
from vitalframe.schemas import DAILY_FEEDS, USER_DAY_KEY
from vitalframe.sources.tables import read_feeds

MIN_COMPLETE_DAYS = 30
# Added to the diagonal of the correlation matrix to keep it invertible.
RIDGE = 0.01


def compute_mahalanobis_scores(
    signals: DataFrame, min_days: int = MIN_COMPLETE_DAYS
) -> DataFrame:
    """Compute each complete day's squared Mahalanobis distance from the user's means.

    Fitting and scoring use windows with the same partitioning, so they share one shuffle.
    """
    user_window = Window.partitionBy("user_id")

    def standardize(name: str) -> Column:
        return F.try_divide(
            F.col(name) - F.avg(name).over(user_window),
            F.stddev_pop(name).over(user_window),
        )

    x, y, z = F.col("x"), F.col("y"), F.col("z")
    fitted = (
        signals.dropna(subset=SIGNAL_COLUMNS)
        .withColumns(
            {
                "days": F.count("*").over(user_window),
                **{
                    axis: standardize(name)
                    for axis, name in zip("xyz", SIGNAL_COLUMNS, strict=True)
                },
            }
        )
        .filter((F.col("days") >= min_days) & (x + y + z).isNotNull())
        .withColumns(
            {
                "xy": F.avg(x * y).over(user_window),
                "xz": F.avg(x * z).over(user_window),
                "yz": F.avg(y * z).over(user_window),
            }
        )
    )
    # LDL decomposition: each signal contributes its squared residual given the preceding signals,
    # divided by its conditional variance.
    diagonal = 1 + RIDGE
    xy = F.col("xy")
    xz = F.col("xz")
    yz = F.col("yz")
    y_residual = y - xy / diagonal * x
    y_variance = diagonal - xy * xy / diagonal
    yz_partial_cov = yz - xy * xz / diagonal
    z_residual = z - xz / diagonal * x - yz_partial_cov / y_variance * y_residual
    z_variance = (
        diagonal - xz * xz / diagonal - yz_partial_cov * yz_partial_cov / y_variance
    )
    score = (
        x * x / diagonal
        + y_residual * y_residual / y_variance
        + z_residual * z_residual / z_variance
    )
    return fitted.select(*USER_DAY_KEY, *SIGNAL_COLUMNS, score.alias("score"))


@query
def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each day's combination of steps, heart rate and sleep is for the user.

    Requires 30 days with all three signals. Scores average about 3, and about 1% of days exceed 11
    for normally distributed data.
    """
    signals = build_daily_signals(
        read_feeds(spark, data_dir, DAILY_FEEDS), positive=True
    )
    return compute_mahalanobis_scores(signals)
