"""Match users with similar weekly step profiles, for fair comparisons and challenges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.operators.daily import build_daily_signals
from vitalframe.operators.neighbours import find_nearest_neighbours
from vitalframe.schemas import STEPS
from vitalframe.sources.tables import read_feeds

PEERS_PER_USER = 5


def build_weekly_step_profiles(daily_steps: DataFrame) -> DataFrame:
    """Return each user's mean steps per weekday as a Monday-to-Sunday ``profile`` array.

    Users without data for all seven weekdays are dropped.
    """
    weekday_means = [
        F.avg(F.when(F.weekday("date") == day, F.col("steps"))) for day in range(7)
    ]
    profiles = daily_steps.groupBy("user_id").agg(
        F.array(*weekday_means).alias("profile")
    )
    return profiles.filter(F.forall("profile", lambda mean: mean.isNotNull()))


def find_nearest_peers(
    daily_steps: DataFrame, peers: int = PEERS_PER_USER
) -> DataFrame:
    """Find each user's exact nearest neighbours by Euclidean distance between step profiles."""
    neighbours = find_nearest_neighbours(
        build_weekly_step_profiles(daily_steps).toDF("id", "position"), peers
    )
    return neighbours.withColumnsRenamed({"id": "user_id", "peer": "peer_id"})


@query
def similar_users(
    spark: SparkSession, data_dir: str, peers: int = PEERS_PER_USER
) -> DataFrame:
    """Match every user with the peers (five by default) whose weekly step profile is closest."""
    return find_nearest_peers(
        build_daily_signals(read_feeds(spark, data_dir, [STEPS]), positive=True), peers
    )
