"""Rank weigh-ins within each local day to show which one the daily view keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import HOME_ZONE
from vitalframe.functions.dates import local_date
from vitalframe.operators.daily import WEIGH_IN_ORDER
from vitalframe.operators.ordered import bucket_skewed_users, with_total_before
from vitalframe.operators.skew import ROWS_PER_TASK, find_hot_keys
from vitalframe.schemas import WEIGHT
from vitalframe.sources.tables import read_table

_DAY_KEY = ["user_id", "local_date"]
_OUTPUT_COLUMNS = ["measured_at", "weight_kg", "grpid"]


def rank_weigh_ins(
    weigh_ins: DataFrame, zone: str = HOME_ZONE, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Rank each user's weigh-ins within a local day, newest first, starting at 1.

    Each user-day is a single window partition, unless it has more than ``rows_per_task`` rows.
    """
    dated_weigh_ins = weigh_ins.withColumn(
        "local_date", local_date("measured_at", zone)
    )
    hot_keys = F.broadcast(find_hot_keys(dated_weigh_ins, _DAY_KEY, rows_per_task))
    if hot_keys.isEmpty():
        return _rank_with_window(dated_weigh_ins)
    return _rank_with_window(
        dated_weigh_ins.join(hot_keys, _DAY_KEY, "left_anti")
    ).unionByName(
        _rank_skewed_days(
            dated_weigh_ins.join(hot_keys, _DAY_KEY, "left_semi"), rows_per_task
        )
    )


def _rank_with_window(weigh_ins: DataFrame) -> DataFrame:
    latest_first_window = Window.partitionBy(*_DAY_KEY).orderBy(
        *map(F.desc_nulls_last, WEIGH_IN_ORDER)
    )
    return weigh_ins.select(
        *_DAY_KEY,
        F.row_number().over(latest_first_window).alias("day_rank"),
        *_OUTPUT_COLUMNS,
    )


def _rank_skewed_days(weigh_ins: DataFrame, rows_per_task: int) -> DataFrame:
    """Rank the weigh-ins of skewed user-days across multiple tasks.

    Count duplicate rows, assign each group a rank range using a bucketed running total, then split
    the ranges into chunks that are repartitioned and exploded.
    """
    row_counts = weigh_ins.groupBy(*_DAY_KEY, *_OUTPUT_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    bucket = bucket_skewed_users(weigh_ins, "measured_at", rows_per_task)
    rank_ranges = with_total_before(
        row_counts, _DAY_KEY, WEIGH_IN_ORDER, bucket, "copies"
    ).withColumn("last_rank", F.col("total") - F.col("total_before"))
    first_rank = F.col("last_rank") - F.col("copies") + 1
    rank_chunks = rank_ranges.withColumn(
        "start", F.explode(F.sequence(first_rank, "last_rank", F.lit(rows_per_task)))
    )
    ranks = F.sequence(
        "start", F.least(F.col("start") + rows_per_task - 1, "last_rank")
    )
    num_partitions = weigh_ins.sparkSession.sparkContext.defaultParallelism
    return rank_chunks.repartition(num_partitions, *_DAY_KEY, "start").select(
        *_DAY_KEY,
        F.explode(ranks.cast("array<int>")).alias("day_rank"),
        *_OUTPUT_COLUMNS,
    )


@query
def rank_in_local_day(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Rank each local day's weigh-ins, newest first. The daily view keeps rank 1.

    Timestamp ties are broken by ``grpid``, then weight, both descending with nulls last.
    """
    return rank_weigh_ins(read_table(spark, data_dir, WEIGHT.stored), zone)
