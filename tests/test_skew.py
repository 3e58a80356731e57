"""Skew-aware operators match their plain equivalents and distribute hot keys across tasks."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    frame,
    get_physical_plan,
    make_response_row,
    session_settings,
    collect_tuples,
    utc,
)
from vitalframe.monitoring import collectors
from vitalframe.operators import ordered
from vitalframe.operators.merge import get_latest_rows, anti_join
from vitalframe.operators.ordered import (
    with_previous_non_null,
    with_run_numbers,
    with_total_before,
)
from vitalframe.operators.skew import salted_join, tiled_join, ensure_parallelism
from vitalframe.schemas import RESPONSES
from vitalframe.session import create_local_dataframe

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
BLOCK_WIDTHS = [1, 7, 1_000]


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    records = [
        {
            "key": rng.choice(["hot", "hot", "warm", ""]),
            "at": at,
            "value": rng.choice([1, 2, None]),
        }
        for at in range(-60, 60)
    ]
    return create_local_dataframe(spark, records, "key string, at int, value int")


def ordered_window():
    return Window.partitionBy("key").orderBy("at")


def make_blocks(width: int):
    """Return a block ID column. The empty key gets a null ID, so it is not split into blocks."""
    return F.when(F.col("key") != "", F.floor(F.col("at") / width))


def make_skewed_df(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 60_000, numPartitions=12).select(key.alias("key"), "id")


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_running_totals_are_independent_of_block_width(rows, width):
    rows = rows.fillna(0)
    actual = with_total_before(rows, ["key"], ["at"], make_blocks(width), "value")
    total_before = F.sum("value").over(ordered_window()) - F.col("value")
    expected = rows.select(
        "*", total_before, F.sum("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(actual, collect_tuples(expected))


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_previous_non_null_value_carries_across_blocks(rows, width):
    actual = with_previous_non_null(
        rows, ["key"], "at", make_blocks(width), {"earlier": F.col("value")}
    )
    previous_value = F.lag("value").over(ordered_window())
    expected = rows.withColumn("earlier", previous_value).withColumn(
        "earlier", F.last("earlier", ignorenulls=True).over(ordered_window())
    )
    assert_same_rows(actual, collect_tuples(expected))


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_run_numbers_continue_across_blocks(rows, width):
    actual = with_run_numbers(rows, ["key"], ["at"], make_blocks(width), "value")
    is_run_start = ~F.struct("value").eqNullSafe(
        F.lag(F.struct("value")).over(ordered_window())
    )
    expected = rows.withColumn("begins", is_run_start).select(
        *rows.columns,
        F.count_if("begins").over(ordered_window()),
        F.lead("at").over(ordered_window()),
    )
    assert_same_rows(actual, collect_tuples(expected))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_plain_join(spark, rows, how):
    lookup = create_local_dataframe(
        spark, [{"key": "hot", "n": 1}, {"key": "x", "n": 2}], "key string, n int"
    )
    salted = salted_join(rows, lookup, ["key"], ["at"], how, rows_per_task=10)
    assert_same_rows(salted, collect_tuples(rows.join(lookup, "key", how)))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    settings = NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}
    with session_settings(spark, settings):
        lookup = spark.range(60_000).toDF("key")
        joined = salted_join(
            make_skewed_df(spark), lookup, ["key"], ["id"], rows_per_task=200
        )
        partition_sizes = [
            size
            for _, size in collect_tuples(
                joined.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 12_000


@pytest.mark.parametrize(
    "merge_step",
    [
        lambda df: anti_join(df, df.filter("id > 50"), ["key"]),
        lambda df: get_latest_rows(
            df.withColumn("version", F.col("key") % 2), ["key"], "version"
        ),
    ],
)
def test_aqe_can_split_skewed_merge_joins(spark, merge_step):
    settings = NO_BROADCAST | {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_settings(spark, settings):
        merged = merge_step(make_skewed_df(spark))
        merged.collect()
        assert "skew=true" in get_physical_plan(merged)


def test_tightly_clustered_weights_are_bucketed_by_row_count(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 1_000)
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 'kiosk', string(id)) AS user_id",
        "70d + id * id / 1e12 AS weight_kg",
    )
    bucket_sizes = dict(
        df.groupBy(ordered.bucket_skewed_users(df, "weight_kg")).count().collect()
    )
    assert bucket_sizes.pop(None) == 20_000
    assert max(bucket_sizes.values()) <= 1_250


def test_subsecond_request_burst_is_split_by_row_count(spark, monkeypatch):
    start = utc("2024-10-01T08:30")
    hour = timedelta(hours=1)
    burst = [start + timedelta(microseconds=n) for n in range(1_000)]
    # The first 500 requests have just left the one-hour window when 502 more arrive at once.
    timestamps = [*burst, *[burst[499] + hour] * 502]
    rows = [
        make_response_row(n, "steps", None, at=at.isoformat())
        for n, at in enumerate(timestamps)
    ]
    block_sizes = []

    def spy_with_total_before(df, key, order, block, amount):
        block_sizes.extend(
            row["count"] for row in df.groupBy(*key, block).count().collect()
        )
        return with_total_before(df, key, order, block, amount)

    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(collectors, "with_total_before", spy_with_total_before)
    peaks = collectors.compute_peak_hourly_requests(
        frame(spark, RESPONSES, rows + rows[:50])
    )
    assert collect_tuples(peaks) == [
        ("ann", "tracker", 1_502, 0, 1_002, timestamps[-1])
    ]
    assert max(block_sizes) <= 250


def test_tiled_join_splits_many_to_many_matches_into_small_tiles(spark):
    left_df = spark.range(900).selectExpr(
        "if(id < 600, 0, id % 3) AS crowd", "id AS circle"
    )
    right_df = left_df.withColumnRenamed("circle", "other")
    tiled = tiled_join(left_df, right_df, ["crowd"], rows_per_task=10_000)
    pairs = tiled.select("circle", "other")
    assert pairs.count() == pairs.distinct().count() == 700**2 + 2 * 100**2
    tile_sizes = tiled.groupBy("crowd", "tile_line", "tile_column").count()
    assert tile_sizes.select(F.max("count")).first()[0] < 15_000


def test_ensure_parallelism_shuffles_only_underpartitioned_input(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_physical_plan(
        ensure_parallelism(spark.range(0, 100, 1, cores))
    )
    assert ensure_parallelism(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == cores
