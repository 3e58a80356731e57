"""Data skew handling that keeps tasks balanced when one user holds a large share of a table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 200_000
# Hot keys are collected or broadcast, so their number is capped. Any key past the cap holds at
# most 1 / MAX_HOT_KEYS of all rows and takes the regular path, which gives the same result.
MAX_HOT_KEYS = 10_000


def find_hot_keys(
    df: DataFrame, key: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return keys with more than ``rows_per_task`` rows, with their split count as ``pieces``."""
    return (
        df.groupBy(*key)
        .agg(F.ceil(F.count("*") / rows_per_task).alias("pieces"))
        .filter(F.col("pieces") > 1)
        .orderBy(F.desc("pieces"), *key)
        .limit(MAX_HOT_KEYS)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join a skewed DataFrame to a lookup with one row per key; ``how`` is inner or a left join.

    Hot keys are salted with a hash of ``salt_cols``, which is deterministic across task retries.
    Only the lookup rows for hot keys are replicated.
    """
    key = list(key)
    hot_keys = F.broadcast(find_hot_keys(df, key, rows_per_task))
    num_salts = F.coalesce("pieces", F.lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(*salt_cols), num_salts)
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("pieces")
        .join(replicated.drop("pieces"), [*key, "salt"], how)
        .drop("salt")
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides, with the larger side on the left.

    Each key's cross product is split into a square grid of tiles of about ``rows_per_task`` pairs.
    Each input row is replicated across one grid row or column. The result includes the tile
    coordinates as ``tile_line`` and ``tile_column``.
    """
    tiles_per_side = F.ceil(F.count("*") / math.isqrt(rows_per_task))
    grid_sizes = left.groupBy(*key).agg(tiles_per_side.alias("tiles"))

    def assign_tiles(df: DataFrame, hashed_col: str, exploded_col: str) -> DataFrame:
        return (
            adaptive_skew_join(df, grid_sizes, key)
            .withColumn(hashed_col, F.pmod(F.xxhash64(*df.columns), "tiles"))
            .withColumn(
                exploded_col, F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
            )
            .drop("tiles")
        )

    tile_cols = ["tile_line", "tile_column"]
    return assign_tiles(left, *tile_cols).join(
        assign_tiles(right, *reversed(tile_cols)), [*key, *tile_cols]
    )


def adaptive_skew_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``salted_join``, for high-cardinality keys where counting costs a second shuffle.

    Adaptive query execution splits a skewed join partition only if the join has its own shuffles,
    not when an upstream or downstream aggregate shares its partitioning. Adding a hash of the key
    to the join keys prevents that sharing.
    """
    key_hash = F.xxhash64(*key)
    return (
        df.withColumn("key_hash", key_hash)
        .join(lookup.withColumn("key_hash", key_hash), ["key_hash", *key], how)
        .drop("key_hash")
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave at least half the cores idle, before costly row work.

    Spark already splits all but small inputs into roughly one or more partitions per core, so
    those are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )
