"""Stage-by-stage queries that upsert typed batches into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.operators.merge import (
    merge_batches,
    get_latest_rows,
    union_by_name,
    add_ingestion_timestamp,
    anti_join,
)
from vitalframe.schemas import FEEDS, HEART, SLEEP, STEPS, WEIGHT, Feed
from vitalframe.sources.scratch import new_scratch_path
from vitalframe.sources.store import StoredTable, prepare_for_storage
from vitalframe.sources.tables import read_raw_table, read_table, read_table_or_empty


@query
def scan_parquet(spark: SparkSession, data_dir: str, feed: Feed = WEIGHT) -> DataFrame:
    """Read a feed's stored table with its on-disk schema. Raises if the table is missing."""
    return read_raw_table(spark, data_dir, feed.stored)


@query
def scan_conform(spark: SparkSession, data_dir: str, feed: Feed = SLEEP) -> DataFrame:
    """Read a feed's stored table with each column cast to its declared type."""
    return read_table(spark, data_dir, feed.stored)


@query
def scan_or_empty(spark: SparkSession, data_dir: str, feed: Feed = HEART) -> DataFrame:
    """Read a feed's upsert target, which is an empty typed table before the first run."""
    return read_table_or_empty(spark, data_dir, feed.stored)


@query
def stage_batch(spark: SparkSession, data_dir: str, feed: Feed = STEPS) -> DataFrame:
    """Read a feed's pending batches, cast to their declared schema."""
    return read_table(spark, data_dir, feed.incoming)


@query
def stamp_ingested_at(
    spark: SparkSession, data_dir: str, feed: Feed = STEPS
) -> DataFrame:
    """Return the pending rows an upsert would write, with their batch time as ``ingested_at``."""
    return add_ingestion_timestamp(
        get_latest_rows(stage_batch(spark, data_dir, feed), feed.key, "fetched_at")
    )


@query
def join_anti(spark: SparkSession, data_dir: str, feed: Feed = STEPS) -> DataFrame:
    """Return the stored rows an upsert would leave unchanged because no batch matches their key."""
    stored_df = scan_or_empty(spark, data_dir, feed)
    batches_df = stage_batch(spark, data_dir, feed)
    return anti_join(stored_df, batches_df, feed.key)


@query
def union_all(spark: SparkSession, data_dir: str, feed: Feed = STEPS) -> DataFrame:
    """Return the table an upsert would write: unchanged and upserted rows, including duplicates."""
    stored_df = scan_or_empty(spark, data_dir, feed)
    batches_df = stage_batch(spark, data_dir, feed)
    return merge_batches(stored_df, batches_df, feed.key)


@query
def sort_for_storage(
    spark: SparkSession, data_dir: str, feed: Feed = HEART
) -> DataFrame:
    """Return the merged table with each row's month partition, ascending by month and key."""
    return prepare_for_storage(union_all(spark, data_dir, feed), feed.stored)


@query
def sink_parquet(spark: SparkSession, data_dir: str, feed: Feed = STEPS) -> DataFrame:
    """Write the merged table to a new store and read it back."""
    table = StoredTable(spark, new_scratch_path(spark, "store"), feed.stored)
    table.overwrite(union_all(spark, data_dir, feed))
    return table.read()


@query
def count_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each feed's table would have after merging its pending batches."""
    return union_by_name(
        union_all(spark, data_dir, feed).select(
            F.lit(feed.name).alias("feed"), F.count("*").alias("table_rows")
        )
        for feed in FEEDS
    )
