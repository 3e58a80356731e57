"""Incrementally maintain the daily view from four streams of typed batches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitalframe.catalog import query
from vitalframe.defaults import HOME_ZONE
from vitalframe.jobs.refresh import update_view
from vitalframe.operators.merge import (
    get_latest_rows,
    union_by_name,
    add_ingestion_timestamp,
)
from vitalframe.schemas import FEEDS, Feed
from vitalframe.session import map_concurrently
from vitalframe.sources.scratch import cached, new_scratch_path
from vitalframe.sources.store import WriterRun, StoredTable
from vitalframe.streaming.runner import for_each_batch, read_stream, run_stream
from vitalframe.views.daily_health import DAILY_HEALTH


def build_daily_view_writer(
    streams: Mapping[Feed, DataFrame], store_dir: str, zone: str = HOME_ZONE
) -> DataStreamWriter:
    """Build a writer that upserts each feed into a new store and refreshes the affected days.

    A stream-stream join cannot retract a row when a revision arrives. The feeds are therefore
    unioned into one stream, which also gives the view a single writer, and joined from their tables.
    """
    combined_df = union_by_name(
        df.withColumn("feed", F.lit(feed.name)) for feed, df in streams.items()
    )
    spark = combined_df.sparkSession

    def upsert_latest_rows(feed: Feed, incoming_df: DataFrame, run: WriterRun) -> None:
        StoredTable(spark, store_dir, feed.stored).fold(
            add_ingestion_timestamp(incoming_df),
            lambda df: get_latest_rows(df, feed.key, "ingested_at"),
            run,
        )

    def process_batch(batch_df: DataFrame, run: WriterRun) -> None:
        with cached(batch_df):
            incoming_by_feed = {
                feed: batch_df.filter(F.col("feed") == feed.name).select(
                    feed.incoming.columns
                )
                for feed in FEEDS
            }
            map_concurrently(
                spark,
                lambda feed: upsert_latest_rows(feed, incoming_by_feed[feed], run),
                FEEDS,
            )
            update_view(spark, store_dir, incoming_by_feed, zone)

    return for_each_batch(combined_df, store_dir, DAILY_HEALTH.name, process_batch)


@query
def stream_daily_health(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Maintain the daily view from four streams of batches, correcting days as revisions arrive."""
    store_dir = new_scratch_path(spark, "store")
    streams = {feed: read_stream(spark, data_dir, feed.incoming) for feed in FEEDS}
    run_stream(build_daily_view_writer(streams, store_dir, zone))
    return StoredTable(spark, store_dir, DAILY_HEALTH).read()
