"""Streaming ingest that produces the same result as the batch job regardless of arrival order.

Pulls can arrive late or span micro-batches, and a pull's invalid response can arrive after its
other rows have been written. The stream therefore keeps a journal of validated responses. A late
pull is merged with newer pulls from the journal so the latest wins, and a revoked pull is rolled
back by restoring the rows it overwrote.
"""

from __future__ import annotations

from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitalframe.catalog import query
from vitalframe.functions.dates import utc_date
from vitalframe.jobs.ingest import union_headline_measures
from vitalframe.jobs.quarantine import QUARANTINE
from vitalframe.jobs.upserts import apply_batches
from vitalframe.operators.merge import merge_batches, semi_join, anti_join
from vitalframe.operators.validation import (
    VALIDATED_RESPONSES,
    extract_accepted_batches,
    accepted_responses,
    extract_batches,
    validate_responses,
    filter_by_feeds,
    rejected_pulls,
    get_invalid_responses,
)
from vitalframe.schemas import COLLECTOR_KEY, FEEDS, PULL_KEY, RESPONSES, Feed
from vitalframe.session import map_concurrently
from vitalframe.sources.scratch import new_scratch_path, staged
from vitalframe.sources.store import UNBOUNDED_PERIOD, WriterRun, StoredTable
from vitalframe.sources.tables import open_table, read_table_or_empty
from vitalframe.streaming.runner import for_each_batch, read_stream, run_stream

JOURNAL = VALIDATED_RESPONSES.extended(batch_id="bigint")


def build_ingest_writer(
    responses: DataFrame, store_dir: str, seed_dir: str
) -> DataStreamWriter:
    """Build a writer that upserts a stream of responses into a store's four tables.

    Each table is seeded from ``seed_dir``, or starts empty if missing there. That directory must
    not change for the lifetime of the stream, and the stream must be the store's only writer.
    """
    if store_dir.rstrip("/") == seed_dir.rstrip("/"):
        raise ValueError("a stream cannot write to the folder that it starts from")
    spark = responses.sparkSession

    def process_batch(batch_df: DataFrame, run: WriterRun) -> None:
        journal = StoredTable(spark, store_dir, JOURNAL)
        has_history = journal.exists()
        new_df = anti_join(
            validate_responses(batch_df),
            _filter_journal_since_batch(journal, batch_df),
            JOURNAL.key,
        )
        journal.append(new_df.withColumn("batch_id", F.lit(run.number)), run)

        recent_df = (
            _filter_journal_since_batch(journal, batch_df)
            if has_history
            else journal.read()
        )
        is_new = F.col("batch_id").eqNullSafe(run.number)
        invalid_df = get_invalid_responses(recent_df.filter(is_new))
        revoked_df = semi_join(
            accepted_responses(recent_df.filter(~is_new)), invalid_df, PULL_KEY
        )
        revoked_feeds = (
            revoked_df.select("feed").distinct().collect() if has_history else []
        )

        def update_feed_table(feed: Feed, rejected_df: DataFrame) -> None:
            table = open_table(spark, store_dir, feed.stored, seed_dir)
            accepted_df = accepted_responses(
                filter_by_feeds(recent_df, [feed]), rejected_df
            )
            updates_df = extract_batches(accepted_df.filter(is_new), feed)
            if has_history:
                updates_df = semi_join(
                    extract_batches(accepted_df, feed), updates_df, feed.key
                )
            if (feed.name,) not in revoked_feeds:
                apply_batches(table, updates_df, run)
                return
            seed_df = read_table_or_empty(spark, seed_dir, feed.stored)
            retracted_df = extract_batches(revoked_df, feed)
            restored_df = _recompute_revoked_keys(
                filter_by_feeds(revoked_df, [feed]), feed, journal, seed_df
            )

            def merge_with_rollback(stored_df: DataFrame) -> DataFrame:
                merged_df = merge_batches(stored_df, updates_df, feed.key)
                return anti_join(merged_df, retracted_df, feed.key).unionByName(
                    restored_df
                )

            table.rewrite(
                updates_df.unionByName(retracted_df), merge_with_rollback, run
            )

        quarantine_task = partial(
            StoredTable(spark, store_dir, QUARANTINE).append, invalid_df, run
        )
        with staged(rejected_pulls(recent_df)) as rejected_df:
            update_tasks = [
                partial(update_feed_table, feed, rejected_df) for feed in FEEDS
            ]
            map_concurrently(spark, call, [quarantine_task, *update_tasks])

    return for_each_batch(
        filter_by_feeds(responses, FEEDS), store_dir, "ingest", process_batch
    )


def _filter_journal_since_batch(journal: StoredTable, batch_df: DataFrame) -> DataFrame:
    """Read the journal entries covering the batch's pulls and all later pulls of the same users."""
    files = journal.files_for(batch_df, (utc_date("fetched_at"), None))
    if not files:
        return journal.read(files)
    earliest_micros = batch_df.select(F.min(F.unix_micros("fetched_at"))).first()[0]
    return journal.read(files).filter(
        F.col("fetched_at") >= F.timestamp_micros(F.lit(earliest_micros))
    )


def _recompute_revoked_keys(
    revoked_df: DataFrame, feed: Feed, journal: StoredTable, seed_df: DataFrame
) -> DataFrame:
    """Rebuild the rows for revoked keys from the seed table and their users' accepted pulls."""
    retracted_df = extract_batches(revoked_df, feed)
    history_df = semi_join(
        journal.read(journal.files_for(revoked_df, UNBOUNDED_PERIOD)),
        revoked_df,
        COLLECTOR_KEY,
    )
    # Range filters on bare columns can be pushed down, so the scan skips most of the seed table.
    for key_col in feed.key:
        min_value, max_value = (
            retracted_df.select(agg_func(key_col)).scalar()
            for agg_func in (F.min, F.max)
        )
        seed_df = seed_df.filter(F.col(key_col).between(min_value, max_value))
    accepted_df = semi_join(
        extract_accepted_batches(history_df, feed), retracted_df, feed.key
    )
    return merge_batches(
        semi_join(seed_df, retracted_df, feed.key), accepted_df, feed.key
    )


@query
def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert responses into copies of all four stored tables as they land.

    Returns every row of the four final tables, with the feed's headline measure as ``value``.
    """
    store_dir = new_scratch_path(spark, "store")
    run_stream(
        build_ingest_writer(
            read_stream(spark, data_dir, RESPONSES), store_dir, data_dir
        )
    )
    return union_headline_measures(
        {
            feed: open_table(spark, store_dir, feed.stored, data_dir).read()
            for feed in FEEDS
        }
    )
