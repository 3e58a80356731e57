"""Publish stored tables as plain Parquet for consumers that do not use this library.

Each table is published at ``<store>/published/<name>.parquet``. A new snapshot is written in full
to a staging path and then swapped in with two renames. Readers never see a mix of old and new rows,
but may need to retry a read between the renames. Old snapshots are left for the retention job.
Directory renames must be atomic; on an object store, give readers ``StoredTable.paths`` instead.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import RUN_DATE
from vitalframe.functions.dates import utc_midnight
from vitalframe.functions.numeric import is_finite
from vitalframe.jobs.upserts import RunInterruptedError, apply_all_batches
from vitalframe.operators.merge import union_by_name
from vitalframe.schemas import FEEDS, Feed, TableSpec
from vitalframe.session import map_concurrently
from vitalframe.sources.files import Folder
from vitalframe.sources.parquet import get_table_path, write_parquet
from vitalframe.sources.scratch import materialize, new_scratch_path
from vitalframe.sources.store import WriterRun, StoredTable
from vitalframe.sources.tables import read_batches, read_table

PUBLISHED_DIR = "published"
_SNAPSHOTS_DIR = "_editions"


def publish(
    spark: SparkSession,
    store_dir: str,
    tables: Sequence[TableSpec],
    before_swap: Callable[[], None] | None = None,
) -> list[str]:
    """Publish the tables' current rows sorted by key, and return their stable paths.

    ``before_swap`` is called after all snapshots are written and before any becomes visible. It is
    safe to retry after an interruption at any point: a completed snapshot of a ``StoredTable`` is
    reused if the table has not changed since.
    """
    store = Folder(spark, store_dir)

    def new_snapshot_path(spec: TableSpec) -> str:
        return f"{_SNAPSHOTS_DIR}/{spec.name}-{uuid.uuid4().hex}"

    def write_snapshot(spec: TableSpec, df: DataFrame) -> str:
        snapshot_path = new_snapshot_path(spec)
        write_parquet(df.orderBy(*spec.key), f"{store.path}/{snapshot_path}")
        return snapshot_path

    def get_or_create_snapshot(spec: TableSpec) -> str:
        table = StoredTable(spark, store_dir, spec)
        if not table.exists():
            return write_snapshot(spec, read_table(spark, store_dir, spec))
        # Data files are immutable, so the file list identifies the table's contents.
        fingerprint = hashlib.sha256(repr((spec, table.files)).encode()).hexdigest()
        completed_path = f"{_SNAPSHOTS_DIR}/{spec.name}-{fingerprint}"
        if store.has(completed_path):
            # The retention job may have partially deleted the snapshot, so verify it before reuse.
            existing = spark.read.schema(spec.ddl).parquet(
                f"{store.path}/{completed_path}"
            )
            if existing.inputFiles() and existing.count() == table.row_count():
                return completed_path
            store.move(completed_path, new_snapshot_path(spec))
        store.move(write_snapshot(spec, table.read()), completed_path)
        return completed_path

    snapshot_paths = map_concurrently(spark, get_or_create_snapshot, tables)
    if before_swap:
        before_swap()
    for spec, snapshot_path in zip(tables, snapshot_paths, strict=True):
        if store.has(target_path := get_table_path(PUBLISHED_DIR, spec)):
            store.move(target_path, new_snapshot_path(spec))
        store.move(snapshot_path, target_path)
    return [get_table_path(f"{store.path}/{PUBLISHED_DIR}", spec) for spec in tables]


def list_stale_snapshots(spark: SparkSession, store_dir: str) -> list[str]:
    """List superseded and orphaned snapshots. Do not call while a publish is in progress."""
    snapshots_folder = Folder(spark, f"{store_dir}/{_SNAPSHOTS_DIR}")
    return [f"{snapshots_folder.path}/{name}" for name in snapshots_folder.names()]


def summarize_published_tables(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compute counts and a checksum per feed and user by reading the published Parquet directly."""

    def summarize_feed(feed: Feed) -> DataFrame:
        df = spark.read.parquet(
            get_table_path(f"{store_dir}/{PUBLISHED_DIR}", feed.stored)
        )
        # Aggregate the row count and timestamp separately from the distinct count, which would
        # cause them to be shuffled once per key.
        timestamps = df.select("user_id", "ingested_at", F.lit(True).alias("is_row"))
        combined = union_by_name([timestamps, _partial_key_counts_and_sums(df, feed)])
        return combined.groupBy(F.lit(feed.name).alias("feed"), "user_id").agg(
            F.count("is_row").alias("row_count"),
            F.zeroifnull(F.sum("keys")).alias("key_count"),
            F.sum("total").alias("value_sum"),
            F.max("ingested_at").alias("last_ingested_at"),
        )

    return union_by_name(map_concurrently(spark, summarize_feed, FEEDS))


def _partial_key_counts_and_sums(df: DataFrame, feed: Feed) -> DataFrame:
    """Partially aggregate each user's distinct key count (``keys``) and finite sum (``total``).

    Dates are encoded as bitmasks to reduce the shuffle size.
    """
    value = F.col(feed.headline).cast("double")
    if feed.is_daily:
        grouped = df.groupBy("user_id", F.shiftright(F.unix_date("date"), 6))
        key_count = F.bit_count(F.bit_or(F.expr("shiftleft(1L, unix_date(date) & 63)")))
    else:
        grouped = df.groupBy("user_id")
        key_count = F.count_distinct(feed.time_column)
    total = F.sum(F.when(is_finite(value), value))
    return grouped.agg(key_count.alias("keys"), total.alias("total")).select(
        "user_id", "keys", "total"
    )


@query
def publish_tables(
    spark: SparkSession, data_dir: str, split_on: date = RUN_DATE
) -> DataFrame:
    """Simulate crash recovery: upsert and publish in two runs, interrupting and retrying the second.

    The first run processes the batches fetched before the UTC date ``split_on``. Returns a summary
    of the published tables after the interruption ('stopped'), which matches the first run's
    result, and after the retry ('final').
    """
    store_dir = new_scratch_path(spark, "store")
    batches = read_batches(spark, data_dir)
    is_before_split = F.col("fetched_at") < utc_midnight(F.lit(split_on))
    early_batches = {feed: df.filter(is_before_split) for feed, df in batches.items()}
    late_batches = {feed: df.filter(~is_before_split) for feed, df in batches.items()}

    def upsert_and_publish(
        run_number: int, run_batches: Mapping[Feed, DataFrame], before_swap=None
    ) -> None:
        apply_all_batches(
            spark, store_dir, run_batches, data_dir, WriterRun("drill", run_number)
        )
        publish(spark, store_dir, [feed.stored for feed in FEEDS], before_swap)

    def interrupt_run() -> None:
        raise RunInterruptedError("stopped before any edition took its place")

    def summarize_at(stage: str) -> DataFrame:
        return summarize_published_tables(spark, store_dir).select(
            F.lit(stage).alias("moment"), "*"
        )

    upsert_and_publish(1, early_batches)
    with suppress(RunInterruptedError):
        upsert_and_publish(2, late_batches, interrupt_run)
    stopped_summary = materialize(summarize_at("stopped"))
    upsert_and_publish(2, late_batches)
    return stopped_summary.unionByName(summarize_at("final"))
