"""Locate and read tables in a data directory.

A table is stored either as ``<name>.parquet``, a single file or an append-only directory, or as
``<name>/``, a ``StoredTable`` maintained by the jobs. If both exist, the latter takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vitalframe.schemas import FEEDS, Feed, TableSpec
from vitalframe.session import map_concurrently
from vitalframe.sources.files import Folder
from vitalframe.sources.parquet import (
    conform_to_schema,
    create_empty_table,
    get_table_path,
    write_parquet,
)
from vitalframe.sources.scratch import new_scratch_path
from vitalframe.sources.store import StoredTable

FeedTables = dict[Feed, DataFrame]


def table_exists(spark: SparkSession, data_dir: str, spec: TableSpec) -> bool:
    return (
        Folder(spark, data_dir).has(f"{spec.name}.parquet")
        or StoredTable(spark, data_dir, spec).exists()
    )


def read_raw_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table with its on-disk schema. Raises if the table is missing."""
    table = StoredTable(spark, data_dir, spec)
    return (
        table.read()
        if table.exists()
        else spark.read.parquet(get_table_path(data_dir, spec))
    )


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table and cast it to its declared schema. Raises on a missing table or column."""
    return conform_to_schema(read_raw_table(spark, data_dir, spec), spec)


def read_table_or_empty(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it is missing. Raises if it is unreadable."""
    if table_exists(spark, data_dir, spec):
        return read_table(spark, data_dir, spec)
    return create_empty_table(spark, spec)


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> FeedTables:
    """Read the stored table for each feed."""
    tables = map_concurrently(
        spark, lambda feed: read_table(spark, data_dir, feed.stored), feeds
    )
    return dict(zip(feeds, tables, strict=True))


def read_batches(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> FeedTables:
    """Read the pending typed batches for each feed."""
    tables = map_concurrently(
        spark, lambda feed: read_table(spark, data_dir, feed.incoming), feeds
    )
    return dict(zip(feeds, tables, strict=True))


def register_views(
    spark: SparkSession, data_dir: str, tables: Sequence[TableSpec]
) -> None:
    """Register each table that exists in ``data_dir`` as a temp view of the same name."""
    for spec in tables:
        if table_exists(spark, data_dir, spec):
            read_table(spark, data_dir, spec).createOrReplaceTempView(spec.name)


def open_table(
    spark: SparkSession, store_dir: str, spec: TableSpec, seed_dir: str | None = None
) -> StoredTable:
    """Open a table for writing.

    On first use, the table is seeded with its rows from ``seed_dir``. This defaults to the store
    directory, where a legacy tool may have left a plain Parquet file.
    """
    table = StoredTable(spark, store_dir, spec)
    if table.exists():
        return table
    initial_df = read_table_or_empty(spark, seed_dir or store_dir, spec)
    return StoredTable(spark, store_dir, spec, initial=initial_df)


def copy_to_scratch_store(spark: SparkSession, data_dir: str, spec: TableSpec) -> str:
    """Copy a table to a new scratch store so an in-place job leaves the original unchanged."""
    store_dir = new_scratch_path(spark, "store")
    write_parquet(
        read_table_or_empty(spark, data_dir, spec), get_table_path(store_dir, spec)
    )
    return store_dir
