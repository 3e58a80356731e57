"""Intermediate tables in shared storage, and join hints that avoid shuffling or sorting text."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vitalframe.session import setting
from vitalframe.sources.files import Folder
from vitalframe.sources.scratch import new_scratch_path, get_checkpoint_dir

Stage = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_ROWS = 1_000_000
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialise ``rows`` as a new table in shared storage and read it back.

    The files are not deleted, because lazily evaluated results still depend on them.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``stored`` that materialises temporary tables, deleted on exit."""
    with Folder(spark, get_checkpoint_dir(spark)).temporary_child("work") as temp_dir:
        yield lambda df: _write_and_reload(df, f"{temp_dir}/{uuid.uuid4().hex}")


def with_hash_join_hint(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Mark a materialised table with a few numeric columns as the build side of a hash join.

    Tables with up to ``MAX_BROADCAST_ROWS`` rows are broadcast. Larger ones use a shuffled hash
    join, which shuffles both sides but still avoids sorting the wide side.
    """
    can_broadcast = (rows.count() if count is None else count) <= MAX_BROADCAST_ROWS
    return rows.hint("broadcast" if can_broadcast else "shuffle_hash")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    # Writing the table truncates its lineage, so upstream shuffle files can be cleaned up.
    # Keep Arrow batches small, because the JVM and Python each hold several copies of every batch.
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), setting(
        spark, _ARROW_BATCH_BYTES_CONF, "8m"
    ):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
