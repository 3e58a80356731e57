"""Checkpointing, caching and staging of intermediate results, resilient to executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vitalframe.sources.files import Folder
from vitalframe.sources.parquet import write_and_read

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="vitalframe-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, deleted when the application exits."""
    return f"{Folder(spark, get_checkpoint_dir(spark)).child_until_exit('scratch')}/{label}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within the context. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage the DataFrame as Parquet in a temporary directory that is deleted on exit.

    Intended for large, expensive results whose consumers benefit from column pruning. Unlike
    caching, this uses no executor storage and needs no recomputation after executor loss.
    """
    spark = rows.sparkSession
    with Folder(spark, get_checkpoint_dir(spark)).temporary_child("staged") as path:
        yield write_and_read(rows, path)
