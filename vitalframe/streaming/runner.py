"""Shared streaming helpers: the file source, the checkpointed table sink and the query runner.

Pulls can arrive days late and corrections must always be applied, so no stream uses a watermark.
Each ``build_*_writer`` function in this package returns a configured writer for ``run_stream``.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from vitalframe.schemas import TableSpec
from vitalframe.session import setting
from vitalframe.sources.parquet import conform_to_schema
from vitalframe.sources.scratch import cached
from vitalframe.sources.store import WriterRun, StoredTable

BatchHandler = Callable[[DataFrame, WriterRun], None]

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read ``<name>.parquet`` as a file stream with the table's declared schema."""
    reader = spark.readStream.schema(spec.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file source requires a directory or a glob. This glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{spec.name}.parquet}}")


def for_each_batch(
    stream_df: DataFrame, store_dir: str, name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``handler`` and checkpoints in the store.

    Spark can replay the last batch after a restart. Tables record the ``WriterRun`` of each write
    and ignore replays, so writes are idempotent and no row is lost or duplicated.
    """
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store_dir}/_checkpoints/{name}")
        .foreachBatch(
            lambda batch_df, batch_id: handler(batch_df, WriterRun(name, batch_id))
        )
    )


def build_upsert_writer(
    updates_df: DataFrame, store_dir: str, spec: TableSpec
) -> DataStreamWriter:
    """Build a writer that upserts the changed rows of a streaming aggregation into a table."""
    spark = updates_df.sparkSession

    def upsert_batch(batch_df: DataFrame, run: WriterRun) -> None:
        # Cache the batch, since every action on it would update the state again. Repartition first
        # because Spark cannot cache the sorted output of a stateful aggregation.
        with cached(batch_df.repartition(*spec.key)) as changed_df:
            StoredTable(spark, store_dir, spec).upsert(changed_df, run)

    return for_each_batch(
        conform_to_schema(updates_df, spec), store_dir, spec.name, upsert_batch
    )


def run_stream(writer: DataStreamWriter, trigger_interval: str | None = None) -> None:
    """Process available data and stop, or keep running at ``trigger_interval``, e.g. '5 minutes'.

    State is never evicted, so it is kept on disk in RocksDB unless the session overrides this.
    """
    spark = writer._spark
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    # A query copies the session config when it starts, so the overrides can be reverted afterwards.
    with ExitStack() as stack:
        for name, value in _ROCKSDB_STATE_STORE_CONF.items():
            stack.enter_context(setting(spark, name, spark.conf.get(name, value)))
        streaming_query = writer.trigger(**trigger).start()
    try:
        streaming_query.awaitTermination()
    finally:
        streaming_query.stop()
