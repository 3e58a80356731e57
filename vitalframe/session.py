"""SparkSession configuration and concurrent execution of independent Spark jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance and operational tuning only; results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Jobs and micro-batches reuse a few hundred generated classes. These two settings avoid
    # recompiling them after codegen cache eviction or for each stream's cloned session.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_active_overrides: dict[tuple[str, str], tuple[int, str | None]] = {}
_active_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. ``spark-submit`` sets ``master`` if omitted."""
    builder = SparkSession.builder.appName("vitalframe")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config, restoring the original value on exit.

    Overrides are reference-counted: threads may set the same value concurrently, and the last one
    to exit restores the original.
    """
    key = (spark._jsparkSession.sessionUUID(), name)
    with _active_overrides_lock:
        ref_count, original_value = _active_overrides.get(key) or (
            0,
            spark.conf.get(name, None),
        )
        _active_overrides[key] = (ref_count + 1, original_value)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _active_overrides_lock:
            ref_count, original_value = _active_overrides.pop(key)
            if ref_count > 1:
                _active_overrides[key] = (ref_count - 1, original_value)
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], ddl: str
) -> DataFrame:
    """Create a local relation, e.g. of report rows or fitted parameters, without Python workers."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on all items concurrently, so straggler tasks don't leave the cluster idle.

    Intended for a small number of items, such as feeds or tables. Waits for all actions to finish
    before raising the first failure.
    """
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
