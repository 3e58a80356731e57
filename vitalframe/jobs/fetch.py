"""Send a run's requests from the executors and land the raw responses."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from datetime import UTC, date, datetime, time
from time import monotonic

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import RUN_DATE
from vitalframe.operators.merge import anti_join
from vitalframe.plans.requests import plan_run
from vitalframe.schemas import FEEDS, REQUEST_KEY, RESPONSES, USERS, Feed
from vitalframe.sources.files import Folder
from vitalframe.sources.parquet import (
    conform_to_schema,
    create_empty_table,
    get_table_path,
    write_parquet,
)
from vitalframe.sources.scratch import new_scratch_path, staged
from vitalframe.sources.tables import read_table
from vitalframe.sources.transport import RecordedTransport, Transport

MAX_CONCURRENT_REQUESTS = 8
REQUESTS_PER_SLICE = 5_000
FAST_BATCH_SECONDS = 30

_MAX_BUFFERED_BODIES = 500
_REQUEST_ORDER_COLUMNS = ["user_id", "response_id"]
_RESPONSE_SCHEMA = ", ".join(
    f"{n} {RESPONSES.types[n]}" for n in (*REQUEST_KEY, "http_status", "body")
)


def fetch_and_land_responses(
    requests: DataFrame,
    transport: Transport,
    data_dir: str,
    fetched_at: datetime,
    max_concurrent: int = MAX_CONCURRENT_REQUESTS,
    requests_per_slice: int = REQUESTS_PER_SLICE,
) -> DataFrame:
    """Send the requests, append the responses to the log in ``data_dir``, and return them.

    Requests are partitioned by user into slices of about ``requests_per_slice``, so each pull lands
    in one file and a token is never refreshed concurrently. Slices run in batches of
    ``max_concurrent``, each slice sending its requests sequentially, and a batch is written before
    the next one starts. A task retry resends one slice, and a restart with the same ``fetched_at``
    sends only the requests that have no landed response.

    Each batch is a Spark job. With a fast transport, job startup overhead would dominate, so the
    slice size doubles while batches finish within ``FAST_BATCH_SECONDS`` and halves when they
    take longer.

    Requests have side effects, so the lazy plan that sends them is never returned. The result
    reads from the written files and is safe to evaluate repeatedly.
    """
    if fetched_at.tzinfo is None:
        raise ValueError("fetched_at needs a time zone")
    spark = requests.sparkSession
    log_path = get_table_path(data_dir, RESPONSES)
    fetched_at_col = F.lit(fetched_at)
    response_id = F.xxhash64(*REQUEST_KEY, fetched_at_col)

    def read_landed() -> DataFrame:
        if not Folder(spark, log_path).has("."):
            return create_empty_table(spark, RESPONSES)
        responses = spark.read.schema(RESPONSES.ddl).parquet(log_path)
        return responses.filter(F.col("fetched_at") == fetched_at_col)

    def fetch_batch(batch: DataFrame) -> None:
        fetched = _send_requests(
            batch.repartition(max_concurrent, "user_id"), transport
        )
        responses = fetched.withColumns(
            {"fetched_at": fetched_at_col, "response_id": response_id}
        )
        write_parquet(conform_to_schema(responses, RESPONSES), log_path, append=True)

    pending = anti_join(
        requests.withColumn("response_id", response_id),
        read_landed(),
        _REQUEST_ORDER_COLUMNS,
    )
    num_buckets = math.ceil(pending.count() / (max_concurrent * requests_per_slice))
    prepared = transport.prepare(pending.drop("response_id"))
    if num_buckets == 1:
        fetch_batch(prepared)
    elif num_buckets:
        # Sort by bucket so that each batch reads only its own range of every staged file.
        bucketed = prepared.withColumn(
            "portion", F.pmod(F.xxhash64("user_id"), F.lit(num_buckets))
        )
        with staged(bucketed.sortWithinPartitions("portion")) as staged_requests:
            for first, last in _adaptive_batch_ranges(num_buckets):
                fetch_batch(
                    staged_requests.filter(F.col("portion").between(first, last)).drop(
                        "portion"
                    )
                )
    return read_landed()


def _adaptive_batch_ranges(num_buckets: int) -> Iterator[tuple[int, int]]:
    """Yield each batch's inclusive bucket range, sized by how long the previous batch took."""
    first, batch_size = 0, 1
    while first < num_buckets:
        start_time = monotonic()
        yield first, first + batch_size - 1
        first += batch_size
        batch_size = (
            batch_size * 2
            if monotonic() - start_time < FAST_BATCH_SECONDS
            else max(batch_size // 2, 1)
        )


def _send_requests(requests: DataFrame, transport: Transport) -> DataFrame:
    send = transport.send

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _MAX_BUFFERED_BODIES):
                chunk = batch.slice(start, _MAX_BUFFERED_BODIES)
                statuses, bodies = zip(*map(send, chunk.to_pylist()), strict=True)
                yield (
                    chunk.select(REQUEST_KEY)
                    .append_column("http_status", pa.array(statuses, pa.int32()))
                    .append_column("body", pa.array(bodies, pa.string()))
                )

    return requests.mapInArrow(fetch_partition, _RESPONSE_SCHEMA)


def simulate_fetch_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date,
    feeds: Sequence[Feed] = FEEDS,
    max_concurrent: int = MAX_CONCURRENT_REQUESTS,
) -> DataFrame:
    """Plan a run and land it in a scratch directory by replaying the stored responses."""
    landed = fetch_and_land_responses(
        plan_run(read_table(spark, data_dir, USERS), as_of, feeds=feeds),
        RecordedTransport(read_table(spark, data_dir, RESPONSES)),
        new_scratch_path(spark, "landed"),
        datetime.combine(as_of, time(), UTC),
        max_concurrent,
    )
    return landed.select(*REQUEST_KEY, "http_status", "body")


@query
def fetch_and_land(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    max_concurrent: int = MAX_CONCURRENT_REQUESTS,
) -> DataFrame:
    """Send a run's requests through the recorded transport and land the raw responses.

    At most ``max_concurrent`` requests are in flight, regardless of cluster size. Returns one
    landed row per request, including failed and malformed responses.
    """
    return simulate_fetch_run(spark, data_dir, as_of, max_concurrent=max_concurrent)
