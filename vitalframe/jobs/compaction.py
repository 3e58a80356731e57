"""Lossless compaction of stored data to reduce its size and speed up reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.functions.dates import month_start, utc_date
from vitalframe.operators.merge import null_safe_key
from vitalframe.operators.ordered import bucket_skewed_users, with_run_numbers
from vitalframe.operators.skew import adaptive_skew_join
from vitalframe.operators.validation import deduplicate_responses
from vitalframe.schemas import REQUEST_KEY, RESPONSES, WEIGHT, TableSpec
from vitalframe.sources.scratch import new_scratch_path
from vitalframe.sources.store import StoredTable
from vitalframe.sources.tables import read_table

# One row per response, without its status or body. ``run`` numbers each request's runs of
# consecutive identical responses.
RESPONSE_FETCHES = TableSpec(
    "response_fetches",
    {
        **{
            name: RESPONSES.types[name]
            for name in ("response_id", *REQUEST_KEY, "fetched_at")
        },
        "run": "bigint",
    },
    key=RESPONSES.key,
    dated_by="fetched_at",
)
# One row per run, with its status, its body and the ID of its first response.
RESPONSE_RUNS = TableSpec(
    "response_runs",
    {
        **{
            name: RESPONSES.types[name]
            for name in ("response_id", *REQUEST_KEY, "http_status")
        },
        "first_fetched_at": "timestamp",
        "last_fetched_at": "timestamp",
        "fetches": "bigint",
        "body_bytes": "bigint",
        "run": "bigint",
        "body": "string",
    },
    key=(*REQUEST_KEY, "run"),
    dated_by="first_fetched_at",
)


def summarize_months(weigh_ins_df: DataFrame) -> DataFrame:
    """Return row, user, key and null counts and the time range of the weigh-ins per UTC month."""
    key_counts_df = weigh_ins_df.groupBy(*WEIGHT.key).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("weight_kg").isNull()).alias("nulls"),
    )
    return key_counts_df.groupBy(
        month_start(utc_date("measured_at")).alias("month")
    ).agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("user_id").alias("users"),
        F.count("*").alias("key_count"),
        F.sum("nulls").alias("null_weights"),
        F.min("measured_at").alias("first_measured_at"),
        F.max("measured_at").alias("last_measured_at"),
    )


def compact_responses(responses_df: DataFrame, store_dir: str) -> None:
    """Run-length encode the log into two tables, storing one body per run of identical responses.

    Runs are detected on SHA-256 digests, so bodies are never sorted and are shuffled only once.
    """
    spark = responses_df.sparkSession
    fingerprint = F.struct("http_status", F.unhex(F.sha2("body", 256))).alias("answer")
    digests_df = responses_df.select(
        "response_id", *REQUEST_KEY, "fetched_at", fingerprint
    ).distinct()
    order_cols = ["fetched_at", "response_id"]
    skew_bucket = bucket_skewed_users(responses_df, "fetched_at")
    keyed_df = digests_df.withColumn("request", null_safe_key(*REQUEST_KEY))
    fetches_table = StoredTable(spark, store_dir, RESPONSE_FETCHES)
    fetches_table.overwrite(
        with_run_numbers(
            keyed_df, ["user_id", "request"], order_cols, skew_bucket, "answer"
        )
    )

    runs_df = (
        fetches_table.read()
        .groupBy(*REQUEST_KEY, "run")
        .agg(
            F.min(F.struct(*order_cols)).alias("first"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.count("*").alias("fetches"),
        )
        .select("user_id", "feed", "first.*", "run", "last_fetched_at", "fetches")
    )
    runs_with_body_df = deduplicate_responses(responses_df).join(
        runs_df, list(RESPONSES.key)
    )
    StoredTable(spark, store_dir, RESPONSE_RUNS).overwrite(
        runs_with_body_df.withColumns(
            {
                "first_fetched_at": F.col("fetched_at"),
                "body_bytes": F.octet_length("body"),
            }
        )
    )


def expand_responses(spark: SparkSession, store_dir: str) -> DataFrame:
    """Reconstruct the original response log, deduplicated, from a store's compacted tables."""
    join_key = null_safe_key(*RESPONSE_RUNS.key).alias("request_run")
    fetches_df = read_table(spark, store_dir, RESPONSE_FETCHES).select("*", join_key)
    runs_df = read_table(spark, store_dir, RESPONSE_RUNS).select(
        join_key, "http_status", "body"
    )
    return adaptive_skew_join(fetches_df, runs_df, ["request_run"]).select(
        RESPONSES.columns
    )


@query
def compact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the weigh-ins as sorted monthly partitions and summarize each month."""
    table = StoredTable(spark, new_scratch_path(spark, "store"), WEIGHT.stored)
    table.overwrite(read_table(spark, data_dir, WEIGHT.stored))
    return summarize_months(table.read())


@query
def compact_response_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each request's consecutive identical responses and return one row per run."""
    store_dir = new_scratch_path(spark, "store")
    compact_responses(read_table(spark, data_dir, RESPONSES), store_dir)
    return read_table(spark, store_dir, RESPONSE_RUNS).drop("run", "body")


@query
def replay_response_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the response log and expand it again, for use in rebuilding the tables."""
    store_dir = new_scratch_path(spark, "store")
    compact_responses(read_table(spark, data_dir, RESPONSES), store_dir)
    return expand_responses(spark, store_dir)
