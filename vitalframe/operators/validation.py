"""Validate raw API responses and extract typed rows from accepted pulls.

A single invalid response rejects its entire pull, so a partially fetched range is never written to
a table. Other pulls are unaffected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.functions.json_values import (
    MAX_DEPTH,
    is_json_object,
    with_json_columns,
)
from vitalframe.operators.merge import union_by_name, anti_join
from vitalframe.operators.payloads import PARSERS_BY_FEED, WEIGHT_PARSER
from vitalframe.operators.skew import ensure_parallelism
from vitalframe.schemas import FEEDS, PULL_KEY, RESPONSES, WEIGHT, Feed


def payload_column(feed: Feed) -> str:
    return f"{feed.name}_payload"


def rows_column(feed: Feed) -> str:
    """Return the name of the column that holds this feed's parsed rows in validated responses."""
    return f"{feed.name}_rows"


def _rows_type(feed: Feed) -> str:
    fields = (
        f"{name}:{feed.stored.types[name]}"
        for name in (feed.time_column, *feed.measures)
    )
    return f"array<struct<{','.join(fields)}>>"


VALIDATED_RESPONSES = replace(
    RESPONSES.extended(
        reason="string",
        groups="int",
        **{rows_column(feed): _rows_type(feed) for feed in FEEDS},
    ),
    name="checked_responses",
)


def filter_by_feeds(responses: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    return responses.filter(F.col("feed").isin([feed.name for feed in feeds]))


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses that were ingested more than once."""
    return responses.dropDuplicates(list(RESPONSES.key))


def with_validation_results(
    responses: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Add each feed's parsed payload and rows, and the validation failure ``reason``.

    The reason is null for a valid response. Otherwise it is the first failed check among ``feed``
    (not in ``feeds``), ``http_status``, ``not_json``, ``too_deep``, ``envelope`` and ``content``.
    """
    payload_exprs = {}
    rows_exprs = {}
    reason = F.lit("feed")
    for feed in feeds:
        payload, feed_rows, feed_reason = _get_feed_expressions(
            responses.sparkSession.sparkContext, feed
        )
        payload_exprs[payload_column(feed)], rows_exprs[rows_column(feed)] = (
            payload,
            feed_rows,
        )
        reason = F.when(F.col("feed") == feed.name, feed_reason).otherwise(reason)
    parsed_df = with_json_columns(ensure_parallelism(responses), payload_exprs)
    return with_json_columns(parsed_df.withColumns(rows_exprs), {"reason": reason})


def validate_raw_responses(
    responses: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Add the failure ``reason``, parsed rows and measure ``groups`` count to each raw response.

    All feeds are parsed in a single scan. ``body`` is retained only for invalid responses, which
    keeps valid bodies out of downstream shuffles.
    """
    group_count = F.lit(None).cast("int")
    if WEIGHT in feeds:
        group_count = F.array_size(WEIGHT_PARSER.groups(F.col(payload_column(WEIGHT))))
    return (
        with_validation_results(responses, feeds)
        .withColumns(
            {
                "groups": group_count,
                "body": F.when(F.isnotnull("reason"), F.col("body")),
            }
        )
        .select(*RESPONSES.columns, "reason", "groups", *map(rows_column, feeds))
    )


def validate_responses(
    responses: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Apply ``validate_raw_responses`` and deduplicate to one row per response."""
    return deduplicate_responses(validate_raw_responses(responses, feeds))


def with_copy_ids(validated_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add a unique ``copy`` ID and the ``row_count``. The IDs are stable only once written."""
    row_count = F.coalesce(
        *(F.array_size(rows_column(feed)) for feed in feeds), F.lit(0)
    )
    return validated_df.withColumns(
        {"copy": F.monotonically_increasing_id(), "row_count": row_count}
    )


def find_rejected_and_duplicate_copies(copies_df: DataFrame) -> DataFrame:
    """Return a row per rejected ``pull``, and per duplicated response with its first copy ID."""
    duplicates_df = (
        copies_df.groupBy(*PULL_KEY, F.col("response_id").alias("repeated_id"))
        .agg(F.min("copy").alias("first_copy"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return union_by_name([rejected_pulls(copies_df), duplicates_df]).select(
        F.struct(*PULL_KEY).alias("pull"), "repeated_id", "first_copy"
    )


def get_accepted_responses(
    copies_df: DataFrame, exclusions_df: DataFrame | None = None
) -> DataFrame:
    """Return the first copy of each response from pulls with no invalid responses.

    The small exclusion set is computed from the key columns, so the parsed rows need one join and
    no aggregation. If the result is reused, pass the output of
    ``find_rejected_and_duplicate_copies`` as a materialized table.
    """
    if exclusions_df is None:
        exclusions_df = find_rejected_and_duplicate_copies(copies_df)
    is_excluded = F.expr(
        "first_copy IS NULL OR (repeated_id = response_id AND first_copy < copy)"
    )
    return copies_df.join(
        exclusions_df, (F.struct(*PULL_KEY) == F.col("pull")) & is_excluded, "anti"
    )


def get_invalid_responses(validated_df: DataFrame) -> DataFrame:
    """Return the invalid responses with their original columns and failure ``reason``."""
    return validated_df.filter(F.col("reason").isNotNull()).select(
        *RESPONSES.columns, "reason"
    )


def rejected_pulls(validated_df: DataFrame) -> DataFrame:
    """Return the distinct keys of pulls with at least one invalid response."""
    return get_invalid_responses(validated_df).select(PULL_KEY).distinct()


def accepted_responses(
    validated_df: DataFrame, rejected_df: DataFrame | None = None
) -> DataFrame:
    """Return the responses from pulls with no invalid responses.

    Passing ``rejected_pulls`` as a materialized table gives Spark its size at planning time. If it
    is small enough to broadcast, the parsed rows are not shuffled.
    """
    return anti_join(
        validated_df,
        get_invalid_responses(validated_df) if rejected_df is None else rejected_df,
        PULL_KEY,
    )


def explode_feed_rows(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Explode the feed's rows into its incoming table schema, followed by ``response_id``."""
    return validated_df.select(
        "user_id", F.inline(rows_column(feed)), "fetched_at", "response_id"
    )


def extract_batches(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Extract typed batches from the feed's responses."""
    return explode_feed_rows(filter_by_feeds(validated_df, [feed]), feed).drop(
        "response_id"
    )


def extract_accepted_batches(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Extract typed batches from the feed's accepted pulls."""
    return extract_batches(
        accepted_responses(filter_by_feeds(validated_df, [feed])), feed
    )


def count_pulls(copies_df: DataFrame) -> DataFrame:
    """Count ``responses``, ``pulls``, ``rejected_pulls``, and accepted rows and groups per feed."""
    pulls = (
        copies_df.select(*RESPONSES.key, "reason", "groups", "row_count")
        .distinct()
        .groupBy(*PULL_KEY)
        .agg(
            F.count("*").alias("responses"),
            (F.count("reason") > 0).alias("rejected"),
            F.sum("row_count").alias("rows_upserted"),
            F.sum("groups").alias("groups_fetched"),
        )
    )
    return pulls.groupBy("feed").agg(
        F.sum("responses").alias("responses"),
        F.count("*").alias("pulls"),
        F.count_if("rejected").alias("rejected_pulls"),
        *(
            F.zeroifnull(F.sum(F.when(~F.col("rejected"), F.col(name)))).alias(name)
            for name in ("rows_upserted", "groups_fetched")
        ),
    )


@lru_cache(maxsize=len(FEEDS))
def _get_feed_expressions(
    context: SparkContext, feed: Feed
) -> tuple[Column, Column, Column]:
    """Return the column expressions for a feed's payload, rows and failure reason.

    Building them takes thousands of JVM calls, and streaming needs them for every micro-batch.
    They are bound to that JVM, so they are cached per ``context``.
    """
    parser = PARSERS_BY_FEED[feed]
    payload = F.col(payload_column(feed))
    reason = (
        F.when(~parser.status_ok(), "http_status")
        .when(payload.isNull() & ~is_json_object(F.col("body")), "not_json")
        .when(payload.isNull() & ~is_json_object(F.col("body"), MAX_DEPTH), "too_deep")
        .when(~parser.envelope_ok(payload), "envelope")
        .when(
            payload.isNull() | parser.has_bad_rows(F.col(rows_column(feed))), "content"
        )
    )
    should_parse = (F.col("feed") == feed.name) & parser.status_ok()
    return F.when(should_parse, parser.parse()), parser.rows(payload), reason
