"""Stage-by-stage queries that turn landed responses into typed batches.

The stages before the ``extract_*`` queries process each response independently, so they include
valid responses from pulls that are later rejected. Bodies are parsed before any deduplication,
which runs on the narrow projected results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.functions import json_values as js
from vitalframe.operators.merge import union_by_name
from vitalframe.operators.payloads import (
    HEART_PARSER,
    PARSERS_BY_FEED,
    SLEEP_PARSER,
    STEPS_PARSER,
    WEIGHT_PARSER,
    DailySeriesParser,
    PayloadParser,
)
from vitalframe.operators.skew import ensure_parallelism
from vitalframe.operators.validation import (
    get_accepted_responses,
    extract_batches,
    validate_raw_responses,
    with_copy_ids,
    filter_by_feeds,
)
from vitalframe.schemas import FEEDS, HEART, RESPONSES, SLEEP, STEPS, WEIGHT, Feed
from vitalframe.sources.parquet import write_and_read
from vitalframe.sources.scratch import new_scratch_path
from vitalframe.sources.tables import read_table

_SOURCE_COLUMNS = ["response_id", "user_id"]


def _responses(spark: SparkSession, data_dir: str, *feeds: Feed) -> DataFrame:
    return filter_by_feeds(read_table(spark, data_dir, RESPONSES), feeds)


def _case_by_feed(exprs_by_feed: dict[Feed, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("feed") == f.name, expr) for f, expr in exprs_by_feed.items())
    )


def _parse_responses(
    spark: SparkSession, data_dir: str, parser: PayloadParser
) -> DataFrame:
    """Parse a feed's responses with an accepted status, adding ``payload`` and ``envelope_ok``."""
    status_ok_df = ensure_parallelism(
        _responses(spark, data_dir, parser.feed).filter(parser.status_ok())
    )
    parsed_df = js.with_json_columns(status_ok_df, {"payload": parser.parse()})
    return js.with_json_columns(
        parsed_df, {"envelope_ok": parser.envelope_ok(F.col("payload"))}
    )


def _deduplicate_items(items_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select and deduplicate items. The ``place`` index keeps equal items in one body distinct."""
    return items_df.select("place", *_SOURCE_COLUMNS, *columns).distinct().drop("place")


def _extract_series_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dated steps and heart items with their raw date, parsed date and parsed value."""

    def explode_items(parser: DailySeriesParser) -> DataFrame:
        item = F.col("item")
        items = F.posexplode(parser.dated_items(F.col("payload")))
        return (
            _parse_responses(spark, data_dir, parser)
            .select(*_SOURCE_COLUMNS, "feed", items.alias("place", "item"))
            .withColumns(
                {
                    "date_text": js.as_text(item["dateTime"]),
                    "date": parser.date(item),
                    "has_value": parser.has_value(item),
                    "value": parser.value(item).cast("bigint"),
                }
            )
            .drop("item")
        )

    return union_by_name(map(explode_items, (STEPS_PARSER, HEART_PARSER)))


def _extract_body_weights(
    spark: SparkSession, data_dir: str, *columns: Column
) -> DataFrame:
    """Select ``columns`` from each body weight ``measure`` and its dated ``group``."""
    group = F.col("group")
    groups = F.when(F.col("envelope_ok"), WEIGHT_PARSER.dated_groups(F.col("payload")))
    measures_df = (
        _parse_responses(spark, data_dir, WEIGHT_PARSER)
        .select(*_SOURCE_COLUMNS, F.posexplode(groups).alias("group_place", "group"))
        .select(
            "*",
            F.posexplode(WEIGHT_PARSER.body_weights(group)).alias("place", "measure"),
        )
        .withColumn("place", F.array("group_place", "place"))
    )
    grpid = js.as_integer(group["grpid"], "bigint").alias("grpid")
    return _deduplicate_items(measures_df, grpid, *columns)


def _extract_feed_batches(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    responses_df = filter_by_feeds(read_table(spark, data_dir, RESPONSES), [feed])
    validated_df = with_copy_ids(validate_raw_responses(responses_df, [feed]), [feed])
    materialized_df = write_and_read(validated_df, new_scratch_path(spark, "checked"))
    return extract_batches(get_accepted_responses(materialized_df), feed)


@query
def gate_http_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each response's HTTP status is accepted for its feed."""
    is_accepted = _case_by_feed(
        {feed: parser.status_ok() for feed, parser in PARSERS_BY_FEED.items()}
    )
    responses_df = _responses(spark, data_dir, *FEEDS)
    return responses_df.select(
        *_SOURCE_COLUMNS, "feed", "http_status", is_accepted.alias("accepted")
    ).distinct()


@query
def parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each body is a JSON object and whether it matches its feed's schema."""
    matches_schema = _case_by_feed(
        {feed: parser.parse().isNotNull() for feed, parser in PARSERS_BY_FEED.items()}
    )
    is_object = F.col("fits_schema") | js.is_json_object(F.col("body"))
    responses_df = ensure_parallelism(_responses(spark, data_dir, *FEEDS))
    return (
        js.with_json_columns(responses_df, {"fits_schema": matches_schema})
        .select(*_SOURCE_COLUMNS, "feed", is_object.alias("is_object"), "fits_schema")
        .distinct()
    )


@query
def gate_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each weight response with an accepted status reports success in its envelope."""
    parsed_df = _parse_responses(spark, data_dir, WEIGHT_PARSER)
    return parsed_df.select(
        *_SOURCE_COLUMNS, F.col("envelope_ok").alias("accepted")
    ).distinct()


@query
def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return steps and heart items that have both a date and a value, even if unparseable."""
    return _deduplicate_items(
        _extract_series_items(spark, data_dir).filter("has_value"), "feed", "date_text"
    )


@query
def lenient_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each steps and heart value as an integer, with null for values that ingest skips."""
    items_df = _extract_series_items(spark, data_dir).filter("has_value")
    return _deduplicate_items(items_df, "feed", "date_text", "value")


@query
def to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date string in the daily series with its count and, if valid, its parsed date."""
    items_df = _deduplicate_items(
        _extract_series_items(spark, data_dir), "feed", "date_text", "date"
    )
    return items_df.groupBy("feed", "date_text", "date").agg(
        F.count("*").alias("items")
    )


@query
def filter_sleep_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each sleep response with an accepted status contains a night of sleep data."""
    has_night = SLEEP_PARSER.has_night(F.col("payload")).alias("has_night")
    parsed_df = _parse_responses(spark, data_dir, SLEEP_PARSER)
    return parsed_df.select(*_SOURCE_COLUMNS, "start_date", has_night).distinct()


@query
def filter_measure_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count body weight measures per weight response, excluding other types like fat or pulse."""
    return (
        _extract_body_weights(spark, data_dir)
        .groupBy(*_SOURCE_COLUMNS)
        .agg(F.count("*").alias("body_weights"))
    )


@query
def strict_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the three required numeric fields of each body weight. A null rejects the pull."""
    return _extract_body_weights(
        spark,
        data_dir,
        js.as_integer(F.col("group.date"), "bigint").alias("epoch_seconds"),
        js.as_double(F.col("measure.value")).alias("mantissa"),
        WEIGHT_PARSER.exponent(F.col("measure")).alias("exponent"),
    )


@query
def scale_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each body weight to kilograms by applying its base-10 exponent."""
    weight_kg = WEIGHT_PARSER.kilograms(F.col("measure")).alias("weight_kg")
    return _extract_body_weights(spark, data_dir, weight_kg)


@query
def epoch_to_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each body weight's timestamp from its group's Unix epoch seconds."""
    measured_at = WEIGHT_PARSER.instant(F.col("group")).alias("measured_at")
    return _extract_body_weights(spark, data_dir, measured_at)


@query
def extract_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed batches from all accepted steps pulls."""
    return _extract_feed_batches(spark, data_dir, STEPS)


@query
def extract_heart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed batches from all accepted heart pulls."""
    return _extract_feed_batches(spark, data_dir, HEART)


@query
def extract_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed batches from all accepted sleep pulls."""
    return _extract_feed_batches(spark, data_dir, SLEEP)


@query
def extract_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed batches from all accepted weight pulls."""
    return _extract_feed_batches(spark, data_dir, WEIGHT)
