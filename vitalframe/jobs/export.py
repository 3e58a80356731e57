"""Export each user's health history as one JSON document per month."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import HOME_ZONE
from vitalframe.functions.dates import month_start
from vitalframe.functions.numeric import sum_columns
from vitalframe.operators.daily import local_date_column
from vitalframe.operators.merge import union_by_name
from vitalframe.schemas import FEEDS, Feed
from vitalframe.sources.scratch import new_scratch_path
from vitalframe.sources.tables import read_feeds

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def build_monthly_documents(
    tables: Mapping[Feed, DataFrame], zone: str = HOME_ZONE
) -> DataFrame:
    """Build a JSON ``document`` per user and month, with an array of rows per feed, oldest first.

    Nulls are written explicitly, and non-finite weights become 'NaN', 'Infinity' or '-Infinity'.
    """

    def build_record_struct(feed: Feed) -> Column:
        return F.struct(*feed.stored.columns[1:]).alias(feed.name)

    records = union_by_name(
        df.select(
            "user_id",
            month_start(local_date_column(feed, zone)).alias("month"),
            build_record_struct(feed),
        )
        for feed, df in tables.items()
    )
    # Repartition first: map-side aggregation of collect_list would not reduce the shuffle size.
    return (
        records.repartition("user_id", "month")
        .groupBy("user_id", "month")
        .agg(
            *(
                F.sort_array(F.collect_list(feed.name)).alias(feed.name)
                for feed in tables
            )
        )
        .select(F.to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS).alias("document"))
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read each exported ``document`` with its ``user_id``, ``month`` and ``row_count``."""
    array_fields_ddl = ", ".join(f"{feed.name} ARRAY<STRUCT<>>" for feed in FEEDS)
    parsed = F.from_json("value", f"user_id STRING, month DATE, {array_fields_ddl}")
    row_count = sum_columns(
        F.array_size(f"outline.{feed.name}").cast("bigint") for feed in FEEDS
    )
    return (
        spark.read.text(path)
        .select(parsed.alias("outline"), F.col("value").alias("document"))
        .select(
            "outline.user_id", "outline.month", row_count.alias("row_count"), "document"
        )
    )


@query
def export_user_history(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Export the stored rows as JSON Lines, one line per user and month, and read them back.

    The export is lossless: parsing all documents reproduces the four tables exactly. ``zone`` is
    the time zone used to assign weigh-ins to dates.
    """
    path = new_scratch_path(spark, "export")
    build_monthly_documents(read_feeds(spark, data_dir), zone).write.text(path)
    return read_export(spark, path)
