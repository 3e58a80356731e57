"""Import single-user tables, which have no ``user_id`` column, into a shared store."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from vitalframe.jobs.upserts import UpsertReport
from vitalframe.schemas import Feed
from vitalframe.sources.parquet import conform_to_schema
from vitalframe.sources.tables import open_table


def import_personal_table(
    spark: SparkSession, path: str, user_id: str, feed: Feed, store_dir: str
) -> UpsertReport:
    """Upsert a Parquet table under ``user_id``, preserving its timestamps and duplicate rows."""
    source_df = conform_to_schema(
        spark.read.parquet(path).withColumn("user_id", F.lit(user_id)), feed.stored
    )
    table = open_table(spark, store_dir, feed.stored)
    table.upsert(source_df)
    return UpsertReport(source_df.count(), table.read().count())
