"""Build a typed, long-format table of all fetched observations, including superseded versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.operators.validation import (
    get_accepted_responses,
    validate_raw_responses,
    with_copy_ids,
    rows_column,
)
from vitalframe.schemas import FEEDS, RESPONSES, Feed
from vitalframe.sources.parquet import write_and_read
from vitalframe.sources.scratch import new_scratch_path, staged
from vitalframe.sources.tables import read_table


def observations(accepted: DataFrame) -> DataFrame:
    """Explode the accepted responses into one row per non-null measure.

    Daily feeds populate ``date`` and the weight feed populates ``measured_at``.
    """
    measures = F.inline(F.coalesce(*map(_extract_measures, FEEDS)))
    exploded = accepted.select("response_id", "user_id", "fetched_at", measures)
    return exploded.filter(F.col("value").isNotNull())


def write_observations(responses: DataFrame, path: str) -> DataFrame:
    """Flatten landed responses into a new Parquet table and return it."""
    with staged(with_copy_ids(validate_raw_responses(responses), FEEDS)) as staged_df:
        return write_and_read(observations(get_accepted_responses(staged_df)), path)


def _extract_measures(feed: Feed) -> Column:
    """Unpivot a response's rows into an array of measure structs, or null for other feeds."""
    metrics = list(feed.measures) if feed.is_daily else [feed.headline]

    def build_measure(row: Column, metric: str) -> Column:
        time_columns = {
            "date": F.lit(None).cast("date"),
            "measured_at": F.lit(None).cast("timestamp"),
        }
        time_columns[feed.time_column] = row[feed.time_column]
        return F.struct(
            F.lit(metric).alias("metric"),
            *(value.alias(name) for name, value in time_columns.items()),
            row[metric].cast("double").alias("value"),
        )

    return F.flatten(
        F.transform(
            rows_column(feed),
            lambda row: F.array(*(build_measure(row, m) for m in metrics)),
        )
    )


@query
def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten landed payloads into a long-format observations table with every fetched version."""
    responses = read_table(spark, data_dir, RESPONSES)
    return write_observations(responses, new_scratch_path(spark, "observations"))
