"""Quarantine the invalid responses that cause a pull to be rejected, for manual review."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.operators.merge import semi_join
from vitalframe.operators.skew import adaptive_skew_join
from vitalframe.operators.validation import (
    validate_raw_responses,
    deduplicate_responses,
    get_invalid_responses,
)
from vitalframe.schemas import PULL_KEY, RESPONSES
from vitalframe.sources.scratch import new_scratch_path
from vitalframe.sources.store import StoredTable
from vitalframe.sources.tables import read_table

QUARANTINE = replace(RESPONSES.extended(reason="string"), name="quarantine")


def quarantine(checked: DataFrame, store_dir: str) -> StoredTable:
    """Upsert invalid responses into the quarantine table, with their failure reason and raw body.

    Responses that are already quarantined are not duplicated.
    """
    table = StoredTable(checked.sparkSession, store_dir, QUARANTINE)
    table.upsert(get_invalid_responses(checked))
    return table


def summarize_quarantine(quarantined: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each quarantined response with the number of responses in its rejected pull."""
    pull_sizes = (
        semi_join(responses.select(*RESPONSES.key), quarantined, PULL_KEY)
        .groupBy(*PULL_KEY)
        .agg(F.count_distinct("response_id").alias("pull_responses"))
    )
    output_columns = ["response_id", *PULL_KEY, "http_status", "reason"]
    with_pull_sizes = adaptive_skew_join(
        quarantined.select(*output_columns), pull_sizes, PULL_KEY
    )
    return with_pull_sizes.select(*output_columns, "pull_responses")


@query
def quarantine_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all landed responses and quarantine those that would abort a run.

    Returns one row per invalid response, with its failure reason and the size of its rejected pull.
    """
    responses = read_table(spark, data_dir, RESPONSES)
    invalid = deduplicate_responses(
        get_invalid_responses(validate_raw_responses(responses))
    )
    table = quarantine(invalid, new_scratch_path(spark, "store"))
    return summarize_quarantine(table.read(), responses)
