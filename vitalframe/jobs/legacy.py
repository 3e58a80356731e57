"""Convert legacy sleep files with schema drift to the declared schema.

Casting is strict. A value that fails to cast is never coerced to null. Instead, all of that user's
rows are rejected, because the rest of the file cannot be trusted either.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.functions.dates import parse_date, parse_instant
from vitalframe.operators.skew import salted_join
from vitalframe.schemas import LEGACY_SLEEP, SLEEP, TableSpec
from vitalframe.sources.parquet import require_columns
from vitalframe.sources.scratch import new_scratch_path
from vitalframe.sources.store import StoredTable
from vitalframe.sources.tables import read_raw_table

log = logging.getLogger(__name__)

CONFORMED_SLEEP = TableSpec(
    "conformed_sleep", SLEEP.stored.types, SLEEP.key, dated_by="date"
)
REJECTED_USERS = TableSpec(
    "legacy_sleep_rejections",
    {
        "user_id": "string",
        "column_name": "string",
        "value": "string",
        "bad_values": "bigint",
    },
    key=("user_id",),
)

_CONVERTED_COLUMNS = [name for name in SLEEP.stored.columns if name != "user_id"]


def find_rejected_users(legacy_df: DataFrame) -> DataFrame:
    """Return users with cast failures, with a failure count and an example column and value."""

    def get_cast_failure(column_name: str) -> Column:
        value = F.col(column_name).cast("string")
        details = F.struct(
            F.lit(column_name).alias("column_name"), value.alias("value")
        )
        return F.when(
            value.isNotNull() & _cast_to_declared_type(column_name).isNull(), details
        )

    failures = F.array(*map(get_cast_failure, _CONVERTED_COLUMNS))
    return (
        legacy_df.select(
            "user_id", F.explode(F.array_compact(failures)).alias("failure")
        )
        .groupBy("user_id")
        .agg(F.min("failure").alias("failure"), F.count("*").alias("bad_values"))
        .select("user_id", "failure.*", "bad_values")
    )


def conform_sleep_files(
    legacy_df: DataFrame, store_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the converted rows and the report of rejected users to a store, and return both."""
    require_columns(legacy_df, CONFORMED_SLEEP)
    report = StoredTable(legacy_df.sparkSession, store_dir, REJECTED_USERS)
    report.overwrite(find_rejected_users(legacy_df))
    log.info("rejected users are listed in %s", report.path)
    converted = legacy_df.select(
        "user_id",
        *(_cast_to_declared_type(name).alias(name) for name in _CONVERTED_COLUMNS),
    )
    rejected_ids = report.read().select("user_id")
    table = StoredTable(legacy_df.sparkSession, store_dir, CONFORMED_SLEEP)
    table.overwrite(
        salted_join(
            converted, rejected_ids, ["user_id"], _CONVERTED_COLUMNS, "left_anti"
        )
    )
    return table.read(), report.read()


def _cast_to_declared_type(column_name: str) -> Column:
    """Cast a column to its declared type, returning null where the cast fails."""
    text = F.trim(F.col(column_name).cast("string"))
    data_type = SLEEP.stored.types[column_name]
    if data_type == "date":
        return parse_date(text)
    if data_type == "timestamp":
        return parse_instant(text)
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text).try_cast(data_type)


@query
def conform_legacy_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the legacy sleep files to the stored sleep schema using strict casts.

    Returns the rows of users with no cast failures. Rejected users are written to a separate table
    in the same store.
    """
    legacy_df = read_raw_table(spark, data_dir, LEGACY_SLEEP)
    converted, _ = conform_sleep_files(legacy_df, new_scratch_path(spark, "store"))
    return converted
