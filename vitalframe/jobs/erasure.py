"""Erase the health data of users who withdrew consent.

The cleaned tables are written to a new directory, which then replaces the old one. This leaves no
superseded files containing withdrawn users, and a failed run cannot corrupt the source. Each table
keeps its format, plain Parquet or ``StoredTable``. Streaming checkpoints and published snapshots
also identify users and are not copied, so streams reprocess their cleaned input and tables must be
republished.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import RUN_DATE
from vitalframe.jobs import compaction, legacy
from vitalframe.jobs.nightly import ACCEPTED_RESPONSES
from vitalframe.jobs.quarantine import QUARANTINE
from vitalframe.operators.merge import union_by_name
from vitalframe.operators.skew import salted_join
from vitalframe.operators.validation import VALIDATED_RESPONSES
from vitalframe.plans.requests import has_withdrawn
from vitalframe.schemas import SOURCE_TABLES, USERS, TableSpec
from vitalframe.session import map_concurrently, create_local_dataframe
from vitalframe.sources.parquet import get_table_path, write_and_read, write_parquet
from vitalframe.sources.scratch import new_scratch_path
from vitalframe.sources.store import StoredTable, list_stored_tables
from vitalframe.sources.tables import read_raw_table, read_table, table_exists
from vitalframe.streaming import collectors, scale, tracker
from vitalframe.views.daily_health import DAILY_HEALTH

# All tables in which a job or stream stores user data. The streaming journal's spec omits its
# batch IDs, which are meaningless without the checkpoint.
PERSONAL_TABLES = (
    *SOURCE_TABLES,
    DAILY_HEALTH,
    QUARANTINE,
    VALIDATED_RESPONSES,
    ACCEPTED_RESPONSES,
    compaction.RESPONSE_FETCHES,
    compaction.RESPONSE_RUNS,
    legacy.CONFORMED_SLEEP,
    legacy.REJECTED_USERS,
    collectors.HEARTBEATS,
    collectors.INACTIVITY_PERIODS,
    scale.RECENT_WEIGHTS,
    scale.SCALE_READINGS,
    scale.SCALE_SESSIONS,
    tracker.WEEKLY_STEPS,
    tracker.HEART_BASELINES,
    tracker.HEART_WATCH,
    tracker.HEART_ALERTS,
)

# Broadcast the withdrawn user IDs up to this size, so the anti join needs no shuffle.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_ENTRY = 48

_REPORT_SCHEMA = """
    table_name string, rows_before bigint, rows_erased bigint, rows_after bigint,
    users_erased bigint
"""


@dataclass(frozen=True)
class ErasureReport:
    table_name: str
    rows_before: int
    rows_erased: int
    rows_after: int
    users_erased: int


class ErasureVerificationError(RuntimeError):
    """Raised when a cleaned table does not match the original minus the withdrawn users."""


def erase_users(
    spark: SparkSession,
    data_dir: str,
    target_dir: str,
    as_of: date,
    tables: Sequence[TableSpec] = SOURCE_TABLES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    users_dir: str | None = None,
) -> list[ErasureReport]:
    """Copy the tables to ``target_dir`` without users withdrawn by ``as_of`` and verify the output.

    The users table is read from ``users_dir``, which defaults to ``data_dir``.
    """
    if not tables:
        return []
    users = read_table(spark, users_dir or data_dir, USERS)
    withdrawn_ids = users.filter(has_withdrawn(as_of)).select("user_id")
    estimated_bytes = (
        withdrawn_ids.select(
            F.sum(F.octet_length("user_id") + _BYTES_PER_ENTRY)
        ).first()[0]
        or 0
    )

    def clean_table(spec: TableSpec) -> tuple[DataFrame, DataFrame]:
        original = read_raw_table(spark, data_dir, spec)
        if estimated_bytes <= max_broadcast_bytes:
            retained = original.join(F.broadcast(withdrawn_ids), "user_id", "left_anti")
        else:
            retained = salted_join(
                original, withdrawn_ids, ["user_id"], original.columns, "left_anti"
            )
        retained = retained.select(original.columns)
        if not StoredTable(spark, data_dir, spec).exists():
            return original, write_and_read(retained, get_table_path(target_dir, spec))
        table = StoredTable(spark, target_dir, spec)
        if table.exists():
            raise FileExistsError(f"{table.path} exists, and its old files would stay")
        table.overwrite(retained)
        return original, table.read()

    table_names = [spec.name for spec in tables]
    original_dfs, cleaned_dfs = zip(
        *map_concurrently(spark, clean_table, tables), strict=True
    )
    counts_before, counts_after = map_concurrently(
        spark,
        lambda dfs: _count_table_rows(
            dict(zip(table_names, dfs, strict=True)), withdrawn_ids
        ),
        [original_dfs, cleaned_dfs],
    )
    return [
        _verify_erasure(name, counts_before[name], counts_after[name])
        for name in table_names
    ]


def erase_folder(
    spark: SparkSession,
    data_dir: str,
    target_dir: str,
    as_of: date,
    users_dir: str | None = None,
) -> list[ErasureReport]:
    """Erase withdrawn users from a whole data directory or store. Fail fast on unknown tables."""
    known_tables = {spec.name for spec in (*PERSONAL_TABLES, collectors.ERROR_RATES)}
    if (
        unknown_tables := {
            table.spec.name for table in list_stored_tables(spark, data_dir)
        }
        - known_tables
    ):
        raise ErasureVerificationError(
            f"don't know how to clean {', '.join(sorted(unknown_tables))}"
        )
    existing_tables = [
        spec for spec in PERSONAL_TABLES if table_exists(spark, data_dir, spec)
    ]
    reports = erase_users(
        spark, data_dir, target_dir, as_of, existing_tables, users_dir=users_dir
    )
    # Copy the users table as is: it has no health data, and later runs need it to exclude
    # withdrawn users.
    if table_exists(spark, data_dir, USERS):
        write_parquet(
            read_table(spark, data_dir, USERS), get_table_path(target_dir, USERS)
        )
    return reports


def _count_table_rows(
    tables: Mapping[str, DataFrame], withdrawn_ids: DataFrame
) -> dict[str, Row]:
    """Return the ``rows``, ``withdrawn_rows`` and ``withdrawn_users`` counts for each table."""
    user_counts = (
        union_by_name(
            df.select(F.lit(name).alias("table"), "user_id")
            for name, df in tables.items()
        )
        .groupBy("table", "user_id")
        .agg(F.count("*").alias("rows"))
        .join(withdrawn_ids.withColumn("withdrawn", F.lit(True)), "user_id", "left")
    )
    totals = user_counts.groupBy("table").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("withdrawn"), F.col("rows")).otherwise(0)).alias(
            "withdrawn_rows"
        ),
        F.count("withdrawn").alias("withdrawn_users"),
    )
    zero_counts = Row(rows=0, withdrawn_rows=0, withdrawn_users=0)
    return dict.fromkeys(tables, zero_counts) | {
        row.table: row for row in totals.collect()
    }


def _verify_erasure(table_name: str, before: Row, after: Row) -> ErasureReport:
    if after.withdrawn_rows:
        raise ErasureVerificationError(
            f"{table_name} still has {after.withdrawn_rows} rows of withdrawn users"
        )
    if after.rows != before.rows - before.withdrawn_rows:
        raise ErasureVerificationError(
            f"{table_name} has {after.rows} rows left of {before.rows}, not as expected"
        )
    return ErasureReport(
        table_name,
        before.rows,
        before.withdrawn_rows,
        after.rows,
        before.withdrawn_users,
    )


@query
def erase_withdrawn_users(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Erase withdrawn users from copies of the stored, pending and landed tables.

    Returns one row per table, with row counts before and after and the number of users erased.
    """
    reports = erase_users(spark, data_dir, new_scratch_path(spark, "erased"), as_of)
    return create_local_dataframe(
        spark, [asdict(report) for report in reports], _REPORT_SCHEMA
    )
