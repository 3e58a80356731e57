"""Streaming tracker metrics: weekly steps and heart rate alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitalframe.catalog import query
from vitalframe.defaults import HIGH_HR_MARGIN, MIN_BASELINE_DAYS, STEP_GOAL
from vitalframe.functions.dates import week_start
from vitalframe.functions.numeric import sum_columns, exceeds_mean
from vitalframe.operators.daily import build_daily_signals
from vitalframe.operators.merge import semi_join
from vitalframe.operators.skew import salted_join
from vitalframe.schemas import HEART, STEPS, USER_DAY_KEY, TableSpec
from vitalframe.sources.scratch import new_scratch_path
from vitalframe.sources.store import WriterRun, StoredTable
from vitalframe.sources.tables import read_table
from vitalframe.streaming.runner import (
    for_each_batch,
    read_stream,
    run_stream,
    build_upsert_writer,
)

WEEKLY_STEPS = TableSpec(
    "weekly_steps",
    {
        "user_id": "string",
        "week_start": "date",
        "step_days": "int",
        "total_steps": "bigint",
        "goal_days": "int",
        "last_fetched_at": "timestamp",
    },
    key=("user_id", "week_start"),
    dated_by="week_start",
)
HEART_BASELINES = TableSpec(
    "heart_baselines",
    {"user_id": "string", "total": "bigint", "days": "bigint"},
    key=("user_id",),
)
# State is also kept for days without an alert, since a high value from an earlier fetch can arrive late.
HEART_WATCH = TableSpec(
    "heart_watch",
    {
        "user_id": "string",
        "date": "date",
        "baseline_hr": "double",
        "first_high": "struct<alerted_at:timestamp,resting_hr:int>",
        "newest": "struct<fetched_at:timestamp,still_high:boolean>",
    },
    key=("user_id", "date"),
    dated_by="date",
)
HEART_ALERTS = TableSpec(
    "heart_alerts",
    {
        "user_id": "string",
        "date": "date",
        "alerted_at": "timestamp",
        "resting_hr": "int",
        "baseline_hr": "double",
        "still_high": "boolean",
    },
    key=("user_id", "date"),
    dated_by="date",
)


def build_weekly_steps_writer(
    stream: DataFrame, store_dir: str, goal: int = STEP_GOAL
) -> DataStreamWriter:
    """Build a writer that upserts weekly step totals; a refetched day replaces its earlier count.

    A week's state is the latest reading for each of the seven weekdays, so a single aggregation
    handles both deduplication and the weekly rollup.
    """
    reading = F.struct("fetched_at", "steps")
    weekday_columns = [f"weekday_{weekday}" for weekday in range(7)]
    weekly_state = stream.groupBy(
        "user_id", week_start("date").alias("week_start")
    ).agg(
        *(
            F.max(F.when(F.weekday("date") == weekday, reading)).alias(name)
            for weekday, name in enumerate(weekday_columns)
        )
    )
    daily_steps = [F.col(f"{name}.steps") for name in weekday_columns]

    def sum_ignoring_nulls(values: list[Column]) -> Column:
        return sum_columns(
            F.coalesce(value.cast("bigint"), F.lit(0)) for value in values
        )

    updates = weekly_state.withColumns(
        {
            "step_days": sum_ignoring_nulls(
                [steps.isNotNull() for steps in daily_steps]
            ),
            "total_steps": sum_ignoring_nulls(daily_steps),
            "goal_days": sum_ignoring_nulls([steps >= goal for steps in daily_steps]),
            "last_fetched_at": F.greatest(
                *(f"{name}.fetched_at" for name in weekday_columns)
            ),
        }
    )
    return build_upsert_writer(updates, store_dir, WEEKLY_STEPS)


def build_heart_alerts_writer(
    stream: DataFrame,
    heart_history: DataFrame,
    store_dir: str,
    margin: int = HIGH_HR_MARGIN,
) -> DataStreamWriter:
    """Build a writer that upserts one alert per user-day with a heart rate at least ``margin`` above baseline.

    Baselines are computed from ``heart_history`` on the first run and then stay fixed. A
    correction does not remove an alert; it clears ``still_high``.
    """
    spark = stream.sparkSession
    baselines_table = StoredTable(spark, store_dir, HEART_BASELINES)
    if not baselines_table.exists():
        baselines_table.overwrite(
            build_daily_signals({HEART: heart_history}, positive=True)
            .groupBy("user_id")
            .agg(F.sum("resting_hr").alias("total"), F.count("*").alias("days"))
            .filter(F.col("days") >= MIN_BASELINE_DAYS)
        )

    def process_batch(batch: DataFrame, run: WriterRun) -> None:
        state_table = StoredTable(spark, store_dir, HEART_WATCH)
        state_table.fold(
            _compare_to_baselines(batch, baselines_table.read(), margin),
            _aggregate_first_high_and_latest,
            run,
        )
        alerts = state_table.read(state_table.files_for(batch)).filter(
            F.isnotnull("first_high")
        )
        flattened_alerts = semi_join(alerts, batch, USER_DAY_KEY).select(
            "*", "first_high.*", "newest.still_high"
        )
        StoredTable(spark, store_dir, HEART_ALERTS).upsert(
            flattened_alerts.select(HEART_ALERTS.columns), run
        )

    return for_each_batch(stream, store_dir, HEART_ALERTS.name, process_batch)


def _compare_to_baselines(
    batch: DataFrame, baselines: DataFrame, margin: int
) -> DataFrame:
    """Compare each incoming heart rate to the user's baseline and return ``HEART_WATCH`` rows."""
    hr_sum, day_count = F.col("total"), F.col("days")
    is_high = exceeds_mean(F.col("resting_hr"), margin, hr_sum, day_count)
    alert_reading = F.struct(F.col("fetched_at").alias("alerted_at"), "resting_hr")
    return salted_join(batch, baselines, ["user_id"], ["date", "fetched_at"]).select(
        *USER_DAY_KEY,
        (hr_sum / day_count).alias("baseline_hr"),
        F.when(is_high, alert_reading).alias("first_high"),
        F.struct("fetched_at", is_high.alias("still_high")).alias("newest"),
    )


def _aggregate_first_high_and_latest(rows: DataFrame) -> DataFrame:
    first_high = F.col("first_high")
    earliest_then_highest = F.struct(
        first_high["alerted_at"], -first_high["resting_hr"]
    )
    return rows.groupBy(*USER_DAY_KEY, "baseline_hr").agg(
        F.min_by(
            first_high, F.when(first_high.isNotNull(), earliest_then_highest)
        ).alias("first_high"),
        F.max("newest").alias("newest"),
    )


@query
def stream_weekly_steps(
    spark: SparkSession, data_dir: str, goal: int = STEP_GOAL
) -> DataFrame:
    """Update weekly step totals incrementally; a refetched day replaces its earlier count."""
    store_dir = new_scratch_path(spark, "store")
    run_stream(
        build_weekly_steps_writer(
            read_stream(spark, data_dir, STEPS.incoming), store_dir, goal
        )
    )
    return StoredTable(spark, store_dir, WEEKLY_STEPS).read()


@query
def stream_heart_alerts(
    spark: SparkSession, data_dir: str, margin: int = HIGH_HR_MARGIN
) -> DataFrame:
    """Alert once per user and day when an incoming heart rate is well above the baseline."""
    store_dir = new_scratch_path(spark, "store")
    stream = read_stream(spark, data_dir, HEART.incoming)
    heart_history = read_table(spark, data_dir, HEART.stored)
    run_stream(build_heart_alerts_writer(stream, heart_history, store_dir, margin))
    return StoredTable(spark, store_dir, HEART_ALERTS).read()
