"""Streaming weigh-in metrics: each user's latest weight and weigh-in sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitalframe.catalog import query
from vitalframe.functions.dates import seconds_between, time_bucket, utc_date
from vitalframe.functions.numeric import is_finite
from vitalframe.operators.merge import union_by_name, semi_join
from vitalframe.schemas import WEIGHT, TableSpec
from vitalframe.sources.scratch import cached, new_scratch_path
from vitalframe.sources.store import WriterRun, StoredTable
from vitalframe.streaming.runner import for_each_batch, read_stream, run_stream

SESSION_GAP_SECONDS = 600

_READING_COLUMNS = {
    "user_id": "string",
    "measured_at": "timestamp",
    "weight_kg": "double",
}
# Each user's two latest weigh-ins, plus the tie-breaker columns needed to resolve corrections.
RECENT_WEIGHTS = TableSpec(
    "recent_weights",
    {**_READING_COLUMNS, "fetched_at": "timestamp", "grpid": "bigint"},
    key=WEIGHT.key,
)
SCALE_READINGS = TableSpec(
    "scale_readings", _READING_COLUMNS, key=WEIGHT.key, dated_by="measured_at"
)
SCALE_SESSIONS = TableSpec(
    "scale_sessions",
    {
        "user_id": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "readings": "bigint",
        "min_kg": "double",
        "max_kg": "double",
        "last_kg": "double",
    },
    key=("user_id", "started_at"),
    dated_by="ended_at",
)


def build_recent_weights_writer(stream: DataFrame, store_dir: str) -> DataStreamWriter:
    """Build a writer that keeps each user's two latest weigh-ins. Older ones cannot affect the result."""
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, run: WriterRun) -> None:
        StoredTable(spark, store_dir, RECENT_WEIGHTS).fold(
            batch, _get_latest_two_weigh_ins, run
        )

    valid_weigh_ins = stream.filter(is_finite("weight_kg")).select(
        RECENT_WEIGHTS.columns
    )
    return for_each_batch(
        valid_weigh_ins, store_dir, RECENT_WEIGHTS.name, process_batch
    )


def pivot_recent_weights(recent_weights: DataFrame) -> DataFrame:
    """Pivot recent weights into one row per user with the latest and previous readings."""
    reading = F.struct("measured_at", "weight_kg")
    previous_reading = F.when(F.count("*") > 1, F.min(reading))
    return (
        recent_weights.groupBy("user_id")
        .agg(F.max(reading).alias("newest"), previous_reading.alias("older"))
        .select(
            "user_id",
            "newest.*",
            F.col("older.measured_at").alias("previous_measured_at"),
            F.col("older.weight_kg").alias("previous_weight_kg"),
        )
    )


def _get_latest_two_weigh_ins(weigh_ins: DataFrame) -> DataFrame:
    """Deduplicate weigh-ins by key and return the latest two for each user.

    Spark also applies the limit before the shuffle, so a skewed user's full history is never sent
    to a single task.
    """
    latest_first_window = Window.partitionBy("user_id").orderBy(F.desc("measured_at"))
    return (
        weigh_ins.groupBy(*WEIGHT.key)
        .agg(F.max(F.struct("fetched_at", "grpid", "weight_kg")).alias("counting"))
        .withColumn("place", F.row_number().over(latest_first_window))
        .filter(F.col("place") <= 2)
        .select(*WEIGHT.key, "counting.*")
    )


def sessionize_readings(
    readings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group each user's distinct readings into sessions, splitting on gaps of at least ``gap_seconds``.

    Readings in the same time bucket of that length always share a session. Pre-aggregating by
    bucket bounds each user's window partition by the time range, even for a skewed user.
    """

    def aggregate_sessions(partial_sessions: DataFrame, group_column: str) -> DataFrame:
        return partial_sessions.groupBy("user_id", group_column).agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            F.min("min_kg").alias("min_kg"),
            F.max("max_kg").alias("max_kg"),
            F.max_by("last_kg", "ended_at").alias("last_kg"),
        )

    single_reading_sessions = readings.withColumns(
        {
            "slot": time_bucket("measured_at", gap_seconds),
            "readings": F.lit(1),
            **dict.fromkeys(["started_at", "ended_at"], F.col("measured_at")),
            **dict.fromkeys(["min_kg", "max_kg", "last_kg"], F.col("weight_kg")),
        }
    )
    ordered_window = Window.partitionBy("user_id").orderBy("slot")
    seconds_since_previous = seconds_between(
        F.lag("ended_at").over(ordered_window), "started_at"
    )
    buckets = (
        aggregate_sessions(single_reading_sessions, "slot")
        .withColumn("pause", seconds_since_previous)
        .withColumn(
            "session", F.count_if(F.col("pause") >= gap_seconds).over(ordered_window)
        )
    )
    return aggregate_sessions(buckets, "session").drop("session")


def build_sessions_writer(
    weigh_ins: DataFrame, store_dir: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataStreamWriter:
    """Build a writer that maintains sessions, letting a late reading extend one or merge two.

    Spark's session windows either drop late rows or emit every session on every micro-batch. This
    writer recomputes only the sessions adjacent to a new reading.
    """
    spark = weigh_ins.sparkSession

    def deduplicate_by_max_weight(readings: DataFrame) -> DataFrame:
        return readings.groupBy(*WEIGHT.key).agg(F.max("weight_kg").alias("weight_kg"))

    def process_batch(batch: DataFrame, run: WriterRun) -> None:
        readings_table = StoredTable(spark, store_dir, SCALE_READINGS)
        sessions_table = StoredTable(spark, store_dir, SCALE_SESSIONS)
        readings_table.fold(batch, deduplicate_by_max_weight, run)
        if sessions_table.exists():
            _recompute_sessions(sessions_table, readings_table, batch, gap_seconds, run)
        else:
            sessions_table.overwrite(
                sessionize_readings(readings_table.read(), gap_seconds), run=run
            )

    valid_weigh_ins = weigh_ins.filter(is_finite("weight_kg")).select(
        SCALE_READINGS.columns
    )
    return for_each_batch(
        valid_weigh_ins, store_dir, SCALE_SESSIONS.name, process_batch
    )


def _recompute_sessions(
    sessions_table: StoredTable,
    readings_table: StoredTable,
    batch: DataFrame,
    gap_seconds: int,
    run: WriterRun,
) -> None:
    batch_sessions = sessionize_readings(batch, gap_seconds)
    gap_interval = F.make_dt_interval(secs=F.lit(gap_seconds))
    # Sessions are stored by end date, which can be any time after a new reading, so there is no upper bound.
    candidate_files = sessions_table.files_for(
        batch, (utc_date(F.col("measured_at") - gap_interval), None)
    )
    stored_sessions = semi_join(
        sessions_table.read(candidate_files), batch, ["user_id"]
    )
    candidate_sessions = union_by_name(
        [batch_sessions.withColumn("is_new", F.lit(True)), stored_sessions]
    )

    ordered_window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    grouped_sessions = (
        candidate_sessions.withColumn(
            "pause", seconds_between(max_previous_end, "started_at")
        )
        .withColumn(
            "chain", F.count_if(F.col("pause") >= gap_seconds).over(ordered_window)
        )
        .withColumn(
            "is_touched", F.some("is_new").over(Window.partitionBy("user_id", "chain"))
        )
    )
    with cached(grouped_sessions.filter("is_touched")) as affected_sessions:
        date_range = (utc_date("started_at"), utc_date("ended_at"))
        buckets = F.sequence(
            time_bucket("started_at", gap_seconds), time_bucket("ended_at", gap_seconds)
        )
        # All readings in a time bucket share a session, so joining on it selects exactly those needed.
        affected_readings = semi_join(
            readings_table.read(
                readings_table.files_for(affected_sessions, date_range)
            ).withColumn("slot", time_bucket("measured_at", gap_seconds)),
            affected_sessions.select("user_id", F.explode(buckets).alias("slot")),
            ["user_id", "slot"],
        )
        stale_sessions = affected_sessions.filter(F.isnull("is_new")).select(
            SCALE_SESSIONS.columns
        )
        with cached(
            sessionize_readings(affected_readings, gap_seconds)
        ) as recomputed_sessions:
            sessions_table.replace(stale_sessions, recomputed_sessions, run)


@query
def stream_latest_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's current and previous weight as late and corrected weigh-ins arrive."""
    store_dir = new_scratch_path(spark, "store")
    run_stream(
        build_recent_weights_writer(
            read_stream(spark, data_dir, WEIGHT.incoming), store_dir
        )
    )
    return pivot_recent_weights(StoredTable(spark, store_dir, RECENT_WEIGHTS).read())


@query
def stream_weigh_in_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group streaming weigh-ins taken within minutes of each other into sessions."""
    store_dir = new_scratch_path(spark, "store")
    run_stream(
        build_sessions_writer(
            read_stream(spark, data_dir, WEIGHT.stored), store_dir, gap_seconds
        )
    )
    return StoredTable(spark, store_dir, SCALE_SESSIONS).read()
