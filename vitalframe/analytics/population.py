"""Exact reports across all users."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import LAST_FULL_MONTH
from vitalframe.functions.dates import month_start, week_start
from vitalframe.operators.daily import SIGNAL_COLUMNS, build_daily_signals
from vitalframe.operators.merge import union_by_name
from vitalframe.operators.ordered import with_total_before
from vitalframe.operators.skew import salted_join
from vitalframe.schemas import DAILY_FEEDS, STEPS, USERS
from vitalframe.sources.scratch import materialize
from vitalframe.sources.tables import read_feeds, read_table

LEADERBOARD_SIZE = 10
MIN_MONTH_DAYS = 7

# Means are ranked in log-scale buckets about 0.1% wide, regardless of the metric's unit.
_BUCKETS_PER_LOG_UNIT = 1_000


def rollup_by_cohort(signals: DataFrame, users: DataFrame) -> DataFrame:
    """Compute means per enrolment cohort and month, labelling subtotals and the grand total 'all'.

    Pre-aggregating by user and month means the grouping sets expand about 30 times fewer rows.
    """

    def format_month(date_column: str) -> Column:
        return F.format_string("%04d-%02d", F.year(date_column), F.month(date_column))

    user_months = signals.groupBy(
        "user_id", month_start("date").alias("first_day")
    ).agg(
        F.count("*").alias("days"),
        *(
            F.sum(F.col(name).cast("double")).alias(f"{name}_sum")
            for name in SIGNAL_COLUMNS
        ),
        *(F.count(name).alias(f"{name}_days") for name in SIGNAL_COLUMNS),
    )
    cohorts = users.select("user_id", format_month("enrolled_on").alias("cohort"))
    aggregations = [
        F.count_distinct("user_id").alias("users"),
        F.coalesce(F.sum("days"), F.lit(0)).alias("user_days"),
        *(
            F.try_divide(F.sum(f"{n}_sum"), F.sum(f"{n}_days")).alias(f"mean_{n}")
            for n in SIGNAL_COLUMNS
        ),
    ]
    group_stats = (
        user_months.join(cohorts, "user_id", "left")
        .withColumn("month", format_month("first_day"))
        .fillna({"cohort": "unknown"})
        .groupingSets([["cohort", "month"], ["cohort"], ["month"]], "cohort", "month")
        .agg(*aggregations)
    )
    # Unlike the empty grouping set, a global aggregate returns a row even for empty input.
    return union_by_name([group_stats, user_months.agg(*aggregations)]).fillna(
        {"cohort": "all", "month": "all"}
    )


def rank_weekly_leaders(
    signals: DataFrame, places: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return each week's top users by steps. Spark also applies the limit before the shuffle."""
    rank_window = Window.partitionBy("week_start").orderBy(
        F.desc("total_steps"), "user_id"
    )
    return (
        signals.groupBy(week_start("date").alias("week_start"), "user_id")
        .agg(
            F.sum("steps").alias("total_steps"),
            F.count("*").cast("int").alias("step_days"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select("week_start", "place", "user_id", "total_steps", "step_days")
    )


def compute_monthly_percentiles(
    signals: DataFrame, min_days: int = MIN_MONTH_DAYS
) -> DataFrame:
    """Compute the exact percentile rank of each user's monthly mean among all users.

    A rank window would put a month's whole population in one task. Instead, users are counted per
    distinct mean, and the cumulative counts are computed in buckets.
    """
    mean_columns = [
        F.when(F.count(name) >= min_days, F.avg(name)).alias(name)
        for name in SIGNAL_COLUMNS
    ]
    monthly_means = materialize(
        signals.groupBy("user_id", month_start("date").alias("month"))
        .agg(*mean_columns)
        .unpivot(["user_id", "month"], SIGNAL_COLUMNS, "metric", "mean_value")
        .filter(F.col("mean_value").isNotNull())
    )
    group_keys = ["month", "metric"]
    mean = F.col("mean_value")
    bucket = F.floor(F.signum(mean) * F.log1p(F.abs(mean)) * _BUCKETS_PER_LOG_UNIT)
    cumulative_counts = with_total_before(
        monthly_means.groupBy(*group_keys, "mean_value").count(),
        group_keys,
        ["mean_value"],
        bucket,
        "count",
    )
    return salted_join(
        monthly_means, cumulative_counts, [*group_keys, "mean_value"], ["user_id"]
    ).select(
        "user_id",
        *group_keys,
        "mean_value",
        F.col("total").alias("peers"),
        (100 * F.col("total_before") / F.col("total")).alias("percentile"),
    )


def compute_cohort_retention(
    users: DataFrame, steps: DataFrame, last_month: date
) -> DataFrame:
    """Compute active users and retention per enrolment cohort and month, through ``last_month``."""

    def get_months_since_enrolment(month: Column) -> Column:
        years = F.year(month) - F.year("cohort_month")
        return years * 12 + F.month(month) - F.month("cohort_month")

    user_cohorts = users.withColumn("cohort_month", month_start("enrolled_on"))
    active_counts = (
        steps.filter(F.col("steps") > 0)
        .groupBy("user_id", month_start("date"))
        .agg(F.max("date").alias("last_active"))
        .join(user_cohorts, "user_id")
        .filter(F.col("last_active") >= F.col("enrolled_on"))
        .groupBy(
            "cohort_month",
            get_months_since_enrolment(F.col("last_active")).alias("months_since"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    cohort_age_months = get_months_since_enrolment(F.lit(last_month))
    month_spine = (
        user_cohorts.groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_users"))
        .filter(cohort_age_months >= 0)
        .withColumn("months_since", F.explode(F.sequence(F.lit(0), cohort_age_months)))
    )
    return (
        month_spine.join(active_counts, ["cohort_month", "months_since"], "left")
        .fillna({"active_users": 0})
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


@query
def population_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the daily signals by enrolment cohort and month, with subtotals.

    All user-days are weighted equally. Users missing from the users table are in cohort 'unknown'.
    """
    signals = build_daily_signals(read_feeds(spark, data_dir, DAILY_FEEDS))
    return rollup_by_cohort(signals, read_table(spark, data_dir, USERS))


@query
def step_leaderboard(
    spark: SparkSession, data_dir: str, places: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the users with the most steps in each week (top ten by default)."""
    return rank_weekly_leaders(
        build_daily_signals(read_feeds(spark, data_dir, [STEPS])), places
    )


@query
def peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile rank of each user's monthly averages among all users.

    A signal requires at least seven days of data in the month. ``percentile`` is the percentage of
    users with a strictly lower mean.
    """
    return compute_monthly_percentiles(
        build_daily_signals(read_feeds(spark, data_dir, DAILY_FEEDS))
    )


@query
def cohort_retention(
    spark: SparkSession, data_dir: str, last_month: date = LAST_FULL_MONTH
) -> DataFrame:
    """Compute the share of each enrolment cohort that is active in each month since enrolment.

    A user is active in a month with positive steps on or after their enrolment date. Months with no
    active users are included.
    """
    users = read_table(spark, data_dir, USERS)
    steps = read_table(spark, data_dir, STEPS.stored)
    return compute_cohort_retention(users, steps, last_month)
