"""Aggregation of stored rows to one row per user and day.

These aggregations use map-side combine, so duplicate keys and skewed users are reduced before the
shuffle. The result has at most one row per user and calendar day, which keeps the per-user windows
and arrays in the reports bounded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vitalframe.defaults import HOME_ZONE
from vitalframe.functions.dates import local_date
from vitalframe.functions.numeric import is_finite
from vitalframe.operators.merge import union_by_name
from vitalframe.schemas import DAILY_FEEDS, USER_DAY_KEY, Feed

SIGNAL_COLUMNS = [feed.headline for feed in DAILY_FEEDS]

# Sort order that determines a day's last weigh-in. Null sorts first and NaN last.
WEIGH_IN_ORDER = ("measured_at", "grpid", "weight_kg")


def local_date_column(feed: Feed, zone: Column | str = HOME_ZONE) -> Column:
    """Return a row's local date. Daily feeds already use the user's local date and are unchanged."""
    return F.col("date") if feed.is_daily else local_date(feed.time_column, zone)


def get_last_daily_weigh_ins(
    weigh_ins: DataFrame, zone: Column | str = HOME_ZONE, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``user_id, date, weight_kg`` and ``keep`` for each local day's last weigh-in."""
    return (
        weigh_ins.groupBy("user_id", local_date("measured_at", zone).alias("date"))
        .agg(F.max(F.struct(*WEIGH_IN_ORDER, *keep)).alias("last"))
        .select(*USER_DAY_KEY, *(f"last.{name}" for name in ("weight_kg", *keep)))
    )


def get_daily_weights(weigh_ins: DataFrame, zone: str = HOME_ZONE) -> DataFrame:
    """Return ``user_id, date, weight_kg`` for each local day's last finite weight."""
    return get_last_daily_weigh_ins(weigh_ins.filter(is_finite("weight_kg")), zone)


def build_daily_signals(
    tables: Mapping[Feed, DataFrame], positive: bool = False
) -> DataFrame:
    """Return one row per user and date with the maximum headline value of each given daily feed.

    Nulls are ignored. With ``positive``, so are the zeros reported when the tracker was not worn.
    Days with no remaining value are omitted.
    """
    signal_dfs = []
    for feed, df in tables.items():
        value = F.col(feed.headline)
        valid_df = df.filter(value > 0 if positive else value.isNotNull())
        signal_dfs.append(valid_df.select(*USER_DAY_KEY, value))
    return aggregate_daily_max(
        union_by_name(signal_dfs), [feed.headline for feed in tables]
    )


def aggregate_daily_max(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the maximum of each column per user and day, omitting days where all are null.

    Days are pivoted to one row per week for the shuffle and unpivoted afterwards. This shuffles a
    seventh of the rows and co-locates each week's days, so downstream aggregations by week, month
    or user also benefit from map-side combine.
    """
    weekday_filters = [F.col("weekday") == weekday for weekday in range(7)]
    max_exprs = [
        F.max(F.when(matches_weekday, F.col(name))).alias(f"{name}_{weekday}")
        for weekday, matches_weekday in enumerate(weekday_filters)
        for name in columns
    ]
    stack_args = [
        field
        for weekday in range(7)
        for field in (
            F.date_add("monday", weekday),
            *(f"{name}_{weekday}" for name in columns),
        )
    ]
    return (
        df.withColumn("weekday", F.weekday("date"))
        .groupBy("user_id", F.date_sub("date", F.col("weekday")).alias("monday"))
        .agg(*max_exprs)
        .select("user_id", F.stack(F.lit(7), *stack_args).alias("date", *columns))
        .filter(F.coalesce(*columns).isNotNull())
    )


def user_days() -> WindowSpec:
    """Return a per-user window ordered by date, with range frames measured in calendar days.

    Use only on data with one row per user and day.
    """
    return Window.partitionBy("user_id").orderBy(F.unix_date("date"))


def trailing_sum(value: Column, first_lag: int, last_lag: int = 0) -> Column:
    """Return the per-user sum from ``first_lag`` through ``last_lag`` days back, or 0 if empty.

    Computed as the difference of two cumulative sums, because Spark re-aggregates a sliding frame
    for every row.
    """

    def cumulative_sum(lag: int) -> Column:
        window = user_days().rangeBetween(Window.unboundedPreceding, -lag)
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    return cumulative_sum(last_lag) - cumulative_sum(first_lag + 1)


def trailing_count(value: Column, first_lag: int, last_lag: int = 0) -> Column:
    """Count the non-null values in the same window as ``trailing_sum``."""
    return trailing_sum(value.isNotNull().cast("int"), first_lag, last_lag).cast("int")


def trailing_mean(value: Column, first_lag: int, last_lag: int = 0) -> Column:
    """Return the mean over the same window as ``trailing_sum``, or null if it has no values."""
    lags = (first_lag, last_lag)
    return F.try_divide(trailing_sum(value, *lags), trailing_count(value, *lags))


def collect_sorted_by_date(*columns: Column | str) -> Column:
    """Collect a group's rows into an array of structs sorted by ascending ``date``."""
    return F.sort_array(F.collect_list(F.struct("date", *columns)))
