"""The integrated daily view: daily weight joined with steps, resting heart rate and sleep."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.defaults import HOME_ZONE
from vitalframe.operators.daily import (
    WEIGH_IN_ORDER,
    local_date_column,
    get_last_daily_weigh_ins,
)
from vitalframe.operators.merge import union_by_name
from vitalframe.operators.skew import salted_join
from vitalframe.schemas import (
    HEART,
    SLEEP,
    STEPS,
    USER_DAY_KEY,
    USERS,
    WEIGHT,
    Feed,
    TableSpec,
)
from vitalframe.sources.scratch import staged
from vitalframe.sources.store import StoredTable
from vitalframe.sources.tables import read_feeds, read_table

# Columns selected from each daily feed, in output order.
VIEW_MEASURES = {
    STEPS: ("steps",),
    HEART: ("resting_hr",),
    SLEEP: (
        "minutes_asleep",
        "minutes_deep",
        "minutes_rem",
        "minutes_light",
        "efficiency",
    ),
}

DAILY_HEALTH = TableSpec(
    "daily_health",
    {
        "user_id": "string",
        "date": "date",
        "weight_kg": "double",
        **{
            name: feed.measures[name]
            for feed, names in VIEW_MEASURES.items()
            for name in names
        },
    },
    key=("user_id", "date"),
    dated_by="date",
)

# IANA names that Spark resolves although the JVM does not list them as regions.
_FIXED_OFFSET_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")
# An IANA link (alias) that the JVM does not recognize, and its canonical zone.
_UNKNOWN_LINK, _LINKED_ZONE = "ROC", "Asia/Taipei"


def join_daily_feeds(
    user_days: DataFrame, tables: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Left-join each daily feed's measures to user-days. Duplicate keys in a feed fan out the join."""
    for feed, measures in VIEW_MEASURES.items():
        user_days = user_days.join(
            tables[feed].select(*USER_DAY_KEY, *measures), USER_DAY_KEY, "left"
        )
    return user_days


def build_daily_view(
    tables: Mapping[Feed, DataFrame], zone: str = HOME_ZONE
) -> DataFrame:
    """Return the last weight and daily measures for each user-day in ``zone`` that has a weigh-in.

    Every step is keyed by user and date, so each table is shuffled once and a skewed user's rows
    are spread across partitions by date.
    """
    return join_daily_feeds(get_last_daily_weigh_ins(tables[WEIGHT], zone), tables)


def sort_by_user_and_date_desc(user_days: DataFrame) -> DataFrame:
    return user_days.orderBy("user_id", F.desc("date"))


def publish_daily_view(
    spark: SparkSession, store_dir: str, zone: str = HOME_ZONE
) -> StoredTable:
    """Compute the daily view from a store's four feed tables and write it to the same store."""
    view_table = StoredTable(spark, store_dir, DAILY_HEALTH)
    # A sorted write reads its input twice, first to sample it. Stage the view so the joins run only once.
    with staged(build_daily_view(read_feeds(spark, store_dir), zone)) as staged_view:
        view_table.overwrite(staged_view)
    return view_table


def get_valid_user_time_zones(users: DataFrame) -> DataFrame:
    """Return ``user_id, zone`` for users whose ``time_zone`` exactly matches an IANA zone name."""
    jvm = users.sparkSession._jvm
    jvm_zone_ids = jvm.java.lang.String.join(
        " ", jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split()
    iana_names = [name for name in jvm_zone_ids if not name.startswith("SystemV/")]
    valid_zones_sql = ", ".join(
        f"'{name}'" for name in (*iana_names, *_FIXED_OFFSET_ZONES, _UNKNOWN_LINK)
    )
    return users.filter(f"time_zone IN ({valid_zones_sql})").selectExpr(
        "user_id", "time_zone AS zone"
    )


def build_user_time_zone_view(
    tables: Mapping[Feed, DataFrame], users: DataFrame, fallback_zone: str = HOME_ZONE
) -> DataFrame:
    """Build the daily view with each user's weigh-ins dated in their own ``zone``."""
    user_zones = get_valid_user_time_zones(users)
    effective_zone = F.coalesce("zone", F.lit(fallback_zone))
    weigh_ins = tables[WEIGHT].select("user_id", *WEIGH_IN_ORDER)
    weigh_ins_with_zone = salted_join(
        weigh_ins, user_zones, ["user_id"], WEIGH_IN_ORDER, "left"
    )
    jvm_zone = F.when(F.col("zone") == _UNKNOWN_LINK, _LINKED_ZONE).otherwise(
        F.col("zone")
    )
    user_days = get_last_daily_weigh_ins(
        weigh_ins_with_zone.withColumn("zone", effective_zone), jvm_zone, keep=["zone"]
    )
    return join_daily_feeds(user_days, tables).select(*DAILY_HEALTH.columns, "zone")


def build_all_days_view(
    tables: Mapping[Feed, DataFrame], zone: str = HOME_ZONE
) -> DataFrame:
    """Return exactly one row per user-day in any feed, keeping each feed's maximum row among duplicates."""
    sort_columns_by_feed = {**VIEW_MEASURES, WEIGHT: WEIGH_IN_ORDER}
    feed_rows = union_by_name(
        tables[feed].select(
            "user_id",
            local_date_column(feed, zone).alias("date"),
            F.struct(*columns).alias(feed.name),
        )
        for feed, columns in sort_columns_by_feed.items()
    )
    user_days = feed_rows.groupBy(*USER_DAY_KEY).agg(
        *(F.max(feed.name).alias(feed.name) for feed in sort_columns_by_feed)
    )
    return user_days.select(
        *USER_DAY_KEY, "weight.weight_kg", "steps.*", "heart.*", "sleep.*"
    )


@query
def daily_health(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Return each local day's last weigh-in with that day's steps, resting heart rate and sleep.

    Rows are sorted by user, then date descending, and registered as the temp view ``daily_health``.
    """
    view = sort_by_user_and_date_desc(
        build_daily_view(read_feeds(spark, data_dir), zone)
    )
    view.createOrReplaceTempView(DAILY_HEALTH.name)
    return view


@query
def daily_health_home_zone(
    spark: SparkSession, data_dir: str, fallback_zone: str = HOME_ZONE
) -> DataFrame:
    """Return the daily view with dates in each user's own time zone.

    Users who are missing from the users table, or whose zone is not an exact IANA name, get
    ``fallback_zone``.
    """
    users = read_table(spark, data_dir, USERS)
    return build_user_time_zone_view(read_feeds(spark, data_dir), users, fallback_zone)


@query
def daily_health_all_days(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Return one row for every user-day with data in any feed, with or without a weigh-in."""
    return build_all_days_view(read_feeds(spark, data_dir), zone)
