"""Date coverage and gap detection for each user's daily feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.operators.merge import union_by_name
from vitalframe.schemas import Feed


def collect_covered_dates(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return ``user_id, feed, dates``: the sorted dates with data, at most one entry per day."""
    feed_dates = union_by_name(
        table.select("user_id", F.lit(feed.name).alias("feed"), "date")
        for feed, table in tables.items()
    )
    return feed_dates.groupBy("user_id", "feed").agg(
        F.sort_array(F.collect_set("date")).alias("dates")
    )


def find_date_gaps(dates: Column) -> Column:
    """Return the ``start_date, end_date`` ranges missing from a non-empty ascending date array."""
    candidate_gaps = F.zip_with(
        dates,
        F.slice(dates, 2, F.size(dates)),
        lambda prev_date, next_date: F.struct(
            F.date_add(prev_date, 1).alias("start_date"),
            F.date_sub(next_date, 1).alias("end_date"),
        ),
    )
    return F.filter(candidate_gaps, lambda gap: gap["start_date"] <= gap["end_date"])
