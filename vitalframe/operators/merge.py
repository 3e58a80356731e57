"""Upsert semantics: a key's latest rows fully replace all of its older rows.

Keys are not unique. Duplicates within a batch are preserved, and keys are never deleted.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.operators.skew import adaptive_skew_join


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_key(*columns: str) -> Column:
    """Build a null-safe join key by wrapping the columns in a struct, where nulls compare equal."""
    return F.struct(*columns)


def get_latest_rows(df: DataFrame, key: Sequence[str], version_col: str) -> DataFrame:
    """Return all rows with the maximum ``version_col`` for their key.

    Uses an aggregate and a semi-join, because a window would send all rows of a frequently
    refetched key to one task.
    """
    latest_versions = df.groupBy(*key).agg(F.max(version_col).alias(version_col))
    return df.join(latest_versions, [*key, version_col], "left_semi").select(
        *df.columns
    )


def get_latest_rows_sorted(
    df: DataFrame, key: Sequence[str], version_col: str, partition_expr: Column
) -> DataFrame:
    """Return each key's latest rows, range-partitioned by ``partition_expr`` and the key.

    A null ``version_col`` ranks as oldest. ``partition_expr`` must be derived from the key, such as
    the month of a date, and is appended as the last column. Sorting the result by it and the key
    needs no additional shuffle.
    """
    df = df.select("*", partition_expr)
    sort_cols = [df.columns[-1], *key]
    return _filter_latest_by_rank(
        df.repartitionByRange(*sort_cols), sort_cols, version_col
    )


def add_ingestion_timestamp(batches: DataFrame) -> DataFrame:
    """Convert batches to the stored schema, using the fetch time so replays are idempotent."""
    return batches.withColumnRenamed("fetched_at", "ingested_at")


def anti_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``other``."""
    return adaptive_skew_join(df, other.select(*key).distinct(), key, "anti").select(
        df.columns
    )


def semi_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``other``."""
    return adaptive_skew_join(df, other.select(*key).distinct(), key, "semi").select(
        df.columns
    )


def upsert_by_key(
    stored: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``updates`` plus the stored rows for all other keys."""
    return anti_join(stored, updates, key).unionByName(updates)


def merge_batches(
    stored: DataFrame,
    batches: DataFrame,
    key: Sequence[str],
    partition_expr: Column | None = None,
) -> DataFrame:
    """Upsert all batches into the stored rows in ``fetched_at`` order.

    Stored ingestion timestamps are not compared, because some come from clocks that run fast. With
    ``partition_expr``, the result is partitioned as in ``get_latest_rows_sorted``, so the merge and
    the write share one shuffle.
    """
    # Stored rows have a null fetched_at, so they are kept only if no batch contains their key.
    if partition_expr is None:
        latest = batches.groupBy(*key).agg(F.max("fetched_at").alias("newest"))
        joined = adaptive_skew_join(
            union_by_name([stored, batches]), latest, key, "left"
        )
        merged = joined.filter(F.equal_null("fetched_at", "newest"))
        columns = stored.columns
    else:
        # Match the join semantics above: a key containing a null has no latest batch.
        has_key = reduce(and_, map(F.isnotnull, key))
        latest = _filter_latest_by_rank(
            batches.filter(has_key | F.isnull("fetched_at")), key, "fetched_at"
        )
        merged = get_latest_rows_sorted(
            union_by_name([stored, latest]), key, "fetched_at", partition_expr
        )
        columns = [*stored.columns, merged.columns[-1]]
    ingested_at = F.coalesce("fetched_at", "ingested_at")
    return merged.withColumn("ingested_at", ingested_at).select(columns)


def _filter_latest_by_rank(
    df: DataFrame, key: Sequence[str], version_col: str
) -> DataFrame:
    """Keep each key's latest rows. If a shuffle is needed, older versions are pruned map-side."""
    rank = F.rank().over(
        Window.partitionBy(*key).orderBy(F.desc_nulls_last(version_col))
    )
    return (
        df.withColumn("version_rank", rank)
        .filter("version_rank = 1")
        .drop("version_rank")
    )
