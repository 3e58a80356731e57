"""Window calculations for skewed keys that are too large for one window partition.

Each operator splits a key's rows into ordered blocks. Window functions run within each block, and
state is carried across blocks by a second window over one summary row per block. No window
partition holds more than one block or one key's summaries.

All operators require that ``key`` is non-null, the ordering is unique within a key, and ``block``
is non-decreasing in that order. A key whose ``block`` is always null is not split and needs no
summaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vitalframe.functions.numeric import bucket_index
from vitalframe.operators.skew import ROWS_PER_TASK, find_hot_keys


def bucket_skewed_users(
    rows: DataFrame, order: str, rows_per_task: int | None = None
) -> Column:
    """Return a block index over a timestamp or numeric column for skewed users, null for others.

    Boundaries are quantiles, so each block holds about one task's worth of rows regardless of the
    distribution. Skewed users are detected eagerly, reading only the id column. Their ids become
    literals, so the predicate is pushed down to the scans, and if there are none the optimizer
    prunes all dependent work.
    """
    blocks_by_user = dict(
        find_hot_keys(rows, ["user_id"], rows_per_task or ROWS_PER_TASK).collect()
    )
    if not blocks_by_user:
        return F.lit(None).cast("int")
    is_skewed = F.col("user_id").isin(list(blocks_by_user))
    value = F.col(order).cast("double")
    num_blocks = sum(blocks_by_user.values())
    quantiles = F.from_json(
        F.lit(str([n / num_blocks for n in range(1, num_blocks)])), "array<double>"
    )
    boundaries = (
        rows.filter(is_skewed)
        .select(F.percentile_approx(value, quantiles, 10 * num_blocks))
        .first()[0]
    )
    return F.when(is_skewed, bucket_index(boundaries, value, "double"))


def with_total_before(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    block: Column,
    amount_col: str,
) -> DataFrame:
    """Add per-key sums of ``amount_col``: ``total_before`` over earlier rows, ``total`` over all."""
    blocked = rows.withColumn("_block", block)
    summaries = _aggregate_blocks(
        blocked, key, F.sum(amount_col).alias("_amount")
    ).select(
        *key,
        "_block",
        (F.sum("_amount").over(_cross_block_window(key)) - F.col("_amount")).alias(
            "_carried"
        ),
        F.sum("_amount").over(Window.partitionBy(*key)).alias("_total"),
    )
    windowed = blocked.withColumns(
        {
            "_before": F.sum(amount_col).over(_within_block_window(key, order))
            - F.col(amount_col),
            "_block_total": F.sum(amount_col).over(Window.partitionBy(*key, "_block")),
        }
    )
    return windowed.join(summaries, [*key, "_block"], "left").select(
        *rows.columns,
        (F.coalesce("_carried", F.lit(0)) + F.col("_before")).alias("total_before"),
        F.coalesce("_total", "_block_total").alias("total"),
    )


def with_previous_non_null(
    rows: DataFrame,
    key: Sequence[str],
    at: str,
    block: Column,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column per entry in ``values`` with its last non-null value in the key's prior rows."""

    def previous_non_null(value: Column | str, window: WindowSpec) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(value, ignorenulls=True).over(preceding_rows)

    blocked = rows.withColumn("_block", block)
    last_values = [
        F.max_by(value, F.when(value.isNotNull(), F.col(at))).alias(name)
        for name, value in values.items()
    ]
    carried = [
        previous_non_null(name, _cross_block_window(key)).alias(f"_carried_{name}")
        for name in values
    ]
    summaries = _aggregate_blocks(blocked, key, *last_values).select(
        *key, "_block", *carried
    )
    windowed = blocked.withColumns(
        {
            name: previous_non_null(value, _within_block_window(key, [at]))
            for name, value in values.items()
        }
    )
    return windowed.join(summaries, [*key, "_block"], "left").select(
        *rows.columns,
        *(F.coalesce(name, f"_carried_{name}").alias(name) for name in values),
    )


def with_run_numbers(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], block: Column, value: str
) -> DataFrame:
    """Number each key's runs of consecutive rows with equal ``value`` (gaps and islands).

    Adds ``run``, starting at 1, and ``next_at``, the first ``order`` column of the next row.
    """
    order_col = order[0]
    within_block = _within_block_window(key, order)
    cross_block = _cross_block_window(key)
    value_changed = ~F.col("_opens") & ~F.col(value).eqNullSafe(F.col("_previous"))
    blocked = (
        rows.withColumn("_block", block)
        .withColumns(
            {
                "_opens": F.row_number().over(within_block) == 1,
                "_previous": F.lag(value).over(within_block),
                "_next_at": F.lead(order_col).over(within_block),
            }
        )
        .withColumn("_changes", F.count_if(value_changed).over(within_block))
    )
    block_stats = _aggregate_blocks(
        blocked,
        key,
        F.min(order_col).alias("_first_at"),
        F.min_by(value, F.struct(*order)).alias("_first"),
        F.max_by(value, F.struct(*order)).alias("_last"),
        F.max("_changes").alias("_changes"),
    )
    continues_run = F.col("_first").eqNullSafe(F.lag("_last").over(cross_block))
    begins_run = (F.row_number().over(cross_block) == 1) | ~continues_run
    cumulative_runs = F.sum(F.col("_changes") + F.col("_begins_run").cast("int")).over(
        cross_block
    )
    summaries = block_stats.withColumn("_begins_run", begins_run).select(
        *key,
        "_block",
        (cumulative_runs - F.col("_changes")).alias("_first_run"),
        F.lead("_first_at").over(cross_block).alias("_next_block_at"),
    )
    return blocked.join(summaries, [*key, "_block"], "left").select(
        *rows.columns,
        (F.coalesce("_first_run", F.lit(1)) + F.col("_changes")).alias("run"),
        F.coalesce("_next_at", "_next_block_at").alias("next_at"),
    )


def _within_block_window(key: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*key, "_block").orderBy(*order)


def _cross_block_window(key: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*key).orderBy("_block")


def _aggregate_blocks(
    blocked: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    return (
        blocked.filter(F.isnotnull("_block")).groupBy(*key, "_block").agg(*aggregates)
    )
