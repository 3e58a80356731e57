"""Test grouping linked accounts into households using connected components."""

from __future__ import annotations

import random

import pytest

from tests.support import assert_matches_sql, assert_same_rows, frame, utc, write_tables
from vitalframe.analytics.households import assign_households
from vitalframe.operators.components import find_connected_components
from vitalframe.schemas import WEIGHT
from vitalframe.session import create_local_dataframe
from vitalframe.sources.tables import read_table

TIMESTAMP = utc("2024-01-01")


def make_shared_weigh_ins(measurement_id: int, users) -> list[tuple]:
    return [
        (f"u{user:05d}", TIMESTAMP, 70.0, measurement_id, 0, 1, TIMESTAMP)
        for user in users
    ]


@pytest.mark.parametrize(("length", "rows_per_task"), [(200, 1_000), (9, 2)])
def test_path_graph_forms_single_component(spark, length, rows_per_task):
    nodes = random.Random(1).sample(range(length), length)
    edges = [
        {"a": a, "b": b}
        for a, b in [*zip(nodes, nodes[1:]), (-2, -1), (-1, -2), (-5, -5)]
    ]
    roots_df = find_connected_components(
        create_local_dataframe(spark, edges, "a int, b int"), rows_per_task
    )
    assert_same_rows(roots_df, [(-1, -2)] + [(node, 0) for node in range(1, length)])


def test_overlapping_large_and_small_groups_are_counted_exactly(spark, tmp_path):
    rng = random.Random(2)
    group_sizes = [1, 2, 2, 2, 3, 3, 3, 4, 9, 15, 15] * 2
    rows = [
        row
        for n, size in enumerate(group_sizes)
        for row in make_shared_weigh_ins(n, rng.sample(range(90), size))
    ]
    data_dir = write_tables(tmp_path, {"weigh_ins": rows + rows[::3]})
    households_df = assign_households(
        read_table(spark, data_dir, WEIGHT.stored), max_family_size=3
    )
    assert_matches_sql(households_df, "linked_accounts", data_dir)


def test_measurement_shared_by_all_users_avoids_pairwise_join(spark):
    all_users = range(30_000)
    households_df = assign_households(
        frame(
            spark,
            WEIGHT.stored,
            make_shared_weigh_ins(1, all_users) + make_shared_weigh_ins(2, all_users),
        )
    )
    summary_df = households_df.groupBy(
        "household_id", "household_size", "direct_links"
    ).count()
    assert_same_rows(summary_df, [("u00000", 30_000, 29_999, 30_000)])
