"""Test side effects and error handling of user erasure, legacy conversion and log compaction."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, run_sql, collect_tuples
from vitalframe.defaults import RUN_DATE
from vitalframe.jobs.compaction import (
    RESPONSE_FETCHES,
    RESPONSE_RUNS,
    compact_responses,
)
from vitalframe.jobs.erasure import erase_users
from vitalframe.jobs.legacy import conform_sleep_files
from vitalframe.schemas import LEGACY_SLEEP, RESPONSES, WEIGHT
from vitalframe.sources.parquet import MissingColumnsError
from vitalframe.sources.tables import read_table


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1_000_000])
def test_erasure_removes_only_withdrawn_users(
    spark, awkward_dir, tmp_path, max_broadcast_bytes
):
    tables = [WEIGHT.stored, LEGACY_SLEEP]
    reports = erase_users(
        spark, awkward_dir, str(tmp_path), RUN_DATE, tables, max_broadcast_bytes
    )
    assert all(report.users_erased == 2 for report in reports)
    withdrawn_users_sql = (
        f"SELECT user_id FROM app_users WHERE withdrawn_on <= DATE '{RUN_DATE}'"
    )
    for spec in tables:
        expected = run_sql(
            awkward_dir,
            f"FROM {spec.name} WHERE user_id NOT IN ({withdrawn_users_sql})",
        )
        assert_same_rows(
            read_table(spark, str(tmp_path), spec), collect_tuples(expected)
        )


def test_rejected_legacy_users_are_reported_with_invalid_value(
    spark, awkward_dir, tmp_path
):
    converted_df, report_df = conform_sleep_files(
        read_table(spark, awkward_dir, LEGACY_SLEEP), str(tmp_path)
    )
    failures = {
        user: (column, value) for user, column, value, _ in collect_tuples(report_df)
    }
    assert len(failures) == 11
    assert failures["faulty-0"] == ("date", "2024-04-31")
    assert failures["faulty-2"] == ("minutes_asleep", "2147483648")
    assert failures["faulty-3"] == ("minutes_deep", "")
    assert not failures.keys() & {row[0] for row in collect_tuples(converted_df)}


def test_legacy_conversion_raises_on_missing_column(spark, awkward_dir, tmp_path):
    legacy_df = read_table(spark, awkward_dir, LEGACY_SLEEP)
    with pytest.raises(MissingColumnsError, match="efficiency"):
        conform_sleep_files(legacy_df.drop("efficiency"), str(tmp_path))


def test_compaction_stores_fewer_bodies_than_fetches(spark, awkward_dir, tmp_path):
    responses_df = read_table(spark, awkward_dir, RESPONSES)
    compact_responses(responses_df, str(tmp_path))
    runs_df, fetches_df = (
        read_table(spark, str(tmp_path), t) for t in (RESPONSE_RUNS, RESPONSE_FETCHES)
    )
    assert runs_df.count() < fetches_df.count() == responses_df.distinct().count()
