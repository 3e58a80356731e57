"""Tests for stored tables: file layout, commits and schema enforcement on read."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_files_sorted_and_disjoint,
    assert_same_rows,
    day,
    frame,
    session_settings,
    collect_tuples,
    utc,
)
from vitalframe.schemas import HEART, STEPS, WEIGHT
from vitalframe.sources.parquet import MissingColumnsError
from vitalframe.sources.scratch import get_checkpoint_dir
from vitalframe.sources.store import WriterRun, StoredTable
from vitalframe.sources.tables import open_table, read_table, read_table_or_empty

TIMESTAMP = utc("2024-02-01")
DECEMBER = ("ann", day("2023-12-31"), 100, TIMESTAMP)
JANUARY = ("ann", day("2024-01-01"), 200, TIMESTAMP)
CORRECTED_ROW = ("ann", day("2024-01-01"), 250, TIMESTAMP)


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    table = StoredTable(spark, str(tmp_path), STEPS.stored)
    table.overwrite(frame(spark, STEPS.stored, [DECEMBER, JANUARY]))
    return table


def test_files_are_partitioned_by_utc_month_and_sorted_by_key(
    spark, awkward_dir, tmp_path
):
    source_df = read_table(spark, awkward_dir, WEIGHT.stored)
    table = StoredTable(spark, str(tmp_path), WEIGHT.stored)
    table.overwrite(source_df)
    assert_same_rows(table.read(), collect_tuples(source_df))
    files = list(tmp_path.rglob("part-*.parquet"))
    assert len(files) == len(table.files) > 1
    for path in files:
        arrow_table = pq.ParquetFile(path).read()
        assert arrow_table.schema.names == WEIGHT.stored.columns
        assert arrow_table.schema.field("measured_at").type == pa.timestamp("us", "UTC")
        keys = [row[:2] for row in collect_tuples(arrow_table)]
        assert keys == sorted(keys)
        assert {f"month={measured_at:%Y-%m-01}" for _, measured_at in keys} == {
            path.parent.name
        }


def test_upsert_rewrites_only_affected_month_partitions(spark, table, tmp_path):
    files_before = set(table.read().inputFiles())
    table.upsert(frame(spark, STEPS.stored, [CORRECTED_ROW]))
    assert_same_rows(table.read(), [DECEMBER, CORRECTED_ROW])
    (unchanged_file,) = files_before & set(table.read().inputFiles())
    assert "month=2023-12-01" in unchanged_file
    (superseded,) = table.superseded_paths()
    assert "month=2024-01-01" in superseded
    assert not any(superseded in path for path in table.read().inputFiles())


@pytest.mark.usefixtures("many_small_files")
def test_upsert_rewrites_only_files_of_affected_users(spark, tmp_path):
    def make_rows(users, steps):
        return [
            (user, day(f"2024-01-0{n}"), steps, TIMESTAMP)
            for user in users
            for n in range(1, 8)
        ]

    def read_user_ids(path):
        return set(pq.ParquetFile(path).read()["user_id"].to_pylist())

    expected = {
        row[:2]: row for row in make_rows([f"u{n:02d} é" for n in range(60)], 1)
    }
    table = StoredTable(spark, str(tmp_path / "a store"), STEPS.stored)
    table.overwrite(frame(spark, STEPS.stored, expected.values()))
    for users in (["u17 é"], ["u03 é", "u55 é"], ["", "u30 new", "zoe"]):
        paths_before, batch = set(table.paths()), make_rows(users, 2)
        table.upsert(frame(spark, STEPS.stored, batch))
        expected |= {row[:2]: row for row in batch}
        replaced = paths_before - set(table.paths())
        matching_paths = {
            path for path in paths_before if read_user_ids(path) & set(users)
        }
        assert (
            replaced == matching_paths
            if matching_paths
            else len(replaced) == len(users)
        )
        assert len(replaced) < len(paths_before) / 2
        assert_files_sorted_and_disjoint(table.paths())
    assert_same_rows(table.read(), expected.values())
    assert table.row_count() == len(expected)


def test_rewritten_files_do_not_overlap_unchanged_files(spark, tmp_path):
    rows = [(f"u{n:02d}", day("2024-01-01"), n, TIMESTAMP) for n in range(80)]
    table = StoredTable(spark, str(tmp_path), STEPS.stored)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.overwrite(frame(spark, STEPS.stored, rows))
    table.upsert(frame(spark, STEPS.stored, [rows[0], rows[-1]]))
    assert_files_sorted_and_disjoint(table.paths())


def test_write_leaves_session_config_unchanged(spark, table):
    assert spark.conf.get("spark.sql.parquet.outputTimestampType", None) is None


def test_failed_write_leaves_table_unchanged(spark, table, tmp_path):
    failing_df = table.read().withColumn("steps", F.raise_error("lost").cast("bigint"))
    with pytest.raises(PySparkException, match="lost"):
        table.overwrite(failing_df)
    assert_same_rows(
        read_table(spark, str(tmp_path), STEPS.stored), [DECEMBER, JANUARY]
    )


def test_append_is_idempotent_per_writer_run(spark, table, tmp_path):
    for _ in range(2):
        reopened = StoredTable(spark, str(tmp_path), STEPS.stored)
        reopened.append(
            frame(spark, STEPS.stored, [CORRECTED_ROW]), WriterRun("loader", 0)
        )
    assert_same_rows(reopened.read(), [DECEMBER, JANUARY, CORRECTED_ROW])
    assert not reopened.has_finished(WriterRun("loader", 1))
    assert not reopened.has_finished(WriterRun("other", 0))


def test_appends_are_compacted_at_monthly_limit(spark, table, monkeypatch):
    monkeypatch.setattr("vitalframe.sources.store.MAX_APPENDS_PER_MONTH", 2)
    for run_number, expected_file_count in enumerate([3, 2]):
        table.append(
            frame(spark, STEPS.stored, [JANUARY]), WriterRun("stream", run_number)
        )
        assert len(table.read().inputFiles()) == expected_file_count
    assert table.has_finished(WriterRun("stream", 1))
    assert_same_rows(table.read(), [DECEMBER, *[JANUARY] * 3])


def test_append_rejects_reset_run_number(table):
    table.append(table.read(), WriterRun("stream", 5))
    with pytest.raises(ValueError, match="already holds"):
        table.append(table.read(), WriterRun("stream", 0))


def test_stale_writer_fails_on_commit_conflict(spark, table, tmp_path):
    StoredTable(spark, str(tmp_path), STEPS.stored).upsert(
        frame(spark, STEPS.stored, [CORRECTED_ROW])
    )
    with pytest.raises(FileExistsError):
        table.overwrite(frame(spark, STEPS.stored, []))
    assert_same_rows(
        read_table(spark, str(tmp_path), STEPS.stored), [DECEMBER, CORRECTED_ROW]
    )


def test_plain_parquet_file_is_imported_with_declared_schema_and_not_modified(
    spark, tmp_path
):
    drifted = {
        "extra": [1],
        "steps": ["100"],
        "date": ["2023-12-31"],
        "user_id": ["ann"],
    }
    path = tmp_path / "steps_daily.parquet"
    pq.write_table(pa.table(drifted | {"ingested_at": [TIMESTAMP]}), path)
    original_bytes = path.read_bytes()
    open_table(spark, str(tmp_path), STEPS.stored).upsert(
        frame(spark, STEPS.stored, [JANUARY])
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), STEPS.stored), [DECEMBER, JANUARY]
    )
    assert path.read_bytes() == original_bytes


def test_missing_column_raises(spark, tmp_path):
    pq.write_table(pa.table({"user_id": ["ann"]}), tmp_path / "heart_daily.parquet")
    with pytest.raises(MissingColumnsError, match="resting_hr"):
        read_table_or_empty(spark, str(tmp_path), HEART.stored)


def test_missing_table_reads_as_empty_only_when_requested(spark, tmp_path):
    empty_df = read_table_or_empty(spark, str(tmp_path / "new"), HEART.stored)
    assert empty_df.dtypes == list(HEART.stored.types.items()) and empty_df.isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path / "new"), HEART.stored)


def test_corrupt_table_raises_instead_of_reading_as_empty(spark, tmp_path):
    # Simulate a corrupt file.
    (tmp_path / "heart_daily.parquet").write_text("this is not a Parquet file")
    with pytest.raises((Py4JJavaError, PySparkException), match="(?i)footer"):
        read_table_or_empty(spark, str(tmp_path), HEART.stored)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_has_checkpoint_dir(spark):
    assert Path(get_checkpoint_dir(spark).removeprefix("file:")).is_dir()
