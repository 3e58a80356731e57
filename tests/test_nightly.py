"""Test nightly ingestion across multiple runs. All response bodies are synthetic."""

from __future__ import annotations

import re
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    day,
    frame,
    make_response_row,
    utc,
    write_tables,
)
from vitalframe.jobs.nightly import ingest_nightly_responses, nightly_fetch_and_ingest
from vitalframe.schemas import RESPONSES, STEPS
from vitalframe.sources.tables import read_table
from vitalframe.views.daily_health import DAILY_HEALTH

FIRST, SECOND = "2024-10-07", "2024-10-08"


def test_out_of_order_run_keeps_newer_rows_and_rerun_skips_parsing(spark, tmp_path):
    def make_steps_response(run_date: str, steps: int, *days_of_month: int) -> tuple:
        items = [
            {"dateTime": f"2024-10-0{day_of_month}", "value": steps}
            for day_of_month in days_of_month
        ]
        return make_response_row(
            steps, "steps", {"activities-steps": items}, at=f"{run_date} 12:00"
        )

    future_timestamp = utc("2030-01-01")
    tables = {
        "steps_daily": [("ann", day("2024-10-01"), 1, future_timestamp)],
        "weigh_ins": [
            ("ann", utc(f"2024-10-0{n}"), 70.0, n, 0, 1, future_timestamp)
            for n in (1, 2)
        ],
    }
    base_dir = write_tables(tmp_path / "base", tables)
    store_dir = str(tmp_path / "store")
    responses_df = frame(
        spark,
        RESPONSES,
        [make_steps_response(FIRST, 7, 1, 2), make_steps_response(SECOND, 8, 2, 3)],
    )
    unreadable_df = responses_df.withColumn(
        "body", F.raise_error("parsed again").cast("string")
    )
    reports = [
        ingest_nightly_responses(
            landed_df, store_dir, day(run_date), start_from=base_dir
        )[0]
        for landed_df, run_date in [
            (responses_df, SECOND),
            (responses_df, FIRST),
            (unreadable_df, FIRST),
        ]
    ]
    assert {(r.pulls, r.rows_upserted, r.table_rows) for r in reports} == {(1, 2, 3)}
    stored_df = read_table(spark, store_dir, STEPS.stored).selectExpr(
        "day(date)", "steps"
    )
    assert_same_rows(stored_df, [(1, 7), (2, 8), (3, 8)])
    view_df = read_table(spark, store_dir, DAILY_HEALTH).selectExpr(
        "day(date)", "steps"
    )
    assert_same_rows(view_df, [(1, 7), (2, 8)])
