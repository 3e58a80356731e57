"""Tests for the sort order, output schema and shuffle behavior of individual stages."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    day,
    get_hash_shuffled_types,
    get_physical_plan,
    make_response_row,
    collect_tuples,
    utc,
    write_tables,
)
from vitalframe.catalog import all_queries
from vitalframe.operators.validation import (
    get_accepted_responses,
    validate_raw_responses,
    with_copy_ids,
)
from vitalframe.schemas import FEEDS, HEART, RESPONSES
from vitalframe.sources.scratch import staged
from vitalframe.sources.tables import read_table
from vitalframe.stages import extraction, storing, viewing

PARSING_STAGES = [
    name
    for name, function in all_queries().items()
    if function.__module__ == extraction.__name__ and not name.startswith("extract_")
]


@pytest.mark.usefixtures("many_small_files")
def test_sort_stages_return_sorted_rows(spark, awkward_dir):
    storage_keys = [
        (row[-1], *row[:2])
        for row in collect_tuples(storing.sort_for_storage(spark, awkward_dir))
    ]
    assert storage_keys and storage_keys == sorted(storage_keys)
    daily_rows = collect_tuples(viewing.sort_newest_first(spark, awkward_dir))
    view_keys = [(user, -date.toordinal()) for user, date, *_ in daily_rows]
    assert view_keys and view_keys == sorted(view_keys)


@pytest.mark.parametrize(
    ("scan", "spec"),
    [
        (storing.scan_conform, HEART.stored),
        (storing.scan_or_empty, HEART.stored),
        (storing.stage_batch, HEART.incoming),
    ],
)
def test_scans_handle_missing_tables_and_schema_drift(spark, tmp_path, scan, spec):
    if scan is storing.scan_or_empty:
        empty_df = scan(spark, str(tmp_path), HEART)
        assert empty_df.dtypes == list(spec.types.items()) and empty_df.isEmpty()
    else:
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            scan(spark, str(tmp_path), HEART)

    drifted = {
        "note": ["x"],
        "resting_hr": ["58"],
        "date": ["2024-01-31"],
        "user_id": [7],
    }
    drifted[spec.columns[-1]] = ["2024-02-01T13:00:00+13:00"]
    pq.write_table(pa.table(drifted), tmp_path / f"{spec.name}.parquet")
    df = scan(spark, str(tmp_path), HEART)
    assert df.dtypes == list(spec.types.items())
    assert collect_tuples(df) == [("7", day("2024-01-31"), 58, utc("2024-02-01"))]


@pytest.mark.parametrize("name", PARSING_STAGES)
def test_parsing_stages_do_not_shuffle_response_bodies(spark, small_dir, name):
    shuffled_types = get_hash_shuffled_types(all_queries()[name](spark, small_dir))
    wide_columns = {
        column
        for column, dtype in shuffled_types.items()
        if "string" in dtype or "variant" in dtype
    }
    assert "user_id" in wide_columns and wide_columns <= {
        "user_id",
        "feed",
        "date_text",
    }


def test_ingest_deduplicates_without_aggregating_parsed_rows(spark, small_dir):
    validated_df = validate_raw_responses(read_table(spark, small_dir, RESPONSES))
    assert not get_hash_shuffled_types(validated_df)
    with staged(with_copy_ids(validated_df, FEEDS)) as staged_df:
        accepted_df = get_accepted_responses(staged_df)
        assert "SortAggregate" not in get_physical_plan(accepted_df)
        shuffled_types = get_hash_shuffled_types(accepted_df)
        assert "body" not in shuffled_types and not any(
            "array" in dtype for dtype in shuffled_types.values()
        )


def test_extraction_deduplicates_responses_and_excludes_rejected_pulls(spark, tmp_path):
    duplicate_items_body = {
        "activities-steps": [{"dateTime": "2024-09-03", "value": "5"}] * 2
    }
    rows = [
        make_response_row(1, "steps", duplicate_items_body),
        make_response_row(2, "steps", duplicate_items_body, user="bob"),
        make_response_row(3, "steps", None, user="bob", status=500),
    ]
    data_dir = write_tables(tmp_path, {RESPONSES.name: rows * 3})
    expected = [("ann", day("2024-09-03"), 5, utc("2024-10-01"))] * 2
    assert collect_tuples(extraction.extract_steps(spark, data_dir)) == expected
