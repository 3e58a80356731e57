"""Test helpers for writing small tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from vitalframe.catalog import load_reference_sql
from vitalframe.schemas import SOURCE_TABLES, USERS, TableSpec

INPUT_TABLES = (USERS, *SOURCE_TABLES)

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(text: str) -> date:
    return date.fromisoformat(text)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_response_row(
    response_id: int,
    feed: str,
    body: dict | str | None,
    *,
    user: str = "ann",
    at: str = "2024-10-01",
    status: int | None = 200,
    night: str | None = None,
) -> tuple:
    """Build a row of the raw API response log."""
    text = json.dumps(body) if isinstance(body, dict) else body
    requested_date = day(night) if night else None
    return (
        response_id,
        user,
        feed,
        requested_date,
        requested_date,
        utc(at),
        status,
        text,
    )


def make_arrow_table(spec: TableSpec, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in spec.types.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(spec.columns, row, strict=True)) for row in rows], schema
    )


def frame(spark: SparkSession, spec: TableSpec, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows))


def write_tables(
    data_dir: Path, rows_by_table: Mapping[str, Iterable[Sequence]]
) -> str:
    """Write all input tables to a directory and return its path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for spec in INPUT_TABLES:
        table = make_arrow_table(spec, rows_by_table.get(spec.name, []))
        pq.write_table(table, data_dir / f"{spec.name}.parquet")
    return str(data_dir)


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving row order and returning timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match, ignoring order but counting duplicates. Float tolerance is 1e-9."""
    rows = collect_tuples(actual) if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(rows, key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_files_sorted_and_disjoint(paths: Iterable[str | Path]) -> None:
    """Assert that each file is sorted by its first two columns and key ranges do not overlap."""
    file_keys = sorted(
        [row[:2] for row in collect_tuples(pq.ParquetFile(path).read())]
        for path in paths
    )
    assert len(file_keys) > 1 and all(keys == sorted(keys) for keys in file_keys)
    assert all(
        prev_keys[-1] < next_keys[0] for prev_keys, next_keys in pairwise(file_keys)
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for spec in INPUT_TABLES:
            path = Path(data_dir, f"{spec.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result has the same schema and rows as the named reference SQL query."""
    actual = result.toArrow()
    expected = run_sql(data_dir, load_reference_sql(name))
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def daily_values(
    data_dir: str, metric: str, positive: bool = True
) -> dict[str, dict[date, int]]:
    """Return each user's daily maximum of a metric, ordered by date."""
    statement = f"""
        SELECT user_id, date, value FROM ({load_reference_sql("daily_values")})
        WHERE metric = '{metric}' AND value {"> 0" if positive else "IS NOT NULL"} ORDER BY date
    """
    series = {}
    for user, metric_date, value in collect_tuples(run_sql(data_dir, statement)):
        series.setdefault(user, {})[metric_date] = value
    return series


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_hash_shuffled_types(df: DataFrame) -> dict[str, str]:
    """Return the name and type of each column in the plan's hash-partitioned exchanges."""
    plan = df._jdf.queryExecution().executedPlan()
    queue = [plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    column_types = {}
    for node in queue:
        queue += [node.children().apply(i) for i in range(node.children().size())]
        if node.simpleString(99).startswith("Exchange hashpartitioning"):
            column_types |= {
                f.name(): f.dataType().simpleString() for f in node.schema().fields()
            }
    return column_types


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list, populated on exit with the shuffle write record count of each stage run."""
    context = spark.sparkContext._jsc.sc()

    def list_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return context.statusStore().stageList(None, False, False, no_quantiles, None)

    previous_stages, record_counts = list_stages(), []
    last_stage_id = (
        -1 if previous_stages.isEmpty() else previous_stages.head().stageId()
    )
    yield record_counts
    stages_desc = list_stages().iterator()
    while (
        stages_desc.hasNext()
        and (stage := stages_desc.next()).stageId() > last_stage_id
    ):
        record_counts.append(stage.shuffleWriteRecords())


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so rounding errors do not affect the order."""
    exact_values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in row
        if not isinstance(value, float)
    ]
    return repr(exact_values), [
        f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
    ]
