"""Copy-on-write Parquet tables with atomic commits.

Spark's partition overwrite deletes a partition before moving the new files in, so a failure in
between loses data. Here each write goes to its own directory, and a small commit file then lists
the active data files with the user ID range of each::

    steps_daily/write-3f9c.../month=2024-09-01/part-00000-*.parquet
    steps_daily/write-3f9c.../month=2024-09-01/part-00001-*.parquet    (superseded)
    steps_daily/write-a41e.../month=2024-09-01/gap=1/part-00000-*.parquet
    steps_daily/_commits/0000000002.json

An update rewrites only the files for the affected months and users. Files are never deleted;
``superseded_paths`` lists what a retention job may remove.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection
from dataclasses import dataclass
from itertools import count, groupby
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.functions.dates import month_start, utc_date
from vitalframe.functions.numeric import bucket_index
from vitalframe.operators.merge import upsert_by_key, anti_join
from vitalframe.schemas import TableSpec
from vitalframe.sources.files import Folder
from vitalframe.sources.parquet import (
    conform_to_schema,
    create_empty_table,
    write_parquet,
)

Transformation = Callable[[DataFrame], DataFrame]
# Inclusive start and end dates of the range to look up for a row. None means unbounded.
Period = tuple[Column | None, Column | None]

UNBOUNDED_PERIOD: Period = (None, None)
MAX_APPENDS_PER_MONTH = 64

_WRITE_PREFIX = "write-"
_MONTH_COLUMN = "storage_month"


@dataclass(frozen=True)
class WriterRun:
    """Identifies a writer's run. Run numbers must increase so that replays can be detected.

    The ``note`` is committed atomically with the rows, for the writer's next run to read.
    """

    writer: str
    number: int
    note: str = ""


class DataFile(NamedTuple):
    """File metadata: month partition, min and max leading key, relative path and row count."""

    month: str
    first: str
    last: str
    path: str
    rows: int


def storage_month(spec: TableSpec) -> Column:
    """Return the month partition value for each row."""
    default_partition = F.lit("undated")
    if spec.dated_by is None:
        return default_partition
    day = (
        spec.dated_by
        if spec.types[spec.dated_by] == "date"
        else utc_date(spec.dated_by)
    )
    return F.coalesce(month_start(day).cast("string"), default_partition)


def month_column(spec: TableSpec) -> Column:
    """Return ``storage_month`` aliased to the column name that ``prepare_for_storage`` reuses."""
    return storage_month(spec).alias(_MONTH_COLUMN)


def prepare_for_storage(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the ``month`` partition column and sort by month and key, so file ranges don't overlap.

    Input that is already range-partitioned by ``month_column`` and the key is not shuffled again.
    """
    if _MONTH_COLUMN in rows.columns:
        conformed_df = conform_to_schema(
            rows, spec.extended(**{_MONTH_COLUMN: "string"})
        )
    else:
        conformed_df = conform_to_schema(rows, spec).select("*", month_column(spec))
    return (
        conformed_df.withColumn("month", F.col(_MONTH_COLUMN))
        .drop(_MONTH_COLUMN)
        .orderBy("month", *spec.key)
    )


class StoredTable:
    """The table ``spec`` in ``store_dir``, opened at a snapshot of its latest commit.

    Before the first commit, the table consists of its ``initial`` rows (empty by default). The
    first write includes all of them, so migrating an existing table needs no extra copy.

    Only one writer at a time is supported. On file systems where rename does not overwrite, such as
    HDFS, a conflicting commit raises ``FileExistsError`` and leaves the table unchanged; on object
    stores the scheduler must prevent concurrent writers. ``before_commit`` is called with the run
    after its files are written but before they are visible, and can abort the commit by raising.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        spec: TableSpec,
        *,
        initial: DataFrame | None = None,
        before_commit: Callable[[WriterRun | None], None] | None = None,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{store_dir}/{spec.name}"
        self._initial = initial
        self._before_commit = before_commit
        self._commits = Folder(spark, f"{self.path}/_commits")
        self._number = self._latest_commit()
        self.files: list[DataFile] = []
        self._runs: dict[str, WriterRun] = {}
        if self.exists():
            commit = json.loads(self._commits.read_text(_commit_filename(self._number)))
            self.files = [DataFile(*fields) for fields in commit["files"]]
            self._runs = {fields[0]: WriterRun(*fields) for fields in commit["runs"]}

    def exists(self) -> bool:
        return self._number > 0

    def row_count(self) -> int:
        return sum(file.rows for file in self.files)

    def last_run(self, writer: str) -> WriterRun | None:
        return self._runs.get(writer)

    def has_finished(self, run: WriterRun) -> bool:
        return run.writer in self._runs and run.number <= self._runs[run.writer].number

    def paths(self, files: Collection[DataFile] | None = None) -> list[str]:
        """Return the paths of ``files`` (default: all active files) for any Parquet reader."""
        return [
            f"{self.path}/{file.path}"
            for file in (self.files if files is None else files)
        ]

    def files_for(
        self, rows: DataFrame, period: Period | None = None
    ) -> list[DataFile]:
        """Prune to the files covering each row's user in that row's month, or in ``period``."""
        return self._files_at(self._places_of(rows, period)) if self.files else []

    def read(self, files: Collection[DataFile] | None = None) -> DataFrame:
        """Read the table or a subset of its files. Initial rows are always returned in full."""
        if not self.exists() and self._initial is not None:
            return self._initial
        if paths := self.paths(files):
            return self.spark.read.schema(self.spec.ddl).parquet(*paths)
        return create_empty_table(self.spark, self.spec)

    def overwrite(
        self,
        rows: DataFrame,
        files: Collection[DataFile] | None = None,
        run: WriterRun | None = None,
    ) -> None:
        """Replace the given files, or the whole table, with ``rows`` in a single commit.

        Replaying the writer's last run is a no-op, which makes the write idempotent. An older run
        raises, since the writer has lost its state, as when a stream loses its checkpoint.
        """
        if run and self.has_finished(run):
            if self.has_finished(WriterRun(run.writer, run.number + 1)):
                raise ValueError(f"{self.path} already holds runs after {run}")
            return
        replaced_files = set(self.files if files is None else files)
        retained_files = [file for file in self.files if file not in replaced_files]
        affected_months = {file.month for file in replaced_files}
        new_files = self._write(
            rows,
            around=[file for file in retained_files if file.month in affected_months],
        )
        if self._before_commit:
            self._before_commit(run)
        self._commit(sorted(retained_files + new_files), run)

    def append(self, rows: DataFrame, run: WriterRun | None = None) -> None:
        """Append the rows, then compact any month partition with too many overlapping writes."""
        self.overwrite(rows, files=(), run=run)
        for files in [
            list(files) for _, files in groupby(self.files, lambda file: file.month)
        ]:
            if (
                len({file.path.partition("/")[0] for file in files})
                > MAX_APPENDS_PER_MONTH
            ):
                self.overwrite(self.read(files), files)

    def rewrite(
        self,
        affected_df: DataFrame,
        transform: Transformation,
        run: WriterRun | None = None,
    ) -> None:
        """Rewrite the files covering ``affected_df`` by applying ``transform`` to their rows."""
        if not self.exists():
            self.overwrite(transform(self.read()), run=run)
        elif (bucket_starts := self._places_of(affected_df)) or (run and run.note):
            files = self._files_at(bucket_starts)
            self.overwrite(transform(self.read(files)), files, run)

    def upsert(self, rows: DataFrame, run: WriterRun | None = None) -> None:
        """Insert the rows, replacing all existing rows with a matching key."""
        self.rewrite(
            rows,
            lambda existing_df: upsert_by_key(existing_df, rows, self.spec.key),
            run,
        )

    def replace(
        self, stale_df: DataFrame, rows: DataFrame, run: WriterRun | None = None
    ) -> None:
        """Delete the keys in ``stale_df`` and upsert ``rows``."""
        affected_df = stale_df.unionByName(rows)
        key = self.spec.key
        self.rewrite(
            affected_df,
            lambda existing_df: anti_join(existing_df, affected_df, key).unionByName(
                rows
            ),
            run,
        )

    def fold(
        self, rows: DataFrame, reduce: Transformation, run: WriterRun | None = None
    ) -> None:
        """Merge ``rows`` into the table by applying ``reduce`` to their union with existing rows."""
        self.rewrite(
            rows, lambda existing_df: reduce(existing_df.unionByName(rows)), run
        )

    def superseded_paths(self) -> list[str]:
        """List replaced files and directories with no active file. Do not call during a write."""
        active_paths, superseded = set(self.paths()), []
        for name in Folder(self.spark, self.path).names():
            if name.startswith(_WRITE_PREFIX):
                folder = Folder(self.spark, f"{self.path}/{name}")
                paths = {
                    f"{folder.path}/{file}" for file in folder.files_below(".parquet")
                }
                superseded += (
                    sorted(paths - active_paths)
                    if paths & active_paths
                    else [folder.path]
                )
        return superseded

    def _reaches(self) -> list[tuple[str, str]]:
        """Return each file's half-open sort key range. The ranges cover each month without gaps."""
        key_ranges = []
        for month, month_files in groupby(self.files, lambda file: file.month):
            files = list(month_files)
            starts = [
                f"{month} ",
                *(f"{month} {file.first}" for file in files[1:]),
                f"{month}!",
            ]
            for file, start, next_start in zip(files, starts, starts[1:]):
                key_ranges.append((start, max(f"{month} {file.last}\0", next_start)))
        return key_ranges

    def _places_of(self, rows: DataFrame, period: Period | None = None) -> list[str]:
        """Return the rows' distinct sort keys, rounded down to file range boundaries.

        Bucketing keeps the size of the collected result bounded by the number of files.
        """
        leading_key = self.spec.key[0]
        if period:
            start, end = (
                F.lit(None).cast("date") if bound is None else bound for bound in period
            )
            months = F.lit(sorted({file.month for file in self.files}))

            def is_in_period(month: Column) -> Column:
                in_range = month.try_cast("date").between(
                    F.col("since"), F.col("until")
                )
                return F.nvl(in_range, F.lit(True))

            month_ranges = rows.select(
                leading_key,
                month_start(start).alias("since"),
                month_start(end).alias("until"),
            ).distinct()
            lookup_keys = month_ranges.select(
                leading_key, F.explode(F.filter(months, is_in_period)).alias("month")
            )
        else:
            lookup_keys = rows.select(
                leading_key, storage_month(self.spec).alias("month")
            ).distinct()
        boundaries = sorted(
            {"", *(boundary for key_range in self._reaches() for boundary in key_range)}
        )
        bucket = bucket_index(boundaries, self._position(), "string")
        buckets_df = lookup_keys.select(bucket).distinct()
        return sorted(boundaries[index - 1] for (index,) in buckets_df.collect())

    def _files_at(self, bucket_starts: list[str]) -> list[DataFile]:
        return [
            file
            for file, (start, end) in zip(self.files, self._reaches(), strict=True)
            if bisect_left(bucket_starts, start) < bisect_left(bucket_starts, end)
        ]

    def _leading_key(self) -> Column:
        return F.coalesce(F.col(self.spec.key[0]).cast("string"), F.lit(""))

    def _position(self) -> Column:
        """Concatenate the month and leading key into a sort key that matches the file order."""
        return F.concat_ws(" ", "month", self._leading_key())

    def _write(self, rows: DataFrame, around: list[DataFile]) -> list[DataFile]:
        """Write new data files, split so that no key range spans an existing file in ``around``."""
        write_dir = f"{_WRITE_PREFIX}{uuid.uuid4().hex}"
        partition_columns = ["month"]
        sorted_df = prepare_for_storage(rows, self.spec)
        if around:
            split_points = [f"{file.month} {file.first}\0" for file in around]
            partition_columns.append("gap")
            sorted_df = sorted_df.withColumn(
                "gap", bucket_index(split_points, self._position(), "string")
            ).sortWithinPartitions(*partition_columns, *self.spec.key)
        write_parquet(sorted_df, f"{self.path}/{write_dir}", partition_columns)

        reader = self.spark.read.schema(self.spec.ddl).option(
            "recursiveFileLookup", True
        )
        # String min/max uses sort-based aggregation, so pre-aggregate to one row per file and key.
        file_stats = (
            reader.parquet(f"{self.path}/{write_dir}")
            .groupBy(
                F.col("_metadata.file_path").alias("file"),
                self._leading_key().alias("key"),
            )
            .count()
            .groupBy("file")
            .agg(F.min("key"), F.max("key"), F.sum("count"))
        )
        return [
            DataFile(
                path.partition("/")[0],
                min_key,
                max_key,
                f"{write_dir}/month={path}",
                row_count,
            )
            for file_uri, min_key, max_key, row_count in file_stats.collect()
            for path in [unquote(file_uri.rpartition(f"{write_dir}/month=")[2])]
        ]

    def _latest_commit(self) -> int:
        """Find the latest commit by exponential search, relying on consecutive commit numbers."""

        def is_missing(commit_number: int) -> bool:
            return not self._commits.has(_commit_filename(commit_number))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return bisect_right(range(1, upper_bound), False, key=is_missing)

    def _commit(self, files: list[DataFile], run: WriterRun | None) -> None:
        runs = self._runs | ({run.writer: run} if run else {})
        commit = {
            "files": files,
            "runs": [(r.writer, r.number, r.note) for r in runs.values()],
        }
        self._commits.publish_text(
            _commit_filename(self._number + 1), json.dumps(commit)
        )
        self._number, self.files, self._runs = self._number + 1, files, runs


def list_stored_tables(spark: SparkSession, store_dir: str) -> list[StoredTable]:
    """List the committed tables in a store, with their names and files but without schemas."""
    names = Folder(spark, store_dir).names()
    tables = (
        StoredTable(spark, store_dir, TableSpec(name, types={}, key=()))
        for name in names
    )
    return [table for table in tables if table.exists()]


def _commit_filename(commit_number: int) -> str:
    return f"{commit_number:010d}.json"
