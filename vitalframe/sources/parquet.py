"""Plain Parquet I/O and schema enforcement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vitalframe.schemas import TableSpec
from vitalframe.session import setting


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns declared in its schema."""


def get_table_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/{spec.name}.parquet"


def require_columns(df: DataFrame, spec: TableSpec) -> None:
    actual_columns = set(df.columns)
    if missing := [name for name in spec.columns if name not in actual_columns]:
        raise MissingColumnsError(
            f"{spec.name} needs the missing columns {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast the declared columns in schema order, dropping any others.

    Casting after the read tolerates type drift in the files and detects missing columns.
    Passing the schema to the reader would do neither.
    """
    require_columns(df, spec)
    if df.dtypes == list(spec.types.items()):
        return df
    return df.selectExpr(
        *(f"CAST({n} AS {dtype}) AS {n}" for n, dtype in spec.types.items())
    )


def create_empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Return an empty DataFrame in a form that lets the optimizer eliminate joins against it."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in spec.types.items()
    )
    return spark.sql(f"SELECT {null_exprs} LIMIT 0")


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), append: bool = False
) -> None:
    """Write to a new path or append to an existing one, storing timestamps as UTC microseconds.

    Spark's default, INT96, has no column statistics, and other engines read it as timezone-naive.
    """
    with setting(
        df.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        df.write.mode("append" if append else "error").partitionBy(
            *partition_by
        ).parquet(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to a new Parquet path and read it back."""
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
