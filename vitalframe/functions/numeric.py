"""Numeric column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_ZERO_TOLERANCE = 1e-9
_MAX_DOUBLE_EXPONENT = 308


def is_finite(value: Column | str) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, columns)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def exceeds_mean(value: Column, margin: int, total: Column, count: Column) -> Column:
    """Check whether an integer is at least ``margin`` above ``total / count``, without rounding."""
    return (value.cast("bigint") - margin) * count >= total


def snap_to_zero(value: Column) -> Column:
    """Replace values small enough to be floating-point error with zero."""
    return F.when(F.abs(value) < _ZERO_TOLERANCE, 0.0).otherwise(value)


def times_power_of_ten(mantissa: Column, exponent: Column) -> Column:
    """Return ``mantissa * 10^exponent``, or null if the power overflows a double.

    The power is parsed from a string because ``pow(10, -5)`` differs from ``1e-5`` by one ULP.
    """
    valid_exponent = F.when(exponent <= _MAX_DOUBLE_EXPONENT, exponent)
    return mantissa * F.concat(F.lit("1e"), valid_exponent.cast("string")).cast(
        "double"
    )


def sorted_quantile(sorted_values: Column, quantile: float) -> Column:
    """Return the exact, linearly interpolated quantile of an ascending array, or null if empty."""
    position = (F.size(sorted_values) - 1) * quantile
    lower = F.get(sorted_values, F.floor(position).cast("int")).cast("double")
    upper = F.get(sorted_values, F.ceil(position).cast("int")).cast("double")
    return lower + (upper - lower) * (position - F.floor(position))


def bucket_index(boundaries: Sequence, value: Column, data_type: str) -> Column:
    """Count the ascending boundaries, of SQL type ``data_type``, that are at most the value."""
    boundary_array = F.from_json(
        F.lit(json.dumps(list(boundaries))), f"array<{data_type}>"
    )
    step_sizes = [2**power for power in range(len(boundaries).bit_length(), -1, -1)]

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            next_index = index + step
            return F.when(
                F.get(boundary_array, next_index - 1) <= target, next_index
            ).otherwise(index)

        return F.aggregate(F.lit(step_sizes), F.lit(0), advance)

    return F.transform(F.array(value), binary_search)[0]
