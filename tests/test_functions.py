"""Test the date, numeric and JSON column expressions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import day, collect_tuples, utc
from vitalframe.functions import dates, numeric
from vitalframe.functions import json_values as js


def evaluate(spark, expression, values: list) -> list:
    """Apply a column expression to each value and return the results as a list."""
    return collect_tuples(
        spark.range(1).select(F.transform(F.lit(values), lambda v: expression(v)))
    )[0][0]


def test_local_date_handles_daylight_saving(spark):
    cases = {
        "2024-04-06 10:59:59": "2024-04-06",
        "2024-04-06 11:00:00": "2024-04-07",
        "2024-04-07 11:59:59": "2024-04-07",
        "2024-04-07 12:00:00": "2024-04-08",
        "2024-09-28 12:00:00": "2024-09-29",
        "2024-09-29 10:59:59": "2024-09-29",
        "2024-09-29 11:00:00": "2024-09-30",
        "1969-12-31 11:59:59.5": "1969-12-31",
    }
    actual = evaluate(
        spark, lambda v: dates.local_date(v, "Pacific/Auckland"), [*map(utc, cases)]
    )
    assert actual == [*map(day, cases.values())]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    inputs = [
        "2024-02-29",
        "2023-02-29",
        "2024",
        "2024-9-8",
        "2024-09-08\n",
        "0000-01-01",
        "",
    ]
    assert evaluate(spark, dates.parse_date, inputs) == [day("2024-02-29")] + [None] * 6


def test_parse_instant_requires_utc_offset(spark):
    inputs = [
        "2024-08-21T06:21:24+13:00",
        "2024-08-21T06:21:24Z",
        "2024-08-21T06:21:24",
    ]
    expected = [utc("2024-08-20 17:21:24"), utc("2024-08-21 06:21:24"), None]
    assert evaluate(spark, dates.parse_instant, inputs) == expected


def test_scaling_is_bit_exact(spark):
    exponents = list(range(-22, 23))
    scaled = evaluate(
        spark, lambda v: numeric.times_power_of_ten(F.lit(72_350.0), v), exponents
    )
    assert scaled == [72_350.0 * 10**exponent for exponent in exponents]


@pytest.mark.parametrize("fraction", [0.25, 0.5, 0.75])
def test_sorted_quantile_interpolates_linearly(spark, fraction):
    samples = [[5], [1, 4], [1, 2, 10], [-3, 0, 0, 7, 8, 20]]
    actual = evaluate(spark, lambda v: numeric.sorted_quantile(v, fraction), samples)
    assert actual == [np.quantile(sample, fraction) for sample in samples]


def test_as_integer_casts_by_json_type(spark):
    cases = {
        "12.7": 12,
        "-3.9": -3,
        '" +42 "': 42,
        "true": 1,
        "6e1": 60,
        "2147483647": 2**31 - 1,
    }
    cases |= dict.fromkeys(['"12.7"', '""', "null", "[1]", "2147483648", '"1_000"'])
    actual = evaluate(
        spark, lambda v: js.as_integer(F.parse_json(v), "int"), list(cases)
    )
    assert actual == list(cases.values())


def test_as_double_accepts_numbers_and_numeric_strings(spark):
    cases = {
        "70.5": 70.5,
        '"7e1"': 70.0,
        '"70d"': None,
        '"0x1p3"': None,
        '"err"': None,
        "{}": None,
    }
    actual = evaluate(spark, lambda v: js.as_double(F.parse_json(v)), list(cases))
    assert actual == list(cases.values())


def test_is_json_object_requires_single_well_formed_object(spark):
    # The malformed inputs are synthetic.
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"any_member": [3]}',
    ]
    invalid = [
        "",
        "[]",
        "null",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a":',
    ]
    assert (
        evaluate(spark, js.is_json_object, valid + invalid) == [True] * 4 + [False] * 10
    )
