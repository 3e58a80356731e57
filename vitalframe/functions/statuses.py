"""Null-safe predicates on a landed response's HTTP status, which is null after a timeout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = 200
UNAUTHORIZED = 401
NOT_FOUND = 404
THROTTLED = 429


def has_status(status: int) -> Column:
    return F.col("http_status").eqNullSafe(status)


def request_failed() -> Column:
    """Check whether the request timed out or returned an error status."""
    return F.col("http_status").isNull() | (F.col("http_status") >= 400)
