"""Range checks for measurements. Devices report faults as sentinels such as -1, 255 or 1500."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive (min, max) bounds.
HEART_RATE_RANGE = (25, 220)
MINUTES_RANGE = (0, 1440)
PERCENT_RANGE = (0, 100)
STEPS_RANGE = (0, 90_000)
WEIGHT_RANGE = (2, 500)

_RANGES = {
    "steps": STEPS_RANGE,
    "resting_hr": HEART_RATE_RANGE,
    "minutes_asleep": MINUTES_RANGE,
    "weight_kg": WEIGHT_RANGE,
}
_MIN_VALID_TIMESTAMP = datetime(2000, 1, 1, tzinfo=UTC)


def null_if_implausible(measure: str) -> Column:
    """Return a primary measure column with values outside its plausible range set to null."""
    return F.when(F.col(measure).between(*_RANGES[measure]), F.col(measure))


def clock_was_reset() -> Column:
    """Check whether a weigh-in came from a scale whose clock was reset to the Unix epoch."""
    return F.col("measured_at") < F.lit(_MIN_VALID_TIMESTAMP)
