"""Default parameters shared by several jobs.

Queries never read the system clock. These dates pin the reporting period so that results are
reproducible; pass different dates to report on another period.
"""

from datetime import date

HOME_ZONE = "Pacific/Auckland"
LOOKBACK_DAYS = 30
STEP_GOAL = 10_000

# Resting heart rate is high when it is at least HIGH_HR_MARGIN bpm above a baseline computed from
# at least MIN_BASELINE_DAYS days.
HIGH_HR_MARGIN = 7
MIN_BASELINE_DAYS = 14

RUN_DATE = date(2024, 10, 7)
STATUS_DATE = date(2024, 10, 15)
LAST_FULL_MONTH = date(2024, 9, 1)
TRAINING_CUTOFF = date(2024, 8, 31)
