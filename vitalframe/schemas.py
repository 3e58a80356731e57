"""Schemas of the shared tables and definitions of the four feeds that populate them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, schema (ordered column names and SQL types) and storage layout.

    ``key`` is the upsert key and the file sort order; uniqueness is not enforced.
    ``dated_by`` names the date or timestamp column used to partition the table by (UTC) month.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def extended(self, **types: str) -> TableSpec:
        """Return a copy of this spec with the given columns appended."""
        return replace(self, types={**self.types, **types})


@dataclass(frozen=True, eq=False)
class Feed:
    """A health data feed: its source service, its measures and the tables that store it."""

    name: str
    service: str
    table_name: str
    time_column: str
    measures: Mapping[str, str]

    @property
    def is_daily(self) -> bool:
        return self.time_column == "date"

    @property
    def key(self) -> tuple[str, str]:
        return ("user_id", self.time_column)

    @property
    def headline(self) -> str:
        """The primary measure, used in reports that show only one measure per feed."""
        return next(iter(self.measures))

    @property
    def stored(self) -> TableSpec:
        """The table of current rows, each with the timestamp of the run that last wrote it."""
        return self._table(self.table_name, "ingested_at")

    @property
    def incoming(self) -> TableSpec:
        """The staging table of typed batches to upsert, one batch per user and ``fetched_at``."""
        return self._table(f"incoming_{self.name}", "fetched_at")

    def _table(self, name: str, timestamp_column: str) -> TableSpec:
        types = {
            "user_id": "string",
            self.time_column: "date" if self.is_daily else "timestamp",
            **self.measures,
            timestamp_column: "timestamp",
        }
        return TableSpec(name, types, self.key, dated_by=self.time_column)


STEPS = Feed("steps", "tracker", "steps_daily", "date", {"steps": "bigint"})
HEART = Feed("heart", "tracker", "heart_daily", "date", {"resting_hr": "int"})
SLEEP = Feed(
    "sleep",
    "tracker",
    "sleep_daily",
    "date",
    {
        "minutes_asleep": "int",
        "minutes_in_bed": "int",
        "efficiency": "int",
        "minutes_deep": "int",
        "minutes_light": "int",
        "minutes_rem": "int",
        "minutes_wake": "int",
    },
)
WEIGHT = Feed(
    "weight",
    "scale",
    "weigh_ins",
    "measured_at",
    {"weight_kg": "double", "grpid": "bigint", "attrib": "int", "category": "int"},
)

DAILY_FEEDS = (STEPS, HEART, SLEEP)
FEEDS = (*DAILY_FEEDS, WEIGHT)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

# Sleep stages that sum to ``minutes_asleep``.
ASLEEP_STAGES = ("minutes_deep", "minutes_light", "minutes_rem")

# Values of a weigh-in's ``category``.
READING_CATEGORY = 1
GOAL_CATEGORY = 2

USER_DAY_KEY = ["user_id", "date"]
# A collector fetches one feed for one user. A pull is all responses from one collector run.
COLLECTOR_KEY = ["user_id", "feed"]
PULL_KEY = [*COLLECTOR_KEY, "fetched_at"]
# Identifies the request that produced a response. Weight requests have null dates.
REQUEST_KEY = [*COLLECTOR_KEY, "start_date", "end_date"]

USERS = TableSpec(
    "app_users",
    {
        "user_id": "string",
        "time_zone": "string",
        "enrolled_on": "date",
        "withdrawn_on": "date",
    },
    key=("user_id",),
)

RESPONSES = TableSpec(
    "api_responses",
    {
        "response_id": "bigint",
        "user_id": "string",
        "feed": "string",
        "start_date": "date",
        "end_date": "date",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    key=(*PULL_KEY, "response_id"),
    dated_by="fetched_at",
)

LEGACY_SLEEP = TableSpec(
    "legacy_sleep",
    {
        "user_id": "string",
        "date": "string",
        "minutes_asleep": "bigint",
        "minutes_in_bed": "bigint",
        "efficiency": "bigint",
        "minutes_deep": "string",
        "minutes_light": "string",
        "minutes_rem": "string",
        "minutes_wake": "string",
        "ingested_at": "string",
        "note": "string",
    },
    key=("user_id", "date"),
)

# All tables with health data that is not derived from another table.
SOURCE_TABLES = (
    RESPONSES,
    *(feed.stored for feed in FEEDS),
    *(feed.incoming for feed in FEEDS),
    LEGACY_SLEEP,
)
