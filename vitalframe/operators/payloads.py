"""JSON schemas and row extraction for each feed's API responses.

Rows are extracted into an array column on their response, so the whole response can be validated
before it is exploded. A row that fails conversion stays in the array with a null time or weight,
and makes its response invalid.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalframe.functions import json_values as js
from vitalframe.functions.dates import timestamp_from_epoch, parse_date
from vitalframe.functions.numeric import times_power_of_ten
from vitalframe.functions.statuses import OK, has_status
from vitalframe.schemas import HEART, SLEEP, STEPS, WEIGHT, Feed

# JSON path of each sleep measure in the tracker API, relative to the payload's summary.
SLEEP_PATHS = {
    "minutes_asleep": "$.totalMinutesAsleep",
    "minutes_in_bed": "$.totalTimeInBed",
    "efficiency": "$.efficiency",
    "minutes_deep": "$.stages.deep",
    "minutes_light": "$.stages.light",
    "minutes_rem": "$.stages.rem",
    "minutes_wake": "$.stages.wake",
}
NIGHT_TOTAL_COLUMNS = ("minutes_asleep", "minutes_in_bed", "efficiency")

# The scale API's success status code and body weight measure type.
ENVELOPE_STATUS_OK = 0
BODY_WEIGHT_TYPE = 1


class PayloadParser(ABC):
    """Parser for one feed. Methods return column expressions over a table of raw responses."""

    feed: Feed
    fields: str

    def status_ok(self) -> Column:
        return has_status(OK)

    def parse(self) -> Column:
        """Parse the body with the declared schema; null on a mismatch or if not a JSON object."""
        return js.parse_payload(F.col("body"), self.fields)

    def envelope_ok(self, payload: Column) -> Column:
        """Return whether the body reports success, for APIs that return errors with HTTP 200."""
        return F.lit(True)

    @abstractmethod
    def rows(self, payload: Column) -> Column:
        """Extract an array of the feed's time column and measures; null or empty if no rows."""

    @abstractmethod
    def has_bad_rows(self, rows: Column) -> Column:
        """Return whether the extracted rows invalidate the response; null is treated as false."""

    @abstractmethod
    def outcomes(self, payload: Column) -> Column:
        """Return an array labelling each item of a valid response as kept, or with why not."""


class DailySeriesParser(PayloadParser):
    """Parser for a daily time series. Items with no date or an unparseable value are skipped."""

    def __init__(self, feed: Feed, series: str, value_path: str) -> None:
        self.feed = feed
        self.series = series
        self.value_path = value_path
        self.fields = f"`{series}`: ARRAY<STRUCT<dateTime: VARIANT, value: VARIANT>>"

    def dated_items(self, payload: Column) -> Column:
        return F.filter(
            payload[self.series], lambda item: js.is_non_empty(item["dateTime"])
        )

    def date(self, item: Column) -> Column:
        return parse_date(js.as_text(item["dateTime"]))

    def has_value(self, item: Column) -> Column:
        return js.is_present(js.get_json_field(item["value"], self.value_path))

    def value(self, item: Column) -> Column:
        return js.as_integer(
            item["value"], self.feed.measures[self.feed.headline], self.value_path
        )

    def rows(self, payload: Column) -> Column:
        measure = self.feed.headline
        parsed_rows = F.transform(
            self.dated_items(payload),
            lambda item: F.struct(
                self.date(item).alias("date"), self.value(item).alias(measure)
            ),
        )
        return F.filter(parsed_rows, lambda row: row[measure].isNotNull())

    def has_bad_rows(self, rows: Column) -> Column:
        return F.exists(rows, lambda row: row["date"].isNull())

    def outcomes(self, payload: Column) -> Column:
        return F.transform(
            payload[self.series],
            lambda item: F.when(~js.is_non_empty(item["dateTime"]), "undated")
            .when(~self.has_value(item), "no_value")
            .when(self.value(item).isNull(), "unreadable")
            .otherwise("kept"),
        )


class SleepParser(PayloadParser):
    """Parser for a nightly sleep summary. The payload has no date, so the request date is used."""

    feed = SLEEP
    fields = "summary: VARIANT"

    def has_night(self, payload: Column) -> Column:
        """Return whether any total is present, even if unparseable. Stages alone do not count."""
        has_asleep, has_in_bed, has_efficiency = (
            js.is_present(js.get_json_field(payload["summary"], SLEEP_PATHS[name]))
            for name in NIGHT_TOTAL_COLUMNS
        )
        return has_asleep | has_in_bed | has_efficiency

    def measure(self, payload: Column, name: str) -> Column:
        return js.as_integer(
            payload["summary"], SLEEP.measures[name], SLEEP_PATHS[name]
        )

    def rows(self, payload: Column) -> Column:
        measures = [self.measure(payload, name).alias(name) for name in SLEEP.measures]
        sleep_row = F.struct(F.col("start_date").alias("date"), *measures)
        return F.when(self.has_night(payload), F.array(sleep_row))

    def has_bad_rows(self, rows: Column) -> Column:
        return F.col("start_date").isNull()

    def outcomes(self, payload: Column) -> Column:
        """Return the night's outcome. A night with no parseable total is still stored, as nulls."""
        any_total = F.coalesce(
            *(self.measure(payload, name) for name in NIGHT_TOTAL_COLUMNS)
        )
        return F.array(
            F.when(~self.has_night(payload), "no_value")
            .when(any_total.isNull(), "unreadable")
            .otherwise("kept")
        )


class WeightParser(PayloadParser):
    """Parser for measure groups, each with one timestamp, wrapped in a status envelope."""

    feed = WEIGHT
    _MEASURES = "measures: ARRAY<STRUCT<type: VARIANT, value: VARIANT, unit: VARIANT>>"
    fields = f"""
        status: VARIANT,
        body: STRUCT<measuregrps: ARRAY<STRUCT<
            grpid: VARIANT, attrib: VARIANT, category: VARIANT, date: VARIANT, {_MEASURES}
        >>>
    """
    _ENVELOPE_FIELDS = "status: VARIANT, body: STRUCT<any_member: STRING>"

    def status_ok(self) -> Column:
        return F.coalesce(~F.col("http_status").between(400, 599), F.lit(False))

    def parse(self) -> Column:
        """Parse the body, retrying on a schema mismatch without undated groups, which are ignored."""
        lenient_schema = self.fields.replace(self._MEASURES, "measures: VARIANT")
        lenient_payload = js.parse_payload(F.col("body"), lenient_schema)

        def nullify_undated_groups(payload: Column) -> Column:
            groups = F.transform(
                self.groups(payload), lambda g: F.when(self.is_dated(g), g)
            )
            return F.to_json(payload.withField("body.measuregrps", groups))

        fallback = js.parse_object(
            F.transform(F.array(lenient_payload), nullify_undated_groups)[0],
            self.fields,
        )
        return F.coalesce(super().parse(), fallback)

    def envelope_ok(self, payload: Column) -> Column:
        def is_success(envelope: Column) -> Column:
            return (
                js.equals_number(envelope["status"], ENVELOPE_STATUS_OK)
                & envelope["body"].isNotNull()
            )

        # Malformed groups make the whole parse null, so fall back to parsing only the envelope.
        envelope_only = js.parse_object(F.col("body"), self._ENVELOPE_FIELDS)
        return F.when(payload.isNotNull(), is_success(payload)).otherwise(
            F.exists(F.array(envelope_only), is_success)
        )

    def groups(self, payload: Column) -> Column:
        return payload["body"]["measuregrps"]

    def is_dated(self, group: Column) -> Column:
        return js.is_truthy(group["date"])

    def dated_groups(self, payload: Column) -> Column:
        return F.filter(self.groups(payload), self.is_dated)

    def body_weights(self, group: Column) -> Column:
        """Return the group's body weight measures that have a value."""

        def is_body_weight(measure: Column) -> Column:
            return js.equals_number(measure["type"], BODY_WEIGHT_TYPE) & js.is_present(
                measure["value"]
            )

        return F.filter(group["measures"], is_body_weight)

    def instant(self, group: Column) -> Column:
        return timestamp_from_epoch(js.as_integer(group["date"], "bigint"))

    def exponent(self, measure: Column) -> Column:
        """Return the base-10 exponent. A missing unit defaults to 0; a JSON null yields null."""
        return F.when(measure["unit"].isNull(), 0).otherwise(
            js.as_integer(measure["unit"], "int")
        )

    def kilograms(self, measure: Column) -> Column:
        return times_power_of_ten(
            js.as_double(measure["value"]), self.exponent(measure)
        )

    def rows(self, payload: Column) -> Column:
        def extract_group_rows(group: Column) -> Column:
            metadata_cols = [
                js.as_integer(group[name], WEIGHT.measures[name]).alias(name)
                for name in ("grpid", "attrib", "category")
            ]
            return F.transform(
                self.body_weights(group),
                lambda measure: F.struct(
                    self.instant(group).alias("measured_at"),
                    self.kilograms(measure).alias("weight_kg"),
                    *metadata_cols,
                ),
            )

        rows_per_group = F.transform(self.dated_groups(payload), extract_group_rows)
        return F.flatten(F.filter(rows_per_group, lambda rows: rows.isNotNull()))

    def has_bad_rows(self, rows: Column) -> Column:
        return F.exists(
            rows, lambda row: row["measured_at"].isNull() | row["weight_kg"].isNull()
        )

    def outcomes(self, payload: Column) -> Column:
        return F.transform(
            self.groups(payload),
            lambda group: F.when(~self.is_dated(group), "undated")
            .when(F.size(self.body_weights(group)) > 0, "kept")
            .otherwise("no_value"),
        )


STEPS_PARSER = DailySeriesParser(STEPS, "activities-steps", "$")
HEART_PARSER = DailySeriesParser(HEART, "activities-heart", "$.restingHeartRate")
SLEEP_PARSER = SleepParser()
WEIGHT_PARSER = WeightParser()

PARSERS_BY_FEED: dict[Feed, PayloadParser] = {
    parser.feed: parser
    for parser in (STEPS_PARSER, HEART_PARSER, SLEEP_PARSER, WEIGHT_PARSER)
}
