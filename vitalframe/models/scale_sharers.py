"""Attribute weigh-ins to the individual people who share an account.

Weights differ by kilograms between people but change little from week to week, so each person
forms a track over time. Tracking runs on a per-account histogram with one cell per week and half
kilogram, and the labels are joined back to the weigh-ins. The histogram's size is bounded by the
date range and the range of body weights, regardless of the account's row count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.functions.dates import SECONDS_PER_DAY, time_bucket
from vitalframe.functions.plausibility import null_if_implausible
from vitalframe.operators.daily import WEIGH_IN_ORDER
from vitalframe.operators.skew import adaptive_skew_join
from vitalframe.schemas import GOAL_CATEGORY, WEIGHT
from vitalframe.sources.tables import read_table

# Maximum distance for a reading to extend a track, plus drift per week since its last update.
GATE_KG = 3.0
DRIFT_KG_PER_WEEK = 0.25
MAX_GATE_KG = 10.0

# To count as a person, any track but the account's largest needs this many distinct weeks, and
# this fraction of the readings of the most active track over the same period.
MIN_WEEKS = 3
MIN_SHARE = 0.1
# A scale is public if at least MIN_SHARE of its readings fall outside this many largest tracks.
MAX_HOUSEHOLD_TRACKS = 8

# Ratio of recorded to true weight for each kind of reading.
UNIT_ERROR_FACTORS = {"reading": 1.0, "pounds": 2.20462, "tenth": 0.1}

_CELL_KEY = ["user_id", "week", "band"]
_BAND_KG = 0.5
_LABELS_SCHEMA = "user_id string, week bigint, band bigint, person int, kind string, public_scale boolean"


def assign_weigh_ins_to_people(weigh_ins: DataFrame) -> DataFrame:
    """Label every weigh-in with the ``person`` it belongs to and its ``kind``.

    Person 1 has the most readings. The kind is 'reading', or 'pounds' or 'tenth' for a unit error,
    which ``person_kg`` corrects. The other kinds have no person: 'stray' (a guest or an error),
    'goal' and 'unusable'. ``public_scale`` flags accounts with far more people than a household,
    where a series may mix people of similar weight; it is null for the last two kinds.
    """
    is_goal = F.col("category").eqNullSafe(GOAL_CATEGORY)
    binned = weigh_ins.select(
        "user_id",
        *WEIGH_IN_ORDER,
        is_goal.alias("is_goal"),
        time_bucket("measured_at", 7 * SECONDS_PER_DAY).alias("week"),
        F.when(~is_goal, F.floor(null_if_implausible("weight_kg") / _BAND_KG)).alias(
            "band"
        ),
    )
    labels = (
        binned.filter(F.isnotnull("band"))
        .groupBy(*_CELL_KEY)
        .agg(F.count("*").alias("readings"))
        .groupBy("user_id")
        .agg(F.collect_list(F.struct("week", "band", "readings")).alias("cells"))
        .mapInArrow(_label_accounts, _LABELS_SCHEMA)
    )
    factor = F.coalesce(
        *(F.when(F.col("kind") == k, v) for k, v in UNIT_ERROR_FACTORS.items())
    )
    return adaptive_skew_join(binned, labels, _CELL_KEY, "left").select(
        "user_id",
        F.nullifzero("person").alias("person"),
        *WEIGH_IN_ORDER,
        (F.col("weight_kg") / factor).alias("person_kg"),
        F.coalesce(
            "kind", F.when(F.col("is_goal"), "goal").otherwise("unusable")
        ).alias("kind"),
        "public_scale",
    )


def _label_accounts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        cells, sizes = (
            batch["cells"].flatten(),
            batch["cells"].value_lengths().to_numpy(),
        )
        account_idx = np.repeat(np.arange(len(sizes)), sizes)
        week, band, readings = (field.to_numpy() for field in cells.flatten())
        order = np.lexsort([band, -readings, week, account_idx])
        columns = (week[order], (band[order] + 0.5) * _BAND_KG, readings[order])
        labels = map(
            _label_cells, *(np.split(column, sizes.cumsum()[:-1]) for column in columns)
        )
        person, kind, is_public = zip(*labels, strict=True)
        yield pa.record_batch(
            {
                "user_id": batch["user_id"].take(account_idx),
                "week": week[order],
                "band": band[order],
                "person": np.concatenate(person),
                "kind": np.concatenate(kind),
                "public_scale": np.repeat(is_public, sizes),
            }
        )


def _label_cells(
    week: np.ndarray, kg: np.ndarray, readings: np.ndarray
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return each cell's best-matching person (0 if none) and kind, and the public-scale flag."""
    person = np.zeros(len(kg), np.int32)
    tracks = sorted(_build_tracks(week, kg), key=lambda track: -readings[track].sum())
    track_rank = np.empty(len(kg), int)
    for rank, track in enumerate(tracks):
        track_rank[track] = rank
    is_public = (
        readings[track_rank >= MAX_HOUSEHOLD_TRACKS].sum() >= MIN_SHARE * readings.sum()
    )

    def is_person(track: np.ndarray) -> bool:
        in_period = (week >= week[track[0]]) & (week <= week[track[-1]])
        max_readings = np.bincount(track_rank[in_period], readings[in_period]).max()
        return (
            readings[track].sum() >= MIN_SHARE * max_readings
            and len(set(week[track])) >= MIN_WEEKS
        )

    person_tracks = [tracks[0], *filter(is_person, tracks[1:])]
    expected_kg = np.stack(
        [np.interp(week, week[t], _running_median(kg[t])) for t in person_tracks]
    )
    kind = np.full(len(kg), "stray", object)
    for name, factor in UNIT_ERROR_FACTORS.items():
        distance = np.abs(kg / factor - expected_kg) - _BAND_KG / 2 / factor
        matched = (person == 0) & (distance.min(axis=0) <= GATE_KG)
        person[matched], kind[matched] = distance.argmin(axis=0)[matched] + 1, name
    return person, kind, is_public


@dataclass
class _Track:
    kg: float
    week: int
    cells: list[int]

    def gate(self, week: int) -> float:
        return min(GATE_KG + DRIFT_KG_PER_WEEK * (week - self.week), MAX_GATE_KG)


def _build_tracks(week: np.ndarray, kg: np.ndarray) -> list[np.ndarray]:
    """Greedily assign each cell, in time order, to a close and recent track or to a new one."""
    tracks: list[_Track] = []
    for cell_idx, (cell_week, cell_kg) in enumerate(
        zip(week.tolist(), kg.tolist(), strict=True)
    ):
        candidates = [
            track
            for track in tracks
            if abs(track.kg - cell_kg) <= track.gate(cell_week)
        ]
        if candidates:
            track = min(
                candidates, key=lambda t: abs(t.kg - cell_kg) + t.gate(cell_week)
            )
            # The previous estimate decays exponentially with the weeks since the last update.
            decay = 0.5 ** max(cell_week - track.week, 1)
            track.kg, track.week = decay * track.kg + (1 - decay) * cell_kg, cell_week
            track.cells.append(cell_idx)
        else:
            tracks.append(_Track(cell_kg, cell_week, [cell_idx]))
    return [np.array(track.cells) for track in tracks]


def _running_median(values: np.ndarray, radius: int = 2) -> np.ndarray:
    window_indices = np.arange(len(values))[:, None] + np.arange(-radius, radius + 1)
    return np.sort(values.take(window_indices, mode="clip"))[:, radius]


@query
def separate_scale_sharers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each account's weigh-ins into a separate weight series per person."""
    return assign_weigh_ins_to_people(read_table(spark, data_dir, WEIGHT.stored))
