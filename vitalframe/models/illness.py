"""Illness episode detection with a hidden Markov model of heart rate, steps and sleep.

Each signal is first standardized using the user's median and interquartile range. A single model
with well, ill and recovering states is then fitted across all users, since most have too few
episodes for a per-user fit. Each Baum-Welch iteration is one distributed sum of expected counts.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.functions.numeric import clamp
from vitalframe.functions.plausibility import null_if_implausible
from vitalframe.models.markov import MarkovSwitchingModel
from vitalframe.operators.daily import (
    build_daily_signals,
    collect_sorted_by_date,
    user_days,
)
from vitalframe.operators.summation import sum_statistics
from vitalframe.schemas import DAILY_FEEDS, USER_DAY_KEY
from vitalframe.sources.scratch import materialize
from vitalframe.sources.tables import read_feeds

log = logging.getLogger(__name__)

WELL, ILL, RECOVERING = range(3)

# Minimum days of a signal needed to use its median as the user's baseline.
MIN_DAYS = 14
# A longer gap ends a wear period; no states are inferred across it.
MAX_GAP_DAYS = 7

# The initial parameters define the meaning of each state: illness raises heart rate and sleep and
# lowers steps, and recovery is a milder form of it. Transitions initialised to zero stay at zero.
INITIAL_MODEL = MarkovSwitchingModel(
    initial=np.array([0.97, 0.02, 0.01]),
    transitions=np.array([[0.995, 0.005, 0.0], [0.0, 0.85, 0.15], [0.5, 0.02, 0.48]]),
    severity=np.array([0.0, 1.0, 0.4]),
    level=np.zeros(3),
    effect=np.array([2.5, -2.0, 0.8]),
    persistence=np.zeros(3),
    variance=np.ones(3),
)

# Lower bound on each signal's scale, in beats per minute, log steps and minutes asleep.
_MIN_SCALE = {"heart": 1.0, "log_steps": 0.1, "sleep": 15.0}
_IQR_PER_STDDEV = 1.349
_SCORE_LIMIT = 5.0
_CONVERGENCE_TOLERANCE_PER_DAY = 5e-4
_PERIODS_PER_BLOCK = 128


def build_wear_periods(signals: DataFrame) -> DataFrame:
    """Sessionize daily signals into one row per user and wear period.

    The ``days`` array has one entry per date, which bounds its size. Each entry holds the three
    signals' ``offsets`` from the user's medians and the corresponding robust z-scores in ``scores``.
    """
    user_window = Window.partitionBy("user_id")

    def offset_from_median(name: str) -> Column:
        return F.col(name) - F.col(f"{name}_quartiles")[1]

    def robust_z_score(name: str) -> Column:
        iqr = F.col(f"{name}_quartiles")[2] - F.col(f"{name}_quartiles")[0]
        scale = F.greatest(iqr / _IQR_PER_STDDEV, F.lit(_MIN_SCALE[name]))
        return clamp(offset_from_median(name) / scale, -_SCORE_LIMIT, _SCORE_LIMIT)

    quartiles = {
        f"{name}_quartiles": F.when(
            F.count(name).over(user_window) >= MIN_DAYS,
            F.percentile(name, [0.25, 0.5, 0.75]).over(user_window),
        )
        for name in _MIN_SCALE
    }
    return (
        signals.select(
            *USER_DAY_KEY,
            null_if_implausible("resting_hr").alias("heart"),
            F.log(null_if_implausible("steps")).alias("log_steps"),
            null_if_implausible("minutes_asleep").alias("sleep"),
        )
        .withColumn(
            "break_days", F.datediff("date", F.lag("date").over(user_days())) - 1
        )
        .withColumn(
            "spell", F.count_if(F.col("break_days") > MAX_GAP_DAYS).over(user_days())
        )
        .withColumns(quartiles)
        .withColumn("offsets", F.array(*map(offset_from_median, _MIN_SCALE)))
        .withColumn("scores", F.array(*map(robust_z_score, _MIN_SCALE)))
        .groupBy("user_id", "spell")
        .agg(collect_sorted_by_date("scores", "offsets").alias("days"))
    )


def fit_illness_model(wear_periods: DataFrame) -> MarkovSwitchingModel:
    """Run Baum-Welch from ``INITIAL_MODEL`` until the log-likelihood converges."""
    series = wear_periods.select("days.date", "days.scores")
    chain = INITIAL_MODEL
    log_likelihood = -np.inf
    improvement = np.inf
    while improvement >= _CONVERGENCE_TOLERANCE_PER_DAY:
        counts = sum_statistics(
            series, partial(_sum_expected_counts, chain), chain.count_length
        )
        chain, new_log_likelihood = chain.refitted(counts)
        log_likelihood, improvement = (
            new_log_likelihood,
            new_log_likelihood - log_likelihood,
        )
    log.info("illness model: %s", chain)
    return chain


def detect_unwell_days(
    wear_periods: DataFrame, chain: MarkovSwitchingModel
) -> DataFrame:
    """Return the dates, observed or not, when a user was more likely ill or recovering than well."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in _bucket_by_length(batch)):
            (scores, lengths), (offsets, _) = _to_padded_array(
                block, "scores"
            ), _to_padded_array(block, "offsets")
            posteriors = chain.state_probabilities(scores)
            in_period = np.arange(scores.shape[1]) < lengths[:, None]
            period_idx, day_idx = np.nonzero(in_period & (posteriors[..., WELL] < 0.5))
            columns = {
                "user_id": block["user_id"].take(period_idx),
                "first_date": block["first_date"].take(period_idx),
                "step": day_idx.astype(np.int32),
                "ends_spell": day_idx == lengths[period_idx] - 1,
                "ill": posteriors[period_idx, day_idx, ILL],
                "recovering": posteriors[period_idx, day_idx, RECOVERING],
            }
            for name, values in zip(
                _MIN_SCALE, offsets[period_idx, day_idx].T, strict=True
            ):
                columns[name] = pa.array(values, mask=np.isnan(values))
            yield pa.record_batch(columns)

    schema = """
        user_id string, first_date date, step int, ends_spell boolean, ill double,
        recovering double, heart double, log_steps double, sleep double
    """
    first_date = F.col("days")[0]["date"].alias("first_date")
    return (
        wear_periods.select(
            "user_id", first_date, "days.date", "days.scores", "days.offsets"
        )
        .mapInArrow(decode, schema)
        .withColumn("date", F.date_add("first_date", "step"))
        .drop("first_date", "step")
    )


def find_episodes(unwell_days: DataFrame) -> DataFrame:
    """Group consecutive unwell days into episodes, keeping those with at least one ill day.

    ``recovered_on`` is the first well date, or null if the wear period ends first. ``confidence``
    is the mean probability of being ill over the ill days, and the last three columns compare those
    days with the user's medians.
    """
    is_ill = F.col("ill") > F.col("recovering")

    def when_ill(name: str) -> Column:
        return F.when(is_ill, F.col(name))

    return (
        unwell_days.withColumn(
            "run", F.date_sub("date", F.row_number().over(user_days()))
        )
        .groupBy("user_id", "run")
        .agg(
            F.min(when_ill("date")).alias("onset_date"),
            F.max(when_ill("date")).alias("last_ill_date"),
            F.when(~F.some("ends_spell"), F.date_add(F.max("date"), 1)).alias(
                "recovered_on"
            ),
            F.count_if(is_ill).cast("int").alias("ill_days"),
            F.count_if(~is_ill).cast("int").alias("recovering_days"),
            F.avg(when_ill("ill")).alias("confidence"),
            F.avg(when_ill("heart")).alias("heart_rate_rise"),
            F.exp(F.avg(when_ill("log_steps"))).alias("steps_ratio"),
            F.avg(when_ill("sleep")).alias("extra_sleep_minutes"),
        )
        .filter(F.col("ill_days") > 0)
        .drop("run")
    )


def _sum_expected_counts(
    chain: MarkovSwitchingModel, batch: pa.RecordBatch
) -> np.ndarray:
    return sum(
        chain.expected_counts(*_to_padded_array(block, "scores"))
        for block in _bucket_by_length(batch)
    )


def _bucket_by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield blocks of wear periods of similar length to minimise padding."""
    sorted_indices = batch["date"].value_lengths().to_numpy().argsort()
    for start in range(0, batch.num_rows, _PERIODS_PER_BLOCK):
        yield batch.take(sorted_indices[start : start + _PERIODS_PER_BLOCK])


def _to_padded_array(
    wear_periods: pa.RecordBatch, column: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return a column as a (period, calendar day, signal) array, along with each period's length.

    Missing values and padding are NaN.
    """
    sizes = wear_periods["date"].value_lengths().to_numpy()
    epoch_days = wear_periods["date"].flatten().cast(pa.int32()).to_numpy()
    values = wear_periods[column].flatten().flatten().to_numpy(zero_copy_only=False)
    period_idx = np.repeat(np.arange(len(sizes)), sizes)
    end_offsets = sizes.cumsum()
    day_idx = epoch_days - epoch_days[end_offsets - sizes][period_idx]
    padded = np.full((len(sizes), day_idx.max() + 1, len(_MIN_SCALE)), np.nan)
    padded[period_idx, day_idx] = values.reshape(len(epoch_days), -1)
    return padded, day_idx[end_offsets - 1] + 1


@query
def illness_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a hidden Markov model (well, ill, recovering) and return each user's illness episodes."""
    signals = build_daily_signals(
        read_feeds(spark, data_dir, DAILY_FEEDS), positive=True
    )
    wear_periods = materialize(build_wear_periods(signals))
    return find_episodes(
        detect_unwell_days(wear_periods, fit_illness_model(wear_periods))
    )
