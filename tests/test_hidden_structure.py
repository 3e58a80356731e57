"""Test illness and shared-scale detection on synthetic users with known ground truth."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    day,
    frame,
    collect_tuples,
    utc,
    write_tables,
)
from vitalframe.models.illness import INITIAL_MODEL, illness_episodes
from vitalframe.models.scale_sharers import (
    assign_weigh_ins_to_people,
    separate_scale_sharers,
)
from vitalframe.operators.daily import WEIGH_IN_ORDER
from vitalframe.schemas import WEIGHT
from vitalframe.sources.tables import read_table

START = day("2024-01-01")
STAMP = utc("2025-01-01")


def test_hmm_matches_brute_force_path_enumeration():
    model = replace(
        INITIAL_MODEL, persistence=np.array([0.5, 0.2, 0.0]), variance=np.full(3, 0.8)
    )
    observations = np.array(
        [[0, 0, 0], [3, -2, np.nan], [np.nan] * 3, [1, -1, 0], [2, -3, 1]]
    )
    # Each path includes the initial state, which precedes the first observation.
    paths = np.array(list(itertools.product(range(3), repeat=len(observations) + 1)))
    deviations = (
        observations - model.level - model.severity[paths[:, 1:], None] * model.effect
    )
    residuals = deviations.copy()
    residuals[:, 1:] -= model.persistence * np.nan_to_num(deviations[:, :-1])
    densities = np.exp(-(residuals**2) / 2 / model.variance) / np.sqrt(
        2 * np.pi * model.variance
    )
    joint_probs = (
        model.initial[paths[:, 0]]
        * model.transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        * np.nanprod(densities, axis=(1, 2))
    )
    marginals = np.einsum(
        "p,pts->ts", joint_probs / joint_probs.sum(), np.eye(3)[paths[:, 1:]]
    )

    padded = np.concatenate([observations, np.full((2, 3), np.nan)])[None]
    assert model.state_probabilities(padded)[0, : len(observations)] == pytest.approx(
        marginals
    )
    counts = model.expected_counts(padded, np.array([len(observations)]))
    assert counts[0] == pytest.approx(np.log(joint_probs.sum()))
    assert counts[2:11].sum() == pytest.approx(len(observations))
    refitted_model, _ = model.refitted(counts)
    assert (
        refitted_model.expected_counts(padded, np.array([len(observations)]))[0]
        > counts[0]
    )


def test_detects_injected_illnesses_with_few_false_positives(spark, tmp_path):
    rng = random.Random(5)
    onsets = {f"ill-{n}": rng.randrange(20, 90) for n in range(20)} | {"still ill": 114}
    tables = {"steps_daily": [], "heart_daily": [], "sleep_daily": []}
    for user in [*onsets, *(f"well-{n}" for n in range(20))]:
        baseline_hr = rng.uniform(50, 80)
        baseline_steps = rng.uniform(4_000, 12_000)
        for offset in range(120):
            is_ill = 0 <= offset - onsets.get(user, 999) < 8
            key = (user, START + timedelta(offset))
            steps = baseline_steps * rng.lognormvariate(0, 0.3) * (0.4 if is_ill else 1)
            resting_hr = (
                255 if rng.random() < 0.02 else rng.gauss(baseline_hr + 8 * is_ill, 2)
            )
            if rng.random() < 0.95:
                tables["steps_daily"].append((*key, round(steps), STAMP))
                tables["heart_daily"].append((*key, round(resting_hr), STAMP))
            if not user.endswith("0"):
                minutes_asleep = round(rng.gauss(420 + 40 * is_ill, 40))
                tables["sleep_daily"].append((*key, minutes_asleep, *[None] * 6, STAMP))

    episodes = illness_episodes(spark, write_tables(tmp_path, tables)).collect()
    false_positives = [episode for episode in episodes if episode.ill_days == 1]
    episodes = [episode for episode in episodes if episode.ill_days > 1]
    assert len(false_positives) <= 1
    assert Counter(episode.user_id for episode in episodes) == Counter(list(onsets))
    for episode in episodes:
        assert abs((episode.onset_date - START).days - onsets[episode.user_id]) <= 2
        assert (episode.recovered_on is None) == (episode.user_id == "still ill")
        assert episode.heart_rate_rise > 4 and episode.steps_ratio < 0.7
        assert episode.confidence > 0.7


def test_distinguishes_recovery_from_illness_and_reports_one_day_episodes(
    spark, tmp_path
):
    rng = random.Random(8)
    severities_by_user = {f"slow-{n}": [1.0] * 6 + [0.4] * 6 for n in range(25)} | {
        "brief": [1.0]
    }
    tables = {"steps_daily": [], "heart_daily": []}
    for user, severities in severities_by_user.items():
        for offset, severity in enumerate([0.0] * 60 + severities + [0.0] * 60):
            key = (user, START + timedelta(offset))
            steps = rng.lognormvariate(9 - severity, 0.2)
            tables["steps_daily"].append((*key, round(steps), STAMP))
            tables["heart_daily"].append(
                (*key, round(rng.gauss(60 + 10 * severity, 2)), STAMP)
            )

    episodes = illness_episodes(spark, write_tables(tmp_path, tables)).collect()
    assert Counter(episode.user_id for episode in episodes) == Counter(
        list(severities_by_user)
    )
    assert [e.ill_days for e in episodes if e.user_id == "brief"] == [1]
    phase_durations = [
        (e.ill_days, e.recovering_days) for e in episodes if e.user_id != "brief"
    ]
    assert np.mean(phase_durations, axis=0) == pytest.approx([6, 6], abs=0.7)


def test_episodes_do_not_overlap_on_edge_case_data(spark, awkward_dir):
    episodes = sorted(illness_episodes(spark, awkward_dir).collect())
    assert all(
        e.onset_date <= e.last_ill_date and 0 <= e.confidence <= 1.000001
        for e in episodes
    )
    for earlier, later in itertools.pairwise(episodes):
        assert (
            earlier.user_id != later.user_id or earlier.last_ill_date < later.onset_date
        )


def test_separates_people_with_overlapping_weight_ranges(spark):
    rng, rows, expected = random.Random(6), [], []

    def add_weigh_in(user, day_offset, kg, person, kind="reading", category=1):
        measured_at = utc("2024-01-01") + timedelta(days=day_offset, seconds=len(rows))
        expected.append((len(rows), person, kind))
        rows.append((user, measured_at, kg, len(rows), 0, category, STAMP))

    for n in range(300):
        add_weigh_in("couple", n, rng.gauss(95 - n / 15, 0.4), 1)
        if n % 2:
            add_weigh_in("couple", n, rng.gauss(83 - n / 15, 0.4), 2)
        if not 100 < n < 240:
            add_weigh_in("single", n, rng.gauss(90 - n / 25, 0.4), 1)
        for member in range(14):
            if n >= 10 * member:
                add_weigh_in("club", n, rng.gauss(45 + 9 * member, 0.4), member + 1)
    add_weigh_in("couple", 150, 73 * 2.20462, 2, "pounds")
    add_weigh_in("single", 50, 8.8, 1, "tenth")
    add_weigh_in("single", 60, 55.0, None, "stray")
    add_weigh_in("single", 70, 75.0, None, "goal", category=2)
    add_weigh_in("single", 80, None, None, "unusable")
    add_weigh_in("newcomer", 0, 60.0, 1)

    labelled_df = assign_weigh_ins_to_people(frame(spark, WEIGHT.stored, rows))
    assert_same_rows(labelled_df.select("grpid", "person", "kind"), expected)
    assert collect_tuples(
        labelled_df.filter("public_scale").select("user_id").distinct()
    ) == [("club",)]
    unit_errors_df = labelled_df.filter("kind IN ('pounds', 'tenth')").select(
        "kind", "person_kg"
    )
    assert_same_rows(unit_errors_df, [("pounds", 73.0), ("tenth", 88.0)])


def test_each_weigh_in_is_labelled_once_on_edge_case_data(spark, awkward_dir):
    columns = ["user_id", *WEIGH_IN_ORDER]
    source_df = read_table(spark, awkward_dir, WEIGHT.stored).select(columns)
    assert_same_rows(
        separate_scale_sharers(spark, awkward_dir).select(columns),
        collect_tuples(source_df),
    )
