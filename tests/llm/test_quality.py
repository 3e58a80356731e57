"""Tests for the byte-level quality model: gradients, position invariance and held-out accuracy."""

from __future__ import annotations

import random
import zlib
from dataclasses import astuple

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from vitalframe.llm.byte_network import ByteNetwork
from vitalframe.llm.quality import fit_quality_model, score_quality
from vitalframe.llm.queries import quality_scores

LABELS = "doc_id long, quality int"


@pytest.fixture
def random_network() -> ByteNetwork:
    rng = np.random.default_rng(0)
    initial_weights = astuple(ByteNetwork.fit([], [], steps=0))
    return ByteNetwork(
        *(rng.normal(0, 0.1, weights.shape) for weights in initial_weights)
    )


def test_gradients_match_finite_differences(random_network):
    rng = random.Random(1)
    texts = [generate_text(rng, n_words).encode() for n_words in (0, 20, 300)]
    labels = np.array([0, 1, 0])
    weights = astuple(random_network)

    def loss(layer: int, delta: np.ndarray) -> float:
        perturbed = [w + delta if i == layer else w for i, w in enumerate(weights)]
        probs = ByteNetwork(*perturbed).probabilities(texts)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for layer, gradient in enumerate(astuple(random_network.gradients(texts, labels))):
        delta = np.random.default_rng(layer).normal(0, 1e-7, gradient.shape)
        finite_diff = (loss(layer, delta) - loss(layer, -delta)) / 2
        assert finite_diff == pytest.approx((gradient * delta).sum(), rel=1e-3, abs=0)


def test_detects_pattern_at_any_position():
    rng = random.Random(2)
    clean = [generate_text(rng, rng.randint(20, 300)).encode() for _ in range(200)]
    corrupted = [text[:60] + b"#@#@#" + text[60:] for text in clean[100:]]
    network = ByteNetwork.fit(clean[:100] + corrupted, [1] * 100 + [0] * 100, steps=200)
    text = generate_text(rng, 20_000).encode()
    offsets = [0, *range(236, 260), len(text) // 2, len(text)]
    scores = network.probabilities(
        [text, *(text[:i] + b"#@#@#" + text[i:] for i in offsets)]
    )
    assert scores[0] > 0.5 > scores[1:].max()


def test_detects_repetition_of_unseen_words_with_few_labels(medium_dir):
    docs = stored_rows(medium_dir)
    labels = stored_rows(medium_dir, "labels")
    texts = [(docs[doc_id]["text"] or "").encode() for doc_id in labels]
    targets = [row["quality"] for row in labels.values()]
    unlabelled_words = " ".join(
        row["text"] or "" for n, row in docs.items() if n not in labels
    ).split()
    repetitive_texts = [
        f"{word} ".encode() * 300
        for word in random.Random(4).sample(unlabelled_words, 200)
    ]

    def detection_rate(**options: int) -> float:
        return (
            ByteNetwork.fit(texts, targets, 800, **options).probabilities(
                repetitive_texts
            )
            < 0.3
        ).mean()

    assert detection_rate() > 0.9 > detection_rate(loops_per_bad_text=0)


def test_score_is_independent_of_other_rows(spark, random_network):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(3), 500_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "score"
    )
    expected = [
        (t, random_network.probabilities([(t or "").encode()]).item()) for t in texts
    ]
    assert_same_rows(
        score_quality(docs, random_network).select("text", "score"), expected
    )


def test_training_sample_is_bounded_and_contains_untruncated_labelled_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(
        ByteNetwork, "fit", lambda texts, labels, steps: list(zip(texts, labels))
    )
    rows = [(n, f"{n:010d}") for n in range(30)] * 2 + [
        (None, "no id"),
        (30, "x" * 500),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "quality", "draw")
    label_rows = [(n, n % 2) for n in [*range(20), 30]] + [
        (20, None),
        (21, 7),
        (None, 1),
    ]
    labels = spark.createDataFrame(label_rows * 2, LABELS)
    full_sample = fit_quality_model(docs, labels, sample_bytes=499)
    assert sorted(full_sample) == [(b"%010d" % n, n % 2) for n in range(20)]
    assert len(fit_quality_model(docs, labels, sample_documents=5)) == 5
    assert len(fit_quality_model(docs, labels, sample_bytes=75)) == 7


def test_scores_are_constant_without_labels(spark):
    model = fit_quality_model(documents(spark, []), spark.createDataFrame([], LABELS))
    scored = score_quality(documents(spark, enumerate(EDGE_CASE_TEXTS)), model)
    assert collect_tuples(scored.select("score").distinct()) == [(0.5,)]
    assert score_quality(documents(spark, []), model).isEmpty()


def test_per_class_recall_on_held_out_documents(spark, large_dir):
    labels = stored_rows(large_dir, "labels")
    actual = collect_tuples(quality_scores(spark, large_dir))
    assert len(actual) == len(stored_rows(large_dir))
    for doc_id, held_out, score, predicted in actual:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    eval_pairs = [
        (labels[row[0]]["quality"], row[3])
        for row in actual
        if row[1] and row[0] in labels
    ]
    for quality in (0, 1):
        assert (
            np.mean([pred == label for label, pred in eval_pairs if label == quality])
            > 0.9
        )
