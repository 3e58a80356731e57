"""Tests for substring deduplication against a brute-force index of all word windows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_document_sql,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, session_settings, collect_tuples
from vitalframe.llm import staging, substrings
from vitalframe.llm.queries import repeated_passage_digests
from vitalframe.llm.substrings import remove_repeated_passages
from vitalframe.llm.suffix_trees import find_anchors


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options
) -> None:
    def sliding_windows(words: list[str]) -> list[str]:
        return [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids, expected = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: -r[0]
    ):
        min_doc_ids |= dict.fromkeys(sliding_windows(split_words(text)), doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        is_removed = np.zeros(len(words), bool)
        for i, passage in enumerate(
            sliding_windows(words) if doc_id is not None else []
        ):
            is_removed[i : i + window] |= min_doc_ids[passage] < doc_id
        expected.append(
            (
                doc_id,
                len(words),
                int(is_removed.sum()),
                [*np.array(words, object)[~is_removed]],
            )
        )

    deduplicated = remove_repeated_passages(documents(spark, rows), window, **options)
    actual = collect_tuples(
        deduplicated.select("doc_id", "n_words", "n_removed", "text")
    )
    assert_same_rows([(*row[:3], split_words(row[3])) for row in actual], expected)


def generate_overlapping_documents(
    rng: random.Random, count: int, window: int
) -> list[tuple]:
    """Generate documents by concatenating slices of a few source texts, two of them periodic."""
    sources = [generate_text(rng, 4 * window).split() for _ in range(4)]
    sources += [["la"] * 4 * window, ["la", "di"] * 2 * window]
    rows = []
    for doc_id in rng.sample(range(-count, count), count):
        words = []
        for source in rng.choices(sources, k=3):
            start = rng.randrange(2 * window)
            words += source[start : start + window + rng.randint(-2, window)]
        rows.append(
            (
                doc_id,
                "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words),
            )
        )
    return rows


@pytest.mark.parametrize(
    ("window", "group_suffixes"), [(50, 50_000), (50, 6), (7, 20), (1, 3)]
)
def test_overlapping_documents_match_brute_force(spark, window, group_suffixes):
    rows = generate_overlapping_documents(random.Random(window), 60, window) + list(
        enumerate(EDGE_CASE_TEXTS * 2, 1000)
    )
    assert_matches_brute_force(spark, rows, window, group_suffixes=group_suffixes)


def test_handles_null_ids_duplicate_ids_and_long_texts(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 150_000)
    rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (1, f"other {passage}"),
        (2, passage),
    ]
    rows += [
        (2, passage),
        (2, generate_text(rng, 60)),
        (3, long_text),
        (4, f"new {long_text[9_000:]} end"),
    ]
    rows += [(5, "z " * 60_000), (6, "y " + "z " * 70_000), (7, "x" * 3_000_000)]
    assert_matches_brute_force(spark, rows, 50)


def test_skewed_passage_is_split_into_bounded_groups(spark, monkeypatch):
    rng = random.Random(2)
    group_sizes = []
    original_repeats = substrings._repeats
    passage = generate_text(rng, 70)

    def spy_repeats(leaves, *args):
        group_sizes.extend(
            row["count"] for row in leaves.groupBy("prefix").count().collect()
        )
        return original_repeats(leaves, *args)

    monkeypatch.setattr(substrings, "_repeats", spy_repeats)
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", 0)
    rows = [
        (n, f"{generate_text(rng, 40)} {passage} {generate_text(rng, 40)}")
        for n in range(400)
    ]
    assert_matches_brute_force(spark, rows, 50, group_suffixes=30)
    assert max(group_sizes) <= 30


def test_removes_rare_passages_ending_with_prefix_of_common_line(spark):
    # Build a synthetic line from two low-ranking seeds. The second anchors the windows containing
    # the full line, so the first anchors only the rare passages, even though every document has a
    # window that starts with it.
    rng = random.Random(4)
    source = generate_text(rng, 20_000)
    _, anchors = find_anchors([source.encode()], 50)
    seed_positions = anchors["position"][
        np.argsort(anchors["seed"].view(np.uint64))[:2]
    ]
    second, first = (" ".join(source.split()[i : i + 16]) for i in seed_positions)
    texts = [f"{first} {second}\n{generate_text(rng, 30)}" for _ in range(800)]
    for line_prefix in (first, f"{first} {second.rsplit(' ', 1)[0]}") * 5:
        passage = f"{generate_text(rng, 50 - len(line_prefix.split()))} {line_prefix}"
        texts += [
            f"{generate_text(rng, 5)} {passage} {generate_text(rng, 40)}"
            for _ in range(2)
        ]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        assert_matches_brute_force(spark, list(enumerate(texts)), 50)


def test_anchors_are_sparse_and_cover_all_windows():
    _, anchors = find_anchors([generate_text(random.Random(3), 20_000).encode()], 50)
    assert len(anchors["seed"]) < 20_000 / 16
    assert (anchors["n_before"] + anchors["n_from"] - 49).sum() == 20_000 - 49


def test_preserves_remaining_text_and_other_columns(spark):
    rows = [(1, "a b c"), (2, " Start\ta b\nc  middle\n\na b c a b c"), (3, None)]
    docs = with_conflicting_columns(documents(spark, rows), "removed", "n_words")
    deduplicated = remove_repeated_passages(docs, window=3)
    assert deduplicated.columns == [*docs.columns, "n_removed"]
    passages = [{"start": 1, "end": 4}, {"start": 5, "end": 11}]
    expected = [("a b c", []), (" Start\tmiddle\n\n", passages), (None, [])]
    assert_same_rows(
        deduplicated.filter(F.col("spans") == "mine").select("text", "removed"),
        expected,
    )


def test_handles_empty_corpus(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_sample_document_digests_match_reference_sql(spark, medium_dir):
    digests = repeated_passage_digests(spark, medium_dir)
    assert_matches_document_sql(digests, "repeated_passage_digests", medium_dir)
