"""Tests for SimHash fingerprints and connected components against a brute-force reference."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
    split_words,
    write_documents,
)
from tests.support import assert_same_rows, collect_tuples
from vitalframe.llm.hamming import find_spanning_edges
from vitalframe.llm.queries import simhash_components
from vitalframe.llm.simhash import (
    drop_near_duplicates,
    cluster_near_duplicates,
    simhash,
)
from vitalframe.llm.staging import workspace


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles], "<u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def reference_simhash_clusters(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    items = fingerprints.items()
    edges = (
        (a, b)
        for a, x in items
        for b, y in items
        if (x ^ y).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def test_fingerprints_match_reference_for_edge_cases_and_long_texts():
    for text in [
        *EDGE_CASE_TEXTS,
        "a b " * 70_000,
        generate_text(random.Random(1), 140_000),
    ]:
        assert simhash((text or "").encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(1, 512), (3, 512), (3, 4), (5, 40)]
)
def test_spanning_edges_preserve_connected_components(spark, max_distance, bucket_size):
    rng, values = random.Random(max_distance), set()
    for bits in [range(64)] * 12 + [range(9), range(26, 38), range(55, 64)]:
        centre = rng.getrandbits(64)
        for _ in range(40):
            values.add(
                centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 5)))
            )
    fingerprints = {value - (value >> 63 << 64): value for value in values}
    fingerprints_df = spark.createDataFrame(list(zip(fingerprints)), "fingerprint long")
    with workspace(spark) as stage:
        edges = collect_tuples(
            find_spanning_edges(fingerprints_df, max_distance, stage, bucket_size)
        )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_simhash_clusters(fingerprints, max_distance)


def test_clusters_and_deduplicates_edge_case_rows(spark):
    text = generate_text(random.Random(3), 3_000)
    rows = [
        (5, None),
        (4, ""),
        (6, " \n"),
        (9, text),
        (8, text.upper()),
        (7, f"{text} more"),
    ]
    rows += [(2, "on its own"), (2, "on its own"), (None, text)]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id", "node"
    )
    expected = [
        (4, 4),
        (5, 4),
        (6, 4),
        (7, 7),
        (8, 7),
        (9, 7),
        (2, 2),
        (2, 2),
        (None, None),
    ]
    assert_same_rows(cluster_near_duplicates(docs).drop("fingerprint"), expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated, [row for row in collect_tuples(docs) if row[0] in (2, 4, 7, None)]
    )


def test_handles_empty_corpus(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_components_match_reference_for_sample_documents_and_edited_copies(
    spark, medium_dir, tmp_path
):
    texts = {key: row["text"] for key, row in stored_rows(medium_dir).items()}
    texts |= {
        -1 - key: f"{text} two more" for key, text in texts.items() if key % 5 == 0
    }
    fingerprints = {key: reference_simhash(text) for key, text in texts.items()}
    expected = [
        (key, f"{fingerprints[key]:016x}", root)
        for key, root in reference_simhash_clusters(fingerprints).items()
    ]
    assert any(fingerprints[key] != fingerprints[root] for key, _, root in expected)
    assert_same_rows(
        simhash_components(spark, write_documents(tmp_path, texts.items())), expected
    )
