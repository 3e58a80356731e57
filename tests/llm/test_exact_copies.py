"""Tests for counting quotient filters, and for exact deduplication against a Python reference."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_document_sql,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from vitalframe.llm import staging
from vitalframe.llm.exact_copies import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from vitalframe.llm.queries import exact_copy_report
from vitalframe.llm.quotient_filter import QuotientFilter


@settings(deadline=None, derandomize=True, database=None)
@given(
    bits=st.sampled_from([2, 5, 17, 56]),
    parts=st.lists(
        st.dictionaries(st.integers(0, 2**56), st.integers(1, 300)), min_size=1
    ),
)
def test_quotient_filter_merge_is_lossless(bits, parts):
    streams = [
        [value % 2**bits for value in Counter(part).elements()] for part in parts
    ]
    serialized = [
        QuotientFilter.of(np.array(stream, np.int64), bits).to_bytes()
        for stream in streams
    ]
    merged = QuotientFilter.merge(
        [QuotientFilter.from_bytes(data) for data in serialized]
    )
    expected = sorted(sum(map(Counter, streams), Counter()).items())
    assert list(zip(*merged.items(), strict=True)) == expected


def test_quotient_filter_stores_remainders_and_counts_compactly():
    fingerprints = np.random.default_rng(0).integers(2**48, size=60_000)
    assert len(QuotientFilter.of(fingerprints, 48).to_bytes()) < 5 * len(fingerprints)
    assert len(QuotientFilter.of(np.full(1_000_000, 7), 48).to_bytes()) < 50


@pytest.mark.parametrize(("bits", "broadcast_rows"), [(48, 1000), (2, 0)])
def test_deduplication_handles_fingerprint_collisions(
    spark, monkeypatch, bits, broadcast_rows
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    long_text = generate_text(rng, 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("aA \n ", k=4)) for _ in range(500)),
    ]
    texts += [
        long_text,
        long_text.replace(" ", "\t "),
        f"{long_text}!",
        *["common"] * 400,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (-1, "twice"), (-1, "twice"), (-1, "same id")]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    expected.append((None, None, 1, True, sha256(b"common").hexdigest()))
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, "common")]), "kept", "digest", "keep_id"
    )
    assert_same_rows(find_exact_duplicate_groups(docs, bits), expected)

    expected_ids = {None, *map(min, ids_by_text.values())}
    deduped_df = drop_exact_duplicates(docs, bits)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df, {row for row in collect_tuples(docs) if row[0] in expected_ids}
    )


def test_empty_corpus_returns_no_rows(spark):
    assert find_exact_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_duplicate_report_matches_reference_sql(spark, large_dir):
    assert_matches_document_sql(
        exact_copy_report(spark, large_dir), "exact_copy_report", large_dir
    )
