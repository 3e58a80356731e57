"""Tests for packing pattern planning and lossless sequence packing."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from vitalframe.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    assign_chunks_to_sequences,
)
from vitalframe.llm.patterns import (
    pack_best_fit_decreasing,
    fit_pattern_counts,
    plan_packing_patterns,
)
from vitalframe.llm.queries import WORD_TOKENIZER, packed_piece_digests
from vitalframe.llm.tokenizing import resolve_tokenizer_path

TOKENIZER = resolve_tokenizer_path(WORD_TOKENIZER)


def reference_packed_segments(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(TOKENIZER)
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk_tokens = token_ids[start : start + capacity]
            chunks.append(
                (doc_id, chunk_index, start, len(chunk_tokens), chunk_tokens.tobytes())
            )
    return chunks


def count_gapless_sequences(assignments: list[tuple], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(assignments):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    histogram=st.dictionaries(
        st.integers(1, 24), st.integers(1, 9) | st.integers(1, 10**10)
    )
)
def test_plan_has_exactly_one_slot_per_chunk(histogram):
    slot_counts = Counter()
    for pattern, count in plan_packing_patterns(histogram, 24).items():
        assert sum(pattern) <= 24 and count > 0
        for length in pattern:
            slot_counts[length] += count
    assert slot_counts == histogram


def test_fitted_pattern_counts_are_near_optimal():
    length_counts = np.append(0, np.random.default_rng(0).integers(1000, size=16))
    residual = length_counts.astype(float)
    for pattern, count in fit_pattern_counts(length_counts, 16).items():
        assert sum(pattern) == 16 and len(pattern) <= 3 and count > 0
        np.subtract.at(residual, list(pattern), count)
    full_patterns = [
        p for p in combinations_with_replacement(range(17), 3) if sum(p) == 16
    ]
    assert (
        max(
            sum(residual[length] * length / 16 for length in pattern)
            for pattern in full_patterns
        )
        < 10
    )


def test_plan_beats_best_fit_decreasing_when_greedy_is_suboptimal():
    histogram = {45: 1000, 35: 1000, 20: 1000, 40: 1000, 30: 2000}
    length_counts = np.bincount(list(histogram), list(histogram.values()), 101).astype(
        int
    )
    assert (
        plan_packing_patterns(histogram, 100).total()
        <= 2002
        < pack_best_fit_decreasing(length_counts, 100).total()
    )


def test_packing_preserves_all_chunks_of_edge_case_rows(spark):
    rng = random.Random(1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, generate_text(rng, 30_000)),
    ]
    rows += [(60 + n, "the " * (62 + n)) for n in range(3)] + [
        (70, "a repeated row")
    ] * 40
    rows += [(100 + n, generate_text(rng, rng.randrange(40))) for n in range(200)]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "piece", "length")
    chunks_df = with_conflicting_columns(
        split_into_chunks(docs, TOKENIZER, 64), "offset", "part"
    )
    packed_df = assign_chunks_to_sequences(chunks_df, 64)
    assert_same_rows(
        packed_df.select(chunks_df.columns[:5]), reference_packed_segments(rows, 64)
    )
    count_gapless_sequences(
        collect_tuples(packed_df.select("sequence_id", "offset", "length")), 64
    )

    sequences = {
        row[0]: row[1:] for row in collect_tuples(assemble_sequences(packed_df))
    }
    for sequence_id, offset, doc_id, chunk_bytes in collect_tuples(
        packed_df["sequence_id", "offset", "doc_id", "ids"]
    ):
        sequence_bytes, doc_ids, offsets = sequences[sequence_id]
        assert (
            sequence_bytes[4 * offset :].startswith(chunk_bytes)
            and doc_ids[offsets.index(offset)] == doc_id
        )


def test_accepts_empty_input_and_rejects_oversized_chunks(spark):
    assert assign_chunks_to_sequences(
        split_into_chunks(documents(spark, []), TOKENIZER)
    ).isEmpty()
    with pytest.raises(ValueError, match="length"):
        assign_chunks_to_sequences(
            split_into_chunks(documents(spark, [(1, "a b c")]), TOKENIZER), capacity=2
        )


def test_sample_documents_pack_into_near_minimal_sequence_count(spark, medium_dir):
    rows = [(doc_id, row["text"]) for doc_id, row in stored_rows(medium_dir).items()]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_packed_segments(rows, 2048)
    ]
    actual = collect_tuples(packed_piece_digests(spark, medium_dir))
    assert_same_rows([row[:5] for row in actual], expected)
    num_sequences = count_gapless_sequences(
        [(*row[5:], row[3]) for row in actual], 2048
    )
    assert num_sequences <= sum(row[3] for row in actual) // 2048 + 2
