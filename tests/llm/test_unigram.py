"""Tests for the double-array trie and for unigram encoding against the SentencePiece library."""

from __future__ import annotations

import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from vitalframe.llm.double_array import DoubleArrayTrie
from vitalframe.llm.queries import SENTENCEPIECE_MODEL, sentencepiece_round_trip
from vitalframe.llm.tokenizing import resolve_tokenizer_path
from vitalframe.llm.unigram import UnigramModel

short_byte_strings = st.lists(st.sampled_from([0, 1, 97, 255]), max_size=5).map(bytes)


@pytest.fixture(scope="module")
def model() -> UnigramModel:
    return UnigramModel.from_file(resolve_tokenizer_path(SENTENCEPIECE_MODEL))


def serialize_unigram_model(model: UnigramModel) -> bytes:
    """Serialize the vocabulary as a SentencePiece unigram model protobuf without normalisation."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = []
    for id_, text in enumerate(model.pieces):
        piece_type = (
            1
            if id_ in model.scores
            else 6 if id_ in model.byte_ids else 3 if id_ else 2
        )
        score_and_type = struct.pack(
            "<BfBB", 0x15, model.scores.get(id_, 0), 0x18, piece_type
        )
        pieces.append(encode_field(1, encode_field(1, text.encode()) + score_and_type))
    byte_fallback_spec = b"\x18\x01\x98\x02\x01"
    keep_whitespace_spec = b"\x20\x00"
    return b"".join(
        [
            *pieces,
            encode_field(2, byte_fallback_spec),
            encode_field(3, keep_whitespace_spec),
        ]
    )


@settings(deadline=None, derandomize=True, database=None)
@given(keys=st.sets(short_byte_strings.filter(len)), data=short_byte_strings)
def test_trie_prefix_search_matches_brute_force(keys, data):
    values = {key: index for index, key in enumerate(sorted(keys))}
    expected = [
        (1 + len(key), values[key]) for key in sorted(keys) if data.startswith(key)
    ]
    assert list(DoubleArrayTrie(values).prefixes(b"?" + data, 1)) == expected


def test_best_path_prefers_highest_total_score_over_longest_match():
    pieces = [f"<0x{byte:02X}>" for byte in range(256)] + ["▁ab", "c", "▁a", "bc"]
    model = UnigramModel(
        pieces, {256: -1.0, 257: -5.0, 258: -2.0, 259: -2.0}, range(256)
    )
    assert model.best_path(" abcé".encode()) == [258, 259, 0xC3, 0xA9]


def test_path_scores_match_sentencepiece(spark, model, medium_dir, tmp_path):
    (tmp_path / "unigram.model").write_bytes(serialize_unigram_model(model))
    processor = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    reloaded = UnigramModel.from_file(str(tmp_path / "unigram.model"))
    assert reloaded.scores == pytest.approx(model.scores)

    def path_score(ids: list[int]) -> float:
        return sum(model.scores.get(id_, -100) for id_ in ids)

    docs, n_identical = stored_rows(medium_dir), 0
    for doc_id, n_tokens, ids, round_trips in collect_tuples(
        sentencepiece_round_trip(spark, medium_dir)
    ):
        expected = processor.encode(docs.pop(doc_id)["text"])
        assert round_trips and n_tokens == len(ids)
        # SentencePiece sums in single precision, so it can pick the worse of two nearly tied paths.
        assert (
            path_score(expected) - 1e-6
            <= path_score(ids)
            <= path_score(expected) + 1e-4 * len(ids)
        )
        n_identical += ids == expected
    assert not docs and n_identical > 900


def test_edge_case_rows_round_trip(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab" * 100_000,
        generate_text(random.Random(1), 500_000, "cc"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "ids", "decoded"
    )
    assert_same_rows(docs.select(model.decode(model.encode(F.col("text")))), zip(texts))
    round_trip_df = model.with_round_trip(docs)
    assert round_trip_df.columns == docs.columns
    assert_same_rows(
        round_trip_df.select("text", "decoded"), zip(texts, texts, strict=True)
    )
    null_or_empty_df = (
        round_trip_df.filter("text IS NULL OR text = ''")
        .select("text", "ids")
        .distinct()
    )
    assert_same_rows(null_or_empty_df, [(None, None), ("", [])])
    assert model.with_round_trip(documents(spark, [])).isEmpty()


def test_decode_skips_special_and_invalid_ids(spark, model):
    word_id = model.pieces.index("▁the")
    lead_byte_id = model.byte_ids[0xC3]
    ids = F.lit([1, word_id, None, -5, 99_999, word_id, lead_byte_id, 2])
    assert collect_tuples(spark.range(1).select(model.decode(ids))) == [("the the�",)]
