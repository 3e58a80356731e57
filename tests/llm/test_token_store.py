"""Tests for tokenization and seekable token files."""

from __future__ import annotations

import io
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark import TaskContext
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from vitalframe.llm import token_store
from vitalframe.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_file_digests
from vitalframe.llm.seekable import CorruptFileError, TokenFileReader, TokenFileWriter
from vitalframe.llm.token_store import read_token_store, write_token_store
from vitalframe.llm.tokenizing import tokenize_text, resolve_tokenizer_path

TOKENIZER = resolve_tokenizer_path(BYTE_TOKENIZER)


def reference_token_ids(path: str, texts: list[str | None]) -> list[bytes]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [t or "" for t in texts], False, False
    )
    return [np.array([*encoding.ids, 0], "<u4").tobytes() for encoding in encodings]


def expected_store_rows(rows: list[tuple]) -> list[tuple]:
    rows = sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    ids_per_doc = reference_token_ids(TOKENIZER, [text for _, text in rows])
    starts = np.cumsum([0, *(len(ids) // 4 for ids in ids_per_doc)]).tolist()
    return [
        (row[0], start, ids)
        for row, start, ids in zip(rows, starts, ids_per_doc, strict=False)
    ]


def make_token_file(
    lengths: list[int], frame_tokens: int
) -> tuple[bytes, list[np.ndarray]]:
    rng, sink = np.random.default_rng(0), io.BytesIO()
    writer = TokenFileWriter(sink, 2, frame_tokens)
    docs = [rng.integers(9, size=length) for length in lengths]
    for doc_id, ids in enumerate(docs):
        writer.add(doc_id, ids)
    writer.finish()
    return sink.getvalue(), docs


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_fragment_encoding_matches_full_text_encoding(spark, name):
    rng = random.Random(1)
    alphabet = [*"  \n\t.,'!<|>=_aAsé1中ΣİЖ", "'ll", " ", "　", "́", "\x1c", "the"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=n % 20)) for n in range(20_000)),
    ]
    path = resolve_tokenizer_path(name)
    actual = documents(spark, enumerate(texts)).select(
        "doc_id", tokenize_text(spark, path)
    )
    assert sorted(collect_tuples(actual)) == list(
        enumerate(reference_token_ids(path, texts))
    )


def test_prefix_space_tokenizer_encodes_full_texts(spark, tmp_path):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    path = str(tmp_path / "prefixed.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path)
    actual = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", tokenize_text(spark, path)
    )
    assert_same_rows(actual, enumerate(reference_token_ids(path, EDGE_CASE_TEXTS)))


def test_standard_zstd_reader_returns_concatenated_ids():
    data, docs = make_token_file([3, 250, 0, 47], frame_tokens=100)
    stream = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True)
    assert stream.read() == np.concatenate(docs).astype("<u2").tobytes()


def test_corruption_affects_only_documents_in_corrupt_frame():
    data, docs = make_token_file([100, 150, 50], frame_tokens=100)
    # Deliberately corrupt one byte in the first frame.
    reader = TokenFileReader(io.BytesIO(data[:30] + bytes([data[30] ^ 1]) + data[31:]))
    assert [reader.ids(index).tolist() for index in (2, 1)] == [
        docs[2].tolist(),
        docs[1].tolist(),
    ]
    with pytest.raises(CorruptFileError):
        reader.ids(0)


def test_corrupt_seek_table_raises():
    data, _ = make_token_file([10], frame_tokens=100)
    # Deliberately corrupt the file: first truncate it, then zero the checksum of its only frame.
    with pytest.raises(CorruptFileError, match="seek table"):
        TokenFileReader(io.BytesIO(data[:-1]))
    with pytest.raises(CorruptFileError, match="frame 0"):
        TokenFileReader(io.BytesIO(data[:-25] + bytes(4) + data[-21:])).ids(0)


def test_edge_case_rows_round_trip_in_order_and_support_lookup_by_id(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-(2**63), "least"),
        (2**63 - 1, "greatest"),
        (None, "no id"),
    ]
    rows += [
        (50, "twice"),
        (50, "twice"),
        (50, "same id"),
        (60, generate_text(rng, 400_000)),
    ]
    rows += [(doc_id, generate_text(rng, 30)) for doc_id in range(1000, 900_000, 9_000)]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "start")
    path = str(tmp_path / "a store")
    write_token_store(docs, path, TOKENIZER, frame_tokens=64, file_tokens=300)
    expected = expected_store_rows(rows)
    assert len(list(Path(path).glob("*.zst"))) > 8
    assert_same_rows(read_token_store(spark, path), expected)

    lookup_ids = [-(2**63), 3, 3, 50, 51, 10_000, 892_000, 2**63 - 1, None]
    lookup_df = documents(spark, [(doc_id, None) for doc_id in lookup_ids])
    assert_same_rows(
        read_token_store(spark, path, lookup_df),
        [r for r in expected if r[0] in lookup_ids],
    )


def test_ignores_file_from_failed_task_attempt(spark, tmp_path, monkeypatch):
    class FailOnceWriter(TokenFileWriter):
        def finish(self):
            super().finish()
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost by the test")

    monkeypatch.setattr(token_store, "TokenFileWriter", FailOnceWriter)
    rows = list(enumerate(EDGE_CASE_TEXTS))
    write_token_store(documents(spark, rows), str(tmp_path), TOKENIZER)
    assert len(list(tmp_path.glob("*.zst"))) == 2
    assert_same_rows(read_token_store(spark, str(tmp_path)), expected_store_rows(rows))


def test_handles_32_bit_token_ids_and_empty_corpus(spark, tmp_path):
    wide_path = str(tmp_path / "wide")
    empty_path = str(tmp_path / "empty")
    write_token_store(
        documents(spark, [(1, None)]), wide_path, TOKENIZER, end_id=70_000
    )
    assert collect_tuples(read_token_store(spark, wide_path)) == [
        (1, 0, (70_000).to_bytes(4, "little"))
    ]
    write_token_store(documents(spark, []), empty_path, TOKENIZER)
    assert read_token_store(spark, empty_path).isEmpty()
    assert read_token_store(spark, empty_path, documents(spark, [(1, None)])).isEmpty()


def test_sample_document_digests_match_reference(spark, medium_dir):
    store_rows = expected_store_rows(
        [(key, row["text"]) for key, row in stored_rows(medium_dir).items()]
    )
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for doc_id, start, ids in store_rows
    ]
    assert_same_rows(token_file_digests(spark, medium_dir), expected)
