"""Tests for the corpus pipeline, using documents with known duplicates and repeated passages."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_same_rows, collect_tuples
from vitalframe.llm.queries import WORD_TOKENIZER
from vitalframe.llm.tokenizing import resolve_tokenizer_path

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    original = generate_text(rng, 3_000)
    passage = generate_text(rng, 55, "bb")
    prefix = generate_text(rng, 90, "bb")
    clean_texts = {
        1: original,
        2: f"{generate_text(rng, 200, 'bb')} {passage}",
        3: generate_text(rng, 40, "cc"),
    }
    rows = [
        (1, clean_texts[1], "aa"),
        (2, clean_texts[2], "bb"),
        (3, clean_texts[3], "cc"),
        (4, "1 2 3", "aa"),
    ]
    rows += [(5, original.replace(" ", "\n")), (6, f"{original.upper()} ta"), (7, None)]
    rows += [(8, f"{prefix} {passage}"), (9, passage)]
    packed_df = corpus_pipeline.run(spark, write_documents(tmp_path, rows))

    token_bytes_by_doc = dict.fromkeys([*clean_texts, 8], b"")
    for doc_id, _, chunk_bytes in sorted(
        collect_tuples(packed_df.select("doc_id", "piece", "ids"))
    ):
        token_bytes_by_doc[doc_id] += chunk_bytes
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    for doc_id, text in (clean_texts | {8: prefix}).items():
        expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert np.frombuffer(token_bytes_by_doc[doc_id], "<u4").tolist() == expected


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_filter_stages_preserve_schema_and_values_of_edge_case_rows(spark, name):
    clean_row = (99, generate_text(random.Random(2), 100_000), "aa", "site")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "no id"),
        clean_row,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "kept", "n_words", "removed", "n_removed"
    )
    docs = docs.select(*(f"`{column}`" for column in reversed(docs.columns)))
    result_df = STAGES[name](spark, docs, "")
    assert result_df.dtypes == docs.dtypes
    result_rows = collect_tuples(result_df)
    assert set(result_rows) <= set(collect_tuples(docs)) and 99 in {
        row[-1] for row in result_rows
    }


def test_substring_dedup_recomputes_n_chars(spark):
    passage = generate_text(random.Random(3), 50)
    docs = documents(spark, [(1, passage), (2, f"{passage} übrig")])
    deduped_df = STAGES["substring_dedup"](spark, docs, "").select("text", "n_chars")
    assert_same_rows(deduped_df, [(passage, len(passage)), ("übrig", 5)])


def test_language_stage_keeps_texts_with_letters_when_unlabeled(spark):
    filtered_df = STAGES["language_id"](
        spark, documents(spark, [(1, "words"), (2, "42"), (3, None)]), ""
    )
    assert collect_tuples(filtered_df.select("doc_id")) == [(1,)]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).isEmpty()
