"""Tests for word and line quality rules, using a Python reference and hand-written host cases."""

from __future__ import annotations

import random
from collections import Counter

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan, collect_tuples
from vitalframe.llm.line_rules import QualityThresholds, apply_quality_rules
from vitalframe.llm.queries import quality_rule_verdicts

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_text_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_reference_on_edge_case_random_and_long_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "é#\t", " \n", "\r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n % 60)) for n in range(300)),
    ]
    texts += ["a a a a a", "a a a a a a", "w " * 100_000, generate_text(rng, 200_000)]
    result_df = apply_quality_rules(documents(spark, enumerate(texts)))
    expected = [
        (doc_id, *reference_text_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(result_df.select("doc_id", *BASE_COLUMNS), expected)


def test_boilerplate_frequency_counts_distinct_documents_per_host(spark):
    rng = random.Random(2)
    bodies = [generate_text(rng, 20) for _ in range(12)]
    footer = "Page 1 of this site was made with much care by all of us"
    cases = [
        (1, "shop", f"{bodies[0]}\n\n{footer}", f"{bodies[0]}\n", True),
        (2, "shop", f"{footer.upper()}\n{bodies[1]}\n{footer}", bodies[1], True),
        (None, "shop", f" {footer.replace('1', '27')}\r\nhello", "hello", False),
        (3, "shop", None, None, False),
        *[(4, "blog", f"{bodies[2]}\n{footer}", f"{bodies[2]}\n{footer}", True)] * 3,
        (5, "blog", footer, footer, True),
        *[
            (6 + n, None, f"Menu\n{bodies[3 + n]}", bodies[3 + n], True)
            for n in (0, 1, 2, 2)
        ],
    ]
    rows = [(doc_id, text, None, host) for doc_id, host, text, _, _ in cases]
    docs = with_conflicting_columns(
        documents(spark, rows), "KEPT", "lines", "host", "n_words"
    )
    result_df = apply_quality_rules(
        docs, limits=QualityThresholds(max_line_documents=2)
    )
    assert_same_rows(
        result_df.select("doc_id", "source", "text", "clean_text", "kept"), cases
    )
    assert collect_tuples(
        result_df.select("lines", "host", "`odd.name`").distinct()
    ) == [("mine",) * 3]

    lenient_df = apply_quality_rules(
        docs, limits=QualityThresholds(max_line_documents=2, max_line_share=0.75)
    )
    assert collect_tuples(
        lenient_df.filter("n_removed_lines > 0").select("source").distinct()
    ) == [(None,)]


def test_removes_low_frequency_boilerplate_from_large_host(spark):
    # Synthetic pages from a single host. Every line appears in fewer than 1% of them.
    rng = random.Random(4)
    bodies = [generate_text(rng, 20) for _ in range(2_000)]
    cases = [(f"{text}\nShop menu", text, 1) for text in bodies[:11]]
    unchanged = [
        *(f"{text}\nBlog menu" for text in bodies[11:21]),
        *bodies[21:],
        *[bodies[-1]] * 11,
    ]
    cases += [(text, text, 0) for text in unchanged]
    result_df = apply_quality_rules(
        documents(spark, enumerate(text for text, _, _ in cases))
    )
    assert_same_rows(
        result_df.filter("kept").select("text", "clean_text", "n_removed_lines"), cases
    )


def test_rejects_long_document_that_is_mostly_boilerplate(spark):
    rng = random.Random(3)
    boilerplate = generate_text(rng, 70)
    rows = [
        (num_words, f"{generate_text(rng, num_words)}\n{boilerplate}")
        for num_words in (29, 30)
    ]
    result_df = apply_quality_rules(
        documents(spark, rows), limits=QualityThresholds(max_line_documents=1)
    )
    assert_same_rows(
        result_df.select("n_kept_words", "kept"), [(29, False), (30, True)]
    )


def test_empty_corpus_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_sample_documents_match_reference_without_python_udfs(spark, medium_dir):
    result_df = quality_rule_verdicts(spark, medium_dir)
    assert "Python" not in get_physical_plan(result_df)
    expected = [
        (doc_id, *reference_text_counts(row["text"]))
        for doc_id, row in stored_rows(medium_dir).items()
    ]
    assert_same_rows(result_df.select("doc_id", *BASE_COLUMNS), expected)
    assert result_df.filter("kept AND base_failed").isEmpty()
