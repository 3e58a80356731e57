"""Detect licence texts and notices in documents."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame

from vitalframe.llm.templates import TemplateAutomaton, normalize_text
from vitalframe.llm.texts import apply_arrow_kernel, text_or_empty, expand_struct

# Licence names that produce a label when mentioned, even without a template match.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
TEMPLATE_SCORE = 1.0
LONG_FILL_SCORE = 0.75
MENTION_SCORE = 0.5

_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_base": pa.int64(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "base_labels": pa.list_(pa.string()),
        "labels": pa.list_(pa.string()),
        "score": pa.float64(),
        "matches": pa.list_(
            pa.struct({"label": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    }
)


def load_common_templates() -> list[tuple[str, str]]:
    """Load ``(label, markup)`` pairs for the texts and standard notices of widely used licences."""
    text = (
        files(__package__).joinpath("license_templates.txt").read_text(encoding="utf-8")
    )
    _, *sections = re.split(r"^\[(.+)\]$", text, flags=re.MULTILINE)
    return list(zip(sections[::2], sections[1::2]))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Add columns describing the licences that each text mentions or contains.

    ``n_base`` counts the occurrences of ``phrases``, ``first_word`` and ``last_word`` are the
    positions of the first and last occurrence among the ``n_words`` words, and ``base_labels``
    lists their labels. ``matches`` lists the word spans that match a template, and ``labels``
    combines phrase and template labels. ``score`` is 1 for a template match, 0.5 for only a
    mention, and 0 otherwise. It is 0.75 if every match needs over 20 words for one ``.+`` or ``.*``
    wildcard, such as a long list of copyright holders, which could conceal added clauses.

    Texts are scanned in full. A null or empty text has no words, no labels and null positions. Only
    ``text`` is read, so duplicate rows get the same result and nulls in other columns have no effect.
    """
    active_templates = load_common_templates() if templates is None else templates
    automata = [
        (label, TemplateAutomaton(markup)) for label, markup in active_templates
    ]
    tokenized_phrases = [
        (label, normalize_text(phrase.encode()).split())
        for phrase, label in phrases.items()
    ]

    def scan_text(text: bytes) -> tuple:
        words = text.split()
        mentions = [
            (start, label)
            for label, phrase_words in tokenized_phrases
            if all(word in text for word in phrase_words)
            for start, word in enumerate(words)
            if word == phrase_words[0]
            and words[start : start + len(phrase_words)] == phrase_words
        ]
        match_scores: dict[tuple, float] = {}
        for label, automaton in automata:
            if automaton.could_match(text):
                spans = automaton.matches(words)
                match_scores |= {(label, *span): TEMPLATE_SCORE for span in spans}
                for span in automaton.long_matches(words, spans):
                    match_scores.setdefault((label, *span), LONG_FILL_SCORE)
        starts = [start for start, _ in mentions]
        base_labels = {label for _, label in mentions}
        return (
            len(words),
            len(mentions),
            min(starts, default=None),
            max(starts, default=None),
            sorted(base_labels),
            sorted(base_labels | {label for label, _, _ in match_scores}),
            max(match_scores.values(), default=MENTION_SCORE if mentions else 0.0),
            sorted(match_scores),
        )

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(normalize_text(text)) for text in texts.to_pylist()],
            _SCAN_RESULT_TYPE,
        )

    return expand_struct(
        docs,
        apply_arrow_kernel(
            lambda: scan_batch, _SCAN_RESULT_TYPE, text_or_empty().cast("binary")
        ),
    )
