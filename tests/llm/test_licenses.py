"""Tests for license template and phrase matching. Holder names and altered clauses are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_same_rows, collect_tuples
from vitalframe.llm.licenses import BASE_PHRASES, scan_licenses
from vitalframe.llm.queries import license_report
from vitalframe.llm.templates import TemplateAutomaton

ISC_LICENSE_TEXT = """
 * Permission to use, copy, modify, and/or distribute this software for any purpose with or without
 * fee is hereby granted, provided that the above copyright notice and this permission notice appear
 * in all copies.
 *
 * THE SOFTWARE IS PROVIDED "AS IS" AND EXAMPLE WIDGETS LTD DISCLAIMS ALL WARRANTIES WITH REGARD TO
 * THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
 * THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
 * WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
 * NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
 * OF THIS SOFTWARE.
"""


def reference_phrase_matches(text: str | None) -> tuple:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_automaton_matches_equivalent_regex():
    markup = """
        s <<beginOptional>>a <<beginOptional>>b<<endOptional>><<endOptional>>
        <<var;name="x";match=".{1,2}">> a <<var;name="y";match="b b|a|">> e
    """
    automaton = TemplateAutomaton(markup)
    pattern = re.compile("s(ab?)?.{1,2}a(bb|a|)e")
    for infix in (
        letters for length in range(9) for letters in product("ab", repeat=length)
    ):
        text = f"xs{''.join(infix)}ex"
        expected = [match.span() for match in pattern.finditer(text)]
        assert automaton.matches([letter.encode() for letter in text]) == expected


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        "a <<var;name>>",
        'a <<var;match="b+">>',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton(markup)


def test_required_text_must_match_exactly(spark):
    cases = {
        ISC_LICENSE_TEXT: (["isc"], 1.0),
        ISC_LICENSE_TEXT.lower()
        .replace("and/or", "and")
        .replace("\n *", ""): (["isc"], 1.0),
        ISC_LICENSE_TEXT.replace("for any purpose", "for any peaceful purpose"): (
            [],
            0.0,
        ),
        ISC_LICENSE_TEXT.replace("or without", ""): ([], 0.0),
        ISC_LICENSE_TEXT.replace("THE AUTHOR", "word " * 20): (["isc"], 1.0),
        ISC_LICENSE_TEXT.replace("THE AUTHOR", "word " * 21): (["isc"], 0.75),
        ISC_LICENSE_TEXT.replace("THE AUTHOR", "word " * 21).replace(
            "or without", ""
        ): ([], 0.0),
        "We compared the MIT license with others.": (["mit"], 0.5),
        "Released under the MIT License.": (["mit"], 1.0),
        "Licensed under the Apache License, Version 2.0.": (["apache"], 1.0),
        "Licensed under CC BY-NC 4.0.": (["cc-by-nc", "creative-commons"], 1.0),
        "under the GNU Lesser General Public License": (["gpl", "lgpl"], 1.0),
        "Copyright 2024 Example. All rights reserved.": (["all-rights-reserved"], 1.0),
    }
    rows = [(None, text) for text in cases] * 2
    docs = with_conflicting_columns(documents(spark, rows), "labels", "score")
    expected = [(text, *outcome) for text, outcome in cases.items()] * 2
    assert_same_rows(scan_licenses(docs).select("text", "labels", "score"), expected)


def test_matches_copyright_holder_lists_of_any_length(spark):
    long_isc = ISC_LICENSE_TEXT.replace("THE AUTHOR", "holder " * 5_000)
    cc0 = f"""To the extent possible under law, {"holder " * 30} have waived all copyright and
        related or neighboring rights to"""
    isc_len, long_isc_len, cc0_len = (
        reference_phrase_matches(text)[0] for text in (ISC_LICENSE_TEXT, long_isc, cc0)
    )
    cases = [
        (cc0, "cc0", [(0, cc0_len)], 0.75),
        (
            long_isc * 2,
            "isc",
            [(0, long_isc_len), (long_isc_len, 2 * long_isc_len)],
            0.75,
        ),
        (
            long_isc + ISC_LICENSE_TEXT,
            "isc",
            [(0, long_isc_len), (long_isc_len, long_isc_len + isc_len)],
            1.0,
        ),
        (
            f"{ISC_LICENSE_TEXT} and {ISC_LICENSE_TEXT}",
            "isc",
            [(0, isc_len), (isc_len + 1, 2 * isc_len + 1)],
            1.0,
        ),
    ]
    result_df = scan_licenses(documents(spark, enumerate(text for text, *_ in cases)))
    expected = [
        (
            doc_id,
            [{"label": label, "start": start, "end": end} for start, end in spans],
            score,
        )
        for doc_id, (_, label, spans, score) in enumerate(cases)
    ]
    assert_same_rows(result_df.select("doc_id", "matches", "score"), expected)


def test_custom_templates_report_match_spans(spark):
    templates = [
        ("house", '<<beginOptional>>Notice:<<endOptional>> for <<var;match=".+">> only')
    ]
    docs = documents(spark, [(1, "Hi. Notice: for club members only!")])
    result_df = scan_licenses(docs, templates)
    assert collect_tuples(result_df.select("matches")) == [
        ([{"label": "house", "start": 1, "end": 6}],)
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_phrases_match_reference_on_edge_case_long_and_sample_texts(
    spark, medium_dir, tmp_path
):
    rng = random.Random(1)
    fragments = [
        "MIT",
        "mit",
        "license",
        "Apache",
        "general public",
        "é",
        "2",
        " ",
        " ",
        "_",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(500)),
    ]
    texts += [generate_text(rng, 400_000) + ISC_LICENSE_TEXT + "mit-license"]
    texts += [row["text"] for row in stored_rows(medium_dir).values()]
    actual = collect_tuples(
        license_report(spark, write_documents(tmp_path, enumerate(texts)))
    )
    expected = [
        (doc_id, *reference_phrase_matches(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(set(row[5].split(",")) <= {"", *row[6].split(",")} for row in actual)
    assert "isc,mit" in {row[6] for row in actual}
