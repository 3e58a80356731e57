"""Compile licence templates in SPDX matching guidelines markup to word-level automata.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text and may be nested.
``<<var;name="holder";match=".+">>`` marks replaceable text. Its ``match`` is either a wildcard
counted in words (``.+``, ``.*`` or ``.{m,n}``) or a list of alternative phrases such as
``software|materials``. All other text is mandatory. Case, punctuation and line breaks are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

# ``.+`` and ``.*`` match any number of words. A replacement longer than this limit makes a "long
# match", which is reported separately because it could conceal added clauses.
REPLACEABLE_WORDS = 20

_TAG_PATTERN = re.compile(r"<<(beginOptional|endOptional|var;.*?)>>", re.DOTALL)
_MATCH_ATTRIBUTE_PATTERN = re.compile(r'match="(.*?)"', re.DOTALL)
_WILDCARD_PATTERN = re.compile(r"\.(?:([+*])|\{(\d+),(\d+)\})")
# Lowercases A-Z and maps every non-alphanumeric ASCII character to a space.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


def normalize_text(text: bytes) -> bytes:
    """Normalize text so ``split`` yields its words: runs of letters, digits and non-ASCII bytes."""
    return text.translate(_NORMALIZATION_TABLE)


@dataclass(frozen=True)
class _AutomatonFragment:
    """The first and last states of a template fragment, and whether it can match empty input."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    optional: bool = True


class TemplateAutomaton:
    """A position (Glushkov) automaton in which each state matches one template word or any word."""

    def __init__(self, markup: str) -> None:
        self._words: list[bytes | None] = []
        self._next: dict[int, set[int]] = defaultdict(set)
        self._loops: set[int] = set()
        mandatory: set[bytes] = set()
        stack = [_AutomatonFragment()]
        for index, token in enumerate(_TAG_PATTERN.split(markup)):
            if index % 2 == 0:
                words = normalize_text(token.encode()).split()
                mandatory.update(words if len(stack) == 1 else ())
                fragment = self._chain(words)
            elif token == "beginOptional":
                stack.append(fragment := _AutomatonFragment())
            elif token != "endOptional":
                fragment = self._replaceable(token)
            elif len(stack) > 1:
                inner = stack.pop()
                fragment = _AutomatonFragment(inner.first, inner.last)
            else:
                raise ValueError("endOptional without beginOptional")
            stack[-1] = self._join(stack[-1], fragment)
        if len(stack) > 1 or not mandatory:
            raise ValueError(
                "a template needs mandatory wording, and an end to each optional part"
            )
        self._whole = stack[0]
        self._mandatory = sorted(mandatory, key=lambda word: (-len(word), word))

    def could_match(self, normalized_text: bytes) -> bool:
        """Prefilter cheaply, returning False only if a mandatory word is missing."""
        return all(word in normalized_text for word in self._mandatory)

    def matches(self, words: Sequence[bytes]) -> list[tuple[int, int]]:
        """Return the ``(start, end)`` spans that match without a long replacement, merging overlaps."""
        spans: list[tuple[int, int]] = []
        for start, end in self._accepted(words):
            while spans and start < spans[-1][1]:
                start = min(start, spans.pop()[0])
            spans.append((start, end))
        return spans

    def long_matches(
        self, words: Sequence[bytes], matches: Sequence[tuple[int, int]]
    ) -> list[tuple[int, int]]:
        """Return the spans outside ``matches`` that match with a long replacement."""
        if not self._loops:
            return []
        boundaries = [
            0,
            *(boundary for span in matches for boundary in span),
            len(words),
        ]
        gaps = map(range, boundaries[::2], boundaries[1::2])
        return [span for gap in gaps for span in self._shortest(words, gap)]

    def _shortest(
        self, words: Sequence[bytes], positions: range
    ) -> Iterator[tuple[int, int]]:
        # Use the latest start and earliest end so a wildcard never spans two complete licences.
        next_states: dict[int, int] = {}
        for pos in positions:
            active_states, next_states = (
                next_states | dict.fromkeys(self._whole.first, pos),
                {},
            )
            matched = [
                state
                for state in active_states
                if self._words[state] in (words[pos], None)
            ]
            if accepting := self._whole.last.intersection(matched):
                yield max(active_states[state] for state in accepting), pos + 1
                continue
            for state in matched:
                for successor in self._next[state]:
                    next_states[successor] = max(
                        active_states[state], next_states.get(successor, 0)
                    )

    def _accepted(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        # Map each state that can consume the next word to the earliest start that reaches it.
        next_states: dict[int, int] = {}
        for pos, word in enumerate(words):
            active_states = dict.fromkeys(self._whole.first, pos) | next_states
            next_states = {}
            for state, start in active_states.items():
                if self._words[state] in (word, None) and state not in self._loops:
                    if state in self._whole.last:
                        yield start, pos + 1
                    for successor in self._next[state]:
                        next_states[successor] = min(
                            start, next_states.get(successor, start)
                        )

    def _replaceable(self, tag: str) -> _AutomatonFragment:
        if not (attribute := _MATCH_ATTRIBUTE_PATTERN.search(tag)):
            raise ValueError(f"<<{tag}>> has no match attribute")
        if wildcard := _WILDCARD_PATTERN.fullmatch(attribute[1]):
            quantifier, min_words, max_words = wildcard.groups()
            min_words, max_words = (
                (quantifier == "+", REPLACEABLE_WORDS + 1)
                if quantifier
                else (int(min_words), int(max_words))
            )
            states = range(len(self._words), len(self._words) + max_words)
            first = self._chain([None] * max_words).first
            if quantifier:
                self._next[states[-1]].add(states[-1])
                self._loops.add(states[-1])
            return _AutomatonFragment(
                first, frozenset(states[max(min_words - 1, 0) :]), not min_words
            )
        if re.search(r"[\\()\[\]{}*+?]", attribute[1]):
            raise ValueError(
                f"<<{tag}>> is neither a count of words nor a list of phrases"
            )
        choices = [
            self._chain(normalize_text(phrase.encode()).split())
            for phrase in attribute[1].split("|")
        ]
        return _AutomatonFragment(
            frozenset().union(*(choice.first for choice in choices)),
            frozenset().union(*(choice.last for choice in choices)),
            any(choice.optional for choice in choices),
        )

    def _chain(self, words: Sequence[bytes | None]) -> _AutomatonFragment:
        fragment = _AutomatonFragment()
        for word in words:
            state = frozenset([len(self._words)])
            self._words.append(word)
            fragment = self._join(fragment, _AutomatonFragment(state, state, False))
        return fragment

    def _join(
        self, left: _AutomatonFragment, right: _AutomatonFragment
    ) -> _AutomatonFragment:
        for state in left.last:
            self._next[state] |= right.first
        return _AutomatonFragment(
            left.first | right.first if left.optional else left.first,
            left.last | right.last if right.optional else right.last,
            left.optional and right.optional,
        )
