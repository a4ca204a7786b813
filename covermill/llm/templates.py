"""Compile templates with optional and replaceable regions into word-level automata.

Templates use the SPDX licence list markup:

    <<beginOptional>>This work is<<endOptional>> released under
    version <<var;name="version";match="2|2.0">> by <<var;name="holder";match=".{1,80}">>

All other text is mandatory. Matching ignores case, punctuation and whitespace.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import islice, product
from typing import NamedTuple

# Reject a sequence of alternations that expands to more combinations than this.
MAX_PATTERN_EXPANSIONS = 4096

# Words are runs of digits, letters and non-ASCII characters. All other bytes become spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0x20 for byte in range(256)
).lower()
_TAG_PATTERN = re.compile(r"<<(beginOptional|endOptional|var)(.*?)>>", re.DOTALL)
_ATTRIBUTE_PATTERN = re.compile(r';\s*(\w+)="(.*?)"(?=\s*(?:;|$))', re.DOTALL)
_WILDCARD_PATTERN = re.compile(r"\.(?:([*+])|\{(\d+),(\d+)\})")
_PATTERN_ITEM = re.compile(
    rf"""(?P<wildcard>{_WILDCARD_PATTERN.pattern})\?? | (?P<space>\\s[*+]?|\\\W|\.)
         | \[(?P<listed>-?[^]\\^-]+-?)] | \(\?: | .""",
    re.DOTALL | re.VERBOSE,
)
_START_STATE = 0


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words, lowercasing ASCII letters."""
    return text.translate(_NORMALIZATION_TABLE).split()


class Match(NamedTuple):
    """A template match: first and last word indices, literal word count and captured regions."""

    first: int
    last: int
    fixed_words: int
    fields: dict[str, str]


class _PartialMatch(NamedTuple):
    """A match in progress, ranked within a state by earliest start, then most literal words."""

    first: int
    minus_fixed_words: int
    regions: tuple[tuple[str, int, int], ...]


class TokenAutomaton:
    """A position automaton with one state per template word and no epsilon transitions.

    Optional regions may be nested and match either in full or not at all. A replaceable region's
    `match` supports literal text, alternatives such as "the|this|" or "licen[cs]e", groups, the "?"
    quantifier, and word wildcards: ".+", ".*", or ".{m,n}" for at most as many words as fit in n
    characters. Unsupported patterns, unbalanced tags and templates with no mandatory words raise
    a `ValueError`.
    """

    def __init__(self, markup: str) -> None:
        self._after: list[dict[bytes | None, list[int]]] = [defaultdict(list)]
        self._region: list[str | None] = [None]
        self._room: dict[int, float] = {}
        self.mandatory: set[bytes] = set()

        end_states, optional_stack = {_START_STATE}, []
        parts = iter(_TAG_PATTERN.split(markup))
        for literal in parts:
            words = split_words(literal.encode())
            end_states = self._chain(end_states, words, None)
            self.mandatory.update(() if optional_stack else words)
            tag = next(parts, None)
            attributes = dict(_ATTRIBUTE_PATTERN.findall(next(parts, "")))
            if tag == "var":
                name = attributes.get("name", "")
                pattern = attributes.get("match", ".+")
                end_states = self._replaceable(end_states, name, pattern)
            elif tag == "beginOptional":
                optional_stack.append(end_states)
            elif tag and not optional_stack:
                raise ValueError(
                    "The template ends an optional region that it never began"
                )
            elif tag:
                end_states = end_states | optional_stack.pop()
        if optional_stack:
            raise ValueError("The template leaves an optional region open")
        if not self.mandatory:
            raise ValueError("The template has no mandatory wording")
        self._accepting = end_states

    def matches(self, words: Sequence[bytes]) -> list[Match]:
        """Find matching word spans in a single pass without backtracking.

        Keeps the longest match per end position, then the longest per start position. Every
        occurrence of a literal phrase is therefore found, including overlapping ones.
        """
        longest_by_start = {
            candidate.first: (last, candidate)
            for last, candidate in self._accepted(words)
        }

        def get_span_text(start: int, end: int) -> str:
            return b" ".join(words[start : end + 1]).decode(errors="replace")

        return [
            Match(
                first,
                last,
                -neg_fixed_words,
                {name: get_span_text(*span) for name, *span in regions},
            )
            for last, (first, neg_fixed_words, regions) in map(
                longest_by_start.get, sorted(longest_by_start)
            )
        ]

    def _accepted(self, words: Sequence[bytes]) -> Iterator[tuple[int, _PartialMatch]]:
        start_transitions = self._after[_START_STATE]
        active = {}
        wildcard_queues = defaultdict(deque)
        starts_with_wildcard = None in start_transitions
        for position, word in enumerate(words):
            if starts_with_wildcard or word in start_transitions:
                active[_START_STATE] = _PartialMatch(position, 0, ())
            if active:
                active = self._step(active, position, word)
                self._cross_gaps(wildcard_queues, active, position)
                if accepting_states := self._accepting & active.keys():
                    yield position, min(map(active.get, accepting_states))

    def _step(
        self, active: dict[int, _PartialMatch], position: int, word: bytes
    ) -> dict[int, _PartialMatch]:
        next_active: dict[int, _PartialMatch] = {}
        for state, (first, neg_fixed_words, regions) in active.items():
            literal_targets = self._after[state].get(word, ())
            for target in (*literal_targets, *self._after[state].get(None, ())):
                name, spans = self._region[target], regions
                if name and name == self._region[state]:
                    spans = (*regions[:-1], (name, regions[-1][1], position))
                elif name:
                    spans = (*regions, (name, position, position))
                candidate = _PartialMatch(
                    first, neg_fixed_words - (target in literal_targets), spans
                )
                next_active[target] = min(candidate, next_active.get(target, candidate))
        return next_active

    def _cross_gaps(
        self,
        wildcard_queues: dict[int, deque],
        active: dict[int, _PartialMatch],
        position: int,
    ) -> None:
        """Assign each wildcard state the best partial match still within its word limit.

        Uses a sliding-window minimum, so the cost is independent of the wildcard's width.
        """
        for state in active.keys() & self._room.keys():
            queue = wildcard_queues[state]
            while queue and queue[-1][1] >= active[state]:
                queue.pop()
            if not queue or queue[-1][0] < math.inf:
                queue.append((position + self._room[state], active[state]))
        for state, queue in list(wildcard_queues.items()):
            if queue[0][0] == position:
                queue.popleft()
            if not queue:
                del wildcard_queues[state]
                continue
            first, neg_fixed_words, regions = queue[0][1]
            if self._region[state]:
                regions = (*regions[:-1], (*regions[-1][:2], position))
            active[state] = _PartialMatch(first, neg_fixed_words, regions)

    def _chain(
        self, end_states: set[int], words: Sequence[bytes | None], region: str | None
    ) -> set[int]:
        """Append one state per word (None matches any word) and return the new end states."""
        for word in words:
            state = len(self._after)
            for end_state in end_states:
                self._after[end_state][word].append(state)
            self._after.append(defaultdict(list))
            self._region.append(region)
            end_states = {state}
        return end_states

    def _replaceable(self, end_states: set[int], name: str, pattern: str) -> set[int]:
        exit_states = set()
        for expansion in _expand_pattern(pattern):
            branch_ends = end_states
            parts = iter(_WILDCARD_PATTERN.split(expansion))
            for literal in parts:
                branch_ends = self._chain(
                    branch_ends, split_words(literal.encode()), name
                )
                if wildcard := list(islice(parts, _WILDCARD_PATTERN.groups)):
                    branch_ends = self._gap(branch_ends, name, *wildcard)
            exit_states |= branch_ends
        return exit_states

    def _gap(
        self,
        end_states: set[int],
        name: str,
        quantifier: str,
        min_chars: str,
        max_chars: str,
    ) -> set[int]:
        """Append a single state for a wildcard of any width and return the new end states."""
        max_words = math.inf if quantifier else (int(max_chars) + 1) // 2
        wildcard_states = self._chain(end_states, [None], name) if max_words else set()
        self._room |= dict.fromkeys(wildcard_states, max_words)
        return (
            wildcard_states | end_states
            if quantifier == "*" or min_chars == "0"
            else wildcard_states
        )


def _expand_pattern(pattern: str) -> list[str]:
    """Expand a pattern into all of its alternatives, leaving wildcards unexpanded."""

    def expand_sequence(items: list[list[str]]) -> list[str]:
        if math.prod(map(len, items)) > MAX_PATTERN_EXPANSIONS:
            raise ValueError(
                f"{pattern!r} has too many spellings; cut it into several regions"
            )
        return list(map("".join, product(*items)))

    group_stack, alternatives, items = [], [], []
    for match in _PATTERN_ITEM.finditer(pattern):
        item = match[0]
        if match["wildcard"]:
            items.append([match["wildcard"]])
        elif match["space"]:
            items.append([" ", ""] if item == r"\s*" else [" "])
        elif match["listed"]:
            items.append(list(match["listed"].replace(".", " ")))
        elif item in ("(", "(?:"):
            group_stack.append((alternatives, items))
            alternatives, items = [], []
        elif item == "|":
            alternatives, items = alternatives + expand_sequence(items), []
        elif item == ")" and group_stack:
            group = alternatives + expand_sequence(items)
            alternatives, items = group_stack.pop()
            items.append(group)
        elif item == "?" and items:
            items[-1].append("")
        elif item in "()[]{}*+?\\":
            raise ValueError(
                f"{pattern!r} is more than wordings, choices and wildcards"
            )
        else:
            items.append([item])
    if group_stack:
        raise ValueError(f"{pattern!r} leaves a group open")
    return sorted({*alternatives, *expand_sequence(items)})
