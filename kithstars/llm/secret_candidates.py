"""Extraction of secret candidates: rule-based matches and strings for a model to score."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kithstars.llm.char_network import Example

CONTEXT_CHARACTERS = 32

_ASSIGNMENT_PATTERN = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""

# Maps each rule kind to (pattern, minimum value length). The only capture group is the value.
RULES = {
    "assign": (
        re.compile(
            _ASSIGNMENT_PATTERN + "([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
MODEL_KIND = "model"

# Match long tokens, and values that follow an assignment, a colon or an authorisation scheme.
_LONG_TOKEN_PATTERN = re.compile(
    r"(?<![\w+/-])((?=[\w+/.-]{16})[\w+/-]+(?:\.[\w+/-]+)*={0,2})", re.ASCII
)
_VALUE_PATTERN = re.compile(
    r"""(?:[:=] *["']?|Bearer |Basic )(?!//|Bearer )([\w+/.=!#$%&*?^~-]{6,})""",
    re.ASCII,
)
_PLAIN_WORDS_PATTERN = re.compile(
    r"(?:[A-Z]?[a-z]++|[A-Z]++)(?:[./-](?:[A-Z]?[a-z]++|[A-Z]++))*+"
)

# A much faster prefilter evaluated in Arrow. It matches every text with a rule match or candidate.
_PREFILTER_PATTERN = (
    r"[:=]|AKIA|Bearer |Basic |[0-9a-f]{24}"
    r"|[\w+/.-]{7}(?:[0-9_+/.-][\w+/.-]|[A-Za-z][A-Z])|(?:[0-9_+/.-]|[A-Za-z][A-Z])[\w+/.-]{7}"
    r"|[\w+/.-]{15}[0-9_+/.-]"
)


class Candidate(NamedTuple):
    """A potential secret's span and the start of its value, as code-point offsets."""

    kind: str
    start: int
    end: int
    value_start: int

    def example(self, text: str) -> Example:
        """Return the value with its surrounding context as ``(before, value, after)``."""
        before = text[max(0, self.value_start - CONTEXT_CHARACTERS) : self.value_start]
        after = text[self.end : self.end + CONTEXT_CHARACTERS]
        return before, text[self.value_start : self.end], after


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, Candidate, Example]]:
    """Yield ``(row_index, candidate, example)`` for a batch, ordered by row, start and kind."""
    for row_index in np.flatnonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)
    ):
        text = texts[row_index].as_py()
        for candidate in find_candidates_in_text(text):
            yield row_index, candidate, candidate.example(text)


def find_candidates_in_text(text: str) -> list[Candidate]:
    """Return each rule's leftmost non-overlapping matches, plus candidates not fully covered."""
    candidates = [
        Candidate(kind, *match.span(), match.start(1))
        for kind, (pattern, min_length) in RULES.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    is_covered = np.zeros(len(text), bool)
    for candidate in candidates:
        is_covered[candidate.start : candidate.end] = True
    token_matches = (
        m
        for m in _LONG_TOKEN_PATTERN.finditer(text)
        if not _PLAIN_WORDS_PATTERN.fullmatch(m[1])
    )
    for match in (*_VALUE_PATTERN.finditer(text), *token_matches):
        start, end = match.span(1)
        if not is_covered[start:end].all():
            candidates.append(Candidate(MODEL_KIND, start, end, start))
            is_covered[start:end] = True
    return sorted(candidates, key=lambda candidate: candidate.start)
