"""Word-level edit-distance alignment between a template and similar spans of a text."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Matching ignores case, punctuation and line breaks. A version number counts as one word.
WORD_PATTERN = re.compile(r"[^\W_]+(?:(?<=\d)\.\d+)*")


def normalise_word(word: str) -> str:
    return word.lower().replace("licenc", "licens")


def normalise_words(text: str) -> list[str]:
    return [normalise_word(word) for word in WORD_PATTERN.findall(text)]


@dataclass(frozen=True)
class Alignment:
    """A matched word span [`start`, `end`), with the words `missing` and `added` relative to the template."""

    start: int
    end: int
    edits: int
    missing: list[str]
    added: list[str]


def find_alignments(
    template: Sequence[str], words: Sequence[str], max_edits: float
) -> Iterator[Alignment]:
    """Find the spans of `words` within `max_edits` insertions, deletions and substitutions of the template.

    Yields one alignment per matching end position, in ascending order of edit distance.
    """
    word_array = np.array(words, object)
    positions = np.arange(len(words) + 1)
    cost = np.zeros((len(template) + 1, len(words) + 1), int)
    for row, word in enumerate(template, 1):
        cost[row, 0] = row
        cost[row, 1:] = np.minimum(
            cost[row - 1, :-1] + (word_array != word), cost[row - 1, 1:] + 1
        )
        cost[row] = np.minimum.accumulate(cost[row] - positions) + positions
    ends = np.flatnonzero(cost[-1] <= max_edits).tolist()
    return (
        _trace_back(template, words, cost, end)
        for end in sorted(ends, key=lambda end: cost[-1, end])
    )


def _trace_back(
    template: Sequence[str], words: Sequence[str], cost: np.ndarray, end: int
) -> Alignment:
    row = len(template)
    column = end
    missing = []
    added = []
    while row:
        is_mismatch = bool(column) and template[row - 1] != words[column - 1]
        if column and cost[row, column] == cost[row - 1, column - 1] + is_mismatch:
            row, column = row - 1, column - 1
            if is_mismatch:
                missing.append(template[row])
                added.append(words[column])
        elif cost[row, column] == cost[row - 1, column] + 1:
            row -= 1
            missing.append(template[row])
        else:
            column -= 1
            added.append(words[column])
    return Alignment(column, end, int(cost[-1, end]), missing[::-1], added[::-1])
