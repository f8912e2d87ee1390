"""Estimate password strength as the guesses needed by an attacker who tries common patterns first.

The value is segmented into words, dates, repeats, keyboard walks and brute-force spans so as to
minimise the product of their guess counts (after Wheeler, 2016). Costs are in bits, so they are
additive, and dynamic programming finds the minimum-cost segmentation in time linear in the length
of the value.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from math import inf, log2
from typing import NamedTuple

# Well-known passwords and placeholders, roughly in the order in which they are tried.
COMMON_WORDS = """
    password admin secret test changeme example default root user guest token key pass login welcome
    none null true false required optional string value your my here new old the change me dummy
    sample placeholder redacted hidden empty todo api letmein iloveyou master hello love dragon
    monkey qwerty football baseball sunshine princess shadow summer winter spring autumn
""".split()

# US keyboard layout, unshifted and shifted. Each row starts half a key right of the one above.
_KEY_ROWS = ("1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}|", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column, shifted)
    for shifted, rows in enumerate((_KEY_ROWS, _SHIFTED_ROWS))
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_DIRECTIONS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Map common leetspeak substitutions back to letters.
_LEET_TRANSLATION = str.maketrans("4@31!05$7", "aaeiiosst")

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9][0-9]"
_DATE_ORDERS = ((_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR), (_YEAR, _MONTH, _DAY))
# Date formats, each paired with the size of its search space.
_DATE_PATTERNS = [
    (re.compile(_YEAR), 200),
    (
        re.compile("|".join(map("".join, _DATE_ORDERS)).replace(_YEAR, "[0-9][0-9]")),
        3 * 36_600,
    ),
    (re.compile("|".join("".join(order) for order in _DATE_ORDERS)), 3 * 73_200),
    (re.compile("|".join("[-/._]".join(order) for order in _DATE_ORDERS)), 12 * 73_200),
]

# Per-segment cost of choosing a pattern.
SEGMENT_BITS = 2.0
MAX_PERIOD = 16
# Cost of extending a repeat or a straight keyboard walk by one character.
_CONTINUATION_BITS = 0.125


class Segment(NamedTuple):
    """A span of a value, with its matched pattern and cost in bits."""

    pattern: str
    start: int
    end: int
    bits: float


class Guesser:
    """Guess estimator with a ranked dictionary of ``COMMON_WORDS`` followed by ``words``."""

    def __init__(self, words: Iterable[str] = ()) -> None:
        ranked = dict.fromkeys([*COMMON_WORDS, *words])
        # Store every prefix too, at infinite cost, so lookups can stop at the first unknown prefix.
        self._word_bits = {
            word[:end]: inf for word in ranked for end in range(1, len(word))
        }
        self._word_bits.update(
            {word: log2(rank) for rank, word in enumerate(ranked, 1)}
        )

    def cheapest(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of ``value``, or no segments if it is empty."""
        min_costs = [0.0] + [inf] * len(value)
        backpointers = [("", 0)] * (len(value) + 1)

        def update_best(pattern: str, start: int, end: int, cost: float) -> None:
            if cost < min_costs[end]:
                min_costs[end], backpointers[end] = cost, (pattern, start)

        # Minimum cumulative cost and start position for each pattern of unbounded length.
        active_runs: dict[tuple, tuple[float, int]] = {}
        for pos in range(len(value)):
            base_cost = min_costs[pos] + SEGMENT_BITS
            for pattern, end, bits in self.matches(value, pos):
                update_best(pattern, pos, end, base_cost + bits)
            prev_runs, active_runs = active_runs, {}
            for run, (start_bits, extend_bits) in run_costs(value, pos).items():
                cost, start = prev_runs.get(run, (inf, pos))
                cost, start = min(
                    (cost + extend_bits, start), (base_cost + start_bits, pos)
                )
                active_runs[run] = cost, start
                update_best(run[0], start, pos + 1, cost)

        segments, end = [], len(value)
        while end:
            pattern, start = backpointers[end]
            segments.append(
                Segment(pattern, start, end, min_costs[end] - min_costs[start])
            )
            end = start
        return segments[::-1]

    def matches(self, value: str, start: int) -> Iterator[tuple[str, int, float]]:
        """Yield ``(pattern, end, bits)`` for each word or date that begins at ``start``."""
        word, n_substitutions = "", 0
        for end in range(start + 1, len(value) + 1):
            character = value[end - 1].lower()
            letter = character.translate(_LEET_TRANSLATION)
            word = word + letter
            n_substitutions = n_substitutions + (letter != character)
            if word not in self._word_bits:
                break
            yield "word", end, self._word_bits[word] + n_substitutions + _case_bits(
                value[start:end]
            )
        if value[start].isdigit():
            for regex, n_dates in _DATE_PATTERNS:
                if match := regex.match(value, start):
                    yield "date", match.end(), log2(n_dates)


def run_costs(value: str, pos: int) -> dict[tuple[str, int], tuple[float, float]]:
    """Return the costs of starting and extending each run that can include ``value[pos]``.

    Runs are keyed by ``(pattern, period)``. A repeat copies the character one period earlier.
    """
    character = value[pos]
    runs = {("brute_force", 0): (log2(_alphabet_size(character)),) * 2}
    if character in _KEY_POSITIONS:
        direction = _key_direction(value, pos)
        prev_direction = _key_direction(value, pos - 1)
        extend_bits = inf
        if direction:
            extend_bits = (
                _CONTINUATION_BITS
                if direction == prev_direction
                else log2(len(_DIRECTIONS))
            )
            extend_bits += (
                _KEY_POSITIONS[character][2] != _KEY_POSITIONS[value[pos - 1]][2]
            )
        runs["keyboard_walk", 0] = log2(len(_KEY_POSITIONS)), extend_bits
    for period in range(1, min(pos, MAX_PERIOD) + 1):
        if value[pos - period] == character:
            runs["repeat", period] = log2(MAX_PERIOD), _CONTINUATION_BITS
    return runs


def _key_direction(value: str, pos: int) -> tuple[int, int] | None:
    """Return the direction from the previous key to this one, or None if they are not adjacent."""
    if (
        pos < 1
        or value[pos - 1] not in _KEY_POSITIONS
        or value[pos] not in _KEY_POSITIONS
    ):
        return None
    (row, column, _), (next_row, next_column, _) = (
        _KEY_POSITIONS[value[pos - 1]],
        _KEY_POSITIONS[value[pos]],
    )
    direction = next_row - row, next_column - column
    return direction if direction in _DIRECTIONS else None


def _alphabet_size(character: str) -> int:
    if not character.isascii():
        return 100
    return 10 if character.isdigit() else 26 if character.isalpha() else 33


def _case_bits(token: str) -> int:
    if token == token.lower():
        return 0
    return 1 if token in (token.upper(), token.capitalize()) else len(token)
