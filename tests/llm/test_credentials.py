"""All passwords, tokens and keys in these tests are fake."""

import hashlib
import random
import re
from functools import cache
from math import inf

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from paytally.llm.guessing import SEGMENT_BITS, Guesser, run_costs
from tests.llm.corpus import column

ACCESS_KEY = "AKIA" + "MADEUP0123456789"
PASSWORD_GUESSER = Guesser(["horse", "staple"])


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("P@ssw0rd", [("word", "P@ssw0rd")]),
        ("Horse1987staple", [("word", "Horse"), ("date", "1987"), ("word", "staple")]),
        ("24.12.2019asdfghj", [("date", "24.12.2019"), ("keyboard_walk", "asdfghj")]),
        ("x7x7x7x7x7x7", [("brute_force", "x7"), ("repeat", "x7x7x7x7x7")]),
        ("", []),
    ],
)
def test_segments_value_into_expected_patterns(value, expected):
    assert [
        (s.pattern, value[s.start : s.end]) for s in PASSWORD_GUESSER.cheapest(value)
    ] == expected


@settings(deadline=None, max_examples=150, derandomize=True)
@given(
    st.lists(
        st.sampled_from(["pass", "w0rd", "qwe", "ws", "19", "12", "a", "A", "é"]),
        max_size=5,
    )
)
def test_segmentation_has_minimum_cost(parts):
    value = "".join(parts)

    def segment_costs(start, end):
        yield from (
            bits
            for _, match_end, bits in PASSWORD_GUESSER.matches(value, start)
            if match_end == end
        )
        for run, (initial_cost, _) in run_costs(value, start).items():
            extension_costs = (
                run_costs(value, pos).get(run, (inf, inf))[1]
                for pos in range(start + 1, end)
            )
            yield initial_cost + sum(extension_costs)

    @cache
    def min_cost(start):
        ends = range(start + 1, len(value) + 1)
        return min(
            (
                SEGMENT_BITS + min(segment_costs(start, end)) + min_cost(end)
                for end in ends
            ),
            default=0,
        )

    assert sum(
        segment.bits for segment in PASSWORD_GUESSER.cheapest(value)
    ) == pytest.approx(min_cost(0))
