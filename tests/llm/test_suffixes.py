from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from barsmith.llm.suffixes import suffix_array


@given(st.integers(1, 5).flatmap(lambda k: st.lists(st.integers(1, k), max_size=60)))
def test_order_matches_sorted_suffixes(symbols):
    symbols = [*symbols, 0]
    assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_long_runs_and_periods():
    assert suffix_array([1] * 50_000 + [0]) == list(range(50_000, -1, -1))
    order = suffix_array([1, 2] * 20_000 + [0])
    assert order == [40_000, *range(39_998, -1, -2), *range(39_999, 0, -2)]
