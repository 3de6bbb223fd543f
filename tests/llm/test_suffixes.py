"""Test suffix array construction, search and longest common prefixes (LCP) against brute force."""

from bisect import bisect_left, bisect_right
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from podium.llm.arrays import lengths_to_offsets
from podium.llm.suffixes import (
    search_suffix_array,
    bounded_lcp,
    suffix_array,
    concat_with_terminators,
)

STRING = st.lists(st.sampled_from([0, 1, 255]), max_size=40)
STRINGS = st.lists(STRING, min_size=1, max_size=6)


def index(strings):
    text = concat_with_terminators(
        np.array(sum(strings, []), np.uint8),
        lengths_to_offsets(list(map(len, strings))),
    )
    order = suffix_array(text)
    return text, order, [text[start:].tolist() for start in order]


@settings(deadline=None)
@given(STRINGS, st.integers(1, 30))
def test_suffixes_are_sorted_and_lcp_from_bwt_matches_brute_force(strings, max_lcp):
    text, order, suffixes = index(strings * 2)
    assert sorted(order) == list(range(len(text))) and suffixes == sorted(suffixes)
    bwt = np.maximum(text - 2 * len(strings), -1)[order - 1]
    expected = [
        min(len(commonprefix(pair)), max_lcp) for pair in zip([[], *suffixes], suffixes)
    ]
    assert bounded_lcp(bwt, max_lcp).tolist() == expected


@settings(deadline=None)
@given(STRINGS, STRING)
def test_search_returns_bounds_and_match_length_for_each_pattern_suffix(
    strings, pattern
):
    text, order, suffixes = index(strings)
    pattern = [symbol + len(strings) for symbol in pattern + strings[0]]
    starts = np.arange(len(pattern))
    args = (text, order, np.array([*pattern, -1]), starts, len(pattern) - starts)
    (low, left_lcp, right_lcp), (high, _, _) = search_suffix_array(
        *args
    ), search_suffix_array(*args, after=True)
    for start in starts:
        query = pattern[start:]
        prefixes = [suffix[: len(query)] for suffix in suffixes]
        assert (low[start], high[start]) == (
            bisect_left(prefixes, query),
            bisect_right(prefixes, query),
        )
        assert max(left_lcp[start], right_lcp[start]) == max(
            len(commonprefix([query, s])) for s in prefixes
        )
