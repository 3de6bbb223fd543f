"""Suffix array construction and search within a single shard."""

from __future__ import annotations

import numpy as np

from podium.llm.arrays import run_start_mask, concat_ranges, runs


def concat_with_terminators(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate strings, ending string i with terminator i and shifting all other symbols above.

    Terminators are unique, so a match can never cross a string boundary.
    """
    num_strings = len(offsets) - 1
    return np.insert(
        symbols.astype(np.int64) + num_strings, offsets[1:], np.arange(num_strings)
    )


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text produced by `concat_with_terminators`.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied.
    """
    symbol_bits = max(int(text.max()).bit_length(), 8)
    keys = text.copy()
    prefix_length = 63 // symbol_bits
    for offset in range(1, prefix_length):
        keys <<= symbol_bits
        keys[:-offset] |= text[offset:]

    suffix_order = np.arange(len(text))
    slots = np.arange(len(text))
    rank = np.empty(len(text), np.int64)
    suffixes = slots
    while len(slots):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_group_start = run_start_mask(keys[key_order])
        group_ranks = np.maximum.accumulate(slots * is_group_start)
        suffix_order[slots], rank[suffixes] = suffixes, group_ranks
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = group_ranks[tied] * len(text) + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_order


def search_suffix_array(
    text: np.ndarray,
    suffix_order: np.ndarray,
    patterns: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    after: bool = False,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Binary-search a suffix array for many slices of ``patterns`` at once.

    Returns each slice's insertion point in ``suffix_order`` and the length of its longest common
    prefix (LCP) with the suffixes to its left and right. The insertion point precedes the suffixes
    that start with the slice, or follows them if ``after`` is set. A negative symbol matches
    nothing, and ``patterns`` must end with one as a sentinel.
    """
    low = np.zeros(len(starts), np.int64)
    high = np.full(len(starts), len(suffix_order))
    left_lcp = np.zeros_like(low)
    right_lcp = np.zeros_like(low)
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        text_pos = suffix_order[mid]
        pattern_pos = starts[active]
        max_lcp = lengths[active]
        # Skip the prefix that both bounds share with the slice: all suffixes between them have it.
        lcp = np.minimum(left_lcp[active], right_lcp[active])
        pending, stride = np.arange(len(active)), 1
        while len(pending):
            offsets = lcp[pending, None] + np.arange(stride)
            text_block = text.take(text_pos[pending, None] + offsets, mode="clip")
            pattern_block = patterns.take(
                pattern_pos[pending, None] + offsets, mode="clip"
            )
            matches = np.logical_and.accumulate(
                (text_block == pattern_block) & (offsets < max_lcp[pending, None]), 1
            )
            lcp[pending] += matches.sum(axis=1)
            pending = pending[matches[:, -1]]
            stride = min(2 * stride, 32)
        go_right = np.where(
            lcp == max_lcp, after, text[text_pos + lcp] < patterns[pattern_pos + lcp]
        )
        low[active[go_right]], left_lcp[active[go_right]] = (
            mid[go_right] + 1,
            lcp[go_right],
        )
        high[active[~go_right]], right_lcp[active[~go_right]] = (
            mid[~go_right],
            lcp[~go_right],
        )
    return low, left_lcp, right_lcp


def bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) array, with values capped at ``max_lcp``.

    Only the Burrows-Wheeler transform is needed: the byte preceding each sorted suffix, or -1 at
    the start of a string. The suffixes that start with a given string of length d form an interval,
    and a boundary first reached by such an interval has an LCP of d - 1. Intervals are extended
    backwards one byte at a time, breadth first, and pruned unless they reach a new boundary
    (Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on
    the Burrows-Wheeler transform").
    """
    size = len(bwt)
    byte_order = np.argsort(bwt, kind="stable").astype(np.int32)
    bucket_starts, bucket_sizes = runs(bwt[byte_order])
    num_strings = bucket_sizes[0]

    # For each row, compute the LF mapping and the previous and next rows with the same byte.
    lf_mapping, prev_row, next_row = (np.empty(size, np.int32) for _ in range(3))
    lf_mapping[byte_order], prev_row[byte_order] = np.arange(size), np.roll(
        byte_order, 1
    )
    next_row[byte_order] = np.roll(byte_order, -1)
    (
        prev_row[byte_order[bucket_starts]],
        next_row[byte_order[bucket_starts + bucket_sizes - 1]],
    ) = (-1, size)
    # The start of a string cannot be extended, so it never counts as a first or last occurrence.
    prev_row[byte_order[:num_strings]], next_row[byte_order[:num_strings]] = size, -1

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    starts = np.concatenate([np.arange(num_strings), bucket_starts[1:]]).astype(
        np.int32
    )
    ends = np.append(starts[1:], np.int32(size))
    lcp[0] = lcp[ends] = 0
    for length in range(1, max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # The new intervals are disjoint, so their starts and ends can be sorted independently.
        starts = np.sort(lf_mapping[rows[prev_row[rows] < starts.repeat(widths)]])
        ends = np.sort(lf_mapping[rows[next_row[rows] >= ends.repeat(widths)]]) + 1
        is_new = lcp[ends] == max_lcp
        starts, ends = starts[is_new], ends[is_new]
        lcp[ends] = length
    return lcp[:-1]
