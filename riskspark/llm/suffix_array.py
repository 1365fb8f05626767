"""Find maximal repeats in byte strings using an enhanced suffix array.

Follows Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
Suffixes that share a prefix form a longest common prefix (LCP) interval. These intervals nest like suffix
tree nodes and can be traversed in one stack-based scan. An interval's prefix is always right-maximal; it is
a maximal repeat if it is also left-diverse, meaning its occurrences are not all preceded by the same byte.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskspark.llm.arrays import lengths_to_bounds, expand_ranges

BYTE_VALUES = 256


class Occurrences(NamedTuple):
    """Parallel arrays with one entry per repeat occurrence, ordered by repeat."""

    repeat: np.ndarray
    string: np.ndarray
    offset: np.ndarray
    length: np.ndarray


def find_repeats(
    strings: np.ndarray, lengths: np.ndarray, counts: np.ndarray, min_length: int
) -> Occurrences:
    """Find all occurrences of every maximal repeat of at least ``min_length`` bytes.

    ``strings`` holds one distinct, zero-padded string per row, and ``counts`` gives how often each occurs.
    A string that occurs more than once is itself a maximal repeat.
    """
    string_idx, offsets, lcp = _enhanced_suffix_array(strings, lengths, min_length)
    # Give the start of each string a unique sentinel outside the byte range.
    preceding = np.where(
        offsets > 0, strings[string_idx, offsets - 1], BYTE_VALUES + string_idx
    )
    change_counts = lengths_to_bounds(preceding[1:] != preceding[:-1])
    intervals = np.array(
        list(_left_diverse_intervals(lcp, change_counts)), np.int64
    ).reshape(-1, 3)

    max_lcp = np.maximum(lcp[:-1], lcp[1:])
    leaves = np.flatnonzero(
        (offsets == 0) & (counts[string_idx] > 1) & (lengths[string_idx] > max_lcp)
    )
    first_rank, last_rank, repeat_lengths = np.concatenate(
        [intervals, np.column_stack([leaves, leaves, lengths[string_idx[leaves]]])]
    ).T
    repeat_idx, ranks = expand_ranges(first_rank, last_rank - first_rank + 1)
    return Occurrences(
        repeat_idx, string_idx[ranks], offsets[ranks], repeat_lengths[repeat_idx]
    )


def _enhanced_suffix_array(
    strings: np.ndarray, lengths: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Sort the suffixes of at least ``min_length`` bytes and return their string indices, offsets and LCP array.

    LCP entry ``i`` is the common prefix length of suffixes ``i - 1`` and ``i``, or 0 if that is below
    ``min_length``. The array ends with a sentinel 0.
    """
    width = strings.shape[1]
    string_idx, offsets = expand_ranges(0, np.maximum(lengths - min_length + 1, 0))
    suffix_lengths = lengths[string_idx] - offsets
    keys = sliding_window_view(
        np.pad(strings, ((0, 0), (0, width + 2))), width + 2, axis=1
    )[string_idx, offsets]
    # End each sort key with the suffix length to distinguish padding from real zero bytes.
    keys[:, width], keys[:, width + 1] = np.divmod(suffix_lengths, BYTE_VALUES)
    order = np.argsort(keys.view(f"S{width + 2}").ravel())
    keys = keys.take(order, axis=0)
    suffix_lengths = suffix_lengths[order]

    mismatches = keys[1:] != keys[:-1]
    mismatches[:, width] = True
    lcp = np.minimum(
        mismatches.argmax(axis=1), np.minimum(suffix_lengths[1:], suffix_lengths[:-1])
    )
    return string_idx[order], offsets[order], np.pad(lcp * (lcp >= min_length), 1)


def _left_diverse_intervals(
    lcp: np.ndarray, change_counts: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield the first rank, last rank and prefix length of each interval whose preceding bytes are not all equal.

    ``change_counts`` is the cumulative number of changes in the preceding byte at each rank. Interval trees
    with no change contain no left-diverse interval and are skipped.
    """
    tree_bounds = np.flatnonzero(lcp == 0)
    is_diverse = change_counts[tree_bounds[1:] - 1] > change_counts[tree_bounds[:-1]]
    _, ranks = expand_ranges(
        tree_bounds[:-1][is_diverse] + 1, np.diff(tree_bounds)[is_diverse]
    )

    open_intervals = [(0, 0)]
    for rank, length in zip(ranks.tolist(), lcp[ranks].tolist()):
        first_rank = rank - 1
        while length < open_intervals[-1][1]:
            first_rank, closed_length = open_intervals.pop()
            if change_counts[rank - 1] > change_counts[first_rank]:
                yield first_rank, rank - 1, closed_length
        if length > open_intervals[-1][1]:
            open_intervals.append((first_rank, length))
