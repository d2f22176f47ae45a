"""Suffix, longest-common-prefix (LCP) and longest-previous-factor (LPF) arrays for one bucket of suffixes.

Suffixes are the rows of a byte matrix, truncated to the maximum length of interest. The LPF array is derived
from previous and next smaller values, as in Crochemore and Ilie, "Computing longest previous factor in linear
time and applications" (2008).
"""

import numpy as np
import pyarrow.compute as pc

from tidemark.llm.buffers import to_binary_array


def longest_previous_factors(
    suffixes: np.ndarray, positions: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of the longest prefix that each suffix shares with one at a strictly smaller position.

    The best match is the nearest such suffix on either side in suffix array order. Factors shorter than
    ``min_length`` bytes are skipped and reported as 0.
    """
    order = build_suffix_array(suffixes)
    lcp = build_lcp_array(suffixes.take(order, axis=0))
    positions = positions[order]
    left_lcp = _lcp_with_previous_smaller(positions, lcp, min_length)
    right_lcp = _lcp_with_previous_smaller(positions[::-1], lcp[::-1], min_length)[::-1]
    factors = np.empty(len(order), np.int64)
    factors[order] = np.maximum(left_lcp, right_lcp)
    return factors


def build_suffix_array(suffixes: np.ndarray) -> np.ndarray:
    return pc.array_sort_indices(to_binary_array(suffixes)).to_numpy().view(np.int64)


def build_lcp_array(suffixes: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each pair of adjacent rows."""
    mismatches = np.ones((len(suffixes) - 1, suffixes.shape[1] + 1), bool)
    np.not_equal(suffixes[1:], suffixes[:-1], out=mismatches[:, :-1])
    return mismatches.argmax(axis=1)


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Find each suffix's previous smaller position by pointer jumping, and return the minimum LCP along the path."""
    previous = np.arange(len(positions)) - 1
    min_lcp = np.concatenate([[0], np.where(lcp >= min_length, lcp, 0)])
    active = np.flatnonzero(min_lcp)
    while len(active := active[positions[previous[active]] >= positions[active]]):
        skipped = previous[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        previous[active] = previous[skipped]
        active = active[min_lcp[active] > 0]
    return min_lcp
