"""Depth-limited suffix arrays and their longest previous factor (LPF) arrays."""

from __future__ import annotations

import numpy as np

from instep.llm.arrays import sliding_uint64

_BYTE_LIMITS = np.array([1 << 8 * count for count in range(8)], np.uint64)


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes; return the order and LCPs.

    An LCP is the length of a suffix's longest common prefix with its predecessor. Each round sorts
    only the suffixes still tied, by tie group and as many further bytes as fit in 64 bits.
    """
    words64 = sliding_uint64(data, ">")
    order = np.arange(len(starts))
    lcp = np.zeros(len(order), np.int32)
    tied_idx = order.copy()
    group_ids = np.zeros(len(order), np.uint64)
    sorted_depth = 0
    while len(tied_idx) and sorted_depth < depth:
        step = min(depth - sorted_depth, (64 - int(group_ids[-1]).bit_length()) // 8)
        suffixes = order[tied_idx]
        keys = words64[starts[suffixes] + sorted_depth] >> np.uint64(64 - 8 * step)
        keys |= group_ids << np.uint64(8 * step)
        key_order = np.argsort(keys)
        order[tied_idx], keys = suffixes[key_order], keys[key_order]
        unmatched_bytes = np.searchsorted(_BYTE_LIMITS, keys[1:] ^ keys[:-1], "right")
        sorted_depth = sorted_depth + step
        same_group = group_ids[1:] == group_ids[:-1]
        lcp[tied_idx[1:][same_group]] = sorted_depth - unmatched_bytes[same_group]
        equals_prev = np.concatenate([[False], unmatched_bytes == 0, [False]])
        is_tied = equals_prev[:-1] | equals_prev[1:]
        tied_idx = tied_idx[is_tied]
        group_ids = np.cumsum(~equals_prev[:-1][is_tied], dtype=np.uint64)
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's longest match length at a smaller position; 0 if below ``min_length``.

    All arrays are in suffix order, where the best match is the nearest such suffix on either side.
    """
    has_match = lcp >= min_length
    rows = np.flatnonzero(has_match | np.roll(has_match, -1))
    left_lcp = _lcp_with_previous_smaller(positions[rows], lcp[rows], min_length)
    reversed_lcp = np.roll(lcp[rows], -1)[::-1]
    right_lcp = _lcp_with_previous_smaller(
        positions[rows][::-1], reversed_lcp, min_length
    )[::-1]
    factors = np.zeros_like(lcp)
    factors[rows] = np.maximum(left_lcp, right_lcp)
    return factors * (factors >= min_length)


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Find the LCP with the nearest preceding suffix at a smaller position, by binary lifting."""
    levels = [(positions, lcp)]
    while (levels[-1][1] >= min_length).any():
        stride = 1 << len(levels) - 1
        levels.append(
            tuple(np.minimum(minima, np.roll(minima, stride)) for minima in levels[-1])
        )
    cursor = np.arange(len(positions)) - 1
    for level, (min_position, min_lcp) in reversed(list(enumerate(levels))):
        skip = min_position.take(cursor, mode="clip") >= positions
        lcp = np.where(skip, np.minimum(lcp, min_lcp.take(cursor, mode="clip")), lcp)
        cursor -= skip * (1 << level)
    return lcp
