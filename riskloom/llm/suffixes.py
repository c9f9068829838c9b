"""Array routines for substring deduplication: anchor selection and per-shard longest previous factors (LPF).

A window is a substring of the minimum length that counts as a duplicate. Its anchor (minimizer) is its substring with
the smallest hash, so identical windows have identical anchors at the same offset. A fragment is the text of
consecutive windows that share one anchor, and its lead is the byte offset of that anchor within the fragment.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.arrays import GOLDEN_GAMMA, sliding_uint64, mix64, find_true_runs

BLOCK_WINDOWS = 2**15


def anchor_length(window: int) -> int:
    """Return a power of two of at most half a window: long enough to be rare, short enough for many windows to share."""
    return 1 << (window // 2).bit_length() - 1


def extract_fragments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Split concatenated texts into fragments: (text index, start in the text, window count, lead, anchor hash)."""
    n_windows = len(data) - window + 1
    if n_windows <= 0:
        return (np.empty(0, np.int64),) * 5
    blocks = [
        _find_anchor_changes(data, block_start, window)
        for block_start in range(0, n_windows, BLOCK_WINDOWS)
    ]
    changes, positions, hashes = (np.concatenate(part) for part in zip(*blocks))
    is_new_anchor = np.diff(positions, prepend=-1) != 0
    changes = changes[is_new_anchor]
    positions = positions[is_new_anchor]
    hashes = hashes[is_new_anchor]

    starts = np.union1d(changes, offsets[offsets < n_windows])
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], n_windows), offsets[text_idx + 1] - window + 1
    )
    anchor_idx = np.searchsorted(changes, starts, "right") - 1
    fragments = (
        text_idx,
        starts - offsets[text_idx],
        ends - starts,
        positions[anchor_idx] - starts,
        hashes[anchor_idx].view(np.int64),
    )
    return tuple(column[ends > starts] for column in fragments)


def _find_anchor_changes(
    data: np.ndarray, block_start: int, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the windows in a block where the anchor changes, with each new anchor's position and hash."""
    block = data[block_start : block_start + BLOCK_WINDOWS + window - 1]
    hashes = mix64(sliding_uint64(block)[:-7])
    length = 8
    while length < anchor_length(window):
        left = hashes[:-length]
        hashes = (left ^ (left >> 29)) * GOLDEN_GAMMA + hashes[length:]
        length = 2 * length

    position_mask = np.uint64(2 ** len(block).bit_length() - 1)
    minima = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    n_covered, n_candidates = 1, window - length + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step
    changes = np.flatnonzero(np.concatenate(([True], minima[1:] != minima[:-1])))
    positions = (minima[changes] & position_mask).view(np.int64)
    return block_start + changes, block_start + positions, hashes[positions]


def sort_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray
) -> tuple:
    """Sort substrings by group and bytes, returning the sort order and the longest common prefix (LCP) array.

    Each LCP value compares an entry with its predecessor, and is -1 for the first entry in a group.
    """
    width = int(lengths.max()) + 1
    rows = sliding_window_view(
        np.concatenate((data, np.zeros(width, np.uint8))), width
    )[starts]
    rows *= np.arange(width) < lengths[:, None]
    group_bytes, length_bytes = (
        values.astype(">u4").view(np.uint8).reshape(-1, 4)
        for values in (groups, lengths)
    )
    order = np.argsort(
        np.hstack((group_bytes, rows, length_bytes)).view(f"S{width + 8}").ravel(),
        kind="stable",
    )

    rows, lengths, groups = rows[order], lengths[order], groups[order]
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return order, np.concatenate(([-1], np.where(groups[1:] == groups[:-1], lcp, -1)))


def find_previous_smaller(
    values: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each entry's previous smaller value (-1 if none) and the minimum ``lcp`` over that range."""
    nearest = np.arange(len(values)) - 1
    min_lcp = lcp.copy()
    active = np.arange(len(values))
    while active.size:
        active = active[
            (nearest[active] >= 0) & (values[nearest[active]] >= values[active])
        ]
        predecessors = nearest[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[predecessors])
        nearest[active] = nearest[predecessors]
    return nearest, min_lcp


def longest_previous_factors(suffix_array: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the length of each suffix's longest match with a suffix that starts earlier.

    That match is with the previous or the next smaller position in suffix order (Crochemore and Ilie, 2008).
    """
    _, prev_lcp = find_previous_smaller(suffix_array, lcp)
    _, next_lcp = find_previous_smaller(suffix_array[::-1], _reverse_lcp(lcp))
    return np.maximum(np.maximum(prev_lcp, next_lcp[::-1]), 0)


def find_unique_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    leads: np.ndarray,
    anchors: np.ndarray,
    window: int,
    keep_first: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs of non-duplicate window starts. Fragments must be distinct and in corpus order."""
    starts, ends = offsets[:-1], offsets[1:]
    is_unique = compute_coverage(starts, ends - window + 1, len(data)) > 0
    fragment_idx, match_lengths = _find_match_starts(
        data, starts + leads, leads, anchors
    )
    positions = starts[fragment_idx] + leads[fragment_idx] - match_lengths
    positions = np.unique(positions[ends[fragment_idx] - positions >= window])
    if positions.size:
        lengths = offsets[np.searchsorted(offsets, positions, "right")] - positions
        order, lcp = sort_strings(data, positions, lengths, np.zeros_like(positions))
        suffix_array = positions[order]
        lpf = longest_previous_factors(suffix_array, lcp)
        if not keep_first:
            lpf = np.maximum(lpf, longest_previous_factors(-suffix_array, lcp))
        is_unique &= (
            compute_coverage(
                suffix_array, suffix_array + np.maximum(lpf - window + 1, 0), len(data)
            )
            == 0
        )
    return find_true_runs(is_unique)


def _find_match_starts(
    data: np.ndarray,
    anchor_positions: np.ndarray,
    leads: np.ndarray,
    anchors: np.ndarray,
) -> tuple:
    """Pair each fragment index with the lengths of its matches with other fragments, extending left from the anchor.

    A longest match must start where one of these extensions ends, so no other suffixes need sorting.
    """
    order, lcp = sort_strings(
        data[::-1],
        len(data) - anchor_positions,
        leads,
        np.unique(anchors, return_inverse=True)[1],
    )
    fragment_indices, match_lengths = [], []
    for scan_order, scan_lcp in ((order, lcp), (order[::-1], _reverse_lcp(lcp))):
        prev_smaller, _ = find_previous_smaller(scan_lcp, scan_lcp)
        idx = np.arange(len(scan_order))
        while idx.size:
            scan_order = scan_order[scan_lcp[idx] >= 0]
            idx = idx[scan_lcp[idx] >= 0]
            fragment_indices.append(scan_order)
            match_lengths.append(scan_lcp[idx])
            idx = prev_smaller[idx]
    return np.concatenate(fragment_indices), np.concatenate(match_lengths)


def _reverse_lcp(lcp: np.ndarray) -> np.ndarray:
    """Return the LCP array for the same entries in reverse order."""
    return np.concatenate(([-1], lcp[:0:-1]))


def compute_coverage(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the ranges that cover each position below ``size``."""
    return np.cumsum(
        np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    )[:size]
