"""Banded alignment by diagonal transitions (Ukkonen, "Algorithms for Approximate String Matching", 1985)."""

import numpy as np

_INITIAL_STRIDE = 32
_MAX_CELLS = 1 << 20


def is_within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_edits: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``.

    For each edit count, track the furthest row reached on each diagonal of the alignment matrix. The band contains
    only the diagonals reachable with that many edits and from which the remaining edits can reach the end. Memory is
    linear, and time is roughly the length plus the square of the number of edits.
    """
    if len(first) > len(second):
        first, second = second, first
    target_diagonal = len(second) - len(first)
    if target_diagonal > max_edits or not len(first):
        return target_diagonal <= max_edits

    # Diagonal d pairs first[i] with second[i + d]. Negative diagonals are stored from the end of the array.
    furthest_rows = np.full(2 * max_edits + 3, -len(second) - 2)
    furthest_rows[0] = -1
    for n_edits in range(max_edits + 1):
        remaining_edits = max_edits - n_edits
        band = np.arange(
            max(-n_edits, target_diagonal - remaining_edits, -len(first)),
            min(n_edits, target_diagonal + remaining_edits, len(second)) + 1,
        )
        ends = np.minimum(len(first), len(second) - band)
        rows = np.maximum(
            np.maximum(furthest_rows[band], furthest_rows[band + 1]) + 1,
            furthest_rows[band - 1],
        )
        furthest_rows[band] = _extend_diagonals(
            first, second, band, np.minimum(rows, ends), ends
        )
        if furthest_rows[target_diagonal] == len(first):
            return True
    return False


def _extend_diagonals(
    first: np.ndarray,
    second: np.ndarray,
    band: np.ndarray,
    rows: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Extend each diagonal from its current row while the sequences match, using increasing strides."""
    active = np.arange(len(band))
    stride = max(1, _INITIAL_STRIDE // (1 + len(band) // _INITIAL_STRIDE))
    while len(active):
        positions = rows[active, None] + np.arange(stride)
        matches = first.take(positions, mode="clip") == second.take(
            positions + band[active, None], mode="clip"
        )
        match_lengths = np.logical_and.accumulate(
            matches & (positions < ends[active, None]), axis=1
        ).sum(axis=1)
        rows[active] += match_lengths
        active = active[match_lengths == stride]
        stride = max(1, min(8 * stride, _MAX_CELLS // max(len(active), 1)))
    return rows
