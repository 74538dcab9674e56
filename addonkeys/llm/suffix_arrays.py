"""Minimizers, suffix arrays and longest previous factors (LPF), computed in memory within a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest


def minimizers(data: np.ndarray, length: int, width: int) -> np.ndarray:
    """Return the minimum hash of the ``width`` overlapping k-grams in each window of ``length`` bytes.

    Identical windows have the same minimizer regardless of position, and adjacent windows usually share one.
    """
    hashes = data.astype(np.int64) + 1
    for shift in _doubling_shifts(length - width + 1):
        combined = hashes[:-shift] * (xxh3_64_intdigest(b"", shift) >> 1 | 1)
        combined += hashes[shift:]
        hashes = combined
    for shift in _doubling_shifts(width):
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
    return hashes


def suffix_array(
    data: np.ndarray, starts: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``prefix_length`` bytes.

    Returns the sort order as indices into ``starts``, and the longest common prefix (LCP) length of
    each suffix with its predecessor, capped at ``prefix_length``.
    """
    prefixes = sliding_window_view(data, prefix_length)[starts]
    order = np.argsort(prefixes.view(f"V{prefix_length}").ravel(), kind="stable")
    prefixes = prefixes[order]
    mismatches = prefixes[1:] != prefixes[:-1]
    first_diff = mismatches.argmax(axis=1)
    return order, np.append(
        0,
        np.where(
            mismatches[np.arange(len(first_diff)), first_diff],
            first_diff,
            prefix_length,
        ),
    )


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the length of each suffix's longest match at an earlier position, or 0 if below ``min_length`` bytes.

    The inputs and the result are in suffix array order. The best match is with the nearest preceding or
    following suffix in that order that has a smaller position (Crochemore and Ilie 2008).
    """
    previous_lcp = _lcp_with_previous_smaller(positions, lcp, min_length)
    next_lcp = _lcp_with_previous_smaller(
        positions[::-1], np.append(0, lcp[:0:-1]), min_length
    )
    return np.maximum(previous_lcp, next_lcp[::-1])


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with the nearest preceding suffix at a smaller position, using pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    min_lcp = lcp.copy()
    pending = np.flatnonzero(min_lcp >= min_length)
    while len(pending):
        pending = pending[positions[pointers[pending]] > positions[pending]]
        targets = pointers[pending]
        min_lcp[pending], pointers[pending] = (
            np.minimum(min_lcp[pending], min_lcp[targets]),
            pointers[targets],
        )
        pending = pending[min_lcp[pending] >= min_length]
    return np.where(min_lcp >= min_length, min_lcp, 0)


def _doubling_shifts(window_size: int) -> Iterator[int]:
    """Yield the shifts at which to combine an array with itself to grow each window from 1 to ``window_size``."""
    current_size = 1
    while current_size < window_size:
        yield (shift := min(current_size, window_size - current_size))
        current_size += shift
