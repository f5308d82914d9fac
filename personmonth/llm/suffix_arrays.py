"""Executor-side helpers for suffix array deduplication: anchor selection and suffix sorting."""

from array import array

import numpy as np

from personmonth.llm.text_arrays import GOLDEN_RATIO_64, sliding_byte_view

# A position is ranked by a hash of this many bytes, which must lie inside its anchor.
RANKED_BYTES = 8

_POSITION_MASK = np.uint64(2**32 - 1)


def group_by_anchor(
    text: bytes | array, length: int, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group consecutive substrings of ``length`` bytes or array items into runs sharing an anchor.

    A substring's anchor (minimizer) is the lowest-ranked of its first ``slack + 1`` positions, so
    it depends only on the substring. Returns the run boundaries (each run's start offset, then the
    end of the last run) and each run's anchor position.
    """
    n_starts = len(text) - length + 1
    windows = sliding_byte_view(bytes(text) + bytes(RANKED_BYTES), "<u8")[
        :: memoryview(text).itemsize
    ]
    ranks = windows[: n_starts + slack] * GOLDEN_RATIO_64
    ranks &= ~_POSITION_MASK
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    width = 1
    while width <= slack:
        step = min(width, slack + 1 - width)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        width = width + step
    is_boundary = np.ones(n_starts + 1, bool)
    np.not_equal(ranks[1:], ranks[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    return boundaries, (ranks[boundaries[:-1]] & _POSITION_MASK).view(np.int64)


def build_suffix_array(
    text: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes and return ``(order, lcp)``.

    ``lcp[r]`` is the length in bytes, capped at ``depth``, of the longest common prefix of the
    suffix of rank ``r`` and its predecessor.
    """
    prefixes = sliding_byte_view(text, f"S{depth}")
    order = np.argsort(prefixes[starts], kind="stable")
    sorted_prefixes = prefixes[starts[order]].view(np.uint8).reshape(-1, depth)
    is_mismatch = np.ones((len(starts), depth + 1), bool)
    np.not_equal(sorted_prefixes[1:], sorted_prefixes[:-1], out=is_mismatch[1:, :depth])
    return order, is_mismatch.argmax(axis=1)


def longest_previous_factors(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return, in suffix order, the length of each suffix's longest prefix that also occurs earlier.

    The best earlier match is the nearest suffix with a smaller position, either before or after it
    in suffix order (Crochemore and Ilie, 2008).
    """
    left_lcp = _lcp_with_previous_smaller(positions, lcp)
    right_lcp = _lcp_with_previous_smaller(positions[::-1], np.append(0, lcp[:0:-1]))[
        ::-1
    ]
    return np.maximum(left_lcp, right_lcp)


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with its previous smaller value, found by pointer jumping."""
    previous = np.arange(-1, len(positions) - 1)
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp)
    while (active := active[positions[previous[active]] > positions[active]]).size:
        skipped = previous[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        previous[active] = previous[skipped]
        active = active[min_lcp[active] > 0]
    return min_lcp
