"""An FM-index (Ferragina and Manzini, 2000) that computes matching statistics by backward search.

A failed step falls back to the parent interval, as in Ohlebusch, Gog and Kügel (2010).
"""

import numpy as np

from turnout.llm import ragged
from turnout.llm.wavelet_tree import WaveletTree

END = 0


class FMIndex:
    """An index over concatenated passages of the symbols 1, 2, ..., each terminated by ``END``.

    The text is stored only as the wavelet tree of its Burrows-Wheeler transform. For each suffix array
    interval, the index also stores the parent interval and the earliest text position of its suffixes.
    """

    def __init__(self, text: np.ndarray):
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._depth = np.concatenate([[-1], lcp, [-1]]).astype(np.int32)
        self._left = _previous_smaller_indices(self._depth)
        self._right = (
            len(text) - _previous_smaller_indices(self._depth[::-1].copy())[::-1]
        )

        intervals = np.zeros((len(text), 2), np.int64)
        low, high = self._left[1:-1], self._right[1:-1]
        slots = self._slot(low, high)
        intervals[slots, 0], intervals[slots, 1] = low, high
        used_slots = np.flatnonzero(intervals[:, 1])
        self._first = np.tile(suffix_array.astype(np.int32), 2)
        self._first[used_slots] = np.minimum.reduceat(
            np.append(suffix_array, 0), intervals[used_slots].ravel()
        )[::2]
        self._size = len(text)

    def matching_statistics(
        self, symbols: np.ndarray, pattern_lengths: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return, for each pattern position, the length of the longest match that starts before its limit.

        ``symbols`` holds the concatenated patterns and may contain only symbols that occur in the text.
        ``limits`` are text positions; within a pattern they must either increase by one per symbol or all
        point to the start of the same passage. All patterns are scanned together, right to left.
        """
        statistics = np.zeros(len(symbols), np.int32)
        longest_first = np.argsort(-pattern_lengths, kind="stable")
        ends = np.cumsum(pattern_lengths)[longest_first]
        pattern_lengths = pattern_lengths[longest_first]
        intervals = np.repeat([[0], [self._size]], len(pattern_lengths), axis=1)
        match_lengths = np.zeros(len(pattern_lengths), np.int32)
        for step in range(1, pattern_lengths.max(initial=0) + 1):
            pos = ends[: np.count_nonzero(pattern_lengths >= step)] - step
            intervals, match_lengths = self._extend(
                intervals[:, : len(pos)], match_lengths[: len(pos)], symbols[pos]
            )
            self._shorten(intervals, match_lengths, limits[pos])
            statistics[pos] = match_lengths
        return statistics

    def _extend(
        self, intervals: np.ndarray, match_lengths: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Prepend a symbol to each match, truncating on the right until the result occurs in the text."""
        extended = self._transform.sorted_positions(symbols, intervals)
        while len(failed := np.flatnonzero(extended[0] == extended[1])):
            self._widen(intervals, match_lengths, failed)
            extended[:, failed] = self._transform.sorted_positions(
                symbols[failed], intervals[:, failed]
            )
        return extended, match_lengths + 1

    def _shorten(
        self, intervals: np.ndarray, match_lengths: np.ndarray, limits: np.ndarray
    ) -> None:
        """Truncate each match on the right, in place, until it has an occurrence before its limit."""
        pending, (low, high) = np.arange(len(match_lengths)), intervals
        while len(pending):
            first_occurrence = self._first[
                np.where(high - low > 1, self._slot(low, high), self._size + low)
            ]
            pending = pending[
                (first_occurrence >= limits[pending]) & (match_lengths[pending] > 0)
            ]
            low, high = self._widen(intervals, match_lengths, pending)

    def _widen(
        self, intervals: np.ndarray, match_lengths: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Move the matches at ``indices`` to their parent intervals in place, and return the new bounds."""
        low, high = intervals.take(indices, axis=1)
        boundary = np.where(self._depth[low] >= self._depth[high], low, high)
        low = self._left[boundary]
        high = self._right[boundary]
        intervals[0, indices], intervals[1, indices], match_lengths[indices] = (
            low,
            high,
            self._depth[boundary],
        )
        return low, high

    def _slot(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return a unique slot for each interval: the endpoint with the larger boundary LCP value."""
        return np.where(self._depth[low] >= self._depth[high], low, high - 1)


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its longest common prefix (LCP) array.

    Each ``END`` is treated as a distinct symbol, so comparisons never cross a passage boundary.
    """
    n_terminators = np.cumsum(text == END)
    ranks = [
        np.where(text == END, n_terminators, text + n_terminators[-1]).astype(np.int32)
    ]
    while True:
        prefix_length = 1 << len(ranks) - 1
        sort_keys = ranks[-1].astype(np.int64) << 32
        sort_keys[:-prefix_length] |= ranks[-1][prefix_length:]
        suffix_array = np.argsort(sort_keys)
        is_distinct = ragged.changes(sort_keys.take(suffix_array))
        if is_distinct.all():
            break
        ranks.append(np.empty(len(text), np.int32))
        ranks[-1][suffix_array] = np.cumsum(is_distinct, dtype=np.int32)
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (
            rank.take(suffix_array[:-1] + lcp) == rank.take(suffix_array[1:] + lcp)
        ) << level
    return suffix_array, lcp


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each interior position, using pointer jumping."""
    nearest = np.maximum(np.arange(len(values)) - 1, 0)
    pending = np.arange(1, len(values) - 1)
    while len(
        pending := pending.compress(
            values.take(nearest.take(pending)) >= values.take(pending)
        )
    ):
        nearest[pending] = nearest.take(nearest.take(pending))
    return nearest
