"""T-occurrence search over posting lists using DivideSkip (Li, Lu and Lu, 2008)."""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from turnout.llm import ragged

PAGE = 256
# The cost of one step of a binary search, relative to merging one entry.
PROBE_COST = 0.0085


class InvertedIndex:
    """An index from each token to a sorted posting list of the sets that contain it.

    A posting list has one bitmap entry per page of ``PAGE`` consecutive sets. The merge advances
    a page at a time, so a thousand near duplicates take four steps instead of a thousand.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        page, slot = np.divmod(ragged.lengths_to_row_ids(sizes), PAGE)
        self._n_pages = math.ceil(len(sizes) / PAGE)
        self._tokens, list_ids, self._lengths = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self._entries, entry_ids = np.unique(
            list_ids * self._n_pages + page, return_inverse=True
        )
        self._pages = memoryview(self._entries % self._n_pages)
        self._bounds = np.searchsorted(
            self._entries, np.arange(len(self._tokens) + 1) * self._n_pages
        )
        self._bits = np.zeros(
            (len(self._entries), math.ceil(min(len(sizes), PAGE) / 8)), np.uint8
        )
        np.add.at(
            self._bits.ravel(),
            entry_ids * self._bits.shape[1] + slot // 8,
            np.uint8(128 >> slot % 8),
        )

    def search(
        self, query: np.ndarray, min_overlap: int, start: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and overlaps of sets from ``start`` on with at least ``min_overlap`` query tokens."""
        matches = [np.zeros(0, np.int64)]
        overlaps = [np.zeros(0, np.int64)]
        list_ids = _find_positions(self._tokens, query)
        if len(list_ids) >= min_overlap:
            list_ids = list_ids[np.argsort(-self._lengths[list_ids], kind="stable")]
            n_long = min(
                min_overlap - 1,
                int(
                    min_overlap
                    / (PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1)
                ),
            )
            long_lists = np.sort(list_ids[:n_long])
            short_lists = list_ids[n_long:]
            for page, entries in self._merge_skip(
                short_lists, min_overlap - n_long, start // PAGE
            ):
                counts = self._count(entries)
                counts[: max(start - page * PAGE, 0)] = 0
                if counts.max() >= min_overlap - n_long:
                    counts += self._count(
                        _find_positions(
                            self._entries, long_lists * self._n_pages + page
                        )
                    )
                    slots = np.flatnonzero(counts >= min_overlap)
                    matches.append(page * PAGE + slots)
                    overlaps.append(counts[slots])
        return np.concatenate(matches), np.concatenate(overlaps)

    def _merge_skip(
        self, list_ids: np.ndarray, min_lists: int, first_page: int
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield each page that appears in at least ``min_lists`` posting lists, along with its entries."""
        pages = self._pages
        cursors = np.searchsorted(
            self._entries, list_ids * self._n_pages + first_page
        ).tolist()
        ends = self._bounds[list_ids + 1].tolist()
        heap = [
            (pages[cursor], cursor, end)
            for cursor, end in zip(cursors, ends, strict=True)
            if cursor < end
        ]
        heapify(heap)
        while len(heap) >= min_lists:
            page, popped = heap[0][0], []
            while heap and heap[0][0] == page:
                popped.append(heappop(heap))
            if len(popped) >= min_lists:
                yield page, [cursor for _, cursor, _ in popped]
                target_page = page + 1
            else:
                # Skip to the current page of the min_lists-th list, as no earlier page can be in enough lists.
                popped += [heappop(heap) for _ in range(min_lists - 1 - len(popped))]
                target_page = heap[0][0]
            for _, cursor, end in popped:
                if (cursor := bisect_left(pages, target_page, cursor, end)) < end:
                    heappush(heap, (pages[cursor], cursor, end))

    def _count(self, entries: np.ndarray | list[int]) -> np.ndarray:
        return np.unpackbits(self._bits[entries], axis=1).sum(axis=0, dtype=np.int32)


def _find_positions(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the positions of ``targets`` in a sorted array by binary search, omitting missing values."""
    positions = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return positions[sorted_values[positions] == targets]
