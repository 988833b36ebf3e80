"""Split documents into passages so that identical word windows are routed to the same shard.

A window's *anchor* is the smallest hash among its word n-grams (a minimizer; Roberts et al., 2004).
Identical windows have the same anchor, which is used to derive their partition key, or *route*.
Adjacent windows usually share an anchor, so they are shuffled together as one passage.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.llm import ragged
from turnout.llm.batches import Columns
from turnout.llm.words import Words, hash_ngrams

ANCHORS_SCHEMA = "doc_id long, anchors array<long>"
PASSAGES_SCHEMA = (
    "route long, doc_id long, variant int, start int, end int, text binary"
)


@dataclass(frozen=True)
class WindowRouter:
    """Assigns windows of ``window`` words to routes of at most about ``route_words`` words each."""

    window: int
    route_words: int

    @property
    def anchor_words(self) -> int:
        """Anchor length in words: long enough to make chance matches rare, short enough for many windows to share."""
        return max(2 * self.window // 5, 1)

    @property
    def reach(self) -> int:
        """Maximum number of windows that can share one occurrence of an anchor."""
        return self.window - self.anchor_words + 1

    def n_routes(self, n_occurrences: Column) -> Column:
        """Return the number of routes for an anchor: one, unless its passages could exceed ``route_words``."""
        passage_words = n_occurrences * (self.reach + self.window - 1)
        window_words = n_occurrences * self.reach * self.window
        return F.when(passage_words <= self.route_words, 1).otherwise(
            F.ceil(window_words / self.route_words)
        )

    def anchors(self, batch: pa.RecordBatch) -> Columns:
        """Return, per document, the hash of each n-gram occurrence that anchors a window containing it."""
        words = Words.of(batch["text"])
        ngrams, (starts, _) = hash_ngrams(
            words.hashes(), self.anchor_words
        ), self._windows(words)
        minimizers = np.full(len(ngrams) + self.reach - 1, np.iinfo(np.int64).min)
        minimizers[starts + self.reach - 1] = _sliding_reduce(
            np.minimum, ngrams, self.reach
        )[starts]
        anchor_positions = np.flatnonzero(
            ngrams == _sliding_reduce(np.maximum, minimizers, self.reach)
        )
        counts = np.diff(
            np.searchsorted(anchor_positions, ragged.lengths_to_offsets(words.counts))
        )
        return {
            "doc_id": batch["doc_id"],
            "anchors": ragged.to_lists(ngrams[anchor_positions], counts),
        }

    def passages(self, batch: pa.RecordBatch) -> Columns:
        """Extract the passages around the anchors in ``repeated``, with their word spans.

        A passage that duplicates an earlier one in the same batch gets a null text and a separate
        route. This prevents frequently duplicated passages from skewing one shard.
        """
        batch = sort_and_deduplicate(batch, "doc_id", "variant")
        words = Words.of(batch["text"])
        starts, rows, routes = self._routed_windows(words, batch["repeated"].flatten())
        is_run_start = ragged.changes(rows, routes, starts - np.arange(len(starts)))
        n_windows = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
        first_windows = np.flatnonzero(
            ragged.concat_ranges(0, n_windows) % self.reach == 0
        )
        n_words = np.diff(first_windows, append=len(is_run_start)) + self.window - 1
        starts = starts[first_windows]
        rows = rows[first_windows]
        routes = routes[first_windows]

        texts = words.joined(ragged.concat_ranges(starts, n_words), n_words)
        is_first = first_occurrence_mask(texts)
        doc_ids = batch["doc_id"].to_numpy()[rows]
        starts = starts - ragged.lengths_to_offsets(words.counts)[rows]
        return {
            "route": np.where(is_first, routes, routes + doc_ids),
            "doc_id": doc_ids,
            "variant": batch["variant"].take(rows),
            "start": starts,
            "end": starts + n_words,
            "text": texts.take(pa.array(np.arange(len(texts)), mask=~is_first)),
        }

    def _windows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index of every window and the number of windows per text."""
        counts = np.maximum(words.counts - self.window + 1, 0)
        return (
            ragged.concat_ranges(ragged.lengths_to_offsets(words.counts)[:-1], counts),
            counts,
        )

    def _routed_windows(
        self, words: Words, repeated: pa.StructArray
    ) -> tuple[np.ndarray, ...]:
        """Return the start word index, row index and route of each window with a repeated anchor."""
        repeated_anchors, first_indices = np.unique(
            repeated.field("anchor"), return_index=True
        )
        hashes, (starts, counts) = words.hashes(), self._windows(words)
        anchors = _sliding_reduce(
            np.minimum, hash_ngrams(hashes, self.anchor_words), self.reach
        )[starts]
        positions = np.minimum(
            np.searchsorted(repeated_anchors, anchors), len(repeated_anchors) - 1
        )
        match_indices = np.flatnonzero(repeated_anchors[positions] == anchors)
        starts = starts[match_indices]
        routes = anchors[match_indices]
        n_routes = repeated.field("n_routes").to_numpy()[first_indices][
            positions[match_indices]
        ]
        if n_routes.max(initial=1) > 1:
            routes += hash_ngrams(hashes, self.window)[starts] % n_routes
        return starts, ragged.lengths_to_row_ids(counts)[match_indices], routes


def sort_and_deduplicate(batch: pa.RecordBatch, *keys: str) -> pa.RecordBatch:
    """Sort by the integer columns ``keys`` and keep one row per distinct key."""
    columns = [batch[key].to_numpy() for key in keys]
    order = np.lexsort(columns[::-1])
    return batch.take(order[ragged.changes(*(column[order] for column in columns))])


def first_occurrence_mask(values: pa.Array) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each value."""
    return ragged.changes(
        np.maximum.accumulate(values.dictionary_encode().indices.to_numpy())
    )


def _sliding_reduce(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over ``width`` values by repeatedly doubling the window."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values
