"""Gini decision trees stored as node arrays and grown level by level from histograms.

A *trial* is one candidate feature at one node. Deep nodes have few rows, so histograms are sparse: they
list only the observed (``trial``, ``value``) pairs, sorted, with positive and row counts in ``sums``.
"""

import dataclasses
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from turnout.learners.binning import Binning, ranked, threshold_between
from turnout.operators.arrays import (
    Record,
    downcast_counts,
    pack_arrays,
    take_unchecked,
    unpack_arrays,
)

# Rows are processed in chunks of this size so that they stay in the CPU cache.
STRETCH_ROWS = 1 << 14

# Number of levels to traverse between checks for rows that have reached a leaf.
LEVELS_PER_CHECK = 3

# Maximum cells, in total and per entry, for dense histogram aggregation. Above either, aggregation is sort-based.
DENSE_CELLS = 1 << 22
DENSE_CELLS_PER_ENTRY = 12


@dataclass(frozen=True)
class TreeLimits:
    """Stopping criteria. Rows are weighted by their sample count, and ``max_depth=0`` means unlimited."""

    max_depth: int = 0
    min_split: int = 2
    min_leaf: int = 1

    def allow(self, depth: np.ndarray, n_rows: np.ndarray) -> np.ndarray:
        """Return whether nodes of the given depth and size may be split."""
        large_enough = n_rows >= max(self.min_split, 2 * self.min_leaf)
        return (
            large_enough & (depth < self.max_depth) if self.max_depth else large_enough
        )

    def purity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Score splits from positive and row counts. A higher score means a larger Gini impurity decrease."""
        allowed = np.minimum(left[1], right[1]) >= self.min_leaf
        return np.where(
            allowed, left[0] ** 2 / left[1] + right[0] ** 2 / right[1], -np.inf
        )


@dataclass(frozen=True)
class Nodes:
    """Tree nodes, roots first. A node's children are ``left`` and ``left + 1``; ``left == -1`` marks a leaf."""

    root: np.ndarray
    depth: np.ndarray
    positives: np.ndarray
    rows: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray

    @classmethod
    def leaves(cls, root: np.ndarray, depth: np.ndarray, sums: np.ndarray) -> "Nodes":
        """Create leaf nodes from the positive and row counts in ``sums``."""
        feature = np.zeros(len(root), np.int16)
        threshold = np.zeros(len(root))
        left = np.full(len(root), -1, np.int32)
        return cls(
            root.astype(np.int32),
            depth.astype(np.int32),
            *sums[:2],
            feature,
            threshold,
            left,
        )

    @classmethod
    def of(cls, record: Record) -> "Nodes":
        """Load nodes from a record with either a ``nodes`` column from ``packed`` or one column per field."""
        if "nodes" not in record:
            return cls(*(record[field.name] for field in dataclasses.fields(cls)))
        arrays = unpack_arrays(record["nodes"], "zstd")
        nodes = cls.leaves(
            arrays["root"], arrays["depth"], arrays["sums"].astype(np.int64)
        )
        internal = np.flatnonzero(arrays["splits"])
        nodes.feature[internal], nodes.left[internal] = (
            arrays["feature"],
            arrays["steps"].cumsum(),
        )
        nodes.threshold[internal] = arrays["thresholds"].take(arrays["threshold"])
        return nodes

    def packed(self) -> bytes:
        """Serialize the nodes losslessly, using a few bytes per node."""
        internal = np.flatnonzero(self.left >= 0)
        thresholds, threshold_idx = ranked(self.threshold[internal])
        int_fields = {
            "root": self.root,
            "depth": self.depth,
            "feature": self.feature[internal],
        }
        int_fields["sums"] = np.array([self.positives, self.rows])
        topology = {
            "splits": self.left >= 0,
            "steps": np.diff(self.left[internal], prepend=0).astype(np.int32),
        }
        arrays = {name: downcast_counts(values) for name, values in int_fields.items()}
        return pack_arrays(
            {
                **arrays,
                **topology,
                "thresholds": thresholds,
                "threshold": threshold_idx,
            },
            "zstd",
        )

    def __add__(self, other: "Nodes") -> "Nodes":
        pairs = zip(vars(self).values(), vars(other).values(), strict=True)
        return Nodes(*map(np.concatenate, pairs))

    def descend(
        self, node: np.ndarray, row: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Return the leaf that each ``row`` (a column index into ``features``) reaches from its ``node``."""
        node = node.astype(np.intp)
        values = features.ravel()
        is_internal = self.left >= 0
        # Leaves point to themselves, so extra steps are no-ops for rows that have reached one.
        left = np.where(is_internal, self.left, np.arange(len(is_internal)))
        threshold = np.where(is_internal, self.threshold, np.inf)
        offset = self.feature * np.intp(features.shape[1])
        for chunk in _chunk_slices(len(node)):
            current, chunk_rows = node[chunk], row[chunk]
            indices = chunk.start + np.arange(len(current))
            while len(active := np.flatnonzero(take_unchecked(is_internal, current))):
                if len(active) < len(current):
                    indices = take_unchecked(indices, active)
                    current = take_unchecked(current, active)
                    chunk_rows = take_unchecked(chunk_rows, active)
                for _ in range(LEVELS_PER_CHECK):
                    current = take_unchecked(left, current) + (
                        take_unchecked(
                            values, take_unchecked(offset, current) + chunk_rows
                        )
                        > take_unchecked(threshold, current)
                    )
                node[indices] = current
        return node

    def cut_back(self, limits: TreeLimits) -> np.ndarray:
        """Map each node to itself, or to the ancestor that replaces it after pruning to stricter ``limits``."""
        replacement = np.arange(len(self.left), dtype=np.int32)
        pruned = np.flatnonzero((self.left >= 0) & ~limits.allow(self.depth, self.rows))
        replacement[self.left[pruned]] = replacement[self.left[pruned] + 1] = pruned
        while not np.array_equal(ancestor := replacement[replacement], replacement):
            replacement = ancestor
        return replacement

    def share(self, node: np.ndarray) -> np.ndarray:
        """Return the fraction of positive rows in each ``node``."""
        return self.positives[node] / np.maximum(self.rows[node], 1)

    def decreases(self) -> Record:
        """Return the ``root``, ``feature`` and row-weighted impurity ``decrease`` of every split."""
        impurity = 2 * self.positives * (1 - self.share(np.arange(len(self.left))))
        internal = np.flatnonzero(self.left >= 0)
        decrease = (
            impurity[internal]
            - impurity[self.left[internal]]
            - impurity[self.left[internal] + 1]
        )
        return {
            "root": self.root[internal],
            "feature": self.feature[internal],
            "decrease": decrease.clip(0),
        }


class TreeGrower:
    """Grows trees, tracking their nodes and the frontier of ``open`` nodes to split next.

    A node's candidate features are derived from a hash of its path. A tree is therefore identical
    regardless of where its nodes are grown, and stricter limits give a pruned version of the same tree.
    """

    def __init__(
        self,
        paths: np.ndarray,
        depths: np.ndarray,
        limits: TreeLimits,
        n_features: int,
        n_slots: int,
    ):
        self.limits = limits
        self.n_features = n_features
        self.n_slots = n_slots
        self.open = np.arange(len(paths))
        self.paths = paths
        self.tried = np.zeros(len(paths), int)
        self.nodes = Nodes.leaves(
            self.open, depths, np.zeros((2, len(paths)), np.int64)
        )

    def positions(self) -> np.ndarray:
        """Return each node's index in ``open``, or -1 if it is not open."""
        position = np.full(len(self.nodes.left), -1)
        position[self.open] = np.arange(len(self.open))
        return position

    def candidates(self) -> np.ndarray:
        """Return the next candidate features of the open nodes, one row per slot."""
        salts = mix64(np.arange(1, self.n_features + 1, dtype=np.uint64))
        order = np.argsort(mix64(self.paths[:, None] ^ salts), axis=1)
        indices = (self.tried[:, None] + np.arange(self.n_slots)) % self.n_features
        return np.take_along_axis(order, indices, axis=1).T.copy()

    def split(self, splits: Record, candidates: np.ndarray) -> np.ndarray:
        """Apply the result of ``best_splits`` to the open nodes and return the sums of the new frontier.

        A node with no valid split among its candidates stays open until every feature has been tried.
        """
        self.keep(splits["node"])
        nodes = self.nodes
        left = splits["left"]
        total = splits["total"]
        nodes.positives[self.open], nodes.rows[self.open] = total[:2]
        can_split = (splits["purity"] > -np.inf) & self._hopeful(total)
        split_idx = np.flatnonzero(can_split)
        unsplit_idx = np.flatnonzero(~can_split)
        parents = self.open[split_idx]
        first_child = len(nodes.left)
        nodes.feature[parents] = candidates[splits["slot"], splits["node"]][split_idx]
        nodes.threshold[parents] = splits["threshold"][split_idx]
        nodes.left[parents] = first_child + 2 * np.arange(len(parents))

        child_sums = take_unchecked(
            np.stack([left, total - left], axis=2), split_idx, 1
        ).reshape(len(left), -1)
        child_parents = np.repeat(parents, 2)
        self.nodes += Nodes.leaves(
            nodes.root[child_parents], nodes.depth[child_parents] + 1, child_sums
        )
        child_paths = mix64(self.paths[split_idx, None] + np.array([1, 2], np.uint64))
        self.open = np.append(
            self.open[unsplit_idx], first_child + np.arange(len(child_parents))
        )
        self.paths = np.append(self.paths[unsplit_idx], child_paths)
        self.tried = np.append(
            self.tried[unsplit_idx] + self.n_slots, np.zeros(len(child_parents), int)
        )

        sums = np.hstack([take_unchecked(total, unsplit_idx, 1), child_sums])
        splittable = np.flatnonzero(self._hopeful(sums))
        self.keep(splittable)
        return take_unchecked(sums, splittable, 1)

    def keep(self, indices: np.ndarray) -> None:
        """Restrict the open nodes to those at ``indices``."""
        self.open, self.paths, self.tried = (
            self.open[indices],
            self.paths[indices],
            self.tried[indices],
        )

    def finish(
        self,
        node: np.ndarray,
        row: np.ndarray,
        counts: np.ndarray,
        features: np.ndarray,
        binning: Binning | None = None,
    ) -> Nodes:
        """Grow the trees to completion, given all rows of the open nodes with their positive and total counts.

        If ``binning`` is given, ``features`` must hold its bin codes.
        """
        binning, codes = (
            Binning.coded(features) if binning is None else (binning, features)
        )
        codes, inverse = _distinct_columns(codes)
        # Identical rows in a node always follow the same path, so merge them into one weighted row.
        keys, packed_counts = _sum_by_cell(
            (take_unchecked(inverse, row) * len(self.open) + self.positions()[node])[
                None
            ],
            _pack_counts(counts),
        )
        builder, (row, position) = HistogramBuilder(codes, binning), np.divmod(
            keys, len(self.open)
        )
        while len(self.open):
            frontier = self.open
            candidates = self.candidates()
            splits = builder.best_splits(
                position, row, packed_counts, candidates, self.limits
            )
            self.split(splits, candidates)
            # Rows are at most one level above a leaf. Rows of an unsplit node stay in that node.
            left = self.nodes.left[frontier, None]
            max_left_code = np.zeros(len(frontier), codes.dtype)
            max_left_code[splits["node"]] = splits["code"]
            next_position = self.positions()[
                np.where(left < 0, frontier[:, None], left + (0, 1))
            ]
            offset = self.nodes.feature[frontier] * np.intp(codes.shape[1])
            n_active = 0
            for chunk in _chunk_slices(len(row)):
                chunk_pos = position[chunk]
                chunk_rows = row[chunk]
                chunk_pos = take_unchecked(
                    next_position,
                    2 * chunk_pos
                    + (
                        take_unchecked(
                            codes, take_unchecked(offset, chunk_pos) + chunk_rows
                        )
                        > take_unchecked(max_left_code, chunk_pos)
                    ),
                )
                active = np.flatnonzero(chunk_pos >= 0)
                dest = slice(n_active, n_active + len(active))
                n_active = n_active + len(active)
                position[dest], row[dest] = take_unchecked(
                    chunk_pos, active
                ), take_unchecked(chunk_rows, active)
                packed_counts[:, dest] = take_unchecked(
                    packed_counts[:, chunk], active, 1
                )
            position = position[:n_active]
            row = row[:n_active]
            packed_counts = packed_counts[:, :n_active]
        return self.nodes

    def _hopeful(self, sums: np.ndarray) -> np.ndarray:
        """Return a mask of the open nodes that are impure, within the limits and have untried features."""
        impure = (sums[0] > 0) & (sums[0] < sums[1])
        allowed = self.limits.allow(self.nodes.depth[self.open], sums[1])
        return impure & allowed & (self.tried < self.n_features)


class HistogramBuilder:
    """Builds histograms from a matrix of raw features or ``binning`` codes, with one column per data row."""

    def __init__(self, features: np.ndarray, binning: Binning | None = None):
        self._binning, self.codes = (
            Binning.coded(features) if binning is None else (binning, features)
        )

    def histogram(
        self,
        position: np.ndarray,
        row: np.ndarray,
        counts: np.ndarray,
        candidates: np.ndarray,
    ) -> Record:
        """Build the histogram of the rows in the open nodes over each node's candidate features."""
        trial_offsets, cells, sums = self._tally(
            position, row, _pack_counts(counts), candidates
        )
        trial = np.searchsorted(trial_offsets, cells, side="right") - 1
        bins = (
            self._binning.starts.take(candidates.T).take(trial)
            + cells
            - trial_offsets.take(trial)
        )
        return {
            "trial": trial,
            "value": self._binning.values.take(bins),
            "sums": _unpack_counts(sums, len(counts)),
        }

    def best_splits(
        self,
        position: np.ndarray,
        row: np.ndarray,
        packed_counts: np.ndarray,
        candidates: np.ndarray,
        limits: TreeLimits,
    ) -> Record:
        """Return ``best_splits`` for nodes whose rows are all local, plus the highest bin ``code`` that goes left."""
        trial_offsets, cells, sums = self._tally(
            position, row, packed_counts, candidates
        )
        bounds = np.append(np.searchsorted(cells, trial_offsets), len(cells))
        n_slots = len(candidates)
        node = np.flatnonzero(np.diff(bounds[::n_slots]))
        best, splits = _find_best_splits(
            _unpack_counts(sums, 2),
            bounds[:-1].reshape(-1, n_slots).take(node, 0),
            limits,
        )
        first_cell = trial_offsets[node * n_slots + splits["slot"]]
        first_bin = self._binning.starts[candidates[splits["slot"], node]]
        codes = cells.take([best, best + 1], mode="clip") - first_cell
        threshold = threshold_between(
            *self._binning.values.take(first_bin + codes, mode="clip")
        )
        return {"node": node, "threshold": threshold, "code": codes[0], **splits}

    def _tally(
        self,
        position: np.ndarray,
        row: np.ndarray,
        packed_counts: np.ndarray,
        candidates: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Aggregate counts by (trial, bin) cell. Return the trial offsets, the non-empty cells and their sums."""
        sizes = take_unchecked(self._binning.sizes, candidates.T)
        trial_offsets = sizes.cumsum().reshape(sizes.shape) - sizes
        n_cells = sizes.sum()
        slots = list(
            zip(trial_offsets.T.copy(), candidates * self.codes.shape[1], strict=True)
        )

        def iter_cells(
            chunk_pos: np.ndarray, chunk_rows: np.ndarray
        ) -> Iterator[np.ndarray]:
            return (
                take_unchecked(first_cell, chunk_pos)
                + take_unchecked(
                    self.codes, take_unchecked(offset, chunk_pos) + chunk_rows
                )
                for first_cell, offset in slots
            )

        if n_cells > min(DENSE_CELLS, DENSE_CELLS_PER_ENTRY * len(slots) * len(row)):
            return trial_offsets.ravel(), *_sum_by_cell(
                np.array(list(iter_cells(position, row))), packed_counts
            )
        sums = np.zeros((len(packed_counts), n_cells), np.int64)
        for chunk in _chunk_slices(len(row)):
            for slot_cells in iter_cells(position[chunk], row[chunk]):
                for total, counts in zip(sums, packed_counts, strict=True):
                    np.add.at(total, slot_cells, counts[chunk])
        non_empty = np.flatnonzero(sums[-1] > 0)
        return trial_offsets.ravel(), non_empty, take_unchecked(sums, non_empty, 1)


def best_splits(histogram: Record, n_slots: int, limits: TreeLimits) -> Record:
    """Return the ``slot`` and ``threshold`` with the highest ``purity`` for each ``node`` in a histogram.

    A threshold is the midpoint between two values observed in the node, and greater values go right.
    Ties are broken by the earlier slot, then the lower threshold. ``left`` and ``total`` are the sums
    for the left child and the whole node.
    """
    trial = histogram["trial"]
    value = histogram["value"]
    starts = np.flatnonzero(np.diff(trial, prepend=-1)).reshape(-1, n_slots)
    best, splits = _find_best_splits(histogram["sums"], starts, limits)
    threshold = threshold_between(value[best], value.take(best + 1, mode="clip"))
    return {"node": trial[best] // n_slots, "threshold": threshold, **splits}


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer (Steele et al., 2014)."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _find_best_splits(
    sums: np.ndarray, starts: np.ndarray, limits: TreeLimits
) -> tuple[np.ndarray, Record]:
    """Return each node's best histogram entry and the split after it. ``starts`` holds offsets by node and slot."""
    prefix_sums = np.zeros((len(sums), sums.shape[1] + 1), np.int64)
    np.cumsum(sums, axis=1, out=prefix_sums[:, 1:])
    bounds = np.append(starts, sums.shape[1])
    n_slots = starts.shape[1]
    totals = np.diff(take_unchecked(prefix_sums, bounds, 1))
    lengths = np.diff(bounds[::n_slots])
    left = prefix_sums[:, 1:]
    left -= np.repeat(
        take_unchecked(prefix_sums, bounds[:-1], 1), np.diff(bounds), axis=1
    )
    total = totals[:, ::n_slots]
    left_float = left.astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        purity = limits.purity(
            left_float, np.repeat(total.astype(float), lengths, axis=1) - left_float
        )

    max_indices = np.flatnonzero(
        purity == np.repeat(np.maximum.reduceat(purity, starts[:, 0]), lengths)
    )
    best = max_indices[np.searchsorted(max_indices, starts[:, 0])]
    slot = (starts.T[1:] <= best).sum(axis=0)
    return best, {
        "slot": slot,
        "purity": purity[best],
        "left": left[:, best],
        "total": total,
    }


def _distinct_columns(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of a matrix and the inverse indices that reconstruct it."""
    order = np.lexsort(codes)
    inverse = np.empty(codes.shape[1], np.intp)
    codes = take_unchecked(codes, order, 1)
    is_first = np.append(True, (codes[:, 1:] != codes[:, :-1]).any(axis=0))
    inverse[order] = is_first.cumsum() - 1
    return take_unchecked(codes, np.flatnonzero(is_first), 1), inverse


def _chunk_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + STRETCH_ROWS) for start in range(0, n_rows, STRETCH_ROWS)
    )


def _pack_counts(counts: np.ndarray) -> np.ndarray:
    """Bit-pack each column of ``counts`` into one int64, or return an unpacked copy if the sums would overflow."""
    bits = 63 // len(counts)
    if counts[1].sum() >> bits:
        return counts.astype(np.int64)
    return sum(count.astype(np.int64) << bits * i for i, count in enumerate(counts))[
        None
    ]


def _unpack_counts(packed_counts: np.ndarray, n_counts: int) -> np.ndarray:
    """Unpack sums of bit-packed counts into one row per count."""
    bits = 63 // n_counts
    return (
        packed_counts
        if len(packed_counts) == n_counts
        else packed_counts >> bits * np.arange(n_counts)[:, None] & (1 << bits) - 1
    )


def _sum_by_cell(
    cells: np.ndarray, counts: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ``cells`` and, for each, the summed ``counts`` of the columns it occurs in."""
    cells, column_idx = _sort_with_column_indices(cells)
    ends = np.flatnonzero(np.append(cells[1:] != cells[:-1], True))
    prefix_sums = [
        take_unchecked(take_unchecked(count, column_idx).cumsum(), ends)
        for count in counts
    ]
    return take_unchecked(cells, ends), np.diff(prefix_sums, prepend=0)


def _sort_with_column_indices(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries of a matrix in ascending order, with the column index of each."""
    n_columns = cells.shape[1]
    column_bits = n_columns.bit_length()
    if int(cells.max()).bit_length() + column_bits > 63:
        order = np.argsort(cells, axis=None)
        return cells.take(order), order % n_columns
    # Sorting with the column index in the low bits is several times faster than argsort.
    sort_keys = cells << column_bits
    sort_keys |= np.arange(n_columns)
    (sort_keys := sort_keys.ravel()).sort()
    return sort_keys >> column_bits, np.bitwise_and(
        sort_keys, (1 << column_bits) - 1, out=sort_keys
    )
