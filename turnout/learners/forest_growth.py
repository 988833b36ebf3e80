"""Two-stage distributed forest training (Panda et al., 2009).

Large nodes are split using histograms aggregated over all shards; these nodes form the upper trees.
Once a node is small enough, its rows are shuffled to a single task, which builds the subtree locally.
Subtrees are bundled to balance task load and stored in a table. Every tree shuffles its own sample,
so trees are grown in batches, and each batch's shuffle files are cleaned up before the next one starts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from turnout.learners.binning import Binning
from turnout.learners.training_set import FOLDS, TrainingSet, resample
from turnout.learners.trees import (
    TreeGrower,
    Nodes,
    HistogramBuilder,
    best_splits,
    mix64,
)
from turnout.operators.arrays import (
    Columns,
    Record,
    as_records,
    explode_records,
    map_parts,
    map_records,
    downcast_counts,
    pack_arrays,
    take_unchecked,
    unpack_arrays,
)
from turnout.workspace import Store, collect_and_release

if TYPE_CHECKING:
    from turnout.learners.forest import RandomForest

# Target number of patterns per bundle, and the maximum per subtree.
TASK_PATTERNS = 1 << 17

# Upper trees are sent to every task, so each tree batch is limited to about this many upper nodes.
# With unbalanced splits, an upper tree has several nodes for each full-size subtree below it.
GROVE_CROWN_NODES = 1 << 20
TOP_NODES_PER_SUBTREE = 8

# Target patterns per core, summed over all trees in a batch. A batch always has at least one tree.
GROVE_PATTERNS_PER_CORE = 1 << 22

# Split at least this many upper levels so that even a small tree's subtrees grow in parallel.
MIN_TOP_LEVELS = 2

# Number of trees a shard is routed through at a time.
TREES_PER_STEP = 16

ROUTED_ROWS_SCHEMA = "part int, n_leaves int, piece binary"

_NO_BUNDLE = -1
_SUM_FIELDS = ("positives", "rows", "patterns")
_SPLITS_SCHEMA = (
    "part int, node array<bigint>, slot array<bigint>, threshold array<double>, purity array<double>, "
    "left array<array<bigint>>, total array<array<bigint>>"
)
_NO_SPLITS = {
    **dict.fromkeys(("node", "slot", "threshold", "purity"), np.empty(0, np.int64)),
    **dict.fromkeys(("left", "total"), np.empty((len(_SUM_FIELDS), 0), np.int64)),
}


@dataclass(frozen=True)
class UpperTrees:
    """The upper nodes of a batch of trees, ordered by tree and then by fit.

    For a leaf that continues as a subtree, ``bundle`` is its bundle ID and ``slot`` its root index in that bundle.
    """

    nodes: Nodes
    bundle: np.ndarray
    slot: np.ndarray

    @property
    def n_bundles(self) -> int:
        """The number of bundles. Bundle IDs are contiguous and start at 0."""
        return int(self.bundle.max()) + 1

    def deal(
        self,
        leaf: np.ndarray,
        row: np.ndarray,
        binning: Binning,
        codes: np.ndarray,
        **extra_columns,
    ) -> Iterator[Record]:
        """Partition routed rows into one record per bundle, storing each row's features once per record.

        Features are passed in and serialized in the encoding produced by ``Binning.coded``.
        """
        bundle_ids = take_unchecked(self.bundle, leaf)
        order = np.argsort(downcast_counts(bundle_ids - _NO_BUNDLE), kind="stable")
        starts = np.flatnonzero(
            np.diff(take_unchecked(bundle_ids, order), prepend=_NO_BUNDLE - 1)
        )
        local_index = np.empty(codes.shape[1], np.int32)
        for indices in np.split(order, starts)[1:]:
            rows = take_unchecked(row, indices)
            row_mask = np.zeros(len(local_index), bool)
            row_mask[rows] = True
            unique_rows = np.flatnonzero(row_mask)
            local_index[unique_rows] = np.arange(len(unique_rows))
            bins = binning
            bundle_codes = take_unchecked(codes, unique_rows, 1)
            if len(bins.values) > bundle_codes.size:
                bins, bundle_codes = Binning.coded(
                    take_unchecked(bins.values, bundle_codes + bins.starts[:, None])
                )
            payload = {
                "leaf": downcast_counts(take_unchecked(leaf, indices)),
                "steps": np.diff(
                    take_unchecked(local_index, rows), prepend=np.int32(0)
                ),
            }
            payload |= {
                "values": bins.values,
                "starts": bins.starts,
                "codes": bundle_codes,
            }
            payload |= {
                name: take_unchecked(values, indices, -1)
                for name, values in extra_columns.items()
            }
            yield {
                "part": int(bundle_ids[indices[0]]),
                "n_leaves": len(indices),
                "piece": pack_arrays(payload, "zstd"),
            }


@dataclass(frozen=True)
class TreeBatch:
    """Consecutive trees of a forest: their upper nodes and a table of subtree bundles keyed by ``part``."""

    n_trees: int
    crowns: UpperTrees
    bundles: DataFrame


def concat_bundle_records(records: pa.Table, coded: bool = False) -> Record:
    """Concatenate the records that ``UpperTrees.deal`` produced for one bundle.

    If ``coded`` is true, the result's ``features`` stay encoded using its merged ``binning``.
    """
    payloads = [unpack_arrays(payload.as_py(), "zstd") for payload in records["piece"]]
    n_rows = 0
    binnings = [
        Binning(p["values"], np.diff(p.pop("starts"), append=len(p.pop("values"))))
        for p in payloads
    ]
    binning, code_maps = (
        Binning.merged(binnings)
        if coded
        else (None, [bins.values for bins in binnings])
    )
    for payload, bins, code_map in zip(payloads, binnings, code_maps, strict=True):
        payload["features"] = take_unchecked(
            code_map, payload.pop("codes") + bins.starts[:, None]
        )
        payload["row"], n_rows = (
            payload.pop("steps").cumsum() + n_rows,
            n_rows + payload["features"].shape[1],
        )
    arrays = {
        name: np.hstack([payload[name] for payload in payloads]) for name in payloads[0]
    }
    return {"part": records["part"][0].as_py(), "binning": binning, **arrays}


def sort_and_encode(features: np.ndarray) -> tuple[np.ndarray, Binning, np.ndarray]:
    """Encode rows and sort them for better compression. Return the sort order, binning and sorted codes."""
    binning, codes = Binning.coded(features)
    order = np.lexsort(codes[::-1])
    return order, binning, take_unchecked(codes, order, 1)


def plan_tree_batches(training: TrainingSet, n_fits: int, trees: range) -> list[range]:
    """Split a forest's ``trees`` into batches that are grown together."""
    n_upper_nodes = (
        TOP_NODES_PER_SUBTREE * n_fits * math.ceil(training.n_patterns / TASK_PATTERNS)
    )
    pattern_budget = (
        GROVE_PATTERNS_PER_CORE * training.spark.sparkContext.defaultParallelism
    )
    batch_size = max(
        min(
            GROVE_CROWN_NODES // n_upper_nodes,
            pattern_budget // (n_fits * training.n_patterns),
        ),
        1,
    )
    return [
        trees[start : start + batch_size] for start in range(0, len(trees), batch_size)
    ]


def grow(
    forest: RandomForest,
    training: TrainingSet,
    held_out: Sequence[int],
    trees: range,
    store: Store,
) -> TreeBatch:
    """Grow one batch of ``trees`` for every held-out fold and materialize its bundles in ``store``."""
    builder = _TreeBatchBuilder(forest, trees, list(held_out), training.n_features)
    upper_trees, path_hashes = builder.grow_crowns(training.shards)
    return TreeBatch(
        len(trees),
        upper_trees,
        store(builder.grow_subtrees(training.shards, upper_trees, path_hashes)),
    )


@dataclass(frozen=True)
class _TreeBatchBuilder:
    """Builds one batch of trees."""

    forest: RandomForest
    trees: range
    held_out: list[int]
    n_features: int

    def growth(self, path_hashes: np.ndarray, depths: np.ndarray) -> TreeGrower:
        """Create a ``TreeGrower`` starting from nodes with the given path hashes and depths."""
        max_features = (
            self.n_features if self.forest.all_features else math.isqrt(self.n_features)
        )
        return TreeGrower(
            path_hashes, depths, self.forest.limits, self.n_features, max_features
        )

    def sample(
        self, shard: Record, roots: np.ndarray, order: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Sample a shard's patterns for ``roots`` and return their root, row and counts (positives, rows, 1).

        If ``order`` is given, row indices refer to the patterns in that order.
        """

        def reorder(values: np.ndarray) -> np.ndarray:
            return values if order is None else take_unchecked(values, order, -1)

        (positives, negatives), fold = shard["counts"], reorder(shard["fold"])
        trees, fits = np.divmod(roots, len(self.held_out))
        samples = []
        for tree in np.unique(trees).tolist():
            if self.forest.bootstrap:
                positives, negatives = resample(
                    shard, self.forest.seed, self.trees[tree]
                )
            row_counts = downcast_counts(positives + negatives)
            counts = reorder(
                np.array(
                    [positives, row_counts, np.ones_like(row_counts)], row_counts.dtype
                )
            )
            for root, fit in zip(
                roots[trees == tree], fits[trees == tree], strict=True
            ):
                row = np.flatnonzero((counts[1] > 0) & (fold != self.held_out[fit]))
                samples.append(
                    (
                        np.full(len(row), root, np.int32),
                        row,
                        take_unchecked(counts, row, 1),
                    )
                )
        return tuple(
            np.concatenate(parts, axis=-1) for parts in zip(*samples, strict=True)
        )

    def by_step(self, roots: np.ndarray) -> list[np.ndarray]:
        """Deduplicate ``roots`` and split them into groups of at most ``TREES_PER_STEP`` trees."""
        roots = np.unique(roots)
        group_ids = roots // (TREES_PER_STEP * len(self.held_out))
        return np.split(roots, np.flatnonzero(np.diff(group_ids, prepend=-1)))[1:]

    def grow_crowns(self, shards: DataFrame) -> tuple[UpperTrees, np.ndarray]:
        """Split nodes until each fits in one task. Return the upper trees and the subtree roots' path hashes."""
        seed = mix64(np.array([self.forest.seed], np.uint64))
        trees = np.array(self.trees, np.uint64).repeat(len(self.held_out))
        grower = self.growth(mix64(seed + trees), np.zeros(len(trees)))
        subtree_roots = []
        while len(grower.open):
            n_patterns = self._split_level(shards, grower)[2]
            is_ready = (n_patterns <= TASK_PATTERNS) & (
                len(subtree_roots) + 1 >= MIN_TOP_LEVELS
            )
            subtree_roots.append(
                (grower.open[is_ready], grower.paths[is_ready], n_patterns[is_ready])
            )
            grower.keep(~is_ready)

        leaves, leaf_hashes, sizes = map(
            np.concatenate, zip(*subtree_roots, strict=True)
        )
        path_hashes = np.zeros(len(grower.nodes.left), np.uint64)
        path_hashes[leaves] = leaf_hashes
        # Co-locate each fit's subtrees so that its queries can skip the bundles of other fits.
        order = np.lexsort(np.divmod(grower.nodes.root[leaves], len(self.held_out)))
        n_cores = shards.sparkSession.sparkContext.defaultParallelism
        return (
            _assign_bundles(grower.nodes, leaves[order], sizes[order], n_cores),
            path_hashes,
        )

    def grow_subtrees(
        self, shards: DataFrame, upper_trees: UpperTrees, path_hashes: np.ndarray
    ) -> DataFrame:
        """Shuffle each bundle's rows to one task and build its subtrees locally."""
        root_groups = self.by_step(
            upper_trees.nodes.root[upper_trees.bundle != _NO_BUNDLE]
        )

        def route_rows(shard: Record) -> Iterator[Record]:
            order, *encoded = sort_and_encode(shard["features"])
            features = take_unchecked(shard["features"], order, 1)
            for roots in (
                chunk for group in root_groups for chunk in _chunk_roots(group, shard)
            ):
                root, row, counts = self.sample(shard, roots, order)
                leaf = upper_trees.nodes.descend(root, row, features)
                routed = np.flatnonzero(
                    take_unchecked(upper_trees.bundle, leaf) != _NO_BUNDLE
                )
                yield from upper_trees.deal(
                    leaf[routed],
                    row[routed],
                    *encoded,
                    amounts=take_unchecked(counts[:2], routed, 1),
                )

        def build_subtrees(records: pa.Table) -> Record:
            bundle_data = concat_bundle_records(records, coded=True)
            leaves = np.flatnonzero(upper_trees.bundle == bundle_data["part"])
            grower = self.growth(path_hashes[leaves], upper_trees.nodes.depth[leaves])
            inputs = (
                bundle_data[name] for name in ("row", "amounts", "features", "binning")
            )
            return {
                "nodes": grower.finish(
                    upper_trees.slot[bundle_data["leaf"]], *inputs
                ).packed()
            }

        return map_parts(
            map_records(shards, route_rows, ROUTED_ROWS_SCHEMA),
            upper_trees.n_bundles,
            build_subtrees,
            "part int, nodes binary",
        )

    def _split_level(self, shards: DataFrame, grower: TreeGrower) -> np.ndarray:
        """Split the open nodes of all upper trees in one pass and return the counts of the new open nodes."""
        nodes = grower.nodes
        positions = grower.positions()
        candidates = grower.candidates()
        root_groups = self.by_step(nodes.root[grower.open])
        limits = grower.limits

        def compute_histograms(shard: Record) -> Iterator[Columns]:
            builder = HistogramBuilder(shard["features"])
            for group_id, roots in (
                (group_id, chunk)
                for group_id, group in enumerate(root_groups)
                for chunk in _chunk_roots(group, shard)
            ):
                root, row, counts = self.sample(shard, roots)
                position = positions[nodes.descend(root, row, shard["features"])]
                if len(active := np.flatnonzero(position >= 0)):
                    histogram = builder.histogram(
                        position[active],
                        row[active],
                        take_unchecked(counts, active, 1),
                        candidates,
                    )
                    sums = dict(zip(_SUM_FIELDS, histogram["sums"], strict=True))
                    yield {
                        "part": np.full(len(histogram["trial"]), group_id),
                        **histogram,
                        **sums,
                    }

        def select_splits(aggregated: pa.Table) -> Record:
            _, trial, value, *sums = aggregated.sort_by(
                [("trial", "ascending"), ("value", "ascending")]
            ).columns
            histogram = {
                "trial": trial.to_numpy(),
                "value": value.to_numpy(),
                "sums": np.array(sums),
            }
            return best_splits(histogram, len(candidates), limits)

        schema = ", ".join(
            [
                "part int, trial bigint, value double",
                *(f"{name} bigint" for name in _SUM_FIELDS),
            ]
        )
        histograms_df = (
            explode_records(shards, compute_histograms, schema)
            .groupBy("part", "trial", "value")
            .sum(*_SUM_FIELDS)
        )
        splits = collect_and_release(
            map_parts(histograms_df, len(root_groups), select_splits, _SPLITS_SCHEMA)
        ).sort_by("part")
        parts = [_NO_SPLITS, *as_records(splits)]
        return grower.split(
            {name: np.hstack([part[name] for part in parts]) for name in _NO_SPLITS},
            candidates,
        )


def _chunk_roots(roots: np.ndarray, shard: Record) -> list[np.ndarray]:
    """Split ``roots`` into chunks that each sample a few bundles' worth of patterns, regardless of shard size."""
    chunk_size = max(2 * TASK_PATTERNS // len(shard["fold"]), len(FOLDS))
    return np.split(roots, range(chunk_size, len(roots), chunk_size))


def _assign_bundles(
    nodes: Nodes, leaves: np.ndarray, sizes: np.ndarray, n_cores: int
) -> UpperTrees:
    """Pack the subtrees rooted at ``leaves`` into similarly sized bundles, with the same number per core."""
    n_bundles = n_cores * math.ceil(sizes.sum() / (TASK_PATTERNS * n_cores))
    buckets = (np.cumsum(sizes) - sizes) * n_bundles // max(sizes.sum(), 1)
    bundle_ids = np.full(len(nodes.left), _NO_BUNDLE, np.int32)
    bundle_ids[leaves] = np.unique(buckets, return_inverse=True)[1]
    order = np.argsort(bundle_ids, kind="stable")
    slot = np.empty_like(bundle_ids)
    slot[order] = np.arange(len(slot)) - np.searchsorted(
        bundle_ids[order], bundle_ids[order]
    )
    return UpperTrees(nodes, bundle_ids, slot)
