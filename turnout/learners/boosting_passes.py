"""Distributed histogram passes for boosted tree training.

The training state is a table with one partition per shard group and fit group. Within a partition, each
block of encoded patterns is one row, followed by one row of margins per fit. A pass aggregates every
block's residuals by fit, node and bin. Histogram size depends on the hyperparameters and the bin count.
Passes read the state from a cached RDD to avoid converting its bytes for Python on every pass.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.learners.binning import Binning
from turnout.learners.boosted_model import BoostedModel, Ensemble
from turnout.learners.boosted_tree import PartialTree, residuals
from turnout.learners.joint_codes import (
    MASK_BITS,
    STRETCH_ROWS,
    EncodedRows,
    to_bitmasks,
    bit_indices,
    intersect_bitmasks,
)
from turnout.learners.training_set import TrainingSet, resample
from turnout.operators.arrays import (
    Columns,
    Record,
    as_records,
    map_batches,
    downcast_counts,
    pack_arrays,
    take_unchecked,
    unpack_arrays,
)
from turnout.session import map_concurrently
from turnout.workspace import scratch

if TYPE_CHECKING:
    from turnout.learners.boosting import Boosting

# Approximate cap on the patterns sampled to build each speculative tree. Does not affect results.
GUESS_PATTERNS = 1 << 15

# Checkpoint margins at multiples of this many passes, provided fits average at least a third as many
# new trees. Between checkpoints, tasks replay those trees.
PASSES_PER_CHECKPOINT = 16

# Small shards are concatenated until a block has this many patterns.
BLOCK_PATTERNS = 1 << 17

# Number of margins that justifies the overhead of launching a task.
TASK_MARGINS = 1 << 18

# Target patterns per task. Any remaining cores parallelize over fits, which adds no partial histograms.
TASK_PATTERNS = 1 << 17

# Above this many fits, run concurrent pipelines so histogram aggregation overlaps with split selection.
LANE_FITS = 24

# Maximum partial histograms per fit to merge on the driver. Above this, reduce on the executors first.
DRIVER_SUMS = 16

_STATE_SCHEMA = "fit int, content binary"

# Sentinel fit ID for rows that hold a pattern block.
_NO_FIT = -1

# A tree's serialized leaf bitmasks and leaf values.
_SerializedSteps = bytes

# Avoid contention: threads running small NumPy operations concurrently only slow each other down.
_boosting_lock = threading.Lock()


def boost(
    learners: Sequence[Boosting],
    training: TrainingSet,
    held_out: Sequence[int],
    sizes: Sequence[int],
    initial_models: Sequence[BoostedModel] | None = None,
) -> Iterator[list[BoostedModel]]:
    """Fit learners of the same type for every held-out fold, sharing passes between fits.

    Yields the models at each of the ascending ensemble ``sizes``, resuming from ``initial_models`` if given.
    """
    sample = _PatternBlock(_block(_sample(training), training.binning))
    fits_by_learner = [
        [_FitState(learner, fold, training, sample) for fold in held_out]
        for learner in learners
    ]
    fits = [fit for learner_fits in fits_by_learner for fit in learner_fits]
    for fit, trees in zip(
        fits,
        (trees for model in initial_models or () for trees in model.ensembles),
        strict=False,
    ):
        fit.append(trees)
    n_pipelines, n_fit_groups, n_shares = _plan_parallelism(training, len(fits))
    pipelines = [
        _run_passes(fits[i::n_pipelines], training, sizes, n_fit_groups, n_shares)
        for i in range(n_pipelines)
    ]
    with ExitStack() as stack:
        for pipeline in pipelines:
            stack.enter_context(closing(pipeline))
        for size in sizes:
            map_concurrently(training.spark, next, pipelines, n_pipelines)
            yield [
                _build_model(learner_fits, size, training.n_features)
                for learner_fits in fits_by_learner
            ]


def _plan_parallelism(training: TrainingSet, n_fits: int) -> tuple[int, int, int]:
    """Return the number of pipelines, fit groups per pipeline, and shard groups (``n_shares``).

    Each task processes one shard group for one fit group.
    """
    n_cores = training.spark.sparkContext.defaultParallelism
    n_tasks = min(n_cores, math.ceil(n_fits * training.n_patterns / TASK_MARGINS))
    n_fit_groups = min(
        max(n_tasks // max(math.ceil(training.n_patterns / TASK_PATTERNS), 2), 1),
        n_fits,
    )
    n_pipelines = min(n_fit_groups, math.ceil(n_fits / LANE_FITS))
    return (
        n_pipelines,
        n_fit_groups // n_pipelines,
        min(max(n_tasks // n_fit_groups, 2), training.n_shards),
    )


def _run_passes(
    fits: Sequence[_FitState],
    training: TrainingSet,
    sizes: Sequence[int],
    n_fit_groups: int,
    n_shares: int,
) -> Iterator[None]:
    """Run one pipeline's passes, yielding whenever all its fits have reached the next of ``sizes``."""
    state = _build_initial_state(training, len(fits), n_fit_groups, n_shares)
    pass_counter = count()
    with ExitStack() as stack:
        for size in sizes:
            while any(len(fit.trees) < size for fit in fits):
                active_fits = {
                    fit_id: fit
                    for fit_id, fit in enumerate(fits)
                    if len(fit.trees) < sizes[-1]
                }
                n_passes, n_recent = next(pass_counter), np.mean(
                    [len(fit.recent) for fit in active_fits.values()]
                )
                if n_passes % PASSES_PER_CHECKPOINT == 0 and (
                    not n_passes or 3 * n_recent >= PASSES_PER_CHECKPOINT
                ):
                    with stack.pop_all():
                        state = stack.enter_context(scratch())(
                            _caught_up(state, active_fits)
                        )
                    # Rows pickled by Python deserialize many times faster than JVM rows.
                    cached_rdd = state.rdd.map(tuple).persist(
                        StorageLevel.MEMORY_AND_DISK_DESER
                    )
                    stack.callback(cached_rdd.unpersist)
                _run_pass(cached_rdd, active_fits, n_shares)
            yield


class _PatternBlock:
    """Margin updates and histogram computation for one block of encoded patterns."""

    def __init__(self, block: Columns):
        self.size = len(block["fold"])
        self._block = block
        self._rows = EncodedRows.load(block)
        self._drawn = {}

    def advance(
        self, margin: np.ndarray, trees: Sequence[_SerializedSteps]
    ) -> np.ndarray:
        """Return ``margin`` with each tree's predictions added in order."""
        for masks, values in _unpack_trees(trees):
            margin = margin + take_unchecked(
                values, bit_indices(self._rows.bits(masks))
            )
        return margin

    def histogram(
        self, request: _HistogramRequest, stored_margin: np.ndarray
    ) -> np.ndarray:
        """Compute the requested histogram, indexed by statistic, node and bin."""
        counts = self._counts(request.learner, request.n_trees)
        sums = []
        in_sample = (counts[1] > 0) & (self._block["fold"] != request.held_out)
        recent_trees = [
            (self._rows.tables(masks), values)
            for masks, values in _unpack_trees(request.recent)
        ]
        for offset, masks in zip(count(0, MASK_BITS), request.masks):
            bits = self._rows.bits(downcast_counts(masks))
            n_nodes = min(request.n_nodes - offset, MASK_BITS)
            selected_rows = np.flatnonzero(in_sample & (bits > 0))
            code_sums = None
            for start in range(0, max(len(selected_rows), 1), STRETCH_ROWS):
                rows = selected_rows[start : start + STRETCH_ROWS]
                margin = take_unchecked(stored_margin, rows)
                codes = [
                    take_unchecked(column, rows).astype(np.intp)
                    for column in self._rows.codes
                ]
                for tables, values in recent_trees:
                    margin += take_unchecked(
                        values, bit_indices(intersect_bitmasks(tables, codes))
                    )
                stats = residuals(
                    request.learner,
                    margin,
                    *take_unchecked(counts, rows, 1).astype(float),
                )
                chunk_sums = self._rows.by_code(
                    codes,
                    bit_indices(take_unchecked(bits, rows)).astype(np.intp),
                    n_nodes,
                    stats,
                )
                code_sums = (
                    chunk_sums
                    if code_sums is None
                    else list(map(np.add, code_sums, chunk_sums))
                )
            sums.append(np.zeros((len(stats), n_nodes, len(masks))))
            self._rows.spread(sums[-1], code_sums)
        return np.concatenate(sums, axis=1)

    def _counts(self, learner: Boosting, tree_index: int) -> np.ndarray:
        """Return per-pattern positive and total counts in a tree's sample, caching recent samples across fits."""
        if (sample_key := _sample_key(learner, tree_index)) not in self._drawn:
            cached = self._block.get(f"drawn {sample_key}")
            counts = (
                _drawn(self._block, sample_key)
                if cached is None
                else unpack_arrays(cached.data, "zstd")["counts"]
            )
            self._drawn = dict(list(self._drawn.items())[-8:]) | {sample_key: counts}
        return self._drawn[sample_key]


def _unpack_trees(
    trees: Sequence[_SerializedSteps],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each bitmask row of each tree, with its leaf values indexed by bit position."""
    for tree in trees:
        masks, values = unpack_arrays(tree, "lz4").values()
        for offset, mask_row in zip(count(0, MASK_BITS), masks):
            values_by_bit = np.zeros(MASK_BITS + 1)
            leaf_values = values[offset : offset + MASK_BITS]
            values_by_bit[: len(leaf_values)] = leaf_values
            yield mask_row, values_by_bit


def _sample_key(learner: Boosting, tree_index: int) -> tuple | None:
    """Return the key that determines a tree's sample, or ``None`` if subsampling is disabled."""
    return (
        (learner.seed, tree_index, learner.subsample) if learner.subsample < 1 else None
    )


def _drawn(block: Columns, sample_key: tuple | None) -> np.ndarray:
    """Compute the sampled positive and total row counts for each pattern in a block."""
    counts = block["counts"].astype(np.int64)
    boundaries = block["ends"][:-1]
    if sample_key:
        shard_fields = (
            block["shards"].tolist(),
            np.split(block["fold"], boundaries),
            np.hsplit(counts, boundaries),
        )
        shards = (
            {"shard": s, "fold": f, "counts": c}
            for s, f, c in zip(*shard_fields, strict=True)
        )
        counts = np.hstack([resample(shard, *sample_key) for shard in shards])
    counts[1] += counts[0]
    return downcast_counts(counts)


def _with_cached_samples(block: Columns, sample_keys: Iterable[tuple]) -> Columns:
    """Return a copy of the block with only these samples cached, to avoid resampling at every tree level."""
    updated_block = {
        name: values for name, values in block.items() if not name.startswith("drawn ")
    }
    for sample_key in sample_keys:
        if (cached := block.get(f"drawn {sample_key}")) is None:
            cached = np.frombuffer(
                pack_arrays({"counts": _drawn(block, sample_key)}, "zstd"), np.uint8
            )
        updated_block[f"drawn {sample_key}"] = cached
    return updated_block


@dataclass(frozen=True)
class _HistogramRequest:
    """Task inputs for one fit: the trees added since the last checkpoint and the nodes to aggregate."""

    learner: Boosting
    held_out: int
    n_trees: int
    recent: Sequence[_SerializedSteps]
    n_nodes: int
    masks: np.ndarray


class _FitState:
    """Training state of one ensemble, initialized to the log odds of its training examples."""

    def __init__(
        self,
        learner: Boosting,
        held_out: int,
        training: TrainingSet,
        sample: _PatternBlock,
    ):
        negatives, positives = training.class_counts(held_out).clip(0.5)
        self.learner = learner
        self.held_out = held_out
        self.start = math.log(positives / negatives)
        self.trees: list[Ensemble] = []
        self.recent: list[_SerializedSteps] = []
        self._sample, self._margin, self._binning = (
            sample,
            np.full(sample.size, self.start),
            training.binning,
        )
        self._new_draft = partial(PartialTree, learner, training.binning)
        self._draft, self._guess = self._new_draft(), None

    def request(self) -> _HistogramRequest:
        """Build a histogram request for a speculative tree, or for the next level once speculation has failed."""
        if self._sample is None:
            return self._asking(self._draft.wanted, self.recent)
        self._guess = speculative_tree = self._new_draft()
        while (
            len(speculative_tree.wanted)
            and speculative_tree.level < self.learner.max_depth - 1
        ):
            speculative_tree.settle(
                self._sample.histogram(
                    self._asking(speculative_tree.wanted, []), self._margin
                )
            )
        return self._asking(speculative_tree.tips()[1], self.recent)

    def receive(self, sums: np.ndarray) -> None:
        """Grow the current tree as far as the full-data histogram allows."""
        if self._sample is None:
            self._draft.settle(sums)
        else:
            self._draft.follow(self._guess, sums)
        if len(self._draft.wanted):
            # Stop speculating after a miss: later trees fit weaker residuals, so the sample will do no better.
            self._sample = self._margin = None
        else:
            self._add(self._draft.tree, *self._draft.leaves())

    def append(self, trees: Ensemble) -> None:
        """Append the completed trees from a previous run."""
        for i in range(len(trees)):
            self._add(trees[i : i + 1], *_leaves(trees[i : i + 1], self._binning))

    def _add(self, tree: Ensemble, bin_masks: np.ndarray, values: np.ndarray) -> None:
        serialized_tree = pack_arrays(
            {"masks": downcast_counts(to_bitmasks(bin_masks)), "values": values}, "lz4"
        )
        self.trees.append(tree)
        self.recent, self._draft = [*self.recent, serialized_tree], self._new_draft()
        if self._sample is not None:
            self._margin = self._sample.advance(self._margin, [serialized_tree])

    def _asking(
        self, bin_masks: np.ndarray, recent_trees: Sequence[_SerializedSteps]
    ) -> _HistogramRequest:
        return _HistogramRequest(
            self.learner,
            self.held_out,
            len(self.trees),
            recent_trees,
            len(bin_masks),
            to_bitmasks(bin_masks),
        )


def _leaves(tree: Ensemble, binning: Binning) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin mask and value of each leaf."""
    bin_masks = np.ones((1, len(binning.values)), bool)
    while len(bin_masks) < tree.leaves.shape[1]:
        level = slice(len(bin_masks) - 1, 2 * len(bin_masks) - 1)
        is_split_feature = binning.feature_of == tree.features[0, level, None]
        goes_right = is_split_feature & (
            binning.values > tree.thresholds[0, level, None]
        )
        bin_masks = np.vstack(
            [bin_masks & ~goes_right, bin_masks & (goes_right | ~is_split_feature)]
        )
    return bin_masks, tree.leaves[0]


def _sample(training: TrainingSet) -> list[Record]:
    """Collect the first shards (random subsets of the patterns), downsampling if a single shard is too large."""
    shard_size = training.n_patterns / training.n_shards
    stride = math.ceil(shard_size / GUESS_PATTERNS)
    shards = as_records(
        training.shards.limit(max(int(GUESS_PATTERNS / shard_size), 1)).toArrow()
    )
    return [
        shard
        | {name: shard[name][..., ::stride] for name in ("fold", "counts", "features")}
        for shard in shards
    ]


def _block(shards: Sequence[Record], binning: Binning) -> Columns:
    """Concatenate shards into one block and encode their features."""
    features, fold, counts = (
        np.hstack([shard[name] for shard in shards])
        for name in ("features", "fold", "counts")
    )
    shard_ids, sizes = np.array(
        [(shard["shard"], len(shard["fold"])) for shard in shards]
    ).T
    encoded = EncodedRows.of(binning.apply(features)).arrays()
    return {
        "shards": shard_ids,
        "ends": sizes.cumsum(),
        "fold": fold,
        "counts": downcast_counts(counts),
        **encoded,
    }


def _build_initial_state(
    training: TrainingSet, n_fits: int, n_fit_groups: int, n_shares: int
) -> DataFrame:
    """Build the initial state table with empty margins."""
    binning = training.binning

    def build_block_records(shards: Sequence[Record]) -> Iterator[Record]:
        yield {"fit": _NO_FIT, "content": pack_arrays(_block(shards, binning))}
        yield from (
            {"fit": fit_id, "content": b""}
            for fit_id in range(shards[0]["team"], n_fits, n_fit_groups)
        )

    def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        buffer = []
        for shard in _iter_records(batches):
            buffer.append(shard)
            if (
                sum(len(buffered_shard["fold"]) for buffered_shard in buffer)
                >= BLOCK_PATTERNS
            ):
                yield from build_block_records(buffer)
                buffer = []
        if buffer:
            yield from build_block_records(buffer)

    replicated_df = training.shards.withColumn(
        "team", F.explode(F.lit(list(range(n_fit_groups))))
    )
    partition_id = F.col("team") * n_shares + F.col("shard") % n_shares
    return map_batches(
        replicated_df.repartitionById(n_fit_groups * n_shares, partition_id),
        merge_shards,
        _STATE_SCHEMA,
    )


def _caught_up(state: DataFrame, fits: dict[int, _FitState]) -> DataFrame:
    """Return the state for ``fits`` only, with completed trees applied to the margins and upcoming samples cached."""
    pending_updates, sample_keys = {
        fit_id: (fit.start, fit.recent) for fit_id, fit in fits.items()
    }, set()
    for fit in fits.values():
        lookahead = range(
            2 * PASSES_PER_CHECKPOINT // max(fit.learner.max_depth, 2) + 3
        )
        sample_keys |= {
            _sample_key(fit.learner, len(fit.trees) + offset) for offset in lookahead
        } - {None}
        fit.recent = []

    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for row in _iter_records(batches):
            if row["fit"] == _NO_FIT:
                patterns = _PatternBlock(block := unpack_arrays(row["content"]))
                yield row | {
                    "content": pack_arrays(_with_cached_samples(block, sample_keys))
                }
            elif row["fit"] in pending_updates:
                base_margin, recent_trees = pending_updates[row["fit"]]
                margin = (
                    np.frombuffer(row["content"])
                    if len(row["content"])
                    else np.full(patterns.size, base_margin)
                )
                yield row | {
                    "content": patterns.advance(margin, recent_trees).tobytes()
                }

    return map_batches(state, update_partition, _STATE_SCHEMA)


def _run_pass(state: RDD, fits: dict[int, _FitState], n_shares: int) -> None:
    with _boosting_lock:
        requests = {fit_id: fit.request() for fit_id, fit in fits.items()}

    def compute_histograms(
        rows: Iterable[tuple[int, bytes]],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for fit_id, content in rows:
            if fit_id == _NO_FIT:
                patterns = _PatternBlock(unpack_arrays(content))
            elif fit_id in requests:
                yield fit_id, patterns.histogram(
                    requests[fit_id], np.frombuffer(content)
                )

    partials_rdd = state.mapPartitions(
        lambda rows: _serialize_histograms(_sum_histograms(compute_histograms(rows)))
    )
    if n_shares > DRIVER_SUMS:
        shuffled_rdd = partials_rdd.partitionBy(min(len(fits), n_shares), int)
        collected = shuffled_rdd.mapPartitions(
            lambda rows: _serialize_histograms(
                _sum_histograms(_deserialize_histograms(rows))
            )
        ).collect()
        shuffled_rdd.cleanShuffleDependencies()
    else:
        collected = partials_rdd.collect()
    with _boosting_lock:
        for fit_id, sums in _sum_histograms(_deserialize_histograms(collected)).items():
            fits[fit_id].receive(sums)


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    return (record for batch in batches for record in as_records(batch))


def _sum_histograms(
    histograms: Iterable[tuple[int, np.ndarray]],
) -> dict[int, np.ndarray]:
    totals = {}
    for fit_id, sums in histograms:
        totals[fit_id] = (
            np.add(totals[fit_id], sums, out=sums) if fit_id in totals else sums
        )
    return totals


def _serialize_histograms(totals: dict[int, np.ndarray]) -> Iterator[tuple[int, bytes]]:
    """Serialize each fit's histogram as one row, storing only the non-empty cells."""
    for fit_id, sums in totals.items():
        nonempty = sums[1] > 0
        yield fit_id, pack_arrays(
            {
                "filled": nonempty,
                "cells": take_unchecked(
                    sums.reshape(len(sums), -1), np.flatnonzero(nonempty), 1
                ),
            }
        )


def _deserialize_histograms(
    rows: Iterable[tuple[int, bytes]],
) -> Iterator[tuple[int, np.ndarray]]:
    for fit_id, content in rows:
        nonempty, cells = unpack_arrays(content).values()
        sums = np.zeros((len(cells), nonempty.size))
        indices = np.flatnonzero(nonempty)
        for dense_row, cell_values in zip(sums, cells, strict=True):
            dense_row[indices] = cell_values
        yield fit_id, sums.reshape(len(cells), *nonempty.shape)


def _build_model(fits: Sequence[_FitState], size: int, n_features: int) -> BoostedModel:
    learner = fits[0].learner.tuned(n_rounds=size)
    held_out, base_margins = zip(
        *((fit.held_out, fit.start) for fit in fits), strict=True
    )
    ensembles = tuple(
        sum(fit.trees[:size], Ensemble.blank(0, learner.max_depth)) for fit in fits
    )
    return BoostedModel(held_out, learner, n_features, base_margins, ensembles)
