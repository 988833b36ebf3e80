"""Fully grown Gini decision trees and random forests that scale beyond a single machine.

A fully grown tree has about as many nodes as training rows, so only its upper levels are held on one
machine, and the subtrees below are stored as table rows. Scoring routes rows through the upper trees,
joins them to the subtree bundles they reach, and sums the votes.
"""

import zlib
from collections.abc import Callable, Hashable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.measures import predicted_class
from turnout.learners.base import Learner, Model
from turnout.learners.forest_growth import (
    ROUTED_ROWS_SCHEMA,
    TREES_PER_STEP,
    UpperTrees,
    TreeBatch,
    sort_and_encode,
    plan_tree_batches,
    grow,
    concat_bundle_records,
)
from turnout.learners.training_set import FOLDS, NO_FOLD, TrainingSet
from turnout.learners.trees import TreeLimits, Nodes
from turnout.operators.arrays import (
    Columns,
    Record,
    as_matrix,
    as_records,
    explode_records,
    map_batches,
    probe_partitions_balanced,
    rebatch,
)
from turnout.operators.lookup import Lookup, digest, compute_per_distinct_value
from turnout.operators.sampling import SEED
from turnout.sources.fitted import CheckpointStore
from turnout.workspace import Store, materialize_and_release, scratch

# Approximate number of votes a task computes at a time.
TASK_VOTES = 1 << 20

# Approximate number of rows routed through the upper trees at a time.
ROWS_PER_CHUNK = 1 << 15


@dataclass(frozen=True)
class RandomForest(Learner):
    """Random forest trained on Poisson bootstrap samples. By default, splits consider sqrt(n_features) features."""

    n_trees: int = 100
    max_depth: int = 0
    min_split: int = 2
    min_leaf: int = 1
    bootstrap: bool = True
    all_features: bool = False
    seed: int = SEED

    @property
    def limits(self) -> TreeLimits:
        """The stopping criteria for tree growth."""
        return TreeLimits(self.max_depth, self.min_split, self.min_leaf)

    def fit(
        self, training: TrainingSet, held_out: Sequence[int] = (NO_FOLD,)
    ) -> "ForestModel":
        tree_ranges = plan_tree_batches(training, len(held_out), range(self.n_trees))
        tree_batches = [
            grow(self, training, held_out, trees, materialize_and_release)
            for trees in tree_ranges
        ]
        return ForestModel(list(held_out), self, training.n_features, tree_batches)

    def try_out(
        self, training: TrainingSet, validation: DataFrame | None
    ) -> tuple[Model, DataFrame]:
        # The per-fold forests are many times larger than the data, so release each tree batch after scoring it.
        with scratch() as store:
            votes_df = _sum_out_of_fold_votes(
                self, training, range(self.n_trees), [self.limits], store
            )
            hash_cols = digest("features", "fold")
            score = _mean_vote(0, self.n_trees).alias("score")
            pattern_scores_df = (
                training.patterns.withColumns(hash_cols)
                .join(votes_df, "key")
                .select(*hash_cols, score)
            )
            score_lookup = Lookup.of(
                pattern_scores_df, list(hash_cols), materialize_and_release
            )
        scored_df = score_lookup.attach(training.examples.withColumns(hash_cols)).drop(
            *hash_cols
        )
        scored_df = scored_df.withColumn("prediction", predicted_class(F.col("score")))
        if validation is None:
            return ForestModel([], self, training.n_features, []), scored_df
        model = self.fit(training)
        return model, scored_df.unionByName(model.score(validation))

    def shared_work(self) -> Hashable:
        return self.tuned(n_trees=0, max_depth=0, min_split=2)

    @classmethod
    def cross_predict(
        cls,
        candidates: Sequence[Self],
        training: TrainingSet,
        checkpoints: CheckpointStore,
    ) -> Iterator[tuple[Sequence[Self], DataFrame]]:
        # Each candidate is a prefix of the largest forest, pruned to the candidate's own limits.
        forest = candidates[0].shared_work()
        limits = list(dict.fromkeys(c.limits for c in candidates))
        for size in sorted({candidate.n_trees for candidate in candidates}):
            saved_sizes = checkpoints.recall((forest, limits)) or []
            start = max(
                (n_trees for n_trees in saved_sizes if n_trees <= size), default=0
            )
            if start < size:
                previous_df = (
                    checkpoints.recall((forest, limits, start)) if start else None
                )
                with scratch() as store:
                    votes_df = _sum_out_of_fold_votes(
                        forest, training, range(start, size), limits, store, previous_df
                    )
                    checkpoints.keep((forest, limits, size), votes_df)
                checkpoints.keep((forest, limits), [*saved_sizes, size])
            completed = [
                candidate for candidate in candidates if candidate.n_trees == size
            ]
            predictions = [
                predicted_class(_mean_vote(limits.index(c.limits), size))
                for c in completed
            ]
            pattern_votes_df = training.patterns.join(
                checkpoints.recall((forest, limits, size)), "key"
            )
            yield completed, pattern_votes_df.withColumn(
                "predictions", F.array(*predictions)
            )


@dataclass(frozen=True)
class DecisionTree(RandomForest):
    """A single tree trained on all rows, considering every feature at each split."""

    n_trees: int = 1
    bootstrap: bool = False
    all_features: bool = True


@dataclass(frozen=True)
class ForestModel(Model):
    """Fitted forests, one per held-out fold, stored as tree batches."""

    held_out: Sequence[int]
    settings: RandomForest
    n_features: int
    groves: Sequence[TreeBatch]

    def importances(self) -> np.ndarray:
        decreases = np.vstack(
            [
                _impurity_decreases(batch, len(self.held_out), self.n_features)
                for batch in self.groves
            ]
        )
        nonzero = decreases[decreases.sum(axis=1) > 0]
        return (nonzero / nonzero.sum(axis=1, keepdims=True)).sum(axis=0) / max(
            len(nonzero), 1
        )

    def _score(self, df: DataFrame) -> DataFrame:
        def score_queries(queries_df: DataFrame) -> DataFrame:
            def compute_votes(tree_batch: TreeBatch, temp_store: Store) -> DataFrame:
                return _compute_partial_votes(
                    tree_batch,
                    self.held_out,
                    queries_df,
                    [self.settings.limits],
                    temp_store,
                )

            return _accumulate_votes(self.groves, compute_votes, store).select(
                "key", _mean_vote(0, self.settings.n_trees).alias("score")
            )

        with scratch() as store:
            return compute_per_distinct_value(
                df, ["features", "held_out"], score_queries
            )


def _sum_out_of_fold_votes(
    forest: RandomForest,
    training: TrainingSet,
    trees: range,
    limits: Sequence[TreeLimits],
    store: Store,
    previous_df: DataFrame | None = None,
) -> DataFrame:
    """Sum each pattern's out-of-fold votes from ``trees``, adding the totals in ``previous_df`` if given."""
    queries_df = training.patterns.selectExpr("key", "fold AS held_out", "features")

    def compute_votes(tree_range: range, temp_store: Store) -> DataFrame:
        return _compute_partial_votes(
            grow(forest, training, FOLDS, tree_range, temp_store),
            FOLDS,
            queries_df,
            limits,
            temp_store,
        )

    return _accumulate_votes(
        plan_tree_batches(training, len(FOLDS), trees),
        compute_votes,
        store,
        previous_df,
    )


def _compute_partial_votes(
    tree_batch: TreeBatch,
    held_out: Sequence[int],
    queries_df: DataFrame,
    limits: Sequence[TreeLimits],
    store: Store,
) -> DataFrame:
    """Compute partial vote sums per query ``key``, with the trees pruned to each of ``limits``."""
    upper_trees = tree_batch.crowns
    tree_groups = np.split(
        np.arange(tree_batch.n_trees), range(0, tree_batch.n_trees, TREES_PER_STEP)
    )[1:]

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for batch in rebatch(batches, ROWS_PER_CHUNK):
            features = as_matrix(batch["features"]).T.copy()
            order, *encoded = sort_and_encode(features)
            keys = batch["key"].to_numpy()[order]
            features = features.take(order, 1)
            row, fit = np.nonzero(batch["held_out"].to_numpy()[order, None] == held_out)
            for trees in tree_groups:
                roots = (trees[:, None] * len(held_out) + fit).ravel()
                rows = np.tile(row, len(trees))
                for record in upper_trees.deal(
                    upper_trees.nodes.descend(roots, rows, features),
                    rows,
                    *encoded,
                    key=keys[rows],
                ):
                    yield record | {"key": zlib.crc32(record["piece"])}

    probes = map_batches(queries_df, route_queries, f"{ROUTED_ROWS_SCHEMA}, key bigint")
    score_bundle = partial(
        _score_bundle,
        upper_trees,
        {limit: upper_trees.nodes.cut_back(limit) for limit in limits},
    )
    schema = ", ".join(
        ["key bigint", *(f"vote_{i} double" for i in range(len(limits)))]
    )
    return probe_partitions_balanced(
        tree_batch.bundles,
        probes,
        F.col("n_leaves"),
        TASK_VOTES,
        score_bundle,
        schema,
        store,
    )


def _score_bundle(
    crowns: UpperTrees,
    stand_ins: dict[TreeLimits, np.ndarray],
    bundle: pa.Table,
    probes: pa.Table,
) -> pa.Table:
    """Sum the leaf probabilities in one bundle for each query and set of tree limits."""
    queries = concat_bundle_records(probes)
    leaf = queries["leaf"]
    probabilities = {
        limits: crowns.nodes.share(node_map[leaf])
        for limits, node_map in stand_ins.items()
    }
    for subtrees in map(Nodes.of, as_records(bundle)):
        subtree_leaf = subtrees.descend(
            crowns.slot[leaf], queries["row"], queries["features"]
        )
        for limits, node_map in stand_ins.items():
            subtree_probabilities = subtrees.share(
                subtrees.cut_back(limits)[subtree_leaf]
            )
            probabilities[limits] = np.where(
                node_map[leaf] == leaf, subtree_probabilities, probabilities[limits]
            )
    keys = pa.array(queries["key"]).dictionary_encode()
    query_indices = keys.indices.to_numpy().astype(np.intp)
    votes = {
        f"vote_{i}": np.bincount(query_indices, weights)
        for i, weights in enumerate(probabilities.values())
    }
    return pa.table({"key": keys.dictionary, **votes})


def _accumulate_votes(
    tree_batches: Sequence,
    compute_votes: Callable,
    store: Store,
    total: DataFrame | None = None,
) -> DataFrame:
    """Sum the results of ``compute_votes`` one tree batch at a time, keeping only the final totals in ``store``."""
    with ExitStack() as stack:
        for batch_number, batch in enumerate(tree_batches, start=1):
            with stack.pop_all(), scratch() as temp_store:
                votes_df = (
                    compute_votes(batch, temp_store)
                    if total is None
                    else compute_votes(batch, temp_store).unionByName(total)
                )
                sum_exprs = [
                    F.sum(name).alias(name)
                    for name in votes_df.columns
                    if name != "key"
                ]
                materialize = (
                    store
                    if batch_number == len(tree_batches)
                    else stack.enter_context(scratch())
                )
                total = materialize(votes_df.groupBy("key").agg(*sum_exprs))
    return total


def _mean_vote(vote_index: int, n_trees: int) -> Column:
    """Return the mean vote, snapping ties to exactly 0.5 so that summation order cannot affect them."""
    mean = F.col(f"vote_{vote_index}") / n_trees
    return F.when(F.abs(mean - 0.5) < 1e-13, 0.5).otherwise(mean)


def _impurity_decreases(
    tree_batch: TreeBatch, n_fits: int, n_features: int
) -> np.ndarray:
    """Compute the impurity decrease by tree and feature for the first fit."""
    upper_trees = tree_batch.crowns

    def sum_decreases(
        nodes: Nodes, roots: np.ndarray, min_length: int = 0
    ) -> np.ndarray:
        splits = nodes.decreases()
        tree, fit = np.divmod(roots[splits["root"]], n_fits)
        return np.bincount(
            tree * n_features + splits["feature"],
            splits["decrease"] * (fit == 0),
            min_length,
        )

    def sum_bundle_decreases(bundle: Record) -> Iterator[Columns]:
        sums = sum_decreases(
            Nodes.of(bundle),
            upper_trees.nodes.root[upper_trees.bundle == bundle["part"]],
        )
        yield {"cell": np.flatnonzero(sums), "decrease": sums[sums != 0]}

    total = sum_decreases(
        upper_trees.nodes, upper_trees.nodes.root, tree_batch.n_trees * n_features
    ).astype(float)
    subtree_decreases_df = explode_records(
        tree_batch.bundles, sum_bundle_decreases, "cell bigint, decrease double"
    )
    for cell, decrease in (
        subtree_decreases_df.groupBy("cell").sum("decrease").collect()
    ):
        total[cell] += decrease
    return total.reshape(-1, n_features)
