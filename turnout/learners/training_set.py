"""The examples that learners train on, in the forms that their passes read.

Examples are rows with a unique ``key``, a 0/1 ``label``, a ``fold`` and an array of ``features``.
"""

import math
import threading
from collections.abc import Callable, Iterator
from functools import wraps
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.learners.binning import Binning
from turnout.operators.arrays import Record, as_matrix, map_batches
from turnout.operators.sampling import N_FOLDS
from turnout.workspace import materialize_and_release

# The fit that leaves out this fold uses every example.
NO_FOLD = -1
FOLDS = tuple(range(N_FOLDS))

MAX_SHARD_PATTERNS = 1 << 17

SHARD_SCHEMA = "shard int, fold array<tinyint>, counts array<array<bigint>>, features array<array<double>>"


class UnfitTrainingData(ValueError):
    """The examples cannot support the model that was asked for."""


def _shared(compute: Callable) -> property:
    """A property that is computed on first use, once, however many learners ask at the same time."""

    @wraps(compute)
    def get(training: "TrainingSet"):
        with training._lock:
            if compute.__name__ not in training._computed:
                training._computed[compute.__name__] = compute(training)
        return training._computed[compute.__name__]

    return property(get)


class TrainingSet:
    """Examples and what learners derive from them. A ``with`` block releases the cached shards."""

    def __init__(self, examples: DataFrame):
        self.spark = examples.sparkSession
        self.examples = examples.selectExpr(
            "key", "label", "coalesce(fold, 0) AS fold", "features"
        )
        self._lock, self._computed = threading.RLock(), {}
        sizes = F.count("*").alias("n"), F.max(F.size("features")).alias("n_features")
        groups = self.examples.groupBy("fold", "label").agg(*sizes).collect()
        if not groups:
            raise UnfitTrainingData("There are no rows to train on.")
        self._counts = np.zeros((N_FOLDS, 2), np.int64)
        for group in groups:
            self._counts[group.fold, group.label] = group.n
        self.n_rows = int(self._counts.sum())
        self.n_features = groups[0].n_features

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        if "shards" in self._computed:
            self.shards.unpersist()

    @_shared
    def patterns(self) -> DataFrame:
        """The distinct features and folds, each with one of its keys and a count per class.

        Sign-up features are a state, a date, an hour and an age, so patterns stop growing long
        before the examples do, and any number of identical examples costs one row.
        """
        counts = self.examples.groupBy("features", "fold").agg(
            F.min("key").alias("key"),
            F.expr("count_if(label = 1)").alias("positives"),
            F.expr("count_if(label = 0)").alias("negatives"),
        )
        return materialize_and_release(counts)

    @_shared
    def n_patterns(self) -> int:
        """The number of patterns."""
        return self.patterns.count()

    @property
    def n_shards(self) -> int:
        """A pass costs one shard's work plus one merge per shard, which a square root balances."""
        balanced = math.ceil(math.sqrt(self.n_patterns) / 48)
        return max(2, balanced, math.ceil(self.n_patterns / MAX_SHARD_PATTERNS))

    @_shared
    def shards(self) -> DataFrame:
        """The patterns as one row of arrays per task, cached for fits that pass over them often.

        ``counts`` has a row of positives and one of negatives; ``features`` has a row per feature.
        """
        shard = F.pmod(F.xxhash64("key"), F.lit(self.n_shards)).cast("int")
        dealt = self.patterns.withColumn("shard", shard).repartitionById(
            self.n_shards, "shard"
        )
        return materialize_and_release(
            map_batches(dealt, _pack, SHARD_SCHEMA)
        ).persist()

    @_shared
    def binning(self) -> Binning:
        """The distinct values of each feature."""
        return Binning.fit(self.patterns)

    def class_counts(self, held_out: int = NO_FOLD) -> np.ndarray:
        """The negatives and positives outside a fold."""
        return self._counts[np.array(FOLDS) != held_out].sum(axis=0)

    def require_both_classes(self) -> None:
        """Raise ``UnfitTrainingData`` if every example has the same label."""
        negatives, positives = self.class_counts()
        if not (negatives and positives):
            raise UnfitTrainingData(
                f"Training needs both classes, but only one class occurs: {positives} rows are "
                f"engaged and {negatives} are not."
            )


def fingerprint(examples: DataFrame) -> int:
    """A hash of examples that ignores their order and rounding noise in the features."""
    rounded = examples.withColumn(
        "features", F.transform("features", lambda x: F.rint(x * 1e6))
    )
    return rounded.agg(F.bit_xor(F.xxhash64(*rounded.columns))).first()[0]


def resample(
    shard: Record, seed: int, tree: int, share: float | None = None
) -> np.ndarray:
    """A shard's ``counts`` in one tree's random sample of the examples.

    The sample keeps each example with chance ``share`` or, without one, is a Poisson bootstrap.
    Every fold has its own random stream, so a fit owes nothing to the fold that it leaves out.
    """
    drawn = []
    for fold, counts in enumerate(
        np.hsplit(shard["counts"], np.searchsorted(shard["fold"], FOLDS[1:]))
    ):
        chance = np.random.default_rng([seed, tree, shard["shard"], fold])
        drawn.append(
            chance.poisson(counts) if share is None else chance.binomial(counts, share)
        )
    return np.hstack(drawn)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    if received := list(batches):
        patterns = pa.Table.from_batches(received).sort_by(
            [("fold", "ascending"), ("key", "ascending")]
        )
        yield {
            "shard": patterns["shard"][0].as_py(),
            "fold": patterns["fold"].to_numpy().astype(np.int8),
            "counts": np.array([patterns["positives"], patterns["negatives"]]),
            "features": as_matrix(patterns["features"]).T,
        }
