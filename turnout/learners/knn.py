"""Exact k-nearest neighbours classification with uniform weights."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.learners.base import Learner, Model
from turnout.learners.training_set import NO_FOLD, TrainingSet
from turnout.operators.lookup import compute_per_distinct_value
from turnout.operators.neighbours import NeighbourIndex
from turnout.workspace import scratch

# Queries are batched because each one is replicated to every cell in its search radius. Every batch
# shuffles the indexed points, so the batch size is raised to at least half the number of points.
QUERIES_PER_TURN = 1 << 20


@dataclass(frozen=True)
class NeighbourModel(Model):
    """A fitted k-NN model. All fits share one index because each query specifies the fold to exclude."""

    held_out: Sequence[int]
    index: NeighbourIndex

    def _score(self, df: DataFrame) -> DataFrame:
        def score_queries(queries: DataFrame) -> DataFrame:
            n_batches = (
                math.ceil(
                    queries.count()
                    / max(QUERIES_PER_TURN, self.index.points.count() / 2)
                )
                or 1
            )
            scores = []
            for batch_id in range(n_batches):
                batch_df = queries.filter(
                    F.pmod(F.xxhash64(F.lit("turn"), "key"), F.lit(n_batches))
                    == batch_id
                )
                with scratch() as batch_store:
                    neighbours_df = self.index.nearest(batch_df, store=batch_store)
                    scores.append(
                        store(
                            neighbours_df.groupBy("key").agg(
                                F.avg("label").alias("score")
                            )
                        )
                    )
            return reduce(DataFrame.union, scores)

        with scratch() as store:
            return compute_per_distinct_value(
                df, ["features", "held_out"], score_queries
            )


@dataclass(frozen=True)
class NearestNeighbours(Learner):
    """Scores a row as the fraction of its ``k`` nearest examples that are engaged; distance ties go to lower keys."""

    k: int = 5

    def fit(
        self, training: TrainingSet, held_out: Sequence[int] = (NO_FOLD,)
    ) -> NeighbourModel:
        return NeighbourModel(
            list(held_out), NeighbourIndex.build(training.examples, self.k)
        )
