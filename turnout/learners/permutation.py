"""Permutation importance (Breiman, 2001): the drop in model performance when one feature is permuted."""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.learners.base import Model
from turnout.operators.metrics import class_metrics
from turnout.operators.sampling import SEED
from turnout.workspace import scratch

N_PERMUTATIONS = 5
RING_ROWS = 1 << 14

_UNPERMUTED = -1


def compute_permutation_importance(
    model: Model, examples: DataFrame, n_features: int
) -> tuple[int, float, np.ndarray]:
    """Return the example count, the baseline F1, and the drop in F1 per feature and permutation.

    Each permutation buckets the examples by a hash of their key and circularly shifts the values
    by one row within each bucket. This gives an exact permutation without a global sort.
    """
    n_rows = examples.count()
    df = examples.select(
        "key",
        "label",
        "features",
        F.explode(F.lit(list(range(N_PERMUTATIONS)))).alias("shuffle"),
    )
    row_hash = F.xxhash64(F.lit(SEED), "shuffle", "key")
    w = Window.partitionBy(
        "shuffle", F.pmod(row_hash, F.lit(math.ceil(n_rows / RING_ROWS) or 1))
    ).orderBy(row_hash, "key")
    paired_df = df.withColumn(
        "donor", F.coalesce(F.lead("features").over(w), F.first("features").over(w))
    )
    f1 = np.zeros((n_features + 1, N_PERMUTATIONS))
    with scratch() as store:
        # Materialize only the pairs; the per-feature variants are exploded lazily on read.
        stored_df = store(paired_df.withColumn("key", F.monotonically_increasing_id()))
        feature_exprs = (
            f"if(feature = {i}, donor[{i}], features[{i}])" for i in range(n_features)
        )
        start = F.when(F.col("shuffle") == 0, _UNPERMUTED).otherwise(0)
        permuted_df = stored_df.withColumn(
            "feature", F.explode(F.sequence(start, F.lit(n_features - 1)))
        ).selectExpr(
            *("feature", "shuffle", "label"),
            f"array({', '.join(feature_exprs)}) AS features",
            f"key * {n_features + 1} + feature AS key",
        )
        for row in store(
            class_metrics(model.score(permuted_df), ["feature", "shuffle"])
        ).collect():
            f1[row.feature, row.shuffle] = row.f1
    return n_rows, f1[_UNPERMUTED, 0], f1[_UNPERMUTED, 0] - f1[:n_features]
