"""Seeded, stratified splits and folds with exact sizes.

Each class is ordered pseudo-randomly by a hash of the seed and the row key, and the splits take
consecutive ranges of that order. The assignment is therefore deterministic given the keys and
labels, regardless of partitioning or row order.
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.session import get_shuffle_partitions

SEED = 42
N_FOLDS = 5

# Each fraction applies to the rows left by earlier hold-outs: 20% test, 16% validation, 64% train.
HOLD_OUTS = {"test": Fraction(1, 5), "validation": Fraction(1, 5)}

_HASH_DIGITS = 15


def stratified_sample_sizes(
    class_sizes: tuple[int, int], fraction: Fraction
) -> tuple[int, int]:
    """Return the number of rows to sample from class 0 and class 1.

    The total is rounded up. The positive count is proportional to its class size, rounded half down.
    """
    total = sum(class_sizes)
    sample_size = math.ceil(fraction * total)
    n_positive = math.ceil(
        Fraction(sample_size * class_sizes[1], total or 1) - Fraction(1, 2)
    )
    return sample_size - n_positive, n_positive


def assign_splits(
    df: DataFrame,
    key_col: str,
    label_col: str,
    hold_outs: Mapping[str, Fraction] = HOLD_OUTS,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column (a hold-out name or ``train``) and a balanced ``fold`` for training rows.

    ``key_col`` must be unique and ``label_col`` must be 0 or 1. ``df`` is scanned twice.
    """
    ranked_df, remaining = _rank_within_class(df, key_col, label_col, seed)
    rank = F.col("_place")
    allocated = (0, 0)
    hold_out_end = F.lit(0)
    split_cases = []
    for name, fraction in hold_outs.items():
        sample_sizes = stratified_sample_sizes(remaining, fraction)
        remaining = (remaining[0] - sample_sizes[0], remaining[1] - sample_sizes[1])
        allocated = (allocated[0] + sample_sizes[0], allocated[1] + sample_sizes[1])
        hold_out_end = F.when(F.col(label_col) == 1, allocated[1]).otherwise(
            allocated[0]
        )
        split_cases.append(F.when(rank < hold_out_end, name))
    # Class 1 continues the round-robin where class 0 ended, which also balances total fold sizes.
    train_position = rank - hold_out_end + F.col(label_col) * (remaining[0] % n_folds)
    assignment = {
        "split": F.coalesce(*split_cases, F.lit("train")),
        "fold": F.when(
            rank >= hold_out_end, F.pmod(train_position, F.lit(n_folds))
        ).cast("int"),
    }
    return ranked_df.withColumns(assignment).drop("_place")


def _rank_within_class(
    df: DataFrame, key_col: str, label_col: str, seed: int
) -> tuple[DataFrame, tuple[int, int]]:
    """Return the rows ranked from 0 in hash order within each class, and the two class sizes.

    A window over a whole class would run in a single task. Instead, rows are ranked within
    equal-width hash buckets, each offset by the sizes of the preceding buckets. Only those sizes
    are collected, and their number depends on the session's shuffle partitions, not on the data.
    """
    n_buckets = 4 * get_shuffle_partitions(df.sparkSession)
    bucket_width = 16**_HASH_DIGITS // n_buckets + 1
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key_col).cast("string")))
    hashed_df = df.withColumn(
        "_hash", F.conv(digest.substr(1, _HASH_DIGITS), 16, 10).cast("bigint")
    )
    bucket_id = F.col(label_col) * n_buckets + F.expr(f"_hash div {bucket_width}")
    bucketed_df = hashed_df.withColumn("_slot", bucket_id.cast("int"))

    bucket_counts = dict(bucketed_df.groupBy("_slot").count().collect())
    sizes_by_class = [
        [bucket_counts.get(c * n_buckets + b, 0) for b in range(n_buckets)]
        for c in (0, 1)
    ]
    offsets = ", ".join(
        f"{n}L" for sizes in sizes_by_class for n in accumulate(sizes[:-1], initial=0)
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("_slot").orderBy("_hash", key_col)) - 1
    )
    ranked_df = bucketed_df.withColumn(
        "_place", F.expr(f"array({offsets})[_slot]") + rank_in_bucket
    )
    return ranked_df.drop("_hash", "_slot"), (
        sum(sizes_by_class[0]),
        sum(sizes_by_class[1]),
    )
