"""Join rows to per-group aggregates, salting hot keys to handle data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.session import get_shuffle_partitions
from turnout.workspace import materialize_and_release

SALT_BUCKETS_PER_TASK = 4
MIN_SALT_BUCKET_ROWS = 32


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``groups`` on ``keys``, salting hot keys.

    ``groups`` must have an ``n_rows`` column with the number of ``rows`` per key; small groups may
    be omitted. A key is hot if it exceeds a quarter of the average rows per task. Its rows are
    hashed on ``salt_by`` into salt buckets of about that size. Only hot keys are broadcast, and
    there are at most four per task. Rows with a null join key never match and are distributed
    across all tasks.
    """
    groups = materialize_and_release(groups)
    return salted_join_materialized(
        rows, groups, groups.agg(F.sum("n_rows")).first()[0] or 0, keys, salt_by, how
    )


def salted_join_materialized(
    rows: DataFrame,
    groups: DataFrame,
    total_rows: int,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform ``salted_join`` with already materialized ``groups`` whose ``n_rows`` sum to ``total_rows``."""
    n_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    n_salts = F.ceil(
        F.col("n_rows") / max(math.ceil(total_rows / n_buckets), MIN_SALT_BUCKET_ROWS)
    ).cast("int")
    hot_keys = (
        groups.filter(n_salts > 1).select(*keys, n_salts.alias("n_salts")).distinct()
    )
    has_null_key = F.array_contains(F.array(*(F.isnull(key) for key in keys)), True)
    salt = F.pmod(
        F.xxhash64(*salt_by),
        F.coalesce("n_salts", F.when(has_null_key, n_buckets).otherwise(1)),
    )
    salted_rows = rows.join(F.broadcast(hot_keys), list(keys), "left").withColumn(
        "salt", salt.cast("int")
    )
    replicated_groups = groups.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_rows.drop("n_salts")
        .join(replicated_groups, [*keys, "salt"], how)
        .drop("salt")
    )
