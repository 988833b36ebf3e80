"""Partition the rows of each bucket into tiles of bounded size.

An *assignment* maps a row ``id`` to a ``bucket``, as either a member or a probe. A bucket too large
for one task is split into a grid of tiles, with each probe-member pair in exactly one tile.
Any other columns are passed through.
"""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.batches import Batches, Columns, groups, map_batches
from turnout.llm.skew import salted_join
from turnout.operators.lookup import Lookup
from turnout.session import get_shuffle_partitions
from turnout.workspace import materialize_and_release

TILE_KEYS = ("bucket", "down", "across")

# Tile capacity is reduced by up to this factor when it exceeds the average load per task.
MAX_SHRINK_FACTOR = 4

# (members, probes), each sorted by id.
Tile = tuple[pa.RecordBatch, pa.RecordBatch]


def build_probe_tiles(
    assignments: DataFrame, capacity: int, weight: Column | int = 1
) -> DataFrame:
    """Build tiles that pair probes (``is_probe``) with members, up to ``capacity`` of each per tile."""
    assignments = materialize_and_release(assignments)
    is_probe = F.col("is_probe")
    capacity = _balanced_capacity(assignments, capacity, weight)
    grid_sizes = assignments.groupBy("bucket").agg(
        F.count("*").alias("n_rows"),
        F.ceil(F.sum(F.when(~is_probe, weight)) / capacity).alias("n_down"),
        F.ceil(F.sum(F.when(is_probe, weight)) / capacity).alias("n_across"),
    )
    joined = salted_join(assignments, grid_sizes, ["bucket"], ["id"]).dropna(
        subset=["n_down", "n_across"]
    )
    own_part = _hash_partition_id(
        F.when(is_probe, F.col("n_across")).otherwise(F.col("n_down"))
    )
    n_replicas = F.when(is_probe, F.col("n_down")).otherwise(F.col("n_across"))
    joined = joined.withColumn("other", _explode_partition_ids(n_replicas))
    other_part = F.col("other")
    return joined.select(
        *assignments.columns,
        F.when(is_probe, other_part).otherwise(own_part).alias("down"),
        F.when(is_probe, own_part).otherwise(other_part).alias("across"),
    )


def build_self_join_tiles(assignments: DataFrame, capacity: int) -> DataFrame:
    """Build tiles for a self-join within each bucket.

    Diagonal tiles (``down`` equals ``across``) have no probes; their members must be paired with each other.
    The lookup holds only multi-tile buckets, so the assignments need no shuffle as long as it is small.
    """
    grid_sizes = assignments.groupBy("bucket").agg(
        F.ceil(F.count("*") / _balanced_capacity(assignments, capacity)).alias(
            "n_parts"
        )
    )
    joined = Lookup.of(grid_sizes.filter("n_parts > 1"), ["bucket"]).attach(assignments)
    n_parts = F.coalesce("n_parts", F.lit(1))
    joined = joined.withColumn("other", _explode_partition_ids(n_parts))
    own_part = _hash_partition_id(n_parts)
    other_part = F.col("other")
    return joined.select(
        *assignments.columns,
        (own_part > other_part).alias("is_probe"),
        F.least(own_part, other_part).alias("down"),
        F.greatest(own_part, other_part).alias("across"),
    )


def map_tiles(
    df: DataFrame, func: Callable[[Iterable[Tile]], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to the tiles that have members. Each task holds one tile in memory at a time."""

    def iter_tiles(batches: Batches) -> Iterable[Tile]:
        for tile in groups(batches, *TILE_KEYS):
            if n_members := tile["is_probe"].false_count:
                yield tile.slice(0, n_members), tile.slice(n_members)

    # Szudzik pairing numbers a grid outwards from its corner, spreading its tiles over consecutive partitions.
    tile_index = F.expr(
        "if(down < across, across * across + down, down * down + down + across)"
    )
    n_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = df.repartitionById(
        n_partitions,
        F.pmod(F.hash("bucket") + tile_index, F.lit(n_partitions)).cast("int"),
    )
    sorted_df = partitioned_df.sortWithinPartitions(*TILE_KEYS, "is_probe", "id")
    return map_batches(sorted_df, lambda batches: func(iter_tiles(batches)), schema)


def _balanced_capacity(
    assignments: DataFrame, capacity: int, weight: Column | int = 1
) -> float:
    weight_per_task = (
        assignments.agg(F.sum(F.lit(weight))).first()[0] or 0
    ) / get_shuffle_partitions(assignments.sparkSession)
    return min(capacity, max(weight_per_task, capacity / MAX_SHRINK_FACTOR))


def _hash_partition_id(n_parts: Column) -> Column:
    return F.pmod(F.xxhash64("id", "bucket"), n_parts)


def _explode_partition_ids(n_parts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_parts - 1))
