"""Many-to-one left joins that handle skewed join keys on the left side."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from turnout.session import get_shuffle_partitions
from turnout.workspace import Store, materialize, materialize_and_release, scratch

BROADCAST_BYTES = 32 << 20
HOT_KEY_SHARE = 0.001


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one or a few rows per join key, and its estimated size in bytes."""

    table: DataFrame
    keys: Sequence[str]
    n_bytes: int

    @classmethod
    def of(
        cls, table: DataFrame, join_keys: Sequence[str], store: Store = materialize
    ) -> "Lookup":
        """Materialize ``table`` and estimate its size."""
        materialized_df = store(table)
        row_bytes = sum(
            _estimate_size_bytes(F.col(field.name), field.dataType)
            for field in materialized_df.schema
        )
        return cls(
            materialized_df,
            list(join_keys),
            materialized_df.agg(F.sum(row_bytes)).first()[0] or 0,
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Left-join the table to ``df``, using a broadcast join if it is small and a salted join otherwise."""
        if self.n_bytes <= BROADCAST_BYTES:
            return df.join(F.broadcast(self.table), list(self.keys), "left")
        return salted_left_join(df, self.table, self.keys)


def salted_left_join(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join ``table``, salting hot keys (including null) to spread them across shuffle partitions.

    A frequent-items sketch finds at most ``1 / HOT_KEY_SHARE`` hot keys, and only their rows in
    ``table`` are replicated. The salt is a hash of the whole row, so it is deterministic across task retries.
    """
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in join_keys)})"
    hot_hashes = (
        df.selectExpr(f"{key_hash} AS key").freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    is_hot = F.expr(
        f"{key_hash} IN ({', '.join(map(str, hot_hashes))})" if hot_hashes else "false"
    )
    n_salts = get_shuffle_partitions(df.sparkSession)
    salt = F.when(is_hot, F.pmod(F.xxhash64(*df.columns), F.lit(n_salts))).otherwise(0)
    salts = F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    replicated_df = table.withColumn("_salt", F.explode(salts))
    salted_df = df.withColumn("_salt", salt.cast("int"))
    return salted_df.join(replicated_df, [*join_keys, "_salt"], "left").drop("_salt")


def digest(*columns: str) -> dict[str, Column]:
    """Return a 128-bit hash as two columns, which sort and join much faster than the original arrays."""
    return {f"_digest_{seed}": F.xxhash64(F.lit(seed), *columns) for seed in (0, 1)}


def compute_per_distinct_value(
    df: DataFrame, input_cols: Sequence[str], compute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run an expensive computation once per distinct ``input_cols`` value and join the results to ``df``.

    ``df`` must have a unique ``key`` column. ``compute`` receives the deduplicated values, each with
    a representative ``key`` and repartitioned across all cores, and must return that ``key`` with its results.
    """
    values = df.groupBy(*input_cols).agg(F.min("key").alias("key"))
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    with scratch() as store:
        distinct_df = store(values.repartition(n_cores, "key"))
        results = compute(distinct_df)
        hash_cols = digest(*input_cols)
        results_by_hash = (
            distinct_df.withColumns(hash_cols)
            .join(results, "key")
            .drop("key", *input_cols)
        )
        lookup = Lookup.of(results_by_hash, list(hash_cols), materialize_and_release)
    return lookup.attach(df.withColumns(hash_cols)).drop(*hash_cols)


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value within a row."""
    word_size = F.lit(8).cast("bigint")
    if isinstance(kind, StringType):
        return F.coalesce(word_size + F.octet_length(value), word_size)
    if isinstance(kind, ArrayType):
        array_size = F.aggregate(
            value,
            word_size,
            lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
        )
        return F.coalesce(array_size, word_size)
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            word_size,
        )
    return word_size
