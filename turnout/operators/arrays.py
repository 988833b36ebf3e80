"""Helpers for running NumPy code in Spark tasks, over array columns and groups of bounded size."""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnout.session import get_shuffle_partitions
from turnout.sources.tables import create_local_table
from turnout.workspace import Store, materialize, ship_package

# A single row: scalars as Python values, arrays as vectors, and nested arrays as matrices.
Record = dict[str, Any]

# A columnar batch of rows: one vector per column.
Columns = dict[str, np.ndarray]


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    column = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return column.flatten().to_numpy().reshape(len(column), -1)


def as_records(batch: pa.RecordBatch | pa.Table) -> Iterator[Record]:
    """Yield each row as a record, without copying its arrays."""
    names = batch.schema.names
    for row in zip(*batch.columns, strict=True):
        yield dict(zip(names, map(_from_arrow, row), strict=True))


def pack_arrays(arrays: Columns, codec: str | None = None) -> bytes:
    """Serialize named arrays to one binary value, avoiding per-element overhead in Spark."""
    header = json.dumps(
        [(name, array.dtype.str, array.shape) for name, array in arrays.items()]
    ).encode()
    buffers = [
        len(header).to_bytes(8),
        header,
        *(array.tobytes() for array in arrays.values()),
    ]
    payload = b"".join(
        chunk for buffer in buffers for chunk in (buffer, bytes(-len(buffer) % 8))
    )
    return (
        len(payload).to_bytes(8) + pa.compress(payload, codec, asbytes=True)
        if codec
        else payload
    )


def unpack_arrays(payload: bytes | memoryview, codec: str | None = None) -> Columns:
    """Deserialize ``pack_arrays`` output to read-only arrays. Requires the same ``codec``."""
    if codec:
        payload = pa.decompress(
            payload[8:], int.from_bytes(payload[:8]), codec, asbytes=True
        )
    arrays, end = {}, 8 + int.from_bytes(payload[:8])
    for name, dtype, shape in json.loads(bytes(payload[8:end])):
        start = end + -end % 8
        arrays[name] = np.frombuffer(payload, dtype, math.prod(shape), start).reshape(
            shape
        )
        end = start + arrays[name].nbytes
    return arrays


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits them."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Call ``values.take`` without bounds checks, which is over twice as fast. Indices must be in range."""
    return values.take(indices, axis, mode="wrap")


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Combine ``batches`` into non-empty tables of approximately ``n_rows`` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer = [*buffer, batch]
        n_buffered = n_buffered + batch.num_rows
        if n_buffered >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Record]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches to produce output records."""
    ship_package(df.sparkSession)
    spark_schema, arrow_schema = _parse_schema(schema)
    return df.mapInArrow(
        lambda batches: (_record_to_batch(row, arrow_schema) for row in func(batches)),
        spark_schema,
    )


def map_records(
    df: DataFrame, func: Callable[[Record], Iterable[Record]], schema: str
) -> DataFrame:
    """Flat-map each record to zero or more records."""
    return map_batches(df, lambda batches: _flat_map_records(batches, func), schema)


def explode_records(
    df: DataFrame, func: Callable[[Record], Iterable[Columns]], schema: str
) -> DataFrame:
    """Explode each record into flat rows, such as partial sums for Spark to aggregate."""
    ship_package(df.sparkSession)
    spark_schema, arrow_schema = _parse_schema(schema)

    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in _flat_map_records(batches, func)
        )

    return df.mapInArrow(explode_partition, spark_schema)


def map_parts(
    df: DataFrame, n_parts: int, func: Callable[[pa.Table], Record], schema: str
) -> DataFrame:
    """Group by the zero-based ``part`` column and reduce each group to one record."""
    ship_package(df.sparkSession)
    spark_schema, arrow_schema = _parse_schema(schema)

    def reduce_group(group: pa.Table) -> pa.Table:
        return pa.table(
            _record_to_batch(
                func(group) | {"part": group["part"][0].as_py()}, arrow_schema
            )
        )

    return (
        _repartition_round_robin(df, "part", n_parts)
        .groupBy("part")
        .applyInArrow(reduce_group, spark_schema)
    )


def probe_partitions_balanced(
    partitions: DataFrame,
    probes: DataFrame,
    load: Column,
    max_load: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    store: Store = materialize,
) -> DataFrame:
    """Cogroup model partitions and probes by ``part``, and apply ``func`` to each pair.

    Probes may be skewed toward a few partitions. If a partition's total ``load`` exceeds
    ``max_load``, its probes are split by a hash of ``key`` and the partition is replicated for each
    split. ``store`` materializes the probes once, and one total per partition is collected to the driver.
    """
    spark, probes = probes.sparkSession, store(probes)
    ship_package(spark)
    spark_schema, arrow_schema = _parse_schema(schema)

    split_plan, n_groups = [], 0
    for part, total_load in sorted(probes.groupBy("part").agg(F.sum(load)).collect()):
        n_splits = math.ceil(total_load / max_load)
        split_plan.append((part, n_groups, n_splits))
        n_groups += n_splits
    split_plan_df = F.broadcast(
        create_local_table(spark, split_plan, "part int, _first int, _shares int")
    )

    def group_by_split(df: DataFrame, group_expr: str) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when both sides share lineage.
        aliases = [f"`{name}` AS `{name}`" for name in df.columns]
        keyed_df = df.join(split_plan_df, "part").selectExpr(
            *aliases, f"{group_expr} AS _group"
        )
        return _repartition_round_robin(keyed_df, "_group", n_groups).groupBy("_group")

    def probe_partition(part_rows: pa.Table, probe_rows: pa.Table) -> pa.Table:
        return (
            func(part_rows, probe_rows)
            if probe_rows.num_rows
            else arrow_schema.empty_table()
        )

    replicated_partitions = group_by_split(
        partitions, "explode(sequence(_first, _first + _shares - 1))"
    )
    salted_probes = group_by_split(probes, "_first + int(pmod(xxhash64(key), _shares))")
    return replicated_partitions.cogroup(salted_probes).applyInArrow(
        probe_partition, spark_schema
    )


def _repartition_round_robin(df: DataFrame, key: str, max_tasks: int) -> DataFrame:
    """Assign groups to partitions round-robin by their integer ``key``.

    These groups are small but compute-heavy, so hash partitioning or size-based coalescing would
    leave cores idle.
    """
    spark = df.sparkSession
    n_tasks = max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return df.repartitionById(min(max(max_tasks, 1), n_tasks), key)


@cache
def _parse_schema(schema: str) -> tuple[StructType, pa.Schema]:
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _flat_map_records(
    batches: Iterator[pa.RecordBatch], func: Callable[[Record], Iterable]
) -> Iterator:
    for batch in batches:
        for record in as_records(batch):
            yield from func(record)


def _record_to_batch(record: Record, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [_to_arrow(record[field.name]).cast(field.type) for field in schema], schema
    )


def _to_arrow(value: Any) -> pa.Array:
    if isinstance(value, bytes | memoryview):
        return pa.array([value], pa.binary())
    shape = np.shape(value)
    column = pa.array(np.ravel(value))
    for axis in reversed(range(len(shape))):
        column = pa.ListArray.from_arrays(
            np.arange(math.prod(shape[:axis]) + 1) * shape[axis], column
        )
    return column


def _from_arrow(value: pa.Scalar) -> Any:
    if isinstance(value, pa.BinaryScalar) and value.is_valid:
        return memoryview(value.as_buffer())
    if not isinstance(value, pa.ListScalar):
        return value.as_py()
    return (
        as_matrix(value.values)
        if pa.types.is_list(value.values.type)
        else value.values.to_numpy()
    )
