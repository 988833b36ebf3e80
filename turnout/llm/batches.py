"""Helpers for processing partitions in Arrow batches of bounded size."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnout.llm import ragged
from turnout.workspace import ship_package

SLICE_BYTES = 2 << 20
ROWS_PER_BATCH = 256

# Use less than Spark's 64 MB default: every running task holds several copies of a batch, in the JVM and in Python.
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, pa.Array | np.ndarray | list]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to the batches of each partition. It must yield mappings of column name to values."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.record_batch(
                [_as_arrow(columns[field.name], field.type) for field in arrow_schema],
                arrow_schema,
            )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to slices of whole rows, each with about ``SLICE_BYTES`` of ``text``."""
    return map_batches(
        df, lambda batches: map(func, slice_by_text_bytes(batches)), schema
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    n_bytes: int = SLICE_BYTES,
) -> Callable[[str], Column]:
    """Create an Arrow UDF that applies ``func`` to about ``n_bytes`` of text at a time."""
    _prepare_session(spark)

    @F.arrow_udf(return_type)
    def run(texts: pa.Array) -> pa.Array:
        chunks = slice_by_text_bytes([pa.record_batch({"text": texts})], n_bytes)
        results = pa.concat_arrays([func(chunk["text"]) for chunk in chunks])
        pa.default_memory_pool().release_unused()
        return results

    # Mark as nondeterministic so a filter on the result does not re-evaluate the UDF in a second Python worker.
    return run.asNondeterministic()


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of tuples, for inherently sequential processing."""
    names = StructType.fromDDL(schema).names

    def process_partition(batches: Batches) -> Iterator[Columns]:
        chunks = slice_by_rows(batches, ROWS_PER_BATCH)
        buffer, n_bytes = [], 0
        for row in func(
            row
            for chunk in chunks
            for row in zip(*chunk.to_pydict().values(), strict=True)
        ):
            buffer.append(row)
            n_bytes += sum(map(sys.getsizeof, row))
            if n_bytes >= SLICE_BYTES:
                yield dict(zip(names, zip(*buffer, strict=True), strict=True))
                buffer, n_bytes = [], 0
        if buffer:
            yield dict(zip(names, zip(*buffer, strict=True), strict=True))

    return map_batches(df, process_partition, schema)


def slice_by_text_bytes(
    batches: Batches, n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch wherever the cumulative size of ``text`` reaches another multiple of ``n_bytes``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from _split_on_change(
            batch, ragged.lengths_to_offsets(sizes)[:-1] // n_bytes
        )


def slice_by_rows(batches: Batches, n_rows: int) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``n_rows`` rows."""
    for batch in batches:
        yield from (
            batch.slice(start, n_rows) for start in range(0, len(batch), n_rows)
        )


def rebatch(batches: Batches, n_rows: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of exactly ``n_rows``. The last batch may be smaller."""
    buffer, n_buffered = [], 0
    for chunk in slice_by_rows(batches, n_rows):
        buffer.append(chunk)
        n_buffered += len(chunk)
        if n_buffered >= n_rows:
            combined = pa.concat_batches(buffer)
            yield combined.slice(0, n_rows)
            buffer = [combined.slice(n_rows)]
            n_buffered = n_buffered - n_rows
    if n_buffered:
        yield pa.concat_batches(buffer)


def groups(batches: Batches, *keys: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. Rows must already be sorted by the integer columns ``keys``."""
    runs = (
        run
        for batch in batches
        for run in _split_on_change(batch, *(batch[key].to_numpy() for key in keys))
    )
    for _, group in groupby(runs, lambda run: [run[key][0].as_py() for key in keys]):
        chunks = list(group)
        yield chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and set a small Arrow batch size unless one is already configured."""
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def _split_on_change(
    batch: pa.RecordBatch, *values: np.ndarray
) -> Iterator[pa.RecordBatch]:
    bounds = [*np.flatnonzero(ragged.changes(*values)).tolist(), len(batch)]
    return (batch.slice(start, end - start) for start, end in pairwise(bounds))


def _as_arrow(values: pa.Array | np.ndarray | list, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
