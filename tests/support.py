"""Helpers for writing small tables and comparing results."""

import functools
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from turnout.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def parametrize_concurrently(argnames, cases, ids=None):
    """Parametrize a test and run its cases concurrently, since each mostly waits on short Spark jobs."""
    case_kwargs = [
        (
            {argnames: case}
            if isinstance(argnames, str)
            else dict(zip(argnames, case, strict=True))
        )
        for case in cases
    ]

    def decorate(test_func):
        futures = []

        @pytest.mark.parametrize(argnames, cases, ids=ids)
        @functools.wraps(test_func)
        def wrapper(**kwargs):
            if not futures:
                with ThreadPoolExecutor(len(cases)) as pool:
                    futures.extend(
                        pool.submit(test_func, **kwargs | case) for case in case_kwargs
                    )
            futures[
                case_kwargs.index({name: kwargs[name] for name in case_kwargs[0]})
            ].result()

        return wrapper

    return decorate


@contextmanager
def settings(spark, changed):
    """Temporarily override Spark session config values, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def arrow_table(name, rows):
    """Build an Arrow table from tuples, using the schema of the named sign-up system table."""
    fields = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_rows(output_dir, **tables):
    """Write each list of tuples to ``<name>.parquet`` and return the output directory."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), f"{output_dir}/{name}.parquet")
    return str(output_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{source}')"
                )
        return pa.table(connection.sql(sql))


def to_sorted_tuples(df):
    """Return the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=_row_sort_key)


def assert_same_table(actual, expected, tolerance=1e-9):
    """Assert that columns, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
    ):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def _row_sort_key(row):
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
