"""Embeddings as matrices in double precision."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm import ragged


def validate_embeddings(embeddings: DataFrame) -> DataFrame:
    """``id`` and ``vector``, which is null unless it has a direction and its row a ``vec_id``.

    A vector has none if it is null, empty or zero, or holds a null, NaN or infinite component.
    """
    vector = F.col("embedding")
    # NaN sorts above infinity, so it shows in the maximum.
    reach = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    usable = (
        (reach > 0)
        & (reach < float("inf"))
        & ~F.exists(vector, F.isnull)
        & F.col("vec_id").isNotNull()
    )
    return embeddings.select(
        F.col("vec_id").cast("long").alias("id"), F.when(usable, vector).alias("vector")
    )


def get_shape(vectors: DataFrame) -> tuple[int, int]:
    """The number of rows, and the length of the longest vector."""
    n_rows, dimension = vectors.agg(F.count("*"), F.max(F.array_size("vector"))).first()
    return n_rows, dimension or 1


def to_scaled_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector, padded with zeros to ``width``.

    Each is scaled by a power of two, which changes no cosine and keeps squares from overflowing.
    """
    values, lengths = ragged.from_lists(vectors)
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = values.to_numpy()
    _, exponents = np.frexp(np.abs(rows).max(axis=1, keepdims=True))
    return np.ldexp(rows, -exponents)


def row_norms(rows: np.ndarray) -> np.ndarray:
    """The length of every row."""
    return np.sqrt((rows * rows).sum(axis=1))


def to_unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """``matrix`` with rows of length 1."""
    rows = to_scaled_matrix(vectors, width)
    return rows / row_norms(rows)[:, None]


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The cosine of every row of ``left`` with every row of ``right``."""
    return left @ right.T / np.outer(row_norms(left), row_norms(right))
