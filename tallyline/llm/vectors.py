"""Helpers for validating embeddings and converting them to NumPy matrices within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_id_and_vector(
    embeddings: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    """Select the id and vector columns, aliased as `id` and `vector`."""
    return embeddings.select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector")
    )


def is_valid(dimension: int | None = None) -> Column:
    """Check that a row has a non-null `id` and a finite, non-zero `vector`, of length `dimension` if given."""
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    valid = (
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return F.coalesce(
        valid if dimension is None else valid & (F.size("vector") == dimension),
        F.lit(False),
    )


def most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common dimension among valid vectors and its count, or (0, 0) if none are valid.

    Ties go to the smaller dimension.
    """
    dimension_counts = (
        vectors.filter(is_valid()).groupBy(F.size("vector").alias("dimension")).count()
    )
    return tuple(
        dimension_counts.orderBy(F.desc("count"), "dimension").first() or (0, 0)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def as_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return valid vectors as L2-normalised rows, first scaling by a power of two to avoid overflow when squaring."""
    matrix = as_matrix(vectors)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
