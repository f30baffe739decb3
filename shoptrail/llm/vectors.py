"""Helpers to validate embedding columns, convert them to NumPy matrices and normalize them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_finite_nonzero(vector: Column) -> Column:
    """Return false if a vector is null, empty or zero, or has a null or non-finite component."""
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to the rows of a float64 matrix.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow
    when squaring.
    """
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((matrix * matrix).sum(axis=1))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows, so cosine similarity ``c`` maps to Euclidean distance ``sqrt(2 - 2c)``."""
    return matrix / norms(matrix)[:, None]
