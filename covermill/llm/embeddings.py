"""What the operators on embedding vectors share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermill.functions.vectors import as_matrix

# NaN sorts above infinity, so the largest component gives it away too.
_IS_VALID_VECTOR = """
    array_size(array_compact(embedding)) = array_size(embedding)
    AND array_min(embedding) > double('-inf') AND array_max(embedding) < double('inf')
    AND (array_min(embedding) < 0 OR array_max(embedding) > 0)
"""


def nullify_invalid_vectors(rows: DataFrame) -> DataFrame:
    """Every row's vec_id and embedding, which is made null if it is unusable.

    A usable vector has an id, and is neither zero nor has a null or non-finite component.
    """
    single = dict(rows.select("embedding").dtypes)["embedding"] == "array<float>"
    vectors = rows.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<float>" if single else "array<double>"),
    )
    usable = F.expr(_IS_VALID_VECTOR) & F.col("vec_id").isNotNull()
    return vectors.withColumn("embedding", F.when(usable, F.col("embedding")))


def count_vectors_by_dimension(
    vectors: DataFrame, column: str = "embedding"
) -> dict[int, int]:
    """How many of the vectors have each number of components."""
    return dict(
        sorted(vectors.groupBy(F.array_size(column)).count().dropna().collect())
    )


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length among usable vectors, the places of those that have it, and their matrix."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        yield places, to_float64_matrix(
            vectors if len(places) == len(vectors) else vectors.take(places)
        )


def to_float64_matrix(vectors: pa.Array) -> np.ndarray:
    """Usable vectors of one length as the rows of a matrix in double precision."""
    return as_matrix(vectors).astype(np.float64)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1, without overflow or underflow for extreme magnitudes."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
