"""Validation, indexing and matrix conversion for embedding tables."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
)

from addonkeys.runtime.scratch import materialize

# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33


def is_valid_embedding() -> Column:
    """Return whether the ``embedding`` column is a nonzero vector with only finite components."""
    all_finite = "forall(embedding, x -> abs(x) < double('infinity'))"
    return expr(f"({all_finite} AND exists(embedding, x -> x != 0)) <=> true")


def get_max_dimension(vectors: DataFrame) -> int:
    """Return the maximum ``embedding`` dimension, or 1 if there are no rows."""
    return vectors.agg(F.max(size("embedding"))).first()[0] or 1


def to_matrix(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding them to ``n_dims``."""
    matrix = np.zeros((len(vectors), n_dims))
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def sort_and_index(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Sort globally, add a zero-based row index as ``node``, and return the result with its row count.

    Only per-partition row counts are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("node", monotonically_increasing_id())
    )
    partition_id = shiftright("node", _ROW_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [0, *(row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1))]
    )
    return indexed_df.withColumn(
        "node", lit(offsets)[partition_id] + col("node") % (1 << _ROW_BITS)
    ), int(offsets[-1])
