"""Which embeddings can take part in numeric work, and their values as arrays inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete_vectors(rows: DataFrame, limit: float, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has a finite number in every place; the vector becomes ``array<double>``.

    Null and empty vectors are left out, as are those with values of ``limit`` or more, whose scaled
    values would not allow exact sums of long integers. The length that most vectors have counts as the right one (of equally common lengths the
    greater); vectors of another length lack values or have too many, and are left out as well.
    """
    whole = rows.withColumn(vector, F.col(vector).cast("array<double>")).where(F.size(vector) > 0)
    whole = whole.where(F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < limit)))
    usual = whole.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(vector) == (usual["size"] if usual else 0))


def scaled_down(vector: str, factor: int, shift: int = 0) -> Column:
    """Each value times ``factor``, rounded down, plus ``shift``, as ``array<bigint>``."""
    return F.transform(vector, lambda v: F.floor(v * factor) + shift)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of lists of one length as a matrix with a row for each list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))
