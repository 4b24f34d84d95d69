"""Helpers for operators on embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors with components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The rows of a list column, all of one length, in double precision."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(rows):
        return np.zeros((0, 1))
    return rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)


def blocks(rows: Column, per_block: int) -> Column:
    """How many blocks a group of so many rows is dealt into."""
    return F.ceil(rows / per_block).cast("int")


def block_pairs(queries: DataFrame, candidates: DataFrame, key: list[str]):
    """Both sides grouped by ``key`` for one function per pair of blocks."""
    # New column identities: both sides come from one table.
    left, right = (t.toDF(*t.columns) for t in (queries, candidates))
    return left.groupBy(*key).cogroup(right.groupBy(*key))
