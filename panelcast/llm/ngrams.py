"""Hashed character n-grams of text batches: counts over all rows and sums of weights per row."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import text_slices

BINS = 1 << 16
#: Digits count as 0, control characters as spaces.
_SAME = np.arange(256, dtype=np.uint32)
_SAME[48:58], _SAME[:32] = 48, 32
_SAME_LOWER = _SAME.copy()
_SAME_LOWER[65:91] += 32


def grams(data: np.ndarray, offsets: np.ndarray, size: int, lower: bool) -> np.ndarray:
    """The bin of the ``size`` bytes that start at each place; fewer at the end of each row."""
    codes = (_SAME_LOWER if lower else _SAME)[data]
    total = codes.copy()
    for k in range(1, size):
        total *= np.uint32(0x01000193)
        total[:max(0, len(data) - k)] ^= codes[k:]
        for back in range(1, k + 1):  # what reaches into the next row is taken out again
            at = offsets[1:] - back
            at = at[(at >= offsets[:-1]) & (at + k < len(data))]
            total[at] ^= codes[at + k]
    total *= np.uint32(0x9E3779B1)
    return (total >> np.uint32(16)).astype(np.int64)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums between consecutive offsets; 0 for empty rows."""
    out, full = np.zeros(len(offsets) - 1), np.diff(offsets) > 0
    if full.any():
        out[full] = np.add.reduceat(values, offsets[:-1][full], dtype=np.float64)
    return out


def counted(docs: DataFrame, bins: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int, once: bool = False) -> np.ndarray:
    """How often each of ``size`` bins occurs in the ``text`` of all rows, or in how many rows (``once``).

    Each task counts its rows; the counts meet per bin, so what reaches the
    calling process depends on ``size`` alone.
    """
    def run(batches):
        total = np.zeros(size, np.int64)
        last = np.zeros(size, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch, "text"):
                found = bins(data, offsets)
                if once:
                    for row in found:
                        last[row] = np.arange(len(row))
                        total[row[last[row] == np.arange(len(row))]] += 1
                else:
                    total += np.bincount(found, minlength=size)
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], ["bin", "n"])

    out = np.zeros(size)
    for r in docs.select("text").mapInArrow(run, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toLocalIterator():
        out[r.bin] = r.n
    return out
