"""Helpers shared by the text operators: staged tables, text batches, hashes, graph components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import new_run_dir

#: Bytes of text whose arrays are worked on at once; a longer text is one slice of its own.
SLICE_BYTES = 1 << 21


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back, so a lost executor costs no recomputation."""
    folder = new_run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Row slices of a batch with the UTF-8 bytes of ``column`` and each row's byte offsets (null: empty)."""
    texts = pc.fill_null(batch.column(column), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        base = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, base + SLICE_BYTES, "right")))
        part = pa.concat_arrays([texts.slice(first, last - first)]).cast(pa.large_binary())
        offsets = np.frombuffer(part.buffers()[1], np.int64, len(part) + 1 + part.offset)[part.offset:]
        raw = part.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        yield batch.slice(first, last - first), data[offsets[0]:offsets[-1]], offsets - offsets[0]
        first = last


# Rolling hashes modulo 2**64: each byte stands for a random odd number.
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20).integers(1, 2**62, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Cache(dict):
    """Filled anew by each process: it travels empty."""

    def __reduce__(self):
        return type(self), ()


_powers = _Cache()
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, 2 * SLICE_BYTES)
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Spans:
    """Hashes of any byte ranges of one buffer, the same wherever equal bytes stand."""

    def __init__(self, data: np.ndarray, family: int = 0):
        self.up, down = _power(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[family][data] * down[:len(data)], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.up[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words in order, and each row's offsets among them."""
    solid = ~_SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    return Spans(LOWER[data]).hash(starts, ends), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; of the whole sequence if it is shorter."""
    n = len(words)
    if not n:
        return words
    step = np.uint64(0xD6E8FEB86659FD93)
    width = min(size, n)
    total = words[:n - width + 1].copy()
    for k in range(1, width):
        total = total * step + words[k:n - width + 1 + k]
    return np.unique(mix(total + np.uint64(width)))


def components(edges: DataFrame, job: str) -> DataFrame:
    """(node, component): the smallest node that links lead to, for every node of ``edges`` (a, b).

    Alternates two steps until nothing changes: each node hands its smallest
    neighbour first to its larger neighbours, then to its smaller ones. Only
    minima are gathered per node, so a node with any number of links never
    meets in one task; every step is a stored table.
    """
    pairs = staged(edges.selectExpr("greatest(a, b) a", "least(a, b) b").where("a != b").distinct(), job)
    stamp = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    while True:
        both = pairs.union(pairs.select("b", "a")).toDF("u", "v")
        low = both.groupBy("u").agg(F.min("v").alias("m")).selectExpr("u", "least(u, m) m")
        large = both.where("v > u").join(low, "u").selectExpr("v a", "m b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").selectExpr("b a", "m b").where("a != b").union(low.select("a", "m")).distinct()
        pairs = staged(small, job)
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == stamp:
            break
        stamp = now
    return pairs.selectExpr("a node", "b component").union(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
