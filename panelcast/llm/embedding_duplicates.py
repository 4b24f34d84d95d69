"""Near-duplicate embeddings by product quantisation: inverted lists, residual codes, exact rerank."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import components, read_table, staged
from panelcast.llm.vectors import block_pairs, blocks, matrix, usable

BLOCK_ROWS = 4096


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    return np.maximum(0, (points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T)


def _centres(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means from evenly spaced points; an empty cluster keeps its centre."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(points, centres).argmin(1)
        size = np.bincount(own, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, own, points)
        centres[size > 0] = total[size > 0] / size[size > 0, None]
    return centres


class Quantiser:
    """Coarse centres, and for each subspace a codebook of the residuals from them."""

    def __init__(self, sample: np.ndarray, lists: int, subspaces: int = 16, codes: int = 64):
        self.coarse = _centres(sample, lists)
        residual = sample - self.coarse[_nearest(sample, self.coarse).argmin(1)]
        self.cuts = [x for x in np.array_split(np.arange(sample.shape[1]), subspaces) if len(x)]
        self.books = [_centres(residual[:, c], codes) for c in self.cuts]

    def encode(self, residual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes, and how far each residual lies from what its codes stand for."""
        codes, error = [], np.zeros(len(residual))
        for cut, book in zip(self.cuts, self.books):
            d = _nearest(residual[:, cut], book)
            codes.append(d.argmin(1))
            error += d.min(1)
        return np.stack(codes), np.sqrt(error)

    def tables(self, residual: np.ndarray) -> list[np.ndarray]:
        """Squared distances of uncoded residuals to every code, by subspace."""
        return [_nearest(residual[:, cut], book) for cut, book in zip(self.cuts, self.books)]


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x**2).sum(1, keepdims=True))


def _probes(quantiser: Quantiser, reach: float):
    """Every list that can hold a vector within ``reach``: those whose border with the vector's own list is that near."""
    def run(batches):
        coarse = quantiser.coarse
        apart = np.sqrt(_nearest(coarse, coarse)) + 1e-12
        for batch in batches:
            d = _nearest(_unit(matrix(batch.column("vector"))), coarse) if len(batch) else np.zeros((0, len(coarse)))
            home = d.argmin(1)
            border = (d - d[np.arange(len(d)), home][:, None]) / (2 * apart[home])
            row, near = np.nonzero(border <= reach + 1e-6)
            row = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(row) for c in batch.schema.names] + [pa.array(near.astype(np.int32)), pa.array(near == home[row])],
                [*batch.schema.names, "list", "home"])
    return run


def merged(low: np.ndarray, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The smallest place reachable from each place, after links p-q are added to those that ``low`` stands for."""
    p, q = np.divmod(np.unique(low[p] * len(low) + low[q]), len(low))
    root, before = np.arange(len(low)), None
    while before is None or (root != before).any():
        before = root.copy()
        least = np.minimum(root[p], root[q])
        np.minimum.at(root, p, least)
        np.minimum.at(root, q, least)
        root = root[root]
    return root[low]


def _links(quantiser: Quantiser, cosine: float, reach: float):
    def run(key, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = {"node": [], "links": [], "other": []}
        if len(queries) and len(candidates):
            mine, theirs = queries.column("node").to_numpy(), candidates.column("node").to_numpy()
            copies = candidates.column("copies").to_numpy()
            x, y = _unit(matrix(queries.column("vector"))), _unit(matrix(candidates.column("vector")))
            centre = quantiser.coarse[key[0].as_py()]
            codes, error = quantiser.encode(y - centre)
            # Each vector points to the smallest one that links within the block lead to, merged slice by slice.
            nodes = np.unique(np.concatenate([mine, theirs]))
            at_mine, at_theirs, low = np.searchsorted(nodes, mine), np.searchsorted(nodes, theirs), np.arange(len(nodes))
            links, linked = np.zeros(len(x), np.int64), np.zeros(len(nodes), bool)
            for first in range(0, len(x), 256):
                part = x[first:first + 256]
                far = sum(t[:, c] for t, c in zip(quantiser.tables(part - centre), codes))
                i, j = np.nonzero(far <= (reach + error + 1e-6)**2)
                value = (part @ y.T)[i, j]
                near = np.flatnonzero(np.abs(value - cosine) < 1e-9)  # a matrix product rounds in its own order
                value[near] = (part[i[near]] * y[j[near]]).sum(1)
                same = (value >= cosine) & (mine[i + first] != theirs[j])
                i, j = i[same] + first, j[same]
                links += np.bincount(i, copies[j], len(x)).astype(np.int64)
                linked[at_mine[i]] = linked[at_theirs[j]] = True
                low = merged(low, at_mine[i], at_theirs[j])
            nodes, low = nodes[linked], nodes[low[linked]]
            own = np.flatnonzero(links)
            found = {"node": np.concatenate([mine[own], nodes]), "links": np.concatenate([links[own], np.zeros(len(nodes), np.int64)]),
                     "other": np.concatenate([mine[own], low])}
        return pa.table({n: pa.array(c, pa.int64()) for n, c in found.items()})
    return run


def embedding_groups(vectors: DataFrame, cosine: float = 0.98, sample_rows: int = 20_000, lists: int = 64,
                     id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Rows of one label are linked when their cosine, in double precision, is at
    least ``cosine``. Equal vectors are compared once and count as often as
    they occur. The quantiser learns from at most ``sample_rows`` vectors,
    picked by hash, and indexes all. Each vector probes every list that can
    hold a match, and candidates pass when their table distance less their
    own coding error is small enough; so no match is missed.

    Rows whose label is null, or whose vector is null, empty, zero or not
    finite, link with nothing; nor do vectors of different lengths. Rows that
    repeat an id count as one for components. Rows without an id are kept.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col)
    fit = usable(vector) & F.exists(vector, lambda x: x != 0) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()
    rows = staged(vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.when(fit, vector).alias("vector"), F.col(label_col).alias("label"),
        F.when(fit, F.xxhash64(label_col, vector_col)).alias("k1"), F.when(fit, F.xxhash64(vector_col, label_col, F.lit(1))).alias("k2")), "embeddings")
    classes = staged(rows.where("k1 is not null").groupBy("k1", "k2").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("label").alias("label")), "embeddings")

    reach = float(np.sqrt(2 - 2 * cosine))
    found = None
    for width in [r[0] for r in classes.select(F.size("vector")).distinct().collect()]:
        own = classes.where(F.size("vector") == width)
        sample = own.orderBy("k1", "k2").limit(sample_rows).select("vector").toArrow()
        quantiser = Quantiser(_unit(matrix(sample.column("vector"))), lists)
        probes = staged(own.select("node", "copies", "vector", "label").mapInArrow(
            _probes(quantiser, reach), own.select("node", "copies", "vector", "label").schema.add("list", "integer").add("home", "boolean")), "embeddings")
        sizes = probes.groupBy("label", "list").agg(
            blocks(F.count("*"), BLOCK_ROWS).alias("parts"), blocks(F.count_if("home"), BLOCK_ROWS).alias("shards")).where("shards > 0")
        dealt = probes.join(sizes, ["label", "list"])
        deal = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        queries = dealt.select("list", "label", "node", "vector", deal("parts").alias("part"), every("shards").alias("shard"))
        held = dealt.where("home").select("list", "label", "node", "copies", "vector", deal("shards").alias("shard"), every("parts").alias("part"))
        key = ["list", "label", "shard", "part"]
        links = block_pairs(queries, held, key).applyInArrow(
            _links(quantiser, cosine, reach), "node long, links long, other long")
        found = links if found is None else found.union(links)
    found = spark.createDataFrame([], "node long, links long, other long") if found is None else staged(found, "embeddings")

    # An id with several vectors joins the classes of all of them.
    several = rows.where("k1 is not null").groupBy("vec_id").agg(F.min(F.struct("k1", "k2")).alias("lo"), F.max(F.struct("k1", "k2")).alias("hi"))
    own = rows.join(several.where("lo != hi").select("vec_id"), "vec_id").join(classes, ["k1", "k2"]).select("vec_id", "node")
    groups = components(found.selectExpr("node a", "other b").union(own), "embeddings")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = classes.select("k1", "k2", "node", "copies").join(links, "node", "left").join(groups, "node", "left")
    return rows.select("vec_id", "k1", "k2").join(named, ["k1", "k2"], "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "node", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of at least 0.98."""
    return embedding_groups(read_table(spark, tables_dir, "embeddings"))
