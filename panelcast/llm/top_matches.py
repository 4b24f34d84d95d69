"""Exact best matches by inner product with MaxScore: score bounds decide which terms every candidate is scored on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, staged
from panelcast.llm.vectors import block_pairs, blocks, matrix, usable

SHARD_ROWS = 8192
QUERY_ROWS = 2048


class Shard:
    """Integer term weights of a set of candidates, one posting list per term, with each list's bounds."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        self.ids, self.postings = ids, np.ascontiguousarray(weights.T)
        self.low, self.high = self.postings.min(1), self.postings.max(1)

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all candidates whose score is among the k highest.

        The terms with the widest score ranges are essential: they are scored
        for every candidate, as many as it takes until the other terms alone
        can't lift a candidate over the k-th best of a few. The others are
        probed term by term for candidates that can still reach the k-th best.
        """
        least, most = np.minimum(query * self.low, query * self.high), np.maximum(query * self.low, query * self.high)
        order = np.argsort(least - most, kind="stable")
        below, above = (np.append(np.cumsum(x[order][::-1])[::-1], 0) for x in (least, most))
        few = query @ self.postings[:, :64 * k]
        floor = np.partition(few, -k)[-k] if len(few) >= k else -np.inf
        spread = above - below
        essential = max(1, int(np.searchsorted(-spread, -(floor - below[0]))) if np.isfinite(floor) else len(order))
        terms, at = order[:essential], np.arange(len(self.ids))
        score, done = query[terms] @ self.postings[terms], essential
        while True:
            if len(score) > k:
                floor = max(floor, np.partition(score, -k)[-k] + below[done])
            keep = score + above[done] >= floor
            at, score = at[keep], score[keep]
            if done == len(order):
                return at, score
            terms = order[done:done + 8]
            score = score + query[terms] @ self.postings[np.ix_(terms, at)]
            done += len(terms)


def _search(k: int, scale: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        names = ["query_row", "query_id", "row", "vec_id", "score"]
        out = [[] for _ in names]
        if len(queries) and len(candidates):
            rows, ids = (candidates.column(c).to_numpy() for c in ("row", "vec_id"))
            shard = Shard(ids, np.floor(scale * matrix(candidates.column("vector"))))
            for own, query_id, query in zip(queries.column("row").to_numpy(), queries.column("vec_id").to_numpy(),
                                            np.floor(scale * matrix(queries.column("vector")))):
                at, score = shard.best(query, k + 1)  # one more: the query's own row may be among them
                at, score = at[rows[at] != own], score[rows[at] != own]
                first = np.lexsort((rows[at], ids[at], -score))[:k]
                for column, x in zip(out, (np.full(len(first), own), np.full(len(first), query_id), rows[at[first]], ids[at[first]], score[first])):
                    column.append(x)
        return pa.table({n: pa.array(np.concatenate(c).astype(np.int64) if c else [], pa.int64()) for n, c in zip(names, out)})
    return run


def best_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` other rows with the largest inner product for each query row.

    Components count as floor(``scale`` * x), so scores are exact integers; ties
    go to the smaller id. Rows without an id or with a missing, empty or not
    finite vector take no part; vectors meet only others of their length.
    Queries and candidates are dealt into blocks of bounded size, each pair of
    blocks is searched in one task, and the best of all blocks are merged.
    """
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("vec_id"),
        F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"), F.size(vector_col).alias("width"))
    rows = staged(rows, "top_matches")
    sizes = rows.groupBy("width").agg(
        blocks(F.count("*"), SHARD_ROWS).alias("shards"), blocks(F.count_if("is_query"), QUERY_ROWS).alias("parts")).where("parts > 0")
    rows = rows.join(sizes, "width")
    deal = lambda n: F.pmod(F.xxhash64("row"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    queries = rows.where("is_query").select("width", "row", "vec_id", "vector", deal("parts").alias("part"), every("shards").alias("shard"))
    candidates = rows.select("width", "row", "vec_id", "vector", deal("shards").alias("shard"), every("parts").alias("part"))
    key = ["width", "shard", "part"]
    found = block_pairs(queries, candidates, key).applyInArrow(
        _search(k, scale), "query_row long, query_id long, row long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return best_matches(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
