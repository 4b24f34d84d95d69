"""Sharding by size: groups that must stay together go, largest first, to the least loaded shard."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, staged

#: Groups below this part of a shard's fair share are tied into bundles of about that size.
GRAIN = 1000
#: Documents of a shard that are numbered together.
RUN_DOCUMENTS = 5000


def least_loaded(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item: largest first, each to the shard that holds least so far."""
    heap = [(0, s) for s in range(shards)]
    out = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = heap[0]
        out[i] = shard
        heapq.heapreplace(heap, (load + sizes[i], shard))
    return out


def _item(mark: Column, shards: int) -> Column:
    return F.pmod(mark, F.lit(shards * GRAIN))


def group_shards(sized: DataFrame, shards: int) -> tuple[DataFrame, DataFrame]:
    """(mark, shard) of each large group and (item, shard) of each bundle of small ones, from rows (mark, size).

    Groups of at least a thousandth of a shard's fair share are at most a
    thousand per shard, and so are the bundles: the calling process schedules
    no more than that, whatever the number of groups.
    """
    groups = staged(sized.groupBy("mark").agg(F.sum("size").alias("size")), "sharding")
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * shards * GRAIN >= total
    alone = groups.where(large).orderBy("mark").collect()
    tied = groups.where(~large).groupBy(_item(F.col("mark"), shards).alias("item")).agg(F.sum("size").alias("size")).orderBy("item").collect()
    placed = least_loaded([r["size"] for r in alone + tied], shards)
    table = lambda rows, own, schema: sized.sparkSession.createDataFrame([(r[0], s) for r, s in zip(rows, own)], schema)
    return table(alone, placed[:len(alone)], "mark long, shard int"), table(tied, placed[len(alone):], "item long, own int")


def shard_documents(docs: DataFrame, shards: int = 40, overhead: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    A document's size is its UTF-8 bytes and ``overhead``. Rows with equal
    texts stay in one shard, null and empty texts among them; sizes of shards
    are as near as longest-processing-time scheduling of these groups brings
    them, so only a group larger than a fair share makes its shard larger.
    Slots number a shard's rows from 0 without gaps. Rows that repeat an id
    are documents of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = staged(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("mark")), "sharding")
    alone, tied = group_shards(rows, shards)
    placed = rows.join(F.broadcast(alone), "mark", "left").withColumn("item", _item(F.col("mark"), shards)).join(F.broadcast(tied), "item", "left")
    placed = placed.select("doc_id", "size", "text_crc32", F.coalesce("shard", "own").alias("shard"),
                           F.xxhash64("doc_id", "mark").alias("at"))

    # A shard is numbered run by run, so no task holds a whole shard.
    runs = placed.groupBy("shard").agg(F.ceil(F.count("*") / RUN_DOCUMENTS).alias("runs"))
    placed = placed.join(F.broadcast(runs), "shard").withColumn("run", F.expr("pmod(at, runs)"))
    counts = placed.groupBy("shard", "run").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("shard", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("shard", "run").orderBy("at", "doc_id")) - 1
    return placed.withColumn("inside", inside).join(before, ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("inside")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    return shard_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
