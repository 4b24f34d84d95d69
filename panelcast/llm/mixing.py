"""Mixing sources to target weights along a curriculum, with DataFrame operations only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, staged

SPACE = r"[\x20\x09-\x0D]+"
#: Documents of a source whose order is settled together.
GROUP_DOCUMENTS = 1000


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """(source, source_size, source_rows, rank, target): each source's share of all words.

    Sources in code-point order (null last) take the ``weights`` in turn. No
    target exceeds ``most`` times its source's size. Sources fill in the order
    in which they reach that limit; the first that stays below it sets the
    common level of all later ones.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("rank", rank).withColumn("weight", weight).withColumn(
        "limit", F.col("source_size") * F.lit(most)).withColumn("full_at", F.col("limit") / F.col("weight"))
    by_level = Window.orderBy("full_at", "rank")
    whole = Window.partitionBy()
    filled = F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(whole) - filled) / open_weight
    sources = sources.withColumn("place", F.row_number().over(by_level)).withColumn("level", level)
    common = F.min(F.when(F.col("full_at") > F.col("level"), F.struct("place", "level"))).over(whole)
    return sources.withColumn("common", common["level"]).select(
        "source", "source_size", "source_rows", "rank",
        F.least(F.col("limit").cast("double"), F.coalesce(F.col("weight") * F.col("common"), F.col("limit").cast("double"))).alias("target"))


def mixing_plan(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), trends: Sequence[float] = (-0.5, 0.0, 0.5),
                most: int = 3, whole_documents: bool = False) -> DataFrame:
    """Adds source_size, target, taken and copies to rows with ``source``, ``size`` and a column ``row`` of any type.

    Each source is a stream of its documents in a fixed pseudo-random order,
    repeated until its target is reached. ``trends`` say how a source's rate
    changes over training (-1: falls to nothing, 1: rises from nothing; in turn
    like the weights). The integral of the rate is the source's demand up to
    a time; its inverse at a document's place in the stream is the document's
    training position, from 0 to 1. ``copies`` lists (position, words) of each
    pass that takes the document; only the last document of a stream can be
    taken in part. With ``whole_documents`` it is taken whole or not at all,
    whichever ends nearer the target; a stream's first document is always
    taken, so that no source with words goes missing.

    Places come from sums over groups of about a thousand documents, so a
    source of any size is spread over many tasks.
    """
    targets = source_targets(sized, weights, most).alias("t")
    mark = F.xxhash64("row", "size")
    docs = sized.alias("d").join(targets, F.expr("d.source <=> t.source")).select(
        "d.row", "d.source", "d.size", "t.source_size", "t.target", "t.rank", mark.alias("mark"),
        F.expr(f"pmod(xxhash64(row, size, 1), cast(ceil(source_rows / {GROUP_DOCUMENTS}) as bigint))").alias("part"))
    parts = docs.groupBy("rank", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("rank").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("rank", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("rank", "part").orderBy("mark", "row").rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(parts, ["rank", "part"])

    trend = F.element_at(F.array(*map(F.lit, map(float, trends))), (F.col("rank") % len(trends) + 1).cast("int"))
    goal = F.round("target").cast("long")

    def one_pass(k: int) -> Column:
        place = F.col("before") + F.col("inside") + F.col("source_size") * F.lit(k)
        left = goal - place
        words = F.greatest(F.lit(0), F.least(F.col("size"), left))
        if whole_documents:
            words = F.when((left > 0) & ((place == 0) | (2 * left >= F.col("size"))), F.col("size")).otherwise(F.lit(0))
        # A source without words has target 0.
        share = F.least(F.lit(1.0), F.coalesce(F.try_divide(place, F.col("target")), F.lit(0.0)))
        root = F.sqrt((1 - trend) * (1 - trend) + 4 * trend * share)
        # The stable form of the root of trend * t**2 + (1 - trend) * t = share.
        position = F.when(share > 0, 2 * share / (1 - trend + root)).otherwise(F.lit(0.0))
        return F.struct(position.alias("position"), words.alias("words"))

    copies = F.filter(F.array(*map(one_pass, range(most))), lambda c: c["words"] > 0)
    return docs.withColumn("copies", copies).withColumn(
        "taken", F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])).select(
        "row", "source", "size", "source_size", "target", "taken", "copies")


def mixed_documents(docs: DataFrame, source_col: str = "source", text_col: str = "text", **plan) -> DataFrame:
    """``docs`` in training order: a row for each time the mix takes a document, its columns unchanged.

    Null sources form a source; documents without words are not taken. Where a
    stream ends inside a document, that row's text ends at the last word taken,
    unless ``whole_documents`` is set.
    """
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    taken = mixing_plan(sized, **plan).select("row", "size", F.explode("copies").alias("copy"))
    text = F.col("row")[text_col]
    start = F.concat_ws("", F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), F.col("copy.words").cast("int")))
    columns = [F.when(F.col("copy.words") < F.col("size"), start).otherwise(text).alias(c) if c == text_col
               else F.col("row")[c].alias(c) for c in docs.columns]
    return taken.orderBy("copy.position", F.xxhash64("row")).select(*columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document, in training order."""
    docs = read_table(spark, tables_dir, "documents")
    plan = mixing_plan(staged(docs.select(F.col("doc_id").alias("row"), "source", word_count(F.col("text")).alias("size")), "mixing"))
    return plan.select(F.col("row").alias("doc_id"), "size", "source_size", "target", "taken",
                       F.get("copies", F.lit(0))["position"].alias("position"), "source").orderBy("position", "doc_id")
