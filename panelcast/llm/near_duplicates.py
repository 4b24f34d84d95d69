"""Near-duplicate documents by fast similarity sketching, banding and exact verification."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import components, mix, read_table, shingles, staged, text_slices, word_hashes

BANDS, ROWS = 30, 6
_EMPTY = np.uint64(2**64 - 1)
_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))


def sketch(values: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """A coordinate for each of ``size`` bins; two sets agree in one with probability of their similarity.

    In round r every element is hashed to a bin and a value that is larger
    than all values of earlier rounds; bins keep their minimum. After
    ``size`` rounds each further round fills one bin with all elements, so
    every bin fills. Elements spread over bins, which is why few rounds
    serve large sets. More rounds never change a filled bin.
    """
    out = np.full(size, _EMPTY)
    at, block = 0, max(1, 4 * size // len(values))
    while at < size and (out == _EMPTY).any():
        r = np.arange(at, min(size, at + block))
        h = mix(values[None, :] + _SEEDS[r, None])
        bins = ((h >> np.uint64(40)) * np.uint64(size)) >> np.uint64(24)
        marks = (h & np.uint64(0xFFFFFFFFFF)) | (r.astype(np.uint64) << np.uint64(40))[:, None]
        np.minimum.at(out, bins.ravel().astype(np.int64), marks.ravel())
        at += block
    for b in np.flatnonzero(out == _EMPTY):
        out[b] = (mix(values + _SEEDS[size + b]) & np.uint64(0xFFFFFFFFFF)).min() | np.uint64((size + int(b)) << 40)
    return out


def _sketches(words: int):
    steps = mix(np.arange(7, 7 + ROWS, dtype=np.uint64)) | np.uint64(1)
    own = np.arange(BANDS, dtype=np.uint64)

    def run(batches):
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                hashes, at = word_hashes(data, offsets)
                n = np.zeros(len(rows), np.int64)
                digest = np.zeros((2, len(rows)), np.uint64)
                bands, filled = [], np.zeros(len(rows) + 1, np.int64)
                for i in range(len(rows)):
                    values = shingles(hashes[at[i]:at[i + 1]], words)
                    n[i] = len(values)
                    if len(values):
                        digest[:, i] = values.sum(), np.bitwise_xor.reduce(mix(values))
                        bands.append(mix((sketch(values).reshape(BANDS, ROWS) * steps).sum(1) + own))
                        filled[i + 1] = BANDS
                flat = np.concatenate(bands) if bands else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("version"), pa.array(n), *map(pa.array, digest.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.cumsum(filled).astype(np.int32)), pa.array(flat.view(np.int64)))],
                    ["id", "version", "n", "d1", "d2", "bands"])
    return run


def _verified(words: int, percent: int):
    """Keeps the pairs whose full shingle sets are similar enough."""
    def sets(column):
        out = []
        for rows, data, offsets in text_slices(column, "t"):
            hashes, at = word_hashes(data, offsets)
            out += [shingles(hashes[a:b], words) for a, b in zip(at, at[1:])]
        return out

    def run(batches):
        for batch in batches:
            own = sets(pa.RecordBatch.from_arrays([batch.column("text")], ["t"]))
            codes = batch.column("other_text").dictionary_encode()
            others = sets(pa.RecordBatch.from_arrays([codes.dictionary], ["t"]))
            keep = []
            for mine, k in zip(own, codes.indices.to_pylist()):
                theirs = others[k]
                both = np.concatenate([mine, theirs])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _sets(words: int):
    def run(batches):
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                hashes, at = word_hashes(data, offsets)
                sets = [shingles(hashes[a:z], words) for a, z in zip(at, at[1:])]
                n = np.array(list(map(len, sets)), np.int32)
                ends = np.concatenate([[0], np.cumsum(n)]).astype(np.int32)
                flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("id", "version", "component")), pa.array(n),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))], ["id", "version", "component", "n", "shingles"])
    return run


def candidate_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """(id, version, other, other_version): all pairs of ``sets`` in different components that can be similar enough.

    Shingles are ordered by how many of the sets hold them, rarest first. A
    similar pair has a common one among the first few of both, and so far in
    front that the rest of both sets can still be alike enough. Shingles that
    no other set holds only take up places.
    """
    tokens = sets.select("id", "version", "component", "n", F.explode("shingles").alias("token"))
    spread = tokens.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    ranked = tokens.join(spread, "token").groupBy("id", "version", "component", "n").agg(
        F.sort_array(F.collect_list(F.struct("holders", "token"))).alias("shared"))
    first = F.expr("n - size(shared)")
    room = F.expr(f"greatest(0, n - cast(ceil({percent} * n / 100) as int) + 1 - (n - size(shared)))")
    lists = ranked.select("id", "version", "component", "n", first.alias("alone"), F.posexplode(F.slice("shared", F.lit(1), room)).alias("place", "x"))
    lists = lists.select("id", "version", "component", "n", (F.col("alone") + F.col("place")).alias("place"), "x.token")
    # The place of a first common shingle bounds the overlap from above, and the union from below.
    nearest = lists.groupBy("token").agg(F.min("place").alias("nearest"), F.count("*").alias("size")).where("size > 1")
    lists = staged(lists.join(nearest, "token").where(f"100 * (n - place) >= {percent} * (n + nearest)"), "near_duplicates")
    return lists.alias("x").join(lists.alias("y"), F.expr(
        "x.token = y.token and x.component < y.component and 100 * least(x.n - x.place, y.n - y.place)"
        f" >= {percent} * (x.n + y.n - least(x.n - x.place, y.n - y.place))")).selectExpr(
        "x.id", "x.version", "y.id other", "y.version other_version").distinct()


def links_between(sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): the pairs of ``sets`` (id, version, component, n, shingles) in different components that are similar enough."""
    own = sets.select("id", "version", "n", "shingles")
    pairs = candidate_pairs(sets, percent).join(own, ["id", "version"]).join(
        own.toDF("other", "other_version", "other_n", "other_shingles"), ["other", "other_version"])
    shared = F.size(F.array_intersect("shingles", "other_shingles"))
    return pairs.where(100 * shared >= percent * (F.col("n") + F.col("other_n") - shared)).select(F.col("id").alias("a"), F.col("other").alias("b"))


def near_duplicate_groups(docs: DataFrame, words: int = 2, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; a component's smallest
    id is kept. Equal sets are one class with one representative. Classes
    that share a band of their sketches are compared with the band's most
    connected member first. Members that this leaves in different components
    are then compared with each other where their rarest shingles allow
    enough similarity, so no candidate link is lost while a large group of
    near copies costs one comparison per member.

    Null or empty texts link with nothing. Rows that repeat an id count as
    one document with several texts; rows without an id are kept unlinked.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version"),
                         F.col(text_col).alias("text"))
    marks = staged(source.mapInArrow(_sketches(words), "id long, version long, n long, d1 long, d2 long, bands array<long>"),
                   "near_duplicates")
    classes = staged(marks.where("n > 0 and id is not null").groupBy("n", "d1", "d2").agg(
        F.min(F.struct("id", "version", "bands")).alias("r")).select("n", "d1", "d2", "r.*"), "near_duplicates")

    members = classes.select("id", "version", "n", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = staged(members.join(shared, "band"), "near_duplicates")
    degree = members.groupBy("id", "version").agg(F.sum("size").alias("degree"))
    texts = staged(source.join(degree.select("id", "version"), ["id", "version"], "left_semi")
                   .dropDuplicates(["id", "version"]), "near_duplicates")

    def confirmed(pairs: DataFrame) -> DataFrame:
        rows = pairs.join(texts, ["id", "version"]).select(F.col("id").alias("a"), "text", "other", "other_version")
        rows = rows.join(texts.toDF("other", "other_version", "other_text"), ["other", "other_version"])
        return staged(rows.select("a", F.col("other").alias("b"), "text", "other_text")
                      .mapInArrow(_verified(words, percent), "a long, b long"), "near_duplicates")

    ranked = members.join(degree, ["id", "version"])
    hubs = ranked.groupBy("band").agg(F.max(F.struct("degree", (-F.col("id")).alias("least"), "version")).alias("hub"))
    to_hub = staged(ranked.join(hubs, "band").select(
        "id", "version", (-F.col("hub.least")).alias("other"), F.col("hub.version").alias("other_version"))
        .where("id != other").distinct(), "near_duplicates")
    # An id with several texts joins the classes of all of them.
    several = marks.where("n > 0").groupBy("id").agg(F.min(F.struct("n", "d1", "d2")).alias("lo"), F.max(F.struct("n", "d1", "d2")).alias("hi"))
    own = marks.where("n > 0").join(several.where("lo != hi").select("id"), "id").select(F.col("id").alias("a"), "n", "d1", "d2")
    links = confirmed(to_hub).union(own.join(classes, ["n", "d1", "d2"]).select("a", F.col("id").alias("b")))
    groups = components(links, "near_duplicates")

    placed = members.join(groups, F.col("id") == F.col("node"), "left").select(
        "band", "id", "version", F.coalesce("component", "id").alias("component"))
    split = placed.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi")
    apart = placed.join(split.select("band"), "band", "left_semi").select("id", "version", "component").distinct()
    more = staged(links_between(staged(texts.join(apart, ["id", "version"]).mapInArrow(
        _sets(words), "id long, version long, component long, n int, shingles array<long>"), "near_duplicates"), percent), "near_duplicates")
    if not more.isEmpty():
        groups = components(groups.toDF("a", "b").union(more), "near_duplicates")

    labelled = classes.join(groups, F.col("id") == F.col("node"), "left").select(
        "n", "d1", "d2", F.coalesce("component", "id").alias("component"))
    return marks.select("id", "n", "d1", "d2").join(labelled, ["n", "d1", "d2"], "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles at a similarity of 0.8."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
