"""Removal of long passages that occur more than once anywhere in a collection.

A passage is repeated when the same ``length`` bytes start at two places.
Each window of that length is filed under the smallest hash of the short
strings in it (its anchor), so equal windows always meet under one anchor,
at the same distance from it. The windows around one anchor form a small
collection of strings aligned on the anchor. For these the collection's
Burrows-Wheeler transform and its common prefixes are built column by
column: each round puts one more symbol before every string and re-sorts
the strings by it. Columns are read from a sequential temporary file, so a
task holds one column and the sort order. Wherever a window shares its whole
length with its neighbour in that order, it is repeated.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import SLICE_BYTES, Spans, read_table, staged, text_slices

#: Bytes of the strings whose smallest hash files a window.
SEED_BYTES = 50
#: Strings whose columns are worked on together.
BLOCK_STRINGS = 8192
#: An anchor with more different strings, each of at most 2 * length bytes, has its windows filed one by one.
SHARED_STRINGS = 32768
_RUN = "id long, version long, start int, n int, lead int, anchor long, d1 long, d2 long"


def _stretches(batch: pa.RecordBatch, length: int):
    """Slices of texts, long ones in stretches that share ``length`` - 1 bytes, and how far into its text each starts."""
    for rows, data, offsets in text_slices(batch, "text"):
        if len(rows) > 1 or len(data) <= SLICE_BYTES:
            yield rows, data, offsets, 0
            continue
        for shift in range(0, len(data), SLICE_BYTES):
            part = data[shift:shift + SLICE_BYTES + length - 1]
            yield rows, part, np.array([0, len(part)]), shift


def _runs(length: int):
    """Runs of consecutive windows with one anchor; d1 and d2 are a digest of all bytes they cover."""
    place = np.uint64(2**31 - 1)
    width = length - SEED_BYTES + 1

    def run(batches):
        for batch in batches:
            for rows, data, offsets, shift in _stretches(batch, length):
                begin = offsets[:-1]
                count = np.maximum(np.diff(offsets) - length + 1, 0)
                if not count.any():
                    continue
                spans = Spans(data)
                at = np.arange(len(data) - SEED_BYTES + 1)
                seeds = spans.hash(at, at + SEED_BYTES)
                low = (seeds & ~place) | at.astype(np.uint64)
                size = 1
                while 2 * size <= width:
                    low = np.minimum(low[:-size], low[size:])
                    size *= 2
                if size < width:
                    low = np.minimum(low[:len(low) - (width - size)], low[width - size:])
                anchor = (low & place).astype(np.int64)
                change = np.ones(len(anchor) + 1, bool)
                change[1:-1] = anchor[1:] != anchor[:-1]
                inside = np.zeros(len(data) + 1, np.int8)
                np.add.at(inside, begin[count > 0], 1)
                np.add.at(inside, (begin + count)[count > 0], -1)
                inside = np.cumsum(inside, dtype=np.int8)[:len(anchor)] > 0
                change[begin[count > 0]] = True
                starts = np.flatnonzero(change[:-1] & inside)
                doc = np.searchsorted(begin, starts, "right") - 1
                following = np.append(starts[1:], len(data))
                ends = np.minimum(following, (begin + count)[doc])
                p = anchor[starts]
                d1 = spans.hash(starts, ends + length - 1)
                d2 = Spans(data, 1).hash(starts, ends + length - 1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(pa.array(doc)), rows.column("version").take(pa.array(doc)),
                     pa.array((starts - begin[doc] + shift).astype(np.int32)), pa.array((ends - starts).astype(np.int32)),
                     pa.array((p - starts).astype(np.int32)), *(pa.array(x.view(np.int64)) for x in (seeds[p], d1, d2))],
                    ["id", "version", "start", "n", "lead", "anchor", "d1", "d2"])
    return run


def _windows(length: int):
    """Every window of the given runs on its own, filed under its own digest."""
    def run(batches):
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                for i, runs in enumerate(rows.column("runs").to_pylist()):
                    start, digests = [], [[], []]
                    for r in runs:
                        at = np.arange(r["n"])
                        own = data[offsets[i] + r["start"]:offsets[i] + r["start"] + r["n"] + length - 1]
                        start.append(np.tile(at + r["start"], r["rows"]))
                        for family, found in enumerate(digests):
                            found.append(np.tile(Spans(own, family).hash(at, at + length).view(np.int64), r["rows"]))
                    start, d1, d2 = map(np.concatenate, (start, *digests))
                    one = np.ones(len(start), np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("id").take(pa.array(one * i)), rows.column("version").take(pa.array(one * i)),
                         *map(pa.array, (start.astype(np.int32), one, one * 0, d1, d1, d2))],
                        ["id", "version", "start", "n", "lead", "anchor", "d1", "d2"])
    return run


def _strings(length: int):
    """The bytes that each listed run covers."""
    def run(batches):
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                out = []
                for i, runs in enumerate(rows.column("runs").to_pylist()):
                    text = data[offsets[i]:offsets[i + 1]]
                    out += [r | {"bytes": text[r["start"]:r["start"] + r["n"] + length - 1].tobytes()} for r in runs]
                table = pa.Table.from_pylist(out, pa.schema([
                    ("anchor", pa.int64()), ("d1", pa.int64()), ("d2", pa.int64()), ("copies", pa.int64()),
                    ("n", pa.int32()), ("lead", pa.int32()), ("bytes", pa.binary())]))
                yield from table.to_batches()
    return run


def repeated_starts(strings: list[bytes], group: np.ndarray, lead: np.ndarray, n: np.ndarray, copies: np.ndarray,
                    length: int) -> list[np.ndarray]:
    """For each string, which of its first ``n`` places start ``length`` bytes that occur elsewhere in its group.

    ``lead`` is the distance of the anchor from a string's first byte; strings
    of a group (rows in ascending ``group`` order) are aligned on it. A string
    with several ``copies`` stands for equal ones, which repeat each other.
    """
    m, left = len(strings), int(lead.max())
    columns = left + int(max(len(s) - k for s, k in zip(strings, lead)))
    with tempfile.TemporaryFile() as file:
        grid = np.full((columns, m), 256, np.int16)
        for i, s in enumerate(strings):
            grid[left - lead[i]:left - lead[i] + len(s), i] = np.frombuffer(s, np.uint8)
        grid.tofile(file)
        del grid
        order, common = np.arange(m), np.zeros(m + 1, np.int64)
        blocks = np.cumsum(np.concatenate([[0], group[1:] != group[:-1]])).astype(np.int32)
        found = np.zeros((left + 1 + int((n - lead).max().clip(0)), m), bool)
        for j in range(columns - 1, -1, -1):
            file.seek(2 * m * j)
            symbols = np.fromfile(file, np.int16, m)[order]
            key = blocks[order] * 257 + symbols
            if (key[1:] >= key[:-1]).all():
                same = key[1:] == key[:-1]
                common[1:-1] = np.where(same, common[1:-1] + 1, 0)
            else:
                moved = np.argsort(key, kind="stable")
                key, order = key[moved], order[moved]
                same = np.flatnonzero(key[1:] == key[:-1])
                span = np.stack([moved[same] + 1, moved[same + 1] + 1], 1).ravel()
                least = np.minimum.reduceat(common, span)[::2] if len(span) else common[:0]
                common = np.zeros(m + 1, np.int64)
                common[same + 1] = least + 1
            if j < len(found):
                repeated = (common[:-1] >= length) | (common[1:] >= length)
                found[j, order] = repeated
    out = []
    for i in range(m):
        own = found[left - lead[i]:left - lead[i] + n[i], i]
        out.append(own | (copies[i] > 1))
    return out


def _sorted_blocks(length: int):
    """Feeds whole anchor groups, several at a time, to the column-wise construction."""
    def solve(table):
        order = table.column("anchor").to_numpy()
        cols = {c: table.column(c).to_numpy() for c in ("lead", "n", "copies")}
        marks = repeated_starts(table.column("bytes").to_pylist(), order, length=length, **cols)
        own, start, size = [], [], []
        for i, mark in enumerate(marks):
            edge = np.flatnonzero(np.diff(np.concatenate([[0], mark.view(np.int8), [0]])))
            own += [i] * (len(edge) // 2)
            start += edge[::2].tolist()
            size += (edge[1::2] - edge[::2]).tolist()
        keys = table.select(["anchor", "d1", "d2"]).take(pa.array(own, pa.int64()))
        yield from keys.append_column("first", pa.array(start, pa.int32())).append_column(
            "many", pa.array(size, pa.int32())).to_batches()

    def run(batches):
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count >= BLOCK_STRINGS:
                table = pa.Table.from_batches(held).combine_chunks()
                anchors = table.column("anchor").to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))
                if cut:
                    yield from solve(table.slice(0, cut).combine_chunks())
                held, count = table.slice(cut).to_batches(), len(table) - cut
        if count:
            yield from solve(pa.Table.from_batches(held).combine_chunks())
    return run


def _cut(length: int):
    """The bytes left of each text when all repeated windows are taken out."""
    def run(batches):
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                kept, removed, spans = [], [], []
                for i, marks in enumerate(rows.column("marks").to_pylist()):
                    text = data[offsets[i]:offsets[i + 1]]
                    if not marks:
                        kept.append(text.tobytes())
                        removed.append(0)
                        spans.append([])
                        continue
                    gone = np.zeros(len(text) + 2, np.int8)
                    for x in marks:
                        gone[x["start"] + 1:x["start"] + x["many"] + length] = 1
                    edge = np.flatnonzero(np.diff(gone))
                    gone = gone[1:-1].view(bool)
                    kept.append(text[~gone].tobytes())
                    removed.append(int(gone.sum()))
                    spans.append([{"start": a, "stop": b} for a, b in edge.reshape(-1, 2).tolist()])
                kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, kind),
                     pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "removed", "kept"])
    return run


def remove_repeated_passages(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, removed, kept) for every row of ``docs``.

    ``kept`` is the text's UTF-8 bytes without every byte covered by a
    ``length``-byte string that also starts anywhere else; ``removed`` lists
    the runs taken out. Matches never cross documents. A null text counts as
    empty. Every row is a document of its own, so rows that repeat a long text
    lose all of it.
    """
    job = "repeated_passages"
    key = ["id", "version"]
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    source = source.withColumn("id", F.coalesce("id", F.lit(-2**63)))
    runs = staged(source.mapInArrow(_runs(length), _RUN), job)

    def classes(of: DataFrame) -> DataFrame:
        return of.groupBy("anchor", "d1", "d2").agg(F.count("*").alias("copies"), F.min(F.struct(*key, "start", "n", "lead")).alias("one"))

    def texts_with(chosen: DataFrame) -> DataFrame:
        per_text = chosen.groupBy(*key).agg(F.collect_list("run").alias("runs"))
        return source.dropDuplicates(key).join(per_text, key)

    all_classes = staged(classes(runs), job)
    sizes = all_classes.groupBy("anchor").agg(F.sum("copies").alias("uses"), F.count("*").alias("strings")).where("uses > 1")
    busy = sizes.where(F.col("strings") > SHARED_STRINGS).select("anchor")
    chosen = all_classes.join(sizes.where(F.col("strings") <= SHARED_STRINGS).select("anchor"), "anchor")
    if not busy.isEmpty():
        crowded = runs.join(busy, "anchor", "left_semi").groupBy(*key, "start", "n").agg(F.count("*").cast("int").alias("rows"))
        single = staged(texts_with(crowded.select(*key, F.struct("start", "n", "rows").alias("run")))
                        .mapInArrow(_windows(length), _RUN), job)
        alone = staged(classes(single).where("copies > 1"), job)
        runs = runs.join(busy, "anchor", "left_anti").unionByName(single)
        chosen = chosen.unionByName(alone)

    listed = chosen.select("one.id", "one.version", F.struct("anchor", "d1", "d2", "copies", "one.start", "one.n", "one.lead").alias("run"))
    strings = texts_with(listed).mapInArrow(
        _strings(length), "anchor long, d1 long, d2 long, copies long, n int, lead int, bytes binary")
    found = strings.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _sorted_blocks(length), "anchor long, d1 long, d2 long, first int, many int")
    found = staged(found, job)
    marks = runs.join(found, ["anchor", "d1", "d2"]).groupBy(*key).agg(
        F.collect_list(F.struct((F.col("start") + F.col("first")).alias("start"), "many")).alias("marks"))
    out = source.join(marks, key, "left").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, removed array<struct<start: long, stop: long>>, kept binary")
    return out.withColumn("doc_id", F.when(F.col("doc_id") != -2**63, F.col("doc_id")))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from each document, and the text that stays (``text``, a character cut in half as U+FFFD)."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
