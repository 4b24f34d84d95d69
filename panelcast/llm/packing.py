"""Token packing: mixes of document lengths that fill a window exactly, solved by non-negative least squares."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, staged

#: Word chunks whose ids a task remembers.
REMEMBERED = 400_000


class ChunkEncoder:
    """Token ids of whole texts as little-endian 32-bit bytes, for a byte-level BPE vocabulary file.

    Texts are cut at spaces that precede a word; the vocabulary's own split
    rule cuts there too, so the ids of a piece don't depend on its
    surroundings and repeated pieces are looked up. Other texts are encoded
    in one go.
    """

    def __init__(self, vocabulary_file: str):
        import re

        import tiktoken
        with open(vocabulary_file, encoding="utf-8") as file:
            model = json.load(file)
        # Byte-level vocabularies write each byte as a printable character.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
        self.encoding = tiktoken.Encoding("chunks", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
        self.special = [*special]
        self.open_space = re.compile(r" (?:\s|$)")
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.asarray(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if self.open_space.search(text) or any(s in text for s in self.special):
            return self._encode(text)
        first, *chunks = text.split(" ")
        known, out = self.known, [self._encode(first)]
        for chunk in chunks:
            ids = known.get(chunk)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = known[chunk] = self._encode(" " + chunk)
            out.append(ids)
        return b"".join(out)


def _tokens(window: int, vocabulary: str, end_id: int):
    """Token ids per document; ``k`` counts earlier documents of the task with the same rest, ``w`` its earlier full windows."""
    def run(batches):
        encode, tail = ChunkEncoder(vocabulary), np.uint32(end_id).tobytes()
        seen, full = np.zeros(window, np.int64), 0
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = batch.slice(first, 500)
                ids = [encode(t or "") + tail for t in rows.column("text").to_pylist()]
                k, w = [], []
                for x in ids:
                    whole, rest = divmod(len(x) // 4, window)
                    k.append(int(seen[rest]))
                    w.append(full)
                    seen[rest] += 1
                    full += whole
                yield pa.RecordBatch.from_arrays(
                    [rows.column("part"), rows.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(k, pa.int64()),
                     pa.array(w, pa.int64()), pa.array(ids, pa.binary())], ["part", "doc_id", "doc_tokens", "k", "w", "ids"])
    return run


def fill_plan(counts: np.ndarray, window: int, rounds: int = 400) -> list[tuple[tuple[int, ...], int]]:
    """How often to use each combination of two or three lengths that sum to ``window``.

    ``counts[n]`` pieces have n tokens. Non-negative least squares (projected,
    accelerated gradient steps) fits the repeat counts to the histogram; they
    are rounded down to what the histogram still holds, most used first.
    """
    have = np.flatnonzero(counts)
    have = have[have > 0]
    held = np.zeros(window + 1, bool)
    held[have] = True
    combos = [(a, window - a, 0) for a in have if a <= window - a and held[window - a]]
    for a in have:
        b = have[(have >= a) & (have <= (window - a) // 2)]
        b = b[held[window - a - b]]
        combos += [(a, x, window - a - x) for x in b]
    if not combos:
        return []
    use = np.array(combos)
    goal = counts.astype(float)
    goal[0] = 0
    x = last = np.zeros(len(use))
    filled = lambda v: np.bincount(use.ravel(), np.repeat(v, 3), window + 1)
    # The largest eigenvalue is at most combinations per length times lengths per combination.
    step, t = 1 / (3 * np.bincount(use[use > 0]).max()), 1.0
    for _ in range(rounds):
        after = (1 + (1 + 4 * t * t) ** 0.5) / 2
        y = x + (t - 1) / after * (x - last)
        miss = filled(y)[:len(goal)] - goal
        miss[0] = 0
        last, x, t = x, np.maximum(0, y - step * miss[use].sum(1)), after
    left, plan = counts.astype(np.int64).copy(), []
    for pick in (np.floor, np.ceil):
        for i in np.argsort(-x, kind="stable"):
            parts = [int(p) for p in use[i] if p]
            times = min([int(pick(x[i])), *(int(left[p]) // parts.count(p) for p in parts)])
            if times > 0:
                plan.append((tuple(parts), times))
                for p in parts:
                    left[p] -= times
    return plan


class Slots:
    """Where the k-th piece of each length goes, and where loose pieces are cut."""

    def __init__(self, counts: np.ndarray, full: int, window: int):
        self.window, at, taken = window, full, np.zeros(window, np.int64)
        table: list[list[tuple[int, int, int]]] = [[] for _ in range(window)]
        for parts, times in fill_plan(counts, window):
            offset = 0
            for p in parts:
                table[p].append((int(taken[p]), at, offset))
                taken[p] += times
                offset += p
            at += times
        self.table = [np.array(t or [(0, 0, 0)], np.int64).reshape(-1, 3) for t in table]
        self.taken = taken
        loose = (counts - taken) * np.arange(window)
        self.base = np.concatenate([[0], np.cumsum(loose)])
        total, self.first = int(self.base[-1]), at
        tail = total // window * window
        ends = [tail]
        for bit in reversed(range(window.bit_length())):
            if (total - tail) >> bit & 1:
                ends.append(ends[-1] + (1 << bit))
        self.tail, self.ends = tail, np.array(ends)

    def place(self, length: int, k: int) -> list[tuple[int, int, int]]:
        """(length, sequence, offset) of each part of the k-th piece of this length."""
        if k < self.taken[length]:
            rows = self.table[length]
            start, sequence, offset = rows[np.searchsorted(rows[:, 0], k, "right") - 1]
            return [(length, int(sequence + k - start), int(offset))]
        a = int(self.base[length] + (k - self.taken[length]) * length)
        stop, out = a + length, []
        while a < stop:
            if a < self.tail:
                sequence, offset = divmod(a, self.window)
                b = min(stop, a - offset + self.window)
            else:
                i = int(np.searchsorted(self.ends, a, "right"))
                sequence, offset, b = self.tail // self.window + i - 1, a - int(self.ends[i - 1]), min(stop, int(self.ends[i]))
            out.append((b - a, self.first + sequence, offset))
            a = b
        return out


def _pieces(slots: Slots):
    names = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")

    def run(batches):
        window = slots.window
        for batch in batches:
            for first in range(0, len(batch), 500):
                out = []
                for r in batch.slice(first, 500).to_pylist():
                    n, ids, at = r["doc_tokens"], r["ids"], 0
                    whole, rest = divmod(n, window)
                    parts = [(window, r["before_full"] + r["w"] + i, 0) for i in range(whole)]
                    if rest:
                        parts += slots.place(rest, r["before"] + r["k"])
                    for length, sequence, offset in parts:
                        out.append((r["doc_id"], at, length, n, sequence, offset, ids[4 * at:4 * (at + length)]))
                        at += length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if name == "ids" else pa.int64()) for name, c in zip(names, zip(*out))], names)
    return run


def pack_documents(docs: DataFrame, window: int = 1024, vocabulary: str | None = None, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: (doc_id, start, length, doc_tokens, sequence_id, offset, ids).

    A document is its token ids (``vocabulary``: a byte-level BPE file of the
    ``tokenizers`` library, by default the one in TOKENIZER_DIR) and ``end_id``;
    null texts count as empty. Every full ``window`` of a document is a
    sequence. What is left of all documents is combined two or three at a time
    into exactly full sequences, planned on the histogram of lengths; pieces
    outside the plan are laid end to end and cut at sequence ends, the last of
    them at powers of two. So no sequence needs padding to ``window`` or to a
    power of two. ``ids`` holds little-endian 32-bit ids. Rows that repeat an
    id are packed one by one.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    source = docs.select(F.spark_partition_id().alias("part"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    tokens = staged(source.mapInArrow(
        _tokens(window, vocabulary, end_id), "part int, doc_id long, doc_tokens long, k long, w long, ids binary"), "packing")
    rest = F.col("doc_tokens") % window
    tally = staged(tokens.groupBy("part", rest.cast("int").alias("rest")).agg(
        F.count("*").alias("n"), F.sum(F.floor(F.col("doc_tokens") / window)).alias("full")), "packing")
    counts = np.zeros(window, np.int64)
    full = 0
    for r in tally.groupBy("rest").agg(F.sum("n").alias("n"), F.sum("full").alias("full")).collect():  # at most ``window`` rows
        counts[r.rest], full = r.n, full + r.full
    earlier = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = tally.select("part", "rest", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    parts = tally.groupBy("part").agg(F.sum("full").alias("full"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("full").over(earlier), F.lit(0)).alias("before_full"))
    offsets = before.join(parts, "part")
    placed = tokens.withColumn("rest", rest.cast("int")).join(offsets, ["part", "rest"])
    return placed.drop("part", "rest").mapInArrow(
        _pieces(Slots(counts, full, window)),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    return pack_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
