"""Alignment of two tokenizers: groups of tokens that cover the same bytes, and how often tokens end together.

A stretch of a text yields a fragment: tokens before its first common end,
closed groups, and tokens after its last common end. Fragments of neighbouring
stretches compose, in any grouping, to the fragment of both. So a very long
text is cut, its parts are encoded in different tasks, and their fragments
are composed in a tree.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, staged
from panelcast.llm.packing import ChunkEncoder

#: Characters of a text that one task encodes at once.
PART_CHARACTERS = 1 << 16
#: Fragments composed by one task in each round.
FAN = 16
#: Words whose tokens a task remembers.
REMEMBERED = 300_000
#: Before a space that a word follows, unless another space precedes it, neither vocabulary has a token that goes on.
_CUT = re.compile(r"(?<! )(?= \S)")

_PARTS = ("row long, doc_id long, at int, parts int, valid boolean, n_a long, n_b long, n_groups long, "
          "head_a binary, head_b binary, closed binary, tail_a binary, tail_b binary")


def _listed(left: bytes, right: bytes, mark: bytes = b",") -> bytes:
    return left + mark + right if left and right else left or right


class Fragment(NamedTuple):
    """Decimal ids of both tokenizers before the first common end, between the common ends and after the last one."""

    head_a: bytes = b""
    head_b: bytes = b""
    closed: bytes = b""
    tail_a: bytes = b""
    tail_b: bytes = b""
    ends: int = 0

    def __add__(self, other: "Fragment") -> "Fragment":
        if not self.ends:
            return other._replace(head_a=_listed(self.head_a, other.head_a), head_b=_listed(self.head_b, other.head_b))
        if not other.ends:
            return self._replace(tail_a=_listed(self.tail_a, other.head_a), tail_b=_listed(self.tail_b, other.head_b))
        between = _listed(self.tail_a, other.head_a) + b"|" + _listed(self.tail_b, other.head_b)
        return Fragment(self.head_a, self.head_b, _listed(_listed(self.closed, between, b";"), other.closed, b";"),
                        other.tail_a, other.tail_b, self.ends + other.ends)

    def groups(self) -> bytes:
        """All groups of a whole text, whose last tokens end together."""
        return _listed(self.head_a + b"|" + self.head_b, self.closed, b";") if self.ends else b""


class WordTokens:
    """Token ids of words with the space before them, in both vocabularies; a word met again is looked up."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        self.first, self.second = ChunkEncoder(byte_file).encoding, SentencePieceProcessor(model_file=piece_file)
        pieces = [self.second.id_to_piece(t) for t in range(self.second.get_piece_size())]
        self.pieces = [bytes([int(p[3:5], 16)]) if self.second.is_byte(t) else p.replace("▁", " ").encode() for t, p in enumerate(pieces)]
        self.sizes = (np.array([len(self.first.decode_single_token_bytes(t)) for t in range(self.first.n_vocab)]), np.array(list(map(len, self.pieces))))
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.valid, self.ids, self.ends = array("b"), (array("i"), array("i")), (array("q", [0]), array("q", [0]))

    def learn(self, words: set[str]) -> None:
        """Encodes the words not yet known. A word is valid if the second vocabulary gives back its bytes."""
        if len(self.place) > REMEMBERED:
            self._forget()
        new = [w for w in words if w not in self.place]
        if not new:
            return
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        # The first vocabulary starts a token at each word, so all words are one text.
        raw = [w.encode() for w in new]
        first = np.array(self.first.encode_ordinary("".join(new)), np.int32)
        many_first = np.diff(np.searchsorted(np.cumsum(self.sizes[0][first]), np.cumsum([0, *map(len, raw)]), "right"))
        second = self.second.encode([w[1:] for w in new], num_threads=1)
        given = b"".join(map(self.pieces.__getitem__, chain.from_iterable(second)))
        self.valid.extend([1] * len(new) if given == b"".join(raw) else
                          [b"".join(map(self.pieces.__getitem__, own)) == word for own, word in zip(second, raw)])
        for side, own, many in ((0, first, many_first), (1, np.fromiter(chain.from_iterable(second), np.int32), list(map(len, second)))):
            self.ends[side].frombytes((len(self.ids[side]) + np.cumsum(many, dtype=np.int64)).tobytes())
            self.ids[side].frombytes(own.tobytes())

    def tokens(self, words: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at these places in a row, and how many each has."""
        ids, ends = np.frombuffer(self.ids[side], np.int32), np.frombuffer(self.ends[side], np.int64)
        count = ends[words + 1] - ends[words]
        before = np.cumsum(count) - count
        return ids[np.repeat(ends[words] - before, count) + np.arange(count.sum())].astype(np.int64), count


#: Each number below 100,000 in decimal with room for a mark, and which of the bytes are used.
_DIGITS = np.array([b"%5d " % n for n in range(100_000)]).view(np.uint8).reshape(-1, 6)
_USED = _DIGITS != 32
_USED[:, 5] = True


def _written(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All groups as text, each closed by a semicolon, and where in it each group ends.

    ``last_a`` and ``last_b`` are the places of the tokens that end together.
    """
    tokens = np.empty(len(a) + len(b), np.int64)
    group_a, group_b = (np.searchsorted(last, np.arange(len(x))) for last, x in ((last_a, a), (last_b, b)))
    at_a = np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]
    at_b = np.arange(len(b)) + last_a[group_b] + 1
    tokens[at_a], tokens[at_b] = a, b
    text, used = _DIGITS[tokens], _USED[tokens]
    text[:, 5] = ord(",")
    text[at_a[last_a], 5] = ord("|")
    text[at_b[last_b], 5] = ord(";")
    return text[used], np.cumsum(used.sum(1))[at_b[last_b]]


def _cut_parts(batches):
    """Long texts in parts that start before a word, each with its place and the number of parts."""
    for batch in batches:
        for row in batch.to_pylist():
            text, ends = row["text"], []
            while ends[-1:] != [len(text)]:
                cut = _CUT.search(text, (ends[-1] if ends else 0) + PART_CHARACTERS)
                ends.append(cut.start() if cut else len(text))
            for i, (a, z) in enumerate(zip([0, *ends], ends)):
                yield pa.RecordBatch.from_pylist([row | {"text": text[a:z], "at": i, "parts": len(ends)}], pa.schema([
                    ("row", pa.int64()), ("doc_id", pa.int64()), ("text", pa.string()), ("at", pa.int32()), ("parts", pa.int32())]))


def _aligned(byte_file: str, piece_file: str):
    """The fragment of each part, and how often it links each pair of tokens."""
    def run(batches):
        known = WordTokens(byte_file, piece_file)
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.slice(first, 200)
                texts = [[w for w in _CUT.split(text or "") if w] for text in part.column("text").to_pylist()]
                known.learn(set(chain.from_iterable(texts)))
                words = np.fromiter(map(known.place.__getitem__, chain.from_iterable(texts)), np.int64)
                row = np.repeat(np.arange(len(texts)), list(map(len, texts)))
                bad = np.bincount(row, np.frombuffer(known.valid, np.int8)[words] == 0, len(texts)) > 0
                words, row = words[~bad[row]], row[~bad[row]]

                (a, many_a), (b, many_b) = (known.tokens(words, side) for side in (0, 1))
                # Every word ends at the same byte in both, so one running sum serves all texts.
                end_a, end_b = (np.cumsum(size[x]) for size, x in zip(known.sizes, (a, b)))
                last_a, last_b = np.flatnonzero(np.isin(end_a, end_b)), np.flatnonzero(np.isin(end_b, end_a))
                row_of_link = np.repeat(row, many_a)[last_a]
                text, group_ends = _written(a, b, last_a, last_b)
                links = np.bincount(row_of_link, minlength=len(texts))
                stops = np.concatenate([[0], group_ends])[np.cumsum(links)]
                data = text.tobytes()
                heads = [data[x:max(x, y - 1)].partition(b";") for x, y in zip([0, *stops], stops)]
                pairs, times = np.unique((row_of_link << 40) | (a[last_a] << 20) | b[last_b], return_counts=True)
                edges = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) << 40).astype(np.int32))
                count = lambda many: pa.array(np.bincount(row, many, len(texts)).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("row", "doc_id", "at", "parts")), pa.array(~bad), count(many_a), count(many_b), pa.array(links),
                     *(pa.array([(h[0].partition(b"|")[::2] + (h[2],))[i] for h in heads], pa.binary()) for i in range(3)),
                     *[pa.array([b""] * len(texts), pa.binary())] * 2,
                     pa.ListArray.from_arrays(edges, pa.array(pairs & (2**40 - 1))), pa.ListArray.from_arrays(edges, pa.array(times.astype(np.int32)))],
                    [*(x.split()[0] for x in _PARTS.split(", ")), "pairs", "times"])
    return run


def _composed(table: pa.Table) -> pa.Table:
    """Neighbouring fragments of one text as one."""
    rows = sorted(table.to_pylist(), key=lambda r: r["at"])
    names = Fragment._fields[:5]
    whole = reduce(Fragment.__add__, (Fragment(*(r[n] for n in names), r["n_groups"]) for r in rows))
    total = {n: sum(r[n] for r in rows) for n in ("n_a", "n_b")}
    row = rows[0] | total | whole._asdict() | {"at": rows[0]["at"] // FAN, "valid": all(r["valid"] for r in rows), "n_groups": whole.ends}
    return pa.Table.from_pylist([row], table.schema)


def align_tokens(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Aligned tokens of every row of ``docs``, and the token pairs they link.

    The first table holds (row, doc_id, n_a, n_b, n_groups, groups): ids of a
    byte-level BPE vocabulary (A) and a piece vocabulary (B) for a space and
    the text, written as ``a1,a2|b1;a3|b2,b3``, cut wherever tokens of both
    end. The second holds (row, a, b, times): pairs whose ranges end together.
    Texts that are null, empty or not given back byte for byte by both
    tokenizers have no tokens. Names of special tokens are plain text. Rows
    that repeat an id are aligned one by one.

    Vocabulary files default to those in TOKENIZER_DIR. A text without any
    single space is encoded by one task whatever its length.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    encode = _aligned(byte_file or os.path.join(folder, "byte_bpe_50k.json"), piece_file or os.path.join(folder, "piece_bpe_32k.model"))
    text = F.when(F.length(text_col) > 0, F.concat(F.lit(" "), F.col(text_col)))
    is_long = F.coalesce(F.length("text") > PART_CHARACTERS, F.lit(False))
    source = docs.select((2 * F.monotonically_increasing_id()).alias("row"), F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    schema = f"{_PARTS}, pairs array<long>, times array<int>"
    short = staged(source.where(~is_long).select("*", F.lit(0).alias("at"), F.lit(1).alias("parts")).mapInArrow(encode, schema), "alignment")
    cut = source.where(is_long).withColumn("row", F.col("row") + 1).mapInArrow(
        _cut_parts, "row long, doc_id long, text string, at int, parts int")
    long = staged(cut.repartition("row", "at").mapInArrow(encode, schema), "alignment")

    whole = long.drop("pairs", "times")
    most = long.agg(F.max("parts")).first()[0] or 1
    while most > 1:
        whole = staged(whole.groupBy("row", F.floor(F.col("at") / FAN).alias("next")).applyInArrow(_composed, _PARTS), "alignment")
        most = -(-most // FAN)
    linked = short.unionByName(long.join(whole.where("valid").select("row"), "row", "left_semi"))
    links = linked.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select(
        "row", F.shiftright("x.pairs", 20).cast("int").alias("a"), F.col("x.pairs").bitwiseAND(2**20 - 1).cast("int").alias("b"), "x.times")

    heads = F.concat("head_a", F.lit(b"|"), "head_b")
    groups = F.when(F.col("closed") == b"", heads).otherwise(F.concat(heads, F.lit(b";"), "closed"))
    given = F.col("valid") & (F.col("n_groups") > 0)
    number = lambda name: F.when(given, F.col(name)).otherwise(F.lit(0)).alias(name)
    aligned = short.drop("pairs", "times").unionByName(whole).select(
        "row", "doc_id", *map(number, ("n_a", "n_b", "n_groups")), F.when(given, groups).otherwise(F.lit(b"")).alias("groups"))
    return aligned, links


def link_scores(links: DataFrame) -> DataFrame:
    """(row, n_links, n_best, count_sum): a row's links, those of the most frequent pair of their b, and their pairs' counts summed."""
    counts = links.groupBy("a", "b").agg(F.sum("times").alias("count"))
    # At most one row per token of the first vocabulary.
    best = F.col("count") == F.max("count").over(Window.partitionBy("b"))
    counts = staged(counts.withColumn("best", best), "alignment")
    return links.join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how usual its links are."""
    aligned, links = align_tokens(read_table(spark, tables_dir, "documents"))
    rows = aligned.select("row", "doc_id", "n_a", "n_b", "n_groups",
                          F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise(F.lit("")).alias("groups_sha256"))
    score = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return rows.join(link_scores(links), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *map(score, ("n_links", "n_best", "count_sum")), "groups_sha256")
