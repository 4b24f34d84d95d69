"""Spelling variants: words one letter apart, found with bitsets over the vocabulary."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import staged
from panelcast.llm.vectors import block_pairs, blocks

#: Words whose bitsets are worked on together.
BLOCK_WORDS = 16384
#: Distinct words a task counts before it hands them on.
COUNTED_WORDS = 500_000


class PositionIndex:
    """For each position and letter, the set of words with that letter there, one bit per word."""

    def __init__(self, words: list[str]):
        sizes = np.zeros(-(-len(words) // 64) * 64, np.int64)
        sizes[:len(words)] = list(map(len, words))
        letters = np.array([*words, *[""] * (len(sizes) - len(words))]).view(np.uint32).reshape(len(sizes), -1)
        pack = lambda row: np.packbits(row, bitorder="little").view(np.uint64)
        self.of_size = {n: pack(sizes == n) for n in np.unique(sizes).tolist() if n}
        self.none = np.zeros(len(sizes) // 64, np.uint64)
        self.at = [{chr(c): pack(column == c) for c in np.unique(column).tolist() if c} for column in letters.T]
        self.at += [{}] * 64
        self.seen, self.states = "", [(~self.none, self.none, self.none)]

    def near(self, word: str) -> np.ndarray:
        """Places of the words that differ from ``word`` by one replaced letter, or have one more.

        Letter by letter, three sets are kept: words equal so far, words with
        one letter replaced, and words with one letter added, which are
        compared one position later. Sets of a prefix shared with the word
        asked before are kept.
        """
        same = next((i for i, (a, b) in enumerate(zip(word, self.seen)) if a != b), min(len(word), len(self.seen)))
        del self.states[same + 1:]
        equal, replaced, added = self.states[-1]
        for i in range(same, min(len(word), len(self.at) - 1)):
            here = self.at[i].get(word[i], self.none)
            still = equal & here
            replaced = replaced & here | (equal ^ still)
            added = (added | equal) & self.at[i + 1].get(word[i], self.none)
            equal = still
            self.states.append((equal, replaced, added))
        self.seen = word[:len(self.states) - 1]
        found = replaced & self.of_size.get(len(word), self.none) | (added | equal) & self.of_size.get(len(word) + 1, self.none)
        full = np.flatnonzero(found)
        if not len(full):
            return full
        row, bit = np.nonzero(np.unpackbits(found[full].view(np.uint8), bitorder="little").reshape(-1, 64))
        return full[row] * 64 + bit


def _near_pairs(queries: pa.Table, words: pa.Table) -> pa.Table:
    own, near = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(queries) and len(words):
        index = PositionIndex(words.column("spelled").to_pylist())
        asked = queries.column("spelled").to_pylist()
        for i in sorted(range(len(asked)), key=asked.__getitem__):
            found = index.near(asked[i])
            if len(found):
                own.append(np.full(len(found), i))
                near.append(found)
    left = queries.select(["spelled", "n", "back"]).take(pa.array(np.concatenate(own)))
    right = words.select(["spelled", "n"]).take(pa.array(np.concatenate(near)))
    return pa.table([*left.columns, *right.columns], ["word", "n", "back", "near", "near_n"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of distinct words (``word``, ``n``) that are one letter apart.

    One edit leaves the first or the last half of the shorter word as it is.
    So words are filed forwards and backwards under their first half, taken as
    the shorter word and as the longer one of a pair, and each file is
    searched with its own bitsets, in blocks of bounded size.
    """
    files = max(1, math.ceil(4 * vocabulary.count() / BLOCK_WORDS))
    both = vocabulary.select(F.explode(F.array(F.lit(False), F.lit(True))).alias("back"), "word", "n")
    both = both.withColumn("spelled", F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word")))
    file = lambda size: F.pmod(F.xxhash64("back", size, F.substring("spelled", F.lit(1), F.floor(
        (size + F.col("back").cast("int")) / 2).cast("int"))), F.lit(files))
    size = F.length("word")
    filed = staged(both.select("spelled", "n", "back", file(size).alias("asks"), F.array_distinct(F.array(file(size), file(size - 1))).alias("held")), "spelling")
    entries = filed.select("spelled", "n", "back", "asks", F.explode("held").alias("file"))
    sizes = entries.groupBy("back", "file").agg(blocks(F.count("*"), BLOCK_WORDS).alias("parts"))
    dealt = entries.join(F.broadcast(sizes), ["back", "file"]).withColumn("part", F.expr("cast(pmod(xxhash64(spelled), parts) as int)"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    queries = dealt.where("file = asks").select("back", "file", "part", "spelled", "n", every.alias("other"))
    words = dealt.select("back", "file", F.col("part").alias("other"), "spelled", "n", every.alias("part"))
    pairs = block_pairs(queries, words, ["back", "file", "part", "other"]).applyInArrow(
        _near_pairs, "word string, n long, back boolean, near string, near_n long")
    forwards = lambda name: F.when(F.col("back"), F.reverse(name)).otherwise(F.col(name))
    ways = F.array(F.struct(forwards("word").alias("word"), forwards("near").alias("near"), F.col("near_n")),
                   F.struct(forwards("near").alias("word"), forwards("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(ways)).distinct()


def _counted(least_letters: int):
    """How often each long enough word occurs, summed over a task's texts as far as they fit."""
    runs = re.compile("[A-Za-zÀ-ÿ]{%d,}" % least_letters)

    def table(count: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(count, pa.string()), pa.array(count.values(), pa.int64())], ["word", "n"])

    def run(batches):
        count = Counter()
        for batch in batches:
            for text in batch.column("text"):
                # Bytes know no capitals but A to Z.
                count.update(runs.findall((text.as_py() or "").encode().lower().decode()))
                if len(count) > COUNTED_WORDS:
                    yield table(count)
                    count.clear()
        yield table(count)
    return run


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5, text_col: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every frequent word in the texts of ``docs``.

    Words are runs of Latin letters (A-Z count as a-z) of at least
    ``least_letters`` that occur ``least_count`` times or more. A word's form
    is its most frequent near word (ties: the smallest), if that is at least
    ``ratio`` times as frequent; its root is where the forms lead, or the word
    itself. Null texts have no words; repeated rows count each time.
    """
    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(_counted(least_letters), "word string, n long")
    vocabulary = staged(counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count), "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    taken = -F.col("best.less") >= ratio * F.col("n")
    forms = staged(vocabulary.join(near, "word", "left").select(
        "word", F.when(taken, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(taken, -F.col("best.less")).alias("form_n")), "spelling")

    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    most = forms.agg(F.max("n")).first()[0] or 1
    # Each form is ``ratio`` times as frequent as the word before it, which bounds the steps; each round doubles them.
    for _ in range(math.ceil(math.log2(max(1, math.log(most, ratio)))) if ratio > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
