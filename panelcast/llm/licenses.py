"""License scans: exact phrases, and text blocks that contain most of a license template's words.

A block is a line and the words that follow it, so a notice may be wrapped
anywhere; a long line is several blocks, so words far apart don't meet. Blocks and templates are sets of words in one global order, rarest
word first. A block that holds enough of a template's words must hold one of
its first few; only these prefixes are joined, with bounds on length and
position, before the overlap is counted. DataFrame operations only.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, staged

#: License names as they are written, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Usual license statements, by label.
TEMPLATES = {
    "agpl": "licensed under the gnu affero general public license",
    "all-rights-reserved": "copyright all rights reserved no part may be reproduced without written permission",
    "apache-2.0": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "gpl-3.0": "this work is licensed under the gnu general public license version 3",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl": "subject to the terms of the mozilla public license",
}
_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _strings(words) -> Column:
    return F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")


def _places(words: Column, phrases: Mapping[str, str]) -> Column:
    """(start, label) of each place where the words of a phrase stand in a row."""
    def places(phrase: list[str], label: str) -> Column:
        def stands(i: Column) -> Column:
            same = [F.coalesce(F.get(words, i + k) == word, F.lit(False)) for k, word in enumerate(phrase)]
            return reduce(and_, same)

        hits = F.filter(F.sequence(F.lit(0), F.size(words) - 1), stands)
        return F.transform(hits, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))

    return F.concat(*(places(phrase.split(), label) for phrase, label in phrases.items()))


def _blocks(lines: Column, vocabulary: list[str], reach: int) -> Column:
    """(line, own, after) of each line with words: the template words on it, and in the ``reach`` words after it.

    A line of more than half of ``reach`` words counts as several.
    """
    known = lambda words: F.array_intersect(_strings(vocabulary), words)
    stretch = max(1, reach // 2)
    pieces = lambda words, i: F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(stretch)), lambda k: F.struct(
        i.cast("long").alias("line"), F.slice(words, k + 1, F.lit(stretch)).alias("words")))
    full = F.filter(F.flatten(F.transform(lines, pieces)), lambda x: F.size(x["words"]) > 0)

    def blocks(full: Column, starts: Column) -> Column:
        # Each later line has a word at least, so ``reach`` lines hold all words within reach.
        after = lambda i: F.slice(F.flatten(F.slice(starts, i + 2, reach)), 1, reach)
        return F.transform(full, lambda x, i: F.struct(x["line"].alias("line"), known(x["words"]).alias("own"), known(after(i)).alias("after")))

    # One-element arrays bind the lines once for all blocks.
    return F.flatten(F.transform(F.array(full), lambda full: F.flatten(F.transform(
        F.array(F.transform(full, lambda x: F.slice(x["words"], 1, reach))), lambda starts: blocks(full, starts)))))


def license_scan(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
                 containment: float = 0.9, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, places, blocks) for every row of ``docs``.

    ``places`` holds each exact phrase's start and label. ``blocks`` holds the
    line number, label and containment of every line that, with the words after
    it up to twice the longest template, has at least ``containment`` of a
    template's distinct words. A line that has too few of them itself counts
    only if it adds to those after it: a wrapped notice is listed where it
    starts. Null texts have no words.
    """
    sets = {label: sorted(set(text.split())) for label, text in templates.items()}
    vocabulary = sorted({w for words in sets.values() for w in words})
    needs = {label: math.ceil(containment * len(own) - 1e-9) for label, own in sets.items()}
    reach = 2 * max((len(text.split()) for text in templates.values()), default=0)
    low = F.translate(F.coalesce(F.col(text_col), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    lines = F.transform(F.split(low, "\n"), lambda line: F.array_remove(F.split(line, _BREAK), ""))
    likely = "|".join(_BREAK.join(p.split()) for p in phrases)
    # One-element arrays bind the word list once for all places.
    places = F.flatten(F.transform(F.array(F.flatten("lines")), lambda words: _places(words, phrases)))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).rlike(f"(?i){likely}").alias("likely"), lines.alias("lines"))
    none = F.array().cast("array<struct<start: bigint, label: string>>")
    # A document without enough of any template's words has no block with enough of them.
    held = F.array_intersect(_strings(vocabulary), F.flatten("lines"))
    enough = F.exists(F.array(held), lambda held: reduce(or_, (
        F.size(F.array_intersect(_strings(own), held)) >= needs[label] for label, own in sets.items()), F.lit(False)))
    no_blocks = F.array().cast("array<struct<line: bigint, own: array<string>, after: array<string>>>")
    rows = staged(rows.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.aggregate("lines", F.lit(0).cast("long"), lambda n, line: n + F.size(line)).alias("n_words"),
        F.when(F.col("likely"), places).otherwise(none).alias("places"),
        F.when(enough, _blocks(F.col("lines"), vocabulary, reach)).otherwise(no_blocks).alias("lines")), "licenses")

    lines = rows.select("row", F.inline("lines")).withColumn("words", F.array_union("own", "after"))
    counted = lines.select(F.explode("words").alias("word")).groupBy("word").count().collect()  # template words only
    seen = {r.word: r["count"] for r in counted}
    order = sorted(vocabulary, key=lambda w: (seen.get(w, 0), w))
    prefixes = []
    for label, own in sets.items():
        need = needs[label]
        ranked = sorted(own, key=order.index)
        prefixes += [(w, label, i, need, ranked) for i, w in enumerate(ranked[:len(ranked) - need + 1])]
    small = docs.sparkSession.createDataFrame(prefixes, "word string, label string, i int, need int, template array<string>")
    least = min((p[3] for p in prefixes), default=1)
    blocks = lines.where(F.size("words") >= least).select(
        "row", "line", "own", "after", F.array_intersect(_strings(order), "words").alias("words"))
    # The prefixes are as many as the templates given have words, whatever the documents.
    pairs = blocks.select("row", "line", "own", "after", "words", F.posexplode("words").alias("j", "word")).join(F.broadcast(small), "word")
    room = 1 + F.least(F.size("template") - F.col("i") - 1, F.size("words") - F.col("j") - 1)
    shared, own, after = (F.size(F.array_intersect(words, "template")) for words in ("words", "own", "after"))
    first = F.get(F.array_intersect("template", "words"), F.lit(0)) == F.col("word")
    found = pairs.where((F.size("words") >= F.col("need")) & (room >= F.col("need")) & first).where(
        (shared >= F.col("need")) & ((own >= F.col("need")) | (after < shared))).select(
        "row", "line", "label", (shared / F.size("template")).alias("containment"))
    found = found.groupBy("row", "line", "label").agg(F.max("containment").alias("containment"))
    per_row = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("line", "label", "containment"))).alias("blocks"))
    empty = F.array().cast("array<struct<line: bigint, label: string, containment: double>>")
    return rows.join(per_row, "row", "left").select("doc_id", "n_words", "places", F.coalesce("blocks", empty).alias("blocks"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's license phrases and the labels of its license blocks."""
    starts = F.transform("places", lambda p: p["start"])
    base = F.transform("places", lambda p: p["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    best = F.array_max(F.transform("blocks", lambda b: b["containment"]))
    return license_scan(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(base).alias("base_labels"),
        joined(F.concat(base, F.transform("blocks", lambda b: b["label"]))).alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"))
