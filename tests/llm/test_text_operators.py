"""Text operators on small tables with nulls, empty texts, repeated rows and clashing column names."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import (common, language, licenses, mixing, near_duplicates, ngrams, packing, quality, repeated_passages)

SCHEMA = "doc_id long, text string, lang string, source string, id long, version string, row int"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: words drawn at random, copies with small changes, odd rows."""
    draw = np.random.default_rng(4)
    words = ["".join(draw.choice(list("abcdefgh"), 5)) for _ in range(900)]
    out = [" ".join(draw.choice(words, 160)) for _ in range(12)]
    out += [out[0], out[1] + " end", out[2].replace(" ", "  ", 1), out[3].upper(), out[4][:500] + " new words " + out[5][:450]]
    out += [None, "", "  \n", "é", "one", "no no no " * 300, out[6] * 3, "a" * 3000, "7 8"]
    return [(i + 1, t) for i, t in enumerate(out)] + [(1, out[0]), (2, out[7]), (None, out[8])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None if k % 5 == 0 else f"s{k % 3}", k, "x", 0) for k, (i, t) in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_all_pairs(docs, texts, empty):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()

    group = {i: i for i, _ in texts if i is not None}
    own = [(i, shingles(t)) for i, t in texts if i is not None]
    for _ in own:
        for a, x in own:
            for b, y in own:
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(got) == len(texts)
    assert {(r.doc_id, r.component_id) for r in got if r.doc_id is not None} == set(group.items())
    assert all(r.kept == (r.doc_id in (None, r.component_id)) for r in got)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_an_id_with_several_texts_joins_their_groups(spark):
    draw = np.random.default_rng(8)
    one, two = (" ".join("".join(draw.choice(list("abcdefgh"), 5)) for _ in range(50)) for _ in range(2))
    rows = spark.createDataFrame([(2, one), (3, two), (5, one), (5, two)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicate_groups(rows).collect()} == {2}


def test_links_between_near_copies_of_one_text(spark):
    """Copies with a fifth of their words replaced, around the bound of similarity."""
    draw = np.random.default_rng(9)
    base = draw.integers(1, 2**62, 200)
    sets = [np.where(draw.random(200) < rate, draw.integers(1, 2**62, 200), base) for rate in np.linspace(0, 0.25, 60)]
    rows = [(i, 0, i, 200, [int(x) for x in s]) for i, s in enumerate(sets)]
    table = spark.createDataFrame(rows, "id long, version long, component long, n int, shingles array<long>")
    want = {(i, j) for i, x in enumerate(sets) for j, y in enumerate(sets) if i < j and 100 * len({*x} & {*y}) >= 80 * len({*x} | {*y})}
    assert {tuple(r) for r in near_duplicates.links_between(table, 80).collect()} == want
    compared = near_duplicates.candidate_pairs(table, 80).count()
    assert len(want) <= compared < 60 * 59 / 2


@pytest.mark.parametrize("shared, stretch", [(1, 1 << 21), (32768, 1 << 21), (32768, 700)])
def test_repeated_passages_equal_brute_force(docs, texts, empty, monkeypatch, shared, stretch):
    monkeypatch.setattr(repeated_passages, "SHARED_STRINGS", shared)
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", stretch)
    monkeypatch.setattr(common, "SLICE_BYTES", stretch)
    raw = [(i, (t or "").encode()) for i, t in texts]
    seen: dict[bytes, int] = {}
    for _, t in raw:
        for k in range(len(t) - 399):
            seen[t[k:k + 400]] = seen.get(t[k:k + 400], 0) + 1
    want = []
    for i, t in raw:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 399):
            if seen[t[k:k + 400]] > 1:
                gone[k:k + 400] = True
        want.append((i, len(t), int(gone.sum()), bytes(np.frombuffer(t, np.uint8)[~gone])))
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed, bytes(r.kept)) for r in got) == sorted((i or 0, *x) for i, *x in want)
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_packing_is_an_exact_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer
    import os
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted(zlib.crc32(np.array([*encode.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for _, t in texts)
    pieces = packing.pack_documents(docs.select("text", docs.id.alias("doc_id"))).collect()
    whole = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(whole.setdefault(p.doc_id, b"")) == 4 * p.start and len(p.ids) == 4 * p.length
        whole[p.doc_id] += bytes(p.ids)
    assert sorted(map(zlib.crc32, whole.values())) == want
    ends: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert ends.get(p.sequence_id, 0) == p.offset
        ends[p.sequence_id] = p.offset + p.length
    assert all(n & (n - 1) == 0 for n in ends.values())
    assert packing.pack_documents(empty).count() == 0


def test_chunked_ids_equal_the_tokenizers(texts):
    from tokenizers import Tokenizer
    import os
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, chunked = Tokenizer.from_file(path), packing.ChunkEncoder(path)
    for t in ["a  b", " x \n y", "it's  <|endoftext|> ok", "   z", "end ", "日本 語", "a\n\nb c\t d", *(t for _, t in texts if t)]:
        assert np.frombuffer(chunked(t), "<u4").tolist() == plain.encode(t, add_special_tokens=False).ids


def test_mix_meets_targets(docs, texts, empty):
    rows = mixing.mixing_plan(docs.select(docs.id.alias("row"), "source", mixing.word_count(docs.text).alias("size"))).collect()
    assert len(rows) == len(texts)
    taken, target, size = {}, {}, {}
    for r in rows:
        taken[r.source], target[r.source] = taken.get(r.source, 0) + r.taken, r.target
        size[r.source] = size.get(r.source, 0) + r.size
        assert r.taken <= 3 * r.size and all(0 <= c.position <= 1 for c in r.copies)
    assert all(abs(taken[s] - target[s]) <= 0.5 and target[s] <= 3 * size[s] + 1e-6 for s in taken)
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(mixing.word_count(mixed.text).alias("n")).groupBy().sum("n").first()[0] == sum(taken.values())
    assert mixing.mixed_documents(empty).count() == 0


def test_mix_can_keep_documents_whole(spark, docs, texts):
    sized = docs.select(F.struct(*docs.columns).alias("row"), "source", mixing.word_count(docs.text).alias("size"))
    rows = mixing.mixing_plan(sized, whole_documents=True).collect()
    assert all(c.words == r.size for r in rows for c in r.copies)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 0.5
    mixed = mixing.mixed_documents(docs, whole_documents=True).collect()
    assert {r.text for r in mixed} <= {t for _, t in texts}
    assert sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in mixed) == sum(r.taken for r in rows)
    lone = spark.createDataFrame([(1, "a", 100), (2, "b", 1), (3, "c", 1)], "row long, source string, size long")
    few = mixing.mixing_plan(lone, weights=(1, 9, 9), whole_documents=True).collect()
    assert {r.source for r in few if r.taken} == {"a", "b", "c"}


def test_mix_with_sources_without_words(spark):
    rows = [(1, "one two three", "a"), (2, None, "b"), (3, "", "b"), (4, " \n", "b"), (5, "four", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mixing_plan(docs.select(docs.doc_id.alias("row"), "source", mixing.word_count(docs.text).alias("size"))).collect()
    assert len(plan) == 5 and all((r.target, r.taken, r.copies) == (0, 0, []) for r in plan if r.source == "b")
    assert {r.doc_id for r in mixing.mixed_documents(docs).collect()} == {1, 5}
    assert mixing.mixed_documents(docs.where("source = 'b'")).count() == 0


def test_license_phrases_and_blocks(spark, empty):
    rows = [(1, "Under the MIT  License.\nx\nLicensed under the Apache License, Version 2.0."), (2, None), (3, "mit freundlichen license"), (4, "apache-license")]
    got = {r.doc_id: r for r in licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(p.start, p.label) for p in sorted(got[1].places)] == [(2, "mit"), (8, "apache")]
    assert [(b.line, b.label) for b in got[1].blocks] == [(2, "apache-2.0")]
    assert got[2].n_words == 0 and got[3].places == [] and [(p.start, p.label) for p in got[4].places] == [(0, "apache")]
    assert licenses.license_scan(empty).count() == 0


def test_license_notices_may_be_wrapped(spark):
    notices = {
        "bsd": " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following",
        "isc": "# Permission to use, copy, modify, and/or distribute this software for any\n#\n# purpose with or without fee is hereby granted",
        "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy\r\nof this software and associated files",
        "mpl": "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0.",
    }
    rows = [(label, f"int main\n\n{text}\nend\n") for label, text in notices.items()]
    rows += [("twice", "licensed under cc by nc 4.0\n" * 2), ("words", "\n".join(notices["mpl"].split())),
             ("far", notices["mpl"].replace("\n", "\n" + "word " * 40)), ("long line", notices["mpl"].replace("\n", " word" * 40 + " "))]
    got = {r.doc_id: [(b.line, b.label) for b in r.blocks]
           for r in licenses.license_scan(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert {label: got[label] for label in notices} == {label: [(2, label)] for label in notices}
    assert got["twice"] == [(0, "cc-by-nc"), (1, "cc-by-nc")] and got["words"] == [(6, "mpl")]
    assert got["far"] == [] and got["long line"] == []
    # Everyday words of a template far apart on one line, and a notice deep in a long line.
    spread = " ".join(w + " word" * 60 for w in licenses.TEMPLATES["isc"].split())
    rows = [(1, spread), (2, "word " * 3000 + licenses.TEMPLATES["isc"] + " word" * 3000)]
    got = licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert got[0].blocks == [] and [(b.line, b.label) for b in got[1].blocks] == [(0, "isc")]


def test_languages_on_held_out_texts(spark, empty):
    draw = np.random.default_rng(1)
    parts = {"en": ["the", "ing", "and", "er", "tion"], "fr": ["eau", "que", "les", "oi", "ment"]}
    rows = [(i, " ".join("".join(draw.choice(parts[lang], 2)) for _ in range(30)), lang) for i in range(200) for lang in [("en", "fr")[i % 2]]]
    rows += [(900, None, "en"), (901, "12 !!", "en"), (902, "the and", None), (None, "the and", "en")]
    got = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    known = {i: lang for i, _, lang in rows}
    held = [r for r in got if r.held_out and r.doc_id < 900]
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got)
    assert len(held) > 30 and np.mean([r.lang_pred == known[r.doc_id] for r in held]) > 0.95
    assert all(r.lang_pred == "und" for r in got if r.doc_id in (900, 901)) and all(0 <= r.score <= 1 for r in got)
    assert language.identify_languages(empty).count() == 0


def test_a_text_counts_the_same_beside_any_other():
    texts = ["un", "", "the end", "u", "été", "zz"]
    for size in (2, 3, 4):
        alone = []
        for t in texts:
            data = np.frombuffer(t.encode(), np.uint8)
            alone += ngrams.grams(data, np.array([0, len(data)]), size, lower=True).tolist()
        offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
        assert ngrams.grams(np.frombuffer("".join(texts).encode(), np.uint8), offsets, size, lower=True).tolist() == alone


def test_quality_prefers_texts_like_the_target(spark, docs, empty):
    draw = np.random.default_rng(2)
    clean = [(i, " ".join(draw.choice(["hill", "river", "stone", "green"], 40))) for i in range(80)]
    loud = [(100 + i, "!! ".join(draw.choice(["HILL", "RIVER", "STONE"], 40))) for i in range(20)]
    rows = spark.createDataFrame([*clean, *loud], "doc_id long, text string")
    got = quality.resample(rows, rows.where("doc_id < 40"), share=0.8).collect()
    assert {r.doc_id for r in got if r.selected} == set(range(80))
    assert quality.resample(docs, docs, 1.0).where("selected").count() == docs.count()
    assert quality.resample(empty, empty, 0.5).count() == 0


def test_quality_keeps_what_the_labels_want_whatever_their_mixture(spark):
    # Made-up texts and labels: a tenth of the documents is wanted, but half of the labelled ones.
    draw = np.random.default_rng(3)
    words = {"clean": ["hill", "river", "stone", "green"], "bad": ["XQ!", "ZZ#", "QX?"], "toxic": ["vile", "scum", "fool", "hate"]}
    kinds = ["clean"] * 40 + ["bad"] * 180 + ["toxic"] * 180
    docs = spark.createDataFrame([(i, " ".join(draw.choice(words[k], 40))) for i, k in enumerate(kinds)], "doc_id long, text string")
    labels = [(i, int(kinds[i] != "bad"), int(kinds[i] == "toxic")) for i in [*range(20), *range(40, 50), *range(220, 230)]]
    labels = spark.createDataFrame([*labels, (39, 1, None)], "doc_id long, quality int, toxic int")
    target, labelled = quality.good_texts(docs, labels)
    got = quality.resample(docs, target, labelled=labelled).collect()
    assert {r.doc_id for r in got if r.selected} == set(range(40))
    nothing_labelled = quality.resample(docs, target, labelled=labelled.limit(0))
    assert nothing_labelled.where("selected").count() == len(kinds)
