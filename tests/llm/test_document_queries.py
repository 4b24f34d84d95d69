"""The registered text jobs on a small stored table: every digest and count against a plain version."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from panelcast.llm import language, licenses, mixing, packing, quality, repeated_passages, sharding


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with invented personal data, license lines, repeated passages and odd rows."""
    draw = np.random.default_rng(12)
    words = ["".join(draw.choice(list("abcdefgh"), 5)) for _ in range(500)]
    texts = [" ".join(draw.choice(words, 140)) for _ in range(30)]
    texts[3] += " ana@mail.example.com 10.0.0.1 +1 (212) 555-0147 4111 1111 1111 1111 x@y.z@w.v"
    texts[4] += "\nLicensed under the Apache License, Version 2.0.\nMIT license, mit-license"
    texts[5] = texts[6][:500] + texts[5]
    texts += [texts[7], None, "", "é", "10.0.0.999 +49 711"]
    return [(i, t, "en" if i % 2 else "fr", None if i % 7 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(i, int(i != 8), 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_packing(spark, folder, rows):
    from tokenizers import Tokenizer
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*encode.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in rows}
    got = packing.packed_pieces(spark, folder).collect()
    assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes()) for r in got)
    assert sum(r.length for r in got) == sum(map(len, ids.values())) and all(r.doc_tokens == len(ids[r.doc_id]) for r in got)


def test_mix(spark, folder, rows):
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    total, own = defaultdict(int), {}
    for r in mixing.document_mix(spark, folder).collect():
        assert r["size"] == size[r.doc_id] and r.taken <= 3 * r["size"]
        total[r.source] += r.taken
        own[r.source] = r.target
    assert all(abs(total[s] - own[s]) <= 1 for s in own)


def test_repeated_passages(spark, folder, rows):
    seen: dict[bytes, int] = defaultdict(int)
    raw = {i: (t or "").encode() for i, t, *_ in rows}
    for t in raw.values():
        for k in range(len(t) - 399):
            seen[t[k:k + 400]] += 1
    for r in repeated_passages.documents_without_repeats(spark, folder).collect():
        t = raw[r.doc_id]
        gone = np.zeros(len(t) + 2, np.int8)
        for k in range(len(t) - 399):
            if seen[t[k:k + 400]] > 1:
                gone[k + 1:k + 401] = 1
        kept = bytes(b for b, x in zip(t, gone[1:]) if not x)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(t), gone.sum(), (np.diff(gone) == 1).sum(), sha(kept))
        assert r.text == kept.decode()


def test_licenses(spark, folder, rows):
    for r in licenses.document_licenses(spark, folder).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (dict((i, t) for i, t, *_ in rows)[r.doc_id] or "").lower())
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(places), ",".join(sorted({label for _, label in places})))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))


def test_one_row_per_document(spark, folder, rows):
    for job in (language.document_languages, quality.document_quality, sharding.document_shards):
        assert sorted(r.doc_id for r in job(spark, folder).collect()) == [r[0] for r in rows]


def test_each_stage_works_on_what_the_one_before_kept(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, text = docs.columns, {i: t for i, t, *_ in rows}
    chosen = corpus_pipeline.select_quality(spark, docs, folder)
    assert chosen.columns == columns and 8 not in {r.doc_id for r in chosen.collect()}
    single = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    kept = {r.doc_id for r in single.collect()}
    assert single.columns == columns and 7 in kept and 30 not in kept and len(kept) == len(rows) - 1
    masked = {r.doc_id: r.text for r in corpus_pipeline.mask_people(spark, docs, folder).collect()}
    assert "ana@" not in masked[3] and "[email]" in masked[3] and masked[9] == text[9]
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == columns and {r.text for r in mixed.collect()} <= set(text.values())
    packed = corpus_pipeline.run(spark, folder).collect()
    assert packed and {r.doc_id for r in packed} <= kept - {8}
