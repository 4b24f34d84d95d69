"""Token alignment, spelling variants and shards against plain versions, with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from panelcast.llm import alignment, sharding, spelling

ODD = [None, "", " ", "a  b", " x \n y", "it's <|endoftext|> <s> ok", "▁x", "日本 語", "é é ", "\t\tq", "one", "one"]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of common and invented words."""
    draw = random.Random(5)
    words = ["international", "unbelievable", "the", "Tokenizer,", "naïve", "x1234", "\n", "zqxj", "co-operate"]
    return ODD + [" ".join(draw.choices(words, k=draw.randrange(1, 90))) for _ in range(30)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(3, texts[20], "x", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n int"), [(i, t) for i, t, *_ in rows]


def piece(written: str) -> bytes:
    return bytes([int(written[3:5], 16)]) if re.fullmatch("<0x..>", written) else written.replace("▁", " ").encode()


def plain_alignment(texts):
    """Ends of both token lists of whole texts, and the groups and links they give."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = dict(zip([*map(chr, plain), *map(chr, range(256, 324))], [*plain, *(b for b in range(256) if b not in plain)]))
    a, b = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a.encode_special_tokens = True
    for text in texts:
        first = a.encode(" " + (text or ""), add_special_tokens=False)
        sides = [[(t, bytes(byte_of[c] for c in s)) for t, s in zip(first.ids, first.tokens)], [(t, piece(b.id_to_piece(t))) for t in b.encode(text or "")]]
        if not text or any(b"".join(s for _, s in side) != (" " + text).encode() for side in sides):
            yield [], [], "", []
            continue
        ended = [[(t, sum(len(s) for _, s in side[:i + 1])) for i, (t, _) in enumerate(side)] for side in sides]
        ends = sorted({e for _, e in ended[0]} & {e for _, e in ended[1]})
        groups = ["|".join(",".join(str(t) for t, e in side if low < e <= high) for side in ended) for low, high in zip([0, *ends], ends)]
        yield *ended, ";".join(groups), [(x, y) for x, e in ended[0] for y, f in ended[1] if e == f]


@pytest.mark.parametrize("characters", [1 << 16, 40])
def test_alignment_equals_whole_texts(docs, monkeypatch, characters):
    monkeypatch.setattr(alignment, "PART_CHARACTERS", characters)
    monkeypatch.setattr(alignment, "FAN", 3)
    table, rows = docs
    want = list(plain_alignment(t for _, t in rows))
    count = Counter(link for *_, links in want for link in links)
    highest = defaultdict(int)
    for (_, y), n in count.items():
        highest[y] = max(highest[y], n)
    aligned, links = alignment.align_tokens(table)
    got = aligned.join(alignment.link_scores(links), "row", "left").collect()
    assert sorted((r.doc_id, r.n_a, r.n_b, bytes(r.groups).decode(), r.n_links or 0, r.n_best or 0, r.count_sum or 0) for r in got) == sorted(
        (i, len(a), len(b), groups, len(own), sum(count[x] == highest[x[1]] for x in own), sum(count[x] for x in own))
        for (i, _), (a, b, groups, own) in zip(rows, want))
    aligned, links = alignment.align_tokens(table.limit(0))
    assert aligned.count() == 0 and alignment.link_scores(links).count() == 0


def fragment(a, b) -> alignment.Fragment:
    """The fragment of the tokens (id, end) that end within one byte range."""
    common = sorted({end for _, end in a} & {end for _, end in b})
    edges = [0, *common, 10**9]
    groups = [[b",".join(b"%d" % t for t, end in side if low < end <= high) for side in (a, b)] for low, high in zip(edges, edges[1:])]
    head, *closed, tail = groups if common else [*groups, [b"", b""]]
    return alignment.Fragment(*head, b";".join(map(b"|".join, closed)), *tail, len(common))


def test_fragments_compose_in_any_grouping():
    draw = random.Random(1)
    for _ in range(200):
        size = draw.randrange(1, 30)
        sides = [[(draw.randrange(9), e) for e in sorted({size, *draw.sample(range(1, size + 1), draw.randrange(size))})] for _ in "ab"]
        cuts = [0, *sorted(draw.choices(range(size), k=4)), size]
        parts = [fragment(*([t for t in side if low < t[1] <= high] for side in sides)) for low, high in zip(cuts, cuts[1:])]
        whole = fragment(*sides)
        assert ((parts[0] + parts[1]) + parts[2]) + (parts[3] + parts[4]) == whole == parts[0] + (parts[1] + (parts[2] + (parts[3] + parts[4])))


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [16384, 50])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    draw = random.Random(3)
    words = list({"".join(draw.choices("abé", k=draw.randrange(6, 9))) for _ in range(300)})
    count = {w: 5 ** draw.randrange(5) + draw.randrange(3) for w in words}
    rows = [(i, f"12 {w.upper().replace('É', 'é')}, ") for i, w in enumerate(words) for _ in range(count[w])] + [(0, None), (1, ""), (2, "short÷")]
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "n int, text string")).collect()}
    count = {w: n for w, n in count.items() if n >= 5}
    forms = {}
    assert set(got) == set(count)
    for w, n in count.items():
        near = [v for v in count if one_apart(v, w)]
        best = min(near, key=lambda v: (-count[v], v), default=None)
        forms[w] = best if near and count[best] >= 5 * n else None
        assert (got[w].n, got[w].n_near, got[w].form, got[w].form_n) == (n, len(near), forms[w], count.get(forms[w]))
    for w in count:
        root = w
        while forms[root]:
            root = forms[root]
        assert got[w].root == root
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_shards_keep_equal_texts_together(spark, docs):
    table, rows = docs
    rows = rows * 5 + [(i, "w" * (i % 97)) for i in range(1000)]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=7).collect()
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((i, len((t or "").encode()) + 16) for i, t in rows)
    where, load, slots = defaultdict(set), Counter(), defaultdict(list)
    for r in got:
        where[r.text_crc32].add(r.shard)
        load[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in where.values()) and set(load) == set(range(7))
    assert max(load.values()) < 1.02 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(table.limit(0)).count() == 0


def test_least_loaded_shard_takes_the_next_largest():
    assert sharding.least_loaded([3, 7, 5, 4], 2) == [0, 0, 1, 1]
