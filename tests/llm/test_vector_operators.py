"""Embedding operators against all pairs, with nulls, odd vectors, ties and repeated rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import embedding_duplicates, top_matches

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    x = draw.normal(size=(150, 12)).astype(np.float32)
    x[50:60] = x[0]
    x[60:90] = x[1] + 0.05 * draw.normal(size=(30, 12))
    out = [(i, v.tolist(), i % 2, "n") for i, v in enumerate(x)]
    return out + [(200, None, 0, "n"), (250, [float("nan")] * 12, 0, "n"), (300, [0.0] * 12, 0, "n"), (301, x[0].tolist(), None, "n"),
                  (302, [1.0, None] * 6, 0, "n"), (303, [], 0, "n")]


def test_best_matches_equal_all_pairs(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    own = [(i, np.floor(256 * np.array(v, float))) for i, v, _, _ in rows if v and None not in v and np.isfinite(v).all()]
    want = []
    for i, q in own:
        if i % 50 == 0:
            best = sorted((-int(q @ v), j) for j, v in own if j != i)[:5]
            want += [(i, k + 1, j, -s) for k, (s, j) in enumerate(best)]
    got = top_matches.best_matches(table, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert top_matches.best_matches(table.where("false"), F.col("vec_id") % 50 == 0).count() == 0


def test_an_id_with_several_vectors_joins_their_groups(spark):
    rows = [(2, [1.0, 0.0], 0, "n"), (3, [0.0, 1.0], 0, "n"), (5, [1.0, 0.0], 0, "n"), (5, [0.0, 1.0], 0, "n")]
    assert {r.component_id for r in embedding_duplicates.embedding_groups(spark.createDataFrame(rows, SCHEMA)).collect()} == {2}


def test_embedding_groups_equal_all_pairs(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    own = [(i, np.array(v, float), y) for i, v, y, _ in rows if v and None not in v and np.isfinite(v).all() and any(v) and y is not None]
    group, links = {r[0]: r[0] for r in rows}, {r[0]: 0 for r in rows}
    pairs = [(i, j) for i, v, y in own for j, w, z in own if i != j and y == z and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.98]
    for i, _ in pairs:
        links[i] += 1
    for _ in own:
        for i, j in pairs:
            group[i] = group[j] = min(group[i], group[j])
    got = embedding_duplicates.embedding_groups(table).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in got} == {(i, links[i], group[i]) for i in group}
    assert embedding_duplicates.embedding_groups(table.where("false")).count() == 0
