"""Choosing, completing and totalling submissions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.plans import forecasts, submissions
from panelcast.sources.feeds import read_named
from tests.conftest import duck_rows
from tests.helpers import as_multiset

COLUMNS = list(spec.FORECAST_COLUMNS)


def aligned_rows(spark, tables_dir):
    rows = forecasts.align_validation_forecasts(spark, tables_dir).toPandas()
    return rows.dropna(subset=["salesVolume", *COLUMNS])


def scores_by_hand(rows):
    """The same scores from NumPy's least squares and plain loops."""
    found = {}
    for month in (22, 23, 24):
        before, now = rows[rows.mt < month], rows[rows.mt == month]
        line = np.linalg.lstsq(np.c_[np.ones(len(before)), before[COLUMNS]], before.salesVolume, rcond=None)[0]
        tried = {"stack": np.c_[np.ones(len(now)), now[COLUMNS]] @ line}
        for r in spec.RECIPES:
            tried[f"blend_{r}"] = now[[c for c in COLUMNS if f"_{r}_" in c]].clip(lower=0).mean(axis=1)
        for name, forecast in tried.items():
            errors = now.assign(e=np.maximum(np.round(forecast), 0) - now.salesVolume).groupby("model").apply(
                lambda g: np.sqrt((g.e ** 2).mean()) / g.salesVolume.mean() if g.salesVolume.mean() else np.nan, include_groups=False)
            found[name, month] = (len(now), 1 - errors.mean())
    return found


def test_holdout_scores_equal_those_by_hand(spark, small_dir):
    want = scores_by_hand(aligned_rows(spark, small_dir))
    got = submissions.stack_holdout_scores(spark, small_dir).collect()
    assert {(r.candidate, r.valid_mt) for r in got} == set(want)
    for r in got:
        n, score = want[r.candidate, r.valid_mt]
        assert r.n_rows == n and r.score == pytest.approx(score, abs=1e-3)
        assert r.mean_score == pytest.approx(np.mean([s.score for s in got if s.candidate == r.candidate]))


def test_later_actuals_change_no_earlier_score(spark, small_dir):
    rows = forecasts.stack_inputs(spark, small_dir)[0]
    changed = rows.withColumn("salesVolume", F.when(F.col("mt") == 24, F.col("salesVolume") * 9 + 1).otherwise(F.col("salesVolume")))
    before = [submissions.holdout_scores(r).where("valid_mt < 24").drop("mean_score").collect() for r in (rows, changed)]
    assert before[0] and as_multiset(before[0]) == as_multiset(before[1])


def test_candidates_without_a_score_come_last():
    assert submissions.ranked_candidates({"stack": 0.5, "blend_b": 0.5}) == ["blend_b", "stack", "blend_a"]
    assert submissions.ranked_candidates({}) == ["blend_a", "blend_b", "stack"]


def test_every_request_gets_a_forecast(spark):
    rows = [(1, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0), (2, None, 2.0, 3.0, -9.0, -9.0, -9.0), (3, None, 3.0, 4.0, None, -5.0, None), (4, *[None] * 6)]
    wide = spark.createDataFrame(rows, "id long, " + ", ".join(f"{c} double" for c in COLUMNS))
    stacked = F.when(F.col("id") == 1, F.lit(-7)).cast("bigint")
    got = submissions.complete_submission(wide, stacked, ["stack", "blend_a", "blend_b"])
    assert {tuple(r) for r in got.collect()} == {(1, 0, "stack"), (2, 0, "blend_b"), (3, 2, None), (4, 0, None)}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_final_submission_is_complete(spark, request, which, scratch):
    folder = request.getfixturevalue(which)
    out = submissions.final_submission(spark, folder, scratch)
    rows = out.collect()
    assert sorted(r.id for r in rows) == sorted(r.id for r in read_named(spark, folder, "forecast_requests").select("id").collect())
    assert all(r.forecastVolum >= 0 for r in rows)
    written = spark.read.schema("id long, forecastVolum long").option("header", True).csv(f"{scratch}/submission")
    assert as_multiset(written.collect()) == as_multiset(out.select("id", "forecastVolum").collect())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_outlook(spark, request, which):
    folder = request.getfixturevalue(which)
    out = submissions.segment_outlook(spark, folder)
    rows = out.collect()
    want, columns = duck_rows(folder, submissions.BLEND_OUTLOOK_SQL)
    assert out.columns == columns
    assert as_multiset([tuple(r) for r in rows if r.submission != "stack"]) == as_multiset(want)
    for level in submissions.LEVELS:
        total = [sum(r[c] or 0 for r in rows if r.submission == "stack" and r.level == level) for c in ("requests", "missing", "forecastVolum")]
        assert total == [sum(r[c] or 0 for r in rows if r.submission == "stack" and r.level == "market") for c in ("requests", "missing", "forecastVolum")]
