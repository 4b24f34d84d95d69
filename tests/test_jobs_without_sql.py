"""Jobs whose result SQL cannot state, checked by brute force, round trips or properties."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.plans import forecasts, panel, reports
from tests.conftest import duck_rows
from tests.helpers import as_multiset
from panelcast.plans.panel import ENRICHED_HISTORY_SQL


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_quartiles_meet_the_rank_bound(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows, cols = duck_rows(tables_dir, ENRICHED_HISTORY_SQL)
    stats = {r.signal: r for r in panel.approx_signal_quartiles(spark, tables_dir).collect()}
    for s in spec.SIGNALS:
        values = np.sort(np.array([r[cols.index(s)] for r in rows if r[cols.index(s)] is not None], dtype=float))
        st = stats[s]
        n = len(values)
        assert st.n == n
        for q, p in ((st.q1, 0.25), (st.q3, 0.75)):
            ranks = np.nonzero(values == q)[0] + 1
            assert len(ranks) > 0
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1
        assert st.lower_fence == pytest.approx(st.q1 - 1.5 * (st.q3 - st.q1))
        assert st.midhinge == pytest.approx((st.q1 + st.q3) / 2)


def test_approx_replacement_uses_one_pair_per_signal(spark, small_dir):
    stats = {r.signal: r for r in panel.approx_signal_quartiles(spark, small_dir).collect()}
    out = panel.approx_outlier_replacement(spark, small_dir)
    enriched = panel.enriched_history(spark, small_dir)
    assert out.count() == enriched.count()
    joined = out.alias("o").join(enriched.alias("e"), list(spec.SALES_KEY))
    for s in spec.SIGNALS:
        st = stats[s]
        changed = joined.where(F.col(f"o.{s}") != F.col(f"e.{s}").cast("double"))
        assert changed.where(F.col(f"o.{s}") != F.lit(st.midhinge)).count() == 0
        inside = F.col(f"e.{s}").between(st.lower_fence, st.upper_fence)
        assert changed.where(inside).count() == 0


def test_stack_weights_equal_numpy_least_squares(spark, small_dir):
    train, wide = forecasts.stack_inputs(spark, small_dir)
    pdf = train.toPandas()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in spec.FORECAST_COLUMNS])
    y = pdf["salesVolume"].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    weights = {r.term: (r.weight, r.n_rows) for r in forecasts.stack_weights(spark, small_dir).collect()}
    assert all(n == len(pdf) for _, n in weights.values())
    got = np.array([weights["intercept"][0]] + [weights[c][0] for c in spec.FORECAST_COLUMNS])
    # Equal fitted values on the training rows; weights may differ only when inputs are collinear.
    assert np.allclose(x @ got, x @ beta, atol=1e-4 * max(1.0, float(np.abs(y).max())))
    out = {r.id: r.forecastVolum for r in forecasts.stack_recipes(spark, small_dir).collect()}
    wpdf = wide.toPandas()
    for _, r in wpdf.head(200).iterrows():
        vals = [r[c] for c in spec.FORECAST_COLUMNS]
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals):
            assert out[r["id"]] is None
        else:
            pred = got[0] + float(np.dot(got[1:], vals))
            assert abs(out[r["id"]] - pred) <= 0.5 + 1e-6


def test_narrowing_round_trips_every_value(spark, small_dir):
    before = panel.replace_signal_outliers(spark, small_dir)
    after = reports.narrow_numeric_types(spark, small_dir)
    assert as_multiset(before.collect()) == as_multiset(after.collect())
    types = dict(after.dtypes)
    assert types["regMonth"] == "tinyint" and types["adcode"] == "int"
