"""Learners on planted signals: boosting beats a constant, losses fall, Newton steps and
least-squares weights come out as computed by hand."""

from __future__ import annotations

import math
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from panelcast.operators.ensemble import apply_stack, fit_stack


def test_stack_recovers_planted_weights(spark):
    rnd = random.Random(11)
    rows = []
    for _ in range(200):
        a, b, c = rnd.uniform(0, 100), rnd.uniform(0, 100), rnd.uniform(0, 100)
        rows.append((a, b, c, 3.0 + 0.5 * a + 0.25 * b - 0.1 * c))
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    intercept, weights, n = fit_stack(df, ["a", "b", "c"], "y")
    assert n == 200
    assert intercept == pytest.approx(3.0, abs=1e-6)
    assert weights == pytest.approx([0.5, 0.25, -0.1], abs=1e-8)
    pred = df.select(apply_stack(df, intercept, weights, ["a", "b", "c"]).alias("p"), F.bround("y", 0).alias("r"))
    assert pred.where("p != r").count() == 0


def test_stack_copes_with_identical_inputs(spark):
    rows = [(float(x), float(x), 2.0 * x + 1) for x in range(50)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    intercept, weights, _ = fit_stack(df, ["a", "b"], "y")
    assert intercept == pytest.approx(1.0, abs=1e-4)
    assert sum(weights) == pytest.approx(2.0, abs=1e-4)


def test_stack_without_training_rows_gives_null_forecasts(spark):
    empty = spark.createDataFrame([], "a double, b double, y double")
    intercept, weights, n = fit_stack(empty, ["a", "b"], "y")
    assert (intercept, weights, n) == (None, [None, None], 0)
    df = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    assert df.select(apply_stack(df, intercept, weights, ["a", "b"])).first()[0] is None
