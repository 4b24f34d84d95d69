"""Stored tables, batch merges, streams and the recursive loop survive stops and replays."""

from __future__ import annotations

import os

import pytest

from panelcast.plans import recursive
from panelcast.plans.panel import build_panel
from panelcast.sources import feeds
from panelcast.sources.feeds import SALES, read_named
from tests.helpers import as_multiset


def clean_sales(spark, tables_dir):
    return feeds.clean_feed(spark, tables_dir, "sales")


def test_recursive_loop_resumes_after_a_stop(spark, small_dir, scratch):
    panel = build_panel(spark, small_dir)
    partial = recursive.run_recursive(spark, panel, recursive.seasonal_mean_forecaster, f"{scratch}/r", steps=2)
    assert sorted({r.step for r in partial.collect()}) == [1, 2]
    resumed = recursive.run_recursive(spark, panel, recursive.seasonal_mean_forecaster, f"{scratch}/r")
    fresh = recursive.run_recursive(spark, panel, recursive.seasonal_mean_forecaster, f"{scratch}/fresh")
    assert as_multiset(resumed.collect()) == as_multiset(fresh.collect())


def test_scaled_feedback_is_read_by_later_steps(spark, scratch):
    rows = [(0, 1, "m", 2017, 12, 24, 100), (0, 1, "m", 2017, 1, 13, 100)]
    rows += [(i, 1, "m", 2018, i, 24 + i, None) for i in range(1, 5)]
    panel = spark.createDataFrame(rows, "id bigint, adcode int, model string, regYear int, regMonth int, mt int, "
                                        "salesVolume bigint")
    out = recursive.run_recursive(spark, panel, recursive.seasonal_mean_forecaster, f"{scratch}/s",
                                  scale={1: 0.98, 2: 1.02})
    fed = {r.step: r.forecastVolum for r in out.collect()}
    # step 1: mean(100, 100) = 100 -> 98.0; step 2: only mt 25 exists -> 98 * 1.02
    assert fed[1] == 98.0 and abs(fed[2] - 99.96) < 1e-9 and fed[3] == 100.0


def test_forecast_files_round_trip(spark, scratch):
    from panelcast.sources.sinks import read_forecast_files, write_submission, write_wide_forecasts
    cols = ["forecastVolum_a_ad_ry_mean", "forecastVolum_a_md_ry_mean"]
    wide = spark.createDataFrame([(1, 2.5, None), (2, -1.0, 7.25)], "id bigint, " + ", ".join(f"{c} double" for c in cols))
    write_wide_forecasts(wide, f"{scratch}/wide")
    back = read_forecast_files(spark, [f"{scratch}/wide"], cols)
    assert as_multiset(back.collect()) == as_multiset(wide.collect())
    sub = spark.createDataFrame([(1, 3), (2, 0)], "id bigint, forecastVolum bigint")
    path = write_submission(sub, f"{scratch}/result", stamp=True)
    assert os.path.basename(path).startswith("result_")
    again = spark.read.schema("id bigint, forecastVolum bigint").option("header", "true").csv(path)
    assert as_multiset(again.collect()) == as_multiset(sub.collect())
