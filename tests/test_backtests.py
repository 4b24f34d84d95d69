"""The recursion from earlier months, fits that are stopped, and runs side by side."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.plans import recursive
from panelcast.sources.feeds import read_named, table_path

SMALL = {"max_rounds": 1, "depth": 2, "rate": 0.5, "patience": 2, "refit_extra": 1, "min_leaf": 5}


def with_other_later_months(spark, tables_dir, folder, first_mt):
    """The tables with other sales, searches and replies from a month on."""
    later = (F.col("regYear") - spec.BASE_YEAR) * 12 + F.col("regMonth") >= first_mt
    changed = {"sales_monthly": ["salesVolume"], "search_monthly": ["popularity"], "replies_monthly": ["carCommentVolum", "newsReplyVolum"],
               "forecast_requests": []}
    for name, columns in changed.items():
        table = read_named(spark, tables_dir, name)
        table.withColumns({c: F.when(later, F.col(c) * 7 + 3).otherwise(F.col(c)) for c in columns}).write.parquet(table_path(folder, name))


def test_feedback_from_any_month(spark, scratch):
    sales = {9: 100, 10: 100, 20: 200, 21: None, 22: None}
    panel = spark.createDataFrame([(None, 1, "m", 2016 + (m - 1) // 12, (m - 1) % 12 + 1, m, v) for m, v in sales.items()],
                                  "id long, adcode int, model string, regYear int, regMonth int, mt int, salesVolume long")
    steps = recursive.run_recursive(spark, panel, recursive.seasonal_mean_forecaster, f"{scratch}/run", steps=2, first_mt=21)
    assert {r.mt: r.forecastVolum for r in steps.collect()} == {21: 150.0, 22: 125.0}
