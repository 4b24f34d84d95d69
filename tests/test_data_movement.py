"""How much the jobs move: what is written per batch, and what crosses a shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from panelcast.plans import folds, forecasts, panel, submissions
from panelcast.sources import feeds
from panelcast.sources.feeds import SALES
from panelcast.sources.schemas import SALES_SCHEMA


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sales(spark, rows):
    """Made-up registrations (month, value, day of arrival) of one series."""
    return spark.createDataFrame([("R", 1, "0123456789abcdef", "SUV", 2016, m, v, None) for m, v, _ in rows], SALES_SCHEMA).withColumn(
        "loaded_at", F.element_at(F.array(*[F.lit(d).cast("timestamp_ntz") for *_, d in rows]), F.col("regMonth")))


def test_only_plain_columns_are_shuffled_to_find_winners(spark):
    rows = sales(spark, [(1, 10, "2016-02-01")])
    plan = plan_of(feeds.pick_winners(rows, SALES.key, ["adcode", "model", "regYear", "regMonth", "salesVolume"], SALES.order()))
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange"):]


def test_clean_tables_are_written_without_a_second_shuffle(spark, scratch):
    rows = sales(spark, [(m, m, "2017-02-01") for m in range(1, 13)])
    rows = feeds.valid_rows(rows.unionByName(rows.withColumn("salesVolume", F.lit(99).cast("long")).where("regMonth = 3")), SALES)
    clean = feeds.reduce_latest(rows, SALES, SALES.partition_by)
    plan = plan_of(clean)
    assert plan.count("Exchange") == 1 and "rangepartitioning(regYear" in plan
    feeds.write_table(clean, f"{scratch}/clean", SALES.partition_by, gathered=True)
    back = spark.read.parquet(f"{scratch}/clean")
    assert len(back.inputFiles()) == 12
    assert sorted((r.regMonth, r.salesVolume) for r in back.collect()) == [(m, 99 if m == 3 else m) for m in range(1, 13)]


def test_panel_moves_no_region_names(spark, small_dir):
    for feed in ("sales", "search"):
        clean = feeds.clean_feed(spark, small_dir, feed, names=False)
        assert "province" not in plan_of(clean)
        assert clean.exceptAll(feeds.clean_feed(spark, small_dir, feed).drop("province")).isEmpty()


def test_past_states_take_one_shuffle(spark, small_dir):
    plan = plan_of(folds.sales_as_known(spark, small_dir))
    assert plan.count("Exchange") == 1 and "Generate" not in plan[plan.index("Exchange"):]


def test_months_are_repeated_after_the_last_shuffle(spark, small_dir):
    plan = plan_of(folds.fold_group_features(spark, small_dir))
    assert "Generate" not in plan[plan.index("Exchange"):]


def test_tasks_grow_with_the_rows_to_gather(spark, small_dir, monkeypatch):
    monkeypatch.setattr(feeds, "ROWS_PER_TASK", 100)
    rows = feeds.read_named(spark, small_dir, "submitted_forecasts").count()
    plan = plan_of(feeds.clean_feed(spark, small_dir, "forecasts"))
    assert f", {1 + rows // 100}), REPARTITION_BY_NUM" in plan


def test_outlook_moves_no_region_names(spark, small_dir, monkeypatch):
    plans = []
    store = forecasts.checkpoint
    for module in (forecasts, submissions):
        monkeypatch.setattr(module, "checkpoint", lambda df: plans.append(plan_of(df)) or store(df))
    submissions.segment_outlook(spark, small_dir)
    assert len(plans) == 3 and not any("province" in plan for plan in plans)


def test_feeds_are_shuffled_once_for_the_panel(spark, small_dir, monkeypatch):
    plans, store = [], panel.checkpoint
    monkeypatch.setattr(panel, "checkpoint", lambda df: plans.append(plan_of(df)) or store(df))
    large_tables = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.requireAllClusterKeysForCoPartition": "true"}
    before = {name: spark.conf.get(name) for name in large_tables}
    try:
        for name, value in large_tables.items():
            spark.conf.set(name, value)
        stored = panel.stored_enriched(spark, small_dir)
        assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(plans) == 1 and plans[0].count("Exchange") == 3
    expected = panel.build_enriched(spark, small_dir, names=False)
    assert stored.exceptAll(expected).isEmpty() and stored.count() == expected.count()
