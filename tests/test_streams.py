"""Streaming jobs on feeds without any valid row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelcast.sources import feeds
from panelcast.sources.feeds import read_named
from panelcast.streaming import feed_streams


def test_streams_without_valid_rows_give_empty_tables(spark, small_dir, scratch):
    read_named(spark, small_dir, "sales_monthly").limit(5).withColumn("model", F.lit("bad")).coalesce(1).write.parquet(f"{scratch}/sales")
    read_named(spark, small_dir, "submitted_forecasts").limit(5).withColumn("model", F.lit("bad")).coalesce(1).write.parquet(f"{scratch}/forecasts")
    for name, job in {
        "totals": lambda root: feed_streams.stream_region_month_totals(spark, f"{scratch}/sales", root),
        "enriched": lambda root: feed_streams.stream_enrich_sales(spark, small_dir, f"{scratch}/sales", root),
        "scores": lambda root: feed_streams.stream_forecast_scores(spark, small_dir, f"{scratch}/forecasts", root),
        "alerts": lambda root: feed_streams.stream_late_alerts(spark, f"{scratch}/sales", root),
    }.items():
        assert job(f"{scratch}/{name}").count() == 0


def test_derived_tables_are_refreshed_once_for_all_batches(spark, small_dir, scratch, monkeypatch):
    raw = read_named(spark, small_dir, "sales_monthly").where("regYear = 2016 AND adcode IS NOT NULL")
    raw.repartition(6).write.parquet(f"{scratch}/sales")
    written = []
    replace = feed_streams.replace_partitions

    def counted(df, path, partition_by):
        written.append(path)
        replace(df, path, partition_by)

    monkeypatch.setattr(feed_streams, "replace_partitions", counted)
    totals = feed_streams.stream_region_month_totals(spark, f"{scratch}/sales", f"{scratch}/totals", files_per_batch=2)
    clean = feeds.reduce_latest(feeds.valid_rows(raw, feeds.SALES), feeds.SALES)
    assert sum(r.total_sales for r in totals.collect()) == clean.agg(F.sum("salesVolume")).first()[0]
    assert written == [f"{scratch}/totals/totals"]


def test_a_stop_before_the_refresh_leaves_nothing_stale(spark, small_dir, scratch, monkeypatch):
    read_named(spark, small_dir, "sales_monthly").where("regYear = 2016").repartition(3).write.parquet(f"{scratch}/sales")
    expected = feed_streams.stream_region_month_totals(spark, f"{scratch}/sales", f"{scratch}/whole").collect()

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken, pytest.raises(KeyboardInterrupt):
        broken.setattr(feed_streams, "replace_partitions", stop)
        feed_streams.stream_region_month_totals(spark, f"{scratch}/sales", f"{scratch}/stopped")
    again = feed_streams.stream_region_month_totals(spark, f"{scratch}/sales", f"{scratch}/stopped").collect()
    assert sorted(again) == sorted(expected)
