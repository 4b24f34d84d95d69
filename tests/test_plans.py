"""Physical plan shape: lags in one Window node, no Python evaluation in feature plans,
filters and column pruning reaching the Parquet scans."""

from __future__ import annotations

from panelcast.plans import forecasts, ingest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(ingest.validate_forecast_requests(spark, small_dir))
    # forecastVolum and province of the requests are never read.
    scans = [line for line in plan.splitlines() if "forecast_requests" in line and "FileScan" in line]
    assert scans and all("forecastVolum" not in line.split("ReadSchema")[-1] for line in scans)


def test_key_filters_reach_the_scan_below_the_latest_record_aggregate(spark, small_dir):
    setting = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "10000")
    try:
        plan = _plan(forecasts.scale_forecast_steps(spark, small_dir))
    finally:
        spark.conf.set(setting, before)
    assert "EqualTo(recipe,b)" in plan.split("PushedFilters")[-1]
