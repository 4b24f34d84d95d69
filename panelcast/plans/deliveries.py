"""The panel from CSV deliveries of the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans.panel import append_horizon_rows
from panelcast.session import new_run_dir
from panelcast.sources import feeds
from panelcast.sources.csv_files import read_csv
from panelcast.sources.schemas import TABLE_SCHEMAS

#: Tables the panel is built from.
DELIVERED = ("sales_monthly", "search_monthly", "replies_monthly", "forecast_requests")


def panel_from_csv(spark: SparkSession, deliveries: str, run_dir: str | None = None) -> DataFrame:
    """The 28-month panel from ``<table>.csv`` (a file or a folder of files each) in ``deliveries``.

    The deliveries are stored once as typed Parquet tables in ``run_dir``, so
    that later steps read only the columns they need, with the rows that
    break a rule of their feed in ``quarantine_<feed>``, by reason.
    """
    run_dir = run_dir or new_run_dir(spark, "csv_deliveries")
    for name in DELIVERED:
        rows = read_csv(spark, f"{deliveries.rstrip('/')}/{name}.csv", TABLE_SCHEMAS[name])
        feeds.write_table(rows, feeds.table_path(run_dir, name))
    for feed in ("sales", "search", "replies"):
        rules = feeds.FEEDS[feed]
        _, quarantine = feeds.ingest(feeds.read_named(spark, run_dir, rules.table), rules)
        feeds.write_table(quarantine, f"{run_dir}/quarantine_{feed}", ("reason",))
    return append_horizon_rows(spark, run_dir)
