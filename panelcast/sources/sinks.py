"""Output files: submissions, wide forecast files and validation files.

All are written by Spark in parallel as CSV with a header (the exchange
format of forecast submissions) and overwrite any earlier output of the
same name.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.sources.csv_files import read_csv

STAMP_FORMAT = "%Y%m%d_%H%M%S"


def _csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def write_submission(df: DataFrame, path: str, stamp: bool = True) -> str:
    """Integer ``(id, forecastVolum)``; with ``stamp`` the run time goes into the name."""
    if stamp:
        path = f"{path}_{_dt.datetime.now().strftime(STAMP_FORMAT)}"
    out = df.select(F.col("id").cast("bigint"), F.col("forecastVolum").cast("bigint"))
    return _csv(out, path)


def write_wide_forecasts(df: DataFrame, path: str) -> str:
    """``id`` plus one forecast column per variant."""
    return _csv(df, path)


def write_validation(df: DataFrame, path: str, partition_by: Sequence[str] = ("recipe", "variant")) -> str:
    """Validation forecasts beside actuals, one folder per recipe and variant."""
    return _csv(df, path, partition_by)


def read_forecast_files(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``id`` and DOUBLE forecast columns of CSV files, found by their header."""
    schema = T.StructType([T.StructField("id", T.LongType())]
                          + [T.StructField(c, T.DoubleType()) for c in columns])
    return read_csv(spark, paths, schema)
