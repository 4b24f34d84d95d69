"""Declared schemas of the input feeds.

Reading with a declared schema keeps types stable whatever the file holds
(an all-empty CSV column would otherwise be inferred as text) and lets the
scan prune columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

SALES_SCHEMA = T.StructType([
    T.StructField("province", T.StringType()),
    T.StructField("adcode", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("bodyType", T.StringType()),
    T.StructField("regYear", T.IntegerType()),
    T.StructField("regMonth", T.IntegerType()),
    T.StructField("salesVolume", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

SEARCH_SCHEMA = T.StructType([
    T.StructField("province", T.StringType()),
    T.StructField("adcode", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("regYear", T.IntegerType()),
    T.StructField("regMonth", T.IntegerType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

REPLIES_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("regYear", T.IntegerType()),
    T.StructField("regMonth", T.IntegerType()),
    T.StructField("carCommentVolum", T.LongType()),
    T.StructField("newsReplyVolum", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("adcode", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("regYear", T.IntegerType()),
    T.StructField("regMonth", T.IntegerType()),
    T.StructField("forecastVolum", T.LongType()),
])

FORECASTS_SCHEMA = T.StructType([
    T.StructField("recipe", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("adcode", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("regYear", T.IntegerType()),
    T.StructField("regMonth", T.IntegerType()),
    T.StructField("forecastVolum", T.DoubleType()),
    T.StructField("made_at", T.TimestampNTZType()),
    T.StructField("run_params", T.StringType()),
])

# Table name -> schema, for the folder layout ``<dir>/<name>.parquet``.
TABLE_SCHEMAS = {
    "sales_monthly": SALES_SCHEMA,
    "search_monthly": SEARCH_SCHEMA,
    "replies_monthly": REPLIES_SCHEMA,
    "forecast_requests": REQUESTS_SCHEMA,
    "submitted_forecasts": FORECASTS_SCHEMA,
}
