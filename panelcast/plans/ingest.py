"""Ingestion jobs: raw feeds to clean, validated tables.

Each job reads its feed from a folder of Parquet tables with a declared
schema, quarantines invalid rows with their reason, keeps the latest record
per key and writes the clean table (partitioned by period) with overwrite
semantics, so a rerun replaces rather than appends.

The ``*_SQL`` constants state the same results as plain SQL over the raw
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.codes import normalise_code
from panelcast.functions.calendar import period_index
from panelcast.session import checkpoint, new_run_dir
from panelcast.sources import feeds
from panelcast.sources.feeds import FEEDS, FeedRules, read_named, write_table

# ------------------------------------------------------------------ reference SQL
# Building blocks: each defines CTEs over the raw tables.

CLEAN_SALES_CTES = """
sales_checked AS (
  SELECT nfc_normalize(trim(province)) AS province, adcode, lower(trim(model)) AS model, bodyType,
         regYear, regMonth, CAST((regYear - 2016) * 12 + regMonth AS INTEGER) AS mt,
         salesVolume, loaded_at
  FROM sales_monthly
),
sales_valid AS (
  SELECT * FROM sales_checked
  WHERE regexp_full_match(coalesce(model, ''), '[0-9a-f]{16}')
    AND regYear IN (2016, 2017) AND regMonth BETWEEN 1 AND 12
    AND salesVolume IS NOT NULL AND salesVolume >= 0
),
clean_sales AS (
  SELECT province, adcode, model, bodyType, regYear, regMonth, mt, salesVolume, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY adcode, model, regYear, regMonth
                   ORDER BY loaded_at DESC, salesVolume DESC, bodyType ASC NULLS LAST,
                            province ASC NULLS LAST) AS rn
        FROM sales_valid)
  WHERE rn = 1
)"""

CLEAN_SEARCH_CTES = """
search_valid AS (
  SELECT nfc_normalize(trim(province)) AS province, adcode, lower(trim(model)) AS model,
         regYear, regMonth, CAST((regYear - 2016) * 12 + regMonth AS INTEGER) AS mt,
         popularity, loaded_at
  FROM search_monthly
  WHERE regexp_full_match(coalesce(lower(trim(model)), ''), '[0-9a-f]{16}')
    AND regYear IN (2016, 2017) AND regMonth BETWEEN 1 AND 12
    AND popularity IS NOT NULL AND popularity >= 0
),
clean_search AS (
  SELECT province, adcode, model, regYear, regMonth, mt, popularity, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY adcode, model, regYear, regMonth
                   ORDER BY loaded_at DESC, popularity DESC, province ASC NULLS LAST) AS rn
        FROM search_valid)
  WHERE rn = 1
)"""

CLEAN_REPLIES_CTES = """
replies_valid AS (
  SELECT lower(trim(model)) AS model, regYear, regMonth,
         CAST((regYear - 2016) * 12 + regMonth AS INTEGER) AS mt,
         carCommentVolum, newsReplyVolum, loaded_at
  FROM replies_monthly
  WHERE regexp_full_match(coalesce(lower(trim(model)), ''), '[0-9a-f]{16}')
    AND regYear IN (2016, 2017) AND regMonth BETWEEN 1 AND 12
    AND coalesce(carCommentVolum >= 0, true) AND coalesce(newsReplyVolum >= 0, true)
),
clean_replies AS (
  SELECT model, regYear, regMonth, mt, carCommentVolum, newsReplyVolum, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY model, regYear, regMonth
                   ORDER BY loaded_at DESC,
                            CAST(carCommentVolum IS NULL AS INTEGER) + CAST(newsReplyVolum IS NULL AS INTEGER),
                            carCommentVolum DESC NULLS LAST, newsReplyVolum DESC NULLS LAST) AS rn
        FROM replies_valid)
  WHERE rn = 1
)"""

LATEST_FORECASTS_CTES = """
forecasts_valid AS (
  SELECT recipe, variant, id, adcode, lower(trim(model)) AS model, regYear, regMonth,
         CAST((regYear - 2016) * 12 + regMonth AS INTEGER) AS mt,
         CASE WHEN isnan(forecastVolum) THEN NULL ELSE forecastVolum END AS forecastVolum, made_at
  FROM submitted_forecasts
  WHERE regexp_full_match(coalesce(lower(trim(model)), ''), '[0-9a-f]{16}')
    AND ((regYear = 2017 AND regMonth BETWEEN 9 AND 12) OR (regYear = 2018 AND regMonth BETWEEN 1 AND 4))
    AND recipe IN ('a', 'b') AND variant IN ('ad_ry_mean', 'md_ry_mean', 'bt_ry_mean')
),
latest_forecasts AS (
  SELECT recipe, variant, id, adcode, model, regYear, regMonth, mt, forecastVolum, made_at
  FROM (SELECT *, row_number() OVER (PARTITION BY recipe, variant, adcode, model, regYear, regMonth
                   ORDER BY made_at DESC, forecastVolum DESC NULLS LAST, id ASC NULLS LAST) AS rn
        FROM forecasts_valid)
  WHERE rn = 1
)"""

INGEST_SALES_SQL = f"WITH {CLEAN_SALES_CTES}\nSELECT * FROM clean_sales"
INGEST_SEARCH_SQL = f"WITH {CLEAN_SEARCH_CTES}\nSELECT * FROM clean_search"
INGEST_REPLIES_SQL = f"WITH {CLEAN_REPLIES_CTES}\nSELECT * FROM clean_replies"
INGEST_FORECASTS_SQL = f"WITH {LATEST_FORECASTS_CTES}\nSELECT * FROM latest_forecasts"

VALIDATE_REQUESTS_SQL = f"""WITH {CLEAN_SALES_CTES},
req AS (
  SELECT id, adcode, lower(trim(model)) AS model, regYear, regMonth,
         CAST((regYear - 2016) * 12 + regMonth AS INTEGER) AS mt
  FROM forecast_requests
),
flags AS (
  SELECT r.*,
         (regYear = 2018 AND regMonth BETWEEN 1 AND 4) AS good_period,
         coalesce(regexp_full_match(model, '[0-9a-f]{{16}}'), false) AS good_model,
         coalesce(id > min(id) OVER (PARTITION BY adcode, model, regYear, regMonth), false) AS repeated,
         EXISTS (SELECT 1 FROM clean_sales s WHERE s.adcode = r.adcode AND s.model = r.model) AS has_history
  FROM req r
)
SELECT id, adcode, model, regYear, regMonth, mt, good_period, good_model, repeated, has_history,
       good_period AND good_model AND NOT repeated AS valid
FROM flags"""


# ------------------------------------------------------------------ jobs

def _read_back(clean: DataFrame, path: str, rules: FeedRules) -> DataFrame:
    df = clean.sparkSession.read.schema(clean.schema).parquet(path)
    return df.select(*[F.col(c) for c in rules.columns])


def run_ingest(spark: SparkSession, tables_dir: str, feed: str, out_dir: str | None = None) -> DataFrame:
    """Ingest one feed: write ``clean`` (partitioned) and ``quarantine``; return the clean table.

    The checked rows are stored, so that both tables come from one pass over the feed.
    """
    rules = FEEDS[feed]
    out_dir = out_dir or new_run_dir(spark, f"ingest_{feed}")
    rows = checkpoint(feeds.checked(read_named(spark, tables_dir, rules.table), rules))
    clean, quarantine = feeds.split_checked(rows, rules, rules.partition_by)
    write_table(quarantine, f"{out_dir}/quarantine", ("reason",))
    write_table(clean, f"{out_dir}/clean", rules.partition_by, gathered=True)
    return _read_back(clean, f"{out_dir}/clean", rules)


def ingest_sales_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean registrations: latest valid record per (adcode, model, regYear, regMonth)."""
    return run_ingest(spark, tables_dir, "sales", out_dir)


def ingest_search_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean search popularity: latest valid record per series-month; spikes are kept."""
    return run_ingest(spark, tables_dir, "search", out_dir)


def ingest_reply_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean comment and news-reply counts: latest valid record per model-month."""
    return run_ingest(spark, tables_dir, "replies", out_dir)


def ingest_submitted_forecasts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest valid run per (recipe, variant, series, month); run parameters are dropped."""
    return run_ingest(spark, tables_dir, "forecasts", out_dir)


def check_requests(requests: DataFrame, clean_sales: DataFrame) -> DataFrame:
    """Flag forecast requests: bad period, malformed code, repeated series-month, cold start."""
    key = ["adcode", "model", "regYear", "regMonth"]
    req = requests.select("id", "adcode", normalise_code("model").alias("model"), "regYear", "regMonth")
    first_ids = req.groupBy(*key).agg(F.min("id").alias("_first_id"))
    histories = clean_sales.select("adcode", "model").distinct().withColumn("has_history", F.lit(True))
    out = (req.join(first_ids, key, "left")
           .join(histories, ["adcode", "model"], "left")
           .select(
               "id", "adcode", "model", "regYear", "regMonth",
               period_index().alias("mt"),
               ((F.col("regYear") == 2018) & F.col("regMonth").between(1, 4)).alias("good_period"),
               F.coalesce(F.col("model").rlike("^[0-9a-f]{16}$"), F.lit(False)).alias("good_model"),
               F.coalesce(F.col("id") > F.col("_first_id"), F.lit(False)).alias("repeated"),
               F.coalesce(F.col("has_history"), F.lit(False)).alias("has_history")))
    return out.withColumn("valid", F.col("good_period") & F.col("good_model") & ~F.col("repeated"))


def validate_forecast_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request id with its validity flags."""
    clean_sales = feeds.clean_feed(spark, tables_dir, "sales")
    return check_requests(read_named(spark, tables_dir, "forecast_requests"), clean_sales)
