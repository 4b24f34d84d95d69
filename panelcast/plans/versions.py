"""Every version of each feed record, and the feeds as they stood at a past moment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.plans.ingest import CLEAN_REPLIES_CTES, CLEAN_SALES_CTES, CLEAN_SEARCH_CTES
from panelcast.session import new_run_dir
from panelcast.sources import feeds

RECORD = ("feed", *spec.SERIES_KEYS, "mt")
VALUES = {"province": "string", "bodyType": "string", "salesVolume": "bigint", "popularity": "bigint",
          "carCommentVolum": "bigint", "newsReplyVolum": "bigint"}
VERSIONED = ("sales", "search", "replies")

FEED_VERSION_HISTORY_SQL = f"""WITH {CLEAN_SALES_CTES},
{CLEAN_SEARCH_CTES},
{CLEAN_REPLIES_CTES},
arrivals AS (
  SELECT 'sales' AS feed, adcode, model, mt, loaded_at, province, bodyType, salesVolume, CAST(NULL AS BIGINT) AS popularity,
         CAST(NULL AS BIGINT) AS carCommentVolum, CAST(NULL AS BIGINT) AS newsReplyVolum
  FROM sales_valid
  UNION ALL
  SELECT 'search', adcode, model, mt, loaded_at, province, NULL, NULL, popularity, NULL, NULL FROM search_valid
  UNION ALL
  SELECT 'replies', NULL, model, mt, loaded_at, NULL, NULL, NULL, NULL, carCommentVolum, newsReplyVolum FROM replies_valid
),
versions AS (
  SELECT *, row_number() OVER (PARTITION BY feed, adcode, model, mt, loaded_at
                               ORDER BY salesVolume DESC NULLS LAST, popularity DESC NULLS LAST,
                                        CAST(carCommentVolum IS NULL AS INTEGER) + CAST(newsReplyVolum IS NULL AS INTEGER),
                                        carCommentVolum DESC NULLS LAST, newsReplyVolum DESC NULLS LAST,
                                        bodyType ASC NULLS LAST, province ASC NULLS LAST) AS rn
  FROM arrivals WHERE loaded_at IS NOT NULL
)
SELECT feed, adcode, model, mt, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY feed, adcode, model, mt ORDER BY loaded_at) AS valid_to,
       province, bodyType, salesVolume, popularity, carCommentVolum, newsReplyVolum
FROM versions WHERE rn = 1"""


def record_versions(valid: DataFrame, rules: feeds.FeedRules) -> DataFrame:
    """One row per record and arrival time of a feed's valid rows, with the time span in which it was current.

    Of rows that arrived at the same moment the feed's tie rules choose one.
    Rows without an arrival time belong to no past state and are left out.
    """
    columns = [c for c in rules.columns if c != "mt"]
    arrived = feeds.pick_winners(valid.where(F.col("loaded_at").isNotNull()), [*rules.key, "loaded_at"], columns, rules.order(),
                                 dealt_by=rules.key)
    following = Window.partitionBy(*rules.key).orderBy("loaded_at")
    found = arrived.withColumns({"feed": F.lit(rules.feed), "mt": feeds.period_index(), "valid_from": F.col("loaded_at"),
                                 "valid_to": F.lead("loaded_at").over(following)})
    missing = {c: F.lit(None).cast(kind) for c, kind in {"adcode": "int", **VALUES}.items() if c not in columns}
    return found.withColumns(missing).select(*RECORD, "valid_from", "valid_to", *VALUES)


def feed_version_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All versions of the sales, search and reply records, stored as a table with one folder per feed.

    The rows current at a moment are what ingestion would have given then
    (``state_at``), so past forecasts can be repeated on what was known.
    """
    folder = f"{out_dir or new_run_dir(spark, 'feed_versions')}/versions"
    history = None
    for name in VERSIONED:
        rules = feeds.FEEDS[name]
        part = record_versions(feeds.valid_rows(feeds.read_named(spark, tables_dir, rules.table), rules), rules)
        history = part if history is None else history.unionByName(part)
    # Each task holds rows of one feed, so they need no gathering before the write.
    history.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("feed").parquet(folder)
    return spark.read.schema(history.schema).parquet(folder).select(*history.columns)


def current_at(moment: Column | datetime) -> Column:
    """Whether a version was the current one at a moment."""
    moment = moment if isinstance(moment, Column) else F.lit(moment).cast("timestamp_ntz")
    return (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))


def state_at(history: DataFrame, feed: str, moment: Column | datetime) -> DataFrame:
    """A feed's clean table as ingestion would have given it at a past moment."""
    year = (F.lit(spec.BASE_YEAR) + F.floor((F.col("mt") - 1) / 12)).cast("int")
    rows = history.where((F.col("feed") == feed) & current_at(moment))
    return rows.withColumns({"regYear": year, "regMonth": ((F.col("mt") - 1) % 12 + 1).cast("int"),
                             "loaded_at": F.col("valid_from")}).select(*feeds.FEEDS[feed].columns)
