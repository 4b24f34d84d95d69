"""Report jobs: series gaps, signal coverage, late arrivals, ingestion outcomes,
column ranges and compact rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import reports as rep
from panelcast.plans.ingest import CLEAN_REPLIES_CTES, CLEAN_SALES_CTES, CLEAN_SEARCH_CTES
from panelcast.plans.panel import ENRICHED_CTES, build_cleaned_history, build_enriched
from panelcast.session import new_run_dir
from panelcast.sources import feeds
from panelcast.sources.feeds import FEEDS, checked, read_named, write_table

# ------------------------------------------------------------------ reference SQL

SERIES_GAP_REPORT_SQL = f"""WITH {CLEAN_SALES_CTES}
SELECT adcode, model, min(mt) AS first_mt, max(mt) AS last_mt, CAST(count(*) AS INTEGER) AS months_present,
       CAST(max(mt) - min(mt) + 1 - count(*) AS INTEGER) AS missing_months, max(mt) = 24 AS reaches_end
FROM clean_sales GROUP BY adcode, model"""

SIGNAL_MATCH_REPORT_SQL = f"""WITH {CLEAN_SALES_CTES},
{CLEAN_SEARCH_CTES},
{CLEAN_REPLIES_CTES},
both_sides AS (
  SELECT coalesce(s.regYear, p.regYear) AS regYear, coalesce(s.regMonth, p.regMonth) AS regMonth,
         s.adcode IS NOT NULL AS has_s, p.adcode IS NOT NULL AS has_p,
         EXISTS (SELECT 1 FROM clean_replies r WHERE r.model = s.model AND r.regYear = s.regYear
                 AND r.regMonth = s.regMonth) AS has_r
  FROM clean_sales s FULL JOIN clean_search p USING (adcode, model, regYear, regMonth)
)
SELECT regYear, regMonth, count(*) FILTER (WHERE has_s) AS sales_rows,
       count(*) FILTER (WHERE has_s AND has_p) AS with_search,
       count(*) FILTER (WHERE has_s AND has_r) AS with_replies,
       count(*) FILTER (WHERE has_p AND NOT has_s) AS search_only
FROM both_sides GROUP BY regYear, regMonth"""

YOY_GROWTH_BY_SERIES_SQL = f"""WITH {CLEAN_SALES_CTES}
SELECT a.adcode, a.model, CAST(count(*) AS INTEGER) AS months_both, CAST(sum(a.salesVolume) AS BIGINT) AS sales_first,
       CAST(sum(b.salesVolume) AS BIGINT) AS sales_second,
       CASE WHEN sum(a.salesVolume) = 0 THEN NULL ELSE sum(b.salesVolume) / sum(a.salesVolume) END AS growth
FROM clean_sales a JOIN clean_sales b
  ON a.adcode = b.adcode AND a.model = b.model AND a.regMonth = b.regMonth AND a.regYear = 2016 AND b.regYear = 2017
GROUP BY a.adcode, a.model"""

LATE_ROWS_BY_PERIOD_SQL = """WITH arrivals AS (
  SELECT 'sales' AS feed, regYear, regMonth, loaded_at FROM sales_monthly
  UNION ALL SELECT 'search', regYear, regMonth, loaded_at FROM search_monthly
  UNION ALL SELECT 'replies', regYear, regMonth, loaded_at FROM replies_monthly
),
timed AS (
  SELECT feed, regYear, regMonth,
         date_diff('microsecond', make_timestamp(regYear + CAST(regMonth = 12 AS INTEGER), regMonth % 12 + 1, 1, 0, 0, 0),
                   loaded_at) / 86400000000.0 AS d
  FROM arrivals WHERE regMonth BETWEEN 1 AND 12
)
SELECT feed, regYear, regMonth, count(*) AS rows, count(*) FILTER (WHERE d > 30) AS late_rows, max(d) AS max_delay_days
FROM timed GROUP BY feed, regYear, regMonth"""

_OUTCOME_TEMPLATE = """
{feed}_distinct AS (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL),
{feed}_checked AS (
  SELECT *, CASE WHEN NOT coalesce(regexp_full_match(lower(trim(model)), '[0-9a-f]{{16}}'), false) THEN 'bad_model'
                 WHEN NOT coalesce({period}, false) THEN 'bad_period'
                 WHEN NOT coalesce({value}, false) THEN 'bad_value' END AS reason
  FROM {feed}_distinct
),
{feed}_outcomes AS (
  SELECT '{feed}' AS feed, reason AS outcome, count(*) AS rows FROM {feed}_checked WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL SELECT '{feed}', 'repeat', sum(copies - 1) FROM {feed}_checked
  UNION ALL SELECT '{feed}', 'kept', count(*) FROM (SELECT DISTINCT {key} FROM {feed}_checked WHERE reason IS NULL)
  UNION ALL SELECT '{feed}', 'superseded',
    (SELECT count(*) FROM {feed}_checked WHERE reason IS NULL)
    - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {feed}_checked WHERE reason IS NULL))
)"""

_HIST_PERIOD = "regYear IN (2016, 2017) AND regMonth BETWEEN 1 AND 12"
_OUTCOME_CTES = ",".join([
    _OUTCOME_TEMPLATE.format(feed="sales", table="sales_monthly", period=_HIST_PERIOD,
                             value="salesVolume >= 0", key="adcode, lower(trim(model)), regYear, regMonth"),
    _OUTCOME_TEMPLATE.format(feed="search", table="search_monthly", period=_HIST_PERIOD,
                             value="popularity >= 0", key="adcode, lower(trim(model)), regYear, regMonth"),
    _OUTCOME_TEMPLATE.format(feed="replies", table="replies_monthly", period=_HIST_PERIOD,
                             value="coalesce(carCommentVolum >= 0, true) AND coalesce(newsReplyVolum >= 0, true)",
                             key="lower(trim(model)), regYear, regMonth"),
    _OUTCOME_TEMPLATE.format(feed="forecasts", table="submitted_forecasts",
                             period="(regYear = 2017 AND regMonth BETWEEN 9 AND 12) OR "
                                    "(regYear = 2018 AND regMonth BETWEEN 1 AND 4)",
                             value="recipe IN ('a', 'b') AND variant IN ('ad_ry_mean', 'md_ry_mean', 'bt_ry_mean')",
                             key="recipe, variant, adcode, lower(trim(model)), regYear, regMonth"),
])

FEED_QUALITY_REPORT_SQL = f"""WITH {_OUTCOME_CTES}
SELECT feed, outcome, CAST(rows AS BIGINT) AS rows FROM (
  SELECT * FROM sales_outcomes UNION ALL SELECT * FROM search_outcomes
  UNION ALL SELECT * FROM replies_outcomes UNION ALL SELECT * FROM forecasts_outcomes)
WHERE rows > 0"""

_RANGE_COLS = ("adcode", "regYear", "regMonth", "mt", "salesVolume", "popularity", "carCommentVolum", "newsReplyVolum")
_OWN_TYPES = {"adcode": "INT", "regYear": "INT", "regMonth": "INT", "mt": "INT"}
_RANGE_UNION = "\n  UNION ALL\n  ".join(
    f"SELECT '{c}' AS column_name, CAST(min({c}) AS BIGINT) AS min_value, CAST(max({c}) AS BIGINT) AS max_value, "
    f"'{_OWN_TYPES.get(c, 'BIGINT')}' AS own FROM enriched" for c in _RANGE_COLS)

COLUMN_RANGE_PROFILE_SQL = f"""WITH {ENRICHED_CTES},
ranges AS (
  {_RANGE_UNION}
)
SELECT column_name, min_value, max_value,
       CASE WHEN min_value IS NULL OR max_value IS NULL THEN own
            WHEN min_value > -128 AND max_value < 127 THEN 'TINYINT'
            WHEN min_value > -32768 AND max_value < 32767 THEN 'SMALLINT'
            WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'INT'
            ELSE 'BIGINT' END AS narrow_type
FROM ranges"""


# ------------------------------------------------------------------ jobs

def series_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: span, months present and months missing inside the span."""
    return rep.series_gaps(feeds.clean_feed(spark, tables_dir, "sales"))


def yoy_growth_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: 2017 over 2016 sales on the calendar months present in both years."""
    return rep.yoy_growth(feeds.clean_feed(spark, tables_dir, "sales"))


def signal_match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: how many clean registration rows find their side signals, and orphan search rows."""
    t = {f: feeds.clean_feed(spark, tables_dir, f) for f in ("sales", "search", "replies")}
    return rep.signal_matches(t["sales"], t["search"], t["replies"])


def late_rows_by_period(spark: SparkSession, tables_dir: str, threshold_days: float = 30.0) -> DataFrame:
    """Per feed and month: rows, rows arriving later than the threshold after month end, longest delay."""
    parts = [read_named(spark, tables_dir, FEEDS[f].table).select(
        F.lit(f).alias("feed"), "regYear", "regMonth", "loaded_at") for f in ("sales", "search", "replies")]
    arrivals = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rep.late_rows(arrivals, threshold_days)


def feed_quality_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows kept, superseded, repeated or quarantined per raw feed; writes the quarantined rows."""
    out_dir = out_dir or new_run_dir(spark, "feed_quality")
    rows = []
    for feed, rules in FEEDS.items():
        raw = read_named(spark, tables_dir, rules.table)
        rows += rep.outcome_counts(raw, rules)
        bad = checked(raw, rules).where(F.col("reason").isNotNull()).withColumnRenamed("reason", "outcome")
        write_table(bad, f"{out_dir}/quarantine/{feed}", ("outcome",))
    return rep.outcome_table(spark, rows)


def column_range_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range and narrowest integer type of each numeric column of the enriched history."""
    return rep.column_ranges(build_enriched(spark, tables_dir), _RANGE_COLS)


def narrow_numeric_types(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned history rewritten with each numeric column in its narrowest lossless type."""
    df = build_cleaned_history(spark, tables_dir)
    narrowed = rep.narrow_types(df)
    out_dir = out_dir or new_run_dir(spark, "narrow_types")
    write_table(narrowed, out_dir)
    return spark.read.parquet(out_dir)
