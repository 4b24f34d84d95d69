"""Panel jobs: enriched history, outlier cleaning, body types and the 28-month panel.

The chain is clean feeds -> enriched history -> outlier replacement ->
panel with horizon rows. Each job takes a Spark session and the folder of
input tables and returns a lazy DataFrame (small statistics, such as the
signal quartiles, are computed on the way).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.operators import clean as clean_ops
from panelcast.operators import panel as panel_ops
from panelcast.plans.ingest import (CLEAN_REPLIES_CTES, CLEAN_SALES_CTES, CLEAN_SEARCH_CTES,
                                    check_requests)
from panelcast.sources import feeds
from panelcast.sources.feeds import SALES, read_named
from panelcast.session import checkpoint, joined_in_place

# ------------------------------------------------------------------ reference SQL

ENRICHED_CTES = f"""{CLEAN_SALES_CTES},
{CLEAN_SEARCH_CTES},
{CLEAN_REPLIES_CTES},
enriched AS (
  SELECT s.adcode, s.model, s.province, s.bodyType, s.regYear, s.regMonth, s.mt, s.salesVolume,
         p.popularity, r.carCommentVolum, r.newsReplyVolum
  FROM clean_sales s
  LEFT JOIN clean_search p USING (adcode, model, regYear, regMonth)
  LEFT JOIN clean_replies r USING (model, regYear, regMonth)
)"""

QUARTILE_CTES = f"""{ENRICHED_CTES},
sig_raw AS (
  SELECT 'popularity' AS signal, count(popularity) AS n,
         quantile_cont(CAST(popularity AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(popularity AS DOUBLE), 0.75) AS q3 FROM enriched
  UNION ALL
  SELECT 'carCommentVolum', count(carCommentVolum),
         quantile_cont(CAST(carCommentVolum AS DOUBLE), 0.25),
         quantile_cont(CAST(carCommentVolum AS DOUBLE), 0.75) FROM enriched
  UNION ALL
  SELECT 'newsReplyVolum', count(newsReplyVolum),
         quantile_cont(CAST(newsReplyVolum AS DOUBLE), 0.25),
         quantile_cont(CAST(newsReplyVolum AS DOUBLE), 0.75) FROM enriched
),
sig_stats AS (
  SELECT signal, n, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
         (q1 + q3) / 2 AS midhinge
  FROM sig_raw
),
replaced AS (
  SELECT e.adcode, e.model, e.regYear, e.regMonth, e.mt, e.salesVolume,
         CASE WHEN e.popularity IS NULL THEN NULL
              WHEN e.popularity BETWEEN a.lower_fence AND a.upper_fence THEN CAST(e.popularity AS DOUBLE)
              ELSE a.midhinge END AS popularity,
         CASE WHEN e.carCommentVolum IS NULL THEN NULL
              WHEN e.carCommentVolum BETWEEN b.lower_fence AND b.upper_fence THEN CAST(e.carCommentVolum AS DOUBLE)
              ELSE b.midhinge END AS carCommentVolum,
         CASE WHEN e.newsReplyVolum IS NULL THEN NULL
              WHEN e.newsReplyVolum BETWEEN c.lower_fence AND c.upper_fence THEN CAST(e.newsReplyVolum AS DOUBLE)
              ELSE c.midhinge END AS newsReplyVolum
  FROM enriched e,
       (SELECT * FROM sig_stats WHERE signal = 'popularity') a,
       (SELECT * FROM sig_stats WHERE signal = 'carCommentVolum') b,
       (SELECT * FROM sig_stats WHERE signal = 'newsReplyVolum') c
)"""

BODY_TYPE_CTES = """
bt_votes AS (
  SELECT model, mt, bodyType, count(*) AS n FROM clean_sales WHERE bodyType IS NOT NULL GROUP BY ALL
),
bt_first AS (
  SELECT model, bodyType FROM (
    SELECT model, bodyType, row_number() OVER (PARTITION BY model ORDER BY mt, n DESC, bodyType) AS rn
    FROM bt_votes) WHERE rn = 1
),
body_types AS (
  SELECT m.model, f.bodyType, m.n_types
  FROM (SELECT model, CAST(count(DISTINCT bodyType) AS INTEGER) AS n_types FROM clean_sales GROUP BY model) m
  LEFT JOIN bt_first f USING (model)
)"""

PANEL_CTES = f"""{QUARTILE_CTES},
{BODY_TYPE_CTES},
req_flags AS (
  SELECT r.*,
         (regYear = 2018 AND regMonth BETWEEN 1 AND 4)
         AND coalesce(regexp_full_match(model, '[0-9a-f]{{16}}'), false)
         AND NOT coalesce(id > min(id) OVER (PARTITION BY adcode, model, regYear, regMonth), false) AS valid
  FROM (SELECT id, adcode, lower(trim(model)) AS model, regYear, regMonth,
               CAST((regYear - 2016) * 12 + regMonth AS INTEGER) AS mt FROM forecast_requests) r
),
panel AS (
  SELECT CAST(0 AS BIGINT) AS id, h.adcode, h.model, h.regYear, h.regMonth, h.mt,
         CAST(h.regYear + h.regMonth AS INTEGER) AS date_, bt.bodyType, h.salesVolume,
         h.popularity, h.carCommentVolum, h.newsReplyVolum
  FROM replaced h LEFT JOIN body_types bt USING (model)
  UNION ALL
  SELECT q.id, q.adcode, q.model, q.regYear, q.regMonth, q.mt, CAST(q.regYear + q.regMonth AS INTEGER),
         bt.bodyType, CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
  FROM req_flags q LEFT JOIN body_types bt USING (model)
  WHERE q.valid
)"""

ENRICHED_HISTORY_SQL = f"WITH {ENRICHED_CTES}\nSELECT * FROM enriched"
SIGNAL_QUARTILES_SQL = f"WITH {QUARTILE_CTES}\nSELECT * FROM sig_stats"
REPLACE_SIGNAL_OUTLIERS_SQL = f"WITH {QUARTILE_CTES}\nSELECT * FROM replaced"
FIRST_BODY_TYPE_SQL = f"WITH {CLEAN_SALES_CTES},\n{BODY_TYPE_CTES}\nSELECT model, bodyType, n_types FROM body_types"
BODY_TYPE_CONFLICTS_SQL = f"""WITH {CLEAN_SALES_CTES},
{BODY_TYPE_CTES}
SELECT v.model, CAST(count(DISTINCT v.bodyType) AS INTEGER) AS n_types,
       list_sort(list(DISTINCT v.bodyType) FILTER (WHERE v.bodyType IS NOT NULL)) AS types,
       count(v.bodyType) AS rows, any_value(bt.bodyType) AS chosen
FROM sales_valid v LEFT JOIN body_types bt USING (model)
GROUP BY v.model
HAVING count(DISTINCT v.bodyType) > 1"""
APPEND_HORIZON_ROWS_SQL = f"WITH {PANEL_CTES}\nSELECT * FROM panel"
TIME_SPLIT_ROLES_SQL = f"""WITH {PANEL_CTES}
SELECT CAST(t.target_mt AS INTEGER) AS target_mt, p.adcode, p.model, p.mt,
       p.mt <= t.target_mt - 5 AS in_train, p.mt = t.target_mt - 4 AS in_valid,
       p.mt <= t.target_mt - 1 AS in_refit, p.mt = t.target_mt AS in_test
FROM panel p JOIN (VALUES (25), (26), (27), (28)) t(target_mt) ON p.mt <= t.target_mt"""


# ------------------------------------------------------------------ building blocks

def clean_tables(spark: SparkSession, tables_dir: str, names: bool = True) -> dict[str, DataFrame]:
    """Clean sales, search and replies (lazy)."""
    return {f: feeds.clean_feed(spark, tables_dir, f, names) for f in ("sales", "search", "replies")}


def build_enriched(spark: SparkSession, tables_dir: str, names: bool = True) -> DataFrame:
    return panel_ops.enrich(**clean_tables(spark, tables_dir, names))


def stored_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows without region names, stored for the steps that read them several times.

    The feeds are dealt once, by model, which serves both joins at any size. A
    model has at most one series per region, so no task gets much more than others.
    """
    raw = {f: read_named(spark, tables_dir, feeds.FEEDS[f].table) for f in ("sales", "search", "replies")}
    tasks = max((feeds.tasks_for(r) or 0 for r in raw.values())) or None
    clean = {}
    for feed, rows in raw.items():
        rules = feeds.without_names(feeds.FEEDS[feed])
        clean[feed] = feeds.reduce_latest(feeds.valid_rows(rows, rules), rules, tasks=tasks, dealt_by=("model",))
    with joined_in_place(spark):
        return checkpoint(panel_ops.enrich(**clean))


def build_cleaned_history(spark: SparkSession, tables_dir: str, approx: bool = False) -> DataFrame:
    """Enriched history with side-signal outliers replaced by the midhinge.

    The enriched rows are read twice (statistics, then replacement), so
    they are materialised once in the checkpoint folder.
    """
    return clean_history(stored_enriched(spark, tables_dir), approx)


def clean_history(enriched: DataFrame, approx: bool = False) -> DataFrame:
    """As ``build_cleaned_history``, from stored enriched rows."""
    stats = clean_ops.collect_stats(clean_ops.signal_quartiles(enriched, approx=approx))
    out = clean_ops.replace_outliers(enriched, stats)
    return out.select("adcode", "model", "regYear", "regMonth", "mt", "salesVolume", *spec.SIGNALS)


def build_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 28-month panel: cleaned history plus valid requests, one body type per model.

    Enriched rows are the clean sales with their signals, so they are stored
    once for all three uses: history, body types and the requests' check.
    """
    enriched = stored_enriched(spark, tables_dir)
    requests = check_requests(read_named(spark, tables_dir, "forecast_requests"), enriched)
    return panel_ops.append_horizon(clean_history(enriched), requests, panel_ops.first_body_type(enriched))


def build_panel_before(spark: SparkSession, tables_dir: str, first_mt: int, steps: int = spec.HORIZON_STEPS) -> DataFrame:
    """The panel as it would be built to forecast ``steps`` months from ``first_mt`` on.

    History, outlier statistics and body types come from earlier months only.
    The rows to forecast are the series-months with registrations; their
    target, signals and id are NULL.
    """
    enriched = stored_enriched(spark, tables_dir)
    return panel_to_forecast(enriched, enriched, first_mt, steps)


def panel_to_forecast(enriched: DataFrame, sales: DataFrame, first_mt: int, steps: int) -> DataFrame:
    """The panel from stored ``enriched`` rows before ``first_mt``, with an empty row for each row of ``sales`` in the months to forecast."""
    known = enriched.where(F.col("mt") < first_mt)
    asked = sales.where(F.col("mt").between(first_mt, first_mt + steps - 1)).select(
        F.lit(None).cast("bigint").alias("id"), "adcode", "model", "regYear", "regMonth", "mt", F.lit(True).alias("valid"))
    return panel_ops.append_horizon(clean_history(known), asked, panel_ops.first_body_type(known))


def build_sales_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 28-month panel with empty side signals, for jobs that need keys, sales and body types only."""
    sales = feeds.clean_feed(spark, tables_dir, "sales", names=False)
    history = sales.withColumns({s: F.lit(None).cast("double") for s in spec.SIGNALS})
    requests = check_requests(read_named(spark, tables_dir, "forecast_requests"), sales)
    return panel_ops.append_horizon(history, requests, panel_ops.first_body_type(sales))


# ------------------------------------------------------------------ jobs

def enriched_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean registration row with its popularity and comment counts."""
    return build_enriched(spark, tables_dir)


def signal_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles, 1.5-IQR fences and midhinge of the three side signals."""
    return clean_ops.signal_quartiles(build_enriched(spark, tables_dir))


def approx_signal_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles and fences, for signals too large for exact percentiles."""
    return clean_ops.signal_quartiles(build_enriched(spark, tables_dir), approx=True)


def replace_signal_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched history with out-of-fence signal values replaced by the midhinge."""
    return build_cleaned_history(spark, tables_dir)


def approx_outlier_replacement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As replace_signal_outliers, with sketch-based quartiles."""
    return build_cleaned_history(spark, tables_dir, approx=True).drop("mt", "salesVolume")


def first_body_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One body type per model from its earliest clean rows, with the count of distinct types."""
    return panel_ops.first_body_type(feeds.clean_feed(spark, tables_dir, "sales"))


def body_type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models whose valid registration rows disagree on body type."""
    raw = read_named(spark, tables_dir, "sales_monthly")
    valid = feeds.valid_rows(raw, SALES)
    chosen = panel_ops.first_body_type(feeds.reduce_latest(valid, SALES))
    return panel_ops.body_type_conflicts(valid, chosen)


def append_horizon_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 28-month panel with request ids and empty targets on horizon rows."""
    return build_panel(spark, tables_dir)


def time_split_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, validation, refit and test flags of each panel row per horizon month."""
    return panel_ops.time_split_roles(build_sales_panel(spark, tables_dir))


def history_of(panel: DataFrame, first_mt: int = spec.HORIZON_FIRST_MT) -> DataFrame:
    """The rows before the first month to forecast."""
    return panel.where(F.col("mt") < first_mt)
