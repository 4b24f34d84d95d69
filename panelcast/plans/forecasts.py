"""Jobs over submitted forecasts: scoring, alignment, widening, blending, stacking.

Inputs are the clean registrations and the latest submitted run per
(recipe, variant, series, month). Validation months are 2017-09 to 2017-12
(mt 21-24); horizon months 2018-01 to 2018-04 (mt 25-28).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.numeric import to_count
from panelcast.operators import ensemble as ens
from panelcast.operators import metrics
from panelcast.operators import panel as panel_ops
from panelcast.plans.ingest import CLEAN_SALES_CTES, LATEST_FORECASTS_CTES
from panelcast.plans.panel import PANEL_CTES, build_panel
from panelcast.session import checkpoint, new_run_dir
from panelcast.sources import feeds
from panelcast.sources.feeds import read_named, write_table

# ------------------------------------------------------------------ reference SQL

SCORED_CTES = f"""{CLEAN_SALES_CTES},
{LATEST_FORECASTS_CTES},
scored AS (
  SELECT f.recipe, f.variant, f.adcode, f.model, f.mt,
         CAST(round_even(CASE WHEN f.forecastVolum < 0 THEN 0 ELSE f.forecastVolum END, 0) AS DOUBLE) AS pred,
         CAST(s.salesVolume AS DOUBLE) AS actual
  FROM latest_forecasts f JOIN clean_sales s USING (adcode, model, regYear, regMonth)
  WHERE f.mt BETWEEN 21 AND 24 AND f.forecastVolum IS NOT NULL
),
model_err AS (
  SELECT recipe, variant, model, count(*) AS n_rows, sqrt(avg((pred - actual) * (pred - actual))) AS rmse,
         avg(actual) AS mean_actual,
         CASE WHEN avg(actual) = 0 THEN NULL ELSE sqrt(avg((pred - actual) * (pred - actual))) / avg(actual) END AS nrmse
  FROM scored GROUP BY recipe, variant, model
)"""

MODEL_NRMSE_SQL = f"WITH {SCORED_CTES}\nSELECT * FROM model_err"

SCORE_SUBMITTED_FORECASTS_SQL = f"""WITH {SCORED_CTES}
SELECT recipe, variant, count(nrmse) AS n_models, 1 - avg(nrmse) AS score
FROM model_err GROUP BY recipe, variant"""

FOLD_SCORE_SUMMARY_SQL = f"""WITH {SCORED_CTES},
fold_model AS (
  SELECT recipe, variant, mt,
         CASE WHEN avg(actual) = 0 THEN NULL ELSE sqrt(avg((pred - actual) * (pred - actual))) / avg(actual) END AS nrmse
  FROM scored GROUP BY recipe, variant, mt, model
),
folds AS (SELECT recipe, variant, mt, 1 - avg(nrmse) AS fold_score FROM fold_model GROUP BY recipe, variant, mt)
SELECT recipe, variant, mt, fold_score, avg(fold_score) OVER (PARTITION BY recipe) AS recipe_mean FROM folds"""

FORECAST_ACCURACY_BY_REGION_SQL = f"""WITH {SCORED_CTES},
region_err AS (
  SELECT recipe, variant, adcode, count(*) AS n_rows,
         CASE WHEN avg(actual) = 0 THEN NULL ELSE sqrt(avg((pred - actual) * (pred - actual))) / avg(actual) END AS nrmse
  FROM scored GROUP BY recipe, variant, adcode
)
SELECT recipe, variant, adcode, n_rows, nrmse,
       1 - avg(nrmse) OVER (PARTITION BY recipe, variant) AS region_score
FROM region_err"""

BEST_VARIANT_PER_MODEL_SQL = f"""WITH {SCORED_CTES},
ranked AS (
  SELECT model, recipe, variant, nrmse,
         row_number() OVER (PARTITION BY model ORDER BY nrmse, recipe, variant) AS rn
  FROM model_err WHERE nrmse IS NOT NULL
)
SELECT b.model, b.recipe AS best_recipe, b.variant AS best_variant, b.nrmse AS best_nrmse,
       r.nrmse - b.nrmse AS runner_up_gap
FROM (SELECT * FROM ranked WHERE rn = 1) b LEFT JOIN (SELECT * FROM ranked WHERE rn = 2) r USING (model)"""

SEASONAL_NAIVE_BACKTEST_SQL = f"""WITH {CLEAN_SALES_CTES},
pairs AS (
  SELECT a.model, CAST(a.salesVolume AS DOUBLE) AS actual, CAST(p.salesVolume AS DOUBLE) AS pred
  FROM clean_sales a JOIN clean_sales p ON p.adcode = a.adcode AND p.model = a.model AND p.mt = a.mt - 12
  WHERE a.mt BETWEEN 21 AND 24
),
per_model AS (
  SELECT model, count(*) AS n_rows,
         CASE WHEN avg(actual) = 0 THEN NULL ELSE sqrt(avg((pred - actual) * (pred - actual))) / avg(actual) END AS nrmse
  FROM pairs GROUP BY model
)
SELECT model, n_rows, nrmse, 1 - avg(nrmse) OVER () AS score FROM per_model"""

ALIGN_VALIDATION_FORECASTS_SQL = f"""WITH {CLEAN_SALES_CTES},
{LATEST_FORECASTS_CTES}
SELECT s.adcode, s.model, s.mt, s.salesVolume,
       max(CASE WHEN recipe = 'a' AND variant = 'ad_ry_mean' THEN forecastVolum END) AS forecastVolum_a_ad_ry_mean,
       max(CASE WHEN recipe = 'a' AND variant = 'md_ry_mean' THEN forecastVolum END) AS forecastVolum_a_md_ry_mean,
       max(CASE WHEN recipe = 'a' AND variant = 'bt_ry_mean' THEN forecastVolum END) AS forecastVolum_a_bt_ry_mean,
       max(CASE WHEN recipe = 'b' AND variant = 'ad_ry_mean' THEN forecastVolum END) AS forecastVolum_b_ad_ry_mean,
       max(CASE WHEN recipe = 'b' AND variant = 'md_ry_mean' THEN forecastVolum END) AS forecastVolum_b_md_ry_mean,
       max(CASE WHEN recipe = 'b' AND variant = 'bt_ry_mean' THEN forecastVolum END) AS forecastVolum_b_bt_ry_mean
FROM clean_sales s LEFT JOIN latest_forecasts f USING (adcode, model, regYear, regMonth)
WHERE s.mt BETWEEN 21 AND 24
GROUP BY s.adcode, s.model, s.mt, s.salesVolume"""

WIDE_BY_ID_CTES = f"""{LATEST_FORECASTS_CTES},
wide AS (
  SELECT q.id,
       max(CASE WHEN f.recipe = 'a' AND f.variant = 'ad_ry_mean' THEN f.forecastVolum END) AS forecastVolum_a_ad_ry_mean,
       max(CASE WHEN f.recipe = 'a' AND f.variant = 'md_ry_mean' THEN f.forecastVolum END) AS forecastVolum_a_md_ry_mean,
       max(CASE WHEN f.recipe = 'a' AND f.variant = 'bt_ry_mean' THEN f.forecastVolum END) AS forecastVolum_a_bt_ry_mean,
       max(CASE WHEN f.recipe = 'b' AND f.variant = 'ad_ry_mean' THEN f.forecastVolum END) AS forecastVolum_b_ad_ry_mean,
       max(CASE WHEN f.recipe = 'b' AND f.variant = 'md_ry_mean' THEN f.forecastVolum END) AS forecastVolum_b_md_ry_mean,
       max(CASE WHEN f.recipe = 'b' AND f.variant = 'bt_ry_mean' THEN f.forecastVolum END) AS forecastVolum_b_bt_ry_mean
  FROM forecast_requests q LEFT JOIN (SELECT * FROM latest_forecasts WHERE mt BETWEEN 25 AND 28) f ON f.id = q.id
  GROUP BY q.id
)"""

WIDEN_FORECASTS_SQL = f"WITH {WIDE_BY_ID_CTES}\nSELECT * FROM wide"

BLEND_RECIPE_VARIANTS_SQL = f"""WITH {WIDE_BY_ID_CTES},
floored AS (
  SELECT id,
         CASE WHEN forecastVolum_a_ad_ry_mean < 0 THEN 0 ELSE forecastVolum_a_ad_ry_mean END AS a1,
         CASE WHEN forecastVolum_a_md_ry_mean < 0 THEN 0 ELSE forecastVolum_a_md_ry_mean END AS a2,
         CASE WHEN forecastVolum_a_bt_ry_mean < 0 THEN 0 ELSE forecastVolum_a_bt_ry_mean END AS a3,
         CASE WHEN forecastVolum_b_ad_ry_mean < 0 THEN 0 ELSE forecastVolum_b_ad_ry_mean END AS b1,
         CASE WHEN forecastVolum_b_md_ry_mean < 0 THEN 0 ELSE forecastVolum_b_md_ry_mean END AS b2,
         CASE WHEN forecastVolum_b_bt_ry_mean < 0 THEN 0 ELSE forecastVolum_b_bt_ry_mean END AS b3
  FROM wide
)
SELECT 'a' AS recipe, id, CAST(round_even((a1 + a2 + a3) / 3.0, 0) AS BIGINT) AS forecastVolum FROM floored
UNION ALL
SELECT 'b', id, CAST(round_even((b1 + b2 + b3) / 3.0, 0) AS BIGINT) FROM floored"""

FORECAST_COVERAGE_SQL = f"""WITH {LATEST_FORECASTS_CTES},
pairs AS (SELECT * FROM (VALUES ('a', 'ad_ry_mean'), ('a', 'md_ry_mean'), ('a', 'bt_ry_mean'),
                                ('b', 'ad_ry_mean'), ('b', 'md_ry_mean'), ('b', 'bt_ry_mean')) t(recipe, variant)),
hz AS (SELECT * FROM latest_forecasts WHERE mt BETWEEN 25 AND 28),
matched AS (
  SELECT f.recipe, f.variant, count(DISTINCT CASE WHEN f.forecastVolum IS NOT NULL THEN q.id END) AS usable,
         count(DISTINCT CASE WHEN f.forecastVolum < 0 THEN q.id END) AS negative
  FROM hz f JOIN forecast_requests q ON q.id = f.id GROUP BY f.recipe, f.variant
),
orphans AS (
  SELECT recipe, variant, count(*) AS orphan FROM hz f
  WHERE NOT EXISTS (SELECT 1 FROM forecast_requests q WHERE q.id = f.id) GROUP BY recipe, variant
),
n_req AS (SELECT count(DISTINCT id) AS requests FROM forecast_requests)
SELECT p.recipe, p.variant, n.requests, coalesce(m.usable, 0) AS usable, coalesce(m.negative, 0) AS negative,
       n.requests - coalesce(m.usable, 0) AS missing, coalesce(o.orphan, 0) AS orphan
FROM pairs p CROSS JOIN n_req n LEFT JOIN matched m USING (recipe, variant) LEFT JOIN orphans o USING (recipe, variant)"""

WRITE_VALIDATION_FILES_SQL = f"""WITH {CLEAN_SALES_CTES},
{LATEST_FORECASTS_CTES}
SELECT f.recipe, f.variant, f.adcode, f.model, f.mt,
       CAST(round_even(CASE WHEN f.forecastVolum < 0 THEN 0 ELSE f.forecastVolum END, 0) AS BIGINT) AS forecastVolum,
       s.salesVolume
FROM latest_forecasts f LEFT JOIN clean_sales s USING (adcode, model, regYear, regMonth)
WHERE f.mt BETWEEN 21 AND 24"""

SCALE_FORECAST_STEPS_SQL = f"""WITH {LATEST_FORECASTS_CTES}
SELECT variant, id, adcode, model, mt, CAST(mt - 24 AS INTEGER) AS step,
       CAST(round_even(CASE WHEN forecastVolum < 0 THEN 0 ELSE forecastVolum END, 0) AS DOUBLE)
       * CASE mt - 24 WHEN 1 THEN 0.98 WHEN 2 THEN 1.02 ELSE 1.0 END AS scaled
FROM latest_forecasts WHERE recipe = 'b' AND mt BETWEEN 25 AND 28"""

UPDATE_TARGET_WITH_FORECAST_SQL = f"""WITH {PANEL_CTES},
{LATEST_FORECASTS_CTES}
SELECT p.adcode, p.model, p.mt,
       CASE WHEN p.mt = 25 THEN CAST(round_even(CASE WHEN f.forecastVolum < 0 THEN 0 ELSE f.forecastVolum END, 0) AS BIGINT)
            ELSE p.salesVolume END AS salesVolume
FROM panel p LEFT JOIN (SELECT * FROM latest_forecasts WHERE recipe = 'a' AND variant = 'ad_ry_mean' AND mt = 25) f
  USING (adcode, model, mt)"""


# ------------------------------------------------------------------ building blocks

def latest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.clean_feed(spark, tables_dir, "forecasts")


def stored_latest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest forecasts materialised once, for jobs that read them several times."""
    return checkpoint(latest_forecasts(spark, tables_dir))


def validation_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation-month forecasts with their clean actuals; forecasts as counts."""
    sales = ens.validation_months(feeds.clean_feed(spark, tables_dir, "sales"))
    fc = ens.validation_months(latest_forecasts(spark, tables_dir))
    return metrics.scored_rows(fc, sales)


def _with_scalar(df: DataFrame, name: str, value) -> DataFrame:
    return df.withColumn(name, F.lit(value).cast("double"))


# ------------------------------------------------------------------ jobs

def model_nrmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recipe, variant and model: normalised RMSE of the rounded validation forecasts."""
    return metrics.group_nrmse(validation_scored(spark, tables_dir), ["recipe", "variant", "model"])


def score_submitted_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recipe and variant: 1 - mean of the per-model normalised errors."""
    return metrics.score(model_nrmse(spark, tables_dir), ["recipe", "variant"])


def fold_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of each (recipe, variant, validation month) fold and the recipe's mean fold score."""
    per_model = metrics.group_nrmse(validation_scored(spark, tables_dir), ["recipe", "variant", "mt", "model"])
    folds = per_model.groupBy("recipe", "variant", "mt").agg((F.lit(1.0) - F.avg("nrmse")).alias("fold_score"))
    means = folds.groupBy("recipe").agg(F.avg("fold_score").alias("recipe_mean"))
    return folds.join(means, "recipe", "left").select("recipe", "variant", "mt", "fold_score", "recipe_mean")


def forecast_accuracy_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised error per recipe, variant and region, and the region-level score."""
    per_region = metrics.group_nrmse(validation_scored(spark, tables_dir), ["recipe", "variant", "adcode"])
    scores = per_region.groupBy("recipe", "variant").agg((F.lit(1.0) - F.avg("nrmse")).alias("region_score"))
    return (per_region.join(scores, ["recipe", "variant"], "left")
            .select("recipe", "variant", "adcode", "n_rows", "nrmse", "region_score"))


def best_variant_per_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, the recipe-variant with the smallest error and its margin over the runner-up.

    At most six candidates per model, so the per-model window is small.
    """
    errs = model_nrmse(spark, tables_dir).where(F.col("nrmse").isNotNull())
    w = Window.partitionBy("model").orderBy("nrmse", "recipe", "variant")
    ranked = errs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    return ranked.groupBy("model").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("recipe"))).alias("best_recipe"),
        F.max(F.when(F.col("_rn") == 1, F.col("variant"))).alias("best_variant"),
        F.max(F.when(F.col("_rn") == 1, F.col("nrmse"))).alias("best_nrmse"),
        (F.max(F.when(F.col("_rn") == 2, F.col("nrmse")))
         - F.max(F.when(F.col("_rn") == 1, F.col("nrmse")))).alias("runner_up_gap"))


def seasonal_naive_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the same-month-last-year forecast on the validation months, per model and overall."""
    sales = feeds.clean_feed(spark, tables_dir, "sales").select(*spec.SERIES_KEYS, "mt", "salesVolume")
    actual = sales.where(F.col("mt").between(spec.VALID_FIRST_MT, spec.VALID_LAST_MT))
    last_year = sales.where(F.col("mt").between(spec.VALID_FIRST_MT - 12, spec.VALID_LAST_MT - 12)).select(
        *spec.SERIES_KEYS, (F.col("mt") + 12).alias("mt"), F.col("salesVolume").alias("_pred"))
    rows = actual.join(last_year, [*spec.SERIES_KEYS, "mt"], "inner").select(
        "model", F.col("_pred").cast("double").alias("pred"), F.col("salesVolume").cast("double").alias("actual"))
    per_model = metrics.group_nrmse(rows, ["model"]).select("model", "n_rows", "nrmse")
    return _with_scalar(per_model, "score", metrics.total_score(per_model))


def align_validation_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six validation forecasts beside each clean validation actual, keyed by series."""
    return ens.align_validation(feeds.clean_feed(spark, tables_dir, "sales"), latest_forecasts(spark, tables_dir))


def widen_forecasts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per request id with the six horizon forecasts; writes one wide file per recipe."""
    wide = checkpoint(ens.widen_by_id(latest_forecasts(spark, tables_dir),
                                      read_named(spark, tables_dir, "forecast_requests")))
    out_dir = out_dir or new_run_dir(spark, "widen_forecasts")
    for r in spec.RECIPES:
        cols = [spec.forecast_column(r, v) for v in spec.VARIANTS]
        write_table(wide.select("id", *cols), f"{out_dir}/test_{r}")
    return wide


def write_validation_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rounded validation forecasts beside the actuals, one folder per recipe and variant."""
    sales = ens.validation_months(feeds.clean_feed(spark, tables_dir, "sales"))
    fc = ens.validation_months(latest_forecasts(spark, tables_dir))
    rows = (fc.join(sales.select(*spec.SALES_KEY, "salesVolume"), list(spec.SALES_KEY), "left")
            .select("recipe", "variant", "adcode", "model", "mt",
                    to_count("forecastVolum").alias("forecastVolum"), "salesVolume"))
    out_dir = out_dir or new_run_dir(spark, "validation_files")
    rows = checkpoint(rows)
    from panelcast.sources.sinks import write_validation
    write_validation(rows, out_dir)
    return rows


def scale_forecast_steps(spark: SparkSession, tables_dir: str, recipe: str = "b",
                         factors: Mapping[int, float] = spec.RECIPE_B_STEP_SCALE) -> DataFrame:
    """A recipe's rounded horizon forecasts scaled per step before feedback."""
    fc = ens.horizon_months(latest_forecasts(spark, tables_dir)).where(F.col("recipe") == recipe)
    return ens.scale_steps(fc, factors).select("variant", "id", "adcode", "model", "mt", "step", "scaled")


def update_target_with_forecast(spark: SparkSession, tables_dir: str, recipe: str = "a",
                                variant: str = "ad_ry_mean", step: int = 1) -> DataFrame:
    """The panel's target with one horizon month filled from a recipe-variant's forecasts."""
    panel = build_panel(spark, tables_dir)
    fc = latest_forecasts(spark, tables_dir).where((F.col("recipe") == recipe) & (F.col("variant") == variant))
    out = panel_ops.update_target(panel, fc, spec.HISTORY_LAST_MT + step)
    return out.select("adcode", "model", "mt", "salesVolume")


def forecast_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recipe-variant: requests with usable, negative or missing forecasts, and orphans."""
    requests = read_named(spark, tables_dir, "forecast_requests").select("id").distinct()
    hz = ens.horizon_months(latest_forecasts(spark, tables_dir)).select("id", "recipe", "variant", "forecastVolum")
    # Dealt by id once: a request's forecasts are then reduced, and matched, where they are.
    tasks = feeds.tasks_for(read_named(spark, tables_dir, "submitted_forecasts"))
    per_id = feeds.deal(hz, ["id"], tasks).groupBy("id", "recipe", "variant").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("forecastVolum").alias("_usable"), F.count_if(F.col("forecastVolum") < 0).alias("_negative"))
    tagged = per_id.join(requests.withColumn("_req", F.lit(True)), "id", "left")
    counts = tagged.groupBy("recipe", "variant").agg(
        F.count_if(F.col("_req") & (F.col("_usable") > 0)).alias("usable"),
        F.count_if(F.col("_req") & (F.col("_negative") > 0)).alias("negative"),
        F.sum(F.when(F.col("_req").isNull(), F.col("_rows"))).alias("orphan"))
    n_requests = requests.count()
    pairs = spark.createDataFrame([(r, v) for r in spec.RECIPES for v in spec.VARIANTS], "recipe string, variant string")
    out = pairs.join(counts, ["recipe", "variant"], "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        "recipe", "variant", F.lit(n_requests).cast("bigint").alias("requests"),
        F.coalesce("usable", z).alias("usable"), F.coalesce("negative", z).alias("negative"),
        (F.lit(n_requests) - F.coalesce("usable", z)).cast("bigint").alias("missing"),
        F.coalesce("orphan", z).alias("orphan"))


def blend_recipe_variants(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per recipe, the blended integer forecast of each request; writes the submissions."""
    requests = read_named(spark, tables_dir, "forecast_requests")
    fc = checkpoint(ens.horizon_months(latest_forecasts(spark, tables_dir)))
    blended = checkpoint(ens.blend_recipes(fc, requests))
    out_dir = out_dir or new_run_dir(spark, "blend")
    from panelcast.sources.sinks import write_submission, write_wide_forecasts
    wide = ens.widen_by_id(fc, requests)
    for r in spec.RECIPES:
        write_submission(blended.where(F.col("recipe") == r).select("id", "forecastVolum"),
                         f"{out_dir}/result_{r}")
        write_wide_forecasts(wide.select("id", *[spec.forecast_column(r, v) for v in spec.VARIANTS]),
                             f"{out_dir}/test_{r}")
    return blended


def stack_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(training rows, wide horizon forecasts by request id) for the linear stack."""
    fc = stored_latest_forecasts(spark, tables_dir)
    aligned = ens.align_validation(feeds.clean_feed(spark, tables_dir, "sales", names=False), fc)
    train = checkpoint(ens.stack_training_rows(aligned))
    wide = ens.widen_by_id(fc, read_named(spark, tables_dir, "forecast_requests"))
    return train, wide


def stack_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and six weights of the least-squares stack, with the training row count."""
    train, _ = stack_inputs(spark, tables_dir)
    intercept, weights, n = ens.fit_stack(train)
    return ens.stack_weights_table(spark, intercept, weights, n)


def stack_recipes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stacked forecast of every request id; writes the submission and the weights."""
    train, wide = stack_inputs(spark, tables_dir)
    intercept, weights, n = ens.fit_stack(train)
    out = wide.select("id", ens.apply_stack(wide, intercept, weights).alias("forecastVolum"))
    out_dir = out_dir or new_run_dir(spark, "stack")
    from panelcast.sources.sinks import write_submission
    write_submission(out, f"{out_dir}/stacked", stamp=False)
    out = spark.read.schema("id bigint, forecastVolum bigint").option("header", "true").csv(f"{out_dir}/stacked")
    write_table(ens.stack_weights_table(spark, intercept, weights, n), f"{out_dir}/weights")
    return out
