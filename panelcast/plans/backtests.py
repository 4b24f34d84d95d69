"""Backtests of the recursion as it is used: several months ahead, from what was known before them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.numeric import to_count
from panelcast.operators import metrics
from panelcast.operators.panel import enrich
from panelcast.plans import recipes, recursive, versions
from panelcast.plans.folds import cutoff
from panelcast.plans.panel import build_panel_before, panel_to_forecast
from panelcast.session import checkpoint, is_complete, new_run_dir
from panelcast.sources import feeds


def _stored_panel(spark: SparkSession, tables_dir: str, first_mt: int, run_dir: str) -> DataFrame:
    folder = f"{run_dir}/panel"
    if not is_complete(spark, folder):
        build_panel_before(spark, tables_dir, first_mt).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def _with_step_scores(spark: SparkSession, tables_dir: str, forecasts: DataFrame, by: Sequence[str], first_mt: int) -> DataFrame:
    """Forecasts from ``first_mt`` on beside what was registered, with the score of each step ahead on each of its rows."""
    sales = feeds.clean_feed(spark, tables_dir, "sales", names=False)
    actual = sales.where(F.col("mt") >= first_mt).select(*spec.SERIES_KEYS, "mt", "salesVolume")
    rows = forecasts.join(actual, [*spec.SERIES_KEYS, "mt"])
    pairs = rows.where(F.col("forecastVolum").isNotNull()).select(
        *by, "step", "model", to_count("forecastVolum").cast("double").alias("pred"), F.col("salesVolume").cast("double").alias("actual"))
    scores = metrics.score(metrics.group_nrmse(pairs, [*by, "step", "model"]), [*by, "step"], name="step_score")
    return rows.join(scores.drop("n_models"), [*by, "step"], "left").select(
        *by, *spec.SERIES_KEYS, "mt", "step", "salesVolume", "forecastVolum", "step_score")


def naive_horizon_backtest(spark: SparkSession, tables_dir: str, first_mt: int = spec.VALID_FIRST_MT, run_dir: str | None = None) -> DataFrame:
    """How well the seasonal mean, fed back month by month, forecasts the four months from ``first_mt`` on.

    A series without a value one or twelve months before has no forecast.
    """
    run_dir = run_dir or new_run_dir(spark, "naive_backtest")
    steps = recursive.run_recursive(spark, _stored_panel(spark, tables_dir, first_mt, run_dir), recursive.seasonal_mean_forecaster,
                                    f"{run_dir}/steps", first_mt=first_mt)
    return _with_step_scores(spark, tables_dir, steps.select(*spec.SERIES_KEYS, "mt", "step", "forecastVolum"), [], first_mt)


def horizon_backtest(spark: SparkSession, tables_dir: str, both: Sequence[recipes.Recipe] = tuple(recipes.RECIPES.values()),
                     variants: Sequence[str] = spec.VARIANTS, first_mt: int = spec.VALID_FIRST_MT, run_dir: str | None = None) -> DataFrame:
    """Both recipes run four months ahead from ``first_mt``, each forecast fed back, and scored by step.

    At the recipes' full settings this takes hours; a run stopped halfway
    continues from ``run_dir``.
    """
    run_dir = run_dir or new_run_dir(spark, "horizon_backtest")
    panel = _stored_panel(spark, tables_dir, first_mt, run_dir)
    parts = [run.steps.select(F.lit(run.recipe).alias("recipe"), F.lit(run.variant).alias("variant"), *spec.SERIES_KEYS, "mt", "step", "forecastVolum")
             for recipe in both for run in recipes.run_panel(spark, panel, recipe, variants, f"{run_dir}/recipe={recipe.name}", first_mt)]
    forecasts = parts[0]
    for part in parts[1:]:
        forecasts = forecasts.unionByName(part)
    return _with_step_scores(spark, tables_dir, forecasts, ["recipe", "variant"], first_mt)


def backtest_as_known(spark: SparkSession, tables_dir: str, both: Sequence[recipes.Recipe] = tuple(recipes.RECIPES.values()),
                      variants: Sequence[str] = spec.VARIANTS, months: Sequence[int] = range(spec.VALID_FIRST_MT, spec.VALID_LAST_MT + 1),
                      delay_days: int = 30, run_dir: str | None = None) -> DataFrame:
    """Each validation month forecast from what had arrived ``delay_days`` after it began, scored against today's registrations.

    Late and restated rows change the actuals only. Each month's panel is
    stored under ``run_dir``, from which a stopped run continues. At the
    recipes' full settings this takes hours.
    """
    run_dir = run_dir or new_run_dir(spark, "backtest_as_known")
    sales = checkpoint(feeds.clean_feed(spark, tables_dir, "sales"))
    if not is_complete(spark, f"{run_dir}/feeds/versions"):
        versions.feed_version_history(spark, tables_dir, f"{run_dir}/feeds")
    history = spark.read.parquet(f"{run_dir}/feeds/versions")
    forecasts = None
    for month in months:
        folder = f"{run_dir}/month={month}"
        if not is_complete(spark, f"{folder}/panel"):
            known = {feed: versions.state_at(history, feed, cutoff(F.lit(month), delay_days)) for feed in versions.VERSIONED}
            panel_to_forecast(checkpoint(enrich(**known)), sales, month, 1).write.mode("overwrite").parquet(f"{folder}/panel")
        panel = spark.read.parquet(f"{folder}/panel")
        for recipe in both:
            for run in recipes.run_panel(spark, panel, replace(recipe, scale={}), variants, f"{folder}/recipe={recipe.name}", month, n_steps=1):
                part = run.steps.select(F.lit(run.recipe).alias("recipe"), F.lit(run.variant).alias("variant"), *spec.SERIES_KEYS, "mt",
                                        F.col("forecastVolum").cast("bigint").alias("forecastVolum"))
                forecasts = part if forecasts is None else forecasts.unionByName(part)
    rows = forecasts.join(sales.select(*spec.SERIES_KEYS, "mt", "salesVolume"), [*spec.SERIES_KEYS, "mt"])
    pairs = rows.select("recipe", "variant", "mt", "model", F.col("forecastVolum").cast("double").alias("pred"),
                        F.col("salesVolume").cast("double").alias("actual"))
    fold = ["recipe", "variant", "mt"]
    scores = metrics.score(metrics.group_nrmse(pairs, [*fold, "model"]), fold, name="fold_score").drop("n_models")
    out = checkpoint(rows.join(scores, fold).select("recipe", "variant", *spec.SERIES_KEYS, "mt", "salesVolume", "forecastVolum", "fold_score"))
    means = scores.groupBy("recipe").agg(F.avg("fold_score").alias("mean_fold_score"))
    means.write.mode("overwrite").parquet(f"{run_dir}/recipe_scores")
    return out
