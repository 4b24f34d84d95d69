"""Both recipes run in full, and a linear stack of their own forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.operators import ensemble as ens
from panelcast.operators import metrics
from panelcast.plans import recipes
from panelcast.plans.forecasts import validation_scored
from panelcast.session import checkpoint, new_run_dir
from panelcast.sources.feeds import write_table
from panelcast.sources.sinks import write_submission, write_validation, write_wide_forecasts

BOTH = tuple(recipes.RECIPES.values())
ROW = (*spec.SERIES_KEYS, "mt")


def own_forecasts(spark: SparkSession, runs: Sequence[recipes.VariantRun], in_sample: bool = False) -> DataFrame:
    """(recipe, variant, series, month, forecastVolum) of finished runs: validation months, then the months fed back."""
    out = None
    for run in runs:
        held = run.validation(spark, in_sample).select(*ROW, F.col("forecastVolum").cast("double").alias("forecastVolum"))
        part = held.unionByName(run.steps.select(*ROW, "forecastVolum")).select(
            F.lit(run.recipe).alias("recipe"), F.lit(run.variant).alias("variant"), *ROW, "forecastVolum")
        out = part if out is None else out.unionByName(part)
    return out


def stack_recipe_runs(spark: SparkSession, tables_dir: str, both: Sequence[recipes.Recipe] = BOTH, in_sample: bool = False,
                      run_dir: str | None = None) -> DataFrame:
    """Run both recipes and stack their own forecasts into one submission.

    The stack is fitted to the holdout forecasts of the validation months,
    made by models that never saw those months; with ``in_sample`` to those
    of the refits, which did. ``run_dir`` receives the validation files, each
    recipe's variants side by side and blended, the stacked submission, its
    weights and every fold's score; a stopped run continues from there. At
    the recipes' full settings this takes hours.
    """
    run_dir = run_dir or new_run_dir(spark, "stack_runs")
    runs = {r.name: recipes.run_recipe(spark, tables_dir, r, run_dir=f"{run_dir}/runs/recipe={r.name}") for r in both}
    every = [run for of_recipe in runs.values() for run in of_recipe]
    panel = spark.read.parquet(f"{run_dir}/runs/recipe={both[0].name}/panel").where(F.col("mt") >= spec.VALID_FIRST_MT)
    own = own_forecasts(spark, every, in_sample)
    rows = checkpoint(panel.select("id", *ROW, "salesVolume").join(ens.wide_forecasts(own, ROW), list(ROW), "left"))
    intercept, weights, n = ens.fit_stack(ens.stack_training_rows(ens.validation_months(rows)))
    out = checkpoint(rows.select("id", *ROW, "salesVolume", *spec.FORECAST_COLUMNS, ens.apply_stack(rows, intercept, weights).alias("stacked")))

    actual = panel.select(*ROW, "salesVolume")
    write_validation(ens.validation_months(own).join(actual, list(ROW)).select("recipe", "variant", *ROW, "forecastVolum", "salesVolume"),
                     f"{run_dir}/validation")
    asked = ens.horizon_months(out)
    for name in runs:
        columns = [spec.forecast_column(name, v) for v in spec.VARIANTS]
        write_wide_forecasts(asked.select("id", *columns), f"{run_dir}/test_{name}")
        write_submission(asked.select("id", ens.blend_mean(columns).alias("forecastVolum")), f"{run_dir}/result_{name}", stamp=False)
    write_submission(asked.select("id", F.col("stacked").alias("forecastVolum")), f"{run_dir}/stacked", stamp=False)
    write_table(ens.stack_weights_table(spark, intercept, weights, n), f"{run_dir}/weights")
    folds = every[0].folds(spark)
    for run in every[1:]:
        folds = folds.unionByName(run.folds(spark))
    means = folds.groupBy("recipe").agg(F.avg("fold_score").alias("recipe_mean"))
    write_table(folds.join(means, "recipe"), f"{run_dir}/folds")
    return out


def recipe_forecast_scores(spark: SparkSession, tables_dir: str, stacked: DataFrame | None = None) -> DataFrame:
    """Each run's own holdout forecasts scored on the series-months, and by the rules, of the submitted ones.

    ``stacked`` is the result of ``stack_recipe_runs``; without it both recipes run first.
    """
    stacked = stack_recipe_runs(spark, tables_dir) if stacked is None else stacked
    own = ens.validation_months(stacked).select(*ROW, F.inline(F.array(*[
        F.struct(F.lit(r).alias("recipe"), F.lit(v).alias("variant"), F.col(spec.forecast_column(r, v)).alias("own"))
        for r in spec.RECIPES for v in spec.VARIANTS])))
    run = ["recipe", "variant"]
    rows = checkpoint(validation_scored(spark, tables_dir).select(*run, *ROW, "pred", "actual").join(own, [*run, *ROW]))
    mine = metrics.score(metrics.group_nrmse(rows, [*run, "model"], pred="own"), run)
    theirs = metrics.score(metrics.group_nrmse(rows, [*run, "model"]), run, name="submitted_score").drop("n_models")
    return mine.join(theirs, run).select(*run, "n_models", "score", "submitted_score")
