"""Choosing and reading the submission: candidates scored on unseen months, completed, and totalled by segment.

The candidates are each recipe's blend (``blend_a``, ``blend_b``) and the
linear stack of all six recipe variants (``stack``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.numeric import non_negative, ratio
from panelcast.operators import ensemble as ens
from panelcast.operators import metrics
from panelcast.operators import panel as panel_ops
from panelcast.operators.joins import join_small
from panelcast.plans.forecasts import BLEND_RECIPE_VARIANTS_SQL, stack_inputs
from panelcast.plans.ingest import CLEAN_SALES_CTES, VALIDATE_REQUESTS_SQL, check_requests
from panelcast.plans.panel import BODY_TYPE_CTES
from panelcast.session import checkpoint, new_run_dir
from panelcast.sources import feeds
from panelcast.sources.sinks import write_submission

BLENDS = {f"blend_{r}": [spec.forecast_column(r, v) for v in spec.VARIANTS] for r in spec.RECIPES}
CANDIDATES = (*BLENDS, "stack")
#: Which of body type and region each level of the outlook keeps apart.
LEVELS = {"market": (), "body_type": ("bodyType",), "region": ("adcode",), "body_type_region": ("bodyType", "adcode")}

#: The outlook of the two blends; a least-squares stack has no SQL.
BLEND_OUTLOOK_SQL = f"""WITH {CLEAN_SALES_CTES},
{BODY_TYPE_CTES},
asked AS (
  SELECT s.recipe AS submission, q.mt, b.bodyType, q.adcode, s.forecastVolum AS forecast, y.salesVolume AS year_ago
  FROM ({VALIDATE_REQUESTS_SQL}) q JOIN ({BLEND_RECIPE_VARIANTS_SQL}) s USING (id)
  LEFT JOIN body_types b ON b.model = q.model
  LEFT JOIN clean_sales y ON y.adcode = q.adcode AND y.model = q.model AND y.mt = q.mt - 12
  WHERE q.valid
),
levelled AS (
  SELECT submission, mt, level, CASE WHEN level LIKE 'body_type%' THEN bodyType END AS bodyType,
         CASE WHEN level LIKE '%region' THEN adcode END AS adcode, forecast,
         CASE WHEN year_ago IS NOT NULL THEN forecast END AS compared, CASE WHEN forecast IS NOT NULL THEN year_ago END AS year_ago
  FROM asked CROSS JOIN (VALUES ('market'), ('body_type'), ('region'), ('body_type_region')) l(level)
)
SELECT submission, mt, level, bodyType, adcode, count(*) AS requests, count(*) - count(forecast) AS missing,
       CAST(sum(forecast) AS BIGINT) AS forecastVolum,
       CASE WHEN sum(year_ago) <> 0 THEN CAST(sum(compared) AS DOUBLE) / CAST(sum(year_ago) AS DOUBLE) - 1 END AS growth
FROM levelled GROUP BY ALL"""


def candidate_forecasts(stacked: Column) -> dict[str, Column]:
    """Each candidate's whole-number forecast of a row that holds the six variants' forecasts."""
    return {name: ens.blend_mean(columns) for name, columns in BLENDS.items()} | {"stack": stacked}


def _one_row_each(values: Mapping[str, Column], name: str, value: str) -> Column:
    return F.inline(F.array(*[F.struct(F.lit(k).alias(name), v.alias(value)) for k, v in values.items()]))


def holdout_scores(rows: DataFrame) -> DataFrame:
    """Each candidate's score per month, where the stack is fitted to the months before it only.

    ``rows`` have an actual and all six forecasts. The first month has none
    before it, so it is not scored.
    """
    stacked = F.lit(None).cast("bigint")
    for month in range(spec.VALID_FIRST_MT + 1, spec.VALID_LAST_MT + 1):
        intercept, weights, _ = ens.fit_stack(rows.where(F.col("mt") < month))
        stacked = F.when(F.col("mt") == month, ens.apply_stack(rows, intercept, weights)).otherwise(stacked)
    tried = rows.where(F.col("mt") > spec.VALID_FIRST_MT).select(
        "model", F.col("mt").alias("valid_mt"), F.col("salesVolume").cast("double").alias("actual"),
        _one_row_each({k: non_negative(v) for k, v in candidate_forecasts(stacked).items()}, "candidate", "pred"))
    errors = metrics.group_nrmse(tried.where(F.col("pred").isNotNull()), ["candidate", "valid_mt", "model"])
    folds = errors.groupBy("candidate", "valid_mt").agg(F.sum("n_rows").alias("n_rows"), (F.lit(1.0) - F.avg("nrmse")).alias("score"))
    return folds.withColumn("mean_score", F.avg("score").over(Window.partitionBy("candidate")))


def stack_holdout_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the stack forecasts months it was not fitted to, beside both blends."""
    return holdout_scores(stack_inputs(spark, tables_dir)[0])


def ranked_candidates(scores: Mapping[str, float | None]) -> list[str]:
    """Candidates by mean score, best first; those without a score last, ties in their usual order."""
    return sorted(CANDIDATES, key=lambda c: (scores.get(c) is None, -(scores.get(c) or 0.0)))


def complete_submission(wide: DataFrame, stacked: Column, ranked: list[str]) -> DataFrame:
    """Per request the best-ranked candidate that has a forecast, and which one it is.

    Where none has, the mean of whatever variants did forecast the request
    stands in, or 0.
    """
    values = candidate_forecasts(stacked)
    chosen = F.coalesce(*[F.when(values[c].isNotNull(), F.struct(F.lit(c).alias("candidate"), non_negative(values[c]).alias("value"))) for c in ranked])
    present = F.array_compact(F.array(*[non_negative(c) for c in spec.FORECAST_COLUMNS]))
    mean = F.try_divide(F.aggregate(present, F.lit(0.0), lambda total, v: total + v), F.size(present))
    return wide.select("id", chosen.alias("_best"), F.bround(mean, 0).alias("_mean")).select(
        "id", F.coalesce("_best.value", "_mean", F.lit(0.0)).cast("bigint").alias("forecastVolum"), F.col("_best.candidate").alias("candidate"))


def final_submission(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The submission to hand in: a forecast for every request, from the candidate that does best on unseen months.

    Writes the file (id, forecastVolum).
    """
    train, wide = stack_inputs(spark, tables_dir)
    scores = {r.candidate: r.mean_score for r in holdout_scores(train).select("candidate", "mean_score").distinct().collect()}
    intercept, weights, _ = ens.fit_stack(train)
    out = checkpoint(complete_submission(wide, ens.apply_stack(wide, intercept, weights), ranked_candidates(scores)))
    write_submission(out, f"{out_dir or new_run_dir(spark, 'final_submission')}/submission", stamp=False)
    return out


def segment_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and forecast totals of each submission by month and segment, with growth over the year before.

    Levels are the whole market, body types, regions and both together.
    Growth compares only requests that have a forecast and sales in the same
    month of the year before. Rows are totalled at the finest level first, so
    the other levels read the small totals.
    """
    train, wide = stack_inputs(spark, tables_dir)
    intercept, weights, _ = ens.fit_stack(train)
    values = candidate_forecasts(ens.apply_stack(wide, intercept, weights))
    forecasts = wide.select("id", _one_row_each({k.removeprefix("blend_"): v for k, v in values.items()}, "submission", "forecast"))
    sales = checkpoint(feeds.clean_feed(spark, tables_dir, "sales", names=False))
    asked = check_requests(feeds.read_named(spark, tables_dir, "forecast_requests"), sales).where("valid").select("id", *spec.SERIES_KEYS, "mt")
    year_ago = sales.select(*spec.SERIES_KEYS, (F.col("mt") + 12).alias("mt"), F.col("salesVolume").alias("year_ago"))
    asked = join_small(asked.join(year_ago, [*spec.SERIES_KEYS, "mt"], "left"),
                       panel_ops.first_body_type(sales).select("model", "bodyType"), ["model"], "left")
    finest = asked.join(forecasts, "id").groupBy("submission", "mt", "bodyType", "adcode").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("forecast").isNull()).alias("missing"), F.sum("forecast").alias("forecastVolum"),
        F.sum(F.when(F.col("year_ago").isNotNull(), F.col("forecast"))).alias("compared"),
        F.sum(F.when(F.col("forecast").isNotNull(), F.col("year_ago"))).alias("year_ago"))
    totals = ("requests", "missing", "forecastVolum", "compared", "year_ago")
    kinds = {"bodyType": "string", "adcode": "int"}
    segments = F.inline(F.array(*[
        F.struct(F.lit(level).alias("level"), *[(F.col(c) if c in kept else F.lit(None).cast(kind)).alias(c) for c, kind in kinds.items()])
        for level, kept in LEVELS.items()]))
    by_level = finest.select("submission", "mt", *totals, segments).groupBy("submission", "mt", "level", *kinds).agg(
        *[F.sum(c).alias(c) for c in totals])
    return by_level.select("submission", "mt", "level", *kinds, "requests", "missing", "forecastVolum",
                           (ratio("compared", "year_ago") - 1).alias("growth"))
