"""Recursive multi-step forecasting with feedback.

For each horizon month in turn a forecaster predicts that month from the
panel as it stands, the prediction is floored at 0, rounded half to even
and optionally scaled, and the result is stored as that month's target, so
later months read it both as a lag and as a training label.

Storage (all under one run folder in the shared checkpoint folder):

* ``base``       the starting panel, written once;
* ``step=<s>``   the horizon rows of month ``s`` with the fed-back target.

The current panel is ``base`` without the finished months plus the stored
steps. Every step reads only written tables, so the plan never grows with
the number of steps, and a restart resumes after the last finished month:
a step whose folder is complete is not recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.numeric import to_count
from panelcast.session import is_complete, new_run_dir

# forecaster(panel, target_mt) -> DataFrame(adcode, model, mt, raw)
Forecaster = Callable[[DataFrame, int], DataFrame]

STEP_COLUMNS = ("id", "adcode", "model", "mt", "step", "raw", "forecastVolum")

PANEL_COLUMNS = ("id", "adcode", "model", "regYear", "regMonth", "mt", "target")


def seasonal_mean_forecaster(panel: DataFrame, target_mt: int, target: str = "target",
                             lags: tuple[int, ...] = (1, 12)) -> DataFrame:
    """Mean of the series' existing non-null values ``lags`` months before the target month.

    Reads only the needed months, joined on the series key.
    """
    keys = list(spec.SERIES_KEYS)
    rows = panel.where(F.col("mt") == target_mt).select(*keys, "mt")
    total, count = F.lit(0.0), F.lit(0)
    for k in lags:
        prev = panel.where(F.col("mt") == target_mt - k).select(*keys, F.col(target).alias(f"_v{k}"))
        rows = rows.join(prev, keys, "left")
        total = total + F.coalesce(F.col(f"_v{k}"), F.lit(0.0))
        count = count + F.col(f"_v{k}").isNotNull().cast("int")
    raw = F.when(count > 0, total / count)
    return rows.select(*keys, "mt", raw.alias("raw"))


def _factor(step: int, scale: Mapping[int, float] | None) -> float:
    return float((scale or {}).get(step, 1.0))


def run_recursive(spark: SparkSession, panel: DataFrame, forecaster: Forecaster, run_dir: str | None = None,
                  steps: int = spec.HORIZON_STEPS, scale: Mapping[int, float] | None = None,
                  target: str = "salesVolume", first_mt: int = spec.HORIZON_FIRST_MT) -> DataFrame:
    """Forecast ``steps`` months recursively; return the stored step rows.

    ``panel`` needs id, adcode, model, regYear, regMonth, mt and ``target``;
    the horizon rows hold a NULL target. The stored target is DOUBLE,
    because scaled feedback is fractional.
    """
    run_dir = run_dir or new_run_dir(spark, "recursive_forecast")
    base_dir = f"{run_dir}/base"
    if not is_complete(spark, base_dir):
        base = panel.select("id", "adcode", "model", "regYear", "regMonth", "mt",
                            F.col(target).cast("double").alias("target"))
        base.write.mode("overwrite").parquet(base_dir)
    done = []
    for s in range(1, steps + 1):
        mt = first_mt + s - 1
        step_dir = f"{run_dir}/step={s}"
        if not is_complete(spark, step_dir):
            current = current_panel(spark, run_dir, done, first_mt)
            raw = forecaster(current, mt)
            rows = current.where(F.col("mt") == mt).select("id", *spec.SERIES_KEYS, "mt")
            fed = (rows.join(raw.select(*spec.SERIES_KEYS, "mt", "raw"), [*spec.SERIES_KEYS, "mt"], "left")
                   .withColumn("step", F.lit(s))
                   .withColumn("forecastVolum", to_count("raw").cast("double") * F.lit(_factor(s, scale))))
            fed.select(*STEP_COLUMNS).write.mode("overwrite").parquet(step_dir)
        done.append(s)
    return read_steps(spark, run_dir, done)


def read_steps(spark: SparkSession, run_dir: str, steps) -> DataFrame:
    parts = [spark.read.parquet(f"{run_dir}/step={s}").select(*STEP_COLUMNS) for s in steps]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def current_panel(spark: SparkSession, run_dir: str, done, first_mt: int = spec.HORIZON_FIRST_MT) -> DataFrame:
    """The stored panel with the finished months' fed-back targets."""
    base = spark.read.parquet(f"{run_dir}/base")
    if not done:
        return base
    done_mts = [first_mt + s - 1 for s in done]
    steps = read_steps(spark, run_dir, done).select("id", "adcode", "model", "mt",
                                                    F.col("forecastVolum").alias("target"))
    filled = (base.where(F.col("mt").isin(done_mts)).drop("target")
              .join(steps.drop("id"), [*spec.SERIES_KEYS, "mt"], "left"))
    return base.where(~F.col("mt").isin(done_mts)).unionByName(filled.select(*PANEL_COLUMNS))


def recursive_naive_forecast(spark: SparkSession, tables_dir: str, scale: Mapping[int, float] | None = None,
                             run_dir: str | None = None) -> DataFrame:
    """Seasonal-mean forecasts of 2018-01 to 2018-04, fed back month by month.

    ``scale`` (for instance recipe B's 0.98 and 1.02 for steps 1 and 2)
    multiplies the rounded forecast before feedback.
    """
    from panelcast.plans.panel import build_panel
    steps = run_recursive(spark, build_panel(spark, tables_dir), seasonal_mean_forecaster, run_dir, scale=scale)
    return steps.select("id", "adcode", "model", "mt", "step", "forecastVolum",
                        F.bround("forecastVolum", 0).cast("bigint").alias("submitted"))


def _naive_sql(scale: Mapping[int, float] | None = None) -> str:
    from panelcast.plans.panel import PANEL_CTES
    parts = [f"WITH {PANEL_CTES},",
             "b0 AS (SELECT id, adcode, model, mt, CAST(salesVolume AS DOUBLE) AS target FROM panel),"]
    for s in range(1, spec.HORIZON_STEPS + 1):
        mt = spec.HISTORY_LAST_MT + s
        prev = f"b{s - 1}"
        parts.append(f"""s{s} AS (
  SELECT h.id, h.adcode, h.model, h.mt, {s} AS step,
         CASE WHEN p1.target IS NULL AND p12.target IS NULL THEN NULL
              ELSE (coalesce(p1.target, 0) + coalesce(p12.target, 0))
                   / (CAST(p1.target IS NOT NULL AS INTEGER) + CAST(p12.target IS NOT NULL AS INTEGER)) END AS raw
  FROM {prev} h
  LEFT JOIN {prev} p1 ON p1.adcode = h.adcode AND p1.model = h.model AND p1.mt = h.mt - 1
  LEFT JOIN {prev} p12 ON p12.adcode = h.adcode AND p12.model = h.model AND p12.mt = h.mt - 12
  WHERE h.mt = {mt}
),
f{s} AS (SELECT *, round_even(CASE WHEN raw < 0 THEN 0 ELSE raw END, 0) * {_factor(s, scale)!r} AS fed FROM s{s}),
b{s} AS (
  SELECT b.id, b.adcode, b.model, b.mt, CASE WHEN b.mt = {mt} THEN f.fed ELSE b.target END AS target
  FROM {prev} b LEFT JOIN f{s} f USING (adcode, model, mt)
),""")
    parts[-1] = parts[-1].rstrip(",")
    union = "\nUNION ALL\n".join(
        f"SELECT id, adcode, model, mt, step, fed AS forecastVolum, CAST(round_even(fed, 0) AS BIGINT) AS submitted "
        f"FROM f{s}" for s in range(1, spec.HORIZON_STEPS + 1))
    return "\n".join(parts) + "\n" + union


RECURSIVE_NAIVE_FORECAST_SQL = _naive_sql()
