"""Forecast tables: widening, blending, step scaling and linear stacking.

Forecasts are kept long, one row per (recipe, variant, series, month), and
widened with conditional aggregates (a pivot with fixed values, so no extra
job discovers them). Stacking is ordinary least squares through MLlib's
normal-equation solver: the 7 x 7 Gram matrix is aggregated across the
cluster and only it reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.numeric import non_negative, to_count


def wide_forecasts(forecasts: DataFrame, by: Sequence[str], pairs=None,
                   value: str = "forecastVolum") -> DataFrame:
    """One row per ``by`` with a ``forecastVolum_<recipe>_<variant>`` column per pair."""
    pairs = pairs or [(r, v) for r in spec.RECIPES for v in spec.VARIANTS]
    aggs = [F.max(F.when((F.col("recipe") == r) & (F.col("variant") == v), F.col(value)))
            .alias(spec.forecast_column(r, v)) for r, v in pairs]
    return forecasts.groupBy(*by).agg(*aggs)


def validation_months(forecasts: DataFrame) -> DataFrame:
    return forecasts.where(F.col("mt").between(spec.VALID_FIRST_MT, spec.VALID_LAST_MT))


def horizon_months(forecasts: DataFrame) -> DataFrame:
    return forecasts.where(F.col("mt").between(spec.HORIZON_FIRST_MT, spec.HORIZON_LAST_MT))


def align_validation(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Each clean validation actual beside the six raw forecasts of its series-month."""
    a = validation_months(actuals).select(*spec.SALES_KEY, "mt", "salesVolume")
    w = wide_forecasts(validation_months(forecasts), spec.SALES_KEY)
    return (a.join(w, list(spec.SALES_KEY), "left")
            .select("adcode", "model", "mt", "salesVolume", *spec.FORECAST_COLUMNS))


def widen_by_id(forecasts: DataFrame, requests: DataFrame, pairs=None) -> DataFrame:
    """One row per request id with the horizon forecasts carrying that id."""
    pairs = pairs or [(r, v) for r in spec.RECIPES for v in spec.VARIANTS]
    w = wide_forecasts(horizon_months(forecasts).where(F.col("id").isNotNull()), ["id"], pairs)
    cols = [spec.forecast_column(r, v) for r, v in pairs]
    return requests.select("id").join(w, "id", "left").select("id", *cols)


def blend_mean(cols: Sequence[str]) -> Column:
    """Mean of the floored forecasts, rounded half to even; NULL if any is missing."""
    total = None
    for c in cols:
        v = non_negative(c)
        total = v if total is None else total + v
    return F.bround(total / F.lit(float(len(cols))), 0).cast("bigint")


def blend_recipes(forecasts: DataFrame, requests: DataFrame, recipes=spec.RECIPES,
                  variants=spec.VARIANTS) -> DataFrame:
    """(recipe, id, forecastVolum): per recipe, the blended integer forecast of each request."""
    pairs = [(r, v) for r in recipes for v in variants]
    wide = widen_by_id(forecasts, requests, pairs)
    parts = [wide.select(F.lit(r).alias("recipe"), "id",
                         blend_mean([spec.forecast_column(r, v) for v in variants]).alias("forecastVolum"))
             for r in recipes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scale_steps(forecasts: DataFrame, factors: Mapping[int, float] = spec.RECIPE_B_STEP_SCALE,
                first_mt: int = spec.HORIZON_FIRST_MT) -> DataFrame:
    """Rounded horizon forecasts times a per-step factor (default 1); stays fractional."""
    step = (F.col("mt") - first_mt + 1).cast("int")
    pairs = []
    for k, v in sorted(factors.items()):
        pairs += [F.lit(int(k)), F.lit(float(v))]
    factor = F.coalesce(F.try_element_at(F.create_map(*pairs), step), F.lit(1.0)) if pairs else F.lit(1.0)
    return (forecasts.withColumn("step", step)
            .withColumn("scaled", to_count("forecastVolum").cast("double") * factor))


def stack_training_rows(aligned: DataFrame, cols: Sequence[str] = spec.FORECAST_COLUMNS,
                        label: str = "salesVolume") -> DataFrame:
    """Aligned rows with an actual and every input forecast present."""
    cond = F.col(label).isNotNull()
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return aligned.where(cond)


def fit_stack(train: DataFrame, cols: Sequence[str] = spec.FORECAST_COLUMNS,
              label: str = "salesVolume") -> tuple[float | None, list[float | None], int]:
    """Least squares with an intercept, no bound or penalty: (intercept, weights, rows).

    MLlib's normal-equation solver aggregates the Gram matrix in one pass;
    for exactly collinear inputs it falls back to an iterative solver, and
    any least-squares solution is then acceptable. Without training rows
    the weights are undefined (None).
    """
    if train.limit(1).count() == 0:
        return None, [None] * len(cols), 0
    vec = VectorAssembler(inputCols=list(cols), outputCol="_x").transform(
        train.select(*[F.col(c).cast("double") for c in cols], F.col(label).cast("double").alias("_y")))
    lr = LinearRegression(featuresCol="_x", labelCol="_y", solver="normal", regParam=0.0,
                          elasticNetParam=0.0, fitIntercept=True, standardization=False)
    model = lr.fit(vec)
    return float(model.intercept), [float(w) for w in model.coefficients], int(model.summary.numInstances)


def stack_weights_table(spark: SparkSession, intercept: float, weights: Sequence[float], n_rows: int,
                        cols: Sequence[str] = spec.FORECAST_COLUMNS) -> DataFrame:
    """(term, weight, n_rows) rows of a fitted stack."""
    rows = [("intercept", intercept, n_rows)] + [(c, w, n_rows) for c, w in zip(cols, weights)]
    rows = [(t, None if w is None else float(w), n) for t, w, n in rows]
    return spark.createDataFrame(rows, "term string, weight double, n_rows bigint")


def apply_stack(df: DataFrame, intercept: float, weights: Sequence[float],
                cols: Sequence[str] = spec.FORECAST_COLUMNS) -> Column:
    """The stacked forecast, rounded half to even and not floored; NULL if an input is missing
    or the stack has no weights."""
    if intercept is None:
        return F.lit(None).cast("bigint")
    total = F.lit(intercept)
    for c, w in zip(cols, weights):
        total = total + F.lit(w) * F.col(c).cast("double")
    return F.bround(total, 0).cast("bigint")
