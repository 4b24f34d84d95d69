"""Forecast accuracy: grouped normalised RMSE and the score built on it.

nrmse(group) = sqrt(mean((forecast - actual)^2)) / mean(actual), NULL when
the mean actual is 0; score = 1 - the unweighted mean of the non-null
nrmse values, so each group counts once whatever its size. Both are plain
grouped aggregates with map-side combining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.numeric import ratio, to_count


def scored_rows(forecasts: DataFrame, actuals: DataFrame, forecast: str = "forecastVolum",
                actual: str = "salesVolume", key: Sequence[str] = spec.SALES_KEY) -> DataFrame:
    """Rows with both a forecast and an actual; the forecast becomes a count (floor 0, half-even)."""
    a = actuals.select(*key, F.col(actual).alias("_actual"))
    f = forecasts.where(F.col(forecast).isNotNull())
    return (f.join(a, list(key), "inner")
            .withColumn("pred", to_count(forecast).cast("double"))
            .withColumn("actual", F.col("_actual").cast("double")).drop("_actual"))


def group_nrmse(rows: DataFrame, by: Sequence[str], pred: str = "pred", actual: str = "actual") -> DataFrame:
    """Per group: n_rows, rmse, mean_actual and nrmse."""
    err = F.col(pred) - F.col(actual)
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.col(actual)).alias("mean_actual"))
    return agg.withColumn("nrmse", ratio("rmse", "mean_actual"))


def score(nrmse: DataFrame, by: Sequence[str], value: str = "nrmse", name: str = "score") -> DataFrame:
    """Per group of groups: 1 - mean of the non-null nrmse values, and how many there are."""
    return nrmse.groupBy(*by).agg(
        F.count(value).alias("n_models"),
        (F.lit(1.0) - F.avg(value)).alias(name))


def total_score(nrmse: DataFrame, value: str = "nrmse") -> float | None:
    """The single overall score of a per-group table, as a Python number."""
    row = nrmse.agg((F.lit(1.0) - F.avg(value)).alias("s")).first()
    return None if row is None else row["s"]
