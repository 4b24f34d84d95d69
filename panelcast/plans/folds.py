"""What was known when each validation month was to be forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.calendar import period_index
from panelcast.functions.numeric import ratio
from panelcast.operators import features as feat
from panelcast.operators import panel as panel_ops
from panelcast.operators.joins import join_small
from panelcast.plans.ingest import CLEAN_SALES_CTES
from panelcast.plans.panel import BODY_TYPE_CTES
from panelcast.session import checkpoint
from panelcast.sources import feeds

SALES_AS_KNOWN_SQL = f"""WITH {CLEAN_SALES_CTES},
cuts AS (SELECT * FROM (VALUES (21, TIMESTAMP '2017-10-01'), (22, TIMESTAMP '2017-10-31'), (23, TIMESTAMP '2017-12-01'),
                               (24, TIMESTAMP '2017-12-31')) t(valid_mt, cutoff)),
known AS (
  SELECT c.valid_mt, v.adcode, v.model, v.mt, v.salesVolume, v.loaded_at,
         row_number() OVER (PARTITION BY c.valid_mt, v.adcode, v.model, v.mt
                            ORDER BY v.loaded_at DESC, v.salesVolume DESC) AS rn
  FROM sales_valid v JOIN cuts c ON v.mt < c.valid_mt AND v.loaded_at <= c.cutoff
)
SELECT k.valid_mt, k.adcode, k.model, k.mt, k.salesVolume, k.loaded_at, s.salesVolume AS final_salesVolume
FROM known k JOIN clean_sales s USING (adcode, model, mt) WHERE k.rn = 1"""

FOLD_GROUP_FEATURES_SQL = f"""WITH {CLEAN_SALES_CTES},
{BODY_TYPE_CTES},
folds AS (
  SELECT v.valid_mt, s.adcode, s.model, s.mt, s.regYear, s.regMonth, b.bodyType,
         CASE WHEN s.mt < v.valid_mt THEN s.salesVolume END AS known
  FROM clean_sales s JOIN body_types b USING (model)
  JOIN (VALUES (21), (22), (23), (24)) v(valid_mt) ON s.mt <= v.valid_mt
),
means AS (
  SELECT *, avg(known) OVER (PARTITION BY valid_mt, bodyType, regYear) AS bt_ry_mean,
         avg(known) OVER (PARTITION BY valid_mt, adcode, regYear) AS ad_ry_mean,
         avg(known) OVER (PARTITION BY valid_mt, model, regYear) AS md_ry_mean,
         avg(CASE WHEN regMonth >= 11 THEN known END) OVER (PARTITION BY valid_mt, adcode, model) AS year_end,
         avg(CASE WHEN regMonth >= 7 THEN known END) OVER (PARTITION BY valid_mt, adcode, model) AS second_half
  FROM folds
)
SELECT valid_mt, adcode, model, mt, bt_ry_mean, ad_ry_mean, md_ry_mean,
       CAST(CASE WHEN second_half <> 0 AND (year_end / second_half >= 1.5 OR year_end / second_half <= 0.67)
                 THEN 1 ELSE 0 END AS INTEGER) AS kpi_dog
FROM means"""


FOLDS = range(spec.VALID_FIRST_MT, spec.VALID_LAST_MT + 1)


def cutoff(month: Column, delay_days: int) -> Column:
    """The moment at which a month is forecast: ``delay_days`` after it began."""
    began = F.make_date((F.lit(spec.BASE_YEAR) + F.floor((month - 1) / 12)).cast("int"), (month - 1) % 12 + 1, F.lit(1))
    return F.date_add(began, delay_days).cast("timestamp_ntz")


def sales_as_known(spark: SparkSession, tables_dir: str, delay_days: int = 30) -> DataFrame:
    """The clean history as it stood ``delay_days`` after each validation month began, beside today's values.

    Late rows and restatements that arrived after that moment are left out, so
    a backtest on this table sees what a forecaster would have seen.
    """
    key, version = list(spec.SALES_KEY), F.struct("loaded_at", "salesVolume")
    rows = feeds.valid_rows(feeds.read_named(spark, tables_dir, "sales_monthly"), feeds.SALES).where(F.col("adcode").isNotNull())
    # The latest version, then the larger value; the other tie rules choose between equal values.
    latest = rows.repartition(*key).groupBy(*key).agg(F.max(version).alias("final"), *[
        F.max(F.when((F.col("mt") < v) & (F.col("loaded_at") <= cutoff(F.lit(v), delay_days)), version)).alias(f"known_{v}")
        for v in FOLDS])
    folds = F.inline(F.array(*[F.struct(F.lit(v).alias("valid_mt"), F.col(f"known_{v}").alias("known")) for v in FOLDS]))
    return latest.select(*spec.SERIES_KEYS, period_index().alias("mt"), "final", folds).where("known IS NOT NULL").select(
        "valid_mt", *spec.SERIES_KEYS, "mt", "known.salesVolume", "known.loaded_at",
        F.col("final.salesVolume").alias("final_salesVolume"))


def fold_group_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly group means and the surge flag for each validation month, from the months before it only.

    All months' values are attached to each registration row side by side, and
    the rows are repeated per month last.
    """
    sales = checkpoint(feeds.clean_feed(spark, tables_dir, "sales").drop("province", "loaded_at"))
    rows = join_small(sales.drop("bodyType"), panel_ops.first_body_type(sales).select("model", "bodyType"), ["model"])
    known = {v: F.when(F.col("mt") < v, F.col("salesVolume")) for v in FOLDS}
    out = rows
    for name, by in feat.GROUP_MEANS.items():
        means = rows.groupBy(*[F.col(c).alias(f"_{c}") for c in by]).agg(F.array(*[F.avg(known[v]) for v in FOLDS]).alias(name))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
        out = join_small(out, means, same[0] & same[1]).drop(*[f"_{c}" for c in by])
    series = Window.partitionBy(*spec.SERIES_KEYS)

    def mean_from(month: int, v: int) -> Column:
        return F.avg(F.when(F.col("regMonth") >= month, known[v])).over(series)

    out = out.where(F.col("adcode").isNotNull()).withColumn(
        "kpi_dog", F.array(*[feat.surge_flag(ratio(mean_from(11, v), mean_from(7, v))) for v in FOLDS]))
    names = (*feat.GROUP_MEANS, "kpi_dog")
    folds = F.inline(F.array(*[F.struct(F.lit(v).alias("valid_mt"), *[F.col(c)[i].alias(c) for c in names])
                               for i, v in enumerate(FOLDS)]))
    return out.select(*spec.SERIES_KEYS, "mt", folds).where("mt <= valid_mt").select("valid_mt", *spec.SERIES_KEYS, "mt", *names)
