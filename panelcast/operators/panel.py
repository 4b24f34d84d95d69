"""Panel assembly: enrichment with side signals, body types, horizon rows.

A panel is a long table with one row per (series keys, period). The
operators here keep that grain: every join is a left equi-join on the full
key of the side table, so enrichment never multiplies rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.calendar import year_month_sum
from panelcast.functions.numeric import to_count
from panelcast.operators.joins import join_small

ENRICHED_COLUMNS = ("adcode", "model", "province", "bodyType", "regYear", "regMonth", "mt",
                    "salesVolume", "popularity", "carCommentVolum", "newsReplyVolum")

PANEL_COLUMNS = ("id", "adcode", "model", "regYear", "regMonth", "mt", "date_", "bodyType",
                 "salesVolume", "popularity", "carCommentVolum", "newsReplyVolum")


def enrich(sales: DataFrame, search: DataFrame, replies: DataFrame) -> DataFrame:
    """Attach popularity (series-month grain) and comment counts (model-month grain).

    One output row per sales row; a missing match gives NULL. Region names
    are kept if the sales rows have them.
    """
    pop = search.select(*spec.SALES_KEY, "popularity")
    rep = replies.select(*spec.REPLY_KEY, "carCommentVolum", "newsReplyVolum")
    out = sales.join(pop, list(spec.SALES_KEY), "left").join(rep, list(spec.REPLY_KEY), "left")
    return out.select(*[c for c in ENRICHED_COLUMNS if c in out.columns])


def first_body_type(clean_sales: DataFrame) -> DataFrame:
    """One body type per model from its earliest rows, and the number of distinct types.

    Among the model's rows with a body type, those of the earliest period
    vote; the most frequent value wins, ties to the smallest text.
    """
    votes = clean_sales.groupBy("model", "mt", "bodyType").agg(F.count(F.lit(1)).alias("_n"))
    order = F.struct(F.col("bodyType").isNull(), F.col("mt"), -F.col("_n"),
                     F.coalesce(F.col("bodyType"), F.lit("")))
    return votes.groupBy("model").agg(
        F.min_by("bodyType", order).alias("bodyType"),
        F.count_distinct("bodyType").cast("int").alias("n_types"))


def body_type_conflicts(valid_sales: DataFrame, chosen: DataFrame) -> DataFrame:
    """Models whose valid rows carry more than one body type, with the chosen one."""
    seen = valid_sales.groupBy("model").agg(
        F.count_distinct("bodyType").cast("int").alias("n_types"),
        F.array_sort(F.collect_set("bodyType")).alias("types"),
        F.count("bodyType").alias("rows"))
    return (seen.where(F.col("n_types") > 1)
            .join(chosen.select("model", F.col("bodyType").alias("chosen")), "model", "left")
            .select("model", "n_types", "types", "rows", "chosen"))


def append_horizon(history: DataFrame, requests: DataFrame, body_types: DataFrame) -> DataFrame:
    """History plus one empty-target row per valid request, one body type per model.

    ``history`` has (adcode, model, regYear, regMonth, mt, salesVolume and the
    three signals); ``requests`` the checked requests with ``valid``.
    """
    hist = history.select(
        F.lit(0).cast("bigint").alias("id"), "adcode", "model", "regYear", "regMonth", "mt",
        F.col("salesVolume").cast("bigint").alias("salesVolume"),
        *[F.col(s).cast("double").alias(s) for s in spec.SIGNALS])
    future = requests.where(F.col("valid")).select(
        F.col("id").cast("bigint").alias("id"), "adcode", "model", "regYear", "regMonth", "mt",
        F.lit(None).cast("bigint").alias("salesVolume"),
        *[F.lit(None).cast("double").alias(s) for s in spec.SIGNALS])
    panel = hist.unionByName(future)
    panel = join_small(panel, body_types.select("model", "bodyType"), ["model"], "left")
    return panel.withColumn("date_", year_month_sum()).select(*PANEL_COLUMNS)


def update_target(panel: DataFrame, forecasts: DataFrame, target_mt: int,
                  target: str = "salesVolume", forecast: str = "forecastVolum") -> DataFrame:
    """Write rounded forecasts into the target of the rows at ``target_mt``.

    Rows at ``target_mt`` take the matching forecast, floored at 0 and
    rounded half to even (NULL when none); every other row keeps its target.
    """
    f = (forecasts.where(F.col("mt") == target_mt)
         .select(*spec.SERIES_KEYS, "mt", to_count(forecast).alias("_fc")))
    joined = panel.join(f, [*spec.SERIES_KEYS, "mt"], "left")
    value = F.when(F.col("mt") == target_mt, F.col("_fc")).otherwise(F.col(target))
    return joined.withColumn(target, value.cast(panel.schema[target].dataType)).drop("_fc")


def time_split_roles(panel: DataFrame, targets: Sequence[int] = range(spec.HORIZON_FIRST_MT,
                                                                      spec.HORIZON_LAST_MT + 1),
                     gap: int = 4) -> DataFrame:
    """Per target month t, the role flags of each panel row with mt <= t.

    Train is mt <= t - gap - 1, validation mt = t - gap, refit mt <= t - 1
    and test mt = t.
    """
    t = F.col("target_mt")
    mt = F.col("mt")
    rows = panel.select(F.explode(F.array(*[F.lit(int(x)) for x in targets])).alias("target_mt"),
                        *spec.SERIES_KEYS, "mt")
    return rows.where(mt <= t).select(
        "target_mt", *spec.SERIES_KEYS, "mt",
        (mt <= t - gap - 1).alias("in_train"), (mt == t - gap).alias("in_valid"),
        (mt <= t - 1).alias("in_refit"), (mt == t).alias("in_test"))
