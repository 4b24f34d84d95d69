"""Data-quality reports over the feeds and the panel: series gaps, signal coverage,
arrival delays, ingestion outcomes and column ranges for compact storage.

All are grouped aggregates; the few that produce a handful of numbers per
feed collect them and build their (small) result on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast import spec
from panelcast.functions.calendar import days_after_month_end
from panelcast.sources.feeds import FeedRules, row_outcomes

# Integer types from narrowest to widest, with their bounds.
INTEGER_TYPES = (
    ("TINYINT", -(2 ** 7), 2 ** 7 - 1),
    ("SMALLINT", -(2 ** 15), 2 ** 15 - 1),
    ("INT", -(2 ** 31), 2 ** 31 - 1),
    ("BIGINT", -(2 ** 63), 2 ** 63 - 1),
)

SPARK_TYPE_NAMES = {T.ByteType: "TINYINT", T.ShortType: "SMALLINT", T.IntegerType: "INT", T.LongType: "BIGINT",
                    T.FloatType: "FLOAT", T.DoubleType: "DOUBLE"}

CAST_TYPES = {"TINYINT": "tinyint", "SMALLINT": "smallint", "INT": "int", "BIGINT": "bigint",
              "FLOAT": "float", "DOUBLE": "double"}


def series_gaps(clean_sales: DataFrame, last_mt: int = spec.HISTORY_LAST_MT) -> DataFrame:
    """Per series: span of months with rows, months present and missing inside the span."""
    agg = clean_sales.groupBy(*spec.SERIES_KEYS).agg(
        F.min("mt").alias("first_mt"), F.max("mt").alias("last_mt"),
        F.count(F.lit(1)).cast("int").alias("months_present"))
    return agg.select(*spec.SERIES_KEYS, "first_mt", "last_mt", "months_present",
                      (F.col("last_mt") - F.col("first_mt") + 1 - F.col("months_present")).cast("int")
                      .alias("missing_months"),
                      (F.col("last_mt") == last_mt).alias("reaches_end"))


def yoy_growth(clean_sales: DataFrame, first_year: int = 2016, second_year: int = 2017) -> DataFrame:
    """Per series: sales of the calendar months present in both years, and their growth ratio.

    Only months with a row in both years count, so gaps and mid-span starts
    do not distort the ratio; growth is NULL when the first year's sum is 0.
    """
    y1 = clean_sales.where(F.col("regYear") == first_year).select(
        *spec.SERIES_KEYS, "regMonth", F.col("salesVolume").alias("_a"))
    y2 = clean_sales.where(F.col("regYear") == second_year).select(
        *spec.SERIES_KEYS, "regMonth", F.col("salesVolume").alias("_b"))
    pairs = y1.join(y2, [*spec.SERIES_KEYS, "regMonth"], "inner")
    agg = pairs.groupBy(*spec.SERIES_KEYS).agg(
        F.count(F.lit(1)).cast("int").alias("months_both"),
        F.sum("_a").cast("bigint").alias("sales_first"),
        F.sum("_b").cast("bigint").alias("sales_second"))
    return agg.withColumn("growth", F.try_divide(F.col("sales_second").cast("double"),
                                                 F.col("sales_first").cast("double")))


def signal_matches(sales: DataFrame, search: DataFrame, replies: DataFrame) -> DataFrame:
    """Per month: clean sales rows, those with a search and a reply row, and search rows without sales."""
    key = list(spec.SALES_KEY)
    s = sales.select(*key, F.lit(True).alias("_s"))
    p = search.select(*key, F.lit(True).alias("_p"))
    r = replies.select(*spec.REPLY_KEY, F.lit(True).alias("_r"))
    both = s.join(p, key, "full").join(r, list(spec.REPLY_KEY), "left")
    has_s = F.coalesce(F.col("_s"), F.lit(False))
    has_p = F.coalesce(F.col("_p"), F.lit(False))
    has_r = F.coalesce(F.col("_r"), F.lit(False))
    return both.groupBy("regYear", "regMonth").agg(
        F.count(F.when(has_s, 1)).alias("sales_rows"),
        F.count(F.when(has_s & has_p, 1)).alias("with_search"),
        F.count(F.when(has_s & has_r, 1)).alias("with_replies"),
        F.count(F.when(has_p & ~has_s, 1)).alias("search_only"))


def delay_days(c: str = "loaded_at") -> Column:
    """Fractional days between the end of the row's month and ``c``."""
    return days_after_month_end(c)


def late_rows(arrivals: DataFrame, threshold_days: float = 30.0) -> DataFrame:
    """Per (feed, regYear, regMonth): rows, rows later than the threshold, longest delay."""
    timed = arrivals.where(F.col("regMonth").between(1, 12)).withColumn("_d", delay_days())
    return timed.groupBy("feed", "regYear", "regMonth").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_d") > threshold_days, 1)).alias("late_rows"),
        F.max("_d").alias("max_delay_days"))


def outcome_counts(raw: DataFrame, rules: FeedRules) -> list[tuple[str, str, int]]:
    """(feed, outcome, rows) with non-zero counts: kept, superseded, repeat and failed rules."""
    per_reason, keys = row_outcomes(raw, rules)
    counts = {}
    repeats = 0
    valid_distinct = 0
    for r in per_reason.collect():
        repeats += int(r["repeats"] or 0)
        if r["outcome"] == "valid":
            valid_distinct = int(r["rows"])
        else:
            counts[r["outcome"]] = int(r["rows"])
    kept = int(keys.first()["kept"])
    counts["kept"] = kept
    counts["superseded"] = valid_distinct - kept
    counts["repeat"] = repeats
    return [(rules.feed, k, v) for k, v in sorted(counts.items()) if v]


def column_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: min, max and the first integer type whose range strictly contains both."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.min(c).cast("bigint").alias(f"lo{i}"), F.max(c).cast("bigint").alias(f"hi{i}")]
    row = df.agg(*aggs)
    own = {f.name: SPARK_TYPE_NAMES.get(type(f.dataType), f.dataType.simpleString().upper()) for f in df.schema}
    parts = [F.struct(F.lit(c).alias("column_name"), F.col(f"lo{i}").alias("min_value"),
                      F.col(f"hi{i}").alias("max_value"), F.lit(own[c]).alias("_own"))
             for i, c in enumerate(columns)]
    ranges = row.select(F.explode(F.array(*parts)).alias("r")).select("r.*")
    lo, hi = F.col("min_value"), F.col("max_value")
    narrow = F.lit(None).cast("string")
    for name, tlo, thi in reversed(INTEGER_TYPES):
        narrow = F.when((lo > F.lit(tlo)) & (hi < F.lit(thi)), F.lit(name)).otherwise(narrow)
    narrow = F.when(lo.isNull() | hi.isNull(), F.col("_own")).otherwise(F.coalesce(narrow, F.lit("BIGINT")))
    return ranges.select("column_name", "min_value", "max_value", narrow.alias("narrow_type"))


def narrow_plan(df: DataFrame) -> dict[str, str]:
    """Target type of each numeric column: the narrowest integer type strictly holding its range,
    and FLOAT for a DOUBLE column only when every value survives the round trip exactly."""
    ints = [f.name for f in df.schema if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))]
    floats = [f.name for f in df.schema if isinstance(f.dataType, T.DoubleType)]
    plan = {}
    if ints:
        for r in column_ranges(df, ints).collect():
            plan[r["column_name"]] = r["narrow_type"]
    if floats:
        checks = [F.bool_and(F.col(c).isNull() | F.isnan(c) | (F.col(c).cast("float").cast("double") == F.col(c)))
                  .alias(c) for c in floats]
        row = df.agg(*checks).first()
        for c in floats:
            plan[c] = "FLOAT" if row[c] in (True, None) else "DOUBLE"
    return plan


def narrow_types(df: DataFrame, plan: dict[str, str] | None = None) -> DataFrame:
    """``df`` with each numeric column cast to its planned narrower type."""
    plan = plan if plan is not None else narrow_plan(df)
    return df.select(*[F.col(c).cast(CAST_TYPES[plan[c]]).alias(c) if c in plan else F.col(c) for c in df.columns])


def outcome_table(spark: SparkSession, rows: list[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "feed string, outcome string, rows bigint")
