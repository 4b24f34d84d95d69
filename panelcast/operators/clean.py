"""Outlier statistics and replacement for the side signals.

Exact quartiles interpolate linearly, as NumPy and SQL ``quantile_cont`` do.
Rows are counted per distinct value, the counts are sorted by range, and only
the partitions that hold a wanted rank are added up row by row, so no task
ever holds all values of a signal. The approximate version uses
``percentile_approx``, a mergeable sketch with a bounded rank error, in one
aggregate pass.

Replacement applies the (at most three rows of) statistics as literals, so
the panel is never joined or shuffled for it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.session import checkpoint

STATS_COLUMNS = ("signal", "n", "q1", "q3", "lower_fence", "upper_fence", "midhinge")

# percentile_approx accuracy: the rank error is at most n / accuracy.
APPROX_ACCURACY = 10_000


def _sketched(df: DataFrame, signals: Sequence[str], accuracy: int) -> DataFrame:
    """(signal, n, q1, q3) from mergeable sketches."""
    aggs = []
    for i, s in enumerate(signals):
        aggs += [F.count(s).alias(f"n{i}"),
                 F.percentile_approx(F.col(s).cast("double"), [0.25, 0.75], accuracy).alias(f"q{i}")]
    parts = [F.struct(F.lit(s).alias("signal"), F.col(f"n{i}").alias("n"),
                      F.col(f"q{i}")[0].alias("q1"), F.col(f"q{i}")[1].alias("q3")) for i, s in enumerate(signals)]
    return df.agg(*aggs).select(F.inline(F.array(*parts)))


def _exact(df: DataFrame, signals: Sequence[str]) -> DataFrame:
    """(signal, n, q1, q3) from the values at the ranks around each quartile.

    Only row counts per signal and partition, and at most four values per
    signal, are collected.
    """
    pairs = F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).cast("double").alias("value")) for s in signals])
    uses = df.select(F.inline(pairs)).where("value IS NOT NULL").groupBy("signal", "value").count()
    ranged = checkpoint(uses.repartitionByRange("signal", "value").withColumn("part", F.spark_partition_id()))
    sizes = ranged.groupBy("signal", "part").agg(F.sum("count").alias("n")).orderBy("part").collect()

    totals, wanted = {}, []
    for s in signals:
        own = [r for r in sizes if r["signal"] == s]
        totals[s] = sum(r["n"] for r in own)
        places = [p * (totals[s] - 1) for p in (0.25, 0.75)]
        ranks, before = {f(p) for p in places for f in (math.floor, math.ceil)}, 0
        for r in own:
            wanted += [(s, r["part"], before, k) for k in ranks if before <= k < before + r["n"]]
            before += r["n"]
    targets = F.broadcast(df.sparkSession.createDataFrame(wanted, "signal string, part int, before long, rank long"))
    running = F.sum("count").over(Window.partitionBy("signal", "part").orderBy("value"))
    found = (ranged.join(targets, ["signal", "part"], "left_semi").withColumn("upto", running)
             .join(targets, ["signal", "part"])
             .where("before + upto > rank AND before + upto - count <= rank"))
    at = {(r["signal"], r["rank"]): r["value"] for r in found.collect()}

    def quantile(s: str, p: float) -> float | None:
        if not totals[s]:
            return None
        place = p * (totals[s] - 1)
        low = math.floor(place)
        return at[s, low] + (place - low) * (at[s, math.ceil(place)] - at[s, low])

    rows = [(s, totals[s], quantile(s, 0.25), quantile(s, 0.75)) for s in signals]
    return df.sparkSession.createDataFrame(rows, "signal string, n long, q1 double, q3 double")


def signal_quartiles(df: DataFrame, signals: Sequence[str] = spec.SIGNALS, k: float = spec.OUTLIER_K,
                     approx: bool = False, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row per signal: n, q1, q3, fences at k * IQR and the midhinge.

    NULLs are ignored; with no values the statistics are NULL.
    """
    stats = _sketched(df, signals, accuracy) if approx else _exact(df, signals)
    iqr = F.col("q3") - F.col("q1")
    return stats.select(
        "signal", "n", "q1", "q3",
        (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"),
        ((F.col("q1") + F.col("q3")) / 2).alias("midhinge"))


def collect_stats(stats: DataFrame) -> dict[str, dict]:
    """The statistics rows (one per signal, so a handful) as a dict."""
    return {r["signal"]: r.asDict() for r in stats.collect()}


def replace_outliers(df: DataFrame, stats: dict[str, dict], signals: Sequence[str] = spec.SIGNALS) -> DataFrame:
    """Values outside the closed fences become the midhinge; NULL stays NULL.

    The replaced columns become DOUBLE. Applying it twice with the same
    statistics changes nothing, because the midhinge lies inside the fences.
    """
    cols = {}
    for s in signals:
        st = stats.get(s)
        v = F.col(s).cast("double")
        if st is None or st["q1"] is None:
            cols[s] = v
            continue
        inside = v.between(F.lit(st["lower_fence"]), F.lit(st["upper_fence"]))
        cols[s] = F.when(v.isNull(), v).when(inside, v).otherwise(F.lit(st["midhinge"]))
    return df.withColumns(cols)
