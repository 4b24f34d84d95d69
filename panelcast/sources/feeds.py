"""Validated ingestion of the raw monthly feeds.

Each feed is read with a declared schema, normalised (codes trimmed and
lower-cased, region names trimmed and in Unicode NFC), checked row by row,
and reduced to one winning record per key. Rows that fail a rule go to a
quarantine table with the first rule they broke; they never reach the
clean output.

The winner per key is chosen with one aggregate (``min_by`` over an ordering
struct) after the rows are dealt by key. Few rows are ever superseded, so
combining them before the shuffle would sort the whole feed, in tasks as
large as its compressed files allow, to save almost nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast import spec
from panelcast.functions.calendar import period_index, wall_clock_micros
from panelcast.functions.codes import ASCII_ONLY, is_model_code, nfc, nfc_lookup, normalise_code, trim_white
from panelcast.functions.numeric import nan_to_null
from panelcast.sources.csv_files import read_csv
from panelcast.sources.schemas import TABLE_SCHEMAS

# Above this many distinct non-ASCII spellings, names are normalised in
# Arrow batches instead of through a lookup map.
MAX_NAME_SPELLINGS = 10_000

# Most rows a task should gather to find winners. Spark sizes shuffled tasks by
# compressed bytes, and these feeds compress so well that memory needs a bound of its own.
ROWS_PER_TASK = 1_000_000

REASON_BAD_MODEL = "bad_model"
REASON_BAD_PERIOD = "bad_period"
REASON_BAD_VALUE = "bad_value"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table in a folder of ``<name>.parquet`` files."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None) -> DataFrame:
    """Read a table with a declared schema; columns of CSV files are found by their header."""
    fmt = fmt or ("csv" if path.endswith(".csv") else "parquet")
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder of Parquet files."""
    return read_table(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])


# ---------------------------------------------------------------- ordering keys
# Each helper returns fields of an ordering struct in which the smaller value
# wins. No field is ever NULL, so struct comparison is total.

def latest_first(c: str) -> list[Column]:
    """Later timestamps first; NULL timestamps last."""
    return [F.col(c).isNull(), F.coalesce(-wall_clock_micros(c), F.lit(0).cast("bigint"))]


def earliest_first(c: str) -> list[Column]:
    """Earlier timestamps first; NULL timestamps last."""
    return [F.col(c).isNull(), F.coalesce(wall_clock_micros(c), F.lit(0).cast("bigint"))]


def larger_first(c: str) -> list[Column]:
    """Larger numbers first; NULLs last."""
    return [F.col(c).isNull(), F.coalesce(-F.col(c), F.lit(0))]


def smaller_first(c: str, text: bool = False) -> list[Column]:
    """Smaller values (binary order for text) first; NULLs last."""
    filler = F.lit("") if text else F.lit(0)
    return [F.col(c).isNull(), F.coalesce(F.col(c), filler)]


def tasks_for(stored: DataFrame) -> int | None:
    """How many tasks to deal stored rows to; None where one for each core is enough, which is left to Spark.

    Rows are counted from the files' footers.
    """
    tasks = 1 + stored.count() // ROWS_PER_TASK
    return tasks if tasks > stored.sparkSession.sparkContext.defaultParallelism else None


def deal(df: DataFrame, keys: Sequence[str], tasks: int | None) -> DataFrame:
    """Rows of equal ``keys`` in one task each, with as many tasks as ``tasks_for`` found."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def pick_winners(df: DataFrame, key: Sequence[str], columns: Sequence[str], order: Sequence[Column],
                 dealt_by: Sequence[str] = (), first: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """One row per ``key``: the row whose ``order`` struct is smallest.

    ``dealt_by`` names fewer key columns to deal and sort the rows by, for a
    later step that needs them together. With ``first``, the key columns that a table is
    partitioned by, rows are dealt by ranges of the key, these columns first:
    each task then holds few partitions of the table, sorted, and can write them
    without a further shuffle. For ``tasks`` see ``tasks_for``.

    Key columns are the grouping columns themselves, so Spark moves filters on
    them below the aggregate and into the scan. Only the columns themselves are
    shuffled; the ordering struct is made afterwards.
    """
    fields = [F.col(c) for c in columns if c not in key]
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    leading = first or dealt_by
    sorted_key = [*leading, *[c for c in key if c not in leading]]
    if first:
        dealt = df.repartitionByRange(tasks, *sorted_key) if tasks else df.repartitionByRange(*sorted_key)
    else:
        dealt = deal(df, dealt_by or key, tasks)
    agg = dealt.groupBy(*sorted_key).agg(F.min_by(F.struct(*fields), ordering).alias("_w"))
    return agg.select(*[F.col(c) if c in key else F.col(f"_w.{c}").alias(c) for c in columns])


# ---------------------------------------------------------------- normalisation

def normalise_names(df: DataFrame, column: str = "province") -> DataFrame:
    """Trim a region-name column and put it in Unicode NFC.

    ASCII text is already NFC. The distinct non-ASCII spellings are few, so
    they are collected (bounded by ``MAX_NAME_SPELLINGS``) and applied as a
    JVM-side lookup; beyond that bound, or on a stream, names are normalised
    in Arrow batches.
    """
    trimmed = trim_white(column)
    if df.isStreaming:
        return df.withColumn(column, nfc(trimmed))
    rows = (df.select(trimmed.alias("n")).where(~F.col("n").rlike(ASCII_ONLY))
            .distinct().limit(MAX_NAME_SPELLINGS + 1).collect())
    if len(rows) > MAX_NAME_SPELLINGS:
        return df.withColumn(column, nfc(trimmed))
    return df.withColumn(column, nfc_lookup(trimmed, [r[0] for r in rows]))


def _period_ok(years: Sequence[int]) -> Column:
    return F.col("regYear").isin(list(years)) & F.col("regMonth").between(1, 12)


def _first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first failing rule, NULL when all pass. A NULL check fails."""
    expr = F.lit(None).cast("string")
    for reason, ok in reversed(checks):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


@dataclass(frozen=True)
class FeedRules:
    """How one raw feed is normalised, checked and reduced to a clean table."""

    feed: str
    table: str
    key: tuple[str, ...]
    columns: tuple[str, ...]
    normalise: Callable[[DataFrame], DataFrame]
    checks: Callable[[], list[tuple[str, Column]]]
    order: Callable[[], list[Column]]
    partition_by: tuple[str, ...] = spec.PERIOD_KEYS


def _norm_sales(df: DataFrame) -> DataFrame:
    df = normalise_names(df, "province")
    return df.withColumn("model", normalise_code("model")).withColumn("mt", period_index())


def _norm_search(df: DataFrame) -> DataFrame:
    return _norm_sales(df)


def _norm_replies(df: DataFrame) -> DataFrame:
    return df.withColumn("model", normalise_code("model")).withColumn("mt", period_index())


def _norm_forecasts(df: DataFrame) -> DataFrame:
    return (df.withColumn("model", normalise_code("model"))
            .withColumn("forecastVolum", nan_to_null("forecastVolum"))
            .withColumn("mt", period_index()))


def _non_negative_count(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) >= 0)


def _forecast_period_ok() -> Column:
    y, m = F.col("regYear"), F.col("regMonth")
    return ((y == 2017) & m.between(9, 12)) | ((y == spec.HORIZON_YEAR) & m.between(1, spec.HORIZON_STEPS))


SALES = FeedRules(
    feed="sales",
    table="sales_monthly",
    key=spec.SALES_KEY,
    columns=("province", "adcode", "model", "bodyType", "regYear", "regMonth", "mt",
             "salesVolume", "loaded_at"),
    normalise=_norm_sales,
    checks=lambda: [
        (REASON_BAD_MODEL, is_model_code("model")),
        (REASON_BAD_PERIOD, _period_ok(spec.HISTORY_YEARS)),
        (REASON_BAD_VALUE, _non_negative_count("salesVolume")),
    ],
    order=lambda: (latest_first("loaded_at") + larger_first("salesVolume") + smaller_first("bodyType", text=True)
                   + smaller_first("province", text=True)),
)

SEARCH = FeedRules(
    feed="search",
    table="search_monthly",
    key=spec.SALES_KEY,
    columns=("province", "adcode", "model", "regYear", "regMonth", "mt", "popularity", "loaded_at"),
    normalise=_norm_search,
    checks=lambda: [
        (REASON_BAD_MODEL, is_model_code("model")),
        (REASON_BAD_PERIOD, _period_ok(spec.HISTORY_YEARS)),
        (REASON_BAD_VALUE, _non_negative_count("popularity")),
    ],
    order=lambda: latest_first("loaded_at") + larger_first("popularity") + smaller_first("province", text=True),
)

REPLIES = FeedRules(
    feed="replies",
    table="replies_monthly",
    key=spec.REPLY_KEY,
    columns=("model", "regYear", "regMonth", "mt", "carCommentVolum", "newsReplyVolum", "loaded_at"),
    normalise=_norm_replies,
    checks=lambda: [
        (REASON_BAD_MODEL, is_model_code("model")),
        (REASON_BAD_PERIOD, _period_ok(spec.HISTORY_YEARS)),
        (REASON_BAD_VALUE, F.coalesce(F.col("carCommentVolum") >= 0, F.lit(True))
         & F.coalesce(F.col("newsReplyVolum") >= 0, F.lit(True))),
    ],
    order=lambda: (latest_first("loaded_at")
                   + [F.col("carCommentVolum").isNull().cast("int") + F.col("newsReplyVolum").isNull().cast("int")]
                   + larger_first("carCommentVolum") + larger_first("newsReplyVolum")),
)

FORECASTS = FeedRules(
    feed="forecasts",
    table="submitted_forecasts",
    key=spec.FORECAST_KEY,
    columns=("recipe", "variant", "id", "adcode", "model", "regYear", "regMonth", "mt",
             "forecastVolum", "made_at"),
    normalise=_norm_forecasts,
    checks=lambda: [
        (REASON_BAD_MODEL, is_model_code("model")),
        (REASON_BAD_PERIOD, _forecast_period_ok()),
        (REASON_BAD_VALUE, F.col("recipe").isin(list(spec.RECIPES))
         & F.col("variant").isin(list(spec.VARIANTS))),
    ],
    order=lambda: latest_first("made_at") + larger_first("forecastVolum") + smaller_first("id"),
    partition_by=("recipe", "variant", "regYear", "regMonth"),
)

FEEDS = {r.feed: r for r in (SALES, SEARCH, REPLIES, FORECASTS)}


def without_names(rules: FeedRules) -> FeedRules:
    """The rules of a feed for jobs that use no region names, which are then neither normalised nor shuffled.

    Names only decide between rows that are equal in all other columns.
    """
    if "province" not in rules.columns:
        return rules
    names_last = len(smaller_first("province", text=True))
    return replace(rules, columns=tuple(c for c in rules.columns if c != "province"), normalise=_norm_replies,
                   order=lambda: rules.order()[:-names_last])


def checked(raw: DataFrame, rules: FeedRules) -> DataFrame:
    """Normalised rows with ``reason``: the first failed rule, NULL for valid rows."""
    return rules.normalise(raw).withColumn("reason", _first_failure(rules.checks()))


def reduce_latest(valid: DataFrame, rules: FeedRules, first: Sequence[str] = (), tasks: int | None = None,
                  dealt_by: Sequence[str] = ()) -> DataFrame:
    """One winning valid row per key of the feed; ``mt`` follows from the key's period. For the rest see ``pick_winners``."""
    winners = pick_winners(valid, rules.key, [c for c in rules.columns if c != "mt"], rules.order(), dealt_by, first, tasks)
    return winners.withColumn("mt", period_index()).select(*rules.columns)


def ingest(raw: DataFrame, rules: FeedRules) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of a raw feed.

    ``quarantine`` holds every invalid raw row, normalised, with its reason.
    """
    return split_checked(checked(raw, rules), rules)


def split_checked(rows: DataFrame, rules: FeedRules, first: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of checked rows. For ``first`` see ``pick_winners``."""
    clean = reduce_latest(rows.where(F.col("reason").isNull()), rules, first)
    quarantine = rows.where(F.col("reason").isNotNull())
    return clean, quarantine


def clean_feed(spark: SparkSession, tables_dir: str, feed: str, names: bool = True) -> DataFrame:
    """The clean table of one feed read from ``tables_dir``, without region names if ``names`` is false."""
    rules = FEEDS[feed] if names else without_names(FEEDS[feed])
    raw = read_named(spark, tables_dir, rules.table)
    return reduce_latest(valid_rows(raw, rules), rules, tasks=tasks_for(raw))


def valid_rows(raw: DataFrame, rules: FeedRules) -> DataFrame:
    """Normalised rows passing every rule, superseded and repeated ones included."""
    return checked(raw, rules).where(F.col("reason").isNull()).drop("reason")


def row_outcomes(raw: DataFrame, rules: FeedRules) -> DataFrame:
    """Outcome counts of a raw feed, as two small aggregates.

    Of each group of identical raw rows all copies but one are a repeat; the
    remaining copy is quarantined by its first failed rule, or superseded
    when another valid row of its key wins, else kept. Returns
    ``(per_reason, keys)``: per reason (``valid`` for rows passing all
    rules) the distinct rows and their extra copies, and the number of
    distinct valid keys, which is the number of kept rows.
    """
    raw_cols = raw.columns
    # Long free text is compared through a digest, so identical-row grouping
    # does not shuffle it.
    group_cols = [F.sha2(F.col(c), 256).alias(c) if c == "run_params" else F.col(c) for c in raw_cols]
    distinct = raw.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("copies"))
    rows = checked(distinct, rules)
    per_reason = (rows.groupBy(F.coalesce(F.col("reason"), F.lit("valid")).alias("outcome"))
                  .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("copies") - 1).alias("repeats")))
    keys = (rows.where(F.col("reason").isNull()).select(*rules.key).distinct()
            .agg(F.count(F.lit(1)).alias("kept")))
    return per_reason, keys


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), gathered: bool = False) -> None:
    """Write a table as Parquet, replacing whatever the folder held before.

    Rows of a partition are gathered first, so that it gets few files however
    many tasks made them; Spark splits partitions beyond its advisory size.
    Rows that already are ``gathered`` are written as they come.
    """
    if partition_by and not gathered:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
