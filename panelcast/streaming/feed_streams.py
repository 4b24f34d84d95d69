"""Structured Streaming jobs over arriving feed files.

Each job reads a landing folder of Parquet files as a stream (declared
schema, ``maxFilesPerTrigger`` files per micro-batch) and handles every
micro-batch with ``foreachBatch``:

* the raw rows are added to a stored clean table (``UpsertStore``), keyed by
  the micro-batch id, so a batch replayed after a restart is recognised and
  never applied twice;
* once the landing folder is drained, the table's partitions are rewritten
  with them, and derived tables (totals, enriched rows, alerts, scores) are
  recomputed for the partitions that any of the batches touched.

Late rows reach back many periods, so recomputing after every micro-batch would
read most of the history again each time, for results the next one replaces.

Progress lives in the stream's checkpoint folder; rerunning a job with the
same folders resumes where it stopped. Late rows are never dropped: a
restated or late row replaces the stored row of its key whenever it
arrives, if it wins the feed's tie rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast import spec
from panelcast.functions.calendar import days_after_month_end
from panelcast.operators import metrics
from panelcast.operators.panel import enrich
from panelcast.session import is_complete, list_dirs, list_files, mark, new_run_dir, path_exists
from panelcast.sources import feeds
from panelcast.sources.feeds import FORECASTS, SALES, earliest_first, valid_rows
from panelcast.sources.schemas import FORECASTS_SCHEMA, SALES_SCHEMA
from panelcast.sources.store import UpsertStore, partition_filter, replace_partitions


def read_landing(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files arriving under ``landing_dir`` (sub-folders included)."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(landing_dir))


def run_until_drained(stream: DataFrame, checkpoint_dir: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    """Process everything that has arrived, batch by batch, then stop.

    The checkpoint folder records committed batches; a rerun continues after
    the last one.
    """
    query = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def refresh_touched(store: UpsertStore, root: str, refresh: Callable[[list[tuple]], None]) -> None:
    """Merge what arrived, then ``refresh`` what derives from the partitions touched since the last refresh that finished."""
    spark, done = store.spark, f"{root}/_refreshed"
    last = max((int(name) for name in list_files(spark, done)), default=-1) if path_exists(spark, done) else -1
    batches = [b for b in store.applied() if b > last]
    touched = list({values for b in batches for values in store.touched(b)})
    store.merge()
    if touched:
        refresh(touched)
    if batches:
        mark(spark, f"{done}/{batches[-1]}")


def stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stream's result table; empty while no valid row has arrived."""
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(empty.schema).parquet(path).select(*empty.columns) if path_exists(spark, path) else empty


def delay_days(c: str = "loaded_at"):
    """Fractional days from the end of the row's month to ``c``."""
    return days_after_month_end(c)


# ------------------------------------------------------------------ clean-table upsert

def sales_store(spark: SparkSession, root: str) -> UpsertStore:
    return UpsertStore.for_feed(spark, f"{root}/sales", SALES)


def stream_sales_upsert(spark: SparkSession, landing_dir: str, root: str | None = None,
                        files_per_batch: int = 1) -> DataFrame:
    """Keep a clean registration table upserted from the arriving feed; return it."""
    root = root or new_run_dir(spark, "stream_sales")
    store = sales_store(spark, root)
    run_until_drained(read_landing(spark, landing_dir, SALES_SCHEMA, files_per_batch), f"{root}/_stream",
                      lambda df, bid: store.apply(df, bid))
    store.merge()
    return store.read()


# ------------------------------------------------------------------ totals per region and month

TOTALS_SCHEMA = "adcode int, regYear int, regMonth int, total_sales bigint, models bigint"


def region_month_totals(clean: DataFrame) -> DataFrame:
    """Totals of a clean table, which has one row per region, month and model."""
    return clean.groupBy("adcode", "regYear", "regMonth").agg(
        F.sum("salesVolume").cast("bigint").alias("total_sales"),
        F.count("model").cast("bigint").alias("models"))


def stream_region_month_totals(spark: SparkSession, landing_dir: str, root: str | None = None,
                               files_per_batch: int = 1) -> DataFrame:
    """Registrations per region and month over the current winning rows, corrected as rows arrive."""
    root = root or new_run_dir(spark, "stream_totals")
    store = sales_store(spark, root)
    totals = f"{root}/totals"

    def refresh(touched: list[tuple]) -> None:
        rows = store.read().where(partition_filter(store.partition_by, touched))
        replace_partitions(region_month_totals(rows), totals, spec.PERIOD_KEYS)

    run_until_drained(read_landing(spark, landing_dir, SALES_SCHEMA, files_per_batch), f"{root}/_stream",
                      lambda df, bid: store.apply(df, bid))
    refresh_touched(store, root, refresh)
    return stored(spark, totals, TOTALS_SCHEMA)


# ------------------------------------------------------------------ late arrivals

ALERT_COLUMNS = ("adcode", "model", "regYear", "regMonth", "salesVolume", "loaded_at", "delay_days_late",
                 "restated")


def stream_late_alerts(spark: SparkSession, landing_dir: str, root: str | None = None, threshold_days: float = 30,
                       files_per_batch: int = 1) -> DataFrame:
    """Every valid row arriving more than ``threshold_days`` after its month ended.

    ``restated`` is true when a valid row of the same key arrived earlier.
    The earliest arrival per key is kept in its own store. Late rows are set
    aside under their batch's id, so a replayed batch rewrites rather than
    repeats them, and become alerts once the batches that have arrived are in
    that store.
    """
    root = root or new_run_dir(spark, "stream_late_alerts")
    key = list(spec.SALES_KEY)
    first_seen = UpsertStore(spark, f"{root}/first_seen", key, (*key, "loaded_at"),
                             lambda: earliest_first("loaded_at"), spec.PERIOD_KEYS)

    def on_batch(df: DataFrame, bid: int) -> None:
        rows = valid_rows(df, SALES).select(*key, "salesVolume", "loaded_at")
        late = rows.withColumn("delay_days_late", delay_days()).where(F.col("delay_days_late") > threshold_days)
        late.write.mode("overwrite").parquet(f"{root}/late/batch={bid}")
        first_seen.apply(rows.select(*key, "loaded_at"), bid)

    def refresh(touched: list[tuple]) -> None:
        known = set(list_dirs(spark, f"{root}/alerts"))
        new = [f"{root}/late/{name}" for name in list_dirs(spark, f"{root}/late") if name not in known]
        if not new:
            return
        late = spark.read.schema(late_alert_schema()).option("basePath", f"{root}/late").parquet(*new)
        earliest = first_seen.read().where(partition_filter(spec.PERIOD_KEYS, touched)).withColumnRenamed("loaded_at", "_first")
        alerts = (late.drop("restated").join(earliest, key, "left")
                  .withColumn("restated", F.coalesce(F.col("_first") < F.col("loaded_at"), F.lit(False))))
        replace_partitions(alerts.select(*ALERT_COLUMNS, "batch"), f"{root}/alerts", ("batch",))

    run_until_drained(read_landing(spark, landing_dir, SALES_SCHEMA, files_per_batch), f"{root}/_stream", on_batch)
    refresh_touched(first_seen, root, refresh)
    if not path_exists(spark, f"{root}/alerts"):
        return spark.createDataFrame([], late_alert_schema())
    return spark.read.schema(late_alert_schema()).parquet(f"{root}/alerts").select(*ALERT_COLUMNS)


def late_alert_schema() -> T.StructType:
    return T.StructType([
        T.StructField("adcode", T.IntegerType()), T.StructField("model", T.StringType()),
        T.StructField("regYear", T.IntegerType()), T.StructField("regMonth", T.IntegerType()),
        T.StructField("salesVolume", T.LongType()), T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("delay_days_late", T.DoubleType()), T.StructField("restated", T.BooleanType())])


# ------------------------------------------------------------------ enrichment

ENRICHED_STREAM_SCHEMA = ("adcode int, model string, regYear int, regMonth int, mt int, salesVolume bigint, popularity bigint, "
                          "carCommentVolum bigint, newsReplyVolum bigint")
ENRICHED_STREAM_COLUMNS = tuple(c.split()[0] for c in ENRICHED_STREAM_SCHEMA.split(", "))


def stream_enrich_sales(spark: SparkSession, tables_dir: str, landing_dir: str, root: str | None = None,
                        files_per_batch: int = 1) -> DataFrame:
    """Current registration rows with popularity and comment counts from the clean side tables.

    The side tables are cleaned once and stored by period, so each run
    reads only the periods it touched.
    """
    root = root or new_run_dir(spark, "stream_enrich")
    store = sales_store(spark, root)
    sides = {}
    for feed in ("search", "replies"):
        path = f"{root}/side_{feed}"
        if not is_complete(spark, path):
            feeds.write_table(feeds.clean_feed(spark, tables_dir, feed), path, spec.PERIOD_KEYS)
        sides[feed] = path
    out = f"{root}/enriched"

    def refresh(touched: list[tuple]) -> None:
        cond = partition_filter(spec.PERIOD_KEYS, touched)
        sales = store.read().where(cond)
        search = spark.read.parquet(sides["search"]).where(cond)
        replies = spark.read.parquet(sides["replies"]).where(cond)
        replace_partitions(enrich(sales, search, replies).select(*ENRICHED_STREAM_COLUMNS), out, spec.PERIOD_KEYS)

    run_until_drained(read_landing(spark, landing_dir, SALES_SCHEMA, files_per_batch), f"{root}/_stream",
                      lambda df, bid: store.apply(df, bid))
    refresh_touched(store, root, refresh)
    return stored(spark, out, ENRICHED_STREAM_SCHEMA)


# ------------------------------------------------------------------ forecast scores

def stream_forecast_scores(spark: SparkSession, tables_dir: str, landing_dir: str, root: str | None = None,
                           files_per_batch: int = 1) -> DataFrame:
    """Per recipe and variant, the validation score over the latest run of every forecast.

    Only the (recipe, variant) pairs with new rows are rescored.
    """
    root = root or new_run_dir(spark, "stream_scores")
    store = UpsertStore.for_feed(spark, f"{root}/forecasts", FORECASTS)
    actuals = f"{root}/actuals"
    if not is_complete(spark, actuals):
        sales = feeds.clean_feed(spark, tables_dir, "sales")
        sales.where(F.col("mt").between(spec.VALID_FIRST_MT, spec.VALID_LAST_MT)).write.mode("overwrite").parquet(actuals)
    out = f"{root}/scores"

    def refresh(touched: list[tuple]) -> None:
        pairs = sorted({(r, v) for r, v, *_ in touched})
        fc = store.read().where(partition_filter(("recipe", "variant"), pairs))
        tasks = feeds.tasks_for(fc)
        fc = fc.where(F.col("mt").between(spec.VALID_FIRST_MT, spec.VALID_LAST_MT))
        scored = metrics.scored_rows(feeds.deal(fc, spec.SALES_KEY, tasks), spark.read.parquet(actuals))
        scores = metrics.score(metrics.group_nrmse(scored, ["recipe", "variant", "model"]), ["recipe", "variant"])
        replace_partitions(scores, out, ("recipe", "variant"))

    run_until_drained(read_landing(spark, landing_dir, FORECASTS_SCHEMA, files_per_batch), f"{root}/_stream",
                      lambda df, bid: store.apply(df, bid))
    refresh_touched(store, root, refresh)
    return stored(spark, out, "recipe string, variant string, n_models bigint, score double")
