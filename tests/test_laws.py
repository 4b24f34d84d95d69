"""Laws the jobs promise: results ignore row order, partitioning, code case and
spaces, and the Unicode form of names; enrichment keeps the row count."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from panelcast.functions.codes import _nfc
from panelcast.operators import panel as panel_ops
from panelcast.sources import feeds
from panelcast.sources.feeds import SALES, SEARCH, read_named
from tests.helpers import as_multiset


def test_ingest_ignores_order_and_partitioning(spark, odd_dir):
    raw = read_named(spark, odd_dir, "sales_monthly")
    shuffled = raw.orderBy(F.rand(3)).repartition(11)
    a = feeds.ingest(raw, SALES)[0].collect()
    b = feeds.ingest(shuffled, SALES)[0].collect()
    assert as_multiset(a) == as_multiset(b)


def test_ingest_ignores_model_case_spaces_and_unicode_form(spark, small_dir):
    raw = read_named(spark, small_dir, "sales_monthly")
    # Padded upper-case codes and decomposed names are made up for the test.
    nfd = F.udf(lambda s: None if s is None else unicodedata.normalize("NFD", s), "string")
    messy = (raw.withColumn("model", F.concat(F.lit("  "), F.upper("model"), F.lit(" ")))
             .withColumn("province", nfd("province")))
    a = feeds.ingest(raw, SALES)[0].collect()
    b = feeds.ingest(messy, SALES)[0].collect()
    assert as_multiset(a) == as_multiset(b)


def test_quarantine_and_clean_partition_the_valid_keys(spark, odd_dir):
    raw = read_named(spark, odd_dir, "search_monthly")
    clean, quarantine = feeds.ingest(raw, SEARCH)
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    assert clean.count() == clean.select(*SEARCH.key).distinct().count()
    assert clean.where(F.col("popularity") < 0).count() == 0


def test_enrichment_keeps_every_sales_row(spark, odd_dir):
    t = {f: feeds.clean_feed(spark, odd_dir, f) for f in ("sales", "search", "replies")}
    enriched = panel_ops.enrich(t["sales"], t["search"], t["replies"])
    assert enriched.count() == t["sales"].count()


def test_nfc_helper_matches_python(spark):
    df = spark.createDataFrame([("Säterholm",), ("Arvane",), (None,)], "p string")
    out = [r[0] for r in df.select(_nfc("p")).collect()]
    assert out == [unicodedata.normalize("NFC", "Säterholm"), "Arvane", None]
