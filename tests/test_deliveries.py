"""CSV deliveries: columns found by name, declared types, any split into files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from panelcast.plans.deliveries import DELIVERED, panel_from_csv
from panelcast.plans.panel import append_horizon_rows
from panelcast.session import path_exists
from panelcast.sources.csv_files import FORMAT, read_csv
from panelcast.sources.feeds import read_named
from panelcast.sources.schemas import SALES_SCHEMA
from panelcast.sources.sinks import read_forecast_files
from tests.helpers import as_multiset


def test_columns_are_found_by_name_in_every_file(spark, scratch):
    # Made-up deliveries; the codes look like numbers.
    files = {
        "a.csv": 'regMonth,regYear,adcode,model,province\n3,2016,110000,0012345678901234," a, ""b"" "\n',
        "b.csv": '﻿model,note,province,adcode,regMonth,regYear,salesVolume,loaded_at\n12e4567890123456,x,"",1,4,2017,,2017-05-01 10:20:30.123456\n',
        "c.csv": "",
        "d.csv": "model,adcode\n",
    }
    os.makedirs(f"{scratch}/sales.csv")
    for name, text in files.items():
        with open(f"{scratch}/sales.csv/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    got = read_csv(spark, f"{scratch}/sales.csv", SALES_SCHEMA)
    assert got.schema == SALES_SCHEMA
    one, two = got.orderBy("regMonth").collect()
    assert (one.regMonth, one.regYear, one.adcode, one.model, one.province, one.bodyType) == (3, 2016, 110000, "0012345678901234", ' a, "b" ', None)
    assert (two.model, two.province, two.salesVolume, str(two.loaded_at)) == ("12e4567890123456", "", None, "2017-05-01 10:20:30.123456")


def test_forecast_files_with_columns_in_any_order(spark, scratch):
    with open(f"{scratch}/f.csv", "w", encoding="utf-8") as file:
        file.write("second,id,first\n2.5,7,1.5\n")
    assert [tuple(r) for r in read_forecast_files(spark, [f"{scratch}/f.csv"], ["first", "second"]).collect()] == [(7, 1.5, 2.5)]


def test_panel_equals_that_of_the_tables(spark, odd_dir, scratch):
    for k, name in enumerate(DELIVERED):
        table = read_named(spark, odd_dir, name)
        # Half of the rows with their columns in reverse, in files of their own.
        half = F.pmod(F.xxhash64(*table.columns), F.lit(2)) == 0
        for i, part in enumerate((table.where(half), table.where(~half).select(*reversed(table.columns)).repartition(3))):
            part.write.mode("append").options(**FORMAT, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(f"{scratch}/in/{name}.csv")
    got = panel_from_csv(spark, f"{scratch}/in", f"{scratch}/run")
    want = append_horizon_rows(spark, odd_dir)
    assert got.schema == want.schema and as_multiset(got.collect()) == as_multiset(want.collect())
    assert path_exists(spark, f"{scratch}/run/quarantine_sales")
