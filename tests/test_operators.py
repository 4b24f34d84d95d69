"""Operators on small hand-built inputs with hand-worked expected values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.calendar import holiday_distance, quarter_of
from panelcast.functions.codes import code_chars, code_segments, membership_flag
from panelcast.functions.numeric import to_count
from panelcast.operators import clean as clean_ops
from panelcast.operators import metrics
from panelcast.operators import panel as panel_ops
from panelcast.operators import reports as rep
from panelcast.operators.ensemble import scale_steps


def test_quartiles_fences_and_replacement(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 5, 100)] + [(None,)], "popularity double")
    stats = clean_ops.signal_quartiles(df, ["popularity"]).first()
    assert (stats.n, stats.q1, stats.q3) == (6, 2.25, 4.75)
    assert (stats.lower_fence, stats.upper_fence, stats.midhinge) == (-1.5, 8.5, 3.5)
    out = clean_ops.replace_outliers(df, clean_ops.collect_stats(clean_ops.signal_quartiles(df, ["popularity"])),
                                     ["popularity"])
    assert sorted(r[0] for r in out.collect() if r[0] is not None) == [1, 2, 3, 3.5, 4, 5]
    assert sum(1 for r in out.collect() if r[0] is None) == 1


@pytest.mark.parametrize("n", [1, 2, 3, 4, 997])
def test_quartiles_equal_numpy_over_many_partitions(spark, n):
    draw = np.random.default_rng(n)
    a, b = draw.normal(size=n), draw.integers(0, 5, n)
    df = spark.createDataFrame([(float(x), int(y)) for x, y in zip(a, b)], "a double, b int").repartition(7)
    got = {r.signal: (r.n, r.q1, r.q3) for r in clean_ops.signal_quartiles(df, ["a", "b"]).collect()}
    for name, values in (("a", a), ("b", b)):
        assert got[name] == pytest.approx((n, *np.quantile(values, [0.25, 0.75])))


def test_quartiles_of_empty_signal_are_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "popularity double")
    s = clean_ops.signal_quartiles(df, ["popularity"]).first()
    assert s.n == 0 and s.q1 is None and s.midhinge is None


def test_replacement_is_idempotent(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 5, 100, 250)], "popularity double")
    stats = clean_ops.collect_stats(clean_ops.signal_quartiles(df, ["popularity"]))
    once = clean_ops.replace_outliers(df, stats, ["popularity"])
    twice = clean_ops.replace_outliers(once, stats, ["popularity"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_to_count_floors_and_rounds_half_even(spark):
    df = spark.createDataFrame([(-3.2,), (2.5,), (3.5,), (None,)], "x double")
    assert [r[0] for r in df.select(to_count("x")).collect()] == [0, 2, 4, None]


def test_group_nrmse_and_score(spark):
    rows = [("a", 12.0, 10.0), ("a", 18.0, 20.0), ("b", 9.0, 5.0), ("b", 5.0, 5.0)]
    df = spark.createDataFrame(rows, "model string, pred double, actual double")
    per = {r.model: r.nrmse for r in metrics.group_nrmse(df, ["model"]).collect()}
    assert per["a"] == pytest.approx(0.133333, abs=1e-6) and per["b"] == pytest.approx(0.565685, abs=1e-6)
    assert metrics.total_score(metrics.group_nrmse(df, ["model"])) == pytest.approx(0.650491, abs=1e-6)


def test_zero_mean_actual_gives_null_nrmse(spark):
    df = spark.createDataFrame([("z", 1.0, 0.0)], "model string, pred double, actual double")
    assert metrics.group_nrmse(df, ["model"]).first().nrmse is None


def test_code_parts(spark):
    df = spark.createDataFrame([("0123456789abcdef",)], "model string")
    r = df.select(*code_segments("model"), *code_chars("model")).first()
    assert tuple(r) == ("012", "345678", "9abcdef", "0", "1", "2", "3", "9", "a")


@pytest.mark.parametrize("year,month,last,nxt,elapsed_last", [
    (2016, 1, 13.6, 1.2667, 10.4), (2017, 2, 0.0667, 12.5333, 0.0667), (2018, 2, 11.9333, 0.5333, 12.0667)])
def test_holiday_distances(spark, year, month, last, nxt, elapsed_last):
    df = spark.createDataFrame([(year, month)], "regYear int, regMonth int")
    r = df.select(holiday_distance().alias("d"), holiday_distance(elapsed=True).alias("e")).first()
    assert round(r.d["last"], 4) == last and round(r.d["next"], 4) == nxt
    if month < 2 or year == 2018:
        assert round(r.e["last"], 4) == elapsed_last


def test_quarters(spark):
    df = spark.createDataFrame([(m,) for m in range(1, 13)], "regMonth int")
    assert [r[0] for r in df.select(quarter_of()).collect()] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4]


def test_membership_flag_normalises_and_ignores_repeats(spark):
    df = spark.createDataFrame([("abc",), ("XYZ ",), ("q",)], "model string")
    out = [r[0] for r in df.select(membership_flag("model", [" ABC", "abc", "xyz"])).collect()]
    assert out == [1, 1, 0]
    assert [r[0] for r in df.select(membership_flag("model", [])).collect()] == [0, 0, 0]


def test_time_split_roles(spark):
    panel = spark.createDataFrame([(1, "m", t) for t in range(1, 29)], "adcode int, model string, mt int")
    roles = panel_ops.time_split_roles(panel, [25]).collect()
    train = sorted(r.mt for r in roles if r.in_train)
    assert train == list(range(1, 21))
    assert [r.mt for r in roles if r.in_valid] == [21]
    assert sorted(r.mt for r in roles if r.in_refit) == list(range(1, 25))
    assert [r.mt for r in roles if r.in_test] == [25]


def test_step_scaling(spark):
    df = spark.createDataFrame([(25 + s, 101.0) for s in range(4)], "mt int, forecastVolum double")
    out = [round(r.scaled, 2) for r in scale_steps(df).orderBy("mt").collect()]
    assert out == [98.98, 103.02, 101.0, 101.0]


def test_strict_integer_type_bounds(spark):
    df = spark.createDataFrame([(0, 0), (126, 127)], "a int, b int")
    out = {r.column_name: r.narrow_type for r in rep.column_ranges(df, ["a", "b"]).collect()}
    assert out == {"a": "TINYINT", "b": "SMALLINT"}


def test_floats_narrow_only_when_exact(spark):
    df = spark.createDataFrame([(1.5, 2049.0, 0.1)], "a double, b double, c double")
    plan = rep.narrow_plan(df)
    assert plan == {"a": "FLOAT", "b": "FLOAT", "c": "DOUBLE"}
    assert math.isclose(rep.narrow_types(df).first().c, 0.1)


def test_update_target_only_touches_the_month(spark):
    panel = spark.createDataFrame([(1, "m", 24, 7), (1, "m", 25, None), (1, "m", 26, None)],
                                  "adcode int, model string, mt int, salesVolume bigint")
    fc = spark.createDataFrame([(1, "m", 25, -3.0), (1, "m", 26, 9.6)],
                               "adcode int, model string, mt int, forecastVolum double")
    out = {r.mt: r.salesVolume for r in panel_ops.update_target(panel, fc, 26).collect()}
    assert out == {24: 7, 25: None, 26: 10}
    again = panel_ops.update_target(panel_ops.update_target(panel, fc, 26), fc, 26)
    assert {r.mt: r.salesVolume for r in again.collect()} == out


def test_body_type_vote(spark):
    rows = [("m", 1, "SUV"), ("m", 1, "Sedan"), ("m", 1, "Sedan"), ("m", 2, "MPV"),
            ("t", 1, "b"), ("t", 1, "a"), ("n", 1, None)]
    df = spark.createDataFrame(rows, "model string, mt int, bodyType string")
    out = {r.model: (r.bodyType, r.n_types) for r in panel_ops.first_body_type(df).collect()}
    assert out == {"m": ("Sedan", 3), "t": ("a", 2), "n": (None, 0)}


def test_month_end_delay(spark):
    df = spark.createDataFrame([(2016, 12, "2017-01-31 12:00:00")], "regYear int, regMonth int, t string")
    df = df.withColumn("loaded_at", F.col("t").cast("timestamp_ntz"))
    assert df.select(rep.delay_days()).first()[0] == pytest.approx(30.5)


def test_arrival_order_ignores_the_session_time_zone(spark):
    from panelcast.functions.calendar import wall_clock_micros
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2016-03-13 does not exist in that zone; wall-clock order must still hold.
        times = ["2016-03-13 01:30:00", "2016-03-13 02:30:00", "2016-03-13 03:10:00"]
        df = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
        got = [r[0] for r in df.select(wall_clock_micros("t")).collect()]
        assert got == sorted(got) and got[1] - got[0] == 3_600_000_000
        d = spark.createDataFrame([(2016, 2, "2016-04-05 00:00:00")], "regYear int, regMonth int, t string")
        d = d.withColumn("loaded_at", F.col("t").cast("timestamp_ntz"))
        assert d.select(rep.delay_days()).first()[0] == pytest.approx(35.0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
