"""Literal cases of the scalar rules, series operators, intervals and reuse decisions.

All rows here are small and built by the tests themselves.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.functions import ( calendar_parts, non_negative, pm_guardrail,
                               round_half_up, season, seasonal_bias)
from airshed.operators.features import chronological_split, number_windows, with_windows
from airshed.operators.quantiles import exact_percentile
from airshed.operators.series import densify_daily, fill_edges, interpolate_linear
from airshed.plans.evaluation import conformal_interval, finite_sample_widths, interval_errors, sort_quantiles


def test_guardrail_examples(spark):
    df = spark.createDataFrame([(80.0, 50.0), (5.0, 100.0), (40.0, 100.0), (None, 10.0), (-3.0, None)],
                               "a double, b double")
    got = [r.x for r in df.select(pm_guardrail(non_negative(F.col("a")), F.col("b")).alias("x")).collect()]
    assert got == [50.0, 25.0, 40.0, None, 0.0]


def test_calendar_and_season(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 6),)], "d date")
    parts = calendar_parts(F.col("d"))
    got = df.select(parts["day_of_week"].alias("w"), parts["is_weekend"].alias("e")).collect()
    assert [(r.w, r.e) for r in got] == [(0, 0), (5, 1)]
    months = spark.createDataFrame([(dt.date(2024, m, 1),) for m in (2, 3, 9, 10)], "d date")
    got = months.select(season(F.month("d")).alias("s"), seasonal_bias(F.col("d")).alias("b")).collect()
    assert [(r.s, r.b) for r in got] == [(0, 60.0), (1, 0.0), (2, 0.0), (3, 60.0)]


def test_round_half_up(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.5,)], "v double")
    got = [r.x for r in df.select(round_half_up(F.col("v")).alias("x")).collect()]
    assert got[2] == -1.5 and all(isinstance(x, float) for x in got)


def _series(spark, values, key="s1", start=dt.date(2024, 1, 1)):
    rows = [(key, start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "station_id string, date date, v double")


def test_interpolate_then_edges(spark):
    df = _series(spark, [None, 1.0, None, None, 7.0, None])
    lin = interpolate_linear(df, ["v"], suffix="_lin")
    both = fill_edges(lin, ["v_lin"], suffix="_f").orderBy("date").collect()
    assert [r.v_lin for r in both] == [None, 1.0, 3.0, 5.0, 7.0, 7.0]
    assert [r.v_lin_f for r in both] == [1.0, 1.0, 3.0, 5.0, 7.0, 7.0]


def test_interpolation_ignores_partitioning(spark):
    a = _series(spark, [None, 2.0, None, 8.0, None], "a")
    b = _series(spark, [4.0, None, None, None, 0.0], "b")
    df = a.unionByName(b)
    one = interpolate_linear(df, ["v"]).orderBy("station_id", "date").collect()
    many = interpolate_linear(df.repartition(7), ["v"]).orderBy("station_id", "date").collect()
    assert one == many
    assert [r.v for r in one if r.station_id == "b"] == [4.0, 3.0, 2.0, 1.0, 0.0]


def test_densify_inserts_missing_days(spark):
    rows = [("s", dt.date(2024, 1, 1), 1.0), ("s", dt.date(2024, 1, 4), 4.0), ("t", dt.date(2024, 1, 2), 2.0)]
    df = spark.createDataFrame(rows, "station_id string, date date, v double")
    out = densify_daily(df, ["v"]).orderBy("station_id", "date").collect()
    assert [(r.station_id, r.date.day, r.v, r.inserted) for r in out] == [
        ("s", 1, 1.0, False), ("s", 2, None, True), ("s", 3, None, True), ("s", 4, 4.0, False),
        ("t", 2, 2.0, False)]


@pytest.mark.parametrize("n,expected", [(14, 0), (15, 1), (30, 16)])
def test_window_counts(spark, n, expected):
    df = _series(spark, [float(i) for i in range(n)])
    numbered = number_windows(df)
    windows = with_windows(numbered, ["v"]).where(F.col("window_index") >= 1)
    assert windows.count() == expected
    if expected:
        first = windows.orderBy("date").first()
        assert [w[0] for w in first.window] == [float(i) for i in range(14)]


def test_split_sizes(spark):
    df = spark.createDataFrame([("s", i, 1232) for i in range(1, 1233)],
                               "station_id string, window_index long, n_windows long")
    out = chronological_split(df)
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 985, "test": 247}
    assert out.where("calib").count() == 985 - 788


def test_conformal_width_examples(spark):
    scores = spark.createDataFrame([("pm2_5", float(x)) for x in (1, 2, 4, 8, 16)], "target string, score double")
    w = exact_percentile(scores, "target", "score", 0.9, name="width").first()
    assert w.width == pytest.approx(12.8) and w.n == 5
    fs = finite_sample_widths(scores).first()
    assert fs.width is None and fs.n == 5  # k = ceil(6 * 0.9) = 6 > 5
    rows = spark.createDataFrame([("pm2_5", 10.0)], "target string, prediction double")
    widths = spark.createDataFrame([("pm2_5", 12.8)], "target string, width double")
    iv = conformal_interval(rows, widths).first()
    assert (iv.lo90, iv.hi90) == (0.0, pytest.approx(22.8))


def test_exact_percentile_matches_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    values = rng.gamma(2.0, 10.0, size=4000).round(2)
    values[:500] = 7.0  # many ties
    df = spark.createDataFrame([("a", float(v)) for v in values], "target string, score double")
    got = exact_percentile(df, "target", "score", 0.9, name="w", accuracy=1000).first().w
    assert got == pytest.approx(float(np.percentile(values, 90)))


def test_quantile_crossing_is_undone(spark):
    import math
    df = spark.createDataFrame([(math.log1p(40.0), math.log1p(30.0), math.log1p(50.0), dt.date(2024, 6, 1))],
                               "a double, b double, c double, d date")
    pred, lo, hi = sort_quantiles(F.col("a"), F.col("b"), F.col("c"), F.col("d"))
    r = df.select(pred.alias("p"), lo.alias("lo"), hi.alias("hi")).first()
    assert (r.p, r.lo, r.hi) == (40.0, 30.0, 50.0)


def test_interval_validation_examples(spark):
    df = spark.createDataFrame([(100.0, 10.0, 80.0, 120.0, 70.0, 130.0), (100.0, 0.0, 100.0, 100.0, 100.0, 100.0),
                                (100.0, 10.0, 80.0, 120.0, 90.0, 110.0)],
                               "prediction double, std double, lo90 double, hi90 double, lo95 double, hi95 double")
    got = [r.errors for r in interval_errors(df).collect()]
    assert got == [[], ["non_positive_std"], ["narrower_95"]]


def test_percentile_of_a_small_group_beside_a_large_one(spark):
    rng = random.Random(5)
    values = {"large": [rng.random() for _ in range(30000)], "small": [3.0, 1.0, 2.0], "one": [4.0]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double")
    got = {r.k: r.value for r in exact_percentile(df, "k", "v", 0.9).collect()}
    for k, vs in values.items():
        assert got[k] == pytest.approx(float(np.quantile(vs, 0.9)), abs=1e-12)
