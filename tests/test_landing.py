"""Stored tables, rejected readings, incomplete payloads, empty metric groups and the stream over a table folder."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from airshed.operators.metrics import regression_metrics
from airshed.operators.series import interpolate_linear
from airshed.plans.dataset import merge_by_key
from airshed.plans.landing import write_parts
from airshed.schemas import AIR_READINGS
from airshed.session import scratch_path
from airshed.sources.payloads import array_daily_rows, param_daily_rows
from airshed.sources.readings import quarantined_readings


def test_merge_replaces_whole_rows_and_keeps_the_others(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    update = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    assert {tuple(r) for r in merge_by_key(stored, update, ["k"]).collect()} == {(1, "a"), (2, None), (3, "c")}


def test_stored_tables_come_back_as_written(spark):
    rows = spark.createDataFrame([(1, dt.date(2024, 1, 1), "a"), (2, None, "b")], "k int, date date, v string")
    for part in ("date", None):
        got = write_parts(rows, scratch_path(spark, "parts"), part)
        assert got.columns == rows.columns and {tuple(r) for r in got.collect()} == {tuple(r) for r in rows.collect()}


def test_rejected_readings_count_once(spark):
    row = {f.name: None for f in AIR_READINGS.fields} | {"sensor_id": 1, "pm10": -999.0}
    time = dt.datetime(2024, 1, 1)
    landed = [row | {"reading_id": i, "station_id": s, "time": t} for i, s, t in
              ((1, "S", time), (2, "S", None), (2, "S", None), (3, "s", time), (4, "s", None))]
    got = quarantined_readings(spark.createDataFrame(landed, AIR_READINGS), spark.createDataFrame([("S",)], "station_id string"))
    assert sorted((r.reading_id, r.reason, r.pm10) for r in got.collect()) == [
        (2, "null_time", -999.0), (3, "unknown_station", -999.0), (4, "null_time", -999.0)]


def test_payload_with_missing_arrays_keeps_the_others(spark):
    body = json.dumps({"utc_offset_seconds": 0, "daily": {
        "time": ["2024-01-01", "2024-01-02"], "temperature_2m_max": [5.0, 6.0], "rain_sum": None}})
    rows = spark.createDataFrame([(1, "S", "archive", dt.datetime(2024, 1, 3), body)],
                                 "payload_id long, station_id string, kind string, fetched_at timestamp, body string")
    got = array_daily_rows(rows).orderBy("date").select("temp_max", "rainfall").collect()
    assert [tuple(r) for r in got] == [(5.0, None), (6.0, None)]


def test_payload_with_a_null_parameter_keeps_the_others(spark):
    body = json.dumps({"properties": {"parameter": {"T2M": {"20240101": 4.0}, "RH2M": None}}})
    rows = spark.createDataFrame(
        [(1, "S", 20240101, 20240101, dt.datetime(2024, 1, 3), 200, body)],
        "payload_id long, station_id string, start_day int, end_day int, fetched_at timestamp, http_status int, body string")
    assert [tuple(r) for r in param_daily_rows(rows).select("temp_avg", "humidity").collect()] == [(4.0, None)]


def test_metrics_keep_a_target_without_known_pairs(spark):
    rows = spark.createDataFrame([("a", 1.0, 2.0), ("a", 3.0, 3.0), ("b", 1.0, None)],
                                 "target string, truth double, prediction double")
    got = {r.target: r for r in regression_metrics(rows).collect()}
    assert (got["a"].n, got["a"].mse, got["a"].mae, got["a"].r2) == (2, 0.5, 0.5, 0.5)
    assert (got["b"].n, got["b"].mse, got["b"].r2) == (0, None, None)


def test_series_filling_sorts_once_for_each_direction(spark):
    names = [f"c{i}" for i in range(6)]
    rows = spark.createDataFrame([("S", i, *[float(i) if (i + k) % 3 else None for k in range(6)]) for i in range(9)],
                                 "station_id string, date int, " + ", ".join(f"{n} double" for n in names))
    filled = interpolate_linear(rows, names)
    plan = filled._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Window [") <= 3
    assert [r.c1 for r in filled.orderBy("date").collect()] == [0, 1, 2, 3, 4, 5, 6, 7, 7]
    assert filled._jdf.queryExecution().executedPlan().toString().count("Sort [") <= 2
