"""Forecast skill, station offsets, stations left out, the metrics log, restated days and the live status."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airshed.plans.corrections import means_before_and_after, replace_days
from airshed.schemas import AIR_READINGS, POLLUTANTS
from airshed.session import scratch_path
from airshed.streaming.live_status import HOURS, current_status, start_hourly_mean_stream

DAY = dt.date(2024, 1, 10)


def readings(spark, rows):
    """Rows of (reading_id, sensor_id, time, pm2_5, received_at) of station S."""
    names = ["reading_id", "sensor_id", "time", "pm2_5", "received_at"]
    full = [{f.name: None for f in AIR_READINGS.fields} | {"station_id": "S"} | dict(zip(names, r)) for r in rows]
    return spark.createDataFrame(full, AIR_READINGS)


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute)


def test_late_readings_and_corrections_restate_a_day(spark):
    rows = readings(spark, [
        (1, 1, at(1), 10.0, at(1, 1)), (2, 2, at(1), 20.0, at(4)),  # received at the cutoff, so late
        (3, 1, at(2), 10.0, at(2, 1)), (4, 1, at(2), 30.0, at(9)),  # corrected late
        (5, 1, at(3), 10.0, at(3, 1)), (6, 1, at(3), 12.0, at(3, 2)), (6, 1, at(3), 12.0, at(3, 2)),  # corrected in time
        (7, 1, at(4), 10.0, at(9))])  # nothing published
    got = means_before_and_after(rows, spark.createDataFrame([("S",)], "station_id string"))
    assert {r.date.day: (r.published_pm2_5, r.corrected_pm2_5, r.n_added, r.n_removed) for r in got.collect()} == {
        1: (10.0, 15.0, 1, 0), 2: (10.0, 30.0, 1, 1), 3: (12.0, 12.0, 0, 0), 4: (None, 10.0, 1, 0)}
    daily = got.where("n_published > 0").select("station_id", "date", *[F.lit(0.0).alias(c) for c in POLLUTANTS])
    stored = replace_days(daily, got.where("n_added + n_removed > 0"))
    assert {r.date.day: r.pm2_5 for r in stored.collect()} == {1: 15.0, 2: 30.0, 3: 0.0, 4: 10.0}


@pytest.fixture
def landing(spark):
    folder = scratch_path(spark, "landing")
    spark.createDataFrame([("S",)], "station_id string").write.parquet(f"{folder}/stations.parquet")
    return folder


def test_live_status_follows_corrections(spark, landing):
    out, checkpoint = scratch_path(spark, "hours"), scratch_path(spark, "state")
    steps = [
        ([(1, 1, at(1, 8, 10), 20.0, at(1, 9)), (2, 1, at(1, 9, 10), 95.0, at(1, 10)), (3, 2, at(1, 9, 40), 96.0, at(1, 10))],
         (9, 2, 95.5, "Poor")),
        ([(4, 3, at(1, 7), 500.0, at(1, 11)), (3, 2, at(1, 9, 40), 96.0, at(1, 10))], (9, 2, 95.5, "Poor")),
        ([(5, 1, at(1, 9, 10), None, at(1, 12)), (6, 2, at(1, 9, 40), -999.0, at(1, 12))], (8, 1, 20.0, "Good"))]
    for rows, expected in steps:
        readings(spark, rows).write.mode("append").parquet(f"{landing}/air_readings.parquet")
        start_hourly_mean_stream(spark, landing, out, checkpoint).awaitTermination()
        now = current_status(spark.read.schema(HOURS).parquet(out)).collect()
        assert [(r.hour.hour, r.n_values, r.pm2_5, r.status) for r in now] == [expected]


def backlog(spark, landing):
    """Two sensors' readings of 20 days, in several files."""
    rows = [(i, i % 2, at(1 + i // 4, i // 2 % 2), float(i), at(25)) for i in range(80)]
    readings(spark, rows).repartition(4).write.parquet(f"{landing}/air_readings.parquet")


def test_live_status_keeps_one_state_for_a_month(spark, landing):
    backlog(spark, landing)
    out = scratch_path(spark, "hours")
    query = start_hourly_mean_stream(spark, landing, out, scratch_path(spark, "state"))
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    got = spark.read.schema(HOURS).parquet(out).collect()
    assert sorted((r.n_values, r.pm2_5) for r in got) == [(2, 2 * i + 0.5) for i in range(40)]
