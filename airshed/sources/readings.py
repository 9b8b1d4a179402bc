"""Landing of raw pollutant readings.

Sensor feeds re-deliver rows (same ``reading_id``) and send late corrections
(a new ``reading_id`` for the same sensor and hour, received later).  The clean
table holds one reading per ``(sensor_id, time)``: the one received last, ties
going to the larger ``reading_id``.  The choice is a hash aggregate of
``max(struct(received_at, reading_id, ...))`` per key, so it is combined map-side
and needs no sort; identical re-deliveries collapse in the same step, which
makes the result independent of row order and of how often a row arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.schemas import POLLUTANTS

SENTINEL = -999.0

CLEAN_COLUMNS = ["sensor_id", "time", "reading_id", "station_id", "source", "date",
                 *POLLUTANTS, "received_at"]


def null_sentinels(x: Column, sentinel: float = SENTINEL) -> Column:
    """The provider's error value and NaN become NULL; everything else is kept."""
    return F.when((x == sentinel) | F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def normalize_label(x: Column) -> Column:
    """Trim and lower-case a free-text label."""
    return F.lower(F.trim(x))


def split_readings(readings: DataFrame, stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Separate usable rows from quarantined ones.

    A row is quarantined when its time is missing or its station is not
    registered (exact id match).  Returns ``(usable, quarantined)``; the
    quarantined rows carry a ``reason``.
    """
    known = stations.select(F.col("station_id").alias("_known_id")).distinct()
    tagged = (readings
              .join(known, readings["station_id"] == known["_known_id"], "left")
              .withColumn("reason",
                          F.when(F.col("time").isNull(), F.lit("null_time"))
                          .when(F.col("_known_id").isNull(), F.lit("unknown_station")))
              .drop("_known_id"))
    usable = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return usable, quarantined


def latest_per_sensor_hour(usable: DataFrame) -> DataFrame:
    """One row per (sensor_id, time): latest ``received_at``, ties to the larger ``reading_id``."""
    payload = ["received_at", "reading_id", "station_id", "source", *POLLUTANTS]
    best = (usable.groupBy("sensor_id", "time")
            .agg(F.max(F.struct(*payload)).alias("_best")))
    return best.select("sensor_id", "time", *[F.col(f"_best.{c}").alias(c) for c in payload])


def clean_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """The clean reading table: one reading per sensor and hour, sentinels and NaN as NULL."""
    usable, _ = split_readings(readings, stations)
    kept = latest_per_sensor_hour(usable)
    return kept.select(
        "sensor_id", "time", "reading_id", "station_id",
        normalize_label(F.col("source")).alias("source"),
        F.to_date("time").alias("date"),
        *[null_sentinels(F.col(c)).alias(c) for c in POLLUTANTS],
        "received_at")


def quarantined_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Rejected landed readings with the reason; re-delivered copies count once."""
    rejected = split_readings(readings, stations)[1]
    rest = [c for c in rejected.columns if c != "reading_id"]
    best = rejected.groupBy("reading_id").agg(F.max(F.struct(*rest)).alias("_best"))
    return best.select("reading_id", *[F.col(f"_best.{c}").alias(c) for c in rest])
