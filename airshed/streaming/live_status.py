"""Current air-quality class of every station, kept up to date as readings land (Structured Streaming).

The stream keeps the readings of each station's month as state, one per sensor and time, so a
correction replaces its reading whenever it comes.  Whenever hours change, it appends their
new means; ``current_status`` picks each station's latest hour with a value from these.
Such a state is bounded by the station's sensors and their readings of one month; smaller ones would
cost more to open than to update.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions import aqi_color, aqi_status, round_half_up
from airshed.schemas import AIR_READINGS
from airshed.sources.readings import null_sentinels
from airshed.sources.tables import read_table

READING = ["sensor", "time", "received", "reading", "pm2_5"]
STATE = "version long, sensor array<long>, time array<long>, received array<long>, reading array<long>, pm2_5 array<double>"
HOURS = "station_id string, hour long, version long, n_values long, pm2_5 double"
HOUR = 3_600_000_000


def latest_readings(readings: pd.DataFrame) -> pd.DataFrame:
    """One reading per sensor and time: the one received last, ties to the larger reading id."""
    return readings.sort_values(["received", "reading"]).drop_duplicates(["sensor", "time"], keep="last")


def _update(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Take new readings of a station's month into its state and return the hours that they touch."""
    new = pd.concat([f[READING] for f in frames])
    version, held = 0, []
    if state.exists:
        version, *columns = state.get
        held = [pd.DataFrame(dict(zip(READING, columns))).astype({"pm2_5": "float64"})]
    day = latest_readings(pd.concat([*held, new]))
    state.update((version + 1, *[day[c].tolist() for c in READING]))
    hours = day["time"] // HOUR
    touched = hours.isin((new["time"] // HOUR).unique())
    values = day.loc[touched, "pm2_5"].groupby(hours[touched])
    n, mean = values.count(), values.first()
    if (n > 1).any():
        several = touched & hours.isin(n.index[n > 1]) & day["pm2_5"].notna()
        mean.update(day.loc[several, "pm2_5"].groupby(hours[several]).agg(lambda v: math.fsum(v) / len(v)))
    yield pd.DataFrame({"station_id": key[0], "hour": n.index * HOUR, "version": version + 1, "n_values": n.to_numpy(),
                        "pm2_5": mean.to_numpy("float64")})


def hourly_mean_stream(spark: SparkSession, data_dir: str, file_name: str = "air_readings.parquet") -> DataFrame:
    """The streaming plan: the mean PM2.5 of every station-hour, again each time that it changes."""
    raw = (spark.readStream.schema(AIR_READINGS).option("maxFilesPerTrigger", 64)
           .parquet(f"{data_dir.rstrip('/')}/{{{file_name}}}"))
    known = read_table(spark, data_dir, "stations").select(F.col("station_id").alias("_known")).distinct()
    usable = raw.where(F.col("time").isNotNull()).join(known, raw["station_id"] == known["_known"]).select(
        "station_id", F.trunc("time", "month").alias("month"), F.col("sensor_id").alias("sensor"),
        F.unix_micros(F.col("time").cast("timestamp")).alias("time"),
        F.coalesce(F.unix_micros("received_at"), F.lit(-2**63)).alias("received"),
        F.col("reading_id").alias("reading"), null_sentinels(F.col("pm2_5")).alias("pm2_5"))
    return usable.groupBy("station_id", "month").applyInPandasWithState(_update, HOURS, STATE, "append", "NoTimeout")


def start_hourly_mean_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint_dir: str,
                             file_name: str = "air_readings.parquet"):
    """Take in everything landed since the last run of ``checkpoint_dir``, appending changed hours to ``out_dir``."""
    return (hourly_mean_stream(spark, data_dir, file_name).writeStream.format("parquet").option("path", out_dir)
            .option("checkpointLocation", checkpoint_dir).outputMode("append").trigger(availableNow=True).start())


def current_status(hours: DataFrame) -> DataFrame:
    """Each station's latest hour with a PM2.5 value, and its class."""
    latest = hours.groupBy("station_id", "hour").agg(F.max(F.struct("version", "n_values", "pm2_5")).alias("v"))
    now = latest.where("v.n_values > 0").groupBy("station_id").agg(
        F.max(F.struct("hour", "v.n_values", "v.pm2_5")).alias("now"))
    rounded = round_half_up(F.col("now.pm2_5"))
    return now.select("station_id", F.timestamp_micros("now.hour").cast("timestamp_ntz").alias("hour"), "now.n_values",
                      "now.pm2_5", aqi_status(rounded).alias("status"), aqi_color(rounded).alias("color"))
