"""Jobs over landed pollutant readings: the clean table, daily means and classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions import aqi_bin, non_negative, pm_guardrail as guardrail
from airshed.operators.classes import aqi_class_series, attach_advice
from airshed.operators.series import daily_mean, densify_daily, fill_edges, interpolate_linear
from airshed.schemas import POLLUTANTS
from airshed.session import use_utc
from airshed.sources.readings import CLEAN_COLUMNS, clean_readings, quarantined_readings
from airshed.sources.tables import read_table


def load_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return clean_readings(read_table(spark, data_dir, "air_readings"),
                          read_table(spark, data_dir, "stations"))


def ingest_air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings: one per sensor and hour, the latest correction winning.

    Rows without a time or with an unregistered station are quarantined (see
    ``quarantine_air_readings``); re-deliveries count once; -999 and NaN
    become NULL.  ``refresh_stored_tables`` writes this table partitioned by date.
    """
    return load_clean_readings(spark, data_dir).select(*CLEAN_COLUMNS)


def quarantine_air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed readings rejected by ``ingest_air_readings``, with a ``reason``."""
    use_utc(spark)
    return quarantined_readings(read_table(spark, data_dir, "air_readings"),
                                read_table(spark, data_dir, "stations"))


def pollutant_means(clean: DataFrame) -> DataFrame:
    return daily_mean(clean, POLLUTANTS)


def daily_pollutant_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each pollutant per station and local day over all the station's sensors."""
    return pollutant_means(load_clean_readings(spark, data_dir)).select(
        "station_id", "date", *POLLUTANTS)


def daily_aqi_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air-quality class of every station on every day between its first and last reading day."""
    return aqi_class_series(daily_pollutant_means(spark, data_dir))


def densify_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means with an all-NULL row (``inserted``) for every absent day of a station."""
    return densify_daily(daily_pollutant_means(spark, data_dir), POLLUTANTS)


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM10 and PM2.5 filled linearly by position (``*_lin``), then edge-filled (``*_filled``)."""
    dense = densify_daily_means(spark, data_dir).select("station_id", "date", "pm10", "pm2_5")
    lin = interpolate_linear(dense, ["pm10", "pm2_5"], suffix="_lin")
    filled = fill_edges(lin, ["pm10_lin", "pm2_5_lin"], suffix="_edge")
    return filled.select("station_id", "date", "pm10_lin", "pm2_5_lin",
                         F.col("pm10_lin_edge").alias("pm10_filled"),
                         F.col("pm2_5_lin_edge").alias("pm2_5_filled"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days per evaluation class of the daily mean PM2.5 (``none`` when unclassed)."""
    means = daily_pollutant_means(spark, data_dir)
    cls = F.coalesce(aqi_bin(F.col("pm2_5")), F.lit("none"))
    return means.groupBy("station_id", cls.alias("class")).agg(F.count("*").alias("days"))


def pm_guardrail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical PM limits on daily means: non-negative, PM2.5 within [PM10/4, PM10]."""
    means = daily_pollutant_means(spark, data_dir)
    clamped = means.select("station_id", "date", non_negative(F.col("pm10")).alias("pm10"),
                           non_negative(F.col("pm2_5")).alias("_pm2_5"))
    fixed = guardrail(F.col("_pm2_5"), F.col("pm10"))
    return clamped.select("station_id", "date", "pm10", fixed.alias("pm2_5"),
                          (~F.equal_null(fixed, F.col("_pm2_5"))).alias("changed"))


def attach_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advice (title, summary, do and avoid lists, icon) for every station-day class."""
    classes = daily_aqi_class(spark, data_dir).select("station_id", "date", "status")
    advice = read_table(spark, data_dir, "aqi_advice")
    return attach_advice(classes, advice).select(
        "station_id", "date", "status", "title", "summary", "do_list", "avoid_list", "icon")
