"""Jobs over landed weather payloads: daily and hourly tables, blending and splicing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions import format_time, sky_condition
from airshed.operators.series import last_n
from airshed.schemas import HOURLY_ARRAYS, WEATHER
from airshed.session import use_utc
from airshed.sources.payloads import (archive_daily_weather, array_daily_rows, array_hourly_rows,
                                      array_quarantine, latest_by, param_daily_weather,
                                      param_quarantine)
from airshed.sources.tables import read_table


def _param(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "param_payloads")


def _arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "array_payloads")


def ingest_param_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather per station and day from parameter-map payloads, latest fetch winning."""
    return param_daily_weather(_param(spark, data_dir))


def quarantine_param_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameter-map payloads that give no rows, with a reason."""
    return param_quarantine(_param(spark, data_dir))


def ingest_array_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows of every archive and forecast payload, one per payload and date."""
    return array_daily_rows(_arrays(spark, data_dir))


def quarantine_array_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parallel-array payloads without a daily block, with a reason."""
    return array_quarantine(_arrays(spark, data_dir))


def ingest_array_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows of every forecast payload, one per payload and hour; wind in km/h."""
    return array_hourly_rows(_arrays(spark, data_dir))


def quarantine_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather payloads of both kinds that give no rows, each with its reason."""
    columns = ["payload_id", "station_id", "fetched_at", "reason", "body"]
    parts = {"param_payloads": quarantine_param_payloads(spark, data_dir),
             "array_payloads": quarantine_array_payloads(spark, data_dir)}
    params, arrays = (df.select(F.lit(name).alias("table_name"), *columns) for name, df in parts.items())
    return params.unionByName(arrays)


def blend_history(primary: DataFrame, backup: DataFrame) -> DataFrame:
    """Cell-by-cell blend of two daily weather tables keyed by (station_id, date).

    Every station-day of either side appears; each column takes the primary
    value when known, else the backup's.
    """
    p = primary.select("station_id", "date", *[F.col(c).alias(f"_p_{c}") for c in WEATHER])
    b = backup.select("station_id", "date", *[F.col(c).alias(f"_b_{c}") for c in WEATHER])
    joined = p.join(b, ["station_id", "date"], "full_outer")
    return joined.select("station_id", "date",
                         *[F.coalesce(F.col(f"_p_{c}"), F.col(f"_b_{c}")).alias(c) for c in WEATHER])


def weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    primary = param_daily_weather(_param(spark, data_dir))
    backup = archive_daily_weather(array_daily_rows(_arrays(spark, data_dir)))
    return blend_history(primary, backup)


def blend_weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily history per station: parameter-map weather, else the latest archive's value."""
    return weather_history(spark, data_dir)


def latest_outlook_rows(array_rows: DataFrame) -> DataFrame:
    """Daily rows of each station's latest forecast payload (ties to the larger payload id)."""
    forecast = array_rows.where(F.col("kind") == "forecast")
    latest = latest_by(forecast.select("station_id", "fetched_at", "payload_id").distinct(),
                       ["station_id"], ["fetched_at", "payload_id"], [])
    return forecast.join(latest.select("station_id", "payload_id"), ["station_id", "payload_id"])


def splice(history: DataFrame, outlook: DataFrame, key: list[str]) -> DataFrame:
    """Stack history and outlook; on a shared date the whole history row wins.

    One aggregate per key and date picks the row with the lower priority, so
    rows never mix cells across sides.
    """
    h = history.select(*key, "date", *WEATHER, F.lit(0).alias("_prio"))
    o = outlook.select(*key, "date", *WEATHER, F.lit(1).alias("_prio"))
    both = h.unionByName(o)
    best = both.groupBy(*key, "date").agg(
        F.min_by(F.struct(*WEATHER, "_prio"), F.col("_prio")).alias("_row"))
    return best.select(*key, "date", *[F.col(f"_row.{c}").alias(c) for c in WEATHER],
                       (F.col("_row._prio") == 1).alias("from_outlook"))


def splice_history_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blended history stacked with each station's latest outlook; history wins whole."""
    arrays = array_daily_rows(_arrays(spark, data_dir))
    history = blend_history(param_daily_weather(_param(spark, data_dir)),
                            archive_daily_weather(arrays))
    return splice(history, latest_outlook_rows(arrays), ["station_id"])


def latest_history_rows(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Each station's latest ``n`` rows of blended history; rank 1 is the latest."""
    out = last_n(weather_history(spark, data_dir), n)
    return out.select("station_id", "date", *WEATHER, F.col("rank").cast("int").alias("rank"))


def humidity_unit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose humidity never reaches 1.0 (probably a fraction, not a percentage)."""
    daily = param_daily_weather(_param(spark, data_dir))
    agg = daily.groupBy("station_id").agg(F.max("humidity").alias("max_humidity"))
    return agg.withColumn("suspect", F.coalesce(F.col("max_humidity") < 1.0, F.lit(False)))


def latest_hourly(hourly: DataFrame) -> DataFrame:
    """One row per (station_id, time): the payload with the latest fetch holding that hour."""
    return latest_by(hourly, ["station_id", "time"], ["fetched_at", "payload_id"], HOURLY_ARRAYS)


def hourly_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-by-hour outlook per station with the sky condition of each hour."""
    hourly = latest_hourly(array_hourly_rows(_arrays(spark, data_dir)))
    return hourly.select(
        "station_id", "time", F.to_date("time").alias("date"),
        format_time(F.col("time"), "hour").alias("hour"),
        F.col("temperature_2m").alias("temp"), F.col("relative_humidity_2m").alias("humidity"),
        "rain", F.col("wind_speed_10m").alias("wind"),
        sky_condition(F.col("rain"), F.col("cloud_cover")).alias("condition"))


def handover_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and fetch day: days between the end of archive history and the forecast start."""
    rows = array_daily_rows(_arrays(spark, data_dir))
    is_archive = F.col("kind") == "archive"
    is_forecast = F.col("kind") == "forecast"
    agg = (rows.groupBy("station_id", F.to_date("fetch_local").alias("fetch_day"))
           .agg(F.max(F.when(is_archive, F.col("date"))).alias("last_history"),
                F.max(F.when(is_archive & F.col("temp_avg").isNotNull(), F.col("date"))).alias("last_valued"),
                F.min(F.when(is_forecast, F.col("date"))).alias("first_forecast")))
    agg = agg.where(F.col("last_history").isNotNull() & F.col("first_forecast").isNotNull())
    gap = F.date_diff("first_forecast", "last_history")
    return agg.select(
        "station_id", "fetch_day", "last_history", "last_valued", "first_forecast",
        gap.cast("int").alias("gap_days"),
        F.when(gap - 1 > 0, gap - 1).otherwise(F.lit(0)).cast("int").alias("missing_days"),
        F.date_diff("first_forecast", "last_valued").cast("int").alias("valued_gap_days"))
