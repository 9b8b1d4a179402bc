"""Published daily means that late readings and corrections changed afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.series import exact_mean
from airshed.plans.landing import write_parts
from airshed.schemas import POLLUTANTS
from airshed.session import materialize, scratch_path, use_utc
from airshed.sources.readings import null_sentinels, split_readings
from airshed.sources.tables import read_table

# A day is published this many days after it began: two days after its end.
PUBLISHED_AFTER = 3


def means_before_and_after(readings: DataFrame, stations: DataFrame, published_after: int = PUBLISHED_AFTER) -> DataFrame:
    """Each station-day's means when it was published and now.

    Returns ``station_id``, ``date``, ``published_<pollutant>`` and
    ``corrected_<pollutant>``, ``n_published`` and ``n_corrected`` (clean readings then and
    now), and ``n_added`` and ``n_removed`` (readings in only one of the two).  Both states
    come from one pass: a sensor's reading of an hour is the last one received, and the
    last one received before the day's cutoff.
    """
    usable, _ = split_readings(readings, stations)
    landed = F.struct("received_at", "reading_id", "station_id", *POLLUTANTS)
    cutoff = F.date_add(F.to_date("time"), published_after).cast("timestamp_ntz")
    in_time = F.col("received_at").cast("timestamp_ntz") < cutoff
    best = usable.groupBy("sensor_id", "time").agg(
        F.max(F.when(in_time, landed)).alias("then"), F.max(landed).alias("now"))
    moved = ~F.equal_null("then.reading_id", "now.reading_id")

    def side(state: str):
        values = [(F.when(F.lit(kept == state), null_sentinels(F.col(f"{state}.{c}")))).alias(f"{name}_{c}")
                  for kept, name in (("then", "published"), ("now", "corrected")) for c in POLLUTANTS]
        return F.struct(F.col(f"{state}.station_id").alias("station_id"), F.lit(state == "now").alias("is_now"),
                        moved.alias("moved"), *values)

    sides = best.select(F.to_date("time").alias("date"), F.inline(F.array(side("then"), side("now")))).where(
        "station_id is not null")
    return sides.groupBy("station_id", "date").agg(
        *[exact_mean(f"{p}_{c}").alias(f"{p}_{c}") for p in ("published", "corrected") for c in POLLUTANTS],
        F.count_if(~F.col("is_now")).alias("n_published"), F.count_if("is_now").alias("n_corrected"),
        F.count_if(F.col("is_now") & F.col("moved")).alias("n_added"),
        F.count_if(~F.col("is_now") & F.col("moved")).alias("n_removed"))


def replace_days(daily: DataFrame, restated: DataFrame) -> DataFrame:
    """The daily table with its restated days replaced; days that lost all their readings go."""
    new = restated.where("n_corrected > 0").select(
        "station_id", "date", *[F.col(f"corrected_{c}").alias(c) for c in POLLUTANTS])
    return daily.join(restated.select("station_id", "date"), ["station_id", "date"], "left_anti").unionByName(new)


def restate_daily_means(spark: SparkSession, data_dir: str, daily: DataFrame | None = None,
                        store: str | None = None) -> DataFrame:
    """Means that changed after publication, old and new, for every pollutant of a restated day.

    ``daily`` is the stored daily table; without it, the days as they were published are taken.
    The corrected table goes to the new folder ``store`` (a shared scratch folder if not given),
    so readers of the stored table are not disturbed.
    """
    use_utc(spark)
    days = materialize(means_before_and_after(read_table(spark, data_dir, "air_readings"),
                                              read_table(spark, data_dir, "stations")))
    restated = days.where("n_added + n_removed > 0")
    if daily is None:
        daily = days.where("n_published > 0").select(
            "station_id", "date", *[F.col(f"published_{c}").alias(c) for c in POLLUTANTS])
    write_parts(replace_days(daily, restated), f"{store or scratch_path(spark, 'restated')}/daily", None)
    each = F.inline(F.array(*[F.struct(
        F.lit(c).alias("pollutant"), F.col(f"published_{c}").alias("published"), F.col(f"corrected_{c}").alias("corrected"))
        for c in POLLUTANTS]))
    return restated.select("station_id", "date", "n_added", "n_removed", each).select(
        "station_id", "date", "pollutant", "published", "corrected", "n_added", "n_removed")
