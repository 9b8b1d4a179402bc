"""Parsing of landed weather payloads.

Bodies are parsed with declared JSON schemas (``from_json``), never inferred.
A body that is not valid JSON lands in the ``_corrupt_record`` field, which is
how quarantine tells bad JSON from a valid body without the wanted block.
Parsing is a narrow per-row projection followed by ``explode``/``inline``;
nothing here shuffles until the "latest fetch wins" aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.schemas import (ARRAY_BODY, CORRUPT, DAILY_ARRAYS, DAILY_BODY, HOURLY_ARRAYS,
                             HOURLY_BODY, PARAM_BODY, PARAM_NAMES, PARAM_RAIN_FALLBACK, WEATHER)
from airshed.session import spread
from airshed.sources.readings import SENTINEL

JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}

# Unit conversions applied after sentinels are removed: kPa to hPa, kWh/m² to MJ/m².
PARAM_UNIT_FACTORS = {"pressure": 10.0, "solar_radiation": 3.6}
# Daily wind arrives in km/h; the canonical unit is m/s.
KMH_PER_MS = 3.6


def latest_by(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Keep, per key, the whole row that is largest in ``order`` (later fields break ties).

    A hash aggregate of ``max(struct(order..., columns...))``: partial
    aggregation runs map-side, so a hot key costs one small state per task.
    """
    payload = order + [c for c in columns if c not in order and c not in keys]
    best = df.groupBy(*keys).agg(F.max(F.struct(*payload)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


# ------------------------------------------------------------ parameter maps

def parse_param_bodies(payloads: DataFrame) -> DataFrame:
    """Add ``parsed`` (declared schema) and ``reason`` (NULL when usable)."""
    parsed = payloads.withColumn("parsed", F.from_json("body", PARAM_BODY, JSON_OPTIONS))
    reason = (F.when(F.col("http_status") != 200, F.lit("bad_status"))
              .when(F.col(f"parsed.{CORRUPT}").isNotNull(), F.lit("bad_json"))
              .when(F.col("parsed.properties.parameter").isNull(), F.lit("no_properties")))
    return parsed.withColumn("reason", reason)


def _param_value(params: Column, name: str, day: Column) -> Column:
    return F.try_element_at(F.try_element_at(params, F.lit(name)), day)


def param_daily_rows(payloads: DataFrame) -> DataFrame:
    """One row per usable payload and distinct date key, in canonical names and metric units.

    The sentinel becomes NULL first, then pressure (kPa) and radiation (kWh/m²)
    are converted; an absent parameter or date gives NULL.
    """
    usable = parse_param_bodies(payloads).where(F.col("reason").isNull())
    params = F.col("parsed.properties.parameter")
    keys = F.array_distinct(F.flatten(F.transform(
        F.filter(F.map_values(params), lambda m: m.isNotNull()), lambda m: F.map_keys(m))))
    exploded = usable.select("payload_id", "station_id", "fetched_at",
                             params.alias("params"), F.explode(keys).alias("day_key"))
    p = F.col("params")
    day = F.col("day_key")
    cols = {}
    for canonical, name in PARAM_NAMES.items():
        value = _param_value(p, name, day)
        if canonical == "rainfall":
            value = F.when(F.map_contains_key(p, F.lit(name)), value).otherwise(
                _param_value(p, PARAM_RAIN_FALLBACK, day))
        value = F.when(value == SENTINEL, F.lit(None).cast("double")).otherwise(value)
        if canonical in PARAM_UNIT_FACTORS:
            value = value * PARAM_UNIT_FACTORS[canonical]
        cols[canonical] = value
    return exploded.select(
        "station_id", F.try_to_date(day, "yyyyMMdd").alias("date"),
        *[cols[c].alias(c) for c in WEATHER], "payload_id", "fetched_at")


def param_daily_weather(payloads: DataFrame) -> DataFrame:
    """Daily weather per (station_id, date): the latest fetch's whole row wins.

    Ties on ``fetched_at`` go to the larger ``payload_id``; cells are never
    mixed across payloads.
    """
    rows = param_daily_rows(payloads).where(F.col("date").isNotNull())
    best = latest_by(spread(rows, "station_id", "date"), ["station_id", "date"], ["fetched_at", "payload_id"], WEATHER)
    return best.select("station_id", "date", *WEATHER, "payload_id")


def param_quarantine(payloads: DataFrame) -> DataFrame:
    """Unusable parameter-map payloads with their reason."""
    return (parse_param_bodies(payloads).where(F.col("reason").isNotNull())
            .select("payload_id", "station_id", "fetched_at", "http_status", "reason", "body"))


# ------------------------------------------------------------ parallel arrays

def parse_array_bodies(payloads: DataFrame) -> DataFrame:
    """Add ``parsed`` (declared schema) and ``reason`` (NULL when the daily block exists)."""
    parsed = payloads.withColumn("parsed", F.from_json("body", DAILY_BODY, JSON_OPTIONS))
    reason = (F.when(F.col(f"parsed.{CORRUPT}").isNotNull(), F.lit("bad_json"))
              .when(F.col("parsed.daily").isNull(), F.lit("no_daily")))
    return parsed.withColumn("reason", reason)


def local_fetch_time(fetched_at: Column, offset_seconds: Column) -> Column:
    """UTC instant plus the station's offset, as local wall time (UTC session)."""
    return F.timestamp_add("SECOND", F.coalesce(offset_seconds, F.lit(0)),
                          fetched_at.cast("timestamp_ntz"))


def _or_empty(values: Column) -> Column:
    """An absent array as an empty one, so that its values are null and the others stay."""
    return F.coalesce(values, F.array().cast("array<double>"))


def array_daily_rows(payloads: DataFrame) -> DataFrame:
    """One row per (payload_id, date) of every daily block, archive and forecast alike.

    ``arrays_zip`` pads short arrays with NULL; wind goes from km/h to m/s.
    """
    parsed = parse_array_bodies(payloads).where(F.col("reason").isNull())
    daily = F.col("parsed.daily")
    zipped = F.arrays_zip(daily["time"].alias("time"),
                          *[_or_empty(daily[src]).alias(canonical) for canonical, src in DAILY_ARRAYS.items()])
    rows = parsed.select(
        "payload_id", "station_id", "kind", "fetched_at",
        local_fetch_time(F.col("fetched_at"), F.col("parsed.utc_offset_seconds")).alias("fetch_local"),
        F.inline(zipped))
    return rows.select(
        "payload_id", F.try_to_date(F.col("time"), "yyyy-MM-dd").alias("date"),
        "station_id", "kind", "fetched_at", "fetch_local",
        *[(F.col(c) / KMH_PER_MS).alias(c) if c == "wind_speed" else F.col(c) for c in WEATHER]
    ).where(F.col("date").isNotNull())


def array_quarantine(payloads: DataFrame) -> DataFrame:
    """Parallel-array payloads without a usable daily block, with their reason."""
    return (parse_array_bodies(payloads).where(F.col("reason").isNotNull())
            .select("payload_id", "station_id", "kind", "fetched_at", "reason", "body"))


def array_hourly_rows(payloads: DataFrame) -> DataFrame:
    """One row per (payload_id, time) of every hourly block; wind stays in km/h."""
    parsed = (payloads.withColumn("parsed", F.from_json("body", HOURLY_BODY, JSON_OPTIONS))
              .where(F.col(f"parsed.{CORRUPT}").isNull() & F.col("parsed.hourly").isNotNull()))
    hourly = F.col("parsed.hourly")
    zipped = F.arrays_zip(hourly["time"].alias("hour_key"),
                          *[_or_empty(hourly[name]).alias(name) for name in HOURLY_ARRAYS])
    rows = parsed.select("payload_id", "station_id", "fetched_at", F.inline(zipped))
    return rows.select(
        "payload_id",
        F.to_timestamp_ntz(F.col("hour_key"), F.lit("yyyy-MM-dd'T'HH:mm")).alias("time"),
        "station_id", "fetched_at", *HOURLY_ARRAYS).where(F.col("time").isNotNull())


def archive_daily_weather(array_rows: DataFrame) -> DataFrame:
    """Archive rows reduced to one per (station_id, date), the latest fetch winning whole."""
    archive = array_rows.where(F.col("kind") == "archive")
    best = latest_by(spread(archive, "station_id", "date"), ["station_id", "date"], ["fetched_at", "payload_id"], WEATHER)
    return best.select("station_id", "date", *WEATHER)
