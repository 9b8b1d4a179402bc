"""Declared schemas and the ordered name lists the models depend on."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten daily weather inputs, in the order windows and features use them.
WEATHER = ["temp_max", "temp_min", "temp_avg", "humidity", "wind_speed",
           "wind_direction", "pressure", "rainfall", "solar_radiation", "cloud_cover"]

# The six pollutants delivered by sensor feeds.
POLLUTANTS = ["pm10", "pm2_5", "carbon_monoxide", "nitrogen_dioxide", "ozone",
              "sulphur_dioxide"]

# The eight forecast targets, in label order.
TARGETS = ["pm10", "pm2_5", "temp_avg", "temp_min", "temp_max", "humidity",
           "rainfall", "wind_speed"]

# Targets modelled in log space.
PM_TARGETS = ["pm10", "pm2_5"]

# Weather targets that are also same-day model inputs.
WEATHER_TARGETS = ["temp_avg", "temp_min", "temp_max", "humidity", "rainfall", "wind_speed"]

# Targets that can never be negative (temperatures can).
NON_NEGATIVE_TARGETS = ["pm10", "pm2_5", "humidity", "rainfall", "wind_speed"]

# Derived calendar, wind and pressure features, in feature order.
DERIVED = ["month", "day_of_week", "day", "is_weekend", "wind_dir_sin", "wind_dir_cos",
           "pressure_delta"]

EMBEDDING_SIZE = 32
WINDOW_LENGTH = 14

# The 17 features scored without an embedding, in order.
PLAIN_FEATURES = WEATHER + DERIVED

# The 49 model features, in order: embedding, weather, derived.
MODEL_FEATURES = [f"emb_{i}" for i in range(EMBEDDING_SIZE)] + PLAIN_FEATURES

# ---------------------------------------------------------------- landed tables

STATIONS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("utc_offset", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("commissioned_on", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("notes", T.StringType()),
])

AIR_READINGS = T.StructType(
    [T.StructField("reading_id", T.LongType()),
     T.StructField("sensor_id", T.LongType()),
     T.StructField("station_id", T.StringType()),
     T.StructField("source", T.StringType()),
     T.StructField("time", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in POLLUTANTS]
    + [T.StructField("received_at", T.TimestampType())])

PARAM_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("start_day", T.IntegerType()),
    T.StructField("end_day", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

ARRAY_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("method", T.StringType()),
    T.StructField("client", T.StringType()),
])

FORECAST_CACHE = T.StructType([
    T.StructField("cache_id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("computed_at", T.TimestampNTZType()),
    T.StructField("prediction_date", T.DateType()),
    T.StructField("document", T.StringType()),
])

METRIC_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("target", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("mse", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("n_test", T.IntegerType()),
])

AQI_ADVICE = T.StructType([
    T.StructField("class_name", T.StringType()),
    T.StructField("class_rank", T.IntegerType()),
    T.StructField("color", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("do_list", T.ArrayType(T.StringType())),
    T.StructField("avoid_list", T.ArrayType(T.StringType())),
    T.StructField("icon", T.StringType()),
])

TABLES = {
    "stations": STATIONS,
    "air_readings": AIR_READINGS,
    "param_payloads": PARAM_PAYLOADS,
    "array_payloads": ARRAY_PAYLOADS,
    "forecast_requests": FORECAST_REQUESTS,
    "forecast_cache": FORECAST_CACHE,
    "metric_log": METRIC_LOG,
    "aqi_advice": AQI_ADVICE,
}

# ---------------------------------------------------------------- payload bodies

# Provider parameter names of the parameter-map payload, by canonical column.
PARAM_NAMES = {
    "temp_max": "T2M_MAX",
    "temp_min": "T2M_MIN",
    "temp_avg": "T2M",
    "humidity": "RH2M",
    "wind_speed": "WS10M",
    "wind_direction": "WD10M",
    "pressure": "PS",
    "rainfall": "PRECTOTCORR",
    "solar_radiation": "ALLSKY_SFC_SW_DWN",
    "cloud_cover": "CLOUD_AMT",
}
# Older fetches name corrected rain by its uncorrected name.
PARAM_RAIN_FALLBACK = "PRECTOT"

# Daily arrays of the parallel-array payload, by canonical column.
DAILY_ARRAYS = {
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "temp_avg": "temperature_2m_mean",
    "humidity": "relative_humidity_2m_mean",
    "wind_speed": "wind_speed_10m_max",
    "wind_direction": "wind_direction_10m_dominant",
    "pressure": "surface_pressure_mean",
    "rainfall": "rain_sum",
    "solar_radiation": "shortwave_radiation_sum",
    "cloud_cover": "cloud_cover_mean",
}

# Hourly arrays of the forecast payload, kept under their landed names.
HOURLY_ARRAYS = ["temperature_2m", "relative_humidity_2m", "rain", "surface_pressure",
                 "cloud_cover", "wind_speed_10m"]

CORRUPT = "_corrupt_record"

PARAM_BODY = T.StructType([
    T.StructField("properties", T.StructType([
        T.StructField("parameter", T.MapType(
            T.StringType(), T.MapType(T.StringType(), T.DoubleType()))),
    ])),
    T.StructField(CORRUPT, T.StringType()),
])

DAILY_BODY = T.StructType([
    T.StructField("utc_offset_seconds", T.LongType()),
    T.StructField("daily", T.StructType(
        [T.StructField("time", T.ArrayType(T.StringType()))]
        + [T.StructField(name, T.ArrayType(T.DoubleType())) for name in DAILY_ARRAYS.values()])),
    T.StructField(CORRUPT, T.StringType()),
])

HOURLY_BODY = T.StructType([
    T.StructField("hourly", T.StructType(
        [T.StructField("time", T.ArrayType(T.StringType()))]
        + [T.StructField(name, T.ArrayType(T.DoubleType())) for name in HOURLY_ARRAYS])),
    T.StructField(CORRUPT, T.StringType()),
])

ARRAY_BODY = T.StructType([
    T.StructField("utc_offset_seconds", T.LongType()),
    T.StructField("daily", T.StructType(
        [T.StructField("time", T.ArrayType(T.StringType()))]
        + [T.StructField(name, T.ArrayType(T.DoubleType())) for name in DAILY_ARRAYS.values()])),
    T.StructField("hourly", T.StructType(
        [T.StructField("time", T.ArrayType(T.StringType()))]
        + [T.StructField(name, T.ArrayType(T.DoubleType())) for name in HOURLY_ARRAYS])),
    T.StructField(CORRUPT, T.StringType()),
])
