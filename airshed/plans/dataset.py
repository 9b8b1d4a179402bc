"""The joined daily training table and the features, splits and windows cut from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions import to_log
from airshed.operators.features import (chronological_split as split_windows, fit_minmax,
                                        number_windows, plain_feature_array, scaled, scaler_params,
                                        target_value, with_calendar, with_wind_pressure, with_windows)
from airshed.operators.series import add_row_id, drop_empty_rows, interpolate_linear
from airshed.plans.air import daily_pollutant_means
from airshed.schemas import MODEL_FEATURES, PLAIN_FEATURES, POLLUTANTS, TARGETS, WEATHER
from airshed.session import materialize, scratch_path, use_utc
from airshed.sources.payloads import param_daily_weather
from airshed.sources.tables import read_table

DATASET_COLUMNS = ["station_id", "date", *POLLUTANTS, *WEATHER, "year", "month", "day",
                   "day_of_week", "season", "id"]


def assemble_dataset(air_daily: DataFrame, weather_daily: DataFrame) -> DataFrame:
    """Join daily air quality and weather per station-day and add calendar parts and row ids.

    The air side drops days with no pollutant at all and fills gaps linearly
    by row position before the inner join.
    """
    air = drop_empty_rows(air_daily.select("station_id", "date", *POLLUTANTS), POLLUTANTS)
    air = interpolate_linear(air, POLLUTANTS)
    joined = air.join(weather_daily.select("station_id", "date", *WEATHER), ["station_id", "date"])
    out = add_row_id(with_calendar(joined))
    return out.select(*DATASET_COLUMNS)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble_dataset(daily_pollutant_means(spark, data_dir),
                            param_daily_weather(read_table(spark, data_dir, "param_payloads")))


def build_training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined daily air-quality and weather training table per station."""
    return training_table(spark, data_dir)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts, weekend flag, season and winter PM offset per training station-day."""
    out = with_calendar(training_table(spark, data_dir).select("station_id", "date"))
    return out.select("station_id", "date", "year", "month", "day", "day_of_week", "is_weekend",
                      "season", "bias")


def wind_pressure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind direction sine and cosine and the row-to-row pressure change per station."""
    out = with_wind_pressure(training_table(spark, data_dir))
    return out.select("station_id", "date", "wind_dir_sin", "wind_dir_cos", "pressure_delta")


def split_table(dataset: DataFrame) -> DataFrame:
    """Every training row with its window index, split label and calibration flag.

    Rows that end no window keep ``split`` NULL; they still feed lags and
    windows of later rows.
    """
    numbered = number_windows(dataset)
    labelled = split_windows(numbered)
    has_window = F.col("window_index") >= 1
    return labelled.withColumns({
        "split": F.when(has_window, F.col("split")),
        "calib": F.when(has_window, F.col("calib")),
    })


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test label of every window by time, first 80 % training, with calibration flags."""
    out = split_table(training_table(spark, data_dir)).where(F.col("window_index") >= 1)
    return out.select("station_id", "date", "split", "calib")


def training_rows(split: DataFrame) -> DataFrame:
    """Rows dated on or before their station's last training window (for fitting scalers)."""
    last_train = F.max(F.when(F.col("split") == "train", F.col("date"))).over(Window.partitionBy("station_id"))
    return split.withColumn("_last_train", last_train).where(F.col("date") <= F.col("_last_train"))


def fit_scalers(split: DataFrame) -> DataFrame:
    return fit_minmax(training_rows(split))


def minmax_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scalers of the weather inputs and modelled targets, fitted on training rows only."""
    return fit_scalers(split_table(training_table(spark, data_dir))).select(
        "kind", "feature", "lo", "hi", "range")


def windows_from(split: DataFrame, params) -> DataFrame:
    """Scaled 14-row weather windows and scaled labels for every row that ends a window."""
    scaled_inputs = split.select(
        "*", *[scaled(F.col(c), params, "input", c).alias(f"_s_{c}") for c in WEATHER])
    windowed = with_windows(scaled_inputs, [f"_s_{c}" for c in WEATHER])
    label = F.array(*[scaled(target_value(t), params, "target", t) for t in TARGETS])
    return (windowed.where(F.col("window_index") >= 1)
            .withColumn("label", label)
            .drop(*[f"_s_{c}" for c in WEATHER]))


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled 14-row weather windows with next-row scaled targets, per station."""
    split = materialize(split_table(training_table(spark, data_dir)))
    params = scaler_params(fit_scalers(split))
    return windows_from(split, params).select("station_id", "date", "window", "label")


def feature_rows(split: DataFrame) -> DataFrame:
    """Rows that end a window with the 17 plain features and modelled labels."""
    feats = with_wind_pressure(with_calendar(split))
    feats = plain_feature_array(feats)
    return feats.withColumns({"pm10_log": to_log(F.col("pm10")), "pm2_5_log": to_log(F.col("pm2_5"))})


def assemble_plain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 non-embedding features in model order with log-space PM labels per target day."""
    rows = feature_rows(split_table(training_table(spark, data_dir)))
    return rows.where(F.col("window_index") >= 1).select(
        "station_id", "date", "features", "pm10_log", "pm2_5_log", "temp_avg", "temp_min",
        "temp_max", "humidity", "rainfall", "wind_speed")


def check_feature_contract(df: DataFrame, expected: list[str]) -> DataFrame:
    """Compare a feature table's columns with the expected ordered list.

    One row per name in either list with its expected and found positions,
    a status ('ok', 'missing', 'extra', 'moved') and ``n_bad``, the count of
    NULL or NaN values (one aggregate pass over the table).
    """
    spark = df.sparkSession
    found = [f.name for f in df.schema.fields]
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    bad = []
    for c in found:
        test = F.col(c).isNull() | F.isnan(F.col(c)) if c in numeric else F.col(c).isNull()
        bad.append(F.count_if(test).alias(c))
    counts = df.agg(*bad)
    stacked = counts.select(F.stack(F.lit(len(found)), *[x for c in found for x in (F.lit(c), F.col(f"`{c}`"))])
                            .alias("feature", "n_bad"))
    names = list(dict.fromkeys(expected + found))
    meta = spark.createDataFrame(
        [(n, expected.index(n) + 1 if n in expected else None, found.index(n) + 1 if n in found else None)
         for n in names],
        "feature string, position_expected int, position_found int")
    status = (F.when(F.col("position_found").isNull(), F.lit("missing"))
              .when(F.col("position_expected").isNull(), F.lit("extra"))
              .when(F.col("position_expected") == F.col("position_found"), F.lit("ok"))
              .otherwise(F.lit("moved")))
    return (meta.join(F.broadcast(stacked), "feature", "left")
            .select("feature", "position_expected", "position_found", status.alias("status"), "n_bad"))


def feature_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the plain feature table against the 49-name model feature list before scoring."""
    plain = assemble_plain_features(spark, data_dir)
    expanded = plain.select(*[F.col("features")[i].alias(n) for i, n in enumerate(PLAIN_FEATURES)])
    return check_feature_contract(expanded, MODEL_FEATURES)


def build_before(spark: SparkSession, data_dir: str, cutoff) -> DataFrame:
    """The training table over readings received and payloads fetched before ``cutoff``."""
    from airshed.plans.air import pollutant_means
    from airshed.sources.readings import clean_readings

    readings = read_table(spark, data_dir, "air_readings").where(F.col("received_at") < cutoff)
    payloads = read_table(spark, data_dir, "param_payloads").where(F.col("fetched_at") < cutoff)
    return assemble_dataset(pollutant_means(clean_readings(readings, read_table(spark, data_dir, "stations"))),
                            param_daily_weather(payloads))


def renumber(df: DataFrame) -> DataFrame:
    return add_row_id(df.drop("id")).select(*DATASET_COLUMNS)


def merge_by_key(stored: DataFrame, update: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``update`` replace stored rows with the same key whole or are inserted;
    stored keys missing from the update stay."""
    cols = update.columns
    tagged = (stored.select(*cols, F.lit(1).alias("_src"))
              .unionByName(update.select(*cols, F.lit(0).alias("_src"))))
    rest = [c for c in cols if c not in keys]
    best = tagged.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.col("_src")).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def arrival_cutoff(spark: SparkSession, data_dir: str, share: float = 0.75):
    """An instant ``share`` of the way through the readings' arrival period."""
    row = read_table(spark, data_dir, "air_readings").agg(
        F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    return row["lo"] + (row["hi"] - row["lo"]) * share


def upsert_daily_dataset(spark: SparkSession, data_dir: str, cutoff=None, store: str | None = None) -> DataFrame:
    """Store the table built from data that arrived before ``cutoff``, then merge the
    full build into it by station and day; returns the merged table.

    Both are written by year to new folders under ``store`` (a shared scratch folder if not given).
    """
    use_utc(spark)
    cutoff = cutoff or arrival_cutoff(spark, data_dir)
    store = store or scratch_path(spark, "training-table")

    def write(df: DataFrame, name: str) -> DataFrame:
        df.repartition("year").write.partitionBy("year").parquet(f"{store}/{name}")
        return spark.read.schema(df.schema).parquet(f"{store}/{name}").select(*DATASET_COLUMNS)

    stored = write(build_before(spark, data_dir, F.lit(cutoff)), "before")
    return write(renumber(merge_by_key(stored, training_table(spark, data_dir), ["station_id", "date"])), "merged")
