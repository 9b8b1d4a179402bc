"""Model jobs: fitting, scoring, held-out accuracy, intervals and bundles.

All of them share one forecaster per data folder, whose parts are fitted on first use (see
``models.forecaster``).
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions import (aqi_color, aqi_status, non_negative, pm_guardrail as guardrail,
                               round_half_up, seasonal_bias, unscale, calendar_parts, cyclic_degrees)
from airshed.models.encoder import IMPUTE_SCALED, embed
from airshed.models.forecaster import (QUANTILE_ALPHAS, Forecaster, data_version, group_models, guard, label_col,
                                       load_bundle, quantile_name, save_bundle, training, with_predictions)
from airshed.models.forecaster import score_targets as predict_targets
from airshed.operators.metrics import class_accuracy
from airshed.operators.metrics import regression_metrics as metrics_of
from airshed.operators.metrics import to_long
from airshed.plans.evaluation import sort_quantiles, summarize_draws
from airshed.plans.reports import log_metrics
from airshed.plans.requests import (cut_forecast_windows, load_timeline, overlay_current_hour,
                                    requests_table)
from airshed.schemas import MODEL_FEATURES, PLAIN_FEATURES, PM_TARGETS, TARGETS, WEATHER, WEATHER_TARGETS
from airshed.session import materialize, scratch_path
from airshed.sources.payloads import array_daily_rows, array_hourly_rows
from airshed.sources.tables import read_table
from airshed.streaming.refresh import normalize_method

MC_DRAWS = 50


def _metrics(scored: DataFrame, n_features, prefix: str = "pred_") -> DataFrame:
    long = to_long(guard(scored, prefix), ["station_id", "date"], {t: (t, f"{prefix}{t}") for t in TARGETS})
    out = metrics_of(long)
    nf = n_features if isinstance(n_features, dict) else {t: n_features for t in TARGETS}
    nf_col = F.create_map(*[x for t, n in nf.items() for x in (F.lit(t), F.lit(int(n)))])
    return out.select("target", F.col("n").alias("n_test"), nf_col[F.col("target")].cast("int").alias("n_features"),
                      "mse", "rmse", "mae", "r2")


def train_forecast_models(spark: SparkSession, data_dir: str, store: str | None = None, log: str | None = None) -> DataFrame:
    """Train the hybrid forecaster and report held-out accuracy per target (real units, guardrails).

    The new folder ``store`` (a shared scratch folder if not given) gets the model ``bundle`` and the
    held-out ``predictions``.  The accuracy, and for PM2.5 the share of days in the right air-quality
    class, is appended to the metrics log ``log`` (by default in ``store``), once per state of the data.
    """
    data = training(spark, data_dir)
    store = store or scratch_path(spark, "trained")
    scored = guard(predict_targets(data.hybrid.where("split = 'test'"), data.forests("chained"), raw=True))
    scored.select("station_id", "date", *TARGETS, *[f"pred_{t}" for t in TARGETS]).write.parquet(f"{store}/predictions")
    save_bundle(data.forecaster, spark, f"{store}/bundle")
    stored = spark.read.parquet(f"{store}/predictions")
    out = materialize(_metrics(stored, len(MODEL_FEATURES)))
    classes = class_accuracy(stored.where("pm2_5 is not null"), "pm2_5", "pred_pm2_5").select(
        F.lit("pm2_5").alias("target"), F.col("accuracy").alias("class_accuracy"))
    run_id = zlib.crc32(repr(data_version(spark, data_dir)).encode())
    log_metrics(out.join(classes, "target", "left"), log or f"{store}/metric_log", run_id, "chained_trees")
    return out.withColumn("leaked", F.col("target").isin(WEATHER_TARGETS))


def fit_trees_without_own_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of trees whose features leave out the target's own same-day value."""
    data = training(spark, data_dir)
    own = data.forests("own_excluded", "chained")
    forests = {t: own.get(t) or data.forests("chained")[t] for t in TARGETS}
    scored = predict_targets(data.hybrid.where("split = 'test'"), forests, raw=True)
    return _metrics(scored, {t: len(MODEL_FEATURES) - (t in WEATHER_TARGETS) for t in TARGETS})


def plain_tree_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of baseline trees on the 17 features without embeddings."""
    data = training(spark, data_dir)
    scored = predict_targets(data.plain.where("split = 'test'"), data.forests("plain"), raw=True)
    return _metrics(scored, len(PLAIN_FEATURES))


def fit_chained_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chained tree models: label, settings and size per target."""
    fitted = training(spark, data_dir).forests("chained")
    models = group_models("chained")
    rows = [(t, label_col(t), len(MODEL_FEATURES), len(f.feature), models[t].settings.depth, models[t].settings.rate,
             int((f.threshold < np.inf).sum())) for t, f in fitted.items()]
    return spark.createDataFrame(rows, "target string, label string, n_features int, trees int, max_depth int, "
                                       "step_size double, splits int")


def fit_sequence_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training history of the recurrent encoder: loss per epoch on fit and validation windows."""
    data = training(spark, data_dir)
    data.encoder()
    return spark.createDataFrame(data.forecaster.history, "epoch int, train_loss double, val_loss double")


def embed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoder's 32-value hidden state of every complete window, dropout off."""
    return training(spark, data_dir).hybrid.select("station_id", "date", "embedding")


def _unscale_outputs(fc: Forecaster, col: str = "scaled_output") -> dict:
    out = {}
    for i, t in enumerate(TARGETS):
        lo, rng = fc.scalers.get(("target", t), (None, None))
        if lo is None:
            out[t] = F.lit(None).cast("double")
            continue
        value = unscale(F.col(col)[i], F.lit(float(lo)), F.lit(float(rng)))
        out[t] = F.expm1(value) if t in PM_TARGETS else value
    return out


def _sequence_outputs(data, windows: DataFrame) -> DataFrame:
    """The encoder's own eight outputs per window, in real units."""
    enc = embed(windows.select("station_id", "date", "window"), data.encoder(), with_output=True, impute=IMPUTE_SCALED)
    cols = _unscale_outputs(data.forecaster)
    return enc.select("station_id", "date", *[cols[t].alias(t) for t in TARGETS])


def sequence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoder's own eight outputs per window, returned to real units."""
    data = training(spark, data_dir)
    return _sequence_outputs(data, data.windows)


def evaluate_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence model, plain trees and their mean on their common held-out days, per target."""
    data = training(spark, data_dir)
    seq = _sequence_outputs(data, data.windows.where("split = 'test'")).withColumnsRenamed({t: f"seq_{t}" for t in TARGETS})
    plain = predict_targets(data.plain.where("split = 'test'"), data.forests("plain"), raw=True, prefix="tree_")
    both = plain.join(seq, ["station_id", "date"])
    parts = []
    for t in TARGETS:
        s, p = F.col(f"seq_{t}"), F.col(f"tree_{t}")
        parts += [F.lit(t), F.col(t), s, p, (s + p) / 2]
    long = both.select(F.stack(F.lit(len(TARGETS)), *parts).alias("target", "truth", "sequence", "plain_trees",
                                                                  "ensemble"))
    common = long.dropna(subset=["truth", "sequence", "plain_trees", "ensemble"])
    by_model = common.select("target", "truth", F.stack(
        F.lit(3), F.lit("sequence"), F.col("sequence"), F.lit("plain_trees"), F.col("plain_trees"),
        F.lit("ensemble"), F.col("ensemble")).alias("model", "prediction"))
    return metrics_of(by_model, by=["target", "model"]).select("target", "model", "n", "rmse", "mae", "r2")


def fit_quantile_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pinball-loss models for both PM targets at 0.05, 0.5 and 0.95 and their fit."""
    data = training(spark, data_dir)
    scored = with_predictions(data.hybrid, data.forests("quantile"), prefix="q_")
    parts = [x for t in PM_TARGETS for a in QUANTILE_ALPHAS for x in (
        F.lit(t), F.lit(a), F.col(label_col(t)), F.col(f"`q_{quantile_name(t, a)}`"))]
    long = scored.select("split", F.stack(F.lit(len(parts) // 4), *parts).alias("target", "alpha", "y", "q"))
    train = F.col("split") == "train"
    return long.where("y is not null and not isnan(y)").groupBy("target", "alpha").agg(
        F.count_if(train).alias("n_train"),
        F.avg(F.when(train, (F.col("y") < F.col("q")).cast("double"))).alias("share_below"),
        F.avg(F.when(~train, F.abs(F.col("y") - F.col("q")))).alias("test_mae_log"))


def calibrate_conformal_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformal half-widths of the PM targets from the trained models' calibration errors."""
    widths = training(spark, data_dir).widths()
    return spark.createDataFrame([(t, float(w), int(n)) for t, (w, n) in widths.items()],
                                 "target string, width double, n long")


def score_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of every target with a model for each feature row (PM in real units,
    winter offset added, non-negative targets clamped)."""
    data = training(spark, data_dir)
    scored = predict_targets(data.hybrid, data.forests("chained"))
    return scored.select("station_id", "date", *[F.col(f"pred_{t}").alias(t) for t in TARGETS])


def save_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fitted forecaster as a bundle in a new folder, reload it and check that the
    reloaded models predict the same values on every training row."""
    data = training(spark, data_dir)
    fc = data.complete()
    path = scratch_path(spark, "bundle")
    save_bundle(fc, spark, path)
    again = load_bundle(spark, path)
    rows = {"plain": data.plain, "chained": data.hybrid, "quantile": data.hybrid}
    out = [("scalers", len(again.scalers), again.scalers == fc.scalers),
           ("encoder", len(again.encoder), bool((again.encoder == fc.encoder).all())),
           ("conformal_widths", len(again.widths), again.widths == fc.widths)]
    for group, table in rows.items():
        both = with_predictions(with_predictions(table, fc.forests[group], "a_"), again.forests[group], "b_")
        same = both.agg(*[F.max(F.abs(F.col(f"`a_{n}`") - F.col(f"`b_{n}`"))).alias(n) for n in fc.forests[group]]).first()
        out += [(f"{group}/{n}", len(f.feature), same[n] == 0) for n, f in again.forests[group].items()]
    return spark.createDataFrame([(path, *r) for r in out],
                                 "bundle string, part string, items int, reload_matches boolean")


# ------------------------------------------------------------------ forecasting

def forecast_inputs(spark: SparkSession, data_dir: str, fc: Forecaster, requests: DataFrame | None = None) -> DataFrame:
    """Forecast windows with their target day's 17 plain features and scaled windows."""
    timeline = load_timeline(spark, data_dir, requests)
    w = Window.partitionBy("request_id").orderBy("date")
    timeline = timeline.withColumn("pressure_delta",
                                   F.coalesce(F.col("pressure") - F.lag("pressure").over(w), F.lit(0.0)))
    cut = cut_forecast_windows(timeline)
    parts = calendar_parts(F.col("date"))
    sin, cos = cyclic_degrees(F.col("wind_direction"))
    cut = cut.withColumns({**{k: parts[k] for k in ("month", "day_of_week", "day", "is_weekend")},
                           "wind_dir_sin": sin, "wind_dir_cos": cos})
    cut = cut.withColumn("features", F.array(*[F.col(c).cast("double") for c in PLAIN_FEATURES]))
    los = [fc.scalers.get(("input", c), (None, None)) for c in WEATHER]
    if all(lo is not None and rng is not None for lo, rng in los):
        lo_arr = F.array(*[F.lit(float(lo)) for lo, _ in los])
        rng_arr = F.array(*[F.lit(float(r)) for _, r in los])
        scaled_window = F.transform("window", lambda row: F.zip_with(
            F.zip_with(row, lo_arr, lambda v, lo: v - lo), rng_arr, lambda v, r: v / r))
    else:
        scaled_window = F.lit(None)
    return cut.withColumn("scaled_window", scaled_window)


def hybrid_or_plain(fc: Forecaster, inputs: DataFrame, offset: bool = True) -> DataFrame:
    """Score each window with the hybrid chain when it has an embedding, else with the baseline.

    ``inputs`` are read several times, so they should be materialized.
    """
    base = inputs.drop("window").withColumnRenamed("scaled_window", "window")
    if fc.encoder is not None:
        enc = embed(base.select("request_id", "date", "window"), fc.encoder).select(
            "request_id", "date", "embedding")
        rows = base.drop("window").join(enc, ["request_id", "date"], "left")
    else:
        rows = base.withColumn("embedding", F.lit(None).cast("array<float>"))
    hybrid = rows.where(F.col("embedding").isNotNull()).withColumn(
        "features", F.concat(F.transform("embedding", lambda v: v.cast("double")), F.col("features")))
    plain = rows.where(F.col("embedding").isNull())
    a = predict_targets(hybrid, fc.forests["chained"], offset=offset).withColumn("engine", F.lit("hybrid"))
    b = predict_targets(plain, fc.forests["plain"], offset=offset).withColumn("engine", F.lit("plain"))
    return a.unionByName(b, allowMissingColumns=True)


def score_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every forecast window, falling back to baseline trees without an embedding."""
    data = training(spark, data_dir)
    data.forests("chained", "plain")
    fc = data.forecaster
    scored = hybrid_or_plain(fc, materialize(forecast_inputs(spark, data_dir, fc).drop("window")), offset=False)
    return scored.select("request_id", "date", "engine", *[F.col(f"pred_{t}").alias(t) for t in TARGETS])


def _mc_summary(fc: Forecaster, inputs: DataFrame, draws: int = MC_DRAWS) -> DataFrame:
    """Dropout draws of both PM models per window, summarized per request, day and target."""
    base = inputs.drop("window").withColumnRenamed("scaled_window", "window").select(
        "request_id", "station_id", "date", "window", "features")
    enc = embed(base, fc.encoder, draws=draws).withColumn(
        "features", F.concat(F.transform("embedding", lambda v: v.cast("double")), F.col("features")))
    out = with_predictions(enc, {t: fc.forests["chained"][t] for t in PM_TARGETS}, "_log_").withColumns(
        {t: non_negative(F.expm1(F.col(f"_log_{t}"))) for t in PM_TARGETS})
    long = out.select("request_id", "date", F.stack(F.lit(2), *[x for t in PM_TARGETS for x in (
        F.lit(t), F.col(t))]).alias("target", "value"))
    return summarize_draws(long, keys=("request_id", "date", "target"))


def mc_dropout_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty dropout draws per forecast window summarized into PM intervals."""
    data = training(spark, data_dir)
    data.forests("chained")
    fc = data.forecaster
    return _mc_summary(fc, forecast_inputs(spark, data_dir, fc))


def forecast_seven_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven days of the eight targets per request with the requested interval method,
    guardrails, current-hour overlay and air-quality class."""
    return forecast_days(spark, data_dir, training(spark, data_dir).complete(), requests_table(spark, data_dir))


def forecast_days(spark: SparkSession, data_dir: str, fc: Forecaster, requests: DataFrame) -> DataFrame:
    """Forecast up to seven days for each of ``requests`` with the given forecaster."""
    reqs = requests.withColumn("method", normalize_method(F.col("method")))
    inputs = materialize(forecast_inputs(spark, data_dir, fc, requests).drop("window").join(
        reqs.select("request_id", "method"), "request_id"))
    point = materialize(hybrid_or_plain(fc, inputs))
    # quantile intervals for PM, on rows scored by the hybrid chain
    q_rows = point.where((F.col("engine") == "hybrid") & (F.col("method") == "quantile"))
    q_rows = with_predictions(q_rows, fc.forests["quantile"], "q_")
    q_cols = {}
    for t in PM_TARGETS:
        pred, lo, hi = sort_quantiles(*[F.col(f"`q_{quantile_name(t, a)}`") for a in QUANTILE_ALPHAS], F.col("date"))
        q_cols[t] = F.struct(F.lit(None).cast("double").alias("std"), F.array(lo, hi).alias("confidence_90"),
                             F.lit(None).cast("array<double>").alias("confidence_95"),
                             F.lit("quantile_regression").alias("method"), pred.alias("prediction"))
    q_rows = q_rows.select("request_id", "date", *[q_cols[t].alias(f"_q_{t}") for t in PM_TARGETS])
    mc = _mc_summary(fc, inputs.where(F.col("method") == "mc_dropout"))
    mc = mc.withColumns({c: F.col(c) + seasonal_bias(F.col("date"))
                         for c in ("prediction", "lo90", "hi90", "lo95", "hi95")})
    mc_cols = mc.groupBy("request_id", "date").pivot("target", PM_TARGETS).agg(F.first(F.struct(
        round_half_up(F.col("std")).alias("std"),
        F.array(round_half_up(F.col("lo90")), round_half_up(F.col("hi90"))).alias("confidence_90"),
        F.array(round_half_up(F.col("lo95")), round_half_up(F.col("hi95"))).alias("confidence_95"),
        F.lit("monte_carlo_dropout").alias("method"), round_half_up(F.col("prediction")).alias("prediction"))))
    mc_cols = mc_cols.select("request_id", "date", *[F.col(t).alias(f"_m_{t}") for t in PM_TARGETS])
    out = point.join(q_rows, ["request_id", "date"], "left").join(mc_cols, ["request_id", "date"], "left")
    for t in PM_TARGETS:
        w, _n = fc.widths.get(t, (None, None))
        conformal = F.struct(F.lit(None).cast("double").alias("std"), F.array(
            round_half_up(F.greatest(F.col(f"pred_{t}") - F.lit(w), F.lit(0.0))),
            round_half_up(F.col(f"pred_{t}") + F.lit(w))).alias("confidence_90"),
            F.lit(None).cast("array<double>").alias("confidence_95"), F.lit("conformal_prediction").alias("method"),
            round_half_up(F.col(f"pred_{t}")).alias("prediction")) if w is not None else F.lit(None)
        interval = (F.when(F.col("method") == "mc_dropout", F.col(f"_m_{t}"))
                    .when(F.col("method") == "quantile", F.col(f"_q_{t}"))
                    .when(F.col("method") == "conformal", conformal))
        out = out.withColumn(f"{t}_uncertainty", interval)
        point_value = F.coalesce(F.col(f"{t}_uncertainty.prediction"), F.col(f"pred_{t}"))
        out = out.withColumn(f"pred_{t}", point_value)
    out = out.withColumn("pred_pm2_5", guardrail(F.col("pred_pm2_5"), F.col("pred_pm10")))
    out = out.withColumns({f"pred_{t}": round_half_up(F.col(f"pred_{t}")) for t in TARGETS})
    payloads = read_table(spark, data_dir, "array_payloads")
    overlay = overlay_current_hour(requests.select("request_id", "station_id", "requested_at"),
                                   array_daily_rows(payloads), array_hourly_rows(payloads))
    ov = overlay.where("overlaid").select("request_id", "date", *[F.col(c).alias(f"_o_{c}") for c in
                                                                  ("temp_avg", "humidity", "wind_speed", "rainfall")])
    out = out.join(ov, ["request_id", "date"], "left")
    for c in ("temp_avg", "humidity", "wind_speed", "rainfall"):
        out = out.withColumn(f"pred_{c}", F.when(F.col(f"_o_{c}").isNotNull() | F.col("_o_temp_avg").isNotNull(),
                                                F.col(f"_o_{c}")).otherwise(F.col(f"pred_{c}")))
    out = out.withColumns({"status": aqi_status(F.col("pred_pm2_5")), "color": aqi_color(F.col("pred_pm2_5"))})
    return out.select("request_id", "station_id", "date", "horizon", "method", "engine",
                      *[F.col(f"pred_{t}").alias(t) for t in TARGETS], "pm2_5_uncertainty", "pm10_uncertainty",
                      "status", "color")
