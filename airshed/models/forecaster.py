"""The hybrid forecaster: scalers, encoder, trees per target, quantiles and widths.

``training`` gives the training data of a folder and fits each part of the forecaster on
first use, so a job waits only for the parts that it needs.  Fitted parts are kept per data
folder and state of its files, so the jobs of one session share them until new data lands.
``save_bundle`` and ``load_bundle`` store a forecaster as Parquet tables.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions import non_negative, pm_guardrail, seasonal_bias
from airshed.models.boosting import Forest
from airshed.models.encoder import IMPUTE_SCALED, EncoderConfig, embed, fit_encoder
from airshed.models.trees import PLAIN, Model, chained_models, fit_forests, predictions, quantile_model, unpack
from airshed.operators.features import scaler_params
from airshed.operators.quantiles import exact_percentile
from airshed.plans.dataset import feature_rows, fit_scalers, split_table, training_table, windows_from
from airshed.schemas import (MODEL_FEATURES, NON_NEGATIVE_TARGETS, PLAIN_FEATURES, PM_TARGETS, TARGETS,
                             WEATHER, WEATHER_TARGETS)
from airshed.session import materialize, spread
from airshed.sources.tables import read_table

QUANTILE_ALPHAS = [0.05, 0.5, 0.95]
BUNDLE_VERSION = 2
GROUPS = ("chained", "plain", "own_excluded", "quantile")


def label_col(target: str) -> str:
    """Training label of a target: PM in log space, the others as given."""
    return f"{target}_log" if target in PM_TARGETS else target


def quantile_name(target: str, alpha: float) -> str:
    return f"{target}/{alpha}"


def group_models(group: str) -> dict[str, Model]:
    """What is fitted for a group of trees, by target (and quantile).

    ``own_excluded`` trees of weather targets do not see the target's own same-day value.
    """
    labels = {t: label_col(t) for t in TARGETS}
    chained = chained_models(labels)
    if group == "chained":
        return chained
    if group == "plain":
        return {t: Model(labels[t], PLAIN) for t in TARGETS}
    if group == "own_excluded":
        return {t: Model(labels[t], chained[t].settings, MODEL_FEATURES.index(t)) for t in WEATHER_TARGETS}
    return {quantile_name(t, a): quantile_model(labels[t], a) for t in PM_TARGETS for a in QUANTILE_ALPHAS}


@dataclass
class Forecaster:
    """Fitted parameters; ``forests`` holds the trees of each group by name."""

    scalers: dict
    encoder: np.ndarray | None = None
    history: list = field(default_factory=list)
    forests: dict[str, dict[str, Forest]] = field(default_factory=dict)
    widths: dict = field(default_factory=dict)


class Training:
    """A split training table cut into windows and features, and the forecaster fitted to its 'train' rows."""

    def __init__(self, split: DataFrame, config: EncoderConfig | None = None):
        self.split = materialize(split)
        self.config = config or EncoderConfig()
        self.forecaster = Forecaster(scaler_params(fit_scalers(self.split)))

    @cached_property
    def windows(self) -> DataFrame:
        return windows_from(self.split, self.forecaster.scalers)

    @cached_property
    def plain(self) -> DataFrame:
        """Rows that end a window with their 17 plain ``features``."""
        return materialize(spread(feature_rows(self.split).where(F.col("window_index") >= 1)))

    @cached_property
    def hybrid(self) -> DataFrame:
        """Rows that end a window with all 49 ``features``: the window's embedding first."""
        emb = embed(self.windows.select("station_id", "date", "window"), self.encoder(), impute=IMPUTE_SCALED)
        return materialize(spread(self.plain.join(emb.select("station_id", "date", "embedding"), ["station_id", "date"]).withColumn(
            "features", F.concat(F.transform("embedding", lambda v: v.cast("double")), F.col("features")))))

    def encoder(self) -> np.ndarray:
        fc = self.forecaster
        if fc.encoder is None:
            fit = fit_encoder(self.windows, self.config)
            fc.encoder, fc.history = fit.weights, fit.history
        return fc.encoder

    def forests(self, *groups: str) -> dict[str, Forest]:
        """The trees of a group by name.  Groups that are missing are fitted together in one job."""
        done = self.forecaster.forests
        for table, names in (("plain", {"plain"}), ("hybrid", {"chained", "own_excluded", "quantile"})):
            missing = [g for g in groups if g in names and g not in done]
            if missing:
                models = {(g, n): m for g in missing for n, m in group_models(g).items()}
                fitted = fit_forests(getattr(self, table).where("split = 'train'"), "features", models)
                for g in missing:
                    done[g] = {n: f for (found, n), f in fitted.items() if found == g}
        return done[groups[0]]

    def widths(self) -> dict:
        """Conformal half-widths of the PM models: the 0.9 quantile of errors on calibration rows, and their number."""
        fc = self.forecaster
        if not fc.widths:
            scored = score_targets(self.hybrid.where("calib"), self.forests("chained"), raw=True)
            scores = scored.select(F.stack(F.lit(2), *[x for t in PM_TARGETS for x in (
                F.lit(t), F.abs(F.col(t) - F.col(f"pred_{t}")))]).alias("target", "score")).where("score is not null")
            fc.widths = {r["target"]: (r["width"], r["n"])
                         for r in exact_percentile(scores, "target", "score", 0.9, name="width").collect()}
        return fc.widths

    def complete(self) -> Forecaster:
        """The forecaster with all parts that serving needs."""
        self.forests("chained", "plain", "quantile")
        self.widths()
        return self.forecaster


_TRAINED: dict[tuple, Training] = {}


def data_version(spark: SparkSession, data_dir: str) -> tuple:
    """A checksum over the files of each table that training reads; it changes when data lands."""
    mark = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return tuple(
        read_table(spark, data_dir, name).select(mark.alias("m")).distinct()
        .agg(F.sum(F.col("m").cast("decimal(38,0)"))).first()[0]
        for name in ("stations", "air_readings", "param_payloads"))


def training(spark: SparkSession, data_dir: str) -> Training:
    """The training data of a folder, with what was fitted to it in this session."""
    key = (spark.sparkContext.applicationId, data_dir, data_version(spark, data_dir))
    if key not in _TRAINED:
        _TRAINED[key] = Training(split_table(training_table(spark, data_dir)))
    return _TRAINED[key]


def with_predictions(rows: DataFrame, forests: dict[str, Forest], prefix: str = "pred_") -> DataFrame:
    """Add what each forest predicts from ``features``, as fitted, as ``<prefix><name>``."""
    names = list(forests)
    scored = rows.withColumn("_scores", predictions(rows, "features", [forests[n] for n in names]))
    return scored.withColumns({f"{prefix}{n}": F.col("_scores")[i] for i, n in enumerate(names)}).drop("_scores")


def score_targets(rows: DataFrame, forests: dict[str, Forest], raw: bool = False, prefix: str = "pred_",
                  offset: bool = True) -> DataFrame:
    """Predict every target that has a model.

    PM returns to real units; unless ``raw``, the winter offset is added to PM
    (if ``offset``) and every non-negative target is clamped at 0 (temperatures never).
    """
    values = {}
    for t in forests:
        value = F.expm1(F.col(f"{prefix}{t}")) if t in PM_TARGETS else F.col(f"{prefix}{t}")
        if not raw:
            if offset and t in PM_TARGETS:
                value = value + seasonal_bias(F.col("date"))
            if t in NON_NEGATIVE_TARGETS:
                value = non_negative(value)
        values[f"{prefix}{t}"] = value
    return with_predictions(rows, forests, prefix).withColumns(values)


def guard(df: DataFrame, prefix: str = "pred_") -> DataFrame:
    """The evaluation guardrails: clamp non-negative targets, then limit PM2.5 by PM10."""
    cols = {f"{prefix}{t}": non_negative(F.col(f"{prefix}{t}")) for t in NON_NEGATIVE_TARGETS
            if f"{prefix}{t}" in df.columns}
    df = df.withColumns(cols)
    return df.withColumn(f"{prefix}pm2_5", pm_guardrail(F.col(f"{prefix}pm2_5"), F.col(f"{prefix}pm10")))


# ------------------------------------------------------------------ bundles

def save_bundle(fc: Forecaster, spark: SparkSession, path: str) -> dict:
    """Write the forecaster under the new folder ``path``; returns the manifest, which is written last."""
    scalers = [(k, f, lo, rng) for (k, f), (lo, rng) in fc.scalers.items()]
    spark.createDataFrame(scalers, "kind string, feature string, lo double, range double").write.parquet(f"{path}/scalers")
    weights = [] if fc.encoder is None else fc.encoder.tolist()
    spark.createDataFrame(list(enumerate(weights)), "i int, w double").write.parquet(f"{path}/encoder")
    trees = [(g, n, int(np.log2(f.value.shape[1])), f.base, f.feature.tobytes(), f.threshold.tobytes(), f.value.tobytes())
             for g, forests in fc.forests.items() for n, f in forests.items()]
    spark.createDataFrame(trees, "group string, name string, depth int, base double, feature binary, threshold binary, "
                                 "value binary").write.parquet(f"{path}/trees")
    widths = [(t, w, n) for t, (w, n) in fc.widths.items()]
    spark.createDataFrame(widths, "target string, width double, n long").write.parquet(f"{path}/conformal_widths")
    manifest = {"version": BUNDLE_VERSION, "features": MODEL_FEATURES, "plain_features": PLAIN_FEATURES,
                "targets": TARGETS, "weather": WEATHER}
    spark.createDataFrame([(json.dumps(manifest),)], "manifest string").write.text(f"{path}/manifest")
    return manifest


def load_bundle(spark: SparkSession, path: str) -> Forecaster:
    """Read a bundle written by ``save_bundle``; it must have been made for the same features."""
    manifest = json.loads(spark.read.text(f"{path}/manifest").first()[0])
    if manifest["features"] != MODEL_FEATURES:
        raise ValueError(f"the models in {path} expect other features")
    scalers = {(r["kind"], r["feature"]): (r["lo"], r["range"]) for r in spark.read.parquet(f"{path}/scalers").collect()}
    weights = [r["w"] for r in spark.read.parquet(f"{path}/encoder").orderBy("i").collect()]
    fc = Forecaster(scalers, np.array(weights) if weights else None)
    for r in spark.read.parquet(f"{path}/trees").collect():
        fc.forests.setdefault(r["group"], {})[r["name"]] = unpack(r, r["depth"])
    fc.widths = {r["target"]: (r["width"], r["n"]) for r in spark.read.parquet(f"{path}/conformal_widths").collect()}
    return fc
