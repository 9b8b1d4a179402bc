"""Boosted trees per target and quantile: settings, training in one Spark job, and scoring."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.models.boosting import BINS, Boosting, Forest, Scorer, bin_features, fit_block, merge

# Settings of the chained trees; other targets share "default".
CHAINED = {
    "pm2_5": Boosting(trees=600, rate=0.03, depth=5, rows=0.8, columns=0.8, least=3, gain=0.2, l1=0.5, l2=1.2),
    "pm10": Boosting(trees=500, rate=0.04, depth=6, rows=0.85, columns=0.85, least=2, gain=0.15, l1=0.3, l2=1.0),
    "wind_speed": Boosting(trees=350, rate=0.06, depth=4, rows=0.9, columns=0.9, least=1, gain=0.05, l1=0.1, l2=0.8),
    "default": Boosting(trees=200, rate=0.05, depth=6, rows=0.9, columns=0.9),
}
# Baseline trees without embeddings.
PLAIN = Boosting(trees=100, rate=0.3, depth=5)
# Leaves of quantile models hold at least 20 rows, so that a twentieth of them is a row.
QUANTILE = Boosting(trees=500, rate=0.05, depth=6, least=20)

# A block of training rows is boosted in one task.  More rows make more blocks, whose predictions are
# averaged.  Beyond the largest number of blocks these grow instead, so that scores stay cheap and every row is used.
BLOCK_ROWS = 200_000
MAX_BLOCKS = 16


@dataclass(frozen=True)
class Model:
    """A model to fit: its label column, settings and a feature that it must not use."""

    label: str
    settings: Boosting
    without: int | None = None


def feature_cuts(rows: DataFrame, features: str) -> list[np.ndarray]:
    """Cuts that part the known values of each feature in bins of about equal size."""
    shares = [i / BINS for i in range(1, BINS)]
    cells = rows.select(F.posexplode(features).alias("i", "x")).where("x is not null and not isnan(x)")
    found = {r["i"]: np.unique(r["cuts"]) for r in cells.groupBy("i").agg(
        F.percentile_approx("x", shares, 10_000).alias("cuts")).collect()}
    width = rows.select(F.max(F.size(features))).first()[0] or 0
    return [found.get(i, np.empty(0)) for i in range(width)]


def _matrix(arrays: pa.Array) -> np.ndarray:
    """The rows of an array column of equal sizes; an unknown value is NaN."""
    return arrays.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(len(arrays), -1)


def deal(rows: DataFrame, labels: list[str], blocks: int) -> DataFrame:
    """The rows of each label and block in a partition ``part`` of their own; parts are numbered label by label.

    Tasks start in this order.  Rows without the label are left out.
    """
    each = F.array(*[F.struct((F.lit(i * blocks) + F.col("block")).alias("part"), F.col(label).cast("double").alias("label"))
                     for i, label in enumerate(labels)])
    return (rows.withColumn("row", F.xxhash64("station_id", "date")).withColumn("block", F.pmod("row", F.lit(blocks)).cast("int"))
            .select("row", "bins", each.alias("each")).select("row", "bins", F.inline("each"))
            .where("label is not null and not isnan(label)").repartitionById(blocks * len(labels), "part"))


def longest_first(models: dict[str, Model]) -> list[str]:
    """Names of the models, those with the most levels of trees to grow first, so that none of them starts last."""
    return sorted(models, key=lambda m: (-models[m].settings.trees * models[m].settings.depth, m))


def fit_forests(rows: DataFrame, features: str, models: dict[str, Model], seed: int = 42) -> dict[str, Forest]:
    """Fit all ``models`` on the feature array ``features`` of ``rows`` in one job.

    ``rows`` has ``station_id`` and ``date``, which name a row.  Features are binned once, and each model and block of
    rows is boosted in a task of its own, so a lost executor costs only its
    models.  Rows without a label are left out of that model; one without any rows is not fitted.
    """
    cuts = feature_cuts(rows, features)
    n = rows.count()
    blocks = max(1, min(MAX_BLOCKS, -(-n // BLOCK_ROWS)))
    names = longest_first(models)

    @F.arrow_udf("binary")
    def binned(arrays: pa.Array) -> pa.Array:
        return pa.array([r.tobytes() for r in bin_features(_matrix(arrays), cuts)] if len(arrays) else [], pa.binary())

    def boost(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("row", kind="stable")
        place, block = divmod(int(frame["part"].iloc[0]), blocks)
        model = models[names[place]]
        bins = np.frombuffer(b"".join(frame["bins"]), np.uint8).reshape(len(frame), -1)
        allowed = np.array([i for i in range(len(cuts)) if i != model.without])
        forest = fit_block(bins, frame["label"].to_numpy(), cuts, model.settings, allowed, seed + block)
        return pd.DataFrame({"model": [place], "block": block, "base": forest.base, "feature": [forest.feature.tobytes()],
                             "threshold": [forest.threshold.tobytes()], "value": [forest.value.tobytes()]})

    dealt = deal(rows.withColumn("bins", binned(features)), [models[m].label for m in names], blocks)
    fitted = dealt.groupBy("part").applyInPandas(
        boost, "model int, block int, base double, feature binary, threshold binary, value binary")
    parts: dict[str, list[Forest]] = {}
    # One row per model and block.  They are sorted here, as a sort in Spark samples its input first and so would fit all models twice.
    for r in sorted(fitted.collect(), key=lambda r: r["block"]):
        name = names[r["model"]]
        parts.setdefault(name, []).append(unpack(r, models[name].settings.depth))
    return {name: merge(found) for name, found in parts.items()}


def unpack(row, depth: int) -> Forest:
    """A forest from the bytes of its arrays."""
    inner = 2 ** depth - 1
    return Forest(np.frombuffer(row["feature"], np.int16).reshape(-1, inner),
                  np.frombuffer(row["threshold"]).reshape(-1, inner),
                  np.frombuffer(row["value"]).reshape(-1, inner + 1), row["base"])


def predictions(df: DataFrame, features: str, forests: list[Forest]) -> Column:
    """Array with the prediction of every forest, all scored in one pass over each batch."""
    shared = df.sparkSession.sparkContext.broadcast(Scorer(forests))

    @F.arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrays in batches:
            scores = shared.value.score(_matrix(arrays)) if len(arrays) else np.empty((0, len(forests)))
            yield pa.ListArray.from_arrays(np.arange(len(scores) + 1, dtype=np.int32) * len(forests), scores.ravel())

    return score(features)


def chained_models(labels: dict[str, str]) -> dict[str, Model]:
    return {t: Model(label, CHAINED.get(t, CHAINED["default"])) for t, label in labels.items()}


def quantile_model(label: str, alpha: float) -> Model:
    return Model(label, replace(QUANTILE, quantile=alpha))
