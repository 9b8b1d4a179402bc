"""Scoring of forecast windows with fitted models."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from airshed.models import lstm
from airshed.models.boosting import Forest
from airshed.models.forecaster import Forecaster
from airshed.plans import modeling
from airshed.schemas import TARGETS


def test_forecast_inputs_are_computed_once(spark, monkeypatch):
    made = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def noted(i):
        made.add(1)
        return i

    # Every second window has an unknown cell and so no embedding.
    inputs = spark.range(6).select(
        noted.asNondeterministic()("id").alias("request_id"), F.lit("s").alias("station_id"), F.expr("date'2024-06-01'").alias("date"),
        F.lit(None).alias("window"), F.expr("transform(sequence(1, 14), t -> transform(sequence(1, 10), i -> "
                                            "if(id % 2 = 0, double(t * i) / 140, null)))").alias("scaled_window"),
        F.expr("transform(sequence(1, 17), i -> double(id))").alias("features"))
    tree = lambda base: {t: Forest(np.array([[0]], np.int16), np.array([[np.inf]]), np.array([[1.0, 2.0]]), base) for t in TARGETS}
    fc = Forecaster({}, lstm.init_weights(1), forests={"chained": tree(1.0), "plain": tree(2.0)})
    monkeypatch.setattr(modeling, "training", lambda *_: SimpleNamespace(forests=lambda *_: None, forecaster=fc))
    monkeypatch.setattr(modeling, "forecast_inputs", lambda *_: inputs)
    found = modeling.score_with_fallback(spark, "unused").collect()
    assert sorted((r.request_id, r.engine, r.humidity) for r in found) == [
        (i, "plain", 3.0) if i % 2 else (i, "hybrid", 2.0) for i in range(6)]
    assert made.value == 6
