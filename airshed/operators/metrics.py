"""Accuracy metrics over long (target, truth, prediction) tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions import aqi_bin


def to_long(df: DataFrame, keys: Sequence[str], pairs: dict[str, tuple[str, str]],
            truth: str = "truth", prediction: str = "prediction") -> DataFrame:
    """Unpivot wide truth/prediction column pairs into one row per key and target."""
    stacked = F.stack(F.lit(len(pairs)),
                      *[x for t, (a, p) in pairs.items() for x in (F.lit(t), F.col(a), F.col(p))])
    return df.select(*keys, stacked.alias("target", truth, prediction))


def regression_metrics(long: DataFrame, by: Sequence[str] = ("target",), truth: str = "truth",
                       prediction: str = "prediction") -> DataFrame:
    """n, MSE, RMSE, MAE and R² per group over rows where both sides are known.

    A group without such a row has n = 0 and NULL measures.  R² is
    1 - SSE / (n * population variance of the truth); NULL when that variance is 0.  All parts are algebraic aggregates (combined map-side).
    """
    err = F.col(prediction) - F.col(truth)
    agg = long.groupBy(*by).agg(
        F.count(err).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(F.when(err.isNotNull(), F.col(truth))).alias("_var"))
    denom = F.col("n") * F.col("_var")
    r2 = F.when(denom > 0, F.lit(1.0) - F.col("_sse") / denom)
    return agg.select(*by, "n", "mse", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"))


def class_accuracy(df: DataFrame, truth: str, prediction: str) -> DataFrame:
    """Share of rows whose two evaluation classes exist and agree; unclassed rows are misses."""
    hit = F.coalesce(aqi_bin(F.col(truth)) == aqi_bin(F.col(prediction)), F.lit(False))
    agg = df.agg(F.count("*").alias("n_days"),
                 F.sum(F.when(hit, 1).otherwise(0)).cast("long").alias("n_hit"))
    return agg.select("n_days", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                      F.when(F.col("n_days") > 0, F.coalesce("n_hit", F.lit(0)) / F.col("n_days"))
                      .alias("accuracy"))
