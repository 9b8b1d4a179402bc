"""Accuracy, calibration and interval jobs.

The arithmetic of evaluation is separated from the models: these jobs run on
deterministic stand-in predictions derived from each station's own history
(the previous row, the second-previous row, the mean of the previous seven
rows), so every number can be checked exactly.  The model jobs reuse the same
operators on real predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions import non_negative, pm_guardrail, round_half_up, seasonal_bias, to_log
from airshed.operators.metrics import class_accuracy as class_accuracy_of
from airshed.operators.metrics import regression_metrics as metrics_of
from airshed.operators.metrics import to_long
from airshed.operators.quantiles import approx_percentiles, exact_percentile
from airshed.operators.series import last_n
from airshed.plans.air import load_clean_readings
from airshed.plans.dataset import split_table, training_table
from airshed.schemas import NON_NEGATIVE_TARGETS, PM_TARGETS, TARGETS

CONFORMAL_ALPHA = 0.1


def stand_in_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row with split flags and stand-in predictions of the eight targets.

    ``prev_*`` is the value on the station's previous row, ``prev2_*`` on the
    one before, ``mean7_*`` the mean of the non-null values on the previous
    seven rows (NULL if none).
    """
    split = split_table(training_table(spark, data_dir))
    w = Window.partitionBy("station_id").orderBy("date")
    last7 = w.rowsBetween(-7, -1)
    cols = {}
    for t in TARGETS:
        cols[f"prev_{t}"] = F.lag(t, 1).over(w)
        cols[f"prev2_{t}"] = F.lag(t, 2).over(w)
        cols[f"mean7_{t}"] = F.avg(t).over(last7)
    return split.withColumns(cols)


def guarded_predictions(df: DataFrame, prefix: str = "prev_", out: str = "pred_") -> DataFrame:
    """Physical limits on predictions: non-negative targets clamped, then the PM guardrail."""
    cols = {f"{out}{t}": (non_negative(F.col(f"{prefix}{t}")) if t in NON_NEGATIVE_TARGETS
                          else F.col(f"{prefix}{t}")) for t in TARGETS}
    df = df.withColumns(cols)
    return df.withColumn(f"{out}pm2_5", pm_guardrail(F.col(f"{out}pm2_5"), F.col(f"{out}pm10")))


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return guarded_predictions(stand_in_table(spark, data_dir)).where(F.col("split") == "test")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE and R² per target on held-out days, in real units after guardrails."""
    long = to_long(test_rows(spark, data_dir), ["station_id", "date"],
                   {t: (t, f"pred_{t}") for t in TARGETS})
    return metrics_of(long).select("target", "n", "mse", "rmse", "mae", "r2")


def class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-out days whose true and predicted PM2.5 share an evaluation class."""
    return class_accuracy_of(test_rows(spark, data_dir), "pm2_5", "pred_pm2_5")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R² of a sequence stand-in, a tree stand-in and their mean, per target,
    on the same held-out days for all three."""
    rows = stand_in_table(spark, data_dir).where(F.col("split") == "test")
    parts = []
    for t in TARGETS:
        seq, tree = F.col(f"prev_{t}"), F.col(f"mean7_{t}")
        parts += [F.lit(t), F.col(t), seq, tree, (seq + tree) / 2]
    long = rows.select(F.stack(F.lit(len(TARGETS)), *parts)
                       .alias("target", "truth", "sequence", "plain_trees", "ensemble"))
    common = long.dropna(subset=["truth", "sequence", "plain_trees", "ensemble"])
    by_model = common.select("target", "truth", F.stack(
        F.lit(3), F.lit("sequence"), F.col("sequence"), F.lit("plain_trees"), F.col("plain_trees"),
        F.lit("ensemble"), F.col("ensemble")).alias("model", "prediction"))
    return metrics_of(by_model, by=["target", "model"]).select(
        "target", "model", "n", "rmse", "mae", "r2")


def backtest_tail(spark: SparkSession, data_dir: str, n: int = 60) -> DataFrame:
    """True and predicted PM for each station's last ``n`` held-out days, for plotting."""
    rows = test_rows(spark, data_dir)
    counted = rows.withColumn("_n_test", F.count(F.lit(1)).over(Window.partitionBy("station_id")))
    rows = counted.where(F.col("_n_test") >= 2)
    long = to_long(rows, ["station_id", "date"], {t: (t, f"pred_{t}") for t in PM_TARGETS},
                   truth="actual", prediction="predicted")
    tail = last_n(long, n, key=["station_id", "target"], rank=None)
    return tail.select("station_id", "target", "date", "actual", "predicted")


def calibration_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute errors of the previous-row stand-in on calibration days, per PM target."""
    rows = stand_in_table(spark, data_dir).where(F.col("calib"))
    long = to_long(rows, ["station_id", "date"], {t: (t, f"prev_{t}") for t in PM_TARGETS})
    return long.select("target", F.abs(F.col("truth") - F.col("prediction")).alias("score"))


def conformal_widths_of(scores: DataFrame, alpha: float = CONFORMAL_ALPHA) -> DataFrame:
    """Split-conformal half-width per target: the exact (1 - alpha) quantile of the scores."""
    return exact_percentile(scores, "target", "score", 1.0 - alpha, name="width").select(
        "target", "width", "n")


def conformal_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformal half-widths of the PM targets from calibration-day absolute errors."""
    return conformal_widths_of(calibration_scores(spark, data_dir))


def finite_sample_widths(scores: DataFrame, alpha: float = CONFORMAL_ALPHA) -> DataFrame:
    """The ceil((n + 1)(1 - alpha))-th smallest score per target; NULL when that exceeds n.

    The rank is exact integer arithmetic on n, and the k-th smallest value is
    found with the same bracketed selection as the plain width.
    """
    keep = 1.0 - alpha

    def kth(n):
        k = F.ceil((n + 1) * F.lit(keep) - F.lit(1e-9)).cast("long")
        return F.when(k <= n, k - 1)

    return exact_percentile(scores, "target", "score", keep, name="width", rank=kth).select(
        "target", "width", "n")


def conformal_widths_finite_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformal half-widths with the finite-sample rank correction (never narrower)."""
    return finite_sample_widths(calibration_scores(spark, data_dir))


def approx_conformal_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformal half-widths from a quantile sketch, for calibration sets too large to sort."""
    q = approx_percentiles(calibration_scores(spark, data_dir), "target", "score",
                           {"width": 1.0 - CONFORMAL_ALPHA})
    return q.select("target", "width", "n")


def conformal_interval(df: DataFrame, widths: DataFrame) -> DataFrame:
    """[max(0, p - q), p + q] per row and target; targets without a width get no rows.

    The width table has one row per target, so it is broadcast.
    """
    joined = df.join(F.broadcast(widths.select("target", "width")), "target")
    return joined.withColumns({
        "lo90": F.greatest(F.col("prediction") - F.col("width"), F.lit(0.0)),
        "hi90": F.col("prediction") + F.col("width"),
        "method": F.lit("conformal_prediction"),
    })


def conformal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stand_in_table(spark, data_dir).where(F.col("split") == "test")
    long = to_long(rows, ["station_id", "date"],
                   {t: (t, f"prev_{t}") for t in PM_TARGETS})
    long = long.where(F.col("prediction").isNotNull()).withColumn(
        "prediction", non_negative(F.col("prediction")))
    return conformal_interval(long, conformal_widths(spark, data_dir))


def conformal_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformal 90 % intervals around stand-in PM predictions on held-out days."""
    return conformal_rows(spark, data_dir).select(
        "station_id", "date", "target", "prediction", "lo90", "hi90", "method")


def coverage_of(intervals: DataFrame) -> DataFrame:
    """Share of rows whose truth lies in [lo90, hi90], and the mean width, per target."""
    rows = intervals.where(F.col("truth").isNotNull())
    inside = (F.col("truth") >= F.col("lo90")) & (F.col("truth") <= F.col("hi90"))
    agg = rows.groupBy("target").agg(
        F.count("*").alias("n"), F.sum(F.when(inside, 1).otherwise(0)).cast("long").alias("covered"),
        F.avg(F.col("hi90") - F.col("lo90")).alias("mean_width"))
    return agg.select("target", "n", "covered", (F.col("covered") / F.col("n")).alias("coverage"),
                      "mean_width")


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often held-out truth falls inside the conformal intervals, and their mean width."""
    return coverage_of(conformal_rows(spark, data_dir))


def sort_quantiles(lo, mid, hi, date, bias: bool = True):
    """Real-unit interval from three log-space quantiles, undoing quantile crossing.

    Each is returned to real units, clamped at 0 and given the winter offset,
    then the three are sorted and rounded half up to two decimals.
    """
    off = seasonal_bias(date) if bias else F.lit(0.0)
    vals = [non_negative(F.expm1(q)) + off for q in (lo, mid, hi)]
    ordered = F.array_sort(F.array(*vals))
    return (round_half_up(ordered[1]), round_half_up(ordered[0]), round_half_up(ordered[2]))


def quantile_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point forecast and 90 % interval from three crossed stand-in log-space quantiles."""
    rows = stand_in_table(spark, data_dir).where(F.col("split") == "test")
    long = rows.select("station_id", "date", F.stack(
        F.lit(2), *[x for t in PM_TARGETS for x in
                    (F.lit(t), to_log(F.col(f"prev_{t}")), to_log(F.col(f"mean7_{t}")),
                     to_log(F.col(f"prev2_{t}")))]).alias("target", "q05", "q50", "q95"))
    long = long.dropna(subset=["q05", "q50", "q95"])
    pred, lo, hi = sort_quantiles(F.col("q05"), F.col("q50"), F.col("q95"), F.col("date"))
    return long.select("station_id", "date", "target", pred.alias("prediction"), lo.alias("lo90"),
                       hi.alias("hi90"), F.lit(None).cast("double").alias("lo95"),
                       F.lit(None).cast("double").alias("hi95"),
                       F.lit("quantile_regression").alias("method"))


# ---------------------------------------------------------------- sample summaries

SUMMARY_PERCENTILES = {"lo90": 0.05, "hi90": 0.95, "lo95": 0.025, "hi95": 0.975}


def draw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in draws: the non-null PM values of each station-day's clean readings."""
    clean = load_clean_readings(spark, data_dir)
    long = clean.select("station_id", "date", F.stack(
        F.lit(2), F.lit("pm10"), F.col("pm10"), F.lit("pm2_5"), F.col("pm2_5")).alias("target", "value"))
    return long.where(F.col("value").isNotNull())


def summarize_draws(draws: DataFrame, keys=("station_id", "date", "target"), approx: bool = False,
                    accuracy: int = 10000) -> DataFrame:
    """Mean, population standard deviation and percentile intervals of draws per group."""
    keys = list(keys)
    names = list(SUMMARY_PERCENTILES)
    probs = [SUMMARY_PERCENTILES[n] for n in names]
    pct = (F.percentile_approx("value", probs, accuracy) if approx
           else F.percentile(F.col("value"), F.array(*[F.lit(p) for p in probs])))
    agg = draws.groupBy(*keys).agg(F.count("value").alias("n"), F.avg("value").alias("prediction"),
                                   F.stddev_pop("value").alias("std"), pct.alias("_p"))
    return agg.select(*keys, "n", "prediction", "std", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)],
                      F.lit("monte_carlo_dropout").alias("method"))


def sample_interval_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population std and 90 % / 95 % percentile intervals of PM draws per station-day."""
    return summarize_draws(draw_table(spark, data_dir))


def approx_sample_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``sample_interval_summary`` with sketched percentiles, for days with very many draws."""
    return summarize_draws(draw_table(spark, data_dir), approx=True)


def interval_errors(df: DataFrame) -> DataFrame:
    """List, in order, the checks an interval fails; rows are flagged, never dropped."""
    checks = [
        ("non_positive_std", F.col("std") <= 0),
        ("prediction_outside_90", (F.col("prediction") < F.col("lo90")) | (F.col("prediction") > F.col("hi90"))),
        ("narrower_95", (F.col("hi95") - F.col("lo95")) < (F.col("hi90") - F.col("lo90"))),
        ("negative_95_lower", F.col("lo95") < 0),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return df.withColumn("errors", F.array_compact(flags))


def validate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag invalid uncertainty intervals of the draw summaries without dropping any."""
    return interval_errors(sample_interval_summary(spark, data_dir)).select(
        "station_id", "date", "target", "errors")


def apply_bias(df: DataFrame) -> DataFrame:
    """Add the winter offset to the forecast and its bounds; the spread is unchanged."""
    bias = seasonal_bias(F.col("date"))
    return df.withColumn("bias", bias).withColumns(
        {c: F.col(c) + F.col("bias") for c in ("prediction", "lo90", "hi90", "lo95", "hi95")})


def apply_seasonal_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winter offset added to PM draw summaries and their bounds."""
    return apply_bias(sample_interval_summary(spark, data_dir)).select(
        "station_id", "date", "target", "prediction", "std", "lo90", "hi90", "lo95", "hi95", "bias")
