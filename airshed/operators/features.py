"""Model features: calendar and wind/pressure columns, min-max scalers, windows and splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions import calendar_parts, cyclic_degrees, season, seasonal_bias, to_log
from airshed.schemas import PLAIN_FEATURES, PM_TARGETS, TARGETS, WEATHER, WINDOW_LENGTH
from airshed.operators.series import row_delta


def with_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add year, month, day, day_of_week (Monday 0), is_weekend, season and bias."""
    parts = calendar_parts(F.col(date_col))
    return df.withColumns({**parts, "season": season(parts["month"]),
                           "bias": seasonal_bias(F.col(date_col))})


def with_wind_pressure(df: DataFrame, key: str = "station_id") -> DataFrame:
    """Add wind direction sine and cosine and the row-to-row pressure change per key."""
    sin, cos = cyclic_degrees(F.col("wind_direction"))
    out = df.withColumns({"wind_dir_sin": sin, "wind_dir_cos": cos})
    return row_delta(out, "pressure", key=key, name="pressure_delta")


def floor_share(n, num: int = 4, den: int = 5):
    """floor(n * num / den) in exact integer arithmetic (80 % by default)."""
    return F.floor(n * F.lit(num) / F.lit(den)).cast("long")


def chronological_split(windowed: DataFrame, key: str = "station_id",
                        index_col: str = "window_index", count_col: str = "n_windows") -> DataFrame:
    """Label each window 'train' or 'test' by time and flag the calibration tail.

    With ``n`` windows, the first floor(0.8 n) train; of those ``t``, the rows
    after floor(0.8 t) are also ``calib`` (validation and calibration rows come
    from the end of the training period, never from the test days).
    """
    n_train = floor_share(F.col(count_col))
    n_fit = floor_share(n_train)
    idx = F.col(index_col)
    return windowed.withColumns({
        "split": F.when(idx <= n_train, F.lit("train")).otherwise(F.lit("test")),
        "calib": (idx > n_fit) & (idx <= n_train),
    })


def number_windows(dataset: DataFrame, key: str = "station_id", length: int = WINDOW_LENGTH) -> DataFrame:
    """Add ``window_index`` (1.. for rows that end a window) and ``n_windows`` per key.

    Row ``t`` (1-based, date order) ends a window when t > ``length``; a
    series of n rows has max(n - length, 0) windows.
    """
    w = Window.partitionBy(key).orderBy("date")
    whole = Window.partitionBy(key)
    return (dataset.withColumn("_row", F.row_number().over(w))
            .withColumn("window_index", (F.col("_row") - length).cast("long"))
            .withColumn("n_windows", F.greatest(F.count(F.lit(1)).over(whole) - length, F.lit(0)).cast("long"))
            .drop("_row"))


def target_value(name: str):
    """A target as modelled: PM in log space, the others as given."""
    return to_log(F.col(name)) if name in PM_TARGETS else F.col(name)


def fit_minmax(train_rows: DataFrame) -> DataFrame:
    """Minimum and maximum of the weather inputs and the modelled targets, pooled.

    One aggregate pass; ``range`` is hi - lo, or 1.0 when that is 0 so that
    scaling a constant column divides by 1.
    """
    exprs = []
    for kind, names, value in (("input", WEATHER, F.col), ("target", TARGETS, target_value)):
        for c in names:
            exprs += [F.min(value(c)).alias(f"{kind}|{c}|lo"), F.max(value(c)).alias(f"{kind}|{c}|hi")]
    agg = train_rows.agg(*exprs)
    pairs = []
    for kind, names in (("input", WEATHER), ("target", TARGETS)):
        for c in names:
            pairs += [F.lit(kind), F.lit(c), F.col(f"`{kind}|{c}|lo`"), F.col(f"`{kind}|{c}|hi`")]
    n = len(WEATHER) + len(TARGETS)
    stacked = agg.select(F.stack(F.lit(n), *pairs).alias("kind", "feature", "lo", "hi"))
    rng = F.when((F.col("hi") - F.col("lo")) == 0, F.lit(1.0)).otherwise(F.col("hi") - F.col("lo"))
    return stacked.withColumn("range", rng)


def scaler_params(scalers: DataFrame) -> dict[tuple[str, str], tuple[float | None, float | None]]:
    """The fitted scaler table as driver-side parameters (one row per feature, 18 rows)."""
    return {(r["kind"], r["feature"]): (r["lo"], r["range"]) for r in scalers.collect()}


def scaled(col, params, kind: str, name: str):
    lo, rng = params.get((kind, name), (None, None))
    if lo is None or rng is None:
        return F.lit(None).cast("double")
    return (col - F.lit(float(lo))) / F.lit(float(rng))


def with_windows(df: DataFrame, value_cols: Sequence[str], key: str = "station_id",
                 length: int = WINDOW_LENGTH, name: str = "window") -> DataFrame:
    """Add the previous ``length`` rows' values, oldest first, as ``array<array<double>>``.

    Rows are collected as arrays (never bare values) so NULL cells stay in
    place; ``size(window) == length`` tells complete windows apart.
    """
    w = Window.partitionBy(key).orderBy("date").rowsBetween(-length, -1)
    return df.withColumn(name, F.collect_list(F.array(*[F.col(c).cast("double") for c in value_cols])).over(w))


def plain_feature_array(df: DataFrame) -> DataFrame:
    """The 17 non-embedding features in model order, as ``array<double>``."""
    return df.withColumn("features", F.array(*[F.col(c).cast("double") for c in PLAIN_FEATURES]))
