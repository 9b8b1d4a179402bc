"""Air-quality classes of daily series and the advice attached to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions import aqi_color, aqi_status, round_half_up
from airshed.operators.series import densify_daily, interpolate_linear

ADVICE_FIELDS = ["title", "summary", "do_list", "avoid_list", "icon"]
_FALLBACK_KEY = "\u0000worst"


def aqi_class_series(daily: DataFrame, key: str = "station_id") -> DataFrame:
    """Class of every day between a series' first and last day.

    Missing days are inserted, PM2.5 is filled linearly by date (leading gaps
    stay NULL, trailing gaps repeat the last value), rounded half up to two
    decimals and classified.  ``filled`` marks days without a measured mean.
    """
    dense = densify_daily(daily.select(key, "date", "pm2_5"), ["pm2_5"], key=key, flag=None)
    dense = dense.withColumn("filled", F.col("pm2_5").isNull())
    filled = interpolate_linear(dense, ["pm2_5"], key=key,
                                position=F.unix_date(F.col("date")))
    pm = round_half_up(F.col("pm2_5"))
    return filled.select(key, "date", pm.alias("pm2_5"), aqi_status(pm).alias("status"),
                         aqi_color(pm).alias("color"), "filled")


def advice_lookup(advice: DataFrame) -> DataFrame:
    """The advice table keyed by class name, plus one row for unknown classes.

    Unknown or missing classes get the advice of the class with the largest
    rank.  The table is fixed at five classes, so it is broadcast.
    """
    rows = advice.select(F.col("class_name").alias("_advice_key"), "class_rank", *ADVICE_FIELDS)
    worst = (advice.agg(F.max_by(F.struct(*ADVICE_FIELDS), F.col("class_rank")).alias("w"))
             .select(F.lit(_FALLBACK_KEY).alias("_advice_key"), F.lit(None).cast("int").alias("class_rank"),
                     *[F.col(f"w.{c}").alias(c) for c in ADVICE_FIELDS]))
    return rows.unionByName(worst)


def attach_advice(df: DataFrame, advice: DataFrame, status_col: str = "status",
                  fields=ADVICE_FIELDS) -> DataFrame:
    """Attach advice of the class in ``status_col``; unknown or NULL classes get the worst advice."""
    lookup = F.broadcast(advice_lookup(advice))
    names = F.broadcast(advice.select(F.col("class_name").alias("_known")))
    keyed = (df.join(names, df[status_col] == names["_known"], "left")
             .withColumn("_advice_key", F.coalesce(F.col("_known"), F.lit(_FALLBACK_KEY)))
             .drop("_known"))
    return (keyed.join(lookup.select("_advice_key", *fields), "_advice_key", "left")
            .drop("_advice_key"))
