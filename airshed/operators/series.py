"""Per-station daily series: means, densifying, filling and positional windows.

Every window here is partitioned by the series key (a station, or a forecast
request) and ordered by date, so a whole chain of windows shares one shuffle.
Daily tables hold at most one row per key and day, so a window partition is
bounded by the number of days in the series, however many readings a busy
station produced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def exact_mean(col: str) -> Column:
    """Mean of the non-null values, with the sum taken exactly to twelve decimals.

    A floating-point sum depends on the order partial sums are combined, and
    a day's mean is later rounded half up; an exact sum makes ties round the
    same way on any partitioning.  NULL when the group has no value.
    """
    n = F.count(col)
    return F.when(n > 0, F.sum(F.col(col).cast("decimal(26,12)")).cast("double") / n)


def daily_mean(rows: DataFrame, cols: Sequence[str], key: str | Sequence[str] = "station_id",
               date_col: str = "date") -> DataFrame:
    """Mean of each column per key and day, skipping NULL; an all-NULL day stays as NULLs.

    Sums and counts are algebraic, so Spark combines them map-side before the
    shuffle: a station holding a large share of readings sends one partial row
    per task and day, not its raw readings.
    """
    keys = _keys(key)
    return rows.groupBy(*keys, date_col).agg(*[exact_mean(c).alias(c) for c in cols])


def densify_daily(df: DataFrame, cols: Sequence[str], key: str | Sequence[str] = "station_id",
                  date_col: str = "date", flag: str | None = "inserted") -> DataFrame:
    """Insert an all-NULL row for every absent day between a key's first and last day.

    Each row looks at the next present day (``lead``) and emits itself plus the
    missing days before it, so filling needs no join and no second shuffle:
    the generated rows stay in the partition of their key.
    """
    keys = _keys(key)
    w = Window.partitionBy(*keys).orderBy(date_col)
    df = df.withColumn("_next_day", F.lead(date_col).over(w))
    nxt = F.col("_next_day")
    gap = F.when(F.date_diff(nxt, F.col(date_col)) > 1,
                 F.sequence(F.date_add(F.col(date_col), 1), F.date_sub(nxt, 1)))
    present = F.struct(F.col(date_col).alias("_d"), F.lit(False).alias("_ins"),
                       *[F.col(c).alias(c) for c in cols])
    fill = F.transform(F.coalesce(gap, F.array().cast(f"array<date>")),
                       lambda d: F.struct(d.alias("_d"), F.lit(True).alias("_ins"),
                                          *[F.lit(None).cast(df.schema[c].dataType).alias(c)
                                            for c in cols]))
    rows = df.select(*keys, F.explode(F.concat(F.array(present), fill)).alias("_r"))
    out = rows.select(*keys, F.col("_r._d").alias(date_col),
                      *[F.col(f"_r.{c}").alias(c) for c in cols],
                      F.col("_r._ins").alias("_inserted"))
    if flag:
        return out.withColumnRenamed("_inserted", flag)
    return out.drop("_inserted")


def interpolate_linear(df: DataFrame, cols: Sequence[str], key: str | Sequence[str] = "station_id",
                       order_col: str = "date", position: Column | None = None,
                       suffix: str = "", lead_in: bool = False) -> DataFrame:
    """Fill NULLs linearly by position between known values, per key.

    Leading NULLs stay NULL, or with ``lead_in`` take the first known value; trailing NULLs repeat
    the last known value: ``[_, 1, _, _, 7, _]`` gives ``[_, 1, 3, 5, 7, 7]``.  ``position`` defaults
    to the row number in ``order_col`` order; pass a day number to fill by
    calendar distance.  The previous and next known points come from two
    running frames (one ascending, one descending), which stream instead of
    buffering the rest of the partition.
    """
    keys = _keys(key)
    pos_col = "_pos"
    asc = Window.partitionBy(*keys).orderBy(F.col(order_col).asc())
    if position is None:
        df = df.withColumn(pos_col, F.row_number().over(asc).cast("double"))
    else:
        df = df.withColumn(pos_col, position.cast("double"))
    run_up = asc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_down = (Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = {c: F.when(F.col(c).isNotNull(), F.struct(F.col(pos_col).alias("p"), F.col(c).alias("v"))) for c in cols}
    # All columns share one sort for each direction: a task holds the rows of every sort in memory.
    # The direction that needs no new sort comes first, or leaves the rows in ascending order for later windows.
    runs = [("_prev_", run_up), ("_next_", run_down)]
    for name, run in runs if position is None else reversed(runs):
        df = df.withColumns({f"{name}{c}": F.last(known[c], ignorenulls=True).over(run) for c in cols})
    out = []
    for c in cols:
        prev, nxt = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        span = nxt["p"] - prev["p"]
        between = prev["v"] + (nxt["v"] - prev["v"]) * (F.col(pos_col) - prev["p"]) / span
        value = (F.when(F.col(c).isNotNull(), F.col(c))
                 .when(prev.isNull(), nxt["v"] if lead_in else F.lit(None).cast("double"))
                 .when(nxt.isNull(), prev["v"])
                 .otherwise(between))
        out.append(value.alias(f"{c}{suffix}"))
    keep = [c for c in df.columns
            if c != pos_col and not c.startswith("_prev_") and not c.startswith("_next_")
            and (suffix or c not in cols)]
    return df.select(*keep, *out)


def fill_edges(df: DataFrame, cols: Sequence[str], key: str | Sequence[str] = "station_id",
               order_col: str = "date", suffix: str = "") -> DataFrame:
    """Forward fill, then backward fill each column per key."""
    keys = _keys(key)
    run_up = (Window.partitionBy(*keys).orderBy(F.col(order_col).asc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    run_down = (Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = {}
    for c in cols:
        out[f"{c}{suffix}"] = F.coalesce(F.last(c, ignorenulls=True).over(run_up),
                                         F.last(c, ignorenulls=True).over(run_down))
    return df.withColumns(out)


def add_row_id(df: DataFrame, key: str | Sequence[str] = "station_id", order_col: str = "date",
               name: str = "id") -> DataFrame:
    """Number rows 1..n in date order within each key."""
    w = Window.partitionBy(*_keys(key)).orderBy(order_col)
    return df.withColumn(name, F.row_number().over(w).cast("long"))


def row_delta(df: DataFrame, col: str, key: str | Sequence[str] = "station_id",
              order_col: str = "date", name: str | None = None) -> DataFrame:
    """Value minus the previous row's value; 0 when either is missing or there is none."""
    w = Window.partitionBy(*_keys(key)).orderBy(order_col)
    return df.withColumn(name or f"{col}_delta",
                         F.coalesce(F.col(col) - F.lag(col).over(w), F.lit(0.0)))


def last_n(df: DataFrame, n: int, key: str | Sequence[str] = "station_id",
           order_col: str = "date", rank: str | None = "rank") -> DataFrame:
    """The latest ``n`` rows per key; ``rank`` 1 is the latest.

    ``row_number() <= n`` is planned as a per-partition group limit before the
    shuffle, so only ``n`` rows per key and task move.
    """
    w = Window.partitionBy(*_keys(key)).orderBy(F.col(order_col).desc())
    out = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    if rank:
        return out.withColumnRenamed("_rank", rank)
    return out.drop("_rank")


def first_n(df: DataFrame, n: int, key: str | Sequence[str] = "station_id",
            order_col: str = "date", rank: str | None = "rank") -> DataFrame:
    """The earliest ``n`` rows per key; ``rank`` 1 is the earliest."""
    w = Window.partitionBy(*_keys(key)).orderBy(F.col(order_col).asc())
    out = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    if rank:
        return out.withColumnRenamed("_rank", rank)
    return out.drop("_rank")


def drop_empty_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop a row only if every listed column is NULL."""
    return df.dropna(how="all", subset=list(cols))
