"""Calendar parts, seasons and the winter PM offset."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Months of each season code: 0 winter, 1 summer, 2 monsoon, 3 post-monsoon.
SEASON_MONTHS = {0: [1, 2], 1: [3, 4, 5], 2: [6, 7, 8, 9], 3: [10, 11, 12]}

# Months in which PM forecasts get the winter offset, and the offset in µg/m³.
BIAS_MONTHS = [10, 11, 12, 1, 2]
BIAS_OFFSET = 60.0


def season(month: Column) -> Column:
    """Season code of a month number; anything else is 0."""
    expr = None
    for code, months in SEASON_MONTHS.items():
        cond = month.isin(months)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(0)).cast("int")


def seasonal_bias(date: Column, months=BIAS_MONTHS, offset: float = BIAS_OFFSET) -> Column:
    """Offset added to PM forecasts in the given months, else 0."""
    return F.when(F.month(date).isin(list(months)), F.lit(float(offset))).otherwise(F.lit(0.0))


def calendar_parts(date: Column) -> dict[str, Column]:
    """year, month, day, day_of_week (Monday 0) and is_weekend (Saturday, Sunday) of a date."""
    dow = F.weekday(date)
    return {
        "year": F.year(date).cast("int"),
        "month": F.month(date).cast("int"),
        "day": F.dayofmonth(date).cast("int"),
        "day_of_week": dow.cast("int"),
        "is_weekend": F.when(dow >= 5, F.lit(1)).otherwise(F.lit(0)).cast("int"),
    }
