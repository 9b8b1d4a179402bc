"""Physical limits, log and min-max transforms, and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_negative(x: Column) -> Column:
    """Replace a negative value with 0; NULL stays NULL."""
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def pm_guardrail(pm2_5: Column, pm10: Column, floor: float = 0.25) -> Column:
    """Cap PM2.5 at PM10, then raise it to at least ``floor`` times PM10.

    Applied only when both are known; otherwise PM2.5 is returned unchanged.
    ``least``/``greatest`` skip NULL, so the guard is explicit.
    """
    capped = F.when(pm2_5 > pm10, pm10).otherwise(pm2_5)
    floored = F.when(capped < pm10 * floor, pm10 * floor).otherwise(capped)
    return F.when(pm2_5.isNotNull() & pm10.isNotNull(), floored).otherwise(pm2_5)


def to_log(x: Column) -> Column:
    """ln(1 + max(x, 0)); NULL stays NULL."""
    return F.log1p(non_negative(x))


def from_log(x: Column) -> Column:
    """exp(x) - 1, the inverse of ``to_log`` on non-negative values."""
    return F.expm1(x)


def scale(x: Column, lo: Column, rng: Column) -> Column:
    """(x - lo) / range, unclipped; a zero range is stored as 1."""
    return (x - lo) / rng


def unscale(x: Column, lo: Column, rng: Column) -> Column:
    """Inverse of ``scale``."""
    return x * rng + lo


def cyclic_degrees(x: Column) -> tuple[Column, Column]:
    """Sine and cosine of an angle in degrees."""
    return F.sin(F.radians(x)), F.cos(F.radians(x))


def round_half_up(x: Column, digits: int = 2) -> Column:
    """Round half up to ``digits`` decimals: floor(x * 10^d + 0.5) / 10^d."""
    factor = float(10 ** digits)
    return (F.floor(x * factor + 0.5).cast("double") / factor)
