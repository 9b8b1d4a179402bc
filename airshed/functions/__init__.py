"""Scalar rules that take and return Columns; all run as native expressions."""
from airshed.functions.calendar import calendar_parts, season, seasonal_bias
from airshed.functions.limits import (cyclic_degrees, from_log, non_negative, pm_guardrail,
                                      round_half_up, scale, to_log, unscale)

__all__ = [
     "calendar_parts", "season",
    "seasonal_bias", "cyclic_degrees", "from_log", "non_negative", "pm_guardrail",
    "round_half_up", "scale", "to_log", "unscale",
]
