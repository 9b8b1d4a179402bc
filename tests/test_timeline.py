"""Request timelines: filling and the work that one task has to hold."""

from __future__ import annotations

import datetime as dt

from airshed.operators.series import interpolate_linear

DAY = dt.date(2024, 3, 20)


def test_lead_in_takes_the_first_known_value(spark):
    rows = spark.createDataFrame([("a", n, v) for n, v in enumerate([None, 1.0, None, None, 7.0, None])],
                                 "station_id string, date int, v double")
    filled = interpolate_linear(rows, ["v"], lead_in=True).orderBy("date").collect()
    assert [r["v"] for r in filled] == [1.0, 1.0, 3.0, 5.0, 7.0, 7.0]
