"""Hourly series without holes: kept means, and estimates against withheld readings."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from cirrus.operators.gaps import complete_hours
from cirrus.plans.observations import complete_climate_series

HOUR = dt.timedelta(hours=1)


def by_station(rows, value) -> dict:
    out = defaultdict(dict)
    for r in rows:
        assert r.window_start not in out[r.station_id]
        out[r.station_id][r.window_start] = r[value]
    return out


def test_long_outages_single_hours_and_empty_tables(spark):
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(1, start, 10.0), (1, start + 2401 * HOUR, 20.0), (2, start, 5.0), (None, start, 1.0)]
    hourly = spark.createDataFrame(rows, "station_id long, window_start timestamp, y double")
    found = complete_hours(hourly.filter("station_id is not null"))
    assert found.groupBy("station_id").count().orderBy("station_id").collect() == [(1, 2402), (2, 1)]
    assert found.filter("temperature is null or isnan(temperature) or temperature not between 5 and 20").count() == 0
    assert complete_hours(hourly.limit(0)).count() == 0
