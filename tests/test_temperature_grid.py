"""Gridded temperatures against a plain search over all stations and grid points."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from cirrus.operators.spatial import temperature_grid
from cirrus.plans.observations import hourly_temperature_map


def km(a, b):
    (p, q), (r, s) = ((math.radians(x) for x in place) for place in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def expected(hourly, stations):
    places = {r.station_id: (r.latitude, r.longitude) for r in stations if r.latitude is not None}
    grid = [(y / 2, x / 2) for y in range(-180, 181) for x in range(-360, 360) if abs(y) < 180 or x == 0]
    near = {s: [(g, d) for g in grid if abs(g[0] - p[0]) < 1 and (d := km(g, p)) <= 100] for s, p in places.items()}
    found = defaultdict(list)
    for r in hourly:
        for g, d in near.get(r.station_id, []):
            found[r.window_start, g].append((r.y, max(d, 0.001) ** -2))
    return {k: (sum(y * w for y, w in v) / sum(w for _, w in v), len(v), min(v)[0], max(v)[0]) for k, v in found.items()}


def check(rows, want):
    got = {(r.window_start, (r.latitude, r.longitude)): r for r in rows}
    assert len(got) == len(rows) and got.keys() == want.keys()
    for key, (mean, n, least, most) in want.items():
        assert got[key].temperature == pytest.approx(mean, abs=1e-9) and got[key].n_stations == n
        assert least <= got[key].temperature <= most


def test_date_line_pole_and_stations_on_a_grid_point(spark):
    places = [(1, 10.0, 20.0), (2, 10.0, 20.0), (3, 10.3, 20.2), (4, -17.0, 179.9), (5, -17.0, -179.9), (6, 89.8, 33.0), (7, None, 1.0)]
    stations = spark.createDataFrame(places, "station_id long, latitude double, longitude double")
    hourly = spark.sql("select id station_id, timestamp'2026-03-02 01:00:00' window_start, 0.1 * id y from range(1, 9)").selectExpr(
        "station_id", "window_start", "double(y) y")
    check(temperature_grid(hourly, stations).collect(), expected(hourly.collect(), stations.collect()))
    assert temperature_grid(hourly.limit(0), stations).count() == 0
