"""True record times against pushes of the same readings, and against made-up clocks."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cirrus.operators.clocks import clock_errors, local_to_utc, true_times
from cirrus.plans.records import logger_clock_correction
from cirrus.sources.tables import read_table


def share_within(times: dict, polls, pushes, seconds: float = 10) -> float:
    """The share of records with exactly one push of the same reading whose time is close to it."""
    readings = defaultdict(list)
    for p in {r.payload_id: r for r in pushes}.values():
        readings[p.station_id, p.temperature, p.humidity, p.atmospheric_pressure].append(p.timestamp_utc)
    close = []
    for r in {r.response_id: r for r in polls}.values():
        key = (r.temperature, r.humidity, r.atmospheric_pressure)
        if None in key or any(x != x for x in key):
            continue
        near = [t for t in readings[r.station_id, *key] if abs((t - r.polled_at).total_seconds()) <= 1800]
        if len(near) == 1 and times.get(r.response_id):
            close.append(abs((times[r.response_id] - near[0]).total_seconds()) <= seconds)
    return float(np.mean(close))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_record_times_agree_with_pushes(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    polls, pushes, stations = (read_table(spark, base, n) for n in ("dual_polls", "dual_pushes", "stations"))
    rows = logger_clock_correction(spark, base).collect()
    assert sorted(r.response_id for r in rows) == sorted({r.response_id for r in polls.collect()})
    known = {r.station_id for r in stations.collect()} & {r.station_id for r in pushes.collect()}
    assert all((r.measured_at is None) == (r.clock_error_seconds is None) == (r.station_id not in known) for r in rows)
    assert share_within({r.response_id: r.measured_at for r in rows}, polls.collect(), pushes.collect()) >= 0.95


def test_withheld_pushes_are_met_too(spark, sf_small):
    polls, pushes, stations = (read_table(spark, sf_small, n) for n in ("dual_polls", "dual_pushes", "stations"))
    polls, pushes = polls.dropDuplicates(["response_id"]), pushes.dropDuplicates(["payload_id"])
    withheld = F.pmod(F.xxhash64("payload_id"), F.lit(5)) == 0
    times = {r.response_id: r.measured_at for r in true_times(polls, pushes.filter(~withheld), stations).collect()}
    assert share_within(times, polls.collect(), pushes.filter(withheld).collect()) >= 0.95


def test_made_up_drift_jump_and_late_messages():
    rng = np.random.default_rng(4)
    true = np.arange(0, 12 * 86400, 3600.0)
    error = np.where(true < 5 * 86400, 40 + true / 86400 * 15, (true - 5 * 86400) / 86400 * -12)
    seen = np.where(rng.random(len(true)) < 0.5, error - rng.integers(0, 3, len(true)), np.nan)
    late = rng.choice(np.flatnonzero(~np.isnan(seen)), 3, replace=False)
    seen[late] -= 1500
    found = clock_errors(true + error, 200 - error, seen)
    assert np.mean(np.abs(found - error) <= 5) > 0.97
    assert clock_errors(np.array([0.0, 3600.0]), np.array([240.0, 240.0]), np.full(2, np.nan)).tolist() == [60, 60]


def test_repeated_hour_at_the_end_of_summer_time(spark):
    polled = [dt.datetime(2026, 4, 4, h, 35, tzinfo=dt.timezone.utc) for h in (15, 16)]
    rows = spark.createDataFrame([(t, dt.datetime(2026, 4, 5, 2, 30)) for t in polled], "polled timestamp, local timestamp_ntz")
    found = rows.select(F.unix_seconds(local_to_utc(F.col("local"), F.lit("Australia/Sydney"), F.col("polled"))).alias("at")).collect()
    assert [r.at for r in found] == [t.timestamp() - 300 for t in polled]
