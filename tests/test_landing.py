"""Written tables read back, and the cleaned and merged histories against plain Python."""

from __future__ import annotations

import bisect
import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from cirrus import schemas
from cirrus.plans import history, landing, observations, records, tables
from cirrus.sinks.tables import append_observations, read_observations

MEASURES = [column for _, column in schemas.FIELD_MAP]


def test_days_are_replaced_in_the_written_table(spark, data_root, workdir):
    base = f"{data_root}/sf0.001"
    landed = observations.landed(spark, base)
    append_observations(landed, f"{workdir}/observations")
    first, last = tables.REPROCESS_FIRST, tables.REPROCESS_LAST
    for _ in range(2):
        landing.reprocess_days(spark, base, workdir, first, last)
        got = read_observations(spark, f"{workdir}/observations").select("payload_id", "timestamp_utc").collect()
        want = tables.reprocess_day_partitions(spark, base, first, last).select("payload_id", "timestamp_utc").distinct().collect()
        assert Counter(got) == Counter(want)


def test_histories_are_written_whole(spark, data_root, workdir):
    base = f"{data_root}/sf0.001"
    for _ in range(2):
        landing.land_histories(spark, base, workdir)
    for name, job in (("cleaned", observations.quality_controlled_observations), ("history", history.merged_observation_history)):
        assert spark.read.parquet(f"{workdir}/{name}").count() == job(spark, base).count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_controlled_observations(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    flagged = {(r.payload_id, r.column_name) for r in observations.range_qc_flags(spark, base).collect()}
    by_station = defaultdict(list)
    for r in observations.landed(spark, base).collect():
        if r.temperature is not None and math.isfinite(r.temperature):
            by_station[r.station_id].append((r.timestamp_utc, r.payload_id, r.temperature))
    for rows in by_station.values():
        rows.sort()
        start = 0
        for i in range(1, len(rows) + 1):
            if i == len(rows) or rows[i][2] != rows[start][2]:
                if i - start >= 360:
                    flagged |= {(r[1], "temperature") for r in rows[start:i]}
                start = i
    got = {r.payload_id: r for r in observations.quality_controlled_observations(spark, base).collect()}
    source = observations.observation_dedup(spark, base).collect()
    assert len(got) == len(source) > 0
    for r in source:
        bad = [m for m in sorted(MEASURES) if r[m] is not None and (not math.isfinite(r[m]) or (r.payload_id, m) in flagged)]
        out = got[r.payload_id]
        assert out.removed_columns == bad
        assert all(out[m] == (None if m in bad else r[m]) for m in MEASURES)
        assert (out.dewpoint_temp is None) == (not out.vp)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_polled_records_fill_gaps_only(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    pushed = defaultdict(list)
    want = set()
    for r in observations.observation_dedup(spark, base).select("station_id", "payload_id", "timestamp_utc").collect():
        pushed[r.station_id].append(r.timestamp_utc)
        want.add((r.station_id, "push", r.payload_id, r.timestamp_utc))
    for times in pushed.values():
        times.sort()
    offsets = {r.station_id: r.offset_seconds for r in records.device_clock_offset(spark, base).collect()}
    zone = dt.datetime.now().astimezone().utcoffset()
    near = dt.timedelta(seconds=5)
    for r in records.records_as_observations(spark, base).select("station_id", "no", "record_time").collect():
        if r.record_time is None or r.station_id not in offsets:
            continue
        at = r.record_time + dt.timedelta(microseconds=round(offsets[r.station_id] * 1e6)) + zone
        times = pushed[r.station_id]
        i = bisect.bisect_left(times, at - near)
        if i == len(times) or times[i] > at + near:
            want.add((r.station_id, "poll", r.no, at))
    got = history.merged_observation_history(spark, base).select("station_id", "source", "source_id", "observed_at").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
