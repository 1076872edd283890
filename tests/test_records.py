"""Poll response decoding and the record jobs, against Python's json module."""

from __future__ import annotations

import json
import os
import statistics

import pytest

import pyref
from cirrus.operators import records as rec
from cirrus.plans import records as R


def _raw(spark, base):
    df = spark.read.parquet(os.path.join(base, "poll_responses.parquet")).dropDuplicates(["response_id"])
    return {r.response_id: r for r in df.collect()}


def _json_value(v):
    return None if v is None else json.loads(v.toJson())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_json_module(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    raw = _raw(spark, base)
    got = R.decode_poll_responses(spark, base).collect()
    assert len(got) == len(raw)
    for r in got:
        status, code, ts, no, data = pyref.decode_one(raw[r.response_id].body)
        assert (r.status, r.error_code) == (status, code), raw[r.response_id].body[:200]
        if status != "ok":
            assert r.data is None and r.timestamp is None
            continue
        assert r.timestamp == (None if ts is None else str(ts))
        assert r.no == no
        assert set(r.data) == set(data)
        for k, v in data.items():
            assert _json_value(r.data[k]) == v


def _one(spark, body):
    df = spark.createDataFrame([(1, 1, body)], "response_id long, station_id long, body string")
    return rec.decode_responses(df).collect()[0]


DOC = '{"head": {"fields": [{"name": "AirT_C"}, {"name": "RH"}]}, "data": [%s]}'
REC = '{"time": "2024-01-01T00:00:10", "no": 7, "vals": %s}'


def test_cases(spark):
    r = _one(spark, DOC % (REC % "[21.5, 48]"))
    assert r.status == "ok" and r.timestamp == "2024-01-01T00:00:10" and r.no == 7
    assert {k: _json_value(v) for k, v in r.data.items()} == {"AirT_C": 21.5, "RH": 48}
    r = _one(spark, DOC % (REC % "[21.5]"))
    assert {k: _json_value(v) for k, v in r.data.items()} == {"AirT_C": 21.5}
    r = _one(spark, DOC % (REC % "[21.5, 48, 3]"))
    assert {k: _json_value(v) for k, v in r.data.items()} == {"AirT_C": 21.5, "RH": 48}
    r = _one(spark, '{"head": {"fields": [{"name": "RH"}, {"name": "RH"}]}, "data": [%s]}' % (REC % "[21.5, 48]"))
    assert {k: _json_value(v) for k, v in r.data.items()} == {"RH": 48}
    r = _one(spark, DOC % (REC % '["NAN", null]'))
    assert {k: _json_value(v) for k, v in r.data.items()} == {"AirT_C": "NAN", "RH": None}
    r = _one(spark, DOC % ((REC % "[1, 2]") + ", " + REC.replace("10", "20") % "[3, 4]"))
    assert {k: _json_value(v) for k, v in r.data.items()} == {"AirT_C": 1, "RH": 2}
    assert _one(spark, DOC % "").error_code == "bad_shape"
    assert _one(spark, '{"data": [%s]}' % (REC % "[1]")).error_code == "bad_shape"
    assert _one(spark, '{"head": {"fields": [{"name": "RH"}]}, "data": [{"time": "t", "vals": [1]}]}').error_code == "bad_shape"
    assert _one(spark, '{"head": {"fields": [').error_code == "bad_json"
    assert _one(spark, "<html>503</html>").error_code == "bad_json"
    assert _one(spark, "").error_code == "bad_json"


def _ok_records(spark, base):
    raw = _raw(spark, base)
    out = []
    for rid, r in raw.items():
        status, _, ts, no, data = pyref.decode_one(r.body)
        if status == "ok":
            out.append((rid, r.station_id, r.polled_at, ts, no, data))
    return out


def test_poll_values_long(spark, sf_small):
    want = {}
    for rid, sid, _, _, _, data in _ok_records(spark, sf_small):
        for k, v in data.items():
            want[(rid, k)] = (sid, v, pyref.float_literal(v))
    got = R.poll_values_long(spark, sf_small).collect()
    assert len(got) == len(want)
    for r in got:
        sid, v, d = want[(r.response_id, r.name)]
        assert r.station_id == sid
        assert r.value_json == json.dumps(v)
        assert pyref.same_double(r.value_double, d)


def test_latest_record_per_station(spark, sf_small):
    best = {}
    for rid, sid, _, ts, no, _ in _ok_records(spark, sf_small):
        key = (str(ts) if ts is not None else "", no if no is not None else -(2**63), -rid)
        if sid not in best or key > best[sid][0]:
            best[sid] = (key, (sid, None if ts is None else str(ts), no, rid))
    got = sorted(tuple(r) for r in R.latest_record_per_station(spark, sf_small).collect())
    assert got == sorted(v for _, v in best.values())


def test_record_sequence_gaps_and_duplicates(spark, sf_small):
    per_station = {}
    for _, sid, _, _, no, _ in _ok_records(spark, sf_small):
        if no is not None:
            per_station.setdefault(sid, []).append(no)
    gaps = set()
    for sid, nos in per_station.items():
        u = sorted(set(nos))
        gaps |= {(sid, a, b, b - a - 1) for a, b in zip(u, u[1:]) if b - a > 1}
    assert {tuple(r) for r in R.record_sequence_gaps(spark, sf_small).collect()} == gaps
    dup = {(sid, len(n), len(set(n)), len(n) - len(set(n))) for sid, n in per_station.items()}
    got = {(r.station_id, r.n_ok, r.n_records, r.n_repeats) for r in R.duplicate_poll_records(spark, sf_small).collect()}
    assert got == dup


def test_device_clock_offset(spark, sf_small):
    import datetime as dt
    import re

    diffs = {}
    for _, sid, polled, ts, _, _ in _ok_records(spark, sf_small):
        if isinstance(ts, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", ts):
            try:
                t = dt.datetime.fromisoformat(ts)
            except ValueError:
                continue
            diffs.setdefault(sid, []).append((polled - t).total_seconds())
    want = {sid: (len(d), statistics.median_low(d)) for sid, d in diffs.items()}
    got = {r.station_id: (r.n, r.offset_seconds) for r in R.device_clock_offset(spark, sf_small).collect()}
    assert set(got) == set(want)
    for sid, (n, m) in want.items():
        assert got[sid][0] == n and abs(got[sid][1] - m) < 1e-6


def test_records_as_observations(spark, sf_small):
    from cirrus.schemas import FIELD_MAP

    chosen = {}
    for rid, sid, _, ts, no, data in _ok_records(spark, sf_small):
        if no is None:
            continue
        if (sid, no) not in chosen or rid < chosen[(sid, no)][0]:
            chosen[(sid, no)] = (rid, data)
    got = R.records_as_observations(spark, sf_small).collect()
    assert len(got) == len(chosen)
    for r in got:
        rid, data = chosen[(r.station_id, r.no)]
        assert r.response_id == rid
        for key, col in FIELD_MAP:
            assert pyref.same_double(getattr(r, col), pyref.float_literal(data.get(key)))


def test_poll_push_agreement(spark, sf_small):
    import math

    matches = {(r.station_id, r.no): r for r in R.record_observation_asof(spark, sf_small).collect()}
    typed = {(r.station_id, r.no): r for r in R.records_as_observations(spark, sf_small).collect()}
    obs = {r.payload_id: r for r in spark.read.parquet(os.path.join(sf_small, "landed_obs.parquet")).collect()}
    want = {}
    for key, m in matches.items():
        t = typed[key]
        n, k, diffs = want.get(key[0], (0, 0, []))
        close = m.payload_id is not None and abs(m.offset_seconds) <= 60
        if close:
            o = obs[m.payload_id]
            if all(v is not None and math.isfinite(v) for v in (t.temperature, o.temperature)):
                diffs = diffs + [abs(t.temperature - o.temperature)]
        want[key[0]] = (n + 1, k + close, diffs)
    got = {r.station_id: r for r in R.poll_push_agreement(spark, sf_small).collect()}
    assert set(got) == set(want)
    for sid, (n, k, diffs) in want.items():
        r = got[sid]
        assert (r.n_records, r.n_matched) == (n, k)
        if diffs:
            assert math.isclose(r.max_abs_temperature_diff, max(diffs))
            assert math.isclose(r.mean_abs_temperature_diff, sum(diffs) / len(diffs))
        else:
            assert r.max_abs_temperature_diff is None
