"""Logger message ingest: edge cases and a row-by-row check against the plain rule."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

import pyref
from cirrus import schemas
from cirrus.operators import ingest as ing
from cirrus.plans import posts as P

T0 = dt.datetime(2026, 3, 2, 0, 0, 1, 900000)


def run(spark, bodies):
    rows = [(i, 7, T0, b if isinstance(b, bytes) else b.encode("utf-8")) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, schemas.LOGGER_POSTS)
    return {r.payload_id: r for r in ing.ingest_posts(df).collect()}


CASES = [
    ("AirT_C=21.5,RH=48,VP_mbar=12.3", None, {"temperature": 21.5, "humidity": 48.0, "vp": 12.3}),
    ('{"message":"test"}', "bad_token", {}),
    ("", "bad_token", {}),
    ("   \t ", "bad_token", {}),
    ("RH=48,", "bad_token", {}),
    ("RH=48,Note=a=b", "bad_token", {}),
    ("RH=48\r\n", None, {"humidity": 48.0}),
    (b"\xff", "bad_encoding", {}),
    ("RH=48, AirT_C=21.5", None, {"humidity": 48.0, "temperature": None}),
    ("rh=48", None, {"humidity": None}),
    ("Site=roof", None, {}),
    ("=", None, {}),
    ("RH=48,RH=50", None, {"humidity": 50.0}),
    ("RH=x,RH=50", "bad_number", {}),
    ("RH=", "bad_number", {}),
    ("RH=1d", "bad_number", {}),
    ("RH=0x1p3", "bad_number", {}),
    ("RH=1__0", "bad_number", {}),
    ("RH= 4.8e1 ,Strikes=1_000", None, {"humidity": 48.0, "strikes": 1000.0}),
    ("RH=NAN,WS_ms=-INF", None, {"humidity": math.nan, "wind_speed": -math.inf}),
    ("VP_mbar=0", None, {"vp": 0.0, "dewpoint_temp": math.nan}),
    ("VP_mbar=-1", None, {"vp": -1.0, "dewpoint_temp": math.nan}),
    ("VP_mbar=nan", None, {"dewpoint_temp": math.nan}),
    ("VP_mbar=inf", None, {"dewpoint_temp": math.nan}),
    ("RH=x,oops", "bad_number", {}),
    ("RH=+12.5,BattV=.5,TMin=1.", None, {"humidity": 12.5, "batt_v": 0.5, "airtempmin": 1.0}),
    ("RH=４８", None, {"humidity": 48.0}),
    ("RH=-nan,TMax=Infinity", None, {"humidity": math.nan, "airtempmax": math.inf}),
    ("RH=1_", "bad_number", {}),
    ("RH=_1", "bad_number", {}),
    ("Note=free text, with comma", "bad_token", {}),
    ("RecNum=12,Note=ölig Ω", None, {}),
]


@pytest.mark.parametrize("body,code,values", CASES, ids=[repr(c[0])[:30] for c in CASES])
def test_edge_cases(spark, body, code, values):
    row = run(spark, [body])[0]
    assert row.error_code == code
    assert row.status == ("ok" if code is None else "error")
    if code is not None:
        assert row.timestamp_utc is None and row.humidity is None
        return
    for col, want in values.items():
        assert pyref.same_double(getattr(row, col), want), (col, getattr(row, col), want)
    assert row.timestamp_utc == dt.datetime(2026, 3, 2, 0, 0, 1)


def test_dewpoint_values(spark):
    got = run(spark, [f"VP_mbar={v}" for v in (1, 6.112, 12.3, 15, 23.37)])
    want = [-22.627881, 0.0, 10.034413, 13.034266, 20.000365]
    for i, w in enumerate(want):
        assert round(got[i].dewpoint_temp, 6) == w


def test_sent_twice_gives_two_rows(spark):
    got = run(spark, ["AirT_C=21.5,RH=48,VP_mbar=12.3"] * 2)
    assert len(got) == 2 and all(r.status == "ok" for r in got.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_plain_rule(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    out = P.ingest_logger_posts(spark, base).collect()
    raw = {r.payload_id: r.body for r in spark.read.parquet(os.path.join(base, "logger_posts.parquet")).collect()}
    assert len(out) == len(raw)
    for r in out:
        code, data = pyref.ingest_one(raw[r.payload_id])
        assert r.error_code == code, (r.payload_id, raw[r.payload_id][:120])
        for col in list(schemas.MEASURES) + ["dewpoint_temp"]:
            assert pyref.same_double(getattr(r, col), data.get(col)), (r.payload_id, col)


def test_accepted_plus_rejected_is_input(spark, sf_small):
    out = P.ingest_logger_posts(spark, sf_small)
    n = out.count()
    acc = ing.accepted_rows(out).count()
    rej = ing.rejected_rows(out).count()
    assert acc + rej == n


def test_unknown_key_changes_nothing(spark):
    base = ["AirT_C=21.5,RH=48", "BattV=13.1,VP_mbar=9"]
    plain = run(spark, base)
    extra = run(spark, [b + ",Extra=anything" for b in base])
    for i in range(len(base)):
        assert plain[i].asDict() == extra[i].asDict() or all(
            pyref.same_double(plain[i][c], extra[i][c]) for c in schemas.MEASURES
        )


def test_ingest_plan_has_no_python(spark, sf_small):
    plan = P.ingest_logger_posts(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_post_tokens(spark):
    rows = [(1, 7, T0, b"A=1,,RH=2=3,AirT_C=4"), (2, 7, T0, b"\xff"), (3, 7, T0, b"")]
    df = spark.createDataFrame(rows, schemas.LOGGER_POSTS)
    got = sorted(tuple(r) for r in ing.post_tokens(df).collect())
    assert got == [
        (1, 1, True, "A", "1", None),
        (1, 2, False, None, None, None),
        (1, 3, False, None, None, None),
        (1, 4, True, "AirT_C", "4", "temperature"),
        (3, 1, False, None, None, None),
    ]


def test_reject_summary_shares(spark, sf_small):
    rows = P.reject_summary(spark, sf_small).collect()
    assert rows and all(0 < r.share <= 1 for r in rows)
    codes = {r.error_code for r in rows}
    assert codes <= {"bad_encoding", "bad_token", "bad_number"}


def test_unknown_key_inventory_brute_force(spark, sf_small):
    got = {(r.station_id, r.raw_key): r.n_messages for r in P.unknown_key_inventory(spark, sf_small).collect()}
    seen = {}
    lookup = dict(schemas.FIELD_MAP)
    rows = spark.read.parquet(os.path.join(sf_small, "logger_posts.parquet")).dropDuplicates(["payload_id"]).collect()
    for r in rows:
        try:
            text = bytes(r.body).decode("utf-8").strip()
        except UnicodeDecodeError:
            continue
        keys = set()
        for tok in text.split(","):
            parts = tok.split("=")
            if len(parts) == 2 and parts[0] not in lookup:
                keys.add(parts[0])
        for k in keys:
            seen[(r.station_id, k)] = seen.get((r.station_id, k), 0) + 1
    assert got == seen


def test_approx_unknown_key_counts_bounds(spark, sf_small):
    rows = spark.read.parquet(os.path.join(sf_small, "logger_posts.parquet")).dropDuplicates(["payload_id"]).collect()
    lookup = dict(schemas.FIELD_MAP)
    exact = {}
    for r in rows:
        try:
            text = bytes(r.body).decode("utf-8").strip()
        except UnicodeDecodeError:
            continue
        for k in {p[0] for p in (t.split("=") for t in text.split(",")) if len(p) == 2 and p[0] not in lookup}:
            exact[k] = exact.get(k, 0) + 1
    n = len(rows)
    got = {r.raw_key: r.est_messages for r in P.approx_unknown_key_counts(spark, sf_small).collect()}
    for k, c in exact.items():
        if c >= 0.001 * n:
            assert k in got and abs(got[k] - c) <= 0.02 * c
        if c < 0.0005 * n:
            assert k not in got


def test_approx_distinct_bodies_bounds(spark, sf_small):
    got = P.approx_distinct_bodies(spark, sf_small)
    posts = spark.read.parquet(os.path.join(sf_small, "logger_posts.parquet")).dropDuplicates(["payload_id"])
    exact = (
        posts.filter(F.col("station_id").isNotNull())
        .groupBy("station_id", F.to_date("received_at").alias("day"))
        .agg(F.count("*").alias("n"), F.countDistinct("body").alias("d"))
    )
    rows = got.join(exact, ["station_id", "day"]).collect()
    assert len(rows) == got.count() == exact.count()
    for r in rows:
        assert r.exact_rows == r.n
        assert abs(r.distinct_estimate - r.d) <= 0.05 * r.d


def test_approx_active_stations_bounds(spark, sf_small):
    got = P.approx_active_stations_hourly(spark, sf_small)
    posts = spark.read.parquet(os.path.join(sf_small, "logger_posts.parquet")).filter(F.col("station_id").isNotNull())
    exact = posts.groupBy(F.date_trunc("hour", "received_at").alias("hour")).agg(F.countDistinct("station_id").alias("d"))
    rows = got.join(exact, "hour").collect()
    assert len(rows) == exact.count() == got.count()
    assert all(abs(r.active_estimate - r.d) <= 0.05 * r.d for r in rows)
