"""Odd messages, pages and addresses each give a row and never stop a job. All inputs here are made up."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from cirrus.functions.jsontext import is_json
from cirrus.operators.ingest import ingest_posts
from cirrus.operators.quality import sigma_clip_daily
from cirrus.operators.records import decode_responses
from cirrus.operators.series import nearest_match

NOW = datetime.datetime(2026, 3, 2, 12)


def test_very_long_numbers(spark):
    long_number = "1" + "_1" * 100_000
    bodies = [f"RH={long_number}", f"RH={'7' * 5000},AirT_C=1_0", f"RH={long_number}_", "RH=1__0", "RH=1_0.5_0e1_0"]
    rows = [(i, 1, NOW, bytearray(b.encode())) for i, b in enumerate(bodies)]
    posts = spark.createDataFrame(rows, "payload_id long, station_id long, received_at timestamp, body binary")
    got = {r.payload_id: r.error_code for r in ingest_posts(posts).collect()}
    assert got == {0: None, 1: None, 2: "bad_number", 3: "bad_number", 4: None}


def test_json_with_repeated_keys(spark):
    texts = ['{"a":1,"a":2}', "{", '{"a":1} x', "[1]", None, "", '{"a":NaN,"a":1}']
    df = spark.createDataFrame(list(enumerate(texts)), "i long, t string")
    assert [r.ok for r in df.orderBy("i").select(is_json(F.col("t")).alias("ok")).collect()] == [True, False, False, True, False, False, False]
    body = '{"head":{"table":"t","table":"u","fields":[{"name":"A"}]},"data":[{"time":"2026-03-02T00:00:00","no":1,"vals":[0.0005]}]}'
    row = decode_responses(spark.createDataFrame([(body,)], "body string"), with_text=True).first()
    assert row.status == "ok" and row.no == 1


def test_constant_temperatures_stay(spark):
    rows = [(s, NOW, x) for s, x in enumerate([0.1, 12.7, 21.3]) for _ in range(7)]
    got = sigma_clip_daily(spark, spark.createDataFrame(rows, "station_id long, timestamp_utc timestamp, temperature double")).collect()
    assert [(r.n_kept, r.n_removed) for r in got] == [(7, 0)] * 3


def test_nearest_match_ties(spark):
    at = lambda s: NOW + datetime.timedelta(seconds=s)
    right = spark.createDataFrame([(1, 9, at(0)), (1, 3, at(0)), (1, 8, at(10)), (1, 5, at(10)), (1, 1, at(86400))], "k long, id long, t timestamp")
    left = spark.createDataFrame([(1, at(x)) for x in (-5, 0, 4, 5, 6, 11, 80000, 90000)] + [(2, at(0))], "k long, u timestamp")
    got = {(r.k, (r.u - NOW).total_seconds()): r.id for r in nearest_match(left, right, "k", "u", "t", ["id"]).collect()}
    assert got == {(1, -5): 3, (1, 0): 3, (1, 4): 3, (1, 5): 3, (1, 6): 5, (1, 11): 5, (1, 80000): 1, (1, 90000): 1, (2, 0): None}
