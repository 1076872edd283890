"""Recovered measurements against plain Python."""

from __future__ import annotations

import re

import pytest

from cirrus import schemas
from cirrus.operators.salvage import salvage
from cirrus.plans import landing, posts
from pyref import ingest_one, same_double

LOOKUP = dict(schemas.FIELD_MAP)


def decoded(token: bytes) -> str | None:
    try:
        return token.decode()
    except UnicodeDecodeError:
        return None


def salvage_one(body: bytes):
    """(error code, {column: value}, lost tokens), or None when there is nothing to recover."""
    error, _ = ingest_one(body)
    if error is None:
        return None
    tokens = [decoded(t) for t in bytes(body).split(b",")]
    tokens[0] = tokens[0] and tokens[0].lstrip()
    tokens[-1] = tokens[-1] and tokens[-1].rstrip()
    data, lost = {}, 0
    for i, token in enumerate(tokens):
        following = tokens[i + 1] if i + 1 < len(tokens) else None
        if token is None or token.count("=") != 1 or re.fullmatch("[0-9]+", following or ""):
            lost += 1
            continue
        key, value = token.split("=")
        if key in LOOKUP:
            try:
                data[LOOKUP[key]] = float(value)
            except ValueError:
                lost += 1
    if not data:
        return None
    if "vp" in data:
        data["dewpoint_temp"] = ingest_one(f"VP_mbar={data['vp']}".encode())[1]["dewpoint_temp"]
    return error, data, lost


def check(rows, source):
    want = {p.payload_id: (p, found) for p in source if (found := salvage_one(p.body))}
    assert sorted(r.payload_id for r in rows) == sorted(want)
    for r in rows:
        post, (error, data, lost) = want[r.payload_id]
        assert (r.station_id, r.error_code, r.n_lost) == (post.station_id, error, lost), post.body
        assert r.timestamp_utc == post.received_at.replace(microsecond=0)
        for column in [*schemas.MEASURES, "dewpoint_temp"]:
            assert same_double(r[column], data.get(column)), (column, post.body)
    return len(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_messages(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows = posts.salvage_rejected_messages(spark, base).collect()
    assert check(rows, posts.distinct_posts(spark, base).collect()) > 20


def test_faulty_tokens(spark):
    bodies = [b"", b" ", b",", b"AirT_C=1", b"AirT_C=1,", b" ,AirT_C=1\xc2\xa0", b"AirT_C=21,5,RH=40", b"AirT_C=21,5", b"RH=4\xff,AirT_C=2",
              b"\xff,RH=1,RH=x,RH=2", b"RH=3,RH=1=2", b"AirT_C=1,\xd9\xa1", b"RH=NAN,VP_mbar=0,x", b"Note=a,b,VP_mbar=1_0", b"Note=a,b",
              b"RH=1,2 ", b"RH=1, 2,PTemp_C=3", b"\xe2\x80\x83RH=5,calm\xe2\x80\x83", b"{\"message\":\"test\"}", b"RH=1,12\n,AirT_C=4"]
    source = posts.distinct_by(
        spark.createDataFrame([(i, 1, b) for i, b in enumerate(bodies)], "payload_id long, station_id long, body binary"), "payload_id"
    ).selectExpr("*", "timestamp'2026-03-02 10:00:00.75' received_at")
    assert check(salvage(source).collect(), source.collect()) == 12
    assert salvage(source.limit(0)).count() == 0


def test_recovered_rows_are_written_once(spark, data_root, workdir):
    base = f"{data_root}/odd"
    for _ in range(2):
        landing.land_salvaged(spark, base, workdir)
    columns = ("payload_id", "error_code", "n_lost", "timestamp_utc")
    written = spark.read.parquet(f"{workdir}/salvaged").select(*columns).collect()
    assert sorted(written) == sorted(posts.salvage_rejected_messages(spark, base).select(*columns).collect())
