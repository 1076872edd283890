"""Streamed matches of both ingest paths against a match of the whole tables in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from cirrus import schemas
from cirrus.sources.tables import read_stream, read_table
from cirrus.streaming.jobs import run_until_idle
from cirrus.streaming.matching import match_stream, read_matches, stream_match_ingest_paths


def difference(a, b):
    if a is None or b is None:
        return None
    return "nan" if math.isnan(a) or math.isnan(b) else a - b


def expected(polls, pushes):
    by_station = defaultdict(dict)
    for q in pushes:
        by_station[q.station_id][q.payload_id] = q
    out, matched = Counter(), set()
    for p in {p.response_id: p for p in polls}.values():
        found = [q for q in by_station[p.station_id].values() if 0 <= (p.polled_at - q.timestamp_utc).total_seconds() <= 600]
        for q in found:
            matched.add(q.payload_id)
            out[p.station_id, p.response_id, q.payload_id, p.polled_at, q.timestamp_utc, difference(p.temperature, q.temperature)] += 1
        if not found:
            out[p.station_id, p.response_id, None, p.polled_at, None, None] += 1
    for q in {q.payload_id: q for q in pushes}.values():
        if q.payload_id not in matched:
            out[q.station_id, None, q.payload_id, None, q.timestamp_utc, None] += 1
    return out


def rows_of(df):
    return Counter((*r[:5], "nan" if r[5] is not None and math.isnan(r[5]) else r[5]) for r in map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    want = expected(*(read_table(spark, base, name).collect() for name in ("dual_polls", "dual_pushes")))
    got = stream_match_ingest_paths(spark, base)
    assert rows_of(got) == want and len(got.columns) == 6
    assert len({bool(k[1]) + 2 * bool(k[2]) for k in want}) == 3


def test_any_order_repeats_and_a_restart(spark, data_root, workdir):
    tables = {name: read_table(spark, f"{data_root}/sf0.001", name).collect() for name in ("dual_polls", "dual_pushes")}
    rng, seen = random.Random(4), {name: [] for name in tables}
    for _ in range(2):
        for name, rows in tables.items():
            some = rng.sample(rows, len(rows) // 2)
            seen[name] += some
            landed = spark.createDataFrame(some, schemas.TABLES[name]).coalesce(1)
            landed.write.mode("append").parquet(f"{workdir}/landing/{name}.parquet")
        streams = [read_stream(spark, f"{workdir}/landing", name, max_files_per_trigger=1) for name in tables]
        run_until_idle(match_stream(*streams, f"{workdir}/matches", f"{workdir}/checkpoint"))
        assert rows_of(read_matches(spark, f"{workdir}/matches")) == expected(*seen.values())
