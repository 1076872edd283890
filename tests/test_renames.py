"""Columns proposed for unknown keys against exact distributions in plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from cirrus.operators.renames import propose_columns
from cirrus.plans.posts import distinct_posts, renamed_sensor_keys
from cirrus.schemas import FIELD_MAP

COLUMNS = dict(FIELD_MAP)


def expected(posts) -> dict:
    """Per unknown key: messages holding it, and the exact distance of every candidate column."""
    values, holds = defaultdict(list), defaultdict(list)
    for p in posts:
        try:
            tokens = [t.split("=") for t in bytes(p.body).decode().strip().split(",") if t.count("=") == 1]
        except UnicodeDecodeError:
            continue
        keys = {k for k, _ in tokens}
        for k in keys:
            holds[k].append(keys)
        for k, v in tokens:
            try:
                values[k] += [float(v)] if math.isfinite(float(v)) else []
            except ValueError:
                pass

    def gap(a, b):
        return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})

    out = {}
    for key in values:
        if key not in COLUMNS and len(values[key]) >= 20:
            free = [k for k in COLUMNS if values.get(k) and 10 * sum(k in h for h in holds[key]) <= len(holds[key])]
            out[key] = len(holds[key]), {COLUMNS[k]: gap(values[key], values[k]) for k in free}
    return out


def check(rows, want):
    assert {r.raw_key for r in rows} == set(want) and len(rows) == len(want)
    for r in rows:
        n, gaps = want[r.raw_key]
        assert r.n_messages == n
        if not gaps:
            assert r.distance is None and r.proposed_column is None
            continue
        least = min(gaps.values())
        assert abs(r.distance - least) <= 0.02
        assert (r.proposed_column is not None) == (r.distance <= 0.3)
        assert r.proposed_column is None or gaps[r.proposed_column] <= least + 0.02


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_messages(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    check(renamed_sensor_keys(spark, base).collect(), expected(distinct_posts(spark, base).collect()))


def test_renamed_repeated_and_junk_keys(spark):
    # Made-up messages: half the loggers call the temperature "T_air"; "Id" and "Rare" belong to no column.
    rng = random.Random(3)
    bodies = []
    for i in range(600):
        t, rh = round(rng.gauss(15, 5), 1), rng.choice([0, 0, 50, rng.randint(20, 100)])
        key = "T_air" if i % 2 else "AirT_C"
        bodies.append(f"{key}={t},RH={rh},Id={i}" + (",Rare=1" if i < 19 else "") + (f",{key}={t}" if i % 7 == 0 else ""))
    bodies += ["", "T_air=nan", "T_air=x", "T_air=1=2", " RH=3", "é=1", "=5"]
    posts = spark.createDataFrame([(i, b.encode()) for i, b in enumerate(bodies)] + [(9999, b"\xff=1"), (10000, None)], "payload_id long, body binary")
    rows = propose_columns(posts).collect()
    check(rows, expected([r for r in posts.collect() if r.body is not None]))
    assert {r.raw_key: r.proposed_column for r in rows} == {"T_air": "temperature", "Id": None}
    assert propose_columns(posts.limit(0)).count() == 0
