"""Analytics without a SQL statement, checked against brute-force Python."""

from __future__ import annotations

import datetime
import math
import os

import numpy as np
import pytest

from cirrus import schemas
from cirrus.plans import observations as O
from cirrus.plans import posts as P
from cirrus.plans import records as R
from cirrus.plans import tables as TB


def _landed(spark, base):
    return spark.read.parquet(os.path.join(base, "landed_obs.parquet")).dropDuplicates(["payload_id"]).collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sigma_clip(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    groups = {}
    for r in _landed(spark, base):
        t = r.temperature
        if t is not None and math.isfinite(t):
            groups.setdefault((r.station_id, r.timestamp_utc.date()), []).append(t)
    want = {}
    for k, vals in groups.items():
        x = np.array(vals)
        passes = 0
        while True:
            passes += 1
            mu, sd = x.mean(), x.std()
            keep = np.abs(x - mu) <= 3 * sd
            if keep.all():
                break
            x = x[keep]
        want[k] = (len(x), len(vals) - len(x), mu, sd, passes)
    got = {(r.station_id, r.day): (r.n_kept, r.n_removed, r.mean, r.std, r.n_passes)
           for r in O.sigma_clip_daily(spark, base).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g[0] == w[0] and g[1] == w[1] and g[4] == w[4]
        assert math.isclose(g[2], w[2], rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(g[3], w[3], rel_tol=1e-7, abs_tol=1e-9)


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl = math.radians(b[1]) - math.radians(a[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def _groups(stations):
    parent = {s.station_id: s.station_id for s in stations}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(stations):
        for b in stations[i + 1:]:
            if _haversine((a.latitude, a.longitude), (b.latitude, b.longitude)) <= 25.0:
                ra, rb = find(a.station_id), find(b.station_id)
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for s in stations:
        members.setdefault(find(s.station_id), []).append(s.station_id)
    return {sid: (min(m), len(m)) for m in members.values() for sid in m}


def test_proximity_groups(spark, sf_small):
    stations = spark.read.parquet(os.path.join(sf_small, "stations.parquet")).collect()
    want = _groups(stations)
    got = {r.station_id: (r.group_id, r.group_size) for r in O.station_proximity_groups(spark, sf_small).collect()}
    assert got == want


def test_proximity_groups_chain(spark):
    # Made-up stations: 1-2 and 2-3 are 20 km apart, 1-3 is 40 km; 4 is far away.
    rows = [(1, 0.0, 0.0), (2, 0.0, 0.17987), (3, 0.0, 0.35974), (4, 10.0, 10.0)]
    df = spark.createDataFrame(rows, "station_id long, latitude double, longitude double")
    from cirrus.operators.spatial import proximity_groups

    got = {r.station_id: (r.group_id, r.group_size) for r in proximity_groups(spark, df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_spatial_outliers(spark, sf_small):
    stations = spark.read.parquet(os.path.join(sf_small, "stations.parquet")).collect()
    groups = _groups(stations)
    hourly = {}
    for r in _landed(spark, sf_small):
        t = r.temperature
        if t is None or math.isnan(t):
            continue
        h = r.timestamp_utc.replace(minute=0, second=0, microsecond=0)
        hourly.setdefault((r.station_id, h), []).append(t)
    means = {k: sum(v) / len(v) for k, v in hourly.items()}
    want = set()
    for (sid, h), m in means.items():
        if sid not in groups:
            continue
        g = groups[sid][0]
        others = sorted(v for (s2, h2), v in means.items() if h2 == h and s2 != sid and groups.get(s2, (None,))[0] == g)
        if len(others) >= 2:
            med = others[(len(others) + 1) // 2 - 1]
            if abs(m - med) > 5:
                want.add((sid, h))
    got = {(r.station_id, r.window_start) for r in O.spatial_outlier_check(spark, sf_small).collect()}
    assert got == want


def test_neighbour_median_rule(spark):
    from cirrus.operators.spatial import neighbour_median_outliers
    import datetime as dt

    h = dt.datetime(2026, 3, 2, 1)
    # Made-up hourly means of one group: station 5 is far from the others.
    hourly = spark.createDataFrame(
        [(1, h, 10.0), (2, h, 11.0), (3, h, 12.0), (4, h, 13.0), (5, h, 30.0)],
        "station_id long, window_start timestamp, temperature_mean double",
    )
    groups = spark.createDataFrame([(i, 1, 5) for i in range(1, 6)], "station_id long, group_id long, group_size long")
    got = {r.station_id: (r.neighbour_median, r.n_neighbours) for r in neighbour_median_outliers(hourly, groups).collect()}
    assert got == {5: (11.0, 4)}


def test_quantile_bounds(spark, sf_small):
    groups = {}
    for r in _landed(spark, sf_small):
        t = r.temperature
        if t is not None and math.isfinite(t):
            groups.setdefault((r.station_id, r.timestamp_utc.date()), []).append(t)
    got = {(r.station_id, r.day): r for r in O.approx_temperature_quantiles(spark, sf_small).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        r = got[k]
        assert r.n == n
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - exact) for rk in ranks) <= max(1, 0.01 * n)


def test_key_coverage(spark, sf_small):
    from cirrus.operators.ingest import accepted_rows

    rows = accepted_rows(P.ingest_logger_posts(spark, sf_small)).filter("station_id is not null").collect()
    n, rep = {}, {}
    for r in rows:
        n[r.station_id] = n.get(r.station_id, 0) + 1
        for c in schemas.MEASURES:
            if getattr(r, c) is not None:
                rep[(r.station_id, c)] = rep.get((r.station_id, c), 0) + 1
    got = {(r.station_id, r.column_name): (r.n_accepted, r.n_reported) for r in P.key_coverage(spark, sf_small).collect()}
    assert got == {k: (n[k[0]], v) for k, v in rep.items()}


def test_route_to_sink_tables(spark, sf_small):
    from cirrus.operators.ingest import accepted_rows

    stations = {r.station_id: r.sink_table for r in spark.read.parquet(os.path.join(sf_small, "stations.parquet")).collect()}
    cols = {}
    for r in spark.read.parquet(os.path.join(sf_small, "sink_columns.parquet")).collect():
        cols.setdefault(r.table_name, set()).add(r.column_name)
    got = {r.payload_id: (r.sink_table, r.dropped_columns, r.n_written) for r in TB.route_to_sink_tables(spark, sf_small).collect()}
    acc = accepted_rows(P.ingest_logger_posts(spark, sf_small)).collect()
    assert len(got) == len(acc)
    for r in acc:
        table = stations.get(r.station_id)
        if table is None:
            assert got[r.payload_id] == (None, None, 0)
            continue
        have = cols.get(table, set())
        valued = [c for c in list(schemas.MEASURES) + ["dewpoint_temp"] if getattr(r, c) is not None]
        dropped = sorted(c for c in valued if c not in have)
        kept = sum(1 for c in valued if c != "dewpoint_temp" and c in have)
        assert got[r.payload_id] == (table, dropped, kept)


def test_upsert_and_reprocess(spark, sf_small):
    from cirrus.operators.ingest import accepted_rows
    from cirrus.operators.sinks import merge_new

    merged = TB.observation_upsert(spark, sf_small)
    ids = [r.payload_id for r in merged.select("payload_id").collect()]
    assert len(ids) == len(set(ids))
    again = merge_new(merged, accepted_rows(P.ingest_logger_posts(spark, sf_small)))
    assert again.count() == merged.count()
    out = TB.reprocess_day_partitions(spark, sf_small)
    landed = spark.read.parquet(os.path.join(sf_small, "landed_obs.parquet"))
    outside = landed.filter("to_date(timestamp_utc) < date'2026-03-10' or to_date(timestamp_utc) > date'2026-03-12'")
    assert out.filter("to_date(timestamp_utc) < date'2026-03-10' or to_date(timestamp_utc) > date'2026-03-12'").count() == outside.count()
    inside = out.filter("to_date(timestamp_utc) between date'2026-03-10' and date'2026-03-12'")
    assert inside.count() == inside.select("payload_id").distinct().count()


def test_sink_round_trip(spark, sf_small, workdir):
    from cirrus.operators.ingest import accepted_rows
    from cirrus.sinks import tables as S

    path = os.path.join(workdir, "obs")
    fresh = accepted_rows(P.ingest_logger_posts(spark, sf_small))
    S.merge_observations(spark, fresh, path)
    n1 = S.read_observations(spark, path).count()
    S.merge_observations(spark, fresh, path)
    assert S.read_observations(spark, path).count() == n1 == fresh.count()
    S.replace_observation_days(spark, fresh, path, "2026-03-10", "2026-03-12")
    S.replace_observation_days(spark, fresh, path, "2026-03-10", "2026-03-12")
    assert S.read_observations(spark, path).count() == n1


def test_record_observation_asof(spark, sf_small):
    got = R.record_observation_asof(spark, sf_small).collect()
    obs = {}
    for r in _landed(spark, sf_small):
        obs.setdefault(r.station_id, []).append((r.timestamp_utc, r.payload_id))
    for r in got[:200]:
        cands = obs.get(r.station_id, [])
        if not cands:
            assert r.payload_id is None
            continue
        best = min(abs((t - r.record_time_utc).total_seconds()) for t, _ in cands)
        assert abs(r.offset_seconds) == pytest.approx(best)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_nowcast_beats_persistence(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    readings = {r.reading_id: r for r in spark.read.parquet(os.path.join(base, "station_history.parquet")).collect()}
    hours = {}
    for r in readings.values():
        if r.temperature is not None and -50 <= r.temperature <= 60:
            hours.setdefault((r.station_id, r.observed_at.replace(minute=0, second=0, microsecond=0)), []).append(r.temperature)
    means = {k: sum(v) / len(v) for k, v in hours.items()}
    hour = datetime.timedelta(hours=1)
    cut = datetime.datetime(2026, 4, 20)
    want = {(s, t): (y, means[s, t - hour]) for (s, t), y in means.items() if t >= cut and (s, t - hour) in means}
    got = {(r.station_id, r.window_start): r.predicted for r in O.temperature_nowcast(spark, base).collect()}
    assert got.keys() == want.keys() and got

    def error(of):
        return math.sqrt(sum((of(k) - want[k][0]) ** 2 for k in want) / len(want))

    assert error(got.get) <= 0.95 * error(lambda k: want[k][1])


def _shuffled_rows(plan) -> int:
    """Rows that an executed physical plan sent from task to task."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _shuffled_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(_shuffled_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_clusters_cover_all_stations(spark, sf_small):
    rows = O.station_climate_clusters(spark, sf_small).collect()
    assert len(rows) == spark.read.parquet(os.path.join(sf_small, "stations.parquet")).count()
    assert {r.cluster for r in rows} - {None} == set(range(4))


def test_replace_days_empties_days_without_fresh_rows(spark, sf_small, workdir):
    from pyspark.sql import functions as F

    from cirrus.sinks import tables as S

    path = os.path.join(workdir, "obs")
    landed = spark.read.parquet(os.path.join(sf_small, "landed_obs.parquet")).dropDuplicates(["payload_id"])
    S.append_observations(landed, path)
    day = F.to_date("timestamp_utc")
    # Fresh rows only for the first day of the range; the other two must end up empty.
    fresh = landed.filter(day == F.lit("2026-03-10").cast("date"))
    for _ in range(2):
        S.replace_observation_days(spark, fresh, path, "2026-03-10", "2026-03-12")
    out = S.read_observations(spark, path)
    in_range = out.filter(day.between(F.lit("2026-03-10").cast("date"), F.lit("2026-03-12").cast("date")))
    assert in_range.count() == fresh.count()
    outside = landed.filter(~day.between(F.lit("2026-03-10").cast("date"), F.lit("2026-03-12").cast("date")))
    assert out.count() - in_range.count() == outside.count()


def test_target_columns(spark, sf_small, workdir):
    from cirrus.sinks import tables as S

    path = os.path.join(workdir, "obs")
    S.append_observations(spark.read.parquet(os.path.join(sf_small, "landed_obs.parquet")).limit(5), path)
    cols = {r.column_name: r.data_type for r in S.target_columns(spark, path).collect()}
    assert cols["payload_id"] == "bigint" and cols["temperature"] == "double" and "obs_date" in cols
