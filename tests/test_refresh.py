"""The stored daily summary against a full computation after every run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cirrus.functions.timecols import utc_day
from cirrus.operators import climate
from cirrus.operators.dedup import distinct_by
from cirrus.plans.refresh import id_steps, read_days, refresh_daily_summary, refresh_days
from cirrus.sources.tables import read_table
from compare import assert_same_rows, spark_frame


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_full_summary(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    obs = read_table(spark, base, "landed_obs")
    ids = sorted({r.payload_id for r in obs.select("payload_id").collect()})
    limits = [ids[-(-i * len(ids) // 10) - 1] for i in range(1, 11)]
    assert id_steps(obs.select("payload_id"), 10) == limits
    got = refresh_daily_summary(spark, base)
    assert_same_rows(spark_frame(got.drop("last_run")), spark_frame(climate.daily_summary(distinct_by(obs, "payload_id"))))
    newest = obs.groupBy("station_id", utc_day(F.col("timestamp_utc")).alias("day")).agg(F.max("payload_id").alias("last")).collect()
    want = {(r.station_id, r.day): 1 + sum(r.last > limit for limit in limits) for r in newest}
    assert {(r.station_id, r.day): r.last_run for r in got.collect()} == want


def test_repeated_and_stopped_runs(spark, data_root, workdir, monkeypatch):
    obs = read_table(spark, f"{data_root}/sf0.001", "landed_obs")
    half, full = id_steps(obs.select("payload_id"), 2)
    assert refresh_days(obs, workdir, half) and not refresh_days(obs, workdir, half)
    before = sorted(read_days(spark, workdir).collect(), key=str)
    # The run stops after its days were written and before it counts.
    spark.createDataFrame([(1, None)], "station_id long, n_rows long").write.parquet(f"{workdir}/days/run=2")
    assert sorted(read_days(spark, workdir).collect(), key=str) == before
    assert refresh_days(obs, workdir, full) and not refresh_days(obs, workdir, full)
    want = climate.daily_summary(distinct_by(obs, "payload_id"))
    assert_same_rows(spark_frame(read_days(spark, workdir).drop("last_run")), spark_frame(want))
    assert not refresh_days(obs.limit(0), f"{workdir}/empty", full) and read_days(spark, f"{workdir}/empty").count() == 0
