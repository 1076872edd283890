"""Streaming jobs end with the batch result, across micro-batches and a restart.

The landed messages are written as several files in two waves; the job runs
once over the first wave, stops, and restarts from its checkpoint over the
second, which also brings late and replayed rows.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_frame
from cirrus.functions.timecols import utc_hour
from cirrus.operators import ingest as ing
from cirrus.plans import posts as P
from cirrus.plans import records as R
from cirrus.sources.tables import read_stream
from cirrus.streaming import jobs as J


def _land_in_waves(spark, src_dir, table, key):
    """Copy ``table`` into a folder as 6 files; return (folder, write_second_wave)."""
    landing = tempfile.mkdtemp(prefix="cirrus-landing-")
    target = os.path.join(landing, f"{table}.parquet")
    df = spark.read.parquet(os.path.join(src_dir, f"{table}.parquet"))
    bucket = F.pmod(F.xxhash64(key), F.lit(6))
    for part in range(3):
        df.filter(bucket == part).coalesce(1).write.mode("append").parquet(target)

    def second_wave():
        for part in range(3, 6):
            df.filter(bucket == part).coalesce(1).write.mode("append").parquet(target)

    return landing, second_wave


def _run_twice(spark, src_dir, table, key, start):
    landing, second = _land_in_waves(spark, src_dir, table, key)
    root = tempfile.mkdtemp(prefix="cirrus-stream-")
    checkpoint = os.path.join(root, "_checkpoint")
    J.run_until_idle(start(read_stream(spark, landing, table, max_files_per_trigger=1), root, checkpoint))
    second()
    J.run_until_idle(start(read_stream(spark, landing, table, max_files_per_trigger=1), root, checkpoint))
    return root


def test_ingest_stream_equals_batch(spark, sf_small):
    root = _run_twice(spark, sf_small, "logger_posts", "payload_id", J.ingest_stream)
    got = J.read_ingest(spark, root)
    assert got.count() == got.select("payload_id").distinct().count()
    assert_same_rows(spark_frame(got), spark_frame(P.ingest_logger_posts(spark, sf_small)))


def test_decode_stream_equals_batch(spark, sf_small):
    def start(stream, root, checkpoint):
        return J.decode_stream(stream, root, checkpoint, available_now=True)

    root = _run_twice(spark, sf_small, "poll_responses", "response_id", start)
    cols = ["response_id", "station_id", "status", "error_code", "timestamp", "no"]
    got = J.read_decoded(spark, root).select(*cols, F.to_json(F.col("data")).alias("data"))
    want = R.decode_poll_responses(spark, sf_small).select(*cols, F.to_json(F.col("data")).alias("data"))
    assert_same_rows(spark_frame(got), spark_frame(want))


def _accepted(spark, base):
    return ing.accepted_rows(P.ingest_logger_posts(spark, base)).filter(F.col("station_id").isNotNull())


def test_hourly_means_stream(spark, sf_small):
    root = _run_twice(spark, sf_small, "logger_posts", "payload_id", J.hourly_means_stream)
    want = _accepted(spark, sf_small).groupBy("station_id", utc_hour(F.col("timestamp_utc")).alias("window_start")).agg(
        F.count("*").alias("n_rows"),
        F.avg(F.when(~F.isnan("temperature"), F.col("temperature"))).alias("temperature_mean"),
        F.avg(F.when(~F.isnan("humidity"), F.col("humidity"))).alias("humidity_mean"),
        F.max(F.when(~F.isnan("wind_speed"), F.col("wind_speed"))).alias("wind_speed_max"),
    )
    assert_same_rows(spark_frame(J.read_hourly_means(spark, root)), spark_frame(want))


def test_reject_counts_stream(spark, sf_small):
    root = _run_twice(spark, sf_small, "logger_posts", "payload_id", J.reject_counts_stream)
    posts = P.distinct_posts(spark, sf_small)
    checked = ing.error_codes(posts).withColumn("hour", utc_hour(F.col("received_at")))
    totals = checked.groupBy("hour").agg(F.count("*").alias("n_total"))
    want = (
        checked.filter(F.col("error_code").isNotNull())
        .groupBy("hour", "error_code")
        .agg(F.count("*").alias("n_rejected"))
        .join(totals, "hour")
    )
    assert_same_rows(spark_frame(J.read_reject_counts(spark, root)), spark_frame(want))


def test_latest_observation_stream(spark, sf_small):
    root = _run_twice(spark, sf_small, "logger_posts", "payload_id", J.latest_observation_stream)
    cols = ["payload_id", "timestamp_utc", "temperature", "humidity", "wind_speed", "dewpoint_temp"]
    want = _accepted(spark, sf_small).groupBy("station_id").agg(
        F.max_by(F.struct(*cols), F.struct("timestamp_utc", "payload_id")).alias("r")
    ).select("station_id", *[F.col("r")[c].alias(c) for c in cols])
    assert_same_rows(spark_frame(J.read_latest_observation(spark, root)), spark_frame(want))


def test_dedup_stream(spark, sf_small):
    root = _run_twice(spark, sf_small, "logger_posts", "payload_id", J.dedup_stream)
    posts = P.distinct_posts(spark, sf_small)
    resends = P.resend_detection(spark, sf_small).select("payload_id")
    want = posts.join(resends, "payload_id", "left_anti")
    assert_same_rows(spark_frame(J.read_deduplicated(spark, root)), spark_frame(want))


def test_gap_alert_stream(spark, sf_small):
    from cirrus.operators.sequences import reporting_gaps

    root = _run_twice(spark, sf_small, "logger_posts", "payload_id", J.gap_alert_stream)
    want = reporting_gaps(_accepted(spark, sf_small), 300)
    assert_same_rows(spark_frame(J.read_gap_alerts(spark, root)), spark_frame(want))


@pytest.mark.parametrize(
    "name", ["stream_logger_posts", "stream_poll_responses", "stream_dedup_posts", "stream_gap_alerts"]
)
def test_registered_stream_jobs_run(spark, sf_tiny, name):
    assert getattr(J, name)(spark, sf_tiny).count() > 0


def _posts(spark, rows):
    frame = spark.createDataFrame(rows, "payload_id long, station_id long, seconds double, body string")
    return frame.select(
        "payload_id", "station_id", F.timestamp_micros((F.col("seconds") * 1_000_000).cast("long")).alias("received_at"),
        F.col("body").cast("binary").alias("body"),
    )


def test_repeated_body_keeps_one_log_row_per_minute(spark, workdir):
    """A body sent every second takes one row per minute, and senders or times that are missing lose nothing."""
    made_up = [(i, 1, float(i), "AirT_C=1") for i in range(600)]
    made_up += [(1000, 1, 659.0, "AirT_C=1"), (1001, 1, 719.0, "AirT_C=1"), (1002, 1, 779.5, "AirT_C=1")]
    made_up += [(2000 + i, None, 5.0, "AirT_C=1") for i in range(3)] + [(3000 + i, 2, None, "AirT_C=1") for i in range(3)]
    landing = os.path.join(workdir, "landing")
    _posts(spark, made_up + made_up[:50]).repartition(5).write.parquet(os.path.join(landing, "logger_posts.parquet"))
    root = os.path.join(workdir, "out")
    stream = read_stream(spark, landing, "logger_posts", max_files_per_trigger=5)
    J.run_until_idle(J.dedup_stream(stream, root, os.path.join(root, "_checkpoint")))
    assert spark.read.parquet(os.path.join(root, "log")).filter("station_id = 1").count() == 13  # minutes 0 to 12
    kept = {r.payload_id for r in J.read_deduplicated(spark, root).collect()}
    assert kept == {0, 1002, 2000, 2001, 2002, 3000, 3001, 3002}
    resent = {r.payload_id for r in P.resend_detection(spark, landing).collect()}
    assert resent == {r[0] for r in made_up} - kept


def test_state_lies_in_rocksdb_and_the_session_stays_as_it_was(spark, sf_tiny, workdir):
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    query = J.ingest_stream(read_stream(spark, sf_tiny, "logger_posts"), workdir, os.path.join(workdir, "_checkpoint"))
    query.awaitTermination()
    stored = spark.read.text(os.path.join(workdir, "_checkpoint", "offsets")).filter(F.col("value").contains("RocksDB"))
    assert stored.count() > 0
    assert spark.conf.get(setting) == before
