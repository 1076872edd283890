"""Matching polled and pushed readings while both streams arrive.

Readings may come at any time and in any order, so none can be given up as
unmatched for good. Each micro-batch logs its new readings by UTC day and
joins them with those of the other path around the same time, old and new; what
has no match is worked out when the result is read. A match that arrives
late therefore takes its readings off the unmatched ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from cirrus.functions.timecols import MICROS_PER_SECOND, utc_day
from cirrus.session import scratch_dir
from cirrus.sources.tables import read_stream
from cirrus.streaming.jobs import BATCH, run_until_idle

READINGS = "path string, id long, station_id long, at timestamp, temperature double"
PAIRS = "station_id long, response_id long, payload_id long, polled_at timestamp, timestamp_utc timestamp, temperature_difference double"


def match_readings(polls: DataFrame, pushes: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Pairs of readings of a station, the push at most ``window_seconds`` before the poll and not after it.

    Both sides meet in time slots of that length, so the join is by equal keys.
    """
    window = window_seconds * MICROS_PER_SECOND
    slot = F.floor(F.unix_micros("at") / F.lit(window))
    a = polls.select("station_id", F.explode(F.array(slot, slot - 1)).alias("slot"), F.struct("id", "at", "temperature").alias("poll"))
    b = pushes.select("station_id", slot.alias("slot"), F.struct("id", "at", "temperature").alias("push"))
    ahead = F.unix_micros("poll.at") - F.unix_micros("push.at")
    return a.join(b, ["station_id", "slot"]).filter(ahead.between(0, window)).select(
        "station_id",
        F.col("poll.id").alias("response_id"),
        F.col("push.id").alias("payload_id"),
        F.col("poll.at").alias("polled_at"),
        F.col("push.at").alias("timestamp_utc"),
        (F.col("poll.temperature") - F.col("push.temperature")).alias("temperature_difference"),
    )


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(f"{READINGS}, {BATCH} long, day date").parquet(os.path.join(root, "readings"))


def match_stream(
    polls: DataFrame, pushes: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start matching two streams into the logs below ``root``.

    A repeated id counts once. A batch reads the logged readings of its own days and their
    neighbours only. Without ``available_now`` the query runs every 10 seconds until stopped.
    """
    spark = polls.sparkSession
    for folder, schema in ((f"readings/{BATCH}=-1/day=1970-01-01", READINGS), (f"pairs/{BATCH}=-1", PAIRS)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(os.path.join(root, folder))

    def as_readings(stream: DataFrame, path: str, key: str, at: str) -> DataFrame:
        return stream.select(F.lit(path).alias("path"), F.col(key).alias("id"), "station_id", F.col(at).alias("at"), "temperature")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["path", "id"]).withColumn("day", utc_day(F.col("at"))).persist()
        try:
            around = rows.select(F.explode(F.array(*[F.date_add("day", i) for i in (-1, 0, 1)])).alias("day")).distinct()
            known = _readings(spark, root).filter(
                (F.col(BATCH) < batch_id) & F.col("day").isin([r.day for r in around.collect()])
            )
            fresh = rows.join(known.select("path", "id"), ["path", "id"], "left_anti").persist()
            fresh.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(os.path.join(root, "readings", f"{BATCH}={batch_id}"))
            every = fresh.select("path", "id", "station_id", "at", "temperature")
            old = known.select(*every.columns)
            pairs = match_readings(every.filter("path = 'poll'"), every.union(old).filter("path = 'push'")).union(
                match_readings(old.filter("path = 'poll'"), every.filter("path = 'push'"))
            )
            pairs.write.mode("overwrite").parquet(os.path.join(root, "pairs", f"{BATCH}={batch_id}"))
            fresh.unpersist()
        finally:
            rows.unpersist()

    both = as_readings(polls, "poll", "response_id", "polled_at").union(as_readings(pushes, "push", "payload_id", "timestamp_utc"))
    writer = both.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_matches(spark: SparkSession, root: str) -> DataFrame:
    """All pairs so far, and the readings of either path that have none."""
    pairs = spark.read.schema(PAIRS).parquet(os.path.join(root, "pairs")).drop(BATCH)
    readings = _readings(spark, root)

    def alone(path: str, key: str, at: str) -> DataFrame:
        rows = readings.filter(F.col("path") == path).select("station_id", F.col("id").alias(key), F.col("at").alias(at))
        return rows.join(pairs.select(key), key, "left_anti")

    unmatched = alone("poll", "response_id", "polled_at").unionByName(alone("push", "payload_id", "timestamp_utc"), allowMissingColumns=True)
    return pairs.unionByName(unmatched, allowMissingColumns=True)


def stream_match_ingest_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched and unmatched readings after both tables came in as streams."""
    root = scratch_dir(spark, "stream_match_ingest_paths")
    polls, pushes = (read_stream(spark, base_dir, name) for name in ("dual_polls", "dual_pushes"))
    run_until_idle(match_stream(polls, pushes, root, os.path.join(root, "_checkpoint")))
    return read_matches(spark, root)
