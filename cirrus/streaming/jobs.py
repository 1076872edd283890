"""Structured Streaming jobs over the landed message and response streams.

Every job reads its table as a stream, keeps its progress in a checkpoint
under the shared checkpoint folder and writes with ``foreachBatch``. Each
micro-batch writes into its own ``batch_id=<n>`` folder with overwrite, so
a batch replayed after a failure replaces its own output and never doubles
it. Tables that change as late data arrives are kept as a log below ``<root>/log``
and worked out when they are read.

Jobs that must know every id seen so far keep those ids in RocksDB, on the executors'
disks. Resends and gaps need no streaming state at all: each micro-batch logs the first and
last time of every time slot, and such rows merge in any order.

Every job runs until its table is consumed, or, without ``available_now``, every 10 seconds
until it is stopped.

The ``(spark, base_dir)`` functions run a job until the whole table is
consumed and return the resulting table, which equals the batch job's
output whatever the micro-batch boundaries.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from cirrus import schemas
from cirrus.functions.meteo import non_nan
from cirrus.functions.timecols import MICROS_PER_SECOND, utc_day, utc_hour
from cirrus.operators import ingest as ing
from cirrus.operators import records as rec
from cirrus.operators.sequences import reporting_gaps
from cirrus.session import scratch_dir
from cirrus.sources.tables import read_stream

BATCH = "batch_id"

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(stream: DataFrame, write, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    """Start ``stream`` with its state in RocksDB, unless the session names a state store.

    A query copies the session's settings when it starts, so the session is left as it was.
    """
    conf = stream.sparkSession.conf
    writer = stream.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if conf.get(_STATE_STORE, None):
        return writer.start()
    conf.set(_STATE_STORE, _ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.unset(_STATE_STORE)


def _batch_writer(path: str, transform=None, partition_by: tuple[str, ...] = ()):
    """``foreachBatch`` function writing each batch to ``path/batch_id=<n>`` (overwrite)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        target = os.path.join(path, f"{BATCH}={batch_id}")
        out.write.mode("overwrite").partitionBy(*partition_by).parquet(target)

    return write


def run_until_idle(query: StreamingQuery) -> None:
    """Process everything available, then stop the query (re-raising its failure)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def _read_log(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())]))
    return reader.parquet(path)


def _written(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _latest_per_key(log: DataFrame, key: list[str]) -> DataFrame:
    """Latest update per key of an update log (highest batch id)."""
    w = Window.partitionBy(*key).orderBy(F.col(BATCH).desc())
    return log.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn", BATCH)


# ---------------------------------------------------------------- ingest


def ingest_stream(posts: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the message ingest over a stream of landed posts.

    A payload_id seen in any earlier micro-batch is dropped by streaming
    deduplication. Accepted rows go to ``out_path/observations``, partitioned by UTC
    date, and rejected rows to ``out_path/quarantine``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        outcome = ing.ingest_posts(batch).persist()
        try:
            tag = f"{BATCH}={batch_id}"
            (
                ing.accepted_rows(outcome)
                .withColumn("obs_date", utc_day(F.col("timestamp_utc")))
                .write.mode("overwrite")
                .partitionBy("obs_date")
                .parquet(os.path.join(out_path, "observations", tag))
            )
            ing.rejected_rows(outcome).write.mode("overwrite").parquet(os.path.join(out_path, "quarantine", tag))
        finally:
            outcome.unpersist()

    return _start(posts.dropDuplicates(["payload_id"]), write, checkpoint, available_now)


def read_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected rows written by :func:`ingest_stream` under ``root``."""
    fields = {f.name: f for f in schemas.INGEST_SCHEMA}
    accepted = _read_log(
        spark, os.path.join(root, "observations"), T.StructType([fields[c] for c in schemas.OBSERVATION_COLUMNS])
    )
    rejected = _read_log(
        spark, os.path.join(root, "quarantine"), T.StructType([fields[c] for c in ("payload_id", "station_id", "error_code")])
    )
    rows = accepted.withColumn("status", F.lit("ok")).unionByName(
        rejected.withColumn("status", F.lit("error")), allowMissingColumns=True
    )
    return rows.select(*fields)


def stream_logger_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landed messages through the ingest; returns the final outcome table."""
    root = scratch_dir(spark, "stream_logger_posts")
    run_until_idle(ingest_stream(read_stream(spark, base_dir, "logger_posts"), root, os.path.join(root, "_checkpoint")))
    return read_ingest(spark, root)


# ---------------------------------------------------------------- poll decode


def decode_stream(responses: DataFrame, out_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Start decoding a stream of poll responses, every 10 seconds.

    Records go to ``out_path/records`` and failed responses to
    ``out_path/quarantine``; a repeated response_id is dropped by streaming
    deduplication.
    """
    unique = responses.select("response_id", "station_id", "body").dropDuplicates(["response_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = rec.decode_responses(batch).drop("body").persist()
        try:
            tag = f"{BATCH}={batch_id}"
            decoded.filter(F.col("status") == "ok").write.mode("overwrite").parquet(
                os.path.join(out_path, "records", tag)
            )
            decoded.filter(F.col("status") == "error").write.mode("overwrite").parquet(
                os.path.join(out_path, "quarantine", tag)
            )
        finally:
            decoded.unpersist()

    return _start(unique, write, checkpoint, available_now)


DECODED_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("no", T.LongType()),
        T.StructField("data", T.MapType(T.StringType(), T.VariantType())),
    ]
)


def read_decoded(spark: SparkSession, root: str) -> DataFrame:
    """Records and error rows written by :func:`decode_stream` under ``root``."""
    records = _read_log(spark, os.path.join(root, "records"), DECODED_SCHEMA)
    errors = _read_log(spark, os.path.join(root, "quarantine"), DECODED_SCHEMA)
    return records.unionByName(errors).drop(BATCH)


def stream_poll_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landed poll responses through the decoder; returns records and error rows."""
    root = scratch_dir(spark, "stream_poll_responses")
    run_until_idle(decode_stream(read_stream(spark, base_dir, "poll_responses"), root, os.path.join(root, "_checkpoint")))
    return read_decoded(spark, root)


# ---------------------------------------------------------------- live aggregates


def _accepted(posts: DataFrame) -> DataFrame:
    """Accepted rows with a sender. Callers spread the messages first: a micro-batch may be a single file."""
    return ing.accepted_rows(ing.ingest_posts(posts)).filter(F.col("station_id").isNotNull())


def hourly_means_stream(posts: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Hourly per-station means kept up to date; late messages update their window.

    Spark's streaming aggregation holds one running state per (station,
    hour) and emits changed windows each micro-batch (update mode).
    """
    agg = _accepted(posts.dropDuplicates(["payload_id"])).groupBy("station_id", utc_hour(F.col("timestamp_utc")).alias("window_start")).agg(
        F.count("*").alias("n_rows"),
        F.avg(non_nan(F.col("temperature"))).alias("temperature_mean"),
        F.avg(non_nan(F.col("humidity"))).alias("humidity_mean"),
        F.max(non_nan(F.col("wind_speed"))).alias("wind_speed_max"),
    )
    return _start(agg, _batch_writer(os.path.join(root, "log")), checkpoint, available_now, "update")


def read_hourly_means(spark: SparkSession, root: str) -> DataFrame:
    """Current hourly means from the update log under ``root``."""
    return _latest_per_key(_read_log(spark, os.path.join(root, "log")), ["station_id", "window_start"])


def stream_hourly_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly means per station from the message stream (final state)."""
    root = scratch_dir(spark, "stream_hourly_means")
    run_until_idle(hourly_means_stream(read_stream(spark, base_dir, "logger_posts"), root, os.path.join(root, "_checkpoint")))
    return read_hourly_means(spark, root)


def reject_counts_stream(posts: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running rejected and total message counts per UTC hour and error code."""
    codes = [ing.BAD_ENCODING, ing.BAD_TOKEN, ing.BAD_NUMBER]
    checked = ing.error_codes(posts.dropDuplicates(["payload_id"]))
    agg = checked.groupBy(utc_hour(F.col("received_at")).alias("hour")).agg(
        F.count("*").alias("n_total"), *[F.count_if(F.col("error_code") == c).alias(c) for c in codes]
    )

    def stack(batch: DataFrame) -> DataFrame:
        return batch.select(
            "hour",
            "n_total",
            F.inline(F.array(*[F.struct(F.lit(c).alias("error_code"), F.col(c).alias("n_rejected")) for c in codes])),
        )

    return _start(agg, _batch_writer(os.path.join(root, "log"), stack), checkpoint, available_now, "update")


def read_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current reject counts from the update log under ``root``."""
    latest = _latest_per_key(_read_log(spark, os.path.join(root, "log")), ["hour", "error_code"])
    return latest.filter(F.col("n_rejected") > 0).select("hour", "error_code", "n_rejected", "n_total")


def stream_reject_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected messages per error code and hour from the message stream (final state)."""
    root = scratch_dir(spark, "stream_reject_counts")
    run_until_idle(reject_counts_stream(read_stream(spark, base_dir, "logger_posts"), root, os.path.join(root, "_checkpoint")))
    return read_reject_counts(spark, root)


def latest_observation_stream(posts: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Current row per station: the accepted row with the greatest (time, payload_id).

    ``max_by`` keeps one candidate per station in state, so an older late
    message never replaces a newer row, and a replayed one changes nothing.
    """
    cols = ["payload_id", "timestamp_utc", "temperature", "humidity", "wind_speed", "dewpoint_temp"]
    agg = _accepted(posts.repartition("payload_id")).groupBy("station_id").agg(
        F.max_by(F.struct(*cols), F.struct("timestamp_utc", "payload_id")).alias("row")
    )

    def flatten(batch: DataFrame) -> DataFrame:
        return batch.select("station_id", *[F.col("row")[c].alias(c) for c in cols])

    return _start(agg, _batch_writer(os.path.join(root, "log"), flatten), checkpoint, available_now, "update")


def read_latest_observation(spark: SparkSession, root: str) -> DataFrame:
    """Current row per station from the update log under ``root``."""
    return _latest_per_key(_read_log(spark, os.path.join(root, "log")), ["station_id"])


def stream_latest_observation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest accepted observation per station from the message stream (final state)."""
    root = scratch_dir(spark, "stream_latest_observation")
    run_until_idle(latest_observation_stream(read_stream(spark, base_dir, "logger_posts"), root, os.path.join(root, "_checkpoint")))
    return read_latest_observation(spark, root)


# ---------------------------------------------------------------- resends


RESEND_US = 60 * MICROS_PER_SECOND
_COPIES = ["station_id", "digest", "slot_us", "alone"]


def _slot_start(us: Column, length_us: int) -> Column:
    return us - F.pmod(us, F.lit(length_us))


def _copy_spans(posts: DataFrame) -> DataFrame:
    """First and last copy of each body per station and minute.

    Copies in the same minute follow each other within 60 seconds, so only the first
    can be no resend, and whether it is one depends on the last copy of the minute before.
    A message without sender or time is never a resend and stands ``alone``.
    """
    at = F.unix_micros("received_at")
    alone = F.when(F.col("station_id").isNull() | at.isNull(), F.col("payload_id"))
    return posts.groupBy(
        "station_id", F.sha2("body", 256).alias("digest"), _slot_start(at, RESEND_US).alias("slot_us"), alone.alias("alone")
    ).agg(
        F.min(F.struct(at.alias("received_us"), "payload_id")).alias("first"),
        F.max(at).alias("last_us"),
        F.any_value("body").alias("body"),
    )


def dedup_stream(posts: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Log what tells replayed rows and resent messages from new ones.

    Per sender, body and minute a micro-batch writes one row, however many copies came.
    """
    return _start(posts, _batch_writer(os.path.join(root, "log"), _copy_spans), checkpoint, available_now)


def read_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """The landed messages without replays and resends."""
    log = _read_log(spark, os.path.join(root, "log"))
    before = log.filter(F.col("alone").isNull()).select(
        "station_id", "digest", (F.col("slot_us") + RESEND_US).alias("slot_us"), "alone", F.col("last_us").alias("before_us")
    )
    slots = log.drop("last_us", BATCH).unionByName(before, allowMissingColumns=True).groupBy(*_COPIES).agg(
        F.min("first").alias("first"), F.any_value("body", True).alias("body"), F.max("before_us").alias("before_us")
    )
    resent = F.col("first.received_us") - F.col("before_us") <= RESEND_US
    return slots.filter(F.col("first").isNotNull() & ~F.coalesce(resent, F.lit(False))).select(
        "first.payload_id", "station_id", F.timestamp_micros("first.received_us").alias("received_at"), "body"
    )


def stream_dedup_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The message stream landed exactly once, without replays and resends (final table)."""
    root = scratch_dir(spark, "stream_dedup_posts")
    run_until_idle(dedup_stream(read_stream(spark, base_dir, "logger_posts"), root, os.path.join(root, "_checkpoint")))
    return _written(read_deduplicated(spark, root), os.path.join(root, "landed"))


# ---------------------------------------------------------------- gap alerts


GAP_SECONDS = 300


def _time_spans(posts: DataFrame) -> DataFrame:
    """First and last accepted reading per station and slot of the alert's length; no gap fits into a slot."""
    slot = _slot_start(F.unix_micros("timestamp_utc"), GAP_SECONDS * MICROS_PER_SECOND)
    return _accepted(posts.repartition("payload_id")).groupBy("station_id", slot.alias("slot_us")).agg(
        F.min("timestamp_utc").alias("first_at"), F.max("timestamp_utc").alias("last_at")
    )


def gap_alert_stream(posts: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Log when each station was heard, for alerts on silences of over five minutes."""
    return _start(posts, _batch_writer(os.path.join(root, "log"), _time_spans), checkpoint, available_now)


def read_gap_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts that still hold: a late message inside a gap takes its alert back."""
    slots = _read_log(spark, os.path.join(root, "log")).groupBy("station_id", "slot_us").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    heard = slots.select("station_id", F.explode(F.array("first_at", "last_at")).alias("timestamp_utc"))
    return reporting_gaps(heard, GAP_SECONDS)


def stream_gap_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current gap alerts per station after consuming the whole message stream."""
    root = scratch_dir(spark, "stream_gap_alerts")
    run_until_idle(gap_alert_stream(read_stream(spark, base_dir, "logger_posts"), root, os.path.join(root, "_checkpoint")))
    return _written(read_gap_alerts(spark, root), os.path.join(root, "alerts"))
