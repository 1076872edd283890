"""Jobs over the landed logger poll responses (``poll_responses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cirrus.functions.timecols import seconds_between, wall_clock_as_utc
from cirrus.operators import clocks, records as rec, series
from cirrus.operators.dedup import distinct_by
from cirrus.sources.tables import read_table


def decode_poll_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """One decoded record or error row per distinct response."""
    responses = distinct_by(read_table(spark, base_dir, "poll_responses"), "response_id")
    decoded = rec.decode_responses(responses.select("response_id", "station_id", "body"))
    return decoded.select("response_id", "station_id", "status", "error_code", "timestamp", "no", "data")


def ok_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded records of the responses that decoded, one per response."""
    return decode_poll_responses(spark, base_dir).filter(F.col("status") == "ok")


def poll_values_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per field of each decoded record, value as JSON text and as a double."""
    responses = distinct_by(read_table(spark, base_dir, "poll_responses"), "response_id")
    decoded = rec.decode_responses(responses.select("response_id", "station_id", "body"), with_text=True)
    return rec.values_long(decoded.filter(F.col("status") == "ok"))


def latest_record_per_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest decoded record of every polled station (time text, then record number)."""
    ok = ok_records(spark, base_dir)
    newest = ok.groupBy("station_id").agg(
        F.max_by(
            F.struct("timestamp", "no", "response_id"),
            F.struct("timestamp", "no", (-F.col("response_id")).alias("neg_id")),
        ).alias("r")
    )
    return newest.select("station_id", "r.timestamp", "r.no", "r.response_id")


def records_as_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Polled records as typed observation rows, one per station and record number."""
    ok = ok_records(spark, base_dir).filter(F.col("no").isNotNull())
    first = ok.groupBy("station_id", "no").agg(F.min("response_id").alias("response_id"))
    chosen = ok.join(first, ["station_id", "no", "response_id"])
    return rec.as_observations(chosen)


def record_sequence_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record numbers skipped between successive polled records of a station."""
    nos = ok_records(spark, base_dir).filter(F.col("no").isNotNull()).select("station_id", "no").distinct()
    paired = series.previous_row(nos, ["station_id"], ["no"], [], bucket=F.shiftright(F.col("no"), 16))
    return paired.filter(F.col("no") - F.col("prev_no") > 1).select(
        "station_id",
        F.col("prev_no").alias("from_no"),
        F.col("no").alias("to_no"),
        (F.col("no") - F.col("prev_no") - 1).alias("n_missing"),
    )


def duplicate_poll_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, how many polls returned a record already returned before."""
    ok = ok_records(spark, base_dir).filter(F.col("no").isNotNull())
    per_record = ok.groupBy("station_id", "no").agg(F.count("*").alias("n"))
    counts = per_record.groupBy("station_id").agg(F.sum("n").alias("n_ok"), F.count("*").alias("n_records"))
    return counts.select(
        "station_id",
        "n_ok",
        "n_records",
        (F.col("n_ok") - F.col("n_records")).alias("n_repeats"),
        ((F.col("n_ok") - F.col("n_records")) / F.col("n_ok")).alias("repeat_share"),
    )


_ISO_SECONDS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"


def device_clock_offset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, the median offset of poll time against the logger clock read as UTC."""
    responses = distinct_by(read_table(spark, base_dir, "poll_responses"), "response_id")
    decoded = rec.decode_responses(responses.select("response_id", "station_id", "polled_at", "body"))
    ok = decoded.filter((F.col("status") == "ok") & F.col("timestamp").rlike(_ISO_SECONDS))
    # The text has no zone; read it as a UTC wall clock.
    local = F.col("timestamp").try_cast("timestamp_ntz")
    as_utc = wall_clock_as_utc(local)
    diffs = ok.filter(local.isNotNull()).select(
        "station_id", seconds_between(F.col("polled_at"), as_utc).alias("diff")
    )
    counts = diffs.groupBy("station_id").agg(F.count("*").alias("n"))
    median = series.lower_median(diffs, ["station_id"], "diff", "offset_seconds")
    return counts.join(median, "station_id").select("station_id", "n", "offset_seconds")


def record_observation_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each polled record matched to the pushed observation of its station nearest in time.

    The record's logger time is read as a wall clock in the station's zone
    (UTC for stations missing from the list). The match is an as-of join on
    (station, time) without pairing rows: see :func:`series.nearest_match`.
    """
    recs = ok_records(spark, base_dir).filter(F.col("no").isNotNull())
    first = recs.groupBy("station_id", "no").agg(F.min("response_id").alias("response_id"))
    recs = recs.join(first, ["station_id", "no", "response_id"])
    zones = read_table(spark, base_dir, "stations").select("station_id", "tz_name")
    local = F.col("timestamp").try_cast("timestamp_ntz")
    with_zone = recs.join(zones, "station_id", "left").select(
        "response_id",
        "station_id",
        "no",
        F.to_utc_timestamp(wall_clock_as_utc(local), F.coalesce(F.col("tz_name"), F.lit("UTC"))).alias("record_time_utc"),
    ).filter(F.col("record_time_utc").isNotNull())
    obs = distinct_by(read_table(spark, base_dir, "landed_obs"), "payload_id").select(
        "station_id", "payload_id", "timestamp_utc"
    )
    matched = series.nearest_match(
        with_zone, obs, "station_id", "record_time_utc", "timestamp_utc", ["payload_id", "timestamp_utc"]
    )
    return matched.select(
        "response_id",
        "station_id",
        "no",
        "record_time_utc",
        "payload_id",
        "timestamp_utc",
        seconds_between(F.col("timestamp_utc"), F.col("record_time_utc")).alias("offset_seconds"),
    )


def logger_clock_correction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The true UTC time of every polled record, although loggers' clocks are off, drift and get set."""
    polls = distinct_by(read_table(spark, base_dir, "dual_polls"), "response_id")
    pushes = distinct_by(read_table(spark, base_dir, "dual_pushes"), "payload_id")
    return clocks.true_times(polls, pushes, read_table(spark, base_dir, "stations"))


def poll_push_agreement(spark: SparkSession, base_dir: str, max_offset_seconds: float = 60.0) -> DataFrame:
    """Per station, how closely polled records agree with the nearest pushed observation.

    Each polled record (one per station and record number) is matched to the
    pushed observation nearest in time; matches within ``max_offset_seconds``
    are compared on air temperature and humidity (finite values only).
    Columns: ``n_records``, ``n_matched`` (within the offset), the mean and
    greatest absolute temperature difference and the mean absolute humidity
    difference.
    """
    from cirrus.functions.meteo import finite_or_null

    matches = record_observation_asof(spark, base_dir)
    typed = records_as_observations(spark, base_dir).select(
        "station_id", "no", F.col("temperature").alias("rec_t"), F.col("humidity").alias("rec_h")
    )
    pushed = distinct_by(read_table(spark, base_dir, "landed_obs"), "payload_id").select(
        "payload_id", F.col("temperature").alias("obs_t"), F.col("humidity").alias("obs_h")
    )
    joined = matches.join(typed, ["station_id", "no"]).join(pushed, "payload_id", "left")
    close = F.col("payload_id").isNotNull() & (F.abs(F.col("offset_seconds")) <= max_offset_seconds)
    dt_ = F.when(close, F.abs(finite_or_null(F.col("rec_t")) - finite_or_null(F.col("obs_t"))))
    dh = F.when(close, F.abs(finite_or_null(F.col("rec_h")) - finite_or_null(F.col("obs_h"))))
    return joined.groupBy("station_id").agg(
        F.count("*").alias("n_records"),
        F.count_if(close).alias("n_matched"),
        F.avg(dt_).alias("mean_abs_temperature_diff"),
        F.max(dt_).alias("max_abs_temperature_diff"),
        F.avg(dh).alias("mean_abs_humidity_diff"),
    )
