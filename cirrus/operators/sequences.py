"""Checks that compare a reading with its station's neighbouring readings.

All of them are built on :mod:`cirrus.operators.series`, so windows run per
(station, UTC day) and only small per-day summaries cross day boundaries.
Inputs are observation rows with one row per ``payload_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cirrus.functions.meteo import finite_or_null, is_finite
from cirrus.functions.timecols import MICROS_PER_SECOND, seconds_between
from cirrus.operators import series


def reporting_gaps(obs: DataFrame, min_gap_seconds: int = 60) -> DataFrame:
    """Periods over ``min_gap_seconds`` between consecutive distinct reading times of a station."""
    times = obs.select("station_id", "timestamp_utc").distinct()
    paired = series.previous_row(times, ["station_id"], ["timestamp_utc"], [])
    gap = F.unix_seconds(F.col("timestamp_utc")) - F.unix_seconds(F.col("prev_timestamp_utc"))
    return paired.filter(F.col("prev_timestamp_utc").isNotNull() & (seconds_between(
        F.col("timestamp_utc"), F.col("prev_timestamp_utc")) > min_gap_seconds)).select(
        "station_id",
        F.col("prev_timestamp_utc").alias("gap_start"),
        F.col("timestamp_utc").alias("gap_end"),
        gap.alias("gap_seconds"),
    )


def temperature_spikes(obs: DataFrame, max_step: float = 5.0, within_seconds: int = 60) -> DataFrame:
    """Readings whose temperature jumps by more than ``max_step`` from the previous reading
    of the station taken at most ``within_seconds`` earlier."""
    finite = obs.filter(is_finite(F.col("temperature"))).select(
        "payload_id", "station_id", "timestamp_utc", "temperature"
    )
    paired = series.previous_row(finite, ["station_id"], ["timestamp_utc", "payload_id"], ["temperature"])
    delta = F.col("temperature") - F.col("prev_temperature")
    close = seconds_between(F.col("timestamp_utc"), F.col("prev_timestamp_utc")) <= within_seconds
    return paired.filter(F.col("prev_timestamp_utc").isNotNull() & close & (F.abs(delta) > max_step)).select(
        "payload_id",
        "station_id",
        "timestamp_utc",
        F.col("prev_temperature"),
        "temperature",
        delta.alias("delta"),
    )


def _runs(df: DataFrame, starts_new: F.Column) -> DataFrame:
    """Number runs per station: ``run`` increments on rows where ``starts_new`` holds."""
    return series.running_sum(
        df, ["station_id"], ["timestamp_utc", "payload_id"], F.when(starts_new, 1).otherwise(0), "run"
    )


def stuck_sensor_runs(obs: DataFrame, min_readings: int = 360) -> DataFrame:
    """Maximal blocks of consecutive readings with one exact temperature, ``min_readings`` or longer."""
    finite = obs.filter(is_finite(F.col("temperature"))).select(
        "payload_id", "station_id", "timestamp_utc", "temperature"
    )
    paired = series.previous_row(finite, ["station_id"], ["timestamp_utc", "payload_id"], ["temperature"])
    starts = F.col("prev_temperature").isNull() | (F.col("prev_temperature") != F.col("temperature"))
    runs = _runs(paired, starts)
    first = F.struct("timestamp_utc", "payload_id")
    return (
        runs.groupBy("station_id", "run")
        .agg(
            F.min(first).alias("first"),
            F.max(first).alias("last"),
            F.first("temperature").alias("value"),
            F.count("*").alias("n_readings"),
        )
        .filter(F.col("n_readings") >= min_readings)
        .select(
            "station_id",
            F.col("first.payload_id").alias("first_payload_id"),
            F.col("first.timestamp_utc").alias("start_ts"),
            F.col("last.payload_id").alias("last_payload_id"),
            F.col("last.timestamp_utc").alias("end_ts"),
            "value",
            "n_readings",
        )
    )


def rain_events(obs: DataFrame, dry_seconds: int = 3600) -> DataFrame:
    """Rain events: wet readings chained while each follows the previous within ``dry_seconds``."""
    wet = obs.filter(is_finite(F.col("precipitation")) & (F.col("precipitation") > 0)).select(
        "payload_id", "station_id", "timestamp_utc", "precipitation"
    )
    paired = series.previous_row(wet, ["station_id"], ["timestamp_utc", "payload_id"], [])
    starts = F.col("prev_timestamp_utc").isNull() | (
        seconds_between(F.col("timestamp_utc"), F.col("prev_timestamp_utc")) > dry_seconds
    )
    runs = _runs(paired, starts)
    return runs.groupBy("station_id", "run").agg(
        F.min("timestamp_utc").alias("start_ts"),
        F.max("timestamp_utc").alias("end_ts"),
        F.count("*").alias("n_wet"),
        F.sum("precipitation").alias("total_mm"),
    ).drop("run")


def rolling_gust(obs: DataFrame, window_seconds: int = 600) -> DataFrame:
    """For each reading, the strongest finite gust of its station in the preceding window.

    The window is ``(t - window_seconds, t]``; ``n_in_window`` counts readings
    in it. Rows near midnight are copied into the next day so each
    (station, day) window partition sees its whole look-back.
    """
    rows = obs.select("payload_id", "station_id", "timestamp_utc", "windspdmax")
    tagged = series.with_lookback_context(rows, ["station_id"], "timestamp_utc", window_seconds)
    w = (
        Window.partitionBy("station_id", series.DAY_COLUMN)
        .orderBy(F.unix_micros(F.col("timestamp_utc")))
        .rangeBetween(-(window_seconds * MICROS_PER_SECOND - 1), 0)
    )
    return (
        tagged.select(
            "*",
            F.max(finite_or_null(F.col("windspdmax"))).over(w).alias("gust_10min"),
            F.count("*").over(w).alias("n_in_window"),
        )
        .filter(~F.col("__ctx"))
        .select("payload_id", "station_id", "timestamp_utc", "gust_10min", "n_in_window")
    )


def gap_filled_temperature(obs: DataFrame, step_seconds: int = 10, max_gap_seconds: int = 60) -> DataFrame:
    """Temperature on a regular grid: observed points plus linear fills of short gaps.

    A point is a distinct reading time with its mean finite temperature.
    Between consecutive points more than ``step_seconds`` and at most
    ``max_gap_seconds`` apart, grid times ``t1 + k * step`` before ``t2`` are
    filled by linear interpolation.
    """
    points = (
        obs.filter(is_finite(F.col("temperature")))
        .groupBy("station_id", "timestamp_utc")
        .agg(F.avg("temperature").alias("temperature"))
    )
    paired = series.previous_row(points, ["station_id"], ["timestamp_utc"], ["temperature"])
    t2 = F.unix_micros(F.col("timestamp_utc"))
    t1 = F.unix_micros(F.col("prev_timestamp_utc"))
    span = t2 - t1
    step = step_seconds * MICROS_PER_SECOND
    fillable = F.col("prev_timestamp_utc").isNotNull() & (span > step) & (span <= max_gap_seconds * MICROS_PER_SECOND)
    offsets = F.when(
        fillable, F.sequence(F.lit(step).cast("long"), span - F.lit(1), F.lit(step).cast("long"))
    ).otherwise(F.array().cast("array<long>"))
    fills = paired.select(
        "station_id",
        "temperature",
        "prev_temperature",
        t1.alias("t1"),
        span.alias("span"),
        F.explode(offsets).alias("off"),
    ).select(
        "station_id",
        F.timestamp_micros(F.col("t1") + F.col("off")).alias("ts"),
        (
            F.col("prev_temperature")
            + (F.col("temperature") - F.col("prev_temperature")) * F.col("off") / F.col("span")
        ).alias("temperature"),
        F.lit(True).alias("filled"),
    )
    observed = points.select("station_id", F.col("timestamp_utc").alias("ts"), "temperature", F.lit(False).alias("filled"))
    return observed.unionByName(fills)


def drop_resends(obs: DataFrame, window_seconds: int = 60, measures: tuple[str, ...] | None = None) -> DataFrame:
    """Observation rows without resent copies.

    Rows with the same station and identical measures (NULL equals NULL,
    NaN equals NaN) form a group; ordered by time then id, a row within
    ``window_seconds`` of the previous row of its group is dropped. Groups are
    split by day, so a station that sends the same values for months still spreads
    over many partitions.
    """
    from cirrus.schemas import MEASURES

    cols = list(measures or MEASURES)
    # Null-safe, NaN-equal grouping: Spark normalises NaN and -0.0 in keys.
    w = Window.partitionBy("station_id", *cols, series.DAY_COLUMN).orderBy("timestamp_utc", "payload_id")
    prev_ts = F.lag("timestamp_utc").over(w)
    rows = series.with_lookback_context(obs, ["station_id", *cols], "timestamp_utc", window_seconds)
    flagged = rows.withColumn("__prev", prev_ts)
    keep = F.col("__prev").isNull() | (seconds_between(F.col("timestamp_utc"), F.col("__prev")) > window_seconds)
    return flagged.filter(~F.col("__ctx") & keep).select(*obs.columns)
