"""The true time of polled logger records, from readings that the same stations also pushed.

A logger's clock may be off, run fast or slow, and be set right at some moment.
A reading that was both polled and pushed tells how far the clock was off then;
between such readings the clock is taken to run evenly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from cirrus.functions.meteo import is_value
from cirrus.functions.timecols import MICROS_PER_DAY, MICROS_PER_SECOND, seconds_between, wall_clock_as_utc

READING = ("temperature", "humidity", "atmospheric_pressure")
MATCH_SECONDS = 1800
# Records are worked on in spans of days, each with the clock errors seen some days before and after.
SPAN_DAYS = 14
MARGIN_DAYS = 7
# Clocks gain or lose at most this much a day; a greater change means that somebody set the clock.
DRIFT_PER_DAY = 20.0
NOISE_SECONDS = 5.0
# A reading is polled within this time, as the next one follows then.
READING_SECONDS = 600.0


def local_to_utc(local: Column, zone: Column, near: Column) -> Column:
    """The instant when clocks in ``zone`` show ``local``.

    The hour that is repeated when summer time ends has two; the one closer to ``near`` counts.
    """
    wall = wall_clock_as_utc(local)
    first = F.to_utc_timestamp(wall, zone)
    others = [F.timestamp_micros(F.unix_micros(first) + F.lit(h * 3600 * MICROS_PER_SECOND)) for h in (-1, 1)]
    apart = [F.when(F.from_utc_timestamp(t, zone) == wall, F.struct(F.abs(seconds_between(near, t)).alias("apart"), t.alias("at"))) for t in others]
    own = F.struct(F.abs(seconds_between(near, first)).alias("apart"), first.alias("at"))
    return F.when(first.isNotNull(), F.least(own, *apart)["at"])


def clock_samples(records: DataFrame, pushes: DataFrame) -> DataFrame:
    """Per record with exactly one push of the same reading within half an hour: the clock's error ``seen`` in seconds.

    The slot of arrival time is part of the join key, so readings that stay the same for days meet few others.
    """
    slot = F.lit(MATCH_SECONDS * MICROS_PER_SECOND)
    whole = is_value(F.col(READING[0])) & is_value(F.col(READING[1])) & is_value(F.col(READING[2]))
    near = F.floor(F.unix_micros("polled_at") / slot)
    polled = records.filter(whole).select("response_id", "station_id", "clock", "polled_at", *READING, F.explode(F.array(near - 1, near, near + 1)).alias("slot"))
    pushed = pushes.filter(whole).select("station_id", "timestamp_utc", *READING, F.floor(F.unix_micros("timestamp_utc") / slot).alias("slot"))
    both = polled.join(pushed, ["station_id", "slot", *READING])
    both = both.filter(F.abs(seconds_between(F.col("polled_at"), F.col("timestamp_utc"))) <= MATCH_SECONDS)
    return both.groupBy("response_id").agg(
        F.count("*").alias("n"), F.first(seconds_between(F.col("clock"), F.col("timestamp_utc"))).alias("seen")
    ).filter("n = 1").drop("n")


def clock_errors(at: np.ndarray, delay: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The clock's error at each time ``at``, all in seconds, from the errors ``seen`` at some of them (else NaN).

    ``delay`` is how long after ``at`` the record was polled. Single errors far from their
    neighbours come from late messages and are left out. Where the clock was set
    between two errors, the one that fits the poll counts. Without any error, the record is
    taken to be half a reading old when polled.
    """
    known = np.flatnonzero(~np.isnan(seen))
    known = known[np.argsort(at[known], kind="stable")]
    if len(known) >= 5:
        around = np.lib.stride_tricks.sliding_window_view(np.pad(seen[known], 2, mode="reflect"), 5)
        slack = np.pad(at[known], 2, mode="edge")
        drift = (slack[4:] - slack[:-4]) / 86400 * DRIFT_PER_DAY
        known = known[np.abs(seen[known] - np.median(around, axis=1)) <= drift + NOISE_SECONDS]
    if not len(known):
        return np.full(len(at), READING_SECONDS / 2 - np.median(delay))
    times, errors = at[known], seen[known]
    after = np.searchsorted(times, at).clip(0, len(times) - 1)
    before = (np.searchsorted(times, at, side="right") - 1).clip(0)
    left, right = errors[before], errors[after]
    even = np.interp(at, times, errors)
    was_set = np.abs(right - left) > (times[after] - times[before]) / 86400 * DRIFT_PER_DAY + NOISE_SECONDS

    def misfit(error: np.ndarray) -> np.ndarray:
        age = delay + error
        return np.maximum(0, -age) + np.maximum(0, age - READING_SECONDS)

    closer = np.where(at - times[before] <= times[after] - at, left, right)
    fits = np.where(misfit(left) == misfit(right), closer, np.where(misfit(left) < misfit(right), left, right))
    return np.where(was_set, fits, even)


def true_times(polls: DataFrame, pushes: DataFrame, stations: DataFrame) -> DataFrame:
    """When each polled record was measured (UTC), and how far its logger's clock was ahead then.

    Both are null for stations that are not listed or never pushed, and for records without a
    clock time. ``polls`` and ``pushes`` hold each row once. Each task works on one station's
    records of some weeks, however long the history is.
    """
    pushing = pushes.select("station_id").distinct().withColumn("pushes", F.lit(True))
    zones = stations.select("station_id", "tz_name").join(pushing, "station_id")
    clock = local_to_utc(F.col("record_time"), F.col("tz_name"), F.col("polled_at"))
    records = polls.join(zones, "station_id", "left").withColumn("clock", clock)
    usable = F.col("clock").isNotNull() & F.col("polled_at").isNotNull()
    seen = records.filter(usable).join(clock_samples(records.filter(usable), pushes), "response_id", "left")

    day = F.floor(F.unix_micros("clock") / F.lit(MICROS_PER_DAY))
    spans = F.array_distinct(F.array(*[F.floor((day + d) / F.lit(SPAN_DAYS)) for d in (0, -MARGIN_DAYS, MARGIN_DAYS)]))
    spread = seen.select(
        "response_id", "station_id", F.explode(spans).alias("span"), F.floor(day / F.lit(SPAN_DAYS)).alias("own"),
        (F.unix_micros("clock") / MICROS_PER_SECOND).alias("at"), seconds_between(F.col("polled_at"), F.col("clock")).alias("delay"), "seen",
    ).filter("span = own or seen is not null")

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        errors = clock_errors(*(rows[c].to_numpy(float) for c in ("at", "delay", "seen")))
        own = (rows["span"] == rows["own"]).to_numpy()
        return pd.DataFrame({"response_id": rows["response_id"][own], "clock_error_seconds": errors[own]})

    solved = spread.groupBy("station_id", "span").applyInPandas(solve, "response_id long, clock_error_seconds double")
    measured = F.timestamp_micros(F.unix_micros("clock") - F.round(F.col("clock_error_seconds") * MICROS_PER_SECOND).cast("long"))
    return records.join(solved, "response_id", "left").select("response_id", "station_id", measured.alias("measured_at"), "clock_error_seconds")
