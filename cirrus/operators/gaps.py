"""Hourly temperature series without holes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cirrus.functions.timecols import MICROS_PER_HOUR
from cirrus.operators.series import previous_row

# Daily cycles are averaged over blocks of days, each with the block before and after.
BLOCK_DAYS = 7


def daily_cycles(hourly: DataFrame) -> DataFrame:
    """Per station, hour of the day and block of days: the ``usual`` mean in and around the block."""
    around = F.explode(F.array(*[F.col("block") + d for d in (-1, 0, 1)]))
    return hourly.select("station_id", "hour_of_day", around.alias("block"), "y").groupBy("station_id", "hour_of_day", "block").agg(
        F.avg("y").alias("usual")
    )


def complete_hours(hourly: DataFrame) -> DataFrame:
    """Every hour from a station's first to its last mean ``y``; missing hours are estimated.

    An estimate is the usual temperature of that hour of the day in those weeks, plus how far the
    hours before and after the hole were from theirs, in proportion to the time between. Where an outage
    leaves no such hour within weeks, it lies on the straight line between the two hours.
    ``hourly`` has one finite mean per station and hour.
    """

    def with_slots(df: DataFrame) -> DataFrame:
        return df.withColumn("hour_of_day", F.pmod("hour", F.lit(24))).withColumn("block", F.floor(F.col("hour") / (24 * BLOCK_DAYS)))

    slots = ["station_id", "hour_of_day", "block"]
    means = with_slots(hourly.select("station_id", "window_start", "y", F.floor(F.unix_micros("window_start") / MICROS_PER_HOUR).alias("hour")))
    cycles = daily_cycles(means)
    ends = means.join(cycles, slots).select("station_id", "window_start", "hour", "y", (F.col("y") - F.col("usual")).alias("apart"))
    steps = previous_row(ends, ["station_id"], ["window_start"], ["hour", "y", "apart"])
    since = F.coalesce(F.col("prev_hour") + 1, F.col("hour"))
    hours = steps.select("station_id", "prev_hour", "prev_y", "prev_apart", F.col("hour").alias("next_hour"), F.col("y").alias("next_y"),
                         F.col("apart").alias("next_apart"), F.explode(F.sequence(since, "hour")).alias("hour"))
    estimated = F.col("hour") < F.col("next_hour")
    share = (F.col("hour") - F.col("prev_hour")) / (F.col("next_hour") - F.col("prev_hour"))

    def between(name: str) -> Column:
        return F.col(f"prev_{name}") * (1 - share) + F.col(f"next_{name}") * share

    filled = F.coalesce(F.col("usual") + between("apart"), between("y"))
    return with_slots(hours).join(cycles, slots, "left").select(
        "station_id",
        F.timestamp_micros(F.col("hour") * F.lit(MICROS_PER_HOUR)).alias("window_start"),
        F.when(estimated, filled).otherwise(F.col("next_y")).alias("temperature"),
        estimated.alias("estimated"),
    )
