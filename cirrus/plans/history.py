"""One observation history from pushed messages and polled records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cirrus import schemas
from cirrus.functions.timecols import wall_clock_as_utc
from cirrus.plans.observations import observation_dedup
from cirrus.plans.records import device_clock_offset, records_as_observations

NEAR_SECONDS = 5


def merged_observation_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pushed readings, and polled ones for the times when no push arrived.

    The logger clock of a polled record is corrected by its station's offset.
    """
    measures = [*[column for _, column in schemas.FIELD_MAP], "dewpoint_temp"]
    pushed = observation_dedup(spark, base_dir).select(
        "station_id", F.lit("push").alias("source"), F.col("payload_id").alias("source_id"),
        F.col("timestamp_utc").alias("observed_at"), *measures,
    )
    offsets = device_clock_offset(spark, base_dir).select("station_id", "offset_seconds")
    clock = F.col("record_time")
    fraction = (F.date_part(F.lit("SECOND"), clock) % 1 * 1_000_000).cast("long")
    corrected = F.unix_micros(wall_clock_as_utc(clock)) + fraction + F.round(F.col("offset_seconds") * 1e6).cast("long")
    polled = records_as_observations(spark, base_dir).join(offsets, "station_id").select(
        "station_id", F.lit("poll").alias("source"), F.col("no").alias("source_id"),
        F.timestamp_micros(corrected).alias("observed_at"), *measures,
    )
    return pushed.union(without_near(polled.filter("observed_at is not null"), pushed, NEAR_SECONDS))


def without_near(rows: DataFrame, others: DataFrame, seconds: int) -> DataFrame:
    """``rows`` that have no row of ``others`` of the same station at most ``seconds`` before or after them.

    Time is cut into slots of that length. The first and last of the other rows in a slot and
    its two neighbours decide, so rows are never paired with all others nearby.
    """
    length = seconds * 1_000_000
    at = F.unix_micros("observed_at")
    slot = F.floor(at / length)
    ends = others.groupBy(F.col("station_id").alias("other_station"), slot.alias("other_slot")).agg(
        F.min(at).alias("first"), F.max(at).alias("last")
    )
    spread = rows.select("station_id", "source_id", at.alias("at"), F.explode(F.array(slot - 1, slot, slot + 1)).alias("slot"))
    close = (F.abs(F.col("at") - F.col("first")) <= length) | (F.abs(F.col("at") - F.col("last")) <= length)
    met = (F.col("station_id") == F.col("other_station")) & (F.col("slot") == F.col("other_slot")) & close
    near = spread.join(ends, met).select("station_id", "source_id").distinct()
    return rows.join(near, ["station_id", "source_id"], "left_anti").select(*rows.columns)
