"""Aggregations over observation rows: daily and hourly summaries, roses, ranks.

All functions take an observation DataFrame with one row per reading
(``payload_id`` unique) and return aggregated rows. NaN is treated as "no
value" in every aggregate; infinities count. Aggregations run with map-side
partial aggregation, so a busy station never concentrates raw rows in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cirrus.functions.meteo import finite_or_null, is_finite, non_nan
from cirrus.functions.timecols import utc_day, utc_hour


def _mean(c: str) -> Column:
    return F.avg(non_nan(F.col(c)))


def daily_summary(obs: DataFrame) -> DataFrame:
    """Per station and UTC day: reading count, temperature extremes and mean, humidity,
    rainfall, strongest gust and mean pressure."""
    return obs.groupBy("station_id", utc_day(F.col("timestamp_utc")).alias("day")).agg(
        F.count("*").alias("n_rows"),
        F.min(non_nan(F.col("temperature"))).alias("temp_min"),
        F.max(non_nan(F.col("temperature"))).alias("temp_max"),
        _mean("temperature").alias("temp_mean"),
        _mean("humidity").alias("humidity_mean"),
        F.sum(non_nan(F.col("precipitation"))).alias("rain_total"),
        F.max(non_nan(F.col("windspdmax"))).alias("gust_max"),
        _mean("atmospheric_pressure").alias("pressure_mean"),
    )


def local_date(ts: Column, tz: Column) -> Column:
    """Calendar date of instant ``ts`` in IANA zone ``tz`` (daylight saving included).

    ``from_utc_timestamp`` shifts the instant by the zone's offset without
    consulting the session zone, and the UTC date of the shifted value is the
    local date.
    """
    return utc_day(F.from_utc_timestamp(ts, tz))


def local_day_summary(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and local calendar day: reading count, temperature extremes and rainfall.

    Readings of stations missing from the station list are left out. The
    station list is one row per station, so the join is by key and Spark may
    broadcast it once its measured size is small.
    """
    zones = stations.select("station_id", "tz_name")
    return (
        obs.join(zones, "station_id")
        .groupBy("station_id", local_date(F.col("timestamp_utc"), F.col("tz_name")).alias("local_day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min(non_nan(F.col("temperature"))).alias("temp_min"),
            F.max(non_nan(F.col("temperature"))).alias("temp_max"),
            F.sum(non_nan(F.col("precipitation"))).alias("rain_total"),
        )
    )


def hourly_means(obs: DataFrame) -> DataFrame:
    """Per station and tumbling UTC hour: count, means, greatest wind and rain sum."""
    return obs.groupBy("station_id", utc_hour(F.col("timestamp_utc")).alias("window_start")).agg(
        F.count("*").alias("n_rows"),
        _mean("temperature").alias("temperature_mean"),
        _mean("humidity").alias("humidity_mean"),
        _mean("wind_speed").alias("wind_speed_mean"),
        F.max(non_nan(F.col("wind_speed"))).alias("wind_speed_max"),
        F.sum(non_nan(F.col("precipitation"))).alias("precipitation_sum"),
    )


def daily_rank_by_max_temperature(obs: DataFrame) -> DataFrame:
    """Stations ranked each UTC day by their highest temperature (dense rank)."""
    daily = (
        obs.groupBy("station_id", utc_day(F.col("timestamp_utc")).alias("day"))
        .agg(F.max(non_nan(F.col("temperature"))).alias("temp_max"))
        .filter(F.col("temp_max").isNotNull())
    )
    w = Window.partitionBy("day").orderBy(F.col("temp_max").desc())
    return daily.select("day", "station_id", "temp_max", F.dense_rank().over(w).cast("int").alias("rank"))


def hottest_readings(obs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hottest readings per UTC day across all stations.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task sends at most ``k`` rows per day.
    """
    finite = obs.filter(is_finite(F.col("temperature"))).select(
        "payload_id", "station_id", "temperature", utc_day(F.col("timestamp_utc")).alias("day")
    )
    w = Window.partitionBy("day").orderBy(F.col("temperature").desc(), F.col("payload_id").asc())
    return (
        finite.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "payload_id", "station_id", "temperature")
    )


def lightning_daily(obs: DataFrame) -> DataFrame:
    """Per station and UTC day with strikes: total strikes, readings and nearest distance."""
    hits = obs.filter(is_finite(F.col("strikes")) & (F.col("strikes") > 0))
    return hits.groupBy("station_id", utc_day(F.col("timestamp_utc")).alias("day")).agg(
        F.sum("strikes").alias("total_strikes"),
        F.count("*").alias("n_readings"),
        F.min(finite_or_null(F.col("dist"))).alias("nearest_km"),
    )


def wind_rose(obs: DataFrame) -> DataFrame:
    """Share of readings per 16-point compass sector and speed class, per station."""
    ok = obs.filter(
        is_finite(F.col("wind_direction")) & is_finite(F.col("wind_speed")) & (F.col("wind_speed") >= 0)
    )
    direction = F.pmod(F.col("wind_direction"), F.lit(360.0))
    sector = F.pmod(F.floor((direction + F.lit(11.25)) / F.lit(22.5)), F.lit(16)).cast("int")
    speed = F.col("wind_speed")
    speed_bin = F.when(speed < 2, 0).when(speed < 5, 1).when(speed < 10, 2).otherwise(3).cast("int")
    counts = ok.groupBy("station_id", sector.alias("sector"), speed_bin.alias("speed_bin")).agg(
        F.count("*").alias("n")
    )
    w = Window.partitionBy("station_id")
    return counts.select("station_id", "sector", "speed_bin", "n", (F.col("n") / F.sum("n").over(w)).alias("share"))


def solar_energy_daily(obs: DataFrame) -> DataFrame:
    """Daily irradiance integrated over 10-second readings against the reported energy."""
    day = utc_day(F.col("timestamp_utc")).alias("day")
    agg = obs.groupBy("station_id", day).agg(
        (F.sum(non_nan(F.col("cs320_irradiance")) * F.lit(10.0)) / F.lit(1e6)).alias("integrated_mj"),
        F.sum(non_nan(F.col("cs320_energy_mj"))).alias("reported_mj"),
        F.count(finite_or_null(F.col("cs320_irradiance"))).alias("n_irr"),
        F.count(finite_or_null(F.col("cs320_energy_mj"))).alias("n_energy"),
    )
    ratio = F.when(F.col("reported_mj") != 0, F.col("integrated_mj") / F.col("reported_mj"))
    return agg.filter((F.col("n_irr") > 0) | (F.col("n_energy") > 0)).select(
        "station_id", "day", "integrated_mj", "reported_mj", ratio.alias("ratio")
    )


def dewpoint_above_temperature(obs: DataFrame, margin: float = 0.5) -> DataFrame:
    """Per station and UTC day: readings checked and those with dew point above air temperature."""
    ok = obs.filter(is_finite(F.col("temperature")) & is_finite(F.col("dewpoint_temp")))
    excess = F.col("dewpoint_temp") - F.col("temperature")
    above = F.col("dewpoint_temp") > F.col("temperature") + F.lit(margin)
    return ok.groupBy("station_id", utc_day(F.col("timestamp_utc")).alias("day")).agg(
        F.count("*").alias("n_checked"),
        F.count_if(above).alias("n_above"),
        F.max(F.when(above, excess)).alias("max_excess"),
    )


def temperature_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th temperature percentiles per station and UTC day.

    ``percentile_approx`` keeps a bounded quantile sketch per group (rank
    error about ``n / accuracy``) and merges sketches map-side.
    """
    ok = obs.filter(is_finite(F.col("temperature")))
    q = F.percentile_approx("temperature", [0.05, 0.5, 0.95], accuracy)
    return (
        ok.groupBy("station_id", utc_day(F.col("timestamp_utc")).alias("day"))
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select("station_id", "day", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))
    )


def daily_completeness(obs: DataFrame, slot_seconds: int = 10) -> DataFrame:
    """Share of the day's 10-second slots holding at least one reading, per station and UTC day."""
    slot = F.floor(F.unix_micros(F.col("timestamp_utc")) / F.lit(slot_seconds * 1_000_000))
    per_slot = obs.groupBy("station_id", utc_day(F.col("timestamp_utc")).alias("day"), slot.alias("slot")).agg(
        F.count("*").alias("n")
    )
    slots_per_day = 86_400 // slot_seconds
    return per_slot.groupBy("station_id", "day").agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_slots"),
        (F.count("*") / F.lit(float(slots_per_day))).alias("completeness"),
    )
