"""Quality control of landed observations: range checks, recomputation audits,
sensor drift and robust daily statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cirrus import schemas
from cirrus.functions.meteo import dewpoint, finite_or_null, is_finite, relative_humidity
from cirrus.functions.timecols import MICROS_PER_HOUR, utc_day, utc_hour

# Physically possible ranges (closed intervals) per observation column.
VALID_RANGES: tuple[tuple[str, float, float], ...] = (
    ("temperature", -50.0, 60.0),
    ("airtempmin", -50.0, 60.0),
    ("airtempmax", -50.0, 60.0),
    ("rhtemp", -50.0, 60.0),
    ("logger_temp", -50.0, 60.0),
    ("humidity", 0.0, 100.0),
    ("atmospheric_pressure", 500.0, 1100.0),
    ("batt_v", 9.0, 16.0),
    ("wind_speed", 0.0, 75.0),
    ("windspdmax", 0.0, 75.0),
    ("wind_direction", 0.0, 360.0),
    ("vp", 0.0, 100.0),
    ("precipitation", 0.0, 500.0),
    ("solar_flux_density_wm2", 0.0, 1600.0),
    ("cs320_irradiance", 0.0, 1600.0),
)


def range_flags(obs: DataFrame, ranges: tuple[tuple[str, float, float], ...] = VALID_RANGES) -> DataFrame:
    """One row per reading and column whose value lies outside its range.

    NULL and NaN are not flagged; infinities are. The columns are unpivoted
    with ``inline`` over an array of structs, a narrow projection.
    """
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("value"),
                ((F.col(c) < lo) | (F.col(c) > hi)).alias("bad"),
            )
            for c, lo, hi in ranges
        ]
    )
    flagged = F.filter(cells, lambda x: x["value"].isNotNull() & ~F.isnan(x["value"]) & x["bad"])
    return obs.select("payload_id", "station_id", "timestamp_utc", F.inline(flagged)).select(
        "payload_id", "station_id", "timestamp_utc", "column_name", "value"
    )


def remove_implausible(
    obs: DataFrame, stuck: DataFrame, ranges: tuple[tuple[str, float, float], ...] = VALID_RANGES
) -> DataFrame:
    """``obs`` without values that are not finite, out of range, or temperatures of a ``stuck`` run.

    ``removed_columns`` names what was removed. Runs are joined by station and
    UTC day, which hold few runs each, and no reading lies in two of them.
    """
    limits = {name: (low, high) for name, low, high in ranges}
    days = F.sequence(utc_day(F.col("start_ts")), utc_day(F.col("end_ts")))
    runs = stuck.select(
        F.col("station_id").alias("run_station"),
        F.explode(days).alias("run_day"),
        F.struct("start_ts", "first_payload_id").alias("run_first"),
        F.struct("end_ts", "last_payload_id").alias("run_last"),
    )
    at = F.struct(F.col("timestamp_utc").alias("ts"), F.col("payload_id").alias("id"))
    inside = (
        (F.col("station_id") == F.col("run_station"))
        & (utc_day(F.col("timestamp_utc")) == F.col("run_day"))
        & (at >= F.col("run_first"))
        & (at <= F.col("run_last"))
    )
    rows = obs.join(runs, inside, "left")

    def bad(name: str) -> Column:
        value = F.col(name)
        wrong = ~is_finite(value)
        if name in limits:
            low, high = limits[name]
            wrong = wrong | (value < low) | (value > high)
        if name == "temperature":
            wrong = wrong | F.col("run_day").isNotNull()
        return value.isNotNull() & wrong

    measures = [column for _, column in schemas.FIELD_MAP]
    removed = F.array_compact(F.array(*[F.when(bad(name), F.lit(name)) for name in sorted(measures)]))
    cleaned = rows.select(
        "payload_id", "station_id", "timestamp_utc", *[F.when(~bad(m), F.col(m)).alias(m) for m in measures],
        removed.alias("removed_columns"),
    )
    vp = F.col("vp")
    return cleaned.select(
        "payload_id", "station_id", "timestamp_utc", *measures,
        F.when(vp != 0, dewpoint(vp)).alias("dewpoint_temp"), "removed_columns",
    )


def dewpoint_audit(obs: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Readings whose stored dew point disagrees with the value recomputed from vapour pressure."""
    stored, recomputed = F.col("stored"), F.col("recomputed")
    both_finite = is_finite(stored) & is_finite(recomputed)
    diff = F.abs(stored - recomputed)
    disagree = (
        (stored.isNull() != recomputed.isNull())
        | (stored.isNotNull() & recomputed.isNotNull() & (F.isnan(stored) != F.isnan(recomputed)))
        | (
            stored.isNotNull()
            & recomputed.isNotNull()
            & ~F.isnan(stored)
            & ~F.isnan(recomputed)
            & ~both_finite
            & (stored != recomputed)
        )
        | (both_finite & (diff > tolerance))
    )
    return (
        obs.select(
            "payload_id",
            "station_id",
            "vp",
            F.col("dewpoint_temp").alias("stored"),
            dewpoint(F.col("vp")).alias("recomputed"),
        )
        .filter(disagree)
        .select("payload_id", "station_id", "vp", "stored", "recomputed", F.when(both_finite, diff).alias("abs_diff"))
    )


def humidity_backfill(obs: DataFrame) -> DataFrame:
    """Relative humidity, reported when finite, else derived from temperature and vapour pressure."""
    rh, t, vp = F.col("humidity"), F.col("temperature"), F.col("vp")
    derivable = is_finite(t) & is_finite(vp) & (vp > 0)
    return obs.select(
        "payload_id",
        "station_id",
        F.when(is_finite(rh), rh).when(derivable, relative_humidity(t, vp)).alias("humidity"),
        F.when(is_finite(rh), F.lit("reported")).when(derivable, F.lit("derived")).alias("source"),
    )


def battery_low_runs(obs: DataFrame, threshold: float = 11.8, min_days: int = 2) -> DataFrame:
    """Runs of consecutive days whose minimum battery voltage stays below ``threshold``.

    The daily minimum table has one row per station and day, so the
    gaps-and-islands window over it is small.
    """
    v = F.col("batt_v")
    daily = (
        obs.filter(is_finite(v) & (v > 0))
        .groupBy("station_id", utc_day(F.col("timestamp_utc")).alias("day"))
        .agg(F.min("batt_v").alias("vmin"))
        .filter(F.col("vmin") < threshold)
    )
    w = Window.partitionBy("station_id").orderBy("day")
    islands = daily.withColumn("grp", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
    return (
        islands.groupBy("station_id", "grp")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
            F.min("vmin").alias("lowest_v"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("grp")
    )


def mast_tilt_shift(obs: DataFrame, threshold_deg: float = 0.5) -> DataFrame:
    """Days on which a station's mean mast tilt moved more than ``threshold_deg`` from the day before."""
    daily = (
        obs.groupBy("station_id", utc_day(F.col("timestamp_utc")).alias("day"))
        .agg(
            F.avg(finite_or_null(F.col("tiltns"))).alias("tiltns_mean"),
            F.avg(finite_or_null(F.col("tiltwe"))).alias("tiltwe_mean"),
        )
        .filter(F.col("tiltns_mean").isNotNull() & F.col("tiltwe_mean").isNotNull())
    )
    prev = daily.select(
        "station_id",
        F.date_add(F.col("day"), 1).alias("day"),
        F.col("tiltns_mean").alias("ns_prev"),
        F.col("tiltwe_mean").alias("we_prev"),
    )
    shift = F.sqrt(
        F.pow(F.col("tiltns_mean") - F.col("ns_prev"), 2) + F.pow(F.col("tiltwe_mean") - F.col("we_prev"), 2)
    )
    return (
        daily.join(prev, ["station_id", "day"])
        .select("station_id", "day", "tiltns_mean", "tiltwe_mean", shift.alias("shift"))
        .filter(F.col("shift") > threshold_deg)
    )


def pressure_tendency(obs: DataFrame, hours: int = 3) -> DataFrame:
    """Hourly mean pressure and its change over the preceding ``hours`` hours."""
    hourly = (
        obs.groupBy("station_id", utc_hour(F.col("timestamp_utc")).alias("window_start"))
        .agg(F.avg(finite_or_null(F.col("atmospheric_pressure"))).alias("pressure_mean"))
        .filter(F.col("pressure_mean").isNotNull())
    )
    earlier = hourly.select(
        "station_id",
        F.timestamp_micros(F.unix_micros(F.col("window_start")) + F.lit(hours * MICROS_PER_HOUR)).alias("window_start"),
        F.col("pressure_mean").alias("before"),
    )
    return hourly.join(earlier, ["station_id", "window_start"]).select(
        "station_id", "window_start", "pressure_mean", (F.col("pressure_mean") - F.col("before")).alias("tendency_3h")
    )


def sigma_clip_daily(spark: SparkSession, obs: DataFrame, k: float = 3.0, checkpoint: bool = True) -> DataFrame:
    """Iterative k-sigma clipping of temperatures per station and UTC day.

    Each pass computes, per group, the mean and population standard deviation
    of the values still kept and removes every value farther than ``k``
    standard deviations from the mean. Passes repeat until one removes
    nothing anywhere. Every pass is an aggregation plus a join on the group
    key; groups that removed nothing in a pass are finished and leave the
    working set. Lineage is cut with ``checkpoint()`` in the shared folder.
    """
    from cirrus.session import checkpoint_root

    if checkpoint:
        checkpoint_root(spark)
    keys = ["station_id", "day"]
    values = obs.filter(is_finite(F.col("temperature"))).select(
        "station_id", utc_day(F.col("timestamp_utc")).alias("day"), F.col("temperature").alias("x")
    )
    active = values
    finished = []
    n_pass = 0
    while True:
        n_pass += 1
        # Equal values have no outlier, though rounding may put their mean beside them.
        stats = active.groupBy(*keys).agg(
            F.avg("x").alias("mu"), F.stddev_pop("x").alias("sd"), (F.min("x") < F.max("x")).alias("varies")
        )
        far = F.abs(F.col("x") - F.col("mu")) > F.lit(k) * F.col("sd")
        marked = active.join(stats, keys).withColumn("out", F.col("varies") & far).drop("varies")
        removed_groups = marked.groupBy(*keys).agg(F.max(F.col("out").cast("int")).alias("any_out"))
        marked = marked.join(removed_groups, keys)
        if checkpoint:
            marked = marked.checkpoint()
        done = marked.filter(F.col("any_out") == 0)
        finished.append(
            done.groupBy(*keys).agg(
                F.count("*").alias("n_kept"),
                F.first("mu").alias("mean"),
                F.first("sd").alias("std"),
                F.lit(n_pass).alias("n_passes"),
            )
        )
        active = marked.filter((F.col("any_out") == 1) & ~F.col("out")).select(*keys, "x")
        if marked.filter(F.col("any_out") == 1).isEmpty():
            break
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    totals = values.groupBy(*keys).agg(F.count("*").alias("n_all"))
    return result.join(totals, keys).select(
        "station_id",
        "day",
        "n_kept",
        (F.col("n_all") - F.col("n_kept")).alias("n_removed"),
        "mean",
        "std",
        F.col("n_passes").cast("int").alias("n_passes"),
    )
