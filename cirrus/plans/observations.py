"""Jobs over the landed observation table (``landed_obs``).

Every job starts from one row per ``payload_id`` (replayed rows repeat a
whole row) and returns a DataFrame without collecting anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cirrus import schemas
from cirrus.functions.meteo import dewpoint, is_finite
from cirrus.functions.timecols import utc_day
from cirrus.operators import climate, gaps, models, quality, sequences, spatial
from cirrus.operators.dedup import distinct_by
from cirrus.session import materialize
from cirrus.sources.tables import read_table


def landed(spark: SparkSession, base_dir: str, where: Column | None = None) -> DataFrame:
    """The observation table, one row per payload_id, optionally filtered first.

    Rows sharing a payload_id are identical copies, so a row filter applied
    before de-duplication gives the same rows as one applied after; placed
    first, it reaches the Parquet scan and shrinks the de-duplication shuffle.
    """
    table = read_table(spark, base_dir, "landed_obs")
    if where is not None:
        table = table.filter(where)
    return distinct_by(table, "payload_id")


def _present(*cols: str) -> Column:
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def dewpoint_from_vp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dew point recomputed from vapour pressure for every landed observation."""
    return landed(spark, base_dir).select("payload_id", "vp", dewpoint(F.col("vp")).alias("dewpoint"))


def dewpoint_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored dew points that disagree with the value recomputed from vapour pressure."""
    return quality.dewpoint_audit(landed(spark, base_dir))


def humidity_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative humidity with missing values derived from temperature and vapour pressure."""
    return quality.humidity_backfill(landed(spark, base_dir))


def range_qc_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per reading and column outside its physically possible range."""
    return quality.range_flags(landed(spark, base_dir))


def station_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily climate summary per station in UTC days."""
    return climate.daily_summary(landed(spark, base_dir))


def station_local_day_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily extremes and rainfall per station in its own local calendar days."""
    return climate.local_day_summary(landed(spark, base_dir), read_table(spark, base_dir, "stations"))


def hourly_station_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly means per station over tumbling UTC hours."""
    return climate.hourly_means(landed(spark, base_dir))


def daily_station_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations ranked each UTC day by their highest temperature."""
    return climate.daily_rank_by_max_temperature(landed(spark, base_dir))


def hottest_readings_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten hottest readings of each UTC day across the network."""
    return climate.hottest_readings(landed(spark, base_dir, _present("temperature")), 10)


def lightning_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strike totals and nearest strike per station and day with lightning."""
    return climate.lightning_daily(landed(spark, base_dir, F.col("strikes") > 0))


def wind_rose(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wind direction and speed frequencies per station."""
    return climate.wind_rose(landed(spark, base_dir, _present("wind_direction") & (F.col("wind_speed") >= 0)))


def solar_energy_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integrated irradiance against reported solar energy per station and day."""
    return climate.solar_energy_daily(landed(spark, base_dir))


def dewpoint_above_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose dew point exceeds air temperature, per station and day."""
    return climate.dewpoint_above_temperature(landed(spark, base_dir, _present("temperature", "dewpoint_temp")))


def approx_temperature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate temperature percentiles per station and UTC day."""
    return climate.temperature_quantiles(landed(spark, base_dir, _present("temperature")))


def daily_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of 10-second slots with data per station and UTC day."""
    return climate.daily_completeness(landed(spark, base_dir))


def latest_observation_per_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recent landed observation row of every station.

    ``max_by`` over (time, id) is a plain aggregation, merged map-side, so a
    busy station contributes one candidate row per task to the shuffle.
    """
    obs = read_table(spark, base_dir, "landed_obs")
    cols = list(schemas.OBSERVATION_COLUMNS)
    latest = obs.groupBy("station_id").agg(
        F.max_by(F.struct(*cols), F.struct("timestamp_utc", "payload_id")).alias("row")
    )
    return latest.select(*[F.col("row")[c].alias(c) for c in cols])


def battery_low_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of two or more days with minimum battery voltage below 11.8 V."""
    return quality.battery_low_runs(landed(spark, base_dir, F.col("batt_v") > 0))


def mast_tilt_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a station's mean mast tilt moved by more than half a degree."""
    return quality.mast_tilt_shift(landed(spark, base_dir))


def pressure_tendency_3h(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-hour pressure tendency per station and hour."""
    return quality.pressure_tendency(landed(spark, base_dir), 3)


def sigma_clip_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Robust daily mean temperature per station by iterative 3-sigma clipping."""
    return quality.sigma_clip_daily(spark, landed(spark, base_dir, _present("temperature")), 3.0)


def reporting_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of more than a minute without any reading, per station."""
    return sequences.reporting_gaps(landed(spark, base_dir), 60)


def temperature_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Implausible temperature jumps between consecutive readings."""
    return sequences.temperature_spikes(landed(spark, base_dir, _present("temperature")), 5.0, 60)


def stuck_sensor_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of 360 or more readings repeating one exact temperature."""
    return _stuck_runs(spark, base_dir).drop("last_payload_id")


def _stuck_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return sequences.stuck_sensor_runs(landed(spark, base_dir, _present("temperature")), 360)


def rain_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rain events separated by an hour or more without rain."""
    return sequences.rain_events(landed(spark, base_dir, F.col("precipitation") > 0), 3600)


def rolling_gust_10min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strongest gust of the preceding ten minutes for every reading."""
    return sequences.rolling_gust(landed(spark, base_dir), 600)


def gap_filled_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature on a 10-second grid with gaps up to a minute interpolated."""
    return sequences.gap_filled_temperature(landed(spark, base_dir, _present("temperature")), 10, 60)


def observation_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations without replayed rows and resent messages."""
    return sequences.drop_resends(landed(spark, base_dir), 60).select(*schemas.OBSERVATION_COLUMNS)


def quality_controlled_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading once, with implausible values removed and named, and the dew point computed anew."""
    return quality.remove_implausible(observation_dedup(spark, base_dir), _stuck_runs(spark, base_dir))


def station_proximity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected groups of stations within 25 km of each other, chained."""
    return spatial.proximity_groups(spark, read_table(spark, base_dir, "stations"), 25.0)


def spatial_outlier_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station hours more than 5 degrees from the median of nearby stations."""
    groups = station_proximity_groups(spark, base_dir)
    hourly = climate.hourly_means(landed(spark, base_dir))
    return spatial.neighbour_median_outliers(hourly, groups, 5.0)


def complete_climate_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mean temperatures per station without holes; hours lost to outages are estimated."""
    readings = distinct_by(read_table(spark, base_dir, "station_history"), "reading_id")
    return gaps.complete_hours(models.hourly_temperature(readings))


def hourly_temperature_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly temperatures on a half-degree grid, from the stations within 100 km of each point."""
    readings = distinct_by(read_table(spark, base_dir, "station_history"), "reading_id")
    return spatial.temperature_grid(models.hourly_temperature(readings), read_table(spark, base_dir, "stations"))


def sampled_daily_means(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Daily mean temperature per station estimated from a 1% sample of readings.

    The sample is Bernoulli on a hash of ``payload_id``: replayed copies of a
    reading are in or out together, and the sample is the same on every run.
    Each row carries the sample size and the standard error of the mean.
    """
    obs = read_table(spark, base_dir, "landed_obs")
    bucket = F.pmod(F.xxhash64(F.col("payload_id"), F.lit(seed)), F.lit(1_000_000))
    sample = obs.filter(bucket < F.lit(int(round(fraction * 1_000_000)))).dropDuplicates(["payload_id"])
    finite = sample.filter(is_finite(F.col("temperature")))
    return finite.groupBy("station_id", utc_day(F.col("timestamp_utc")).alias("day")).agg(
        F.count("*").alias("n_sampled"),
        F.avg("temperature").alias("temperature_mean_est"),
        (F.stddev_samp("temperature") / F.sqrt(F.count("*"))).alias("standard_error"),
    )


NOWCAST_CUTOFF = "2026-04-20 00:00:00"


def temperature_nowcast(spark: SparkSession, base_dir: str, cutoff: str = NOWCAST_CUTOFF) -> DataFrame:
    """Next-hour mean temperature per station, learned on hours before ``cutoff``.

    A linear model of the change into the hour, from earlier changes of the same
    station. The fitted model is saved, loaded again and then applied, so what
    is stored is what was used.
    """
    readings = distinct_by(read_table(spark, base_dir, "station_history"), "reading_id")
    features = materialize(models.nowcast_features(models.hourly_temperature(readings)), "nowcast-features")
    path = models.save_model(spark, models.fit_nowcast(features, cutoff), "temperature_nowcast")
    return models.apply_nowcast(models.load_model(path), features, cutoff)


def station_climate_clusters(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Stations grouped by their mean daily temperature and humidity cycles (k-means).

    Cycles follow the stations' local time. Stations without a full profile have no cluster.
    """
    known = read_table(spark, base_dir, "stations").select("station_id", "station_code", "latitude", "longitude", "tz_name")
    profiles = materialize(models.climate_profiles(landed(spark, base_dir), known), "climate-profiles")
    labels, model = models.cluster_stations(profiles, k=k)
    models.save_model(spark, model, "station_climate_clusters")
    return known.drop("tz_name").join(labels, "station_id", "left").select("station_id", "cluster", "station_code", "latitude", "longitude")


def sensor_anomaly_model(spark: SparkSession, base_dir: str, threshold: float = 6.0) -> DataFrame:
    """Robust multivariate anomaly score of every landed reading against its station's history.

    The per-station model is the median and scaled MAD of each measure; a
    reading's score is the root-mean-square of its robust z-scores.
    """
    obs = landed(spark, base_dir)
    baselines = models.robust_baselines(obs)
    return models.anomaly_scores(obs, baselines, threshold=threshold)
