"""Station geography: neighbour links, proximity groups and spatial cross-checks."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cirrus.operators.components import connected_components

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km, coordinates in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def neighbour_links(stations: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Pairs (a, b), a != b, of stations at most ``radius_km`` apart.

    Stations are placed in a 3-D grid over unit-sphere coordinates whose cell
    edge is the chord of ``radius_km``; any two stations within the radius
    lie in the same or adjacent cells. Each station is joined only with the
    stations of its 27 surrounding cells, an equi-join on the cell key, and the
    exact distance filters the candidates.
    """
    cell = 2 * math.sin(radius_km / (2 * EARTH_RADIUS_KM)) * 1.0001
    lat, lon = F.radians("latitude"), F.radians("longitude")
    xyz = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    located = stations.select(
        "station_id",
        "latitude",
        "longitude",
        *[F.floor(c / F.lit(cell)).alias(n) for c, n in zip(xyz, ("cx", "cy", "cz"))],
    )
    shifts = F.array(
        *[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
          for a, b, c in itertools.product((-1, 0, 1), repeat=3)]
    )
    probes = located.select(
        F.col("station_id").alias("a"),
        F.col("latitude").alias("lat_a"),
        F.col("longitude").alias("lon_a"),
        F.explode(shifts).alias("s"),
        "cx",
        "cy",
        "cz",
    ).select(
        "a", "lat_a", "lon_a",
        (F.col("cx") + F.col("s.dx")).alias("cx"),
        (F.col("cy") + F.col("s.dy")).alias("cy"),
        (F.col("cz") + F.col("s.dz")).alias("cz"),
    )
    homes = located.select(
        F.col("station_id").alias("b"), F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"),
        "cx", "cy", "cz",
    )
    pairs = probes.join(homes, ["cx", "cy", "cz"]).filter(F.col("a") != F.col("b"))
    return pairs.filter(
        haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")) <= radius_km
    ).select("a", "b")


def grid_points_near(stations: DataFrame, radius_km: float, per_degree: int) -> DataFrame:
    """Per station, the grid points at most ``radius_km`` away, as an array ``points`` of place and distance.

    The grid has ``per_degree`` points per degree both ways. Longitudes run from -180 up to
    but not including 180; each pole is one point, at longitude 0. Stations without a place are left out.
    """
    reach = radius_km / EARTH_RADIUS_KM
    lat, lon = F.radians("latitude"), F.radians("longitude")
    north, south = lat + reach, lat - reach
    # Widest difference in longitude within reach; a circle around a pole spans all longitudes.
    wide = F.when((north >= math.pi / 2) | (south <= -math.pi / 2), F.lit(math.pi)).otherwise(
        F.asin(F.least(F.lit(1.0), F.lit(math.sin(reach)) / F.cos(lat)))
    )

    def steps(low: Column, high: Column, least: int, most: int) -> Column:
        first = F.greatest(F.floor(F.degrees(low) * per_degree), F.lit(least))
        return F.sequence(first, F.least(F.ceil(F.degrees(high) * per_degree), F.lit(most)))

    turn, pole = 360 * per_degree, 90 * per_degree
    rows = (
        stations.filter("latitude between -90 and 90 and longitude between -180 and 180")
        .select("station_id", "latitude", "longitude", F.explode(steps(south, north, -pole, pole)).alias("y"), wide.alias("wide"))
        .select("station_id", "latitude", "longitude", "y", F.explode(steps(lon - F.col("wide"), lon + F.col("wide"), -turn, turn)).alias("x"))
        .withColumn("x", F.when(F.abs("y") == pole, 0).otherwise(F.pmod(F.col("x") + turn // 2, F.lit(turn)) - turn // 2))
        .distinct()
    )
    place = F.struct((F.col("y") / per_degree).alias("latitude"), (F.col("x") / per_degree).alias("longitude"))
    away = haversine_km(F.col("latitude"), F.col("longitude"), F.col("y") / per_degree, F.col("x") / per_degree)
    near = rows.select("station_id", place.alias("place"), away.alias("km")).filter(F.col("km") <= radius_km)
    return near.groupBy("station_id").agg(F.collect_list(F.struct("place", "km")).alias("points"))


def temperature_grid(hourly: DataFrame, stations: DataFrame, radius_km: float = 100.0, per_degree: int = 2) -> DataFrame:
    """Hourly maps of the station means ``y``: every grid point with a station within ``radius_km``.

    A point's temperature is the mean of its stations weighted by 1 / distance squared, where
    less than a metre counts as a metre. Hours are brought together before they are spread
    over the grid, so only station means are shuffled, not the points made from them.
    """
    near = grid_points_near(stations, radius_km, per_degree)
    points = (
        hourly.repartition("window_start")
        .join(near, "station_id")
        .select("window_start", "y", F.inline("points"))
        .select("window_start", "y", "place", (1 / F.pow(F.greatest("km", F.lit(0.001)), 2)).alias("weight"))
    )
    # Rounding must not carry the mean past the values it is made of.
    mean = F.greatest(F.min("y"), F.least(F.max("y"), F.sum(F.col("y") * F.col("weight")) / F.sum("weight")))
    maps = points.groupBy("window_start", "place").agg(mean.alias("temperature"), F.count("*").cast("int").alias("n_stations"))
    return maps.select("window_start", "place.latitude", "place.longitude", "temperature", "n_stations")


def proximity_groups(spark: SparkSession, stations: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Groups of stations chained by links of at most ``radius_km``; id = smallest member."""
    nodes = stations.select(F.col("station_id").alias("node")).distinct()
    labels = connected_components(neighbour_links(stations, radius_km))
    label = F.coalesce("label", "node")
    w = Window.partitionBy(label)
    return nodes.join(labels, "node", "left").select(
        F.col("node").alias("station_id"),
        label.alias("group_id"),
        F.count("*").over(w).alias("group_size"),
    )


def neighbour_median_outliers(hourly: DataFrame, groups: DataFrame, max_diff: float = 5.0) -> DataFrame:
    """Station hours whose mean differs by more than ``max_diff`` from the median of
    the other stations of its group in the same hour (lower middle value for
    an even count; at least two neighbours needed).

    Within each (group, hour) the means are ranked once; the median of the
    others is the value at rank ``m // 2`` of the full list, or the next one
    when the station itself sits at or before that rank. No pairs are formed.
    """
    hours = hourly.filter(F.col("temperature_mean").isNotNull()).join(groups.select("station_id", "group_id"), "station_id")
    part = Window.partitionBy("group_id", "window_start")
    ordered = part.orderBy("temperature_mean", "station_id")
    ranked = hours.select(
        "station_id",
        "group_id",
        "window_start",
        "temperature_mean",
        F.row_number().over(ordered).alias("r"),
        F.count("*").over(part).alias("m"),
    )
    # Values at ranks m // 2 and m // 2 + 1, attached to every member.
    pick = ranked.groupBy("group_id", "window_start").agg(
        F.max(F.when(F.col("r") == F.floor(F.col("m") / 2), F.col("temperature_mean"))).alias("lo"),
        F.max(F.when(F.col("r") == F.floor(F.col("m") / 2) + 1, F.col("temperature_mean"))).alias("hi"),
    )
    joined = ranked.join(pick, ["group_id", "window_start"])
    k = F.floor(F.col("m") / 2)
    median = F.when(F.col("r") > k, F.col("lo")).otherwise(F.col("hi"))
    n_neighbours = F.col("m") - 1
    diff = F.col("temperature_mean") - median
    return joined.filter((n_neighbours >= 2) & (F.abs(diff) > max_diff)).select(
        "station_id",
        "window_start",
        "temperature_mean",
        median.alias("neighbour_median"),
        n_neighbours.cast("int").alias("n_neighbours"),
        diff.alias("diff"),
    )
