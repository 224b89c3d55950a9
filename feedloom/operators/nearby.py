"""Pairs of stops within walking distance, found through a grid of cells in space."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.geo import EARTH_RADIUS_KM, haversine_km

AXES = ("x", "y", "z")
#: A cell and half of the 26 cells around it, so that each pair of cells meets once.
NEIGHBOURS = [d for d in itertools.product((-1, 0, 1), repeat=3) if d >= (0, 0, 0)]


def walking_transfers(stops: DataFrame, metres: float = 250.0) -> DataFrame:
    """(from_stop, to_stop, metres) for each pair of different stop ids at most ``metres`` apart.

    ``from_stop`` is the lesser id. Stops are points on a sphere, cut into cubes
    as wide as the limit, so stops near each other lie in the same or adjoining
    cubes, at the poles and across the 180 degree meridian too. A stop id with
    several positions counts with the closest. Stops without an id or a valid
    position are left out. Every row meets only rows of nearby cells; adaptive
    execution splits a cell that holds very many stops.
    """
    lat, lon = F.col("stop_lat"), F.col("stop_lon")
    # One name for each position: the meridian has two longitudes, a pole has any.
    lon = F.when(F.abs(lat) == 90, F.lit(0.0)).when(lon == 180, F.lit(-180.0)).otherwise(lon)
    points = stops.where(F.col("id").isNotNull() & lat.between(-90, 90) & F.col("stop_lon").between(-180, 180)).select("id", lat.alias("lat"), lon.alias("lon")).distinct()
    # Straight through the earth, in earth radii, and a little more for rounding.
    width = 2 * math.sin(min(metres / (EARTH_RADIUS_KM * 1000), math.pi) / 2) * (1 + 1e-9) + 1e-12
    p, q = F.radians("lat"), F.radians("lon")
    at = {"x": F.cos(p) * F.cos(q), "y": F.cos(p) * F.sin(q), "z": F.sin(p)}
    placed = points.select("id", "lat", "lon", *[F.floor(at[k] / width).alias(k) for k in AXES])
    around = F.explode(F.array(*[F.struct(*[(F.col(k) + step).alias(k) for k, step in zip(AXES, d)], F.lit(not any(d)).alias("own")) for d in NEIGHBOURS]))
    one = placed.select(F.col("id").alias("a"), F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"), around.alias("cell")).select("a", "a_lat", "a_lon", "cell.*")
    other = placed.withColumnRenamed("id", "b")
    apart = F.lit(1000.0) * haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("lat"), F.col("lon"))
    pairs = one.join(other, list(AXES)).where(F.when(F.col("own"), F.col("a") < F.col("b")).otherwise(F.col("a") != F.col("b"))).withColumn("metres", apart)
    return pairs.where(F.col("metres") <= metres).groupBy(F.least("a", "b").alias("from_stop"), F.greatest("a", "b").alias("to_stop")).agg(F.min("metres").alias("metres"))
