"""The nearest other point on the globe for every point, without comparing all pairs.

Points are placed in a cube around the globe that is cut into cells, each level
with cells half as wide as the one above. The finest cell that a point shares
with another one bounds the distance to its nearest neighbour, so only the few
cells within that bound are searched. A cell holds a bounded number of points
that search it, as each of them is alone in its own smaller cell; the pairs
compared therefore grow in proportion to the points, however they are crowded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
# Cells are 2 ** (1 - level) globe radii wide: from one that holds the globe to about 20 cm.
COARSEST, FINEST = -2, 26
# A search covers at most two cells along each axis at this many levels above its own.
LEVELS_UP = 2


def _width(level: Column) -> Column:
    return F.pow(F.lit(2.0), 1 - level)


def _cell(position: Column, level: Column) -> Column:
    return F.floor((position + 1) / _width(level))


def _on_sphere(points: DataFrame, longitude: str, latitude: str) -> DataFrame:
    lon, lat = F.radians(longitude), F.radians(latitude)
    return points.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _angle() -> Column:
    """Angle between two points on the unit sphere, exact for near and for opposite ones."""
    length = lambda sign: F.sqrt(sum(F.pow(F.col(a) + sign * F.col(f"other_{a}"), 2) for a in AXES))
    return 2 * F.atan2(length(-1), length(1))


def nearest_other(points: DataFrame, key: str, longitude: str, latitude: str) -> DataFrame:
    """``key``, ``nearest`` (a nearest other key) and ``distance_km`` for each point.

    ``key`` must be unique, coordinates valid and in degrees. Both results are
    NULL for a single point. Of equally near points, the smallest key is named.
    """
    places = _on_sphere(points.select(F.col(key).alias("id"), longitude, latitude), longitude, latitude)
    places = places.groupBy(*AXES).agg(F.min("id").alias("id"), F.max("id").alias("last"))
    level = F.explode(F.sequence(F.lit(COARSEST), F.lit(FINEST))).alias("level")
    cells = places.select("id", "last", *AXES, level).withColumns({f"c{a}": _cell(F.col(a), F.col("level")) for a in AXES})
    cell = ["level", *(f"c{a}" for a in AXES)]

    shared = cells.groupBy(*cell).agg(F.min("id").alias("_low"), F.max("id").alias("_high")).where("_low < _high").drop("_low", "_high")
    alone = cells.where("id = last").join(shared, cell, "left_semi").groupBy("id", *AXES).agg(F.max("level").alias("level"))
    # Two points of one cell are at most its diagonal apart.
    reach = F.sqrt(F.lit(3.0)) * _width(F.col("level")) * (1 + 1e-9)
    above = F.greatest(F.col("level") - LEVELS_UP, F.lit(COARSEST))
    searches = alone.withColumns({"reach": reach, "level": above})
    for a in AXES:
        searched = F.sequence(_cell(F.col(a) - F.col("reach"), F.col("level")), _cell(F.col(a) + F.col("reach"), F.col("level")))
        searches = searches.withColumn(f"c{a}", F.explode(searched))
    others = cells.select(*cell, F.col("id").alias("other"), *(F.col(a).alias(f"other_{a}") for a in AXES))
    found = searches.join(others, cell).where("id != other").groupBy("id").agg(F.min(F.struct(_angle().alias("angle"), "other")).alias("best"))
    found = found.select("id", F.col("best.other").alias("nearest"), (F.col("best.angle") * EARTH_RADIUS_KM).alias("distance_km"))

    # Several keys at one point are each other's nearest.
    placed = _on_sphere(points.select(F.col(key).alias("id"), longitude, latitude), longitude, latitude)
    crowded = placed.join(places.where("id < last").withColumnsRenamed({"id": "first"}), list(AXES))
    crowded = crowded.select("id", F.when(F.col("id") == F.col("first"), F.col("last")).otherwise(F.col("first")).alias("nearest"), F.lit(0.0).alias("distance_km"))
    results = found.unionByName(crowded).withColumnRenamed("id", key)
    return points.select(key).join(results, key, "left")
