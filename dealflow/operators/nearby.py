"""Nearest neighbours on the globe among offers that run at the same time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.operators.relational import top_k_per_group
from dealflow.session import materialize, run_dir

EARTH_KM = 6371.0
# Edges of the cells at each level, in earth radii: from all of the globe to about 50 metres.
LEVELS = 7
COARSEST = 2.1
FINER = 8
# More than a level has cells along an axis.
AXIS = 2**18
# A search starts at the coarsest level where its own cell has up to this many points.
CROWD = 32


def distance_km(lat: Column, lon: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres."""
    north, east = F.sin(F.radians(lat - lat2) / 2), F.sin(F.radians(lon - lon2) / 2)
    square = north * north + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * east * east
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(square)))


def _edge(level: Column) -> Column:
    return F.lit(COARSEST) / F.pow(F.lit(float(FINER)), level)


def _position(level: Column) -> list[Column]:
    """A point of the unit sphere in edges of a level's cells.

    Cells are cubes around points of the sphere, so neither the poles nor
    longitude 180 cut neighbours apart.
    """
    north, east = F.radians("lat"), F.radians("lon")
    return [x / _edge(level) for x in (F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north))]


def _number(level: Column, places: list[Column]) -> Column:
    """One number for each cell of each level."""
    return reduce(lambda number, place: number * AXIS + place + AXIS // 2, places, level.cast("long"))


def _cell(level: Column) -> Column:
    """The cell of a point at a level."""
    return _number(level, [F.floor(x) for x in _position(level)])


def _with_cells_around(points: DataFrame) -> DataFrame:
    """A row for each cell that can hold points within an edge of a point: close enough, and met by the sphere."""
    level, gap, nearest, farthest = F.col("level"), F.lit(0.0), F.lit(0.0), F.lit(0.0)
    for axis, x in zip("xyz", _position(level)):
        points = points.withColumn(axis, F.explode(F.sequence(F.floor(x) - 1, F.floor(x) + 1)))
        low, high = F.col(axis), F.col(axis) + 1
        gap += F.pow(F.greatest(low - x, x - high, F.lit(0.0)), 2)
        nearest += F.pow(F.greatest(low, -high, F.lit(0)), 2)
        farthest += F.pow(F.greatest(high, -low), 2)
    radius = F.pow(1 / _edge(level), 2)
    # The margin is for rounding.
    met = (nearest <= radius * (1 + 1e-9)) & (farthest >= radius * (1 - 1e-9))
    return points.where((gap <= 1) & met).withColumn("cell", _number(level, [F.col(axis) for axis in "xyz"])).drop(*"xyz")


def _neighbours(pairs: DataFrame) -> DataFrame:
    """Pairs of a searching point and another one whose periods overlap, with their distance."""
    overlap = (F.col("starts") <= F.col("other.ends")) & (F.col("other.starts") <= F.col("ends")) & (F.col("id") != F.col("other.id"))
    distance = distance_km(F.col("lat"), F.col("lon"), F.col("other.lat"), F.col("other.lon"))
    return pairs.where(overlap).select("id", "level", F.col("other.id").alias("neighbour_id"), distance.alias("distance_km"))


def _nearest(pairs: DataFrame, k: int) -> DataFrame:
    """The k nearest neighbours of each searching point, and whether it has so many or searched everywhere."""
    found = top_k_per_group(pairs, ["id"], [F.col("distance_km"), F.col("neighbour_id")], k)
    return found.withColumn("complete", F.max((F.col("rank") == k) | (F.col("level") == 0)).over(Window.partitionBy("id")))


def nearest_overlapping(points: DataFrame, k: int) -> DataFrame:
    """For each point, the k nearest others whose period overlaps its own.

    ``points`` has id (unique), lat, lon, starts and ends; rows with a null take no
    part.  Two periods overlap if each starts no later than the other ends.
    Returns id, rank, neighbour_id and distance_km; a point with fewer
    neighbours has them all.

    Every point searches the cells that hold all points within an edge of it.  Points with fewer than k neighbours so near search again in
    cells eight times as wide.  Where many points share one spot, each first
    meets only a few of them: k neighbours at no distance cannot be bettered.

    Files of points are much smaller than their rows in memory, and points with their
    cells more so, so joins are merged: Spark would broadcast them by file size.
    """
    folder = run_dir(points.sparkSession, "nearby")
    points = materialize(points.select("id", "lat", "lon", "starts", "ends").dropna(), f"{folder}/points")
    placed = points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))).withColumn("cell", _cell(F.col("level")))
    crowds = placed.groupBy("cell").count()
    start = (
        placed.select("id", "level", "cell")
        .join(crowds.where(F.col("count") <= CROWD).hint("merge"), "cell")
        .groupBy("id")
        .agg(F.min("level").alias("level"))
    )
    other = F.struct("id", "lat", "lon", "starts", "ends").alias("other")

    spots = points.groupBy("lat", "lon").count().where(F.col("count") > CROWD)
    share = F.pmod(F.xxhash64("id"), F.ceil(F.col("count") / CROWD))
    crowded = points.join(spots.hint("merge"), ["lat", "lon"]).withColumn("share", share).drop("count").withColumn("level", F.lit(LEVELS))
    met = crowded.join(crowded.select("lat", "lon", "share", other).hint("merge"), ["lat", "lon", "share"])
    found = materialize(_nearest(_neighbours(met), k), f"{folder}/spots")
    results = [found.where("complete")]

    searching = points.join(start.hint("merge"), "id", "left").fillna(LEVELS - 1, "level")
    for step in range(LEVELS):
        done = found.where("complete AND rank = 1").select("id")
        searching = materialize(searching.join(done.hint("merge"), "id", "left_anti"), f"{folder}/{step}/searching")
        levels = [row.level for row in searching.select("level").distinct().collect()]
        if not levels:
            break
        targets = placed.where(F.col("level").isin(levels)).select("cell", other)
        pairs = _neighbours(_with_cells_around(searching).join(targets.hint("merge"), "cell"))
        # Cells hold all points within an edge. The straight line between two points is shorter than the way over the globe.
        near = (F.col("distance_km") <= 0.999 * EARTH_KM * _edge(F.col("level"))) | (F.col("level") == 0)
        found = materialize(_nearest(pairs.where(near), k), f"{folder}/{step}/found")
        results.append(found.where("complete"))
        searching = searching.where("level > 0").withColumn("level", F.col("level") - 1)
    return reduce(DataFrame.unionByName, results).select("id", "rank", "neighbour_id", "distance_km")
