"""Exact nearest-site assignment by great-circle distance, without a cross join.

Sites (communes) are bucketed into latitude/longitude grid cells of many sizes. One
site in a point's own cell gives a first distance: the nearest site is no farther.
The point then looks only at the sites of its cell and the 8 around it, in the finest
grid where no place outside that 3 x 3 block can be so near (a lower bound from the
block's edges, allowing for meridians converging and for longitude wrapping at 180
degrees). So dense regions are searched in small cells and empty ones in large cells,
and a point meets about as many sites however many there are in all. The largest
block is the whole globe, so every point with a location is settled exactly. Cell
sizes divide 180 and 360, so cells tile the sphere evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from territoria.functions.geo import EARTH_RADIUS_KM, haversine_km

# Cell sizes in degrees, finest first; 180 makes one block cover the globe.
CELL_SIZES = (*(180 / 2**k for k in range(15, 6, -1)), 5.625, 22.5, 180.0)
# Distances are compared after rounding to this many decimals.
DISTANCE_DIGITS = 6
WIDE = 1.0  # cells of more degrees may hold most sites, which are then dealt to several tasks
SHARE = 50_000  # sites of such a cell in one task, about


def _cells(lat: Column, lon: Column, size: Column) -> tuple[Column, Column]:
    i = F.greatest(F.lit(0), F.least(F.floor((lat + 90) / size), F.round(180 / size) - 1)).cast("int")
    j = F.pmod(F.floor((lon + 180) / size).cast("int"), F.round(360 / size).cast("int"))
    return i, j


def _guarantee_km(lat: Column, lon: Column, size: Column) -> Column:
    """Lower bound of the distance from the point to anything outside its 3 x 3 block."""
    i, j = _cells(lat, lon, size)
    inf = F.lit(float("inf"))
    south_edge = (i - 1) * size - 90
    north_edge = (i + 2) * size - 90
    d_south = F.when(i - 1 <= 0, inf).otherwise(F.radians(lat - south_edge))
    d_north = F.when((i + 2) * size >= 180, inf).otherwise(F.radians(north_edge - lat))
    west = lon + 180 - (j - 1) * size
    east = (j + 2) * size - (lon + 180)
    dl = F.radians(F.least(west, east, F.lit(90.0)))
    d_lon = F.when(size >= 120, inf).otherwise(F.asin(F.cos(F.radians(lat)) * F.sin(dl)))
    # a place that is no number is as far from everything
    known = F.when(F.isnan(lat + lon), 0.0).otherwise(F.least(d_south, d_north, d_lon))
    return F.lit(EARTH_RADIUS_KM) * F.when(size >= 180, inf).otherwise(known)


def nearest_sites(points: DataFrame, sites: DataFrame, cell_sizes: tuple[float, ...] = CELL_SIZES) -> DataFrame:
    """For each point ``(id, lat, lon)`` the nearest site ``(code, lat, lon)``.

    Returns ``id, code, distance_km``; distances are rounded to 6 decimals before
    comparing, and ties go to the least code. Points and sites without
    coordinates must be filtered out by the caller. Each distinct place is looked up
    once, however many points share it; an id with several places gets the nearest
    site of them all.
    """
    if cell_sizes[-1] < 180:
        raise ValueError("the last cell size must cover the globe (180 degrees)")
    sizes = F.array(*[F.lit(float(s)) for s in cell_sizes])
    cell = ["_size", "_ci", "_cj"]
    lat, lon, size = F.col("lat"), F.col("lon"), F.col("_size")
    # of sites in one place only the least code can be chosen
    places = sites.groupBy(F.col("lat").alias("_slat"), F.col("lon").alias("_slon")).agg(F.min("code").alias("_code"))
    shares = F.when(size > WIDE, 1 + places.count() // SHARE).otherwise(1)
    si, sj = _cells(F.col("_slat"), F.col("_slon"), size)
    grid = places.withColumn("_size", F.explode(sizes)).select("*", si.alias("_ci"), sj.alias("_cj"), F.pmod(F.hash("_slat", "_slon"), shares).alias("_share"))
    distance = F.round(haversine_km("lat", "lon", "_slat", "_slon"), DISTANCE_DIGITS)

    def nearby(rows: DataFrame) -> DataFrame:
        """Each place with the sites around it, in the finest cells that hold all up to ``_reach`` km away."""
        enough = F.filter(sizes, lambda s: _guarantee_km(lat, lon, s) > F.col("_reach") + 10.0**-DISTANCE_DIGITS)
        rows = rows.withColumn("_size", F.array_min(enough))
        i, j = _cells(lat, lon, size)
        n_lon = F.round(360 / size).cast("int")
        block = F.array_distinct(F.array(*[F.struct((i + di).alias("_ci"), F.pmod(j + dj, n_lon).alias("_cj")) for di in (-1, 0, 1) for dj in (-1, 0, 1)]))
        probe = rows.select("*", F.inline(block)).withColumn("_share", F.explode(F.sequence(F.lit(0), shares - 1)))
        # not broadcast: Spark would judge the grid by its places, of which it holds one copy a size
        return probe.join(grid.hint("merge"), [*cell, "_share"]).withColumn("_d", distance)

    # any site of a cell will do, but both numbers must be of the same one
    one_each = grid.groupBy(*cell).agg(F.first("_slat").alias("_slat"), F.first("_slon").alias("_slon"))
    i, j = _cells(lat, lon, size)
    asked = points.select("lat", "lon").distinct().withColumn("_size", F.explode(sizes)).select("*", i.alias("_ci"), j.alias("_cj"))
    reach = asked.join(one_each, cell).groupBy("lat", "lon").agg(F.min(distance).alias("_reach"))
    # Only numbers are compared here, so tasks keep one row per place and sort no candidates.
    best = nearby(reach).groupBy("lat", "lon").agg(F.min("_d").alias("_reach"))
    chosen = nearby(best).filter(F.col("_d") == F.col("_reach")).groupBy("lat", "lon").agg(F.min("_code").alias("code"), F.min("_d").alias("distance_km"))
    found = points.select("id", "lat", "lon").join(chosen, ["lat", "lon"])
    nearest = found.groupBy("id").agg(F.min(F.struct("distance_km", "code")).alias("b"))
    return nearest.select("id", "b.code", "b.distance_km")
