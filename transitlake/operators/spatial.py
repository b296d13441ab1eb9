"""Geospatial distance joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    explode,
    floor,
    radians,
    sequence,
    sin,
    sqrt,
    when,
)

from transitlake.operators.joins import tiled_join

EARTH_RADIUS_M = 6_371_000.0

_CELL = ("cell_x", "cell_y", "cell_z")


def pairs_within(points: DataFrame, radius_m: float) -> DataFrame:
    """Return `id_a`, `id_b` and `distance_m` for pairs of `id`, `lat`, `lon` points within the radius.

    Each point is assigned to a 3D grid cell and joined against the cells its radius overlaps (at
    most eight). Unlike a latitude/longitude grid, this has no discontinuity at the poles or the
    antimeridian. `id_a` is less than `id_b`. `points` is scanned several times.
    """
    # A chord is never longer than its arc; the extra millimetre covers rounding error.
    search_radius = radius_m + 0.001
    cell_size = 2 * search_radius
    lat, lon = radians("lat"), radians("lon")
    axes = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    indexed_df = probe_df = points.select("id", "lat", "lon")
    for cell_col, axis in zip(_CELL, axes):
        coord_m = axis * EARTH_RADIUS_M
        cell_range = sequence(
            floor((coord_m - search_radius) / cell_size),
            floor((coord_m + search_radius) / cell_size),
        )
        indexed_df = indexed_df.withColumn(cell_col, floor(coord_m / cell_size))
        probe_df = probe_df.withColumn(cell_col, explode(cell_range))
    candidate_pairs = tiled_join(
        indexed_df.toDF("id_a", "lat_a", "lon_a", *_CELL),
        probe_df.toDF("id_b", "lat_b", "lon_b", *_CELL),
        _CELL,
    )
    distance = great_circle_m(*map(col, ("lat_a", "lon_a", "lat_b", "lon_b")))
    return (
        candidate_pairs.filter("id_a < id_b")
        .select("id_a", "id_b", distance.alias("distance_m"))
        .filter(col("distance_m") <= radius_m)
    )


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres for coordinates in degrees, or null if any is null."""
    lat_term = sin(radians(lat_b - lat_a) / 2) ** 2
    lon_term = sin(radians(lon_b - lon_a) / 2) ** 2
    half_chord = sqrt(lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term)
    return 2 * EARTH_RADIUS_M * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
