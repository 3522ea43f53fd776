"""Exact k-nearest-neighbour search over geographic points, robust to spatial skew.

A point's neighbours along a space-filling curve give an upper bound on its search radius. Only a
few cells of a 3D grid, as fine as that radius allows, are then probed, so cells span metres in a
city and hundreds of kilometres around an island. The Cartesian grid needs no special handling for
the poles or the antimeridian.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.joins import join_dimension, join_many_to_many
from tallymill.operators.ranking import top_k_per_group
from tallymill.session import choose_num_partitions
from tallymill.sources.workspace import materialize, materialize_with_metric

EARTH_RADIUS_M = 6_371_000

# Shifts and masks that spread a 21-bit integer over every third bit (Morton encoding).
_BIT_INTERLEAVE_MASKS = (
    (32, 0x1F00000000FFFF),
    (16, 0x1F0000FF0000FF),
    (8, 0x100F00F00F00F00F),
    (4, 0x10C30C30C30C30C3),
    (2, 0x1249249249249249),
)
_CURVE_STEP_M = 8
_AXES = ("x", "y", "z")


def great_circle_m(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    cos_lat_product = F.cos(F.radians(lat)) * F.cos(F.radians(other_lat))
    haversine = F.sin(F.radians(other_lat - lat) / 2) ** 2
    haversine += cos_lat_product * F.sin(F.radians(other_lon - lon) / 2) ** 2
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def find_nearest_points(points: DataFrame, k: int) -> DataFrame:
    """Return each `name`'s `k` nearest other points as `neighbor`, `distance_m` and rank `place`.

    `points` is a materialized table of distinct `name`s with `lat` and `lon`. Distances are rounded
    to whole metres for ranking, with ties broken by the smaller name. Of the points at one
    location, only the first `k + 1` can therefore be neighbours, and all share a single query.
    """
    location_keys = ["lat", "lon"]
    lat = F.radians("lat")
    lon = F.radians("lon")
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    candidates = top_k_per_group(points, location_keys, k + 1, F.lit(0.0), "name").drop(
        "place"
    )
    candidates = candidates.withColumns(
        {a: (v + 1) * EARTH_RADIUS_M for a, v in zip(_AXES, unit_vector)}
    )
    candidates = materialize(candidates, "offered")
    queries, levels = materialize_with_metric(
        _with_search_radius(candidates, k), "asking", F.collect_set("level")
    )

    cell_size = F.pow(2.0, "level")
    radius = F.col("reach")
    grid_index = candidates.withColumn(
        "level", F.explode(F.lit(levels).cast("array<bigint>"))
    )
    for axis in _AXES:
        coord = F.col(axis)
        grid_index = grid_index.withColumn(axis, F.floor(coord / cell_size))
        cells = F.sequence(
            F.floor((coord - radius) / cell_size), F.floor((coord + radius) / cell_size)
        )
        queries = queries.withColumn(axis, F.explode(cells))
    grid_index = grid_index.withColumnsRenamed(
        {"name": "neighbor", "lat": "its_lat", "lon": "its_lon"}
    )
    distance = great_circle_m(*map(F.col, (*location_keys, "its_lat", "its_lon")))
    matches = join_many_to_many(grid_index, queries, ["level", *_AXES]).filter(
        distance <= radius
    )

    proximity_score = -F.floor(F.col("distance_m") + 0.5)
    nearest = matches.select(*location_keys, "neighbor", distance.alias("distance_m"))
    nearest = top_k_per_group(
        nearest, location_keys, k + 1, proximity_score, "neighbor"
    ).drop("place")
    pairs = (
        join_dimension(points, nearest, location_keys)
        .filter(F.col("name") != F.col("neighbor"))
        .drop(*location_keys)
    )
    return top_k_per_group(pairs, ["name"], k, proximity_score, "neighbor")


def _with_search_radius(points: DataFrame, k: int) -> DataFrame:
    """Compute each location's search radius (`reach`) and grid `level`.

    The radius covers `k + 1` points, and a cell at that level spans the search diameter.
    """
    bit_columns = [f"{axis}_bits" for axis in _AXES]
    points = points.withColumns(
        {b: F.floor(F.col(a) / _CURVE_STEP_M) for a, b in zip(_AXES, bit_columns)}
    )
    for shift, mask in _BIT_INTERLEAVE_MASKS:
        spread_bits = {
            name: F.shiftleft(name, shift).bitwiseOR(F.col(name))
            for name in bit_columns
        }
        points = points.withColumns(
            {name: value.bitwiseAND(mask) for name, value in spread_bits.items()}
        )
    points = points.withColumn(
        "curve", sum(F.shiftleft(name, n) for n, name in enumerate(bit_columns))
    )
    partitioned = points.drop(*bit_columns).repartitionByRange(
        choose_num_partitions(points), "curve", "lat", "lon"
    )
    partitioned = materialize(
        partitioned.withColumn("stretch", F.spark_partition_id()), "curve"
    )

    curve_window = (
        Window.partitionBy("stretch")
        .orderBy("curve", "lat", "lon")
        .rowsBetween(-2 * k, 2 * k)
    )
    with_neighbors = partitioned.withColumn(
        "close", F.collect_list(F.struct("lat", "lon")).over(curve_window)
    )
    distances = F.transform(
        "close", lambda p: great_circle_m(F.col("lat"), F.col("lon"), p.lat, p.lon)
    )
    # Add one metre to include all points that tie with the farthest after rounding.
    radius = (
        F.coalesce(F.get(F.sort_array(distances), k), F.lit(math.pi * EARTH_RADIUS_M))
        + 1
    )
    locations = with_neighbors.groupBy("lat", "lon", *_AXES).agg(
        F.min(radius).alias("reach")
    )
    return locations.withColumn("level", F.ceil(F.log2(2 * F.col("reach"))))
