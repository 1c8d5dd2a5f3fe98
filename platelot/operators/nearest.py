"""Exact nearest-neighbour join by great-circle distance.

Positions are converted to 3D Cartesian coordinates and indexed on a cubic grid, which avoids
special cases at the poles and the antimeridian. Each point probes the few cells within the search
radius. Dense cells are subdivided, and subcells that cannot contain the nearest target are pruned.
This bounds the number of candidates per point and cell, regardless of target density.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asin,
    col,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    xxhash64,
)

from platelot.operators.rows import union_all
from platelot.operators.skew import skew_aware_join
from platelot.sources.scratch import materialize

EARTH_RADIUS_M = 6_371_000
TARGETS_PER_CELL = 64

_PARTS_PER_EDGE = 4
# Pruning margin for floating-point error: Earth-scale coordinates are precise to about a nanometre.
_TOLERANCE_M = 1e-7
_AXES = ("x", "y", "z")
_POSITION = ["latitude", "longitude"]


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres between two positions given in degrees."""
    lat_term = sin(radians(lat_b - lat_a) / 2) ** 2
    lon_term = sin(radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def join_nearest(
    points: DataFrame,
    targets: DataFrame,
    target_id_col: str,
    radius_m: float,
    targets_per_cell: int = TARGETS_PER_CELL,
) -> DataFrame:
    """Add the id of the ``nearest`` target and its ``distance_m`` to each point.

    Both DataFrames must have ``latitude`` and ``longitude``. Ties are broken by lowest id, and
    both new columns are null if no target lies within ``radius_m``.
    """
    points = materialize(points)
    # Deduplicate both sides by coordinates so each location is processed only once.
    locations = targets.groupBy(*_POSITION).agg(F.min(target_id_col).alias("nearest"))
    locations = materialize(_with_cartesian_coords(locations))
    probes = _with_cartesian_coords(points.select(*_POSITION).distinct())

    distance = great_circle_m(
        *map(col, [*_POSITION, "spot.latitude", "spot.longitude"])
    )
    nearest = (
        _find_candidate_pairs(
            probes, locations, radius_m + _TOLERANCE_M, targets_per_cell
        )
        .withColumn("distance_m", distance)
        .where(col("distance_m") <= radius_m)
        .groupBy(*_POSITION)
        .agg(F.min(struct("distance_m", "spot.nearest")).alias("best"))
        .select(*_POSITION, "best.nearest", "best.distance_m")
    )
    return skew_aware_join(points, materialize(nearest), _POSITION, "left")


def _find_candidate_pairs(
    probes: DataFrame, targets: DataFrame, radius_m: float, max_per_cell: int
) -> DataFrame:
    """Return probe-target pairs that include each probe's nearest targets within ``radius_m``."""
    cell_size = 2 * radius_m
    corner_cells = [
        _grid_cell_id(cell_size, offsets)
        for offsets in product((-radius_m, radius_m), repeat=len(_AXES))
    ]
    probes = probes.withColumn("cell", explode(array_distinct(array(*corner_cells))))
    target = struct(*_POSITION, "nearest").alias("spot")
    candidates = []
    while True:
        targets = targets.withColumn("cell", _grid_cell_id(cell_size))
        dense_cells = materialize(
            targets.groupBy("cell").count().where(col("count") > max_per_cell)
        )
        if cell_size < _TOLERANCE_M or dense_cells.isEmpty():
            return union_all(
                [
                    *candidates,
                    skew_aware_join(probes, targets.select("cell", target), ["cell"]),
                ]
            )
        sparse_targets = skew_aware_join(targets, dense_cells, ["cell"], "left_anti")
        candidates.append(
            skew_aware_join(probes, sparse_targets.select("cell", target), ["cell"])
        )
        targets = materialize(
            skew_aware_join(targets, dense_cells, ["cell"], "left_semi")
        )
        cell_size /= _PARTS_PER_EDGE
        probes = materialize(_refine_dense_cells(probes, targets, cell_size, radius_m))


def _refine_dense_cells(
    probes: DataFrame, targets: DataFrame, cell_size: float, radius_m: float
) -> DataFrame:
    """Reassign probes from dense cells to the subcells that could contain their nearest target."""
    bounding_boxes = targets.groupBy(
        "cell", _grid_cell_id(cell_size).alias("part")
    ).agg(
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )
    gaps = [(col(f"low_{a}") - col(a), col(a) - col(f"high_{a}")) for a in _AXES]
    min_distance = _vector_norm(
        [greatest(below, above, lit(0.0)) for below, above in gaps]
    )
    max_distance = _vector_norm([least(below, above) for below, above in gaps])
    upper_bound = (
        F.min(max_distance).over(Window.partitionBy(*_POSITION)) + _TOLERANCE_M
    )
    return (
        skew_aware_join(probes, bounding_boxes, ["cell"])
        .withColumn("limit", least(upper_bound, lit(radius_m)))
        .where(min_distance <= col("limit"))
        .select(*_POSITION, *_AXES, col("part").alias("cell"))
    )


def _with_cartesian_coords(df: DataFrame) -> DataFrame:
    latitude = radians("latitude")
    longitude = radians("longitude")
    return df.withColumns(
        {
            "x": EARTH_RADIUS_M * cos(latitude) * cos(longitude),
            "y": EARTH_RADIUS_M * cos(latitude) * sin(longitude),
            "z": EARTH_RADIUS_M * sin(latitude),
        }
    )


def _grid_cell_id(
    cell_size: float, offsets: tuple[float, ...] = (0.0, 0.0, 0.0)
) -> Column:
    # Hash collisions are safe: colliding cells are searched together, which only adds candidates.
    return xxhash64(
        *(floor((col(a) + offset) / cell_size) for a, offset in zip(_AXES, offsets))
    )


def _vector_norm(vector: list[Column]) -> Column:
    return sqrt(sum(component * component for component in vector))
