"""Impute missing zip codes from the nearest collision that has one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.functions.collisions import has_valid_position, is_zip_code_missing
from crashcast.functions.geo import SPACE_AXES, chord_to_arc, cartesian_coordinates
from crashcast.operators import boxes
from crashcast.operators.joins import lookup
from crashcast.operators.latest import get_current_collisions
from crashcast.operators.partitioning import repartition_by
from crashcast.session import materialize

DENSE_CELL_THRESHOLD = 512
# Number of subdivisions per axis when splitting a dense cell.
_SPLIT_FACTOR = 8


def fill_zip_codes(
    crashes: DataFrame, within_m: int = 100, crowd: int = DENSE_CELL_THRESHOLD
) -> DataFrame:
    """Return the nearest zip code within `within_m`, and its distance, for each geolocated collision missing one."""
    collisions = get_current_collisions(
        crashes, "zip_code", "latitude", "longitude"
    ).filter(has_valid_position())
    # Null out the id of rows that have a zip code, so they are deduplicated by location and zip code.
    locations = collisions.select(
        "latitude",
        "longitude",
        F.when(is_zip_code_missing(), F.col("collision_id")).alias("id"),
        F.when(~is_zip_code_missing(), F.col("zip_code")).alias("label"),
    )
    points = materialize(
        locations.distinct().select(
            "id", "label", F.struct(*cartesian_coordinates()).alias("point")
        )
    )
    targets = points.filter(F.col("id").isNotNull()).select(
        "id", F.col("point").alias("target")
    )
    labelled_points = points.filter(F.col("label").isNotNull()).select("point", "label")
    return nearest_labels(targets, labelled_points, within_m, crowd).toDF(
        "collision_id", "zip_code", "distance_m"
    )


def nearest_labels(
    targets: DataFrame,
    points: DataFrame,
    within_m: int,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return the label and distance_m of the nearest (point, label) for each (id, target).

    Both are null if no point is within `within_m`. Distances are rounded to whole metres, and ties go
    to the smallest label. Each iteration compares a target with every point in its sparse cells and
    one sample point per sub-cell of its dense cells. The search then descends into the sub-cells whose
    bounding box could contain a better match.
    """
    point, target = F.col("point"), F.col("target")
    radius = dict.fromkeys(SPACE_AXES, within_m + 1.0)
    grid = boxes.scale_grid(radius, 2)
    no_match = _match_sort_key(F.lit(within_m + 1.0), F.lit(None).cast("string"))
    best_matches = targets.select("id", no_match.alias("best"))
    queries = boxes.explode_nearby_cells(
        targets, target, target, radius, grid
    ).withColumn("limit", F.lit(within_m + 1))
    cell_points = points.withColumn("cell", boxes.cell_key(point, grid))

    while not (dense_cells := boxes.find_dense_cells(cell_points, crowd)).isEmpty():
        grid = boxes.scale_grid(grid, 1 / _SPLIT_FACTOR)
        dense_points = lookup(
            cell_points, dense_cells, ["cell"], "left_semi"
        ).withColumn("part", boxes.cell_key(point, grid))
        subcells = materialize(
            dense_points.groupBy("cell", "part").agg(*boxes.bounding_box(grid))
        )
        candidates = lookup(cell_points, dense_cells, ["cell"], "left_anti").union(
            repartition_by(subcells.select(*cell_points.columns))
        )
        best_matches = materialize(
            _update_best_matches(best_matches, queries, candidates)
        )
        queries = materialize(
            _select_candidate_parts(
                best_matches,
                lookup(queries, dense_cells, ["cell"], "left_semi"),
                subcells,
            )
        )
        subcell_points = dense_points.select(
            "point", "label", F.col("part").alias("cell")
        )
        cell_points = materialize(
            lookup(
                subcell_points, queries.select("cell").distinct(), ["cell"], "left_semi"
            )
        )

    nearest = F.when(F.col("best.distance_m") <= within_m, F.col("best"))
    return _update_best_matches(best_matches, queries, cell_points).select(
        "id", *[nearest[n].alias(n) for n in ("label", "distance_m")]
    )


def _match_sort_key(chord_m: Column, label: Column) -> Column:
    """Build a struct that orders matches by rounded distance, then by label. Smaller is better."""
    return F.struct(
        F.floor(chord_to_arc(chord_m) + 0.5).cast("int").alias("distance_m"),
        label.alias("label"),
    )


def _update_best_matches(
    best_matches: DataFrame, queries: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Update each target's best match using the candidate points in the cells it queries."""
    matches = (
        lookup(queries, candidates, ["cell"], "inner")
        .withColumn(
            "chord_m", boxes.distance(F.col("target"), F.col("point"), SPACE_AXES)
        )
        .filter(F.col("chord_m") < F.col("limit"))
        .groupBy("id", "label")
        .agg(_match_sort_key(F.min("chord_m"), F.col("label")).alias("best"))
    )
    return (
        best_matches.union(matches.drop("label"))
        .groupBy("id")
        .agg(F.min("best").alias("best"))
    )


def _select_candidate_parts(
    best_matches: DataFrame, queries: DataFrame, subcells: DataFrame
) -> DataFrame:
    """Return the next iteration's queries: one per sub-cell that could improve on a target's best match."""
    target = F.col("target")
    min_distance = boxes.gap(target, target, F.col("low"), F.col("high"), SPACE_AXES)
    bounded_queries = queries.join(best_matches, "id").withColumn(
        "limit", F.col("best.distance_m") + 1
    )
    return (
        lookup(bounded_queries, subcells, ["cell"], "inner")
        .filter(
            (min_distance < F.col("limit"))
            & (_match_sort_key(min_distance, F.col("label")) < F.col("best"))
        )
        .select("id", "target", F.col("part").alias("cell"), "limit")
    )
