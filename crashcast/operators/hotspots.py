"""Detect hotspots: arbitrarily shaped clusters of adjacent grid cells with high collision counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.functions.collisions import has_valid_position
from crashcast.functions.geo import grid_cell_columns
from crashcast.operators.components import connected_components
from crashcast.operators.joins import lookup
from crashcast.operators.latest import get_current_collisions
from crashcast.session import materialize

# Cell ids are in row-major order. The row length far exceeds the globe's width in cells, so rows never wrap.
_ROW_LENGTH = 2**31
# Id offsets of the cell itself and the four of its eight neighbours with a higher id.
_STEPS = (0, 1, _ROW_LENGTH - 1, _ROW_LENGTH, _ROW_LENGTH + 1)
# Tile side length in cells. Edges in a tile share a partition, so one task can merge them locally.
_TILE_CELLS = 256


def find_hotspots(
    crashes: DataFrame, cells_per_degree: int = 512, min_collisions: int = 15
) -> DataFrame:
    """Return each dense cell with its hotspot's lowest-id cell, cell count and total collisions."""
    dense_cells = materialize(
        get_current_collisions(crashes, "latitude", "longitude")
        .filter(has_valid_position())
        .groupBy(*grid_cell_columns(cells_per_degree))
        .agg(F.count("*").alias("collisions"))
        .filter(F.col("collisions") >= min_collisions)
        .withColumn("node", F.col("cell_y") * _ROW_LENGTH + F.col("cell_x"))
    )
    neighbours = F.explode(F.array(*[F.col("node") + offset for offset in _STEPS]))
    edges = (
        dense_cells.withColumn("neighbour", neighbours)
        .join(
            dense_cells.select(F.col("node").alias("neighbour")),
            "neighbour",
            "left_semi",
        )
        .repartition(
            F.floor(F.col("cell_y") / _TILE_CELLS),
            F.floor(F.col("cell_x") / _TILE_CELLS),
        )
    )
    clustered_cells = dense_cells.join(
        connected_components(edges.select("node", "neighbour")), "node"
    )
    hotspots = clustered_cells.groupBy("root").agg(
        F.min_by("cell_y", "node").alias("hotspot_y"),
        F.min_by("cell_x", "node").alias("hotspot_x"),
        F.count("*").alias("hotspot_cells"),
        F.sum("collisions").alias("hotspot_collisions"),
    )
    return lookup(clustered_cells, hotspots, ["root"], "inner").drop("node", "root")
