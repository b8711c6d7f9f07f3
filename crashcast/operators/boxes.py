"""Adaptive spatial grids for exact distance searches without an all-pairs comparison.

Sparse cells are searched point by point. Dense cells are summarized by one bounding box per
sub-cell instead. Either way, a search scans a bounded number of entries per cell, resolves most
boxes from their bounds alone, and expands only those that could still affect the result.

A point is a struct of coordinates, and a grid maps each axis to the cell size along that axis.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.session import materialize

Grid = Mapping[str, float]

# Expected number of sampled rows for a cell at the density threshold.
_SAMPLED_ROWS = 16


def scale_grid(grid: Grid, factor: float) -> Grid:
    """Scale the grid's cell sizes by `factor`. A power of two keeps cells exactly nested."""
    return {axis: size * factor for axis, size in grid.items()}


def cell_indices(point: Column, grid: Grid) -> Column:
    """Return the indices of the cell containing `point`."""
    return F.struct(
        *[F.floor(point[axis] / size).alias(axis) for axis, size in grid.items()]
    )


def cell_key(point: Column, grid: Grid) -> Column:
    """Hash the point's cell indices into a much faster join key. Use only where hash collisions are harmless."""
    return F.xxhash64(*[F.floor(point[axis] / size) for axis, size in grid.items()])


def explode_nearby_cells(
    df: DataFrame, low: Column, high: Column, margin: Grid, grid: Grid
) -> DataFrame:
    """Explode each row into one row per `cell_key` that its bounding box intersects when expanded by `margin`."""
    index_cols = {axis: f"cell_{axis}" for axis in grid}
    for axis, size in grid.items():
        indices = F.sequence(
            F.floor((low[axis] - margin[axis]) / size),
            F.floor((high[axis] + margin[axis]) / size),
        )
        df = df.withColumn(index_cols[axis], F.explode(indices))
    return df.withColumn("cell", F.xxhash64(*index_cols.values())).drop(
        *index_cols.values()
    )


def find_dense_cells(df: DataFrame, threshold: int) -> DataFrame:
    """Return the `cell` values estimated to have more than `threshold` rows.

    Sampling is sufficient because the estimate only determines the search strategy for a cell.
    """
    sample_fraction = min(_SAMPLED_ROWS / threshold, 1.0)
    counts = df.select("cell").sample(sample_fraction, seed=0).groupBy("cell").count()
    return materialize(
        counts.filter(F.col("count") > sample_fraction * threshold).select("cell")
    )


def bounding_box(grid: Grid) -> list[Column]:
    """Return aggregates over (point, label) rows: the low and high corners, and the minimum label with its point."""
    min_entry = F.min(F.struct("label", "point"))
    low, high = (
        F.struct(*[agg_fn(F.col("point")[axis]).alias(axis) for axis in grid])
        for agg_fn in (F.min, F.max)
    )
    return [
        low.alias("low"),
        high.alias("high"),
        min_entry["point"].alias("point"),
        min_entry["label"].alias("label"),
    ]


def distance(point: Column, other: Column, axes: Sequence[str]) -> Column:
    """The length of the straight line between two points."""
    return _euclidean_norm([point[axis] - other[axis] for axis in axes])


def gap(
    low: Column,
    high: Column,
    other_low: Column,
    other_high: Column,
    axes: Sequence[str],
) -> Column:
    """The length of the shortest straight line between two boxes. A point is a box with equal corners."""
    zero = F.lit(0.0)
    return _euclidean_norm(
        [
            F.greatest(low[axis] - other_high[axis], other_low[axis] - high[axis], zero)
            for axis in axes
        ]
    )


def _euclidean_norm(components: Sequence[Column]) -> Column:
    return F.sqrt(sum(x * x for x in components))
