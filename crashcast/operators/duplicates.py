"""Detect collisions that were probably reported more than once under different ids.

Two reports are linked if they are close in both space and time, so candidate pairs are generated by
spatiotemporal blocking. Reports in sparse blocks are compared pairwise.

Dense blocks are split into cells small enough that all reports in a cell are linked, so each cell
is a single graph node regardless of its size. Two cells are connected if any report in one is linked
to any report in the other. Their bounding boxes and one sample point from each are usually enough to
decide this. Otherwise both cells are subdivided until the pair is resolved or becomes transitively
connected through other cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.functions.collisions import has_valid_position
from crashcast.functions.dates import minute_of_day
from crashcast.functions.geo import SPACE_AXES, arc_to_chord, cartesian_coordinates
from crashcast.operators import boxes
from crashcast.operators.components import connected_components
from crashcast.operators.joins import lookup
from crashcast.operators.latest import get_current_collisions
from crashcast.operators.partitioning import repartition_by, with_column_evaluated_once
from crashcast.session import materialize

# Blocks and cells with up to roughly this many reports are compared pairwise.
DENSE_BLOCK_THRESHOLD = 128
# Minutes between consecutive days on the time axis, padded so that links never cross midnight.
_DAY_STRIDE = 3 * 24 * 60
# Block side lengths, in cells, for pairing reports and for pairing cells.
_REPORT_BLOCK, _CELL_BLOCK = 32, 8
_NODE_COLUMNS = ["node", "other_node"]


def duplicate_groups(
    crashes: DataFrame,
    within_m: float = 50.0,
    within_minutes: int = 10,
    crowd: int = DENSE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return each collision in a group of transitively linked reports, with the group's smallest id and size."""
    if within_m <= 0 or not 0 <= within_minutes <= 24 * 60:
        raise ValueError("within_m must be positive, and within_minutes at most a day")
    chord = arc_to_chord(within_m)
    radius = {**dict.fromkeys(SPACE_AXES, chord), "t": within_minutes}
    grid = {
        **dict.fromkeys(SPACE_AXES, 0.99 * chord / math.sqrt(3)),
        "t": within_minutes + 1,
    }

    # Padding by just over half the radius ensures that two linked reports share the block containing their midpoint.
    point = F.col("point")
    padding = boxes.scale_grid(radius, 0.501)
    block_grid = boxes.scale_grid(grid, _REPORT_BLOCK)
    blocked_reports = boxes.explode_nearby_cells(
        materialize(_build_report_points(crashes)), point, point, padding, block_grid
    )
    dense_blocks = boxes.find_dense_cells(blocked_reports, crowd)
    if dense_blocks.isEmpty():
        components = connected_components(_find_linked_reports(blocked_reports, radius))
    else:
        edges = materialize(
            _find_linked_reports(
                lookup(blocked_reports, dense_blocks, ["cell"], "left_anti"), radius
            )
        )
        dense_reports = materialize(
            lookup(blocked_reports, dense_blocks, ["cell"], "left_semi")
            .drop("cell")
            .distinct()
        )
        components = _components_with_dense_blocks(
            edges, dense_reports, radius, grid, crowd
        )

    group_sizes = components.groupBy("root").count().filter(F.col("count") > 1)
    return lookup(components, group_sizes, ["root"], "inner").toDF(
        "collision_id", "group_id", "group_size"
    )


def _build_report_points(crashes: DataFrame) -> DataFrame:
    """Convert each collision with a valid date, time and position to a point labelled with its id."""
    collisions = get_current_collisions(
        crashes, "crash_date", "crash_time", "latitude", "longitude"
    )
    t = F.unix_date("crash_date").cast("double") * _DAY_STRIDE + minute_of_day(
        F.col("crash_time")
    )
    valid_df = with_column_evaluated_once(
        collisions.filter(has_valid_position()), "t", t
    ).filter(F.col("t").isNotNull())
    return valid_df.select(
        F.struct(*cartesian_coordinates(), "t").alias("point"),
        F.col("collision_id").alias("label"),
    )


def _are_linked(point: Column, other: Column, radius: boxes.Grid) -> Column:
    return (F.abs(point["t"] - other["t"]) <= radius["t"]) & (
        boxes.distance(point, other, SPACE_AXES) <= radius["x"]
    )


def _find_linked_reports(reports: DataFrame, radius: boxes.Grid) -> DataFrame:
    """Self-join the reports in each block to find linked id pairs. Block sizes must be bounded."""
    right_df = reports.select(
        "cell", F.col("point").alias("other_point"), F.col("label").alias("other_node")
    )
    pairs = (
        reports.withColumnRenamed("label", "node")
        .join(right_df, "cell")
        .filter(F.col("node") < F.col("other_node"))
    )
    return pairs.filter(
        _are_linked(F.col("point"), F.col("other_point"), radius)
    ).select(*_NODE_COLUMNS)


def _components_with_dense_blocks(
    edges: DataFrame,
    reports: DataFrame,
    radius: boxes.Grid,
    grid: boxes.Grid,
    crowd: int,
) -> DataFrame:
    """Compute connected components over `edges` and all links between the reports in dense blocks."""
    gridded_reports = reports.withColumn(
        "part", boxes.cell_indices(F.col("point"), grid)
    )
    cells = materialize(gridded_reports.groupBy("part").agg(*boxes.bounding_box(grid)))
    report_nodes = lookup(
        gridded_reports,
        cells.select("part", F.col("label").alias("node")),
        ["part"],
        "inner",
    ).select("label", "node")
    member_edges = report_nodes.join(
        edges.select(F.explode(F.array(*_NODE_COLUMNS)).alias("label")),
        "label",
        "left_semi",
    )
    roots = connected_components(
        edges.union(member_edges).union(
            _find_linked_cells(cells, reports, radius, grid, crowd)
        )
    )
    return roots.union(
        lookup(report_nodes, roots, ["node"]).select(
            "label", F.coalesce("root", "node")
        )
    ).distinct()


def _find_linked_cells(
    cells: DataFrame,
    points: DataFrame,
    radius: boxes.Grid,
    grid: boxes.Grid,
    crowd: int,
) -> DataFrame:
    """Return edges that connect all cells with linked reports, identifying each cell by its smallest label."""
    point = F.col("point")
    block_grid = boxes.scale_grid(grid, _CELL_BLOCK)
    query_cells = boxes.explode_nearby_cells(
        repartition_by(cells), F.col("low"), F.col("high"), radius, block_grid
    )
    indexed_cells = cells.withColumn("cell", boxes.cell_key(point, block_grid))
    pairs = (
        query_cells.select("cell", F.col("label").alias("node"), _entry_struct("one"))
        .join(
            indexed_cells.select(
                "cell", F.col("label").alias("other_node"), _entry_struct("other")
            ),
            "cell",
        )
        .filter(F.col("node") < F.col("other_node"))
    )
    components = pairs.select(*_NODE_COLUMNS).limit(0)
    while True:
        candidates = materialize(_classify_pairs(pairs, radius))
        components = connected_components(
            components.union(
                candidates.filter("linked").select(*_NODE_COLUMNS).distinct()
            )
        )
        unresolved = materialize(
            _filter_unconnected_pairs(
                candidates.filter(~F.col("linked")), components
            ).distinct()
        )
        if unresolved.isEmpty():
            return components
        pending_cells = unresolved.select(
            F.explode(F.array("cell", "other_cell")).alias("cell")
        ).distinct()
        pending_points = lookup(
            points.withColumn("cell", boxes.cell_indices(point, grid)),
            pending_cells,
            ["cell"],
            "left_semi",
        )
        points = materialize(
            pending_points.groupBy("cell", "point").agg(F.min("label").alias("label"))
        )
        grid = boxes.scale_grid(grid, 1 / 2)
        entries = _build_box_entries(points, grid, crowd)
        right_df = entries.select(
            F.col("cell").alias("other_cell"), _entry_struct("other")
        )
        pairs = unresolved.join(
            entries.select("cell", _entry_struct("one")), "cell"
        ).join(right_df, "other_cell")


def _filter_unconnected_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the pairs whose nodes are in different components. In dense areas, very few remain."""
    for node_col in _NODE_COLUMNS:
        pairs = lookup(pairs, components.toDF(node_col, f"{node_col}_root"), [node_col])
    left_root, right_root = (
        F.coalesce(f"{node_col}_root", node_col) for node_col in _NODE_COLUMNS
    )
    return pairs.filter(left_root != right_root).drop(
        *[f"{node_col}_root" for node_col in _NODE_COLUMNS]
    )


def _build_box_entries(points: DataFrame, subgrid: boxes.Grid, crowd: int) -> DataFrame:
    """Build one bounding box per sub-cell for dense cells, and one per point for sparse cells."""
    point = F.col("point")
    dense_cells = boxes.find_dense_cells(points, crowd)
    subcell_points = points.withColumn("part", boxes.cell_indices(point, subgrid))
    point_boxes = lookup(
        subcell_points, dense_cells, ["cell"], "left_anti"
    ).withColumns({"low": point, "high": point})
    subcell_boxes = (
        lookup(subcell_points, dense_cells, ["cell"], "left_semi")
        .groupBy("cell", "part")
        .agg(*boxes.bounding_box(subgrid))
    )
    return subcell_boxes.unionByName(point_boxes)


def _entry_struct(name: str) -> Column:
    return F.struct("part", "low", "high", "point").alias(name)


def _classify_pairs(pairs: DataFrame, radius: boxes.Grid) -> DataFrame:
    """Keep the pairs whose bounding boxes are within `radius`, and flag those whose sample points are linked."""
    corners = [
        F.col(side)[corner] for side in ("one", "other") for corner in ("low", "high")
    ]
    within_radius = (boxes.gap(*corners, ["t"]) <= radius["t"]) & (
        boxes.gap(*corners, SPACE_AXES) <= radius["x"]
    )
    return pairs.filter(within_radius).select(
        *_NODE_COLUMNS,
        F.col("one.part").alias("cell"),
        F.col("other.part").alias("other_cell"),
        _are_linked(F.col("one.point"), F.col("other.point"), radius).alias("linked"),
    )
