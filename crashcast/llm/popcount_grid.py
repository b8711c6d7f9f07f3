"""Exact Hamming-distance similarity search over 64-bit fingerprints.

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping a bit
changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints.

The range join on the points uses grid partitioning. Two points within distance d differ in at most d
coordinates. If the coordinates are split into d + 2 groups, and each grid leaves d groups free and
partitions on the exact values of the rest, the points share a cell in at least one grid. Oversized
cells are subdivided the same way along the remaining free coordinates. Within a cell, candidate pairs
are filtered by Manhattan distance and then verified by Hamming distance.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import reduce
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.llm.arrays import expand_segments
from crashcast.llm.rows import stage, explode_tile_pairs
from crashcast.operators.components import CHUNK_EDGES, compute_local_components
from crashcast.operators.joins import lookup
from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Popcounts of longer segments concentrate around their mean, which skews cell sizes on a large corpus.
SEGMENT_BITS = 2
MAX_CELL_POINTS = 512


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = SEGMENT_BITS,
    max_cell_points: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Return (node, root) edges connecting distinct fingerprints within Hamming distance `max_distance`.

    The edges give the same connected components as the full set of matching pairs, but are far fewer.
    No task compares much more than `max_cell_points` points at once.
    """
    if 64 % segment_bits or segment_bits > 32 or max_distance < 0:
        raise ValueError(
            "segment_bits must be a power of two up to 32, and max_distance at least 0"
        )
    points = fingerprints.select(
        "fingerprint",
        segment_popcounts(F.col("fingerprint"), segment_bits).alias("counts"),
    )
    cells = reduce(
        DataFrame.union,
        _partition_into_cells(points, max_distance, segment_bits, max_cell_points),
    )
    members = cells.groupBy("cell").agg(
        F.collect_list(F.struct("fingerprint", "counts")).alias("members")
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_buffer, num_pairs = [], 0
        for pairs in chain.from_iterable(
            _find_close_pairs(batch["members"], max_distance) for batch in batches
        ):
            pair_buffer.append(pairs)
            num_pairs += pairs.shape[1]
            if num_pairs >= CHUNK_EDGES:
                yield compute_local_components(np.hstack(pair_buffer))
                pair_buffer, num_pairs = [], 0
        if num_pairs:
            yield compute_local_components(np.hstack(pair_buffer))

    return (
        members.filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(build_edges, "node BIGINT, root BIGINT")
    )


def segment_popcounts(fingerprint: Column, segment_bits: int) -> Column:
    """Return a fingerprint's per-segment popcounts, packed into a BIGINT.

    Counts are unary-encoded, so the Hamming distance between two packed points equals their Manhattan distance.
    """

    def encode_unary(shift: int) -> Column:
        popcount = F.bit_count(
            F.shiftrightunsigned(fingerprint, shift).bitwiseAND(2**segment_bits - 1)
        )
        return F.shiftleft(
            F.call_function("shiftleft", F.lit(1).cast("long"), popcount) - 1, shift
        )

    return reduce(Column.bitwiseOR, map(encode_unary, range(0, 64, segment_bits)))


def _partition_into_cells(
    points: DataFrame, max_distance: int, segment_bits: int, max_cell_points: int
) -> Iterator[DataFrame]:
    """Yield (cell, fingerprint, counts) DataFrames. Each grid is identified by the bitmask of its free segments."""
    columns = ["cell", "fingerprint", "counts"]
    grids = {-1}
    pending = points.withColumn("grid", F.lit(-1).cast("long"))
    while True:
        subgrids = {
            grid: _refine_grid(grid, max_distance, segment_bits)
            for grid in sorted(grids)
        }
        map_entries = ", ".join(
            f"{grid}L, array({'L, '.join(map(str, masks))}L)"
            for grid, masks in subgrids.items()
        )
        assigned = pending.withColumn(
            "grid", F.explode(F.expr(f"map({map_entries})[grid]"))
        )
        assigned = assigned.withColumn(
            "cell", F.xxhash64("grid", F.col("counts").bitwiseOR(F.col("grid")))
        )
        oversized_cells = stage(
            assigned.groupBy("cell").count().filter(F.col("count") > max_cell_points)
        )
        if oversized_cells.isEmpty():
            yield assigned.select(columns)
            return
        assigned = stage(lookup(assigned, oversized_cells, ["cell"]))
        yield assigned.filter(F.isnull("count")).select(columns)
        pending = assigned.filter(F.isnotnull("count")).distinct()
        previous_grids, grids = grids, set(chain.from_iterable(subgrids.values()))
        if grids == previous_grids:
            yield _split_oversized_cells(pending, max_cell_points).select(columns)
            return
        pending = pending.drop("cell", "count")


def _refine_grid(grid: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return subgrids such that any two close points in a cell still share a cell in at least one of them.

    A grid that cannot be refined is its own only subgrid.
    """
    free_masks = [
        (2**segment_bits - 1) << shift
        for shift in range(0, 64, segment_bits)
        if grid >> shift & 1
    ]
    if len(free_masks) <= max_distance:
        return [grid]
    num_groups = min(max_distance + 2, len(free_masks))
    group_masks = [
        reduce(operator.or_, free_masks[i::num_groups]) for i in range(num_groups)
    ]
    return [
        (sum(masks) + 2**63) % 2**64 - 2**63
        for masks in combinations(group_masks, max_distance)
    ]


def _split_oversized_cells(points: DataFrame, max_cell_points: int) -> DataFrame:
    """Split oversized cells into tile pairs when the grid cannot be refined further."""
    num_tiles = F.ceil(F.col("count") / max_cell_points)
    tile_pairs = points.select(
        "*", explode_tile_pairs(F.pmod(F.xxhash64("fingerprint"), num_tiles), num_tiles)
    )
    return tile_pairs.withColumn("cell", F.xxhash64("cell", "low", "high"))


def _find_close_pairs(cells: pa.Array, max_distance: int) -> Iterator[np.ndarray]:
    """Yield each cell's fingerprint pairs within `max_distance` bits.

    Each point is compared with the points at offset 1, 2, ... in its cell, vectorised across all cells.
    """
    fingerprints, counts = (
        column.to_numpy().view(np.uint64) for column in cells.flatten().flatten()
    )
    cell_sizes = cells.value_lengths().to_numpy()
    cell_ids, positions = expand_segments(cell_sizes)
    num_following = cell_sizes[cell_ids] - positions - 1
    left = np.arange(len(cell_ids))
    for offset in range(1, cell_sizes.max(initial=0)):
        left = left[num_following[left] >= offset]
        candidates = left[
            np.bitwise_count(counts[left] ^ counts[left + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        yield np.stack([fingerprints[matches], fingerprints[matches + offset]]).view(
            np.int64
        )
