"""Near-duplicate detection for embeddings using a random projection forest.

Identical vectors are first deduplicated into one point. Each point traverses every tree, spilling into
both children when it is close to a split. Points within a leaf are compared by exact cosine similarity,
and the links are merged into connected components. A pair that shares several leaves is counted only in
the first, so leaves emit link counts and spanning edges and the full pair list is never written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from crashcast.llm.arrays import to_list_array, mix64, expand_segments
from crashcast.llm.forest import NO_HUB, RandomProjectionForest, Hubs, normalize_vectors
from crashcast.llm.rows import bounded_sample, stage, explode_tile_pairs
from crashcast.llm.texts import with_struct_fields
from crashcast.operators.components import (
    connected_components,
    compute_local_components,
)
from crashcast.operators.joins import lookup
from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_COSINE = 0.95

# A vector is shuffled once per leaf, and deeper trees assign it to more leaves. Leaves are therefore compared in passes
# (waves), with only one on disk at a time. Each pass shuffles the size of the distinct vectors, with this lower bound.
MIN_WAVE_BYTES = 2**25

_ROW_BYTES = 64
_LEAF_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ForestConfig:
    """Sizing parameters for the near-duplicate search.

    Tree depth targets about `leaf_points` points per leaf before spill. At least `trees` trees are built, and
    more are added until recall reaches 0.99 on trial pairs at the threshold; closer pairs have higher recall.
    Splits are fitted to `sample_points` vectors, which are also used to generate the trial pairs. A leaf with
    more than `tile_points` points is split into tiles and compared by several tasks, without losing any pairs.
    """

    trees: int = 8
    leaf_points: int = 256
    tile_points: int = 1024
    sample_points: int = 4096
    seed: int = 0


def with_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    shape: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least `min_cosine`, with no false positives.

    Expects vec_id and embedding, and adds or replaces three columns: n_links, the number of other rows linked
    directly; component_id, the smallest vec_id in the connected component; and kept, whether that is the row's id.

    Returns one row per input row. Vectors that are null, empty or zero, or contain a null or non-finite value,
    are never linked, nor are vectors of different lengths. Duplicate rows link to each other like any identical
    vectors. Null ids sort last, so component_id is null only if every id in the component is null.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    valid_df = embeddings.filter(_is_valid_embedding())
    deduped_df = valid_df.groupBy("embedding").agg(
        F.count("*").alias("rows"), F.min("vec_id").alias("first")
    )
    points_df = stage(
        deduped_df.withColumns(
            {"key": _vector_key(), "node": F.monotonically_increasing_id()}
        )
    )
    assigned_df = stage(_place(points_df, min_cosine, shape))
    tiled_df = _assign_tile_pairs(assigned_df, shape.tile_points)
    num_passes = _estimate_num_passes(assigned_df)

    def compare_tile_pair(tile_pair: pa.Table) -> pa.Table:
        return _compare_vectors(tile_pair.combine_chunks().to_batches()[0], min_cosine)

    def run_pass(pass_idx: int) -> DataFrame:
        groups = tiled_df.filter(F.pmod("leaf", F.lit(num_passes)) == pass_idx).groupBy(
            "leaf", "low", "high"
        )
        return stage(
            groups.applyInArrow(
                compare_tile_pair, "node BIGINT, root BIGINT, links BIGINT"
            )
        )

    duplicates_df = stage(
        _merge_duplicate_groups(
            assigned_df, reduce(DataFrame.union, map(run_pass, range(num_passes)))
        )
    )

    original_row = F.struct(
        embeddings.drop("n_links", "component_id", "kept")["*"]
    ).alias("own")
    joined_df = lookup(
        embeddings.select(original_row, _vector_key().alias("key")),
        duplicates_df,
        ["key"],
    )
    component_id = F.coalesce("first", "own.vec_id")
    columns = F.coalesce("n_links", F.lit(0)).alias("n_links"), component_id.alias(
        "component_id"
    )
    return joined_df.select(
        "own.*", *columns, component_id.eqNullSafe(F.col("own.vec_id")).alias("kept")
    )


def _is_valid_embedding() -> Column:
    """Check that the embedding is nonzero, finite and free of nulls.

    Spark orders NaN above infinity, and array_min and array_max both ignore nulls.
    """
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    return (max_abs > 0) & (max_abs < float("inf")) & ~F.exists("embedding", F.isnull)


def _vector_key() -> Column:
    """Build a 128-bit join key for the embedding. xxhash64 skips nulls, so a has-nulls flag is hashed too."""
    return F.struct(
        *(
            F.xxhash64(F.lit(salt), F.exists("embedding", F.isnull), "embedding")
            for salt in range(2)
        )
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _place(points_df: DataFrame, min_cosine: float, shape: ForestConfig) -> DataFrame:
    """Fit the forest, then add each point's hub id and its leaf ids in ascending order."""
    num_points, dimensions = points_df.agg(
        F.count("*"), F.mode(F.size("embedding"), deterministic=True)
    ).first()
    modal_length_df = points_df.select("embedding").filter(
        F.size("embedding") == dimensions
    )
    sampled_vectors = (
        bounded_sample(modal_length_df, shape.sample_points)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    sample = (
        normalize_vectors(_to_matrix(sampled_vectors))
        if num_points
        else np.zeros((0, 1))
    )
    hubs = Hubs.find(sample, min_cosine)
    # Collapse each hub to its centroid; otherwise every split would pass through the hub.
    training_sample = np.concatenate(
        (sample[hubs.nearest(sample) == NO_HUB], hubs.middles)
    )
    depth = math.ceil(math.log2(max(num_points / shape.leaf_points, 1)))
    forest = RandomProjectionForest.grow(
        training_sample, shape.trees, depth, min_cosine, shape.seed
    )

    def assign_hub_and_leaves(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        hub_ids = np.full(len(vectors), NO_HUB)
        assignments = [np.zeros((2, 0), np.int64)]
        for length in np.unique(lengths).tolist():
            indices = np.flatnonzero(lengths == length)
            # Vectors of other lengths are repeated or truncated to fit the trees, and get separate leaf ids.
            resized = normalize_vectors(
                _to_matrix(vectors.take(indices))[:, np.arange(dimensions) % length]
            )
            rows, leaves = forest.leaves(resized)
            assignments.append(
                (indices[rows], (mix64(leaves.view(np.uint64)) + length).view(np.int64))
            )
            if length == dimensions:
                hub_ids[indices] = hubs.nearest(resized)
        rows, leaves = np.hstack(assignments)
        order = np.lexsort((leaves, rows))
        leaf_lists = to_list_array(
            leaves[order], np.searchsorted(rows[order], np.arange(len(vectors) + 1))
        )
        return pa.StructArray.from_arrays(
            [pa.array(hub_ids), leaf_lists], ["hub", "leaves"]
        )

    return with_struct_fields(
        points_df,
        F.arrow_udf(assign_hub_and_leaves, "hub BIGINT, leaves ARRAY<BIGINT>")(
            "embedding"
        ),
        [],
    )


def _estimate_num_passes(assigned_df: DataFrame) -> int:
    """Estimate the number of comparison passes from the total shuffle size.

    Each shuffled row holds its vector and, on average, half of the point's 8-byte leaf ids.
    """
    element_bytes = (
        4 if assigned_df.schema["embedding"].dataType.elementType == FloatType() else 8
    )
    vector_bytes = F.size("embedding").cast("long") * element_bytes
    num_leaves = F.size("leaves")
    stored_bytes, shuffle_bytes = assigned_df.agg(
        F.sum(vector_bytes),
        F.sum(num_leaves * (vector_bytes + 4 * num_leaves + _ROW_BYTES)),
    ).first()
    return (
        math.ceil(shuffle_bytes / max(stored_bytes, MIN_WAVE_BYTES))
        if stored_bytes
        else 1
    )


def _assign_tile_pairs(assigned_df: DataFrame, tile_points: int) -> DataFrame:
    """Explode each point into one row per leaf and tile pair (low, high). Most leaves have a single tile.

    In an oversized leaf, members of the largest hub get dedicated tiles, paired only with the remaining tiles.
    Each row lists only the point's leaves that sort before the current one.
    """
    exploded_df = assigned_df.select("*", F.posexplode("leaves").alias("nth", "leaf"))
    members_df = exploded_df.select(
        "node",
        "rows",
        "hub",
        "embedding",
        "leaf",
        F.slice("leaves", 1, "nth").alias("earlier"),
    )
    largest_hub = F.max(
        F.struct(
            F.when(F.col("hub") != NO_HUB, F.col("count")).otherwise(0).alias("count"),
            "hub",
        )
    )
    hub_counts_df = members_df.groupBy("leaf", "hub").count()
    leaf_stats_df = hub_counts_df.groupBy("leaf").agg(
        F.sum("count").alias("count"), largest_hub.alias("main")
    )
    oversized_df = leaf_stats_df.filter(F.col("count") > tile_points).select(
        "leaf",
        F.nullif("main.hub", F.lit(NO_HUB)).alias("main_hub"),
        F.ceil(F.col("main.count") / tile_points).alias("hub_tiles"),
        F.ceil((F.col("count") - F.col("main.count")) / tile_points).alias("tiles"),
    )
    joined_df = (
        lookup(members_df, stage(oversized_df), ["leaf"])
        .fillna({"tiles": 1, "hub_tiles": 0})
        .filter(F.col("tiles") > 0)
    )
    node_hash = F.xxhash64("node")
    num_tiles = F.col("tiles")
    in_hub = F.col("hub") == F.col("main_hub")
    tiled_df = joined_df.withColumn(
        "tile",
        F.when(in_hub, num_tiles + F.pmod(node_hash, "hub_tiles")).otherwise(
            F.pmod(node_hash, num_tiles)
        ),
    )
    num_paired_tiles = F.when(in_hub, num_tiles).otherwise(
        num_tiles + F.col("hub_tiles")
    )
    return tiled_df.select(
        *members_df.columns, "tile", explode_tile_pairs(F.col("tile"), num_paired_tiles)
    )


def _compare_vectors(points: pa.RecordBatch, min_cosine: float) -> pa.Table:
    """Return each linked point's local component root and the number of rows first linked to it in this tile pair."""
    vectors = normalize_vectors(_to_matrix(points["embedding"]))
    is_similar = np.triu(vectors @ vectors.T >= min_cosine, 1)
    linked_indices = np.flatnonzero(is_similar.any(axis=0) | is_similar.any(axis=1))
    low, high = (points[name][0].as_py() for name in ("low", "high"))
    node, row_counts, hub, tile = (
        points[name].to_numpy()[linked_indices]
        for name in ("node", "rows", "hub", "tile")
    )

    is_new_link = is_similar[np.ix_(linked_indices, linked_indices)] & (
        (hub[:, None] != hub) | (hub == NO_HUB)
    )
    if low != high:
        is_new_link &= tile[:, None] != tile
    for shares_leaf in _iter_shared_leaf_masks(points["earlier"].take(linked_indices)):
        is_new_link &= ~shares_leaf
    left, right = np.nonzero(is_new_link)
    link_counts = np.bincount(
        np.append(left, right), row_counts[np.append(right, left)], len(linked_indices)
    ).astype(np.int64)
    endpoints, roots = (
        column.to_numpy()
        for column in compute_local_components(np.stack((left, right))).columns
    )
    return pa.table(
        {"node": node[endpoints], "root": node[roots], "links": link_counts[endpoints]}
    )


def _iter_shared_leaf_masks(leaves: pa.Array) -> Iterator[np.ndarray]:
    """Yield one boolean matrix per batch of earlier leaves, marking the pairs of points that share a leaf."""
    point_idx, _ = expand_segments(leaves.value_lengths().to_numpy())
    unique_leaves, leaf_idx = np.unique(
        leaves.flatten().to_numpy(), return_inverse=True
    )
    for start in range(0, len(unique_leaves), _LEAF_BATCH_SIZE):
        membership = np.zeros(
            (len(leaves), min(len(unique_leaves) - start, _LEAF_BATCH_SIZE)), np.float32
        )
        in_batch = (leaf_idx >= start) & (leaf_idx < start + _LEAF_BATCH_SIZE)
        membership[point_idx[in_batch], leaf_idx[in_batch] - start] = 1
        yield membership @ membership.T > 0


def _merge_duplicate_groups(
    assigned_df: DataFrame, leaf_edges_df: DataFrame
) -> DataFrame:
    """Compute connected components and return each linked point's key, n_links and its component's smallest id."""
    hub_members_df = assigned_df.filter(F.col("hub") != NO_HUB)
    hubs_df = hub_members_df.groupBy("hub").agg(
        F.min("node").alias("root"), F.sum("rows").alias("hub_rows")
    )
    # Safe to broadcast: there are fewer hubs than sampled points.
    hub_edges_df = hub_members_df.join(F.broadcast(hubs_df), "hub").select(
        "node", "root", F.col("hub_rows") - F.col("rows")
    )
    exact_duplicates_df = assigned_df.filter(F.col("rows") > 1).select(
        "node", "node", F.col("rows") - 1
    )
    edges_df = leaf_edges_df.union(hub_edges_df).union(exact_duplicates_df)

    link_counts_df = edges_df.groupBy("node").agg(F.sum("links").alias("n_links"))
    components_df = link_counts_df.join(
        connected_components(edges_df.select("node", "root")), "node"
    )
    components_df = stage(
        components_df.join(assigned_df.select("node", "key", "first"), "node")
    )
    min_ids_df = components_df.groupBy("root").agg(F.min("first").alias("first"))
    return lookup(components_df.drop("first"), min_ids_df, ["root"]).select(
        "key", "n_links", "first"
    )
