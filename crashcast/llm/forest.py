"""A random projection forest with spill, and detection of hubs (very large near-duplicate clusters).

See Dasgupta and Freund, "Random projection trees and low dimensional manifolds", 2008, and Liu et al.,
"An investigation of practical approximate nearest neighbor algorithms", 2004.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from crashcast.llm.arrays import mix64
from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

NO_HUB = -1

# Spill margin as a fraction of the maximum link distance. Vectors within this margin of a split go to both children.
SPILL = 1 / 3
# Maximum spills per path, which limits a vector to 2 ** MAX_SPILLS leaves per tree.
MAX_SPILLS = 4
# Trees are added until this fraction of trial pairs at the maximum link distance share a leaf.
MIN_RECALL = 0.99

_TRIAL_PAIRS = 4096
_NUM_DIRECTIONS = 1024
_FITTED_LEVELS = 9
_MIN_FIT_POINTS = 8
_TREE_SHIFT = 48


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, even if its squared values would overflow or underflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.maximum(
        np.abs(scaled).max(axis=1, keepdims=True, initial=0),
        np.finfo(np.float64).smallest_subnormal,
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _generate_trial_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Pair sampled vectors with synthetic neighbours at the given cosine and a similar distance from the sample mean."""
    if not len(sample):
        return np.stack((sample, sample))
    anchors, others = normalize_vectors(sample)[
        rng.integers(len(sample), size=(2, _TRIAL_PAIRS))
    ]
    mean = anchors.mean(axis=0)
    correlation = max(1 - (1 - cosine) / max(1 - mean @ mean, 1e-9), 0)
    # Add noise so the direction is defined even when the sample is a single vector.
    targets = rng.normal(
        mean
        + correlation * (anchors - mean)
        + math.sqrt(1 - correlation**2) * (others - mean),
        1e-6,
    )
    orthogonal = normalize_vectors(
        targets - (targets * anchors).sum(axis=1, keepdims=True) * anchors
    )
    return np.stack(
        (
            anchors,
            normalize_vectors(cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal),
        )
    ).astype(np.float32)


@dataclass(frozen=True)
class RandomProjectionForest:
    """A forest of heap-indexed trees in which each node splits at its centroid along a random direction.

    Centroids are estimated from the sample. Nodes deeper than the sample can resolve inherit an
    ancestor's centroid, so the model size stays bounded at any tree depth.
    """

    directions: np.ndarray
    centres: list[np.ndarray]
    depth: int
    margin: float

    @classmethod
    def grow(
        cls,
        sample: np.ndarray,
        min_trees: int,
        depth: int,
        min_cosine: float,
        seed: int,
    ) -> RandomProjectionForest:
        """Fit at least `min_trees` trees to a sample of unit vectors, adding more until recall reaches MIN_RECALL.

        Per-tree recall drops as trees get deeper and as the vectors become more concentrated.
        """
        sample = sample.astype(np.float32)
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((_NUM_DIRECTIONS, sample.shape[1]), np.float32)
        forest = cls(directions, [], depth, SPILL * math.sqrt(2 - 2 * min_cosine))
        missed_pairs = _generate_trial_pairs(sample, min_cosine, rng)
        while (tree := len(forest.centres)) < min_trees or missed_pairs.shape[1] > (
            1 - MIN_RECALL
        ) * _TRIAL_PAIRS:
            forest._add_tree(sample)
            missed_pairs = np.delete(
                missed_pairs, forest._meeting(missed_pairs, tree), axis=1
            )
        return forest

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign unit vectors to leaves in every tree, returning parallel arrays of row indices and leaf ids."""
        vectors = vectors.astype(np.float32)
        assignments = []
        for tree in range(len(self.centres)):
            rows, nodes = self._descend(vectors, tree)
            assignments.append((rows, tree << _TREE_SHIFT | nodes))
        return tuple(np.concatenate(arrays) for arrays in zip(*assignments))

    def _add_tree(self, sample: np.ndarray) -> None:
        tree = len(self.centres)
        num_levels = min(max(self.depth, 1), _FITTED_LEVELS)
        centroids = np.zeros((2**num_levels, sample.shape[1]), np.float32)
        nodes = np.ones(len(sample), np.int64)
        self.centres.append(centroids)
        for level in range(num_levels):
            for node in range(2**level, 2 ** (level + 1)):
                members = sample[nodes == node]
                centroids[node] = (
                    members.mean(axis=0)
                    if len(members) >= _MIN_FIT_POINTS
                    else centroids[node // 2]
                )
            nodes = 2 * nodes + (self._heights(sample, tree, nodes, level) > 0)

    def _descend(self, vectors: np.ndarray, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """Traverse one tree, returning parallel arrays of row indices and the leaf nodes they reach."""
        rows = np.arange(len(vectors))
        nodes = np.ones_like(rows)
        spill_counts = np.zeros_like(rows)
        for level in range(self.depth):
            projections = self._heights(vectors[rows], tree, nodes, level)
            should_spill = (np.abs(projections) < self.margin) & (
                spill_counts < MAX_SPILLS
            )
            nodes = 2 * nodes + (projections > 0)
            spill_counts = spill_counts + should_spill
            nodes = np.append(nodes, nodes[should_spill] ^ 1)
            rows = np.append(rows, rows[should_spill])
            spill_counts = np.append(spill_counts, spill_counts[should_spill])
        return rows, nodes

    def _meeting(self, pairs: np.ndarray, tree: int) -> np.ndarray:
        """Return the indices of the pairs whose two vectors share a leaf in the given tree."""
        assignments = (self._descend(vectors, tree) for vectors in pairs)
        return (
            np.intersect1d(
                *(rows << _TREE_SHIFT | nodes for rows, nodes in assignments)
            )
            >> _TREE_SHIFT
        )

    def _heights(
        self, vectors: np.ndarray, tree: int, nodes: np.ndarray, level: int
    ) -> np.ndarray:
        """Project each vector onto its node's split direction, relative to the node's centroid."""
        direction_idx = (
            mix64((tree << _TREE_SHIFT | nodes).view(np.uint64)) % _NUM_DIRECTIONS
        )
        centroids = self.centres[tree][nodes >> max(level - _FITTED_LEVELS + 1, 0)]
        return np.einsum(
            "ij,ij->i", vectors - centroids, self.directions[direction_idx]
        )


@dataclass(frozen=True)
class Hubs:
    """Centroids of the dense clusters in a sample.

    By the triangle inequality, all vectors within half the threshold angle of a centroid are linked to
    each other. They can skip pairwise comparison, which matters because no tree can separate them.
    """

    middles: np.ndarray
    min_cosine: float

    @classmethod
    def find(cls, sample: np.ndarray, min_cosine: float) -> Hubs:
        """Greedily create a hub for each cluster of at least `_MIN_FIT_POINTS` unit vectors around a sample point."""
        is_similar = np.array(
            [sample @ vector >= min_cosine for vector in sample]
        ).reshape(len(sample), len(sample))
        unassigned = np.ones(len(sample), bool)
        centroids = []
        for row in np.argsort(-is_similar.sum(axis=1), kind="stable"):
            members = is_similar[row] & unassigned
            if unassigned[row] and members.sum() >= _MIN_FIT_POINTS:
                centroids.append(sample[members].mean(axis=0))
                unassigned &= ~members
        half_angle = math.acos(min_cosine) / 2
        return cls(
            normalize_vectors(np.array(centroids).reshape(-1, sample.shape[1])),
            math.cos(half_angle) + 1e-9,
        )

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nearest hub for each unit vector, or NO_HUB if none is within the threshold."""
        if not len(self.middles):
            return np.full(len(vectors), NO_HUB)
        cosines = vectors @ self.middles.T
        return np.where(
            cosines.max(axis=1) >= self.min_cosine, cosines.argmax(axis=1), NO_HUB
        )
