from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from crashcast.llm import embedding_dedup
from crashcast.llm.embedding_dedup import ForestConfig, with_near_duplicates
from crashcast.llm.forest import RandomProjectionForest, normalize_vectors
from crashcast.llm.rows import stage
from crashcast.session import literal_rows
from tests.comparison import collect_rows
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns
from tests.llm.graphs import find_connected_components

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def _make_similar_vectors(
    vectors: np.ndarray, cosine: float | np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(rows: list[tuple]) -> Counter:
    def to_unit_vector(vector: list | None) -> np.ndarray | None:
        is_valid = (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else None

    unit_vectors = [
        (i, unit)
        for i, (_, vector) in enumerate(rows)
        if (unit := to_unit_vector(vector)) is not None
    ]
    edges = [
        (i, j)
        for i, u in unit_vectors
        for j, v in unit_vectors
        if i < j and len(u) == len(v) and u @ v >= 0.95
    ]
    degree = Counter(node for edge in edges for node in edge)
    expected = Counter()
    for component in find_connected_components(range(len(rows)), edges):
        min_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        expected.update(
            (rows[i][0], degree[i], min_id, rows[i][0] == min_id) for i in component
        )
    return expected


def _make_edge_case_rows() -> list[tuple]:
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.normal(size=(150, 16)))
    # A third of the rows are near-duplicates of one vector; some are too distant to match all the others.
    dense_cluster = _make_similar_vectors(
        np.tile(base_vectors[0], (130, 1)), 1 - rng.random((130, 1)) ** 3 * 0.06, rng
    )
    chain = [base_vectors[1]]
    for _ in range(8):
        chain.append(_make_similar_vectors(chain[-1][None], 0.97, rng)[0])
    near_threshold = [
        *_make_similar_vectors(base_vectors[2:12], 0.950001, rng),
        *_make_similar_vectors(base_vectors[12:22], 0.949999, rng),
    ]
    vectors = [
        vector.tolist()
        for vector in (
            *base_vectors,
            *dense_cluster,
            *chain,
            *near_threshold,
            base_vectors[30] * 1e300,
            base_vectors[30] * 1e-300,
        )
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 16,
        [0.0] * 16,
        [None, *vectors[40]],
        [1.0, 2.0],
        [1.0, 2.1],
        [1.0, 2.0] * 8,
    ]
    edge_cases += [
        [invalid, *vectors[40][1:]]
        for invalid in (None, math.nan, math.inf, -math.inf)
        for _ in range(2)
    ]
    rows = [
        (1000 - i, vector)
        for i, vector in enumerate([*vectors, *[vectors[40]] * 30, *edge_cases])
    ]
    return [
        *rows,
        rows[50],
        (rows[51][0], vectors[52]),
        (None, vectors[53]),
        (None, [5.0, -1.0]),
        (None, None),
    ]


@pytest.mark.parametrize(
    "shape",
    [
        ForestConfig(leaf_points=32),
        ForestConfig(leaf_points=128, tile_points=60, sample_points=60),
    ],
    ids=["leaves", "tiles"],
)
def test_edges_and_components_match_brute_force(spark, shape):
    rows = _make_edge_case_rows()
    result_df = with_near_duplicates(
        with_conflicting_columns(literal_rows(spark, rows, SCHEMA)), shape=shape
    )
    assert Counter(collect_rows(result_df.select(RESULT_COLUMNS))) == brute_force_dedup(
        rows
    )
    assert_columns_preserved(result_df, replaced=RESULT_COLUMNS)


def test_leaves_exceeding_table_size_are_batched_without_changing_edges(
    spark, monkeypatch
):
    def spy_stage(df):
        staged_columns.append(df.columns)
        return stage(df)

    staged_columns, rows = [], _make_edge_case_rows()
    monkeypatch.setattr(embedding_dedup, "stage", spy_stage)
    monkeypatch.setattr(embedding_dedup, "MIN_WAVE_BYTES", 2**18)
    result_df = with_near_duplicates(
        literal_rows(spark, rows, SCHEMA), shape=ForestConfig(leaf_points=32)
    )
    assert Counter(collect_rows(result_df.select(RESULT_COLUMNS))) == brute_force_dedup(
        rows
    )
    assert staged_columns.count(["node", "root", "links"]) > 2


@pytest.mark.parametrize(("depth", "least_recall"), [(8, 0.99), (28, 0.9)])
def test_pairs_at_similarity_threshold_share_a_leaf(depth, least_recall):
    rng = np.random.default_rng(depth)
    vectors = normalize_vectors(rng.normal(size=(1000, 64)) + rng.normal(size=64) / 2)
    forest = RandomProjectionForest.grow(
        vectors, ForestConfig.trees, depth, 0.95, seed=0
    )
    left_leaves, right_leaves = (
        set(zip(*map(np.ndarray.tolist, forest.leaves(side))))
        for side in (vectors, _make_similar_vectors(vectors, 0.95, rng))
    )
    assert len({row for row, _ in left_leaves & right_leaves}) >= least_recall * len(
        vectors
    )
    assert max(Counter(leaf for _, leaf in left_leaves).values()) < 60


@pytest.mark.parametrize(("background", "depth"), [(0.8, 19), (0.9, 19), (0.8, 24)])
def test_deep_trees_maintain_recall_on_anisotropic_vectors(background, depth):
    def add_common_direction(residuals: np.ndarray) -> np.ndarray:
        return np.column_stack(
            (
                np.full(len(residuals), math.sqrt(background)),
                math.sqrt(1 - background) * residuals,
            )
        )

    rng = np.random.default_rng(depth)
    sample, residuals = (
        normalize_vectors(rng.normal(size=(count, 63)))
        for count in (ForestConfig.sample_points, 1000)
    )
    sides = add_common_direction(residuals), add_common_direction(
        _make_similar_vectors(residuals, (0.95 - background) / (1 - background), rng)
    )
    assert np.allclose(np.einsum("ij,ij->i", *sides), 0.95)
    forest = RandomProjectionForest.grow(
        add_common_direction(sample), ForestConfig.trees, depth, 0.95, seed=0
    )
    left_leaves, right_leaves = (
        set(zip(*map(np.ndarray.tolist, forest.leaves(side)))) for side in sides
    )
    assert len({row for row, _ in left_leaves & right_leaves}) >= 0.97 * len(residuals)


def test_empty_input_returns_no_rows(spark):
    assert with_near_duplicates(literal_rows(spark, [], SCHEMA)).isEmpty()
