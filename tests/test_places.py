"""Tests comparing connected components and spatial searches with brute force on dense and edge-case coordinates."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from crashcast.operators.components import connected_components
from crashcast.operators.duplicates import duplicate_groups
from crashcast.operators.hotspots import find_hotspots
from crashcast.operators.nearest import fill_zip_codes
from tests.builders import make_crash, make_df
from tests.comparison import assert_same_rows, collect_rows

# Cluster centres in a city, on both sides of the antimeridian, and near the North Pole.
CENTRES = [
    (31.25, -47.5),
    (31.2505, -47.5004),
    (31.251, -47.501),
    (-16.5, 179.9999),
    (-16.5, -179.9995),
    (89.9997, 0),
]


def random_coordinates(rng: random.Random, spread: float) -> dict:
    latitude, longitude = rng.choice(CENTRES)
    radius = rng.choice([0, spread / 30, spread])
    longitude += (
        rng.uniform(-180, 180) if latitude > 89 else rng.uniform(-radius, radius)
    )
    return {
        "latitude": min(latitude + rng.uniform(-radius, radius), 90),
        "longitude": (longitude + 180) % 360 - 180,
    }


def haversine_distances(rows: list[dict]) -> np.ndarray:
    lat, lon = (
        np.radians([[row[name]] for row in rows]) for name in ("latitude", "longitude")
    )
    haversine = (
        np.sin((lat - lat.T) / 2) ** 2
        + np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    )
    return 2 * 6_371_000 * np.arcsin(np.sqrt(haversine))


def label_components(edges) -> dict:
    components = {}
    for src, dst in edges:
        if components.setdefault(src, {src}) is not components.setdefault(dst, {dst}):
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("chunk_edges", [3, 10_000])
def test_connected_components_handles_chains_stars_and_self_loops(spark, chunk_edges):
    rng = random.Random(8)
    chain = rng.sample(range(-500, 500), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(2000, leaf) for leaf in range(1900, 2100)],
        (7000, 7000),
    ]
    edges += [(rng.randrange(3000, 3100), rng.randrange(3000, 3100)) for _ in range(60)]
    rng.shuffle(edges)
    actual = connected_components(
        make_df(spark, "a BIGINT, b BIGINT", edges).repartition(3), chunk_edges
    )
    assert_same_rows(collect_rows(actual), list(label_components(edges).items()))


def test_diagonally_adjacent_cells_form_one_hotspot(spark):
    cells = [(1000 - step, step - 300) for step in range(600)] + [(1002, -300)]
    rows = [
        make_crash(n, latitude=(y + 0.5) / 512, longitude=(x + 0.5) / 512)
        for n, (y, x) in enumerate(cells)
    ]
    actual = collect_rows(
        find_hotspots(make_df(spark, "crashes", rows), min_collisions=1)
    )
    diagonal = [(*cell, 1, 401, 299, 600, 600) for cell in cells[:-1]]
    assert_same_rows(actual, [*diagonal, (1002, -300, 1, 1002, -300, 1, 1)])


@pytest.mark.parametrize("crowd", [2, 256])
def test_nearest_zip_code_matches_brute_force(spark, crowd):
    rng = random.Random(9)
    rows = [
        make_crash(
            n,
            zip_code=rng.choice([None, " ", f"{rng.randrange(99):02}"]),
            **random_coordinates(rng, 0.004),
        )
        for n in range(900)
    ]
    distances = np.floor(haversine_distances(rows) + 0.5).astype(int)
    candidates = [n for n, row in enumerate(rows) if (row["zip_code"] or "").strip()]
    expected = []
    for n in sorted(set(range(len(rows))) - set(candidates)):
        distance, zip_code = min(
            (int(distances[n, idx]), rows[idx]["zip_code"]) for idx in candidates
        )
        expected.append((n, zip_code, distance) if distance <= 100 else (n, None, None))
    assert any(row[1] is None for row in expected)
    assert_same_rows(
        collect_rows(fill_zip_codes(make_df(spark, "crashes", rows), crowd=crowd)),
        expected,
    )


@pytest.mark.parametrize("crowd", [1, 16])
def test_duplicate_groups_match_brute_force(spark, crowd):
    rng = random.Random(10)
    minutes = np.array([rng.choice([rng.randrange(200), 1439]) for _ in range(900)])
    days = np.array([rng.choice([1, 2]) for _ in minutes])
    rows = [
        make_crash(
            n,
            f"2025-06-0{days[n]}",
            crash_time=f"{minute // 60}:{minute % 60:02}",
            **random_coordinates(rng, 0.0012),
        )
        for n, minute in enumerate(minutes)
    ]
    adjacency = (
        (haversine_distances(rows) <= 50)
        & (abs(minutes[:, None] - minutes) <= 10)
        & (days[:, None] == days)
    )
    labels = label_components(np.argwhere(np.triu(adjacency, 1)).tolist())
    sizes = Counter(labels.values())
    actual = duplicate_groups(make_df(spark, "crashes", rows + rows[:9]), crowd=crowd)
    assert_same_rows(
        collect_rows(actual), [(n, label, sizes[label]) for n, label in labels.items()]
    )


@pytest.mark.parametrize("operator", [find_hotspots, fill_zip_codes, duplicate_groups])
def test_returns_no_rows_without_valid_coordinates(spark, operator):
    assert operator(
        make_df(
            spark,
            "crashes",
            [make_crash(1), make_crash(2, latitude=0.0, longitude=0.0)],
        )
    ).isEmpty()
