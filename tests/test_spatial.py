"""Compare the spatial operators with brute-force versions, using small cell capacities to force subdivision."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_tables_equal, to_sorted_rows
from tidemark.functions.geo import to_cartesian
from tidemark.operators import propagation
from tidemark.operators import components
from tidemark.operators.clusters import with_clusters
from tidemark.operators.components import connected_components
from tidemark.operators.neighbours import find_nearest_neighbours
from tidemark.operators.propagation import propagate_labels
from tidemark.operators.relational import create_literal_df


def random_positions(
    rng: random.Random, n: int, latitude: float, longitude: float, span_deg: float
) -> list[tuple[float, float]]:
    def wrap_longitude(lon: float) -> float:
        return (lon + 180) % 360 - 180

    return [
        (
            latitude - rng.random() * span_deg,
            wrap_longitude(longitude + rng.random() * span_deg),
        )
        for _ in range(n)
    ]


def edge_case_positions(seed: int) -> list[tuple[float, float]]:
    """Generate edge-case positions: sparse, duplicated, densely clustered, on the antimeridian and at the pole.

    The dense clusters lie just within or just beyond the distance threshold of each other.
    """
    rng = random.Random(seed)
    positions = random_positions(rng, 150, 59.1, 18.0, 0.1) + [(59.05, 18.05)] * 20
    for cluster_idx in range(6):
        positions += random_positions(
            rng, 30, 58.0 + cluster_idx * 0.0056, 17.0, 0.0012
        )
    return (
        positions
        + random_positions(rng, 50, 0.01, 179.98, 0.04)
        + [(90 - rng.choice([0, 0.004]), 9 * i) for i in range(20)]
    )


def haversine_distance_matrix(positions: list[tuple[float, float]]) -> np.ndarray:
    lat, lon = np.radians(positions).T
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(haversine))


def connected_component_labels(adjacency: np.ndarray) -> list[int]:
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1)
    ):
        labels = new_labels
    return labels.tolist()


def make_points_df(spark, positions, value_column_ddl: str = "day int", values=None):
    rows = [
        (f"{i:04d}", *position, values[i] if values else 0)
        for i, position in enumerate(positions)
    ]
    df = create_literal_df(
        spark, f"id string, latitude double, longitude double, {value_column_ddl}", rows
    ).repartition(3)
    return df.withColumn("point", to_cartesian("latitude", "longitude")).drop(
        "latitude", "longitude"
    )


@pytest.mark.parametrize("capacity", [4, 64])
def test_nearest_neighbours_match_brute_force(spark, every_busy_key_is_hot, capacity):
    positions = edge_case_positions(0)
    distances = haversine_distance_matrix(positions)
    expected = []
    for origin in range(0, len(positions), 3):
        targets = [
            target
            for target in range(len(positions))
            if target % 3 and distances[origin, target] <= 1
        ]
        for rank, target in enumerate(
            sorted(targets, key=lambda target: round(distances[origin, target], 9))[:3],
            1,
        ):
            expected.append(
                (f"{origin:04d}", rank, f"{target:04d}", distances[origin, target])
            )
    points_df = make_points_df(spark, positions)
    result_df = find_nearest_neighbours(
        points_df.where("int(id) % 3 = 0"),
        points_df.where("int(id) % 3 > 0"),
        3,
        1.0,
        capacity,
    )
    assert_tables_equal(
        result_df.selectExpr("id", "rank", "target.id AS target", "distance_km"),
        create_literal_df(
            spark, "id string, rank int, target string, distance_km double", expected
        ),
    )


@pytest.mark.parametrize(("capacity", "max_days"), [(2, 0), (2, 3), (64, 3)])
def test_clusters_match_brute_force(spark, capacity, max_days):
    positions = edge_case_positions(1)
    days = np.random.default_rng(0).choice(
        [-5, -4, 0, 3, 7, 8, 12] if max_days else [0], len(positions)
    )
    expected = connected_component_labels(
        (haversine_distance_matrix(positions) <= 0.5)
        & (abs(days[:, None] - days) <= max_days)
    )
    points_df = make_points_df(spark, positions, values=days.tolist())
    assignments = to_sorted_rows(
        with_clusters(points_df, 0.5, F.col("day"), max_days, capacity).select(
            "id", "cluster"
        )
    )
    min_id_by_cluster = {}
    assert [
        min_id_by_cluster.setdefault(cluster, int(point_id))
        for point_id, cluster in assignments
    ] == expected
    assert 10 < len(min_id_by_cluster) < len(positions) - 100


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(0)
    nodes = rng.sample(range(500), 500)
    edges = list(zip(nodes[:199], nodes[1:200])) + [
        (nodes[200], node) for node in nodes[200:350]
    ]
    edges += [(rng.choice(nodes[350:]), rng.choice(nodes[350:])) for _ in range(90)]
    adjacency = np.eye(500, dtype=bool)
    for src, dst in edges:
        adjacency[src, dst] = adjacency[dst, src] = True
    labels = connected_component_labels(adjacency)
    result_df = connected_components(
        create_literal_df(spark, "src bigint, dst bigint", edges), edges_per_task
    )
    assert to_sorted_rows(result_df) == [
        (node, labels[node])
        for node in sorted({node for edge in edges for node in edge})
    ]


def test_connected_components_on_large_graph_with_hashed_node_ids(spark):
    edges_df = spark.range(200_000).selectExpr(
        "xxhash64(id) AS src", "xxhash64(id + 4) AS dst"
    )
    sizes_df = (
        connected_components(edges_df, edges_per_task=20_000)
        .groupBy("component")
        .count()
    )
    assert [row["count"] for row in sizes_df.collect()] == [50_001] * 4


def test_partition_size_stays_bounded_on_slowly_contracting_chains(spark, monkeypatch):
    original_contract = components._contract

    def contract_with_size_check(batches):
        batches = list(batches)
        assert sum(map(len, batches)) <= 150, "a task got too many edges"
        return original_contract(batches)

    monkeypatch.setattr(components, "_contract", contract_with_size_check)
    edges_df = spark.range(1_500).selectExpr("id + 125 AS src", "id AS dst")
    assert to_sorted_rows(connected_components(edges_df, edges_per_task=100)) == [
        (node, node % 125) for node in range(1_625)
    ]


@pytest.mark.parametrize("points_per_tile", [15, 2_000])
def test_labels_propagate_through_long_chains_and_dense_clusters(
    spark, points_per_tile
):
    rng = random.Random(0)
    chain = [(57.0 + 0.008 * step + rng.random() * 0.0005, 12.0) for step in range(40)]
    positions = (
        chain
        + random_positions(rng, 120, 59.0, 18.0, 0.03)
        + random_positions(rng, 60, 61.0, 15.0, 0.15)
    )
    labels = [
        f"from {i}" if i in (0, 40, 41, 160, 161, 162) else None
        for i in range(len(positions))
    ]

    distances = haversine_distance_matrix(positions)
    labelled = {i: (label, None, 0) for i, label in enumerate(labels) if label}
    for hop in range(1, len(chain)):
        sources = {
            i: min(sorted(labelled), key=distances[i].__getitem__)
            for i in range(len(positions))
            if i not in labelled
        }
        labelled |= {
            i: (labelled[source][0], f"{source:04d}", hop)
            for i, source in sources.items()
            if distances[i, source] <= 1
        }

    result_df = propagate_labels(
        make_points_df(spark, positions, "label string", labels), 1.0, points_per_tile
    )
    assert to_sorted_rows(result_df) == [
        (f"{i:04d}", *labelled.get(i, (None,) * 3))
        for i, label in enumerate(labels)
        if not label
    ]


def test_propagation_on_long_chain_needs_far_fewer_iterations_than_hops(
    spark, monkeypatch
):
    search_calls = []
    original_search = propagation._from_neighbours
    monkeypatch.setattr(
        propagation,
        "_from_neighbours",
        lambda *args: search_calls.append(1) or original_search(*args),
    )
    chain = [(20.0 + 0.008 * step, 12.0) for step in range(5_001)]
    result_df = propagate_labels(
        make_points_df(spark, chain, "label string", ["start"] + [None] * 5_000), 1.0
    )
    assert to_sorted_rows(result_df) == [
        (f"{step:04d}", "start", f"{step - 1:04d}", step) for step in range(1, 5_001)
    ]
    assert len(search_calls) < 20
