"""Check the triangle, clique, influence and community queries against reference implementations."""

import heapq
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from pith.queries import structure
from tests import brute_force
from tests.helpers import multiset
from tests.odd_tables import make_edge_case_tables, write_tables

QUERIES = ["core_triangles", "maximal_cliques", "core_influence", "core_communities"]


@pytest.fixture(scope="module")
def started(spark, data_root, tmp_path_factory):
    """Submit all queries concurrently, since each uses only one CPU core on small tables."""
    dataset_dirs = {
        "sample": data_root / "sf0.001",
        "odd": write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables()),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }

    def run_query(name, data_dir):
        return getattr(structure, name)(spark, str(data_dir)).collect()

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            dataset: (
                data_dir,
                {
                    name: pool.submit(run_query, name, data_dir)
                    for name in QUERIES[::-1]
                },
            )
            for dataset, data_dir in dataset_dirs.items()
        }


@pytest.fixture(params=["sample", "odd", "empty"])
def case(request, started):
    data_dir, futures = started[request.param]
    table = pq.read_table(f"{data_dir}/graph_edges.parquet").to_pydict()
    return list(zip(table["src"], table["dst"])), futures


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src] |= {dst} - {src}
        neighbours[dst] |= {src} - {dst}
    return neighbours


def largest_core_edges(edges):
    return brute_force.induced_edges(edges, brute_force.largest_core(edges, 3))


def test_triangles(case):
    edges, futures = case
    adjacency = build_adjacency(largest_core_edges(edges))
    expected = []
    for vertex, neighbours in adjacency.items():
        closed = [b in adjacency[a] for a, b in combinations(neighbours, 2)]
        expected.append(
            (
                vertex,
                len(neighbours),
                sum(closed),
                sum(closed) / len(closed) if closed else None,
            )
        )
    assert multiset(*map(tuple, futures["core_triangles"].result())) == multiset(
        *expected
    )


def test_cliques(case):
    edges, futures = case
    adjacency, expected = build_adjacency(edges), []
    stack = [((vertex,), neighbours) for vertex, neighbours in adjacency.items()]
    while stack:
        clique, common_neighbours = stack.pop()
        if not common_neighbours and len(clique) >= 4:
            expected.append((",".join(map(str, clique)), len(clique)))
        candidates = {vertex for vertex in common_neighbours if vertex > clique[-1]}
        if not any(
            candidates <= adjacency[excluded]
            for excluded in common_neighbours - candidates
        ):
            stack += [
                ((*clique, vertex), common_neighbours & adjacency[vertex])
                for vertex in candidates
            ]
    assert multiset(*map(tuple, futures["maximal_cliques"].result())) == multiset(
        *expected
    )


def test_influence(case):
    edges, futures = case
    core_edges = largest_core_edges(edges)
    actual = futures["core_influence"].result()
    out_deg = Counter(src for src, _ in core_edges)
    in_deg = Counter(dst for _, dst in core_edges)
    assert multiset(*(row[:3] for row in actual)) == multiset(
        *((v, in_deg[v], out_deg[v]) for v in out_deg | in_deg)
    )
    n = len(actual)
    index_by_id = {row.id: index for index, row in enumerate(actual)}
    transition_matrix = np.zeros((n, n)) + [
        0 if row.out_degree else 1 / n for row in actual
    ]
    for src, dst in core_edges:
        transition_matrix[index_by_id[dst], index_by_id[src]] += 1 / out_deg[src]
    expected_scores = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix, 0.15 * np.ones(n) / n
    )
    assert [row.score for row in actual] == pytest.approx(expected_scores, rel=0.001)


def modularity(edges, labels):
    community_degrees = Counter(labels[endpoint] for edge in edges for endpoint in edge)
    internal_edge_fraction = sum(
        1 / len(edges) for src, dst in edges if labels[src] == labels[dst]
    )
    return internal_edge_fraction - sum(
        (degree / 2 / len(edges)) ** 2 for degree in community_degrees.values()
    )


def greedy_modularity(edges):
    """Return the modularity reached by greedily merging communities until no merge improves it."""
    degree = brute_force.degrees(edges)
    weights = defaultdict(Counter)
    for src, dst in (edge for edge in edges if edge[0] != edge[1]):
        weights[src][dst] = weights[dst][src] = weights[src][dst] + 1

    def merge_cost(a, b):
        return degree[a] * degree[b] - 2 * len(edges) * weights[a][b]

    score = modularity(edges, {vertex: vertex for vertex in degree})
    merge_heap = sorted(
        (merge_cost(a, b), a, b) for a in weights for b in weights[a] if a < b
    )
    while merge_heap and merge_heap[0][0] < 0:
        queued_cost, a, b = heapq.heappop(merge_heap)
        if b in weights[a] and queued_cost == merge_cost(a, b):
            score -= queued_cost / 2 / len(edges) ** 2
            degree[a] += degree[b]
            for neighbour, weight in weights.pop(b).items():
                del weights[neighbour][b]
                if neighbour != a:
                    weights[a][neighbour] = weights[neighbour][a] = (
                        weights[a][neighbour] + weight
                    )
            for neighbour in weights[a]:
                heapq.heappush(
                    merge_heap, (merge_cost(a, neighbour), *sorted([a, neighbour]))
                )
    return score


def test_communities_are_connected_with_modularity_comparable_to_greedy_baseline(case):
    edges, futures = case
    core_edges = largest_core_edges(edges)
    actual = futures["core_communities"].result()
    labels = {row.id: row.community for row in actual}
    internal_edges = [
        (src, dst) for src, dst in core_edges if labels[src] == labels[dst]
    ]
    assert len(actual) == len(labels)
    assert labels == brute_force.components(
        internal_edges, brute_force.degrees(core_edges)
    )
    modularity_score = modularity(core_edges, labels)
    assert all(row.modularity == pytest.approx(modularity_score) for row in actual)
    assert modularity_score >= greedy_modularity(core_edges) - 0.03
