"""Tests for approximations and selection heuristics against exact results and stated error bounds."""

from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from pith.operators import estimates, selection
from pith.queries import cores as core_queries
from pith.queries import estimates as queries
from tests import brute_force
from tests.helpers import collect_by_id, clique, cycle, edge_frame, strip
from tests.odd_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return str(request.getfixturevalue("data_root") / "sf0.001")
    return str(write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables()))


@pytest.fixture(scope="module")
def records(data_dir):
    return pq.read_table(f"{data_dir}/graph_edges.parquet").to_pylist()


@pytest.fixture(scope="module")
def edges(records):
    return [(record["src"], record["dst"]) for record in records]


def induced_degrees(edges, ids):
    degrees = brute_force.degrees(brute_force.induced_edges(edges, ids))
    return {vertex: degrees[vertex] for vertex in ids}


def without(edges, ids):
    return [edge for edge in edges if set(ids).isdisjoint(edge)]


def test_approx_k_core_contains_exact_core(spark, data_dir, edges):
    actual = collect_by_id(queries.approx_k_core(spark, data_dir), "degree")
    assert actual == induced_degrees(edges, actual)
    assert actual.keys() >= brute_force.core(edges, 5).keys()
    assert sum(degree < 5 for degree in actual.values()) <= 0.01 * len(actual)


def test_tolerance_stops_peeling_early(spark):
    edges = clique(range(10)) + [(10, neighbour) for neighbour in [0, *range(20, 30)]]
    actual = collect_by_id(
        estimates.approx_k_core(edge_frame(spark, edges), 3, tolerance=0.1), "degree"
    )
    assert actual == induced_degrees(edges, range(11))


def test_core_estimates_are_within_approximation_factor(spark, data_dir, edges):
    result = queries.approx_core_numbers(spark, data_dir)
    assert collect_by_id(result, "degree") == brute_force.degrees(edges)
    actual = collect_by_id(result, "core_estimate")
    assert all(
        c / 1.5 <= actual[v] <= c * 1.5
        for v, c in brute_force.core_numbers(edges).items()
    )


def test_approx_densest_subgraph_meets_density_lower_bound(spark, data_dir, edges):
    result = queries.approx_densest_subgraph(spark, data_dir)
    actual = collect_by_id(result, "degree")
    (density,) = set(collect_by_id(result, "density").values())
    assert actual == induced_degrees(edges, actual)
    assert density == pytest.approx(
        len(brute_force.induced_edges(edges, actual)) / len(actual)
    )
    assert density >= max(brute_force.core_numbers(edges).values()) / 2.2


def test_approx_graph_size_is_within_tolerance(spark, data_dir, records):
    sizes_by_rel = {
        row.rel: row for row in queries.approx_graph_size(spark, data_dir).collect()
    }
    assert sizes_by_rel.keys() == {record["rel"] or "" for record in records}
    for rel, row in sizes_by_rel.items():
        pairs = [
            frozenset((r["src"], r["dst"])) for r in records if (r["rel"] or "") == rel
        ]
        assert row.n_rows == len(pairs)
        assert row.approx_pairs == pytest.approx(len(set(pairs)), rel=0.02)
        assert row.approx_vertices == pytest.approx(len(set().union(*pairs)), rel=0.02)


def test_approx_graph_size_is_within_tolerance_at_high_cardinality(spark):
    edges = spark.range(600_000).selectExpr(
        "id % 300000 AS src", "id % 1000 - 1000 AS dst", "'x' AS rel"
    )
    row = estimates.approx_graph_size(edges).first()
    assert (row.approx_vertices, row.approx_pairs) == pytest.approx(
        (301_000, 300_000), rel=0.02
    )


def test_degree_quantiles_are_within_rank_error(spark, data_dir, edges):
    degrees = list(brute_force.degrees(edges).values())
    quantiles = dict(queries.approx_degree_quantiles(spark, data_dir).collect())
    assert sorted(quantiles) == [250, 500, 750, 900, 990, 999]
    for permille, degree in quantiles.items():
        assert (
            sum(d < degree for d in degrees) / len(degrees) <= permille / 1000 + 0.0005
        )
        assert (
            sum(d <= degree for d in degrees) / len(degrees) >= permille / 1000 - 0.0005
        )


def test_anchors_retain_reported_followers_and_beat_degree_baseline(
    spark, data_dir, edges
):
    anchors = core_queries.choose_anchors(spark, data_dir).collect()
    base_core = brute_force.core(edges, 3)

    def count_followers(anchor_ids):
        return len(
            brute_force.core(edges, 3, anchor_ids).keys()
            - base_core.keys()
            - set(anchor_ids)
        )

    total_followers = count_followers([row.id for row in anchors])
    assert sorted(row.pick_rank for row in anchors) == list(range(1, len(anchors) + 1))
    assert {row.total_followers for row in anchors} == {total_followers}
    assert 0 < sum(row.sure_followers for row in anchors) <= total_followers
    ranked_by_degree = [
        v for v, _ in brute_force.degrees(edges).most_common() if v not in base_core
    ]
    assert total_followers > count_followers(ranked_by_degree[: len(anchors)])


def test_choose_anchors_selects_outer_ends_of_longest_strips(spark):
    edges = clique(range(6))
    for start, length in ((100, 4), (200, 9), (300, 6)):
        edges += strip([0, 1, *range(start, start + length)])
    anchors = selection.choose_anchors(edge_frame(spark, edges), 3, budget=2)
    assert collect_by_id(anchors, "sure_followers") == {208: 8, 305: 5}


def test_collapsers_meet_degree_baseline_and_approach_greedy_baseline(
    spark, data_dir, edges
):
    collapsers = core_queries.choose_collapsers(spark, data_dir).collect()
    base_core = brute_force.core(edges, 3)

    def compute_loss(removed_ids):
        return len(base_core) - len(brute_force.core(without(edges, removed_ids), 3))

    total_loss = compute_loss([row.id for row in collapsers])
    assert {row.total_loss for row in collapsers} == {total_loss}
    assert len(collapsers) <= sum(row.sure_loss for row in collapsers) <= total_loss
    assert total_loss >= compute_loss(
        sorted(base_core, key=base_core.get)[-len(collapsers) :]
    )
    assert total_loss >= 0.95 * greedy_loss(edges, 3, len(collapsers))


def greedy_loss(edges, k, budget):
    """Count the k-core vertices lost by removing the vertex with the largest cascade, `budget` times."""
    adjacency = {vertex: [] for vertex in brute_force.core(edges, k)}
    for src, dst in brute_force.induced_edges(edges, adjacency):
        adjacency[src].append(dst)
        adjacency[dst].append(src)

    def simulate_removal(vertex):
        removed = [vertex]
        degree_loss = Counter({vertex: len(adjacency[vertex])})
        for neighbour in (neighbour for v in removed for neighbour in adjacency[v]):
            degree_loss[neighbour] += 1
            if len(adjacency[neighbour]) - degree_loss[neighbour] == k - 1:
                removed.append(neighbour)
        return set(removed)

    initial_size = len(adjacency)
    for _ in range(budget):
        removed = max(map(simulate_removal, adjacency), key=len, default=set())
        adjacency = {
            vertex: [neighbour for neighbour in neighbours if neighbour not in removed]
            for vertex, neighbours in adjacency.items()
            if vertex not in removed
        }
    return initial_size - len(adjacency)


def test_collapsers_match_exhaustive_search_on_disjoint_wheel_graphs(spark):
    edges = clique(range(7))
    for hub, size in ((100, 5), (200, 9), (300, 7)):
        rim = range(hub + 1, hub + 1 + size)
        edges += cycle(rim) + [(hub, vertex) for vertex in rim]
    min_core_size = min(
        len(brute_force.core(without(edges, pair), 3))
        for pair in combinations(brute_force.degrees(edges), 2)
    )
    collapsers = collect_by_id(
        selection.choose_collapsers(edge_frame(spark, edges), 3, budget=2), "pick_rank"
    )
    assert len(brute_force.core(without(edges, collapsers), 3)) == min_core_size


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_k_core,
        queries.approx_core_numbers,
        queries.approx_densest_subgraph,
        queries.approx_graph_size,
        queries.approx_degree_quantiles,
        queries.churn_from_cores,
        queries.core_membership_forecast,
        queries.structural_roles,
        core_queries.choose_anchors,
        core_queries.choose_collapsers,
    ],
    ids=lambda query: query.__name__,
)
def test_query_returns_no_rows_for_empty_tables(spark, query, tmp_path):
    assert query(spark, str(write_tables(tmp_path, {}))).collect() == []
