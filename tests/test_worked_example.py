"""Worked example of k-core decomposition on a small graph, with hand-computed expected results."""

import pytest

from pith import all_core_numbers, connected_components, largest_k_core
from pith.operators.edges import find_parallel_edges
from pith.operators.layers import peeling_rounds
from tests.helpers import (
    multiset,
    collect_by_id,
    edge_frame,
    make_graph,
    collect_ids,
    rows,
)

# Maps each of the twelve vertices to the targets of its outgoing edges.
ADJACENCY_LIST = {
    10: [33, 60, 80, 90],
    20: [10, 33, 44, 60],
    33: [90],
    40: [],
    44: [33, 80, 90],
    60: [90],
    80: [33, 90, 110],
    90: [],
    100: [],
    110: [],
    120: [110],
    140: [90],
}
EDGES = [(src, dst) for src, targets in ADJACENCY_LIST.items() for dst in targets]
CENTRE_VERTICES = [10, 20, 33, 44, 60, 80, 90]


@pytest.fixture
def graph(spark):
    return make_graph(
        spark, EDGES, [(vertex, f"v{vertex}") for vertex in ADJACENCY_LIST]
    )


@pytest.mark.parametrize(
    "k, vertices, n_edges",
    [(1, [*CENTRE_VERTICES, 110, 120, 140], 18), (3, CENTRE_VERTICES, 15), (4, [], 0)],
)
def test_largest_core(graph, k, vertices, n_edges):
    core = largest_k_core(graph, k)
    assert (collect_ids(core.vertices), core.edges.count()) == (vertices, n_edges)


def test_core_numbers(graph):
    expected = dict.fromkeys(CENTRE_VERTICES, 3) | {
        40: 0,
        100: 0,
        110: 1,
        120: 1,
        140: 1,
    }
    assert collect_by_id(all_core_numbers(graph), "core_number") == expected


def test_components(graph):
    expected = dict.fromkeys(ADJACENCY_LIST, 10) | {40: 40, 100: 100}
    assert collect_by_id(connected_components(graph), "component") == expected


def test_peeling_rounds_remove_all_vertices_at_k_4(graph):
    removed_by_round = [[40, 60, 100, 110, 120, 140], [20], [10, 44], [33, 80, 90]]
    expected = {
        vertex: round_no
        for round_no, removed in enumerate(removed_by_round, start=1)
        for vertex in removed
    }
    assert collect_by_id(peeling_rounds(graph, 4), "removed_in") == expected


@pytest.mark.parametrize(
    "extra, repeated",
    [
        ([], []),
        ([(60, 10)], [(10, 60, 2)]),
        ([(10, 60)], [(10, 60, 2)]),
        ([(10, 10), (10, 10), (10, 60)], [(10, 10, 2), (10, 60, 2)]),
    ],
)
def test_detects_parallel_edges(spark, extra, repeated):
    assert rows(find_parallel_edges(edge_frame(spark, EDGES + extra))) == multiset(
        *repeated
    )
