"""Influence (PageRank) scores in a core that exceeds the size limits."""

from collections import Counter

import numpy as np
import pytest

from pith.operators.influence import core_influence
from tests import brute_force
from tests.helpers import multiset, edge_frame, random_hub_multigraph


@pytest.mark.parametrize(("damping", "tolerance"), [(0.85, 0.001), (0.3, 1e-9)])
def test_scores_converge_within_tolerance_without_join(
    spark, small_limits, forbid, damping, tolerance
):
    forbid("influence._steps", "influence.largest_core_edges")
    edges = random_hub_multigraph(seed=12, n_vertices=800, n_edges=2200)
    # Two members that link only to each other (a rank sink) are the slowest to converge.
    edges += [(edges[-1][1], 700), (700, 701), (700, 701), (701, 700)]
    core_edges = brute_force.induced_edges(edges, brute_force.largest_core(edges, 3))
    out_degrees, in_degrees = map(Counter, zip(*core_edges))
    actual = core_influence(edge_frame(spark, edges), 3, damping, tolerance).collect()
    degrees = [
        (vertex, in_degrees[vertex], out_degrees[vertex])
        for vertex in out_degrees | in_degrees
    ]
    assert multiset(*(row[:3] for row in actual)) == multiset(*degrees)
    n = len(actual)
    index_by_id = {row.id: index for index, row in enumerate(actual)}
    transition_matrix = np.zeros((n, n)) + [
        0 if row.out_degree else 1 / n for row in actual
    ]
    for src, dst in core_edges:
        transition_matrix[index_by_id[dst], index_by_id[src]] += 1 / out_degrees[src]
    exact_scores = np.linalg.solve(
        np.eye(n) - damping * transition_matrix, (1 - damping) * np.ones(n) / n
    )
    assert [row.score for row in actual] == pytest.approx(
        exact_scores, rel=tolerance, abs=0
    )
