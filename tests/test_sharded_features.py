"""Structural features of a graph that exceeds the size limits."""

from collections import Counter

import pytest

from pith.ml.features import compute_structural_features
from tests import brute_force
from tests.helpers import (
    multiset,
    collect_by_id,
    cycle,
    make_graph,
    rows,
    random_hub_multigraph,
)


@pytest.mark.parametrize("ring_size", [3, 120])
def test_component_labelling_reuses_core_number_shards(
    spark, small_limits, forbid, ring_size
):
    forbid("components._lowest_leaders")
    edges = random_hub_multigraph(seed=13, n_vertices=800, n_edges=2200) + cycle(
        range(700, 700 + ring_size)
    )
    degrees = brute_force.degrees(edges)
    core_numbers = brute_force.core_numbers(edges)
    labels = brute_force.components(edges)
    sizes = Counter(labels.values())
    expected = multiset(
        (999, 0, 0, 1),
        *((v, degrees[v], core_numbers[v], sizes[labels[v]]) for v in labels)
    )
    vertices = [(999, "alone"), (999, "again"), (300, "linked")]
    assert (
        rows(compute_structural_features(make_graph(spark, edges, vertices)))
        == expected
    )


def test_long_cycle_is_labelled_without_edge_join(spark, small_limits, forbid):
    forbid("components.contract")
    edges = random_hub_multigraph(seed=13, n_vertices=800, n_edges=2200) + cycle(
        range(700, 900)
    )
    labels = brute_force.components(edges)
    sizes = Counter(labels.values())
    actual = collect_by_id(
        compute_structural_features(make_graph(spark, edges)), "component_size"
    )
    assert actual == {vertex: sizes[label] for vertex, label in labels.items()}
