"""Removal waves in a graph that exceeds the size limits, without partitioning it into blocks."""

from pith.operators import layers
from tests import brute_force
from tests.helpers import multiset, edge_frame, rows, random_hub_multigraph


def test_onion_layers(spark, small_limits, forbid):
    forbid("layers.fall_times")
    edges = random_hub_multigraph(seed=5)
    core_numbers = brute_force.core_numbers(edges)
    layer_keys = {}
    for k in set(core_numbers.values()):
        core_edges = brute_force.induced_edges(
            edges, {v for v, number in core_numbers.items() if number >= k}
        )
        order = brute_force.removal_order(core_edges, k + 1)
        layer_keys |= {v: (k, wave) for v, (wave, _) in order.items() if wave}
    layer_by_key = {
        key: n for n, key in enumerate(sorted(set(layer_keys.values())), start=1)
    }
    actual = layers.compute_onion_layers(edge_frame(spark, edges))
    assert rows(actual) == multiset(
        *((v, *key, layer_by_key[key]) for v, key in layer_keys.items())
    )


def test_removal_order_when_most_vertices_are_removed(spark, small_limits, forbid):
    forbid("layers.cut_into_blocks")
    edges = random_hub_multigraph(seed=6)
    actual = layers.compute_removal_order(edge_frame(spark, edges), 60).drop("degree")
    order = brute_force.removal_order(edges, 60)
    assert rows(actual) == multiset(*((v, *removal) for v, removal in order.items()))
