"""Nested cores of a graph that exceeds the size limits."""

from collections import Counter

from pith import NestedCores
from tests import brute_force
from tests.helpers import multiset, edge_frame, id_frame, rows, random_hub_multigraph


def test_hierarchy_and_communities_are_resolved_without_join(
    spark, small_limits, forbid
):
    forbid("hierarchy._climb")
    edges = random_hub_multigraph(seed=7)
    core_numbers = brute_force.core_numbers(edges)
    tree, communities, parent_labels = [], [], {}
    for k in range(1, max(core_numbers.values()) + 1):
        core_edges = brute_force.induced_edges(
            edges, {v for v, number in core_numbers.items() if number >= k}
        )
        labels = brute_force.components(core_edges)
        sizes, n_edges = Counter(labels.values()), Counter(
            labels[src] for src, _ in core_edges
        )
        tree += [(k, c, parent_labels.get(c), sizes[c], n_edges[c]) for c in sizes]
        communities += [
            (v, k, c, sizes[c], n_edges[c])
            for v, c in labels.items()
            if core_numbers[v] == k
        ]
        parent_labels = labels
    nested = NestedCores.of(edge_frame(spark, edges))
    assert rows(nested.hierarchy()) == multiset(*tree)
    assert rows(nested.communities(id_frame(spark, core_numbers))) == multiset(
        *communities
    )


def test_edges_per_core_are_counted_without_join(spark, small_limits, forbid):
    forbid("hierarchy.join_both_ends")
    edges = random_hub_multigraph(seed=7)
    core_numbers = brute_force.core_numbers(edges)
    edge_levels = [min(core_numbers[src], core_numbers[dst]) for src, dst in edges]
    expected = multiset(
        *(
            (k, sum(level >= k for level in edge_levels))
            for k in range(1, max(edge_levels) + 1)
        )
    )
    nested = NestedCores.of(edge_frame(spark, edges))
    assert rows(nested.hierarchy().groupBy("k").sum("n_edges")) == expected
    assert rows(nested.profile().select("k", "n_edges")) == expected


def test_profile_does_not_send_converged_core_numbers_or_labels(
    spark, small_limits, last_signals
):
    edges = random_hub_multigraph(seed=6)
    core_numbers = brute_force.core_numbers(edges).values()
    expected = multiset(
        *(
            (k, sum(n >= k for n in core_numbers))
            for k in range(1, max(core_numbers) + 1)
        )
    )
    profile = NestedCores.of(edge_frame(spark, edges)).profile()
    assert rows(profile.select("k", "n_vertices")) == expected
    assert last_signals == [0, 0]
