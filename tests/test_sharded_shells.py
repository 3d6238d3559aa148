"""Reports on the k-shells of a graph that exceeds the size limits."""

from collections import Counter

from pith.operators.shells import find_innermost_core, compute_shell_mixing
from tests import brute_force
from tests.helpers import (
    multiset,
    edge_frame,
    make_graph,
    path,
    rows,
    random_hub_multigraph,
)


def test_edges_between_shells_are_counted_without_join(spark, small_limits, forbid):
    forbid("shells.join_both_ends")
    edges = random_hub_multigraph(seed=7)
    core_numbers = brute_force.core_numbers(edges)
    counts = Counter(
        tuple(sorted([core_numbers[src], core_numbers[dst]])) for src, dst in edges
    )
    expected = multiset(*((*shells, n_edges) for shells, n_edges in counts.items()))
    assert rows(compute_shell_mixing(edge_frame(spark, edges))) == expected


def test_innermost_core_does_not_require_long_path_to_converge(
    spark, small_limits, forbid
):
    forbid("bands.Blocks.__init__")
    edges = random_hub_multigraph(seed=7) + path(range(700, 900))
    k = max(brute_force.core_numbers(edges).values())
    core = brute_force.core(edges, k)
    labels = brute_force.components(brute_force.induced_edges(edges, core))
    expected = multiset(
        *((v, "default", k, labels[v], degree) for v, degree in core.items())
    )
    assert rows(find_innermost_core(make_graph(spark, edges))) == expected
