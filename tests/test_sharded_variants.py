"""Directed, multilayer and per-relation cores of a graph that exceeds the size limits."""

from collections import Counter

import pytest

from pith.operators import variants
from tests import brute_force
from tests.helpers import multiset, edge_frame, frame, rows, random_hub_multigraph


@pytest.fixture(autouse=True)
def no_joining_passes(small_limits, forbid):
    forbid("peeling.Peeling.without")


def test_directed_core(spark):
    edges = core_edges = random_hub_multigraph(seed=8)
    while True:
        out_degrees, in_degrees = map(Counter, zip(*core_edges))
        core = {v for v in out_degrees if out_degrees[v] >= 2 and in_degrees[v] >= 2}
        if len(remaining_edges := brute_force.induced_edges(core_edges, core)) == len(
            core_edges
        ):
            break
        core_edges = remaining_edges
    actual = variants.compute_directed_core(edge_frame(spark, edges), 2, 2)
    assert rows(actual) == multiset(*((v, in_degrees[v], out_degrees[v]) for v in core))


def test_relation_cores(spark):
    edges = random_hub_multigraph(seed=9)
    graphs = {"a": edges[::2], "": edges[1::2], None: edges[:50]}
    typed_edges = [
        (*edge, rel) for rel, rel_edges in graphs.items() for edge in rel_edges
    ]
    actual = variants.compute_relation_cores(
        frame(spark, typed_edges, "src long, dst long, rel string"), 3
    )
    assert rows(actual) == Counter(
        (rel, *member)
        for rel in ("a", "")
        for member in brute_force.largest_core(graphs[rel], 3).items()
    )


def test_directed_core_members_send_no_messages(spark, last_signals):
    assert not variants.compute_directed_core(
        edge_frame(spark, random_hub_multigraph(seed=8)), 2, 2
    ).isEmpty()
    assert last_signals == [0]


def test_relation_cores_do_not_send_converged_labels(spark, last_signals):
    graphs = {
        "a": random_hub_multigraph(seed=10, n_edges=3000),
        "b": random_hub_multigraph(seed=10, n_edges=2000),
    }
    typed_edges = [
        (*edge, rel) for rel, rel_edges in graphs.items() for edge in rel_edges
    ]
    actual = variants.compute_relation_cores(
        frame(spark, typed_edges, "src long, dst long, rel string"), 3
    )
    cores = {
        rel: brute_force.largest_core(rel_edges, 3) for rel, rel_edges in graphs.items()
    }
    assert rows(actual) == Counter(
        (rel, *member) for rel in cores for member in cores[rel].items()
    )
    assert last_signals == [0, 0]


def test_multilayer_core_members_send_no_messages(spark, last_signals):
    edges = random_hub_multigraph(seed=11)
    layers, core = {"a": edges[::2], "b": edges[1::2]}, set(brute_force.degrees(edges))
    while True:
        a, b = (
            brute_force.degrees(brute_force.induced_edges(rel_edges, core))
            for rel_edges in layers.values()
        )
        if (remaining_ids := {v for v in core if min(a[v], b[v]) >= 2}) == core:
            break
        core = remaining_ids
    typed_edges = [
        (*edge, rel) for rel, rel_edges in layers.items() for edge in rel_edges
    ]
    edges_df = frame(spark, typed_edges, "src long, dst long, rel string")
    actual = variants.compute_multilayer_core(edges_df, ["a", "b"], 2)
    assert rows(actual) == multiset(*((v, a[v], b[v]) for v in core))
    assert last_signals == [0]


def test_relation_cores_count_degrees_in_shards(spark, forbid):
    forbid("peeling.Peeling.all_standing")
    graphs = {
        "a": random_hub_multigraph(seed=12, n_edges=2500),
        "b": random_hub_multigraph(seed=12, n_edges=1500),
    }
    typed_edges = [
        (*edge, rel) for rel, rel_edges in graphs.items() for edge in rel_edges
    ]
    actual = variants.compute_relation_cores(
        frame(spark, typed_edges, "src long, dst long, rel string"), 3
    )
    cores = {
        rel: brute_force.largest_core(rel_edges, 3) for rel, rel_edges in graphs.items()
    }
    assert rows(actual) == Counter(
        (rel, *member) for rel in cores for member in cores[rel].items()
    )


def test_multilayer_core_counts_per_layer_degrees_in_shards(spark, forbid):
    forbid("peeling.Peeling.all_standing")
    edges = random_hub_multigraph(seed=13, n_edges=2000)
    typed_edges = [(*edge, rel) for rel in ("a", "b", "b", "c") for edge in edges]
    edges_df = frame(spark, typed_edges, "src long, dst long, rel string")
    degrees = brute_force.degrees(
        brute_force.induced_edges(edges, brute_force.core(edges, 2))
    )
    actual = variants.compute_multilayer_core(edges_df, ["a", "b"], 2)
    assert rows(actual) == multiset(*((v, n, 2 * n) for v, n in degrees.items()))
