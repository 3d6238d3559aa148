"""Comparing two versions of a graph that exceeds the size limits."""

from collections import Counter

import pytest

from pith.operators.changes import (
    core_component_lineage,
    core_membership_diff,
    pairs_before_and_after,
)
from tests import brute_force
from tests.helpers import (
    multiset,
    clique,
    edge_frame,
    make_event,
    event_frame,
    rows,
    strip,
    random_hub_multigraph,
)


@pytest.fixture
def change(spark, small_limits):
    """Return a factory for (old pairs, new pairs, input tables); extra edges go in the old graph."""

    def build(*extra_edges):
        edges = [
            *random_hub_multigraph(seed=14, n_vertices=900, n_edges=2800),
            *extra_edges,
        ]
        old = {tuple(sorted(edge)) for edge in edges}
        added = {*clique(range(700, 704)), (300, edges[-len(extra_edges) - 1][1])}
        removed = {pair for pair in sorted(old)[::9] if pair[0] >= 1000} | {(1, 999)}
        changes = [("add", *pair) for pair in added] + [
            ("remove", *pair) for pair in removed
        ]
        events = event_frame(
            spark, [make_event(n, *entry) for n, entry in enumerate(changes)]
        )
        return [*old], [*(old | added) - removed], (edge_frame(spark, edges), events)

    return build


def expected_lineage(old, new):
    before, after = (
        brute_force.components(
            brute_force.induced_edges(edges, brute_force.core(edges, 3))
        )
        for edges in (old, new)
    )
    transitions = Counter(
        (before.get(vertex), after.get(vertex)) for vertex in before | after
    )
    return multiset(
        *((*transition, n_vertices) for transition, n_vertices in transitions.items())
    )


def test_lineage_reuses_shards_across_versions(change, forbid):
    forbid("changes.labelled_core", "sharded_cores.labelled_core")
    old, new, tables = change()
    assert rows(core_component_lineage(*tables, 3)) == expected_lineage(old, new)


def test_lineage_when_cascade_exceeds_step_limit(change):
    old, new, tables = change(*strip(range(750, 900)))
    assert rows(core_component_lineage(*tables, 3)) == expected_lineage(old, new)


def test_membership_diff_reuses_shards_across_versions(change, forbid):
    forbid("changes.labelled_core", "sharded_cores.labelled_core")
    old, new, tables = change()
    before = brute_force.largest_core(old, 3)
    after = brute_force.largest_core(new, 3)
    statuses = dict.fromkeys(before, "left") | dict.fromkeys(after, "joined")
    statuses |= dict.fromkeys(before.keys() & after.keys(), "stayed")
    expected = [
        (v, status, before.get(v), after.get(v)) for v, status in statuses.items()
    ]
    assert rows(core_membership_diff(*tables, 3)) == multiset(*expected)


def test_neither_version_sends_converged_labels(change, last_signals):
    old, new, tables = change()
    all_members = brute_force.largest_core(old, 3) | brute_force.largest_core(new, 3)
    assert rows(core_membership_diff(*tables, 3).select("id")) == multiset(
        *((v,) for v in all_members)
    )
    assert last_signals == [0, 0, 0, 0]


def test_edges_and_events_are_each_shuffled_once(change, capsys):
    old, new, tables = change()
    pairs, old, new = pairs_before_and_after(*tables), set(old), set(new)
    pairs.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert rows(pairs) == multiset(
        *((*pair, pair in old, pair in new) for pair in old | new)
    )
