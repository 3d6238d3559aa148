"""Incremental core maintenance for a graph that exceeds the size limits."""

from pith.streaming.structure import LargestCoreTracker
from tests import brute_force
from tests.helpers import (
    multiset,
    edge_frame,
    make_event,
    event_frame,
    rows,
    random_hub_multigraph,
)


def test_batch_is_applied_without_joining_all_edges_to_members(
    spark, small_limits, forbid, tmp_path
):
    forbid("core_updates.join_both_ends")
    old, extended = (
        {
            tuple(sorted(edge))
            for edge in random_hub_multigraph(seed=15, n_vertices=900, n_edges=n)
        }
        for n in (3000, 3200)
    )
    removed = set(sorted(old)[::15])
    changes = [("add", *pair) for pair in extended - old] + [
        ("remove", *pair) for pair in removed
    ]
    job = LargestCoreTracker(spark, str(tmp_path), edge_frame(spark, sorted(old)), 3)
    job.update(
        event_frame(spark, [make_event(n, *entry) for n, entry in enumerate(changes)]),
        version=1,
    )
    current_edges = [*(old | extended) - removed]
    expected = brute_force.largest_core(current_edges, 3)
    assert rows(job.result()) == multiset(*expected.items())
    assert rows(job.edges()) == multiset(
        *brute_force.induced_edges(current_edges, expected)
    )
