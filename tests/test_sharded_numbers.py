"""Core numbers of a graph that exceeds the size limits, computed with a single edge shuffle."""

from collections import Counter

import pytest

from pith.jobs.core_number_store import CoreNumberStore
from pith.jobs.edge_store import EdgeStore
from pith.operators.estimates import approx_core_numbers, compute_core_levels
from pith.operators.shells import all_core_numbers
from pith.plans.scratch import save_in_buckets
from tests import brute_force
from tests.helpers import (
    multiset,
    collect_by_id,
    edge_frame,
    make_event,
    event_frame,
    make_graph,
    path,
    rows,
    random_hub_multigraph,
)


@pytest.fixture(autouse=True)
def no_joining_passes(small_limits, monkeypatch):
    monkeypatch.setattr(
        "pith.operators.bands.Blocks.__init__", lambda *_, **__: pytest.fail("pass")
    )


def test_stored_core_numbers_reflect_added_and_removed_edges(spark, tmp_path):
    old, added = (
        {tuple(sorted(edge)) for edge in random_hub_multigraph(seed=3, n_edges=n)}
        for n in (5000, 5300)
    )
    removed = set(sorted(old)[::20])
    changes = [("add", *edge) for edge in added - old] + [
        ("remove", *edge) for edge in removed
    ]
    store = EdgeStore(spark, str(tmp_path / "edges"))
    store.load(edge_frame(spark, sorted(old)))
    version = store.apply(
        event_frame(spark, [make_event(n, *c) for n, c in enumerate(changes)])
    )
    updates = CoreNumberStore(spark, str(tmp_path / "numbers"), store).update(version)
    before, after = (
        Counter(brute_force.core_numbers([*g])) for g in (old, (old | added) - removed)
    )
    changed_ids = [v for v in before | after if before[v] != after[v]]
    assert rows(updates) == multiset(*((v, before[v], after[v]) for v in changed_ids))


def test_estimates_use_core_numbers_rounded_down_to_levels(spark):
    edges = random_hub_multigraph(seed=4)
    levels = compute_core_levels(1.5)
    degrees = brute_force.degrees(edges)
    assert collect_by_id(
        approx_core_numbers(edge_frame(spark, edges)), "core_estimate"
    ) == {
        vertex: min(
            degrees[vertex],
            1.5 * max(level for level in levels if level <= core_number),
        )
        for vertex, core_number in brute_force.core_numbers(edges).items()
    }


def test_bucketed_table_groups_without_shuffle_and_leaves_no_catalog_entry(
    spark, capsys
):
    tables = spark.catalog.listTables()
    save_in_buckets(spark.range(20), 4, "id").frame.groupBy("id").count().explain()
    assert "Exchange" not in capsys.readouterr().out
    assert spark.catalog.listTables() == tables


def test_converged_estimates_are_not_sent_again(spark, last_signals):
    approx_core_numbers(edge_frame(spark, random_hub_multigraph(seed=4)))
    assert last_signals == [0]


def test_late_multilevel_decreases_are_exact_and_end_with_no_messages(
    spark, last_signals
):
    edges = random_hub_multigraph(seed=5) + 9 * path(range(700, 724))
    actual = all_core_numbers(make_graph(spark, edges))
    assert collect_by_id(actual, "core_number") == brute_force.core_numbers(edges)
    assert last_signals == [0]


def test_degrees_are_counted_in_shards(spark, forbid):
    forbid("core_numbers.degrees")
    edges = random_hub_multigraph(seed=6)
    degrees = brute_force.degrees(edges)
    core_numbers = brute_force.core_numbers(edges)
    actual = all_core_numbers(make_graph(spark, edges))
    assert rows(actual) == multiset(
        *((v, degrees[v], core_numbers[v]) for v in core_numbers)
    )
