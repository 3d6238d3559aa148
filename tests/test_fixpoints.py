"""Property-based tests of the per-partition fixpoint loops against brute force, without Spark."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pith.operators import fixpoints
from tests import brute_force
from tests.helpers import HIGHEST_ID, LOWEST_ID

IDS = st.sampled_from([LOWEST_ID, HIGHEST_ID, *range(-4, 8)])
GRAPHS = st.lists(st.tuples(IDS, IDS), min_size=1, max_size=40)

thorough_settings = settings(max_examples=200, deadline=None, database=None)


def run(partition_fn, records, *args):
    batches = pa.Table.from_pylist(records).to_batches(max_chunksize=7)
    return [row for batch in partition_fn(batches, *args) for row in batch.to_pylist()]


@thorough_settings
@given(GRAPHS, GRAPHS)
def test_labels_are_min_reachable_id_per_scope(edges_a, edges_b):
    graphs = {"a": edges_a, "b": edges_b}
    records = [
        {"g": g, "src": src, "dst": dst} for g in graphs for src, dst in graphs[g]
    ]
    label_rows = run(fixpoints.merge_labels, records, ["g"])
    for g, edges in graphs.items():
        labels = {row["id"]: row["component"] for row in label_rows if row["g"] == g}
        assert labels == brute_force.components(edges)


@thorough_settings
@given(GRAPHS)
def test_cores_are_labelled_per_scope(edges):
    records = [
        {"k": k, "src": src, "dst": dst, "weight": weight, "minimum": k}
        for k in (2, 4)
        for (src, dst), weight in Counter(edges).items()
    ]
    members = run(fixpoints.label_cores, records, ["k"])
    for k in (2, 4):
        core = brute_force.core(edges, k)
        labels = brute_force.components(brute_force.induced_edges(edges, core))
        actual = {
            row["id"]: (row["degree"], row["component"])
            for row in members
            if row["k"] == k
        }
        assert actual == {vertex: (core[vertex], labels[vertex]) for vertex in core}


def cascade_records(edges, degrees, k):
    return [
        {"src": src, "dst": dst, "src_d": 1, "dst_d": 1}
        | {"src_d_slack": degrees[src] - k, "dst_d_slack": degrees[dst] - k}
        for src, dst in edges
    ]


@thorough_settings
@given(GRAPHS, st.integers(1, 6))
def test_cascade_on_all_edges_finds_all_removals_after_first_round(edges, k):
    records = cascade_records(edges, brute_force.degrees(edges), k)
    removed_rows = run(fixpoints.follow_cascade, records, [], ["d"])
    assert sorted(row["id"] for row in removed_rows) == sorted(
        removals_after_first_round(edges, k)
    )


def removals_after_first_round(edges, k):
    order = brute_force.removal_order(edges, k)
    return {
        vertex: removal
        for vertex, removal in order.items()
        if removal[0] not in (None, 1)
    }


@thorough_settings
@given(GRAPHS, st.integers(1, 6), st.integers(1, 4))
def test_removal_waves_converge_to_brute_force_for_any_partitioning(edges, k, n_parts):
    slack = {
        vertex: degree - k for vertex, degree in brute_force.degrees(edges).items()
    }
    arcs = [arc for edge in edges for arc in (edge, edge[::-1]) if slack[arc[1]] >= 0]
    schema = pa.schema(
        dict.fromkeys(["src", "dst", "weight", "slack", "wave"], pa.int64())
    )

    def compute_removals(part, removals):
        waves = {v: wave for v, (wave, _) in removals.items() if v % n_parts != part}
        waves |= {vertex: 1 for vertex in slack if slack[vertex] < 0}
        records = [
            (src, dst, 1, slack[dst], waves.get(src))
            for src, dst in arcs
            if dst % n_parts == part and (src in waves or src % n_parts == part)
        ]
        batches = [
            pa.RecordBatch.from_struct_array(pa.array(records, pa.struct(schema)))
        ]
        for batch in fixpoints.time_falls(batches if records else [], []):
            yield from (
                (row["id"], (row["wave"], row["slack"] + k))
                for row in batch.to_pylist()
            )

    removals = {}
    while (
        updated := dict(
            item for part in range(n_parts) for item in compute_removals(part, removals)
        )
    ) != removals:
        removals = updated
    assert removals == removals_after_first_round(edges, k)


@thorough_settings
@given(GRAPHS, st.integers(1, 6))
def test_cascade_on_edge_subset_never_removes_core_member(edges, k):
    records = cascade_records(edges[::2], brute_force.degrees(edges), k)
    removed_ids = {
        row["id"] for row in run(fixpoints.follow_cascade, records, [], ["d"])
    }
    assert removed_ids.isdisjoint(brute_force.core(edges, k))


def lower_bounds_once(edges, bounds, n_parts, levels=None):
    records = [
        (v, v, bounds[v], degree) for v, degree in brute_force.degrees(edges).items()
    ]
    for low, high in (
        sorted(edge, key=bounds.get) for edge in edges if edge[0] != edge[1]
    ):
        records.append((high, low, bounds[low], 1))
    columns = ("id", "neighbour", "bound", "weight")
    new_bounds = {}
    for part in range(n_parts):
        partition_rows = [
            dict(zip(columns, row)) for row in records if row[0] % n_parts == part
        ]
        converged_rows = run(fixpoints.lower_bounds, partition_rows, levels)
        new_bounds |= {row["id"]: row["core_number"] for row in converged_rows}
    return new_bounds


@thorough_settings
@given(GRAPHS)
def test_single_partition_converges_in_one_pass(edges):
    assert lower_bounds_once(
        edges, brute_force.degrees(edges), 1
    ) == brute_force.core_numbers(edges)


@thorough_settings
@given(GRAPHS, st.integers(2, 4))
def test_bounds_converge_to_core_numbers_for_any_partitioning(edges, n_parts):
    bounds = dict(brute_force.degrees(edges))
    while (new_bounds := lower_bounds_once(edges, bounds, n_parts)) != bounds:
        bounds = new_bounds
    assert bounds == brute_force.core_numbers(edges)


@thorough_settings
@given(GRAPHS, st.integers(1, 4))
def test_rounded_bounds_converge_to_rounded_core_numbers(edges, n_parts):
    levels = [1, 3, 7, 16, 100]

    def round_down_to_levels(values):
        return {
            v: max(level for level in levels if level <= n) for v, n in values.items()
        }

    bounds = round_down_to_levels(brute_force.degrees(edges))
    while (new_bounds := lower_bounds_once(edges, bounds, n_parts, levels)) != bounds:
        bounds = new_bounds
    assert bounds == round_down_to_levels(brute_force.core_numbers(edges))
