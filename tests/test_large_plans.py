"""Tests for large-graph execution plans, triggered on small graphs by lowering the size limits."""

import random
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, collect_list, expr

from pith.operators import blocks, estimates, layers, variants
from pith.operators.blocks import cut_into_blocks
from pith.operators.components import label_components
from pith.operators.core_numbers import compute_core_numbers
from pith.operators.cores import find_core_members, find_core_members_by_scope
from pith.operators.peeling import Peeling, DegreeConstraint, peel
from pith.plans.scratch import save
from pith.plans.sizing import BROADCAST_ROWS, TASK_ROWS
from tests import brute_force
from tests.helpers import (
    multiset,
    collect_by_id,
    clique,
    edge_frame,
    frame,
    id_frame,
    path,
    rows,
    settings,
    strip,
    random_multigraph,
)

pytestmark = pytest.mark.usefixtures("tiny_limits")


def test_components_by_repeated_contraction(spark):
    edges = random_multigraph(seed=1, n_edges=20) + path(range(1000, 1060))
    labels = label_components(
        edge_frame(spark, edges), vertices=id_frame(spark, [999])
    ).frame
    assert collect_by_id(labels, "component") == brute_force.components(edges, [999])
    assert collect_by_id(labels, "degree") == {**brute_force.degrees(edges), 999: 0}


def test_components_with_skewed_scope_sizes(spark):
    graphs = {0: path(range(40)), 1: [(3, 9), (9, 5)], 2: [(9, 9)]}
    scoped_edges = [(g, *edge) for g, edges in graphs.items() for edge in edges]
    labels = label_components(
        frame(spark, scoped_edges, "g long, src long, dst long"), ["g"]
    ).frame
    assert rows(labels.drop("degree")) == Counter(
        (g, *label)
        for g in graphs
        for label in brute_force.components(graphs[g]).items()
    )


def test_peeling_with_pinned_vertices(spark):
    edges = random_multigraph(seed=2)
    core = peel(
        edge_frame(spark, edges),
        DegreeConstraint("degree", 4),
        pinned=id_frame(spark, [203, 600]),
    )
    assert collect_by_id(core.frame, "degree") == brute_force.core(
        edges, 4, pinned={203, 600}
    )


def test_peeling_continues_after_most_edges_are_removed(spark):
    leaf_edges = [
        (centre, 100 * centre + leaf) for centre in (10, 11) for leaf in range(20)
    ]
    edges = clique(range(4)) + leaf_edges + [(0, 10), (10, 11)]
    core = find_core_members(edge_frame(spark, edges), 3)
    assert collect_by_id(core.frame, "degree") == dict.fromkeys(range(4), 3)


def test_core_members_with_single_task_and_distributed_scopes(spark):
    graphs = {
        1: [(7, 8)],
        2: [(1, 2), (2, 1)],
        3: clique(range(4)) + path([3, 4, 5]),
        4: [(1, 1)],
    }
    scoped_edges = [(k, *edge) for k, edges in graphs.items() for edge in edges]
    edges = save(frame(spark, scoped_edges, "k long, src long, dst long"))
    assert rows(find_core_members_by_scope(edges, col("k"), ["k"]).frame) == multiset(
        (1, 7, 1, 7),
        (1, 8, 1, 7),
        (2, 1, 2, 1),
        (2, 2, 2, 1),
        *((3, v, 3, 0) for v in range(4)),
    )


def test_bipartite_peeling(spark):
    memberships = [
        (group, person) for group in (1, 2, 3) for person in range(group, group + 6)
    ]
    result = variants.compute_bipartite_core(
        frame(spark, memberships, "group_id long, id long"), 5, 2
    )
    expected = [(group, person) for group, person in memberships if 2 <= person <= 7]
    assert rows(result.select("group_id", "id")) == multiset(*expected)


def test_blocks_cover_all_vertices_fit_task_limit_and_colocate_small_components(spark):
    small_components = [path(range(start, start + 3)) for start in range(0, 50, 10)]
    edges = sum(small_components, path(range(100, 130))) + [
        (100, leaf) for leaf in range(200, 220)
    ]
    assignments = cut_into_blocks(edge_frame(spark, edges)).frame
    assert collect_by_id(assignments, "degree") == brute_force.degrees(edges)
    block_loads = assignments.groupBy("block").agg(
        expr("sum(degree) AS load"), collect_list("id")
    )
    assert [ids for _, _, ids in block_loads.where("load > 12").collect()] == [[100]]
    block_by_id = collect_by_id(assignments, "block")
    assert all(
        block_by_id[src] == block_by_id[dst]
        for component in small_components
        for src, dst in component
    )


def test_long_path_with_shuffled_ids_peels_in_few_passes_and_is_partitioned_once(
    spark, monkeypatch
):
    edges = clique(range(5)) + path(
        [0, *random.Random(0).sample(range(10, 3010), 3000)]
    )
    monkeypatch.setattr(
        blocks, "cut_into_blocks", partition_spy := Mock(wraps=cut_into_blocks)
    )
    with settings(spark, {TASK_ROWS: 1000, BROADCAST_ROWS: 5000}):
        peeling = Peeling(
            save(edge_frame(spark, edges)).frame, [DegreeConstraint("degree", 2)]
        )
        _, *states = peeling.passes(peeling.all_standing())
    assert len(states) <= 20 and partition_spy.call_count == 1
    assert collect_by_id(states[-1].frame, "degree") == dict.fromkeys(range(5), 4)


def test_removal_waves_for_component_exceeding_task_limit(spark):
    edges = path(range(20)) + path(range(30, 34)) + [(9, 9), (1, 2)]
    slacks = [
        (v, degree - 3 + (v > 2)) for v, degree in brute_force.degrees(edges).items()
    ]
    vertices = frame(spark, slacks, "id long, slack long")
    waves = layers.fall_times(vertices, len(slacks), edge_frame(spark, edges))
    anchored_edges = edges + [(vertex, -1) for vertex, _ in slacks if vertex > 2]
    order = brute_force.removal_order(anchored_edges, 3, pinned={-1})
    assert rows(waves) == multiset(
        *((v, wave, degree - 3) for v, (wave, degree) in order.items() if wave)
    )


HUB_AND_STRIP = (
    clique(range(5)) + strip(range(3, 14)) + [(0, leaf) for leaf in range(100, 130)]
)


def test_core_numbers_with_split_bands_and_preaggregated_hubs(spark):
    edges = HUB_AND_STRIP + [(0, 1), (0, 0), (100, 0)]
    core_numbers = compute_core_numbers(edge_frame(spark, edges)).frame
    assert collect_by_id(core_numbers, "core_number") == brute_force.core_numbers(edges)


def test_estimates_are_within_approximation_factor_and_independent_of_size_limits(
    spark,
):
    edges = edge_frame(spark, HUB_AND_STRIP)
    core_estimates = estimates.approx_core_numbers(edges)
    actual = collect_by_id(core_estimates, "core_estimate")
    exact = brute_force.core_numbers(HUB_AND_STRIP)
    assert actual != exact
    assert all(exact[v] / 1.5 <= actual[v] <= exact[v] * 1.5 for v in exact)
    assert core_estimates.where("core_estimate > degree").isEmpty()
    approx_core = rows(estimates.approx_k_core(edges, 3, tolerance=0.1))
    assert approx_core.total() > len(brute_force.core(HUB_AND_STRIP, 3))
    with settings(spark, {TASK_ROWS: 10**6, BROADCAST_ROWS: 10**6}):
        assert rows(estimates.approx_core_numbers(edges)) == rows(core_estimates)
        assert rows(estimates.approx_k_core(edges, 3, tolerance=0.1)) == approx_core
