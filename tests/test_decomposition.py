"""Tests for core decomposition and nested cores."""

import pytest

from pith import NestedCores
from pith.operators.core_numbers import compute_core_numbers, iterate_upper_bounds
from pith.plans.sizing import TASK_ROWS
from tests import brute_force
from tests.helpers import (
    multiset,
    collect_by_id,
    clique,
    edge_frame,
    id_frame,
    path,
    rows,
    settings,
    strip,
    random_multigraph,
)


@pytest.mark.parametrize("seed, n_vertices, n_edges", [(3, 30, 200), (4, 190, 500)])
def test_core_numbers_match_brute_force_on_random_multigraphs(
    spark, seed, n_vertices, n_edges
):
    edges = random_multigraph(seed, n_vertices, n_edges)
    core_numbers = compute_core_numbers(edge_frame(spark, edges)).frame
    assert collect_by_id(core_numbers, "core_number") == brute_force.core_numbers(edges)


def test_long_chains_in_band_exceeding_task_limit_converge_in_few_passes(spark):
    edges = clique(range(7))
    for start in range(100, 2100, 100):
        edges += strip([0, 1, *range(start, start + 60)])
    with settings(spark, {TASK_ROWS: 500}):
        states = list(iterate_upper_bounds(edge_frame(spark, edges)))
    assert len(states) <= 8
    assert collect_by_id(states[-1].frame, "core_number") == brute_force.core_numbers(
        edges
    )


def test_nested_cores_handle_component_splits_and_core_number_gaps(spark):
    edges = clique([5, 6, 7, 8]) + path([8, 2, 3, 10]) + [(10, 11)] * 6 + [(1, 2)]
    nested_cores = NestedCores.of(edge_frame(spark, edges))
    assert rows(nested_cores.hierarchy()) == multiset(
        (1, 1, None, 9, 16),
        (2, 2, 1, 8, 15),
        (3, 5, 2, 4, 6),
        (3, 10, 2, 2, 6),
        *((k, 10, 10, 2, 6) for k in (4, 5, 6)),
    )
    assert rows(nested_cores.profile().where("k IN (3, 5)")) == multiset(
        (3, 6, 12, 2, 5, 4, 6), (5, 2, 6, 1, 10, 2, 6)
    )
    assert rows(
        nested_cores.communities(id_frame(spark, [3, 3, 11, 99, None]))
    ) == multiset((3, 2, 2, 8, 15), (11, 6, 10, 2, 6), (99, 0, None, 0, 0))


def test_profile_of_high_multiplicity_edge_has_one_row_per_k(spark):
    edges = spark.range(250_001).selectExpr("1L AS src", "2L AS dst")
    summary = (
        NestedCores.of(edges)
        .profile()
        .selectExpr("count(*)", "count(DISTINCT k)", "max(k)")
    )
    assert rows(summary) == multiset((250_001, 250_001, 250_001))
