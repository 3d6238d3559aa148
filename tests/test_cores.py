"""Tests for peeling, connected components and the largest connected k-core."""

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from pith import (
    Graph,
    MultigraphError,
    k_core,
    largest_component,
    largest_k_core,
    undirected_edges,
)
from pith.operators import degrees, groups, layers, resilience, weekly
from pith.operators.components import filter_to_largest_component, label_components
from pith.operators.cores import summarize_core_components, labelled_core
from pith.operators.peeling import Peeling, DegreeConstraint
from tests import brute_force
from tests.helpers import (
    HIGHEST_ID,
    LOWEST_ID,
    multiset,
    collect_by_id,
    clique,
    cycle,
    edge_frame,
    event_frame,
    frame,
    make_graph,
    id_frame,
    collect_ids,
    path,
    rows,
    random_multigraph,
)

TRIANGLE_AND_STAR = clique([1, 2, 3]) + [(10, leaf) for leaf in range(11, 16)]
BRIDGED_CLIQUES = clique(range(1, 5)) + clique(range(6, 11)) + path([4, 5, 6])

LARGEST_CORES = {
    "peels_before_choosing": (TRIANGLE_AND_STAR, 2, [1, 2, 3]),
    "peeling_splits_the_graph": (BRIDGED_CLIQUES, 3, [6, 7, 8, 9, 10]),
    "vertices_count_not_edges": (
        clique(range(1, 5)) + cycle(range(5, 10)),
        2,
        [5, 6, 7, 8, 9],
    ),
    "lowest_id_breaks_a_tie": (
        clique([1, 2, 3]) + clique([HIGHEST_ID, 9, LOWEST_ID]),
        2,
        [LOWEST_ID, 9, HIGHEST_ID],
    ),
    "a_loop_counts_twice": ([(1, 1)], 2, [1]),
    "nothing_may_be_left": (path(range(9)), 2, []),
}


@pytest.mark.parametrize(
    "edges, k, expected", LARGEST_CORES.values(), ids=LARGEST_CORES
)
def test_largest_k_core(spark, edges, k, expected):
    result = largest_k_core(make_graph(spark, edges, [(77, "isolated")]), k)
    assert collect_ids(result.vertices) == expected
    expected_edges = brute_force.induced_edges(edges, expected)
    assert rows(result.edges) == multiset(
        *(tuple(sorted(edge)) for edge in expected_edges)
    )


def test_largest_k_core_preserves_names_and_edge_columns_and_is_idempotent(spark):
    vertices = frame(
        spark, [(1, "b"), (1, "a"), (1, None), (2, "")], "id long, name string"
    )
    edges = [(2, 1, "x"), (2, 3, None), (3, 1, "z"), (3, 4, "tail")]
    graph = Graph(vertices, frame(spark, edges, "src long, dst long, component string"))
    core = largest_k_core(graph, 2)
    assert rows(core.vertices) == multiset((1, "a"), (2, ""), (3, "default"))
    assert rows(core.edges) == multiset((1, 2, "x"), (2, 3, None), (1, 3, "z"))
    assert rows(largest_k_core(core.saved(), 2).rows()) == rows(core.rows())


def test_isolated_vertex_can_be_largest_component(spark):
    result = largest_component(make_graph(spark, [(5, 5)], [(9, "b"), (2, "a")]))
    assert rows(result.rows()) == multiset(("vertex", 2, "a", None, None))


@pytest.mark.parametrize("k", [3, 12])
def test_long_removal_cascade_takes_one_pass(spark, k):
    chain = [
        (vertex, vertex - offset)
        for vertex in range(30, 3000)
        for offset in range(1, k)
    ]
    peeling = Peeling(
        edge_frame(spark, clique(range(30)) + chain), [DegreeConstraint("degree", k)]
    )
    row_counts = [state.n_rows for state in peeling.passes(peeling.all_standing())]
    assert row_counts == [3000, 30]


def test_largest_core_per_scope_matches_brute_force_on_random_multigraphs(spark):
    graphs = {
        (seed, 2 + seed % 5): random_multigraph(seed, n_edges=20 + seed)
        for seed in range(100)
    }
    scoped_edges = [
        (*scope, *edge) for scope, edges in graphs.items() for edge in edges
    ]
    edges = frame(spark, scoped_edges, "seed long, k long, src long, dst long")
    scope = ["seed", "k"]
    largest_cores = filter_to_largest_component(
        labelled_core(edges, col("k"), scope).members, scope
    )
    assert rows(largest_cores.select(*scope, "id", "degree")) == Counter(
        (seed, k, *member)
        for seed, k in graphs
        for member in brute_force.largest_core(graphs[seed, k], k).items()
    )


def test_long_path_is_one_component(spark):
    ids = [i * 7919 % 5003 for i in range(5003)]
    labels = label_components(edge_frame(spark, path(ids))).frame
    assert collect_by_id(labels, "component") == dict.fromkeys(ids, 0)


def test_single_vertex_component_has_null_density(spark):
    summary = summarize_core_components(edge_frame(spark, [(1, 1), (2, 3), (3, 2)]), 2)
    assert rows(summary) == multiset((2, 1, 2, 2, 2, 2, 1.0), (1, 2, 1, 1, 2, 2, None))


@pytest.mark.parametrize(
    "repeat", [(1, 2), (2, 1), (3, 3)], ids=["exact", "reversed", "loop"]
)
def test_duplicate_edge_raises_multigraph_error(spark, repeat):
    with pytest.raises(
        MultigraphError, match=f"2 edges join {min(repeat)} and {max(repeat)}"
    ):
        undirected_edges(edge_frame(spark, [(1, 2), (3, 3), (2, 3), repeat]))


def test_null_endpoint_raises_instead_of_becoming_self_loop(spark):
    with pytest.raises(SparkRuntimeException, match="null endpoint"):
        k_core(make_graph(spark, [(None, 5)]), 2)


def test_null_vertex_id_raises(spark):
    graph = make_graph(spark, [(1, 2)], [(None, "nobody")])
    for action in (
        lambda: graph.assembled().vertices.collect(),
        lambda: largest_component(graph),
    ):
        with pytest.raises(SparkRuntimeException, match="null id"):
            action()


@pytest.mark.parametrize("k", [0, -1, 2.5, "3", None, True])
def test_k_is_validated_before_any_spark_job_runs(spark, k):
    graph = make_graph(spark, [])
    ids = id_frame(spark, [])
    events = event_frame(spark, [])
    calls = [
        (k_core, graph),
        (largest_k_core, graph),
        (degrees.min_degree, graph.edges),
        (degrees.survivor_counts, graph),
        (layers.peeling_rounds, graph),
        (layers.core_periphery, graph),
        (groups.ego_cores, graph.edges, ids),
        (resilience.anchored_core, graph.edges, ids),
        (weekly.weekly_cores, events),
    ]
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids(), default=-1)
    for operator, *inputs in calls:
        with pytest.raises(ValueError, match="k must be an integer"):
            operator(*inputs, k)
    assert max(get_job_ids(), default=-1) == last_job_id
