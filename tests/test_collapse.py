"""Test collapser selection on graphs that exceed the size limits."""

from collections import Counter

from pith.operators.cores import labelled_core
from pith.operators.selection import choose_collapsers
from pith.plans.sizing import TASK_ROWS
from tests import brute_force
from tests.helpers import (
    multiset,
    collect_by_id,
    clique,
    edge_frame,
    rows,
    settings,
    strip,
    random_hub_multigraph,
)


def scores(edges, k):
    """Compute each cluster's score from scratch, in fixed point (one core vertex = 10**6)."""
    core = brute_force.core(edges, k)
    non_loop_edges = [
        edge for edge in brute_force.induced_edges(edges, core) if edge[0] != edge[1]
    ]
    arc_counts = Counter(arc for edge in non_loop_edges for arc in (edge, edge[::-1]))
    impacts = {(u, v): n / (core[v] - k + 1) for (u, v), n in arc_counts.items()}
    critical_arcs = {arc for arc, impact in impacts.items() if impact >= 1}
    cluster = brute_force.components(
        [arc for arc in critical_arcs if arc[::-1] in critical_arcs], core
    )
    base_scores = Counter(
        {
            cluster_id: size * 10**6
            for cluster_id, size in Counter(cluster.values()).items()
        }
    )
    for (u, _), impact in impacts.items():
        base_scores[cluster[u]] += (
            int(500_000 * impact * impact + 0.5) if impact < 1 else 0
        )
    total_scores = Counter(base_scores)
    for src_cluster, dst_cluster in {
        (cluster[u], cluster[v]) for u, v in critical_arcs if cluster[u] != cluster[v]
    }:
        total_scores[src_cluster] += base_scores[dst_cluster]
    return total_scores


def expected_picks(edges, k, budget):
    def core_size_without(*ids):
        return len(
            brute_force.core([edge for edge in edges if set(ids).isdisjoint(edge)], k)
        )

    collapsers = []
    for rank in range(1, budget + 1):
        top_candidates = sorted(
            (-score, cluster_id) for cluster_id, score in scores(edges, k).items()
        )[:8]
        best_vertex = min(
            (cluster_id for _, cluster_id in top_candidates), key=core_size_without
        )
        collapsers.append(
            (best_vertex, rank, core_size_without() - core_size_without(best_vertex))
        )
        edges = [edge for edge in edges if best_vertex not in edge]
    return multiset(
        *(
            (*collapser, sum(loss for _, _, loss in collapsers))
            for collapser in collapsers
        )
    )


def test_collapsers_match_reference_without_copying_core(spark, small_limits, forbid):
    forbid("blocks.cut_into_blocks", "collapse.Peeling")
    edges = random_hub_multigraph(seed=1)
    assert rows(choose_collapsers(edge_frame(spark, edges), 3, 4)) == expected_picks(
        edges, 3, 4
    )


def test_candidate_evaluation_runs_long_cascade_to_completion(spark):
    edges = clique(range(6)) + strip([0, 1, *range(100, 160)]) + [(159, 2)]
    with settings(spark, {TASK_ROWS: 1000}):
        collapsers_df = choose_collapsers(edge_frame(spark, edges), 3, 2)
    assert rows(collapsers_df) == expected_picks(edges, 3, 2)


def test_large_core_is_peeled_and_labelled_without_edge_joins(
    spark, small_limits, forbid
):
    forbid("peeling.Peeling.without", "components.contract")
    edges = random_hub_multigraph(seed=2)
    actual_core = labelled_core(edge_frame(spark, edges), 4)
    expected_core = brute_force.core(edges, 4)
    core_edges = brute_force.induced_edges(edges, expected_core)
    assert collect_by_id(actual_core.members.frame, "degree") == expected_core
    assert collect_by_id(
        actual_core.members.frame, "component"
    ) == brute_force.components(core_edges)
    assert rows(actual_core.edges.select("src", "dst")) == multiset(*core_edges)
