"""Test k-core variants and reports on small graphs with hand-computed expected results."""

from datetime import timedelta

from pith.operators import changes, cores, groups, layers, variants, weekly
from tests.helpers import (
    MONDAY,
    MINUTES_PER_WEEK,
    multiset,
    clique,
    cycle,
    edge_frame,
    make_event,
    event_frame,
    frame,
    path,
    rows,
)


def relation_edge_frame(spark, **edges_by_rel):
    labelled_edges = [
        (*edge, rel) for rel, edges in edges_by_rel.items() for edge in edges
    ]
    return frame(
        spark, [*labelled_edges, (1, 9, None)], "src long, dst long, rel string"
    )


def test_weighted_core_applies_relation_weights(spark):
    edges_df = relation_edge_frame(
        spark, heavy=[(1, 2)], light=[(2, 3), (3, 4), (2, 2)], other=clique([3, 4, 5])
    )
    core_df = variants.compute_weighted_core(
        edges_df, {"heavy": 3, "light": 1}, min_strength=3
    )
    assert rows(core_df) == multiset((1, 3), (2, 5))


def test_keeps_largest_core_component_per_relation(spark):
    edges_df = relation_edge_frame(
        spark, a=cycle([1, 2, 3]) + cycle([4, 5, 6, 7]), b=[(2, 2), (1, 1)], c=[(1, 2)]
    )
    expected = multiset(*(("a", vertex, 2) for vertex in (4, 5, 6, 7)), ("b", 1, 2))
    assert rows(variants.compute_relation_cores(edges_df, 2)) == expected


def test_multilayer_core_is_smaller_than_intersection_of_layer_cores(spark):
    shared_edges = cycle([1, 2, 3])
    edges_df = relation_edge_frame(
        spark,
        a=shared_edges + cycle([4, 5, 6]),
        b=[*shared_edges, (1, 1), *cycle([4, 5, 7])],
    )
    assert rows(variants.compute_multilayer_core(edges_df, "ab", 2)) == multiset(
        (1, 2, 4), (2, 2, 2), (3, 2, 2)
    )


def test_directed_core_requires_cycle(spark):
    edges_df = edge_frame(
        spark, cycle([1, 2, 3]) + clique([3, 4, 5]) + [(6, 6), (6, 1)]
    )
    assert rows(variants.compute_directed_core(edges_df, 1, 1)) == multiset(
        (1, 2, 1), (2, 1, 1), (3, 1, 1), (6, 1, 2)
    )


def test_corona_of_two_cycles_with_shared_vertex(spark):
    edges_df = edge_frame(spark, cycle([0, 1, 2]) + cycle([0, 3, 4, 5]) + [(5, 6)])
    assert rows(cores.find_core_corona(edges_df, 2)) == multiset(
        (1, 1, 2), (2, 1, 2), (3, 3, 3), (4, 3, 3), (5, 3, 3)
    )


def test_onion_layers_of_bowtie_graph_with_pendant_path(spark):
    edges_df = edge_frame(spark, cycle([0, 1, 2]) + cycle([0, 3, 4]) + path([4, 5, 6]))
    outer_vertex_rows = [(vertex, 2, 1, 3) for vertex in (1, 2, 3, 4)]
    assert rows(layers.compute_onion_layers(edges_df)) == multiset(
        (6, 1, 1, 1), (5, 1, 2, 2), *outer_vertex_rows, (0, 2, 2, 4)
    )


def test_group_audit_fails_for_low_degree_member_or_disconnected_group(spark):
    edges_df = edge_frame(spark, cycle([1, 2, 3]) + [(4, 4), (3, 5)])
    members = {10: [1, 2, 3, 3, None], 11: [1, 2, 3, 4], 12: [2, 3, 5, 99]}
    members_df = frame(
        spark, [(g, v) for g in members for v in members[g]], "group_id long, id long"
    )
    assert rows(groups.audit_group_cores(edges_df, members_df, 2)) == multiset(
        (10, 3, 3, 0, 1, True), (11, 4, 4, 0, 2, False), (12, 4, 2, 3, 2, False)
    )


def test_week_without_events_resets_tenure_streak(spark):
    additions = [(0, 1, 1), (1, 1, 1), (1, 2, 2), (3, 1, 1), (3, 1, 2)]
    events = [
        make_event(n, "add", *edge, minute=week * MINUTES_PER_WEEK)
        for n, (week, *edge) in enumerate(additions)
    ]
    week_starts = [MONDAY.date() + timedelta(weeks=week) for week in range(4)]
    assert rows(weekly.compute_core_tenure(event_frame(spark, events), 2)) == multiset(
        (1, 3, 2, week_starts[0], week_starts[3]),
        (2, 1, 1, week_starts[1], week_starts[1]),
    )


def test_lineage_tracks_merged_removed_and_new_components(spark):
    edges_df = edge_frame(
        spark, cycle([1, 2, 3]) + cycle([4, 5, 6]) + cycle([7, 8, 9, 10])
    )
    events_df = event_frame(
        spark,
        [
            make_event(1, "add", 3, 4),
            make_event(2, "remove", 8, 7),
            make_event(3, "add", 0, 0),
        ],
    )
    assert rows(changes.core_component_lineage(edges_df, events_df, 2)) == multiset(
        (1, 1, 3), (4, 1, 3), (7, None, 4), (None, 0, 1)
    )
