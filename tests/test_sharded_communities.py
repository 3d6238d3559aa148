"""Community detection in a core that exceeds the size limits."""

import pytest

from pith.operators.communities import core_communities
from pith.plans.sizing import BROADCAST_ROWS, TASK_ROWS
from tests.helpers import (
    edge_frame,
    rows,
    settings,
    random_multigraph,
    random_hub_multigraph,
)


def test_sharded_communities_match_join_based_communities(spark, forbid):
    edges = random_hub_multigraph(seed=11, n_vertices=400, n_edges=1500)
    bridges = [
        (a, b) for (a, _), (_, b) in zip(random_multigraph(seed=11)[:20], edges[::-1])
    ]
    edges_df = edge_frame(spark, edges + bridges)
    expected = rows(core_communities(edges_df, 3))
    forbid("communities.largest_core_edges", "communities.label_components")
    with settings(spark, {TASK_ROWS: 600, BROADCAST_ROWS: 200}):
        assert rows(core_communities(edges_df, 3)) == expected


@pytest.mark.usefixtures("small_limits")
def test_large_graph_without_core_has_no_communities(spark):
    pairs = edge_frame(spark, [(n, -n) for n in range(1, 2600)])
    assert not rows(core_communities(pairs, 3))
