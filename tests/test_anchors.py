"""Test that anchor candidates are evaluated using only the edges outside the k-core."""

from unittest.mock import Mock

from pith.operators import selection
from tests.helpers import multiset, clique, edge_frame, rows, strip


def test_anchor_evaluation_excludes_core_edges(spark, monkeypatch):
    tail_edges = strip([0, 1, *range(100, 106)])
    monkeypatch.setattr(selection, "peel", peel_spy := Mock(wraps=selection.peel))
    anchors_df = selection.choose_anchors(
        edge_frame(spark, clique(range(30)) + tail_edges), 3, budget=1
    )
    assert rows(anchors_df) == multiset((105, 1, 5, 5))
    assert max(call.args[0].count() for call in peel_spy.call_args_list) <= len(
        tail_edges
    )
