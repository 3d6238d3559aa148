"""Structural features of vertices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from pith.functions.endpoints import explode_endpoints
from pith.graph import Graph
from pith.operators.components import (
    can_propagate_labels,
    label_graph,
    labels_from_edge_counts,
    with_component_size,
)
from pith.operators.core_numbers import compute_core_numbers_and_edge_counts
from pith.operators.edges import canonicalize_edges
from pith.operators.rules import WARMUP_STEPS, PropagateLabels
from pith.operators.shards import Shards
from pith.operators.vertices import with_isolated
from pith.plans.scratch import save, short_lived_scratch

STRUCTURAL_FEATURES = ["degree", "core_number", "component_size"]

# Enough steps to leave few edges between different labels. The value does not affect the result.
_PROPAGATION_STEPS = WARMUP_STEPS + 12


def compute_structural_features(graph: Graph) -> DataFrame:
    """Compute and materialise one (id, degree, core_number, component_size) row per vertex."""
    with short_lived_scratch() as retain:
        features = with_component_size(_compute_core_numbers_and_components(graph))
        filled = features.select("id", *STRUCTURAL_FEATURES).fillna(
            0, ["degree", "core_number"]
        )
        return retain(save(filled)).frame


def _compute_core_numbers_and_components(graph: Graph) -> DataFrame:
    """Return (id, degree, core_number, component) rows. Large graphs reuse the shards for both."""
    edges = canonicalize_edges(graph.edges)

    def propagate_labels(shards: Shards) -> list[str]:
        if not can_propagate_labels(edges.select(explode_endpoints())):
            return []
        shards.run(PropagateLabels(), _PROPAGATION_STEPS)
        return ["leader"]

    core_numbers, edge_counts = compute_core_numbers_and_edge_counts(
        edges, propagate_labels
    )
    if "leader" not in core_numbers.frame.columns:
        return label_graph(graph).frame.join(
            core_numbers.lookup("id", "core_number"), "id", "left"
        )
    vertices = with_isolated(
        labels_from_edge_counts(edge_counts.frame, core_numbers).frame, graph.vertices
    )
    return save(vertices.withColumn("component", coalesce("component", "id"))).frame
