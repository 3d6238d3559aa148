"""Reports on k-shells, the sets of vertices that share a core number."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, greatest, least

from pith.graph import Graph
from pith.operators.components import label_components
from pith.operators.core_numbers import (
    compute_core_numbers,
    compute_core_numbers_and_edge_counts,
    find_innermost_members,
)
from pith.operators.edges import canonicalize_edges, get_induced_edges
from pith.operators.vertices import restrict_vertices, with_isolated, with_names
from pith.plans.joins import join_both_ends
from pith.plans.scratch import save


def all_core_numbers(graph: Graph) -> DataFrame:
    """Return (id, degree, core_number) per vertex, with both metrics 0 for isolated vertices."""
    core_numbers_df = compute_core_numbers(canonicalize_edges(graph.edges)).frame
    return with_isolated(core_numbers_df, graph.vertices).fillna(
        0, ["degree", "core_number"]
    )


def compute_shell_mixing(edges: DataFrame) -> DataFrame:
    """Count edges within and between shells, returning (low_core, high_core, n_edges)."""
    core_numbers, edge_counts = compute_core_numbers_and_edge_counts(edges)
    if edge_counts is None:
        core_pairs_df = join_both_ends(edges, core_numbers.lookup("id", "core_number"))
        n_edges = count("*")
    else:
        core_pairs_df = edge_counts.frame
        n_edges = expr("sum(n_ends) div 2")
    core_cols = "src_core_number", "dst_core_number"
    grouped = core_pairs_df.groupBy(
        least(*core_cols).alias("low_core"), greatest(*core_cols).alias("high_core")
    )
    return grouped.agg(n_edges.alias("n_edges"))


def find_innermost_core(graph: Graph) -> DataFrame:
    """Return the vertices of the highest non-empty k-core as (id, name, k, component, degree)."""
    edges = canonicalize_edges(graph.edges.select("src", "dst"))
    k, members = find_innermost_members(edges)
    component_labels = label_components(
        save(get_induced_edges(edges, members.lookup())).frame
    )
    named_members_df = with_names(
        component_labels.frame, restrict_vertices(graph.vertices, members.lookup())
    )
    return named_members_df.selectExpr(
        "id", "name", f"{k}L AS k", "component", "degree"
    )
