"""Core queries on the stored graph, each for a fixed threshold."""

from pyspark.sql import DataFrame, SparkSession

from pith.operators import (
    baskets,
    cores,
    groups,
    layers,
    resilience,
    selection,
    variants,
)
from pith.sources.tables import load_edges, load_graph, load_list, load_table


def k_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices and edges of the full 3-core."""
    return cores.k_core(load_graph(spark, data_dir), k=3).rows()


def largest_k_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices and edges of the 3-core's largest component."""
    return cores.largest_k_core(load_graph(spark, data_dir), k=3).rows()


def copurchase_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest connected 3-core of same-brand parts that were ordered together."""
    lineitem, part = (
        load_table(spark, data_dir, name) for name in ("lineitem", "part")
    )
    return baskets.copurchase_core(lineitem, part, k=3).rows()


def core_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size rank and summary statistics of each 5-core component."""
    return cores.summarize_core_components(load_edges(spark, data_dir), k=5)


def core_corona(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices of degree exactly 3 within the 3-core, labelled by connected cluster."""
    return cores.find_core_corona(load_edges(spark, data_dir), k=3)


def peeling_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's removal round and remaining degree when peeling to the 4-core."""
    return layers.peeling_rounds(load_graph(spark, data_dir), k=4)


def core_periphery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's placement relative to the 3-core and its hop distance from it."""
    return layers.core_periphery(load_graph(spark, data_dir), k=3)


def group_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest connected 3-core within each group."""
    members = load_table(spark, data_dir, "group_members")
    return groups.find_group_cores(load_edges(spark, data_dir), members, k=3)


def group_core_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each group's induced subgraph is a connected 3-core."""
    members = load_table(spark, data_dir, "group_members")
    return groups.audit_group_cores(load_edges(spark, data_dir), members, k=3)


def ego_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the 2-core components among the neighbours of each ``watch`` vertex."""
    return groups.ego_cores(
        load_edges(spark, data_dir), load_list(spark, data_dir, "watch"), k=2
    )


def core_after_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of removing the ``blocked`` vertices on each member of the 3-core."""
    blocked = load_list(spark, data_dir, "blocked")
    return resilience.compute_removal_impact(load_edges(spark, data_dir), blocked, k=3)


def anchored_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 3-core with the ``anchor`` vertices retained regardless of degree."""
    anchors = load_list(spark, data_dir, "anchor")
    return resilience.anchored_core(load_edges(spark, data_dir), anchors, k=3)


def choose_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 anchors to keep as many other vertices as possible in the 3-core."""
    return selection.choose_anchors(load_edges(spark, data_dir), k=3, budget=20)


def choose_collapsers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 10 vertices whose combined removal would shrink the 3-core the most."""
    return selection.choose_collapsers(load_edges(spark, data_dir), k=3, budget=10)


def multilayer_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the core with minimum degree 2 in both the ``friend`` and ``message`` layers."""
    edges = load_table(spark, data_dir, "graph_edges")
    return variants.compute_multilayer_core(edges, layers=["friend", "message"], k=2)


def weighted_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the core with minimum weighted degree 6, giving closer relations more weight."""
    weights = {"payment": 3, "friend": 2, "message": 1, "follow": 1}
    edges = load_table(spark, data_dir, "graph_edges")
    return variants.compute_weighted_core(edges, weights, min_strength=6)


def relation_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest connected 3-core for each relation type."""
    return variants.compute_relation_cores(
        load_table(spark, data_dir, "graph_edges"), k=3
    )


def directed_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the directed core with minimum in-degree 2 and minimum out-degree 2."""
    return variants.compute_directed_core(
        load_edges(spark, data_dir), min_in=2, min_out=2
    )


def bipartite_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bipartite core with at least 10 members per group and 2 groups per member."""
    members = load_table(spark, data_dir, "group_members")
    return variants.compute_bipartite_core(members, min_members=10, min_groups=2)
