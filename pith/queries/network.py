"""Basic queries on the stored graph: edges, vertices, degrees and components."""

from pyspark.sql import DataFrame, SparkSession

from pith.operators import components, edges, quality, vertices
from pith.operators import degrees as degree_ops
from pith.plans.scratch import save
from pith.sources.tables import load_edges, load_graph, load_list, load_table


def _load_active_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return save(
        vertices.get_distinct_ids(load_list(spark, data_dir, "active"))
    ).lookup()


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edge row with its lower endpoint first."""
    return edges.canonicalize_edges(load_table(spark, data_dir, "graph_edges"))


def parallel_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertex pairs that have parallel edges, with their edge counts."""
    return edges.find_parallel_edges(load_edges(spark, data_dir))


def induced_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge rows whose endpoints are both in the ``active`` list."""
    active_ids = _load_active_ids(spark, data_dir)
    return edges.get_induced_edges(
        load_table(spark, data_dir, "graph_edges"), active_ids
    )


def restrict_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the vertex table to the ids in the ``active`` list."""
    active_ids = _load_active_ids(spark, data_dir)
    return vertices.restrict_vertices(
        load_table(spark, data_dir, "graph_vertices"), active_ids
    )


def build_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vertex with its name and whether it appears in the vertex table."""
    graph = load_graph(spark, data_dir)
    return vertices.get_all_vertices(graph.vertices, graph.edges)


def graph_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assembled graph's vertices and edges as a single DataFrame."""
    return load_graph(spark, data_dir).assembled().rows()


def graph_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the graph's data quality issues, for review before a long run."""
    return quality.build_quality_report(load_graph(spark, data_dir))


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree of every vertex that appears in an edge."""
    return degree_ops.compute_degrees(load_edges(spark, data_dir))


def min_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices of degree at least 3."""
    return degree_ops.min_degree(load_edges(spark, data_dir), k=3)


def survivor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices of degree at least 3 and report whether the graph is already a 3-core."""
    return degree_ops.survivor_counts(load_graph(spark, data_dir), k=3)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each degree, count the vertices with exactly that degree and with at least that."""
    return degree_ops.compute_degree_distribution(load_graph(spark, data_dir))


def top_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 vertices by degree."""
    return degree_ops.find_top_hubs(load_graph(spark, data_dir), n_hubs=100)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every vertex with the lowest id in its connected component."""
    return components.connected_components(load_graph(spark, data_dir))


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices in each connected component."""
    return components.component_sizes(connected_components(spark, data_dir))


def largest_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices and edges of the component with the most vertices."""
    return components.largest_component(load_graph(spark, data_dir)).rows()


def component_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices and edges of every component that contains a ``watch`` vertex."""
    watchlist_ids = load_list(spark, data_dir, "watch")
    return components.components_containing(
        load_graph(spark, data_dir), watchlist_ids
    ).rows("component")
