"""Core decomposition queries on the stored graph, covering all values of k."""

from pyspark.sql import DataFrame, SparkSession

from pith.operators import layers, shells
from pith.operators.hierarchy import NestedCores
from pith.sources.tables import load_edges, load_graph, load_list


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's degree and core number (the highest k whose k-core contains it)."""
    return shells.all_core_numbers(load_graph(spark, data_dir))


def innermost_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices of the non-empty k-core with the highest k."""
    return shells.find_innermost_core(load_graph(spark, data_dir))


def shell_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges by the core numbers of their two endpoints."""
    return shells.compute_shell_mixing(load_edges(spark, data_dir))


def onion_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's onion decomposition layer, a finer ordering than core number."""
    return layers.compute_onion_layers(load_edges(spark, data_dir))


def core_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each k-core and of its largest component."""
    return NestedCores.of(load_edges(spark, data_dir)).profile()


def core_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree of k-core components, which shrink and split as k increases."""
    return NestedCores.of(load_edges(spark, data_dir)).hierarchy()


def community_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected k-core with the highest k containing each ``watch`` vertex."""
    watchlist = load_list(spark, data_dir, "watch")
    return NestedCores.of(load_edges(spark, data_dir)).communities(watchlist)
