"""Structural queries on the stored graph's cores: triangles, cliques, influence and communities."""

from pyspark.sql import DataFrame, SparkSession

from pith.operators import cliques, communities, influence
from pith.sources.tables import load_edges


def core_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure local clustering around each vertex of the largest connected 3-core."""
    return cliques.core_triangles(load_edges(spark, data_dir), k=3)


def maximal_cliques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every maximal clique of at least four vertices as comma-separated ids."""
    cliques_df = cliques.maximal_cliques(load_edges(spark, data_dir), min_size=4)
    return cliques_df.selectExpr(
        "array_join(CAST(members AS array<string>), ',') AS members",
        "bigint(size(members)) AS n_vertices",
    )


def core_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each vertex in the largest connected 3-core, to within 0.1%."""
    return influence.core_influence(load_edges(spark, data_dir), k=3)


def core_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the largest connected 3-core into connected communities of high modularity."""
    return communities.core_communities(load_edges(spark, data_dir), k=3)
