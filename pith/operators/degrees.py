"""Vertex degrees, and single-pass reports derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, expr, lit, row_number

from pith.errors import require_positive
from pith.functions.endpoints import explode_endpoints
from pith.graph import Graph
from pith.operators.edges import to_arcs
from pith.operators.vertices import restrict_vertices, with_names
from pith.plans.scratch import save


def compute_degrees(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one (id, degree) row per endpoint."""
    endpoints = edges.select(*scope, explode_endpoints())
    return endpoints.groupBy(*scope, "id").agg(count("*").alias("degree"))


def compute_all_degrees(graph: Graph) -> DataFrame:
    """Return one (id, degree) row per vertex, with degree 0 for isolated vertices."""
    endpoints = graph.edges.select(explode_endpoints(), lit(1).alias("ends"))
    vertices = graph.vertices.select("id", lit(0).alias("ends"))
    return endpoints.union(vertices).groupBy("id").agg(F.sum("ends").alias("degree"))


def min_degree(edges: DataFrame, k: int) -> DataFrame:
    """Return the (id, degree) rows with degree at least ``k``, a superset of the k-core."""
    require_positive(k=k)
    return compute_degrees(edges).where(col("degree") >= k)


def survivor_counts(graph: Graph, k: int) -> DataFrame:
    """Return one row with the vertex count, how many have degree at least ``k``, and whether all do."""
    require_positive(k=k)
    counts = compute_all_degrees(graph).agg(
        count("*").alias("n_vertices"),
        count_if(col("degree") >= k).alias("n_survivors"),
    )
    return counts.withColumn("is_core", expr("n_vertices = n_survivors"))


def compute_degree_distribution(graph: Graph) -> DataFrame:
    """For each distinct degree, count the vertices with exactly and with at least that degree."""
    histogram = (
        compute_all_degrees(graph).groupBy("degree").agg(count("*").alias("n_vertices"))
    )
    # Degrees sum to 2E, so the unpartitioned window holds at most 2 * sqrt(E) + 1 rows.
    cumulative_window = Window.orderBy(desc("degree"))
    return histogram.withColumn(
        "n_at_least", F.sum("n_vertices").over(cumulative_window)
    )


def find_top_hubs(graph: Graph, n_hubs: int) -> DataFrame:
    """Return the highest-degree vertices with distinct neighbour counts, breaking ties by lowest id."""
    require_positive(n_hubs=n_hubs)
    order = [desc("degree"), asc("id")]
    top_vertices = compute_degrees(graph.edges).orderBy(*order).limit(n_hubs)
    hubs = save(
        top_vertices.withColumn("hub_rank", row_number().over(Window.orderBy(*order)))
    )
    ids = hubs.lookup("id")
    neighbours = restrict_vertices(to_arcs(graph.edges), ids).distinct()
    counts = neighbours.groupBy("id").agg(
        expr("count_if(neighbour != id) AS n_neighbours")
    )
    named_hubs = with_names(
        counts.join(hubs.lookup(), "id"), restrict_vertices(graph.vertices, ids)
    )
    return named_hubs.selectExpr(
        "id", "bigint(hub_rank) AS hub_rank", "name", "degree", "n_neighbours"
    )
