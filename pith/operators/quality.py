"""Data quality checks for a loaded graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from pith.functions.endpoints import explode_endpoints
from pith.graph import Graph
from pith.operators.edges import collapse_edges


def build_quality_report(graph: Graph) -> DataFrame:
    """Count unlisted, isolated and duplicate vertices, self-loops and duplicate pairs in one row."""
    listed = graph.vertices.groupBy("id").agg(
        count("*").alias("n_rows"), expr("min(name) != max(name) AS conflicting")
    )
    endpoints = (
        graph.edges.select(explode_endpoints())
        .distinct()
        .withColumn("linked", lit(True))
    )
    vertex_stats = listed.join(endpoints, "id", "full").selectExpr(
        "count(*) AS n_vertices",
        "count_if(n_rows IS NULL) AS n_unlisted",
        "count_if(linked IS NULL) AS n_isolated",
        "count_if(n_rows > 1) AS n_repeated_ids",
        "count_if(conflicting) AS n_name_conflicts",
    )
    edge_stats = collapse_edges(graph.edges).selectExpr(
        "sum(multiplicity) AS n_edges",
        "sum(multiplicity) FILTER (WHERE src = dst) AS n_loops",
        "count_if(multiplicity > 1) AS n_repeated_pairs",
    )
    stats = vertex_stats.unionByName(edge_stats, allowMissingColumns=True)
    report = stats.selectExpr(*(f"coalesce(max({c}), 0) AS {c}" for c in stats.columns))
    return report.withColumn("is_multigraph", expr("n_repeated_pairs > 0"))
