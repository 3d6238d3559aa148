"""The graph type shared by operators and jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pith.operators.edges import canonicalize_edges
from pith.operators.vertices import DEFAULT_NAME, get_all_vertices
from pith.plans.scratch import save


@dataclass(frozen=True)
class Graph:
    """A vertex table (id, name) and an edge table (src, dst, and any other columns).

    Operators accept raw graphs, which may have duplicate ids, endpoints missing from the vertex
    table and edges in either direction. Output graphs have one row per vertex and ``src <= dst``.
    """

    vertices: DataFrame
    edges: DataFrame

    def assembled(self, default_name: str = DEFAULT_NAME) -> "Graph":
        """Normalize to one named row per vertex, including edge endpoints, and ``src <= dst``."""
        vertices = get_all_vertices(self.vertices, self.edges, default_name).drop(
            "listed"
        )
        return Graph(vertices, canonicalize_edges(self.edges))

    def saved(self) -> "Graph":
        """Materialize the graph and return a copy backed by scratch tables.

        Iterative operators scan their input several times, so use this on a graph that comes from
        an expensive or non-deterministic plan rather than from stored tables.
        """
        return Graph(save(self.vertices).frame, save(self.edges).frame)

    def rows(self, *shared_cols: str) -> DataFrame:
        """Union vertices and edges as ``shared_cols`` followed by (kind, id, name, src, dst)."""
        vertices = self.vertices.select(
            *shared_cols, lit("vertex").alias("kind"), "id", "name"
        )
        edges = self.edges.select(*shared_cols, lit("edge").alias("kind"), "src", "dst")
        return vertices.unionByName(edges, allowMissingColumns=True)
