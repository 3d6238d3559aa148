"""A persisted core number table, updated incrementally for each ``EdgeStore`` version."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from pith.jobs.edge_store import EdgeStore
from pith.operators.core_numbers import compute_core_numbers
from pith.operators.degrees import compute_degrees
from pith.operators.edges import to_arcs_with_endpoint_values
from pith.plans.joins import join_both_ends
from pith.plans.scratch import Saved, save, short_lived_scratch
from pith.sources.versioned import KeyedTable


class CoreNumberStore:
    """Maintains (id, core_number) to match a full recompute, upserting only changed vertices."""

    def __init__(self, spark: SparkSession, path: str, edge_store: EdgeStore):
        self._edge_store = edge_store
        self._table = KeyedTable(
            spark, path, "id long, old_core long, new_core long", ["id"]
        )

    def update(self, version: int) -> DataFrame:
        """Apply all pending edge store versions up to and including ``version``. Idempotent.

        Returns (id, old_core, new_core) for the vertices whose core number changed in that version.
        """
        for pending_version in range(self._table.next_version(), version + 1):
            with short_lived_scratch():
                self._table.upsert(self._moves(pending_version), pending_version)
        return self._table.changed_in(version)

    def read(self) -> DataFrame:
        """Return (id, core_number) for every vertex with at least one edge."""
        return (
            self._table.read()
            .where("new_core > 0")
            .selectExpr("id", "new_core AS core_number")
        )

    def _moves(self, version: int) -> DataFrame:
        edges = save(self._edge_store.edges(version).select("src", "dst")).frame
        if version == 0:
            initial_cores = compute_core_numbers(edges).frame
            return initial_cores.selectExpr(
                "id", "0L AS old_core", "core_number AS new_core"
            )
        old_cores = self._table.read(before=version).selectExpr(
            "id", "new_core AS old_core"
        )
        vertices = save(compute_degrees(edges).join(old_cores, "id", "full").fillna(0))
        added_edges = self._edge_store.flipped_in(version).where("present")
        new_cores = compute_core_numbers(
            edges, _upper_bounds_after_insert(added_edges, vertices)
        )
        return (
            vertices.frame.join(new_cores.lookup("id", "core_number"), "id", "left")
            .selectExpr("id", "old_core", "coalesce(core_number, 0) AS new_core")
            .where("old_core != new_core")
        )


def _upper_bounds_after_insert(added_edges: DataFrame, vertices: Saved) -> DataFrame:
    """Compute upper bounds on the new core numbers.

    ``vertices`` holds (id, degree, old_core) rows with the updated degrees.

    Consider the vertex of a new k-core that was peeled first in the old graph. Its number of old
    edges inside that core is at most its old core number, so k is at most that number plus its
    added edges to vertices with an equal or higher old core number. Every other vertex in the core
    had an old core number at least as high. After a small change the bounds are nearly tight, and
    with only removals they reduce to the old core numbers, capped by the new degrees.
    """
    old_cores = vertices.lookup("id", "old_core")
    gains = (
        to_arcs_with_endpoint_values(
            join_both_ends(added_edges, old_cores), ["old_core"]
        )
        .where("neighbour_old_core >= old_core")
        .groupBy("id", "old_core")
        .agg(count("*").alias("gain"))
    )
    shell_bounds = (
        gains.union(vertices.frame.selectExpr("id", "old_core", "0"))
        .groupBy("old_core")
        .agg(expr("old_core + max(gain) AS reach"))
    )
    # The unpartitioned window is safe: there is one row per distinct old core number, and a graph
    # with E edges has fewer than 2 * sqrt(E) of those.
    bounds = save(
        shell_bounds.withColumn(
            "ceiling", F.max("reach").over(Window.orderBy("old_core"))
        )
    )
    return (
        vertices.frame.where("degree > 0")
        .join(bounds.lookup(), "old_core")
        .selectExpr("id", "degree", "least(degree, ceiling) AS core_number")
    )
