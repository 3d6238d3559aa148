"""Incremental updates to a k-core and its components after edge insertions and deletions.

If the graph fits in one task, nothing is peeled or labelled from scratch. All edges are scanned, but
only the part of the graph that the changes can affect is shuffled.

In a larger graph, finding that part and relabelling the core would each join all edges at both ends.
Recomputing the core and its labels in ``shards`` shuffles the edges only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from pith.functions.endpoints import explode_endpoints
from pith.operators.components import label_components
from pith.operators.cores import labelled_core
from pith.operators.edges import get_induced_edges
from pith.operators.peeling import Peeling, DegreeConstraint
from pith.operators.sharded_cores import should_shard_edges
from pith.plans.joins import join_both_ends, join_end
from pith.plans.scratch import Saved, as_lookup, save, short_lived_scratch

_IS_INNER = "(src_component IS NOT NULL AND dst_component IS NOT NULL)"


def update_core(edges: DataFrame, changes: DataFrame, old_core: Saved, k: int) -> Saved:
    """Return the (id, degree, component) rows of the k-core of ``edges``.

    ``old_core`` holds those rows for the graph before the (src, dst, present) ``changes``.
    """
    with short_lived_scratch() as keep:
        if should_shard_edges(edges):
            return keep(labelled_core(edges, k).members)
        labelled_changes = save(
            join_both_ends(changes, old_core.lookup("id", "component"), how="left"),
            n_reaching_out=expr(f"count_if(present AND NOT {_IS_INNER})"),
        )
        core_changes = labelled_changes.frame.where(_IS_INNER)
        degree_deltas = core_changes.select(
            explode_endpoints(), expr("IF(present, 1, -1)")
        )
        if labelled_changes.measures["n_reaching_out"]:
            candidate_edges = _find_reachable_edges(edges, labelled_changes, old_core)
            degree_deltas = degree_deltas.union(
                candidate_edges.select(explode_endpoints(), lit(1))
            )
        degrees_by_id = (
            old_core.frame.select("id", "degree").union(degree_deltas).groupBy("id")
        )
        core = Peeling(edges, [DegreeConstraint("degree", k)]).finish(
            degrees_by_id.agg(
                F.sum("degree").alias("degree"), lit(False).alias("pinned")
            )
        )
        invalidated = (
            core_changes.where("NOT present")
            .selectExpr("src_component AS component")
            .distinct()
        )
        intact = old_core.frame.join(
            as_lookup(invalidated, labelled_changes.n_rows), "component", "left_anti"
        )
        return keep(
            _relabel_components(
                edges, core, intact.selectExpr("id", "component AS node")
            )
        )


def _find_reachable_edges(
    edges: DataFrame, labelled_changes: Saved, old_core: Saved
) -> DataFrame:
    """Return the edges of non-core vertices reachable from a new edge without crossing the old core.

    Any other non-core vertex had the same support before the changes, so it cannot enter the core.
    """
    labelled_edges = join_both_ends(
        edges, old_core.lookup("id", "component"), how="left"
    )
    non_core_edges = save(labelled_edges.where(f"NOT {_IS_INNER}")).frame
    endpoints_expr = (
        "stack(2, src, src_component, dst, dst_component) AS (id, component)"
    )
    seeds = (
        labelled_changes.frame.where("present")
        .selectExpr(endpoints_expr)
        .where("component IS NULL")
        .select("id")
    )
    external_edges = non_core_edges.where(
        "src_component IS NULL AND dst_component IS NULL"
    )
    labels = label_components(external_edges.select("src", "dst"), vertices=seeds)
    seed_components = (
        labels.frame.join(seeds.distinct(), "id").select("component").distinct()
    )
    reachable = save(
        labels.frame.join(as_lookup(seed_components, labels.n_rows), "component")
    )
    flagged_edges = join_both_ends(
        non_core_edges, reachable.lookup("id", lit(True).alias("reached")), how="left"
    )
    return flagged_edges.where("src_reached OR dst_reached")


def _relabel_components(edges: DataFrame, core: Saved, intact: DataFrame) -> Saved:
    """Label the core, contracting old components that lost no edge via the (id, node) map ``intact``."""
    mapped = core.frame.join(intact, "id", "left")
    nodes = save(mapped.selectExpr("id", "degree", "coalesce(node, id) AS node"))
    cross_edges = join_both_ends(edges, nodes.lookup("id", "node")).where(
        "src_node != dst_node"
    )
    labels = label_components(
        save(cross_edges.selectExpr("src_node AS src", "dst_node AS dst")).frame
    )
    labelled = join_end(
        nodes.frame, labels.lookup("id", "component"), "node", how="left"
    )
    return save(
        labelled.selectExpr(
            "id", "degree", "coalesce(node_component, node) AS component"
        )
    )
