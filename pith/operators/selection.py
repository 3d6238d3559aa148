"""Heuristics for the anchored and collapsed k-core problems.

Both problems are NP-hard. These functions score every vertex with near-linear work, select the
top candidates, and then compute the exact combined effect of retaining or removing them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from pith.errors import require_positive
from pith.operators.collapse import ShrinkingCore
from pith.operators.components import component_sizes, label_components
from pith.operators.edges import to_arcs_with_endpoint_values
from pith.operators.layers import compute_removal_order
from pith.operators.peeling import DegreeConstraint, peel
from pith.plans.hubs import Hubs
from pith.plans.joins import join_both_ends
from pith.plans.scratch import Saved, save, short_lived_scratch
from pith.plans.sizing import broadcast_if_small


def _select_top_candidates(
    candidates: DataFrame, budget: int, *sort_cols: Column
) -> Saved:
    """Return the top ``budget`` candidates by ``sort_cols``, numbered in ``pick_rank``."""
    rank = row_number().over(Window.orderBy(*sort_cols, "id")).cast("long")
    return save(
        candidates.orderBy(*sort_cols, "id").limit(budget).withColumn("pick_rank", rank)
    )


def choose_anchors(edges: DataFrame, k: int, budget: int) -> DataFrame:
    """Select up to ``budget`` vertices outside the k-core that grow it most when anchored.

    Returns (id, pick_rank, sure_followers, total_followers) rows. ``sure_followers`` is the number
    of vertices this anchor is guaranteed to retain; ``total_followers`` is the exact number
    retained by all anchors together.

    A vertex that dropped below degree k because of a single neighbour's removal becomes a child of
    that neighbour, which partitions the periphery into disjoint trees. One peeling pass then
    evaluates all roots as anchors, each supported only by its own tree and the core.
    """
    require_positive(k=k, budget=budget)
    removal_order = save(
        compute_removal_order(edges, k), n_core=expr("count_if(removed_in IS NULL)")
    )
    removed = removal_order.frame.where("removed_in IS NOT NULL")
    removal_lookup = broadcast_if_small(
        removed.drop("degree"), removal_order.n_rows - removal_order.measures["n_core"]
    )
    # The core survives regardless of the anchors, so its internal edges can be filtered out.
    joined_edges = join_both_ends(
        edges.select("src", "dst"),
        removal_lookup,
        how="left",
        hubs=Hubs.of(removal_order),
    )
    periphery_edges = save(
        joined_edges.where("src_removed_in IS NOT NULL OR dst_removed_in IS NOT NULL")
    ).frame
    parents = save(_find_critical_neighbours(periphery_edges, k))
    trees = label_components(parents.frame.toDF("src", "dst"), vertices=removed)
    roots = trees.frame.join(parents.lookup(), "id", "left_anti").select(
        "id", "component"
    )

    tree_lookup = trees.lookup("id", "component")
    trial_edges = join_both_ends(
        periphery_edges.select("src", "dst"), tree_lookup, how="left"
    ).where(
        "src_component = dst_component OR (src_component IS NULL) != (dst_component IS NULL)"
    )
    core_and_roots = removal_order.frame.join(parents.lookup(), "id", "left_anti")
    followers = peel(
        save(trial_edges).frame, DegreeConstraint("degree", k), pinned=core_and_roots
    ).frame.where("NOT pinned")
    follower_counts = component_sizes(followers.join(tree_lookup, "id")).toDF(
        "component", "sure_followers"
    )
    candidates = (
        roots.join(component_sizes(trees.frame), "component")
        .join(follower_counts, "component", "left")
        .fillna(0, ["sure_followers"])
    )
    anchors = _select_top_candidates(
        candidates, budget, desc("sure_followers"), desc("n_vertices")
    )

    core_and_anchors = (
        removal_order.frame.where("removed_in IS NULL")
        .select("id")
        .union(anchors.frame.select("id"))
    )
    total_followers = (
        peel(periphery_edges, DegreeConstraint("degree", k), pinned=core_and_anchors)
        .frame.where("NOT pinned")
        .dropna()
        .count()
    )
    return anchors.frame.selectExpr(
        "id", "pick_rank", "sure_followers", f"{total_followers}L AS total_followers"
    )


def _find_critical_neighbours(periphery_edges: DataFrame, k: int) -> DataFrame:
    """Return (id, culprit) rows linking removed vertices to a neighbour that caused the removal.

    The neighbour was removed in the previous round, and its edges would have kept the vertex's
    degree at ``k`` or above.
    """
    return (
        to_arcs_with_endpoint_values(periphery_edges, ["removed_in", "last_degree"])
        .where("neighbour_removed_in = removed_in - 1")
        .groupBy("id", "last_degree", "neighbour")
        .count()
        .where(col("last_degree") + col("count") >= k)
        .groupBy("id")
        .agg(F.min("neighbour").alias("culprit"))
    )


def choose_collapsers(
    edges: DataFrame, k: int, budget: int, n_trials: int = 8
) -> DataFrame:
    """Select up to ``budget`` members of the k-core whose combined removal shrinks it most.

    Returns (id, pick_rank, sure_loss, total_loss) rows. ``sure_loss`` is the exact number of members
    lost by removing this vertex after the earlier selections, including the vertex itself;
    ``total_loss`` is the sum over all selections. Before each selection, the whole core is rescored
    and the top ``n_trials`` candidates are evaluated.
    """
    require_positive(k=k, budget=budget, n_trials=n_trials)
    collapsers = []
    with short_lived_scratch():
        core = ShrinkingCore(edges, k)
        while len(collapsers) < budget and (n_before := core.n_members):
            removed_id = core.remove_costliest(n_trials)
            collapsers.append(
                (removed_id, len(collapsers) + 1, n_before - core.n_members)
            )
    total_loss = sum(loss for _, _, loss in collapsers)
    schema = "id long, pick_rank long, sure_loss long, total_loss long"
    return edges.sparkSession.createDataFrame(
        [(*row, total_loss) for row in collapsers], schema
    )
