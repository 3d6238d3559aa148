"""Core resilience: how a k-core changes when given vertices are removed or anchored."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pith.errors import require_positive
from pith.operators.cores import find_core_members
from pith.operators.peeling import Peeling, DegreeConstraint
from pith.operators.vertices import get_distinct_ids, restrict_vertices
from pith.plans.scratch import Saved, as_lookup


def compute_core_without(
    edges: DataFrame, core: Saved, removed: DataFrame, k: int
) -> Saved:
    """Return the k-core without the ``removed`` ids, resuming peeling from the k-core ``core``."""
    peeling = Peeling(edges, [DegreeConstraint("degree", k)])
    to_remove = as_lookup(
        restrict_vertices(core.frame.select("id"), removed), core.n_rows
    )
    remaining = peeling.without(core.frame.withColumn("pinned", lit(False)), to_remove)
    return peeling.finish(remaining).select("id", "degree")


def compute_removal_impact(edges: DataFrame, blocked: DataFrame, k: int) -> DataFrame:
    """Return the outcome for each core member when the ``blocked`` ids are removed.

    The columns are (id, fate, degree_before, degree_after). ``fate`` is ``blocked``, ``stays``, or
    ``cascaded`` for a member whose degree drops below ``k`` as a result.
    """
    core_before = find_core_members(edges, k)
    blocked_ids = get_distinct_ids(blocked).withColumn("is_blocked", lit(True))
    core_after = compute_core_without(edges, core_before, blocked_ids, k).frame.toDF(
        "id", "degree_after"
    )
    outcome_expr = """CASE WHEN is_blocked THEN 'blocked'
                   WHEN degree_after IS NULL THEN 'cascaded' ELSE 'stays' END AS fate"""
    return (
        core_before.frame.join(blocked_ids, "id", "left")
        .join(core_after, "id", "left")
        .selectExpr("id", outcome_expr, "degree AS degree_before", "degree_after")
    )


def anchored_core(edges: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """Return the core with ``anchors`` retained regardless of degree, as (id, reason, degree).

    ``reason`` is ``core`` for members of the unanchored k-core, else ``anchor`` or ``follower``.
    """
    require_positive(k=k)
    peeling = Peeling(edges, [DegreeConstraint("degree", k)])
    anchored = peeling.finish(peeling.all_standing(pinned=anchors)).frame
    unanchored = peeling.finish(anchored.withColumn("pinned", lit(False)))
    core_members = unanchored.lookup("id", lit("core").alias("reason"))
    return anchored.join(core_members, "id", "left").selectExpr(
        "id", "coalesce(reason, IF(pinned, 'anchor', 'follower')) AS reason", "degree"
    )
