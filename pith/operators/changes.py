"""Compare a stored graph before and after applying an edge change log.

Both versions have one edge per unordered pair. For a pair with valid events, the latest event by
``event_time`` and then ``event_id`` determines whether the edge exists; other pairs are unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from pith.errors import require_positive
from pith.functions.events import is_usable
from pith.operators.components import filter_to_largest_component
from pith.operators.cores import labelled_core
from pith.operators.edges import canonicalize_edges
from pith.operators.sharded_cores import ShardedCores, should_shard_edges
from pith.plans.scratch import Saved, save, short_lived_scratch

_VERSION_KEY = ["is_new"]


def latest_changes(events: DataFrame) -> DataFrame:
    """Return the latest valid event per pair as (src, dst, event_time, event_id, present)."""
    latest_event = expr(
        "max(struct(event_time, event_id, op = 'add' AS present)) AS last"
    )
    pairs = (
        canonicalize_edges(events.where(is_usable()))
        .groupBy("src", "dst")
        .agg(latest_event)
    )
    return pairs.select("src", "dst", "last.*")


def pairs_before_and_after(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return one (src, dst, in_old, in_new) row per pair in either graph version."""
    # Add the flag after deduplicating so that the join can reuse the existing partitioning.
    pairs = canonicalize_edges(edges).select("src", "dst").distinct()
    stored = pairs.withColumn("stored", lit(True))
    merged = stored.join(latest_changes(events), ["src", "dst"], "full").selectExpr(
        "src", "dst", "stored IS TRUE AS in_old", "coalesce(present, stored) AS in_new"
    )
    return merged.where("in_old OR in_new")


def _cores_before_and_after(edges: DataFrame, events: DataFrame, k: int) -> Saved:
    """Compute both k-cores in shared passes, returning (is_new, id, degree, component) rows."""
    require_positive(k=k)
    with short_lived_scratch() as keep:
        pairs = save(pairs_before_and_after(edges, events)).frame
        if should_shard_edges(pairs):
            # Most pairs appear in both versions, so use one set of shards for both.
            cores = ShardedCores(pairs, k, {"old": col("in_old"), "new": col("in_new")})
            old_core = cores.members("old").frame.selectExpr("false AS is_new", "*")
            new_core = cores.members("new").frame.selectExpr("true AS is_new", "*")
            return keep(save(old_core.unionByName(new_core)))
        unpivot_expr = "stack(2, false, in_old, true, in_new) AS (is_new, holds)"
        versioned_edges = (
            pairs.selectExpr(unpivot_expr, "src", "dst").where("holds").drop("holds")
        )
        return keep(labelled_core(versioned_edges, k, _VERSION_KEY).members)


def _pivot_by_version(members: DataFrame, column: str) -> DataFrame:
    return members.groupBy("id").agg(
        expr(f"max({column}) FILTER (WHERE NOT is_new) AS old_{column}"),
        expr(f"max({column}) FILTER (WHERE is_new) AS new_{column}"),
    )


def core_membership_diff(edges: DataFrame, events: DataFrame, k: int) -> DataFrame:
    """Return the vertices that ``joined``, ``left`` or ``stayed`` in the largest connected k-core.

    The columns are (id, movement, old_degree, new_degree).
    """
    members = filter_to_largest_component(
        _cores_before_and_after(edges, events, k), _VERSION_KEY
    )
    movement = """CASE WHEN old_degree IS NULL THEN 'joined'
                       WHEN new_degree IS NULL THEN 'left' ELSE 'stayed' END AS movement"""
    return _pivot_by_version(members, "degree").selectExpr(
        "id", movement, "old_degree", "new_degree"
    )


def core_component_lineage(edges: DataFrame, events: DataFrame, k: int) -> DataFrame:
    """Count the vertices that moved from each old core component to each new one.

    The columns are (old_component, new_component, n_vertices); null means outside the core.
    """
    transitions = _pivot_by_version(
        _cores_before_and_after(edges, events, k).frame, "component"
    )
    return transitions.groupBy("old_component", "new_component").agg(
        count("*").alias("n_vertices")
    )
