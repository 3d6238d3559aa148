"""Community detection using the Louvain method with synchronous sweeps.

In each sweep, vertices move to the neighbouring community with the highest modularity gain. Only a
hash-based sample of vertices moves at a time, so neighbours rarely undo each other's moves. After a
few sweeps, the communities become the vertices of a smaller graph. The result is deterministic for
a given graph.

Sweeps run as joins and aggregations. A graph too large for one task makes the same moves in
``shards``, which shuffles its edges once per level instead of several times per sweep.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from pith.operators import sweeps
from pith.operators.components import (
    complete_labels,
    inherit_labels,
    label_components,
    propagate_labels,
)
from pith.operators.cores import largest_core_edges
from pith.operators.edges import to_arcs, canonicalize_edges, collapse_edges
from pith.operators.rules import PropagateWithinCommunity
from pith.operators.sharded_cores import should_shard_edges, find_largest_core_in_shards
from pith.operators.shards import Shards
from pith.plans.hubs import Hubs
from pith.plans.joins import join_both_ends, join_end
from pith.plans.scratch import (
    Saved,
    as_lookup,
    replace_saved,
    save,
    short_lived_scratch,
)

# The percentage of vertices eligible to move in each sweep of a level.
_MOVE_PERCENTAGES = (70, 70, 60, 50, 40)


def core_communities(edges: DataFrame, k: int, min_gain: float = 0.002) -> DataFrame:
    """Split the largest connected k-core into connected communities: (id, community, modularity).

    Each community is labelled with its minimum id, and ``modularity`` is the overall score. Merging
    stops after the first level that improves modularity by less than ``min_gain``.
    """
    if not min_gain > 0:
        raise ValueError(f"min_gain must be positive, got {min_gain!r}")
    with short_lived_scratch() as keep:
        members, core, n_ends = _largest_core(edges.select("src", "dst"), k)
        nodes, level_edges = members.select("id", "degree"), None
        levels, best_modularity, gain = [], -1.0, min_gain
        while gain >= min_gain:
            graph = (
                core if level_edges is None else _build_graph(nodes, level_edges.frame)
            )
            assignments = graph.move_nodes(nodes, n_ends, seed=len(levels))
            nodes, level_edges, modularity = _merged(assignments, graph, n_ends)
            if (gain := modularity - best_modularity) > 0:
                levels, best_modularity = [*levels, assignments], modularity
        labels = levels.pop().select("id", "degree", col("leader").alias("component"))
        while levels:
            labels = inherit_labels(levels.pop(), labels.lookup("id", "component"), ())
        # Splitting a community into its connected components never decreases modularity.
        components = keep(core.connected_parts(labels))
        _, _, modularity = _merged(components, core, n_ends)
    communities = components.frame.select("id", col("leader").alias("community"))
    return communities.withColumn("modularity", lit(modularity))


class _JoinedGraph:
    """Join-based Louvain operations on a weighted graph."""

    def __init__(self, edges: DataFrame):
        self._links = edges

    def move_nodes(self, nodes: Saved, n_ends: int, seed: int) -> Saved:
        """Run one level's sweeps, returning (id, degree, leader); ``leader`` is the community."""
        return _move_nodes(nodes, self._links, n_ends, seed)

    def ends_by_leader(self, members: Saved) -> DataFrame:
        """Return the edges as (src_leader, dst_leader, n_ends); ``n_ends`` is twice the weight."""
        labelled = join_both_ends(self._links, members.lookup("id", "leader"))
        return labelled.withColumn("n_ends", 2 * col("weight"))

    def connected_parts(self, labels: Saved) -> Saved:
        """Split communities into connected components, returning (id, degree, leader).

        ``leader`` is the minimum id reachable from a node within its ``component``.
        """
        components = label_components(
            _filter_intra_component_edges(self._links, labels), vertices=labels.frame
        )
        relabelled = labels.frame.select("id", "degree").join(
            components.lookup("id", "component"), "id"
        )
        return save(relabelled.toDF("id", "degree", "leader"))


class _ShardedGraph:
    """Sharded ``_JoinedGraph`` variant. Ignores edges with an endpoint outside the given nodes."""

    def __init__(self, edges: DataFrame, shards: Shards):
        self._links, self._shards = edges, shards
        self._held: Saved | None = None

    def move_nodes(self, nodes: Saved, n_ends: int, seed: int) -> Saved:
        sweep_mask = sum(
            _moves(seed, sweep).cast("int") * 2**sweep
            for sweep in range(len(_MOVE_PERCENTAGES))
        )
        self._assign(
            nodes.frame.withColumns({"leader": col("id"), "turns": sweep_mask})
        )
        self._shards.take(sweeps.build_sweep_steps(len(_MOVE_PERCENTAGES), n_ends))
        assignments = self._shards.vertices("member", "degree", "leader").where(
            "member = 1"
        )
        self._held = save(assignments.select("id", "degree", "leader"))
        return self._held

    def ends_by_leader(self, members: Saved) -> DataFrame:
        if members != self._held:
            self._assign(members.frame)
        return self._shards.tally("member", "leader").where(
            "src_member = 1 AND dst_member = 1"
        )

    def connected_parts(self, labels: Saved) -> Saved:
        self._assign(labels.frame.withColumnRenamed("component", "community"))
        propagated = propagate_labels(
            self._shards, "member", "degree", rule=PropagateWithinCommunity()
        )
        leaders = propagated.where("member = 1").select(
            "id", "degree", propagated.columns[-1]
        )
        self._held = save(leaders, n_ends=F.sum("degree"))
        components = complete_labels(
            _filter_intra_component_edges(self._links, labels), self._held, ()
        )
        return components.select("id", "degree", col("component").alias("leader"))

    def _assign(self, members: DataFrame) -> None:
        self._shards.assign(members.withColumn("member", lit(1)))
        self._held = None


type _Graph = _JoinedGraph | _ShardedGraph


def _largest_core(edges: DataFrame, k: int) -> tuple[Saved, _Graph, int]:
    """Return the largest core's (id, degree) rows, its graph, and its degree sum (never 0)."""
    if should_shard_edges(edges):
        members, shards = find_largest_core_in_shards(edges, k)
        return members, _ShardedGraph(edges, shards), members.measures["n_ends"] or 2
    members, core_edges = largest_core_edges(edges, k)
    pairs = save(
        collapse_edges(core_edges).toDF("src", "dst", "weight"), total=F.sum("weight")
    )
    return members, _JoinedGraph(pairs.frame), 2 * (pairs.measures["total"] or 1)


def _build_graph(nodes: Saved, edges: DataFrame) -> _Graph:
    if not should_shard_edges(edges):
        return _JoinedGraph(edges)
    weighted = edges.selectExpr(
        "src", "dst", "weight AS src_weight", "weight AS dst_weight"
    )
    return _ShardedGraph(
        edges, Shards(nodes.frame.select("id"), weighted, weights=["weight"])
    )


def _filter_intra_component_edges(edges: DataFrame, labels: Saved) -> DataFrame:
    labelled = join_both_ends(
        edges, labels.lookup("id", "component"), hubs=Hubs.of(labels)
    )
    return labelled.where("src_component = dst_component").select("src", "dst")


def _moves(seed: int, sweep: int) -> Column:
    return expr(
        f"pmod(xxhash64({seed}, {sweep}, id), 100) < {_MOVE_PERCENTAGES[sweep]}"
    )


def _move_nodes(nodes: Saved, edges: DataFrame, n_ends: int, seed: int) -> Saved:
    state = nodes.select("id", "degree", col("id").alias("leader"))
    saved_state = None
    for sweep in range(len(_MOVE_PERCENTAGES)):
        can_move = _moves(seed, sweep)
        arcs = to_arcs(edges.where("src != dst"), "weight").where(can_move)
        labelled_arcs = join_end(arcs, state.lookup("id", "leader"), "neighbour")
        candidates = (
            state.frame.where(can_move)
            .selectExpr("id", "leader AS option", "0L AS weight")
            .union(labelled_arcs.select("id", "neighbour_leader", "weight"))
            .groupBy("id", "option")
            .agg(F.sum("weight").alias("weight"))
        )
        totals = state.frame.groupBy(col("leader").alias("id")).agg(
            F.sum("degree").alias("total")
        )
        with_totals = join_end(
            candidates.join(state.lookup(), "id"),
            as_lookup(totals, state.n_rows),
            "option",
        )
        gain = f"weight - degree * ((option_total - IF(option = leader, degree, 0)) / {n_ends})"
        best_leader = expr(
            f"max_by(option, struct({gain}, option = leader, option)) AS leader"
        )
        updated = with_totals.groupBy("id", "degree").agg(best_leader)
        state = saved_state = replace_saved(
            saved_state, save(updated.union(state.frame.where(~can_move)))
        )
    return state


def _merged(members: Saved, graph: _Graph, n_ends: int) -> tuple[Saved, Saved, float]:
    """Contract each community to one node and return the nodes, edges and modularity."""
    by_leader = members.frame.groupBy(col("leader").alias("id"))
    squared_degree_sum = expr(
        "coalesce(sum(CAST(degree AS decimal(18, 0)) * degree), 0)"
    )
    nodes = save(
        by_leader.agg(F.sum("degree").alias("degree")), expected=squared_degree_sum
    )
    labelled = graph.ends_by_leader(members)
    community_edges = canonicalize_edges(
        labelled.selectExpr("src_leader AS src", "dst_leader AS dst", "n_ends")
    )
    merged = save(
        community_edges.groupBy("src", "dst").agg(expr("sum(n_ends) div 2 AS weight")),
        inside=expr("coalesce(sum(IF(src = dst, weight, 0)), 0)"),
    )
    modularity = (
        2 * merged.measures["inside"] / n_ends
        - int(nodes.measures["expected"]) / n_ends**2
    )
    return nodes, merged, modularity
