"""Partition a graph into connected blocks that each fit in one task.

Updates propagate through a block within one pass, so a cascade costs one pass per block boundary
crossed rather than one per vertex. Blocks are built with the same contraction used for connected
components, but merges that would exceed the task row limit are rejected. A graph that fits in one
task is a single block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, when, xxhash64

from pith.operators.components import (
    contract_edges,
    pick_leaders_by_hash,
    inherit_labels,
)
from pith.operators.degrees import compute_degrees
from pith.plans.joins import join_both_ends
from pith.plans.scratch import (
    Saved,
    as_lookup,
    replace_saved,
    save,
    short_lived_scratch,
)
from pith.plans.sizing import partition_by_keys, get_max_task_rows

# Contraction stops when more than this fraction of the mergeable blocks remains after a step.
_STALLED = 0.9
# Exponential backoff factor for the number of uses required before blocks are recomputed.
_RECUT_GROWTH = 4


def cut_into_blocks(edges: DataFrame, scope: Sequence[str] = ()) -> Saved:
    """Assign vertices to blocks, returning one (scope, id, degree, block) row per endpoint.

    A block's total degree is at most ``get_max_task_rows``, unless the block is a single hub.
    """
    max_task_rows = get_max_task_rows(edges.sparkSession)
    vertex_key = [*scope, "id"]
    with short_lived_scratch() as retain:
        vertices = block_sizes = save(compute_degrees(edges, scope))
        block_edges, steps = edges.select(*scope, "src", "dst").where("src != dst"), []
        while not steps or block_sizes.n_rows < _STALLED * steps[-1].n_rows:
            edges_with_sizes = join_both_ends(block_edges, block_sizes.lookup(), scope)
            edges_within_limit = edges_with_sizes.where(
                f"src_degree + dst_degree <= {max_task_rows}"
            )
            mergeable_edges = save(edges_within_limit.select(*scope, "src", "dst"))
            if not mergeable_edges.n_rows:
                break
            leaders = pick_leaders_by_hash(
                mergeable_edges.frame, scope, seed=len(steps)
            )
            steps.append(
                _plan_block_merges(
                    save(leaders.join(block_sizes.lookup(), vertex_key)),
                    scope,
                    max_task_rows,
                )
            )
            by_leader = steps[-1].frame.groupBy(*scope, col("leader").alias("id"))
            block_sizes = save(by_leader.agg(F.sum("degree").alias("degree")))
            block_edges = contract_edges(mergeable_edges.frame, steps[-1], scope)
        labels = block_sizes.frame.selectExpr(*vertex_key, "0L AS component").limit(0)
        for step in reversed(steps):
            labels = inherit_labels(
                step.select(*vertex_key, "leader"), labels, scope
            ).lookup()
        labelled_vertices = vertices.frame.join(labels, vertex_key, "left")
        block = coalesce("component", xxhash64("id")).alias("block")
        return retain(save(labelled_vertices.select(*vertex_key, "degree", block)))


def _plan_block_merges(
    candidates: Saved, scope: Sequence[str], max_task_rows: int
) -> Saved:
    """Assign new block ids, merging blocks that share a leader only if they all fit in one task."""
    group_key = [*scope, "leader"]
    size_checks = candidates.frame.groupBy(*group_key).agg(
        (F.sum("degree") <= max_task_rows).alias("fits")
    )
    checked_candidates = candidates.frame.join(
        as_lookup(size_checks, candidates.n_rows), group_key
    )
    leader_expr = "xxhash64(fits, IF(fits, leader, id)) AS leader"
    return save(checked_candidates.selectExpr(*scope, "id", "degree", leader_expr))


class BlockPartitioner:
    """Partitions the edges of a shrinking graph by block across repeated passes.

    Blocks are computed once and reused. Edges incident to new vertices are hash-partitioned until
    the blocks are recomputed, which happens at most a logarithmic number of times.
    """

    def __init__(self, scope: Sequence[str] = ()):
        self._scope = list(scope)
        self._edges: Saved | None = None
        self._blocks: Saved | None = None
        self._n_uses, self._recut_after = 0, _RECUT_GROWTH

    def deal(self, edges: DataFrame, at_most: int, route_to_dst: Column) -> DataFrame:
        """Route each edge to the partition of one endpoint. Invalidates the previous call's result."""
        max_task_rows = get_max_task_rows(edges.sparkSession)
        if at_most <= max_task_rows:
            return partition_by_keys(edges, at_most, self._scope)
        saved_edges = self._edges = replace_saved(self._edges, save(edges))
        if saved_edges.fits_tasks(self._scope):
            return partition_by_keys(saved_edges.frame, saved_edges.n_rows, self._scope)
        if self._blocks is None or self._are_outdated(saved_edges.frame):
            self._blocks = replace_saved(
                self._blocks, cut_into_blocks(saved_edges.frame, self._scope)
            )
        endpoint = when(route_to_dst, col("dst_place")).otherwise(col("src_place"))
        use_block = expr("src_place IS NOT NULL AND dst_place IS NOT NULL") & (
            endpoint.degree <= max_task_rows
        )
        block = when(use_block, endpoint.block).otherwise(xxhash64("src", "dst"))
        assigned_edges = self._with_places(saved_edges.frame).select(
            *edges.columns, block.alias("block")
        )
        return partition_by_keys(
            assigned_edges, saved_edges.n_rows, [*self._scope, "block"]
        ).drop("block")

    def discard(self) -> None:
        """Release the saved blocks and edges."""
        self._edges, self._blocks = replace_saved(self._edges, None), replace_saved(
            self._blocks, None
        )

    def _with_places(self, edges: DataFrame) -> DataFrame:
        block_lookup = self._blocks.lookup(
            *self._scope, "id", struct("block", "degree").alias("place")
        )
        return join_both_ends(edges, block_lookup, self._scope, "left")

    def _are_outdated(self, edges: DataFrame) -> bool:
        self._n_uses += 1
        if self._n_uses < self._recut_after:
            return False
        if (
            self._with_places(edges)
            .where("src_place IS NULL OR dst_place IS NULL")
            .isEmpty()
        ):
            return False
        self._recut_after *= _RECUT_GROWTH
        return True
