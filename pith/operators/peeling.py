"""Peeling: iteratively remove vertices that violate a degree constraint until no violations remain.

The state has one row per active (not yet removed) vertex. A pass updates degrees incrementally
instead of rewriting or recounting the edges: it subtracts the edges of removed vertices,
pre-aggregated before the shuffle so that a hub costs one row per task.

Naive peeling needs one pass per step in the longest chain of removals. Such chains run through weak
vertices, those with little slack above their minimum degree, so each pass first partitions the
edges between weak vertices into connected blocks and follows the chains within each task. This
look-ahead has no false positives, and the passes continue until no violations remain, so it does
not affect the result.

In a large, well-connected graph the weak vertices do not separate into blocks. In that case the
first pass runs the cascade in ``shards``, leaving only very long chains to the look-ahead.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    when,
)

from pith.operators import fixpoints
from pith.operators.blocks import BlockPartitioner
from pith.operators.components import can_propagate_labels, propagate_labels
from pith.operators.edges import get_induced_edges, to_arcs_with_endpoint_values
from pith.operators.rules import Cascade, CascadeFromDegrees
from pith.operators.shards import Shards, needs_shards
from pith.plans.hubs import NO_HUBS, Hubs
from pith.plans.joins import join_both_ends
from pith.plans.scratch import (
    Saved,
    as_lookup,
    replace_saved,
    save,
    short_lived_scratch,
)
from pith.plans.sizing import can_broadcast, broadcast_if_small, get_max_task_rows

# A vertex is weak if its slack is below this margin or below its required minimum degree.
_MARGIN = 6


@dataclass(frozen=True)
class DegreeConstraint:
    """A named degree metric and the minimum value a vertex needs to avoid removal.

    ``at_src`` and ``at_dst`` are the weights an edge row adds at each endpoint, and may refer to
    the edge's columns. ``minimum`` may refer to the vertex's ``id`` and scope columns.
    """

    name: str
    minimum: int | Column
    at_src: int | Column = 1
    at_dst: int | Column = 1


def peel(
    edges: DataFrame,
    *quotas: DegreeConstraint,
    scope: Sequence[str] = (),
    pinned: DataFrame | None = None,
) -> Saved:
    """Return the largest vertex set whose induced subgraph satisfies every degree constraint.

    The result has the scope columns, ``id``, one degree column per constraint, and ``pinned``,
    which is true for the vertices passed as ``pinned``: they are retained regardless of degree.
    Every edge row must count towards at least one constraint at each of its endpoints.
    """
    peeling = Peeling(edges, quotas, scope)
    if pinned is None:
        return peeling.from_whole_graph()
    return peeling.finish(peeling.all_standing(pinned))


class Peeling:
    """Pass-by-pass implementation of ``peel``, for jobs that stop early or resume from a state.

    ``hubs`` is computed from the initial state and can be reused for later joins on the same edges.
    """

    def __init__(
        self,
        edges: DataFrame,
        quotas: Sequence[DegreeConstraint],
        scope: Sequence[str] = (),
    ):
        self._scope = list(scope)
        self._key = [*scope, "id"]
        self._names = [constraint.name for constraint in quotas]
        self._minimums = {constraint.name: constraint.minimum for constraint in quotas}
        weights = [
            lit(weight).cast("long").alias(f"{endpoint}_{constraint.name}")
            for constraint in quotas
            for endpoint, weight in (
                ("src", constraint.at_src),
                ("dst", constraint.at_dst),
            )
        ]
        self._edges = edges.select(*scope, "src", "dst", *weights)
        self._compacted: Saved | None = None
        self.hubs = NO_HUBS
        slacks = [col(constraint.name) - constraint.minimum for constraint in quotas]
        self._slacks = [
            slack.alias(f"{name}_slack") for name, slack in zip(self._names, slacks)
        ]
        self._from_slacks = {c.name: col(f"{c.name}_slack") + c.minimum for c in quotas}
        self._spare = reduce(least, slacks)
        margin = greatest(
            lit(_MARGIN), *(lit(constraint.minimum) for constraint in quotas)
        )
        self._short = ~col("pinned") & (self._spare < 0)
        self._weak = ~col("pinned") & (self._spare < margin)
        self._ends = expr(" + ".join(self._names))
        self._measures = {
            "n_short": count_if(self._short),
            "n_weak": count_if(self._weak),
            "weak_ends": F.sum(when(self._weak, self._ends)),
            "n_ends": F.sum(self._ends),
        }

    def all_standing(self, pinned: DataFrame | None = None) -> DataFrame:
        """Return the initial state: every endpoint with its degrees in the full graph."""
        degree_aggs = [F.sum(name).alias(name) for name in self._names]
        degrees = self._arcs().groupBy(*self._key).agg(*degree_aggs)
        if pinned is None:
            return degrees.withColumn("pinned", lit(False))
        pinned_flags = (
            pinned.select(*self._key).distinct().withColumn("pinned", lit(True))
        )
        return degrees.join(pinned_flags, self._key, "left").fillna({"pinned": False})

    def passes(
        self, active: DataFrame, look_ahead: bool = True, with_labels: bool = False
    ) -> Iterator[Saved]:
        """Yield the active vertices initially and after each pass, until no violations remain.

        The measure ``n_short`` counts the vertices that violate a constraint. Without
        ``look_ahead`` a pass removes exactly those, so intermediate states do not depend on task
        size. Advancing the iterator discards the previous state.

        If ``with_labels`` is set and peeling finishes in shards, ``propagate_labels`` also runs
        there and the final state includes its label column.
        """
        state = save(active, **self._measures)
        stored_degree_sum = state.measures["n_ends"]
        self.hubs = Hubs.of(state, self._scope, self._ends)
        yield state
        is_large = needs_shards(active.sparkSession, stored_degree_sum)
        if is_large and look_ahead and state.measures["n_short"]:
            state = replace_saved(state, self._cascade_in_shards(state, with_labels))
            yield state
        yield from self._joining_passes(state, stored_degree_sum, look_ahead)

    def _joining_passes(
        self, state: Saved, stored_degree_sum: int, look_ahead: bool = True
    ) -> Iterator[Saved]:
        partitioner = BlockPartitioner(self._scope)
        while n_violating := state.measures["n_short"]:
            if self._worth_compacting(stored_degree_sum, state):
                active_edges = save(
                    get_induced_edges(
                        self._edges, state.lookup(), self._scope, self.hubs
                    )
                )
                self._compacted = replace_saved(self._compacted, active_edges)
                self._edges, stored_degree_sum = (
                    active_edges.frame,
                    state.measures["n_ends"],
                )
            to_remove = state.frame.where(self._short).select(*self._key)
            max_removals = n_violating
            if look_ahead:
                to_remove = to_remove.union(self._followers(state, partitioner))
                max_removals = state.measures["n_weak"]
            with short_lived_scratch() as keep:
                remaining = self.without(
                    state.frame, as_lookup(to_remove, max_removals)
                )
                state = replace_saved(state, keep(save(remaining, **self._measures)))
            yield state
        partitioner.discard()

    def finish(self, active: DataFrame, with_labels: bool = False) -> Saved:
        """Run ``passes`` to completion and return the final state."""
        return deque(self.passes(active, with_labels=with_labels), maxlen=1).pop()

    def from_whole_graph(self, with_labels: bool = False) -> Saved:
        """Peel the full graph, equivalent to ``finish(all_standing())``.

        If the graph is large and all vertices share the same minimums, degrees are computed in the
        shards and only the vertices remaining after the sharded cascade are saved.
        """
        is_uniform = all(
            isinstance(minimum, int) for minimum in self._minimums.values()
        )
        if not (
            is_uniform
            and needs_shards(self._edges.sparkSession, 2 * self._edges.count())
        ):
            return self.finish(self.all_standing(), with_labels)
        state = self._cascade_from_totals(with_labels)
        if not state.measures["n_short"]:
            return state
        stored_degree_sum = self._arcs().agg(F.sum(self._ends)).first()[0]
        return deque(self._joining_passes(state, stored_degree_sum), maxlen=1).pop()

    def without(self, active: DataFrame, to_remove: DataFrame) -> DataFrame:
        """Drop ``to_remove`` from the active vertices and update the remaining degrees.

        ``to_remove`` must contain only active ids, including all that violate a constraint. Each
        arc of a removed vertex emits a decrement for the neighbour and a tombstone for the vertex
        itself. Previously removed vertices have no active row, so their decrements are dropped.
        """
        names = ", ".join(self._names)
        tombstone = ", ".join(["id", "false", *("0L" for _ in self._names)])
        decrement = ", ".join(
            ["neighbour", "boolean(NULL)", *(f"-neighbour_{n}" for n in self._names)]
        )
        removed_arcs = self.hubs.join(
            self._arcs(), to_remove, "id", self._scope, "left_semi"
        )
        changes = removed_arcs.selectExpr(
            *self._scope, f"stack(2, {tombstone}, {decrement}) AS (id, stands, {names})"
        )
        candidates = active.where(~self._short).withColumn("stands", lit(True))
        return (
            candidates.unionByName(changes, allowMissingColumns=True)
            .groupBy(*self._key)
            .agg(
                *(expr(f"sum({name}) AS {name}") for name in self._names),
                expr("bool_or(pinned) AS pinned"),
                expr("bool_and(stands) AS stands"),
            )
            .where("stands")
            .drop("stands")
        )

    def _cascade_in_shards(self, state: Saved, with_labels: bool) -> Saved:
        with short_lived_scratch() as keep:
            vertices = state.frame.select(*self._key, *self._slacks, "pinned")
            shards = Shards(vertices, self._edges, self._scope, self._names)
            result = self._after_cascade(shards, Cascade(self._names), with_labels)
            return keep(self._save_standing(result.withColumns(self._from_slacks)))

    def _cascade_from_totals(self, with_labels: bool) -> Saved:
        with short_lived_scratch() as keep:
            shards = Shards(None, self._edges, self._scope, self._names)
            result = self._after_cascade(
                shards, CascadeFromDegrees(self._minimums), with_labels
            )
            # A vertex with a null key column is not assigned to a shard and keeps its degrees.
            degrees = {
                n: coalesce(degree, f"{n}_total")
                for n, degree in self._from_slacks.items()
            }
            state = keep(
                self._save_standing(
                    result.withColumns(degrees | {"pinned": lit(False)})
                )
            )
            if not can_broadcast(result.sparkSession, state.n_rows):
                total_degree = sum(col(f"{name}_total") for name in self._names)
                self.hubs = Hubs.among(shards.vertices(), self._scope, total_degree)
            return state

    def _after_cascade(
        self, shards: Shards, cascade: Cascade, with_labels: bool
    ) -> DataFrame:
        columns = [*(f"{name}_slack" for name in self._names), "wave", "falls"]
        if shards.run(cascade) and with_labels and can_propagate_labels(self._arcs()):
            return propagate_labels(shards, *columns).dropna(subset=self._key)
        return shards.vertices(*columns)

    def _save_standing(self, vertices: DataFrame) -> Saved:
        # The last wave's decrements have not been applied yet, so leave its removal to the next pass.
        is_active = coalesce(expr("wave = 0 OR falls = 1"), ~self._short)
        columns = [*self._key, *self._names, "pinned"]
        labels = [
            name
            for name in vertices.drop(*columns).columns
            if name in ("leader", "component")
        ]
        return save(
            vertices.where(is_active).select(*columns, *labels), **self._measures
        )

    def _worth_compacting(self, stored_degree_sum: int, state: Saved) -> bool:
        """Return whether the edge table is large and mostly holds edges of removed vertices."""
        stale_degree_sum = stored_degree_sum - state.measures["n_ends"]
        return stale_degree_sum > max(
            stored_degree_sum / 2, 2 * get_max_task_rows(self._edges.sparkSession)
        )

    def _arcs(self) -> DataFrame:
        return to_arcs_with_endpoint_values(self._edges, self._names, *self._scope)

    def _followers(self, state: Saved, partitioner: BlockPartitioner) -> DataFrame:
        """Look ahead for vertices whose removal cascades from the current constraint violations."""
        columns = [*self._key, *self._slacks, self._short.alias("is_short")]
        weak = broadcast_if_small(
            state.frame.where(self._weak).select(*columns), state.measures["n_weak"]
        )
        edges = join_both_ends(self._edges, weak, self._scope, hubs=self.hubs).where(
            "NOT (src_is_short AND dst_is_short)"
        )
        partitioned = partitioner.deal(
            edges, state.measures["weak_ends"] // 2, col("src_is_short")
        )
        run_cascade = partial(
            fixpoints.follow_cascade, scope=self._scope, quotas=self._names
        )
        return partitioned.mapInArrow(
            run_cascade, state.frame.select(*self._key).schema
        )
