"""Core numbers: for every vertex, the highest k whose k-core contains it.

Each vertex starts from an upper bound, its degree, and lowers it to the highest h for which h of
its edges lead to bounds of at least h. The bounds converge to the core numbers, for all k at
once (Montresor, De Pellegrini and Miorandi, "Distributed k-core decomposition", 2013).

Graphs too large for one task are processed in ``shards``, which shuffle the edges only once. The
passes below handle smaller graphs, and cascades that are too long to propagate edge by edge.

A small decrease in a bound only affects neighbours with about the same bound. Each pass therefore
partitions the vertices into blocks of similar bounds (see ``bands``), and every task runs its block
to convergence before the next shuffle. Only vertices that drop out of their block cause more work.

Cascades cannot be followed locally in a band that is split across tasks. From the second pass on,
such bands only reprocess the vertices next to a change, and once few bounds are still changing, the
remaining cascades are handled by peeling.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, count, expr, lit, when

from pith.operators import fixpoints
from pith.operators.bands import Blocks
from pith.operators.degrees import compute_degrees
from pith.operators.edges import to_arcs, to_arcs_with_endpoint_values
from pith.operators.peeling import Peeling, DegreeConstraint
from pith.operators.rules import LowerBounds, LowerTopBounds
from pith.operators.shards import Shards, needs_shards
from pith.plans.hubs import Hubs
from pith.plans.joins import join_both_ends
from pith.plans.scratch import Saved, replace_saved, save, short_lived_scratch
from pith.plans.sizing import broadcast_if_small, get_max_task_rows

_LOW_CHANGE_FRACTION = 0.1


class _Edges(NamedTuple):
    """The edges joined in every pass, and the hubs (skewed keys) to split in those joins."""

    frame: DataFrame
    hubs: Hubs


def compute_core_numbers(edges: DataFrame, bounds: DataFrame | None = None) -> Saved:
    """Return one (id, degree, core_number) row per endpoint.

    ``bounds`` may supply initial upper bounds, in the same schema, that are tighter than the degrees.
    """
    final_state = deque(iterate_upper_bounds(edges, bounds), maxlen=1).pop()
    return final_state.select("id", "degree", "core_number")


def compute_core_numbers_with_callback(
    edges: DataFrame, sequel: Callable[[Shards], Sequence[str]]
) -> Saved:
    """Compute core numbers like ``compute_core_numbers``, and let a callback reuse the shards.

    If the bounds converge in shards, ``sequel`` is called with those shards and returns the names of
    the state columns to add to the result. Otherwise no columns are added.
    """
    final_state = deque(iterate_upper_bounds(edges, sequel=sequel), maxlen=1).pop()
    return final_state.select(*final_state.frame.drop("previous").columns)


def compute_core_numbers_and_edge_counts(
    edges: DataFrame, sequel: Callable[[Shards], Sequence[str]] | None = None
) -> tuple[Saved, Saved | None]:
    """Return the result of ``compute_core_numbers_with_callback`` and, if available, edge counts.

    If the bounds converge in shards, the counts are the ``Shards.tally`` by ``core_number`` and the
    extra columns, which avoids joining the result to both ends of every edge. Otherwise they are None.
    """
    edge_counts: list[Saved] = []
    final_state = deque(
        iterate_upper_bounds(edges, sequel=sequel, on_tally=edge_counts.append),
        maxlen=1,
    ).pop()
    return final_state.select(*final_state.frame.drop("previous").columns), next(
        iter(edge_counts), None
    )


def find_innermost_members(edges: DataFrame) -> tuple[int, Saved]:
    """Return the highest core number (0 without edges) and the ``id`` of each vertex that has it.

    The highest bounds converge first, so this needs fewer passes than a full decomposition.
    """
    final_state = deque(iterate_upper_bounds(edges, top_only=True), maxlen=1).pop()
    k = final_state.measures["highest"] or 0
    return k, save(final_state.frame.where(col("core_number") == k).select("id"))


def iterate_upper_bounds(
    edges: DataFrame,
    bounds: DataFrame | None = None,
    top_only: bool = False,
    levels: Sequence[int] | None = None,
    sequel: Callable[[Shards], Sequence[str]] | None = None,
    on_tally: Callable[[Saved], None] | None = None,
) -> Iterator[Saved]:
    """Yield the upper bounds, in column ``core_number``, at the start and after each pass.

    In the final state all bounds are exact, or with ``top_only`` the highest. Given ascending
    ``levels`` from 1 to above the maximum degree, bounds take only those values, and converge to the
    core numbers rounded down to a level. Advancing the iterator discards the previous state.

    Without ``bounds``, a large graph computes its degrees in shards, and their output is the first state.
    """
    spark = edges.sparkSession
    state = None
    degree_bound = _round_down_to_level(col("degree"), levels)
    if bounds is None and not needs_shards(spark, 2 * edges.count()):
        bounds = compute_degrees(edges).withColumn("core_number", degree_bound)
    if bounds is not None:
        # Mark every bound as changed before the first pass.
        state = _save_state(bounds.withColumn("previous", col("core_number") + 1))
        yield state
    if state is None or needs_shards(spark, state.measures["n_ends"]):
        with short_lived_scratch() as keep:
            shards = Shards(state.frame.drop("previous") if state else None, edges)
            program_cls = LowerTopBounds if top_only else LowerBounds
            converged = shards.run(
                program_cls(levels, "core_number" if state else "weight_total")
            )
            extra_cols = sequel(shards) if converged and sequel else ()
            if converged and on_tally:
                on_tally(keep(save(shards.tally("core_number", *extra_cols))))
            updated = (
                shards.vertices("core_number", *extra_cols)
                .withColumnRenamed("weight_total", "degree")
                .withColumn("core_number", coalesce("core_number", degree_bound))
                .withColumn("previous", col("core_number") + int(not converged))
            )
            state = replace_saved(state, keep(_save_state(updated, *extra_cols)))
        yield state
        if converged:
            return
    edges_with_hubs = _Edges(edges, Hubs.of(state))
    blocks = Blocks(state.frame, before=None)
    while blocks and not (top_only and blocks.top_at_rest):
        with short_lived_scratch() as keep:
            state = replace_saved(
                state, keep(_run_pass(edges_with_hubs, state, blocks, levels))
            )
        yield state
        blocks = Blocks(state.frame, before=blocks)


def _round_down_to_level(bound: Column, levels: Sequence[int] | None) -> Column:
    if not levels:
        return bound
    return array_max(F.filter(lit(list(levels)), lambda level: level <= bound)).cast(
        "long"
    )


def _save_state(state: DataFrame, *extra_cols: str) -> Saved:
    return save(
        state.select("id", "degree", "core_number", "previous", *extra_cols),
        n_ends=F.sum("degree"),
        n_moved=expr("count_if(core_number < previous)"),
        highest=F.max("core_number"),
    )


def _run_pass(
    edges: _Edges, state: Saved, blocks: Blocks, levels: Sequence[int] | None
) -> Saved:
    assigned = state.select("*", blocks.task_of("id", "core_number").alias("task"))
    if not blocks.n_in_split_bands or state.measures["n_moved"] == state.n_rows:
        return _lower_bounds_in_tasks(
            edges, assigned, blocks, blocks.n_vertices, blocks.n_tasks, levels
        )

    restricted = _restrict_tasks_to_frontier(edges, assigned, blocks)
    # With fewer partitions than task ids, the nearly empty tasks of split bands share partitions.
    n_tasks = len(blocks) + restricted.measures["load"] // get_max_task_rows(
        edges.frame.sparkSession
    )
    updated = _lower_bounds_in_tasks(
        edges, restricted, blocks, restricted.measures["n_due"], n_tasks, levels
    )
    if 0 < updated.measures["n_moved"] <= _LOW_CHANGE_FRACTION * state.n_rows:
        return _peel_split_bands(edges, updated, blocks, levels)
    return updated


def _restrict_tasks_to_frontier(
    edges: _Edges, assigned: Saved, blocks: Blocks
) -> Saved:
    """In split bands, keep ``task`` only where the bound changed or a neighbour's dropped below it."""
    is_changed = expr("core_number < previous")
    changed_vertices = broadcast_if_small(
        assigned.frame.where(is_changed), assigned.measures["n_moved"]
    )
    neighbour_changes = (
        edges.hubs.join(to_arcs(edges.frame), changed_vertices, "id")
        .groupBy(col("neighbour").alias("id"))
        .agg(
            F.min("core_number").alias("moved_to"),
            F.max("previous").alias("moved_from"),
        )
    )
    is_affected = expr("moved_to < core_number AND core_number <= moved_from")
    task = when(
        is_changed | is_affected | ~blocks.in_split_band("core_number"), col("task")
    )
    return save(
        assigned.frame.join(neighbour_changes, "id", "left")
        .withColumn("task", task)
        .drop(*neighbour_changes.columns[1:]),
        n_due=count("task"),
        load=expr("sum(IF(task IS NULL, 0, degree))"),
    )


def _get_outgoing_arcs(
    condition: Column, max_vertices: int, edges: _Edges, state: Saved
) -> DataFrame:
    """Return arcs from vertices matching ``condition``, with their state and the neighbour's ``bound``.

    When few vertices match, the first join acts as the filter. When many do, it is cheaper to join
    each edge once and only then expand it into two arcs.
    """
    if 3 * max_vertices < state.n_rows:
        bounds = state.lookup("id", "core_number").toDF("neighbour", "bound")
        sources = broadcast_if_small(state.frame.where(condition), max_vertices)
        outgoing = edges.hubs.join(to_arcs(edges.frame), sources, "id")
        return edges.hubs.join(outgoing, bounds, "neighbour")
    endpoints = state.lookup("*", condition.alias("chosen")).drop("degree", "previous")
    joined_edges = join_both_ends(edges.frame, endpoints, hubs=edges.hubs)
    arcs = to_arcs_with_endpoint_values(joined_edges, endpoints.columns[1:])
    return arcs.where("chosen").withColumnRenamed("neighbour_core_number", "bound")


def _lower_bounds_in_tasks(
    edges: _Edges,
    assigned: Saved,
    blocks: Blocks,
    n_active: int,
    n_tasks: int,
    levels: Sequence[int] | None,
) -> Saved:
    """Lower the bounds of the ``n_active`` vertices that have a ``task``, and return the new state.

    An edge is sent only to the task of its higher endpoint. A lower endpoint in another task cannot
    lose the edge during this pass, and counts it as part of its degree.
    """
    is_active = col("task").isNotNull()

    def get_downward_arcs(condition: Column, max_vertices: int) -> DataFrame:
        return (
            _get_outgoing_arcs(is_active & condition, max_vertices, edges, assigned)
            .where("bound < core_number OR (bound = core_number AND neighbour < id)")
            .selectExpr("task", "id", "neighbour", "bound", "1L AS weight")
        )

    arcs = get_downward_arcs(~blocks.is_hub, n_active)
    if blocks.n_hubs:
        arcs = arcs.union(
            _aggregate_hub_arcs(get_downward_arcs(blocks.is_hub, blocks.n_hubs), blocks)
        )
    inactive = assigned.frame.where(~is_active).selectExpr(
        "id", "degree", "core_number", "core_number AS previous"
    )
    updated = (
        arcs.union(
            assigned.frame.where(is_active).select(
                "task", "id", "id", "core_number", "degree"
            )
        )
        .repartitionById(n_tasks, "task")
        .drop("task")
        .mapInArrow(partial(fixpoints.lower_bounds, levels=levels), inactive.schema)
    )
    return _save_state(updated.union(inactive))


def _aggregate_hub_arcs(hub_arcs: DataFrame, blocks: Blocks) -> DataFrame:
    """Pre-aggregate arcs that are equivalent within a task, so that even a hub's arcs fit in one.

    For a neighbour in another task only the bound matters, and E edges allow fewer than
    2 * sqrt(E) distinct bounds.
    """
    is_same_task = col("task") == blocks.task_of("neighbour", "bound")
    neighbour = when(is_same_task, col("neighbour")).alias("neighbour")
    return hub_arcs.groupBy("task", "id", neighbour, "bound").agg(
        F.sum("weight").alias("weight")
    )


def _peel_split_bands(
    edges: _Edges, state: Saved, blocks: Blocks, levels: Sequence[int] | None
) -> Saved:
    """Lower by one level each bound in a split band that is infeasible even if all higher ones hold.

    The vertices with bound b form a separate subgraph, peeled at b, in which edges to higher bounds
    count towards the initial degree and are never removed.
    """
    in_split_band = blocks.in_split_band("core_number")
    max_vertices = blocks.n_in_split_bands + state.measures["n_moved"]
    supporting_arcs = _get_outgoing_arcs(
        in_split_band, max_vertices, edges, state
    ).where("bound >= core_number")
    same_level_dst = (
        "IF(bound = core_number AND neighbour < id, neighbour, NULL) AS dst"
    )
    endpoints = save(
        supporting_arcs.selectExpr("core_number", "id", same_level_dst)
    ).frame
    peeling = Peeling(
        endpoints.dropna().withColumnRenamed("id", "src"),
        [DegreeConstraint("count", col("core_number"))],
        scope=["core_number"],
    )
    initial_state = (
        endpoints.groupBy("core_number", "id").count().withColumn("pinned", lit(False))
    )
    with_support = state.frame.join(
        peeling.finish(initial_state).lookup("id", "count"), "id", "left"
    )
    decrement = (in_split_band & col("count").isNull()).cast("long")
    new_bound = _round_down_to_level(col("core_number") - decrement, levels)
    return _save_state(with_support.withColumn("core_number", new_bound))
