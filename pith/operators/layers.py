"""Vertex removal order: peeling rounds, onion layers and distances from the core.

All three simulate a cascade that removes vertices in synchronous rounds, or *waves*. Knowing in
advance which vertices are removed limits the cascade to the edges between them. If that subgraph is
too large for one task, it is processed wave by wave in ``shards``. If that takes too many waves, it
is partitioned into blocks, and each pass recomputes every block from its neighbours' latest wave
numbers until they converge.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from pith.graph import Graph
from pith.operators import fixpoints
from pith.operators.blocks import cut_into_blocks
from pith.operators.components import largest_component_labels
from pith.operators.core_numbers import compute_core_numbers_with_callback
from pith.operators.cores import find_core_members, labelled_core
from pith.operators.degrees import compute_degrees
from pith.operators.edges import (
    to_arcs,
    canonicalize_edges,
    to_arcs_with_endpoint_values,
)
from pith.operators.rules import Cascade, PeelShells
from pith.operators.shards import Shards
from pith.operators.vertices import with_isolated
from pith.plans.joins import join_both_ends, join_end
from pith.plans.scratch import (
    Saved,
    as_lookup,
    replace_saved,
    save,
    short_lived_scratch,
)
from pith.plans.sizing import partition_by_keys


def fall_times(
    vertices: DataFrame, n_vertices: int, edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the removal waves for at most ``n_vertices`` (scope, id, slack) rows.

    Vertices with negative slack are removed in wave 1. Each edge to a removed vertex decrements the
    slack by one, and vertices that go negative form the next wave. The result has a (scope, id,
    wave, slack) row for every removed vertex, with its slack at the time of removal.
    """
    key_cols = [*scope, "id"]
    first_wave = vertices.where("slack < 0").selectExpr(
        *key_cols, "1L AS wave", "slack"
    )
    with short_lived_scratch() as keep:
        slacks = as_lookup(vertices.select(*key_cols, "slack"), n_vertices)
        non_loops = edges.select(*scope, "src", "dst").where("src != dst")
        slack_edges = save(
            join_both_ends(non_loops, slacks, scope).where(
                "src_slack >= 0 OR dst_slack >= 0"
            )
        )
        return first_wave.union(keep(_compute_later_waves(slack_edges, scope)).frame)


def _compute_later_waves(edges: Saved, scope: Sequence[str]) -> Saved:
    """Compute removal waves from wave 2 onward, given edges with the slack of both endpoints.

    Missing decrements from outside a block can only cause its wave numbers to be overestimated.
    They therefore decrease monotonically across passes, and are exact on convergence.
    """
    if fits_in_task := edges.fits_tasks(scope):
        block_edges = edges.frame.selectExpr("*", "0L AS src_block", "0L AS dst_block")
    elif waves := _compute_later_waves_in_shards(edges.frame, scope):
        return waves
    else:
        blocks = cut_into_blocks(edges.frame, scope).lookup(*scope, "id", "block")
        block_edges = save(join_both_ends(edges.frame, blocks, scope)).frame
    arcs = to_arcs_with_endpoint_values(block_edges, ["slack", "block"], *scope).where(
        "slack >= 0"
    )
    is_internal = expr("block = neighbour_block AND neighbour_slack >= 0")
    dst_cols = [*scope, "block", col("id").alias("dst"), "slack"]
    internal_arcs = arcs.where(is_internal).select(
        *dst_cols, col("neighbour").alias("src")
    )
    schema = arcs.selectExpr(*scope, "id", "0L AS wave", "slack").schema

    def compute_block_waves(decrements: DataFrame) -> Saved:
        # Pre-aggregate external decrements by wave so that even a hub's rows fit in one task.
        aggregated = (
            decrements.dropna()
            .groupBy(*dst_cols, "wave")
            .agg(count("*").alias("weight"))
        )
        combined = aggregated.withColumn("src", col("dst")).unionByName(
            internal_arcs.withColumn("weight", lit(1)), allowMissingColumns=True
        )
        partitioned = partition_by_keys(combined, 2 * edges.n_rows, [*scope, "block"])
        block_waves = partitioned.mapInArrow(
            partial(fixpoints.time_falls, scope=scope), schema
        )
        return save(block_waves, total=expr("sum(CAST(wave AS decimal(38, 0)))"))

    external_arcs = arcs.where(~is_internal).withColumn(
        "wave", expr("IF(neighbour_slack < 0, 1L, NULL)")
    )
    waves = compute_block_waves(external_arcs)
    converged = fits_in_task
    while not converged:
        joined = join_end(
            external_arcs,
            waves.lookup(*scope, "id", "wave"),
            "neighbour",
            scope,
            "left",
        )
        wave = coalesce("wave", "neighbour_wave")
        next_waves = compute_block_waves(
            joined.withColumn("wave", wave).drop("neighbour_wave")
        )
        converged = (next_waves.n_rows, next_waves.measures) == (
            waves.n_rows,
            waves.measures,
        )
        waves = replace_saved(waves, next_waves)
    return waves


def _compute_later_waves_in_shards(
    edges: DataFrame, scope: Sequence[str]
) -> Saved | None:
    """Sharded variant of ``_compute_later_waves``. Return None if there are too many waves."""
    with short_lived_scratch() as keep:
        arcs = to_arcs_with_endpoint_values(edges, ["slack"], *scope)
        vertices = arcs.selectExpr(
            *scope, "id", "bigint(slack) AS weight_slack", "false AS pinned"
        )
        shards = Shards(vertices.distinct(), edges, scope)
        if not shards.run(Cascade(["weight"])):
            return None
        later_waves = shards.vertices("wave", "weight_slack").where("wave > 1")
        return keep(
            save(later_waves.selectExpr(*scope, "id", "wave", "weight_slack AS slack"))
        )


def compute_removal_order(edges: DataFrame, k: int) -> DataFrame:
    """Compute ``peeling_rounds`` for the endpoints of an edge table."""
    core = find_core_members(edges, k).lookup("id", col("degree").alias("core_degree"))
    vertices = save(compute_degrees(edges).join(core, "id", "left"))
    non_core = vertices.frame.where("core_degree IS NULL").withColumn(
        "slack", col("degree") - k
    )
    return vertices.frame.join(
        fall_times(non_core, vertices.n_rows, edges), "id", "left"
    ).select(
        "id",
        "degree",
        col("wave").alias("removed_in"),
        coalesce("core_degree", col("slack") + k).alias("last_degree"),
    )


def peeling_rounds(graph: Graph, k: int) -> DataFrame:
    """Explain each vertex's k-core membership, as (id, degree, removed_in, last_degree).

    A peeling round removes all vertices of degree below ``k`` at once. ``removed_in`` counts from 1
    and is null for the core; ``last_degree`` is the degree on removal, or within the core.
    """
    order = with_isolated(
        compute_removal_order(canonicalize_edges(graph.edges), k), graph.vertices
    )
    return order.selectExpr(
        "id",
        "coalesce(degree, 0) AS degree",
        "IF(degree IS NULL, 1, removed_in) AS removed_in",
        "coalesce(last_degree, 0) AS last_degree",
    )


def compute_onion_layers(edges: DataFrame) -> DataFrame:
    """Return the onion decomposition of the endpoints as (id, core_number, shell_layer, layer).

    ``shell_layer`` is the peeling round that removes a vertex from its highest core, and ``layer``
    ranks the (core_number, shell_layer) pairs, outermost first. All shells are peeled in parallel.
    """
    core_numbers = compute_core_numbers_with_callback(
        edges, lambda shards: ["wave"] if shards.run(PeelShells()) else []
    )
    waves = (
        core_numbers
        if "wave" in core_numbers.frame.columns
        else _compute_shell_waves(edges, core_numbers)
    )
    # The unpartitioned window is small: one row per shell, and fewer than 2 * sqrt(E) for E edges.
    depths = waves.frame.groupBy("core_number").agg(F.max("wave").alias("depth"))
    outer_layers = F.sum("depth").over(Window.orderBy("core_number")) - col("depth")
    offsets = as_lookup(
        depths.select("core_number", outer_layers.alias("offset")), waves.n_rows
    )
    return waves.frame.join(offsets, "core_number").selectExpr(
        "id", "core_number", "wave AS shell_layer", "offset + wave AS layer"
    )


def _compute_shell_waves(edges: DataFrame, core_numbers: Saved) -> Saved:
    """Return the wave that removes each vertex from its highest core, as (core_number, id, wave)."""
    cores = core_numbers.lookup("id", col("core_number").alias("core"))
    # Assign each edge to its lower endpoint's shell; an endpoint in a higher shell becomes null.
    oriented_edges = join_both_ends(edges, cores).selectExpr(
        "least(src_core, dst_core) AS core_number",
        "IF(src_core <= dst_core, src, dst) AS src",
        "IF(src_core = dst_core, dst, NULL) AS dst",
    )
    shell_edges = save(oriented_edges).frame
    scope = ["core_number"]
    slacks = save(
        compute_degrees(shell_edges, scope)
        .where("id IS NOT NULL")
        .selectExpr("core_number", "id", "degree - core_number - 1 AS slack")
    )
    return save(
        fall_times(
            slacks.frame, slacks.n_rows, shell_edges.where("dst IS NOT NULL"), scope
        )
    )


def core_periphery(graph: Graph, k: int) -> DataFrame:
    """Classify every vertex relative to the k-core, as (id, placement, hops).

    ``placement`` is ``main_core`` or ``other_core`` for core members. Other vertices are
    ``attached`` if they have a path to the core, ``isolated`` if they have no edges, and
    ``detached`` otherwise. ``hops`` is the distance to the nearest core member.
    """
    edges = canonicalize_edges(graph.edges.select("src", "dst"))
    members = labelled_core(edges, k).members
    main_core = largest_component_labels(members).withColumn(
        "placement", lit("main_core")
    )
    core_vertices = members.frame.join(main_core, "component", "left").selectExpr(
        "id", "coalesce(placement, 'other_core') AS placement", "0L AS hops"
    )

    # Breadth-first search is equivalent to a cascade in which unvisited vertices have zero slack.
    core = members.lookup("id", "component")
    non_core_arcs = join_end(
        to_arcs(edges).join(core, "id", "left_anti"), core, "neighbour", how="left"
    )
    slack = expr("IF(count(neighbour_component) > 0, -1L, 0L) AS slack")
    non_core = save(non_core_arcs.groupBy("id").agg(slack))
    reachable = fall_times(non_core.frame, non_core.n_rows, edges).select("id", "wave")
    periphery = non_core.frame.join(reachable, "id", "left").selectExpr(
        "id", "IF(wave IS NULL, 'detached', 'attached') AS placement", "wave AS hops"
    )
    return with_isolated(core_vertices.union(periphery), graph.vertices).fillna(
        {"placement": "isolated"}
    )
