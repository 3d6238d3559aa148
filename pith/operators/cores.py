"""The k-core, the largest vertex set whose members all have degree at least k within it."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, expr, lit

from pith.errors import require_positive
from pith.graph import Graph
from pith.operators import fixpoints
from pith.operators.components import (
    complete_labels,
    filter_to_largest_component,
    extract_largest_component,
    label_components,
    with_component_size,
)
from pith.operators.edges import canonicalize_edges, get_induced_edges
from pith.operators.peeling import Peeling, DegreeConstraint, peel
from pith.operators.vertices import with_member_names
from pith.plans.hubs import Hubs
from pith.plans.ranking import with_row_number
from pith.plans.scratch import Saved, as_lookup, save
from pith.plans.sizing import partition_by_keys, get_small_group_threshold


@dataclass(frozen=True)
class LabelledCore:
    """A core's (scope, id, degree, component) rows and its induced edges."""

    members: Saved
    edges: DataFrame


def find_core_members(edges: DataFrame, k: int, scope: Sequence[str] = ()) -> Saved:
    """Return one (scope, id, degree) row per k-core member, with its degree within the core."""
    require_positive(k=k)
    return peel(edges, DegreeConstraint("degree", k), scope=scope).select(
        *scope, "id", "degree"
    )


def _compute_core_and_edges(
    edges: DataFrame,
    k: int | Column,
    scope: Sequence[str] = (),
    weight: int | Column = 1,
    with_labels: bool = False,
) -> tuple[Saved, DataFrame]:
    if not isinstance(k, Column):
        require_positive(k=k)
    peeling = Peeling(edges, [DegreeConstraint("degree", k, weight, weight)], scope)
    state = peeling.from_whole_graph(with_labels)
    core = state.select(*state.frame.drop("pinned").columns)
    return core, get_induced_edges(edges, core.lookup(), scope, peeling.hubs)


def labelled_core(
    edges: DataFrame,
    k: int | Column,
    scope: Sequence[str] = (),
    weight: int | Column = 1,
) -> LabelledCore:
    """Compute the k-core and label its connected components.

    ``k`` may be a scope column, and ``weight`` a column with each row's edge multiplicity.
    """
    core, induced_edges = _compute_core_and_edges(
        edges, k, scope, weight, with_labels=True
    )
    if core.frame.columns[-1] in ("leader", "component"):
        return LabelledCore(complete_labels(edges, core, scope), induced_edges)
    saved_edges = save(induced_edges).frame
    core.discard()
    return LabelledCore(
        label_components(saved_edges, scope, weight=weight), saved_edges
    )


def find_core_members_by_scope(
    edges: Saved, k: int | Column, scope: Sequence[str], weight: int | Column = 1
) -> Saved:
    """Return the ``members`` of ``labelled_core``, optimized for many mostly small scopes.

    Scopes whose row counts are well below the per-task limit need a single shuffle. Only the
    larger ones go through the iterative passes.
    """
    counts = edges.frame.groupBy(*scope).count()
    large_scopes = save(
        counts.where(col("count") > get_small_group_threshold(edges.frame.sparkSession))
    )
    constraint_cols = {
        "weight": lit(weight).cast("long"),
        "minimum": lit(k).cast("long"),
    }
    small_scope_edges = edges.frame.join(
        large_scopes.lookup(), list(scope), "left_anti"
    ).withColumns(constraint_cols)
    partitioned = partition_by_keys(
        small_scope_edges.select(*scope, "src", "dst", *constraint_cols),
        edges.n_rows,
        scope,
    )
    members = partitioned.mapInArrow(
        partial(fixpoints.label_cores, scope=scope),
        small_scope_edges.selectExpr(
            *scope, "src AS id", "0L AS degree", "src AS component"
        ).schema,
    )
    if large_scopes.n_rows:
        large_scope_edges = save(
            edges.frame.join(large_scopes.lookup(), list(scope), "left_semi")
        ).frame
        members = members.unionByName(
            labelled_core(large_scope_edges, k, scope, weight).members.frame
        )
    return save(members)


def k_core(graph: Graph, k: int) -> Graph:
    """Return the whole k-core, which may be disconnected or empty."""
    core, edges = _compute_core_and_edges(canonicalize_edges(graph.edges), k)
    return Graph(with_member_names(core.frame, core.n_rows, graph.vertices), edges)


def largest_k_core(graph: Graph, k: int) -> Graph:
    """Return the k-core component with the most vertices, breaking ties by lowest id.

    The core is computed before the component is selected; the reverse order gives different results.
    """
    core = labelled_core(canonicalize_edges(graph.edges), k)
    return extract_largest_component(Graph(graph.vertices, core.edges), core.members)


def largest_core_edges(edges: DataFrame, k: int) -> tuple[Saved, DataFrame]:
    """Return the (id, degree) rows of ``largest_k_core``, and its edges in their original direction."""
    core = labelled_core(edges.select("src", "dst"), k)
    members = save(filter_to_largest_component(core.members).select("id", "degree"))
    hubs = Hubs.of(members)
    return members, get_induced_edges(
        edges.select("src", "dst"), members.lookup(), hubs=hubs
    )


def summarize_core_components(edges: DataFrame, k: int) -> DataFrame:
    """Return one row per component of the k-core, ranked by size, with its counts and degree range.

    ``density`` is the fraction of the component's pairs of distinct vertices that are adjacent.
    """
    core = labelled_core(canonicalize_edges(edges.select("src", "dst")), k)
    pairs = core.edges.where("src != dst").distinct()
    pair_counts = pairs.groupBy(col("src").alias("id")).agg(count("*").alias("n_pairs"))
    component_stats = (
        core.members.frame.join(pair_counts, "id", "left")
        .groupBy("component")
        .agg(
            count("*").alias("n_vertices"),
            expr("sum(degree) div 2 AS n_edges"),
            F.min("degree").alias("min_degree"),
            F.max("degree").alias("max_degree"),
            expr("try_divide(sum(n_pairs), count(*) / 2 * (count(*) - 1)) AS density"),
        )
    )
    order = [desc("n_vertices"), asc("component")]
    ranked = with_row_number(save(component_stats), order, "size_rank")
    return ranked.select("component", "size_rank", *component_stats.columns[1:])


def find_core_corona(edges: DataFrame, k: int) -> DataFrame:
    """Return the members with degree exactly ``k`` in the core, as (id, cluster_id, cluster_size).

    A cluster is a connected set of such members: if one of them leaves the core, all of them do.
    """
    core = find_core_members(edges, k)
    corona = core.frame.where(col("degree") == k)
    corona_edges = get_induced_edges(edges, as_lookup(corona, core.n_rows))
    clusters = label_components(corona_edges, vertices=corona)
    return with_component_size(clusters.frame).selectExpr(
        "id", "component AS cluster_id", "component_size AS cluster_size"
    )
