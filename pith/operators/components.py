"""Connected components by iterative graph contraction.

In each step, every vertex picks a leader among itself and its neighbours, and edges are rewritten
to connect leaders. Using a new hash seed each step shrinks any graph by a constant factor,
regardless of diameter (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
Once the contracted graph is small enough, the remaining merges run locally within tasks.

Contraction removes edges slowly in well-connected graphs. A graph too large for one task therefore
runs minimum-id label propagation in ``shards`` first, and contracts only what has not converged.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from pith.functions.endpoints import required_id
from pith.graph import Graph
from pith.operators import fixpoints
from pith.operators.edges import to_arcs, canonicalize_edges
from pith.operators.rules import WARMUP_STEPS, PropagateLabels
from pith.operators.shards import Shards, needs_shards
from pith.operators.vertices import (
    get_distinct_ids,
    with_member_names,
    restrict_vertices,
    with_names,
)
from pith.plans.hot_keys import SkewAwareJoin
from pith.plans.hubs import NO_HUBS, Hubs
from pith.plans.joins import join_both_ends, join_end
from pith.plans.scratch import (
    Saved,
    as_lookup,
    replace_saved,
    save,
    short_lived_scratch,
)
from pith.plans.sizing import (
    partition_by_keys,
    can_broadcast,
    broadcast_if_small,
    get_max_task_rows,
)

# Beyond this limit, propagation costs more than the contraction work it could save.
_MAX_PROPAGATION_STEPS = 36


def label_components(
    edges: DataFrame,
    scope: Sequence[str] = (),
    *,
    vertices: DataFrame | None = None,
    weight: int | Column = 1,
) -> Saved:
    """Return one (scope, id, degree, component) row per vertex in ``edges`` or ``vertices``.

    Each component is labelled with its minimum id. An edge adds ``weight`` to each endpoint's degree.
    """
    with short_lived_scratch() as keep:
        leaders = save(
            _lowest_leaders(edges, scope, vertices, weight), n_ends=F.sum("degree")
        )
        is_large = needs_shards(edges.sparkSession, leaders.measures["n_ends"])
        if is_large and can_propagate_labels(leaders.frame):
            shards = Shards(leaders.frame, edges, scope)
            propagated = propagate_labels(
                shards, rule=PropagateLabels(first_label="leader")
            )
            leaders = save(propagated, n_ends=F.sum("degree"))
        return keep(complete_labels(edges, leaders, scope))


def can_propagate_labels(vertices: DataFrame) -> bool:
    """Return whether the ids are ``bigint``, as required for messages between shards."""
    return dict(vertices.dtypes)["id"] == "bigint"


def try_converge_labels(shards: Shards, rule: PropagateLabels | None = None) -> bool:
    """Propagate ``leader`` labels up to the step limit and return whether they converged."""
    return shards.run(rule or PropagateLabels(), WARMUP_STEPS + _MAX_PROPAGATION_STEPS)


def propagate_labels(
    shards: Shards, *state_cols: str, rule: PropagateLabels | None = None
) -> DataFrame:
    """Propagate labels and return the vertices with ``component`` if converged, else ``leader``."""
    converged = try_converge_labels(shards, rule)
    vertices = shards.vertices(*state_cols, "leader")
    return vertices.withColumnRenamed("leader", "component") if converged else vertices


def complete_labels(edges: DataFrame, leaders: Saved, scope: Sequence[str]) -> Saved:
    """Resolve each vertex's ``leader`` (a reachable vertex) to its ``component``, if needed.

    Each component's minimum id must be a leader, and the ``n_ends`` measure must be the degree sum.
    """
    if "component" in leaders.frame.columns:
        return leaders
    with short_lived_scratch() as keep:
        hubs = Hubs.of(leaders, scope)
        n_edges = (leaders.measures["n_ends"] or 0) // 2
        contracted = contract_edges(edges, leaders, scope, hubs)
        if n_edges <= get_max_task_rows(edges.sparkSession):
            labels = _merge_in_tasks(contracted, n_edges, leaders.n_rows, scope)
        else:
            labels = _label_contracted_graph(save(contracted), leaders.n_rows, scope)
        return keep(inherit_labels(leaders, labels, scope, hubs))


def labels_from_edge_counts(edge_counts: DataFrame, leaders: Saved) -> Saved:
    """Like ``complete_labels``, but use ``Shards.tally`` by ``leader`` to avoid the edge join."""
    with short_lived_scratch() as keep:
        labels = _label_contracted_graph(
            save(_distinct_leader_edges(edge_counts, ())), leaders.n_rows, ()
        )
        return keep(inherit_labels(leaders, labels, ()))


def _label_contracted_graph(
    edges: Saved, n_vertices: int, scope: Sequence[str]
) -> DataFrame:
    """Return a (scope, id, component) lookup table for a contracted graph of any size."""
    steps = []
    while not edges.fits_tasks(scope):
        assignments = save(pick_leaders_by_hash(edges.frame, scope, seed=len(steps)))
        leaders = assignments.select(*scope, "id", "leader")
        hubs = Hubs.of(assignments, scope, "n_links")
        edges = replace_saved(
            edges, save(contract_edges(edges.frame, leaders, scope, hubs))
        )
        steps.append((leaders, hubs))
        n_vertices = leaders.n_rows
    labels = _merge_in_tasks(edges.frame, edges.n_rows, n_vertices, scope)
    if not steps:
        return labels
    for leaders, hubs in reversed(steps):
        inherited = inherit_labels(leaders, labels, scope, hubs)
        labels = inherited.lookup()
    return _relabel_by_min_id(inherited, scope)


def _lowest_leaders(
    edges: DataFrame,
    scope: Sequence[str],
    vertices: DataFrame | None,
    weight: int | Column,
) -> DataFrame:
    """Pick initial leaders by minimum id, so that each component's label is among the leaders."""
    arcs = to_arcs(edges.withColumn("weight", lit(weight)), *scope, "weight")
    if vertices is not None:
        arcs = arcs.union(vertices.selectExpr(*scope, "0", "id", "id"))
    return arcs.groupBy(*scope, "id").agg(
        expr("sum(weight) AS degree"), expr("least(id, min(neighbour)) AS leader")
    )


def pick_leaders_by_hash(
    edges: DataFrame, scope: Sequence[str], seed: int
) -> DataFrame:
    """Pick each endpoint's leader by minimum hash among itself and its neighbours.

    The columns are (scope, id, leader, n_links).
    """
    best_neighbour = f"min_by(neighbour, xxhash64({seed}, neighbour))"
    leader = f"IF(xxhash64({seed}, id) < xxhash64({seed}, {best_neighbour}), id, {best_neighbour}) AS leader"
    by_endpoint = to_arcs(edges, *scope).groupBy(*scope, "id")
    return by_endpoint.agg(expr(leader), count("*").alias("n_links"))


def contract_edges(
    edges: DataFrame, leaders: Saved, scope: Sequence[str], hubs: Hubs = NO_HUBS
) -> DataFrame:
    """Replace endpoints with their leaders, dropping self-loops and duplicate edges."""
    labelled_edges = join_both_ends(
        edges, leaders.lookup(*scope, "id", "leader"), scope, hubs=hubs
    )
    return _distinct_leader_edges(labelled_edges, scope)


def _distinct_leader_edges(
    labelled_edges: DataFrame, scope: Sequence[str]
) -> DataFrame:
    pairs = labelled_edges.where("src_leader != dst_leader").selectExpr(
        *scope,
        "least(src_leader, dst_leader) AS src",
        "greatest(src_leader, dst_leader) AS dst",
    )
    return pairs.distinct()


def _merge_in_tasks(
    edges: DataFrame, n_edges: int, n_vertices: int, scope: Sequence[str]
) -> DataFrame:
    schema = edges.selectExpr(*scope, "src AS id", "src AS component").schema
    partitioned = partition_by_keys(edges, n_edges, scope)
    labels = partitioned.mapInArrow(
        partial(fixpoints.merge_labels, scope=scope), schema
    )
    return broadcast_if_small(labels, min(2 * n_edges, n_vertices))


def inherit_labels(
    leaders: Saved, labels: DataFrame, scope: Sequence[str], hubs: Hubs = NO_HUBS
) -> Saved:
    """Assign each vertex its leader's label. A leader without edges is its own component."""
    columns = [column for column in leaders.frame.columns if column != "leader"]
    joined = join_end(leaders.frame, labels, "leader", scope, "left", hubs)
    return save(
        joined.selectExpr(*columns, "coalesce(leader_component, leader) AS component")
    )


def _relabel_by_min_id(labels: Saved, scope: Sequence[str]) -> DataFrame:
    join_keys = [*scope, "component"]
    aggregates = F.min("id").alias("lowest"), count("*").alias("n_vertices")
    min_ids = save(labels.frame.groupBy(*join_keys).agg(*aggregates))
    joined = SkewAwareJoin(join_keys, load="n_vertices", spread=["id"]).stored(
        labels.frame, min_ids
    )
    return broadcast_if_small(
        joined.selectExpr(*scope, "id", "lowest AS component"), labels.n_rows
    )


def label_graph(graph: Graph) -> Saved:
    """Return one (id, degree, component) row per vertex, including those found only in edges."""
    vertex_ids = graph.vertices.select(required_id())
    return label_components(canonicalize_edges(graph.edges), vertices=vertex_ids)


def connected_components(graph: Graph) -> DataFrame:
    """Return one (id, component) row per vertex. An isolated vertex is its own component."""
    return label_graph(graph).frame.select("id", "component")


def component_sizes(membership: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one (component, n_vertices) row per component of an (id, component) table."""
    return membership.groupBy(*scope, "component").agg(count("*").alias("n_vertices"))


def with_component_size(membership: DataFrame) -> DataFrame:
    """Add ``component_size`` to an (id, component) table.

    Uses a join because a window would put a giant component into a single partition.
    """
    sizes = save(
        component_sizes(membership).withColumnRenamed("n_vertices", "component_size")
    )
    skew_join = SkewAwareJoin(["component"], load="component_size", spread=["id"])
    return skew_join.stored(membership, sizes).select(
        *membership.columns, "component_size"
    )


def largest_component_labels(membership: Saved, scope: Sequence[str] = ()) -> DataFrame:
    """Return a lookup table of each scope's largest ``component``; ties go to the lowest label."""
    largest_label = expr(
        "min_by(component, struct(-n_vertices, component)) AS component"
    )
    largest = (
        component_sizes(membership.frame, scope).groupBy(*scope).agg(largest_label)
    )
    return as_lookup(largest, membership.n_rows if scope else 1)


def filter_to_largest_component(
    membership: Saved, scope: Sequence[str] = ()
) -> DataFrame:
    """Filter an (id, component) table to the largest component in each scope."""
    largest = largest_component_labels(membership, scope)
    return membership.frame.join(largest, [*scope, "component"], "left_semi")


def extract_largest_component(graph: Graph, membership: Saved) -> Graph:
    """Extract the largest component using a precomputed (id, degree, component) table."""
    members = filter_to_largest_component(membership).select("id")
    n_members = membership.n_rows
    if not can_broadcast(members.sparkSession, n_members):
        saved_members = save(members)
        members = saved_members.frame
        n_members = saved_members.n_rows
    hubs = Hubs.of(membership)
    edges = edges_of_components(
        canonicalize_edges(graph.edges), broadcast_if_small(members, n_members), hubs
    )
    return Graph(with_member_names(members, n_members, graph.vertices), edges)


def edges_of_components(edges: DataFrame, members: DataFrame, hubs: Hubs) -> DataFrame:
    """Return the edges among ``members``.

    ``members`` must consist of whole components, so joining on one endpoint is sufficient.
    """
    return join_end(edges, members.select("id"), "src", how="left_semi", hubs=hubs)


def largest_component(graph: Graph) -> Graph:
    """Return the component with most vertices, ties to the lowest id; empty for an empty graph."""
    return extract_largest_component(graph, label_graph(graph))


def components_containing(graph: Graph, ids: DataFrame) -> Graph:
    """Return the components containing any of ``ids``, with ``component`` added to both tables."""
    membership = label_graph(graph)
    matched = restrict_vertices(membership.frame, get_distinct_ids(ids))
    components = save(matched.select("component").distinct())
    members = membership.frame.drop("degree").join(
        components.lookup(), "component", "left_semi"
    )
    lookup = as_lookup(members, membership.n_rows)
    hubs = Hubs.of(membership)
    edges = join_end(canonicalize_edges(graph.edges), lookup, "src", hubs=hubs)
    vertices = with_names(members, graph.vertices).select("id", "name", "component")
    return Graph(vertices, edges.withColumnRenamed("src_component", "component"))
