"""K-core variants: multilayer, weighted, per-relation, directed and bipartite."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from pith.errors import require_positive
from pith.operators.components import filter_to_largest_component
from pith.operators.cores import labelled_core
from pith.operators.groups import deduplicate_memberships
from pith.operators.peeling import DegreeConstraint, peel
from pith.plans.sizing import broadcast_if_small


def compute_multilayer_core(
    edges: DataFrame, layers: Sequence[str], k: int
) -> DataFrame:
    """Return the largest vertex set with degree at least ``k`` for every ``rel`` in ``layers``.

    The result has ``id`` and one ``<layer>_degree`` column per layer.
    """
    require_positive(k=k, n_layers=len(layers))
    layer_filters = [col("rel") == layer for layer in layers]
    constraints = [
        DegreeConstraint(f"layer{i}", k, in_layer, in_layer)
        for i, in_layer in enumerate(layer_filters)
    ]
    core = peel(edges.where(col("rel").isin(*layers)), *constraints).frame
    return core.drop("pinned").toDF("id", *(f"{layer}_degree" for layer in layers))


def compute_weighted_core(
    edges: DataFrame, weights: Mapping[str, int], min_strength: int
) -> DataFrame:
    """Return (id, strength) for the largest subgraph whose vertices all reach ``min_strength``.

    An edge adds the weight of its ``rel`` to both endpoints. Relations with no weight are ignored.
    """
    require_positive(min_strength=min_strength, n_weights=len(weights))
    require_positive(
        **{f"the weight of {rel}": weight for rel, weight in weights.items()}
    )
    weight = coalesce(
        *(when(col("rel") == rel, value) for rel, value in weights.items())
    )
    constraint = DegreeConstraint("strength", min_strength, weight, weight)
    return peel(edges.where(col("rel").isin(*weights)), constraint).frame.drop("pinned")


def compute_relation_cores(edges: DataFrame, k: int) -> DataFrame:
    """Return the largest connected k-core for each non-null ``rel``, as (rel, id, degree)."""
    cores = labelled_core(edges.where("rel IS NOT NULL"), k, scope=["rel"])
    return filter_to_largest_component(cores.members, ["rel"]).select(
        "rel", "id", "degree"
    )


def compute_directed_core(edges: DataFrame, min_in: int, min_out: int) -> DataFrame:
    """Return (id, in_degree, out_degree) for the largest subgraph meeting both minimum degrees."""
    require_positive(min_in=min_in, min_out=min_out)
    constraints = DegreeConstraint("in_degree", min_in, at_src=0), DegreeConstraint(
        "out_degree", min_out, at_dst=0
    )
    return peel(edges, *constraints).frame.drop("pinned")


def compute_bipartite_core(
    members: DataFrame, min_members: int, min_groups: int
) -> DataFrame:
    """Return the largest set of memberships that satisfies ``min_members`` and ``min_groups``.

    The result is (group_id, id, n_members, n_groups), counted over the retained memberships.
    """
    require_positive(min_members=min_members, min_groups=min_groups)
    memberships = deduplicate_memberships(members).frame
    edges = memberships.selectExpr(
        "named_struct('is_group', true, 'number', group_id) AS src",
        "named_struct('is_group', false, 'number', id) AS dst",
    )
    min_degree = when(col("id.is_group"), min_members).otherwise(min_groups)
    core = peel(edges, DegreeConstraint("degree", min_degree))
    core_groups = core.frame.where("id.is_group").select("id.number", "degree")
    core_members = core.frame.where("NOT id.is_group").select("id.number", "degree")
    return (
        memberships.join(
            broadcast_if_small(core_members.toDF("id", "n_groups"), core.n_rows), "id"
        )
        .join(
            broadcast_if_small(core_groups.toDF("group_id", "n_members"), core.n_rows),
            "group_id",
        )
        .select("group_id", "id", "n_members", "n_groups")
    )
