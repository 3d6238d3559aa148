"""K-cores computed over many overlapping vertex sets at once: groups and ego networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from pith.errors import require_positive
from pith.operators.components import (
    component_sizes,
    filter_to_largest_component,
    label_components,
)
from pith.operators.cores import find_core_members_by_scope
from pith.operators.edges import to_arcs
from pith.operators.vertices import get_distinct_ids, restrict_vertices
from pith.plans.joins import distinct_after_join, join_both_ends, join_end
from pith.plans.scratch import Saved, save

_GROUP = ["group_id"]


def deduplicate_memberships(members: DataFrame) -> Saved:
    """Return the distinct (group_id, id) rows with a non-null id."""
    return save(members.select("group_id", "id").where("id IS NOT NULL").distinct())


def find_edges_within_groups(edges: DataFrame, memberships: Saved) -> Saved:
    """Return one (group_id, src, dst, multiplicity) row per group and pair of adjacent members.

    Avoids a self-join of the memberships. Each pair is joined to the groups of the endpoint with
    fewer groups, then semi-joined on the other endpoint, so a vertex in very many groups does not
    fan out its edges (Chiba and Nishizeki, "Arboricity and subgraph listing algorithms", 1985).
    """
    group_counts = save(
        memberships.frame.groupBy("id").agg(count("*").alias("n_groups"))
    )
    src_first = (
        "src_n_groups < dst_n_groups OR (src_n_groups = dst_n_groups AND src <= dst)"
    )
    pairs = (
        join_both_ends(edges, group_counts.lookup())
        .selectExpr(
            f"IF({src_first}, src, dst) AS src", f"IF({src_first}, dst, src) AS dst"
        )
        .groupBy("src", "dst")
        .agg(count("*").alias("multiplicity"))
    )
    candidates = pairs.join(memberships.lookup().withColumnRenamed("id", "src"), "src")
    return save(join_end(candidates, memberships.lookup(), "dst", _GROUP, "left_semi"))


def _find_group_core_members(edges: DataFrame, memberships: Saved, k: int) -> Saved:
    group_edges = find_edges_within_groups(edges, memberships)
    return find_core_members_by_scope(
        group_edges, k, _GROUP, weight=col("multiplicity")
    )


def find_group_cores(edges: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Return each group's largest connected k-core as (group_id, id, degree)."""
    require_positive(k=k)
    cores = _find_group_core_members(edges, deduplicate_memberships(members), k)
    return filter_to_largest_component(cores, _GROUP).select("group_id", "id", "degree")


def audit_group_cores(edges: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Report whether each group is itself a connected k-core, with counts that explain any failure.

    ``n_weak`` counts the members whose degree within the group is below ``k``.
    """
    require_positive(k=k)
    memberships = deduplicate_memberships(members)
    group_edges = find_edges_within_groups(edges, memberships)
    labels = label_components(
        group_edges.frame,
        _GROUP,
        vertices=memberships.frame,
        weight=col("multiplicity"),
    )
    audit = labels.frame.groupBy("group_id").agg(
        count("*").alias("n_members"),
        expr("sum(degree) div 2 AS n_edges"),
        count_if(col("degree") < k).alias("n_weak"),
        expr("count_if(id = component) AS n_components"),
    )
    return audit.withColumn(
        "is_connected_core", expr("n_weak = 0 AND n_components = 1")
    )


def ego_cores(edges: DataFrame, ids: DataFrame, k: int) -> DataFrame:
    """Summarize each distinct id's circles: the components of the k-core among its neighbours.

    The columns are (id, n_neighbours, n_core_vertices, n_circles, largest_circle).
    """
    require_positive(k=k)
    egos = save(get_distinct_ids(ids))
    ego_arcs = restrict_vertices(to_arcs(edges), egos.lookup()).where("id != neighbour")
    neighbourhoods = save(distinct_after_join(ego_arcs.toDF("group_id", "id")))
    sizes = neighbourhoods.frame.groupBy("group_id").agg(
        count("*").alias("n_neighbours")
    )
    circle_stats = (
        component_sizes(
            _find_group_core_members(edges, neighbourhoods, k).frame, _GROUP
        )
        .groupBy("group_id")
        .agg(
            F.sum("n_vertices").alias("n_core_vertices"),
            count("*").alias("n_circles"),
            F.max("n_vertices").alias("largest_circle"),
        )
    )
    counts = sizes.join(circle_stats, "group_id", "left").withColumnRenamed(
        "group_id", "id"
    )
    return egos.frame.join(counts, "id", "left").fillna(0)
