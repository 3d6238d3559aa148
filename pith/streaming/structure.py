"""Incremental maintenance of connected components and k-cores from a stream of edge events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pith.errors import require_positive
from pith.functions.endpoints import explode_endpoints
from pith.functions.events import is_addition
from pith.jobs.edge_store import EdgeStore
from pith.operators.components import (
    label_components,
    largest_component_labels,
    with_component_size,
)
from pith.operators.core_updates import update_core
from pith.operators.cores import labelled_core
from pith.plans.joins import join_both_ends, join_end
from pith.plans.scratch import Saved, as_lookup, save, short_lived_scratch
from pith.sources.versioned import KeyedTable
from pith.streaming.base import StreamJob

_PAIR = ["src", "dst"]


class ComponentTracker(StreamJob):
    """Tracks the connected components of all edges added so far. Removals are ignored.

    Past edges are not stored, and each vertex keeps its initial label. A second table maps every
    merged label to its current component. These two mappings are added as edges to each
    micro-batch's graph to represent the connectivity of existing vertices.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._members = KeyedTable(
            spark, f"{path}/members", "id long, label long", ["id"]
        )
        self._merges = KeyedTable(
            spark, f"{path}/merges", "label long, component long", ["label"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(is_addition()).select("src", "dst")

    def update(self, batch_df: DataFrame, version: int) -> None:
        batch_vertices = save(batch_df.select(explode_endpoints()).distinct())
        existing = save(self._members.read(before=version, keys=batch_vertices))
        label_edges = save(
            existing.frame.union(self._merges.read(before=version, keys=existing))
        ).frame
        labels = label_components(batch_df.union(label_edges)).frame.select(
            "id", "component"
        )
        referenced_labels = label_edges.selectExpr("label AS id").distinct()
        relabelled = labels.where("id != component").join(
            referenced_labels, "id", "left_semi"
        )
        already_merged = label_edges.where("id != label")
        new_merges = save(
            relabelled.join(already_merged, "id", "left_anti").toDF("id", "heir")
        )
        merges = new_merges.frame.toDF("label", "component")
        if new_merges.n_rows:
            stale_merges = join_end(
                self._merges.read(before=version), new_merges.lookup(), "component"
            )
            merges = merges.union(stale_merges.select("label", "component_heir"))
        self._merges.upsert(merges, version)
        new_members = labels.join(existing.lookup("id"), "id", "left_anti")
        self._members.upsert(new_members.toDF("id", "label"), version)

    def result(self) -> DataFrame:
        """Return one (id, component, component_size) row per endpoint."""
        merges = save(self._merges.read(before=self._members.next_version()))
        members = self._members.read().join(merges.lookup(), "label", "left")
        components = members.selectExpr("id", "coalesce(component, label) AS component")
        return with_component_size(save(components).frame)


class LargestCoreTracker(StreamJob):
    """Tracks the largest connected k-core of a stored graph as edges are added and removed.

    Each micro-batch updates the stored core and upserts only the changed members and edges. The
    members table is written last and commits the version, so readers of either table see the
    same version.
    """

    def __init__(self, spark: SparkSession, path: str, edges: DataFrame, k: int):
        require_positive(k=k)
        super().__init__(spark, path)
        self._k = k
        self._store = EdgeStore(spark, f"{path}/graph")
        self._store.load(edges)
        member_schema = "id long, degree long, component long, kept boolean"
        self._members = KeyedTable(spark, f"{path}/core/members", member_schema, ["id"])
        edge_schema = "src long, dst long, kept boolean"
        self._edges = KeyedTable(spark, f"{path}/core/edges", edge_schema, _PAIR)
        if not self._members.next_version():
            self._publish_stored_core()

    def update(self, batch_df: DataFrame, version: int) -> None:
        self._store.apply(batch_df, version)
        changed_edges = save(self._store.flipped_in(version))
        if not changed_edges.n_rows:
            return
        edges = save(self._store.edges(version).select(*_PAIR)).frame
        old_core = save(self._members.read(before=version).where("degree IS NOT NULL"))
        new_core = _flag_largest_component(
            update_core(edges, changed_edges.frame, old_core, self._k)
        )
        old_state = old_core.frame.selectExpr(
            "id", "struct(degree, component, kept) AS before"
        )
        member_states = save(new_core.join(old_state, "id", "full"))
        self._edges.upsert(
            _compute_edge_changes(edges, changed_edges, member_states), version
        )
        changed_members = member_states.frame.where(
            "NOT before <=> struct(degree, component, kept)"
        )
        self._members.upsert(changed_members.drop("before"), version)

    def result(self) -> DataFrame:
        """Return one (id, degree) row per vertex of the current core."""
        return self._members.read().where("kept").select("id", "degree")

    def edges(self) -> DataFrame:
        """Return the (src, dst) edges of the current core."""
        return (
            self._edges.read(before=self._members.next_version())
            .where("kept")
            .select(*_PAIR)
        )

    def _publish_stored_core(self) -> None:
        with short_lived_scratch():
            core = labelled_core(self._store.edges(version=0).select(*_PAIR), self._k)
            members = save(_flag_largest_component(core.members))
            edges = join_end(core.edges, members.lookup("id", "kept"), "src").where(
                "src_kept"
            )
            self._edges.upsert(edges.withColumnRenamed("src_kept", "kept"), version=0)
            self._members.upsert(members.frame, version=0)


def _flag_largest_component(members: Saved) -> DataFrame:
    largest_component = largest_component_labels(members).withColumn("kept", lit(True))
    flagged = members.frame.join(largest_component, "component", "left")
    return flagged.selectExpr("id", "degree", "component", "kept IS NOT NULL AS kept")


def _compute_edge_changes(
    edges: DataFrame, changed_edges: Saved, members: Saved
) -> DataFrame:
    """Return (src, dst, kept) for the edges that enter or leave the largest component."""
    changed_members = members.frame.where("(kept IS TRUE) != (before.kept IS TRUE)")
    changed_lookup = as_lookup(
        changed_members.selectExpr("id", "true AS switched"), members.n_rows
    )
    flagged = join_both_ends(edges, changed_lookup, how="left").where(
        "src_switched OR dst_switched"
    )
    # Materialize, or Spark would push the anti-join down to the full edge table and shuffle it.
    incident = save(flagged.select(*_PAIR)).frame
    unchanged = incident.join(
        changed_edges.lookup(*_PAIR), _PAIR, "left_anti"
    ).selectExpr(*_PAIR, "true", "true")
    candidates = changed_edges.frame.selectExpr(
        *_PAIR, "present", "NOT present AS was_present"
    ).union(unchanged)
    member_status = members.lookup("id", "kept", col("before.kept").alias("was_kept"))
    edge_status = join_both_ends(candidates, member_status).selectExpr(
        *_PAIR,
        "(present AND src_kept AND dst_kept) IS TRUE AS kept",
        "(was_present AND src_was_kept AND dst_was_kept) IS TRUE AS was_kept",
    )
    return edge_status.where("kept != was_kept").drop("was_kept")
