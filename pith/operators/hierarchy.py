"""Connected components of all k-cores, computed in a single run.

Labelling each core separately would duplicate every edge once per level. Instead, each vertex first
follows pointers to neighbours with an equal or higher core number. That path stays inside every
core containing the vertex, so the vertex it reaches, its *basin*, can represent it at all levels.
Only the much smaller contracted graph of basins is then labelled, for all levels at once.

A *level* is a core number present in the graph; all k between two levels have the same core.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    element_at,
    explode,
    expr,
    lit,
    sort_array,
)

from pith.operators.components import label_components
from pith.operators.core_numbers import compute_core_numbers_and_edge_counts
from pith.operators.edges import to_arcs_with_endpoint_values
from pith.operators.rules import WARMUP_STEPS, PropagateFromHigherCores
from pith.operators.shards import Shards
from pith.operators.vertices import get_distinct_ids
from pith.plans.hubs import Hubs
from pith.plans.joins import join_both_ends, join_end
from pith.plans.scratch import Saved, save

# Each pointer jump doubles the path length covered. The count does not affect the result.
_POINTER_JUMPS = 2
# Propagation steps for sharded basin assignment. This count does not affect the result either.
_ASCENT_STEPS = 12

_K_VALUES_PER_ROW = 100_000

_COUNTS = ("n_vertices", "n_edges")


@dataclass(frozen=True)
class NestedCores:
    """The tree of connected cores. Build it once with ``of`` and reuse it across reports."""

    _levels: Column
    _basins: Saved
    _labels: Saved
    _components: Saved

    @classmethod
    def of(cls, edges: DataFrame) -> "NestedCores":
        """Build the core hierarchy from an edge table."""
        core_numbers, edge_counts = compute_core_numbers_and_edge_counts(
            edges, _assign_basins_in_shards
        )
        # Safe to collect: a graph with E edges has fewer than 2 * sqrt(E) distinct core numbers.
        distinct_levels = core_numbers.frame.agg(
            sort_array(collect_set("core_number"))
        ).first()[0]
        levels = expr(
            f"array({', '.join(f'{level}L' for level in [0, *distinct_levels])})"
        )
        levels_to_top = F.slice(
            levels, 2, array_position(levels, col("top")).cast("int") - 1
        )
        level_col = explode(levels_to_top).alias("level")

        if edge_counts is not None:
            basins = core_numbers.select(
                "id", expr("core_number AS top"), expr("leader AS basin")
            )
            endpoint_counts = edge_counts.frame.toDF(
                "src_top", "src_basin", "dst_top", "dst_basin", "n_ends"
            )
        else:
            basins = _climb(edges, core_numbers)
            joined = join_both_ends(edges, basins.lookup(), hubs=Hubs.of(core_numbers))
            endpoint_counts = joined.withColumn("n_ends", lit(2))
        basin_edges = save(_count_basin_edges(endpoint_counts)).frame
        basin_pairs = basin_edges.groupBy("src", "dst").agg(F.max("top").alias("top"))
        labels = label_components(
            basin_pairs.select(level_col, "src", "dst"), ["level"]
        ).select("level", col("id").alias("basin"), col("component").alias("label"))
        basin_stats = _summarize_basins(basins.frame, basin_edges).select(
            "*", level_col
        )
        components = (
            basin_stats.join(labels.lookup(), ["level", "basin"])
            .groupBy("level", "label")
            .agg(*_build_component_aggregates())
        )
        return cls(levels, basins, labels, save(components))

    def hierarchy(self) -> DataFrame:
        """Return one (k, component, parent, n_vertices, n_edges) row per component of every k-core.

        ``parent`` is the component of the (k-1)-core that contains it, and null for k = 1.
        """
        parent_labels = self._labels.lookup("level", "basin", "label").toDF(
            "below", "label", "outer"
        )
        parents = self._components.lookup("level", "label", "component")
        tree = (
            self._with_level_below(self._components.frame)
            .join(parent_labels, ["below", "label"], "left")
            .join(parents.toDF("below", "outer", "parent"), ["below", "outer"], "left")
        )
        return _explode_k_range(tree).selectExpr(
            "k", "component", "IF(k = below + 1, parent, component) AS parent", *_COUNTS
        )

    def profile(self) -> DataFrame:
        """Return one row per k with the size of the k-core and of its largest component."""
        largest_expr = (
            "min(struct(-n_vertices, component, n_vertices, n_edges)) AS largest"
        )
        per_level = self._components.frame.groupBy("level").agg(
            *(F.sum(name).alias(name) for name in _COUNTS),
            count("*").alias("n_components"),
            expr(largest_expr),
        )
        return _explode_k_range(self._with_level_below(per_level)).selectExpr(
            "k",
            *_COUNTS,
            "n_components",
            "largest.component AS largest_component",
            "largest.n_vertices AS largest_vertices",
            "largest.n_edges AS largest_edges",
        )

    def communities(self, ids: DataFrame) -> DataFrame:
        """Return each distinct id's component in the highest core that contains it.

        The columns are (id, k, component, n_vertices, n_edges); an id with no edges has k = 0.
        """
        return (
            get_distinct_ids(ids)
            .join(self._basins.frame.withColumnRenamed("top", "level"), "id", "left")
            .join(self._labels.lookup(), ["level", "basin"], "left")
            .join(self._components.lookup(), ["level", "label"], "left")
            .selectExpr("id", "level AS k", "component", *_COUNTS)
            .fillna(0, ["k", *_COUNTS])
        )

    def _with_level_below(self, df: DataFrame) -> DataFrame:
        position = array_position(self._levels, col("level")).cast("int")
        return df.withColumn("below", element_at(self._levels, position - 1))


def _build_component_aggregates() -> list[Column]:
    return [
        F.min("component").alias("component"),
        *(F.sum(c).alias(c) for c in _COUNTS),
    ]


def _assign_basins_in_shards(shards: Shards) -> list[str]:
    """Set ``leader`` to the lowest id found via equal or higher cores; most vertices will share it."""
    shards.run(PropagateFromHigherCores(), WARMUP_STEPS + _ASCENT_STEPS)
    return ["leader"]


def _climb(edges: DataFrame, core_numbers: Saved) -> Saved:
    """Return (id, top, basin) rows, where ``top`` is the core number.

    Ties on core number go to the higher degree, which keeps the number of basins small.
    """
    priorities = core_numbers.lookup(
        "id", expr("core_number - 0.5D / degree AS height")
    )
    arcs = to_arcs_with_endpoint_values(join_both_ends(edges, priorities), ["height"])
    basin_expr = "max_by(IF(neighbour_height >= height, neighbour, id), neighbour_height) AS basin"
    basins = save(
        arcs.groupBy("id").agg(expr("ceil(max(height)) AS top"), expr(basin_expr))
    )
    for _ in range(_POINTER_JUMPS):
        next_hop = join_end(basins.frame, basins.lookup("id", "basin"), "basin")
        basins = save(next_hop.selectExpr("id", "top", "basin_basin AS basin"))
    return basins


def _count_basin_edges(endpoint_counts: DataFrame) -> DataFrame:
    """Count edges within and between basins, grouped by the highest level containing the edge."""
    canonical_edges = endpoint_counts.selectExpr(
        "least(src_basin, dst_basin) AS src",
        "greatest(src_basin, dst_basin) AS dst",
        "least(src_top, dst_top) AS top",
        "n_ends",
    )
    return canonical_edges.groupBy("src", "dst", "top").agg(
        expr("sum(n_ends) div 2 AS n_edges")
    )


def _summarize_basins(basins: DataFrame, basin_edges: DataFrame) -> DataFrame:
    """Aggregate the minimum id, vertex count and edge count per basin and top level."""
    vertices = basins.selectExpr("basin", "top", "id AS component", "1L AS n_vertices")
    edges = basin_edges.selectExpr("src AS basin", "top", "n_edges")
    combined = vertices.unionByName(edges, allowMissingColumns=True)
    return combined.groupBy("basin", "top").agg(*_build_component_aggregates())


def _explode_k_range(df: DataFrame) -> DataFrame:
    """Repeat each row for every k in (below, level]. Many parallel edges make that range huge."""
    chunks = df.withColumn(
        "first_k", expr(f"explode(sequence(below + 1, level, {_K_VALUES_PER_ROW}))")
    )
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    return chunks.repartition(n_partitions, *chunks.columns).withColumn(
        "k",
        expr(
            f"explode(sequence(first_k, least(level, first_k + {_K_VALUES_PER_ROW - 1})))"
        ),
    )
