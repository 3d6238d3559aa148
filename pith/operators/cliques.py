"""Triangle counting and maximal clique enumeration.

Edges are oriented towards their higher-degree endpoint. With E edges, each vertex then has at most
sqrt(2E) successors regardless of its degree, which bounds the successor lists and avoids
enumerating all pairs of a hub's neighbours. Each clique is found once, from its first vertex.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, size, sort_array

from pith.operators.cores import find_core_members, largest_core_edges
from pith.operators.degrees import compute_degrees
from pith.operators.edges import canonicalize_edges
from pith.plans.joins import join_both_ends
from pith.plans.scratch import Saved, save
from pith.plans.sizing import broadcast_if_small

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def core_triangles(edges: DataFrame, k: int) -> DataFrame:
    """Compute triangle counts and local clustering coefficients in the largest connected k-core.

    The columns are (id, n_neighbours, n_triangles, clustering). ``clustering`` is the fraction of
    neighbour pairs that are adjacent, or null with fewer than two neighbours. Self-loops and
    duplicate edges count only towards core membership.
    """
    members, core_edges = largest_core_edges(edges, k)
    pairs = save(_to_simple_edges(core_edges))
    degrees = save(compute_degrees(pairs.frame))
    triangle_edges = _with_shared_successors(pairs, degrees).where("size(shared) > 0")
    triangle_counts = triangle_edges.selectExpr(
        "posexplode(concat(array(src, dst), shared)) AS (place, id)",
        "size(shared) AS n_shared",
    ).selectExpr("id", "0", "IF(place < 2, n_shared, 1)")
    counts = members.frame.selectExpr("id", "0L AS n_neighbours", "0L AS n_triangles")
    counts = counts.union(degrees.frame.selectExpr("id", "degree", "0")).union(
        triangle_counts
    )
    sums = [F.sum(name).alias(name) for name in ("n_neighbours", "n_triangles")]
    clustering = expr("try_divide(n_triangles, n_neighbours / 2 * (n_neighbours - 1))")
    return counts.groupBy("id").agg(*sums).withColumn("clustering", clustering)


def maximal_cliques(edges: DataFrame, min_size: int) -> DataFrame:
    """Return the sorted ``members`` of each maximal clique with at least ``min_size`` vertices."""
    if min_size < 2:
        raise ValueError(f"min_size must be at least 2, got {min_size!r}")
    pairs = save(_to_simple_edges(edges))
    oriented = save(
        _with_shared_successors(pairs, find_core_members(pairs.frame, min_size - 1))
    ).frame
    # Gather, per vertex, the edges among its successors and the successors each predecessor shares.
    successors = oriented.selectExpr("src AS id", "dst AS successor", "shared")
    predecessors = oriented.where(size("shared") >= min_size - 1).selectExpr(
        "dst", "NULL", "shared"
    )
    neighbourhoods = (
        successors.union(predecessors.distinct())
        .repartition("id")
        .sortWithinPartitions("id")
    )
    return neighbourhoods.mapInArrow(
        partial(_list_cliques, min_size), "members array<long>"
    )


def _to_simple_edges(edges: DataFrame) -> DataFrame:
    return canonicalize_edges(edges.select("src", "dst")).where("src != dst").distinct()


def _with_shared_successors(pairs: Saved, vertices: Saved) -> DataFrame:
    """Orient the edges among the (id, degree) ``vertices`` and add their common successors.

    The columns are (src, dst, shared).
    """
    is_ascending = "(src_degree, src) < (dst_degree, dst)"
    oriented = save(
        join_both_ends(pairs.frame, vertices.lookup("id", "degree")).selectExpr(
            f"IF({is_ascending}, src, dst) AS src",
            f"IF({is_ascending}, dst, src) AS dst",
        )
    )
    successors = sort_array(collect_list("dst")).alias("next")
    adjacency = save(oriented.frame.groupBy(col("src").alias("id")).agg(successors))
    joined = join_both_ends(
        oriented.frame, broadcast_if_small(adjacency.frame, oriented.n_rows), how="left"
    )
    shared = "coalesce(array_intersect(src_next, dst_next), array()) AS shared"
    return joined.selectExpr("src", "dst", shared)


def _list_cliques(
    min_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    cliques = (
        sorted([first, *rest])
        for first, group in groupby(rows, itemgetter("id"))
        for rest in _bron_kerbosch(list(group), min_size - 1)
    )
    for members in batched(cliques, 10_000):
        yield pa.record_batch({"members": members})


def _bron_kerbosch(rows: list[dict], min_size: int) -> Iterator[list[int]]:
    """Run Bron-Kerbosch with pivoting on one vertex's successors, using bitmasks as sets."""
    ids = [row["successor"] for row in rows if row["successor"] is not None]
    index_by_id = {vertex: index for index, vertex in enumerate(ids)}
    adjacency, predecessor_masks = [0] * len(ids), []
    for row in rows:
        mask = sum(1 << index_by_id[neighbour] for neighbour in row["shared"])
        if row["successor"] is None:
            predecessor_masks.append(mask)
            continue
        adjacency[index_by_id[row["successor"]]] |= mask
        for neighbour in row["shared"]:
            adjacency[index_by_id[neighbour]] |= 1 << index_by_id[row["successor"]]

    stack = [([], (1 << len(ids)) - 1, predecessor_masks)]
    while stack:
        clique, candidates, excluded = stack.pop()
        if len(clique) + candidates.bit_count() < min_size:
            continue
        if not candidates and not excluded:
            yield clique
        indices = [index for index in range(len(ids)) if candidates >> index & 1]
        pivots = [*excluded, *(adjacency[index] for index in indices)]
        pivot = max(pivots, key=lambda mask: (mask & candidates).bit_count(), default=0)
        for index in (index for index in indices if not pivot >> index & 1):
            next_excluded = [mask for mask in excluded if mask >> index & 1]
            stack.append(
                ([*clique, ids[index]], candidates & adjacency[index], next_excluded)
            )
            candidates, excluded = candidates & ~(1 << index), [
                *excluded,
                adjacency[index],
            ]
