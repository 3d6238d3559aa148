"""K-cores of co-occurrence graphs, in which items are adjacent if they share a basket.

A basket of n items implies n(n-1)/2 edges, but these are not needed to find the core when n > k:
all its items are guaranteed to be in the k-core, and a star gives the same connectivity as a clique.
Pairs are generated only for baskets of at most k items and for the edges of the final result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pith.errors import require_positive
from pith.graph import Graph
from pith.operators.components import filter_to_largest_component, label_components
from pith.operators.edges import get_induced_edges
from pith.operators.peeling import DegreeConstraint, peel
from pith.operators.vertices import with_member_names, restrict_vertices
from pith.plans.joins import distinct_after_join
from pith.plans.scratch import save

_ITEMS_PER_TILE = 512


def largest_basket_core(
    basket_items: DataFrame, basket_cols: Sequence[str], items: DataFrame, k: int
) -> Graph:
    """Return the largest connected k-core of the item co-occurrence graph.

    ``basket_items`` has an item ``id`` and the ``basket_cols`` columns; ``items`` has (id, name).
    """
    require_positive(k=k)
    entries = _filter_multi_item_baskets(
        basket_items.select(*basket_cols, "id").dropna(), list(basket_cols)
    )
    large_basket_items = entries.where(col("size") > k)
    star_edges = large_basket_items.where("id != first").selectExpr(
        "first AS src", "id AS dst"
    )
    sparse_edges = save(
        _pairs(entries.where(col("size") <= k), basket_cols)
        .union(star_edges)
        .distinct()
    ).frame
    core = peel(sparse_edges, DegreeConstraint("degree", k), pinned=large_basket_items)
    components = label_components(get_induced_edges(sparse_edges, core.lookup()))
    members = save(filter_to_largest_component(components).select("id"))

    edges = _pairs(restrict_vertices(entries, members.lookup()), basket_cols).distinct()
    return Graph(with_member_names(members.frame, members.n_rows, items), edges)


def _filter_multi_item_baskets(
    basket_items: DataFrame, basket_cols: list[str]
) -> DataFrame:
    """Return deduplicated entries of multi-item baskets, with ``size`` and ``first`` (minimum id)."""
    entries = save(distinct_after_join(basket_items)).frame
    basket_stats = entries.groupBy(*basket_cols).agg(
        F.min("id").alias("first"), count("*").alias("size")
    )
    return save(
        entries.join(save(basket_stats.where("size > 1")).frame, basket_cols)
    ).frame


def _pairs(entries: DataFrame, basket_cols: Sequence[str]) -> DataFrame:
    """Generate each basket's (src < dst) pairs, salting large baskets over a grid of join keys."""
    n_tiles = f"ceil(size / {_ITEMS_PER_TILE})"
    item_tile = f"pmod(xxhash64(id), {n_tiles})"
    all_tiles = f"explode(sequence(0L, {n_tiles} - 1))"
    src_items = entries.selectExpr(
        *basket_cols,
        "id AS src",
        f"{item_tile} AS tile_row",
        f"{all_tiles} AS tile_col",
    )
    dst_items = entries.selectExpr(
        *basket_cols,
        "id AS dst",
        f"{all_tiles} AS tile_row",
        f"{item_tile} AS tile_col",
    )
    pairs = src_items.join(
        dst_items.hint("merge"), [*basket_cols, "tile_row", "tile_col"]
    )
    return pairs.where("src < dst").select("src", "dst")


def copurchase_core(lineitem: DataFrame, part: DataFrame, k: int) -> Graph:
    """Return the largest connected k-core of same-brand parts that were ordered together."""
    parts = part.selectExpr("p_partkey AS id", "p_name AS name", "p_brand")
    order_lines = lineitem.selectExpr("l_orderkey", "l_partkey AS id").join(parts, "id")
    return largest_basket_core(order_lines, ["l_orderkey", "p_brand"], parts, k)
