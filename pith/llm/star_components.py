"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Adjacency lists are
never collected: the minimum neighbour is aggregated map-side and joined back with hot keys salted.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, count_if, expr

from pith.plans.hot_keys import SkewAwareJoin
from pith.plans.scratch import Saved, save


def star_components(input_edges: DataFrame) -> Saved:
    """Compute (node, root) rows from (a, b) edges, where root is the smallest reachable node.

    Roots have no row of their own. Self-loops and edges with a null endpoint are ignored.
    """
    oriented_edges = input_edges.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges, unchanged_steps = save(oriented_edges), 0
    for step in cycle((_large_star, _small_star)):
        if unchanged_steps == 2 or not edges.n_rows:
            break
        updated_edges = (
            step(edges).groupBy("node", "root").agg(bool_or("moved").alias("moved"))
        )
        edges, previous_edges = save(updated_edges, n_moved=count_if("moved")), edges
        previous_edges.discard()
        unchanged_steps = 0 if edges.measures["n_moved"] else unchanged_steps + 1
    return edges.select("node", "root")


def _large_star(edges: Saved) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    endpoints = edges.frame.selectExpr(
        "stack(2, node, root, root, NULL) AS (root, smaller)"
    )
    neighbour_stats = endpoints.groupBy("root").agg(
        expr("min(smaller) AS lowest"), expr("count_if(smaller IS NULL) AS n_larger")
    )
    skew_join = SkewAwareJoin(["root"], load="n_larger", spread=["node"])
    return skew_join.computed(
        edges.frame, neighbour_stats.where("n_larger > 0"), edges.n_rows
    ).selectExpr(
        "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: Saved) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    neighbour_stats = edges.frame.groupBy("node").agg(
        expr("min(root) AS lowest"), expr("count(*) AS n_smaller")
    )
    skew_join = SkewAwareJoin(["node"], load="n_smaller", spread=["root"])
    return skew_join.computed(edges.frame, neighbour_stats, edges.n_rows).selectExpr(
        "IF(root = lowest, node, root) AS node",
        "lowest AS root",
        "root != lowest AS moved",
    )
