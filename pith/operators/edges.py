"""Canonicalization, validation and filtering of edge tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from pith.errors import MultigraphError
from pith.functions.endpoints import higher_endpoint, lower_endpoint
from pith.plans.hubs import NO_HUBS, Hubs
from pith.plans.joins import join_both_ends


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient every edge so that ``src <= dst``, preserving all rows and other columns."""
    return edges.withColumns({"src": lower_endpoint(), "dst": higher_endpoint()})


def collapse_edges(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one (src, dst, multiplicity) row per unordered pair, with its edge count."""
    pairs = canonicalize_edges(edges).groupBy(*scope, "src", "dst")
    return pairs.agg(count("*").alias("multiplicity"))


def find_parallel_edges(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the (src, dst, multiplicity) rows of the pairs connected by more than one edge."""
    return collapse_edges(edges, scope).where("multiplicity > 1")


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that ``src <= dst``. Eagerly raises ``MultigraphError`` on a duplicate pair."""
    if duplicate := find_parallel_edges(edges).first():
        raise MultigraphError(
            f"the undirected graph is a multigraph: {duplicate.multiplicity} edges join "
            f"{duplicate.src} and {duplicate.dst}"
        )
    return canonicalize_edges(edges)


def get_induced_edges(
    edges: DataFrame, ids: DataFrame, scope: Sequence[str] = (), hubs: Hubs = NO_HUBS
) -> DataFrame:
    """Return the edges that have both endpoints in ``ids``."""
    return join_both_ends(edges, ids.select(*scope, "id"), scope, "left_semi", hubs)


def to_arcs(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand each edge into one (id, neighbour) arc per direction, keeping ``extra_cols``."""
    return edges.selectExpr(
        *extra_cols, "stack(2, src, dst, dst, src) AS (id, neighbour)"
    )


def to_arcs_with_endpoint_values(
    edges: DataFrame, value_cols: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Expand edges with ``src_<col>`` and ``dst_<col>`` columns into arcs, like ``to_arcs``.

    Each arc has ``<col>`` for its own endpoint and ``neighbour_<col>`` for the other.
    """

    def format_arc(source: str, target: str) -> str:
        return ", ".join(
            [source, target, *(f"{source}_{col}, {target}_{col}" for col in value_cols)]
        )

    aliases = ", ".join(
        ["id", "neighbour", *(f"{col}, neighbour_{col}" for col in value_cols)]
    )
    stack_expr = f"stack(2, {format_arc('src', 'dst')}, {format_arc('dst', 'src')}) AS ({aliases})"
    return edges.selectExpr(*extra_cols, stack_expr)
