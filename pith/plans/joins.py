"""Joins between edge tables and per-vertex tables.

A hub is a hot key in every such join. Callers that know the degrees pass ``Hubs`` to salt those
keys. Otherwise, each join uses a different key from the downstream operator and looks up a
materialized table rather than a fresh aggregate. That plan shape lets adaptive query execution
split a skewed partition across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pith.plans.hubs import NO_HUBS, Hubs


def join_end(
    edges: DataFrame,
    vertices: DataFrame,
    endpoint: str,
    scope: Sequence[str] = (),
    how: str = "inner",
    hubs: Hubs = NO_HUBS,
) -> DataFrame:
    """Join ``vertices`` by ``id`` to ``endpoint``, prefixing value columns with ``<endpoint>_``."""
    value_exprs = [
        f"`{c}` AS `{endpoint}_{c}`"
        for c in vertices.columns
        if c not in (*scope, "id")
    ]
    return hubs.join(
        edges,
        vertices.selectExpr(*scope, f"id AS {endpoint}", *value_exprs),
        endpoint,
        scope,
        how,
    )


def join_both_ends(
    edges: DataFrame,
    vertices: DataFrame,
    scope: Sequence[str] = (),
    how: str = "inner",
    hubs: Hubs = NO_HUBS,
) -> DataFrame:
    """Join ``vertices`` to both ``dst`` and ``src`` using ``join_end``."""
    with_dst = join_end(edges, vertices, "dst", scope, how, hubs)
    return join_end(with_dst, vertices, "src", scope, how, hubs)


def distinct_after_join(df: DataFrame) -> DataFrame:
    """Deduplicate rows that still contain the preceding join's key.

    A plain ``distinct()`` would reuse the join's partitioning, leaving a hot key in a single task.
    """
    return df.selectExpr("struct(*) AS whole").distinct().select("whole.*")
