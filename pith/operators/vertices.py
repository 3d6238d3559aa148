"""Name lookups and filters for vertex tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pith.functions.endpoints import explode_endpoints, required_id
from pith.plans.sizing import broadcast_if_small

DEFAULT_NAME = "default"


def _get_min_names(vertices: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return vertices.groupBy(*scope, "id").agg(F.min("name").alias("name"))


def get_all_vertices(
    vertices: DataFrame, edges: DataFrame, default_name: str = DEFAULT_NAME
) -> DataFrame:
    """Return one (id, name, listed) row per distinct vertex in ``vertices`` or ``edges``.

    Each vertex gets its minimum non-null name by code point, falling back to ``default_name``.
    """
    listed = _get_min_names(vertices).withColumn("listed", lit(True))
    endpoints = edges.select(explode_endpoints()).distinct()
    joined = listed.join(endpoints, "id", "full").withColumn("id", required_id())
    return joined.fillna({"name": default_name, "listed": False})


def with_names(
    df: DataFrame, vertices: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add a ``name`` column to a per-vertex table, resolved as in ``get_all_vertices``."""
    named = df.join(_get_min_names(vertices, scope), [*scope, "id"], "left")
    return named.fillna({"name": DEFAULT_NAME})


def with_member_names(
    members: DataFrame, max_rows: int, vertices: DataFrame
) -> DataFrame:
    """Like ``with_names`` for up to ``max_rows`` ids, but sort and shuffle only their names."""
    named = restrict_vertices(
        vertices.select("id", "name"), broadcast_if_small(members, max_rows)
    )
    unnamed = members.selectExpr("id", "string(NULL) AS name")
    return _get_min_names(named.union(unnamed)).fillna({"name": DEFAULT_NAME})


def with_isolated(df: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add a null-filled row for each isolated vertex to a table with one row per endpoint."""
    return df.join(vertices.select(required_id()).distinct(), "id", "full")


def get_distinct_ids(ids: DataFrame) -> DataFrame:
    """Return the distinct non-null values of column ``id``."""
    return ids.select("id").dropna().distinct()


def restrict_vertices(vertices: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter ``vertices`` to the rows whose id appears in ``ids``."""
    return vertices.join(ids.select("id"), "id", "left_semi")
