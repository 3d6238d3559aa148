"""Graph definitions as DuckDB common table expressions (CTEs), shared by the ``*_sql`` modules.

They favour readability over performance. *Arcs* are (g, u, v) rows, one per edge and direction,
where ``g`` is the key that identifies each independent graph.
"""


def build_statement(*parts: str) -> str:
    """Build a SQL statement from a sequence of CTEs followed by the final ``SELECT``."""
    *ctes, select = parts
    return "WITH RECURSIVE\n" + ",\n".join(ctes) + "\n" + select


def arcs_cte(name: str, edges_table: str, g: str = "0") -> str:
    """Build a CTE that expands a (src, dst) table into arcs in both directions."""
    return f"""{name} AS MATERIALIZED (
        SELECT {g} AS g, src AS u, dst AS v FROM {edges_table}
        UNION ALL SELECT {g}, dst, src FROM {edges_table})"""


def peeling_cte(name: str, source_table: str, predicate: str) -> str:
    """Build CTEs that repeatedly filter ``source_table`` by ``predicate`` until convergence.

    ``<name>_steps`` holds the rows present at the start of each ``step``.
    """
    return f"""{name}_steps AS (
        SELECT *, 1::BIGINT AS step, false AS settled FROM {source_table}
        UNION ALL
        SELECT * EXCLUDE (ok, all_ok) REPLACE (step + 1 AS step, all_ok AS settled) FROM (
            SELECT *, bool_and(ok) OVER () AS all_ok FROM (
                SELECT *, {predicate} AS ok FROM {name}_steps WHERE NOT settled))
        WHERE ok),
    {name} AS MATERIALIZED (SELECT * EXCLUDE (step, settled) FROM {name}_steps WHERE settled)"""


def core_cte(name: str, arcs_table: str, k: int | str) -> str:
    """Build CTEs that compute the arcs of the k-core."""
    degree_exprs = (
        "count(*) OVER (PARTITION BY g, u), count(*) OVER (PARTITION BY g, v)"
    )
    return peeling_cte(name, arcs_table, f"least({degree_exprs}) >= {k}")


def removals_cte(name: str, core_table: str, k: int | str) -> str:
    """Build a CTE of (g, id, removed_in, last_degree) for each input vertex of a ``core_cte``."""
    return f"""{name} AS (
        SELECT g, id,
               CASE WHEN settled THEN NULL WHEN degree < {k} THEN step ELSE step + 1 END
                   AS removed_in,
               CASE WHEN settled OR degree < {k} THEN degree ELSE 0 END AS last_degree
        FROM (SELECT g, u AS id, step, settled, count(*) AS degree
              FROM {core_table}_steps GROUP BY ALL)
        QUALIFY step = max(step) OVER (PARTITION BY g, id))"""


def components_cte(name: str, arcs_table: str) -> str:
    """Build CTEs that compute (g, id, component, degree) per endpoint by min-label propagation."""
    return f"""{name}_labels(g, id, component) USING KEY (g, id) AS (
        SELECT DISTINCT g, u, u FROM {arcs_table}
        UNION ALL
        SELECT a.g, a.v, min(fresh.component)
        FROM {name}_labels fresh
        JOIN {arcs_table} a ON a.g = fresh.g AND a.u = fresh.id
        JOIN recurring.{name}_labels known ON known.g = a.g AND known.id = a.v
        WHERE fresh.component < known.component GROUP BY a.g, a.v),
    {name} AS MATERIALIZED (
        SELECT * FROM {name}_labels
        JOIN (SELECT g, u AS id, count(*) AS degree FROM {arcs_table} GROUP BY ALL) USING (g, id))"""


def component_sizes_cte(name: str, members_table: str) -> str:
    """Build a CTE of (g, component, n_vertices, n_edges, size_rank) per component."""
    return f"""{name} AS MATERIALIZED (
        SELECT g, component, count(*) AS n_vertices, sum(degree)::BIGINT // 2 AS n_edges,
               row_number() OVER (PARTITION BY g ORDER BY count(*) DESC, component) AS size_rank
        FROM {members_table} GROUP BY g, component)"""


def largest_core_ctes(edges_table: str, k: int | str, g: str = "0") -> str:
    """Build CTEs for ``core``, its ``members`` and ``sizes``, and its largest component ``kept``."""
    ctes = (
        arcs_cte("arcs", edges_table, g),
        core_cte("core", "arcs", k),
        components_cte("members", "core"),
        LARGEST_COMPONENT_CTES,
    )
    return ",\n".join(ctes)


def vertex_list_subquery(list_name: str) -> str:
    """Build a subquery for the distinct non-null ids in a vertex list."""
    return f"(SELECT DISTINCT id FROM vertex_lists WHERE list_name = '{list_name}' AND id NOTNULL)"


def vertex_name_expr(id_expr: str, vertices_table: str = "graph_vertices") -> str:
    """Build an expression for a vertex's minimum name, falling back to ``'default'``."""
    return f"coalesce((SELECT min(n.name) FROM {vertices_table} n WHERE n.id = {id_expr}), 'default')"


def select_graph_rows(
    ids_table: str,
    edges_table: str = "graph_edges",
    vertices_table: str = "graph_vertices",
) -> str:
    """Build a ``SELECT`` for the vertex and edge rows of the subgraph induced by ``ids_table``."""
    return f"""
        SELECT 'vertex' AS kind, i.id, {vertex_name_expr("i.id", vertices_table)} AS name,
               NULL::BIGINT AS src, NULL::BIGINT AS dst FROM {ids_table} i
        UNION ALL
        SELECT 'edge', NULL, NULL, least(src, dst), greatest(src, dst) FROM {edges_table}
        WHERE src IN (SELECT id FROM {ids_table}) AND dst IN (SELECT id FROM {ids_table})"""


LARGEST_COMPONENT_CTES = f"""{component_sizes_cte("sizes", "members")},
    kept AS (SELECT members.* FROM members JOIN sizes USING (g, component) WHERE size_rank = 1)"""

NETWORK_ARCS_CTE = arcs_cte("arcs", "graph_edges")

NETWORK_VERTICES_CTE = """vertices AS MATERIALIZED (
    SELECT id, sum(ends)::BIGINT AS degree FROM (
        SELECT id, 0 AS ends FROM graph_vertices
        UNION ALL SELECT unnest([src, dst]), 1 FROM graph_edges) GROUP BY id)"""
