"""DuckDB reference SQL for ``decomposition``. Each k-core is peeled as a separate graph ``g``."""

from pith.queries.definitions_sql import (
    NETWORK_ARCS_CTE,
    NETWORK_VERTICES_CTE,
    components_cte,
    core_cte,
    vertex_list_subquery,
    vertex_name_expr,
    removals_cte,
    component_sizes_cte,
    build_statement,
)

_ALL_CORES = (
    NETWORK_VERTICES_CTE,
    NETWORK_ARCS_CTE,
    """candidates AS MATERIALIZED (
        SELECT unnest(generate_series(1, least(a.degree, b.degree))) AS g, u, v
        FROM arcs JOIN vertices a ON a.id = u JOIN vertices b ON b.id = v)""",
    core_cte("cores", "candidates", "g"),
    "numbers AS MATERIALIZED (SELECT u AS id, max(g) AS core_number FROM cores GROUP BY u)",
)

_ALL_COMPONENTS = (
    *_ALL_CORES,
    components_cte("members", "cores"),
    component_sizes_cte("sizes", "members"),
)

CORE_NUMBERS = build_statement(
    *_ALL_CORES,
    """SELECT id, degree, coalesce(core_number, 0) AS core_number
       FROM vertices LEFT JOIN numbers USING (id)""",
)

INNERMOST_CORE = build_statement(
    *_ALL_COMPONENTS,
    f"""SELECT id, {vertex_name_expr("m.id")} AS name, g AS k, component, degree
        FROM members m WHERE g = (SELECT max(g) FROM cores)""",
)

SHELL_MIXING = build_statement(
    *_ALL_CORES,
    """SELECT least(a.core_number, b.core_number) AS low_core,
              greatest(a.core_number, b.core_number) AS high_core, count(*) AS n_edges
       FROM graph_edges JOIN numbers a ON a.id = src JOIN numbers b ON b.id = dst GROUP BY ALL""",
)

ONION_LAYERS = build_statement(
    *_ALL_CORES,
    core_cte("deeper", "cores", "g + 1"),
    removals_cte("removals", "deeper", "g + 1"),
    """SELECT id, g AS core_number, removed_in AS shell_layer,
              dense_rank() OVER (ORDER BY g, removed_in) AS layer
       FROM removals WHERE removed_in IS NOT NULL""",
)

CORE_PROFILE = build_statement(
    *_ALL_COMPONENTS,
    """SELECT g AS k, sum(n_vertices)::BIGINT AS n_vertices, sum(n_edges)::BIGINT AS n_edges,
              count(*) AS n_components, arg_min(component, size_rank) AS largest_component,
              arg_min(n_vertices, size_rank) AS largest_vertices,
              arg_min(n_edges, size_rank) AS largest_edges
       FROM sizes GROUP BY g""",
)

CORE_HIERARCHY = build_statement(
    *_ALL_COMPONENTS,
    """SELECT s.g AS k, s.component, m.component AS parent, n_vertices, n_edges
       FROM sizes s LEFT JOIN members m ON m.g = s.g - 1 AND m.id = s.component""",
)

COMMUNITY_SEARCH = build_statement(
    *_ALL_COMPONENTS,
    """deepest AS (
        SELECT * FROM members JOIN sizes USING (g, component)
        QUALIFY g = max(g) OVER (PARTITION BY id))""",
    f"""SELECT id, coalesce(g, 0) AS k, component, coalesce(n_vertices, 0) AS n_vertices,
               coalesce(n_edges, 0) AS n_edges
        FROM {vertex_list_subquery("watch")} LEFT JOIN deepest USING (id)""",
)
