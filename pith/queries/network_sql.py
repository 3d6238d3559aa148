"""DuckDB SQL equivalents of the queries in ``network``."""

from pith.queries.definitions_sql import (
    LARGEST_COMPONENT_CTES,
    NETWORK_ARCS_CTE,
    NETWORK_VERTICES_CTE,
    arcs_cte,
    components_cte,
    select_graph_rows,
    vertex_list_subquery,
    vertex_name_expr,
    build_statement,
)

CANONICAL_EDGES = (
    "SELECT least(src, dst) AS src, greatest(src, dst) AS dst, rel FROM graph_edges"
)

PARALLEL_EDGES = f"""
    SELECT src, dst, count(*) AS multiplicity FROM ({CANONICAL_EDGES})
    GROUP BY ALL HAVING count(*) > 1"""

INDUCED_EDGES = f"""
    SELECT src, dst, rel FROM graph_edges
    WHERE src IN {vertex_list_subquery("active")} AND dst IN {vertex_list_subquery("active")}"""

RESTRICT_VERTICES = (
    f"SELECT id, name FROM graph_vertices WHERE id IN {vertex_list_subquery('active')}"
)

BUILD_GRAPH = build_statement(
    NETWORK_VERTICES_CTE,
    f"""SELECT id, {vertex_name_expr("v.id")} AS name, id IN (SELECT id FROM graph_vertices) AS listed
        FROM vertices v""",
)

GRAPH_ROWS = build_statement(NETWORK_VERTICES_CTE, select_graph_rows("vertices"))

GRAPH_QUALITY_REPORT = build_statement(
    NETWORK_VERTICES_CTE,
    """listings AS (
        SELECT id, count(*) AS n_rows, count(DISTINCT name) AS n_names
        FROM graph_vertices GROUP BY id)""",
    f"""SELECT count(*) AS n_vertices,
               count(*) FILTER (n_rows IS NULL) AS n_unlisted,
               count(*) FILTER (degree = 0) AS n_isolated,
               count(*) FILTER (n_rows > 1) AS n_repeated_ids,
               count(*) FILTER (n_names > 1) AS n_name_conflicts,
               (SELECT count(*) FROM graph_edges) AS n_edges,
               (SELECT count(*) FROM graph_edges WHERE src = dst) AS n_loops,
               (SELECT count(*) FROM ({PARALLEL_EDGES})) AS n_repeated_pairs,
               EXISTS ({PARALLEL_EDGES}) AS is_multigraph
        FROM vertices LEFT JOIN listings USING (id)""",
)

DEGREES = build_statement(
    NETWORK_ARCS_CTE, "SELECT u AS id, count(*) AS degree FROM arcs GROUP BY u"
)

MIN_DEGREE = f"{DEGREES} HAVING count(*) >= 3"

SURVIVOR_COUNTS = build_statement(
    NETWORK_VERTICES_CTE,
    """SELECT count(*) AS n_vertices, count(*) FILTER (degree >= 3) AS n_survivors,
              n_vertices = n_survivors AS is_core FROM vertices""",
)

DEGREE_DISTRIBUTION = build_statement(
    NETWORK_VERTICES_CTE,
    """SELECT degree, count(*) AS n_vertices,
              (sum(count(*)) OVER (ORDER BY degree DESC))::BIGINT AS n_at_least
       FROM vertices GROUP BY degree""",
)

TOP_HUBS = build_statement(
    NETWORK_ARCS_CTE,
    """ranked AS (
        SELECT u AS id, row_number() OVER (ORDER BY count(*) DESC, u) AS hub_rank,
               count(*) AS degree, count(DISTINCT v) FILTER (v != u) AS n_neighbours
        FROM arcs GROUP BY u)""",
    f"""SELECT id, hub_rank, {vertex_name_expr("r.id")} AS name, degree, n_neighbours
        FROM ranked r WHERE hub_rank <= 100""",
)

_MEMBERS = (
    "linked AS (SELECT src, dst FROM graph_edges UNION ALL SELECT id, id FROM graph_vertices)",
    arcs_cte("arcs", "linked"),
    components_cte("members", "arcs"),
)

CONNECTED_COMPONENTS = build_statement(*_MEMBERS, "SELECT id, component FROM members")

COMPONENT_SIZES = build_statement(
    *_MEMBERS, LARGEST_COMPONENT_CTES, "SELECT component, n_vertices FROM sizes"
)

LARGEST_COMPONENT = build_statement(
    *_MEMBERS, LARGEST_COMPONENT_CTES, select_graph_rows("kept")
)

COMPONENT_SUBGRAPH = build_statement(
    *_MEMBERS,
    f"""chosen AS (
        SELECT id, component FROM members
        WHERE component IN (SELECT component FROM members WHERE id IN {vertex_list_subquery("watch")}))""",
    f"""SELECT component, r.* FROM ({select_graph_rows("chosen")}) r
        JOIN chosen ON chosen.id = coalesce(r.id, r.src)""",
)
