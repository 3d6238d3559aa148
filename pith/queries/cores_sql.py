"""DuckDB reference SQL for the exact queries in ``cores``."""

from pith.queries.definitions_sql import (
    NETWORK_ARCS_CTE,
    NETWORK_VERTICES_CTE,
    arcs_cte,
    components_cte,
    core_cte,
    select_graph_rows,
    largest_core_ctes,
    vertex_list_subquery,
    peeling_cte,
    removals_cte,
    build_statement,
)

K_CORE = build_statement(
    NETWORK_ARCS_CTE,
    core_cte("core", "arcs", 3),
    "ids AS (SELECT DISTINCT u AS id FROM core)",
    select_graph_rows("ids"),
)

LARGEST_K_CORE = build_statement(
    largest_core_ctes("graph_edges", 3), select_graph_rows("kept")
)

COPURCHASE_CORE = build_statement(
    "parts AS (SELECT p_partkey AS id, p_name AS name, p_brand FROM part)",
    """ordered AS MATERIALIZED (
        SELECT l_orderkey, p_brand, id FROM lineitem JOIN parts ON id = l_partkey)""",
    """together AS MATERIALIZED (
        SELECT DISTINCT a.id AS src, b.id AS dst
        FROM ordered a JOIN ordered b USING (l_orderkey, p_brand) WHERE a.id < b.id)""",
    largest_core_ctes("together", 3),
    select_graph_rows("kept", "together", "parts"),
)

CORE_COMPONENTS = build_statement(
    largest_core_ctes("graph_edges", 5),
    "adjacent AS (SELECT u AS id, count(DISTINCT v) FILTER (u < v) AS n FROM core GROUP BY u)",
    """SELECT component, size_rank, n_vertices, n_edges,
              min(degree) AS min_degree, max(degree) AS max_degree,
              sum(n) / nullif(n_vertices * (n_vertices - 1) / 2, 0) AS density
       FROM members JOIN sizes USING (component) JOIN adjacent USING (id)
       GROUP BY component, size_rank, n_vertices, n_edges""",
)

CORE_CORONA = build_statement(
    NETWORK_ARCS_CTE,
    core_cte("core", "arcs", 3),
    "corona AS (SELECT u FROM core GROUP BY u HAVING count(*) = 3)",
    """rim AS MATERIALIZED (
        SELECT * FROM core WHERE u IN (FROM corona) AND v IN (FROM corona)
        UNION ALL SELECT 0, u, u FROM corona)""",
    components_cte("members", "rim"),
    """SELECT id, component AS cluster_id, count(*) OVER (PARTITION BY component) AS cluster_size
       FROM members""",
)

PEELING_ROUNDS = build_statement(
    NETWORK_VERTICES_CTE,
    NETWORK_ARCS_CTE,
    core_cte("core", "arcs", 4),
    removals_cte("removals", "core", 4),
    """SELECT id, degree, IF(degree = 0, 1, removed_in) AS removed_in,
              coalesce(last_degree, 0) AS last_degree
       FROM vertices LEFT JOIN removals USING (id)""",
)

CORE_PERIPHERY = build_statement(
    NETWORK_VERTICES_CTE,
    largest_core_ctes("graph_edges", 3),
    """reached(id, hops) USING KEY (id) AS (
        SELECT id, 0::BIGINT FROM members
        UNION ALL
        SELECT DISTINCT v, hops + 1 FROM reached JOIN arcs ON u = id
        WHERE v NOT IN (SELECT id FROM recurring.reached))""",
    """SELECT id,
              CASE WHEN id IN (SELECT id FROM kept) THEN 'main_core' WHEN hops = 0 THEN 'other_core'
                   WHEN hops > 0 THEN 'attached' WHEN degree = 0 THEN 'isolated' ELSE 'detached' END
                  AS placement,
              hops
       FROM vertices LEFT JOIN reached USING (id)""",
)

_GROUPS = """belongs AS MATERIALIZED (
    SELECT DISTINCT group_id, id FROM group_members WHERE id NOTNULL)"""

_INSIDE_GROUPS = """from_member AS MATERIALIZED (
        SELECT group_id, src, dst FROM graph_edges JOIN belongs ON id = src),
    inside AS MATERIALIZED (
        SELECT * FROM from_member e
        SEMI JOIN belongs b ON b.group_id = e.group_id AND b.id = e.dst)"""

GROUP_CORES = build_statement(
    _GROUPS,
    _INSIDE_GROUPS,
    largest_core_ctes("inside", 3, g="group_id"),
    "SELECT g AS group_id, id, degree FROM kept",
)

GROUP_CORE_AUDIT = build_statement(
    _GROUPS,
    _INSIDE_GROUPS,
    arcs_cte("arcs", "inside", g="group_id"),
    components_cte("members", "arcs"),
    """SELECT group_id, count(*) AS n_members, coalesce(sum(degree), 0)::BIGINT // 2 AS n_edges,
              count(*) FILTER (coalesce(degree, 0) < 3) AS n_weak,
              count(DISTINCT coalesce(component, b.id)) AS n_components,
              n_weak = 0 AND n_components = 1 AS is_connected_core
       FROM belongs b LEFT JOIN members m ON m.g = b.group_id AND m.id = b.id GROUP BY group_id""",
)

EGO_CORES = build_statement(
    arcs_cte("around", "graph_edges"),
    f"""belongs AS MATERIALIZED (
        SELECT DISTINCT u AS group_id, v AS id FROM around
        WHERE u != v AND u IN {vertex_list_subquery("watch")})""",
    _INSIDE_GROUPS,
    largest_core_ctes("inside", 2, g="group_id"),
    f"""SELECT w.id, (SELECT count(*) FROM belongs WHERE group_id = w.id) AS n_neighbours,
               coalesce(sum(n_vertices), 0)::BIGINT AS n_core_vertices,
               count(component) AS n_circles, coalesce(max(n_vertices), 0) AS largest_circle
        FROM {vertex_list_subquery("watch")} w LEFT JOIN sizes ON g = w.id GROUP BY w.id""",
)

CORE_AFTER_REMOVAL = build_statement(
    NETWORK_ARCS_CTE,
    core_cte("core", "arcs", 3),
    f"blocked AS {vertex_list_subquery('blocked')}",
    "allowed AS (SELECT * FROM arcs WHERE u NOT IN (FROM blocked) AND v NOT IN (FROM blocked))",
    core_cte("rest", "allowed", 3),
    """SELECT id,
              CASE WHEN id IN (FROM blocked) THEN 'blocked'
                   WHEN degree_after IS NULL THEN 'cascaded' ELSE 'stays' END AS fate,
              degree_before, degree_after
       FROM (SELECT u AS id, count(*) AS degree_before FROM core GROUP BY u)
       LEFT JOIN (SELECT u AS id, count(*) AS degree_after FROM rest GROUP BY u) USING (id)""",
)

ANCHORED_CORE = build_statement(
    NETWORK_ARCS_CTE,
    core_cte("core", "arcs", 3),
    f"anchors AS {vertex_list_subquery('anchor')}",
    """marked AS (
        SELECT u, v, u IN (FROM anchors) AS u_held, v IN (FROM anchors) AS v_held FROM arcs)""",
    peeling_cte(
        "held",
        "marked",
        """(u_held OR count(*) OVER (PARTITION BY u) >= 3)
           AND (v_held OR count(*) OVER (PARTITION BY v) >= 3)""",
    ),
    "ids AS (SELECT u AS id FROM held UNION SELECT u FROM marked WHERE u_held)",
    """SELECT id,
              CASE WHEN id IN (SELECT u FROM core) THEN 'core'
                   WHEN id IN (FROM anchors) THEN 'anchor' ELSE 'follower' END AS reason,
              (SELECT count(*) FROM held WHERE u = id) AS degree
       FROM ids""",
)

MULTILAYER_CORE = build_statement(
    arcs_cte("arcs", "graph_edges", g="rel"),
    peeling_cte(
        "core",
        "arcs",
        """least(count(*) FILTER (g = 'friend') OVER (PARTITION BY u),
                 count(*) FILTER (g = 'friend') OVER (PARTITION BY v),
                 count(*) FILTER (g = 'message') OVER (PARTITION BY u),
                 count(*) FILTER (g = 'message') OVER (PARTITION BY v)) >= 2""",
    ),
    """SELECT u AS id, count(*) FILTER (g = 'friend') AS friend_degree,
              count(*) FILTER (g = 'message') AS message_degree FROM core GROUP BY u""",
)

WEIGHTED_CORE = build_statement(
    """weighted AS (
        SELECT * FROM graph_edges JOIN (
            VALUES ('payment', 3), ('friend', 2), ('message', 1), ('follow', 1)) w(rel, weight)
        USING (rel))""",
    arcs_cte("arcs", "weighted", g="weight"),
    peeling_cte(
        "core",
        "arcs",
        "least(sum(g) OVER (PARTITION BY u), sum(g) OVER (PARTITION BY v)) > 5",
    ),
    "SELECT u AS id, sum(g)::BIGINT AS strength FROM core GROUP BY u",
)

RELATION_CORES = build_statement(
    "typed AS (SELECT * FROM graph_edges WHERE rel NOTNULL)",
    largest_core_ctes("typed", 3, g="rel"),
    "SELECT g AS rel, id, degree FROM kept",
)

DIRECTED_CORE = build_statement(
    """arcs AS (SELECT src AS u, dst AS v, true AS forward FROM graph_edges
                UNION ALL SELECT dst, src, false FROM graph_edges)""",
    peeling_cte(
        "core",
        "arcs",
        """least(count(*) FILTER (forward) OVER (PARTITION BY u),
                 count(*) FILTER (forward) OVER (PARTITION BY v),
                 count(*) FILTER (NOT forward) OVER (PARTITION BY u),
                 count(*) FILTER (NOT forward) OVER (PARTITION BY v)) >= 2""",
    ),
    """SELECT u AS id, count(*) FILTER (NOT forward) AS in_degree,
              count(*) FILTER (forward) AS out_degree FROM core GROUP BY u""",
)

BIPARTITE_CORE = build_statement(
    _GROUPS,
    peeling_cte(
        "core",
        "belongs",
        "count(*) OVER (PARTITION BY group_id) >= 10 AND count(*) OVER (PARTITION BY id) >= 2",
    ),
    """SELECT group_id, id, count(*) OVER (PARTITION BY group_id) AS n_members,
              count(*) OVER (PARTITION BY id) AS n_groups FROM core""",
)
