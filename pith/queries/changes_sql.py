"""DuckDB reference SQL for ``changes``. Streaming queries are expressed as their final result."""

from pith.queries.definitions_sql import (
    arcs_cte,
    components_cte,
    core_cte,
    largest_core_ctes,
    build_statement,
)
from pith.queries.files_sql import FILE_EDGES

_EVENTS = """usable AS MATERIALIZED (
        SELECT DISTINCT event_id, event_time, logged_at, op,
               least(src, dst) AS src, greatest(src, dst) AS dst
        FROM edge_events e WHERE op IN ('add', 'remove') AND e.src NOTNULL AND e.dst NOTNULL),
    added AS (SELECT * FROM usable WHERE op = 'add'),
    latest AS (
        SELECT * FROM usable QUALIFY row_number() OVER (
            PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC) = 1)"""

_VERSIONS = f"""{_EVENTS},
    stored AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM graph_edges),
    changed AS (
        SELECT src, dst, event_id AS last_event_id FROM stored FULL JOIN latest USING (src, dst)
        WHERE op IS DISTINCT FROM 'remove'),
    versions AS MATERIALIZED (
        SELECT 'old' AS version, src, dst FROM stored
        UNION ALL SELECT 'new', src, dst FROM changed)"""

_WEEKS = f"""{_EVENTS},
    weeks AS (SELECT DISTINCT date_trunc('week', event_time)::DATE AS monday, src, dst FROM added),
    {largest_core_ctes("weeks", 3, g="monday")}"""

MERGE_EDGE_CHANGES = build_statement(_VERSIONS, "SELECT * FROM changed")

UPDATE_CORE_NUMBERS = build_statement(
    _VERSIONS,
    arcs_cte("arcs", "versions", g="version"),
    """bounded AS (
        SELECT *, least(count(*) OVER (PARTITION BY g, u), count(*) OVER (PARTITION BY g, v)) AS top
        FROM arcs)""",
    """candidates AS MATERIALIZED (
        SELECT struct_pack(version := g, k) AS g, u, v
        FROM (SELECT *, unnest(generate_series(1, top)) AS k FROM bounded))""",
    core_cte("cores", "candidates", "g.k"),
    """SELECT u AS id, max(IF(g.version = 'old', g.k, 0)) AS old_core,
              max(IF(g.version = 'new', g.k, 0)) AS new_core
       FROM cores GROUP BY u HAVING old_core != new_core""",
)

CORE_MEMBERSHIP_DIFF = build_statement(
    _VERSIONS,
    largest_core_ctes("versions", 3, g="version"),
    """SELECT id,
              CASE WHEN count(*) = 2 THEN 'stayed' WHEN min(g) = 'new' THEN 'joined' ELSE 'left' END
                  AS movement,
              max(degree) FILTER (g = 'old') AS old_degree,
              max(degree) FILTER (g = 'new') AS new_degree
       FROM kept GROUP BY id""",
)

CORE_COMPONENT_LINEAGE = build_statement(
    _VERSIONS,
    largest_core_ctes("versions", 3, g="version"),
    """SELECT old_component, new_component, count(*) AS n_vertices
       FROM (SELECT id, component AS old_component FROM members WHERE g = 'old')
       FULL JOIN (SELECT id, component AS new_component FROM members WHERE g = 'new') USING (id)
       GROUP BY ALL""",
)

WEEKLY_CORES = build_statement(
    _WEEKS,
    """SELECT g AS week_start, id, component, size_rank = 1 AS in_largest
       FROM members JOIN sizes USING (g, component)""",
)

CORE_TENURE = build_statement(
    _WEEKS,
    """runs AS (
        SELECT id, g, 1::BIGINT AS length FROM members
        UNION ALL
        SELECT m.id, m.g, length + 1
        FROM runs r JOIN members m ON m.id = r.id AND m.g = r.g + 7)""",
    """SELECT id, count(DISTINCT g) AS n_weeks, max(length) AS longest_run,
              min(g) AS first_week, max(g) AS last_week FROM runs GROUP BY id""",
)

STREAM_EDGE_FILES = build_statement(
    FILE_EDGES,
    """SELECT file_name, least(src, dst) AS src, greatest(src, dst) AS dst
       FROM file_edges e WHERE e.src NOTNULL AND e.dst NOTNULL""",
)

STREAM_DEGREES = build_statement(
    _EVENTS,
    """SELECT id, count(*) AS degree
       FROM (SELECT unnest([src, dst]) AS id FROM latest WHERE op = 'add') GROUP BY id""",
)

STREAM_PARALLEL_EDGES = build_statement(
    _EVENTS,
    """SELECT src, dst, len(ids) AS multiplicity,
              ids[1] AS first_event_id, ids[2] AS second_event_id
       FROM (SELECT src, dst, list(event_id ORDER BY event_time, event_id) AS ids
             FROM added GROUP BY ALL)
       WHERE len(ids) > 1""",
)

STREAM_MIN_DEGREE_ALERTS = build_statement(
    _EVENTS,
    """firsts AS (
        SELECT * FROM added
        QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_time, event_id) = 1)""",
    """SELECT id, event_id FROM (SELECT unnest([src, dst]) AS id, event_time, event_id FROM firsts)
       QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_time, event_id) = 3""",
)

STREAM_DAILY_ACTIVITY = build_statement(
    _EVENTS,
    """ends AS (
        SELECT *, unnest([src, dst]) AS id, logged_at > event_time + INTERVAL 1 HOUR AS late
        FROM usable)""",
    """SELECT event_time::DATE AS event_day,
              count(DISTINCT event_id) FILTER (NOT late AND op = 'add') AS n_adds,
              count(DISTINCT event_id) FILTER (NOT late AND op = 'remove') AS n_removes,
              count(DISTINCT id) FILTER (NOT late) AS n_vertices,
              count(DISTINCT event_id) FILTER (late) AS n_late
       FROM ends GROUP BY ALL""",
)

STREAM_COMPONENTS = build_statement(
    _EVENTS,
    arcs_cte("arcs", "added"),
    components_cte("members", "arcs"),
    "SELECT id, component, count(*) OVER (PARTITION BY component) AS component_size FROM members",
)

STREAM_LARGEST_CORE = build_statement(
    _VERSIONS, largest_core_ctes("changed", 3), "SELECT id, degree FROM kept"
)
