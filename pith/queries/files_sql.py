"""DuckDB SQL equivalents of the queries in ``files``."""

from pith.queries.definitions_sql import (
    select_graph_rows,
    largest_core_ctes,
    vertex_name_expr,
    build_statement,
)
from pith.queries.network_sql import BUILD_GRAPH, CANONICAL_EDGES


def _parse_integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    return f"IF(regexp_full_match({expr}, '[+-]?[0-9]+'), TRY_CAST({expr} AS {sql_type}), NULL)"


def _data_lines_sql(table: str, file_key: str) -> str:
    return f"""(
        SELECT *, string_split(rtrim(line, ','), ',') AS fields FROM {table}
        QUALIFY line != first_value(line) OVER (PARTITION BY {file_key} ORDER BY line_no))"""


def _is_rejected_sql(edges: str) -> str:
    return f"""(EXISTS (FROM {edges} WHERE src IS NULL OR dst IS NULL) OR EXISTS (
        SELECT 1 FROM {edges} GROUP BY least(src, dst), greatest(src, dst) HAVING count(*) > 1))"""


_FIRST = _parse_integer_sql("fields[1]")
_SECOND = _parse_integer_sql("fields[2]")

_FILE_VERTICES = f"""file_vertices AS MATERIALIZED (
    SELECT {_FIRST} AS id, fields[2] AS name FROM {_data_lines_sql("vertex_lines", "file_name")})"""

FILE_EDGES = f"""file_edges AS MATERIALIZED (
    SELECT file_name, {_FIRST} AS src, {_SECOND} AS dst
    FROM {_data_lines_sql("edge_lines", "file_name")})"""

_BAD_VERTEX = "EXISTS (FROM file_vertices WHERE id IS NULL OR name IS NULL)"
_BAD_EDGE = "EXISTS (FROM file_edges WHERE src IS NULL OR dst IS NULL)"

READ_VERTICES = build_statement(
    _FILE_VERTICES,
    f"""SELECT id, name FROM file_vertices WHERE NOT {_BAD_VERTEX}
        UNION ALL SELECT NULL, NULL WHERE {_BAD_VERTEX}""",
)

READ_EDGES = build_statement(
    FILE_EDGES,
    f"""SELECT src, dst FROM file_edges WHERE NOT {_BAD_EDGE}
        UNION ALL SELECT NULL, NULL WHERE {_BAD_EDGE}""",
)


def _undirected_edges_sql(input_name: str, edges: str) -> str:
    return f"""
        SELECT '{input_name}' AS input_name, true AS accepted,
               least(src, dst) AS src, greatest(src, dst) AS dst
        FROM {edges} WHERE NOT {_is_rejected_sql(edges)}
        UNION ALL SELECT '{input_name}', false, NULL, NULL WHERE {_is_rejected_sql(edges)}"""


UNDIRECTED_EDGES = build_statement(
    FILE_EDGES,
    f"""{_undirected_edges_sql("graph_edges", "graph_edges")}
        UNION ALL {_undirected_edges_sql("edge_lines", "file_edges")}""",
)

WRITE_VERTICES = f"SELECT id, name FROM ({BUILD_GRAPH})"

WRITE_EDGES = f"SELECT src, dst FROM ({CANONICAL_EDGES})"

RUN_CORE_JOB = build_statement(
    _FILE_VERTICES,
    FILE_EDGES,
    f"refusal AS (SELECT 'refused' WHERE {_BAD_VERTEX} OR {_is_rejected_sql('file_edges')})",
    "accepted AS (SELECT * FROM file_edges WHERE NOT EXISTS (FROM refusal))",
    largest_core_ctes("accepted", 3),
    f"""{select_graph_rows("kept", "accepted", "file_vertices")}
        UNION ALL SELECT *, NULL, NULL, NULL, NULL FROM refusal""",
)

RESUME_CORE_JOB = build_statement(
    largest_core_ctes("graph_edges", 4), select_graph_rows("kept")
)

REPAIRED_CORE_JOB = build_statement(
    f"pairs AS (SELECT src, dst, count(*) AS multiplicity FROM ({CANONICAL_EDGES}) GROUP BY ALL)",
    largest_core_ctes("pairs", 3),
    f"""SELECT src, dst, {vertex_name_expr("src")} AS src_name, {vertex_name_expr("dst")} AS dst_name, multiplicity
        FROM pairs WHERE src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept)""",
)

_UPLOAD_LINES = _data_lines_sql("upload_lines", "graph_id, file_kind")

_VALIDATED = (
    f"""parsed AS MATERIALIZED (
        SELECT graph_id, file_kind, {_FIRST} AS src, {_SECOND} AS dst,
               src IS NULL OR len(fields) < 2 OR (file_kind = 'edges' AND dst IS NULL) AS malformed
        FROM {_UPLOAD_LINES})""",
    """repeated AS (
        SELECT graph_id FROM parsed WHERE file_kind = 'edges' AND NOT malformed
        GROUP BY graph_id, least(src, dst), greatest(src, dst) HAVING count(*) > 1)""",
    """counted AS (
        SELECT graph_id, n_files,
               count(*) FILTER (file_kind = 'vertices') AS n_vertex_lines,
               count(*) FILTER (file_kind = 'edges') AS n_edge_lines,
               count(*) FILTER (malformed) AS n_malformed,
               (SELECT count(*) FROM repeated r WHERE r.graph_id = u.graph_id) AS n_repeated_pairs
        FROM (SELECT graph_id, count(DISTINCT file_kind) AS n_files FROM upload_lines GROUP BY 1) u
        LEFT JOIN parsed USING (graph_id) GROUP BY u.graph_id, n_files)""",
    """validated AS MATERIALIZED (
        SELECT graph_id,
               CASE WHEN n_files < 2 THEN 'missing_file' WHEN n_malformed > 0 THEN 'malformed'
                    WHEN n_repeated_pairs > 0 THEN 'multigraph' ELSE 'ok' END AS status,
               n_vertex_lines, n_edge_lines, n_malformed, n_repeated_pairs
        FROM counted)""",
)

VALIDATE_UPLOADS = build_statement(*_VALIDATED, "SELECT * FROM validated")

RUN_CORE_JOB_BATCH = build_statement(
    *_VALIDATED,
    f"""requests AS MATERIALIZED (
        SELECT request_id, graph_id, {_parse_integer_sql("k_text", "INTEGER")} AS k,
               IF(k >= 1, coalesce(validated.status, 'missing_file'), 'bad_k') AS status
        FROM run_requests LEFT JOIN validated USING (graph_id))""",
    """asked AS MATERIALIZED (
        SELECT request_id, k, src, dst FROM requests JOIN parsed USING (graph_id)
        WHERE status = 'ok' AND file_kind = 'edges')""",
    largest_core_ctes("asked", "g.k", g="struct_pack(request_id, k)"),
    """SELECT request_id, status, component,
              IF(status = 'ok', coalesce(n_vertices, 0), NULL) AS n_vertices,
              IF(status = 'ok', coalesce(n_edges, 0), NULL) AS n_edges
       FROM requests
       LEFT JOIN (SELECT g.request_id, * FROM sizes WHERE size_rank = 1) USING (request_id)""",
)

_QUOTED_OR_PLAIN = '(?:"((?:[^"]|"")*)"|((?:[^",][^,]*)?))'

IMPORT_UPLOADS = build_statement(
    f"""matched AS (
        SELECT *, regexp_extract(line, '^{_QUOTED_OR_PLAIN}(?:,{_QUOTED_OR_PLAIN}(?:,.*)?)?$',
                                 ['quoted1', 'plain1', 'quoted2', 'plain2']) AS m
        FROM {_UPLOAD_LINES} WHERE line != '')""",
    """unquoted AS (
        SELECT *, trim(concat(m.quoted1, m.plain1), ' ') AS one,
               concat(replace(m.quoted2, '""', '"'), m.plain2) AS two, trim(two, ' ') AS bare
        FROM matched)""",
    f"""typed AS (
        SELECT *, {_parse_integer_sql("one")} AS a, {_parse_integer_sql("bare")} AS b,
               file_kind = 'vertices' AND a IS NOT NULL AS is_vertex,
               file_kind = 'edges' AND a IS NOT NULL AND b IS NOT NULL AS is_edge
        FROM unquoted)""",
    """SELECT graph_id, file_kind, line_no, is_vertex OR is_edge AS accepted,
              IF(is_vertex, a, NULL) AS id, IF(is_vertex, two, NULL) AS name,
              IF(is_edge, a, NULL) AS src, IF(is_edge, b, NULL) AS dst
       FROM typed""",
)
