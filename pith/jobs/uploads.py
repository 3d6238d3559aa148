"""Bulk validation and import of uploaded graphs.

Uploads arrive as (graph_id, file_kind, line_no, line) rows, where ``file_kind`` is ``vertices`` or
``edges``. Each file's header is the line with the lowest ``line_no``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by, when

from pith.functions.parsing import (
    has_valid_quoting,
    parse_plain_id,
    parse_plain_name,
    parse_quoted_field,
    parse_quoted_id,
)
from pith.plans.scratch import save, short_lived_scratch
from pith.sources.versioned import IndexedDetailStore

_FILE_KEY = ["graph_id", "file_kind"]

_IMPORT_SCHEMAS = {
    "vertices": "graph_id long, line_no long, id long, name string",
    "edges": "graph_id long, line_no long, src long, dst long",
    "quarantine": "graph_id long, file_kind string, line_no long, line string, reason string",
}


def file_headers(lines: DataFrame) -> DataFrame:
    """Return the first line of each uploaded file as (graph_id, file_kind, line)."""
    return lines.groupBy(*_FILE_KEY).agg(min_by("line", "line_no").alias("line"))


def _drop_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    # The line is part of the join key, so a very large file does not cause partition skew.
    return lines.join(headers, [*_FILE_KEY, "line"], "left_anti")


def parse_strictly(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse data lines with the same rules as the k-core job.

    Returns (graph_id, file_kind, id, name, src, dst, malformed). Edges have ``src <= dst``; both
    endpoints are null if either is invalid.
    """
    line = F.col("line")
    is_vertex = F.col("file_kind") == "vertices"
    fields = _drop_headers(lines, headers).select(
        *_FILE_KEY,
        parse_plain_id(line, 1).alias("first"),
        when(~is_vertex, parse_plain_id(line, 2)).alias("second"),
        when(is_vertex, parse_plain_name(line)).alias("name"),
    )
    is_edge = "first IS NOT NULL AND second IS NOT NULL"
    return fields.selectExpr(
        *_FILE_KEY,
        "IF(file_kind = 'vertices', first, NULL) AS id",
        "name",
        f"IF({is_edge}, least(first, second), NULL) AS src",
        f"IF({is_edge}, greatest(first, second), NULL) AS dst",
        "first IS NULL OR (second IS NULL AND name IS NULL) AS malformed",
    )


def validate_parsed_uploads(parsed: DataFrame, headers: DataFrame) -> DataFrame:
    """Run the ``validate_uploads`` checks on the output of ``parse_strictly``."""
    grouped = parsed.groupBy(*_FILE_KEY, "src", "dst", "malformed").agg(
        count("*").alias("n")
    )
    partial_counts = grouped.selectExpr(
        "graph_id",
        "IF(file_kind = 'vertices', n, 0) AS n_vertex_lines",
        "IF(file_kind = 'edges', n, 0) AS n_edge_lines",
        "IF(malformed, n, 0) AS n_malformed",
        "int(src IS NOT NULL AND n > 1) AS n_repeated_pairs",
    )
    count_cols = partial_counts.columns[1:]
    file_counts = headers.selectExpr("graph_id", "1 AS n_files")
    totals = (
        partial_counts.unionByName(file_counts, allowMissingColumns=True)
        .groupBy("graph_id")
        .agg(
            *(
                expr(f"coalesce(sum({col}), 0) AS {col}")
                for col in [*count_cols, "n_files"]
            )
        )
    )
    status = """CASE WHEN n_files < 2 THEN 'missing_file' WHEN n_malformed > 0 THEN 'malformed'
                     WHEN n_repeated_pairs > 0 THEN 'multigraph' ELSE 'ok' END AS status"""
    return totals.selectExpr("graph_id", status, *count_cols)


def validate_uploads(lines: DataFrame) -> DataFrame:
    """Validate each upload for the k-core job and return its status, line counts and error counts.

    ``status`` is the first match among ``missing_file``, ``malformed``, ``multigraph`` and ``ok``.
    """
    headers = save(file_headers(lines)).frame
    return validate_parsed_uploads(parse_strictly(lines, headers), headers)


def _parse_leniently(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse non-empty data lines into fields, setting ``reason`` on rejected lines."""
    line = F.col("line")
    is_vertex = F.col("file_kind") == "vertices"
    fields = {
        "first": parse_quoted_id(line, 1),
        "second": when(~is_vertex, parse_quoted_id(line, 2)),
        "name": when(is_vertex, parse_quoted_field(line, 2)),
    }
    is_invalid = F.col("first").isNull() | (~is_vertex & F.col("second").isNull())
    reason = when(
        is_invalid, when(has_valid_quoting(line), "bad_id").otherwise("broken_quoting")
    )
    parsed = _drop_headers(lines, headers).where(line != "").withColumns(fields)
    return parsed.withColumns({"reason": reason, "line": when(is_invalid, line)})


class UploadStore:
    """Vertex, edge and quarantine tables for uploads that need lenient parsing.

    The import honours CSV quoting, allows spaces around ids, skips empty lines and reads a missing
    name as empty. Lines that still cannot be parsed are quarantined instead of failing the upload.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = IndexedDetailStore(
            spark, path, "graph_id long", ["graph_id"], _IMPORT_SCHEMAS
        )

    def import_lines(self, lines: DataFrame) -> None:
        """Import every upload in ``lines``, replacing all of its existing rows."""
        with short_lived_scratch():
            headers = save(file_headers(lines)).frame
            parsed = save(_parse_leniently(lines, headers)).frame
            accepted = parsed.where("reason IS NULL")
            self._ledger.publish(
                headers.select("graph_id").distinct(),
                vertices=accepted.where("file_kind = 'vertices'").selectExpr(
                    "graph_id", "line_no", "first AS id", "name"
                ),
                edges=accepted.where("file_kind = 'edges'").selectExpr(
                    "graph_id", "line_no", "first AS src", "second AS dst"
                ),
                quarantine=parsed.where("reason IS NOT NULL").select(
                    *_FILE_KEY, "line_no", "line", "reason"
                ),
            )

    def vertices(self) -> DataFrame:
        """Return the (graph_id, line_no, id, name) rows of all uploads."""
        return self._ledger.details("vertices", ["graph_id"])

    def edges(self) -> DataFrame:
        """Return the (graph_id, line_no, src, dst) rows of all uploads, preserving direction."""
        return self._ledger.details("edges", ["graph_id"])

    def quarantine(self) -> DataFrame:
        """Return the rejected lines as (graph_id, file_kind, line_no, line, reason)."""
        return self._ledger.details("quarantine", ["graph_id"])

    def outcomes(self) -> DataFrame:
        """Return the position, ``accepted`` flag and parsed values of every imported line."""
        vertices = self.vertices().selectExpr(
            "*", "'vertices' AS file_kind", "true AS accepted"
        )
        edges = self.edges().selectExpr("*", "'edges' AS file_kind", "true AS accepted")
        rejected = self.quarantine().selectExpr(
            *_FILE_KEY, "line_no", "false AS accepted"
        )
        with_vertices = rejected.unionByName(vertices, allowMissingColumns=True)
        return with_vertices.unionByName(edges, allowMissingColumns=True)
