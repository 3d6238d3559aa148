"""Run the k-core job for a batch of requests, each specifying an upload and a value of k.

All requests are processed in the same Spark passes, and requests for the same upload and k share
one result. An invalid request produces a status row instead of raising, so it cannot affect others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from pith.functions.parsing import parse_integer
from pith.graph import Graph
from pith.jobs.uploads import validate_parsed_uploads, file_headers, parse_strictly
from pith.operators.components import filter_to_largest_component
from pith.operators.cores import find_core_members_by_scope
from pith.operators.edges import get_induced_edges
from pith.operators.vertices import with_names
from pith.plans.scratch import as_lookup, save, short_lived_scratch
from pith.sources.versioned import IndexedDetailStore

_QUERY_KEY = ["graph_id", "k"]
_OUTCOME_COLUMNS = ["request_id", "status", "component", "n_vertices", "n_edges"]


class RequestRunner:
    """Runs requests and persists their outcomes and result graphs under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        outcome_schema = (
            "request_id long, graph_id long, k long, status string, "
            "component long, n_vertices long, n_edges long"
        )
        result_schemas = {
            "vertices": "graph_id long, k long, id long, name string",
            "edges": "graph_id long, k long, src long, dst long",
        }
        self._ledger = IndexedDetailStore(
            spark, path, outcome_schema, ["request_id"], result_schemas
        )

    def run(self, requests: DataFrame, upload_lines: DataFrame) -> DataFrame:
        """Process (request_id, graph_id, k_text) requests, overwriting their previous output.

        Returns (request_id, status, component, n_vertices, n_edges). ``status`` is ``bad_k`` or a
        ``validate_uploads`` status; the last three columns describe the result or are null.
        """
        with short_lived_scratch():
            graph_ids = save(requests.select("graph_id").distinct()).lookup()
            lines = upload_lines.join(graph_ids, "graph_id", "left_semi")
            headers = save(
                file_headers(upload_lines).join(graph_ids, "graph_id", "left_semi")
            ).frame
            parsed = save(parse_strictly(lines, headers)).frame
            validated = save(
                _validate_requests(requests, validate_parsed_uploads(parsed, headers))
            )

            # Prune infeasible k early: a k-core without duplicate edges needs k(k-1)/2 edges.
            feasible = validated.frame.where(
                "status = 'ok' AND k * (k - 1) <= 2 * n_edge_lines"
            )
            queries = as_lookup(
                feasible.select(*_QUERY_KEY).distinct(), validated.n_rows
            )
            uploaded_edges = parsed.where("src IS NOT NULL").select(
                "graph_id", "src", "dst"
            )
            edges = save(uploaded_edges.join(queries, "graph_id"))
            cores = find_core_members_by_scope(edges, col("k"), _QUERY_KEY)
            members = save(filter_to_largest_component(cores, _QUERY_KEY))

            names = parsed.where("id IS NOT NULL")
            return self._ledger.publish(
                _build_outcomes(validated.frame, members.frame),
                vertices=with_names(
                    members.frame.select(*_QUERY_KEY, "id"), names, ["graph_id"]
                ),
                edges=get_induced_edges(edges.frame, members.lookup(), _QUERY_KEY),
            ).select(*_OUTCOME_COLUMNS)

    def outcomes(self) -> DataFrame:
        """Return the latest outcome of every processed request."""
        return self._ledger.entries().select(*_OUTCOME_COLUMNS)

    def results(self) -> Graph:
        """Return the result graphs of all accepted requests, with ``request_id`` on both tables."""
        return Graph(
            self._ledger.details("vertices", _QUERY_KEY).select(
                "request_id", "id", "name"
            ),
            self._ledger.details("edges", _QUERY_KEY).select(
                "request_id", "src", "dst"
            ),
        )

    def result(self, request_id: int) -> Graph:
        """Return one request's result graph; empty if it was rejected or its core is empty."""
        results = self.results()
        request_filter = col("request_id") == request_id
        return Graph(
            results.vertices.where(request_filter).drop("request_id"),
            results.edges.where(request_filter).drop("request_id"),
        )


def _validate_requests(requests: DataFrame, upload_statuses: DataFrame) -> DataFrame:
    k = parse_integer(col("k_text"), "int").cast("long")
    return (
        requests.withColumn("k", k)
        .join(save(upload_statuses).frame, "graph_id", "left")
        .selectExpr(
            "request_id",
            *_QUERY_KEY,
            "IF(k >= 1, coalesce(status, 'missing_file'), 'bad_k') AS status",
            "n_edge_lines",
        )
    )


def _build_outcomes(validated_requests: DataFrame, members: DataFrame) -> DataFrame:
    component_sizes = members.groupBy(*_QUERY_KEY, "component").agg(
        count("*").alias("n_vertices"), expr("sum(degree) div 2 AS n_edges")
    )
    return validated_requests.join(component_sizes, _QUERY_KEY, "left").selectExpr(
        "request_id",
        *_QUERY_KEY,
        "status",
        "component",
        "IF(status = 'ok', coalesce(n_vertices, 0), NULL) AS n_vertices",
        "IF(status = 'ok', coalesce(n_edges, 0), NULL) AS n_edges",
    )
