"""Parquet input tables for the built-in queries, each stored as ``<name>.parquet`` in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pith.graph import Graph

EVENT_SCHEMA = (
    "event_id long, event_time timestamp_ntz, logged_at timestamp_ntz, "
    "op string, src long, dst long"
)

# Only the columns in use. Explicit schemas avoid a schema inference job for each table.
SCHEMAS = {
    "vertex_lines": "file_name string, line_no long, line string",
    "edge_lines": "file_name string, line_no long, line string",
    "upload_lines": "graph_id long, file_kind string, line_no long, line string",
    "run_requests": "request_id long, graph_id long, k_text string",
    "graph_vertices": "id long, name string",
    "graph_edges": "src long, dst long, rel string",
    "edge_events": EVENT_SCHEMA,
    "vertex_lists": "list_name string, id long",
    "group_members": "group_id long, id long",
    "vertex_labels": "id long, churned int, holdout boolean",
    "lineitem": "l_orderkey long, l_partkey long",
    "part": "p_partkey long, p_name string, p_brand string",
}


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored graph's edges as (src, dst) rows."""
    return load_table(spark, data_dir, "graph_edges").select("src", "dst")


def load_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load the stored graph without validating it."""
    return Graph(
        load_table(spark, data_dir, "graph_vertices"), load_edges(spark, data_dir)
    )


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored graph's edge change log."""
    return load_table(spark, data_dir, "edge_events")


def load_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Load the ``id`` rows of a named vertex list, which may contain nulls and duplicates."""
    vertex_lists = load_table(spark, data_dir, "vertex_lists")
    return vertex_lists.where(col("list_name") == list_name).select("id")
