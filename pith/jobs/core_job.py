"""End-to-end job for the largest connected k-core, plus a variant that deduplicates edges."""

from pyspark.sql import DataFrame, SparkSession

from pith.errors import require_positive
from pith.graph import Graph
from pith.operators.cores import largest_k_core
from pith.operators.edges import collapse_edges, undirected_edges
from pith.plans.joins import join_both_ends
from pith.plans.scratch import save, short_lived_scratch
from pith.sources.csv_input import read_edges, read_vertices
from pith.sources.csv_output import CsvExport, start_stamp


def run_core_job(
    spark: SparkSession,
    vertices_path: str,
    edges_path: str,
    k: int,
    output_dir: str,
    stamp: str | None = None,
    header: bool = True,
) -> CsvExport:
    """Read a graph from CSV, find its largest connected k-core and write it under ``output_dir``.

    Output names are prefixed with ``stamp``, which defaults to the start time. Nothing is written
    if any line is malformed (``MalformedInputError``) or any edge is duplicated
    (``MultigraphError``). Use ``header=False`` for headerless input, such as this job's own output.
    """
    require_positive(k=k)
    export = CsvExport(output_dir, stamp or start_stamp(), quoted=False)
    with short_lived_scratch():
        vertices = read_vertices(spark, vertices_path, header)
        edges = undirected_edges(read_edges(spark, edges_path, header))
        export.write(largest_k_core(Graph(vertices, edges), k))
    return export


def collapsed_report_path(export: CsvExport) -> str:
    """Return the path of ``run_repaired_core_job``'s duplicate edge report (CSV with a header)."""
    return f"{export.folder}/{export.stamp}-collapsed.csv"


def run_repaired_core_job(graph: Graph, k: int, export: CsvExport) -> DataFrame:
    """Deduplicate edges, report all duplicates, then export the largest connected k-core.

    Returns the core's edges as (src, dst, src_name, dst_name, multiplicity).
    """
    require_positive(k=k)
    unique_edges = save(collapse_edges(graph.edges)).frame
    duplicate_edges = unique_edges.where("multiplicity > 1")
    duplicate_edges.write.csv(
        collapsed_report_path(export), mode="overwrite", header=True
    )
    core = largest_k_core(Graph(graph.vertices, unique_edges), k).saved()
    export.write(core)
    edges_with_names = join_both_ends(core.edges, core.vertices)
    return edges_with_names.select("src", "dst", "src_name", "dst_name", "multiplicity")
