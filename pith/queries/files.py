"""Jobs that read or write files."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pith.errors import GraphInputError
from pith.jobs import core_job, uploads
from pith.jobs.requests import RequestRunner
from pith.jobs.resumable import run_resumable_core_job
from pith.operators import edges
from pith.plans.scratch import create_output_folder
from pith.sources import csv_input
from pith.sources.archives import restore_files
from pith.sources.csv_output import CsvExport
from pith.sources.tables import load_edges, load_graph, load_table

_log = logging.getLogger(__name__)


def _restore_table_files(spark: SparkSession, data_dir: str, table: str) -> str:
    return restore_files(load_table(spark, data_dir, table))


def _create_export(spark: SparkSession) -> CsvExport:
    return CsvExport(create_output_folder(spark, "export"))


def _run_or_report_rejection(
    spark: SparkSession, job: Callable[[], DataFrame], schema: str, **refusal: object
) -> DataFrame:
    """Run the job; on invalid input, return one row of ``refusal`` values padded with nulls."""
    try:
        return job()
    except GraphInputError as error:
        _log.warning("input refused: %s", error)
        fields = StructType.fromDDL(schema)
        columns = (
            lit(refusal.get(f.name)).cast(f.dataType).alias(f.name) for f in fields
        )
        return spark.range(1).select(*columns)


def read_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported vertex files as (id, name); return one null row if a line is malformed."""
    path = _restore_table_files(spark, data_dir, "vertex_lines")
    schema = "id long, name string"
    return _run_or_report_rejection(
        spark, lambda: csv_input.read_vertices(spark, path), schema
    )


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported edge files as (src, dst); return one null row if a line is malformed."""
    path = _restore_table_files(spark, data_dir, "edge_lines")
    return _run_or_report_rejection(
        spark, lambda: csv_input.read_edges(spark, path), "src long, dst long"
    )


def undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make the stored and exported edge lists undirected; a rejected list yields a single row."""

    def load_and_validate(
        input_name: str, loader: Callable[[], DataFrame]
    ) -> DataFrame:
        result_df = _run_or_report_rejection(
            spark,
            lambda: edges.undirected_edges(loader()).selectExpr(
                "true AS accepted", "src", "dst"
            ),
            "accepted boolean, src long, dst long",
            accepted=False,
        )
        return result_df.select(lit(input_name).alias("input_name"), "*")

    path = _restore_table_files(spark, data_dir, "edge_lines")
    stored_edges = load_and_validate("graph_edges", lambda: load_edges(spark, data_dir))
    return stored_edges.union(
        load_and_validate("edge_lines", lambda: csv_input.read_edges(spark, path))
    )


def write_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the graph's named vertices as CSV and read them back."""
    export = _create_export(spark)
    export.write_vertices(load_graph(spark, data_dir).assembled().vertices)
    return export.read_vertices(spark)


def write_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the graph's undirected edges as CSV and read them back."""
    export = _create_export(spark)
    export.write_edges(load_edges(spark, data_dir))
    return export.read_edges(spark)


def run_core_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the largest connected 3-core, CSV to CSV; bad input yields one ``refused`` row."""
    paths = [
        _restore_table_files(spark, data_dir, table)
        for table in ("vertex_lines", "edge_lines")
    ]

    def run_job() -> DataFrame:
        export = core_job.run_core_job(
            spark, *paths, k=3, output_dir=create_output_folder(spark, "core")
        )
        return export.read(spark).rows()

    schema = "kind string, id long, name string, src long, dst long"
    return _run_or_report_rejection(spark, run_job, schema, kind="refused")


def resume_core_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the largest connected 4-core, stopping after one pass and then resuming."""
    graph = load_graph(spark, data_dir)
    progress_dir = create_output_folder(spark, "progress")
    output_dir = create_output_folder(spark, "export")
    run_resumable_core_job(graph, 4, progress_dir, output_dir, max_passes=1)
    return run_resumable_core_job(graph, 4, progress_dir, output_dir).read(spark).rows()


def repaired_core_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate parallel edges and return the named edges of the largest connected 3-core."""
    return core_job.run_repaired_core_job(
        load_graph(spark, data_dir), 3, _create_export(spark)
    )


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the core job would accept each upload, along with its error counts."""
    return uploads.validate_uploads(load_table(spark, data_dir, "upload_lines"))


def import_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all uploads with lenient parsing and return the outcome for each line."""
    store = uploads.UploadStore(spark, create_output_folder(spark, "uploads"))
    store.import_lines(load_table(spark, data_dir, "upload_lines"))
    return store.outcomes()


def run_core_job_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the core job for every request, and report each outcome."""
    runner = RequestRunner(spark, create_output_folder(spark, "requests"))
    requests = load_table(spark, data_dir, "run_requests")
    return runner.run(requests, load_table(spark, data_dir, "upload_lines"))
