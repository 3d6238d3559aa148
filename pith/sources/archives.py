"""Restore archived tables to their original files and event streams."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    percentile_approx,
    regexp_extract,
    regexp_replace,
    url_decode,
)

from pith.errors import require_positive
from pith.plans.scratch import save, create_scratch_folder

_LINES_PER_CHUNK = 2_000_000


def restore_files(lines: DataFrame, lines_per_chunk: int = _LINES_PER_CHUNK) -> str:
    """Write (file_name, line_no, line) rows as text files in a scratch folder and return its path.

    Each file is written by a single task, so very large files are split into chunks that each
    start with the header. Readers that drop every file's header get the same lines either way.
    """
    file_stats = lines.groupBy("file_name").agg(
        expr("concat('-', url_encode(file_name)) AS name"),
        expr("min_by(line, line_no) AS header"),
        expr("min(line_no) AS first_no"),
        expr("double(max(line_no)) - min(line_no) + 1 AS span"),
        expr(f"ceil(count(*) / {lines_per_chunk}) AS n_pieces"),
    )
    files = save(file_stats).frame
    chunk_expr = "least(floor((double(line_no) - first_no) / span * n_pieces), n_pieces - 1) AS piece"
    chunked_lines = lines.join(files, "file_name").selectExpr(
        "name", chunk_expr, "line_no", "line"
    )
    extra_headers = files.where("n_pieces > 1").selectExpr(
        "name", "explode(sequence(1L, n_pieces - 1))", "first_no", "header"
    )
    folder = create_scratch_folder(lines.sparkSession, "files")
    (
        chunked_lines.union(extra_headers)
        .repartition("name", "piece")
        .sortWithinPartitions("name", "piece", "line_no")
        .select("name", "piece", "line")
        .write.partitionBy("name", "piece")
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )
    return folder


def restored_file_name(uri: Column) -> Column:
    """Extract the original ``file_name`` from the URI of a chunk written by ``restore_files``."""
    encoded_name = regexp_extract(uri, r"/name=-([^/]*)/piece=[^/]*/[^/]*$", 1)
    # The partition path and the URI each add another layer of percent-encoding.
    return url_decode(regexp_replace(encoded_name, "%25(25)?", "%"))


def arrival_slice(events: DataFrame, n_slices: int) -> Column:
    """Return a column bucketing events by ``logged_at`` into roughly equal, zero-based slices."""
    require_positive(n_slices=n_slices)
    arrival_expr = (
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', logged_at)"
    )
    percentiles = [(i + 1) / n_slices for i in range(n_slices)]
    upper_bounds = (
        events.agg(percentile_approx(expr(arrival_expr), percentiles, 100)).first()[0]
        or []
    )
    return expr(
        " + ".join(
            ["0", *(f"int({arrival_expr} > {bound})" for bound in upper_bounds[:-1])]
        )
    )


def compute_files_per_batch(spark: SparkSession, folder: str, n_batches: int) -> int:
    """Return the files per batch needed to read ``folder`` in at most ``n_batches`` batches."""
    n_files = len(spark.read.text(folder, recursiveFileLookup=True).inputFiles())
    return max(1, math.ceil(n_files / n_batches))


def replay_as_stream(events: DataFrame, n_batches: int) -> DataFrame:
    """Replay an archived event log as a stream of at most ``n_batches`` micro-batches.

    All slices are written at once, so they may be processed in any order.
    """
    spark = events.sparkSession
    folder = create_scratch_folder(spark, "feed")
    sliced_events = events.withColumn("slice", arrival_slice(events, n_batches))
    sliced_events.write.partitionBy("slice").parquet(folder)
    return (
        spark.readStream.schema(events.schema)
        .option("maxFilesPerTrigger", compute_files_per_batch(spark, folder, n_batches))
        .parquet(folder, recursiveFileLookup=True)
    )
