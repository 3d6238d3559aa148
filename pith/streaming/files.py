"""Streaming ingestion of edge CSV files from a landing directory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, replace, substring_index, url_decode

from pith.functions.parsing import parse_plain_id
from pith.operators.edges import canonicalize_edges
from pith.plans.scratch import save
from pith.sources.csv_input import read_text_lines, drop_headers
from pith.sources.versioned import AppendTable
from pith.streaming.base import StreamJob


def watch_folder(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines from files arriving under ``input_dir``. Move files in only once complete."""
    return read_text_lines(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch), input_dir
    )


def base_name(uri: Column) -> Column:
    """Return a URI's last path segment, URL-decoded. Unlike form decoding, this preserves ``+``."""
    return url_decode(replace(substring_index(uri, "/", -1), lit("+"), lit("%2B")))


class EdgeFileLoader(StreamJob):
    """Appends edges from ``watch_folder`` to a table and quarantines malformed lines.

    ``file_name_fn`` maps a file's URI to the ``file_name`` stored with its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_name_fn: Callable[[Column], Column] = base_name,
    ):
        super().__init__(spark, path)
        self._name_of = file_name_fn
        self._edges = AppendTable(
            spark, f"{path}/edges", "file_name string, src long, dst long"
        )
        self._rejected = AppendTable(
            spark, f"{path}/quarantine", "file_name string, line string"
        )

    def update(self, batch_df: DataFrame, version: int) -> None:
        line = col("line")
        fields = {"src": parse_plain_id(line, 1), "dst": parse_plain_id(line, 2)}
        lines = drop_headers(batch_df).withColumns(fields)
        parsed = save(
            lines.select(
                self._name_of(col("file")).alias("file_name"),
                *fields,
                expr("IF(src IS NULL OR dst IS NULL, line, NULL) AS line"),
            )
        ).frame
        self._rejected.append(
            parsed.where("line IS NOT NULL").select("file_name", "line"), version
        )
        self._edges.append(
            canonicalize_edges(parsed.where("line IS NULL").drop("line")), version
        )

    def result(self) -> DataFrame:
        """Return one (file_name, src, dst) row per valid line, with ``src <= dst``."""
        return self._edges.read()

    def quarantine(self) -> DataFrame:
        """Return one (file_name, line) row per malformed line."""
        return self._rejected.read()
