"""Export a graph as two headerless CSV outputs."""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from pith.functions.parsing import parse_plain_field, parse_plain_id
from pith.graph import Graph
from pith.operators.edges import canonicalize_edges
from pith.plans.scratch import short_lived_scratch
from pith.sources.filesystem import Location

# RFC 4180 quoting, overriding the defaults that would alter whitespace or NULs in a name.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


def start_stamp() -> str:
    """Return the current local time as ``yyyyMMdd_HHmmss``."""
    return datetime.now().strftime("%Y%m%d_%H%M%S")


@dataclass(frozen=True)
class CsvExport:
    """A graph export stored as ``<stamp>-nodes.csv`` and ``<stamp>-edges.csv`` under ``folder``.

    Each output is a folder of part files, written in parallel and complete once it has ``_SUCCESS``.
    Writes overwrite any existing output, including partial files from an interrupted write. With
    ``quoted=False``, names are written verbatim, which suits names without commas or line breaks.
    """

    folder: str
    stamp: str = field(default_factory=start_stamp)
    quoted: bool = True

    @property
    def vertices_path(self) -> str:
        """Output path for the ``id,name`` records."""
        return f"{self.folder}/{self.stamp}-nodes.csv"

    @property
    def edges_path(self) -> str:
        """Output path for the ``src,dst`` records."""
        return f"{self.folder}/{self.stamp}-edges.csv"

    def write_vertices(self, vertices: DataFrame) -> None:
        """Write one ``id,name`` record per row."""
        if self.quoted:
            writer = (
                vertices.select("id", "name").write.format("csv").options(**_DIALECT)
            )
        else:
            writer = vertices.select(concat_ws(",", "id", "name")).write.format("text")
        writer.save(self.vertices_path, mode="overwrite")

    def write_edges(self, edges: DataFrame) -> None:
        """Write one ``src,dst`` record per row, with the lower endpoint first."""
        canonicalize_edges(edges.select("src", "dst")).write.csv(
            self.edges_path, mode="overwrite"
        )

    def write(self, graph: Graph) -> None:
        """Write both outputs, even for an empty graph.

        An existing export stays intact until both new tables are staged. The edge output is then
        invalidated first and written last, so an interrupted write never leaves a mix of old and
        new outputs that are both marked complete.
        """
        with short_lived_scratch():
            if Location(graph.edges.sparkSession, self.edges_path).exists():
                graph = graph.saved()
                truncate_writer = (
                    graph.edges.select("src", "dst")
                    .limit(0)
                    .write.options(**_NO_SUCCESS_MARKER_OPTIONS)
                )
                truncate_writer.csv(self.edges_path, mode="overwrite")
            self.write_vertices(graph.vertices)
            self.write_edges(graph.edges)

    def is_complete(self, spark: SparkSession) -> bool:
        """Return whether both outputs are committed, and therefore belong to the same graph."""
        paths = self.vertices_path, self.edges_path
        return all(Location(spark, f"{path}/_SUCCESS").exists() for path in paths)

    def read_vertices(self, spark: SparkSession) -> DataFrame:
        """Read the vertex output as (id, name) rows."""
        if not self.quoted:
            line = col("value")
            fields = parse_plain_id(line, 1).alias("id"), parse_plain_field(
                line, 2
            ).alias("name")
            return spark.read.text(self.vertices_path).select(*fields)
        reader = spark.read.options(**_DIALECT, multiLine=True)
        return reader.csv(self.vertices_path, "id long, name string").fillna(
            {"name": ""}
        )

    def read_edges(self, spark: SparkSession) -> DataFrame:
        """Read the edge output as (src, dst) rows."""
        return spark.read.csv(self.edges_path, "src long, dst long")

    def read(self, spark: SparkSession) -> Graph:
        """Read both outputs as a graph."""
        return Graph(self.read_vertices(spark), self.read_edges(spark))
