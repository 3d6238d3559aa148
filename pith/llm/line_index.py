"""An incremental index of line hashes, stored as levels of sorted runs like an LSM tree.

A run is a Parquet directory, bucketed and sorted by hash, so a batch can be merge-joined to it
without shuffling the run. Each batch adds a run at level 0, and ``fan_in`` runs at one level are
compacted into one at the next. After n batches, a hash has been rewritten at most log n times.
"""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from pith.sources.filesystem import Location

LINE_KEY = ["key_high", "key_low"]

_INDEX_SCHEMA = "key_high long, key_low long, n_documents long, owner long"
_RUN_NAME = re.compile(r"batches-(\d+)-(\d+)-level-(\d+)-buckets-(\d+)")


@dataclass(frozen=True)
class Run:
    """A sorted run containing the hashes of batches ``first`` through ``last``."""

    first: int
    last: int
    level: int
    n_buckets: int

    @property
    def name(self) -> str:
        """The run's directory name."""
        return f"batches-{self.first}-{self.last}-level-{self.level}-buckets-{self.n_buckets}"

    def replaces(self, other: "Run") -> bool:
        """Return whether ``other`` has been compacted into this run."""
        return (
            self.level > other.level
            and self.first <= other.first
            and other.last <= self.last
        )


class LineIndex:
    """A persistent index of the document count and owning document of each line hash.

    The owner is the largest id with that hash in the first batch containing it. A document must
    belong to only one batch. All state is in the completed directories under ``path``, so after an
    interruption the index can be reopened and resumed from batch ``n_batches``. Runs superseded by
    compaction are not deleted.
    """

    def __init__(self, spark: SparkSession, path: str, fan_in: int = 3):
        if fan_in < 2:
            raise ValueError(f"fan_in must be at least 2, not {fan_in}")
        self._spark = spark
        self._path = path
        self._fan_in = fan_in
        matches = map(
            _RUN_NAME.fullmatch, Location(spark, path).subfolders_holding("_SUCCESS")
        )
        stored_runs = [Run(*map(int, match.groups())) for match in matches if match]
        active_runs = [
            run
            for run in stored_runs
            if not any(other.replaces(run) for other in stored_runs)
        ]
        self.runs = sorted(active_runs, key=lambda run: run.first)
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._n_buckets = (
            active_runs[0].n_buckets if active_runs else shuffle_partitions
        )

    @property
    def n_batches(self) -> int:
        """The number of batches added so far."""
        return self.runs[-1].last + 1 if self.runs else 0

    def unseen(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose hash is not yet indexed, using a sort-merge anti join per run."""
        for run in self.runs:
            keys = keys.join(
                self._read(run).select(LINE_KEY).hint("merge"), LINE_KEY, "left_anti"
            )
        return keys

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (key_high, key_low, doc_id) rows and compact any full levels.

        New hashes are assigned an owner; existing hashes only have their count increased.
        """
        by_key = lines.groupBy(LINE_KEY)
        owners = self.unseen(by_key.agg(F.max("doc_id").alias("owner")))
        counts = by_key.agg(count_distinct("doc_id").alias("n_documents"))
        entries = counts.join(owners.hint("merge"), LINE_KEY, "left")
        self._write(Run(self.n_batches, self.n_batches, 0, self._n_buckets), entries)
        while to_compact := self._full_level():
            compacted_run = Run(
                to_compact[0].first,
                to_compact[-1].last,
                to_compact[0].level + 1,
                self._n_buckets,
            )
            self._write(compacted_run, self._merged(to_compact))

    def entries(self) -> DataFrame:
        """Return one (key_high, key_low, n_documents, owner) row per hash."""
        return (
            self._merged(self.runs)
            if self.runs
            else self._spark.createDataFrame([], _INDEX_SCHEMA)
        )

    def _full_level(self) -> list[Run]:
        level_runs = [run for run in self.runs if run.level == self.runs[-1].level]
        return level_runs if len(level_runs) >= self._fan_in else []

    def _merged(self, runs: list[Run]) -> DataFrame:
        # Use a single non-bucketed scan: Spark 4.1 incorrectly treats a union of bucketed scans as
        # partitioned by key.
        rows = self._spark.read.schema(_INDEX_SCHEMA).parquet(*map(self._folder, runs))
        aggs = F.sum("n_documents").alias("n_documents"), F.max("owner").alias("owner")
        return rows.repartition(self._n_buckets, *LINE_KEY).groupBy(LINE_KEY).agg(*aggs)

    def _folder(self, run: Run) -> str:
        return f"{self._path}/{run.name}"

    # Spark keeps bucketing metadata only in the catalog, so a run is temporarily registered as an
    # external table whenever it is written or read.

    def _write(self, run: Run, entries: DataFrame) -> None:
        table = f"line_run_{uuid.uuid4().hex}"
        writer = entries.repartition(run.n_buckets, *LINE_KEY).write.format("parquet")
        writer = writer.bucketBy(run.n_buckets, *LINE_KEY).sortBy(*LINE_KEY)
        writer.saveAsTable(table, mode="overwrite", path=self._folder(run))
        self._spark.sql(f"DROP TABLE {table}")
        self.runs = [
            *(existing for existing in self.runs if not run.replaces(existing)),
            run,
        ]

    def _read(self, run: Run) -> DataFrame:
        table = f"line_run_{uuid.uuid4().hex}"
        key_cols = ", ".join(LINE_KEY)
        location = self._folder(run).replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table} ({_INDEX_SCHEMA}) USING parquet CLUSTERED BY ({key_cols}) "
            f"SORTED BY ({key_cols}) INTO {run.n_buckets} BUCKETS LOCATION '{location}'"
        )
        entries = self._spark.table(table)
        self._spark.sql(f"DROP TABLE {table}")
        return entries
