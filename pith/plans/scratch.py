"""Reliable checkpoints that truncate lineage and survive executor loss.

Intermediate results are written as Parquet under the shared directory set by
``spark.checkpoint.dir``. Row counts and other metrics are observed during that same write, so an
iterative algorithm can check convergence and decide what to broadcast without an extra job.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from pith.plans.sizing import can_broadcast, broadcast_if_small, get_max_task_rows
from pith.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
OUTPUT_DIR = "spark.pith.outputDir"

# Skip dictionary encoding because ids rarely repeat within a file, and skip _SUCCESS markers
# because these tables have no external readers.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

_workspaces: dict[tuple[str, str], TemporaryFolder] = {}
_short_lived: ContextVar[list["Saved"] | None] = ContextVar("short_lived", default=None)


@dataclass(frozen=True)
class Saved:
    """A materialized scratch table and the metrics observed while writing it."""

    frame: DataFrame = field(compare=False)
    n_rows: int
    measures: Mapping[str, Any] = field(compare=False)
    _workspace: TemporaryFolder
    _name: str

    def select(self, *columns: str | Column) -> "Saved":
        """Return a projection of this table, backed by the same files."""
        return replace(self, frame=self.frame.select(*columns))

    def read_by(self, spark: SparkSession) -> "Saved":
        """Read the table in another session so downstream plans use that session's config."""
        path = f"{self._workspace.uri}/{self._name}"
        return replace(self, frame=spark.read.schema(self.frame.schema).parquet(path))

    def lookup(self, *columns: str | Column) -> DataFrame:
        """Return ``columns`` (all by default) as the lookup side of a join, broadcast if small."""
        return broadcast_if_small(
            self.frame.select(*columns) if columns else self.frame, self.n_rows
        )

    def fits_tasks(self, keys: Sequence[str]) -> bool:
        """Return whether every group of rows with equal ``keys`` fits in a single task."""
        max_task_rows = get_max_task_rows(self.frame.sparkSession)
        if self.n_rows <= max_task_rows:
            return True
        return (
            bool(keys)
            and self.frame.groupBy(*keys)
            .count()
            .where(f"count > {max_task_rows}")
            .isEmpty()
        )

    def discard(self) -> None:
        """Delete the table's files. Plans that read it can no longer run."""
        self._workspace.remove(self._name)


def save(frame: DataFrame, compression: str | None = None, **metrics: Column) -> Saved:
    """Write ``frame`` as a scratch table, observing the aggregate ``metrics`` during the write."""
    spark = frame.sparkSession
    workspace = _workspace(spark)
    name = _make_unique_name("table")
    path = f"{workspace.uri}/{name}"
    observation = Observation()
    aggregates = [metric.alias(metric_name) for metric_name, metric in metrics.items()]
    observed_df = frame.observe(observation, expr("count(*) AS n_rows"), *aggregates)
    observed_df.write.options(**_WRITE_OPTIONS).parquet(path, compression=compression)
    metric_values = dict(observation.get)
    n_rows = metric_values.pop("n_rows")
    saved_df = spark.read.schema(frame.schema).parquet(path)
    return _track_saved(Saved(saved_df, n_rows, metric_values, workspace, name))


def save_in_buckets(frame: DataFrame, n_buckets: int, key: str) -> Saved:
    """Write a scratch table bucketed by ``key`` so repeated aggregations on it avoid a shuffle."""
    spark = frame.sparkSession
    workspace = _workspace(spark)
    name = _make_unique_name("table")
    table_name = f"pith_{name.replace('-', '_')}"
    writer = frame.write.options(**_WRITE_OPTIONS, path=f"{workspace.uri}/{name}")
    writer.bucketBy(n_buckets, key).saveAsTable(table_name, format="parquet")
    # The resolved plan retains the bucket spec, and dropping an external table keeps its files.
    saved_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return _track_saved(Saved(saved_df, saved_df.count(), {}, workspace, name))


def _track_saved(table: Saved) -> Saved:
    if (tables := _short_lived.get()) is not None:
        tables.append(table)
    return table


def replace_saved[T](old: Saved | None, new: T) -> T:
    """Delete ``old``, if any, and return ``new``, which must already be materialized."""
    if old is not None:
        old.discard()
    return new


def as_lookup(frame: DataFrame, max_rows: int) -> DataFrame:
    """Prepare the lookup side of a join, given a loose upper bound on its row count.

    If ``max_rows`` exceeds the broadcast threshold, the rows are materialized and counted first,
    which is cheaper than an unnecessary shuffle of the other side.
    """
    if can_broadcast(frame.sparkSession, max_rows):
        return broadcast_if_small(frame, max_rows)
    return save(frame).lookup()


@contextmanager
def short_lived_scratch() -> Iterator[Callable[[Saved], Saved]]:
    """Track the scratch tables saved inside the block and delete them on exit.

    Yields a function that retains a table beyond the block. Tables saved outside any such block
    last until the application ends, because results read them lazily.
    """
    tables: list[Saved] = []
    parent_tables = _short_lived.get()

    def retain(table: Saved) -> Saved:
        tables.remove(table)
        if parent_tables is not None:
            parent_tables.append(table)
        return table

    token = _short_lived.set(tables)
    try:
        yield retain
    finally:
        _short_lived.reset(token)
        for table in tables:
            table.discard()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique URI for a shared directory that lasts until the application ends."""
    return f"{_workspace(spark).uri}/{_make_unique_name(prefix)}"


def create_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique URI for a permanent shared directory under ``spark.pith.outputDir``."""
    root = (
        spark.conf.get(OUTPUT_DIR, None)
        or f"{_get_shared_root(spark).rstrip('/')}/pith-outputs"
    )
    return f"{root.rstrip('/')}/{_make_unique_name(prefix)}"


def _make_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def _workspace(spark: SparkSession) -> TemporaryFolder:
    root = _get_shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _workspaces:
        _workspaces[key] = TemporaryFolder(
            spark, f"{root.rstrip('/')}/{_make_unique_name('pith')}"
        )
    return _workspaces[key]


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
    )
