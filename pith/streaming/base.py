"""Shared utilities for streaming jobs: exactly-once micro-batches and bounded per-key aggregates.

Events are processed however late they arrive, so no job sets a watermark. State therefore grows
with the input, and is stored off-heap in RocksDB unless the session configures another state store.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    current_timestamp,
    expr,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from pith.plans.scratch import Saved, save, short_lived_scratch

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_start_lock = threading.Lock()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to RocksDB. A query copies the session config when it starts."""
    with _start_lock:
        was_unset = spark.conf.get(STATE_STORE, None) is None
        if was_unset:
            spark.conf.set(STATE_STORE, _ROCKSDB)
        try:
            yield
        finally:
            if was_unset:
                spark.conf.unset(STATE_STORE)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under ``path``.

    Each micro-batch produces one version of every table. On restart, Spark replays the unfinished
    batch with the same batch ID, and tables that have already committed it skip the write. To
    resume a stopped job, create it again with the same ``path``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def update(self, batch_df: DataFrame, version: int) -> None:
        """Update the tables to ``version``, the 1-based micro-batch number."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed micro-batch."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job. ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**(trigger or {"processingTime": "0 seconds"}))
            .foreachBatch(self._run_batch)
        )
        with _use_rocksdb_state_store(stream.sparkSession):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return ``result()``."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _save(self, batch_df: DataFrame) -> Saved:
        """Materialize a micro-batch for reuse outside the streaming query's own session.

        Spark disables adaptive query execution in that session for stateful queries.
        """
        return save(batch_df).read_by(self.spark)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            self.update(batch_df, batch_id + 1)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if it has only one batch timestamp.
    """
    grouped = stream.withColumn("batch_time", current_timestamp()).groupBy(
        *stream.columns
    )
    flagged = grouped.agg(expr("min(batch_time) = max(batch_time) AS is_new"))
    return flagged.where("is_new").drop("is_new")


def get_earliest_events(
    events: DataFrame, key_cols: Sequence[str], n: int, *extra_cols: str
) -> DataFrame:
    """Collect each key's first ``n`` (event_time, event_id, extra_cols), sorted, as ``earliest``.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles ``n`` rows per task.
    """
    order_cols = ["event_time", "event_id"]
    rank = row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    earliest = events.withColumn("rank", rank).where(col("rank") <= n)
    event_struct = struct(*order_cols, *extra_cols)
    return earliest.groupBy(*key_cols).agg(
        sort_array(collect_list(event_struct)).alias("earliest")
    )
