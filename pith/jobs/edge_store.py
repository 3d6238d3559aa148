"""A versioned edge table maintained by merging a change log of additions and removals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pith.functions.events import rejection_reason
from pith.operators.changes import latest_changes
from pith.operators.edges import canonicalize_edges
from pith.plans.scratch import save, short_lived_scratch
from pith.sources.archives import arrival_slice
from pith.sources.tables import EVENT_SCHEMA
from pith.sources.versioned import AppendTable, KeyedTable

_EDGE_KEY = ["src", "dst"]


class EdgeStore:
    """Stores one row per undirected edge, so the edges are always valid input for the k-core job.

    Each row records its latest event, and removed edges are kept as tombstones. A late or
    redelivered event therefore never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "src long, dst long, event_time timestamp_ntz, event_id long, "
            "present boolean, was_present boolean"
        )
        self._pairs = KeyedTable(spark, f"{path}/pairs", schema, _EDGE_KEY)
        self._rejected = AppendTable(
            spark, f"{path}/quarantine", f"{EVENT_SCHEMA}, reason string"
        )

    def load(self, edges: DataFrame) -> None:
        """Deduplicate ``edges`` and store them as version 0. Subsequent calls are no-ops."""
        unique_edges = canonicalize_edges(edges.select(*_EDGE_KEY)).distinct()
        initial_snapshot = unique_edges.selectExpr(
            *_EDGE_KEY,
            "CAST(NULL AS timestamp_ntz) AS event_time",
            "CAST(NULL AS long) AS event_id",
            "true AS present",
            "false AS was_present",
        )
        self._pairs.upsert(initial_snapshot, version=0)

    def apply(self, events: DataFrame, version: int | None = None) -> int:
        """Merge a batch of events as ``version`` (default: the next one) and return the version.

        This is a no-op if the version is already committed.
        """
        next_version = max(1, self._pairs.next_version())
        version = next_version if version is None else version
        if version < next_version:
            return version
        rejected = events.withColumn("reason", rejection_reason()).where(
            "reason IS NOT NULL"
        )
        self._rejected.replace(rejected, version)
        with short_lived_scratch():
            latest_events = save(latest_changes(events))
            existing = self._pairs.read(before=version, keys=latest_events).selectExpr(
                *_EDGE_KEY,
                "struct(event_time, event_id) AS stored",
                "present AS was_present",
            )
            updates = latest_events.frame.join(existing, _EDGE_KEY, "left").where(
                "stored.event_id IS NULL OR struct(event_time, event_id) > stored"
            )
            self._pairs.upsert(
                updates.drop("stored").fillna({"was_present": False}), version
            )
        return version

    def apply_log(self, events: DataFrame, n_batches: int) -> None:
        """Merge a full change log, split into ``n_batches`` batches by ``logged_at``."""
        batch_col = arrival_slice(events, n_batches)
        for batch_index in range(n_batches):
            self.apply(events.where(batch_col == batch_index))

    def flipped_in(self, version: int) -> DataFrame:
        """Return (src, dst, present) for the edges inserted or deleted in ``version``."""
        changed_edges = self._pairs.changed_in(version).where("present != was_present")
        return changed_edges.select(*_EDGE_KEY, "present")

    def edges(self, version: int | None = None) -> DataFrame:
        """Return (src, dst, last_event_id) for active edges as of ``version`` (default: latest)."""
        snapshot = self._pairs.read(before=None if version is None else version + 1)
        return snapshot.where("present").select(
            *_EDGE_KEY, col("event_id").alias("last_event_id")
        )

    def quarantine(self) -> DataFrame:
        """Return the distinct rejected events, each with a ``reason``."""
        return self._rejected.read().distinct()
