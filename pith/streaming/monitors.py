"""Streaming metrics and alerts for edge events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from pith.errors import require_positive
from pith.functions.endpoints import explode_endpoints
from pith.functions.events import event_day, is_addition, is_late, is_usable
from pith.jobs.edge_store import EdgeStore
from pith.operators.edges import to_arcs, canonicalize_edges
from pith.sources.tables import EVENT_SCHEMA
from pith.sources.versioned import AppendTable, KeyedTable
from pith.streaming.base import StreamJob, get_earliest_events, deduplicate_stream

_PAIR = ["src", "dst"]


class DegreeTracker(StreamJob):
    """Tracks each vertex's degree, counting the vertex pairs whose latest event is an addition."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._edges = EdgeStore(spark, f"{path}/edges")
        self._degrees = KeyedTable(
            spark, f"{path}/degrees", "id long, degree long", ["id"]
        )

    def update(self, batch_df: DataFrame, version: int) -> None:
        self._edges.apply(batch_df, version)
        degree_deltas = self._edges.flipped_in(version).select(
            explode_endpoints(), expr("IF(present, 1, -1) AS degree")
        )
        self._degrees.add(degree_deltas, version)

    def result(self) -> DataFrame:
        """Return one (id, degree) row per vertex with at least one edge."""
        return self._degrees.read().where("degree > 0")


class ParallelEdgeDetector(StreamJob):
    """Detects vertex pairs added by more than one distinct event. Removals are ignored."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        count_ddl = "src long, dst long, multiplicity long"
        earliest_ddl = (
            "earliest array<struct<event_time: timestamp_ntz, event_id: long>>"
        )
        event_ids_ddl = "first_event_id long, second_event_id long"
        self._pairs = KeyedTable(
            spark, f"{path}/pairs", f"{count_ddl}, {earliest_ddl}", _PAIR
        )
        self._repeated = KeyedTable(
            spark, f"{path}/repeated", f"{count_ddl}, {event_ids_ddl}", _PAIR
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        additions = canonicalize_edges(stream.where(is_addition()))
        return deduplicate_stream(additions.select(*_PAIR, "event_time", "event_id"))

    def update(self, batch_df: DataFrame, version: int) -> None:
        additions = self._save(batch_df)
        existing = self._pairs.read(before=version, keys=additions)
        counts = (
            additions.frame.selectExpr(*_PAIR, "1L AS multiplicity")
            .union(existing.select(*_PAIR, "multiplicity"))
            .groupBy(*_PAIR)
            .agg(F.sum("multiplicity").alias("multiplicity"))
        )
        events = additions.frame.unionByName(
            existing.selectExpr(*_PAIR, "inline(earliest)")
        )
        self._pairs.upsert(
            counts.join(get_earliest_events(events, _PAIR, 2), _PAIR), version
        )
        parallel_edges = self._pairs.changed_in(version).where("multiplicity > 1")
        report = parallel_edges.selectExpr(
            *_PAIR,
            "multiplicity",
            "earliest[0].event_id AS first_event_id",
            "earliest[1].event_id AS second_event_id",
        )
        self._repeated.upsert(report, version)

    def result(self) -> DataFrame:
        """Return (src, dst, multiplicity, first_event_id, second_event_id) per duplicated pair."""
        return self._repeated.read()


class MinDegreeAlerts(StreamJob):
    """Reports the event at which each vertex first reaches degree ``k``. Removals are ignored.

    Only the ``k`` earliest neighbours are stored per vertex. That is enough for a late event to
    correct an alert, and it bounds the state size even for high-degree vertices.
    """

    def __init__(self, spark: SparkSession, path: str, k: int):
        require_positive(k=k)
        super().__init__(spark, path)
        self._k = k
        entry_ddl = "struct<event_time: timestamp_ntz, event_id: long, neighbour: long>"
        self._firsts = KeyedTable(
            spark,
            f"{path}/first-neighbours",
            f"id long, earliest array<{entry_ddl}>",
            ["id"],
        )
        self._alerts = KeyedTable(
            spark, f"{path}/alerts", "id long, event_id long", ["id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return to_arcs(stream.where(is_addition()), "event_time", "event_id")

    def update(self, batch_df: DataFrame, version: int) -> None:
        additions = self._save(batch_df)
        existing = self._firsts.read(before=version, keys=additions).selectExpr(
            "id", "inline(earliest)"
        )
        first_per_pair = (
            additions.frame.unionByName(existing)
            .groupBy("id", "neighbour")
            .agg(expr("min(struct(event_time, event_id)) AS first"))
            .select("id", "neighbour", "first.*")
        )
        self._firsts.upsert(
            get_earliest_events(first_per_pair, ["id"], self._k, "neighbour"), version
        )
        # One event ID per endpoint, so a self-loop counts twice. The k-th ID triggers the alert.
        event_ids_expr = "transform(earliest, e -> array_repeat(e.event_id, IF(e.neighbour = id, 2, 1)))"
        alerts = self._firsts.changed_in(version).selectExpr(
            "id", f"get(flatten({event_ids_expr}), {self._k - 1}) AS event_id"
        )
        self._alerts.upsert(alerts.dropna(), version)

    def result(self) -> DataFrame:
        """Return one (id, event_id) row per vertex that has reached degree ``k``."""
        return self._alerts.read()


class DailyActivity(StreamJob):
    """Tracks daily counts of on-time events, their distinct vertices, and late events."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = (
            "event_day date, n_adds long, n_removes long, n_vertices long, n_late long"
        )
        self._days = KeyedTable(spark, f"{path}/days", schema, ["event_day"])
        self._late = AppendTable(spark, f"{path}/late", EVENT_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Emit one row per event and one per (vertex, day), deduplicated across micro-batches."""
        events = stream.where(is_usable()).select(
            event_day().alias("event_day"),
            is_late().alias("late"),
            struct("*").alias("event"),
        )
        activity = events.selectExpr(
            "event_day",
            "late",
            "stack(3, event, NULL, NULL, event.src, NULL, event.dst) AS (change, vertex)",
        )
        return deduplicate_stream(activity.where("vertex IS NULL OR NOT late"))

    def update(self, batch_df: DataFrame, version: int) -> None:
        activity = self._save(batch_df).frame
        self._late.append(activity.where("late").select("change.*"), version)
        counts = activity.selectExpr(
            "event_day",
            "int(NOT late AND change.op <=> 'add') AS n_adds",
            "int(NOT late AND change.op <=> 'remove') AS n_removes",
            "int(vertex IS NOT NULL) AS n_vertices",
            "int(late) AS n_late",
        )
        self._days.add(counts, version)

    def result(self) -> DataFrame:
        """Return (event_day, n_adds, n_removes, n_vertices, n_late) per day with a valid event."""
        return self._days.read()

    def late_events(self) -> DataFrame:
        """Return the distinct events logged more than an hour after their event time."""
        return self._late.read()
