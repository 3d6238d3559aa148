"""Streaming jobs across restarts, with late events, duplicate deliveries and mid-batch failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pith.sources.tables import EVENT_SCHEMA
from pith.streaming.files import EdgeFileLoader, watch_folder
from pith.streaming.monitors import (
    DailyActivity,
    DegreeTracker,
    MinDegreeAlerts,
    ParallelEdgeDetector,
)
from pith.streaming.structure import ComponentTracker, LargestCoreTracker
from tests import brute_force
from tests.helpers import (
    MONDAY,
    arrow_table,
    multiset,
    clique,
    cycle,
    edge_frame,
    make_event,
    rows,
)


def run_with_restart(job_factory, stream):
    """Fail after a batch is written but before Spark commits it, then resume with a new job."""
    job = job_factory()
    original_update = job.update

    def update_then_fail(batch, version):
        original_update(batch, version)
        raise InterruptedError

    job.update = update_then_fail
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.catch_up(stream)
    return job_factory().catch_up(stream)


class StreamFeeder:
    """Delivers each batch of events to a new instance of a streaming job."""

    def __init__(self, spark, folder, job_class, *job_args):
        self._inbox = folder / "inbox"
        self._inbox.mkdir()
        self._stream = spark.readStream.schema(EVENT_SCHEMA).parquet(str(self._inbox))
        self.job = lambda: job_class(spark, str(folder / "job"), *job_args)

    def deliver(self, *events, stop=False):
        file_name = f"{len(list(self._inbox.iterdir()))}.parquet"
        pq.write_table(arrow_table(events, EVENT_SCHEMA), self._inbox / file_name)
        if stop:
            return rows(run_with_restart(self.job, self._stream))
        return rows(self.job().catch_up(self._stream))


def test_degrees(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, DegreeTracker)
    first = (
        make_event(1, "add", 1, 2),
        make_event(2, "add", 2, 2),
        make_event(3, "remove", 3, 4, minute=9),
    )
    assert feeder.deliver(*first) == multiset((1, 1), (2, 3))
    second = (
        make_event(4, "add", 4, 3, minute=5),
        make_event(5, "remove", 2, 1),
        make_event(6, "add", 2, 5),
    )
    assert feeder.deliver(*first, *second, stop=True) == multiset((2, 3), (5, 1))


def test_parallel_edges(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, ParallelEdgeDetector)
    first = (
        make_event(1, "add", 1, 2, minute=5),
        make_event(2, "add", 2, 1, minute=6),
        make_event(3, "add", 7, 7),
    )
    assert feeder.deliver(*first, *first) == multiset((1, 2, 2, 1, 2))
    late = make_event(4, "add", 1, 2, minute=1)
    assert feeder.deliver(*first, late, stop=True) == multiset((1, 2, 3, 4, 1))
    assert feeder.deliver(late, make_event(5, "add", 7, 7)) == multiset(
        (1, 2, 3, 4, 1), (7, 7, 2, 3, 5)
    )
    assert "RocksDB" in (tmp_path / "job" / "checkpoint" / "offsets" / "0").read_text()


def test_late_event_corrects_alert(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, MinDegreeAlerts, 3)
    star_events = [make_event(n, "add", 0, n, minute=10 * n) for n in range(1, 6)]
    assert feeder.deliver(
        *star_events, make_event(9, "add", 1, 0, minute=15)
    ) == multiset((0, 3))
    assert feeder.deliver(
        *star_events, make_event(8, "add", 0, 0, minute=1), stop=True
    ) == multiset((0, 1))


def test_daily_activity_tracks_late_events(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, DailyActivity)
    late = make_event(2, "add", 3, 4, delay=61)
    first = make_event(1, "add", 1, 2, delay=60), late, make_event(3, "ping", 5, 6)
    assert feeder.deliver(*first) == multiset((MONDAY.date(), 1, 0, 2, 1))
    after_restart = feeder.deliver(
        *first, make_event(4, "remove", 2, 9, minute=1439), stop=True
    )
    assert after_restart == multiset((MONDAY.date(), 1, 1, 3, 1))
    assert rows(feeder.job().late_events()) == multiset(late)


def test_component_merge_relabels_vertices_outside_batch(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, ComponentTracker)
    first = [
        make_event(n, "add", *edge)
        for n, edge in enumerate([(5, 6), (6, 7), (2, 3), (9, 9)])
    ]
    assert (7, 5, 3) in feeder.deliver(*first)
    merged = feeder.deliver(
        make_event(5, "add", 6, 3), make_event(6, "remove", 6, 7), stop=True
    )
    assert merged == multiset(
        *((vertex, 2, 5) for vertex in (2, 3, 5, 6, 7)), (9, 9, 1)
    )
    merged_again = feeder.deliver(
        make_event(7, "add", 1, 2), make_event(8, "add", 9, 10)
    )
    assert merged_again == multiset(
        *((v, 1, 6) for v in (1, 2, 3, 5, 6, 7)), (9, 9, 2), (10, 9, 2)
    )


def test_each_batch_replaces_published_core(spark, tmp_path):
    initial_edges = edge_frame(
        spark, cycle([1, 2, 3, 4]) + clique([7, 8, 9]) + [(2, 1)]
    )
    feeder = StreamFeeder(spark, tmp_path, LargestCoreTracker, initial_edges, 2)
    assert feeder.deliver(make_event(1, "add", 1, 2)) == multiset(
        (1, 2), (2, 2), (3, 2), (4, 2)
    )
    changes = make_event(2, "remove", 4, 3), make_event(3, "add", 7, 7)
    assert feeder.deliver(*changes, stop=True) == multiset((7, 4), (8, 2), (9, 2))
    assert rows(feeder.job().edges()) == multiset((7, 7), *clique([7, 8, 9]))


def test_incremental_core_matches_full_recompute_after_each_batch(spark, tmp_path):
    rng = random.Random(3)
    candidate_edges = [(a, b) for a in range(60) for b in range(a, a + 5)]
    current_edges = set(rng.sample(candidate_edges, 130))
    feeder = StreamFeeder(
        spark, tmp_path, LargestCoreTracker, edge_frame(spark, current_edges), 3
    )
    for minute, (n_added, n_removed) in enumerate([(25, 0), (20, 30)]):
        added = set(rng.sample(sorted(set(candidate_edges) - current_edges), n_added))
        removed = set(rng.sample(sorted(current_edges), n_removed))
        current_edges = (current_edges | added) - removed
        changes = [("add", *pair) for pair in added] + [
            ("remove", *pair) for pair in removed
        ]
        actual = feeder.deliver(
            *(make_event(n, *change, minute) for n, change in enumerate(changes))
        )
        expected = brute_force.largest_core(list(current_edges), 3)
        assert expected and actual == multiset(*expected.items())
        assert rows(feeder.job().edges()) == multiset(
            *brute_force.induced_edges(current_edges, expected)
        )


def test_edge_files_are_loaded_exactly_once(spark, tmp_path):
    def create_job():
        return EdgeFileLoader(spark, str(tmp_path / "job"))

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a +.csv").write_text("src,dst\n2,1\nsrc,dst\n2,1\n")
    stream = watch_folder(spark, str(input_dir), files_per_batch=1)
    loaded = multiset(("a +.csv", 1, 2), ("a +.csv", 1, 2))
    assert rows(create_job().catch_up(stream)) == loaded

    (input_dir / "b.csv").write_text("from,to\n3,3,x\nsrc,dst\n\n")
    (input_dir / "c.csv").write_text("1,2\n4,5")
    assert rows(run_with_restart(create_job, stream)) == loaded + multiset(
        ("b.csv", 3, 3), ("c.csv", 4, 5)
    )
    assert rows(create_job().quarantine()) == multiset(
        ("b.csv", "src,dst"), ("b.csv", "")
    )
