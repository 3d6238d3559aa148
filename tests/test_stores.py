"""Versioned tables, the edge store and stored core numbers."""

from pathlib import Path

from pith.jobs.core_number_store import CoreNumberStore
from pith.jobs.edge_store import EdgeStore
from pith.plans.scratch import save
from pith.sources.versioned import KeyedTable, list_superseded_paths
from tests import brute_force
from tests.helpers import (
    multiset,
    collect_by_id,
    clique,
    edge_frame,
    make_event,
    event_frame,
    frame,
    path,
    rows,
)

SCHEMA = "id long, value long"


def test_keyed_table_compaction_preserves_latest_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], compact_every=2)
    assert table.read().isEmpty()
    for version, changes in enumerate(
        [[(1, 10), (2, 20)], [(1, 11)], [(2, None), (3, 30)]]
    ):
        table.upsert(frame(spark, changes, SCHEMA), version)
    assert rows(table.read()) == multiset((1, 11), (2, None), (3, 30))
    assert rows(table.read(before=2)) == multiset((1, 11), (2, 20))
    superseded = list_superseded_paths(spark, str(tmp_path))
    assert superseded == [f"{tmp_path}/changes/version={v}" for v in (0, 1)]
    input_files = table.read().inputFiles() + table.read(before=2).inputFiles()
    assert not any(folder in file for folder in superseded for file in input_files)


def test_only_first_committed_write_of_version_is_applied(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.add(frame(spark, [(1, 5), (1, 5)], SCHEMA), 0)
    table.add(frame(spark, [(1, 100)], SCHEMA), 1)
    Path(tmp_path, "changes", "version=1", "_SUCCESS").unlink()
    assert rows(table.read()) == multiset((1, 10))
    for _ in range(2):
        table.add(frame(spark, [(1, 1)], SCHEMA), 1)
    assert rows(table.read()) == multiset((1, 11))


def rows_scanned(spark, df):
    """Run the query and return the number of rows its stages read from files."""
    sc = spark.sparkContext
    sc.setJobGroup("counted-scan", "")
    df.collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("counted-scan"))
    return sum(
        store.lastStageAttempt(stage).inputRecords()
        for job in jobs
        for stage in job.stageIds
    )


def test_key_lookup_scans_small_fraction_of_keyed_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert(
        spark.range(10**6).selectExpr("id * 7919 % 1000000 AS id", "0L AS value"), 0
    )
    table.upsert(frame(spark, [(5, 1)], SCHEMA), 1)
    actual = table.read(keys=save(frame(spark, [(5,), (987_654,)], "id long")))
    assert 0 < rows_scanned(spark, actual) < 50_000
    assert rows(actual) == multiset((5, 1), (987_654, 0))


def test_late_and_duplicate_events_do_not_override_newer_events(spark, tmp_path):
    store = EdgeStore(spark, str(tmp_path))
    store.load(edge_frame(spark, [(2, 1), (1, 2), (3, 4), (5, 5)]))
    on_time = [
        make_event(1, "remove", 1, 2, minute=9),
        make_event(5, "add", 7, 6, minute=9),
    ]
    late = [
        make_event(2, "add", 2, 1, minute=8),
        make_event(4, "remove", 6, 7, minute=9),
    ]
    invalid = [make_event(8, "ADD", 8, 9), make_event(9, "remove", None, 5)]
    for batch in (
        on_time + invalid,
        [*late, make_event(3, "add", 4, 3)],
        on_time + invalid,
    ):
        version = store.apply(event_frame(spark, batch))
    assert rows(store.edges()) == multiset((3, 4, 3), (5, 5, None), (6, 7, 5))
    assert store.flipped_in(version).isEmpty()
    assert rows(store.quarantine().select("event_id", "reason")) == multiset(
        (8, "unknown_op"), (9, "missing_endpoint")
    )


def test_stored_core_numbers_reflect_edge_changes(spark, tmp_path):
    old = path(range(8)) + clique(range(10, 15)) + [(20, 21)]
    added = [(0, 7), (30, 30), *clique([1, 3, 5, 31, 32])]
    removed = [(10, 11), (20, 21)]
    changes = [("add", *edge) for edge in added] + [
        ("remove", *edge) for edge in removed
    ]
    edge_store = EdgeStore(spark, str(tmp_path / "edges"))
    edge_store.load(edge_frame(spark, old))
    version = edge_store.apply(
        event_frame(spark, [make_event(n, *c) for n, c in enumerate(changes)])
    )

    core_store = CoreNumberStore(spark, str(tmp_path / "numbers"), edge_store)
    updates = rows(core_store.update(version))
    new = [edge for edge in old + added if edge not in removed]
    assert collect_by_id(core_store.read(), "core_number") == brute_force.core_numbers(
        new
    )
    assert {(20, 1, 0), (30, 0, 2), (6, 1, 2), (14, 4, 3)} <= updates.keys()
    assert rows(core_store.update(version)) == updates
