"""Tests for importing uploads and running requests. All input lines are synthetic; some are deliberately malformed."""

from pith.jobs.requests import RequestRunner
from pith.jobs.uploads import UploadStore
from pith.sources.tables import SCHEMAS
from tests.helpers import multiset, frame, rows


def create_uploads_df(spark, files):
    records = [
        (graph_id, file_kind, line_number, line)
        for (graph_id, file_kind), lines in files.items()
        for line_number, line in enumerate(["header", *lines])
    ]
    return frame(spark, records, SCHEMAS["upload_lines"])


def test_reimport_overwrites_only_the_matching_upload(spark, tmp_path):
    store = UploadStore(spark, str(tmp_path))
    initial_files = {
        (1, "vertices"): ['" 1 ","a,""b"""', "2", "", '3,"open'],
        (1, "edges"): ["2, 1", "1;2"],
        (2, "edges"): ["7,8"],
    }
    store.import_lines(create_uploads_df(spark, initial_files))
    assert rows(store.vertices()) == multiset((1, 1, 1, 'a,"b"'), (1, 2, 2, ""))
    assert rows(store.edges()) == multiset((1, 1, 2, 1), (2, 1, 7, 8))
    assert rows(store.quarantine()) == multiset(
        (1, "vertices", 4, '3,"open', "broken_quoting"),
        (1, "edges", 2, "1;2", "bad_id"),
    )

    store.import_lines(create_uploads_df(spark, {(1, "edges"): []}))
    reopened_store = UploadStore(spark, str(tmp_path))
    assert rows(reopened_store.outcomes()) == multiset(
        (2, "edges", 1, True, None, None, 7, 8)
    )


def test_results_are_stored_per_request_and_overwritten_on_rerun(spark, tmp_path):
    def run_requests(requests, edge_lines):
        files = {
            (1, "vertices"): ["1,b", "1,a"],
            (1, "edges"): edge_lines,
            (2, "vertices"): ["1,A"],
        }
        return runner.run(
            frame(spark, requests, SCHEMAS["run_requests"]),
            create_uploads_df(spark, files),
        )

    runner = RequestRunner(spark, str(tmp_path))
    run_requests(
        [(10, 1, "2"), (11, 1, "+2"), (12, 1, "x"), (13, 2, "2")],
        ["2,1", "2,3", "3,1", "3,4"],
    )
    assert rows(runner.result(10).vertices) == multiset(
        (1, "a"), (2, "default"), (3, "default")
    )
    assert rows(runner.result(10).edges) == multiset((1, 2), (2, 3), (1, 3))
    assert rows(runner.results().rows("request_id").select("request_id")) == {
        (10,): 6,
        (11,): 6,
    }

    assert rows(run_requests([(10, 1, "2")], ["1,2", "2,1"])) == multiset(
        (10, "multigraph", None, None, None)
    )
    assert rows(runner.results().rows("request_id").select("request_id")) == {(11,): 6}
    assert rows(runner.outcomes().select("request_id", "status")) == multiset(
        (10, "multigraph"), (11, "ok"), (12, "bad_k"), (13, "missing_file")
    )
