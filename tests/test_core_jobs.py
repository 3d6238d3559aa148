"""Tests for the CSV-to-CSV core job, its CLI, and the repair and resumable variants."""

import re
from pathlib import Path

import pytest

from pith import CsvExport, MalformedInputError, MultigraphError, run_core_job
from pith.__main__ import main
from pith.jobs.core_job import collapsed_report_path, run_repaired_core_job
from pith.jobs.resumable import run_resumable_core_job
from pith.operators.peeling import Peeling
from tests.helpers import multiset, clique, make_graph, collect_ids, rows

VERTICES = 'id,name\n1,A\n2,"B\n3, 03\n9,alone'
EDGES = "src,dst\n2,1\n2,3\n3,4\n4,1\n4,5"


def write_input_csvs(directory, vertices=VERTICES, edges=EDGES):
    (directory / "vertices.csv").write_text(vertices)
    (directory / "edges.csv").write_text(edges)
    return str(directory / "vertices.csv"), str(directory / "edges.csv")


def read_output_lines(output_dir):
    assert (Path(output_dir) / "_SUCCESS").exists()
    return sorted(
        line
        for p in Path(output_dir).glob("part-*")
        for line in p.read_text().splitlines()
    )


def test_cli_writes_timestamped_node_and_edge_outputs(spark, tmp_path, capsys):
    assert (
        main([*write_input_csvs(tmp_path), "2", "--output", str(tmp_path / "out")]) == 0
    )
    nodes_path, edges_path = capsys.readouterr().out.split()
    assert re.fullmatch(r"\d{8}_\d{6}-nodes\.csv", Path(nodes_path).name)
    assert edges_path == nodes_path.replace("-nodes.csv", "-edges.csv")
    assert read_output_lines(nodes_path) == ["1,A", '2,"B', "3, 03", "4,default"]
    assert read_output_lines(edges_path) == ["1,2", "1,4", "2,3", "3,4"]


@pytest.mark.parametrize("k", ["0", "2.0", " 2", "2147483648"])
def test_cli_rejects_invalid_k(k, capsys):
    with pytest.raises(SystemExit):
        main(["vertices.csv", "edges.csv", k])
    assert "must be an integer from 1" in capsys.readouterr().err


def test_cli_reports_multigraph_error(spark, tmp_path, capsys):
    assert (
        main(
            [
                *write_input_csvs(tmp_path, edges=EDGES + "\n1,2"),
                "2",
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "multigraph" in capsys.readouterr().err


def test_empty_core_overwrites_both_outputs(spark, tmp_path):
    (tmp_path / "then-nodes.csv").write_text("1,stale")
    export = run_core_job(
        spark, *write_input_csvs(tmp_path), 3, str(tmp_path), stamp="then"
    )
    assert (
        read_output_lines(export.vertices_path)
        == read_output_lines(export.edges_path)
        == []
    )


@pytest.mark.parametrize(
    "error, files",
    [
        (MultigraphError, {"edges": EDGES + "\n5,4"}),
        (MalformedInputError, {"vertices": VERTICES + "\n10,"}),
    ],
)
def test_invalid_input_outside_core_writes_no_output(spark, tmp_path, error, files):
    with pytest.raises(error):
        run_core_job(
            spark, *write_input_csvs(tmp_path, **files), 2, str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_repair_reports_every_deduplicated_pair(spark, tmp_path):
    edges = clique([1, 2, 3]) + [(2, 1), (3, 4), (4, 3), (3, 4)]
    export = CsvExport(str(tmp_path))
    result = run_repaired_core_job(make_graph(spark, edges, [(1, "a")]), 2, export)
    assert rows(result.where("multiplicity > 1")) == multiset((1, 2, "a", "default", 2))
    assert read_output_lines(collapsed_report_path(export)) == [
        "1,2,2",
        "3,4,3",
        "src,dst,multiplicity",
    ]
    assert read_output_lines(export.vertices_path) == ["1,a", "2,default", "3,default"]
    assert read_output_lines(export.edges_path) == ["1,2", "1,3", "2,3"]


# The star's centre has too high a degree to be a first-pass removal candidate, so it takes a second pass.
CLIQUE_AND_STAR = clique([1, 2, 3, 4]) + [
    (10, neighbour) for neighbour in [1, *range(20, 30)]
]


def fail(*_):
    raise InterruptedError


def test_interrupted_job_resumes_from_checkpoint(spark, tmp_path, monkeypatch):
    job_args = (
        make_graph(spark, CLIQUE_AND_STAR),
        3,
        str(tmp_path / "progress"),
        str(tmp_path / "out"),
    )
    assert run_resumable_core_job(*job_args, max_passes=1) is None
    assert not (tmp_path / "out").exists()
    (first_checkpoint,) = (tmp_path / "progress").glob("*/passes/*")
    partial_checkpoint = first_checkpoint.with_name("version=2")
    partial_checkpoint.mkdir()
    (partial_checkpoint / "part-0.parquet").write_text("cut off")

    monkeypatch.setattr(Peeling, "all_standing", fail)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CsvExport, "write_edges", fail)
        run_resumable_core_job(*job_args)
    assert (tmp_path / "out" / "core-nodes.csv").exists()

    monkeypatch.setattr(Peeling, "passes", fail)
    export = run_resumable_core_job(*job_args)
    assert len(list((tmp_path / "out").iterdir())) == 2
    assert collect_ids(export.read_vertices(spark)) == [1, 2, 3, 4]
    assert rows(export.read_edges(spark)) == multiset(*clique([1, 2, 3, 4]))


def test_checkpoints_are_keyed_by_input_and_k(spark, tmp_path):
    def run_and_count_checkpoint_dirs(edges, k):
        directories = str(tmp_path), str(tmp_path / "out")
        run_resumable_core_job(make_graph(spark, edges), k, *directories, max_passes=1)
        return len(list(tmp_path.iterdir()))

    assert run_and_count_checkpoint_dirs(CLIQUE_AND_STAR, 3) == 1
    assert (
        run_and_count_checkpoint_dirs(
            [edge[::-1] for edge in reversed(CLIQUE_AND_STAR)], 3
        )
        == 1
    )
    assert run_and_count_checkpoint_dirs(CLIQUE_AND_STAR, 2) == 2
    assert run_and_count_checkpoint_dirs([(1, 5), *CLIQUE_AND_STAR[1:]], 3) == 3
