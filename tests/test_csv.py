"""Tests for CSV reads and writes. All data is synthetic, and malformed records are intentional."""

import gzip
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError

from pith import CsvExport, MalformedInputError, read_edges, read_vertices
from pith.sources.archives import restore_files
from tests.helpers import (
    HIGHEST_ID,
    LOWEST_ID,
    multiset,
    edge_frame,
    frame,
    make_graph,
    rows,
    settings,
)
from tests.odd_tables import BOM_EDGE_FILES, EDGE_CASE_NAMES


def test_vertex_fields_are_read_verbatim_by_position(spark, tmp_path):
    lines = [
        "label,key",
        "+07,a,x",
        "7,,x",
        '1,"a,b"',
        "label,key",
        "2, 00 ,,",
        f"{LOWEST_ID},z",
    ]
    (tmp_path / "vertices.csv").write_text("\r\n".join(lines))
    assert rows(read_vertices(spark, str(tmp_path / "vertices.csv"))) == multiset(
        (7, "a"), (7, ""), (1, '"a'), (2, " 00 "), (LOWEST_ID, "z")
    )


def test_header_is_detected_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,2\n3,4\n1,2\n01,2\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"3,4\n1,2\n3,4\n"))
    (tmp_path / "c.csv").write_text("src,dst")
    assert rows(read_edges(spark, str(tmp_path))) == multiset((3, 4), (1, 2), (1, 2))
    assert read_edges(spark, str(tmp_path / "a.csv"), header=False).count() == 4


@pytest.mark.parametrize("text", BOM_EDGE_FILES)
def test_bom_is_treated_as_part_of_header(spark, tmp_path, text):
    (tmp_path / "a b%.csv").write_text(text)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "c.csv").write_text("1,2\n1,2\n")
    assert rows(read_edges(spark, str(tmp_path))) == multiset(*2 * [(1, 2), (3, 4)])
    assert rows(read_vertices(spark, str(tmp_path))) == multiset(
        *2 * [(1, "2"), (3, "4")]
    )


def test_line_with_bom_does_not_match_header_without_bom(spark, tmp_path):
    (tmp_path / "edges.csv").write_text("src,dst\n\ufeffsrc,dst\n")
    with pytest.raises(MalformedInputError):
        read_edges(spark, str(tmp_path))


def test_multi_split_read_drops_only_header(spark, tmp_path):
    edges = [(i, i + 1) for i in range(500)]
    (tmp_path / "edges.csv").write_text("".join(f"{src},{dst}\n" for src, dst in edges))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 256}):
        assert rows(read_edges(spark, str(tmp_path))) == multiset(*edges[1:])


@pytest.mark.parametrize("ansi", [True, False])
def test_error_reports_malformed_line_count(spark, tmp_path, ansi):
    malformed_lines = [
        "",
        "7",
        "7,",
        "x,1",
        "1.5,2",
        " 1,2",
        '"1",2',
        f"{HIGHEST_ID + 1},1",
    ]
    (tmp_path / "input.csv").write_text("\n".join(["a,b", "1,2", *malformed_lines]))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        for read in (read_vertices, read_edges):
            with pytest.raises(
                MalformedInputError, match=rf"^{len(malformed_lines)} line.*input\.csv"
            ):
                read(spark, str(tmp_path))


def test_empty_file_is_rejected(spark, tmp_path):
    (tmp_path / "edges.csv").touch()
    with pytest.raises(MalformedInputError, match="is empty"):
        read_edges(spark, str(tmp_path / "edges.csv"))


def test_vertex_names_round_trip_through_export(spark, tmp_path):
    generated_names = ("".join(chars) for chars in product('a,"\\\n\r \0', repeat=4))
    vertices = list(enumerate([*EDGE_CASE_NAMES[1:], *generated_names]))
    export = CsvExport(str(tmp_path))
    export.write_vertices(frame(spark, vertices, "id long, name string"))
    assert rows(export.read_vertices(spark)) == multiset(*vertices)


def test_export_overwrites_previous_output_and_stale_temp_files(spark, tmp_path):
    export = CsvExport(str(tmp_path), "20250303_120000")
    export.write_edges(edge_frame(spark, [(1, 2), (3, 4)]))
    stale_file = (
        tmp_path
        / "20250303_120000-edges.csv"
        / "_temporary"
        / "0"
        / "task_1"
        / "part-9"
    )
    stale_file.parent.mkdir(parents=True)
    stale_file.write_text("8,9\n")
    export.write_edges(edge_frame(spark, [(HIGHEST_ID, LOWEST_ID), (5, 5), (5, 5)]))
    output_text = "".join(
        part.read_text() for part in Path(export.edges_path).rglob("part-*")
    )
    assert sorted(output_text.splitlines()) == [
        f"{LOWEST_ID},{HIGHEST_ID}",
        "5,5",
        "5,5",
    ]


def test_interrupted_export_never_mixes_new_vertices_with_old_edges(
    spark, tmp_path, monkeypatch
):
    export = CsvExport(str(tmp_path))
    new_graph = make_graph(spark, [(3, 3)], [(3, "new")])
    export.write(make_graph(spark, [(1, 1)], [(1, "old")]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CsvExport, "write_edges", Mock(side_effect=InterruptedError))
        export.write(new_graph)
    assert not export.is_complete(spark) and export.read_edges(spark).isEmpty()
    export.write(new_graph)
    assert export.is_complete(spark) and rows(export.read(spark).rows()) == rows(
        new_graph.rows()
    )


def test_write_failure_propagates_to_caller(spark, tmp_path):
    (tmp_path / "taken").write_text("a file where the folder should be")
    with pytest.raises(Py4JJavaError):
        CsvExport(str(tmp_path / "taken")).write_edges(edge_frame(spark, [(1, 2)]))


def test_large_archived_file_is_restored_in_chunks_with_header(spark):
    lines = ["src,dst", *(f"{i},0" for i in range(11))]
    records = [
        ("edges.csv", line_no, line)
        for line_no, line in reversed(list(enumerate(lines)))
    ]
    output_dir = restore_files(
        frame(spark, records, "file_name string, line_no long, line string"), 4
    )
    chunks = [
        part.read_text().splitlines()
        for part in sorted(Path(output_dir).rglob("part-*"))
    ]
    assert chunks == [lines[:4], ["src,dst", *lines[4:8]], ["src,dst", *lines[8:]]]
