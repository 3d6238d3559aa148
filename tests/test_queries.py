"""Compare every exact query with its reference SQL on sample, edge-case and empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from pith.plans.sessions import clone_session
from pith.plans.sizing import BROADCAST_ROWS, TASK_ROWS
from pith.queries import (
    changes,
    changes_sql,
    cores,
    cores_sql,
    decomposition,
    decomposition_sql,
    files,
    files_sql,
    network,
    network_sql,
)
from pith.sources.tables import SCHEMAS
from tests.odd_tables import BOM_EDGE_FILES, make_edge_case_tables, write_tables

SQL_BY_QUERY = {
    getattr(query_module, name.lower()): sql
    for query_module, sql_module in [
        (network, network_sql),
        (cores, cores_sql),
        (decomposition, decomposition_sql),
        (files, files_sql),
        (changes, changes_sql),
    ]
    for name, sql in vars(sql_module).items()
    if name.isupper() and hasattr(query_module, name.lower())
}


def name_of(query):
    return query.__name__


def normalize_records(records):
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in records
    )


def both_answers(spark, query, folder):
    """Return (dtypes, rows) for the Spark query and for its reference SQL run in DuckDB."""
    result = query(spark, str(folder))
    with duckdb.connect(config={"threads": 1}) as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        reference = connection.sql(SQL_BY_QUERY[query])
        types = [
            str(sql_type).lower().replace("varchar", "string")
            for sql_type in reference.types
        ]
        expected = list(zip(reference.columns, types)), normalize_records(
            reference.fetchall()
        )
    return (result.dtypes, normalize_records(result.collect())), expected


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def answers(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since each uses only one CPU core on small tables."""
    if request.param == "sample":
        folder = request.getfixturevalue("data_root") / "sf0.001"
    else:
        tables = make_edge_case_tables() if request.param == "odd" else {}
        folder = write_tables(tmp_path_factory.mktemp(request.param), tables)
    cases = [
        t.callspec.params for t in request.session.items if "answers" in t.fixturenames
    ]
    selected = [case["query"] for case in cases if case["answers"] == request.param]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {query: pool.submit(both_answers, spark, query, folder) for query in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_query_matches_reference_sql(query, answers):
    actual, expected = answers[query].result()
    assert actual == expected


@pytest.mark.parametrize(
    "query",
    [files.read_vertices, files.read_edges, files.undirected_edges, files.run_core_job],
    ids=name_of,
)
def test_rejected_files_produce_single_row(spark, query, tmp_path):
    lines = [("a.csv", 1, "a,b"), ("a.csv", 2, "1,2"), ("a.csv", 3, "7,")]
    write_tables(tmp_path, {"vertex_lines": lines, "edge_lines": lines})
    actual, expected = both_answers(spark, query, tmp_path)
    assert actual == expected
    assert actual[1].total() == 1


@pytest.mark.parametrize("text", BOM_EDGE_FILES)
@pytest.mark.parametrize(
    "query", [files.run_core_job, changes.stream_edge_files], ids=name_of
)
def test_byte_order_mark_does_not_drop_edges(spark, query, text, tmp_path):
    lines = [
        ("a.csv", *line)
        for line in enumerate([*text.split(), "1,3", "1,4", "2,3", "2,4"])
    ]
    write_tables(tmp_path, {"vertex_lines": lines, "edge_lines": lines})
    actual, expected = both_answers(spark, query, tmp_path)
    assert actual == expected
    assert sum(row[-1] is not None for row in actual[1].elements()) == 6


ITERATIVE_QUERIES = [
    network.connected_components,
    cores.largest_k_core,
    cores.peeling_rounds,
    cores.core_periphery,
    cores.group_cores,
    cores.directed_core,
    decomposition.onion_layers,
]


def test_iterative_queries_match_reference_sql_when_graph_exceeds_limits(
    spark, data_root
):
    limited_spark = clone_session(spark, {TASK_ROWS: "250", BROADCAST_ROWS: "250"})
    with ThreadPoolExecutor(max_workers=len(ITERATIVE_QUERIES)) as pool:
        results = pool.map(
            lambda q: both_answers(limited_spark, q, data_root / "sf0.001"),
            ITERATIVE_QUERIES,
        )
        for query, (actual, expected) in zip(ITERATIVE_QUERIES, results):
            assert actual == expected, name_of(query)
