"""Test line deduplication against a reference, and the levelled index across batches and restarts."""

from collections import defaultdict

from pith.llm.line_dedup import (
    LineRule,
    deduplicate_lines,
    drop_repeated_lines,
    line_hashes,
)
from pith.llm.line_index import LineIndex
from tests.helpers import HIGHEST_ID, LOWEST_ID, multiset, rows
from tests.llm.helpers import (
    documents,
    preserves_clashing_columns,
    get_executed_plan,
    random_text,
    with_clashing_columns,
)

FOOTER = "All rights reserved by the owners of this site."


def reference_line_dedup(docs, rule=LineRule()):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= rule.min_length:
                doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= rule.min_documents
    }
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None or owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_edge_case_rows_match_reference(spark):
    boundary_lines = ["😀" * 40, "😀" * 39 + " ", "É" * 40]
    docs = [
        (n, "\n".join([random_text(n), *boundary_lines, f"\t{FOOTER.upper()} \r", ""]))
        for n in range(5)
    ]
    docs += [
        (n, random_text("four") + "\n" + random_text("four"))
        for n in (10, 11, 12, 13, 13)
    ]
    docs += [
        (20, None),
        (21, ""),
        (22, "é" * 40),
        (None, FOOTER),
        (23, FOOTER),
        (23, "\n" + FOOTER),
    ]
    docs += [
        (LOWEST_ID, f"x\n{FOOTER}\n" * 100_000),
        (HIGHEST_ID, f"{FOOTER}\n{FOOTER}"),
    ]
    deduped_df = deduplicate_lines(with_clashing_columns(documents(spark, docs)))
    assert rows(deduped_df) == multiset(*reference_line_dedup(docs))
    assert "Python" not in get_executed_plan(
        deduped_df
    ) and "Arrow" not in get_executed_plan(deduped_df)


def test_counts_accumulate_across_batches_and_levels(spark, tmp_path, tiny_limits):
    docs = [
        (n, "\n".join(random_text(m, 12) for m in range(1, 9) if n % m == 0))
        for n in range(30)
    ]
    index = LineIndex(spark, str(tmp_path / "it's here"), fan_in=2)
    deduped_df = deduplicate_lines(documents(spark, docs), index=index, n_batches=5)
    assert rows(deduped_df) == multiset(*reference_line_dedup(docs))
    assert [(run.first, run.last, run.level) for run in index.runs] == [
        (0, 3, 2),
        (4, 4, 0),
    ]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_incremental_load_drops_previously_indexed_lines(spark, tmp_path):
    def ingest_batch(*docs):
        index = LineIndex(spark, str(tmp_path))
        rule = LineRule(min_documents=2)
        return drop_repeated_lines(
            with_clashing_columns(documents(spark, docs)), rule, index, n_batches=1
        )

    assert ingest_batch((1, FOOTER)).count() == 1
    second_batch_df = ingest_batch(
        (2, f"new\n{FOOTER}"), (3, f"{FOOTER}\n "), (4, None), (5, "")
    )
    assert rows(second_batch_df.select("doc_id", "text")) == multiset(
        (2, "new"), (4, None), (5, "")
    )
    assert preserves_clashing_columns(second_batch_df)

    probe_df = line_hashes(documents(spark, [(9, f"{FOOTER}\n{random_text(1)}")]), 40)
    unseen_df = LineIndex(spark, str(tmp_path)).unseen(probe_df)
    plan = get_executed_plan(unseen_df)
    assert plan.count("SortMergeJoin") == 2 and plan.count("Exchange") == 1
    assert [row.line_no for row in unseen_df.collect()] == [1]


def test_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()
