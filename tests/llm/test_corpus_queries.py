"""Tests for the built-in corpus queries and the pipeline, using sample and synthetic data."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pith.llm import queries, queries_sql
from pith.llm.tokens import Tokenizer
from pith.plans.scratch import save
from tests import brute_force
from tests.helpers import arrow_table, multiset, rows
from tests.llm.helpers import (
    replace_random_words,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_neighbours import brute_force_knn
from tests.llm.test_pii import standard_spans
from tests.llm.test_toxicity import synthetic_text

SCHEMAS = {
    "documents": "doc_id long, text string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.001")


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def write_corpus(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def assert_matches_sql(result, sql, data_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        assert (result.columns, rows(result)) == (
            expected.columns,
            multiset(*expected.fetchall()),
        )


@pytest.mark.parametrize(
    "name", ["near_duplicates", "repeated_lines", "archived_pages"]
)
def test_query_matches_reference_sql(spark, sample, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample),
        getattr(queries_sql, name.upper()),
        sample,
    )


def test_revisit_records_describe_deduplicated_payload(spark, tmp_path):
    payloads = ["é" * 50, "x" * 99, None, ""]
    data_dir = write_corpus(
        tmp_path, pages=[(9 - n, None, payloads[n % 4]) for n in range(12)]
    )
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), queries_sql.ARCHIVED_PAGES, data_dir
    )


def test_toxicity_is_accurate_on_holdout_set(spark, data_root):
    data_dir = data_root / "sf0.1"
    scores = queries.toxicity_scores(spark, str(data_dir)).toPandas()
    assert sorted(scores.doc_id) == sorted(table(data_dir, "documents").doc_id)
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id
    ]
    holdout = scores[scores.held_out].merge(table(data_dir, "labels"))
    assert brute_force.roc_area(holdout.score, holdout.toxic) > 0.95
    assert (holdout.predicted == holdout.toxic).mean() > 0.98


def test_nearest_neighbours_have_high_recall(spark, sample):
    vectors = np.stack(
        table(sample, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    expected = set(brute_force_knn(vectors, range(0, len(vectors), 20), 20))
    actual = rows(
        queries.nearest_neighbours(spark, sample).select("query_id", "vec_id")
    )
    assert actual.total() == len(expected) and len(
        actual.keys() & expected
    ) >= 0.95 * len(expected)


def test_shards_and_batches_preserve_token_count(spark, sample):
    encoding = Tokenizer().encoding
    n_tokens = sum(
        len(encoding.encode_ordinary(text)) + 1
        for text in table(sample, "documents").text
    )
    shards = queries.training_shards(spark, sample).toPandas()
    assert (
        sorted(shards.slot) == list(range(len(shards)))
        and shards.n_tokens.sum() == n_tokens
    )
    assert queries.length_batches(spark, sample).toPandas().n_tokens.sum() == n_tokens


def test_personal_data_reports_standard_pii_formats(spark, sample):
    texts = table(sample, "documents").set_index("doc_id").text
    for row in queries.personal_data(spark, sample).collect():
        spans = [":".join(map(str, span)) for span in standard_spans(texts[row.doc_id])]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_every_verbatim_leak_is_reported(spark, sample):
    texts = table(sample, "documents").set_index("doc_id").text
    items = table(sample, "benchmark")
    results = queries.benchmark_leaks(spark, sample).collect()
    assert len(results) == len(texts) and 0 < sum(
        row.contaminated for row in results
    ) < 0.1 * len(texts)
    for row in results:
        assert set(
            items.item_id[[text in texts[row.doc_id] for text in items.text]]
        ) <= set(row.item_ids)


def test_page_texts_contain_no_markup(spark, sample):
    texts = queries.page_texts(spark, sample).toPandas().text
    assert len(texts) == len(table(sample, "pages")) and texts.str.len().min() > 0
    assert not texts.str.contains("</|margin:|&copy;").any()


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    footer = random_text("footer", 12)
    item = random_text("item", 25)
    original = random_text("original", 200)
    texts = {n: synthetic_text(n) for n in range(150)}
    texts |= {n: f"{random_text(n, 40)}\n{footer}" for n in range(201, 207)} | {
        200: footer
    }
    texts |= {
        300: original,
        301: replace_random_words(original, 0, 1),
        400: f"{random_text(400, 9)} {item}",
        500: None,
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (n, text, text and len(text))
            for n, text in [*texts.items(), (1, texts[1]), (None, "a")]
        ],
        labels=[(n, int(n % 5 == 0)) for n in range(150)],
        benchmark=[(0, item)],
    )
    docs = with_clashing_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    expected_dropped_ids = [range(0, 150, 5), [200], [1, 301], [400]]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, expected_dropped_ids):
        result = save(stage(spark, docs, data_dir)).frame
        assert result.columns == docs.columns and preserves_clashing_columns(result)
        assert rows(docs.select("doc_id")) - rows(result.select("doc_id")) == multiset(
            *((n,) for n in dropped_ids)
        )
        docs = result
    assert [row.doc_id for row in docs.where(docs.text.contains(footer)).collect()] == [
        206
    ]
    assert docs.where("NOT n_chars <=> length(text)").isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert rows(packed.select("doc_id")) == rows(docs.select("doc_id"))


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
