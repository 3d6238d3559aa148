"""Queries that run each operator with production settings, given a session and a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from pith.llm.corpus import is_held_out, load_corpus_table, load_training_labels
from pith.llm.decontamination import find_leaks
from pith.llm.html_text import extract_text
from pith.llm.length_buckets import assign_bucketed_batches, token_counts
from pith.llm.line_dedup import deduplicate_lines
from pith.llm.minhash import MinHash
from pith.llm.near_duplicates import cluster_near_duplicates
from pith.llm.neighbours import VectorIndex
from pith.llm.pii import find_pii, fit_pii_model
from pith.llm.pii_candidates import BASE_GENERATORS
from pith.llm.pii_examples import generate_synthetic_examples
from pith.llm.token_shards import pack_sequences, read_shards, write_shards
from pith.llm.tokens import Tokenizer
from pith.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model, score_toxicity
from pith.llm.warc import read_warc, write_warc
from pith.plans.scratch import create_output_folder


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the 20% holdout's labels."""
    documents = load_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(documents, load_training_labels(spark, data_dir))
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 embeddings by inner product, using every 20th id as a query."""
    embeddings = load_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.where("vec_id % 20 = 0"), k=20
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled token shards and return the index with a digest for each slot."""
    sequences = pack_sequences(
        load_corpus_table(spark, data_dir, "documents"), Tokenizer()
    )
    path = create_output_folder(spark, "token-shards")
    shards = write_shards(sequences, path, key="epoch-0")
    digests = read_shards(spark, shards).select(
        "slot", sha2("tokens", 256).alias("tokens_sha256")
    )
    byte_offset = col("slot") % shards.shard_sequences * shards.stride
    index = spark.read.parquet(f"{path}/index").withColumn("byte_offset", byte_offset)
    return index.join(digests.hint("merge"), "slot")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using word bigrams and a similarity threshold of 0.8."""
    documents = load_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(documents, MinHash(shingle_words=2))


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's sequences to length buckets and batches."""
    documents = load_corpus_table(spark, data_dir, "documents")
    return assign_bucketed_batches(token_counts(documents, Tokenizer()))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped boilerplate lines and a digest of the remaining text."""
    cleaned = deduplicate_lines(load_corpus_table(spark, data_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the standard-format spans."""
    model = fit_pii_model(generate_synthetic_examples(spark))
    detections = find_pii(load_corpus_table(spark, data_dir, "documents"), model)
    counts = [
        expr(
            f"bigint(size(filter(spans, s -> s.base AND s.kind = '{kind}'))) AS n_{kind}"
        )
        for kind, _, _ in BASE_GENERATORS
    ]
    digest = sha2(_format_spans("filter(spans, s -> s.base)"), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *counts, digest, _format_spans("spans").alias("spans")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text from every web page."""
    pages = load_corpus_table(spark, data_dir, "pages")
    return extract_text(pages.select("page_id", "url", "html"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum similarity."""
    documents, benchmark = (
        load_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_leaks(documents, benchmark).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "matches.item_id AS item_ids",
        "coalesce(array_max(matches.similarity), 0) AS similarity",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the web pages to WARC files and read back each record's metadata."""
    path = create_output_folder(spark, "web-archives")
    write_warc(load_corpus_table(spark, data_dir, "pages"), path)
    content_length = r"bigint(regexp_extract(http_header, r'Content-Length: (\d+)'))"
    header_digest = "substring_index(fields['warc-payload-digest'], ':', -1)"
    return read_warc(spark, path).selectExpr(
        "bigint(fields['page-id']) AS page_id",
        f"IF(record_type = 'revisit', {content_length}, length(payload)) AS payload_bytes",
        f"IF(record_type = 'revisit', {header_digest}, sha2(payload, 256)) AS payload_digest",
        "record_type",
        "bigint(fields['refers-to-page-id']) AS refers_to",
    )


def _format_spans(spans: str) -> Column:
    return expr(
        f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
