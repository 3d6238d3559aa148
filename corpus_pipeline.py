"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing
the labels and the benchmark. All stages except the last preserve the input columns. Null and empty
texts are treated as documents with no words, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from pith.llm.corpus import load_corpus_table, load_training_labels
from pith.llm.decontamination import drop_leaks
from pith.llm.length_buckets import assign_bucketed_batches, token_counts
from pith.llm.line_dedup import drop_repeated_lines
from pith.llm.near_duplicates import drop_near_duplicates
from pith.llm.tokens import Tokenizer
from pith.llm.toxicity import drop_toxic, fit_toxicity_model
from pith.plans.scratch import save, short_lived_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the training labels and drop the documents it flags."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, load_training_labels(spark, sf_dir))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Strip boilerplate lines, drop boilerplate-only rows, and update ``n_chars`` if present."""
    deduplicated = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign all tokens of every document to length buckets and token-budget batches."""
    return assign_bucketed_batches(token_counts(docs, Tokenizer()))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        with short_lived_scratch() as retain:
            stage_output = retain(save(stage(spark, docs, sf_dir)))
        if previous_output:
            previous_output.discard()
        docs = stage_output.frame
        previous_output = stage_output
    return docs
