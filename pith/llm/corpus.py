"""Corpus table loaders and document column helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, make_valid_utf8


def load_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read ``<table_name>.parquet`` from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only (doc_id, text) to avoid name collisions with an operator's internal columns."""
    return documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set reserved for evaluation."""
    return expr("crc32(string(doc_id)) % 5 <=> 0")


def load_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Load the training labels, excluding the holdout set."""
    return load_corpus_table(spark, corpus_dir, "labels").where(~is_held_out())
