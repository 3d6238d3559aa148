"""Bucket sequences by length to minimize padding, and batch them within a token budget."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from pith.llm.arrays import counts_to_offsets
from pith.llm.corpus import sanitize_text
from pith.llm.tokens import ENCODE_CHUNK_BYTES, Tokenizer
from pith.llm.words import map_texts
from pith.plans.ranking import with_row_number
from pith.plans.scratch import save


def optimal_boundaries(histogram: dict[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` ascending bucket upper bounds that minimize total padding.

    Uses dynamic programming over the distinct lengths: ``cost[j]`` is the minimum padded size of
    the sequences with the ``j`` shortest lengths, and each iteration allows one more bucket.
    """
    lengths = sorted(histogram)
    cumulative_counts = counts_to_offsets([histogram[length] for length in lengths])
    cost = cumulative_counts * [0, *lengths]
    backpointers = [np.zeros(len(cost), int)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        previous_cost = cost.copy()
        starts = np.zeros(len(cost), int)
        for end, length in enumerate(lengths, 1):
            totals = previous_cost[:end] + length * (
                cumulative_counts[end] - cumulative_counts[:end]
            )
            starts[end] = totals.argmin()
            cost[end] = totals[starts[end]]
        backpointers.append(starts)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def token_counts(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one (doc_id, n_tokens) row per document row, counting the end-of-document token."""
    n_tokens = (
        map_texts(sanitize_text(), tokenizer.count, "long", ENCODE_CHUNK_BYTES) + 1
    )
    return documents.select("doc_id", n_tokens.alias("n_tokens"))


def assign_bucketed_batches(
    counts_df: DataFrame,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Split (doc_id, n_tokens) rows into sequences and assign them to length-bucketed batches.

    Each document yields sequences of ``max_length`` tokens plus a remainder, with no truncation.
    The result has one (doc_id, token_start, n_tokens, bucket, padded_length, batch_id, batch_row)
    row per sequence. Within a bucket, sequences are shuffled by ``seed`` and batched up to
    ``token_budget``, so only the last batch can be partial. Duplicate rows and null ids are batched
    like any other row; rows with a null or non-positive count produce no sequences.
    """
    if not (1 <= max_length <= token_budget and n_buckets >= 1):
        raise ValueError(
            "a batch must have room for max_length tokens, and a bucket must exist"
        )
    non_empty_df = counts_df.selectExpr("doc_id", "bigint(n_tokens) AS total").where(
        "total > 0"
    )
    exploded_df = non_empty_df.withColumn(
        "token_start", expr(f"explode(sequence(0, total - 1, {max_length}))")
    )
    sequences = save(
        exploded_df.selectExpr(
            "doc_id",
            "token_start",
            f"least(total - token_start, {max_length}) AS n_tokens",
            "monotonically_increasing_id() AS copy",
        )
    )
    # Safe to collect: the histogram has at most ``max_length`` rows regardless of corpus size.
    histogram = dict(sequences.frame.groupBy("n_tokens").count().collect())
    boundaries = np.array(optimal_boundaries(histogram, n_buckets) or [max_length])
    bucket_sizes = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    batch_sizes = token_budget // boundaries
    batch_offsets = counts_to_offsets(-(-bucket_sizes // batch_sizes))

    def build_lookup_sql(values: np.ndarray) -> str:
        return f"array({', '.join(f'{value}L' for value in values)})[bucket]"

    bucket = expr(" + ".join(f"int(n_tokens > {boundary})" for boundary in boundaries))
    random_key = xxhash64(lit(seed), "doc_id", "token_start", "n_tokens")
    sort_keys = [col("bucket"), random_key, col("copy")]
    ranked_df = with_row_number(
        sequences.select("*", bucket.alias("bucket")), sort_keys, "position"
    )
    rank = f"(position - 1 - {build_lookup_sql(counts_to_offsets(bucket_sizes))})"
    return ranked_df.selectExpr(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket",
        f"{build_lookup_sql(boundaries)} AS padded_length",
        f"{build_lookup_sql(batch_offsets)} + {rank} DIV {build_lookup_sql(batch_sizes)} AS batch_id",
        f"{rank} % {build_lookup_sql(batch_sizes)} AS batch_row",
    )
