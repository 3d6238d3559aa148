"""Test bucket boundaries against exhaustive search, and batch assignment within buckets."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st

from pith.llm.length_buckets import (
    assign_bucketed_batches,
    optimal_boundaries,
    token_counts,
)
from pith.llm.tokens import Tokenizer
from tests.helpers import multiset, frame, rows
from tests.llm.helpers import documents, random_text, with_clashing_columns


def padded_size(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    boundaries = optimal_boundaries(histogram, n_buckets)
    max_length = max(histogram)
    candidates = combinations(histogram, min(n_buckets - 1, len(histogram)))
    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, [*c, max_length]) for c in candidates
    )


def test_assigns_each_token_to_one_batch_within_budget(spark):
    rng = random.Random(0)
    counts = [(n, 17 if n % 3 else rng.randint(1, 150)) for n in range(600)]
    counts += [(None, 5), (1, 17), (700, 5000), (701, 64), (702, 0), (703, None)]
    counts_df = with_clashing_columns(
        frame(spark, counts, "doc_id long, total long")
    ).withColumnsRenamed({"n_tokens": "position", "total": "n_tokens"})
    assignments = assign_bucketed_batches(
        counts_df, max_length=64, n_buckets=4, token_budget=256
    ).collect()
    sequences = [
        (d, start, min(n - start, 64))
        for d, n in counts
        for start in range(0, n or 0, 64)
    ]
    assert multiset(*(row[:3] for row in assignments)) == multiset(*sequences)

    boundaries = optimal_boundaries(Counter(length for _, _, length in sequences), 4)
    batches = defaultdict(list)
    for row in assignments:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == padded_size({row.n_tokens: 1}, boundaries)
        )
        batches[row.batch_id, row.padded_length].append(row.batch_row)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(
        sorted(batch_rows) == list(range(len(batch_rows)))
        for batch_rows in batches.values()
    )
    assert all(
        len(batch_rows) * length <= 256 for (_, length), batch_rows in batches.items()
    )
    partial_batch_lengths = [
        length
        for (_, length), batch_rows in batches.items()
        if len(batch_rows) < 256 // length
    ]
    assert len(partial_batch_lengths) == len(set(partial_batch_lengths))

    repartitioned_df = assign_bucketed_batches(
        counts_df.repartition(3), max_length=64, n_buckets=4, token_budget=256
    )
    assert rows(repartitioned_df) == multiset(*map(tuple, assignments))


def test_token_counts_include_end_token(spark):
    tokenizer = Tokenizer()
    long_text = random_text(1, 100_000)
    docs_df = with_clashing_columns(
        documents(spark, [(1, None), (1, ""), (None, "Hello world"), (2, long_text)])
    )
    n_long_tokens = len(tokenizer.encoding.encode_ordinary(long_text))
    assert rows(token_counts(docs_df, tokenizer)) == multiset(
        (1, 1), (1, 1), (None, 3), (2, n_long_tokens + 1)
    )


def test_empty_input(spark):
    assert assign_bucketed_batches(
        token_counts(documents(spark, []), Tokenizer())
    ).isEmpty()
