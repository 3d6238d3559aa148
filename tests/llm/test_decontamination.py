"""Tests for SimHash and Hamming search against brute force, and for benchmark leak detection."""

import numpy as np
import pytest

from pith.llm import decontamination
from pith.llm.decontamination import drop_leaks, find_leaks, choose_window_params
from pith.llm.simhash import HammingIndex, window_fingerprints
from pith.plans.scratch import save
from tests.helpers import multiset, frame, rows
from tests.llm.helpers import (
    documents,
    replace_random_words,
    preserves_clashing_columns,
    get_executed_plan,
    random_text,
    with_clashing_columns,
)


def benchmark(spark, items):
    return frame(spark, items, "item_id long, text string")


def collect_leaked_items(leaks_df):
    return {
        row.doc_id: [match.item_id for match in row.matches]
        for row in leaks_df.collect()
    }


def test_window_fingerprints_match_weighted_bit_majority():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 30_000, np.uint64)
    weights = rng.integers(1, 9, 30_000)
    starts = {3: np.arange(0, 29_990, 91), 7000: np.arange(0, 23_000, 2731)}
    signs = 2 * (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int) - 1
    for size, fingerprints in window_fingerprints(hashes, weights, starts).items():
        bit_sums = [
            weights[start : start + size] @ signs[start : start + size]
            for start in starts[size]
        ]
        assert fingerprints.tolist() == [
            sum(1 << int(bit) for bit in np.flatnonzero(v > 0)) for v in bit_sums
        ]


@pytest.mark.parametrize("radius", [0, 3, 4, 11, 13])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 17]) for n in range(4000)
    ]
    queries = np.tile(fingerprints, 20) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        HammingIndex(fingerprints, radius).within_radius(queries), expected
    )


def test_window_params_fit_all_alignments_with_one_stride_per_size():
    windows = {n_words: choose_window_params(n_words) for n_words in range(1, 20_000)}
    assert all(
        size + stride - 1 <= n_words for n_words, (size, stride) in windows.items()
    )
    assert len(dict(windows.values())) == len(set(windows.values()))


def test_finds_verbatim_items_at_any_length_and_offset(spark):
    items = [
        (length, random_text(f"item {length}", length))
        for length in [*range(5, 70), 300, 9000]
    ]
    cases = [(item, offset) for item in items for offset in range(12)]
    texts = [
        f"{random_text(n, offset)} {text} {random_text(-n, n % 3)}"
        for n, ((_, text), offset) in enumerate(cases)
    ]
    leaks_df = find_leaks(documents(spark, enumerate(texts)), benchmark(spark, items))
    assert collect_leaked_items(leaks_df) == {
        n: [item_id] for n, ((item_id, _), _) in enumerate(cases)
    }
    assert "Exchange" not in get_executed_plan(leaks_df)


@pytest.mark.parametrize("slice_characters", [100, 10**6])
def test_matches_near_duplicates_but_not_fragments_or_reordered_words(
    spark, slice_characters
):
    first = random_text("first", 60)
    second = random_text("second", 30)
    items = [
        (1, first),
        (1, first),
        (2, second),
        (3, second),
        (4, "too short"),
        (5, None),
        (None, random_text(0)),
    ]
    cases = [
        (first.upper().replace(" ", ", |\n"), [1]),
        (replace_random_words(first, 0, 1), [1]),
        (f"{random_text('long', 300_000)} {second}. {first}", [1, 2, 3]),
        (" ".join(first.split()[:40]), []),
        (" ".join(first.split()[::-1]), []),
        (f"too short {random_text(0)}", []),
        ("", []),
        (None, []),
    ]
    docs = with_clashing_columns(documents(spark, enumerate(text for text, _ in cases)))
    leaks_df = find_leaks(
        docs,
        with_clashing_columns(benchmark(spark, items)),
        slice_characters=slice_characters,
    )
    assert collect_leaked_items(leaks_df) == dict(
        enumerate(expected for _, expected in cases)
    )


def test_drops_rows_by_text_regardless_of_doc_id(spark):
    clean_rows = [
        (1, random_text(1)),
        (1, random_text(1)),
        (None, random_text(2)),
        (3, None),
    ]
    docs = with_clashing_columns(
        documents(spark, [*clean_rows, (1, random_text(9)), (None, random_text(9))])
    )
    result = drop_leaks(docs, benchmark(spark, [(0, random_text(9, 20))]))
    assert rows(result.select("doc_id", "text")) == multiset(*clean_rows)
    assert preserves_clashing_columns(result)


def test_materializes_only_matches_between_slices(spark, tiny_limits, monkeypatch):
    materialized = []

    def recording_save(df):
        materialized.append(save(df))
        return materialized[-1]

    monkeypatch.setattr(decontamination, "save", recording_save)
    items = [(n, random_text(f"item {n}", 20)) for n in range(3)]
    clean_rows = [(n, random_text(n)) for n in range(50)] + [
        (None, random_text(0)),
        (None, None),
    ]
    leaked_rows = [(doc_id, text) for _, text in items for doc_id in (1, 1, None)]
    docs = with_clashing_columns(documents(spark, clean_rows + leaked_rows))
    result = drop_leaks(docs, benchmark(spark, items), slice_characters=1)
    assert rows(result.select("doc_id", "text")) == multiset(*clean_rows)
    assert [
        (saved.n_rows, "row" in saved.frame.columns) for saved in materialized
    ] == 2 * [(3, False)]


def test_handles_empty_tables(spark):
    for items in ([], [(1, "")]):
        assert (
            drop_leaks(documents(spark, [(1, "a")]), benchmark(spark, items)).count()
            == 1
        )
    assert find_leaks(
        documents(spark, []), benchmark(spark, [(1, random_text(1))])
    ).isEmpty()
