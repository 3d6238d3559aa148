"""Detect benchmark contamination in documents using sliding-window SimHash.

Benchmark items are grouped by length, and each group uses a window slightly shorter than its items.
Item windows are indexed at every offset, so document windows can be strided: at least one falls
entirely inside any copy of the item. Windows within a Hamming radius become candidates, which are
verified by weighted shingle containment of the whole item.

The benchmark is sent to tasks in bounded-size slices, and the documents are scanned once per slice.
Only the matches are materialized between scans, so a larger benchmark needs more lookups but no
extra memory per task and no copy of the corpus.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from pith.llm.arrays import counts_to_offsets, concat_ranges
from pith.llm.corpus import sanitize_text
from pith.llm.simhash import MAX_WINDOW_WEIGHT, HammingIndex, window_fingerprints
from pith.llm.words import Words, map_texts, shingle_hashes
from pith.plans.scratch import Saved, save
from pith.plans.sizing import broadcast_if_small

# At the default radius, indexing prose takes up to about 400 bytes per character.
SLICE_CHARACTERS = 500_000

# Words are weighted by length, up to this cap, because short words are common and weak evidence.
_MAX_WORD_WEIGHT = 8
_MATCHES = "array<struct<item_id: long, similarity: double>>"
_MATCHES_ARROW = pa.list_(
    pa.struct({"item_id": pa.int64(), "similarity": pa.float64()})
)


@dataclass(frozen=True)
class LeakRule:
    """Criteria for deciding whether a document contains a benchmark item.

    Words are normalized to lowercase letters and digits. A shingle is ``shingle_words`` consecutive
    words, weighted by the sum of their weights. Similarity is the fraction of an item's shingle
    weight found in one item-sized passage, and must be at least ``min_similarity``. Verbatim copies
    are always detected; edited copies need a window fingerprint within ``radius`` bits. Items
    shorter than one shingle are ignored.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    slice_characters: int = SLICE_CHARACTERS,
) -> DataFrame:
    """Return one (doc_id, matches) row per document row, given an (item_id, text) benchmark.

    ``matches`` is an array of (item_id, similarity) sorted by id, and is empty for uncontaminated
    or empty text. Benchmark rows containing nulls are dropped, and the rest are deduplicated.
    """
    matches_df = _with_matches(
        documents.select("doc_id", "text"), benchmark, rule, slice_characters
    )
    return matches_df.select("row.doc_id", sort_array("matches").alias("matches"))


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    slice_characters: int = SLICE_CHARACTERS,
) -> DataFrame:
    """Return the document rows for which ``find_leaks`` reports no matches."""
    matches_df = _with_matches(documents, benchmark, rule, slice_characters)
    return matches_df.where("size(matches) = 0").select("row.*")


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule, slice_characters: int
) -> DataFrame:
    """Return (row, matches) rows, matching the last slice lazily and joining in earlier matches."""
    rows_df = documents.select(struct("*").alias("row"))
    empty_matches = array().cast(_MATCHES)
    matches, saved_matches = empty_matches, []
    for slice_idx, items in enumerate(
        _iter_benchmark_slices(benchmark, slice_characters)
    ):
        if slice_idx:
            saved_matches.append(save(rows_df.select(_row_digest(), inline(matches))))
        matches = map_texts(
            sanitize_text("row.text"), _ItemIndex(items, rule).matches, _MATCHES
        )
    if any(table.n_rows for table in saved_matches):
        rows_df = rows_df.select("row", _row_digest()).join(
            _group_matches_by_digest(saved_matches), "digest", "left"
        )
        matches = concat(coalesce("earlier", empty_matches), matches)
    return rows_df.select("row", array_distinct(matches).alias("matches"))


def _row_digest() -> Column:
    """Hash id and text into a 128-bit join key. Including the id avoids skew on duplicate texts."""
    hashes = [
        xxhash64(lit(salt), "row.doc_id", "row.text").alias(salt) for salt in "ab"
    ]
    return struct(*hashes).alias("digest")


def _group_matches_by_digest(tables: list[Saved]) -> DataFrame:
    """Aggregate saved matches into (digest, earlier) rows to join, with at most one entry per item."""
    matches_df = reduce(DataFrame.union, (table.frame for table in tables))
    match_set = expr("collect_set(struct(item_id, similarity)) AS earlier")
    return broadcast_if_small(
        matches_df.groupBy("digest").agg(match_set),
        sum(table.n_rows for table in tables),
    )


def _iter_benchmark_slices(
    benchmark: DataFrame, max_characters: int
) -> Iterator[list[tuple[int, str]]]:
    items_df = (
        benchmark.select(col("item_id").cast("long"), sanitize_text())
        .dropna()
        .distinct()
    )
    items, size = [], 0
    for item_id, text in items_df.toLocalIterator():
        if items and size + len(text) > max_characters:
            yield items
            items, size = [], 0
        items.append((item_id, text))
        size += len(text) + 1
    if items:
        yield items


def choose_window_params(n_words: int) -> tuple[int, int]:
    """Return a window size and stride such that any ``n_words`` consecutive words contain a window."""
    max_span = min(n_words, MAX_WINDOW_WEIGHT // _MAX_WORD_WEIGHT)
    span = 1
    while (next_span := math.ceil(1.25 * span)) <= max_span:
        span = next_span
    stride = max(span // 5, 1)
    return span - stride + 1, stride


class _WeightedWords:
    """Word hashes and weights for a batch of texts, stored as flat arrays."""

    def __init__(self, texts: pa.Array):
        words = Words.of(texts)
        normalized = pc.utf8_lower(pc.ascii_rtrim(words.vocabulary, ".,"))
        is_non_alnum = pc.invert(pc.utf8_is_alnum(normalized))
        stripped = pc.replace_substring_regex(
            normalized.filter(is_non_alnum), r"[^\pL\pM\pN]+", ""
        )
        words = words.respelled(
            pc.replace_with_mask(normalized, is_non_alnum, stripped)
        )
        weights = np.minimum(
            pc.utf8_length(words.vocabulary).to_numpy(), _MAX_WORD_WEIGHT
        )
        self.hashes = words.hashes()
        self.weights = weights[words.codes]
        self.offsets = words.offsets
        self.counts = words.counts

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def shingles(self, start: int, end: int, width: int) -> Counter:
        """Return the total weight of each distinct shingle between two word positions."""
        prefix_sums = counts_to_offsets(self.weights[start:end])
        totals = Counter()
        keys = shingle_hashes(self.hashes[start:end], width).tolist()
        for key, weight in zip(
            keys, (prefix_sums[width:] - prefix_sums[:-width]).tolist()
        ):
            totals[key] += weight
        return totals


class _ItemIndex:
    """Index of one benchmark slice. Lookup tables are built lazily per task, not serialized."""

    def __init__(self, items: list[tuple[int, str]], rule: LeakRule):
        self._ids, self._texts = zip(*items)
        self._rule = rule

    @cached_property
    def _items(self) -> _WeightedWords:
        return _WeightedWords(pa.array(self._texts))

    @cached_property
    def _windows(self) -> dict[int, tuple[int, np.ndarray, HammingIndex]]:
        """Mapping of window size to (stride, item window start positions, fingerprint index)."""
        items = self._items
        strides = {}
        positions_by_size = defaultdict(list)
        for offset, n_words in zip(items.offsets.tolist(), items.counts.tolist()):
            if n_words >= self._rule.shingle_words:
                size, stride = choose_window_params(n_words)
                strides[size] = stride
                positions_by_size[size] += range(offset, offset + n_words - size + 1)
        starts = {
            size: np.array(positions) for size, positions in positions_by_size.items()
        }
        return {
            size: (
                strides[size],
                starts[size],
                HammingIndex(fingerprints, self._rule.radius),
            )
            for size, fingerprints in window_fingerprints(
                items.hashes, items.weights, starts
            ).items()
        }

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark items found in each text, with the highest similarity per item."""
        words = _WeightedWords(texts)
        best_scores = defaultdict(float)
        for text, item, start in self._candidates(words):
            if best_scores[text, item] < 1:
                best_scores[text, item] = max(
                    best_scores[text, item], self._similarity(words, text, item, start)
                )
        matches = [[] for _ in range(len(texts))]
        for (text, item), similarity in best_scores.items():
            if similarity >= self._rule.min_similarity:
                matches[text].append((self._ids[item], similarity))
        return pa.array(matches, _MATCHES_ARROW)

    def _candidates(self, words: _WeightedWords) -> set[tuple[int, int, int]]:
        """Return (text index, item index, aligned start position) for windows within the radius."""
        starts = {
            size: concat_ranges(
                words.offsets[:-1],
                np.maximum((words.counts - size) // stride + 1, 0),
                stride,
            )
            for size, (stride, _, _) in self._windows.items()
        }
        candidates = set()
        for size, fingerprints in window_fingerprints(
            words.hashes, words.weights, starts
        ).items():
            _, item_starts, index = self._windows[size]
            query_idx, match_idx = index.within_radius(fingerprints).T
            text_pos = starts[size][query_idx]
            item_pos = item_starts[match_idx]
            item_idx = self._items.owners(item_pos)
            aligned_starts = text_pos - (item_pos - self._items.offsets[item_idx])
            candidates.update(
                zip(
                    words.owners(text_pos).tolist(),
                    item_idx.tolist(),
                    aligned_starts.tolist(),
                )
            )
        return candidates

    def _similarity(
        self, words: _WeightedWords, text_idx: int, item_idx: int, start: int
    ) -> float:
        item_start, item_end = self._items.offsets[item_idx : item_idx + 2]
        item_shingles = self._items.shingles(
            item_start, item_end, self._rule.shingle_words
        )
        # The margin allows for inserted words and slightly misaligned window matches.
        margin = 1 + (item_end - item_start) // 10
        bounds = np.clip(
            [start - margin, start + item_end - item_start + margin],
            *words.offsets[[text_idx, text_idx + 1]],
        )
        return (
            item_shingles & words.shingles(*bounds, self._rule.shingle_words)
        ).total() / item_shingles.total()
