"""Learn a lexicon of toxic word stems from labelled documents in any language.

A stem is a whole word or, with a trailing ``*``, a prefix of a longer word. A term (the ``sign``
column) indicates that a stem occurs in a text or, with a trailing ``+``, that it occurs repeatedly,
since many words only indicate toxicity when repeated. Spark counts terms in the labelled sample and
selects the most discriminative. Greedy set cover then favours terms that match toxic documents not
yet covered, which excludes words that merely co-occur with abuse.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from pith.llm.batches import map_batches
from pith.llm.words import Words, iter_chunks, map_texts

MAX_CANDIDATES = 5000

_STEM_LENGTHS = range(3, 11)
# Each word is stored once per stem length, so chunks are smaller than elsewhere.
_CHUNK_BYTES = 1 << 20
_MIN_TOXIC_DOCUMENTS = 2
# Fraction of a toxic document's weight that remains each time a selected term matches it.
_RESIDUAL_FRACTION = 0.3
_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…–—"
# Leetspeak substitutions: digits and symbols used in place of letters.
_LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "!": "i",
    "$": "s",
    "@": "a",
}


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)


def deobfuscate(words: pa.Array) -> pa.Array:
    """Decode leetspeak and remove other non-letters, so ``1d10t`` and ``i.d.i.o.t`` compare equal."""
    is_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    non_alpha_words = words.filter(is_non_alpha)
    for symbol, letter in _LOOKALIKES.items():
        non_alpha_words = pc.replace_substring(non_alpha_words, symbol, letter)
    return pc.replace_with_mask(
        words,
        is_non_alpha,
        pc.replace_substring_regex(non_alpha_words, r"[^\pL\pM]", ""),
    )


def _truncate_to_stems(words: pa.Array, length: int) -> pa.Array:
    prefixes = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "*", ""
    )
    return pc.if_else(pc.greater(pc.utf8_length(words), length), prefixes, words)


@dataclass(frozen=True)
class Lexicon:
    """Toxic stems and their log-likelihood ratios, estimated from labelled data."""

    evidence: dict[str, float]

    def strengths(self, words: pa.Array) -> np.ndarray:
        """Return the highest score among each word's matching stems, or 0 if none match."""
        stems = pa.array(list(self.evidence), pa.string())
        stem_scores = np.array([*self.evidence.values(), 0.0])
        word_scores = np.zeros(len(words))
        for length in {
            max(len(stem.rstrip("*")), _STEM_LENGTHS[0]) for stem in self.evidence
        }:
            stem_idx = (
                pc.index_in(_truncate_to_stems(words, length), stems)
                .fill_null(-1)
                .to_numpy()
            )
            word_scores = np.maximum(word_scores, stem_scores[stem_idx])
        return word_scores


class CandidateTerms:
    """Top ``MAX_CANDIDATES`` terms and their occurrences in a bounded (text, toxic, fold) sample."""

    def __init__(self, sample: DataFrame):
        self._signs = _select_toxic_terms(sample)
        match_terms = partial(
            _match_candidate_terms, pa.array(self._signs, pa.string())
        )
        matched_terms = map_texts(
            col("text"), match_terms, "array<int>", _CHUNK_BYTES
        ).alias("held")
        table = sample.select("toxic", "fold", matched_terms).toArrow()
        self._toxic = table["toxic"].to_numpy()
        self._folds = table["fold"].to_numpy()
        self._holders = pc.list_parent_indices(
            table["held"].combine_chunks()
        ).to_numpy()
        self._held = pc.list_flatten(table["held"]).to_numpy()

    def lexicon(self, without_fold: int | None = None) -> Lexicon:
        """Greedily cover toxic documents with non-overlapping stems, optionally holding out a fold."""
        train_mask = self._folds != without_fold
        residuals = 1.0 * (self._toxic & train_mask)
        base_rate = (residuals.sum() + 1) / (train_mask.sum() + 2)
        n_clean = self._count(train_mask & ~self._toxic)
        prefixes = np.array([term.rstrip("*+") for term in self._signs], str)
        is_eligible = np.ones(len(prefixes), bool)
        stem_scores = {}
        while (
            gains := is_eligible * _evidence(self._count(residuals), n_clean, base_rate)
        ).any():
            best_idx = gains.argmax()
            stem_scores[self._signs[best_idx].rstrip("+")] = float(gains[best_idx])
            residuals[self._holders[self._held == best_idx]] *= _RESIDUAL_FRACTION
            is_eligible &= ~np.strings.startswith(prefixes, prefixes[best_idx])
            is_eligible &= ~np.strings.startswith(prefixes[best_idx], prefixes)
        return Lexicon(stem_scores)

    def _count(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._held, weights[self._holders], len(self._signs))


def _evidence(n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float) -> np.ndarray:
    """Return each term's log-likelihood ratio against the base rate, or 0 for rare or weak terms."""
    toxic_rate = (n_toxic + 0.1 * base_rate) / (n_toxic + n_clean + 0.1)
    log_ratio = n_toxic * np.log(toxic_rate / base_rate) + n_clean * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    return np.where(
        (n_toxic >= _MIN_TOXIC_DOCUMENTS) & (toxic_rate > (1 + base_rate) / 2),
        log_ratio,
        0,
    )


def _select_toxic_terms(sample: DataFrame) -> list[str]:
    """Select terms found mostly in toxic documents, breaking ties by density, then specificity."""
    schema = "sign string, n_toxic long, n_clean long, density long"
    sums = [F.sum(name).alias(name) for name in ("n_toxic", "n_clean", "density")]
    counts_df = map_batches(sample.select("text", "toxic"), _count_terms, schema)
    ranked_df = (
        counts_df.groupBy("sign")
        .agg(*sums)
        .where(
            f"n_toxic >= {_MIN_TOXIC_DOCUMENTS} AND n_toxic > n_clean AND sign NOT IN ('', '+')"
        )
        .orderBy(expr("n_clean - n_toxic"), desc("density"), desc("sign"))
    )
    return [row.sign for row in ranked_df.select("sign").take(MAX_CANDIDATES)]


def _find_term_occurrences(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct terms and parallel arrays of text index, term index and relative frequency."""
    words = Words.of(texts)
    normalized = deobfuscate(normalize_words(words.vocabulary))
    stems = pa.concat_arrays(
        [_truncate_to_stems(normalized, n) for n in _STEM_LENGTHS]
    ).dictionary_encode()
    codes_by_length = stems.indices.to_numpy().reshape(len(_STEM_LENGTHS), -1)[
        :, words.codes
    ]
    is_new = np.diff(codes_by_length, axis=0, prepend=-1) != 0
    pairs, counts = np.unique(
        (words.owners() << 32 | codes_by_length)[is_new], return_counts=True
    )
    text_idx = pairs >> 32
    term_idx = pairs & 0xFFFFFFFF
    is_repeated = counts > 1
    frequencies = counts / words.counts[text_idx]
    repeated_codes, repeated_idx = np.unique(term_idx[is_repeated], return_inverse=True)
    repeated_terms = pc.binary_join_element_wise(
        stems.dictionary.take(repeated_codes), "+", ""
    )
    return (
        pa.concat_arrays([stems.dictionary, repeated_terms]),
        np.concatenate([text_idx, text_idx[is_repeated]]),
        np.concatenate([term_idx, len(stems.dictionary) + repeated_idx]),
        np.concatenate([frequencies, frequencies[is_repeated]]),
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_chunks(batch["text"], _CHUNK_BYTES):
            terms, text_idx, term_idx, frequencies = _find_term_occurrences(
                batch["text"][rows]
            )
            is_toxic = batch["toxic"][rows].to_numpy(zero_copy_only=False)[text_idx]
            weights = is_toxic, ~is_toxic, is_toxic * np.round(1e6 * frequencies)
            sums = [
                np.bincount(term_idx, weight, len(terms)).astype(np.int64)
                for weight in weights
            ]
            yield pa.record_batch(
                [terms, *sums], ["sign", "n_toxic", "n_clean", "density"]
            )


def _match_candidate_terms(candidates: pa.Array, texts: pa.Array) -> pa.ListArray:
    terms, text_idx, term_idx, _ = _find_term_occurrences(texts)
    candidate_idx = pc.index_in(terms, candidates).fill_null(-1).to_numpy()[term_idx]
    match_idx = np.flatnonzero(candidate_idx >= 0)
    match_idx = match_idx[np.argsort(text_idx[match_idx])]
    offsets = np.searchsorted(text_idx[match_idx], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets, candidate_idx[match_idx])
