"""Tokenised text arrays for operators that process every word within a task.

Each chunk of texts is dictionary-encoded, so string operations run once per distinct word and all
per-occurrence work is integer arithmetic.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from pith.llm.arrays import counts_to_offsets
from pith.llm.batches import limit_batch_bytes

CHUNK_BYTES = 2 << 20
_ROW_BYTES = 256


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` of text each. A single text is never split."""
    chunk_ids = (
        counts_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)[:-1]
        // chunk_bytes
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a non-null text column in chunks to bound its memory usage."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    limit_batch_bytes(SparkSession.active())
    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it a second time.
    return arrow_udf(apply, return_type).asNondeterministic()(text)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[offsets[i] : offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise ``texts`` on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.intp)
        words = cls(
            encoded.dictionary,
            codes,
            counts_to_offsets(tokens.value_lengths().to_numpy()),
        )
        return words.respelled(encoded.dictionary)

    def respelled(self, vocabulary: pa.Array) -> "Words":
        """Return a copy that uses ``vocabulary``, dropping words that map to an empty string."""
        is_empty = pc.binary_length(vocabulary).to_numpy() == 0
        empty_positions = np.flatnonzero(is_empty[self.codes])
        offsets = self.offsets - np.searchsorted(empty_positions, self.offsets)
        return Words(vocabulary, np.delete(self.codes, empty_positions), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return vocab_hashes[self.codes]


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash for each window of ``width`` consecutive words."""
    n_shingles = max(len(word_hashes) - width + 1, 0)
    shingles = np.zeros(n_shingles, np.uint64)
    for shift in range(width):
        shingles *= np.uint64(0x9E3779B97F4A7C15)
        shingles += word_hashes[shift : shift + n_shingles]
    return shingles
