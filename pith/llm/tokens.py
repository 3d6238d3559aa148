"""Byte-level BPE tokenisation for batches of texts."""

import base64
import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from pith.llm.arrays import counts_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Larger chunks have a higher share of duplicate words, which are encoded only once.
ENCODE_CHUNK_BYTES = 12 << 20

# Pre-tokenisation pattern that splits text before the BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Whether a byte can start the UTF-8 encoding of a whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class Tokenizer:
    """A tokenizer backed by a tiktoken rank file, loaded from ``TOKENIZER_DIR`` by default.

    The file is read once and serialised with the tasks. The two ids after the vocabulary are the
    end-of-document and padding tokens. Special-token strings in the input are encoded as plain text.
    """

    def __init__(self, path: str | None = None):
        if path is None:
            path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        self._rank_file = Path(path).read_bytes()
        self.end_of_document = len(self._rank_file.splitlines())
        self.padding = self.end_of_document + 1
        self.dtype = np.dtype("<u2" if self.padding < 1 << 16 else "<u4")

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        entries = map(bytes.split, self._rank_file.splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in entries}

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return np.array(
            [len(token) for token in sorted(self._ranks, key=self._ranks.get)]
        )

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The underlying tiktoken encoding, for encoding single texts and for decoding."""
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text."""
        tokens, word_indices, text_offsets = self._encode_words(texts)
        byte_offsets = counts_to_offsets(
            pc.binary_length(tokens).take(word_indices).to_numpy()
        )[text_offsets]
        return pa.array(np.diff(byte_offsets) // self.dtype.itemsize)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text start offsets, ending with the total count."""
        tokens, word_indices, text_offsets = self._encode_words(texts)
        data, byte_offsets = _to_bytes_and_offsets(tokens.take(word_indices))
        return data.view(self.dtype), byte_offsets[text_offsets] // self.dtype.itemsize

    def _encode_words(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return the tokens per distinct word, the dictionary indices and each text's word offset.

        A space followed by a non-whitespace character always starts a new token. Splitting there
        and encoding each distinct word once produces the same ids with much less work.
        """
        data, starts = _to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces[~_MAY_BE_SPACE[data[spaces + 1]]]] = True
        is_boundary[starts - 1] = False
        is_boundary[starts] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _build_binary_array(data, boundaries).dictionary_encode()
        text_offsets = np.searchsorted(boundaries, starts)

        # Encode the distinct words in long runs, starting a new run at any word that begins a text.
        dict_bytes, dict_offsets = _to_bytes_and_offsets(words.dictionary)
        first_word_indices = words.indices.to_numpy()[
            text_offsets[text_offsets < len(words)]
        ]
        runs = pairwise([*np.unique(dict_offsets[first_word_indices]), len(dict_bytes)])
        encoded = [
            self.encoding.encode_to_numpy(
                str(dict_bytes[start:end], "utf-8"), disallowed_special=()
            )
            for start, end in runs
        ]
        token_ids = np.concatenate([np.zeros(0, np.uint32), *encoded]).astype(
            self.dtype
        )
        token_offsets = np.searchsorted(
            counts_to_offsets(self._token_lengths[token_ids]), dict_offsets
        )
        return (
            _build_binary_array(token_ids, token_offsets * self.dtype.itemsize),
            words.indices,
            text_offsets,
        )


def _to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
