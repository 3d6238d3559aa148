"""SimHash fingerprints of word windows, and exact search within a Hamming radius."""

import numpy as np

from pith.llm.arrays import counts_to_offsets, concat_ranges

# Per-bit weights are accumulated in 16-bit counters.
MAX_WINDOW_WEIGHT = (1 << 16) - 1

_N_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_WORDS_PER_BATCH = 8192
_CANDIDATES_PER_BATCH = 1 << 18


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts_by_size: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Compute each window's 64-bit SimHash, given ascending start positions per window size.

    Each word adds its weight to the counters for the set bits of its hash. The counters are stored
    as prefix sums over the words, so a window of any size costs one subtraction.
    """
    fingerprints = {
        size: np.zeros(len(starts), np.uint64)
        for size, starts in starts_by_size.items()
    }
    cum_weights = counts_to_offsets(weights)
    for offset in range(0, len(hashes), _WORDS_PER_BATCH):
        word_slice = slice(
            offset, offset + _WORDS_PER_BATCH + max(starts_by_size, default=0)
        )
        # Four counters are packed into each 64-bit lane; carries between them cancel on subtraction.
        bits = np.unpackbits(hashes[word_slice].view(np.uint8)).astype(np.uint16)
        weighted_bits = bits.view(np.uint64).reshape(-1, 16) * weights[
            word_slice, None
        ].astype(np.uint64)
        prefix_sums = np.zeros((len(weighted_bits) + 1, 16), np.uint64)
        np.cumsum(weighted_bits, axis=0, out=prefix_sums[1:])
        for size, starts in starts_by_size.items():
            batch_slice = slice(
                *np.searchsorted(starts, [offset, offset + _WORDS_PER_BATCH])
            )
            start = starts[batch_slice]
            bit_sums = prefix_sums.take(
                start - offset + size, axis=0
            ) - prefix_sums.take(start - offset, axis=0)
            threshold = ((cum_weights[start + size] - cum_weights[start]) // 2).astype(
                np.uint16
            )
            fingerprints[size][batch_slice] = np.packbits(
                bit_sums.view(np.uint16) > threshold[:, None]
            ).view(np.uint64)
    return fingerprints


class HammingIndex:
    """Multi-index hashing (Norouzi et al., CVPR 2012) over four blocks of 16 bits.

    Fingerprints within ``radius`` differ by at most ``radius // 4`` bits in some block. Each one is
    indexed under all block values within that distance of its own, so four lookups find every match.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _N_BLOCKS
        )
        self._tables = []
        for block in _blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks.astype(np.uint16)).ravel()
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            counts = np.bincount(keys, minlength=_BLOCK_VALUES).astype(np.int32)
            self._tables.append(
                (counts_to_offsets(counts).astype(np.int32), counts, entries)
            )
        candidates_per_lookup = 1 + len(fingerprints) * len(flip_masks) // _BLOCK_VALUES
        self._step = max(_CANDIDATES_PER_BATCH // candidates_per_lookup, 1)

    def within_radius(self, queries: np.ndarray) -> np.ndarray:
        """Return one (query index, fingerprint index) row for each pair within the radius."""
        pairs = [np.zeros((0, 2), np.int64)]
        for offset in range(0, len(queries), self._step):
            blocks = _blocks(queries[offset : offset + self._step])
            for keys, (starts, counts, entries) in zip(blocks, self._tables):
                bucket_sizes = counts.take(keys)
                hits = np.flatnonzero(bucket_sizes > 0)
                query_indices = np.repeat(offset + hits, bucket_sizes[hits])
                candidate_indices = entries[
                    concat_ranges(starts.take(keys[hits]), bucket_sizes[hits])
                ]
                distances = np.bitwise_count(
                    queries[query_indices] ^ self._fingerprints.take(candidate_indices)
                )
                is_match = distances <= self._radius
                pairs.append(
                    np.column_stack(
                        [query_indices[is_match], candidate_indices[is_match]]
                    )
                )
        return np.unique(np.concatenate(pairs), axis=0)


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS).T
