"""Task-local MinHash: shingle sets, signatures, LSH band keys and per-tile verification."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pith.llm.arrays import counts_to_offsets, concat_ranges, mix64
from pith.llm.words import Words, shingle_hashes

SKETCH_SCHEMA = (
    "struct<n_shingles: long, set_high: long, set_low: long, buckets: array<long>>"
)
VERIFICATION_SCHEMA = "struct<signature: binary, shingles: binary>"

# A pair at the similarity threshold fails the signature prefilter only if its match count is more
# than this many standard deviations below the mean.
_SIGNATURE_SIGMAS = 5


@dataclass(frozen=True)
class MinHash:
    """The similarity threshold and LSH banding used to detect near-duplicate texts.

    A text's shingle set is its distinct n-grams of ``shingle_words`` words, with A-Z lowercased; a
    shorter text has its whole word sequence as its only shingle. Two texts are near duplicates if
    their Jaccard similarity is at least ``percent`` %. With the default banding, the probability
    that such a pair shares no bucket is at most (1 - 0.8^5)^32, or 3 in a million.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.n_bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"sizes must be positive and percent at most 100: {self}")

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's set size, 128-bit set digest and band buckets as ``SKETCH_SCHEMA``."""
        shingles, offsets = self._sets(texts)
        digest = [
            np.diff(np.append(np.uint64(0), mix64(hashes).cumsum())[offsets]).view(
                np.int64
            )
            for hashes in (shingles, ~shingles)
        ]
        bands = self._signatures(shingles, offsets).reshape(
            -1, self.n_bands, self.band_rows
        )
        band_keys = mix64(np.arange(self.n_bands, dtype=np.uint64))
        for row in range(self.band_rows):
            band_keys = mix64(band_keys + bands[:, :, row])
        bucket_offsets = self.n_bands * np.arange(len(offsets))
        buckets = pa.ListArray.from_arrays(
            bucket_offsets, band_keys.view(np.int64).ravel()
        )
        field_names = ["n_shingles", "set_high", "set_low", "buckets"]
        return pa.StructArray.from_arrays(
            [np.diff(offsets), *digest, buckets], field_names
        )

    def evidence(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's full signature and shingle hash set as ``VERIFICATION_SCHEMA``."""
        shingles, offsets = self._sets(texts)
        signatures = [row.tobytes() for row in self._signatures(shingles, offsets)]
        shingle_sets = [
            shingles[start:end].tobytes() for start, end in pairwise(offsets)
        ]
        return pa.StructArray.from_arrays(
            [signatures, shingle_sets], ["signature", "shingles"]
        )

    def link_tiles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield (a, b) edges between near duplicates' ``label`` values from rows sorted by ``tile``.

        Within a tile, probe rows (``asks``) are compared with candidate rows (``answers``), unless
        they are already connected or share a bucket in a band before the tile's ``band``. The edges
        form a spanning forest, so a tile yields fewer edges than it has rows.
        """
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, tile in groupby(rows, itemgetter("tile")):
            members = list(tile)
            old_labels = np.array([member["label"] for member in members])
            new_labels = self._merged_labels(members, old_labels.copy())
            labels, first_idx = np.unique(old_labels, return_index=True)
            if (changed := labels != new_labels[first_idx]).any():
                yield pa.record_batch(
                    [labels[changed], new_labels[first_idx][changed]], ["a", "b"]
                )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array and its offsets."""
        words = Words.of(pc.ascii_lower(texts))
        width = self.shingle_words
        lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
        starts = counts_to_offsets(lengths)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        counts = np.maximum(lengths - width + 1, 0)
        shingles = shingle_hashes(padded, width)[concat_ranges(starts[:-1], counts)]
        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        duplicate_idx = np.setdiff1d(
            np.flatnonzero(shingles[1:] == shingles[:-1]) + 1, offsets
        )
        return np.delete(shingles, duplicate_idx), offsets - np.searchsorted(
            duplicate_idx, offsets
        )

    def _signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures using the universal hash family (a * x + b mod 2^64) >> 32."""
        n_hashes = self.n_bands * self.band_rows
        seeds = np.arange(1, 2 * n_hashes + 1, dtype=np.uint64) + np.uint64(
            self.seed << 32
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        keys = shingles >> 32
        hashed = np.empty_like(shingles)
        signatures = np.zeros((len(offsets) - 1, n_hashes), np.uint32)
        for column, (a, b) in enumerate(mix64(mix64(seeds)).reshape(-1, 2)):
            np.multiply(keys, a, out=hashed)
            hashed += b
            signatures[non_empty, column] = (
                np.minimum.reduceat(hashed, offsets[non_empty]) >> 32
            )
        return signatures

    def _merged_labels(self, members: list[dict], labels: np.ndarray) -> np.ndarray:
        signatures = np.stack(
            [np.frombuffer(m["signature"], np.uint32) for m in members]
        )
        shingle_sets = _TileShingleSets(
            [np.frombuffer(m["shingles"], np.uint64) for m in members]
        )
        is_candidate = np.array([member["answers"] for member in members])
        for probe, member in enumerate(members):
            if not member["asks"]:
                continue
            is_candidate[probe] = False
            candidates = np.flatnonzero(is_candidate & (labels != labels[probe]))
            matches = signatures[candidates] == signatures[probe]
            candidates = candidates[self._worth_confirming(matches, member["band"])]
            if candidates.size:
                intersection, union = shingle_sets.overlaps(probe, candidates)
                to_merge = labels[
                    [probe, *candidates[100 * intersection >= self.percent * union]]
                ]
                labels[np.isin(labels, to_merge)] = to_merge.min()
        return labels

    def _worth_confirming(self, matches: np.ndarray, band: int) -> np.ndarray:
        """Flag pairs with enough matching signature values and no full band match before ``band``."""
        n_pairs, n_hashes = matches.shape
        threshold = self.percent / 100
        min_matches = n_hashes * threshold - _SIGNATURE_SIGMAS * math.sqrt(
            n_hashes * threshold * (1 - threshold)
        )
        earlier_band_matches = np.ones((n_pairs, band), bool)
        for row in range(self.band_rows):
            earlier_band_matches &= matches[
                :, row : band * self.band_rows : self.band_rows
            ]
        return (
            matches.sum(axis=1, dtype=np.int32) >= min_matches
        ) & ~earlier_band_matches.any(axis=1)


class _TileShingleSets:
    """The shingle sets of one tile, dictionary-encoded so that intersections are table lookups."""

    def __init__(self, shingle_sets: list[np.ndarray]):
        encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._starts = counts_to_offsets(self._sizes)
        self._n_codes = len(encoded.dictionary)

    def overlaps(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of the probe set with each candidate set."""
        in_probe = np.zeros(self._n_codes, bool)
        in_probe[self._codes[self._starts[probe] : self._starts[probe + 1]]] = True
        sizes = self._sizes[candidates]
        hits = in_probe[self._codes[concat_ranges(self._starts[candidates], sizes)]]
        intersection = np.add.reduceat(
            hits, counts_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return intersection, self._sizes[probe] + sizes - intersection
