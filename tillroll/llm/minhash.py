"""Shingle sets and their b-bit MinHash signatures. See Li and König, "b-Bit Minwise Hashing" (2010)."""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tillroll.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_offsets,
    splitmix64_hash,
)
from tillroll.llm.batches import Words, from_flat_bytes, to_flat_bytes, to_list_array

# Maximum probability that signature screening rejects a pair whose similarity is exactly at the threshold.
SCREENING_FALSE_NEGATIVE_RATE = 1e-7


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and the MinHash LSH sketch used to find matching texts.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. With the defaults, the probability of sharing no band is 5e-6 for a pair at exactly 80%, and 6e-9 at
    85%. A lower threshold needs more or shorter bands; see ``miss_chance``.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes: int = 256
    bits: int = 2
    bands: int = 40
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the threshold must be between 1 and 100"
            )
        if (
            self.bits not in (1, 2, 4, 8)
            or self.hashes % 64
            or not 0 < self.bands * self.band_rows <= self.hashes
        ):
            raise ValueError(
                "keep 1, 2, 4 or 8 bits of a multiple of 64 hashes, and enough of them to fill the bands"
            )

    @property
    def miss_chance(self) -> float:
        """The LSH false negative rate: the probability that a pair exactly at the threshold shares no band."""
        return (1 - (self.percent / 100) ** self.band_rows) ** self.bands

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and the per-text offsets.

        A text shorter than ``shingle_words`` yields one shingle of all its words. A text with no words yields none.
        """
        words = Words.between_blanks(texts)
        word_hashes = words.hashes()
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        starts = ranges(words.offsets[:-1], shingle_counts)
        text_lengths = np.repeat(word_counts, shingle_counts)
        shingles = np.zeros(len(starts), np.uint64)
        for position in range(self.shingle_words):
            shingles = splitmix64_hash(
                shingles
                + word_hashes.take(starts + position, mode="clip")
                * (position < text_lengths)
            )

        offsets = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        unique_indices = run_offsets(shingles, offsets_to_segment_ids(offsets))[:-1]
        return shingles[unique_indices], np.searchsorted(unique_indices, offsets)

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the minimum of each set (row) under each hash function (column), rehashed for uniform low bits."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.hashes, dtype=np.uint32
            )
            | 1
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        shingles32 = shingles.astype(np.uint32)
        hashed = np.empty_like(shingles32)
        starts = offsets[non_empty]
        min_hashes = np.zeros((len(offsets) - 1, self.hashes), np.uint64)
        for column, multiplier in enumerate(multipliers):
            min_hashes[non_empty, column] = np.minimum.reduceat(
                np.multiply(shingles32, multiplier, out=hashed), starts
            )
        return splitmix64_hash(min_hashes)

    def pack(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the minima into 64-bit words, indexed by (set, bit, word)."""
        bit_planes = (
            minima.astype(np.uint8)[:, None, :]
            >> np.arange(self.bits, dtype=np.uint8)[:, None]
            & 1
        )
        return np.packbits(bit_planes, axis=2).view(np.uint64)

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Deserialize binary signatures into the shape returned by ``pack``."""
        return (
            to_flat_bytes(signatures)[0]
            .copy()
            .view(np.uint64)
            .reshape(len(signatures), self.bits, self.hashes // 64)
        )

    def sketch(self, texts: pa.Array) -> list:
        """Return each text's shingle count, 128-bit shingle set fingerprint, signature and LSH band keys."""
        shingles, offsets = self.shingle_sets(texts)
        minima = self.minima(shingles, offsets)
        row_offsets = np.arange(len(texts) + 1)
        band_keys = np.tile(np.arange(self.bands, dtype=np.uint64), (len(texts), 1))
        for row in range(self.band_rows):
            band_keys = splitmix64_hash(
                band_keys + minima[:, row * self.bands : (row + 1) * self.bands]
            )
        return [
            np.diff(offsets),
            [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            from_flat_bytes(
                self.pack(minima).view(np.uint8).ravel(),
                row_offsets * (self.hashes * self.bits // 8),
            ),
            to_list_array(band_keys.view(np.int64).ravel(), row_offsets * self.bands),
        ]

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs from the number of minima whose stored bits all match."""
        mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=1)).sum(
            axis=1
        )
        return self._corrected(1 - mismatches / self.hashes)

    def least_estimate(self) -> float:
        """Return the screening cutoff for similarity estimates.

        A pair at the threshold falls below it with probability at most ``SCREENING_FALSE_NEGATIVE_RATE``.
        """
        p_match = 1 - (1 - self.percent / 100) * (1 - 2.0**-self.bits)
        pmf = (
            math.comb(self.hashes, n) * p_match**n * (1 - p_match) ** (self.hashes - n)
            for n in range(self.hashes)
        )
        min_matches = sum(
            tail <= SCREENING_FALSE_NEGATIVE_RATE for tail in accumulate(pmf)
        )
        return self._corrected((min_matches - 0.5) / self.hashes)

    def _corrected(self, match_rate):
        """Correct a match rate for random collisions between the stored bits of different minima."""
        collision_rate = 2.0**-self.bits
        return (match_rate - collision_rate) / (1 - collision_rate)
