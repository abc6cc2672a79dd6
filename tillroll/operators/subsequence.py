"""String similarity scores computed within a task, as Spark has no longest common subsequence (LCS) function.

The score is ``200 * L / (len(a) + len(b))`` rounded half to even, where L is the LCS length. Two empty keys score 100.

L is computed with the bit-vector algorithm of Crochemore et al. (2001), vectorised over many pairs. One key is encoded
as a bitmask per character, and the other is scanned character by character. A long key spans several machine words,
and each word lags one character behind the word below it, so that its carry is available in time.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain

import numpy as np

# Machine words per array: small enough to fit in the CPU cache, large enough to amortise NumPy call overhead.
PAIR_WORDS = 4_096
ROW_WORDS = 512
TABLE_WORDS = 32_768
# Code points are bucketed modulo this value, which gives few collisions among the space, the digits and a to z.
LETTER_CLASSES = 37


class KeyBatch:
    """A batch of keys, dictionary-encoded as one array of character IDs. Methods refer to keys by index arrays."""

    def __init__(self, keys: Sequence[str]):
        self.lengths = np.fromiter(map(len, keys), np.int64, len(keys))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.code_points = np.frombuffer("".join(keys).encode("utf-32-le"), np.uint32)
        alphabet, char_ids = np.unique(self.code_points, return_inverse=True)
        # Append a sentinel character, found in no key, to pad keys that are scanned together to the same length.
        self.letters = np.append(char_ids, len(alphabet))
        self.alphabet_size = len(alphabet) + 1

    def letter_counts(self, num_classes: int) -> np.ndarray:
        """Return each key's character count per character class."""
        key_idx = np.repeat(np.arange(len(self.lengths)), self.lengths)
        counts = np.bincount(
            key_idx * num_classes + self.code_points % num_classes,
            minlength=len(self.lengths) * num_classes,
        )
        return counts.reshape(-1, num_classes)

    def score_bounds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return score upper bounds for left keys (rows) by right keys, as L cannot exceed their shared characters."""
        overlap = np.zeros((len(left), len(right)), self._counts.dtype)
        for counts in self._counts:
            nonzero_idx = np.flatnonzero(counts[left])
            overlap[nonzero_idx] += np.minimum.outer(
                counts[left[nonzero_idx]], counts[right]
            )
        return _similarity_score(
            overlap, self.lengths[left, None] + self.lengths[right]
        )

    @cached_property
    def _counts(self) -> np.ndarray:
        return self.letter_counts(LETTER_CLASSES).T.astype(
            np.min_scalar_type(self.lengths.max()), order="C"
        )

    def scores(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the element-wise scores of the left and right keys."""
        lcs = np.zeros(len(left), np.int32)
        for idx in _group_by_length(
            np.maximum(self.lengths[left], self.lengths[right]), PAIR_WORDS
        ):
            unique_left, inverse = np.unique(left[idx], return_inverse=True)
            masks, num_words = self._masks(unique_left)
            lcs[idx] = _lcs_lengths(
                masks[mask_rows, inverse]
                for mask_rows in self._read(right[idx], num_words)
            )
        return _similarity_score(lcs, self.lengths[left] + self.lengths[right])

    def score_tables(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per batch of left keys, their indices in ``left`` and their score matrix against all right keys."""
        for left_idx in _group_by_length(self.lengths[left], ROW_WORDS):
            masks, num_words = self._masks(left[left_idx])
            matrix = np.empty((len(left_idx), len(right)), np.int8)
            for right_idx in _group_by_length(
                self.lengths[right], TABLE_WORDS // (num_words * len(left_idx))
            ):
                lcs = _lcs_lengths(
                    masks.take(mask_rows, axis=0)
                    for mask_rows in self._read(right[right_idx], num_words)
                )
                matrix[:, right_idx] = _similarity_score(
                    lcs,
                    self.lengths[right[right_idx], None] + self.lengths[left[left_idx]],
                ).T
            yield left_idx, matrix

    def _masks(self, keys: np.ndarray) -> tuple[np.ndarray, int]:
        """Return each key's character position bitmasks, with one row per word and character, and the word count."""
        max_length = self.lengths[keys].max()
        dtype = np.dtype(
            np.uint16
            if max_length < 16
            else np.uint32 if max_length < 32 else np.uint64
        )
        bits_per_word = 8 * dtype.itemsize - 1
        num_words = max(1, -(-max_length // bits_per_word))
        key_idx, pos = np.nonzero(np.arange(max_length) < self.lengths[keys, None])
        row = (
            pos // bits_per_word * self.alphabet_size
            + self.letters[self.starts[keys[key_idx]] + pos]
        )
        masks = np.zeros(num_words * self.alphabet_size * len(keys), dtype)
        np.add.at(
            masks, row * len(keys) + key_idx, (1 << pos % bits_per_word).astype(dtype)
        )
        return masks.reshape(-1, len(keys)), num_words

    def _read(self, keys: np.ndarray, num_words: int) -> Iterator[np.ndarray]:
        """Yield, for each scan step, the mask row index for every word and key."""
        pos = np.arange(1 - num_words, self.lengths[keys].max() + num_words)[:, None]
        char_ids = self.letters[
            np.where(
                (pos >= 0) & (pos < self.lengths[keys]), self.starts[keys] + pos, -1
            )
        ]
        row_offsets = np.arange(num_words)[:, None] * self.alphabet_size
        return (
            row_offsets + char_ids[step : step + num_words][::-1]
            for step in range(len(char_ids) - num_words + 1)
        )


def _group_by_length(lengths: np.ndarray, target_words: int) -> Iterator[np.ndarray]:
    """Yield index batches of keys with similar lengths, each totalling about ``target_words`` machine words."""
    buckets = np.frexp(np.maximum(lengths, 15))[1]
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
        batch_size = max(1, target_words // (lengths[group].max(initial=0) // 64 + 1))
        yield from (
            group[start : start + batch_size]
            for start in range(0, len(group), batch_size)
        )


def _lcs_lengths(match_masks: Iterator[np.ndarray]) -> np.ndarray:
    """Compute LCS lengths for an array of pairs from each step's match masks. The first axis indexes a pair's words."""
    first_mask = next(match_masks)
    carry_bit = 8 * first_mask.itemsize - 1
    state = np.full_like(first_mask, 2**carry_bit - 1)
    carry = np.zeros_like(first_mask[1:])
    for matches in chain([first_mask], match_masks):
        matches &= state
        total = state + matches
        state ^= matches
        if len(carry):
            total[1:] += carry
            carry = total[:-1] >> carry_bit
            total &= 2**carry_bit - 1
        state |= total
    return np.bitwise_count(~state << 1).sum(axis=0, dtype=np.int32)


def _similarity_score(lcs: np.ndarray, total_lengths: np.ndarray) -> np.ndarray:
    return np.where(
        total_lengths == 0, 100, np.rint(200.0 * lcs / np.maximum(total_lengths, 1))
    ).astype(np.int32)
