"""Byte-level BPE encoding and decoding, with token IDs that match the ``tokenizers`` library.

Merges are vectorised across the distinct words in a chunk of texts. Each word has a row of token boundaries and a row
of merge ranks for its adjacent pairs. Each step finds the lowest rank in every row, removes that boundary and
recomputes the two neighbouring ranks. This is quadratic in word length, so the rare long words use a heap instead.
"""

import heapq
import json
import os
import re
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from tillroll.functions.general import as_column
from tillroll.llm.arrays import find_in_sorted, lengths_to_offsets
from tillroll.llm.batches import (
    from_flat_bytes,
    to_flat_bytes,
    to_list_array,
    with_kernel_columns,
)
from tillroll.llm.columns import sanitize_text

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
SHORT_WORD_BYTES = 128

NO_MERGE = np.iinfo(np.int32).max
MERGED_SENTINEL = -1

OTHER, LETTER, NUMBER, BLANK = range(4)
# English contraction suffixes. Each is pre-tokenised as a separate word, together with its leading apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary stored as flat arrays, a few megabytes in total."""

    spellings: pa.Array  # token bytes, indexed by token ID
    byte_ids: np.ndarray  # token ID of each single byte
    pairs: np.ndarray  # mergeable token ID pairs, sorted
    pair_ranks: np.ndarray  # merge rank of each pair, followed by NO_MERGE
    merged_ids: np.ndarray  # resulting token ID, indexed by merge rank
    added_ids: dict[
        bytes, int
    ]  # added tokens that are never split, such as the end-of-text token
    character_kinds: np.ndarray  # character class, indexed by code point

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        data, offsets = to_flat_bytes(texts)
        word_offsets = self._word_offsets(data, offsets)
        words = from_flat_bytes(data, word_offsets).dictionary_encode()
        tokens = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            tokens.values,
            tokens.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token IDs. Unknown and null IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self.spellings))
        data, token_offsets = to_flat_bytes(self.spellings.take(flat_ids[in_vocab]))
        offsets = token_offsets[
            lengths_to_offsets(in_vocab)[
                lengths_to_offsets(ids.value_lengths().to_numpy())
            ]
        ]
        return [
            data[start:end].tobytes().decode(errors="replace")
            for start, end in zip(offsets, offsets[1:])
        ]

    def _word_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pre-tokenise into added tokens, contractions and runs of one character class with optional leading space."""
        raw_bytes = data.tobytes()
        code_points = np.frombuffer(raw_bytes.decode().encode("utf-32-le"), np.uint32)
        char_offsets = np.append(np.flatnonzero(is_utf8_start_byte(data)), len(data))
        added_spans = np.searchsorted(
            char_offsets, self._added_spans(raw_bytes, offsets)
        )
        is_hard_boundary = np.zeros(len(char_offsets), bool)
        is_hard_boundary[np.searchsorted(char_offsets, offsets)] = is_hard_boundary[
            added_spans
        ] = True

        classes = self.character_kinds[code_points]
        is_word_start = is_hard_boundary.copy()
        is_word_start[1:-1] |= classes[1:] != classes[:-1]
        last_whitespace = np.flatnonzero(
            (classes[:-1] == BLANK) & (classes[1:] != BLANK) & ~is_hard_boundary[1:-1]
        )
        is_word_start[last_whitespace] = True
        is_word_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = (
            False
        )

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for i, char in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + i]]
                matches = matches[code_points[matches + i] == ord(char)]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, end in added_spans:
            is_word_start[start + 1 : end] = False
        return char_offsets[is_word_start]

    def _added_spans(self, raw_bytes: bytes, offsets: np.ndarray) -> np.ndarray:
        found_tokens = sorted(
            (token for token in self.added_ids if token in raw_bytes),
            key=len,
            reverse=True,
        )
        pattern = re.compile(b"|".join(map(re.escape, found_tokens)))
        text_spans = zip(offsets, offsets[1:]) if found_tokens else ()
        spans = [
            match.span()
            for start, end in text_spans
            for match in pattern.finditer(raw_bytes, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. While merging, a token's ID is at its first byte and ``MERGED_SENTINEL`` fills the rest."""
        data, offsets = to_flat_bytes(words)
        tokens = self.byte_ids[data]
        lengths = np.diff(offsets)
        for word_idx in np.flatnonzero(
            pc.is_in(words, pa.array(self.added_ids, words.type))
        ):
            tokens[offsets[word_idx] : offsets[word_idx + 1]] = MERGED_SENTINEL
            tokens[offsets[word_idx]], lengths[word_idx] = (
                self.added_ids[words[word_idx].as_py()],
                1,
            )
        is_short = lengths <= SHORT_WORD_BYTES
        self._merge_short_words(tokens, data, offsets[:-1][is_short], lengths[is_short])
        for word_idx in np.flatnonzero(~is_short):
            self._merge_long_word(tokens[offsets[word_idx] : offsets[word_idx + 1]])
        is_token = tokens != MERGED_SENTINEL
        return to_list_array(tokens[is_token], lengths_to_offsets(is_token)[offsets])

    def _merge_short_words(
        self,
        tokens: np.ndarray,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Merge in place. All rows have equal width: a word enters the batch once longer words shrink to its length."""
        max_width = lengths.max(initial=1)
        bounds, ranks = np.empty((0, max_width), np.int32), np.empty(
            (0, max_width - 1), np.int32
        )
        for width in range(max_width, 1, -1):
            new_bounds = (starts[lengths == width, None] + np.arange(width)).astype(
                np.int32
            )
            bounds = np.vstack((bounds, new_bounds))
            ranks = np.vstack(
                (
                    ranks,
                    self._byte_pair_ranks[
                        data[new_bounds[:, :-1]], data[new_bounds[:, 1:]]
                    ],
                )
            )

            best = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(best)), best]
            active = np.flatnonzero(min_ranks != NO_MERGE)
            bounds, ranks, best, min_ranks = (
                values.take(active, axis=0)
                for values in (bounds, ranks, best, min_ranks)
            )
            rows = np.arange(len(best))
            tokens[bounds[rows, best]], tokens[bounds[rows, best + 1]] = (
                self.merged_ids[min_ranks],
                MERGED_SENTINEL,
            )

            bounds = bounds[np.arange(width) != best[:, None] + 1].reshape(
                len(best), width - 1
            )
            ranks = ranks[np.arange(width - 1) != best[:, None]].reshape(
                len(best), width - 2
            )
            for neighbour in (best - 1, best):
                row = rows[(neighbour >= 0) & (neighbour < width - 2)]
                pair = neighbour[row]
                ranks[row, pair] = self._ranks(
                    tokens[bounds[row, pair]], tokens[bounds[row, pair + 1]]
                )

    def _merge_long_word(self, word: np.ndarray) -> None:
        """Merge in place in the same order as ``_merge_short_words``, using a rank heap and a linked list of tokens."""
        tokens, end = word.tolist(), len(word)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))

        def rank_at(left: int) -> int:
            if left < 0 or tokens[left] == MERGED_SENTINEL or next_idx[left] == end:
                return NO_MERGE
            return self._rank_by_pair.get(
                tokens[left] << 32 | tokens[next_idx[left]], NO_MERGE
            )

        heap = [
            rank << 32 | left
            for left in range(end)
            if (rank := rank_at(left)) != NO_MERGE
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            if rank != rank_at(left):
                continue
            right = next_idx[left]
            tokens[left], tokens[right] = int(self.merged_ids[rank]), MERGED_SENTINEL
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for neighbour in (prev_idx[left], left):
                if (rank := rank_at(neighbour)) != NO_MERGE:
                    heapq.heappush(heap, rank << 32 | neighbour)
        word[:] = tokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_ranks[
            find_in_sorted(self.pairs, left.astype(np.int64) << 32 | right)
        ]

    @cached_property
    def _byte_pair_ranks(self) -> np.ndarray:
        return self._ranks(self.byte_ids[:, None], self.byte_ids[None, :])

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.pair_ranks.tolist()))


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a vocabulary from a ``tokenizer.json`` file. The default path is ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a vocabulary, or set TOKENIZER_DIR")
    spec = json.loads(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)).read_bytes()
    )
    _validate_byte_level_spec(spec)
    ids = spec["model"]["vocab"]
    alphabet = _build_byte_alphabet()
    added_ids = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }

    to_latin1 = {ord(char): byte for byte, char in enumerate(alphabet)}
    bytes_by_id = {
        token_id: token.translate(to_latin1).encode("latin-1", "replace")
        for token, token_id in ids.items()
    }
    bytes_by_id |= {token_id: token for token, token_id in added_ids.items()}
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]
    ranks = {
        ids[left] << 32 | ids[right]: rank for rank, (left, right) in enumerate(merges)
    }
    return Vocabulary(
        spellings=pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)],
            pa.large_binary(),
        ),
        byte_ids=np.array([ids[char] for char in alphabet], np.int32),
        pairs=np.array(sorted(ranks), np.int64),
        pair_ranks=np.array([*map(ranks.get, sorted(ranks)), NO_MERGE], np.int32),
        merged_ids=np.array([ids[left + right] for left, right in merges], np.int32),
        added_ids=added_ids,
        character_kinds=_build_character_class_table(),
    )


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE vocabularies, without a normaliser or word marks, are supported"
        )


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its character in a vocabulary file: itself if visible, otherwise one from U+0100 onwards."""
    placeholders = map(chr, range(256, 512))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and chr(byte) != " "
            else next(placeholders)
        )
        for byte in range(256)
    ]


@cache
def _build_character_class_table() -> np.ndarray:
    """Classify each code point using ``tokenizers``, since the classes depend on its bundled Unicode version."""
    characters = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    classes = np.full(0x110000, OTHER, np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")):
        class_filter = normalizers.Replace(Regex(f"[^{pattern}]+"), "")
        for start in range(0, len(characters), 0x10000):
            classes[
                list(
                    map(
                        ord,
                        class_filter.normalize_str(characters[start : start + 0x10000]),
                    )
                )
            ] = char_class
    return classes


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, text: Column | str = "text"
) -> DataFrame:
    """Tokenise each text without truncation into a ``token_ids`` column, replacing any existing one.

    Null or empty text gives an empty list, and no special tokens are inserted. Added tokens in the text map to their
    IDs. Rank ties merge leftmost first. Rows map one to one, so duplicates are kept and empty input gives empty output.
    """
    return with_kernel_columns(
        docs_df,
        lambda texts: [vocabulary.encode(texts)],
        "token_ids array<int>",
        sanitize_text(text),
    )


def decode(
    docs_df: DataFrame, vocabulary: Vocabulary, ids: Column | str = "token_ids"
) -> DataFrame:
    """Decode each list of token IDs into a ``decoded`` column, replacing any existing one. A null list gives ''."""
    ids = F.coalesce(as_column(ids), F.array()).cast("array<bigint>")
    return with_kernel_columns(
        docs_df, lambda id_lists: [vocabulary.decode(id_lists)], "decoded string", ids
    )


def round_trip(
    docs_df: DataFrame, vocabulary: Vocabulary, text: Column | str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single Python UDF."""

    def encode_and_decode(texts: pa.Array) -> list:
        ids = vocabulary.encode(texts)
        return [ids, vocabulary.decode(ids)]

    return with_kernel_columns(
        docs_df,
        encode_and_decode,
        "token_ids array<int>, decoded string",
        sanitize_text(text),
    )
