"""Token counts per document section or field, computed by encoding each whole document once.

Tokens can cross section boundaries, so encoding sections separately would count tokens that the model never sees.
Instead, each token's character span is joined to the sections it overlaps, and a token that overlaps several sections
is assigned to one of them by an attribution rule:

``largest``: the section with the largest overlap, the earlier one on a tie. ``first`` and ``last``: the first or
last overlapping section. If the sections cover the whole document, their counts sum to the document's count.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.general import as_column
from tillroll.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, run_offsets
from tillroll.llm.batches import to_flat_bytes, to_list_array, with_kernel_columns
from tillroll.llm.bpe import Vocabulary, is_utf8_start_byte
from tillroll.llm.columns import sanitize_text

ATTRIBUTION_RULES = ("largest", "first", "last")
SECTION_FIELDS = ("char_start", "char_end", "n_tokens", "n_crossing")
RESULT_SCHEMA = f"n_tokens bigint, sections array<struct<{', '.join(f'{name} bigint' for name in SECTION_FIELDS)}>>"


def count_tokens_by_line(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    text_col: Column | str = "text",
    rule: str = "largest",
) -> DataFrame:
    """Add each document's ``n_tokens`` and ``sections``, with one section per line including its trailing newline.

    A section has ``char_start`` and ``char_end`` (zero-based code point offsets, end exclusive), ``n_tokens``, and
    ``n_crossing``, the number of those tokens that cross its boundary. Null or empty text has no tokens or sections.
    Existing columns with the output names are overwritten. Returns one row per input row, including duplicates.
    """
    _validate_attribution_rule(rule)

    def count_by_line(texts: pa.Array) -> list:
        encoded = _EncodedChunk(texts, vocabulary)
        bounds = np.union1d(
            encoded.text_offsets,
            encoded.characters_before[np.flatnonzero(encoded.data == 10) + 1],
        )
        return encoded.attribute(
            bounds[:-1], bounds[1:], np.searchsorted(bounds, encoded.text_offsets), rule
        )

    return with_kernel_columns(
        docs_df, count_by_line, RESULT_SCHEMA, sanitize_text(text_col)
    )


def count_tokens_by_span(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    spans_col: Column | str,
    text_col: Column | str = "text",
    rule: str = "largest",
) -> DataFrame:
    """Like ``count_tokens_by_line``, with sections given by ``spans_col`` as (start, end) structs in text order.

    Each span is clipped to lie within the text and after the preceding spans; a span with a null bound is empty. Tokens
    that overlap no span count only toward the document total.
    """
    _validate_attribution_rule(rule)

    def count_by_span(texts: pa.Array, spans: pa.ListArray) -> list:
        encoded = _EncodedChunk(texts, vocabulary)
        offsets = lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
        text_starts = encoded.text_offsets[offsets_to_segment_ids(offsets)]
        text_lengths = np.diff(encoded.text_offsets)[offsets_to_segment_ids(offsets)]
        raw_starts, raw_ends = spans.flatten().flatten()
        has_bounds = pc.and_(raw_starts.is_valid(), raw_ends.is_valid())
        starts, ends = (
            text_starts
            + np.clip(pc.if_else(has_bounds, bound, 0).to_numpy(), 0, text_lengths)
            for bound in (raw_starts, raw_ends)
        )
        bounds = np.maximum.accumulate(np.column_stack((starts, ends)).ravel())
        return encoded.attribute(bounds[::2], bounds[1::2], offsets, rule)

    spans_col = as_column(spans_col).cast(
        "array<struct<char_start bigint, char_end bigint>>"
    )
    return with_kernel_columns(
        docs_df, count_by_span, RESULT_SCHEMA, sanitize_text(text_col), spans_col
    )


def count_tokens_by_field(
    df: DataFrame,
    vocabulary: Vocabulary,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "largest",
) -> DataFrame:
    """Like ``count_tokens_by_line``, for the concatenation of ``fields``, with one section per field.

    Null fields are treated as empty. Tokens entirely within a separator count only toward the document total.
    """
    texts = [sanitize_text(field) for field in fields]
    spans, start = [], F.lit(0)
    for text in texts:
        spans.append(
            F.struct(
                start.alias("char_start"), (start + F.length(text)).alias("char_end")
            )
        )
        start = start + F.length(text) + len(separator)
    return count_tokens_by_span(
        df, vocabulary, F.array(*spans), F.concat_ws(separator, *texts), rule
    )


def _validate_attribution_rule(rule: str) -> None:
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(
            f"the rule must be one of {', '.join(ATTRIBUTION_RULES)}, not {rule!r}"
        )


class _EncodedChunk:
    """A chunk of concatenated texts, with the character span of every token.

    A token that contains only part of a multi-byte character spans that whole character.
    """

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary):
        token_ids = vocabulary.encode(texts)
        self.data, byte_offsets = to_flat_bytes(texts)
        self.characters_before = lengths_to_offsets(is_utf8_start_byte(self.data))
        self.text_offsets = self.characters_before[byte_offsets]
        self.token_counts = token_ids.value_lengths()
        token_offsets = lengths_to_offsets(
            pc.binary_length(vocabulary.spellings).to_numpy()[
                token_ids.values.to_numpy()
            ]
        )
        self.token_starts = self.characters_before[token_offsets[:-1] + 1] - 1
        self.token_ends = self.characters_before[token_offsets[1:]]

    def attribute(
        self, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, rule: str
    ) -> list:
        """Attribute tokens to sorted, non-overlapping sections; ``offsets`` delimits each text's sections."""
        first_token = np.searchsorted(self.token_ends, starts, "right")
        num_overlapping = np.where(
            starts < ends, np.searchsorted(self.token_starts, ends) - first_token, 0
        )

        # Only the first and last tokens of a section can cross its boundary.
        nonempty_sections = np.flatnonzero(num_overlapping > 0)
        multi_token_sections = np.flatnonzero(num_overlapping > 1)
        section_idx = np.concatenate((nonempty_sections, multi_token_sections))
        token_idx = np.concatenate(
            (
                first_token[nonempty_sections],
                (first_token + num_overlapping - 1)[multi_token_sections],
            )
        )
        token_starts = self.token_starts[token_idx]
        token_ends = self.token_ends[token_idx]
        overlap = np.minimum(token_ends, ends[section_idx]) - np.maximum(
            token_starts, starts[section_idx]
        )
        is_crossing = overlap < token_ends - token_starts
        section_idx, token_idx, overlap = (
            section_idx[is_crossing],
            token_idx[is_crossing],
            overlap[is_crossing],
        )

        priority_order = np.lexsort(
            (
                section_idx,
                {"largest": -overlap, "first": section_idx, "last": -section_idx}[rule],
                token_idx,
            )
        )
        assigned_sections = section_idx[
            priority_order[run_offsets(token_idx[priority_order])[:-1]]
        ]
        num_candidates, num_assigned = (
            np.bincount(indices, minlength=len(starts))
            for indices in (section_idx, assigned_sections)
        )

        text_starts = self.text_offsets[offsets_to_segment_ids(offsets)]
        fields = (
            starts - text_starts,
            ends - text_starts,
            num_overlapping - num_candidates + num_assigned,
            num_assigned,
        )
        return [
            self.token_counts,
            to_list_array(pa.StructArray.from_arrays(fields, SECTION_FIELDS), offsets),
        ]
