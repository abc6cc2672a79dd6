"""Compression-based language identification: pick the language whose context tree encodes a text in the fewest bits."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.general import as_column
from tillroll.llm.arrays import segment_sums
from tillroll.llm.batches import to_flat_bytes, map_chunks, with_kernel_columns
from tillroll.llm.columns import sanitize_text
from tillroll.llm.ppm import MAX_ORDER, ContextTree, byte_windows
from tillroll.llm.sampling import sample_by_key

UNDETERMINED = "und"
CONTEXT_ORDER = 3
MAX_EXAMPLES = 50_000


@dataclass(frozen=True)
class LanguageModel:
    """One frozen context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each full text (row) in each language (column).

        Duplicate byte windows are scored only once.
        """
        data, offsets = to_flat_bytes(texts)
        windows = pa.array(byte_windows(data, offsets, self.order)).dictionary_encode()
        unique_windows = windows.dictionary.to_numpy()
        indices = windows.indices.to_numpy().astype(np.intp)
        bits = np.zeros((len(texts), len(self.trees)))
        for column, tree in enumerate(self.trees.values()):
            bits[:, column] = segment_sums(
                tree.code_lengths(unique_windows)[indices], offsets
            )
        return bits

    def identify(self, texts: pa.Array) -> list:
        """Return each text's most likely language, its posterior under a uniform prior, and the bits per byte."""
        if not self.trees:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                pa.nulls(len(texts)),
            ]
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return [
            pc.if_else(
                has_letters,
                pa.array(self.trees).take(bits.argmin(axis=1)),
                UNDETERMINED,
            ),
            has_letters / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            pa.array(
                min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
                mask=~has_letters,
            ),
        ]


def train_language_model(
    docs: DataFrame,
    text: Column | str = "text",
    lang: Column | str = "lang",
    order: int = CONTEXT_ORDER,
    max_examples: int = MAX_EXAMPLES,
) -> LanguageModel:
    """Train one context tree per language by counting each byte in its contexts of up to ``order`` bytes.

    Training uses at most ``max_examples`` distinct, untruncated, labelled texts, sampled evenly across languages. This
    limit bounds the model size; no contexts are pruned. Null and empty texts are ignored. With no examples, the model
    has no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_ORDER}")

    def count_windows(texts: pa.Array, languages: pa.Array) -> list:
        names = languages.unique()
        lang_buffers = (
            to_flat_bytes(texts.filter(pc.equal(languages, name))) for name in names
        )
        windows, counts = zip(
            *(
                np.unique(byte_windows(*buffers, order), return_counts=True)
                for buffers in lang_buffers
            )
        )
        lang_indices = np.repeat(np.arange(len(names)), list(map(len, windows)))
        return [
            names.take(lang_indices),
            np.concatenate(windows),
            np.concatenate(counts),
        ]

    labelled = docs.select(sanitize_text(text), as_column(lang).cast("string")).toDF(
        "text", "lang"
    )
    examples = sample_by_key(
        labelled.filter("lang IS NOT NULL AND text <> ''"), "text", max_examples, "lang"
    ).distinct()
    windows = map_chunks(
        examples, count_windows, "lang string, window bigint, seen bigint"
    )
    window_counts = (
        windows.groupBy("lang", "window").agg(F.sum("seen").alias("seen")).toArrow()
    )

    trees = {}
    for name in sorted(window_counts["lang"].unique().to_pylist()):
        lang_counts = window_counts.filter(pc.equal(window_counts["lang"], name))
        trees[name] = ContextTree.of(
            lang_counts["window"].to_numpy(), lang_counts["seen"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: Column | str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score``, and the full text's ``bits_per_byte``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the first language by name. There is one output row per input row, so duplicates are preserved and empty
    input gives empty output. Existing columns with these three names are overwritten.
    """
    return with_kernel_columns(
        docs,
        model.identify,
        "lang_pred string, score double, bits_per_byte double",
        sanitize_text(text),
    )
