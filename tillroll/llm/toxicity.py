"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

Toxicity depends on a few words, which topic words would outweigh in plain TF-IDF. Feature selection therefore comes
first, as in Yang and Pedersen, "A Comparative Study on Feature Selection in Text Categorization" (1997): the markers
are the words and word prefixes significantly associated with the toxic label. An additional term holds the total word
count, so that a marker has less weight in a long text than in a short one.

Neighbours vote with inverse-distance weights. Platt scaling, fitted on the examples' leave-one-out votes, converts the
toxic vote share into a probability.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.general import as_column
from tillroll.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    segment_sums,
    sigmoid,
)
from tillroll.llm.batches import Words, to_list_array, map_chunks, with_kernel_columns
from tillroll.llm.block_max import NO_ROW, BlockMaxIndex, SparseRows
from tillroll.llm.columns import sanitize_text
from tillroll.llm.sampling import sample_by_key
from tillroll.operators.joins import Lookup
from tillroll.workspace import stage, stage_with

MAX_EXAMPLES = 30_000
NUM_NEIGHBOURS = 15
MAX_EVIDENCE_ITEMS = 3

# Each word is also counted under its prefixes of these lengths, to cover inflections and compounds.
STEM_LENGTHS = (4, 5, 6)
STEM_MARKER = "*"
# Minimum likelihood-ratio statistic for a marker. About 1 in 10,000 terms reaches it by chance.
MIN_SIGNIFICANCE = 15.0
# A marker must also multiply the odds of a text being toxic by this factor.
MIN_ODDS_RATIO = 5.0
# Added to each distance, so that an exact match gets the largest weight without dividing by zero.
MIN_DISTANCE = 0.01

EVIDENCE_FIELDS = {
    "doc_id": "bigint",
    "cosine": "double",
    "examples": "bigint",
    "toxic_examples": "bigint",
}


@dataclass(frozen=True)
class Terms:
    """The marker vocabulary, indexed in order. The term ID after the last marker represents the total word count."""

    markers: pa.Array

    @classmethod
    def of(cls, markers: set[str]) -> "Terms":
        """Build the vocabulary from a set of markers."""
        return cls(pa.array(sorted(markers), pa.string()))

    def count(self, texts: pa.Array) -> SparseRows:
        """Return the term frequencies of each full text."""
        words = Words.without_punctuation(texts)
        length_term_id = len(self.markers)
        form_ids = (
            pc.index_in(_word_forms(words.distinct), self.markers)
            .fill_null(-1)
            .to_numpy()
        )
        form_ids = form_ids.reshape(1 + len(STEM_LENGTHS), len(words.distinct))
        match_positions = np.flatnonzero((form_ids >= 0).any(axis=0)[words.numbers])
        matched_ids = form_ids[:, words.numbers[match_positions]]
        pair_keys = (np.searchsorted(words.offsets, match_positions, "right") - 1) * (
            length_term_id + 1
        ) + matched_ids
        word_counts = np.diff(words.offsets)
        pair_keys = np.append(
            pair_keys[matched_ids >= 0],
            np.flatnonzero(word_counts) * (length_term_id + 1) + length_term_id,
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        text_idx, term_ids = np.divmod(pair_keys, length_term_id + 1)
        counts = np.where(term_ids == length_term_id, word_counts[text_idx], counts)
        return SparseRows(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), term_ids, counts
        )


def _word_forms(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems of each length, with null where a word is shorter than the stem."""
    lengths, (suffix, separator) = pc.utf8_length(words), pa.array(
        [STEM_MARKER, ""], words.type
    )

    def extract_stems(length: int) -> pa.Array:
        stem = pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(words, 0, length),
            None,
        )
        return pc.binary_join_element_wise(stem, suffix, separator)

    return pa.concat_arrays([words, *map(extract_stems, STEM_LENGTHS)])


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors, using the square root of each term frequency.

    The total word count uses the cube root instead, so that padding a text does little to dilute its markers.
    """
    sublinear_tf = np.where(
        counts.terms == len(idf) - 1, np.cbrt(counts.weights), np.sqrt(counts.weights)
    )
    weights = sublinear_tf * idf[counts.terms]
    return replace(
        counts,
        weights=weights
        / np.sqrt(segment_sums(weights**2, counts.offsets))[
            offsets_to_segment_ids(counts.offsets)
        ],
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of labelled examples. Examples with the same vector share an entry, keyed by their smallest ID."""

    terms: Terms
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    examples: np.ndarray  # example count per entry, with a trailing 0 for NO_ROW
    toxic_examples: np.ndarray  # toxic example count, in the same layout
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, texts: pa.Array) -> list:
        """Return each text's toxicity probability, predicted label, matched markers and nearest entries."""
        counts = self.terms.count(texts)
        entry_ids, cosines = self.index.nearest(
            tf_idf(counts, self.idf), self.neighbours
        )
        vote_shares = vote(
            cosines,
            self.examples[entry_ids],
            self.toxic_examples[entry_ids],
            self.neighbours,
        )
        scores = sigmoid(self.slope * vote_shares + self.intercept)

        is_marker = counts.terms < len(self.terms.markers)
        markers = to_list_array(
            self.terms.markers.take(counts.terms[is_marker]),
            lengths_to_offsets(is_marker)[counts.offsets],
        )
        is_evidence = (entry_ids != NO_ROW) & (
            np.arange(self.neighbours) < MAX_EVIDENCE_ITEMS
        )
        evidence_ids = entry_ids[is_evidence]
        fields = (
            self.doc_ids[evidence_ids],
            cosines[is_evidence],
            self.examples[evidence_ids],
            self.toxic_examples[evidence_ids],
        )
        evidence = to_list_array(
            pa.StructArray.from_arrays(fields, list(EVIDENCE_FIELDS)),
            lengths_to_offsets(is_evidence.sum(axis=1)),
        )
        return [scores, (scores >= 0.5).astype(np.int32), markers, evidence]


def vote(
    cosines: np.ndarray,
    example_counts: np.ndarray,
    toxic_counts: np.ndarray,
    seats: int,
) -> np.ndarray:
    """Return the toxic share of the distance-weighted votes of the nearest ``seats`` examples; 0 if there are none."""
    vote_counts = np.diff(np.minimum(example_counts.cumsum(axis=1), seats), prepend=0)
    weights = vote_counts / (1 - cosines + MIN_DISTANCE) ** 2
    toxic_weight = (weights * toxic_counts / np.maximum(example_counts, 1)).sum(axis=1)
    return toxic_weight / np.maximum(weights.sum(axis=1), np.finfo(float).tiny)


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    text_col: Column | str = "text",
    toxic: Column | str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    num_neighbours: int = NUM_NEIGHBOURS,
) -> ToxicityModel:
    """Train a model on the documents that ``labels_df`` labels as toxic (1) or clean (0), joined on ``doc_id``.

    At most ``max_examples`` are sampled by ID hash, which bounds the model size. Document frequencies are computed
    over all of ``docs_df``. Null labels are ignored, identical texts are deduplicated, and conflicting labels resolve
    to toxic.
    """
    texts_df = docs_df.select(
        sanitize_text(text_col).alias("text"), F.col("doc_id").cast("bigint")
    )
    doc_labels_df = labels_df.select(
        F.col("doc_id").cast("bigint"), as_column(toxic).cast("boolean").alias("toxic")
    ).dropna()
    doc_labels_df = doc_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels_df = stage(
        doc_labels_df.join(texts_df.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_df = Lookup.of(
        sample_by_key(matched_labels_df, "doc_id", max_examples), "doc_id"
    ).join(texts_df, "inner")
    examples_df, totals = stage_with(
        sampled_df.groupBy("text").agg(
            F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id")
        ),
        toxic=F.count_if("toxic"),
        clean=F.count_if(~F.col("toxic")),
    )
    terms = Terms.of(
        _select_marker_terms(examples_df, totals["toxic"], totals["clean"])
    )
    return _build_index(
        examples_df,
        terms,
        _inverse_document_frequencies(texts_df, terms),
        num_neighbours,
    )


def _select_marker_terms(
    examples_df: DataFrame, total_toxic: int, total_clean: int
) -> set[str]:
    """Select word forms that separate toxic from clean examples, then repeat for toxic examples with no marker yet.

    Insults in a rare language are too infrequent to be significant overall, but are common in the remaining examples.
    """
    form_counts_df = stage(_form_counts(examples_df).filter("toxic > 0"))
    common_markers = _select_discriminative_forms(
        form_counts_df, total_toxic, total_clean
    )
    terms = Terms.of(common_markers)

    def has_no_markers(texts: pa.Array) -> list:
        return [np.diff(terms.count(texts).offsets) <= 1]

    flagged_df = with_kernel_columns(
        examples_df.filter("toxic"), has_no_markers, "unmarked boolean", F.col("text")
    )
    unmarked_df, totals = stage_with(flagged_df.filter("unmarked"), toxic=F.count("*"))
    unmarked_counts_df = (
        _form_counts(unmarked_df)
        .drop("clean")
        .join(form_counts_df.drop("toxic"), "form")
    )
    return common_markers | _select_discriminative_forms(
        unmarked_counts_df, totals["toxic"], total_clean
    )


def _form_counts(examples_df: DataFrame) -> DataFrame:
    partial_counts_df = map_chunks(
        examples_df.select("text", "toxic"),
        _form_document_counts,
        "form string, toxic bigint, clean bigint",
    )
    return partial_counts_df.groupBy("form").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _select_discriminative_forms(
    form_counts_df: DataFrame, total_toxic: int, total_clean: int
) -> set[str]:
    """Return the word forms significantly associated with the toxic label, by Dunning's likelihood-ratio statistic."""
    toxic, clean = F.col("toxic"), F.col("clean")

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / (positives + negatives))).otherwise(
                0.0
            )
            for count in (positives, negatives)
        )

    log_ratio = (
        log_likelihood(toxic, clean)
        + log_likelihood(total_toxic - toxic, total_clean - clean)
        - log_likelihood(F.lit(total_toxic), F.lit(total_clean))
    )
    is_discriminative = (toxic * total_clean > MIN_ODDS_RATIO * clean * total_toxic) & (
        2 * log_ratio >= MIN_SIGNIFICANCE
    )
    return {
        row.form
        for row in form_counts_df.filter(is_discriminative).select("form").collect()
    }


def _form_document_counts(texts: pa.Array, toxic: pa.Array) -> list:
    words = Words.without_punctuation(texts)
    forms = _word_forms(words.distinct).dictionary_encode()
    distinct_word_form_ids = (
        forms.indices.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), len(words.distinct))
    )
    word_form_ids = distinct_word_form_ids[:, words.numbers]
    pair_keys = np.sort(
        (
            word_form_ids.astype(np.int64) * len(texts)
            + offsets_to_segment_ids(words.offsets)
        )[word_form_ids >= 0]
    )
    form_ids, text_idx = np.divmod(pair_keys[run_offsets(pair_keys)[:-1]], len(texts))
    is_toxic = toxic.to_numpy(zero_copy_only=False)[text_idx]
    return [
        forms.dictionary,
        *(
            np.bincount(form_ids[mask], minlength=len(forms.dictionary))
            for mask in (is_toxic, ~is_toxic)
        ),
    ]


def _inverse_document_frequencies(texts: DataFrame, terms: Terms) -> np.ndarray:
    """Return the smoothed inverse document frequency of each term. A sentinel term ID counts the total documents."""
    sentinel_id = len(terms.markers) + 1

    def count_document_frequencies(chunk: pa.Array) -> list:
        return np.unique(
            np.append(terms.count(chunk).terms, np.full(len(chunk), sentinel_id)),
            return_counts=True,
        )

    partial_counts_df = map_chunks(
        texts.select("text"), count_document_frequencies, "term bigint, texts bigint"
    )
    doc_frequencies = np.zeros(sentinel_id + 1)
    for term_id, count in (
        partial_counts_df.groupBy("term").agg(F.sum("texts")).collect()
    ):
        doc_frequencies[term_id] = count
    return 1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies[:-1]))


def _build_index(
    examples_df: DataFrame, terms: Terms, idf: np.ndarray, num_neighbours: int
) -> ToxicityModel:
    def vectorize(texts: pa.Array) -> list:
        rows = tf_idf(terms.count(texts), idf)
        return [
            to_list_array(rows.terms, rows.offsets),
            to_list_array(rows.weights, rows.offsets),
        ]

    vectors_df = with_kernel_columns(
        examples_df, vectorize, "terms array<int>, weights array<double>", F.col("text")
    )
    entries_df = vectors_df.groupBy("terms", "weights").agg(
        F.min("doc_id"), F.count("*"), F.count_if("toxic")
    )
    sorted_entries = entries_df.orderBy("terms", "weights").toArrow()
    term_ids, weights, doc_ids, *count_arrays = (
        column.combine_chunks() for column in sorted_entries.columns
    )
    offsets = lengths_to_offsets(term_ids.value_lengths().to_numpy())
    vectors = SparseRows(
        offsets, term_ids.flatten().to_numpy(), weights.flatten().to_numpy()
    )
    count_arrays = (np.append(counts.to_numpy(), 0) for counts in count_arrays)
    model = ToxicityModel(
        terms,
        idf,
        BlockMaxIndex(vectors),
        doc_ids.to_numpy(),
        *count_arrays,
        num_neighbours,
    )
    return _calibrate(model, vectors)


def _calibrate(model: ToxicityModel, vectors: SparseRows) -> ToxicityModel:
    """Fit Platt scaling from each example's leave-one-out vote share to its true label."""
    entry_ids, cosines = model.index.nearest(vectors, model.neighbours + 1)
    is_self = entry_ids == np.arange(len(vectors))[:, None]
    other_counts = model.examples[entry_ids] - is_self
    toxic_counts = model.toxic_examples[entry_ids]
    vote_shares = [
        vote(cosines, other_counts, toxic_counts - label * is_self, model.neighbours)
        for label in (0, 1)
    ]
    label_counts = [
        (model.examples - model.toxic_examples)[:-1],
        model.toxic_examples[:-1],
    ]
    slope, intercept = fit_platt_scaling(
        np.concatenate(vote_shares),
        np.repeat([0, 1], len(vectors)),
        np.concatenate(label_counts),
    )
    return replace(model, slope=slope, intercept=intercept)


def fit_platt_scaling(
    vote_shares: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression of the labels on the vote shares by Newton's method; return its slope and intercept.

    Two pseudo-observations, unanimous votes with smoothed labels, keep the fit finite and its slope positive without data.
    """
    vote_shares = np.append(vote_shares, [0, 1])
    labels = np.append(labels, [0.05, 0.95])
    counts = np.append(counts, [2, 2])
    design_matrix = np.column_stack((vote_shares, np.ones(len(vote_shares))))
    coefficients = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            counts * probabilities * (1 - probabilities)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (counts * (labels - probabilities))
        )
    return float(coefficients[0]), float(coefficients[1])


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, text_col: Column | str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is >= 0.5), ``markers`` and ``evidence`` for each full text.

    The evidence lists the nearest index entries, each with its smallest ``doc_id``, its ``cosine`` similarity, and its
    ``examples`` and ``toxic_examples`` counts. Texts that are null or contain no words get no votes and therefore the
    lowest score, as do all texts if the model has no examples. Identical texts get identical scores. Returns one row
    per input row, including duplicates. Existing columns with the output names are overwritten.
    """
    evidence_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in EVIDENCE_FIELDS.items()
    )
    schema = f"score double, predicted int, markers array<string>, evidence array<struct<{evidence_schema}>>"
    return with_kernel_columns(docs_df, model.score, schema, sanitize_text(text_col))
