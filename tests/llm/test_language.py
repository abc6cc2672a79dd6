"""Tests for code lengths against a byte-by-byte reference PPM coder, and for language accuracy on held-out data."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    create_documents_df,
    prose,
    add_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.language import (
    CONTEXT_ORDER,
    identify_languages,
    train_language_model,
)
from tillroll.llm.tables import read_documents
from tillroll.workspace import create_small_table

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    (prose(random.Random(seed), 40, lang), lang)
    for lang in SYLLABLES
    for seed in range(10)
]


@pytest.fixture(scope="module")
def model(shuffling_spark):
    rows = [*EXAMPLES, (None, "ka"), ("", "never seen"), ("unlabelled", None)]
    return train_language_model(
        create_small_table(shuffling_spark, rows, LABELLED_SCHEMA)
    )


def steps(text):
    padded = b"\n" * CONTEXT_ORDER + text.encode()
    return [
        ([padded[i - order : i] for order in range(CONTEXT_ORDER, -1, -1)], padded[i])
        for i in range(CONTEXT_ORDER, len(padded))
    ]


def reference_code_length(examples, text):
    context_counts = defaultdict(Counter)
    for contexts, byte in (step for example in examples for step in steps(example)):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in steps(text):
        excluded = set()
        for context in contexts:
            counts = {
                symbol: count
                for symbol, count in context_counts[context].items()
                if symbol not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_coder(model):
    texts = [
        "",
        "k",
        "kakiko zhvo",
        "\x00 unseen 文",
        prose(random.Random(99), 50, "αλ"),
    ]
    examples_by_lang = {
        name: [text for text, lang in EXAMPLES if lang == name]
        for name in sorted(SYLLABLES)
    }
    expected = [
        [
            reference_code_length(examples, text)
            for examples in examples_by_lang.values()
        ]
        for text in texts
    ]
    assert list(model.trees) == list(examples_by_lang)
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)


def test_training_sample_is_bounded_and_includes_rare_languages(spark):
    rows = [(f"{i:04}", "common") for i in range(3_000)] + [("copy", "common")] * 3_000
    sampled_model = train_language_model(
        create_small_table(spark, [*rows, ("rare", "rare")], LABELLED_SCHEMA),
        order=0,
        max_examples=40,
    )
    assert {
        lang: tree.counts.sum() / 4 for lang, tree in sampled_model.trees.items()
    } == {"common": 39, "rare": 1}


def test_next_byte_probabilities_sum_to_one(model):
    for tree in model.trees.values():
        for context in (b" ka", b"zhv", b"???", b"\n\n\n"):
            windows = int.from_bytes(context, "big") * 256 + np.arange(256)
            assert np.exp2(-tree.code_lengths(windows)).sum() == pytest.approx(1)


def test_identifies_unseen_and_edge_case_texts(shuffling_spark, model):
    rng = random.Random(50)
    texts = [prose(rng, 4, lang) for lang in SYLLABLES] + [
        prose(rng, 300, "ka") + prose(rng, 3_000, "zh")
    ]
    docs = add_conflicting_columns(
        create_documents_df(shuffling_spark, [*texts, *EDGE_CASE_TEXTS]),
        "score",
        "lang_pred",
    )
    rows = collect_sorted_by_id(identify_languages(docs, model))
    assert [row.lang_pred for row in rows[:4]] == [*SYLLABLES, "zh"]
    for row in rows:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letters else ["und"])
        assert 0 < row.score <= 1 if has_letters else row.score == 0
    assert identify_languages(docs.limit(0), model).collect() == []


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark):
    tied_df = create_small_table(spark, [("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    for train_df, expected in ((tied_df, ("a", 0.5)), (tied_df.limit(0), ("und", 0.0))):
        assert (
            identify_languages(tied_df, train_language_model(train_df))
            .select("lang_pred", "score")
            .first()
            == expected
        )


def test_query_is_accurate_on_held_out_documents(spark, sample_data):
    rows = (
        queries.document_languages(spark, sample_data)
        .join(read_documents(spark, sample_data), "doc_id")
        .collect()
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert (
        len(rows) == 1_000
        and 150 < len(is_correct) < 250
        and np.mean(is_correct) >= 0.98
    )
