"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

import os
import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    add_conflicting_columns,
)
from tillroll.llm import bpe, queries
from tillroll.llm.tables import read_documents
from tillroll.workspace import create_small_table

EDGE_CASE_FRAGMENTS = [
    *"'''   \n\t\u00a0\u3000\x1c\x85stmdS1٣!é🙂",
    "re",
    "ve",
    "ll",
    "the",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map(
    "".join
)


@settings(deadline=None, max_examples=150)
@given(st.lists(edge_case_texts | st.text(), min_size=1, max_size=12))
def test_token_ids_match_reference_tokenizer(vocabulary, tokenizer, texts):
    token_ids = vocabulary.encode(pa.array(texts))
    assert token_ids.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(token_ids) == texts


def test_unicode_splitting_matches_reference_tokenizer(vocabulary, tokenizer):
    text = "".join(
        f"a{chr(codepoint)}1{chr(codepoint)}'s "
        for codepoint in range(0, 0x34000, 37)
        if not 0xD800 <= codepoint < 0xE000
    )
    assert vocabulary.encode(pa.array([text]))[0].as_py() == tokenizer.encode(text).ids


@pytest.mark.parametrize(
    "length",
    [bpe.SHORT_WORD_BYTES - 1, bpe.SHORT_WORD_BYTES, bpe.SHORT_WORD_BYTES + 1, 20_000],
)
def test_short_and_long_word_merges_match_reference_tokenizer(
    vocabulary, tokenizer, length
):
    words = [
        "".join(random.Random(length).choices("thean", k=length)),
        "a" * length,
        "-" * length,
    ]
    assert vocabulary.encode(pa.array(words)).to_pylist() == [
        tokenizer.encode(word).ids for word in words
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 260) | st.integers(50_250, 50_260), max_size=12))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    vocabulary, tokenizer, token_ids
):
    expected = tokenizer.decode(token_ids, skip_special_tokens=False)
    assert vocabulary.decode(pa.array([token_ids], pa.list_(pa.int32()))) == [expected]


def test_edge_case_texts_round_trip(shuffling_spark, vocabulary):
    docs = add_conflicting_columns(
        create_documents_df(shuffling_spark, EDGE_CASE_TEXTS * 3),
        "token_ids",
        "DECODED",
    )
    rows = collect_sorted_by_id(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))
    assert [row.decoded for row in rows] == [text or "" for text in EDGE_CASE_TEXTS * 3]
    assert rows[0].token_ids == [] and rows[0]["fields"] == "mine"
    assert bpe.round_trip(docs.limit(0), vocabulary).collect() == []


def test_handles_null_ids_and_invalid_utf8(spark, vocabulary):
    ids_df = create_small_table(
        spark,
        [(0, None), (1, [None, 64, -1, 10**9])],
        "doc_id int, token_ids array<int>",
    )
    assert [
        row.decoded for row in collect_sorted_by_id(bpe.decode(ids_df, vocabulary))
    ] == ["", "a"]
    # Synthetic input that is not valid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert (
        bpe.round_trip(invalid_utf8_df, vocabulary).select("decoded").first()[0]
        == "a\ufffdb"
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_query_returns_digests_for_every_document(spark, small_data, tokenizer):
    def build_expected_row(doc):
        token_ids = tokenizer.encode(doc.text).ids
        hash_inputs = (",".join(map(str, token_ids)), doc.text)
        return (
            doc.doc_id,
            len(token_ids),
            *(sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    expected = [
        build_expected_row(doc)
        for doc in collect_sorted_by_id(read_documents(spark, small_data))
    ]
    assert collect_sorted_by_id(queries.token_round_trip(spark, small_data)) == expected
