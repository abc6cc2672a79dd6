"""Test per-section token counts against the offsets returned by the ``tokenizers`` library."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    add_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_tokens_by_field,
    count_tokens_by_line,
    count_tokens_by_span,
)
from tillroll.workspace import create_small_table

SPANS_SCHEMA = "doc_id int, text string, spans array<struct<start int, stop int>>"


def reference_token_counts(tokenizer, text, spans, rule):
    token_counts = Counter()
    crossing_counts = Counter()
    for start, end in tokenizer.encode(text).offsets:
        overlaps = {
            index: overlap
            for index, (span_start, span_end) in enumerate(spans)
            if (overlap := min(end, span_end) - max(start, span_start)) > 0
        }
        if overlaps:
            assigned_index = {
                "first": min(overlaps),
                "last": max(overlaps),
                "largest": max(overlaps, key=overlaps.get),
            }[rule]
            token_counts[assigned_index] += 1
            crossing_counts[assigned_index] += overlaps[assigned_index] < end - start
    return [
        (*span, token_counts[index], crossing_counts[index])
        for index, span in enumerate(spans)
    ]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_span_token_counts_match_reference(
    shuffling_spark, vocabulary, tokenizer, rule
):
    rng, rows = random.Random(1), []
    for doc_id in range(80):
        text = "".join(
            rng.choices(
                [" international", " the", "é", "🙂", "文", "\n\n", ", ", "s"],
                k=rng.randint(0, 25),
            )
        )
        boundaries = sorted(rng.choices(range(len(text) + 1), k=12))
        rows.append(
            (
                doc_id,
                text,
                [
                    span
                    for span in zip(boundaries, boundaries[1:])
                    if rng.random() < 0.8
                ],
            )
        )
    actual = collect_sorted_by_id(
        count_tokens_by_span(
            create_small_table(shuffling_spark, rows, SPANS_SCHEMA),
            vocabulary,
            "spans",
            rule=rule,
        )
    )
    assert [row.sections for row in actual] == [
        reference_token_counts(tokenizer, *row[1:], rule) for row in rows
    ]


@pytest.mark.parametrize(
    "rule, wanted",
    [("first", [1, 0, 0, 0]), ("largest", [0, 0, 1, 0]), ("last", [0, 0, 0, 1])],
)
def test_token_spanning_fields_is_counted_once(spark, vocabulary, rule, wanted):
    df = create_small_table(
        spark,
        [(" in", None, "ternation", "al")],
        "a string, b string, c string, d string",
    )
    result = count_tokens_by_field(
        df, vocabulary, df.columns, separator="", rule=rule
    ).first()
    assert (result.n_tokens, [section.n_tokens for section in result.sections]) == (
        1,
        wanted,
    )


def test_invalid_spans_are_clamped(spark, vocabulary):
    rows = [
        (0, "one two", [(-5, 3), None, (1, None), (2, 99), (0, 1)]),
        (1, "one", None),
        (2, None, [(0, 4)]),
    ]
    actual = collect_sorted_by_id(
        count_tokens_by_span(
            create_small_table(spark, rows, SPANS_SCHEMA), vocabulary, "spans"
        )
    )
    assert actual[0].sections == [
        (0, 3, 1, 0),
        (3, 3, 0, 0),
        (3, 3, 0, 0),
        (3, 7, 1, 0),
        (7, 7, 0, 0),
    ]
    assert [(row.n_tokens, row.sections) for row in actual[1:]] == [
        (1, []),
        (0, [(0, 0, 0, 0)]),
    ]


def test_per_line_counts_sum_to_document_total_for_edge_cases(
    spark, vocabulary, tokenizer
):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, (*EDGE_CASE_TEXTS, "a\n\n\nb")),
        "sections",
        "n_tokens",
    )
    for row in count_tokens_by_line(docs_df, vocabulary).collect():
        text = row.text or ""
        assert (
            "".join(text[line.char_start : line.char_end] for line in row.sections)
            == text
        )
        assert len(row.sections) == text[:-1].count("\n") + bool(text)
        assert (
            sum(line.n_tokens for line in row.sections)
            == row.n_tokens
            == len(tokenizer.encode(text))
        )
    assert count_tokens_by_line(docs_df.limit(0), vocabulary).collect() == []


def test_section_query_counts_sum_to_document_total(spark, small_data):
    totals_df = (
        queries.section_token_counts(spark, small_data)
        .groupBy("doc_id", "doc_tokens")
        .agg(F.sum("n_tokens"))
    )
    assert [
        doc_tokens - section_total
        for _, doc_tokens, section_total in totals_df.collect()
    ] == [0] * 200
