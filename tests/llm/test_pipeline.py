"""End-to-end pipeline tests on a corpus that exercises every stage, and on edge-case and empty tables."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    INSULTS,
    SYLLABLES,
    replace_random_words,
    prose,
    add_conflicting_columns,
)
from tillroll.workspace import create_small_table, stage


def write_corpus_tables(spark, path, documents, labels):
    create_small_table(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    create_small_table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_produces_expected_output(spark, tmp_path, tokenizer):
    rng, languages = random.Random(8), list(SYLLABLES)
    clean = [
        (i, prose(rng, 120, languages[i % 3]), languages[i % 3], "ab"[i % 2])
        for i in range(200)
    ]
    toxic = [
        (200 + i, replace_random_words(rng, prose(rng, 120), 4, INSULTS), "ka", "a")
        for i in range(60)
    ]
    unidentifiable = [
        (300, None, None, None),
        (301, "", "ka", "a"),
        (302, "12 34", "ka", "b"),
        (303, "文字", None, "b"),
    ]
    duplicates = [
        clean[0],
        (400, *clean[1][1:]),
        (401, replace_random_words(rng, clean[2][1], 1), None, "a"),
    ]
    valid_edge_cases = [
        (None, prose(rng, 120), None, "a"),
        (500, prose(rng, 120), "ka", "b"),
    ]
    rows = clean + toxic + unidentifiable + duplicates + valid_edge_cases
    labels = [(row[0], 0) for row in clean[:150]] + [(row[0], 1) for row in toxic[:45]]
    data_dir = write_corpus_tables(spark, tmp_path, rows, labels)

    docs = add_conflicting_columns(
        create_small_table(spark, rows, DOCUMENTS_SCHEMA),
        "score",
        "document",
        "copies",
        "size",
    )
    stage_outputs = {}
    for stage_name, stage_fn in corpus_pipeline.STAGES:
        result_df = stage(stage_fn(spark, docs, data_dir))
        assert result_df.dtypes == docs.dtypes or stage_name == "encoding"
        docs, stage_outputs[stage_name] = result_df, result_df.collect()

    def count_ids(records):
        return Counter(row[0] for row in records)

    assert count_ids(stage_outputs["toxicity"]) == count_ids(
        clean + unidentifiable + duplicates + valid_edge_cases
    )
    assert count_ids(stage_outputs["language"]) == count_ids(
        clean + duplicates + valid_edge_cases
    )
    assert count_ids(stage_outputs["near_duplicates"]) == count_ids(
        clean + valid_edge_cases
    )
    assert Counter(row.source for row in stage_outputs["mixing"]) == {"a": 67, "b": 135}
    expected = Counter(
        (row.doc_id, *tokenizer.encode(row.text).ids) for row in stage_outputs["mixing"]
    )
    assert (
        Counter(
            (row.doc_id, *row.token_ids)
            for row in stage_outputs["encoding"]
            if row.round_trips
        )
        == expected
    )


@pytest.mark.parametrize(
    "rows, left", [([], []), ([(None,) * 4, (1, "alone " * 50_000, None, None)], [1])]
)
def test_handles_empty_and_unlabelled_input(spark, tmp_path, rows, left):
    assert [
        row.doc_id
        for row in corpus_pipeline.run(
            spark, write_corpus_tables(spark, tmp_path, rows, [])
        ).collect()
    ] == left
