"""Test quality metrics against Python and SQL references, and the rule cascade's ordering and results."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.comparison import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    get_expected_result,
    create_documents_df,
    prose,
    add_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.quality import (
    Rule,
    CascadeStep,
    apply_cascade,
    evaluate_quality,
    measures,
    plan_cascade,
)
from tillroll.llm.tables import read_labels


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(2)
    fragments = ["a ", "b ", "a ", "é|", "\n", "\t", "\r\n", "\u00a0"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(300)),
    ]
    actual = collect_sorted_by_id(
        create_documents_df(spark, texts).withColumns(measures())
    )
    assert [row[2:] for row in actual] == [
        reference_quality_metrics(text or "") for text in texts
    ]


def test_low_quality_documents_are_rejected_by_expected_rule(spark):
    rng = random.Random(3)
    clean_text = prose(rng, 200)
    # Synthetic texts, keyed by the rule expected to reject them (None if the text should pass).
    cases = {
        None: clean_text + "\nrefrain" * 3,
        "too_short": prose(rng, 49),
        "repeated_words": " ".join([prose(rng, 30)] * 3),
        "repeated_lines": clean_text
        + "".join(f"\nmenu\n{prose(rng, 3)}" for _ in range(20)),
        "symbols": clean_text.replace(" ", "$ ", 30),
        "words_without_letter": f"{clean_text} {' '.join(map(str, range(100, 170)))}",
        "capitals": clean_text.upper(),
        "word_length": clean_text.replace(" ", "lalalalalala "),
    }
    results = collect_sorted_by_id(
        evaluate_quality(
            add_conflicting_columns(
                create_documents_df(spark, [*cases.values(), None, ""]),
                "kept",
                "lot",
                "readings",
            )
        )
    )
    assert [row.rejected_by for row in results] == [*cases, "too_short", "too_short"]
    assert [row.doc_id for row in results if row.kept] == [0]


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    docs_df = create_documents_df(spark, ["word " * 20_000] * 200)
    doc_id = F.col("doc_id")
    rules = [
        Rule("never", doc_id < 0),
        Rule("slow", (F.regexp_count("text", F.lit(r"\w+")) + doc_id) % 4 != 3),
        Rule("cheap", doc_id % 2 == 0),
        Rule(
            "slow and implied", (F.regexp_count("text", F.lit(r"\w")) + doc_id) % 4 == 0
        ),
    ]
    steps = plan_cascade(docs_df.repartition(2), rules)
    assert [step.rule.name for step in steps] == [
        "cheap",
        "slow",
        "never",
        "slow and implied",
    ]
    assert [step.selectivity for step in steps] == [0.5, 0.5, 0, 0]
    assert [step.rule.name for step in plan_cascade(docs_df.limit(0), rules)] == [
        rule.name for rule in rules
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = [
        Rule("all", F.col("doc_id") >= 0),
        Rule("fails", F.raise_error("text").isNull()),
    ]
    result_df = apply_cascade(
        create_documents_df(spark, ["x", "x"]),
        [CascadeStep(rule, 1, 1) for rule in rules],
    )
    assert [row.rejected_by for row in result_df.collect()] == ["all", "all"]
    assert evaluate_quality(create_documents_df(spark, ["x"]), []).first().kept
    assert evaluate_quality(create_documents_df(spark, [])).collect() == []


def test_quality_query_matches_reference_sql_and_labels(spark, sample_data):
    result_df = queries.quality_verdicts(spark, sample_data)
    assert_tables_equal(
        result_df.drop("kept"), get_expected_result("quality_measures", sample_data)
    )
    labelled_rows = (
        result_df.filter("n_words >= 50")
        .join(read_labels(spark, sample_data), "doc_id")
        .collect()
    )
    assert sum(row.kept == bool(row.quality) for row in labelled_rows) >= 0.99 * len(
        labelled_rows
    )
