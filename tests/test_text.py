"""Tests for the text column expressions, checked against Python's built-in string methods."""

import unicodedata

from pyspark.sql import functions as F

from tillroll.functions import text
from tillroll.settings import TextRules
from tillroll.workspace import create_small_table


def evaluate_on_texts(spark, column_fn, texts):
    df = create_small_table(spark, [(value,) for value in texts], "text string").select(
        "text", column_fn("text")
    )
    return dict(zip(*df.toArrow().to_pydict().values()))


def test_strip_matches_python_strip(spark):
    characters = [chr(code_point) for code_point in range(0x3100)]
    texts = [
        *characters,
        *(f"{char}a{char}b" for char in characters),
        *(f"a{char}{char}" for char in characters),
        "",
    ]
    assert evaluate_on_texts(spark, text.strip, [*texts, None]) == {
        **{value: value.strip() for value in texts},
        None: None,
    }


def test_is_upper_case_matches_python_isupper(spark):
    unicode_3_2_chars = [
        chr(code_point)
        for code_point in range(0x500)
        if unicodedata.ucd_3_2_0.category(chr(code_point)) != "Cn"
    ]
    texts = [
        *unicode_3_2_chars,
        *(f"A{char}" for char in unicode_3_2_chars),
        "",
        "??",
        "17",
        "Ⅷ",
        "3 MUGS",
        "Mug",
    ]
    assert evaluate_on_texts(spark, text.is_upper_case, texts) == {
        value: value.isupper() for value in texts
    }


def test_code_normalization_uses_full_unicode_case_mapping(spark):
    assert evaluate_on_texts(spark, text.normal_code, [" 10a\t", "5ß", "ﬁ1"]) == {
        " 10a\t": "10A",
        "5ß": "5SS",
        "ﬁ1": "FI1",
    }


def test_spelling_fixes_apply_inside_words_and_to_every_occurrence(spark):
    expected = {
        "Notebook No 5": "NOtebook NO 5",
        "MAT 30x30cm/40x40cm/45x45cm/60x30CM": "MAT 30X30CM/40X40CM/45X45CM/60X30CM",
        "TRADITIONAl TIN": "TRADITIONAL TIN",
        "not 60x60cm": "not 60x60cm",
    }
    assert evaluate_on_texts(spark, text.fix_spelling, expected) == expected


def test_custom_spelling_fixes_apply_to_uppercase_text(spark):
    rules = TextRules(spelling_fixes=(("S/", "SET OF "), ("OF 2", "OF TWO")))
    assert evaluate_on_texts(
        spark, lambda column: text.fix_spelling(column, rules), ["S/2 MUGS"]
    ) == {"S/2 MUGS": "SET OF TWO MUGS"}


def test_keyword_category_returns_first_matching_category(spark):
    expected = {
        "DAMAGED": "Damaged",
        "rustic jug": "Damaged",
        "damaged, credit": "Wrong Item",
        "wrong on amazon": "Online (?)",
        "ebay error": "Wrong Entry",
        "lost entry": "Missing from order",
        "wrongly lost": "Mix up",
        "found": "Unclassified",
        "": "Unclassified",
    }
    assert evaluate_on_texts(spark, text.keyword_category, expected) == expected


def test_match_keys_ignore_case_punctuation_and_word_order(spark):
    expected = {
        "Wet, DAMAGED!": "damaged wet",
        "b a b": "a b b",
        "café\u00a0au_lait": "cafau_lait",
        "Žlutý 12": "12 žlut",
        "??": "",
    }
    assert evaluate_on_texts(spark, text.match_key, expected) == expected


def test_words_tokenizes_on_non_letters(spark):
    actual = evaluate_on_texts(
        spark,
        lambda column: F.array_join(text.words(column), "|"),
        ["Re-count 12x Éclair", "17"],
    )
    assert actual == {"Re-count 12x Éclair": "re|count|x|éclair", "17": ""}
