"""String expressions for stock codes, product names and staff notes."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.general import as_column, first_match
from tillroll.settings import TEXT_RULES, TextRules

# Unicode whitespace, plus the separators U+001C to U+001F.
WHITE_SPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODE_POINTS))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Whitespace-only text becomes an empty string.

    Trimming by a character set decodes the whole string, so it is skipped when both ends are visible ASCII.
    """
    text = as_column(text)
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def normal_code(code: Column | str = "stock_code") -> Column:
    """Normalise a stock code by trimming and uppercasing it."""
    return F.upper(strip(code))


def fix_spelling(text: Column | str, rules: TextRules = TEXT_RULES) -> Column:
    """Apply the spelling fixes in order, replacing every occurrence, including inside words."""
    corrected = text = as_column(text)
    for typo, correction in rules.spelling_fixes:
        corrected = F.replace(corrected, F.lit(typo), F.lit(correction))
    if all(typo != typo.upper() for typo, _ in rules.spelling_fixes):
        # Fast path: most names are already uppercase, so they cannot contain any of the typos.
        return F.when(F.upper(text) == text, text).otherwise(corrected)
    return corrected


def is_upper_case(text: Column | str) -> Column:
    """Return whether the text has an uppercase character and no lowercase or titlecase ones, as product names do.

    Most names are plain ASCII and take a fast path that skips both regexes.
    """
    text = as_column(text)
    is_ascii_upper = (
        (text >= "A")
        & (text < "[")
        & (F.length(text) == F.octet_length(text))
        & (F.upper(text) == text)
    )
    return is_ascii_upper | (
        text.rlike(r"\p{IsUppercase}")
        & ~text.rlike(r"[\p{IsLowercase}\p{IsTitlecase}]")
    )


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Return whether the text contains any of ``substrings``."""
    return reduce(
        or_, (text.contains(substring) for substring in substrings), F.lit(False)
    )


def keyword_category(note: Column | str, rules: TextRules = TEXT_RULES) -> Column:
    """Return the first issue category with a keyword anywhere in the note, ignoring case."""
    note_lower = F.lower(note)
    cases = [
        (contains_any(note_lower, keywords), category)
        for category, keywords in rules.issue_keywords
    ]
    return first_match(cases, rules.fallback_category)


def words(text: Column | str) -> Column:
    """Tokenise the text into lowercase words, each a maximal run of letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def match_key(text: Column | str) -> Column:
    """Build a fuzzy-matching key of sorted lowercase words without punctuation.

    Code points 128 to 255 are removed rather than treated as letters or separators.
    """
    cleaned = F.regexp_replace(
        F.regexp_replace(text, r"[\x{80}-\x{FF}]", ""), r"[^\p{L}\p{N}_]+", " "
    )
    return F.array_join(F.sort_array(F.split(F.trim(F.lower(cleaned)), " ")), " ")
