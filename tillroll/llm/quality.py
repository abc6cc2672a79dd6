"""Quality filtering as a short-circuit cascade of rules, using only native Spark expressions.

Each rule is profiled on a sample to measure its cost and rejection rate. Rules are then evaluated in descending order
of rejections per unit of time, stopping at the first rule that a document fails. The order affects only the cost, never
which documents are kept. All metrics are computed per row, so no shuffle is needed.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.general import as_column, first_match, null_as_false
from tillroll.llm.columns import WORD_PATTERN, let, sanitize_text, word_count

SAMPLE_ROWS = 2_000
# The slowest timings are excluded from a rule's cost because they include compilation and garbage collection.
TIMING_TRIM_QUANTILE = 0.95

NON_SPACE_WHITESPACE = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
ALPHA_WORD_PATTERN = r"\p{L}\S*"


@dataclass(frozen=True)
class Rule:
    """A named condition under which a document is rejected. A null result is treated as false."""

    name: str
    rejects: Column


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its time per document and its rejection rate among the documents that reach it."""

    rule: Rule
    nanoseconds: float
    selectivity: float


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the standard rules, following Rae et al., "Scaling Language Models" (2021). Ratios are in %."""

    min_words: int = 50
    max_repeated_words: int = 50
    max_repeated_lines: int = 30
    free_repeated_lines: int = (
        2  # an absolute count, so a refrain or repeated heading does not penalise a short text
    )
    max_symbols_per_word: int = 10
    max_words_without_letter: int = 20
    max_capitals: int = 50
    min_word_length: int = 2
    max_word_length: int = 12


def measures(text: Column | str = "text") -> dict[str, Column]:
    """Return column expressions for the basic counts of a text, all 0 if it is null or blank.

    ``n_words`` and ``word_chars`` count words and their code points. ``n_symbols`` counts characters in ``SYMBOLS``.
    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a word trigram that occurs more than once.
    """
    text = sanitize_text(text)
    counts = {
        "n_words": word_count(text),
        "word_chars": F.length(F.replace(_normalize_whitespace(text), F.lit(" "))),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": let(
            _lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
        ),
        "n_repeat_words": let(
            F.array_remove(F.split(_normalize_whitespace(text), " "), ""),
            _words_in_repeated_ngrams,
        ),
    }
    return {name: count.cast("bigint") for name, count in counts.items()}


def _normalize_whitespace(text: Column) -> Column:
    for char in NON_SPACE_WHITESPACE:
        text = F.replace(text, F.lit(char), F.lit(" "))
    return text


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _words_in_repeated_ngrams(words: Column) -> Column:
    """Count words in repeated trigrams. Sort by a short hash to rule out most trigrams, then sort the rest by text."""

    def find_candidate_starts(hashes: Column) -> Column:
        def build_sort_key(word_hash: Column, start: Column) -> Column:
            second, third = (
                F.shiftleft(F.get(hashes, start + offset), offset) for offset in (1, 2)
            )
            # Spark sorts numeric arrays much faster when their elements are non-nullable.
            return F.zeroifnull(
                F.shiftleft(
                    word_hash.bitwiseXOR(second).bitwiseXOR(third), 32
                ).bitwiseOR(start)
            )

        keys = F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))), build_sort_key
        )
        colliding_keys = _filter_duplicated_values(
            keys, lambda key: F.shiftright(key, 32)
        )
        return F.transform(
            colliding_keys, lambda key: key.bitwiseAND(2**32 - 1).cast("int")
        )

    def build_trigram(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start + 1, 3), " ").alias("words"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(3))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    trigrams = F.transform(
        let(F.transform(words, lambda word: F.xxhash64(word)), find_candidate_starts),
        build_trigram,
    )
    return let(
        F.sort_array(
            _filter_duplicated_values(trigrams, lambda trigram: trigram.words).start
        ),
        count_covered_words,
    )


def _filter_duplicated_values(
    values: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the values whose key occurs more than once. ``key_fn`` must extract the values' leading sort key."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            matches_prev, matches_next = (
                key_fn(value) == key_fn(F.get(sorted_values, i + offset))
                for offset in (-1, 1)
            )
            return matches_prev | matches_next

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), keep_duplicates)


def build_base_rules(
    counts: Mapping[str, Column], thresholds: QualityThresholds = QualityThresholds()
) -> list[Rule]:
    """Build the two rules that all training text should pass, rejecting short texts and mostly repeated words."""
    return [
        Rule("too_short", counts["n_words"] < thresholds.min_words),
        Rule(
            "repeated_words",
            100 * counts["n_repeat_words"]
            > thresholds.max_repeated_words * counts["n_words"],
        ),
    ]


def build_standard_rules(
    text: Column | str = "text",
    counts: Mapping[str, Column] | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> list[Rule]:
    """Build the base rules plus common quality heuristics. Pass ``counts`` to reuse precomputed ``measures``."""
    counts = counts or measures(text)
    text = as_column(text)
    n_words = counts["n_words"]
    n_chars = counts["word_chars"]
    n_non_alpha_words = n_words - F.regexp_count(text, F.lit(ALPHA_WORD_PATTERN))
    excess_dup_lines = counts["n_dup_lines"] - thresholds.free_repeated_lines
    return [
        *build_base_rules(counts, thresholds),
        Rule(
            "repeated_lines",
            100 * excess_dup_lines
            > thresholds.max_repeated_lines * F.size(_lines(text)),
        ),
        Rule(
            "symbols",
            100 * counts["n_symbols"] > thresholds.max_symbols_per_word * n_words,
        ),
        Rule(
            "words_without_letter",
            100 * n_non_alpha_words > thresholds.max_words_without_letter * n_words,
        ),
        Rule(
            "capitals",
            F.regexp_count(text, F.lit(r"\p{Lu}"))
            > thresholds.max_capitals * n_chars / 100,
        ),
        Rule(
            "word_length",
            ~F.try_divide(n_chars, n_words).between(
                thresholds.min_word_length, thresholds.max_word_length
            ),
        ),
    ]


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule],
    key: Column | str = "doc_id",
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Order the rules by rejections per unit cost, measured on at most ``sample_rows`` documents sampled by ``key``.

    Each step greedily picks the best rule on the sampled documents not yet rejected, so a rule gets no credit for
    documents that an earlier one rejects. Rules that reject nothing come last, cheapest first. If there are no
    documents, the input order is preserved.
    """
    profiles = _profile_rules(docs, rules, key, sample_rows) if rules else []
    costs = [
        _trimmed_mean([timings[i] for timings, _ in profiles])
        for i in range(len(rules))
    ]
    remaining_docs, pending_rules, steps = (
        [rejected for _, rejected in profiles],
        list(range(len(rules))),
        [],
    )
    while pending_rules:
        rejection_rates = {
            i: (
                fmean(rejected[i] for rejected in remaining_docs)
                if remaining_docs
                else 0.0
            )
            for i in pending_rules
        }
        best = max(
            pending_rules, key=lambda i: (rejection_rates[i] / costs[i], -costs[i])
        )
        steps.append(CascadeStep(rules[best], costs[best], rejection_rates[best]))
        pending_rules.remove(best)
        remaining_docs = [rejected for rejected in remaining_docs if not rejected[best]]
    return steps


def _profile_rules(
    docs: DataFrame, rules: Sequence[Rule], key: Column | str, sample_rows: int
) -> list[tuple[list[int], list[int]]]:
    """Return each rule's executor time in nanoseconds and its rejection flag, for each sampled document."""
    sample = docs.filter(F.pmod(F.xxhash64(key), max(docs.count(), 1)) < sample_rows)
    nano_time = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast(
        "bigint"
    )
    readings = F.array(
        nano_time,
        *(
            value
            for rule in rules
            for value in (null_as_false(rule.rejects).cast("bigint"), nano_time)
        ),
    )
    profile_df = (
        sample.select(F.xxhash64(key).alias("lot"), readings.alias("readings"))
        .orderBy("lot")
        .limit(sample_rows)
    )
    return [
        ([end - start for start, end in zip(row[::2], row[2::2])], row[1::2])
        for _, row in profile_df.collect()
    ]


def _trimmed_mean(timings: list[int]) -> float:
    return max(
        1.0, fmean(sorted(timings)[: round(len(timings) * TIMING_TRIM_QUANTILE)] or [0])
    )


def apply_cascade(docs: DataFrame, steps: Sequence[CascadeStep]) -> DataFrame:
    """Add ``rejected_by``, the first rule that a document fails, and ``kept``, which is true if it fails none.

    Every row is evaluated independently, including duplicates. The standard rules treat null or empty text as too
    short. Existing columns with these names are replaced. Reuse one plan's steps for a reproducible ``rejected_by``.
    """
    first_failed = first_match(
        [(step.rule.rejects, step.rule.name) for step in steps]
    ).cast("string")
    return docs.withColumn("rejected_by", first_failed).withColumn(
        "kept", F.col("rejected_by").isNull()
    )


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] | None = None, key: Column | str = "doc_id"
) -> DataFrame:
    """Plan and apply a cascade of ``rules``, defaulting to the standard rules. Empty input gives an empty result."""
    return apply_cascade(
        docs,
        plan_cascade(docs, build_standard_rules() if rules is None else rules, key),
    )
