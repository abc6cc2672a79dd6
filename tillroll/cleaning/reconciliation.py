"""Resolve one description per product and extract the order issues that staff entered in the description field.

1. Rank each stock code's descriptions by net quantity and replace placeholders (containing "check") with the winner.
2. For codes that still have multiple descriptions, treat those not in upper case as staff notes. Each note is
   categorised by keyword, and the category applies to that description under any code.
3. Re-rank those codes, since the placeholder quantities were reassigned, and map all descriptions to the new winner.
4. Apply override rules, which set the description for individual codes.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.cleaning.variants import (
    PAIR_KEY_COLUMNS,
    PAIR_TOTAL_COLUMNS,
    flag_excluded_variants,
    get_latest_overrides,
    aggregate_pair_totals,
    filter_variants,
)
from tillroll.functions.general import all_not_null
from tillroll.functions.lines import total
from tillroll.functions.text import is_upper_case, keyword_category
from tillroll.operators.groups import with_group_totals
from tillroll.operators.joins import Lookup
from tillroll.operators.sparse_joins import join_rare
from tillroll.settings import TEXT_RULES, TextRules
from tillroll.workspace import checkpoint_with_metrics


class Reconciliation:
    """Resolve the final description and issue category for each (stock code, description) pair in a ledger.

    ``pairs`` is the output of ``aggregate_pair_totals``. It is joined with the manually maintained rules and
    checkpointed, so all derived tables are built without rescanning the invoice lines. If ``pairs`` covers only a
    subset of stock codes, ``known_notes`` supplies the descriptions identified as staff notes under the other codes.
    """

    def __init__(
        self,
        pairs: DataFrame,
        description_rules: DataFrame,
        rules: TextRules = TEXT_RULES,
        known_notes: DataFrame | None = None,
    ):
        pairs_with_rules = flag_excluded_variants(pairs, description_rules).join(
            get_latest_overrides(description_rules), "stock_code", "left"
        )
        self.pairs, metrics = checkpoint_with_metrics(
            pairs_with_rules, count=F.count("*")
        )
        self.pair_count = metrics["count"]
        self.rules = rules
        self.known_notes = known_notes

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        description_rules: DataFrame,
        rules: TextRules = TEXT_RULES,
    ) -> Reconciliation:
        """Build a reconciliation from raw invoice lines in a single scan."""
        return cls(aggregate_pair_totals(lines, rules), description_rules, rules)

    @cached_property
    def voted(self) -> DataFrame:
        """All pairs with their repaired and final descriptions, ``still_conflicting`` and ``reveals_note``."""
        description = F.col("description")
        quantity = F.col("net_quantity")
        sort_key = F.when(
            all_not_null(*PAIR_KEY_COLUMNS),
            _vote_sort_key(quantity, F.col("barred"), description),
        )

        first_pass = self._per(
            "stock_code", self.pairs, texts=F.count(sort_key), leader=F.min(sort_key)
        )
        replacement = F.when(
            description.contains(self.rules.placeholder),
            _winning_description(F.col("leader")),
        )
        repaired = first_pass.withColumn(
            "repaired_description", F.coalesce(replacement, description)
        )

        # Repair only changes the top-ranked description's quantity, so the second pass compares it with the runner-up.
        is_top_ranked = F.col("repaired_description") == F.col("leader.text")
        second_pass = self._per(
            "stock_code",
            repaired,
            absorbed=F.sum(F.when(is_top_ranked, quantity)),
            rival=F.min(F.when(~is_top_ranked, sort_key)),
        )
        top_sort_key = F.least(
            _vote_sort_key(
                F.col("absorbed"), F.col("leader.barred"), F.col("leader.text")
            ),
            "rival",
        )
        resolved_description = F.when(
            description.isNotNull(), _winning_description(top_sort_key)
        )
        return second_pass.select(
            *PAIR_KEY_COLUMNS,
            *PAIR_TOTAL_COLUMNS,
            "texts",
            "repaired_description",
            F.col("rival").isNotNull().alias("still_conflicting"),
            (F.col("rival").isNotNull() & ~is_upper_case("repaired_description")).alias(
                "reveals_note"
            ),
            F.coalesce(
                "forced_description", resolved_description, "repaired_description"
            ).alias("final_description"),
        )

    @cached_property
    def notes(self) -> DataFrame:
        """The distinct staff notes, with columns ``description`` and ``issue_category``."""
        note_descriptions = self.voted.filter("reveals_note").select(
            F.col("repaired_description").alias("description")
        )
        return note_descriptions.distinct().withColumn(
            "issue_category", keyword_category("description", self.rules)
        )

    @cached_property
    def mapping(self) -> DataFrame:
        """All pairs, including null keys, with their repaired and final descriptions, issue category and totals."""
        repaired_col = "repaired_description"
        flagged = self._per(
            repaired_col, self.voted, here=F.max(F.when(F.col("reveals_note"), True))
        )
        is_note = F.col("here")
        if self.known_notes is not None:
            flagged = Lookup.of(
                self.known_notes.toDF(repaired_col).withColumn(
                    "elsewhere", F.lit(True)
                ),
                repaired_col,
            ).join(flagged)
            is_note |= F.col("elsewhere")
        category = F.when(is_note, keyword_category(repaired_col, self.rules)).alias(
            "issue_category"
        )
        return flagged.select(
            *PAIR_KEY_COLUMNS,
            repaired_col,
            "final_description",
            category,
            "reveals_note",
            *PAIR_TOTAL_COLUMNS,
        )

    @cached_property
    def corrections(self) -> Lookup:
        """A lookup of the pairs with a changed description or an issue category, with line counts in ``_lines``."""
        changed_pairs = self.mapping.filter(
            "NOT final_description <=> description OR issue_category IS NOT NULL"
        )
        lookup_rows = changed_pairs.select(
            *PAIR_KEY_COLUMNS,
            "final_description",
            "issue_category",
            F.col("line_count").alias("_lines"),
        )
        return Lookup.of(lookup_rows, *PAIR_KEY_COLUMNS, null_safe=True)

    def apply(self, normalized_lines: DataFrame) -> DataFrame:
        """Set the final ``description`` on normalised lines and add ``issue_category`` and ``issue_with_item``."""
        corrected = join_rare(
            self.corrections, normalized_lines, key_counts=self.pairs, uses="_lines"
        )
        return corrected.withColumns(
            {
                "description": F.coalesce("final_description", "description"),
                "issue_with_item": F.col("issue_category").isNotNull(),
            }
        ).drop("final_description", "_lines")

    def repaired_variants(self) -> DataFrame:
        """Return the variants of conflicting codes after placeholder repair, with the lines reassigned to each."""
        reassigned_lines = F.when(
            F.col("description") != F.col("repaired_description"), F.col("line_count")
        )
        return (
            filter_variants(self.voted)
            .filter("texts > 1")
            .groupBy("stock_code", "repaired_description")
            .agg(
                F.sum("net_quantity").alias("net_quantity"),
                total(reassigned_lines).alias("repaired_lines"),
                F.max("still_conflicting").alias("still_conflicting"),
            )
            .withColumnRenamed("repaired_description", "description")
        )

    def _per(
        self, group_key: str, pairs: DataFrame, **aggregations: Column
    ) -> DataFrame:
        return with_group_totals(pairs, group_key, self.pair_count, **aggregations)


def _vote_sort_key(
    quantity: Column, is_excluded: Column, description: Column
) -> Column:
    """Build a sort key whose minimum ranks first: highest quantity, then non-excluded, then by description."""
    return F.struct(
        F.bitwise_not(quantity).alias("place"),
        is_excluded.alias("barred"),
        description.alias("text"),
    )


def _winning_description(top_sort_key: Column) -> Column:
    """Return the top-ranked description, or null if it is excluded. There is no fallback to the runner-up."""
    return F.when(~top_sort_key["barred"], top_sort_key["text"])
