"""An incrementally maintained table of cleaned lines. Merges add new lines and restate those whose outcome changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cleaning.lines import clean
from tillroll.cleaning.normalize import add_quality_flags, split_timestamp
from tillroll.cleaning.reconciliation import Reconciliation
from tillroll.cleaning.variants import (
    PAIR_KEY_COLUMNS,
    PAIR_TOTAL_COLUMNS,
    merge_pair_totals,
    aggregate_pair_totals,
)
from tillroll.functions.text import fix_spelling, is_upper_case
from tillroll.operators.joins import Lookup
from tillroll.plans.feed import message_ids, empty_messages, filter_new_messages
from tillroll.schemas import CLEANED_LINE_TYPES, RAW_LINE_TYPES
from tillroll.settings import TEXT_RULES, TextRules
from tillroll.sources.batches import BatchLog, latest_per_key
from tillroll.workspace import checkpoint, run_concurrently

OUTCOME_TYPE = "struct<description: string, issue_category: string>"
TEXT_COLUMN = "repaired_description"
CLUSTERING_KEYS = {
    "lines": "stock_code",
    "pairs": "stock_code",
    "replaced": "stock_code",
    "reveals": TEXT_COLUMN,
    "uses": TEXT_COLUMN,
}


class CleanedTable:
    """A table of cleaned lines that always matches a full recompute over all data merged so far.

    New quantities can change a stock code's canonical description, and a new conflict can flag a description under
    every code. Both are determined from stored aggregates rather than historical lines, and a merge reads only the
    aggregates for the codes and descriptions it affects:

    - ``pairs``: the totals and outcome for each (stock code, description) pair.
    - ``reveals``: the number of pairs that identify each description as a staff note, stored as additive deltas.
    - ``uses``: the stock codes under which each potential staff note has appeared.

    Updates are keyed by stock code: a merge appends the new ``lines`` and rewrites the lines of every code with a
    changed outcome. It records those codes in ``replaced``, which supersedes their lines in earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        description_rules: DataFrame,
        rules: TextRules = TEXT_RULES,
    ):
        self.log = BatchLog(
            spark,
            root,
            keys=CLUSTERING_KEYS,
            completions={"lines": _restore_derived_columns},
        )
        self.description_rules = description_rules
        self.rules = rules

    def create(self, lines: DataFrame) -> None:
        """Clean the ledger lines and store them as batch 0, unless the table already exists."""
        if self.log.has(0):
            return
        reconciliation = Reconciliation.of(lines, self.description_rules, self.rules)
        initial_lines = lines.withColumn("message_id", F.lit(None).cast("bigint"))
        self.log.commit(
            0,
            lines=_drop_derived_columns(
                _init_first_stored(initial_lines, reconciliation)
            ),
            messages=empty_messages(self.log),
            **_build_summary_tables(checkpoint(reconciliation.mapping)),
        )

    def merge(self, feed: DataFrame) -> None:
        """Merge lines from the feed, skipping messages that have already been processed."""
        messages = filter_new_messages(feed, self.log)
        if messages is None:
            return
        new_totals = checkpoint(aggregate_pair_totals(messages, self.rules))
        old_pairs = self._pairs_of(
            new_totals.select("stock_code").union(self._bystanders(new_totals))
        )
        reconciliation = self._reconciled(old_pairs, new_totals)
        new_pairs = checkpoint(reconciliation.mapping)
        changed_codes = checkpoint(_changed_codes(old_pairs, new_pairs))
        new_lines, old_lines = run_concurrently(
            self.log.spark,
            lambda: _init_first_stored(messages, reconciliation),
            lambda: _exclude_replaced(
                self.log.fetch("lines", changed_codes),
                self.log.fetch("replaced", changed_codes),
                old_pairs,
            ),
        )
        self.log.commit(
            self.log.last_batch() + 1,
            lines=_drop_derived_columns(
                new_lines.unionByName(_restate_lines(old_lines, reconciliation))
            ),
            pairs=new_pairs,
            reveals=_sum_note_evidence(
                _note_evidence_deltas(new_pairs), _note_evidence_deltas(old_pairs, -1)
            ).filter("reveals <> 0"),
            uses=_text_usages(new_pairs).subtract(_text_usages(old_pairs)),
            replaced=changed_codes,
            messages=message_ids(messages),
        )

    def read(self) -> DataFrame:
        """Return the cleaned lines with a ``restated`` flag and, for lines from the feed, their ``message_id``."""
        return self._current().drop("first_stored")

    def compact(self) -> None:
        """Rewrite the table without superseded lines, so that reads are a plain scan again."""
        summaries = _build_summary_tables(
            checkpoint(latest_per_key(self.log.read("pairs"), PAIR_KEY_COLUMNS))
        )
        messages = message_ids(self.log.read("messages"))
        self.log.snapshot(
            lines=_drop_derived_columns(self._current()), messages=messages, **summaries
        )

    def _current(self) -> DataFrame:
        if self.log.batch_count() == 1:
            return self.log.read("lines").drop("batch")
        return _exclude_replaced(
            self.log.read("lines"), self.log.read("replaced"), self.log.read("pairs")
        )

    def _pairs_of(self, stock_codes: DataFrame) -> DataFrame:
        return checkpoint(
            latest_per_key(self.log.fetch("pairs", stock_codes), PAIR_KEY_COLUMNS)
        )

    def _bystanders(self, new_totals: DataFrame) -> DataFrame:
        """Return the stock codes that use a description whose staff note status is changed by ``new_totals``."""
        old_pairs = self._pairs_of(new_totals)
        voted = Reconciliation(
            _add_pair_totals(old_pairs, new_totals), self.description_rules, self.rules
        ).voted
        deltas = checkpoint(
            _sum_note_evidence(
                _note_evidence_deltas(voted), _note_evidence_deltas(old_pairs, -1)
            )
            .filter("reveals <> 0")
            .toDF(TEXT_COLUMN, "change")
        )
        evidence = deltas.join(
            _sum_note_evidence(self.log.fetch("reveals", deltas)), TEXT_COLUMN, "left"
        ).fillna({"reveals": 0})
        return self.log.fetch(
            "uses", evidence.filter("reveals = 0 OR reveals + change = 0")
        ).select("stock_code")

    def _reconciled(
        self, old_pairs: DataFrame, new_totals: DataFrame
    ) -> Reconciliation:
        """Rerun reconciliation for the affected stock codes, accounting for staff notes identified by other codes."""
        totals = checkpoint(_add_pair_totals(old_pairs, new_totals))
        evidence = self.log.fetch(
            "reveals",
            totals.select(F.col("description").alias(TEXT_COLUMN)).filter(
                ~is_upper_case(TEXT_COLUMN)
            ),
        )
        known_notes = (
            _sum_note_evidence(evidence, _note_evidence_deltas(old_pairs, -1))
            .filter("reveals > 0")
            .select(TEXT_COLUMN)
        )
        return Reconciliation(
            totals, self.description_rules, self.rules, known_notes=known_notes
        )


def _drop_derived_columns(lines: DataFrame) -> DataFrame:
    """Drop derivable columns before storage. The description is kept only where it differs from the original."""
    raw_columns = [name for name in RAW_LINE_TYPES if name != "description"]
    description_override = F.when(
        ~F.col("description").eqNullSafe(F.col("orig_description")),
        F.struct("description"),
    )
    audit_columns = lines.drop(*CLEANED_LINE_TYPES).columns
    return lines.select(
        *raw_columns,
        "orig_description",
        description_override.alias("renamed"),
        "issue_category",
        *audit_columns,
    )


def _restore_derived_columns(essentials: DataFrame) -> DataFrame:
    """Rebuild full lines from the output of ``_drop_derived_columns``."""
    description = F.when(
        F.col("renamed").isNull(), F.col("orig_description")
    ).otherwise(F.col("renamed.description"))
    lines = essentials.withColumns(
        {
            "description": description,
            "issue_with_item": F.col("issue_category").isNotNull(),
        }
    )
    audit_columns = essentials.drop("renamed", *CLEANED_LINE_TYPES).columns
    return split_timestamp(add_quality_flags(lines)).select(
        *CLEANED_LINE_TYPES, *audit_columns
    )


def _add_pair_totals(old_pairs: DataFrame, new_totals: DataFrame) -> DataFrame:
    return merge_pair_totals(
        old_pairs.select(*PAIR_KEY_COLUMNS, *PAIR_TOTAL_COLUMNS).unionByName(new_totals)
    )


def _build_summary_tables(pairs: DataFrame) -> dict[str, DataFrame]:
    """Build the summary tables that accompany a full write of the lines."""
    empty_codes = pairs.select("stock_code").limit(0)
    return {
        "pairs": pairs,
        "reveals": _sum_note_evidence(_note_evidence_deltas(pairs)),
        "uses": _text_usages(pairs),
        "replaced": empty_codes,
    }


def _note_evidence_deltas(pairs: DataFrame, sign: int = 1) -> DataFrame:
    return pairs.filter("reveals_note").select(
        TEXT_COLUMN, F.lit(sign).alias("reveals")
    )


def _sum_note_evidence(
    deltas: DataFrame, other_deltas: DataFrame | None = None
) -> DataFrame:
    combined = (
        deltas
        if other_deltas is None
        else deltas.select(other_deltas.columns).union(other_deltas)
    )
    return combined.groupBy(TEXT_COLUMN).agg(F.sum("reveals").alias("reveals"))


def _text_usages(pairs: DataFrame) -> DataFrame:
    return pairs.filter(~is_upper_case(TEXT_COLUMN)).select(TEXT_COLUMN, "stock_code")


def _exclude_replaced(
    lines: DataFrame, replaced: DataFrame, key_counts: DataFrame
) -> DataFrame:
    """Filter out lines superseded by a later batch."""
    latest_replacements = replaced.groupBy("stock_code").agg(
        F.max("batch").alias("replaced_in")
    )
    joined = Lookup.of(latest_replacements, "stock_code", null_safe=True).join(
        lines, key_counts=key_counts
    )
    return joined.filter("replaced_in IS NULL OR batch >= replaced_in").drop(
        "replaced_in", "batch"
    )


def _changed_codes(old_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Return the stock codes with a pair whose final description or issue category differs between two mappings."""
    old_pairs, new_pairs = (
        mapping.select(
            F.struct(*PAIR_KEY_COLUMNS).alias("pair"),
            F.struct("final_description", "issue_category").alias(name),
        )
        for name, mapping in (("earlier", old_pairs), ("later", new_pairs))
    )
    return (
        old_pairs.join(new_pairs, "pair")
        .filter("earlier <> later")
        .select("pair.stock_code")
        .distinct()
    )


def _init_first_stored(lines: DataFrame, reconciliation: Reconciliation) -> DataFrame:
    """Clean new lines and add audit columns. ``first_stored`` is null until a restatement saves the first outcome."""
    audit_defaults = {
        "restated": F.lit(False),
        "first_stored": F.lit(None).cast(OUTCOME_TYPE),
    }
    return clean(lines, reconciliation, "message_id").withColumns(audit_defaults)


def _restate_lines(
    stored_lines: DataFrame, reconciliation: Reconciliation
) -> DataFrame:
    """Reapply reconciliation to stored lines, starting from their ``orig_description``."""
    outcome = F.struct("description", "issue_category")
    reset_lines = stored_lines.withColumns(
        {
            "first_stored": F.coalesce("first_stored", outcome),
            "description": fix_spelling("orig_description", reconciliation.rules),
        }
    )
    reconciled = add_quality_flags(
        reconciliation.apply(reset_lines.drop("issue_category"))
    )
    return reconciled.withColumn("restated", F.col("first_stored") != outcome)
