"""Left joins to a large lookup table that few fact rows match. Rows that cannot match are never shuffled."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.general import null_as_false, all_not_null
from tillroll.operators.joins import Lookup, broadcast_limit, estimate_row_bytes

# Size of the broadcast Bloom filter, in 64-bit words. It stays effective up to about ten million keys.
FILTER_WORDS = 2**20
BITS_PER_KEY = 3
# Lookup rows are bucketed by frequency on a log scale, so any lookup has at most a few hundred levels.
LEVELS_PER_DOUBLING = 4


def join_present(lookup: Lookup, facts: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Run ``lookup.join``, optimised for facts whose join key is often null."""
    if lookup.is_broadcast or lookup.null_safe:
        return lookup.join(facts, key_counts=key_counts)
    has_key = all_not_null(*lookup.keys)
    return _join_matching_facts(has_key, lookup, facts, key_counts.filter(has_key))


def join_rare(
    lookup: Lookup, facts: DataFrame, key_counts: DataFrame, uses: str | None = None
) -> DataFrame:
    """Run ``lookup.join`` with a fixed-size Bloom filter as a prefilter, for a lookup with few of the facts' keys.

    ``uses`` optionally names a lookup column with the number of facts that match each row. As many of the most
    frequent rows as fit are then broadcast, so their facts also avoid the shuffle.
    """
    if lookup.is_broadcast:
        return lookup.join(facts, key_counts=key_counts)
    hot_lookup, cold_rows = (
        (None, lookup.rows) if uses is None else _split_by_frequency(lookup, uses)
    )
    matchable = (
        cold_rows if lookup.null_safe else cold_rows.filter(all_not_null(*lookup.keys))
    )
    candidates, non_candidates = split_by_bloom_filter(
        facts, build_bloom_filter(matchable, *lookup.keys), *lookup.keys
    )
    unshuffled = (
        non_candidates if hot_lookup is None else hot_lookup.join(non_candidates)
    )
    # Some hot keys pass the filter as false positives, so join the candidates to the full lookup.
    return lookup.join(candidates, key_counts=key_counts).unionByName(
        unshuffled, allowMissingColumns=True
    )


def build_bloom_filter(rows: DataFrame, *keys: str) -> DataFrame:
    """Build a Bloom filter over the keys of ``rows``, with one row per non-zero 64-bit word."""
    word_index, bitmask = _bloom_position(*keys)
    return rows.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))


def split_by_bloom_filter(
    facts: DataFrame, words: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split facts into possible matches and definite misses, using the ``words`` from ``build_bloom_filter``.

    Rows with equal keys always end up on the same side.
    """
    word_index, bitmask = _bloom_position(*keys)
    probed = facts.join(F.broadcast(words), word_index == F.col("_word"), "left")
    may_match = null_as_false(F.col("_bits").bitwiseAND(bitmask) == bitmask)
    return probed.filter(may_match).drop("_word", "_bits"), probed.filter(
        ~may_match
    ).drop("_word", "_bits")


def _split_by_frequency(lookup: Lookup, uses: str) -> tuple[Lookup | None, DataFrame]:
    """Return a lookup of the most frequent rows that fit the broadcast limit (or None), and the remaining rows."""
    rows = lookup.rows
    max_bytes = broadcast_limit(lookup.rows.sparkSession)
    level = F.zeroifnull(F.floor(F.log2(uses) * LEVELS_PER_DOUBLING))
    level_sizes = (
        rows.groupBy(level).agg(F.sum(estimate_row_bytes(rows))).collect()
        if max_bytes > 0
        else []
    )
    min_level, total_bytes = None, 0
    for current_level, level_bytes in sorted(level_sizes, reverse=True):
        if total_bytes + level_bytes > max_bytes:
            break
        min_level = current_level
        total_bytes = total_bytes + level_bytes
    if min_level is None:
        return None, rows
    return replace(
        lookup, rows=rows.filter(level >= min_level), size=total_bytes
    ), rows.filter(level < min_level)


def _bloom_position(*keys: str) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its bitmask within that word."""
    key_hash, bitmask = F.xxhash64(*keys), F.lit(0)
    for i in range(BITS_PER_KEY):
        bit_index = F.pmod(F.shiftright(key_hash, 40 + 6 * i), 64).cast("int")
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    return F.pmod(key_hash, FILTER_WORDS), bitmask


def _join_matching_facts(
    may_match: Column, lookup: Lookup, facts: DataFrame, key_counts: DataFrame
) -> DataFrame:
    """Join only the facts that may match, then union the rest. A second scan is cheaper than shuffling them all."""
    joined = lookup.join(facts.filter(may_match), key_counts=key_counts)
    return joined.unionByName(facts.filter(~may_match), allowMissingColumns=True)
