"""Bounded sampling for model training. Samples are deterministic, regardless of row order or partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.general import as_column
from tillroll.operators.joins import Lookup
from tillroll.workspace import stage


def sample_by_key(
    df: DataFrame,
    key: str,
    num_keys: int,
    stratum: Column | str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows for up to ``num_keys`` distinct keys, split as evenly across strata as their sizes allow.

    A key's normalised hash times its stratum size estimates its rank within the stratum. Keys with a large estimated
    rank are filtered out before the sort, so only a small multiple of ``num_keys`` hashes per stratum need ranking.
    """
    stratum_hash = F.lit(0) if stratum is None else F.xxhash64(as_column(stratum))
    hashed = df.withColumns(
        {
            "_stratum": stratum_hash,
            "_lot": F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 1),
        }
    )
    key_hashes = stage(hashed.select("_stratum", "_lot").distinct())
    with_stratum_sizes = Lookup.of(
        key_hashes.groupBy("_stratum").count(), "_stratum"
    ).join(key_hashes)
    approx_rank = F.col("_lot") / 2.0**63 * F.col("count")
    sampled_keys = (
        with_stratum_sizes.filter(approx_rank < 2 * num_keys + 100)
        .orderBy(approx_rank, *key_hashes.columns)
        .limit(num_keys)
    )
    return (
        Lookup.of(sampled_keys, *key_hashes.columns)
        .join(hashed, "left_semi")
        .drop(*key_hashes.columns)
    )
