"""Arithmetic expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.general import as_column


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0. High-precision decimals would keep only six digits."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def signed_log(value: Column | str) -> Column:
    """Return ``sign(x) * ln(1 + |x|)``, which compresses both positive and negative heavy tails."""
    value = as_column(value).cast("double")
    return F.signum(value) * F.log1p(F.abs(value))


def shard(key: Column | str, num_shards: Column | int) -> Column:
    """Hash a key to one of ``num_shards`` shards, uniformly and deterministically."""
    return F.pmod(F.xxhash64(key), F.lit(num_shards)).cast("int")


def explode_shard_ids(num_shards: Column | int) -> Column:
    """Generate one row per shard ID."""
    return F.explode(F.sequence(F.lit(0), (F.lit(num_shards) - 1).cast("int")))
