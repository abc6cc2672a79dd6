"""Skew-aware joins of fact tables to lookup tables of any size, and joins with cardinality validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tillroll.workspace import checkpoint, checkpoint_with_metrics

BROADCAST_SETTING = "spark.tillroll.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
SAMPLE_FRACTION = 0.01

# A key is hot if its fact rows alone would fill this fraction of a partition.
HOT_KEY_LOAD_FACTOR = 0.25
# Salts are hash-partitioned and can collide. Many small salt buckets balance better than a few large ones.
SALTS_PER_PARTITION = 64

# The sides of a join that must have unique keys, by cardinality.
UNIQUE_SIDES = {
    "one_to_one": ("left", "right"),
    "one_to_many": ("left",),
    "many_to_one": ("right",),
}


class CardinalityError(ValueError):
    """Raised when a table that must have unique keys contains a duplicate."""


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table of known size that can be joined to fact tables repeatedly.

    A lookup within ``spark.tillroll.broadcastBytes`` is broadcast, so the facts are not shuffled. A larger one uses a
    shuffle join in which the fact rows of each hot key, including null, are salted across many tasks.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    size: int
    null_safe: bool = False

    @classmethod
    def of(cls, df: DataFrame, *keys: str, null_safe: bool = False) -> Lookup:
        """Checkpoint ``df`` and estimate its size. With ``null_safe``, null keys match each other."""
        checkpointed, metrics = checkpoint_with_metrics(
            df, size=F.sum(estimate_row_bytes(df))
        )
        return cls(checkpointed, keys, metrics["size"] or 0, null_safe)

    @property
    def is_empty(self) -> bool:
        """Whether the lookup has no rows."""
        return self.size == 0

    @property
    def is_broadcast(self) -> bool:
        """Whether the lookup is small enough to broadcast."""
        return self.size <= broadcast_limit(self.rows.sparkSession)

    def renamed(self, **renames: str) -> Lookup:
        """Return a copy of the lookup with the given columns renamed."""
        keys = tuple(renames.get(key, key) for key in self.keys)
        return replace(self, rows=self.rows.withColumnsRenamed(renames), keys=keys)

    def join(
        self, facts: DataFrame, how: str = "left", key_counts: DataFrame | None = None
    ) -> DataFrame:
        """Join the lookup's non-key columns to ``facts``; ``how`` is left, inner, left_semi or left_anti.

        ``key_counts`` (the join keys and a ``line_count``) gives the approximate key distribution of the facts. It only
        affects salting, and is estimated from the facts if omitted.
        """
        if how not in ("left", "inner", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot be joined as {how!r}")
        if any(
            dict(facts.dtypes)[key] != dict(self.rows.dtypes)[key] for key in self.keys
        ):
            raise TypeError(
                f"the keys {self.keys} must have the same types on both sides"
            )

        key_aliases = {key: f"_lookup_{key}" for key in self.keys}
        join_conditions = [
            (
                F.col(key).eqNullSafe(F.col(alias))
                if self.null_safe
                else F.col(key) == F.col(alias)
            )
            for key, alias in key_aliases.items()
        ]
        if self.is_broadcast:
            lookup = F.broadcast(self.rows.withColumnsRenamed(key_aliases))
            return facts.join(lookup, join_conditions, how).drop(*key_aliases.values())

        num_partitions = int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        counts = (
            estimate_key_counts(facts, *self.keys) if key_counts is None else key_counts
        )
        facts, lookup = _salt_hot_keys(
            facts, self.rows, self.keys, counts, num_partitions
        )
        strategy = (
            "shuffle_hash"
            if self.size / num_partitions <= DEFAULT_BROADCAST_BYTES
            else "merge"
        )
        same_salt = F.col("_salt") == F.col("_lookup_salt")
        joined = facts.join(
            lookup.withColumnsRenamed(key_aliases).hint(strategy),
            [*join_conditions, same_salt],
            how,
        )
        return joined.drop(*key_aliases.values(), "_salt", "_lookup_salt")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookups in bytes, or a negative value if the session disables broadcasts."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_key_counts(facts: DataFrame, *keys: str) -> DataFrame:
    """Estimate the rows per key from a small, fixed-seed sample that is accurate enough to detect hot keys."""
    sampled = facts.select(*keys).sample(fraction=SAMPLE_FRACTION, seed=0)
    return sampled.withColumn("line_count", F.lit(1 / SAMPLE_FRACTION))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in a hash table: a fixed slot per field, plus the contents of variable-length fields."""
    size = F.lit(32 + 16 * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            size += F.zeroifnull(F.octet_length(F.to_json(field.name))) * 4
    return size


def _salt_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    num_partitions: int,
) -> tuple[DataFrame, DataFrame]:
    """Spread the fact rows of each hot key across several salts, and replicate its lookup rows for every salt.

    At most ``num_partitions / HOT_KEY_LOAD_FACTOR`` keys can be hot, which bounds the broadcast list of hot keys.

    The salt is derived from a fact row's input partition ID. This separates even exact duplicates, and a retried task
    assigns its rows the same salts.
    """
    key_hash = F.xxhash64(*keys)
    counts = key_counts.groupBy(key_hash.alias("_hot_key")).agg(
        F.sum("line_count").alias("facts")
    )
    key_loads = counts.withColumn(
        "load", F.col("facts") * num_partitions / counts.agg(F.sum("facts")).scalar()
    )
    hot_salt_count = (
        F.ceil(F.col("load") * SALTS_PER_PARTITION).cast("int").alias("_salts")
    )
    hot_keys = F.broadcast(
        checkpoint(
            key_loads.filter(F.col("load") > HOT_KEY_LOAD_FACTOR).select(
                "_hot_key", hot_salt_count
            )
        )
    )
    salt_count = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, name: str, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, key_hash == F.col("_hot_key"), "left")
            .withColumn(name, salt)
            .drop("_hot_key", "_salts")
        )

    return (
        with_salt(facts, "_salt", F.spark_partition_id() % salt_count),
        with_salt(
            lookup, "_lookup_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
        ),
    )


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``lookup_rows``. Nulls count as one key."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("lookup_rows"))
        .filter("lookup_rows > 1")
    )


def require_unique(df: DataFrame, *keys: str, name: str = "the table") -> None:
    """Raise ``CardinalityError`` if ``df`` contains a duplicate key."""
    for duplicate in find_duplicate_keys(df, *keys).take(1):
        key = ", ".join(f"{column}={duplicate[column]!r}" for column in keys)
        raise CardinalityError(f"{name} holds {key} {duplicate['lookup_rows']} times")


def checked_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    cardinality: str,
    how: str = "left",
) -> DataFrame:
    """Join two tables after validating that the join keys, matched or not, are unique on each "one" side.

    ``cardinality`` is one_to_one, one_to_many or many_to_one; ``how`` is left or inner.
    """
    if cardinality not in UNIQUE_SIDES:
        raise ValueError(
            f"cardinality must be one of {', '.join(UNIQUE_SIDES)}, not {cardinality!r}"
        )
    if cardinality == "many_to_one":
        lookup = Lookup.of(right, *keys)
        require_unique(lookup.rows, *keys, name="the right side")
        return lookup.join(left, how)
    for side in UNIQUE_SIDES[cardinality]:
        require_unique(
            left if side == "left" else right, *keys, name=f"the {side} side"
        )
    return left.join(right, list(keys), how)
