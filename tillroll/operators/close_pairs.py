"""Similarity self-join for text collections too large for an all-pairs comparison.

Candidates are keys that share a MinHash LSH band of their character bigrams (Broder, 1997), filtered in the join to
those whose letter counts allow the minimum score. Every candidate is then scored exactly, so there are no false
positives. Equal keys always match; a true pair is missed only if it shares no band, which takes several scattered edits.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import explode_shard_ids, shard
from tillroll.operators.joins import Lookup
from tillroll.operators.small_groups import required_task_count
from tillroll.operators.subsequence import KeyBatch
from tillroll.workspace import checkpoint, checkpoint_with_metrics, task_count

LETTER_BITMAP_WORDS = 4
# Approximate bigram overlap between unrelated names drawn from the same vocabulary.
CHANCE_OVERLAP = 0.21
# Bucket sizes are estimated from a sample with this many keys per full tile. The estimates only affect tiling.
PROBES_PER_TILE = 50


def choose_lsh_bands(num_keys: int, overlap: float, recall: float) -> tuple[int, int]:
    """Return the band count and band size that match keys with this bigram ``overlap`` with probability ``recall``.

    The band size grows with the number of keys, so that a key has about one random collision per band. The band count
    then grows to maintain recall.
    """
    band_size = max(4, math.ceil(math.log(max(num_keys, 1), 1 / CHANCE_OVERLAP)))
    return math.ceil(math.log1p(-recall) / math.log1p(-(overlap**band_size))), band_size


def find_similar_pairs(
    texts: DataFrame,
    min_score: int = 90,
    overlap: float = 0.7,
    recall: float = 0.99,
    tile_keys: int = 2_000,
) -> DataFrame:
    """Find similar pairs among distinct (``text``, ``key``) rows, as ``text``, a smaller ``match`` and their ``score``.

    Empty keys are ignored. The default ``overlap`` and ``recall`` for ``choose_lsh_bands`` suit scores of 90 and above.
    A bucket with more than ``tile_keys`` keys, or a key with more than that many texts, is tiled across tasks.
    """
    texts, metrics = checkpoint_with_metrics(
        texts.filter("key <> ''"), texts=F.count("*")
    )
    num_tasks = task_count(texts.sparkSession, metrics["texts"], 1_000, 50_000)
    keys = texts.groupBy("key").agg(F.count("*").alias("texts")).repartition(num_tasks)
    num_bands, band_size = choose_lsh_bands(metrics["texts"], overlap, recall)
    sketched = keys.withColumn("sketch", _sketch("key", num_bands, band_size))
    keys = checkpoint(
        sketched.select(
            F.monotonically_increasing_id().alias("id"), "key", "texts", "sketch.*"
        )
    )

    key_lookup = Lookup.of(keys.select("id", "key"), "id")
    candidates = _candidate_pairs(
        keys,
        min_score,
        tile_keys,
        max(num_tasks, required_task_count(keys, metrics["texts"] * num_bands)),
    )
    candidates = key_lookup.renamed(id="other_id", key="other_key").join(
        key_lookup.join(checkpoint(candidates))
    )
    candidates = candidates.select("key", "other_key")
    fuzzy_matches = candidates.withColumn(
        "score", _similarity_score("key", "other_key")
    ).filter(F.col("score") >= min_score)
    exact_matches = keys.filter("texts > 1").select(
        "key", F.col("key").alias("other_key"), F.lit(100).alias("score")
    )
    hot_keys = keys.select(
        "key", F.ceil(F.col("texts") / tile_keys).alias("shards")
    ).filter("shards > 1")
    return _expand_key_pairs(
        checkpoint(fuzzy_matches.union(exact_matches)),
        texts,
        Lookup.of(hot_keys, "key"),
        num_tasks,
    )


def _expand_key_pairs(
    key_pairs: DataFrame, texts: DataFrame, hot_keys: Lookup, num_tasks: int
) -> DataFrame:
    """Expand key pairs into text pairs. Texts are joined as arrays, and each tile is a pair of such arrays."""

    def with_shard(
        df: DataFrame, key_col: str, shard_col: str, shard_id: Column
    ) -> DataFrame:
        return (
            hot_keys.renamed(key=key_col)
            .join(df)
            .fillna({"shards": 1})
            .withColumn(shard_col, shard_id)
            .drop("shards")
        )

    row_shard = shard("text", F.col("shards"))
    all_shards = explode_shard_ids(F.col("shards"))
    texts_by_key = (
        with_shard(texts, "key", "row", row_shard)
        .groupBy("key", "row")
        .agg(F.collect_list("text").alias("texts"))
    )
    texts_by_key = Lookup.of(texts_by_key, "key", "row")
    tiles = with_shard(
        with_shard(key_pairs, "key", "row", all_shards),
        "other_key",
        "column",
        all_shards,
    )
    if not hot_keys.is_empty:
        tiles = tiles.repartition(
            max(num_tasks, texts.sparkSession.sparkContext.defaultParallelism)
        )
    return (
        texts_by_key.renamed(key="other_key", row="column", texts="other_texts")
        .join(texts_by_key.join(tiles))
        .withColumn("text", F.explode("texts"))
        .withColumn("other_text", F.explode("other_texts"))
        .filter("key <> other_key OR text > other_text")
        .selectExpr(
            "greatest(text, other_text) AS text",
            "least(text, other_text) AS match",
            "score",
        )
    )


def _candidate_pairs(
    keys: DataFrame, min_score: int, tile_keys: int, num_tasks: int
) -> DataFrame:
    """Return the distinct pairs of key IDs that share an LSH bucket and pass the letter-count filter.

    Each key is shuffled once per band, so its text is left out, and both sides of the join reuse the same shuffle.
    """
    bitmap_cols = [f"tally_{word}" for word in range(LETTER_BITMAP_WORDS)]
    left_cols = ["id", "length", *bitmap_cols]
    right_cols = [F.col(name).alias(f"other_{name}") for name in left_cols]
    min_edits = sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}")))
        for name in bitmap_cols
    )
    min_edits = F.greatest(min_edits, F.abs(F.col("length") - F.col("other_length")))
    can_match = min_edits * 200 <= (F.col("length") + F.col("other_length")) * (
        201 - 2 * min_score
    )

    def join_candidates(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        joined = left.join(right.hint("merge"), on)
        return joined.filter((F.col("id") > F.col("other_id")) & can_match).select(
            "id", "other_id"
        )

    bucket = F.explode("buckets").alias("bucket")
    entries = keys.select(
        "id",
        F.length("key").cast("bigint").alias("length"),
        *(F.col("tally")[word].alias(name) for word, name in enumerate(bitmap_cols)),
        bucket,
    )
    sample_interval = max(1, tile_keys // PROBES_PER_TILE)
    sampled_buckets = (
        keys.filter(shard("key", sample_interval) == 0).select(bucket).groupBy("bucket")
    )
    shard_counts = sampled_buckets.agg(
        F.ceil(F.count("*") * sample_interval / tile_keys).alias("shards")
    )
    hot_buckets = Lookup.of(shard_counts.filter("shards > 1"), "bucket")

    untiled = (
        entries if hot_buckets.is_empty else hot_buckets.join(entries, "left_anti")
    ).repartition(num_tasks, "bucket")
    pairs = join_candidates(untiled, untiled.select("bucket", *right_cols), ["bucket"])
    if not hot_buckets.is_empty:
        entries = hot_buckets.join(entries, "inner")
        tile_cols = ["bucket", "row", "column"]
        row_shard = shard("id", F.col("shards"))
        all_shards = explode_shard_ids(F.col("shards"))
        left = entries.select(
            "bucket", row_shard.alias("row"), all_shards.alias("column"), *left_cols
        )
        right = entries.select(
            "bucket", all_shards.alias("row"), row_shard.alias("column"), *right_cols
        )
        pairs = pairs.union(
            join_candidates(
                left.repartition(num_tasks, *tile_cols),
                right.repartition(num_tasks, *tile_cols),
                tile_cols,
            )
        )
    return pairs.distinct()


def _sketch(key_col: str, num_bands: int, band_size: int) -> Column:
    """Compute a key's LSH ``buckets`` and ``tally``, a unary letter-count bitmap in which an edit flips at most one bit."""

    @F.arrow_udf("buckets array<bigint>, tally array<bigint>")
    def sketch(keys: pa.Array) -> pa.Array:
        padded = KeyBatch([f" {text} " for text in keys.to_pylist()])
        code_points = padded.code_points.astype(np.uint64)
        bigrams = (code_points << 21) | np.roll(code_points, -1)
        bigrams[padded.starts + padded.lengths - 1] = bigrams[padded.starts]
        unique_bigrams, inverse = np.unique(bigrams, return_inverse=True)

        buckets = np.tile(np.arange(num_bands, dtype=np.uint64), (len(keys), 1))
        for index, seed in enumerate(
            _splitmix64(np.arange(1, num_bands * band_size + 1, dtype=np.uint64))
        ):
            min_hashes = np.minimum.reduceat(
                _splitmix64(unique_bigrams ^ seed)[inverse], padded.starts
            )
            buckets[:, index % num_bands] = _splitmix64(
                buckets[:, index % num_bands] ^ min_hashes
            )

        unary_counts = padded.letter_counts(8 * LETTER_BITMAP_WORDS)[
            :, :, None
        ] > np.arange(8)
        return pa.StructArray.from_arrays(
            [
                _to_list_array(buckets.ravel(), num_bands),
                _to_list_array(np.packbits(unary_counts.ravel()), LETTER_BITMAP_WORDS),
            ],
            ["buckets", "tally"],
        )

    return sketch(key_col)


def _similarity_score(key_col: str, other_key_col: str) -> Column:
    @F.arrow_udf("int")
    def score(keys: pa.Array, other_keys: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays([keys, other_keys]).dictionary_encode()
        return pa.array(
            KeyBatch(encoded.dictionary.to_pylist()).scores(
                *np.split(encoded.indices.to_numpy(), 2)
            )
        )

    # Mark the UDF nondeterministic, or the optimiser would inline it into the score filter and score every pair twice.
    return score.asNondeterministic()(key_col, other_key_col)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 bit mixer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _to_list_array(values: np.ndarray, width: int) -> pa.ListArray:
    values = values.view(np.int64)
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, width, dtype=np.int32), values
    )
