"""Exact top-k similarity self-join on text, with no minimum score required.

Without a global threshold nothing can be pruned up front, so a score lower bound (``floor``) is computed for each key:

1. Keys are sorted and scored against their neighbours. A key's k-th best local score is a lower bound on the scores of
   its final matches.
2. Keys are banded by length and range-partitioned into shards of bounded size. The lower bound limits how much a match
   can differ in length and character counts, so each key probes only the shards whose min/max statistics allow a match.
3. A target shard and a shard of its probes form a tile, which is searched by one task. Shared character counts give an
   upper bound on each pair's score, and only pairs that could reach the lower bound are scored. Each tile emits its top
   k matches per probe.

Keys with no close matches have weak lower bounds and probe most tiles, so the worst case is quadratic in the number of
distinct keys. That work is evenly distributed, and the candidate pairs are never materialized as rows.
"""

import math
from collections.abc import Iterator
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import explode_shard_ids, shard
from tillroll.operators.joins import Lookup
from tillroll.operators.ordering import top_per_group
from tillroll.operators.subsequence import KeyBatch
from tillroll.workspace import checkpoint, checkpoint_with_metrics, task_count

NEIGHBOURS = 512
BAND_RATIO = 1.25
COUNTED_LETTERS = f"{ascii_lowercase}{digits} "
MAX_BOUNDS_PER_CHUNK = 1_000_000


def find_best_matches(
    texts: DataFrame, top_k: int = 5, min_score: int = 0, chars_per_tile: int = 400_000
) -> DataFrame:
    """Return the top matches as ``text``, ``rank``, ``match`` and ``score``, given distinct ``text`` and ``key`` rows.

    Matches are ranked by score, then by text, and a text can match itself. Matches below ``min_score`` are skipped.
    ``chars_per_tile`` is a soft limit on the total key length on either side of a tile.
    """
    spark = texts.sparkSession
    texts = checkpoint(texts)
    # Texts with the same key have identical scores, so only the first top_k per key can appear in any result.
    candidates, metrics = checkpoint_with_metrics(
        top_per_group(texts, ["key"], ["text"], top_k),
        keys=F.count("*"),
        letters=F.sum(F.length("key") + 1),
    )
    total_chars = metrics["letters"] or 0

    def compute_lower_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_score_lower_bounds(batch, top_k) for batch in batches)

    def search(probes: pa.Table, targets: pa.Table) -> pa.Table:
        return _search_tile(probes, targets, top_k)

    partitioned = candidates.repartitionByRange(
        task_count(spark, metrics["keys"], 2_000, 500_000), "key"
    )
    probes = partitioned.sortWithinPartitions("key").mapInArrow(
        compute_lower_bounds, "key string, floor int"
    )
    probes = probes.withColumn("floor", F.greatest("floor", F.lit(min_score)))

    probe_shards = task_count(spark, total_chars, chars_per_tile / 20, chars_per_tile)
    target_shards = max(1, math.ceil(total_chars / chars_per_tile))
    tile_cols = ["band", "target_shard", "probe_shard"]
    num_partitions = task_count(spark, metrics["keys"] ** 2, 1e5, 1e10)
    # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
    grouped_probes, grouped_targets = (
        side.toDF(*side.columns)
        .repartition(num_partitions, *tile_cols)
        .groupBy(*tile_cols)
        for side in _assign_tiles(probes, candidates, probe_shards, target_shards)
    )
    tile_matches = grouped_probes.cogroup(grouped_targets).applyInArrow(
        search, "key string, match string, score int"
    )
    top_matches = top_per_group(
        tile_matches, ["key"], [F.desc("score"), "match"], top_k
    )
    return (
        Lookup.of(top_matches, "key")
        .join(texts, "inner")
        .select("text", "rank", "match", "score")
    )


def _length_band(length: Column) -> Column:
    return F.floor(F.log(BAND_RATIO, length + 1)).cast("int")


def _letter_counts() -> Column:
    key = F.col("key")
    return F.transform(
        F.split(F.lit(COUNTED_LETTERS), ""),
        lambda char: F.length(key) - F.length(F.replace(key, char)),
    )


def _assign_tiles(
    probes: DataFrame, targets: DataFrame, probe_shards: int, target_shards: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate each target across all probe shards, and each probe to the target shards that could hold a match."""
    length = F.length("key")
    partitioned = targets.withColumn("band", _length_band(length)).repartitionByRange(
        target_shards, "band", "key"
    )
    targets = checkpoint(partitioned.withColumn("target_shard", F.spark_partition_id()))
    shard_stats = (
        targets.select(
            "band",
            "target_shard",
            "key",
            F.posexplode(_letter_counts()).alias("letter", "count"),
        )
        .groupBy("band", "target_shard", "letter")
        .agg(
            F.min("count").alias("fewest"),
            F.max("count").alias("most"),
            F.max(length).alias("longest"),
        )
        .groupBy("band", "target_shard", "longest")
        .agg(
            F.sort_array(F.collect_list(F.struct("letter", "fewest", "most"))).alias(
                "ranges"
            )
        )
    )

    threshold = F.greatest(F.col("floor") - 0.5, F.lit(1e-9))
    min_length = F.floor(length * threshold / (200 - threshold))
    max_length = (length + 1) * (200 - threshold) / threshold
    bands = F.explode(F.sequence(_length_band(min_length), _length_band(max_length)))
    probes = probes.withColumn("counts", _letter_counts()).withColumn("band", bands)
    assignments = Lookup.of(shard_stats, "band").join(probes, "inner")
    # Surplus occurrences of a character in either key cannot be part of their common subsequence.
    gaps = F.zip_with(
        "counts",
        "ranges",
        lambda count, bounds: F.greatest(
            count - bounds.most, bounds.fewest - count, F.lit(0)
        ),
    )
    min_unmatched = F.aggregate(gaps, F.lit(0), lambda acc, gap: acc + gap).cast(
        "bigint"
    )
    assignments = assignments.filter(
        200 * min_unmatched
        <= (length.cast("bigint") + F.col("longest")) * (201 - 2 * F.col("floor"))
    )
    return (
        assignments.select(
            "band",
            "target_shard",
            shard("key", probe_shards).alias("probe_shard"),
            "key",
            "floor",
        ),
        targets.select(
            "band",
            "target_shard",
            explode_shard_ids(probe_shards).alias("probe_shard"),
            "key",
            "text",
        ),
    )


def _score_lower_bounds(batch: pa.RecordBatch, top_k: int) -> pa.RecordBatch:
    """Return each distinct key's k-th best score among its neighbours in a sorted batch."""
    keys = KeyBatch(batch["key"].to_pylist())
    lower_bounds = np.zeros(len(batch), np.int32)
    for neighbours in np.array_split(
        np.arange(len(batch)), len(batch) // NEIGHBOURS + 1
    ):
        if len(neighbours) >= top_k:
            for chunk, scores in keys.score_tables(neighbours, neighbours):
                lower_bounds[neighbours[chunk]] = np.sort(scores, kind="stable")[
                    :, -top_k
                ]
    return pa.record_batch({"key": batch["key"], "floor": lower_bounds}).filter(
        batch["rank"].to_numpy() == 1
    )


def _search_tile(probes: pa.Table, targets: pa.Table, top_k: int) -> pa.Table:
    """Return each probe's top matches within one tile, excluding scores below the probe's lower bound."""
    targets = targets.sort_by("text")
    keys = KeyBatch(probes["key"].to_pylist() + targets["key"].to_pylist())
    lower_bounds = probes["floor"].to_numpy()
    target_positions = len(probes) + np.arange(len(targets))
    results = [np.empty((3, 0), np.int64)]
    for chunk in np.array_split(
        np.arange(len(probes)), len(probes) * len(targets) // MAX_BOUNDS_PER_CHUNK + 1
    ):
        probe_idx, target_idx = np.nonzero(
            keys.score_bounds(chunk, target_positions) >= lower_bounds[chunk, None]
        )
        scores = keys.scores(chunk[probe_idx], target_positions[target_idx])
        top_idx = np.lexsort((-scores, probe_idx))[
            np.arange(len(probe_idx)) - np.searchsorted(probe_idx, probe_idx) < top_k
        ]
        results.append(
            np.stack([chunk[probe_idx[top_idx]], target_idx[top_idx], scores[top_idx]])
        )

    probe_idx, target_idx, scores = np.concatenate(results, axis=1)
    matches = {
        "key": probes["key"].take(probe_idx),
        "match": targets["text"].take(target_idx),
        "score": scores.astype(np.int32),
    }
    return pa.table(matches).filter(scores >= lower_bounds[probe_idx])
