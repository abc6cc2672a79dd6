"""Exact top-k co-occurring items for every item, without materialising a row per pair per basket.

Items are partitioned into a few groups, and each pair of groups forms a tile. A tile receives its groups' items from
the baskets that span both groups, counts their pairs in memory and returns only the top ones. Each basket item is thus
shuffled at most once per group, regardless of basket size. Three sources of skew are handled, all without approximation:

- Two hot items (best sellers) can co-occur in more baskets than fit in a tile. Such pairs are counted separately, over
  slices of the baskets, and the partial counts are summed afterwards.
- A large basket is collected in chunks, which bounds the row size.
- The largest baskets, as many as the cost model justifies, skip pairwise counting. Each item has a bitmask of those
  that contain it, and two items' co-occurrence count in them is the number of bits their masks have in common.

Each item is encoded as a tag: an ID that follows name order, with one extra low bit that flags a hot item.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import shard
from tillroll.operators.joins import Lookup
from tillroll.operators.ordering import top_per_group
from tillroll.operators.pair_tiles import (
    COUNT_COLUMNS,
    BLOCK_SCHEMA,
    count_tile_pairs,
    partition_into_tiles,
    tile_count,
)
from tillroll.schemas import to_ddl
from tillroll.workspace import (
    checkpoint,
    store_with_metrics,
    create_small_table,
    task_count,
)

# monotonically_increasing_id puts the partition ID in bits 33 and up; a tag in a block fits this many partitions.
NUMBERING_TASKS = 2 ** (63 - 33 - 2)
# Bounds the size of an item in the collected arrays. Any remaining large baskets are counted in the tiles.
MAX_MASK_WORDS = 64
# An item is hot (a best seller) if its rows alone would fill this fraction of a group.
BEST_SELLER_LOAD = 0.125


def top_partners(
    basket_items: DataFrame,
    keep: int = 5,
    large_basket_size: int = 1_000,
    pairs_per_shard: int = 8_000_000,
) -> DataFrame:
    """Return each item's top ``partner`` rows by ``rank``, given non-null (``basket``, ``item``) rows, duplicates allowed.

    Partners are ranked by the number of ``shared`` baskets, then by name. ``item_baskets``, ``partner_baskets`` and
    ``all_baskets`` count the baskets containing the item, the partner and any item. ``pairs_per_shard`` sets the tile
    size: a tile holds at most roughly that many rows from each of its groups.
    """
    spark = basket_items.sparkSession
    size = F.col("count")
    large_baskets, metrics = store_with_metrics(
        basket_items.groupBy("basket").count(),
        lambda basket_sizes: checkpoint(basket_sizes.filter(size > large_basket_size)),
        baskets=F.count("*"),
        rows=F.sum(size),
        pairs=F.sum(size.cast("decimal(18,0)") * size),
    )
    masked_sizes = _select_baskets_to_mask(large_baskets, int(metrics["pairs"] or 0))
    rows = (metrics["rows"] or 0) - sum(masked_sizes.values())
    pairs = int(metrics["pairs"] or 0) - sum(
        basket_size**2 for basket_size in masked_sizes.values()
    )
    counter = _Counter.of(
        spark,
        rows,
        pairs,
        pairs_per_shard,
        keep,
        words=math.ceil(len(masked_sizes) / 64),
    )

    bit_positions = create_small_table(
        spark, zip(masked_sizes, range(len(masked_sizes))), large_baskets.schema
    ).toDF("basket", "bit")
    basket_metadata = large_baskets.select(
        "basket", *counter.cuts(size, large_basket_size)
    ).join(F.broadcast(bit_positions), "basket", "left")
    annotated_items = Lookup.of(basket_metadata, "basket").join(basket_items)

    item_lookup = _build_item_lookup(
        annotated_items, pairs_per_shard * BEST_SELLER_LOAD, counter
    )
    pair_counts = counter.partners(
        item_lookup.join(annotated_items.filter("bit IS NULL"))
    )
    if masked_sizes:
        pair_counts = pair_counts.union(
            _masked_partners(
                item_lookup.rows,
                len(masked_sizes),
                keep,
                large_basket_size,
                pairs_per_shard,
            )
        )
    return _decode_tags(counter.best(pair_counts), item_lookup.rows).withColumn(
        "all_baskets", F.lit(metrics["baskets"]).cast("bigint")
    )


def _select_baskets_to_mask(large_baskets: DataFrame, pairs: int) -> dict:
    """Return the size of each basket to mask, trading the pairs saved against the cost each mask word adds to the rest."""
    largest = large_baskets.orderBy(F.desc("count"), "basket").take(64 * MAX_MASK_WORDS)
    cumulative_savings = accumulate((size**2 for _, size in largest), initial=0)
    costs = [
        (pairs - saved_pairs) * (1 + math.ceil(num_masked / 64))
        for num_masked, saved_pairs in enumerate(cumulative_savings)
    ]
    return dict(largest[: costs.index(min(costs))])


@dataclass(frozen=True)
class _Counter:
    """Counts item co-occurrences over tiles formed from pairs of item groups. A task holds one tile at a time."""

    groups: int
    slices: int
    keep: int
    words: int

    @staticmethod
    def of(
        spark: SparkSession,
        rows: int,
        pairs: int,
        pairs_per_shard: int,
        keep: int,
        words: int = 0,
    ) -> "_Counter":
        """Use the fewest groups that give every task a tile that fits in memory. A tile never has more rows than pairs."""
        num_tasks = task_count(spark, pairs, pairs_per_shard / 3, 50 * pairs_per_shard)
        groups_for_parallelism = (math.sqrt(8 * num_tasks + 1) - 1) / 2
        groups_for_memory = min(
            rows / pairs_per_shard, math.sqrt(pairs / pairs_per_shard)
        )
        return _Counter(
            math.ceil(max(groups_for_parallelism, groups_for_memory)),
            max(num_tasks, math.ceil(rows / pairs_per_shard)),
            keep,
            words,
        )

    @property
    def tasks(self) -> int:
        return tile_count(self.groups)

    def cuts(self, size: Column, large_basket_size: int) -> tuple[Column, Column]:
        """Return the columns ``cuts``, a large basket's number of chunks, and ``cut``, the ID those chunks share.

        A chunked basket is sent to every tile, so only baskets that would reach most tiles anyway are chunked.
        """
        is_chunked = size > max(self.groups, large_basket_size)
        num_chunks = F.ceil(size / large_basket_size)
        basket_id = F.monotonically_increasing_id() + 1
        return F.when(is_chunked, num_chunks).alias("cuts"), F.when(
            is_chunked, basket_id
        ).alias("cut")

    def partners(self, basket_items: DataFrame) -> DataFrame:
        """Shuffle each basket's items to the tiles in which they co-occur, and count the pairs in each tile."""
        groups = self.groups
        keep = self.keep
        words = self.words

        def partition_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                blocks
                for batch in batches
                for blocks in partition_into_tiles(batch, groups, words)
            )

        def count_pairs(blocks: pa.Table) -> pa.Table:
            return count_tile_pairs(blocks, groups, keep, words)

        item_set = F.collect_set(F.struct("tag", "mask"))
        tags, masks = (
            (item_set.tag, F.flatten(item_set.mask))
            if words
            else (F.collect_set("tag"), F.array())
        )
        chunks = (
            basket_items.groupBy(
                "basket", "cut", shard("tag", F.col("cuts")).alias("chunk")
            )
            .agg(tags.alias("tags"), masks.cast("array<bigint>").alias("masks"))
            .select(
                F.zeroifnull("cut").alias("cut"),
                shard("basket", self.slices).alias("slice"),
                "tags",
                "masks",
            )
        )
        by_tile = (
            chunks.mapInArrow(partition_batches, BLOCK_SCHEMA)
            .repartitionById(self.tasks, "tile")
            .groupBy("tile")
        )
        return by_tile.applyInArrow(
            count_pairs, to_ddl(dict.fromkeys(COUNT_COLUMNS, "bigint"))
        )

    def best(self, pair_counts: DataFrame) -> DataFrame:
        """Return each tag's top partners, ranked from 1. Rank 0 is the self-pair, which holds the tag's basket count."""
        by_pair = pair_counts.repartition(self.tasks, "tag").groupBy(
            "tag", "partner_tag"
        )
        pair_totals = by_pair.agg((F.sum("counted") + F.max("masked")).alias("shared"))
        order_by = [
            F.col("tag") != F.col("partner_tag"),
            F.desc("shared"),
            "partner_tag",
        ]
        return checkpoint(
            top_per_group(pair_totals, ["tag"], order_by, self.keep + 1).withColumn(
                "rank", F.col("rank") - 1
            )
        )


def _build_item_lookup(
    basket_items: DataFrame, hot_item_threshold: float, counter: _Counter
) -> Lookup:
    """Build a lookup from each item to its ``tag`` and ``mask``."""
    is_hot = F.count_if(F.col("bit").isNull()) > hot_item_threshold
    mask_words = (
        F.expr(f"bit_or(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0))")
        for word in range(counter.words)
    )
    mask = F.array(*mask_words).cast("array<bigint>")
    items = basket_items.groupBy("item").agg(
        is_hot.cast("int").alias("sells_best"), mask.alias("mask")
    )
    sorted_items = items.repartitionByRange(
        min(counter.tasks, NUMBERING_TASKS), "item"
    ).sortWithinPartitions("item")
    tag = F.shiftleft(F.monotonically_increasing_id(), 1) + F.col("sells_best")
    return Lookup.of(sorted_items.select("item", tag.alias("tag"), "mask"), "item")


def _masked_partners(
    items: DataFrame, bits: int, keep: int, large_basket_size: int, pairs_per_shard: int
) -> DataFrame:
    """Return candidate partners from the masked baskets alone, including self-pairs, with a tile count of zero.

    Items with the same mask tie as such partners, so only the first few per mask can rank. The masked baskets are
    counted using only those items, and every item takes the candidates found for the first item with its mask.
    """
    masked_items = items.select("tag", "mask").filter(
        F.exists("mask", lambda word: word != 0)
    )
    top_per_mask = checkpoint(top_per_group(masked_items, ["mask"], ["tag"], keep + 1))
    basket_items = top_per_mask.withColumn(
        "basket", F.explode(F.sequence(F.lit(0), F.lit(bits - 1)))
    )
    basket_items = basket_items.filter(
        "getbit(mask[int(basket div 64)], basket % 64) = 1"
    )

    basket_sizes = basket_items.groupBy("basket").count().collect()
    rows = sum(size for _, size in basket_sizes)
    pairs = sum(size**2 for _, size in basket_sizes)
    counter = _Counter.of(items.sparkSession, rows, pairs, pairs_per_shard, keep)
    sizes_df = create_small_table(
        items.sparkSession, basket_sizes, "basket int, size bigint"
    )
    basket_items = basket_items.join(
        F.broadcast(
            sizes_df.select("basket", *counter.cuts(F.col("size"), large_basket_size))
        ),
        "basket",
    )

    # There are few masked baskets, so no item is hot here. Clear the hot flag and restore the original tags afterwards.
    unflagged_tag = F.col("tag") - F.col("tag") % 2
    top_pairs = counter.best(
        counter.partners(basket_items.withColumn("tag", unflagged_tag))
    ).toDF("leader", "first", "masked", "rank")
    representatives = top_per_mask.filter("rank = 1").select(
        unflagged_tag.alias("leader"), "mask"
    )
    partner_lookup = Lookup.of(
        top_per_mask.select(
            unflagged_tag.alias("first"), F.col("tag").alias("partner_tag")
        ),
        "first",
    )
    candidates = Lookup.of(
        partner_lookup.join(top_pairs.join(representatives, "leader")), "mask"
    ).join(masked_items, "inner")
    partners_with_self = F.when(
        F.col("rank") == 0, F.array("partner_tag", "tag")
    ).otherwise(F.array("partner_tag"))
    return candidates.select("tag", F.explode(partners_with_self), F.lit(0), "masked")


def _decode_tags(top_pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Replace the item and partner tags with their names and basket counts."""
    tag_lookup = Lookup.of(
        top_pairs.filter("rank = 0")
        .join(items, "tag")
        .selectExpr("tag", "item", "shared AS baskets"),
        "tag",
    )
    with_items = tag_lookup.renamed(baskets="item_baskets").join(
        top_pairs.filter("rank > 0")
    )
    with_partners = tag_lookup.renamed(
        tag="partner_tag", item="partner", baskets="partner_baskets"
    ).join(with_items)
    return with_partners.select(
        "item", "rank", "partner", "shared", "item_baskets", "partner_baskets"
    )
