"""Connect the members of arbitrarily large groups under a pairwise predicate, without materializing pairs as rows.

Members are compared in tiles of bounded size. A tile tests only pairs that it has not yet connected, and emits at most
one link per member. A group that is too large for one tile takes two passes:

1. The group is hash-partitioned into blocks, and a few members, the anchors, are replicated to every block. Members
   connected to the same anchor share a component, so a large cluster of duplicates is found in linear time.
2. The largest such component is the group's core. Blocks of non-core members are compared with each other and with
   every core block, so every pair that may still be disconnected is tested. Core blocks are never compared with each
   other.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import offsets_to_segment_ids, slice_by_size, run_offsets
from tillroll.llm.batches import CHUNK_BYTES
from tillroll.operators.graphs import union_components
from tillroll.operators.joins import Lookup
from tillroll.workspace import stage

BLOCK_BYTES = 2_000_000
# Minimum size counted per member when sizing blocks. This limits a tile to a few million pairs.
MIN_MEMBER_BYTES = 2_000
MAX_ANCHORS = 8

TILE_KEY_COLUMNS = ("group", "left", "right")

# Takes member payloads and returns a vectorized predicate that tests whether pairs of row indices are linked.
PairPredicateFactory = Callable[
    [pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


def spanning_links(
    members: DataFrame,
    make_predicate: PairPredicateFactory,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return links (``node``, ``root``) with the same connected components as all matching pairs within each group.

    ``members`` needs bigint ``group`` and ``node`` columns, and a string or binary ``payload`` for the predicate.
    """
    members = stage(members.select("group", "node", "payload")).withColumn(
        "root", F.col("node")
    )
    total_bytes = F.sum(
        F.greatest(F.octet_length("payload"), F.lit(MIN_MEMBER_BYTES))
    ).alias("load")

    def count_blocks(size: Column) -> Column:
        return F.ceil(size / block_bytes).cast("int")

    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("members"), count_blocks(total_bytes).alias("blocks")
    )
    large_groups = Lookup.of(group_sizes.filter("blocks > 1"), "group")
    first_pass = _link_within_tiles(
        _assign_blocks_with_anchors(
            large_groups.join(members).fillna(1, ["members", "blocks"])
        ),
        make_predicate,
    )
    if large_groups.is_empty:
        return _links(first_pass)

    first_pass = stage(
        first_pass.withColumn("payload", F.when(F.col("returns"), F.col("payload")))
    )
    large_group_members = first_pass.filter("returns").select(*members.columns)
    component_sizes = large_group_members.groupBy("group", "root").agg(total_bytes)
    cores = component_sizes.groupBy("group").agg(
        F.max_by("root", "load").alias("core"),
        count_blocks(F.max("load")).alias("core_blocks"),
        count_blocks(F.sum("load") - F.max("load")).alias("loose_blocks"),
    )
    unresolved = Lookup.of(cores.filter("loose_blocks > 0"), "group").join(
        large_group_members, "inner"
    )
    return _links(first_pass).union(
        _links(
            _link_within_tiles(_assign_tiles_around_core(unresolved), make_predicate)
        )
    )


def _links(members: DataFrame) -> DataFrame:
    return members.filter("node <> root").select("node", "root")


def _lot(num_buckets: Column | str, salt: str) -> Column:
    return F.pmod(F.xxhash64("node", "payload", F.lit(salt)), num_buckets)


def _assign_blocks_with_anchors(members: DataFrame) -> DataFrame:
    """Hash each member to a block and replicate anchors to all blocks. Anchors fill at most a quarter of a block."""
    is_anchor = _lot("members", "anchor") < F.least(
        F.lit(MAX_ANCHORS), F.col("members") / F.col("blocks") / 4
    )
    members = members.withColumns(
        {"block": _lot("blocks", "block").cast("int"), "anchor": is_anchor}
    )
    target_blocks = F.when(
        F.col("anchor"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array("block"))
    tile_columns = {
        "right": F.col("left"),
        "returns": (F.col("blocks") > 1) & (F.col("left") == F.col("block")),
    }
    return (
        members.withColumn("left", F.explode(target_blocks))
        .withColumns(tile_columns)
        .drop("members", "blocks")
    )


def _assign_tiles_around_core(members: DataFrame) -> DataFrame:
    """Number the non-core (loose) blocks before the core blocks, and replicate each block to all of its tiles.

    Each member's node id is replaced by its root, so that only new connections are emitted as links.
    """
    in_core = F.col("root") == F.col("core")
    loose_blocks = F.col("loose_blocks")
    block = F.when(in_core, loose_blocks + _lot("core_blocks", "block")).otherwise(
        _lot(loose_blocks, "block")
    )
    partner_blocks = F.sequence(
        F.lit(0), loose_blocks - 1 + F.when(in_core, 0).otherwise(F.col("core_blocks"))
    )
    replicated = members.withColumn("block", block.cast("int")).withColumn(
        "partner", F.explode(partner_blocks)
    )
    left = F.least("block", "partner").alias("left")
    right = F.greatest("block", "partner").alias("right")
    relabelled = replicated.withColumns({"node": F.col("root"), "anchor": in_core})
    return relabelled.select(
        "group", "node", "payload", "root", "block", "anchor", left, right
    )


def _link_within_tiles(
    tiled_members: DataFrame, make_predicate: PairPredicateFactory
) -> DataFrame:
    """Assign the same ``root`` to all members connected within a tile, preferring the root of an anchor."""

    def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            roots = tiles["root"].take(
                _find_tile_components(tiles, make_predicate(tiles["payload"]))
            )
            columns = [
                roots if name == "root" else tiles[name] for name in tiles.schema.names
            ]
            yield pa.record_batch(columns, schema=tiles.schema)

    # A tile's cost is superlinear in its size, so set the partition count explicitly to stop AQE coalescing by size.
    num_partitions = int(
        tiled_members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = tiled_members.repartition(
        num_partitions, *TILE_KEY_COLUMNS
    ).sortWithinPartitions(*TILE_KEY_COLUMNS, F.desc("anchor"), "root")
    return partitioned.mapInArrow(assign_roots, partitioned.schema)


def _tile_offsets(rows: pa.RecordBatch, *extra_keys: str) -> np.ndarray:
    return run_offsets(
        *(rows[key].to_numpy() for key in (*TILE_KEY_COLUMNS, *extra_keys))
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no tile is split across batches."""
    carryover = None
    for batch in filter(len, batches):
        rows = batch if carryover is None else pa.concat_batches([carryover, batch])
        starts = _tile_offsets(rows)[:-1]
        sizes = np.add.reduceat(pc.binary_length(rows["payload"]).to_numpy(), starts)
        for tile_slice in slice_by_size(sizes[:-1], CHUNK_BYTES):
            yield rows[starts[tile_slice.start] : starts[tile_slice.stop]]
        carryover = rows[starts[-1] :]
    if carryover is not None:
        yield carryover


def _find_tile_components(
    tiles: pa.RecordBatch, is_linked: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each row with the index of the first row of its connected component within its tile.

    Vectorized across tiles: each row is compared with the next row of its tile, then the one after that, and so on.
    """
    offsets = _tile_offsets(tiles)
    root_offsets = _tile_offsets(tiles, "root")
    tile_ids = offsets_to_segment_ids(offsets)
    labels = root_offsets[offsets_to_segment_ids(root_offsets)]
    rows = np.arange(len(tiles))
    ends = offsets[tile_ids + 1]
    distance = 1
    # Pairs within one block are compared only in that block's diagonal tile (left == right).
    side = np.where(
        tiles["left"].to_numpy() == tiles["right"].to_numpy(),
        rows,
        tiles["block"].to_numpy(),
    )
    while len(rows := rows[rows + distance < ends[rows]]):
        candidates = rows[
            (labels[rows] != labels[rows + distance])
            & (side[rows] != side[rows + distance])
        ]
        matches = candidates[is_linked(candidates, candidates + distance)]
        if len(matches):
            labels = union_components(labels, matches, matches + distance)
            has_multiple_components = (
                np.maximum.reduceat(labels, offsets[:-1]) > offsets[:-1]
            )
            rows = rows[has_multiple_components[tile_ids[rows]]]
        distance += 1
    return labels
