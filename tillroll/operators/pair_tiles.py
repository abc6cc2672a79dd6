"""Task-side steps of item co-occurrence counting: partitioning baskets into tiles and counting the pairs in a tile.

A tag is an item's index in name order, with a low bit appended that flags a hot item (a best seller). An item's group
is its index modulo the number of groups. Tiles are numbered from 0, one per unordered pair of groups, including each
group with itself. Basket slices, in which pairs of hot items are counted, are numbered after the tiles.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_SCHEMA = "tile int, entries bigint, tags binary, cuts binary, masks binary"
COUNT_COLUMNS = ("tag", "partner_tag", "counted", "masked")
COPIES_PER_PASS = 2_000_000
PAIRS_PER_PASS = 250_000


def tile_count(num_groups: int | np.ndarray) -> int | np.ndarray:
    """Return the number of tiles for the given number of groups."""
    return num_groups * (num_groups + 1) // 2


def partition_into_tiles(
    chunks: pa.RecordBatch, num_groups: int, num_words: int
) -> Iterator[pa.RecordBatch]:
    """Encode rows of ``cut``, ``slice``, ``tags`` and ``masks`` as blocks, each with one tile's part of many baskets.

    ``cut`` is 0 for an unsplit basket; otherwise it is an ID shared by all chunks of the same basket.
    """
    sizes = pc.list_value_length(chunks["tags"]).to_numpy().astype(np.int64)
    copies = sizes * np.where(
        chunks["cut"].to_numpy() > 0, num_groups, np.minimum(sizes, num_groups)
    )
    for start, end in pairwise(
        [
            *np.flatnonzero(
                _first_n_per_value_mask(np.cumsum(copies) // COPIES_PER_PASS)
            ),
            len(chunks),
        ]
    ):
        yield _encode_blocks(chunks[start:end], sizes[start:end], num_groups, num_words)


def _encode_blocks(
    chunks: pa.RecordBatch, sizes: np.ndarray, num_groups: int, num_words: int
) -> pa.RecordBatch:
    """Encode one block per tile. Each tag gets a low bit flagging a basket start; ``cuts`` has one value per basket."""
    tags = chunks["tags"].flatten().to_numpy()
    cuts = chunks["cut"].to_numpy()
    masks = chunks["masks"].flatten().to_numpy().reshape(len(tags), num_words)
    basket = np.repeat(np.arange(len(sizes)), sizes)
    group = (tags >> 1) % num_groups
    is_hot = tags & 1 == 1

    # Find each basket's groups, flagging those with only hot items. A split basket's other chunks may hold any group.
    assumed_groups = (
        np.flatnonzero(cuts)[:, None] * num_groups + np.arange(num_groups)
    ).ravel()
    basket_groups = np.sort(
        np.append((basket * num_groups + group) << 1 | is_hot, assumed_groups << 1)
    )
    basket_groups = basket_groups[_first_n_per_value_mask(basket_groups >> 1)]
    group_counts = np.bincount(basket_groups // (2 * num_groups))
    group_tags = (
        _to_large_list_array(group_counts, basket_groups % (2 * num_groups))
        .take(basket)
        .flatten()
        .to_numpy()
    )
    entry = np.repeat(np.arange(len(tags)), group_counts[basket])
    if is_hot.any():
        not_both_hot = group_tags & is_hot[entry] == 0
        entry = entry[not_both_hot]
        group_tags = group_tags[not_both_hot]
    item_group = group[entry]
    partner_group = group_tags >> 1
    tile = tile_count(np.maximum(item_group, partner_group)) + np.minimum(
        item_group, partner_group
    )
    tile = np.append(
        tile, tile_count(num_groups) + chunks["slice"].to_numpy()[basket[is_hot]]
    )

    order = np.argsort(tile.astype(np.min_scalar_type(tile.max())), kind="stable")
    tile = tile[order]
    entry = np.append(entry, np.flatnonzero(is_hot))[order]
    starts = np.flatnonzero(_first_n_per_value_mask(tile))
    blocks = []
    for idx in np.split(entry, starts[1:]):
        is_start = _first_n_per_value_mask(basket[idx])
        payload = {
            "tags": tags[idx] << 1 | is_start,
            "cuts": cuts[basket[idx[is_start]]],
            "masks": masks[idx].ravel(),
        }
        blocks.append(
            {
                "entries": len(idx),
                **{name: _compress_ints(values) for name, values in payload.items()},
            }
        )
    return pa.RecordBatch.from_pylist(blocks).add_column(
        0, "tile", pa.array(tile[starts], pa.int32())
    )


def count_tile_pairs(
    blocks: pa.Table, num_groups: int, top_k: int, num_words: int
) -> pa.Table:
    """Return each item's top partners and self-pair in one tile. A slice has partial counts, so returns all pairs."""
    tags, masks, item, basket = _decode_blocks(blocks, num_words)
    is_slice = blocks["tile"][0].as_py() >= tile_count(num_groups)
    group = (tags >> 1) % num_groups
    in_first = (group == group[0])[item] | is_slice
    sides = (
        [(in_first, in_first)]
        if is_slice or _is_diagonal(blocks, group[0])
        else [(in_first, ~in_first), (~in_first, in_first)]
    )

    batches = []
    for is_source, is_partner in sides:
        for min_item, pairs, counts in _count_pairs(
            item, basket, is_source, is_partner, len(tags)
        ):
            batches.append(
                _select_top_pairs(
                    min_item, pairs, counts, tags, masks, None if is_slice else top_k
                )
            )
    return pa.Table.from_batches(
        batches, pa.schema(dict.fromkeys(COUNT_COLUMNS, pa.int64()))
    )


def _is_diagonal(blocks: pa.Table, group: int) -> bool:
    return blocks["tile"][0].as_py() == tile_count(group) + group


def _decode_blocks(
    blocks: pa.Table, num_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's sorted distinct tags, their masks, and each entry's tag index and basket, ordered by basket."""
    entries = []
    baskets = []
    cuts = []
    next_basket = 0
    for count, packed_tags, packed_cuts in zip(
        *(blocks[name].to_pylist() for name in ("entries", "tags", "cuts"))
    ):
        flagged_tags = _decompress_ints(packed_tags, count)
        basket_numbers = np.cumsum(flagged_tags & 1, dtype=np.int32)
        entries.append(flagged_tags >> 1)
        baskets.append(basket_numbers + (next_basket - 1))
        cuts.append(_decompress_ints(packed_cuts, int(basket_numbers[-1])))
        next_basket += int(basket_numbers[-1])
    entries = pa.chunked_array(entries)
    basket = np.concatenate(baskets)
    cuts = np.concatenate(cuts)
    distinct_tags = pc.unique(entries).sort()
    item = pc.index_in(entries, distinct_tags).to_numpy()

    masks = np.zeros((num_words, len(distinct_tags)), np.uint64)
    counts = blocks["entries"].to_numpy()
    for idx, packed in zip(np.split(item, np.cumsum(counts)[:-1]), blocks["masks"]):
        masks[:, idx] = (
            _decompress_ints(packed.as_py(), len(idx) * num_words)
            .view(np.uint64)
            .reshape(len(idx), num_words)
            .T
        )

    if (chunks := np.flatnonzero(cuts)).size:
        _, first_idx, inverse = np.unique(
            cuts[chunks], return_index=True, return_inverse=True
        )
        merged_ids = np.arange(next_basket, dtype=np.int32)
        merged_ids[chunks] = chunks[first_idx][inverse]
        basket = merged_ids[basket]
        order = np.argsort(basket, kind="stable")
        item, basket = item[order], basket[order]
    return distinct_tags.to_numpy(), masks, item, basket


def _count_pairs(
    item: np.ndarray,
    basket: np.ndarray,
    is_source: np.ndarray,
    is_partner: np.ndarray,
    num_items: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(min_item, pairs, counts)`` for each batch of source items.

    Pairs are sorted and encoded as ``(item - min_item) * num_items + partner``.
    """
    sizes = np.bincount(basket[is_partner], minlength=basket[-1] + 1)
    partners = _to_large_list_array(sizes, item[is_partner].view(np.uint32))
    by_item = np.sort(item[is_source].astype(np.int64) << 32 | basket[is_source])
    item = (by_item >> 32).astype(np.int32)
    basket = by_item.astype(np.int32)
    ends = np.cumsum(sizes[basket])
    start_items = item[
        np.searchsorted(
            ends, np.arange(0, ends.max(initial=0), PAIRS_PER_PASS), side="right"
        )
    ]
    for start, end in pairwise(
        [*np.searchsorted(item, np.unique(start_items)), len(item)]
    ):
        min_item = int(item[start])
        batch_baskets = basket[start:end]
        # Use 32-bit integers where possible, as they sort twice as fast.
        dtype = (
            np.uint32
            if (int(item[end - 1]) - min_item + 1) * num_items < 2**32
            else np.int64
        )
        pairs = np.repeat(
            (item[start:end] - min_item).astype(dtype) * num_items, sizes[batch_baskets]
        )
        pairs += partners.take(batch_baskets).flatten().to_numpy()
        yield min_item, *np.unique(pairs, return_counts=True)


def _select_top_pairs(
    min_item: int,
    pairs: np.ndarray,
    counts: np.ndarray,
    tags: np.ndarray,
    masks: np.ndarray,
    top_k: int | None,
) -> pa.RecordBatch:
    """Select each item's ``top_k`` pairs and its self-pair from sorted pairs, or all pairs if ``top_k`` is None."""

    def decode_pairs(encoded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offset = encoded // len(tags)
        return offset.astype(np.int64) + min_item, (
            encoded - offset * len(tags)
        ).astype(np.int64)

    source_items = np.arange(min_item, decode_pairs(pairs[-1:])[0][0] + 1)
    if top_k is not None and (tags[source_items] & 1).any():
        item, partner = decode_pairs(pairs)
        not_both_hot = tags[item] & tags[partner] & 1 == 0
        pairs = pairs[not_both_hot]
        counts = counts[not_both_hot]
    totals = counts
    if len(masks):
        item, partner = decode_pairs(pairs)
        totals = sum(
            (np.bitwise_count(word[item] & word[partner]) for word in masks), counts
        )

    selected = (
        np.arange(len(pairs))
        if top_k is None
        else _candidate_indices(pairs, totals, source_items, len(tags), top_k)
    )
    item, partner = decode_pairs(pairs[selected])
    counts = counts[selected]
    totals = totals[selected]
    result = pa.record_batch(
        [tags[item], tags[partner], counts, totals - counts], list(COUNT_COLUMNS)
    )
    if top_k is None:
        return result
    # Rank an item's self-pair separately from its partners.
    rank_group = 2 * item + (item == partner)
    order = np.argsort(rank_group * (totals.max(initial=0) + 1) - totals, kind="stable")
    return result.take(order[_first_n_per_value_mask(rank_group[order], max(top_k, 1))])


def _candidate_indices(
    pairs: np.ndarray,
    totals: np.ndarray,
    source_items: np.ndarray,
    num_items: int,
    top_k: int,
) -> np.ndarray:
    """Return the indices of the pairs to rank. Most pairs occur once, and only an item's first few of those matter."""
    offsets = (source_items - source_items[0]) * num_items
    leading_idx = np.searchsorted(pairs, offsets.astype(pairs.dtype))[
        :, None
    ] + np.arange(top_k + 1)
    required_idx = np.append(
        leading_idx,
        np.searchsorted(pairs, (offsets + source_items).astype(pairs.dtype)),
    )
    is_candidate = totals > 1
    is_candidate[required_idx[required_idx < len(pairs)]] = True
    return np.flatnonzero(is_candidate)


def _first_n_per_value_mask(values: np.ndarray, n: int = 1) -> np.ndarray:
    """Return a boolean mask of the first ``n`` occurrences of each value in a sorted array."""
    mask = np.ones(len(values), bool)
    mask[n:] = values[n:] != values[:-n]
    return mask


def _to_large_list_array(sizes: np.ndarray, values: np.ndarray) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(np.append(0, np.cumsum(sizes)), values)


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit integers, so that unused high bytes take almost no space."""
    return (
        pa.compress(
            values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
        )
        if values.any()
        else b""
    )


def _decompress_ints(packed: bytes, count: int) -> np.ndarray:
    if not packed:
        return np.zeros(count, np.int64)
    byte_planes = np.frombuffer(
        pa.decompress(packed, 8 * count, "zstd"), np.uint8
    ).reshape(8, count)
    return np.stack(byte_planes, axis=1).view(np.int64).ravel()
