"""Byte-level prediction by partial matching (PPM) with a static model.

See Cleary and Witten, "Data Compression Using Adaptive Coding and Partial String Matching" (1984); escapes follow
method C, with exclusion, of Moffat, "Implementing the PPM Data Compression Scheme" (1990).

A context tree node represents a byte and some of the bytes preceding it. Its key packs these bytes into an integer
after a leading 1, so dropping the last byte of the key gives the key of its context.
"""

from dataclasses import dataclass

import numpy as np

from tillroll.llm.arrays import find_in_sorted, run_offsets, segment_sums

MAX_ORDER = 6
# Texts are left-padded with newlines so that their first bytes also have full-length contexts.
START_PADDING_BYTE = ord("\n")


def byte_windows(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Pack each byte and the ``order`` bytes preceding it in the same text into one integer."""
    windows = data.astype(np.int64)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    lagged = data
    for lag in range(1, order + 1):
        lagged = np.roll(lagged, 1)
        lagged[starts[lengths > 0]] = START_PADDING_BYTE
        windows |= np.left_shift(lagged, 8 * lag, dtype=np.int64)
    return windows


def context_node_keys(windows: np.ndarray, order: int) -> np.ndarray:
    """Return the node key for the last byte of each window, with a context of ``order`` bytes."""
    return windows % 256 ** (order + 1) + 256 ** (order + 1)


@dataclass(frozen=True)
class ContextTree:
    """Byte frequencies per context. Each value array ends in a sentinel 0, which is used for unseen keys."""

    order: int
    nodes: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray  # total number of bytes observed after each context
    varieties: np.ndarray  # number of distinct bytes observed after each context
    excluded: np.ndarray  # total count of those same bytes in the next shorter context

    @classmethod
    def of(
        cls, windows: np.ndarray, window_counts: np.ndarray, order: int
    ) -> "ContextTree":
        """Build a tree from window frequencies. Each window contributes to one node at every depth."""
        all_keys = np.concatenate(
            [context_node_keys(windows, depth) for depth in range(order + 1)]
        )
        nodes, node_indices = np.unique(all_keys, return_inverse=True)
        counts = np.zeros(len(nodes) + 1, np.int64)
        np.add.at(counts, node_indices, np.tile(window_counts, order + 1))
        suffix_keys = np.zeros_like(nodes)
        for depth in range(1, order + 1):
            at_depth = nodes >> 8 * (depth + 1) == 1
            suffix_keys[at_depth] = context_node_keys(nodes[at_depth], depth - 1)
        offsets = run_offsets(nodes >> 8)
        stats = (
            segment_sums(counts[:-1], offsets),
            np.diff(offsets),
            segment_sums(counts[find_in_sorted(nodes, suffix_keys)], offsets),
        )
        return cls(
            order,
            nodes,
            counts,
            nodes[offsets[:-1]] >> 8,
            *(np.append(values, 0) for values in stats)
        )

    def code_lengths(self, windows: np.ndarray) -> np.ndarray:
        """Return the exact code length, in bits, of the last byte of each window.

        Coding starts at the longest context in the tree. If the byte is unseen there, the cost of an escape is added
        and coding backs off to the next shorter context, excluding the bytes already ruled out. Below the empty
        context, all remaining bytes are equally likely.
        """
        bits = np.zeros(len(windows))
        pending = np.arange(len(windows))
        num_excluded = excluded_total = np.zeros(len(windows), np.int64)
        for depth in range(self.order, -1, -1):
            nodes = context_node_keys(windows[pending], depth)
            context_idx = find_in_sorted(self.contexts, nodes >> 8)
            count = self.counts[find_in_sorted(self.nodes, nodes)]
            escapes = self.varieties[context_idx] - num_excluded
            total = self.totals[context_idx] - excluded_total + escapes
            bits[pending] += np.log2(
                np.maximum(total, 1)
                / np.where(count > 0, count, np.maximum(escapes, 1))
            )
            pending = pending[count == 0]
            context_idx = context_idx[count == 0]
            num_excluded = self.varieties[context_idx]
            excluded_total = self.excluded[context_idx]
        bits[pending] += np.log2(256 - num_excluded)
        return bits
