"""Exact top-k search over sparse, non-negative vectors using a block-max inverted index.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
"""

from dataclasses import dataclass

import numpy as np

from tillroll.llm.arrays import (
    find_in_sorted,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_offsets,
)

BLOCK_ROWS = 64
# Maximum number of upper bounds (one per query and block) held in memory at once.
MAX_BOUNDS_PER_BATCH = 250_000
NO_ROW = -1


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in CSR format: the ``terms`` and ``weights`` of the non-zero entries, plus row ``offsets``."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        lengths = np.diff(self.offsets)[rows]
        entries = ranges(self.offsets[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.terms[entries], self.weights[entries]
        )


class BlockMaxIndex:
    """An inverted index that groups postings into (term, row block) cells and stores each cell's maximum weight.

    The maxima give an upper bound on the score of any row in a block. A query scores blocks exactly, in descending
    order of their bounds, and terminates early once the next bound does not exceed its k-th best score.
    """

    def __init__(self, rows: SparseRows, block_rows: int = BLOCK_ROWS):
        self.block_rows = block_rows
        self.blocks = max(1, -(-len(rows) // block_rows))
        order = _order_by_top_term(rows)
        rows = rows.take(order)
        self.row_at = np.pad(
            order, (0, self.blocks * block_rows - len(order)), constant_values=NO_ROW
        )

        block_ids, slots = np.divmod(offsets_to_segment_ids(rows.offsets), block_rows)
        cell_keys = rows.terms.astype(np.int64) * self.blocks + block_ids
        posting_order = np.argsort(cell_keys, kind="stable")
        self.slots = slots[posting_order]
        self.weights = rows.weights[posting_order]
        self.cell_starts = run_offsets(cell_keys[posting_order])
        self.cell_sizes = np.append(np.diff(self.cell_starts), 0)
        self.cells = cell_keys[posting_order][self.cell_starts[:-1]]
        self.cell_maxima = np.maximum.reduceat(self.weights, self.cell_starts[:-1])

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows by positive dot product, in descending order, and their scores.

        Missing results are padded with ``NO_ROW`` and 0. Ties go to the row visited first, which depends only on the
        query and the index.
        """
        rows = np.full((len(queries), k), NO_ROW)
        scores = np.zeros((len(queries), k))
        batch_size = max(1, MAX_BOUNDS_PER_BATCH // max(self.blocks, self.block_rows))
        for start in range(0, len(queries), batch_size):
            active = np.arange(start, min(start + batch_size, len(queries)))
            bounds = self._bounds(queries.take(active))
            for block_ids in np.argsort(-bounds, axis=1, kind="stable").T:
                active = active[
                    bounds[active - start, block_ids[active - start]]
                    > scores[active, -1]
                ]
                if not len(active):
                    break
                active_blocks = block_ids[active - start]
                candidate_scores = np.hstack(
                    (scores[active], self._scores(queries.take(active), active_blocks))
                )
                candidate_rows = np.hstack(
                    (rows[active], self.row_at.reshape(self.blocks, -1)[active_blocks])
                )
                top_k = np.argsort(-candidate_scores, axis=1, kind="stable")[:, :k]
                rows[active], scores[active] = (
                    np.take_along_axis(x, top_k, 1)
                    for x in (candidate_rows, candidate_scores)
                )
        return rows, scores

    def _bounds(self, queries: SparseRows) -> np.ndarray:
        """Compute the score upper bound for each query (row) and block (column)."""
        terms = queries.terms.astype(np.int64)
        starts, ends = (
            np.searchsorted(self.cells, (terms + offset) * self.blocks)
            for offset in (0, 1)
        )
        cells = ranges(starts, ends - starts)
        return _accumulate_scores(
            queries,
            ends - starts,
            self.cells[cells] % self.blocks,
            self.cell_maxima[cells],
            self.blocks,
        )

    def _scores(self, queries: SparseRows, block_ids: np.ndarray) -> np.ndarray:
        """Score each query (row) against every slot (column) of its corresponding block."""
        cells = find_in_sorted(
            self.cells,
            queries.terms.astype(np.int64) * self.blocks
            + block_ids[offsets_to_segment_ids(queries.offsets)],
        )
        postings = ranges(self.cell_starts[cells], self.cell_sizes[cells])
        return _accumulate_scores(
            queries,
            self.cell_sizes[cells],
            self.slots[postings],
            self.weights[postings],
            self.block_rows,
        )


def _accumulate_scores(
    queries: SparseRows,
    hit_counts: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Multiply each query term's weight by its matching values, and sum the products by query and column."""
    flat_indices = (
        np.repeat(offsets_to_segment_ids(queries.offsets), hit_counts) * width + columns
    )
    return np.bincount(
        flat_indices,
        np.repeat(queries.weights, hit_counts) * values,
        len(queries) * width,
    ).reshape(-1, width)


def _order_by_top_term(rows: SparseRows) -> np.ndarray:
    """Order non-empty rows by top term and its weight, so that similar rows share blocks and the bounds stay tight."""
    by_weight = np.lexsort((-rows.weights, offsets_to_segment_ids(rows.offsets)))
    non_empty_rows = np.flatnonzero(np.diff(rows.offsets))
    top_entries = by_weight[rows.offsets[non_empty_rows]]
    return non_empty_rows[
        np.lexsort((rows.weights[top_entries], rows.terms[top_entries]))
    ]
