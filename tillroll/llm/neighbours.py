"""Nearest-neighbour search by cosine similarity, implemented as a block matrix join over int8-quantised vectors.

Query blocks are joined with candidate blocks. Multiplying their int8 codes estimates every cosine similarity to within
a bound derived from the quantisation errors. Only pairs whose upper bound reaches a query's k-th best score are
rescored in double precision and pushed to its heap. The bound is conservative, so results match an exact search.

Quantised bounds cannot prune large groups of duplicates. Among identical vectors in a block, only the few smallest ids
remain candidates, as the rest lose every tie. Tiles with many remaining pairs are pruned by one float matrix product.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.functions.general import as_column
from tillroll.llm.arrays import offsets_to_segment_ids, run_offsets
from tillroll.operators.ordering import top_per_group
from tillroll.workspace import stage_with, task_count

# Vector components per block. Each side is replicated per block of the other, so use the largest size that fits a task.
BLOCK_COMPONENTS = 4_000_000
MIN_BLOCK_COMPONENTS = 100_000
TILE_QUERIES, TILE_CANDIDATES = 256, 2_048
RESCORE_BATCH_COMPONENTS = 1_000_000
# Above this fraction of unpruned pairs, multiplying the whole tile is cheaper than rescoring pair by pair.
DENSE_RESCORE_FRACTION = 0.02

MAX_QUANTISED_VALUE = 127
# Allows for rounding error in the single-precision arithmetic used to compare bounds.
SCORE_TOLERANCE = 1e-5

MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    key: Column | str = "vec_id",
    vector: Column | str = "embedding",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` nearest candidates per query, with columns ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by the smaller id, and a query never matches its own id. Rows are dropped if their id is null, or
    their vector is null, empty or zero or has a null or non-finite component. Only vectors of equal length are
    compared. Rows are deduplicated by id, keeping the valid vector that sorts first. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (query_df, query_size), (candidate_df, candidate_size) = (
        _select_valid_vectors(df, key, vector) for df in (queries, candidates)
    )
    query_blocks = max(1, math.ceil(query_size / block_components))
    candidate_blocks = task_count(
        candidates.sparkSession, candidate_size, MIN_BLOCK_COMPONENTS, block_components
    )

    def group_by_block_pair(
        rows: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        rows = rows.withColumns(
            {block_col: F.pmod(F.hash("id"), num_blocks), "length": F.size("vector")}
        )
        rows = rows.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))),
        )
        group_keys = ("query_block", "candidate_block", "length")
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return rows.repartition(num_partitions, *group_keys).groupBy(*group_keys)

    def join_blocks(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(candidate_block):
            return MATCHES_SCHEMA.empty_table()
        return find_top_k_matches(
            Quantised.of(query_block), Quantised.of(candidate_block), k
        )

    block_pairs = group_by_block_pair(
        query_df, "query_block", query_blocks, "candidate_block", candidate_blocks
    ).cogroup(
        group_by_block_pair(
            candidate_df,
            "candidate_block",
            candidate_blocks,
            "query_block",
            query_blocks,
        )
    )
    matches = block_pairs.applyInArrow(join_blocks, from_arrow_schema(MATCHES_SCHEMA))
    ranked = top_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(
    rows: DataFrame, key: Column | str, vector: Column | str
) -> tuple[DataFrame, int]:
    """Return one valid vector per id, and the total number of vector components."""
    rows = rows.select(
        as_column(key).cast("bigint").alias("id"), as_column(vector).alias("vector")
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    rows = rows.where(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )
    staged_df, metrics = stage_with(
        rows.groupBy("id").agg(F.min("vector").alias("vector")),
        size=F.sum(F.size("vector")),
    )
    return staged_df, metrics["size"] or 0


@dataclass(frozen=True)
class Quantised:
    """Vectors and their int8 quantisation: ``codes * steps`` approximates each unit vector to within ``errors``."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> "Quantised":
        """Quantise a table with ``id`` and ``vector`` columns. All vectors must have the same length."""
        vectors = (
            block["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(block), -1)
        )
        # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring extreme components.
        mantissas, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        np.ldexp(vectors, -exponents, out=vectors)
        norms = np.linalg.norm(vectors, axis=1)
        step = mantissas / MAX_QUANTISED_VALUE
        codes = np.rint(vectors / step).astype(np.int8)
        errors = np.linalg.norm(vectors - codes * step, axis=1) / norms
        steps = step[:, 0] / norms
        return cls(
            block["id"].to_numpy(),
            vectors,
            norms,
            codes,
            steps.astype(np.float32),
            errors.astype(np.float32),
        )

    def take(self, rows: np.ndarray | slice) -> "Quantised":
        """Return the vectors selected by ``rows``."""
        return Quantised(*(values[rows] for values in vars(self).values()))

    def tiles(self, rows: int) -> list["Quantised"]:
        """Split the vectors into tiles of at most ``rows`` vectors."""
        return [
            self.take(slice(start, start + rows))
            for start in range(0, len(self.ids), rows)
        ]

    def first_copies(self, count: int) -> "Quantised":
        """Keep the ``count`` smallest ids in each group of identical vectors."""
        vector_bytes = self.vectors.view(f"V{self.vectors[0].nbytes}").ravel()
        id_order = np.argsort(self.ids)
        order = id_order[np.argsort(vector_bytes[id_order], kind="stable")]
        return self.take(
            np.sort(order[_positions_within_runs(vector_bytes[order]) < count])
        )


def _positions_within_runs(values: np.ndarray) -> np.ndarray:
    offsets = run_offsets(values)
    return np.arange(len(values)) - offsets[offsets_to_segment_ids(offsets)]


def cosine_bounds(
    queries: Quantised, candidates: Quantised
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each cosine. By Cauchy-Schwarz, errors e and f shift it by at most e + f + ef."""
    # NumPy has no fast integer matrix product, but float32 represents these integers exactly below 2 ** 24.
    exact_dtype = (
        np.float32
        if queries.codes.shape[1] * MAX_QUANTISED_VALUE**2 < 2**24
        else np.float64
    )
    products = (
        queries.codes.astype(exact_dtype) @ candidates.codes.astype(exact_dtype).T
    )
    estimates = products * queries.steps[:, None] * candidates.steps
    margins = np.outer(1 + queries.errors, 1 + candidates.errors) - (
        1 - SCORE_TOLERANCE
    )
    return estimates - margins, estimates + margins


def float_bounds(
    queries: Quantised, candidates: Quantised
) -> tuple[np.ndarray, np.ndarray]:
    """Return cosine bounds from the unquantised vectors, allowing for the matrix product's different summation order."""
    estimates = (
        queries.vectors
        @ candidates.vectors.T
        / np.outer(queries.norms, candidates.norms)
    )
    margin = 2 * (queries.vectors.shape[1] + 2) * np.finfo(np.float64).eps
    return estimates - margin, estimates + margin


def find_top_k_matches(queries: Quantised, candidates: Quantised, k: int) -> pa.Table:
    """Return the top ``k`` matches in a candidate block for each query in a query block."""
    matches = []
    candidate_tiles = candidates.first_copies(k + 1).tiles(TILE_CANDIDATES)
    for query_tile in queries.tiles(TILE_QUERIES):
        heaps, min_scores = [[] for _ in query_tile.ids], np.full(
            len(query_tile.ids), -np.inf
        )
        for candidate_tile in candidate_tiles:
            for row, entry in _rescore_top_candidates(
                query_tile, candidate_tile, min_scores, k
            ):
                heap = heaps[row]
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, entry)
                min_scores[row] = heap[0][0] if len(heap) == k else -np.inf
        matches += [
            (query_id, -neg_id, score)
            for query_id, heap in zip(query_tile.ids.tolist(), heaps)
            for score, neg_id in heap
        ]
    return (
        pa.table(list(zip(*matches)), schema=MATCHES_SCHEMA)
        if matches
        else MATCHES_SCHEMA.empty_table()
    )


def _survivors(
    asked: Quantised, offered: Quantised, floors: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of pairs that may reach both their query's minimum score and its k-th best score in the tile."""
    mask = asked.ids[:, None] != offered.ids
    for bounds_fn in (cosine_bounds, float_bounds):
        lower, upper = bounds_fn(asked, offered)
        mask &= upper >= floors[:, None]
        rows_over_k = np.flatnonzero(np.count_nonzero(mask, axis=1) > k)
        if len(rows_over_k):
            kth_lower_bound = np.partition(
                np.where(mask[rows_over_k], lower[rows_over_k], -np.inf), -k, axis=1
            )[:, -k]
            mask[rows_over_k] &= upper[rows_over_k] >= kth_lower_bound[:, None]
        if np.count_nonzero(mask) <= max(
            DENSE_RESCORE_FRACTION * mask.size, 2 * k * len(mask)
        ):
            break
    return mask


def _rescore_top_candidates(
    asked: Quantised, offered: Quantised, floors: np.ndarray, k: int
) -> list[tuple[int, tuple]]:
    """Rescore a tile's unpruned pairs and return the top ``k`` per query as ``(query row, (exact score, -id))``."""
    rows, columns = np.nonzero(_survivors(asked, offered, floors, k))
    scores = np.empty(len(rows))
    batch_size = max(1, RESCORE_BATCH_COMPONENTS // asked.codes.shape[1])
    for start in range(0, len(rows), batch_size):
        batch_rows = rows[start : start + batch_size]
        batch_columns = columns[start : start + batch_size]
        products = (asked.vectors[batch_rows] * offered.vectors[batch_columns]).sum(
            axis=1
        )
        scores[start : start + batch_size] = products / (
            asked.norms[batch_rows] * offered.norms[batch_columns]
        )

    order = np.lexsort((offered.ids[columns], -scores, rows))
    top_k = order[_positions_within_runs(rows) < k]
    entries = zip(
        rows[top_k].tolist(),
        scores[top_k].tolist(),
        offered.ids[columns[top_k]].tolist(),
    )
    return [(row, (score, -candidate_id)) for row, score, candidate_id in entries]
