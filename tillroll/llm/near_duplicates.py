"""Find groups of near-duplicate documents with b-bit MinHash, and verify them against the full shingle sets.

1. Sketch every text in one pass. Texts with identical shingle sets are linked directly and share one representative.
2. Compare texts that share an LSH band. Those with sufficiently similar packed signatures form candidate groups.
3. Re-read only the candidate texts. Within a group, link a pair if its exact Jaccard similarity meets the threshold.

No step materializes pairs, so the row count is linear in the size of a duplicate cluster. Boilerplate shared by many
texts can put them in the same oversized buckets without making them duplicates. For those buckets, a single shingle
count identifies the texts with too many unique shingles to match any other, and excludes them from comparison.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import offsets_to_segment_ids, run_offsets
from tillroll.llm.batches import map_chunks, with_kernel_columns
from tillroll.llm.columns import sanitize_text
from tillroll.llm.linking import BLOCK_BYTES, MIN_MEMBER_BYTES, spanning_links
from tillroll.llm.minhash import MinHash
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import Lookup
from tillroll.workspace import stage

SKETCH_SCHEMA = (
    "n_shingles bigint, fingerprint binary, signature binary, bands array<bigint>"
)


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    text: Column | str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in the document's connected component, and only the document with that id is
    kept. Texts that are null or have no words are never linked. Rows with the same id count as one document, linked
    through any of their texts. Rows with a null id are kept and belong to no component. Other columns are ignored, and
    empty input gives empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("node"),
        sanitize_text(text).alias("payload"),
    )
    sketches = stage(
        with_kernel_columns(
            texts, minhash.sketch, SKETCH_SCHEMA, F.col("payload")
        ).drop("payload")
    )

    linkable = sketches.filter("n_shingles > 0 AND node IS NOT NULL")
    distinct_sets = stage(
        linkable.groupBy("fingerprint").agg(
            F.min("node").alias("first"),
            F.max("node").alias("last"),
            *(F.any_value(name).alias(name) for name in ("signature", "bands")),
        )
    )
    duplicated_sets = Lookup.of(
        distinct_sets.filter("first < last").select("fingerprint", "first"),
        "fingerprint",
    )
    exact_links = duplicated_sets.join(
        linkable.select("node", "fingerprint"), "inner"
    ).select("node", "first")

    large_bucket_threshold = block_bytes // MIN_MEMBER_BYTES
    buckets = _build_band_buckets(
        distinct_sets,
        large_bucket_threshold,
        partial(_find_isolated_nodes, minhash, texts, linkable),
    )
    candidate_links = spanning_links(
        buckets, partial(_make_signature_predicate, minhash), block_bytes
    )
    components = connected_components(candidate_links)
    groups = components.union(components.select("root", "root").distinct()).toDF(
        "node", "group"
    )
    members = Lookup.of(groups, "node").join(texts, "inner").distinct()
    verified_links = spanning_links(
        members, partial(_make_exact_jaccard_predicate, minhash), block_bytes
    )

    assignments = Lookup.of(
        connected_components(verified_links.union(exact_links)), "node"
    ).join(sketches)
    return assignments.selectExpr(
        "node AS doc_id",
        "n_shingles",
        "coalesce(root, node) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), text: Column | str = "text"
) -> DataFrame:
    """Keep the document with the smallest id in each group. Among rows sharing an id, keep the first in text order."""
    assignments = find_near_duplicate_groups(docs, minhash, text).filter(
        "doc_id IS NOT NULL"
    )
    original_id = F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
    affected_ids = Lookup.of(
        assignments.groupBy(original_id, "kept")
        .count()
        .filter("NOT kept OR count > 1"),
        "doc_id",
    )
    unaffected_docs = affected_ids.join(docs, "left_anti")

    duplicate_ids = Lookup.of(
        affected_ids.rows.filter("kept").select("doc_id"), "doc_id"
    )
    if duplicate_ids.is_empty:
        return unaffected_docs
    deduplicated = (
        duplicate_ids.join(docs, "left_semi")
        .groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), sanitize_text(text)))
    )
    return unaffected_docs.union(deduplicated.toDF("doc_id", "row").select("row.*"))


def _build_band_buckets(
    distinct_sets: DataFrame,
    large_bucket_threshold: int,
    find_isolated: Callable[[Lookup], DataFrame],
) -> DataFrame:
    """Return the members of LSH buckets that hold more than one set. Signatures are joined only to these rows.

    Isolated nodes are pruned from buckets of more than ``large_bucket_threshold`` sets, but stay in smaller buckets.
    """
    node_bands = distinct_sets.select(
        F.col("first").alias("node"), F.explode("bands").alias("group")
    )
    shared_buckets = Lookup.of(
        node_bands.groupBy("group").count().filter("count > 1"), "group"
    )
    members = shared_buckets.join(
        node_bands,
        "inner",
        key_counts=shared_buckets.rows.withColumnRenamed("count", "line_count"),
    )
    is_large_bucket = F.col("count") > large_bucket_threshold
    if not shared_buckets.rows.filter(is_large_bucket).isEmpty():
        members = stage(members)
        large_bucket_nodes = Lookup.of(
            members.filter(is_large_bucket).select("node").distinct(), "node"
        )
        isolated_nodes = Lookup.of(
            find_isolated(large_bucket_nodes).withColumn("loner", F.lit(True)), "node"
        )
        members = isolated_nodes.join(members).filter(
            ~is_large_bucket | F.col("loner").isNull()
        )
    return members.select("node", "group").join(
        distinct_sets.selectExpr("first node", "signature payload"), "node"
    )


def _find_isolated_nodes(
    minhash: MinHash, texts: DataFrame, sketches: DataFrame, crowd: Lookup
) -> DataFrame:
    """Return the nodes in ``crowd`` that share too few shingles with its other nodes to match any of them.

    This uses an upper bound on Jaccard similarity: an intersection excludes shingles unique to one node, and a union is
    at least as large as either set.
    """

    def min_max_node_per_shingle(payloads: pa.Array, nodes: pa.Array) -> list:
        shingles, offsets = minhash.shingle_sets(payloads)
        order = np.argsort(shingles)
        shingles = shingles[order].view(np.int64)
        nodes = nodes.to_numpy()[offsets_to_segment_ids(offsets)[order]]
        starts = run_offsets(shingles)[:-1]
        return [
            shingles[starts],
            np.minimum.reduceat(nodes, starts),
            np.maximum.reduceat(nodes, starts),
        ]

    candidate_texts = crowd.join(texts, "left_semi").select("payload", "node")
    shingle_nodes = map_chunks(
        candidate_texts,
        min_max_node_per_shingle,
        "shingle bigint, first bigint, last bigint",
    )
    unique_shingles = (
        shingle_nodes.groupBy("shingle")
        .agg(F.min("first").alias("node"), F.max("last").alias("last"))
        .filter("node = last")
    )
    sketches_by_node = crowd.join(sketches, "left_semi").groupBy("node")
    set_sizes = sketches_by_node.agg(
        F.sum("n_shingles").alias("total"), F.min("n_shingles").alias("least")
    )
    is_isolated = 100 * (F.col("total") - F.col("count")) < minhash.percent * F.col(
        "least"
    )
    return (
        unique_shingles.groupBy("node")
        .count()
        .join(set_sizes, "node")
        .filter(is_isolated)
        .select("node")
    )


def _make_signature_predicate(minhash: MinHash, signatures: pa.Array):
    return _make_screening_predicate(minhash, minhash.unpack(signatures))


def _make_screening_predicate(minhash: MinHash, packed: np.ndarray):
    cutoff = minhash.least_estimate()
    return (
        lambda left, right: minhash.estimate(
            packed.take(left, axis=0), packed.take(right, axis=0)
        )
        >= cutoff
    )


def _make_exact_jaccard_predicate(minhash: MinHash, texts: pa.Array):
    shingles, offsets = minhash.shingle_sets(texts)
    passes_screening = _make_screening_predicate(
        minhash, minhash.pack(minhash.minima(shingles, offsets))
    )
    encoded = pa.array(shingles).dictionary_encode()
    sets = np.split(encoded.indices.to_numpy().astype(np.intp), offsets[1:-1])
    sizes = np.diff(offsets)
    last_seen_in = np.full(len(encoded.dictionary), -1, np.int32)

    def intersection_size(left: int, right: int) -> int:
        last_seen_in[sets[left]] = left
        return np.count_nonzero(last_seen_in[sets[right]] == left)

    def is_linked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = np.zeros(len(left), np.int64)
        is_candidate = passes_screening(left, right)
        overlap[is_candidate] = list(
            map(
                intersection_size,
                left[is_candidate].tolist(),
                right[is_candidate].tolist(),
            )
        )
        return (overlap > 0) & (
            100 * overlap >= minhash.percent * (sizes[left] + sizes[right] - overlap)
        )

    return is_linked
