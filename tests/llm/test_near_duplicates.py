"""Tests for near-duplicate detection, using brute-force pairwise Jaccard similarity as the reference."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_tables_equal, to_row_counter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    replace_random_words,
    get_expected_result,
    create_documents_df,
    prose,
    add_conflicting_columns,
)
from tillroll.llm import near_duplicates, queries
from tillroll.llm.linking import MIN_MEMBER_BYTES, spanning_links
from tillroll.llm.minhash import MinHash
from tillroll.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillroll.operators.joins import Lookup
from tillroll.workspace import create_small_table


def shingles(text, width):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_connected_components(num_nodes, edges):
    component_ids = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        if low != high:
            component_ids = [low if root == high else root for root in component_ids]
    return component_ids


def brute_force_duplicate_groups(texts, width):
    shingle_sets = [shingles(text, width) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = (
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 100 * len(left & right) >= 80 * len(left | right)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(reference_connected_components(len(texts), edges))
    ]


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    rng = random.Random(bits)
    minhash = MinHash(shingle_words=2, bits=bits)
    originals = [prose(rng, 60) for _ in range(300)]
    variants = [
        replace_random_words(rng, text, rng.randint(0, 60)) for text in originals
    ]
    original_sigs, variant_sigs = (
        minhash.unpack(minhash.sketch(pa.array(texts))[2])
        for texts in (originals, variants)
    )
    pairs = (
        (shingles(text, 2), shingles(variant, 2))
        for text, variant in zip(originals, variants)
    )
    errors = minhash.estimate(original_sigs, variant_sigs) - [
        len(a & b) / len(a | b) for a, b in pairs
    ]
    assert (
        abs(errors.mean()) < 0.01
        and errors.std() < 0.07
        and original_sigs[0].nbytes == 32 * bits
    )


def test_pairs_at_exact_threshold_become_candidates():
    minhash = MinHash(shingle_words=1)
    text_batches = (
        [" ".join(f"{pair}-{word}" for word in range(size)) for pair in range(3_000)]
        for size in (4, 5)
    )
    (*_, left_sigs, left_bands), (*_, right_sigs, right_bands) = (
        minhash.sketch(pa.array(texts)) for texts in text_batches
    )
    assert all(
        set(left) & set(right)
        for left, right in zip(left_bands.to_pylist(), right_bands.to_pylist())
    )
    estimates = minhash.estimate(minhash.unpack(left_sigs), minhash.unpack(right_sigs))
    assert estimates.min() >= minhash.least_estimate()
    assert minhash.miss_chance < 1e-5


@pytest.mark.parametrize(
    "session, width, block_bytes",
    [("spark", 5, 2_000_000), ("shuffling_spark", 2, 60_000)],
)
def test_groups_match_brute_force(request, session, width, block_bytes):
    rng = random.Random(width)
    base_text = prose(rng, 50 * width)
    edit_chain = [prose(rng, 50 * width)]
    for _ in range(20):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 4))
    variants = [
        replace_random_words(rng, base_text, rng.choice((0, 1, 2, 4, 5, 6, 7)))
        for _ in range(150)
    ]
    texts = [
        *variants,
        *edit_chain,
        *EDGE_CASE_TEXTS * 2,
        "A  b",
        "a\tB\n",
        "É",
        "é",
        *(prose(rng, 30) for _ in range(20)),
    ]
    rng.shuffle(texts)
    docs = create_documents_df(request.getfixturevalue(session), texts)
    groups_df = find_near_duplicate_groups(
        docs, MinHash(width), block_bytes=block_bytes
    )
    assert collect_sorted_by_id(groups_df) == brute_force_duplicate_groups(texts, width)


def test_texts_sharing_only_boilerplate_are_pruned_from_oversized_buckets(
    spark, monkeypatch
):
    rng, captured_dfs = random.Random(7), []
    boilerplate = prose(rng, 140)
    texts = [f"{boilerplate} {prose(rng, 60)}" for _ in range(500)]
    texts += [
        *(f"{boilerplate} {prose(rng, num_words)}" for num_words in (0, 10, 35, 36)),
        texts[0],
        replace_random_words(rng, texts[1], 2),
    ]

    def spy_spanning_links(members, *args):
        captured_dfs.append(members)
        return spanning_links(members, *args)

    monkeypatch.setattr(near_duplicates, "spanning_links", spy_spanning_links)
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts), block_bytes=20 * MIN_MEMBER_BYTES
    )
    assert collect_sorted_by_id(groups_df) == brute_force_duplicate_groups(texts, 5)
    assert max(to_row_counter(captured_dfs[0].select("group")).values()) <= 20


def test_node_is_isolated_only_if_none_of_its_texts_share_enough_shingles(spark):
    rows = [
        (1, "a b c d"),
        (2, "a b c d e"),
        (3, "a b c d f g"),
        (4, "a b c d"),
        (4, "s t u v w x y z"),
    ]
    texts_df = create_small_table(spark, rows, "node bigint, payload string")
    sizes_df = texts_df.selectExpr("node", "size(split(payload, ' ')) AS n_shingles")
    candidate_nodes = Lookup.of(texts_df.select("node").distinct(), "node")
    assert near_duplicates._find_isolated_nodes(
        MinHash(shingle_words=1), texts_df, sizes_df, candidate_nodes
    ).collect() == [(3,)]


def test_large_group_is_tiled_and_avoids_all_pairs_comparison(spark):
    num_comparisons = spark.sparkContext.accumulator(0)
    max_tile_size = 400

    def build_equality_predicate(payloads):
        values = payloads.to_numpy(zero_copy_only=False)

        def is_match(left, right):
            assert (right - left).max(initial=0) < max_tile_size
            num_comparisons.add(len(left))
            return values[left] == values[right]

        return is_match

    payloads = ["crowd"] * 6_000 + [f"couple {i // 2}" for i in range(20)] + ["single"]
    rows = [(1, *row) for row in enumerate(payloads)]
    members_df = create_small_table(
        spark, rows, "group bigint, node bigint, payload string"
    )
    edges = spanning_links(
        members_df, build_equality_predicate, block_bytes=100 * MIN_MEMBER_BYTES
    ).collect()
    assert len(edges) < 1.5 * len(payloads) and num_comparisons.value < 30 * len(
        payloads
    )
    parents = {}

    def find_root(node):
        return find_root(parents[node]) if node in parents else node

    for edge in edges:
        if len(roots := sorted(set(map(find_root, edge)))) == 2:
            parents[roots[1]] = roots[0]
    assert list(map(find_root, range(len(payloads)))) == list(
        map(payloads.index, payloads)
    )


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "c"),
        (2, "b"),
        (3, "C"),
        (3, "C"),
        (4, None),
        (5, None),
        (None, "a"),
    ]
    docs = add_conflicting_columns(
        create_small_table(spark, rows, "doc_id int, text string"),
        "kept",
        "node",
        "count",
    )
    expected = {
        (1, 1, 1, True): 2,
        (2, 1, 2, True): 2,
        (3, 1, 2, False): 2,
        (4, 0, 4, True): 1,
        (5, 0, 5, True): 1,
    }
    assert to_row_counter(find_near_duplicate_groups(docs)) == expected | {
        (None, 1, None, True): 1
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_row_counter(deduplicated_df.select("doc_id", "text")) == dict.fromkeys(
        [(1, "a"), (2, "b"), *rows[-3:]], 1
    )
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_query_matches_reference_sql(spark, sample_data):
    expected = get_expected_result("near_duplicate_components", sample_data)
    assert_tables_equal(queries.near_duplicate_components(spark, sample_data), expected)
    assert np.mean(expected["kept"]) < 0.95
