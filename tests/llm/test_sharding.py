"""Test that the permutation is bijective and shards are balanced, contiguous and independent of input partitioning."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import to_row_counter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    add_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.sharding import (
    Permutation,
    assign_shards,
    row_number_at,
    write_shards,
)
from tillroll.workspace import create_small_table


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_025])
def test_permutation_is_bijective(spark, size):
    permutation = Permutation(size, seed=size)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    rows = permuted_df.withColumn(
        "back", permutation.backward(F.col("position"))
    ).collect()
    assert (
        sorted(row.position for row in rows)
        == [row.back for row in rows]
        == list(range(size))
    )


def test_permutation_round_trips_for_large_tables(spark):
    permutation = Permutation(10**11 + 7)
    permuted_df = spark.range(0, 10**11, 10**9).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    assert (
        permuted_df.filter(
            permutation.backward(F.col("position")) == F.col("id")
        ).count()
        == 100
    )


def test_positions_are_uncorrelated_across_adjacent_rows_and_seeds(spark):
    position_columns = (
        Permutation(3_000, seed).forward(F.col("id")) for seed in (0, 1)
    )
    ids, seed0_positions, seed1_positions = np.array(
        spark.range(3_000).select("id", *position_columns).collect()
    ).T
    assert (
        np.abs(
            np.corrcoef(
                [
                    ids[1:],
                    seed0_positions[1:],
                    seed0_positions[:-1],
                    seed1_positions[1:],
                ]
            )
            - np.eye(4)
        ).max()
        < 0.06
    )


def test_shards_are_balanced_and_deterministic_with_nulls_and_duplicates(
    spark, shuffling_spark
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, "no id either"),
        (3, "same id"),
        *[(50, "copy")] * 90,
    ]
    input_dfs = [create_small_table(spark, rows, "doc_id bigint, text string")]
    input_dfs.append(
        create_small_table(
            shuffling_spark, rows[::-1], "doc_id bigint, text string"
        ).repartition(7)
    )
    sharded_df, repartitioned_sharded_df = (
        assign_shards(
            add_conflicting_columns(df, "shard", "place", "sort_key"), 4, seed=5
        )
        for df in input_dfs
    )
    assert to_row_counter(sharded_df) == to_row_counter(repartitioned_sharded_df)
    assert to_row_counter(sharded_df.select("doc_id", "text")) == Counter(rows)
    assert to_row_counter(sharded_df.select("slot", "shard", "place")) == {
        (*divmod(position, 4), "mine"): 1 for position in range(len(rows))
    }
    assert sharded_df.filter(
        row_number_at(F.col("shard"), F.col("slot"), len(rows), 4, 5)
        != F.col("row_number")
    ).isEmpty()
    assert assign_shards(input_dfs[0].limit(0), 4).collect() == []


def test_shard_files_are_written_in_slot_order(shuffling_spark, tmp_path):
    write_shards(
        assign_shards(create_documents_df(shuffling_spark, map(str, range(90))), 2),
        f"{tmp_path}/out",
        rows_per_file=10,
    )
    for shard in range(2):
        slots_per_file = [
            pq.read_table(path)["slot"].to_pylist()
            for path in sorted(tmp_path.glob(f"out/shard={shard}/part*"))
        ]
        assert (
            sum(slots_per_file, []) == list(range(45))
            and max(map(len, slots_per_file)) <= 10
        )


def test_shard_query_assigns_every_document(spark, small_data):
    rows = queries.document_shards(spark, small_data).collect()
    assert (
        sorted(row.slot * 16 + row.shard for row in rows)
        == sorted(row.doc_id for row in rows)
        == list(range(200))
    )
