"""Tests for running totals, quantiles and histograms against in-memory reference results."""

import random
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators.histogram import histograms
from tillroll.operators.ordering import exact_quantiles, running_totals
from tillroll.workspace import create_small_table

QUANTILE_LEVELS = {"least": 0.0, "low": 0.25, "middle": 0.5, "high": 0.75, "most": 1.0}


def test_running_totals_keep_full_precision_across_partitions(shuffling_spark):
    amounts = [10**33 + i * (-1) ** i for i in range(200)]
    df = create_small_table(
        shuffling_spark,
        enumerate(map(Decimal, amounts)),
        "place int, amount decimal(38,0)",
    )
    totals = running_totals(
        df, ["place"], number=F.lit(1), so_far=F.col("amount")
    ).collect()
    assert [(row.number, row.so_far) for row in sorted(totals)] == list(
        enumerate(accumulate(amounts), start=1)
    )


@pytest.mark.parametrize(
    "interpolate, method", [(True, "linear"), (False, "inverted_cdf")]
)
def test_quantiles_are_exact(shuffling_spark, interpolate, method):
    rng = random.Random(2)
    groups = {
        "one": [5],
        "four": [1, 2, 3, 4],
        "tied": [rng.choice([0, 0, 0, 7]) for _ in range(101)],
        None: [rng.randrange(-500, 500) for _ in range(998)],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = create_small_table(shuffling_spark, rows, "name string, value int")
    quantiles_df = exact_quantiles(df, "name", "value", interpolate, **QUANTILE_LEVELS)
    actual = {name: quantiles for name, *quantiles in quantiles_df.collect()}
    assert actual == {
        name: list(
            np.quantile(groups[name], list(QUANTILE_LEVELS.values()), method=method)
        )
        for name in groups
    }


def test_histogram_bins_use_exact_edges(spark):
    rows = [(i, Decimal(i) / 10, 3, None) for i in range(11)]
    df = create_small_table(
        spark, rows, "whole int, tenths decimal(5,1), constant int, absent int"
    )
    bins = histograms(df, df.columns).collect()
    bin_counts = {
        name: [row.members for row in bins if row.measure == name]
        for name in df.columns
    }
    assert bin_counts == {
        "whole": [1] * 9 + [2],
        "tenths": [1] * 9 + [2],
        "constant": [0, 0, 0, 0, 0, 11, 0, 0, 0, 0],
        "absent": [],
    }
    assert (bins[-10].lower_edge, bins[-1].upper_edge) == (2.5, 3.5)
