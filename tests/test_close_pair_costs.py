"""Test that each key is shuffled once per LSH band, without its text. The keys are synthetic."""

from tests.costs import measure_execution
from tillroll.operators.close_pairs import choose_lsh_bands, find_similar_pairs


def test_lsh_bands_are_shuffled_once_without_text(spark):
    texts_df = spark.range(2_000).selectExpr(
        "string(id) AS text", "base64(unhex(sha2(text, 256))) AS key"
    )
    band_row_count = 2_000 * choose_lsh_bands(2_000, overlap=0.7, recall=0.99)[0]
    metrics = measure_execution(spark, lambda: find_similar_pairs(texts_df))
    assert (
        metrics.shuffled_rows < 1.5 * band_row_count
        and metrics.shuffled_bytes < 100 * band_row_count
    )
