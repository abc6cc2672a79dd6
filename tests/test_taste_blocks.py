"""Tests for block sizing. Factors are replicated to each block that needs them, so blocks are added only when full."""

from tillroll.models.tastes import MAX_PAIRS_PER_BLOCK, block_count


def test_block_count_grows_only_to_limit_block_size():
    assert [block_count(num_pairs) for num_pairs in (1, 300_000, 3_000_000)] == [
        1,
        4,
        10,
    ]
    assert block_count(50_000_000) == block_count(5_000_000)
    assert 10**10 / block_count(10**10) <= MAX_PAIRS_PER_BLOCK
