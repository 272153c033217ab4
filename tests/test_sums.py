"""Tests that block-wise sums match a standard groupBy aggregation."""

import pytest

from shoptrail.operators.sums import sum_in_blocks
from tests.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize("size", [0, 30_000])
def test_sum_in_blocks_with_skewed_key_and_multiple_blocks_per_task(
    spark, monkeypatch, size
):
    monkeypatch.setattr("shoptrail.operators.sums.ROWS_PER_BLOCK", 4_000)
    key_expr = "IF(id % 3 = 0, 0, (id % 101 - 50) * 8589934593) AS key"
    df = spark.range(size, numPartitions=2).selectExpr(
        key_expr, "id % 2 AS side", "id", "id / -7 x"
    )
    expected = collect_rows(df.groupBy("key", "side").sum("id", "x"))
    assert_same_rows(sum_in_blocks(df, ["key", "side"], size, spare_bits=24), expected)
