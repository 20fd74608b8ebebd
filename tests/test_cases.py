"""Tests that packing model input rows into blocks preserves every value."""

import numpy as np
import pytest
from wearline.models.cases import Cases


@pytest.fixture
def rows(spark):
    split_expr = "IF(id % 5 = 0, 'validation', 'train') AS split"
    return spark.range(6_000, numPartitions=2).selectExpr(
        split_expr, "id / 7 AS x_mean", "id % 9 AS x_last", "id % 9 AS y"
    )


def test_blocks_preserve_all_rows_of_a_split(rows):
    cases = Cases.of(rows, ["x_mean", "y"])
    train_ids = np.flatnonzero(np.arange(6_000) % 5)
    blocks = cases.reader(["y", "x_mean"])(
        cases.only("train").blocks.toArrow().to_batches()
    )
    assert sorted(tuple(row) for _, values in blocks for row in values) == sorted(
        zip(train_ids % 9, train_ids / 7, strict=True)
    )
    assert cases.means("x_mean")["train"] == (
        len(train_ids),
        pytest.approx(train_ids.mean() / 7),
    )
