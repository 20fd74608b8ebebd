"""Tests that overlapping windows use little more storage than their source readings."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from numpy.lib.stride_tricks import sliding_window_view

from tests.support import assert_same_rows
from wearline.operators.segments import Segments
from wearline.operators.splits import SPLITS
from wearline.operators.windows import sliding_windows
from wearline.plans.datasets import past_only_training_set, write_windows


def test_compressed_window_is_smaller_than_one_raw_timestep(spark, tmp_path):
    timesteps = np.ones((2_000, 15))
    timesteps[:, 6:12] = np.random.default_rng(0).random((2_000, 6))
    features = sliding_window_view(timesteps, 24, axis=0).transpose(0, 2, 1).tolist()
    window_ids = range(len(features))
    table = pa.table(
        {
            "number": window_ids,
            "split": [SPLITS[n // 300 % 3] for n in window_ids],
            "features": features,
        }
    )
    assert_same_rows(
        write_windows(spark.createDataFrame(table).coalesce(1), f"{tmp_path}/windows"),
        table,
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < len(features) * timesteps[0].nbytes
    )
    assert len(list(tmp_path.glob("windows/split=*"))) == 3


def test_past_only_windows_use_zstd_without_dictionary_encoding(
    spark, awkward, tmp_path
):
    past_only_training_set(spark, awkward, str(tmp_path))
    column_chunks = [
        pq.read_metadata(file).row_group(0).column(2)
        for file in tmp_path.rglob("*.parquet")
    ]
    assert {
        (chunk.compression, chunk.has_dictionary_page) for chunk in column_chunks
    } == {("ZSTD", False)}


def test_sliding_windows_need_no_extra_sort_by_split(spark, capsys):
    df = spark.range(99).selectExpr(
        "id % 3 AS machineid", "id AS datetime", "string(id div 50) AS split", "1d AS x"
    )
    sliding_windows(
        df, Segments.plan(df), ["x"], 4, within=["split"]
    ).sortWithinPartitions("split").explain()
    assert capsys.readouterr().out.count("Sort [") == 1
